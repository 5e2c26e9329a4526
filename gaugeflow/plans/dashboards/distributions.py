"""Fleet-wide value distributions: percentile bands, heatmaps and top peaks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.functions.columns import all_not_null
from gaugeflow.functions.numbers import is_finite
from gaugeflow.functions.times import HOUR, floor_time, utc_date
from gaugeflow.operators.quantiles import exact_quantiles, interpolated
from gaugeflow.operators.ranking import top_per_group
from gaugeflow.readings import (
    compute_bucket_means,
    measurements,
    get_power_points,
    with_range,
    with_setting_as_of,
)
from gaugeflow.schemas import SERIES_KEY
from gaugeflow.sources.scratch import materialize

VARIABLE_DAY_KEY = ["variable_id", "event_date"]


def _get_fleet_values(readings_df: DataFrame) -> DataFrame:
    """Filter to finite values with a variable and timestamp. Fleet aggregates need no device ID."""
    return readings_df.filter(
        all_not_null("variable_id", "event_time") & is_finite("double_val")
    )


def compute_daily_percentiles(
    readings_df: DataFrame, percentiles: Sequence[int] = (5, 50, 95, 99)
) -> DataFrame:
    """Compute exact, interpolated percentiles per variable and UTC day, in columns like ``p05``."""
    values_df = _get_fleet_values(readings_df).withColumn(
        "event_date", utc_date("event_time")
    )
    quantile_specs = {
        f"p{percentile:02d}": interpolated(percentile) for percentile in percentiles
    }
    percentiles_df = exact_quantiles(
        values_df, VARIABLE_DAY_KEY, "double_val", **quantile_specs
    )
    return percentiles_df.withColumnRenamed("group_size", "readings")


def build_heatmap(
    readings_df: DataFrame, ranges_df: DataFrame, num_bins: int = 20
) -> DataFrame:
    """Build an hourly histogram over each variable's normal range.

    Bin -1 is the underflow bin, and bin ``num_bins`` is the overflow bin.
    """
    value = F.col("double_val")
    low = F.col("min_value")
    high = F.col("max_value")
    in_range_bin = F.least(
        F.floor(num_bins * (value - low) / (high - low)), F.lit(num_bins - 1)
    )
    bin_number = (
        F.when(value < low, -1)
        .when(value > high, num_bins)
        .otherwise(in_range_bin)
        .cast("int")
    )
    hour_start = floor_time("event_time", HOUR).alias("hour_start")
    hourly_total = F.sum("readings").over(
        Window.partitionBy("variable_id", "hour_start")
    )
    return (
        with_range(_get_fleet_values(readings_df), ranges_df)
        .groupBy("variable_id", hour_start, bin_number.alias("bin"))
        .agg(F.count("*").alias("readings"))
        .withColumn("share", F.col("readings") / hourly_total)
    )


def find_top_peaks(readings_df: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` devices by peak per variable and day, with their previous day's peak."""
    earliest_peak = F.min(F.struct((-F.col("double_val")).alias("depth"), "event_time"))
    peaks_df = (
        measurements(readings_df)
        .groupBy(*SERIES_KEY, utc_date("event_time").alias("event_date"))
        .agg(earliest_peak.alias("peak"))
        .withColumns(
            {"peak_value": -F.col("peak.depth"), "peak_time": F.col("peak.event_time")}
        )
    )
    previous_day_window = (
        Window.partitionBy(*SERIES_KEY)
        .orderBy(F.unix_date("event_date"))
        .rangeBetween(-1, -1)
    )
    with_previous_df = peaks_df.withColumn(
        "previous_peak", F.max("peak_value").over(previous_day_window)
    )
    order_by = [F.desc("peak_value"), "device_id"]
    return top_per_group(
        with_previous_df, VARIABLE_DAY_KEY, order_by, n, "device_rank"
    ).select(
        *VARIABLE_DAY_KEY,
        "device_rank",
        "device_id",
        "peak_value",
        "peak_time",
        "previous_peak",
    )


def compute_peak_demand(readings_df: DataFrame, settings_df: DataFrame) -> DataFrame:
    """Compute each site's peak hourly power demand per UTC day, which its supply must support.

    ``coincidence`` is the site peak divided by the sum of the individual device peaks. A value near
    1 means the devices peak together, so staggering their loads would help. Each device is
    attributed to its site as of the start of the hour.
    """
    hourly_df = compute_bucket_means(get_power_points(readings_df), HOUR)
    with_site_df = with_setting_as_of(
        materialize(hourly_df), settings_df, "bucket_start", "site_id"
    ).dropna()
    with_site_df = with_site_df.withColumn("event_date", utc_date("bucket_start"))

    site_day_key = ["site_id", "event_date"]
    peak_sort_key = F.struct(-F.round("watts", 6), "bucket_start")
    site_peaks_df = (
        with_site_df.groupBy(*site_day_key, "bucket_start")
        .agg(F.sum("mean").alias("watts"))
        .groupBy(*site_day_key)
        .agg(
            F.min_by("bucket_start", peak_sort_key).alias("peak_hour"),
            F.max("watts").alias("peak_watts"),
        )
    )
    device_peak_totals_df = (
        with_site_df.groupBy(*site_day_key, "device_id")
        .agg(F.max("mean").alias("watts"))
        .groupBy(*site_day_key)
        .agg(F.count("*").alias("devices"), F.sum("watts").alias("own_peaks"))
    )
    coincidence_factor = (F.col("peak_watts") / F.col("own_peaks")).alias("coincidence")
    return site_peaks_df.join(device_peak_totals_df, site_day_key).select(
        *site_day_key, "devices", "peak_hour", "peak_watts", coincidence_factor
    )
