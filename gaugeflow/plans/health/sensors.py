"""Sensor fault detection: stuck values, range violations, outliers and deviation from peers."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.functions.numbers import robust_z_score
from gaugeflow.functions.times import HOUR, micros, micros_between, midnight, utc_date
from gaugeflow.operators.quantiles import MEDIAN, exact_quantiles, with_median_and_mad
from gaugeflow.operators.runs import find_runs
from gaugeflow.operators.sizing import join_lookup
from gaugeflow.operators.timeline import next_non_null, with_window_lookups
from gaugeflow.readings import (
    measurements,
    filter_by_variable,
    points,
    get_variable_points,
    with_range,
    with_setting_as_of,
)
from gaugeflow.schemas import DEVICE_KEY, READING_KEY, SERIES_KEY
from gaugeflow.sources.scratch import materialize


def find_stuck_runs(
    readings: DataFrame, min_points: int = 5, min_duration: timedelta = 2 * HOUR
) -> DataFrame:
    """Find runs of identical values in each series; ``ongoing`` marks runs that have not ended."""
    return (
        find_runs(points(readings), SERIES_KEY, "value", min_rows=min_points)
        .filter(micros_between("start_time", "last_time") >= micros(min_duration))
        .withColumnsRenamed({"last_time": "end_time", "row_count": "points"})
        .select(*SERIES_KEY, "start_time", "end_time", "value", "points", "ongoing")
    )


def find_violation_episodes(
    readings: DataFrame, ranges: DataFrame, max_gap: timedelta = 3 * HOUR
) -> DataFrame:
    """Find runs above or below the normal range, with their most extreme value and recovery time."""
    value = F.col("value")
    side = F.when(value < F.col("min_value"), "low").when(
        value > F.col("max_value"), "high"
    )
    monitored_points = points(with_range(readings, ranges, "left_semi"))
    classified_points = with_range(monitored_points, ranges).select(
        *READING_KEY, value, side.otherwise("normal").alias("side")
    )
    aggregations = {"least": (F.min, "value"), "greatest": (F.max, "value")}
    runs = materialize(
        find_runs(
            classified_points, SERIES_KEY, "side", max_pause=max_gap, **aggregations
        )
    )

    is_normal = F.col("side") == "normal"
    recovery_time = next_non_null(F.when(is_normal, F.col("start_time")))
    worst_value = F.when(F.col("side") == "low", F.col("least")).otherwise(
        F.col("greatest")
    )
    return (
        with_window_lookups(runs, SERIES_KEY, "start_time", recovered_at=recovery_time)
        .filter(~is_normal)
        .withColumn("worst_value", worst_value)
        .withColumnsRenamed({"last_time": "end_time", "row_count": "points"})
        .select(
            *SERIES_KEY,
            "start_time",
            "end_time",
            "side",
            "points",
            "worst_value",
            "recovered_at"
        )
    )


def detect_outliers(
    readings: DataFrame, threshold: float = 3.5, min_points: int = 20
) -> DataFrame:
    """Detect outliers by robust z-score, using each series' median and median absolute deviation.

    Unlike the mean and standard deviation, these statistics are not distorted by the outliers.
    """
    score = robust_z_score("value", "median_value", "mad")
    return (
        with_median_and_mad(
            points(readings), SERIES_KEY, "value", sized_by=measurements(readings)
        )
        .filter(F.col("group_size") >= min_points)
        .select(*READING_KEY, "value", "median_value", "mad", score.alias("score"))
        .filter(F.abs("score") > threshold)
    )


def compute_peer_deviation(
    readings: DataFrame,
    settings: DataFrame,
    variable: str = "temperature",
    tolerance: float = 2.0,
    min_peers: int = 3,
) -> DataFrame:
    """Compare each device's daily median with the median across all devices at its site that day."""
    device_day_key = [*DEVICE_KEY, "event_date"]
    site_day_key = ["site_id", "event_date"]
    date_columns = {"event_date": utc_date("event_time")}
    device_medians = exact_quantiles(
        get_variable_points(readings, variable).withColumns(date_columns),
        device_day_key,
        "value",
        sized_by=measurements(filter_by_variable(readings, variable)).withColumns(
            date_columns
        ),
        device_median=MEDIAN,
    ).select(
        *device_day_key, "device_median", midnight("event_date").alias("day_start")
    )
    medians_with_site = with_setting_as_of(
        device_medians, settings, "day_start", "site_id"
    ).dropna(subset="site_id")
    medians_with_site = materialize(medians_with_site)

    site_medians = exact_quantiles(
        medians_with_site, site_day_key, "device_median", site_median=MEDIAN
    )
    site_medians = site_medians.withColumnRenamed("group_size", "peers").filter(
        F.col("peers") >= min_peers
    )
    exceeds_tolerance = (
        F.round(F.abs(F.col("device_median") - F.col("site_median")), 6) > tolerance
    )
    return join_lookup(
        medians_with_site, site_medians, site_day_key, "device_id"
    ).select(
        *device_day_key,
        "site_id",
        "peers",
        "device_median",
        "site_median",
        exceeds_tolerance.alias("deviates")
    )
