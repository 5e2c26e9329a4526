"""Count, minimum, maximum and mean over time, by series, site and rollup level."""

from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.functions.times import DAY, HOUR, bucket_number, floor_time
from gaugeflow.readings import (
    final_summary_columns,
    measurements,
    merge_summary_aggregates,
    partial_summary_aggregates,
    points,
    summary_aggregates,
    with_setting_as_of,
)
from gaugeflow.schemas import SERIES_KEY


def compute_series_trend(readings_df: DataFrame, bucket: timedelta) -> DataFrame:
    """Summarize each series per time bucket. Buckets are aligned to the Unix epoch, in UTC."""
    bucket_start = floor_time("event_time", bucket).alias("bucket_start")
    return (
        measurements(readings_df)
        .groupBy(*SERIES_KEY, bucket_start)
        .agg(*summary_aggregates())
    )


def compute_rollup_levels(readings_df: DataFrame) -> DataFrame:
    """Summarize each variable at five rollup levels, from daily per device to all-time per fleet.

    Readings are aggregated once, per series and hour, and each level is rolled up from a finer
    grain. The input to each fleet level has one row per device in each group, so a row count gives
    the exact number of distinct devices.
    """
    null_period = F.lit(None).cast("timestamp").alias("period_start")

    def roll_up_series(df: DataFrame, period: Column) -> DataFrame:
        return df.groupBy(*SERIES_KEY, period).agg(*merge_summary_aggregates())

    def build_device_level(level: str, df: DataFrame) -> DataFrame:
        return df.withColumns({"level": F.lit(level), "devices": F.lit(1).cast("long")})

    def build_fleet_level(level: str, df: DataFrame) -> DataFrame:
        fleet_df = df.groupBy("variable_id", "period_start").agg(
            F.count("*").alias("devices"), *merge_summary_aggregates()
        )
        return fleet_df.withColumns(
            {"level": F.lit(level), "device_id": F.lit(None).cast("string")}
        )

    hour_start = floor_time("event_time", HOUR).alias("period_start")
    hourly_df = (
        measurements(readings_df)
        .groupBy(*SERIES_KEY, hour_start)
        .agg(*partial_summary_aggregates())
    )
    daily_df = roll_up_series(
        hourly_df, floor_time("period_start", DAY).alias("period_start")
    )
    all_time_df = roll_up_series(daily_df, null_period)
    level_dfs = [
        build_device_level("device_day", daily_df),
        build_device_level("device_all", all_time_df),
        build_fleet_level("fleet_hour", hourly_df),
        build_fleet_level("fleet_day", daily_df),
        build_fleet_level("fleet_all", all_time_df),
    ]
    return reduce(DataFrame.unionByName, level_dfs).select(
        "level",
        "variable_id",
        "device_id",
        "period_start",
        "devices",
        *final_summary_columns()
    )


def compute_site_trend(readings_df: DataFrame, settings_df: DataFrame) -> DataFrame:
    """Compute hourly summaries per site, using each device's site as of the reading's event time.

    The mean is an unweighted average of per-device means, so high-frequency devices don't bias it.
    """
    with_site_df = with_setting_as_of(
        measurements(readings_df), settings_df, "event_time", "site_id"
    )
    group_cols = ["site_id", "variable_id", "hour_start"]
    return (
        with_site_df.withColumn("hour_start", floor_time("event_time", HOUR))
        .groupBy(*group_cols, "device_id")
        .agg(*summary_aggregates())
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("devices"),
            F.sum("readings").alias("readings"),
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
            F.avg("mean_value").alias("mean_value"),
        )
    )


def downsample_for_chart(readings_df: DataFrame, bucket_width: timedelta) -> DataFrame:
    """Downsample each series to its first, last, minimum and maximum point per time bucket (M4).

    With one bucket per pixel column, a line through these points covers the same pixels as a line
    through the full series.
    """
    point = F.struct("event_time", "value")
    earliest_first = -F.unix_micros("event_time")
    point_aggs = {
        "is_first": F.min(point),
        "is_last": F.max(point),
        "is_min": F.min_by(point, F.struct("value", "event_time")),
        "is_max": F.max_by(point, F.struct("value", earliest_first)),
    }
    buckets_df = (
        points(readings_df)
        .groupBy(*SERIES_KEY, bucket_number("event_time", bucket_width).alias("column"))
        .agg(*(agg_expr.alias(name) for name, agg_expr in point_aggs.items()))
    )
    downsampled_df = buckets_df.select(
        *SERIES_KEY, *point_aggs, F.inline(F.array_distinct(F.array(*point_aggs)))
    )
    flags = [
        (F.col(name)["event_time"] == F.col("event_time")).alias(name)
        for name in point_aggs
    ]
    return downsampled_df.select(*SERIES_KEY, "event_time", "value", *flags)
