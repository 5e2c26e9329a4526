"""Cleaned views of readings and configuration, shared across analyses.

Stored readings are dirty: ids and timestamps may be null, values may be non-numeric, NaN or
infinite, and redelivery creates duplicates. Cleaning is centralized here to keep reports consistent.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.functions.columns import all_not_null, folded
from gaugeflow.functions.numbers import clamp, is_finite
from gaugeflow.functions.times import floor_time, shift_time
from gaugeflow.operators.as_of import as_of_join
from gaugeflow.operators.sizing import broadcast_if_small
from gaugeflow.operators.timeline import SLICE_COLUMN
from gaugeflow.schemas import DEVICE_KEY, MESSAGE_KEY, READING_KEY, SERIES_KEY

# Normal (min, max) operating ranges for the five variables that most devices report.
NOMINAL_RANGES = {
    "temperature": (20.0, 30.0),
    "humidity": (30.0, 70.0),
    "pressure": (950.0, 1050.0),
    "power": (100.0, 1000.0),
    "co2": (400.0, 2000.0),
}


def has_key() -> Column:
    """Return true for readings with a non-null device id, variable id and event time."""
    return all_not_null(*READING_KEY)


def is_timely(max_late: timedelta, max_early: timedelta) -> Column:
    """Return true where ``event_time`` is within the given tolerances of ``log_time``, inclusive."""
    earliest = shift_time("log_time", -max_late)
    latest = shift_time("log_time", max_early)
    return F.col("event_time").between(earliest, latest)


def measurements(readings: DataFrame) -> DataFrame:
    """Filter to readings with a complete key and a finite value, without deduplicating."""
    return readings.filter(has_key() & is_finite("double_val"))


def points(readings: DataFrame) -> DataFrame:
    """Deduplicate readings, keeping the maximum finite ``value`` per series and event time.

    Input from ``in_slices`` stays partitioned by slice, with a sort order that
    ``with_window_lookups`` can reuse.
    """
    valid_df = measurements(readings)
    if SLICE_COLUMN not in readings.columns:
        return valid_df.groupBy(*READING_KEY).agg(F.max("double_val").alias("value"))
    dedup_window = Window.partitionBy(*SERIES_KEY, SLICE_COLUMN).orderBy(
        "event_time", F.desc("double_val")
    )
    is_duplicate = (
        F.lag("event_time").over(dedup_window).eqNullSafe(F.col("event_time"))
    )
    deduplicated_df = valid_df.withColumn("_repeats", is_duplicate).filter(
        ~F.col("_repeats")
    )
    return deduplicated_df.select(
        *READING_KEY, F.col("double_val").alias("value"), SLICE_COLUMN
    )


def filter_by_variable(readings: DataFrame, variable: str) -> DataFrame:
    return readings.filter(F.col("variable_id") == variable)


def get_variable_points(readings: DataFrame, variable: str) -> DataFrame:
    """Return one variable's deduplicated points as ``device_id``, ``event_time`` and ``value``."""
    valid_df = measurements(filter_by_variable(readings, variable))
    return valid_df.groupBy(*MESSAGE_KEY).agg(F.max("double_val").alias("value"))


def get_power_points(readings: DataFrame) -> DataFrame:
    """Return positive power points. Zero means switched off, and negative values are error codes."""
    return get_variable_points(readings, "power").filter(F.col("value") > 0)


def get_humidity_points(readings: DataFrame) -> DataFrame:
    """Return relative humidity points within the physically valid range of 0 to 100."""
    return get_variable_points(readings, "humidity").filter(
        F.col("value").between(0, 100)
    )


def compute_bucket_means(points_df: DataFrame, bucket_size: timedelta) -> DataFrame:
    """Compute the ``mean`` of one variable's points per device and ``bucket_start``.

    The mean is clamped to the bucket's min and max, so floating-point error can't make a stuck
    sensor appear to vary.
    """
    bucket_start = floor_time("event_time", bucket_size).alias("bucket_start")
    mean = clamp(F.avg("value"), F.min("value"), F.max("value"))
    return points_df.groupBy(*DEVICE_KEY, bucket_start).agg(mean.alias("mean"))


def point_of(variable: str) -> Column:
    """Aggregate a message's readings to the variable's maximum finite value, aliased to its name."""
    is_valid = (F.col("variable_id") == variable) & is_finite("double_val")
    return F.max(F.when(is_valid, F.col("double_val"))).alias(variable)


def pivot_points(readings: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Pivot the variables into columns, with one row per device and event time that has any of them."""
    valid_df = measurements(readings.filter(F.col("variable_id").isin(*variables)))
    return valid_df.groupBy(*MESSAGE_KEY).agg(*map(point_of, variables))


def get_status_reports(readings: DataFrame) -> DataFrame:
    """Return one trimmed, lowercased ``status`` per device and event time, taking the max on conflict."""
    status_df = filter_by_variable(readings, "status").filter(
        all_not_null(*MESSAGE_KEY, "string_val")
    )
    return status_df.groupBy(*MESSAGE_KEY).agg(
        F.max(folded("string_val")).alias("status")
    )


def summary_aggregates(value_col: Column | str = "double_val") -> list[Column]:
    """Return the count, min, max and mean aggregates used in trend tables."""
    return [
        F.count(value_col).alias("readings"),
        F.min(value_col).alias("min_value"),
        F.max(value_col).alias("max_value"),
        F.avg(value_col).alias("mean_value"),
    ]


def partial_summary_aggregates(value_col: Column | str = "double_val") -> list[Column]:
    """Return ``summary_aggregates`` with a sum in place of the mean, so groups can be merged."""
    return [*summary_aggregates(value_col)[:-1], F.sum(value_col).alias("value_sum")]


def merge_summary_aggregates() -> list[Column]:
    """Return aggregates that merge ``partial_summary_aggregates`` rows into one partial summary."""
    return [
        F.sum("readings").alias("readings"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
        F.sum("value_sum").alias("value_sum"),
    ]


def final_summary_columns() -> list[Column]:
    """Derive the ``summary_aggregates`` columns from a ``partial_summary_aggregates`` row."""
    mean = F.try_divide("value_sum", "readings").alias("mean_value")
    return [F.col("readings"), F.col("min_value"), F.col("max_value"), mean]


def to_nominal_scale(variable: str, column: str) -> Column:
    """Min-max scale a column so that the variable's nominal range maps to [0, 1]."""
    low, high = NOMINAL_RANGES[variable]
    return (F.col(column) - low) / (high - low)


def is_valid_range() -> Column:
    """Return true where both bounds are finite and ``min_value`` is less than ``max_value``."""
    is_ordered = F.col("min_value") < F.col("max_value")
    return is_finite("min_value") & is_finite("max_value") & is_ordered


def with_range(df: DataFrame, ranges: DataFrame, how: str = "inner") -> DataFrame:
    """Join valid ranges on ``variable_id``, adding ``min_value`` and ``max_value``."""
    valid_ranges = ranges.filter(is_valid_range()).select(
        "variable_id", "min_value", "max_value"
    )
    return df.join(broadcast_if_small(valid_ranges), "variable_id", how)


def with_setting_as_of(
    df: DataFrame, settings: DataFrame, time_col: str, *columns: str
) -> DataFrame:
    """As-of join the given columns from the device setting in effect at ``time_col``."""
    return as_of_join(
        df, settings, DEVICE_KEY, time_col, "valid_from", "setting_id", columns
    )


def get_latest_settings(settings: DataFrame, *columns: str) -> DataFrame:
    """Return ``valid_from`` and the given columns from each device's latest setting by ``valid_from``."""
    latest = F.max(F.struct("valid_from", "setting_id", *columns)).alias("last")
    return (
        settings.groupBy(*DEVICE_KEY)
        .agg(latest)
        .select(*DEVICE_KEY, "last.*")
        .drop("setting_id")
    )
