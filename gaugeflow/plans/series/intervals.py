"""Calculations between consecutive points: resampling, energy use and counter increases."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.functions.times import (
    DAY,
    HOUR,
    MICROSECOND,
    MINUTE,
    SECOND,
    bucket_number,
    bucket_start,
    follows_within,
    micros,
    micros_between,
    shift_time,
    utc_date,
)
from gaugeflow.operators.sizing import broadcast_if_small
from gaugeflow.operators.timeline import (
    SLICE_COLUMN,
    next_non_null,
    in_slices,
    with_window_lookups,
    previous_non_null,
    slice_by_time,
)
from gaugeflow.readings import measurements, points, get_variable_points
from gaugeflow.schemas import DEVICE_KEY, READING_KEY, SERIES_KEY
from gaugeflow.settings import get_group_row_limit, compute_num_sort_tasks
from gaugeflow.sources.scratch import materialize

JOULES_PER_KWH = 3_600_000


def resample(
    readings: DataFrame, step: timedelta = 30 * MINUTE, max_gap: timedelta = 3 * HOUR
) -> DataFrame:
    """Resample each series to a regular grid using both forward fill and linear interpolation.

    Each point fills the grid timestamps up to the next point. Gaps longer than ``max_gap`` are left
    empty to avoid interpolating across outages.
    """
    intervals = _get_points_with_next(readings)
    within_max_gap = follows_within("event_time", "next_time", max_gap)
    fill_end = F.when(within_max_gap, shift_time("next_time", -MICROSECOND)).otherwise(
        F.col("event_time")
    )
    first_tick = bucket_number(shift_time("event_time", step - MICROSECOND), step)
    last_tick = bucket_number(fill_end, step)
    grid = intervals.withColumn(
        "tick",
        F.explode(F.when(first_tick <= last_tick, F.sequence(first_tick, last_tick))),
    )

    value = F.col("value")
    fraction = micros_between("event_time", "grid_time") / micros_between(
        "event_time", "next_time"
    )
    interpolated = value + (F.col("next_value") - value) * fraction
    linear_value = F.when(F.col("grid_time") == F.col("event_time"), value).otherwise(
        interpolated
    )
    return grid.withColumn("grid_time", bucket_start("tick", step)).select(
        *SERIES_KEY,
        "grid_time",
        value.alias("held_value"),
        linear_value.alias("linear_value"),
    )


def _get_points_with_next(readings: DataFrame) -> DataFrame:
    """Return each point with the ``next_time`` and ``next_value`` in its series.

    Readings are shuffled once, directly into time slices. An initial scan finds each slice's row
    count and first point, which is all that lookups from earlier slices need. Skewed slices (e.g.
    from a stuck clock) are deduplicated before being sent to a single task. Other duplicates still
    reach the sort, so the task count is based on the number of readings rather than points.
    """
    spark = readings.sparkSession
    slice_key = [*SERIES_KEY, SLICE_COLUMN]
    valid_readings = measurements(readings).select(*READING_KEY, "double_val")
    slice_id = slice_by_time(valid_readings, "event_time")
    sliced_readings = valid_readings.withColumn(SLICE_COLUMN, slice_id)
    first_points = materialize(_get_first_point_per_slice(sliced_readings))
    total_rows, max_slice_rows = (
        first_points.agg(F.sum("readings"), F.max("readings")).fillna(0).first()
    )
    row_limit = get_group_row_limit(spark)
    if max_slice_rows > row_limit:
        skewed_keys = broadcast_if_small(
            first_points.filter(F.col("readings") > row_limit).select(*slice_key)
        )
        deduplicated = points(
            sliced_readings.join(skewed_keys, slice_key, "left_semi").drop(SLICE_COLUMN)
        )
        non_skewed = sliced_readings.join(skewed_keys, slice_key, "left_anti").drop(
            SLICE_COLUMN
        )
        valid_readings = non_skewed.unionByName(
            deduplicated.withColumnRenamed("value", "double_val")
        )
    return with_window_lookups(
        points(
            in_slices(
                valid_readings,
                SERIES_KEY,
                slice_id,
                compute_num_sort_tasks(spark, total_rows, per_task=row_limit),
            )
        ),
        SERIES_KEY,
        summarized_by=first_points,
        next_time=next_non_null("event_time"),
        next_value=next_non_null("value"),
    )


def _get_first_point_per_slice(sliced_readings: DataFrame) -> DataFrame:
    """Return each slice's row count and earliest point, breaking ties by the highest ``value``."""
    first_point = F.min(
        F.struct("event_time", F.negate("double_val").alias("negated"))
    ).alias("first")
    slice_stats = sliced_readings.groupBy(*SERIES_KEY, SLICE_COLUMN).agg(
        first_point, F.count("*").alias("readings")
    )
    value = F.negate("first.negated").alias("value")
    return slice_stats.select(
        *SERIES_KEY, SLICE_COLUMN, "first.event_time", value, "readings"
    )


def compute_daily_energy(
    readings: DataFrame, variable: str = "power", max_hold: timedelta = 3 * HOUR
) -> DataFrame:
    """Integrate watts into kilowatt-hours and time-weighted mean power per device and UTC day.

    Each reading is forward-filled until the next, for at most ``max_hold``. Negative values are
    error codes and are excluded.
    """
    power_points = get_variable_points(readings, variable).filter(F.col("value") >= 0)
    intervals = (
        with_window_lookups(
            power_points, DEVICE_KEY, next_time=next_non_null("event_time")
        )
        .filter(F.col("next_time").isNotNull())
        .withColumn(
            "end_time", F.least("next_time", shift_time("event_time", max_hold))
        )
    )
    last_day = bucket_number(shift_time("end_time", -MICROSECOND), DAY)
    days = F.explode(F.sequence(bucket_number("event_time", DAY), last_day))
    overlap_micros = micros_between(
        F.greatest("event_time", bucket_start("day", DAY)),
        F.least("end_time", bucket_start(F.col("day") + 1, DAY)),
    )
    seconds = F.sum(overlap_micros) / micros(SECOND)
    joules = F.sum(F.col("value") * overlap_micros) / micros(SECOND)
    return (
        intervals.withColumn("day", days)
        .groupBy(
            *DEVICE_KEY,
            F.date_from_unix_date(F.col("day").cast("int")).alias("event_date"),
        )
        .agg(
            seconds.alias("covered_seconds"),
            (joules / JOULES_PER_KWH).alias("energy_kwh"),
            (joules / seconds).alias("mean_watts"),
        )
    )


def compute_counter_increase(
    readings: DataFrame, variable: str = "energy", max_gap: timedelta = DAY
) -> DataFrame:
    """Compute a cumulative counter's daily increase, treating any decrease as a reset to zero."""
    with_previous = with_window_lookups(
        get_variable_points(readings, variable),
        DEVICE_KEY,
        previous_time=previous_non_null("event_time"),
        previous_value=previous_non_null("value"),
    ).filter(follows_within("previous_time", "event_time", max_gap))
    value = F.col("value")
    previous_value = F.col("previous_value")
    return with_previous.groupBy(
        *DEVICE_KEY, utc_date("event_time").alias("event_date")
    ).agg(
        F.count("*").alias("step_count"),
        F.count_if(value < previous_value).alias("resets"),
        F.sum(
            F.when(value < previous_value, value).otherwise(value - previous_value)
        ).alias("increase"),
    )
