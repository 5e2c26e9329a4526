"""Time-based moving and exponential averages for irregularly spaced series."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.functions.columns import ColumnOrName
from gaugeflow.functions.numbers import clamp
from gaugeflow.functions.times import HOUR, bucket_number, bucket_start, elapsed
from gaugeflow.operators.timeline import (
    SLICE_COLUMN,
    with_window_lookups,
    previous_non_null,
)
from gaugeflow.operators.trailing import with_trailing_stats
from gaugeflow.readings import points
from gaugeflow.schemas import READING_KEY, SERIES_KEY
from gaugeflow.settings import get_slice_length

# Weights are rescaled once per "era" of this many half-lives. They decay by about 1e-154 per era,
# which is safe from underflow but far beyond double precision.
HALF_LIVES_PER_ERA = 512


def compute_moving_stats(
    readings: DataFrame, window_length: timedelta = 6 * HOUR
) -> DataFrame:
    """Compute the trailing count, mean, min and max, and the change per hour, at every point."""
    with_previous = with_window_lookups(
        points(readings),
        SERIES_KEY,
        previous_time=previous_non_null("event_time"),
        previous_value=previous_non_null("value"),
    )
    rate = (F.col("value") - F.col("previous_value")) / elapsed(
        "previous_time", "event_time", HOUR
    )
    with_rate = with_previous.select(
        *READING_KEY, "value", rate.alias("change_per_hour")
    )
    moving_stats = [
        F.col(f"window_{name}").alias(f"moving_{name}")
        for name in ("mean", "min", "max")
    ]
    return with_trailing_stats(
        with_rate, SERIES_KEY, window_length, expected_rows=readings.count()
    ).select(*READING_KEY, "value", "window_points", *moving_stats, "change_per_hour")


def smooth_exponentially(
    readings: DataFrame, half_life: timedelta = 2 * HOUR
) -> DataFrame:
    """Compute an exponentially weighted moving average (EWMA) with the given ``half_life``.

    The recurrence is linear, so it can be split into time slices. Each slice is first smoothed
    independently. A second pass over one summary row per slice finds the true level before each
    slice, which is then applied to its points as an exponentially decaying correction.
    """
    slice_length = min(
        get_slice_length(readings.sparkSession), HALF_LIVES_PER_ERA * half_life
    )
    slice_window = Window.partitionBy(*SERIES_KEY, SLICE_COLUMN).orderBy("event_time")
    running_window = slice_window.rowsBetween(Window.unboundedPreceding, 0)
    decay_to_slice_end = _decay_factor(
        "event_time", bucket_start(F.col(SLICE_COLUMN) + 1, slice_length), half_life
    )
    weight = 1 - _decay_factor(
        F.coalesce("previous_time", "event_time"), "event_time", half_life
    )
    weighted_sum = F.sum(
        weight * (F.col("value") - F.col("first_value")) * decay_to_slice_end
    ).over(running_window)
    sliced_points = (
        points(readings)
        .withColumn(SLICE_COLUMN, bucket_number("event_time", slice_length))
        .withColumns(
            {
                "previous_time": F.lag("event_time").over(slice_window),
                "first_value": F.first("value").over(running_window),
            }
        )
        .withColumn("local", F.col("first_value") + weighted_sum / decay_to_slice_end)
    )
    slice_stats = sliced_points.groupBy(*SERIES_KEY, SLICE_COLUMN).agg(
        F.max("event_time").alias("end_time"),
        F.max("first_value").alias("first_value"),
        F.max_by("local", "event_time").alias("local"),
        F.min("value").alias("least"),
        F.max("value").alias("greatest"),
    )
    initial_offset = F.col("level_before") - F.col("first_value")
    correction = F.zeroifnull(
        initial_offset * _decay_factor("time_before", "event_time", half_life)
    )
    return sliced_points.join(
        _compute_initial_levels(slice_stats, half_life),
        [*SERIES_KEY, SLICE_COLUMN],
        "left",
    ).select(*READING_KEY, "value", (F.col("local") + correction).alias("smoothed"))


def _compute_initial_levels(slice_stats: DataFrame, half_life: timedelta) -> DataFrame:
    """Return the timestamp and true smoothed level of the last point before each slice.

    A level is the decayed sum of the contributions of all slices so far. Decaying each contribution
    to the end of its era makes this a running sum. Contributions from before the previous era are
    negligible and are dropped.
    """
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("era", SLICE_COLUMN)
    era_window = Window.partitionBy(*SERIES_KEY, "era").orderBy(SLICE_COLUMN)
    era_length = HALF_LIVES_PER_ERA * half_life
    decay_to_era_end = _decay_factor(
        "end_time", bucket_start(F.col("era") + 1, era_length), half_life
    )

    decayed_seed = F.col("first_value") * _decay_factor(
        "time_before", "end_time", half_life
    )
    contribution = (F.col("local") - F.zeroifnull(decayed_seed)) * decay_to_era_end
    starts_next_era = F.lag("era").over(series_window) == F.col("era") - 1
    carryover = F.when(
        starts_next_era, F.lag("era_sum").over(series_window) * 0.5**HALF_LIVES_PER_ERA
    )
    level = (
        F.col("era_sum") + F.zeroifnull(F.first("carried").over(era_window))
    ) / decay_to_era_end
    observed_range = F.min("least").over(series_window), F.max("greatest").over(
        series_window
    )
    return (
        slice_stats.withColumn("era", bucket_number("end_time", era_length))
        .withColumn("time_before", F.lag("end_time").over(series_window))
        .withColumn("era_sum", F.sum(contribution).over(era_window))
        .withColumn("carried", carryover)
        .withColumn("level", clamp(level, *observed_range))
        .select(
            *SERIES_KEY,
            SLICE_COLUMN,
            "time_before",
            F.lag("level").over(series_window).alias("level_before"),
        )
    )


def _decay_factor(
    start: ColumnOrName, end: ColumnOrName, half_life: timedelta
) -> Column:
    return F.pow(0.5, elapsed(start, end, half_life))
