"""Per-device variable correlation, seasonal decomposition and change point detection."""

from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.functions.times import HOUR, block_of_day, utc_date
from gaugeflow.operators.sizing import join_lookup, repartition_across_cores
from gaugeflow.readings import compute_bucket_means, measurements, points
from gaugeflow.schemas import DEVICE_KEY, MESSAGE_KEY, SERIES_KEY


def correlate_variables(readings: DataFrame, min_pairs: int = 10) -> DataFrame:
    """Compute the Pearson correlation of each pair of variables a device reports simultaneously.

    Series with fewer than ``min_pairs`` values cannot qualify and are filtered out first, which
    removes the one-off keys of very wide messages. Values are paired within each message's row and
    aggregated map-side, so pairs are never joined or shuffled.
    """
    eligible_series = (
        measurements(readings)
        .groupBy(*SERIES_KEY)
        .count()
        .where(F.col("count") >= min_pairs)
    )
    messages = (
        join_lookup(
            points(readings),
            eligible_series.select(*SERIES_KEY),
            SERIES_KEY,
            "event_time",
        )
        .groupBy(*MESSAGE_KEY)
        .agg(
            F.sort_array(F.collect_list(F.struct("variable_id", "value"))).alias(
                "values"
            )
        )
    )
    remaining_values = F.slice("values", F.col("place") + 2, F.size("values"))
    a, b = F.col("a.value"), F.col("b.value")
    both_vary = (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
    pearson = F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b))
    return (
        messages.select(
            *DEVICE_KEY, "values", F.posexplode("values").alias("place", "a")
        )
        .select(*DEVICE_KEY, "a", F.explode(remaining_values).alias("b"))
        .groupBy(
            *DEVICE_KEY,
            F.col("a.variable_id").alias("variable_a"),
            F.col("b.variable_id").alias("variable_b"),
        )
        .agg(
            F.count("*").alias("pairs"), F.when(both_vary, pearson).alias("correlation")
        )
        .where(F.col("pairs") >= min_pairs)
    )


def decompose_days(
    points_df: DataFrame, block_length: timedelta = 3 * HOUR, iterations: int = 10
) -> DataFrame:
    """Decompose each device's points into a daily level and an effect per time-of-day block.

    Uses median polish over the available block means, which is robust to spikes and missing
    blocks. Each device has a fixed number of cells per day. They are repartitioned by device once,
    so the iterations need no further shuffles.
    """
    cells = compute_bucket_means(points_df, block_length).select(
        *DEVICE_KEY,
        utc_date("bucket_start").alias("event_date"),
        block_of_day("bucket_start", block_length).alias("day_block"),
        F.col("mean").alias("observed"),
        F.lit(0.0).alias("effect"),
    )
    cells = repartition_across_cores(cells, DEVICE_KEY)
    day_window = Window.partitionBy(*DEVICE_KEY, "event_date")
    block_window = Window.partitionBy(*DEVICE_KEY, "day_block")
    observed = F.col("observed")
    level = F.col("day_level")
    effect = F.col("effect")
    new_level = F.median(observed - effect).over(day_window)
    new_effect = F.median(observed - level).over(block_window)
    for _ in range(iterations):
        cells = cells.withColumn("day_level", new_level).withColumn(
            "effect", new_effect
        )
    expected = (level + effect).alias("expected")
    return cells.select(
        *DEVICE_KEY, "event_date", "day_block", observed, level, expected
    )


def segment_by_level(
    points_df: DataFrame, min_shift: float, min_hours: int = 12
) -> DataFrame:
    """Split each device's hourly means into constant-level segments using binary segmentation.

    A segment is split at the point that maximizes explained variance, provided both sides have at
    least ``min_hours`` and their means differ by more than ``min_shift``. Points are pre-aggregated
    by hour, so a task sees at most 24 values per device and day regardless of the reporting rate.
    """

    @F.pandas_udf("array<struct<first: int, size: int, level: double>>")
    def find_segments(hourly_means: pd.Series) -> pd.Series:
        return hourly_means.map(
            lambda means: _run_binary_segmentation(means, min_shift, min_hours)
        )

    hourly_series = (
        compute_bucket_means(points_df, HOUR)
        .groupBy(*DEVICE_KEY)
        .agg(
            F.sort_array(F.collect_list(F.struct("bucket_start", "mean"))).alias(
                "hours"
            )
        )
    )
    hour_starts = F.col("hours.bucket_start")
    start_index = F.col("first")
    size = F.col("size")
    return hourly_series.select("*", F.inline(find_segments("hours.mean"))).select(
        *DEVICE_KEY,
        hour_starts[start_index].alias("first_hour"),
        hour_starts[start_index + size - 1].alias("last_hour"),
        size.cast("long").alias("hour_count"),
        "level",
    )


def _run_binary_segmentation(
    means: np.ndarray, min_shift: float, min_size: int
) -> list[dict]:
    segments, pending = [], [(0, len(means))]
    while pending:
        start, end = pending.pop()
        split = _find_best_split(means[start:end], min_shift, min_size)
        if split is None:
            segments.append(
                {"first": start, "size": end - start, "level": means[start:end].mean()}
            )
        else:
            pending += [(start, start + split), (start + split, end)]
    return segments


def _find_best_split(means: np.ndarray, min_shift: float, min_size: int) -> int | None:
    """Return the best split's left segment size, or None if the size or shift is too small."""
    size = len(means)
    left_sizes = np.arange(min_size, size - min_size + 1)
    if len(left_sizes) == 0:
        return None
    cusum = np.cumsum(means - means.mean())[left_sizes - 1]
    mean_shifts = cusum * size / (left_sizes * (size - left_sizes))
    gains = cusum * mean_shifts
    # Treat gains within floating-point error as ties and pick the earliest split.
    best_index = np.argmax(gains >= gains.max() * (1 - 1e-12))
    return (
        int(left_sizes[best_index])
        if abs(mean_shifts[best_index]) > min_shift
        else None
    )
