"""Rolling statistics over a trailing time window, in linear time regardless of window size."""

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.functions.columns import ColumnOrName
from gaugeflow.functions.times import bucket_number, micros, micros_into_bucket
from gaugeflow.operators.timeline import SLICE_COLUMN, in_slices
from gaugeflow.settings import get_slice_length, compute_num_sort_tasks


def _null_safe_add(one: ColumnOrName, other: ColumnOrName) -> Column:
    return F.zeroifnull(one) + F.zeroifnull(other)


# Functions per statistic: (aggregate raw values, merge partial aggregates, combine two results).
STATISTICS = {
    "window_points": (F.count, F.sum, _null_safe_add),
    "window_sum": (F.sum, F.sum, _null_safe_add),
    "window_min": (F.min, F.min, F.least),
    "window_max": (F.max, F.max, F.greatest),
}

# A row and its copy are sorted for the suffix aggregates, and the row again for the prefix aggregates.
SORTED_PER_ROW = 3


def with_trailing_stats(
    df: DataFrame,
    keys: Sequence[str],
    window_length: timedelta,
    time_col: str = "event_time",
    value_col: str = "value",
    expected_rows: int = 0,
) -> DataFrame:
    """Add ``window_points``, ``window_mean``, ``window_min`` and ``window_max``.

    For a row at time ``t``, the statistics cover its key's values in ``(t - window_length, t]``.
    Rows with a null value receive the statistics but don't contribute to them.

    Spark recomputes a sliding frame for each row, which is quadratic for high-frequency series.
    With time split into blocks of ``window_length``, every window is a suffix of one block plus a
    prefix of the next, and both are running aggregates. These are computed per slice of a block,
    so long windows get the same parallelism as short ones.

    A task holds both sorts at once, so rows are kept narrow: the timestamp is encoded as a slice
    and offset, and a row's copy in the next block carries only its ``_inherited`` value. If
    ``expected_rows`` is given, the task count is raised to keep each task within the sort limit.
    """
    slice_length = get_slice_length(df.sparkSession)
    slices_per_block = F.lit(math.ceil(window_length / slice_length))
    block_shifts = F.when(F.col(value_col).isNull(), F.array(F.lit(0))).otherwise(
        F.array(F.lit(0), F.lit(1))
    )
    payload_cols = [name for name in df.columns if name not in (*keys, time_col)]
    exploded_df = df.withColumn("_ahead", F.explode(block_shifts)).select(
        *keys,
        (bucket_number(time_col, window_length) + F.col("_ahead")).alias("_block"),
        micros_into_bucket(time_col, window_length).alias("_offset"),
        F.when(F.col("_ahead") == 1, F.col(value_col)).alias("_inherited"),
        *(
            F.when(F.col("_ahead") == 0, F.col(name)).alias(name)
            for name in payload_cols
        ),
    )
    slice_id = F.col("_block") * slices_per_block + F.floor(
        F.col("_offset") / micros(slice_length)
    )
    num_tasks = compute_num_sort_tasks(df.sparkSession, SORTED_PER_ROW * expected_rows)
    exploded_df = in_slices(exploded_df, keys, slice_id, num_tasks).drop("_block")
    block_id = F.call_function(
        "div",
        F.col(SLICE_COLUMN) - F.pmod(SLICE_COLUMN, slices_per_block),
        slices_per_block,
    )

    slice_window = Window.partitionBy(*keys, SLICE_COLUMN)
    running_frame = (Window.unboundedPreceding, 0)
    prefix_window = slice_window.orderBy("_offset").rangeBetween(*running_frame)
    descending_window = slice_window.orderBy(
        F.desc("_offset"), F.asc_nulls_first("_inherited")
    )
    suffix_window = descending_window.rowsBetween(*running_frame)
    suffix_stats, combined_stats = {}, {}
    for name, (agg_fn, _, combine_fn) in STATISTICS.items():
        suffix_stats[name] = agg_fn("_inherited").over(suffix_window)
        combined_stats[name] = combine_fn(name, agg_fn(value_col).over(prefix_window))
    stats_df = (
        exploded_df.withColumns(suffix_stats)
        .filter(F.col("_inherited").isNull())
        .withColumns(combined_stats)
    )
    if slice_length < window_length:
        covered_slices_df = _aggregate_covered_slices(
            exploded_df, keys, block_id, value_col
        )
        stats_df = stats_df.join(
            covered_slices_df, [*keys, SLICE_COLUMN], "left"
        ).withColumns(
            {
                name: combine_fn(name, f"_{name}")
                for name, (_, _, combine_fn) in STATISTICS.items()
            }
        )
    timestamp = F.timestamp_micros(block_id * micros(window_length) + F.col("_offset"))
    mean = F.try_divide("window_sum", "window_points").alias("window_mean")
    return stats_df.withColumn(time_col, timestamp).select(
        *df.columns, "window_points", mean, "window_min", "window_max"
    )


def _aggregate_covered_slices(
    df: DataFrame, keys: Sequence[str], block_id: Column, value_col: str
) -> DataFrame:
    """For each slice, aggregate the slices that are fully covered by all of its rows' windows."""
    block_window = Window.partitionBy(*keys, block_id)
    preceding_frame = (Window.unboundedPreceding, -1)
    prefix_window = block_window.orderBy(SLICE_COLUMN).rowsBetween(*preceding_frame)
    suffix_window = block_window.orderBy(F.desc(SLICE_COLUMN)).rowsBetween(
        *preceding_frame
    )
    summary_exprs, merged_exprs = [], []
    for name, (agg_fn, merge_fn, combine_fn) in STATISTICS.items():
        own_col = f"own_{name}"
        inherited_col = f"inherited_{name}"
        summary_exprs += [
            agg_fn(value_col).alias(own_col),
            agg_fn("_inherited").alias(inherited_col),
        ]
        combined = combine_fn(
            merge_fn(inherited_col).over(suffix_window),
            merge_fn(own_col).over(prefix_window),
        )
        merged_exprs.append(combined.alias(f"_{name}"))
    return (
        df.groupBy(*keys, SLICE_COLUMN)
        .agg(*summary_exprs)
        .select(*keys, SLICE_COLUMN, *merged_exprs)
    )
