"""Skew-resistant window lookups (lag, lead, running maximum) over time series.

A window partitioned only by device sends all of a high-volume device's rows to a single task. Here
each key's rows are split into time slices, and windows run within each slice. A second window over
one summary row per slice then propagates values across slice boundaries. Rows are unique per key
and time, so both slice size and slice count are bounded by the time range, not by data volume.
Slices get shorter as the cluster gets larger (see ``settings.get_slice_length``).
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gaugeflow.functions.columns import ColumnOrName, as_column
from gaugeflow.functions.times import bucket_number
from gaugeflow.settings import get_group_row_limit, get_slice_length

SLICE_COLUMN = "_slice"


def slice_by_time(rows: DataFrame, time_col: str) -> Column:
    """Return a slice ID expression that buckets rows by ``time_col``."""
    return bucket_number(time_col, get_slice_length(rows.sparkSession))


def slice_by_range(rows: DataFrame, order_col: str) -> Column:
    """Return slice IDs for equal-width ranges of a non-time column, such as a log offset."""
    spark = rows.sparkSession
    min_value, max_value, row_count = rows.agg(
        F.min(order_col), F.max(order_col), F.count("*")
    ).first()
    num_slices = max(
        spark.sparkContext.defaultParallelism, row_count // get_group_row_limit(spark)
    )
    width = 1 if min_value is None else (max_value - min_value) // num_slices + 1
    return F.call_function("div", F.col(order_col), F.lit(width))


def in_slices(
    rows: DataFrame, keys: Sequence[str], slices: Column, tasks: int | None = None
) -> DataFrame:
    """Repartition by key and slice, so multiple ``with_window_lookups`` calls share one shuffle.

    If ``tasks`` is not set, Spark chooses the partition count from the compressed data size.
    """
    sliced_df = rows.withColumn(SLICE_COLUMN, slices)
    return (
        sliced_df.repartition(tasks, *keys, SLICE_COLUMN)
        if tasks
        else sliced_df.repartition(*keys, SLICE_COLUMN)
    )


@dataclass(frozen=True)
class WindowLookup:
    """Specification of a value computed for each row from other rows with the same key.

    ``scan`` evaluates the lookup over a window of either rows or slice summaries. ``summarize``
    aggregates a slice to the value that other slices need. ``combine`` merges the within-slice and
    cross-slice results.
    """

    value: ColumnOrName
    scan: Callable[[str, WindowSpec], Column]
    summarize: Callable[[str, Column], Column]
    combine: Callable[[Column, Column], Column]


def _earlier(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def previous_non_null(value: ColumnOrName) -> WindowLookup:
    """Build a lookup for the last non-null value before the current row."""
    return WindowLookup(
        value,
        scan=lambda name, window: F.last(name, ignorenulls=True).over(_earlier(window)),
        summarize=F.max_by,
        combine=F.coalesce,
    )


def next_non_null(value: ColumnOrName) -> WindowLookup:
    """Build a lookup for the first non-null value after the current row."""
    return WindowLookup(
        value,
        scan=lambda name, window: F.expr(f"lead({name}) IGNORE NULLS").over(window),
        summarize=F.min_by,
        combine=F.coalesce,
    )


def preceding_max(value: ColumnOrName) -> WindowLookup:
    """Build a lookup for the maximum value over all preceding rows."""
    return WindowLookup(
        value,
        scan=lambda name, window: F.max(name).over(_earlier(window)),
        summarize=lambda name, _: F.max(name),
        combine=F.greatest,
    )


def with_window_lookups(
    rows: DataFrame,
    keys: Sequence[str],
    order: str = "event_time",
    summarized_by: DataFrame | None = None,
    **lookups: WindowLookup,
) -> DataFrame:
    """Add one column per lookup.

    Example: ``with_window_lookups(points_df, SERIES_KEY, before=previous_non_null("value"))``.

    Keys and ``order`` must be non-null and together unique. ``order`` must be a timestamp column,
    unless the rows come from ``in_slices`` with slice IDs that are non-decreasing in ``order``.

    The input is read a second time to compute slice summaries, unless ``summarized_by`` provides
    one representative row per slice. For ``next_non_null`` on values that are never null, that is
    the slice's first row.
    """
    value_cols = {f"_{name}": as_column(spec.value) for name, spec in lookups.items()}
    sliced_df = (
        rows
        if SLICE_COLUMN in rows.columns
        else in_slices(rows, keys, slice_by_time(rows, order))
    )
    sliced_df = sliced_df.withColumns(value_cols)

    slice_window = Window.partitionBy(*keys, SLICE_COLUMN).orderBy(order)
    cross_slice_window = Window.partitionBy(*keys).orderBy(SLICE_COLUMN)
    summary_exprs = []
    in_slice_exprs = []
    cross_slice_exprs = []
    result_exprs = []
    for name, lookup in lookups.items():
        value_col = f"_{name}"
        in_slice_col = f"_inside_{name}"
        cross_slice_col = f"_beyond_{name}"
        position = F.when(F.col(value_col).isNotNull(), F.col(order))
        summary_exprs.append(lookup.summarize(value_col, position).alias(value_col))
        in_slice_exprs.append(lookup.scan(value_col, slice_window).alias(in_slice_col))
        cross_slice_exprs.append(
            lookup.scan(value_col, cross_slice_window).alias(cross_slice_col)
        )
        result_exprs.append(
            lookup.combine(F.col(in_slice_col), F.col(cross_slice_col)).alias(name)
        )

    if summarized_by is None:
        summary_df = sliced_df.groupBy(*keys, SLICE_COLUMN).agg(*summary_exprs)
    else:
        summary_df = summarized_by.withColumns(value_cols)

    # Join after the window to reuse its sort order and avoid a second sort.
    in_slice_df = sliced_df.select("*", *in_slice_exprs)
    cross_slice_df = summary_df.select(*keys, SLICE_COLUMN, *cross_slice_exprs)
    return in_slice_df.join(cross_slice_df, [*keys, SLICE_COLUMN], "left").select(
        *rows.columns, *result_exprs
    )
