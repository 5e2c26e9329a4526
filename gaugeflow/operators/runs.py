"""Group consecutive rows with the same state into runs (gaps and islands)."""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gaugeflow.functions.times import follows_within
from gaugeflow.operators.timeline import SLICE_COLUMN, slice_by_time

# An aggregate function that can merge its own partial results (min, max, sum), and its input column.
AggregationSpec = tuple[Callable[[str], Column], str]


def find_runs(
    df: DataFrame,
    keys: Sequence[str],
    state_col: str,
    time_col: str = "event_time",
    max_pause: timedelta | None = None,
    min_rows: int = 1,
    **aggregations: AggregationSpec,
) -> DataFrame:
    """Return one row per maximal run of equal ``state_col`` values with no gap over ``max_pause``.

    The output has the keys, the state, ``start_time``, ``last_time``, ``row_count``, ``ongoing``
    (the run includes its key's last row) and the aggregations. Keys, time and state must be
    non-null, and rows must be unique per key and time.

    Runs are first detected within time slices. Only segments at a slice boundary, at most two per
    slice, are then merged per key, so neither a hot key nor a long run overloads a single task.
    """

    def continues_run(window: WindowSpec, start_col: str, end_col: str) -> Column:
        is_same_state = F.col(state_col).eqNullSafe(F.lag(state_col).over(window))
        if max_pause is None:
            return is_same_state
        return is_same_state & follows_within(
            F.lag(end_col).over(window), start_col, max_pause
        )

    def assign_run_id(window: WindowSpec) -> Column:
        return F.count_if("_starts").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )

    slice_window = Window.partitionBy(*keys, SLICE_COLUMN).orderBy(time_col)
    is_boundary = (
        F.lag(time_col).over(slice_window).isNull()
        | F.lead(time_col).over(slice_window).isNull()
    )
    flagged_df = df.withColumn(SLICE_COLUMN, slice_by_time(df, time_col)).withColumns(
        {
            "_starts": ~continues_run(slice_window, time_col, time_col),
            "_at_edge": is_boundary,
            "_repeated": F.col(state_col) == F.lead(state_col).over(slice_window),
        }
    )
    if min_rows > 1:
        flagged_df = flagged_df.filter(
            F.col("_at_edge") | F.col("_repeated") | ~F.col("_starts")
        )
    segments_df = (
        flagged_df.withColumn("_piece", assign_run_id(slice_window))
        .groupBy(*keys, SLICE_COLUMN, "_piece", state_col)
        .agg(
            F.min(time_col).alias("start_time"),
            F.max(time_col).alias("last_time"),
            F.count("*").alias("row_count"),
            F.bool_or("_at_edge").alias("_at_edge"),
            *(
                agg_fn(column).alias(name)
                for name, (agg_fn, column) in aggregations.items()
            ),
        )
        .filter(F.col("_at_edge") | (F.col("row_count") >= min_rows))
    )

    # Interior segments are already complete runs and stay partitioned by slice. Boundary segments
    # share one window partition per key (null `_lane`) so that they can be merged.
    merge_window = Window.partitionBy(*keys, "_lane").orderBy("start_time")
    crosses_boundary = F.col("_at_edge") & (
        F.lag(SLICE_COLUMN).over(merge_window) != F.col(SLICE_COLUMN)
    )
    return (
        segments_df.withColumn("_lane", F.when(~F.col("_at_edge"), F.col(SLICE_COLUMN)))
        .withColumns(
            {
                "_starts": ~(
                    crosses_boundary
                    & continues_run(merge_window, "start_time", "last_time")
                ),
                "ongoing": F.col("_at_edge")
                & F.lead("start_time").over(merge_window).isNull(),
            }
        )
        .withColumn("_run", assign_run_id(merge_window))
        .groupBy(*keys, "_lane", "_run", state_col)
        .agg(
            F.min("start_time").alias("start_time"),
            F.max("last_time").alias("last_time"),
            F.sum("row_count").alias("row_count"),
            F.bool_or("ongoing").alias("ongoing"),
            *(agg_fn(name).alias(name) for name, (agg_fn, _) in aggregations.items()),
        )
        .filter(F.col("row_count") >= min_rows)
        .drop("_lane", "_run")
    )
