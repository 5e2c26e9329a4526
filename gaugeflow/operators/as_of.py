"""As-of (point-in-time) joins against a versioned history table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.functions.columns import all_of
from gaugeflow.operators.timeline import with_window_lookups, previous_non_null
from gaugeflow.settings import get_broadcast_row_limit

# A broadcast join scans every version of a key for each row, so it only suits short histories.
MAX_BROADCAST_VERSIONS = 64


def as_of_join(
    rows: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    at: str,
    valid_from_col: str,
    tie_break_col: str,
    columns: Sequence[str],
) -> DataFrame:
    """Add ``columns`` from the history row with the latest ``valid_from_col`` at or before ``at``.

    Ties on start time are resolved by the highest ``tie_break_col``. Unmatched rows get nulls; no
    row is dropped or duplicated. Join keys and timestamps must not be null.

    A small history with few versions per key is broadcast as validity intervals, which avoids
    shuffling ``rows``. Otherwise, the history is merged with the distinct timestamps in ``rows``
    and processed in time buckets.
    """
    versions = history.select(
        *keys,
        F.col(valid_from_col).alias("_since"),
        F.col(tie_break_col).alias("_tie_break"),
        F.struct(*columns).alias("_version"),
    )
    num_versions, max_per_key = (
        history.groupBy(*keys).count().agg(F.sum("count"), F.max("count")).first()
    )
    row_limit = get_broadcast_row_limit(history.sparkSession)
    can_broadcast = num_versions is None or (
        num_versions <= row_limit and max_per_key <= MAX_BROADCAST_VERSIONS
    )
    join_fn = _join_intervals if can_broadcast else _merge_timelines
    return join_fn(rows, versions, list(keys), at).select(*rows.columns, "_version.*")


def _join_intervals(
    rows: DataFrame, versions: DataFrame, keys: list[str], at: str
) -> DataFrame:
    version_window = Window.partitionBy(*keys).orderBy("_since", "_tie_break")
    intervals = versions.withColumn("_until", F.lead("_since").over(version_window))
    intervals = intervals.withColumnsRenamed({key: f"_{key}" for key in keys})
    keys_match = all_of(F.col(key) == F.col(f"_{key}") for key in keys)
    not_expired = F.col("_until").isNull() | (F.col(at) < F.col("_until"))
    join_condition = keys_match & (F.col("_since") <= F.col(at)) & not_expired
    return rows.join(F.broadcast(intervals), join_condition, "left")


def _merge_timelines(
    rows: DataFrame, versions: DataFrame, keys: list[str], at: str
) -> DataFrame:
    timeline = (
        rows.select(*keys, at)
        .unionByName(versions.withColumnRenamed("_since", at), allowMissingColumns=True)
        .groupBy(*keys, at)
        .agg(F.max_by("_version", "_tie_break").alias("_starting"))
    )
    forward_filled = with_window_lookups(
        timeline, keys, at, earlier=previous_non_null("_starting")
    ).select(*keys, at, F.coalesce("_starting", "earlier").alias("_version"))
    return rows.join(forward_filled, [*keys, at], "left")
