"""Skew-resistant operators for ranking, numbering and replicating rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.functions.columns import ColumnOrName

NUMBERING_SHARDS = 1024
COPIES_PER_CHUNK = 10_000


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows of each group, with a 1-based rank in ``rank_col``.

    Up to ``spark.sql.optimizer.windowGroupLimitThreshold``, Spark applies the limit in every task
    before the shuffle, so a large group contributes only ``n`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def top_overall(
    df: DataFrame, order_by: Sequence[ColumnOrName], n: int, rank_col: str
) -> DataFrame:
    """Return the top ``n`` rows, ranked from 1. Only these rows are moved to a single partition."""
    top_df = df.orderBy(*order_by).limit(n)
    return top_df.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))


def add_group_row_numbers(
    df: DataFrame, group_col: str, id_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add 1-based row numbers within each group, in an arbitrary but deterministic order.

    Rows are sharded by a hash of ``id_cols``, numbered within their shard, and offset by the row
    count of all preceding shards. ``group_col`` must not be null, but may be a struct with null
    fields.
    """
    sharded_df = df.withColumn(
        "_shard", F.pmod(F.xxhash64(*id_cols), F.lit(NUMBERING_SHARDS))
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy(group_col).orderBy("_shard")
    )
    offsets_df = (
        sharded_df.groupBy(group_col, "_shard")
        .count()
        .select(
            group_col, "_shard", (cumulative_count - F.col("count")).alias("_earlier")
        )
    )
    shard_row_number = F.row_number().over(
        Window.partitionBy(group_col, "_shard").orderBy(*id_cols)
    )
    return sharded_df.join(offsets_df, [group_col, "_shard"]).select(
        *df.columns, (F.col("_earlier") + shard_row_number).alias(output_col)
    )


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Replicate each row by its value in ``count_col``, spreading large counts across tasks."""
    num_copies = F.col(count_col).cast("long")
    start = F.col("_chunk_start")
    chunk_starts = F.sequence(
        F.lit(1).cast("long"), num_copies, F.lit(COPIES_PER_CHUNK)
    )
    copy_indices = F.sequence(
        start, F.least(start + (COPIES_PER_CHUNK - 1), num_copies)
    )
    chunks_df = df.filter(num_copies > 0).withColumn(
        "_chunk_start", F.explode(chunk_starts)
    )
    num_partitions = df.sparkSession.sparkContext.defaultParallelism
    return (
        chunks_df.repartition(num_partitions)
        .withColumn("_copy", F.explode(copy_indices))
        .select(*df.columns)
    )
