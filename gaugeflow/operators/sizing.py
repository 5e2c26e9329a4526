"""Size-based strategy selection for broadcast joins, salted joins and skewed groups."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.settings import (
    get_broadcast_byte_limit,
    get_broadcast_row_limit,
    get_group_row_limit,
)
from gaugeflow.sources.scratch import materialize

Strategy = Callable[[DataFrame], DataFrame]


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether ``df`` is within the broadcast row and byte limits.

    Triggers a Spark job to count the rows and the bytes in string and binary columns.
    """
    spark = df.sparkSession
    var_length_cols = [
        df[i] for i, (_, dtype) in enumerate(df.dtypes) if dtype in ("string", "binary")
    ]
    row_count, *col_sizes = df.agg(
        F.count("*"), *(F.sum(F.octet_length(col)) for col in var_length_cols)
    ).first()
    total_bytes = sum(filter(None, col_sizes))
    return row_count <= get_broadcast_row_limit(
        spark
    ) and total_bytes <= get_broadcast_byte_limit(spark)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` is small enough; otherwise leave it to a shuffle join."""
    return F.broadcast(df) if is_broadcastable(df) else df


def prefilter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``df`` with ``keys`` to reduce the size of a later shuffle.

    Returns ``df`` unfiltered if the distinct keys are too large to broadcast.
    """
    keys = keys.distinct()
    return (
        df.join(F.broadcast(keys), keys.columns, "left_semi")
        if is_broadcastable(keys)
        else df
    )


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table with one or a few rows per key.

    A small lookup is broadcast. Otherwise each hot key is salted: its rows are split into shards
    by a hash of ``spread_by``, and its lookup rows are replicated to every shard. AQE skew join
    optimization doesn't apply here, as it skips joins adjacent to an aggregation on the join keys.
    """
    keys = list(keys)
    lookup_df = materialize(lookup_df)
    if is_broadcastable(lookup_df):
        return df.join(F.broadcast(lookup_df), keys, how)

    hot_keys_df = broadcast_if_small(materialize(_find_oversized_groups(df, keys)))
    num_shards = F.coalesce("_shards", F.lit(1))
    shard_id = F.pmod(F.xxhash64(spread_by), num_shards).alias("_shard")
    all_shard_ids = F.explode(F.sequence(F.lit(0), num_shards - 1)).alias("_shard")
    salted_df = df.join(hot_keys_df, keys, "left").select(*df.columns, shard_id)
    replicated_df = lookup_df.join(hot_keys_df, keys, "left").select(
        *lookup_df.columns, all_shard_ids
    )
    return salted_df.join(replicated_df, [*keys, "_shard"], how).drop("_shard")


def join_salted(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join a cached micro-batch to a lookup table, like ``join_lookup`` but without checkpointing.

    A small lookup is broadcast. Otherwise every row is salted, and each lookup row is replicated
    only to the salts that occur for its key in the batch.
    """
    keys = list(keys)
    if is_broadcastable(lookup_df):
        return df.join(F.broadcast(lookup_df), keys, how)
    num_salts = df.sparkSession.sparkContext.defaultParallelism
    salted_df = df.withColumn("_salt", F.pmod(F.xxhash64(spread_by), F.lit(num_salts)))
    replicated_df = salted_df.select(*keys, "_salt").distinct().join(lookup_df, keys)
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def repartition_across_cores(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by key so Spark doesn't coalesce small but compute-heavy data into one task."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *keys)


def dispatch_by_group_size(
    df: DataFrame,
    keys: Sequence[str],
    small: Strategy,
    large: Strategy,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Apply ``small`` to groups that fit in a single task and ``large`` to the rest.

    ``small`` may collect a group into one array; ``large`` must keep it distributed. Both must
    return the same columns. Keys must not be null. If ``df`` is expensive to compute, pass a
    cheaper DataFrame as ``sized_by``, in which every group is at least as large.
    """
    hot_keys_df = materialize(
        _find_oversized_groups(df if sized_by is None else sized_by, keys)
    )
    if hot_keys_df.isEmpty():
        return small(df)
    hot_keys_df = broadcast_if_small(hot_keys_df)
    small_result_df = small(df.join(hot_keys_df, list(keys), "left_anti"))
    return small_result_df.unionByName(
        large(df.join(hot_keys_df, list(keys), "left_semi"))
    )


def _find_oversized_groups(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that exceed the group row limit, with the shard count needed in ``_shards``."""
    num_shards = F.ceil(F.count("*") / get_group_row_limit(df.sparkSession))
    return (
        df.groupBy(*keys).agg(num_shards.alias("_shards")).filter(F.col("_shards") > 1)
    )
