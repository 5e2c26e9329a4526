"""Filter rows by key without shuffling them, even when the key set is too large to broadcast.

Keys are hashed into a split-block Bloom filter, a table of blocks of eight 64-bit words that stays
within the broadcast limits. Each key maps to one block and sets one bit in each word. At the default
limits, the false positive rate rises beyond twenty million keys; there are never false negatives.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.functions.columns import all_of
from gaugeflow.operators.sizing import is_broadcastable
from gaugeflow.settings import get_broadcast_byte_limit, get_broadcast_row_limit

BLOOM_WORD_COLUMNS = [f"_word_{index}" for index in range(8)]
BLOCK_BYTES = 8 * len(BLOOM_WORD_COLUMNS)

# 12.8 bits per key, for a false positive rate of about 0.3%.
KEYS_PER_BLOCK = 40


def filter_likely_matches(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that match ``keys``, plus a few false positives. Scans ``keys`` twice."""
    return _flag_likely_matches(df, keys).filter("_likely").drop("_likely")


def anti_join_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the exact anti join of ``df`` and ``keys``, shuffling only likely matches.

    Both inputs are scanned more than once, so they should be stored or materialized.
    """
    if is_broadcastable(keys):
        return df.join(F.broadcast(keys), keys.columns, "left_anti").select(*df.columns)
    flagged = _flag_likely_matches(df, keys)
    false_positives = flagged.filter("_likely").join(keys, keys.columns, "left_anti")
    return flagged.filter("NOT _likely").unionByName(false_positives).drop("_likely")


def _flag_likely_matches(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Add a ``_likely`` flag, which is false only for rows that match none of ``keys``."""
    spark, key_cols = df.sparkSession, keys.columns
    max_blocks = min(
        get_broadcast_row_limit(spark), get_broadcast_byte_limit(spark) // BLOCK_BYTES
    )
    if max_blocks < 1:
        return df.withColumn("_likely", F.lit(True))
    (num_keys,) = keys.agg(F.approx_count_distinct(F.xxhash64(*key_cols))).first()
    num_blocks = min(max_blocks, math.ceil((num_keys or 1) / KEYS_PER_BLOCK))

    masks = {word: _bit_mask(index) for index, word in enumerate(BLOOM_WORD_COLUMNS)}
    word_aggs = (F.bit_or(mask).alias(word) for word, mask in masks.items())
    bloom_filter = (
        _assign_bloom_blocks(keys, key_cols, num_blocks)
        .groupBy("_block")
        .agg(*word_aggs)
    )
    all_bits_set = all_of(
        F.col(word).bitwiseAND(mask) != 0 for word, mask in masks.items()
    )
    probed = _assign_bloom_blocks(df, key_cols, num_blocks).join(
        F.broadcast(bloom_filter), "_block", "left"
    )
    return probed.select(
        *df.columns, F.coalesce(all_bits_set, F.lit(False)).alias("_likely")
    )


def _assign_bloom_blocks(
    df: DataFrame, key_cols: Sequence[str], num_blocks: int
) -> DataFrame:
    hashed = df.withColumn("_bits", F.xxhash64(*key_cols))
    return hashed.withColumn("_block", F.pmod(F.xxhash64("_bits"), F.lit(num_blocks)))


def _bit_mask(word_index: int) -> Column:
    """Return the key's single-bit mask for a word, derived from six bits of its hash."""
    return F.expr(
        f"shiftleft(1L, CAST(shiftright(_bits, {6 * word_index}) & 63 AS INT))"
    )
