"""A split-block Bloom filter over the lake's keys, stored as a table to scale beyond one machine.

Each block has eight 64-bit words. A key hashes to one block within its event date and sets one bit
in each word. The filter is built with a bitwise OR aggregation and probed with a single join on
the block key, which reads only the date partitions present in the probed readings.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.functions.columns import all_of
from gaugeflow.functions.times import utc_date
from gaugeflow.readings import has_key
from gaugeflow.schemas import READING_KEY
from gaugeflow.sources.scratch import materialize
from gaugeflow.sources.tables import ParquetTable

WORD_COLUMNS = [f"word_{i}" for i in range(8)]
BLOCK_KEY = ["event_date", "block"]

# 12.8 bits per key gives a false positive rate of about 0.3%.
KEYS_PER_BLOCK = 40
BLOCKS_PER_DAY_PROPERTY = "blocks per day"


def key_filter_table(spark: SparkSession, path: str) -> ParquetTable:
    columns = ", ".join(f"{name} bigint" for name in ["block", *WORD_COLUMNS])
    return ParquetTable(spark, path, f"{columns}, event_date date", ["event_date"])


def build_key_filter(readings: DataFrame, table: ParquetTable) -> None:
    """Build and write the filter, sized for peak daily volume. Empty blocks are not stored."""
    keyed_readings = readings.filter(has_key())
    max_daily_rows = (
        keyed_readings.groupBy(utc_date("event_time"))
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    num_blocks = math.ceil((max_daily_rows or 1) / KEYS_PER_BLOCK)
    word_aggs = [
        F.bit_or(_bit_mask(i)).alias(name) for i, name in enumerate(WORD_COLUMNS)
    ]
    table.overwrite(
        _with_filter_hashes(keyed_readings, num_blocks)
        .groupBy(*BLOCK_KEY)
        .agg(*word_aggs),
        {BLOCKS_PER_DAY_PROPERTY: num_blocks},
    )


def probe_key_filter(readings: DataFrame, table: ParquetTable) -> DataFrame:
    """Return readings that have a complete key, with a ``maybe_stored`` flag.

    False means the key is definitely not in the lake; true may be a false positive.
    """
    num_blocks = table.mark(BLOCKS_PER_DAY_PROPERTY)
    if num_blocks is None:
        raise ValueError(f"no key filter was built at {table.path}")
    hashed_readings = materialize(
        _with_filter_hashes(readings.filter(has_key()), num_blocks)
    )
    filter_blocks = table.contents(table.partitions_in(hashed_readings)).read()
    all_bits_set = all_of(
        F.col(name).bitwiseAND(_bit_mask(i)) != 0 for i, name in enumerate(WORD_COLUMNS)
    )
    return hashed_readings.join(filter_blocks, BLOCK_KEY, "left").select(
        *readings.columns, F.coalesce(all_bits_set, F.lit(False)).alias("maybe_stored")
    )


def _with_filter_hashes(readings: DataFrame, num_blocks: int) -> DataFrame:
    return readings.withColumns(
        {
            "event_date": utc_date("event_time"),
            "block": F.pmod(
                F.xxhash64(F.lit("block"), *READING_KEY), F.lit(num_blocks)
            ),
            "bits": F.xxhash64(F.lit("bits"), *READING_KEY),
        }
    )


def _bit_mask(word_index: int) -> Column:
    """Return the key's single-bit mask for a word, selected by six bits of its hash."""
    return F.expr(
        f"shiftleft(1L, CAST(shiftright(bits, {6 * word_index}) & 63 AS INT))"
    )
