"""Bin-pack document pieces into as few training sequences as possible.

Planning the sequences requires only a histogram of piece lengths. The plan defines runs of slots
for each length, and each piece is assigned the slot matching its rank among pieces of that length.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.llm.configuration_lp import Configuration, plan_sequences
from gaugeflow.sources.scratch import materialize

SHARD_PIECES = 100_000
SLOT_RUN_COLUMNS = [
    "length",
    "first_rank",
    "end_rank",
    "first_sequence",
    "first_offset",
    "each",
]


def pack_pieces(
    pieces: DataFrame, capacity: int, shard_pieces: int = SHARD_PIECES
) -> DataFrame:
    """Assign each row a zero-based ``sequence_id`` and an ``offset``, with no gaps between pieces.

    Rows need only a ``length`` from 1 to ``capacity``; null or out-of-range lengths are unassigned.
    Existing ``sequence_id`` and ``offset`` columns are replaced, and all others pass through.
    Duplicate rows each get a slot, in arbitrary order, and empty input returns no rows. Pieces of
    the same length are ranked in shards of at most about ``shard_pieces`` rows.
    """
    spark = pieces.sparkSession
    valid_length = F.when(
        F.col("length").between(1, capacity), F.col("length").cast("long")
    )
    key_cols = [
        F.coalesce(valid_length, F.lit(0)).alias("length"),
        F.monotonically_increasing_id(),
    ]
    keyed_pieces = pieces.drop("sequence_id", "offset").select(*key_cols, F.struct("*"))
    rows = materialize(keyed_pieces.toDF("length", "number", "row"))

    histogram = dict(rows.groupBy("length").count().collect())
    plan = plan_sequences({n: count for n, count in histogram.items() if n}, capacity)
    slot_runs = [dict(zip(SLOT_RUN_COLUMNS, run)) for run in _iter_slot_runs(plan)]
    slot_table = pa.Table.from_pylist(
        slot_runs, pa.schema(dict.fromkeys(SLOT_RUN_COLUMNS, pa.int64()))
    )

    rows_per_partition = sum(histogram.values()) // int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    ranked = _rank_within_length(
        rows, max(1, min(shard_pieces, rows_per_partition // 2))
    )
    in_rank_range = F.col("rank").between(F.col("first_rank"), F.col("end_rank") - 1)
    slot_lookup = F.broadcast(
        spark.createDataFrame(slot_table).withColumnRenamed("length", "fits")
    )
    assigned = ranked.join(
        slot_lookup, (F.col("length") == F.col("fits")) & in_rank_range, "left"
    )
    return assigned.select(
        "row.*",
        F.expr("first_sequence + (rank - first_rank) div each").alias("sequence_id"),
        F.expr("first_offset + (rank - first_rank) % each * length").alias("offset"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each ``sequence_id`` with its concatenated ``ids`` and piece offsets (``boundaries``)."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces")
    sequences = packed.dropna(subset="sequence_id").groupBy("sequence_id").agg(pieces)
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    boundaries = F.col("pieces.offset").alias("boundaries")
    return sequences.select("sequence_id", token_ids.alias("ids"), boundaries)


def _iter_slot_runs(plan: Mapping[Configuration, int]) -> Iterator[tuple[int, ...]]:
    """Yield a ``SLOT_RUN_COLUMNS`` row per configuration and length. Capacity bounds the row count."""
    sequence_id, next_rank = 0, Counter()
    for lengths, num_sequences in sorted(plan.items(), reverse=True):
        offset = 0
        for length, num_slots in Counter(lengths).items():
            yield length, next_rank[length], next_rank[
                length
            ] + num_slots * num_sequences, sequence_id, offset, num_slots
            next_rank[length] += num_slots * num_sequences
            offset += num_slots * length
        sequence_id += num_sequences


def _rank_within_length(rows: DataFrame, shard_pieces: int) -> DataFrame:
    """Rank rows of each length from 0 by adding each shard's offset to the rank within that shard."""
    shard_counts = rows.groupBy("length").agg(
        F.ceil(F.count("*") / shard_pieces).alias("shards")
    )
    shard = F.pmod(F.xxhash64("number"), "shards")
    sharded = rows.join(F.broadcast(shard_counts), "length").withColumn("shard", shard)

    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("shard"))
    shard_offsets = (
        sharded.groupBy("length", "shard")
        .count()
        .withColumn("before", running_total - F.col("count"))
    )
    rank_in_shard = (
        F.row_number().over(Window.partitionBy("length", "shard").orderBy("number")) - 1
    )
    ranked = sharded.withColumn("place", rank_in_shard).join(
        shard_offsets, ["length", "shard"]
    )
    return ranked.select(
        "length", "row", (F.col("before") + F.col("place")).alias("rank")
    )
