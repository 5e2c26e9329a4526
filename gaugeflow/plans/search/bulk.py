"""Build, export and send newline-delimited JSON (NDJSON) bulk requests for search clusters."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugeflow.sources.search_cluster import SearchCluster
from gaugeflow.sources.tables import ParquetTable

DOCUMENTS_PER_BODY = 100

# Documents are batched independently per shard, so only a shard's last body can be partially full.
BODIES_PER_SHARD = 50

BULK_BODY_SCHEMA = "batch_id string, doc_ids array<bigint>, body string"


def bulk_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return a table with one row per request, as a file each would mean billions of tiny files."""
    return ParquetTable(spark, path, BULK_BODY_SCHEMA)


def pack_bodies(documents: DataFrame, size: int = DOCUMENTS_PER_BODY) -> DataFrame:
    """Pack every document into exactly one request body of at most ``size`` documents.

    Sharding by a hash of ``doc_id`` avoids skew from large indexes and is deterministic, so a
    retried task produces the same bodies.
    """
    num_shards = documents.count() // (size * BODIES_PER_SHARD) + 1
    row_index = F.row_number().over(Window.partitionBy("shard").orderBy("doc_id")) - 1
    return (
        documents.withColumn("shard", F.pmod(F.xxhash64("doc_id"), F.lit(num_shards)))
        .withColumn("number", F.floor(row_index / size))
        .groupBy("shard", "number")
        .agg(
            F.collect_list(
                F.struct("doc_id", _format_bulk_entry().alias("lines"))
            ).alias("packed")
        )
        .select(
            F.concat_ws("-", "shard", "number").alias("batch_id"),
            F.col("packed.doc_id").alias("doc_ids"),
            F.array_join("packed.lines", "").alias("body"),
        )
    )


def export_bodies(
    documents: DataFrame, target: ParquetTable, size: int = DOCUMENTS_PER_BODY
) -> None:
    """Write the request bodies to ``target``, overwriting any previous export."""
    bodies = target.stage(pack_bodies(documents, size), rebalance=False)
    target.publish(bodies, removed=target.contents())


def unpack_bodies(bodies: DataFrame) -> DataFrame:
    """Explode request bodies into one row per document, with its action and source lines."""
    lines = F.col("lines")
    documents = F.transform(
        "doc_ids",
        lambda doc_id, i: F.struct(
            doc_id.alias("doc_id"),
            lines[2 * i].alias("action_line"),
            lines[2 * i + 1].alias("source_line"),
        ),
    )
    return bodies.withColumn("lines", F.split("body", "\n")).select(
        F.inline(documents), "batch_id"
    )


def send_documents(
    documents: DataFrame, cluster: SearchCluster, size: int = DOCUMENTS_PER_BODY
) -> DataFrame:
    """Index documents and return those the cluster rejects, with the error in ``refusal``.

    Sending is lazy: evaluating the result sends all documents, at most ``size`` per request.
    Writes are idempotent because ``_id`` is derived from ``doc_id``, so a retried task or replayed
    batch overwrites its earlier writes instead of creating duplicates. A sequence number
    distinguishes documents that share a ``doc_id``.
    """

    def send_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries = batch["entry"].to_pylist()
            responses = []
            for start in range(0, len(entries), size):
                responses += cluster.index(entries[start : start + size])
            errors = pa.array(responses, pa.string())
            result_batch = batch.drop_columns("entry").append_column("refusal", errors)
            yield result_batch.filter(errors.is_valid())

    sequence_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy("document")
    )
    entry = _format_bulk_entry(F.concat_ws(".", "doc_id", sequence_number).alias("_id"))
    outgoing = documents.repartition(cluster.connections, "doc_id").withColumn(
        "entry", entry
    )
    output_template = documents.withColumn("refusal", F.lit(None).cast("string"))
    return outgoing.mapInArrow(send_partition, output_template.schema)


def _format_bulk_entry(*extra_metadata: Column) -> Column:
    """Format a document as an action line followed by its source on a single line."""
    metadata = F.struct(F.col("index_name").alias("_index"), *extra_metadata)
    source = F.regexp_replace("document", r"[\r\n]", " ")
    return F.concat(
        F.to_json(F.struct(metadata.alias("index"))), F.lit("\n"), source, F.lit("\n")
    )
