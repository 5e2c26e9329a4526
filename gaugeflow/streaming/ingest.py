"""The three ingest jobs, and the pipeline that runs them together::

    raw log --normalizer--> readings log --+--lake writer---> lake, by event day
                                           +--index writer--> daily indexes, quarantine

Each job has its own checkpoint, so it can lag, fail and restart independently. The cluster writer
is the equivalent of the index writer for a search cluster.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gaugeflow.messages.documents import INDEX_PREFIX, route_records
from gaugeflow.messages.raw import normalize
from gaugeflow.messages.wire import decode_readings, encode_readings
from gaugeflow.plans.search.bulk import DOCUMENTS_PER_BODY, send_documents
from gaugeflow.schemas import DAY_PARTITION_COLUMNS, LOG_POSITION_COLUMNS
from gaugeflow.sources.lake import CatalogLake, with_day_partition
from gaugeflow.sources.logs import EARLIEST, FolderLog, Log, entry_offset
from gaugeflow.sources.search_cluster import SearchCluster
from gaugeflow.sources.tables import ParquetTable
from gaugeflow.streaming.control import (
    MicroBatch,
    StreamOptions,
    await_all,
    cached,
    start_appends,
    start_foreach_batch,
)

Lake = CatalogLake | ParquetTable

NORMALIZER = "normalizer"
LAKE_WRITER = "lake-writer"
INDEX_WRITER = "index-writer"
CLUSTER_WRITER = "cluster-writer"

# Default trigger intervals. The lake writer commits less often to produce larger files.
TRIGGER_INTERVALS = {
    LAKE_WRITER: "30 seconds",
    INDEX_WRITER: "5 seconds",
    CLUSTER_WRITER: "5 seconds",
}


def start_normalizer(
    spark: SparkSession, raw_log: Log, readings: Log, options: StreamOptions
) -> StreamingQuery:
    """Publish one reading, keyed by device, for every variable of every raw message."""
    normalized_df = normalize(
        options.subscribe(spark, raw_log), keep=[*LOG_POSITION_COLUMNS, "position"]
    )
    with_offsets_df = normalized_df.withColumn("log_offset", entry_offset("position"))
    records_df = encode_readings(with_offsets_df, keep=LOG_POSITION_COLUMNS)
    return options.configure(readings.publisher(records_df)).start()


def start_archiver(
    spark: SparkSession, log: Log, archive: FolderLog, options: StreamOptions
) -> StreamingQuery:
    """Archive a log's records unchanged to a directory, for replay after log retention expires."""
    return options.configure(archive.publisher(options.subscribe(spark, log))).start()


def start_lake_writer(
    spark: SparkSession, readings: Log, lake: Lake, options: StreamOptions
) -> StreamingQuery:
    """Append one row per record to the lake, creating the table if needed.

    Nothing is filtered: malformed records become rows of nulls, and late readings go to their
    event-day partition. Batches are rebalanced by day, so late readings produce one file per day.
    """
    df = with_day_partition(
        decode_readings(options.subscribe(spark, readings), keep=())
    )
    return start_lake_sink(df, lake, options)


def start_lake_sink(
    df: DataFrame, lake: Lake, options: StreamOptions
) -> StreamingQuery:
    """Append a stream of lake rows to a catalog or Parquet lake exactly once."""
    if parquet_table := resolve_parquet_table(df.sparkSession, lake):
        return start_appends(df, options, parquet_table, rebalance=True)
    writer = df.writeStream.format(lake.provider).partitionBy(*DAY_PARTITION_COLUMNS)
    return options.configure(writer).toTable(lake.name)


def resolve_parquet_table(spark: SparkSession, lake: Lake) -> ParquetTable | None:
    """Return the lake's Parquet table, or None if a table format manages its files.

    Creates the catalog table if needed.
    """
    if isinstance(lake, ParquetTable):
        return lake
    lake.ensure(spark)
    return lake.files(spark)


def start_index_writer(
    spark: SparkSession,
    readings: Log,
    indexes: ParquetTable,
    quarantine: ParquetTable,
    options: StreamOptions,
    prefix: str = INDEX_PREFIX,
    flush_size: int | None = None,
) -> StreamingQuery:
    """Write each valid record unchanged to its daily index, and quarantine invalid records.

    Documents are flushed on every trigger, with at most ``flush_size`` per file. Nothing is
    buffered between triggers, so stopping loses no data. Each batch is parsed and staged in one
    pass; rejected records land in the null index partition and are then appended to the quarantine.
    """
    staging_table = indexes.with_columns(
        "log_time timestamp, value binary, reason string"
    )

    def write_batch(batch: MicroBatch) -> None:
        staged = staging_table.stage(
            batch.rows, rebalance=False, rows_per_file=flush_size
        )
        unrouted = staged.only([[None]])
        if unrouted:
            rejected_df = unrouted.read().withColumnRenamed("doc_id", "log_offset")
            batch.append_to(quarantine, rejected_df, rebalance=True)
        indexes.publish(staged.apart_from([[None]]), marks=batch.marks)

    routed_df = route_records(options.subscribe(spark, readings), prefix).drop("key")
    rejected_payload = F.when(F.col("reason").isNotNull(), F.col("value"))
    return start_foreach_batch(
        routed_df.withColumn("value", rejected_payload), options, indexes, write_batch
    )


def start_cluster_writer(
    spark: SparkSession,
    readings: Log,
    cluster: SearchCluster,
    quarantine: ParquetTable,
    options: StreamOptions,
    prefix: str = INDEX_PREFIX,
    flush_size: int = DOCUMENTS_PER_BODY,
) -> StreamingQuery:
    """Send each valid record unchanged to its daily index in a search cluster.

    Invalid records are quarantined. Documents rejected by the cluster are quarantined with its
    error reason. If the cluster is unreachable, the job fails without committing the batch.
    """

    def write_batch(batch: MicroBatch) -> None:
        with cached(batch.rows) as batch_df:
            failed_df = send_documents(
                batch_df.filter(F.col("reason").isNull()), cluster, flush_size
            )
            failed_df = failed_df.withColumn("reason", F.col("refusal")).drop("refusal")
            rejected_df = batch_df.filter(F.col("reason").isNotNull()).unionByName(
                failed_df
            )
            batch.append_to(quarantine, rejected_df, rebalance=True)

    cluster.install_template(prefix)
    routed_df = route_records(options.subscribe(spark, readings), prefix).select(
        *LOG_POSITION_COLUMNS, "value", "reason", "doc_id", "index_name", "document"
    )
    return start_foreach_batch(routed_df, options, quarantine, write_batch)


@dataclass
class IngestPipeline:
    """Starts and stops the three ingest jobs, with checkpoints under ``options.checkpoint``.

    The starting position applies to the raw log only. The writers consume the readings log from the
    earliest offset, so they don't miss records that the normalizer publishes before they start.
    """

    spark: SparkSession
    raw: Log
    readings: Log
    lake: Lake
    indexes: ParquetTable
    quarantine: ParquetTable
    options: StreamOptions
    index_prefix: str = INDEX_PREFIX
    trigger_intervals: Mapping[str, str] = field(default_factory=TRIGGER_INTERVALS.copy)
    queries: dict[str, StreamingQuery] = field(default_factory=dict, init=False)

    def start(self, *jobs: str) -> None:
        """Start the named jobs (all three by default), skipping any that are already running."""
        for job in jobs or (NORMALIZER, LAKE_WRITER, INDEX_WRITER):
            if job not in self.queries or not self.queries[job].isActive:
                self.queries[job] = self._start(job, stop_when_caught_up=False)

    def stop(self) -> None:
        """Stop all jobs, then drain the readings log into the lake and indexes."""
        for query in self.queries.values():
            query.stop()
        self.queries.clear()
        self._drain(LAKE_WRITER, INDEX_WRITER)

    def catch_up(self) -> None:
        """Ingest the raw log's current backlog into the lake and indexes, blocking until done."""
        self._drain(NORMALIZER)
        self._drain(LAKE_WRITER, INDEX_WRITER)

    def _drain(self, *jobs: str) -> None:
        await_all(*(self._start(job, stop_when_caught_up=True) for job in jobs))

    def _start(self, job: str, stop_when_caught_up: bool) -> StreamingQuery:
        options = replace(
            self.options.for_job(job),
            trigger_interval=self.options.trigger_interval
            or self.trigger_intervals.get(job),
            stop_when_caught_up=stop_when_caught_up,
        )
        if job == NORMALIZER:
            return start_normalizer(self.spark, self.raw, self.readings, options)
        options = replace(options, starting_position=EARLIEST)
        if job == LAKE_WRITER:
            return start_lake_writer(self.spark, self.readings, self.lake, options)
        if job == INDEX_WRITER:
            return start_index_writer(
                self.spark,
                self.readings,
                self.indexes,
                self.quarantine,
                options,
                self.index_prefix,
            )
        raise ValueError(f"no ingest job is called {job!r}")
