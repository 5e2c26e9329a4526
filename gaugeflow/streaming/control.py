"""Helpers for starting streaming queries and writing each micro-batch to a table exactly once."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from gaugeflow.sources.logs import EARLIEST, LATEST, Log
from gaugeflow.sources.tables import COMPRESSION, ParquetTable

SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"


@dataclass(frozen=True)
class StreamOptions:
    """Checkpoint, starting position and trigger settings for a streaming query.

    ``starting_position`` applies only to a new checkpoint; otherwise the job resumes from its
    checkpoint. Without a ``trigger_interval`` such as ``"30 seconds"``, batches run back to back.
    With ``stop_when_caught_up``, the job processes all available records and terminates.
    """

    checkpoint: str
    starting_position: str = LATEST
    trigger_interval: str | None = None
    stop_when_caught_up: bool = False

    def __post_init__(self) -> None:
        if self.starting_position not in (EARLIEST, LATEST):
            raise ValueError(f"starting position must be {EARLIEST!r} or {LATEST!r}")

    @classmethod
    def backlog(cls, checkpoint: str) -> StreamOptions:
        """Return options that read from the earliest offset and stop once caught up."""
        return cls(checkpoint, EARLIEST, stop_when_caught_up=True)

    def for_job(self, job_name: str) -> StreamOptions:
        """Return a copy of these options with a job-specific checkpoint subdirectory."""
        return replace(self, checkpoint=f"{self.checkpoint.rstrip('/')}/{job_name}")

    def subscribe(self, spark: SparkSession, log: Log) -> DataFrame:
        return log.subscribe(spark, self.starting_position, self.checkpoint)

    def configure(self, writer: DataStreamWriter) -> DataStreamWriter:
        writer = writer.option("checkpointLocation", self.checkpoint)
        if self.stop_when_caught_up:
            return writer.trigger(availableNow=True)
        if self.trigger_interval:
            return writer.trigger(processingTime=self.trigger_interval)
        return writer


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch. Spark may replay it after a crash, so tables track it with commit markers."""

    rows: DataFrame
    stream: str
    number: int

    @property
    def marks(self) -> dict[str, int]:
        return {self.stream: self.number}

    def is_new_to(self, table: ParquetTable) -> bool:
        return table.mark(self.stream, -1) < self.number

    def append_to(
        self, table: ParquetTable, rows: DataFrame, rebalance: bool = False
    ) -> None:
        """Append rows idempotently. Rebalance small outputs to avoid one tiny file per task."""
        if self.is_new_to(table):
            table.publish(table.stage(rows, rebalance), marks=self.marks)


def start_foreach_batch(
    rows: DataFrame,
    options: StreamOptions,
    table: ParquetTable,
    process_batch: Callable[[MicroBatch], None],
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``process_batch`` for each micro-batch not yet committed to the table.

    ``process_batch`` must publish the commit markers to ``table`` as its last step. Markers are
    keyed by query ID, which is stable across restarts but changes with a new checkpoint.
    """

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        batch = MicroBatch(
            batch_df, f"stream {query_id or options.checkpoint}", batch_id
        )
        if batch.is_new_to(table):
            process_batch(batch)
        else:
            # Spark's state store commits a batch only if its rows are consumed.
            batch_df.write.save(format="noop", mode="overwrite")

    writer = rows.writeStream.outputMode(output_mode).foreachBatch(handle_batch)
    return _start_with_shuffle_partitions(rows.sparkSession, options.configure(writer))


def start_appends(
    rows: DataFrame,
    options: StreamOptions,
    table: ParquetTable,
    output_mode: str = "append",
    rebalance: bool = False,
) -> StreamingQuery:
    """Append the stream's output to a table exactly once."""

    def append_batch(batch: MicroBatch) -> None:
        batch.append_to(table, batch.rows, rebalance)

    return start_foreach_batch(rows, options, table, append_batch, output_mode)


def start_upserts(
    rows: DataFrame,
    options: StreamOptions,
    table: ParquetTable,
    aggregate: Callable[[DataFrame], DataFrame],
    merge: Callable[[DataFrame], DataFrame],
) -> StreamingQuery:
    """Upsert each micro-batch into a table, rewriting only the affected partitions.

    ``aggregate`` reduces a batch to rows in the table's schema, and ``merge`` combines existing and
    new rows into one row per key.
    """

    def upsert_batch(batch: MicroBatch) -> None:
        with cached(aggregate(batch.rows)) as updates_df:
            affected = table.contents(table.partitions_in(updates_df))
            table.rewrite(
                affected, merge(affected.read().unionByName(updates_df)), batch.marks
            )

    return start_foreach_batch(rows, options, table, upsert_batch)


def start_file_sink(
    rows: DataFrame, options: StreamOptions, path: str
) -> StreamingQuery:
    """Append to a Parquet directory using Spark's built-in exactly-once file sink."""
    writer = rows.writeStream.format("parquet").options(
        path=path, compression=COMPRESSION
    )
    return _start_with_shuffle_partitions(rows.sparkSession, options.configure(writer))


def _start_with_shuffle_partitions(
    spark: SparkSession, writer: DataStreamWriter
) -> StreamingQuery:
    """Start a query, defaulting to one shuffle partition per core.

    The session's value is used instead if it is set explicitly or dynamic allocation is enabled.
    A query keeps its initial settings, and every partition commits its state in every batch.
    Spark's default of 200 is too high for a small cluster and too low for a large one.
    """
    dynamic_allocation = (
        spark.conf.get("spark.dynamicAllocation.enabled", "false").lower() == "true"
    )
    if dynamic_allocation or spark.conf.get(SHUFFLE_PARTITIONS_CONF, None):
        return writer.start()
    spark.conf.set(SHUFFLE_PARTITIONS_CONF, spark.sparkContext.defaultParallelism)
    try:
        return writer.start()
    finally:
        spark.conf.unset(SHUFFLE_PARTITIONS_CONF)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame within the context. Partitions on a lost executor are recomputed."""
    rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield rows
    finally:
        rows.unpersist()


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        running = list(queries)
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()
