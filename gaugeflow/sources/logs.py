"""Logs of key/value records, backed by a Kafka topic or a directory of Parquet files.

Both produce ``LOG_RECORD_SCHEMA`` records, so a job runs unchanged on either.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from gaugeflow.schemas import LOG_RECORD_SCHEMA
from gaugeflow.sources.files import Folder
from gaugeflow.sources.tables import COMPRESSION

EARLIEST = "earliest"
LATEST = "latest"

START_FILE = "starting-position.json"
FILE_SINK_LOG = "_spark_metadata"

# Offsets reserve bits for up to 4,096 topic partitions and 4,096 entries per message.
KAFKA_PARTITION_BITS = 12
ENTRY_BITS = 12


@dataclass(frozen=True)
class FolderLog:
    """A log backed by Parquet files. New files must contain later records than existing files."""

    path: str
    max_files_per_trigger: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all records currently in the log as a batch."""
        return spark.read.schema(LOG_RECORD_SCHEMA).parquet(self.path)

    def subscribe(
        self, spark: SparkSession, starting_position: str, checkpoint: str
    ) -> DataFrame:
        """Stream the log. ``starting_position`` applies only to the first run with a checkpoint."""
        reader = spark.readStream.schema(LOG_RECORD_SCHEMA)
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_trigger)
        records = reader.parquet(self._stream_path(spark))
        last_skipped_offset = self._skipped_offset(spark, starting_position, checkpoint)
        if last_skipped_offset is not None:
            records = records.filter(F.col("log_offset") > last_skipped_offset)
        return records

    def publisher(self, records: DataFrame) -> DataStreamWriter:
        """Return an exactly-once writer. Records must already have ``log_offset`` and ``log_time``."""
        Folder(records.sparkSession, self.path).create()
        writer = records.select(*LOG_RECORD_SCHEMA.names).writeStream.format("parquet")
        return writer.options(path=self.path, compression=COMPRESSION)

    def append(self, records: DataFrame) -> None:
        """Append a batch of ``key`` and ``value`` pairs to the log."""
        spark = records.sparkSession
        if Folder(spark, self.path).exists(FILE_SINK_LOG):
            raise ValueError(
                f"a stream writes {self.path}; its readers would not see a batch"
            )
        last_offset = self.end_offset(spark)
        offset = F.monotonically_increasing_id() + (
            0 if last_offset is None else last_offset + 1
        )
        log_records = records.withColumns(
            {"log_offset": offset, "log_time": F.current_timestamp()}
        )
        log_records.select(*LOG_RECORD_SCHEMA.names).write.parquet(
            self.path, "append", compression=COMPRESSION
        )

    def partition(self) -> Column:
        """Return a constant partition id, since offsets are ordered across the whole log."""
        return F.lit(0)

    def end_offset(self, spark: SparkSession) -> int | None:
        """Return the offset of the last record, or None if the log is empty."""
        if not Folder(spark, self.path).exists():
            return None
        return (
            spark.read.schema(LOG_RECORD_SCHEMA)
            .parquet(self.path)
            .agg(F.max("log_offset"))
            .first()[0]
        )

    def _stream_path(self, spark: SparkSession) -> str:
        """Return the source path, as a glob for a single file: Spark only streams directories and globs."""
        if not Folder(spark, self.path).is_file():
            return self.path
        parent, separator, name = self.path.rpartition("/")
        return f"{parent}{separator}{{{name}}}"

    def _skipped_offset(
        self, spark: SparkSession, starting_position: str, checkpoint: str
    ) -> int | None:
        checkpoint_dir = Folder(spark, checkpoint)
        if not checkpoint_dir.exists(START_FILE):
            offset = self.end_offset(spark) if starting_position == LATEST else None
            checkpoint_dir.create_json(START_FILE, {"skip_through": offset})
        return checkpoint_dir.read_json(START_FILE)["skip_through"]


@dataclass(frozen=True)
class KafkaLog:
    """A Kafka topic. ``options`` are passed to Spark's connector, e.g. ``maxOffsetsPerTrigger``."""

    servers: str
    topic: str
    options: Mapping[str, str] = field(default_factory=dict)

    def source_options(self, starting_position: str) -> dict[str, str]:
        return {
            **self._shared_options(),
            "subscribe": self.topic,
            "startingOffsets": starting_position,
        }

    def sink_options(self) -> dict[str, str]:
        return {**self._shared_options(), "topic": self.topic}

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all records currently in the topic as a batch."""
        return from_kafka(
            spark.read.load(format="kafka", **self.source_options(EARLIEST))
        )

    def subscribe(
        self, spark: SparkSession, starting_position: str, checkpoint: str
    ) -> DataFrame:
        """Stream the topic. The connector records its own starting offsets in the checkpoint."""
        return from_kafka(
            spark.readStream.load(
                format="kafka", **self.source_options(starting_position)
            )
        )

    def publisher(self, records: DataFrame) -> DataStreamWriter:
        """Return an at-least-once writer. A retried batch may write duplicates to Kafka."""
        writer = records.select("key", "value").writeStream
        return writer.format("kafka").options(**self.sink_options())

    def append(self, records: DataFrame) -> None:
        """Publish a batch of ``key`` and ``value`` pairs to the topic."""
        records.select("key", "value").write.save(format="kafka", **self.sink_options())

    def partition(self) -> Column:
        """Extract the Kafka partition from ``log_offset``. Offsets are ordered only within a partition."""
        return F.col("log_offset") % 2**KAFKA_PARTITION_BITS

    def _shared_options(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}


Log = FolderLog | KafkaLog


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert Kafka rows to log records with unique offsets that preserve per-partition order."""
    offset = F.shiftleft("offset", KAFKA_PARTITION_BITS) + F.col("partition")
    arrival_time = F.col("timestamp")
    return records.select(
        offset.alias("log_offset"), arrival_time.alias("log_time"), "key", "value"
    )


def entry_offset(position_col: str) -> Column:
    """Derive a unique offset for each entry of a message, deterministic across replays.

    If a message has more entries than ``ENTRY_BITS`` can represent, the excess entries share the
    last offset.
    """
    base_offset = F.try_multiply("log_offset", F.lit(2**ENTRY_BITS))
    overflows = base_offset.isNull() & F.col("log_offset").isNotNull()
    checked_offset = F.when(
        overflows, F.raise_error("log offset too large to subdivide")
    ).otherwise(base_offset)
    return checked_offset + F.least(position_col, F.lit(2**ENTRY_BITS - 1))


def open_log(uri: str) -> Log:
    """Open the log at ``kafka://host:port/topic?option=value`` or ``folder?maxFilesPerTrigger=n``."""
    parts = urlsplit(uri)
    options = dict(parse_qsl(parts.query))
    if parts.scheme == "kafka":
        return KafkaLog(parts.netloc, parts.path.lstrip("/"), options)
    max_files = int(options.pop("maxFilesPerTrigger", 0))
    if options:
        raise ValueError(f"a log in a folder has no option {', '.join(options)}")
    return FolderLog(uri.partition("?")[0], max_files or None)
