"""Run the streaming jobs over a fleet's full log backlog and read back their output."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.messages.documents import SEARCH_FIELDS
from gaugeflow.messages.wire import as_text, decode_readings
from gaugeflow.plans.quality.stores import compute_daily_store_counts
from gaugeflow.schemas import LOG_POSITION_COLUMNS, READING_COLUMNS
from gaugeflow.sources.deployment import open_fleet
from gaugeflow.sources.indexes import index_table
from gaugeflow.sources.lake import CatalogLake, lake_table
from gaugeflow.sources.logs import FolderLog, Log
from gaugeflow.sources.quarantine import quarantine_table
from gaugeflow.sources.scratch import new_work_folder
from gaugeflow.streaming import followers, ingest
from gaugeflow.streaming.control import StreamOptions, await_all


class BacklogRun:
    """Context for one backlog run: the fleet and a new checkpoint and output directory."""

    def __init__(self, spark: SparkSession, data_dir: str, job: str) -> None:
        self.fleet = open_fleet(spark, data_dir)
        self.folder = new_work_folder(spark, job)
        self.options = StreamOptions.backlog(self.path("checkpoint"))

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def new_catalog_lake(self) -> CatalogLake:
        """Return a catalog lake in a unique namespace, without creating its table."""
        table_name = f"gaugeflow_{uuid.uuid4().hex}.telemetry"
        return CatalogLake(table_name, warehouse=self.path("warehouse"))


def _run_archiver(spark: SparkSession, run: BacklogRun, log: Log) -> DataFrame:
    archive = FolderLog(run.path("archive"))
    await_all(ingest.start_archiver(spark, log, archive, run.options))
    return archive.read(spark).select(
        *LOG_POSITION_COLUMNS,
        F.hex("key").alias("key_hex"),
        F.hex("value").alias("value_hex"),
    )


def raw_stream_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the raw log and return its records with hex-encoded keys and values."""
    run = BacklogRun(spark, data_dir, "raw-archive")
    return _run_archiver(spark, run, run.fleet.raw_log())


def readings_stream_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the readings log and return its records with hex-encoded keys and values."""
    run = BacklogRun(spark, data_dir, "readings-archive")
    return _run_archiver(spark, run, run.fleet.readings_log())


def _read_published_readings(spark: SparkSession, run: BacklogRun) -> DataFrame:
    readings_log = FolderLog(run.path("readings"))
    await_all(
        ingest.start_normalizer(spark, run.fleet.raw_log(), readings_log, run.options)
    )
    return readings_log.read(spark)


def normalize_raw_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the raw log's readings, keyed by device, and decode them as a consumer would."""
    readings = decode_readings(
        _read_published_readings(spark, BacklogRun(spark, data_dir, "normalize")),
        ["key"],
    )
    return readings.select(
        F.col("key").cast("string").alias("message_key"), *READING_COLUMNS
    )


def keyed_stream_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the raw log's readings and return the serialized keys and values as text."""
    return as_text(
        _read_published_readings(spark, BacklogRun(spark, data_dir, "publish"))
    )


def lake_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the readings log to a new catalog table, partitioned by event day."""
    run = BacklogRun(spark, data_dir, "lake-ingest")
    lake = run.new_catalog_lake()
    await_all(
        ingest.start_lake_writer(spark, run.fleet.readings_log(), lake, run.options)
    )
    return lake.read(spark)


def lake_append_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the readings log to a new path-based lake table, not registered in a catalog."""
    run = BacklogRun(spark, data_dir, "lake-append")
    lake = lake_table(spark, run.path("lake"))
    await_all(
        ingest.start_lake_writer(spark, run.fleet.readings_log(), lake, run.options)
    )
    return lake.read()


def _run_index_writer(
    spark: SparkSession, run: BacklogRun
) -> tuple[DataFrame, DataFrame]:
    indexes = index_table(spark, run.path("indexes"))
    quarantine = quarantine_table(spark, run.path("quarantine"))
    log = run.fleet.readings_log()
    await_all(ingest.start_index_writer(spark, log, indexes, quarantine, run.options))
    return indexes.read(), quarantine.read()


def index_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the readings log to daily indexes and return the indexed and rejected records."""
    indexed, quarantined = _run_index_writer(
        spark, BacklogRun(spark, data_dir, "index-ingest")
    )
    accepted = indexed.select(
        F.col("doc_id").alias("log_offset"), "index_name", "document"
    )
    rejected = quarantined.select("log_offset", F.col("reason").alias("reject_reason"))
    return accepted.unionByName(rejected, allowMissingColumns=True)


def index_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the readings log to daily indexes and return the stored search fields."""
    indexed, _ = _run_index_writer(spark, BacklogRun(spark, data_dir, "index-fields"))
    return indexed.select("doc_id", "index_name", *SEARCH_FIELDS)


def raw_to_lake_and_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all three ingest jobs on the raw log and count lake and index rows per series and day."""
    run = BacklogRun(spark, data_dir, "ingest")
    lake = run.new_catalog_lake()
    indexes = index_table(spark, run.path("indexes"))
    ingest.IngestPipeline(
        spark,
        raw=run.fleet.raw_log(),
        readings=FolderLog(run.path("readings")),
        lake=lake,
        indexes=indexes,
        quarantine=quarantine_table(spark, run.path("quarantine")),
        options=run.options,
    ).catch_up()
    return compute_daily_store_counts(lake.read(spark), indexes.read()).drop("readings")


def _run_streaming_view(
    spark: SparkSession, data_dir: str, view_cls: type[followers.Follower]
) -> DataFrame:
    run = BacklogRun(spark, data_dir, view_cls.__name__)
    view = view_cls(run.fleet, run.folder)
    await_all(*view.start(run.options))
    return view.result()


def stream_hourly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly trend for each series."""
    return _run_streaming_view(spark, data_dir, followers.HourlyTrend)


def stream_sliding_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the finalized one-hour windows for each variable, sliding every 15 minutes."""
    return _run_streaming_view(spark, data_dir, followers.SlidingWindows)


def stream_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reading for each series."""
    return _run_streaming_view(spark, data_dir, followers.LatestState)


def stream_heavy_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the devices that sent at least 2% of a day's records."""
    return _run_streaming_view(spark, data_dir, followers.HeavySenders)


def stream_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated readings from the log."""
    return _run_streaming_view(spark, data_dir, followers.DistinctReadings)


def stream_enrich_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log's readings enriched with site, unit and range check result."""
    return _run_streaming_view(spark, data_dir, followers.EnrichedReadings)


def stream_dew_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dew point for each message that has both temperature and humidity."""
    return _run_streaming_view(spark, data_dir, followers.DewPoints)


def stream_range_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts raised and cleared as series leave and re-enter their normal range."""
    return _run_streaming_view(spark, data_dir, followers.RangeAlerts)


def stream_baseline_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log's readings that deviate from their series' historical baseline in the lake."""
    return _run_streaming_view(spark, data_dir, followers.BaselineAlerts)


def stream_adaptive_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the log's measurements with models initialized from the lake and updated online."""
    return _run_streaming_view(spark, data_dir, followers.AdaptiveScores)


def stream_silence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open and resolved alerts for devices that were inactive for three hours."""
    return _run_streaming_view(spark, data_dir, followers.SilenceAlerts)


def stream_device_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's sessions, split at gaps longer than three hours."""
    return _run_streaming_view(spark, data_dir, followers.Sessions)
