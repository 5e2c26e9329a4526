"""Commands for the streaming jobs."""

from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql.streaming import StreamingQuery

from gaugeflow.cli.commands import (
    Commands,
    add_cluster_options,
    add_lake_locations,
    add_optional_locations,
    add_prefix_option,
    deployment,
    search_cluster,
    session,
)
from gaugeflow.cli.serving import (
    PeriodicTask,
    add_stream_options,
    serve,
    stream_options,
    wait_for_signal,
)
from gaugeflow.plans.search.bulk import DOCUMENTS_PER_BODY
from gaugeflow.plans.upkeep.compaction import (
    INDEX_SORT_COLUMNS,
    LAKE_SORT_COLUMNS,
    compact,
)
from gaugeflow.sources.indexes import DOCUMENTS_PER_FILE, index_table
from gaugeflow.sources.lake import CatalogLake, lake_table
from gaugeflow.sources.logs import FolderLog, open_log
from gaugeflow.sources.quarantine import quarantine_table
from gaugeflow.sources.tables import ParquetTable
from gaugeflow.streaming import ingest
from gaugeflow.streaming.control import StreamOptions
from gaugeflow.streaming.followers import STREAMING_VIEWS
from gaugeflow.streaming.ingest import (
    CLUSTER_WRITER,
    INDEX_WRITER,
    LAKE_WRITER,
    NORMALIZER,
)


def add_commands(commands: Commands) -> None:
    command = commands.add(
        "ingest", run_pipeline, "raw", "readings", "indexes", "quarantine"
    )
    _add_lake_options(command)
    _add_index_options(command, DOCUMENTS_PER_FILE)
    _add_compaction_option(command)
    add_stream_options(command)

    add_stream_options(commands.add(NORMALIZER, normalize, "raw", "readings"))

    command = commands.add(LAKE_WRITER, write_lake, "readings")
    _add_lake_options(command)
    _add_compaction_option(command)
    add_stream_options(command, ingest.TRIGGER_INTERVALS[LAKE_WRITER])

    command = commands.add(
        INDEX_WRITER, write_indexes, "readings", "indexes", "quarantine"
    )
    _add_index_options(command, DOCUMENTS_PER_FILE)
    _add_compaction_option(command)
    add_stream_options(command, ingest.TRIGGER_INTERVALS[INDEX_WRITER])

    command = commands.add(
        CLUSTER_WRITER, write_cluster, "readings", "cluster", "rejected"
    )
    add_cluster_options(command)
    _add_index_options(command, DOCUMENTS_PER_BODY)
    add_stream_options(command, ingest.TRIGGER_INTERVALS[CLUSTER_WRITER])

    add_stream_options(commands.add("archiver", archive_raw_log, "raw", "archive"))

    command = commands.add("follow", follow, "outputs")
    command.add_argument("job", choices=STREAMING_VIEWS)
    add_optional_locations(
        add_lake_locations(command), "raw", "readings", "settings", "ranges"
    )
    add_stream_options(command)


def run_pipeline(arguments: Namespace) -> None:
    """Run the normalizer, the lake writer and the index writer together."""
    spark = session()
    pipeline = ingest.IngestPipeline(
        spark,
        raw=open_log(arguments.raw),
        readings=open_log(arguments.readings),
        lake=_open_lake(arguments),
        indexes=index_table(spark, arguments.indexes, arguments.flush_size),
        quarantine=quarantine_table(spark, arguments.quarantine),
        options=stream_options(arguments),
        index_prefix=arguments.prefix,
    )
    if arguments.until_caught_up:
        pipeline.catch_up()
        return
    tasks = _build_compaction_tasks(arguments, pipeline.lake, LAKE_SORT_COLUMNS)
    tasks += _build_compaction_tasks(arguments, pipeline.indexes, INDEX_SORT_COLUMNS)
    pipeline.start()
    wait_for_signal(pipeline.queries.values(), tasks)
    pipeline.stop()


def normalize(arguments: Namespace) -> None:
    """Normalize raw messages into readings."""
    raw_log = open_log(arguments.raw)
    readings_log = open_log(arguments.readings)

    def start(options: StreamOptions) -> list[StreamingQuery]:
        return [ingest.start_normalizer(session(), raw_log, readings_log, options)]

    serve(start, stream_options(arguments, NORMALIZER))


def write_lake(arguments: Namespace) -> None:
    """Append readings to the lake."""
    readings_log = open_log(arguments.readings)
    lake = _open_lake(arguments)

    def start(options: StreamOptions) -> list[StreamingQuery]:
        return [ingest.start_lake_writer(session(), readings_log, lake, options)]

    serve(
        start,
        stream_options(arguments, LAKE_WRITER),
        _build_compaction_tasks(arguments, lake, LAKE_SORT_COLUMNS),
    )


def write_indexes(arguments: Namespace) -> None:
    """Write readings to the daily indexes."""
    spark = session()
    readings_log = open_log(arguments.readings)
    indexes = index_table(spark, arguments.indexes)
    sinks = indexes, quarantine_table(spark, arguments.quarantine)
    writer_options = {"prefix": arguments.prefix, "flush_size": arguments.flush_size}

    def start(options: StreamOptions) -> list[StreamingQuery]:
        return [
            ingest.start_index_writer(
                spark, readings_log, *sinks, options, **writer_options
            )
        ]

    tasks = _build_compaction_tasks(arguments, indexes, INDEX_SORT_COLUMNS)
    serve(start, stream_options(arguments, INDEX_WRITER), tasks)


def write_cluster(arguments: Namespace) -> None:
    """Send readings to the daily indexes of a search cluster."""
    spark = session()
    readings_log = open_log(arguments.readings)
    sinks = search_cluster(arguments), quarantine_table(spark, arguments.rejected)
    writer_options = {"prefix": arguments.prefix, "flush_size": arguments.flush_size}

    def start(options: StreamOptions) -> list[StreamingQuery]:
        return [
            ingest.start_cluster_writer(
                spark, readings_log, *sinks, options, **writer_options
            )
        ]

    serve(start, stream_options(arguments, CLUSTER_WRITER))


def archive_raw_log(arguments: Namespace) -> None:
    """Archive the raw log to a directory to allow backfills beyond the log's retention period."""
    raw_log = open_log(arguments.raw)
    archive = FolderLog(arguments.archive)

    def start(options: StreamOptions) -> list[StreamingQuery]:
        return [ingest.start_archiver(session(), raw_log, archive, options)]

    serve(start, stream_options(arguments, "archiver"))


def follow(arguments: Namespace) -> None:
    """Maintain a streaming view of a log: a summary, a derived stream or an alerts table."""
    job = arguments.job
    view = STREAMING_VIEWS[job](deployment(arguments), f"{arguments.outputs}/{job}")
    serve(view.start, stream_options(arguments, job))


def _add_lake_options(command: ArgumentParser) -> None:
    add_lake_locations(command)
    command.add_argument(
        "--provider", default="parquet", help="format of a new catalog table"
    )
    command.add_argument(
        "--property", nargs=2, action="append", default=[], metavar=("KEY", "VALUE")
    )


def _add_index_options(command: ArgumentParser, flush_size: int) -> None:
    add_prefix_option(command)
    command.add_argument(
        "--flush-size", type=int, default=flush_size, help="in documents"
    )


def _add_compaction_option(command: ArgumentParser) -> None:
    command.add_argument("--compact-every", type=float, metavar="MINUTES")


def _build_compaction_tasks(
    arguments: Namespace, sink: ParquetTable | CatalogLake, order: Sequence[str]
) -> list[PeriodicTask]:
    """Build compaction tasks that run in the writer, so it can also delete its own small files."""
    if arguments.compact_every is None:
        return []
    table = ingest.resolve_parquet_table(session(), sink)
    if table is None:
        raise SystemExit(
            "--compact-every needs a Parquet table; use the table format's own upkeep"
        )
    return [PeriodicTask(lambda: compact(table, order), arguments.compact_every)]


def _open_lake(arguments: Namespace) -> ingest.Lake:
    locations = deployment(arguments).locations
    if locations.table:
        properties = dict(arguments.property)
        return CatalogLake(
            locations.table, arguments.provider, arguments.warehouse, properties
        )
    return lake_table(session(), locations.require("lake"))
