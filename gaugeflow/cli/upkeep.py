"""Maintenance commands that modify stored data."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from datetime import UTC, date, datetime

from gaugeflow.cli.commands import (
    PREVIEW_ROWS,
    Commands,
    add_cluster_options,
    add_lake_locations,
    add_optional_locations,
    add_prefix_option,
    deployment,
    search_cluster,
    session,
)
from gaugeflow.functions.times import HOUR, Period
from gaugeflow.messages.wire import encode_readings
from gaugeflow.plans.search import bulk, hits
from gaugeflow.plans.upkeep import (
    backfill,
    compaction,
    index_repair,
    merging,
    repairs,
    retention,
)
from gaugeflow.sources.files import Folder
from gaugeflow.sources.indexes import index_table
from gaugeflow.sources.lake import lake_table
from gaugeflow.sources.logs import open_log
from gaugeflow.sources.quarantine import quarantine_table
from gaugeflow.sources.tables import ParquetTable, find_stale_folders

MEBIBYTE = 1024**2


def add_commands(commands: Commands) -> None:
    def add_lake_command(
        name: str, handler: Callable[[Namespace], None], *locations: str
    ) -> ArgumentParser:
        return add_lake_locations(commands.add(name, handler, *locations))

    command = add_lake_command("compact", compact_lake)
    command.add_argument(
        "--days", nargs="+", type=date.fromisoformat, help="default: all"
    )
    target_mib = compaction.COMPACTED_FILE_BYTES // MEBIBYTE
    command.add_argument("--target-mib", type=int, default=target_mib)
    commands.add("compact-indexes", compact_indexes, "indexes")

    command = add_lake_command("expire", expire, "archive")
    command.add_argument(
        "--retention-hours", type=int, default=retention.RETENTION // HOUR
    )
    command.add_argument(
        "--now", type=datetime.fromisoformat, default=datetime.now(UTC)
    )
    command = commands.add("expire-indexes", expire_indexes, "indexes")
    command.add_argument("--before", type=date.fromisoformat, required=True)
    add_prefix_option(command)
    add_lake_command("purge", purge, "indexes", "settings", "deletions")
    add_optional_locations(
        add_lake_command("unused", list_unused), "indexes", "outputs"
    )

    add_lake_command("refile", refile)
    add_lake_command("deduplicate", deduplicate, "keyless")
    _add_day_options(add_lake_command("deduplicate-days", deduplicate_days))
    command = add_lake_command("repair-indexes", repair_indexes, "indexes")
    _add_day_options(command)
    add_prefix_option(command)

    command = add_lake_command("merge", merge, "readings", "quarantine")
    command.add_argument(
        "--corrections", action="store_true", help="let a key's last record win"
    )
    _add_day_options(add_lake_command("backfill", fill_from_raw, "raw", "held"))
    add_lake_command("republish", republish, "readings")
    command = commands.add("load-cluster", load_cluster, "indexes", "cluster")
    command.add_argument("--pattern", default="*", help="of the index names")
    add_cluster_options(command)


def compact_lake(arguments: Namespace) -> None:
    """Compact small files in the lake."""
    lake = _open_lake(arguments)
    compaction.compact_days(lake, arguments.days, arguments.target_mib * MEBIBYTE)


def compact_indexes(arguments: Namespace) -> None:
    """Compact small index files, sorting rows for searches by variable and time."""
    indexes = index_table(session(), arguments.indexes)
    compaction.compact(indexes, compaction.INDEX_SORT_COLUMNS)


def expire(arguments: Namespace) -> None:
    """Archive and remove readings older than the retention period."""
    lake = _open_lake(arguments)
    archive = retention.archive_table(session(), arguments.archive)
    retention.archive_expired_readings(
        lake, archive, arguments.now, arguments.retention_hours * HOUR
    )


def expire_indexes(arguments: Namespace) -> None:
    """Drop daily indexes before a cutoff date and print their names."""
    indexes = index_table(session(), arguments.indexes)
    for name in retention.expire_indexes(indexes, arguments.before, arguments.prefix):
        print(name)


def purge(arguments: Namespace) -> None:
    """Remove retired devices from the lake and the indexes."""
    spark = session()
    retention.purge_retired_devices(
        _open_lake(arguments),
        index_table(spark, arguments.indexes),
        spark.read.parquet(arguments.settings),
        retention.deletion_table(spark, arguments.deletions),
    ).show(PREVIEW_ROWS)


def list_unused(arguments: Namespace) -> None:
    """List table and streaming view directories that contain superseded or orphaned files."""
    table_paths = [
        _open_lake(arguments).path if arguments.table else arguments.lake,
        arguments.indexes,
    ]
    if arguments.outputs:
        output_dir = Folder(session(), arguments.outputs)
        table_paths += [
            f"{output_dir.path}/{name}" for name in output_dir.matching("*/*")
        ]
    for table_path in filter(None, table_paths):
        for stale_dir in find_stale_folders(session(), table_path):
            print(stale_dir)


def refile(arguments: Namespace) -> None:
    """Move incorrectly partitioned rows to their UTC date partition."""
    repairs.repair_partitions(_open_lake(arguments)).show(PREVIEW_ROWS)


def deduplicate(arguments: Namespace) -> None:
    """Deduplicate the lake by series and timestamp."""
    repairs.deduplicate(_open_lake(arguments), lake_table(session(), arguments.keyless))


def deduplicate_days(arguments: Namespace) -> None:
    """Deduplicate by series and timestamp within a UTC date range."""
    repairs.deduplicate_period(_open_lake(arguments), _get_date_range(arguments))


def repair_indexes(arguments: Namespace) -> None:
    """Reconcile the indexes with the lake, adding missing documents and removing duplicates."""
    diff_df = index_repair.repair_indexes(
        index_table(session(), arguments.indexes),
        _open_lake(arguments).read(),
        _get_date_range(arguments),
        arguments.prefix,
    )
    diff_df.groupBy("action").count().show()


def merge(arguments: Namespace) -> None:
    """Insert missing readings from the log into the lake, and optionally upsert corrections."""
    spark = session()
    merge_fn = (
        merging.upsert_corrections if arguments.corrections else merging.replay_missing
    )
    lake = _open_lake(arguments)
    records_df = open_log(arguments.readings).read(spark)
    merge_fn(lake, records_df, quarantine_table(spark, arguments.quarantine)).show(
        PREVIEW_ROWS
    )


def fill_from_raw(arguments: Namespace) -> None:
    """Backfill daily lake partitions from raw messages, publishing those that pass the audit."""
    spark = session()
    lake = _open_lake(arguments)
    failed_audit_table = backfill.failed_audit_table(spark, arguments.held)
    raw_df = open_log(arguments.raw).read(spark)
    backfill.backfill(
        raw_df, lake, failed_audit_table, _get_date_range(arguments)
    ).show(PREVIEW_ROWS)


def republish(arguments: Namespace) -> None:
    """Republish the lake's rows to a readings log to bootstrap a new consumer."""
    readings_df = _open_lake(arguments).read()
    open_log(arguments.readings).append(encode_readings(readings_df))


def load_cluster(arguments: Namespace) -> None:
    """Bulk load stored indexes into a search cluster and count rejected documents."""
    cluster = search_cluster(arguments)
    cluster.install_template(arguments.prefix)
    docs_df = hits.in_indexes(
        index_table(session(), arguments.indexes).read(), arguments.pattern
    )
    rejected_df = bulk.send_documents(
        docs_df.select("doc_id", "index_name", "document"), cluster
    )
    rejected_df.groupBy("refusal").count().show(truncate=False)


def _open_lake(arguments: Namespace) -> ParquetTable:
    return deployment(arguments).lake()


def _add_day_options(command: ArgumentParser) -> None:
    command.add_argument("--first-day", type=date.fromisoformat, required=True)
    command.add_argument("--last-day", type=date.fromisoformat, required=True)


def _get_date_range(arguments: Namespace) -> Period:
    return Period.of_days(arguments.first_day, arguments.last_day)
