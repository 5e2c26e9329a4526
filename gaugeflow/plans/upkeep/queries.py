"""Trial runs of the maintenance jobs on copies of the stores. Each reads back the job's result."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.functions.times import timestamp_literal
from gaugeflow.messages.documents import with_search_fields
from gaugeflow.messages.wire import as_text, encode_readings
from gaugeflow.plans.dates import get_as_of_time, get_lookback_period
from gaugeflow.plans.upkeep import (
    backfill,
    index_repair,
    merging,
    repairs,
    retention,
    rollup,
)
from gaugeflow.sources.deployment import open_fleet
from gaugeflow.sources.fleet import FleetData
from gaugeflow.sources.indexes import index_table
from gaugeflow.sources.lake import lake_table
from gaugeflow.sources.logs import FolderLog
from gaugeflow.sources.quarantine import quarantine_table
from gaugeflow.sources.scratch import new_work_folder
from gaugeflow.sources.tables import ParquetTable


def restore_lake(fleet: FleetData, path: str) -> ParquetTable:
    """Restore the fleet's telemetry to a lake at ``path``, preserving each row's partition."""
    lake = lake_table(fleet.spark, path)
    lake.publish(
        lake.stage(fleet.telemetry(), rebalance=False), removed=lake.contents()
    )
    return lake


def restore_indexes(fleet: FleetData, path: str) -> ParquetTable:
    """Restore the fleet's documents to daily indexes at ``path``."""
    indexes = index_table(fleet.spark, path)
    documents = with_search_fields(fleet.index_docs())
    indexes.publish(
        indexes.stage(documents, rebalance=False), removed=indexes.contents()
    )
    return indexes


def lake_replay_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the readings log into the lake, inserting only missing readings."""
    fleet = open_fleet(spark, data_dir)
    work_dir = new_work_folder(spark, "replay")
    lake = restore_lake(fleet, f"{work_dir}/lake")
    quarantine = quarantine_table(spark, f"{work_dir}/quarantine")
    return merging.replay_missing(lake, fleet.reading_messages(), quarantine)


def lake_corrections_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the log's new and corrected readings into the lake, and return the changes."""
    fleet = open_fleet(spark, data_dir)
    work_dir = new_work_folder(spark, "upsert")
    lake = restore_lake(fleet, f"{work_dir}/lake")
    quarantine = quarantine_table(spark, f"{work_dir}/quarantine")
    return merging.upsert_corrections(lake, fleet.reading_messages(), quarantine)


def raw_backfill_audit_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill an empty lake from the raw log, publishing days with at most 1% suspect rows."""
    work_dir = new_work_folder(spark, "backfill")
    lake = lake_table(spark, f"{work_dir}/lake")
    rejected = backfill.failed_audit_table(spark, f"{work_dir}/held")
    return backfill.backfill(open_fleet(spark, data_dir).raw_messages(), lake, rejected)


def lake_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the lake, deduplicated by series and event time."""
    work_dir = new_work_folder(spark, "deduplicate")
    lake = lake_table(spark, f"{work_dir}/lake")
    null_key_table = lake_table(spark, f"{work_dir}/keyless")
    readings = open_fleet(spark, data_dir).telemetry()
    return repairs.write_deduplicated(
        readings, lake, null_key_table, replacing=lake.contents()
    )


def lake_partition_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move mispartitioned rows to their UTC day partition, and count the moves per partition."""
    lake = restore_lake(open_fleet(spark, data_dir), new_work_folder(spark, "refile"))
    return repairs.repair_partitions(lake)


def lake_retention_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expire the readings older than seven days, and return their hourly archive."""
    work_dir = new_work_folder(spark, "retention")
    lake = restore_lake(open_fleet(spark, data_dir), f"{work_dir}/lake")
    archive = retention.archive_table(spark, f"{work_dir}/archive")
    retention.archive_expired_readings(lake, archive, now=get_as_of_time(spark))
    return retention.read_hourly_archive(archive)


def retired_device_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge retired devices from the lake and indexes, and return the deletion records."""
    fleet = open_fleet(spark, data_dir)
    work_dir = new_work_folder(spark, "purge")
    return retention.purge_retired_devices(
        restore_lake(fleet, f"{work_dir}/lake"),
        restore_indexes(fleet, f"{work_dir}/indexes"),
        fleet.device_settings(),
        retention.deletion_table(spark, f"{work_dir}/deletions"),
    )


def lake_republish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the lake's history to a new readings log to bootstrap a new consumer."""
    log = FolderLog(new_work_folder(spark, "republished"))
    log.append(encode_readings(open_fleet(spark, data_dir).telemetry()))
    return as_text(log.read(spark))


def index_repair_from_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add missing documents and remove duplicates within the three-day index retention period."""
    fleet = open_fleet(spark, data_dir)
    indexes = restore_indexes(fleet, new_work_folder(spark, "index-repair"))
    return index_repair.repair_indexes(
        indexes, fleet.telemetry(), get_lookback_period(spark, 3)
    )


def rollup_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily rollup from the lake, then merge in the readings that have arrived since."""
    fleet = open_fleet(spark, data_dir)
    table = rollup.rollup_table(spark, new_work_folder(spark, "rollup"))
    rollup.build_rollup(fleet.telemetry(), table)
    new_records = fleet.reading_messages().filter(
        F.col("log_time") >= timestamp_literal(get_as_of_time(spark))
    )
    rollup.refresh_rollup(new_records, table)
    return rollup.compute_daily_statistics(table)
