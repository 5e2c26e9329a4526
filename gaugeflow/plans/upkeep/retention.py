"""Retention jobs: downsample expired readings, drop old indexes and purge retired devices."""

import re
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.functions.numbers import finite_or_null
from gaugeflow.functions.times import DAY, HOUR, floor_time, timestamp_literal, utc_date
from gaugeflow.messages.documents import INDEX_PREFIX
from gaugeflow.operators.sizing import broadcast_if_small
from gaugeflow.operators.tallies import combine_counts
from gaugeflow.readings import (
    final_summary_columns,
    get_latest_settings,
    merge_summary_aggregates,
    partial_summary_aggregates,
)
from gaugeflow.schemas import DEVICE_KEY, SERIES_KEY
from gaugeflow.sources.scratch import materialize
from gaugeflow.sources.tables import FileListing, ParquetTable

RETENTION = 7 * DAY

SERIES_HOUR_KEY = [*SERIES_KEY, "hour_start"]
ARCHIVE_SCHEMA = (
    "device_id string, variable_id string, hour_start timestamp, row_count bigint, "
    "readings bigint, min_value double, max_value double, value_sum double, "
    "last struct<event_time: timestamp, string_val: string>, event_date date"
)
DELETION_RECORD_SCHEMA = (
    "device_id string, retired_at timestamp, lake_rows_deleted bigint, "
    "index_docs_deleted bigint, rows_left bigint"
)


def archive_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the table of hourly summaries of expired rows. Read with ``read_hourly_archive``."""
    return ParquetTable(spark, path, ARCHIVE_SCHEMA, ["event_date"])


def archive_expired_readings(
    lake: ParquetTable,
    archive: ParquetTable,
    now: datetime,
    retention: timedelta = RETENTION,
) -> None:
    """Archive rows older than ``retention`` as hourly summaries, then remove them from the lake.

    Rows expire by event time, regardless of partition. Rows with a null event time never expire.
    """
    listing = lake.contents()
    is_expired = F.col("event_time") < timestamp_literal(now - retention)
    expired = listing.read().filter(is_expired)
    affected = listing.partitions_of(expired)
    if not affected:
        return
    timestamped_text = F.when(
        F.col("string_val").isNotNull(), F.struct("event_time", "string_val")
    )
    summaries = (
        expired.withColumn("hour_start", floor_time("event_time", HOUR))
        .groupBy(*SERIES_HOUR_KEY)
        .agg(
            F.count("*").alias("row_count"),
            *partial_summary_aggregates(finite_or_null("double_val")),
            F.max(timestamped_text).alias("last"),
        )
        .withColumn("event_date", utc_date("hour_start"))
    )
    archived = archive.stage(summaries)
    retained = affected.read().filter(F.col("event_time").isNull() | ~is_expired)
    lake.publish(archived, lake.stage(retained, rebalance=False), removed=affected)


def read_hourly_archive(archive: ParquetTable) -> DataFrame:
    """Return one row per series and hour, merging in late-arriving data archived by later runs."""
    return (
        archive.read()
        .groupBy(*SERIES_HOUR_KEY)
        .agg(
            F.sum("row_count").alias("row_count"),
            *merge_summary_aggregates(),
            F.max("last").alias("last"),
        )
        .withColumn("last_text", F.col("last.string_val"))
        .select(*SERIES_HOUR_KEY, "row_count", *final_summary_columns(), "last_text")
    )


def expire_indexes(
    indexes: ParquetTable, before: date, prefix: str = INDEX_PREFIX
) -> list[str]:
    """Drop daily indexes older than ``before`` without reading them, and return their names."""
    listing = indexes.contents()
    cutoff_name = f"{prefix}-{before:%Y_%m_%d}"
    is_daily = re.compile(rf"{re.escape(prefix)}-\d{{4}}_\d\d_\d\d").fullmatch
    names = (name for (name,) in listing.partitions() if name and is_daily(name))
    expired = sorted(name for name in names if name < cutoff_name)
    if expired:
        indexes.publish(removed=listing.only([name] for name in expired))
    return expired


def deletion_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the deletion audit table, with one row per purge and retired device.

    ``rows_left`` is null if the purge did not finish.
    """
    return ParquetTable(spark, path, DELETION_RECORD_SCHEMA)


def purge_retired_devices(
    lake: ParquetTable,
    indexes: ParquetTable,
    settings: DataFrame,
    deletions: ParquetTable,
) -> DataFrame:
    """Purge devices disabled by their latest setting from both stores; return the deletion records.

    The records are written before anything is deleted, then finalized with a count of remaining
    rows. At that point no file in either store contains a retired ID. Files written by an earlier
    run remain in the stores' ``.replaced`` folders, which the owner must delete for full erasure.
    """
    disabled = get_latest_settings(settings, "enabled").filter(~F.col("enabled"))
    retired = materialize(
        disabled.select(*DEVICE_KEY, F.col("valid_from").alias("retired_at"))
    )
    retired_ids = broadcast_if_small(retired.select(*DEVICE_KEY))
    zero_counts = retired.select(*DEVICE_KEY, F.lit(0).alias("count"))

    def count_retired_rows(listing: FileListing) -> DataFrame:
        counts = (
            listing.read().groupBy(*DEVICE_KEY, *listing.table.partition_by).count()
        )
        return counts.join(retired_ids, DEVICE_KEY, "left_semi")

    stores = {
        "lake_rows_deleted": lake.contents(),
        "index_docs_deleted": indexes.contents(),
    }
    delete_counts = {
        name: materialize(count_retired_rows(listing))
        for name, listing in stores.items()
    }
    planned = retired.join(
        combine_counts({**delete_counts, "listed": zero_counts}, DEVICE_KEY), DEVICE_KEY
    )
    pending = deletions.stage(planned.withColumn("rows_left", F.lit(None)))
    deletions.publish(pending)

    for name, listing in stores.items():
        affected = listing.partitions_of(delete_counts[name])
        listing.table.amend(
            affected, affected.read().join(retired_ids, DEVICE_KEY, "left_anti")
        )

    remaining = {
        "lake": count_retired_rows(lake.contents()),
        "index": count_retired_rows(indexes.contents()),
    }
    remaining_counts = combine_counts({**remaining, "listed": zero_counts}, DEVICE_KEY)
    audit = planned.join(remaining_counts, DEVICE_KEY)
    completed = deletions.stage(
        audit.withColumn("rows_left", F.col("lake") + F.col("index"))
    )
    deletions.publish(completed, removed=pending.as_published())
    return completed.as_published().read()
