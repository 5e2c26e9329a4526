"""Batch backfill of the lake from raw messages, using the write-audit-publish pattern."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.functions.columns import all_not_null
from gaugeflow.functions.times import (
    DAY,
    MILLISECOND,
    Period,
    floor_time,
    micros,
    micros_between,
)
from gaugeflow.messages.raw import normalize
from gaugeflow.schemas import DAY_PARTITION_COLUMNS, MESSAGE_KEY
from gaugeflow.sources.lake import lake_table, partition_date, with_day_partition
from gaugeflow.sources.scratch import materialize
from gaugeflow.sources.tables import ParquetTable

SUSPECT_COLUMN_DDL = "suspect boolean"


def failed_audit_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the table of days that failed the audit, with suspect readings flagged."""
    return lake_table(spark, path).with_columns(SUSPECT_COLUMN_DDL)


def backfill(
    records: DataFrame,
    lake: ParquetTable,
    rejected: ParquetTable,
    period: Period | None = None,
    max_clock_skew: timedelta = 7 * DAY,
    max_suspect_percent: int = 1,
) -> DataFrame:
    """Stage readings by day and publish the days that are within ``max_suspect_percent``.

    A reading is suspect if its device or event time is null, or its event time is too far from its
    arrival time. Publishing a day overwrites its lake partition, so the records must cover the full
    day; use ``period`` to limit the job to fully covered UTC days. Staged files are published
    without being copied. Returns the audit results, one row per day.
    """
    readings = normalize(records, keep=["log_time"]).withColumn(
        "event_time", floor_time("event_time", MILLISECOND)
    )
    if period is not None:
        readings = readings.filter(period.contains("event_time"))
    within_skew = F.abs(micros_between("log_time", "event_time")) <= micros(
        max_clock_skew
    )
    flagged = readings.withColumn(
        "suspect", ~(all_not_null(*MESSAGE_KEY) & within_skew)
    )
    # The log is ordered by arrival time, so each task holds mostly one day without a shuffle.
    staged = lake.with_columns(SUSPECT_COLUMN_DDL).stage(
        with_day_partition(flagged), rebalance=False
    )

    passes_audit = 100 * F.col("suspect_rows") <= max_suspect_percent * F.col(
        "staged_rows"
    )
    audit = materialize(
        staged.read()
        .groupBy(*DAY_PARTITION_COLUMNS)
        .agg(
            F.count("*").alias("staged_rows"),
            F.count_if("suspect").alias("suspect_rows"),
        )
        .withColumn("published", passes_audit)
    )
    passing = staged.partitions_of(audit.filter("published"))
    failing = staged.apart_from(passing.partitions())
    rejected.rewrite(rejected.contents(staged.partitions()), failing.read())
    lake.publish(passing, removed=lake.contents(passing.partitions()))

    lake_counts = (
        lake.contents(staged.partitions())
        .read()
        .groupBy(*DAY_PARTITION_COLUMNS)
        .count()
    )
    return audit.join(lake_counts, DAY_PARTITION_COLUMNS, "left").select(
        partition_date().alias("event_date"),
        "staged_rows",
        "suspect_rows",
        "published",
        F.coalesce("count", F.lit(0)).alias("visible_rows"),
    )
