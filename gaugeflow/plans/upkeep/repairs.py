"""Lake repair jobs: deduplicate by key and move rows to the correct day partition."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.functions.numbers import is_finite
from gaugeflow.functions.times import Period
from gaugeflow.operators.tallies import combine_counts
from gaugeflow.readings import has_key
from gaugeflow.schemas import DAY_PARTITION_COLUMNS, READING_COLUMNS, READING_KEY
from gaugeflow.sources.lake import day_partition, with_day_partition
from gaugeflow.sources.scratch import materialize
from gaugeflow.sources.tables import FileListing, ParquetTable


def deduplicate_by_key(readings: DataFrame) -> DataFrame:
    """Return one row per key, with a ``copies`` count and a ``conflicting`` flag.

    Conflicts are resolved by preferring finite numbers, then the largest number, then the
    lexicographically greatest string.
    """
    sort_key = F.struct(
        is_finite("double_val").alias("finite"), "double_val", "string_val"
    )
    conflicting = (F.col("best") != F.col("worst")).alias("conflicting")
    return (
        readings.filter(has_key())
        .groupBy(*READING_KEY)
        .agg(
            F.max(sort_key).alias("best"),
            F.min(sort_key).alias("worst"),
            F.count("*").alias("copies"),
        )
        .select(*READING_KEY, "best.*", "copies", conflicting)
        .select(*READING_COLUMNS, "copies", "conflicting")
    )


def write_deduplicated(
    readings: DataFrame,
    lake: ParquetTable,
    null_key_table: ParquetTable,
    replacing: FileListing,
) -> DataFrame:
    """Replace the files in ``replacing`` with the deduplicated readings, and read back the result.

    Rows with a null key column are written to ``null_key_table`` first. The output files store
    ``copies`` and ``conflicting`` in addition to the lake's columns.
    """
    audited = lake.with_columns("copies bigint, conflicting boolean")
    deduplicated = audited.stage(with_day_partition(deduplicate_by_key(readings)))
    quarantined = null_key_table.stage(readings.filter(~has_key()))
    lake.publish(quarantined, deduplicated, removed=replacing)
    return deduplicated.as_published().read().drop(*DAY_PARTITION_COLUMNS)


def deduplicate(lake: ParquetTable, null_key_table: ParquetTable) -> DataFrame:
    """Remove redelivered duplicates from the lake and resolve conflicting values."""
    listing = lake.contents()
    return write_deduplicated(listing.read(), lake, null_key_table, listing)


def deduplicate_period(lake: ParquetTable, period: Period) -> None:
    """Deduplicate only the readings in ``period``, so that a daily run shuffles one day of data.

    Readings are selected by event time, regardless of partition. All other rows are preserved,
    including those with a null key column.
    """
    listing = lake.contents()
    in_scope = has_key() & period.contains("event_time")
    affected = listing.partitions_of(listing.read().filter(in_scope))
    deduplicated = with_day_partition(
        deduplicate_by_key(affected.read().filter(in_scope))
    )
    lake.amend(affected, affected.read().filter(~in_scope), added=deduplicated)


def repair_partitions(lake: ParquetTable) -> DataFrame:
    """Move mispartitioned rows to the partition for their UTC event date.

    Only partitions that lose rows are rewritten. Returns the before, moved-out, moved-in and after
    row counts for each partition.
    """
    listing = lake.contents()
    expected = F.struct(
        *(column.alias(name) for name, column in day_partition().items())
    )
    actual = F.struct(*DAY_PARTITION_COLUMNS)
    partition_counts = materialize(
        listing.read().groupBy(*DAY_PARTITION_COLUMNS, expected.alias("right")).count()
    )
    moves = partition_counts.filter(actual != F.col("right"))
    affected = listing.partitions_of(moves)
    corrected = with_day_partition(affected.read().filter(actual != expected))
    rebalanced = corrected.hint("rebalance", *DAY_PARTITION_COLUMNS)
    lake.amend(affected, affected.read().filter(actual == expected), added=rebalanced)

    counts = {
        "rows_before": partition_counts,
        "moved_out": moves,
        "moved_in": moves.select("right.*", "count"),
        "rows_after": lake.read().groupBy(*DAY_PARTITION_COLUMNS).count(),
    }
    return combine_counts(counts, DAY_PARTITION_COLUMNS)
