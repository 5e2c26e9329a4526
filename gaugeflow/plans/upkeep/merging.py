"""Merge the readings log into the lake by key: replay missing readings and upsert corrections.

A reading's key is its device, variable and event time. The lake is filtered by event time rather
than by partition, because a row may be stored in the wrong day partition.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.functions.numbers import finite_or_null
from gaugeflow.functions.times import build_date_filter
from gaugeflow.messages.wire import decode_readings
from gaugeflow.operators.membership import filter_likely_matches, anti_join_keys
from gaugeflow.readings import has_key
from gaugeflow.schemas import (
    DAY_PARTITION_COLUMNS,
    LOG_POSITION_COLUMNS,
    MESSAGE_KEY,
    READING_COLUMNS,
    READING_KEY,
)
from gaugeflow.sources.lake import with_day_partition
from gaugeflow.sources.quarantine import quarantine_new_records
from gaugeflow.sources.scratch import materialize
from gaugeflow.sources.tables import ParquetTable


def replay_missing(
    lake: ParquetTable, records: DataFrame, quarantine: ParquetTable
) -> DataFrame:
    """Insert the first record for each key missing from the lake, e.g. after a lost checkpoint.

    Append-only. Returns the before, inserted and after row counts for each partition.
    """
    incoming = _decode_keyed_readings(records, quarantine)
    before = lake.contents()
    stored_keys = (
        _prefilter_stored_rows(before.read(), incoming).select(*READING_KEY).distinct()
    )
    earliest = incoming.groupBy(*READING_KEY).agg(
        F.min_by(_value_struct(), "log_offset").alias("first")
    )
    missing = earliest.join(stored_keys, READING_KEY, "left_anti").select(
        *READING_KEY, "first.*"
    )
    inserted = lake.stage(with_day_partition(missing), rebalance=False)
    lake.publish(inserted)

    is_new = F.col("is_new")
    merged = before.read().withColumn("is_new", F.lit(False))
    merged = merged.unionByName(
        inserted.as_published().read().withColumn("is_new", F.lit(True))
    )
    return merged.groupBy(*DAY_PARTITION_COLUMNS).agg(
        F.count_if(~is_new).alias("rows_before"),
        F.count_if(is_new).alias("rows_inserted"),
        F.count("*").alias("rows_after"),
        F.sum(F.when(is_new, finite_or_null("double_val"))).alias("inserted_sum"),
    )


def upsert_corrections(
    lake: ParquetTable, records: DataFrame, quarantine: ParquetTable
) -> DataFrame:
    """Upsert the latest record for each key, replacing all of its stored rows if any differ.

    Only partitions that contain a corrected row are rewritten. Returns the readings written, with
    ``action`` ('inserted' or 'updated') and ``rows_replaced``.
    """
    incoming = _decode_keyed_readings(records, quarantine)
    listing = lake.contents()
    candidates = _prefilter_stored_rows(listing.read(), incoming)
    stored = candidates.groupBy(*READING_KEY).agg(
        F.count("*").alias("copies"),
        F.min(_value_struct()).alias("least"),
        F.max(_value_struct()).alias("greatest"),
        F.collect_set(F.struct(*DAY_PARTITION_COLUMNS)).alias("filed_under"),
    )
    latest = incoming.groupBy(*READING_KEY).agg(
        F.max_by(_value_struct(), "log_offset").alias("winner")
    )
    latest_value = F.col("winner")
    is_new = F.col("copies").isNull()
    changes = materialize(
        latest.join(stored, READING_KEY, "left")
        .filter(
            is_new
            | (F.col("least") != latest_value)
            | (F.col("greatest") != latest_value)
        )
        .select(
            *READING_KEY,
            "winner.*",
            F.when(is_new, "inserted").otherwise("updated").alias("action"),
            F.coalesce("copies", F.lit(0)).alias("rows_replaced"),
            "filed_under",
        )
    )

    updates = changes.filter(F.col("action") == "updated")
    affected = listing.partitions_of(updates.select(F.inline("filed_under")))
    retained = anti_join_keys(affected.read(), updates.select(*READING_KEY))
    lake.amend(affected, retained, added=with_day_partition(changes))
    return changes.select(*READING_COLUMNS, "action", "rows_replaced")


def _value_struct() -> Column:
    return F.struct("string_val", "double_val")


def _prefilter_stored_rows(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Filter out stored rows that cannot match an incoming key, without shuffling the lake."""
    return filter_likely_matches(
        stored.filter(build_date_filter(incoming)), incoming.select(*MESSAGE_KEY)
    )


def _decode_keyed_readings(records: DataFrame, quarantine: ParquetTable) -> DataFrame:
    """Decode the records once, quarantine those with a null key column, and return the rest."""
    decoded = decode_readings(records, keep=[*LOG_POSITION_COLUMNS, "value"])
    decoded = materialize(
        decoded.withColumn("value", F.when(~has_key(), F.col("value")))
    )
    quarantine_new_records(
        quarantine, decoded.filter(~has_key()).withColumn("reason", F.lit("null_key"))
    )
    return decoded.filter(has_key()).drop("value")
