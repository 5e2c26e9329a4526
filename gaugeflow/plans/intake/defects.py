"""Quarantine and recovery of raw messages that normalization drops or leaves incomplete."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.messages.raw import parse_messages, extract_readings, variable_count
from gaugeflow.schemas import LOG_POSITION_COLUMNS
from gaugeflow.sources.lake import lake_table, with_day_partition
from gaugeflow.sources.quarantine import quarantine_new_records
from gaugeflow.sources.tables import ParquetTable


def find_malformed_messages(records: DataFrame) -> DataFrame:
    """Return invalid records with their original ``value`` and the first failed check as ``reason``."""
    reason = (
        F.when(F.col("value").isNull() | (F.octet_length("value") == 0), "empty")
        .when(F.col("entries").isNull(), "malformed")
        .when(variable_count() == 0, "no_variables")
        .when(F.col("device_id").isNull(), "no_device")
        .when(F.col("time_text").isNull(), "no_time")
        .when(F.col("event_time").isNull(), "bad_time")
    )
    classified_records = parse_messages(records).select(
        *LOG_POSITION_COLUMNS, "value", reason.alias("reason")
    )
    return classified_records.filter(F.col("reason").isNotNull())


def quarantine_dead_letters(records: DataFrame, quarantine: ParquetTable) -> None:
    """Quarantine invalid records for diagnosis and replay, since the normalizer drops them silently."""
    quarantine_new_records(quarantine, find_malformed_messages(records))


def describe_dead_letters(dead_letters: DataFrame) -> DataFrame:
    """Return each quarantined record's failure reason, device ID (if available) and payload size."""
    payload_bytes = F.coalesce(F.octet_length("value"), F.lit(0)).cast("long")
    return parse_messages(dead_letters).select(
        *LOG_POSITION_COLUMNS,
        "reason",
        "device_id",
        payload_bytes.alias("payload_bytes")
    )


def repair_timestamps(records: DataFrame) -> DataFrame:
    """Recover readings from messages that have a device ID but no parseable timestamp.

    Parse 10-digit values as epoch seconds and 13-digit values as epoch milliseconds; otherwise fall
    back to the arrival time. ``time_source`` records which was used.
    """
    missing_event_time = parse_messages(records).filter(
        F.col("device_id").isNotNull() & F.col("event_time").isNull()
    )
    time_text = F.col("time_text")
    is_epoch_seconds = time_text.rlike(r"^\d{10}\z")
    is_epoch_millis = time_text.rlike(r"^\d{13}\z")
    repaired = missing_event_time.withColumns(
        {
            "event_time": F.when(
                is_epoch_seconds, F.timestamp_seconds(time_text.try_cast("long"))
            )
            .when(is_epoch_millis, F.timestamp_millis(time_text.try_cast("long")))
            .otherwise(F.col("log_time")),
            "time_source": F.when(is_epoch_seconds, "epoch_seconds")
            .when(is_epoch_millis, "epoch_millis")
            .otherwise("arrival"),
        }
    )
    return extract_readings(repaired, keep=["log_offset", "time_source"])


def recovered_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return a table with the lake layout plus ``log_offset`` and ``time_source`` lineage columns."""
    return lake_table(spark, path).with_columns("log_offset bigint, time_source string")


def recover_readings(records: DataFrame, target_table: ParquetTable) -> None:
    """Overwrite the target table with repaired readings, partitioned by their repaired event date."""
    target_table.overwrite(with_day_partition(repair_timestamps(records)))
