"""Diagnostic queries that run each parsing step separately over a fleet's logs.

Use them to trace a record through each stage by its ``log_offset``, and debug why a reading is
missing from a store or has unexpected values.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.functions import json_text
from gaugeflow.messages import documents, raw, wire
from gaugeflow.sources.deployment import open_fleet
from gaugeflow.sources.lake import with_day_partition


def payload_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each raw record's payload bytes as text."""
    records = open_fleet(spark, data_dir).raw_messages()
    return records.select(
        "log_offset", json_text.payload_text("value").alias("payload")
    )


def parse_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each raw record is a JSON object, with its original id and timestamp."""
    messages = raw.parse_messages(open_fleet(spark, data_dir).raw_messages())
    is_object = F.col("entries").isNotNull().alias("is_object")
    return messages.select("log_offset", is_object, "device_id", "time_text")


def parse_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw record's original timestamp string and parsed event time."""
    messages = raw.parse_messages(open_fleet(spark, data_dir).raw_messages())
    return messages.select("log_offset", "time_text", "event_time")


def parse_variable_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all entries of each message as JSON, with their values as strings."""
    messages = raw.parse_messages(open_fleet(spark, data_dir).raw_messages()).dropna(
        subset="entries"
    )
    entry_count = F.size("entries").alias("entry_count")
    return messages.select(
        "log_offset", entry_count, F.to_json("entries").alias("entries")
    )


def unpivot_variables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per top-level entry of each message, including the id and timestamp."""
    entries = raw.unpivot_entries(
        raw.parse_messages(open_fleet(spark, data_dir).raw_messages())
    )
    return entries.select("log_offset", "position", "variable_id", "string_val")


def drop_reserved_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the variable entries, excluding ``device_id`` and ``timestamp``."""
    return unpivot_variables(spark, data_dir).filter(raw.is_variable("variable_id"))


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each variable's string value and parsed numeric value."""
    readings = raw.normalize(
        open_fleet(spark, data_dir).raw_messages(), keep=["log_offset"]
    )
    return readings.select("log_offset", "variable_id", "string_val", "double_val")


def project_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five-field readings before publishing, at full microsecond precision."""
    return raw.normalize(open_fleet(spark, data_dir).raw_messages())


def encode_keyed_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the message key and JSON value published for each reading."""
    return wire.as_text(wire.encode_readings(project_readings(spark, data_dir)))


def decode_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each record of the readings log. Malformed records give an all-null reading."""
    return wire.decode_readings(
        open_fleet(spark, data_dir).reading_messages(), keep=["log_offset"]
    )


def date_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data lake partition for each record of the readings log."""
    return with_day_partition(
        decode_readings(spark, data_dir).select("log_offset", "event_time")
    )


def validate_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the index writer's rejection reason for each readings log record, or null if valid."""
    routed = documents.route_records(open_fleet(spark, data_dir).reading_messages())
    return routed.select("log_offset", F.col("reason").alias("reject_reason"))


def daily_index_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each accepted record's original timestamp string and target index."""
    routed = documents.route_records(open_fleet(spark, data_dir).reading_messages())
    return routed.filter(F.col("reason").isNull()).select(
        "log_offset", "time_text", "index_name"
    )


def index_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each accepted record as an unchanged document, with its id and index."""
    routed = documents.route_records(open_fleet(spark, data_dir).reading_messages())
    return routed.filter(F.col("reason").isNull()).select(
        "doc_id", "index_name", "document"
    )
