"""Schemas and key columns shared across jobs."""

from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

DEVICE_KEY = ["device_id"]
SERIES_KEY = ["device_id", "variable_id"]
MESSAGE_KEY = ["device_id", "event_time"]
READING_KEY = ["device_id", "variable_id", "event_time"]
LOG_POSITION_COLUMNS = ["log_offset", "log_time"]
DAY_PARTITION_COLUMNS = ["year", "month", "day"]

# A log record: its offset, arrival time, and raw key and value bytes.
LOG_RECORD_SCHEMA = StructType(
    [
        StructField("log_offset", LongType()),
        StructField("log_time", TimestampType()),
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
    ]
)

# One variable from one message, stored as a string and, if numeric, also as a double.
READING_SCHEMA = StructType(
    [
        StructField("device_id", StringType()),
        StructField("event_time", TimestampType()),
        StructField("variable_id", StringType()),
        StructField("string_val", StringType()),
        StructField("double_val", DoubleType()),
    ]
)
READING_COLUMNS = READING_SCHEMA.fieldNames()

# A reading plus the lake's date partition columns.
LAKE_SCHEMA = StructType(
    READING_SCHEMA.fields
    + [StructField(name, IntegerType()) for name in DAY_PARTITION_COLUMNS]
)
