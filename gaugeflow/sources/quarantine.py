"""Quarantine (dead-letter) table for rejected log records, with their raw payload and reason."""

from pyspark.sql import DataFrame, SparkSession

from gaugeflow.schemas import LOG_POSITION_COLUMNS
from gaugeflow.sources.tables import ParquetTable

QUARANTINE_SCHEMA = "log_offset bigint, log_time timestamp, value binary, reason string"


def quarantine_table(spark: SparkSession, path: str) -> ParquetTable:
    return ParquetTable(spark, path, QUARANTINE_SCHEMA, ["reason"])


def quarantine_new_records(quarantine: ParquetTable, rejected_df: DataFrame) -> None:
    """Append only records that aren't already quarantined, so reprocessing a log is idempotent."""
    quarantine.append(
        rejected_df.join(quarantine.read(), LOG_POSITION_COLUMNS, "left_anti")
    )
