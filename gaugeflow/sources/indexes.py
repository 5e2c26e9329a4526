"""Daily search indexes: one partition per index, storing each document with its typed fields."""

from pyspark.sql import SparkSession

from gaugeflow.sources.tables import ParquetTable

INDEXED_DOCUMENT_SCHEMA = (
    "doc_id bigint, document string, device_id string, event_time timestamp, variable_id string, "
    "string_val string, string_term string, double_val double, index_name string"
)
DOCUMENTS_PER_FILE = 5_000_000


def index_table(
    spark: SparkSession, path: str, documents_per_file: int = DOCUMENTS_PER_FILE
) -> ParquetTable:
    return ParquetTable(
        spark, path, INDEXED_DOCUMENT_SCHEMA, ["index_name"], documents_per_file
    )
