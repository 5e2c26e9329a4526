"""The lake table: readings partitioned by year, month and day, in zstd-compressed Parquet."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.functions.columns import all_of
from gaugeflow.functions.times import utc_date
from gaugeflow.schemas import DAY_PARTITION_COLUMNS, LAKE_SCHEMA
from gaugeflow.sources.tables import COMPRESSION, ParquetTable, Partition

TARGET_FILE_BYTES = 512 * 1024**2

# Estimated compressed row size, needed because Spark's Parquet writer limits files by row count.
BYTES_PER_STORED_ROW = 8
ROWS_PER_FILE = TARGET_FILE_BYTES // BYTES_PER_STORED_ROW

# Properties for table formats that manage their own file sizing and compression.
TABLE_PROPERTIES = {
    "format-version": "2",
    "write.format.default": "parquet",
    "write.parquet.compression-codec": COMPRESSION,
    "write.target-file-size-bytes": str(TARGET_FILE_BYTES),
}


def day_partition() -> dict[str, Column]:
    """Derive the partition columns from the UTC event date; all are null if ``event_time`` is null."""
    event_date = utc_date("event_time")
    return {
        "year": F.year(event_date),
        "month": F.month(event_date),
        "day": F.dayofmonth(event_date),
    }


def with_day_partition(readings: DataFrame) -> DataFrame:
    return readings.withColumns(day_partition())


def partition_date() -> Column:
    """Build a date from a row's partition columns; null if they don't form a valid date."""
    parts = [F.col(column).cast("string") for column in DAY_PARTITION_COLUMNS]
    return F.concat(parts[0], F.lit("-"), parts[1], F.lit("-"), parts[2]).try_cast(
        "date"
    )


def in_partition_range(start_date: date, end_date: date) -> Column:
    """Return a partition filter for ``start_date`` through ``end_date``, inclusive.

    The IN lists on year, month and day match extra partitions across month boundaries, but unlike
    the exact predicate they can be pushed down to metastores, table formats and Parquet statistics.
    """
    days = [
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    ]
    pushdown_filters = (
        F.col(column).isin(sorted({getattr(d, column) for d in days}))
        for column in DAY_PARTITION_COLUMNS
    )
    return all_of(pushdown_filters) & partition_date().between(start_date, end_date)


def lake_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return a path-based lake table, usable by the lake writer, maintenance jobs and Parquet readers."""
    return ParquetTable(spark, path, LAKE_SCHEMA, DAY_PARTITION_COLUMNS, ROWS_PER_FILE)


class RegisteredLake(ParquetTable):
    """The directory of a catalog-registered Parquet lake. Every change is synced to the catalog."""

    def __init__(self, spark: SparkSession, path: str, name: str) -> None:
        super().__init__(spark, path, LAKE_SCHEMA, DAY_PARTITION_COLUMNS, ROWS_PER_FILE)
        self.name = name

    def announce(self, partitions: set[Partition]) -> None:
        if specs := " ".join(map(_partition_spec, partitions)):
            self.spark.sql(
                f"ALTER TABLE {_identifier(self.name)} ADD IF NOT EXISTS {specs}"
            )
        self.spark.catalog.refreshTable(self.name)


@dataclass(frozen=True)
class CatalogLake:
    """A lake in a Spark catalog, named ``[catalog.]namespace.table``.

    ``provider`` is ``parquet`` or a table format on the classpath, such as ``iceberg``. A Parquet
    lake is a path-based lake registered for SQL access, shared by streams, batch inserts and
    maintenance jobs. If ``warehouse`` is set, a new table is created at ``<warehouse>/<table>`` and
    recovers its existing files, even if the catalog doesn't persist across applications.
    """

    name: str
    provider: str = "parquet"
    warehouse: str | None = None
    properties: Mapping[str, str] = field(default_factory=dict)

    def ensure(self, spark: SparkSession) -> None:
        """Create the namespace and table if they don't already exist."""
        if spark.catalog.tableExists(self.name):
            return
        namespace, _, table = self.name.rpartition(".")
        if namespace:
            spark.sql(
                f"CREATE NAMESPACE IF NOT EXISTS {_identifier(namespace)} {self._location()}"
            )
        properties = {**TABLE_PROPERTIES, **self.properties}
        properties_sql = ", ".join(
            f"{_quote_literal(key)} = {_quote_literal(value)}"
            for key, value in properties.items()
        )
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {_identifier(self.name)} ({LAKE_SCHEMA.toDDL()}) "
            f"USING {self.provider} OPTIONS (compression '{COMPRESSION}') "
            f"PARTITIONED BY ({', '.join(DAY_PARTITION_COLUMNS)}) {self._location(table)} "
            f"TBLPROPERTIES ({properties_sql})"
        )
        if self.warehouse and self.provider == "parquet":
            lake = RegisteredLake(spark, f"{self.warehouse}/{table}", self.name)
            lake.announce(lake.partitions())

    def read(self, spark: SparkSession) -> DataFrame:
        spark.catalog.refreshTable(self.name)
        return spark.table(self.name)

    def files(self, spark: SparkSession) -> RegisteredLake | None:
        """Return the underlying Parquet table for writing, or None if a table format manages the files."""
        describe_rows = spark.sql(
            f"DESCRIBE TABLE EXTENDED {_identifier(self.name)}"
        ).collect()
        metadata = {row.col_name: row.data_type for row in describe_rows}
        if metadata.get("Provider", "").lower() != "parquet":
            return None
        return RegisteredLake(spark, metadata["Location"], self.name)

    def _location(self, *path_parts: str) -> str:
        return (
            f"LOCATION {_quote_literal('/'.join([self.warehouse, *path_parts]))}"
            if self.warehouse
            else ""
        )


def _partition_spec(partition: Partition) -> str:
    values = ("NULL" if value is None else int(value) for value in partition)
    pairs = ", ".join(
        f"{name} = {value}" for name, value in zip(DAY_PARTITION_COLUMNS, values)
    )
    return f"PARTITION ({pairs})"


def _identifier(name: str) -> str:
    return f"IDENTIFIER({_quote_literal(name)})"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
