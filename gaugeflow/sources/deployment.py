"""Access to the logs and tables that the ingest jobs write in a live deployment."""

from __future__ import annotations

import tomllib
from dataclasses import dataclass, fields
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from gaugeflow.messages.documents import INDEX_PREFIX
from gaugeflow.sources.fleet import FleetData
from gaugeflow.sources.indexes import index_table
from gaugeflow.sources.lake import CatalogLake, lake_table
from gaugeflow.sources.logs import Log, open_log
from gaugeflow.sources.snapshot import (
    DEVICE_SETTING_SCHEMA,
    FAULT_LABEL_SCHEMA,
    VARIABLE_RANGE_SCHEMA,
    Snapshot,
)
from gaugeflow.sources.tables import ParquetTable


@dataclass(frozen=True)
class Locations:
    """Storage locations for a deployment. Only those that a job uses need to be set.

    ``raw`` and ``readings`` are logs. The lake is at the path ``lake`` or in the catalog table
    ``table``, whose ``warehouse`` directory is required only without a persistent metastore.
    ``settings``, ``ranges`` and ``labels`` are plain Parquet. Each streaming job has its own
    directory under ``checkpoints``, and each follower job also has one under ``outputs``.
    """

    raw: str | None = None
    readings: str | None = None
    lake: str | None = None
    table: str | None = None
    warehouse: str | None = None
    indexes: str | None = None
    prefix: str = INDEX_PREFIX
    quarantine: str | None = None
    cluster: str | None = None
    settings: str | None = None
    ranges: str | None = None
    labels: str | None = None
    checkpoints: str | None = None
    outputs: str | None = None

    def __post_init__(self) -> None:
        if self.lake and self.table:
            raise ValueError("a deployment has either a lake or a table, not both")

    @classmethod
    def names(cls) -> list[str]:
        return [field.name for field in fields(cls)]

    @classmethod
    def load(cls, path: str) -> Locations:
        """Read a local TOML file with one key per location."""
        config = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        if unknown_keys := sorted(set(config).difference(cls.names())):
            raise ValueError(f"{path} has unknown keys: {', '.join(unknown_keys)}")
        return cls(**config)

    def require(self, name: str) -> str:
        if location := getattr(self, name):
            return location
        raise ValueError(f"this job needs the location {name!r}")


class Deployment(FleetData):
    """Fleet data from a live deployment. Each call reads the table's current state."""

    def __init__(self, spark: SparkSession, locations: Locations) -> None:
        super().__init__(spark, locations.prefix)
        self.locations = locations

    def raw_log(self) -> Log:
        return open_log(self.locations.require("raw"))

    def readings_log(self) -> Log:
        return open_log(self.locations.require("readings"))

    def telemetry(self) -> DataFrame:
        if self.locations.table:
            return self._catalog_lake().read(self.spark)
        return _read_existing(self.lake())

    def lake(self) -> ParquetTable:
        """Return the lake's underlying Parquet table, for jobs that modify its files."""
        if not self.locations.table:
            return lake_table(self.spark, self.locations.require("lake"))
        if parquet_table := self._catalog_lake().files(self.spark):
            return parquet_table
        raise ValueError(
            f"{self.locations.table} is no Parquet table; use its format's own upkeep"
        )

    def index_docs(self) -> DataFrame:
        return _read_existing(
            index_table(self.spark, self.locations.require("indexes"))
        )

    def device_settings(self) -> DataFrame:
        return self._parquet("settings", DEVICE_SETTING_SCHEMA)

    def fault_labels(self) -> DataFrame:
        return self._parquet("labels", FAULT_LABEL_SCHEMA)

    def variable_ranges(self) -> DataFrame:
        return self._parquet("ranges", VARIABLE_RANGE_SCHEMA)

    def _catalog_lake(self) -> CatalogLake:
        lake = CatalogLake(self.locations.table, warehouse=self.locations.warehouse)
        if lake.warehouse:
            lake.ensure(self.spark)
        return lake

    def _parquet(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.locations.require(name))


def open_fleet(spark: SparkSession, location: str) -> FleetData:
    """Open a deployment from a ``.toml`` config file, or a snapshot from a directory."""
    if location.endswith(".toml"):
        return Deployment(spark, Locations.load(location))
    return Snapshot(spark, location)


def _read_existing(table: ParquetTable) -> DataFrame:
    """Read a table, raising if its path is missing so that a typo isn't treated as an empty table."""
    if not table.root.exists():
        raise FileNotFoundError(f"nothing was ever written to {table.path}")
    return table.scan()
