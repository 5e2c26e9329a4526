"""A deployment snapshot: a directory with one ``<name>.parquet`` file or subdirectory per table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gaugeflow.schemas import LAKE_SCHEMA
from gaugeflow.sources.fleet import FleetData
from gaugeflow.sources.logs import FolderLog

INDEX_DOC_SCHEMA = "doc_id bigint, index_name string, document string"
DEVICE_SETTING_SCHEMA = (
    "setting_id bigint, device_id string, valid_from timestamp, site_id bigint, "
    "interval_seconds double, variables array<string>, enabled boolean"
)
FAULT_LABEL_SCHEMA = (
    "label_id bigint, device_id string, label_date date, faulty boolean"
)
VARIABLE_RANGE_SCHEMA = (
    "variable_id string, unit string, min_value double, max_value double"
)


class Snapshot(FleetData):
    """Fleet data read from the Parquet tables in a snapshot directory."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark)
        self.folder = folder.rstrip("/")

    def raw_log(self) -> FolderLog:
        return FolderLog(self._path("raw_messages"))

    def readings_log(self) -> FolderLog:
        return FolderLog(self._path("reading_messages"))

    def telemetry(self) -> DataFrame:
        return self._read("telemetry", LAKE_SCHEMA)

    def index_docs(self) -> DataFrame:
        return self._read("index_docs", INDEX_DOC_SCHEMA)

    def device_settings(self) -> DataFrame:
        return self._read("device_settings", DEVICE_SETTING_SCHEMA)

    def fault_labels(self) -> DataFrame:
        return self._read("fault_labels", FAULT_LABEL_SCHEMA)

    def variable_ranges(self) -> DataFrame:
        return self._read("variable_ranges", VARIABLE_RANGE_SCHEMA)

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def _read(self, name: str, schema: StructType | str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._path(name))
