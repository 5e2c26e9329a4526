"""The interface through which the built-in queries access a fleet's logs and tables."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession

from gaugeflow.messages.documents import INDEX_PREFIX
from gaugeflow.sources.logs import Log


class FleetData(ABC):
    """Read-only access to a ``Snapshot`` or a live ``Deployment``."""

    def __init__(self, spark: SparkSession, index_prefix: str = INDEX_PREFIX) -> None:
        self.spark = spark
        self.index_prefix = index_prefix

    @abstractmethod
    def raw_log(self) -> Log:
        """Return the log of raw device messages: JSON objects with an id, timestamp and any other keys."""

    @abstractmethod
    def readings_log(self) -> Log:
        """Return the readings log, with one JSON reading per record."""

    @abstractmethod
    def telemetry(self) -> DataFrame:
        """Return the readings stored in the lake."""

    @abstractmethod
    def index_docs(self) -> DataFrame:
        """Return the documents in the daily search indexes."""

    @abstractmethod
    def device_settings(self) -> DataFrame:
        """Return the full configuration history of every device."""

    @abstractmethod
    def fault_labels(self) -> DataFrame:
        """Return fault labels from inspections, by device and date."""

    @abstractmethod
    def variable_ranges(self) -> DataFrame:
        """Return the unit and normal range for the variables that define them."""

    def raw_messages(self) -> DataFrame:
        return self.raw_log().read(self.spark)

    def reading_messages(self) -> DataFrame:
        return self.readings_log().read(self.spark)
