"""Data quality reports on a fleet's lake and indexes."""

from pyspark.sql import DataFrame, SparkSession

from gaugeflow.plans.dates import get_plausible_period
from gaugeflow.plans.quality import completeness, names, registry, stores
from gaugeflow.sources.deployment import open_fleet


def compare_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts between the lake and the indexes, per series and day."""
    fleet = open_fleet(spark, data_dir)
    return stores.reconcile_stores(fleet.telemetry(), fleet.index_docs())


def lake_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incomplete, unparsed, out-of-range and duplicate readings per day and variable."""
    fleet = open_fleet(spark, data_dir)
    return stores.build_quality_scorecard(fleet.telemetry(), fleet.variable_ranges())


def device_registry_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find non-reporting devices, unregistered devices and misspelled device ids."""
    fleet = open_fleet(spark, data_dir)
    return registry.audit_registry(fleet.telemetry(), fleet.device_settings())


def variable_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a device's messages were missing expected variables."""
    fleet = open_fleet(spark, data_dir)
    return registry.find_missing_variables(fleet.telemetry(), fleet.device_settings())


def lake_load_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals in which the lake is missing data for most of the fleet."""
    return completeness.find_ingestion_gaps(
        open_fleet(spark, data_dir).telemetry(), get_plausible_period(spark)
    )


def lake_value_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover numeric values sent with a decimal comma, with a unit suffix, or in Fahrenheit."""
    fleet = open_fleet(spark, data_dir)
    return completeness.find_repairable_values(
        fleet.telemetry(), fleet.variable_ranges()
    )


def log_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per hour, how much of the readings log was delivered to the lake and the indexes."""
    fleet = open_fleet(spark, data_dir)
    return stores.audit_delivery(
        fleet.reading_messages(), fleet.telemetry(), fleet.index_docs()
    )


def series_cardinality_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new and short-lived series per day and identify the device that created the most."""
    return names.compute_series_growth(
        open_fleet(spark, data_dir).telemetry(), get_plausible_period(spark)
    )


def variable_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find variable names that dashboards miss because of their case or padding."""
    return names.find_name_variants(open_fleet(spark, data_dir).telemetry())
