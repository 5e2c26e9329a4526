"""Predefined audit queries over a fleet's message logs."""

from pyspark.sql import DataFrame, SparkSession

from gaugeflow.plans.intake import defects, redelivery, structure, timing
from gaugeflow.schemas import READING_COLUMNS
from gaugeflow.sources.deployment import open_fleet
from gaugeflow.sources.quarantine import quarantine_table
from gaugeflow.sources.scratch import new_work_folder


def raw_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and list messages that yield no readings or lack a device ID or valid timestamp."""
    quarantine = quarantine_table(spark, new_work_folder(spark, "dead-letters"))
    defects.quarantine_dead_letters(
        open_fleet(spark, data_dir).raw_messages(), quarantine
    )
    return defects.describe_dead_letters(quarantine.read())


def raw_time_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover and store readings whose timestamps the normalizer can't parse."""
    target_table = defects.recovered_table(spark, new_work_folder(spark, "recovered"))
    defects.recover_readings(open_fleet(spark, data_dir).raw_messages(), target_table)
    return target_table.read().select("log_offset", *READING_COLUMNS, "time_source")


def raw_schema_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the variables found in raw messages and their JSON types."""
    return structure.discover_schema(open_fleet(spark, data_dir).raw_messages())


def raw_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect added variables, removed variables and type changes per device and day."""
    return structure.detect_schema_drift(open_fleet(spark, data_dir).raw_messages())


def raw_nested_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten nested values, which the normalizer stores as text, into one reading per leaf."""
    return structure.flatten_nested(open_fleet(spark, data_dir).raw_messages())


def ingest_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile hourly ingestion volume and lag."""
    return timing.profile_ingestion_lag(open_fleet(spark, data_dir).raw_messages())


def device_clock_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify devices with more than one minute of clock skew or with out-of-order messages."""
    return timing.audit_clock_skew(open_fleet(spark, data_dir).raw_messages())


def raw_clock_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct the timestamps of readings from skewed or uninitialized clocks."""
    return timing.correct_clock_skew(open_fleet(spark, data_dir).raw_messages())


def log_redelivery_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile hourly counts and delays of duplicates and corrections in the readings log."""
    return redelivery.profile_redeliveries(
        open_fleet(spark, data_dir).reading_messages()
    )
