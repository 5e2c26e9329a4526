"""Approximate queries and sampling on a fleet's lake."""

from pyspark.sql import DataFrame, SparkSession

from gaugeflow.messages.wire import decode_readings
from gaugeflow.plans.sketches import key_filter, summaries
from gaugeflow.schemas import READING_KEY
from gaugeflow.sources.deployment import open_fleet
from gaugeflow.sources.scratch import new_work_folder


def approx_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily sketches of the reporting devices, and estimate daily and weekly counts."""
    sketches = summaries.device_sketch_table(
        spark, new_work_folder(spark, "device-sketches")
    )
    sketches.overwrite(
        summaries.build_device_sketches(open_fleet(spark, data_dir).telemetry())
    )
    return summaries.estimate_active_devices(sketches.read())


def approx_series_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of each series to suggest alert thresholds."""
    return summaries.estimate_series_quantiles(open_fleet(spark, data_dir).telemetry())


def series_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 20 weighted points per series so that high-frequency devices don't dominate."""
    return summaries.sample_series(open_fleet(spark, data_dir).telemetry())


def approx_replay_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a Bloom filter of the lake's keys and flag readings in the log that may be replays."""
    fleet = open_fleet(spark, data_dir)
    table = key_filter.key_filter_table(spark, new_work_folder(spark, "key-filter"))
    key_filter.build_key_filter(fleet.telemetry(), table)
    incoming = decode_readings(fleet.reading_messages()).select(
        "log_offset", *READING_KEY
    )
    return key_filter.probe_key_filter(incoming, table)
