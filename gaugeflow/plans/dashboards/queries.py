"""Dashboard queries on a fleet's data lake."""

from pyspark.sql import DataFrame, SparkSession

from gaugeflow.functions.times import DAY, HOUR
from gaugeflow.plans.dashboards import distributions, firmware, lookups, trends
from gaugeflow.plans.dates import get_as_of_time, get_plausible_period
from gaugeflow.sources.deployment import open_fleet
from gaugeflow.sources.scratch import new_work_folder


def lake_range_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return temperature, CO2 and status readings from 54 to 25 hours before the as-of time."""
    return lookups.scan_time_range(
        open_fleet(spark, data_dir).telemetry(),
        start=get_as_of_time(spark) - 2 * DAY - 6 * HOUR,
        end=get_as_of_time(spark) - DAY - HOUR,
        variables=["temperature", "co2", "status"],
    )


def latest_series_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value of each series, flagged as stale after six hours."""
    return lookups.get_latest_values(
        open_fleet(spark, data_dir).telemetry(), get_as_of_time(spark)
    )


def wide_table_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one row per device and timestamp for reporting tools, and read it back."""
    wide_df = lookups.pivot_readings(open_fleet(spark, data_dir).telemetry())
    return (
        lookups.export_by_day(wide_df, new_work_folder(spark, "wide"))
        .read()
        .drop("event_date")
    )


def sensor_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily count, minimum, maximum and mean of each series."""
    return trends.compute_series_trend(open_fleet(spark, data_dir).telemetry(), DAY)


def trend_rollup_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trend rollups for each dashboard zoom level."""
    return trends.compute_rollup_levels(open_fleet(spark, data_dir).telemetry())


def site_hourly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly trend of each variable per site."""
    fleet = open_fleet(spark, data_dir)
    return trends.compute_site_trend(fleet.telemetry(), fleet.device_settings())


def readings_by_firmware(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each variable's values by firmware version."""
    return firmware.summarize_by_firmware(open_fleet(spark, data_dir).telemetry())


def firmware_rollout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the devices on each firmware version at the end of each day in the lake."""
    return firmware.compute_firmware_rollout(
        open_fleet(spark, data_dir).telemetry(), get_plausible_period(spark)
    )


def chart_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each series to at most four points per six-hour bucket for charting."""
    return trends.downsample_for_chart(
        open_fleet(spark, data_dir).telemetry(), 6 * HOUR
    )


def fleet_daily_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily percentiles of each variable across the fleet."""
    return distributions.compute_daily_percentiles(
        open_fleet(spark, data_dir).telemetry()
    )


def value_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an hourly 20-bin histogram over each variable's normal range."""
    fleet = open_fleet(spark, data_dir)
    return distributions.build_heatmap(fleet.telemetry(), fleet.variable_ranges())


def top_devices_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten devices by peak value per variable and day."""
    return distributions.find_top_peaks(open_fleet(spark, data_dir).telemetry())


def site_peak_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's daily peak power demand and coincidence factor."""
    fleet = open_fleet(spark, data_dir)
    return distributions.compute_peak_demand(fleet.telemetry(), fleet.device_settings())
