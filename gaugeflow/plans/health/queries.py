"""Predefined health queries over a fleet's data lake."""

from pyspark.sql import DataFrame, SparkSession

from gaugeflow.functions.times import DAY, Period
from gaugeflow.plans.dates import get_as_of_time, get_lookback_period
from gaugeflow.plans.health import drift, equipment, limits, sensors, silence, status
from gaugeflow.readings import get_humidity_points
from gaugeflow.sources.deployment import open_fleet


def status_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's status history, collapsing consecutive reports of the same status."""
    return status.build_state_timeline(open_fleet(spark, data_dir).telemetry())


def error_context_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize temperature and power in the three hours before and after each error onset."""
    return status.compute_error_context(open_fleet(spark, data_dir).telemetry())


def device_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each device's failure count, mean time between failures and mean time to recovery."""
    return status.compute_reliability(open_fleet(spark, data_dir).telemetry())


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps longer than three times a device's median reporting interval."""
    return silence.find_unusual_gaps(open_fleet(spark, data_dir).telemetry())


def device_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each enabled device's daily fraction of filled reporting slots for the last ten days."""
    fleet = open_fleet(spark, data_dir)
    return silence.availability(
        fleet.telemetry(), fleet.device_settings(), get_lookback_period(spark, 10)
    )


def site_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in the last ten days when at least 80% of a site's devices did not report."""
    fleet = open_fleet(spark, data_dir)
    return silence.detect_site_outages(
        fleet.telemetry(), fleet.device_settings(), get_lookback_period(spark, 10)
    )


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of at least five identical sensor values lasting two hours or more."""
    return sensors.find_stuck_runs(open_fleet(spark, data_dir).telemetry())


def range_violation_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find out-of-range episodes, with the most extreme value and recovery time of each."""
    fleet = open_fleet(spark, data_dir)
    return sensors.find_violation_episodes(fleet.telemetry(), fleet.variable_ranges())


def robust_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outliers, such as spikes and error codes, in each series."""
    return sensors.detect_outliers(open_fleet(spark, data_dir).telemetry())


def site_peer_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily median temperatures within each site and flag deviations over two degrees."""
    fleet = open_fleet(spark, data_dir)
    return sensors.compute_peer_deviation(fleet.telemetry(), fleet.device_settings())


def sigma_clipped_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute three-sigma control limits for each series, excluding outliers."""
    return limits.compute_sigma_clipped_limits(open_fleet(spark, data_dir).telemetry())


def cusum_shift_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sustained humidity shifts, using the first three of the last ten days as the baseline."""
    start = get_lookback_period(spark, 10).start
    baseline = Period(start, start + 3 * DAY)
    return drift.detect_cusum_alarms(
        get_humidity_points(open_fleet(spark, data_dir).telemetry()), baseline
    )


def robust_drift_slopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each temperature sensor's drift rate over the last ten days."""
    readings = open_fleet(spark, data_dir).telemetry()
    return drift.fit_drift_slopes(
        readings, "temperature", get_lookback_period(spark, 10)
    )


def battery_life_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the number of days until each battery drops to 15%."""
    return drift.forecast_battery_life(
        open_fleet(spark, data_dir).telemetry(), now=get_as_of_time(spark)
    )


def door_open_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find door-open episodes and the maximum temperature during each."""
    return equipment.find_door_openings(open_fleet(spark, data_dir).telemetry())


def vibration_daily_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each device's daily vibration RMS, crest factor and RMS relative to the prior week."""
    return equipment.compute_vibration_levels(open_fleet(spark, data_dir).telemetry())


def signal_loss_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of overdue messages per 5 dB signal strength bucket."""
    fleet = open_fleet(spark, data_dir)
    return equipment.compute_loss_by_signal(fleet.telemetry(), fleet.device_settings())
