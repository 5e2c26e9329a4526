"""Time series calculations on a fleet's lake."""

from pyspark.sql import DataFrame, SparkSession

from gaugeflow.plans.series import intervals, smoothing, structure
from gaugeflow.readings import get_humidity_points, get_power_points
from gaugeflow.sources.deployment import open_fleet


def resample_to_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each series to a 30-minute grid, leaving gaps of over three hours empty."""
    return intervals.resample(open_fleet(spark, data_dir).telemetry())


def energy_from_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily energy use and time-weighted mean power per device."""
    return intervals.compute_daily_energy(open_fleet(spark, data_dir).telemetry())


def counter_daily_increase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily consumption from the energy meters, accounting for counter resets."""
    return intervals.compute_counter_increase(open_fleet(spark, data_dir).telemetry())


def moving_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing six-hour statistics and the rate of change at every point."""
    return smoothing.compute_moving_stats(open_fleet(spark, data_dir).telemetry())


def exponential_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth each series exponentially with a two-hour half-life."""
    return smoothing.smooth_exponentially(open_fleet(spark, data_dir).telemetry())


def variable_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the variables that a device has reported together at least ten times."""
    return structure.correlate_variables(open_fleet(spark, data_dir).telemetry())


def seasonal_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each device's power into a daily level and a seasonal effect per 3-hour block."""
    return structure.decompose_days(
        get_power_points(open_fleet(spark, data_dir).telemetry())
    )


def change_point_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment humidity at level shifts of over four points to date relocations and calibrations."""
    humidity = get_humidity_points(open_fleet(spark, data_dir).telemetry())
    return structure.segment_by_level(humidity, min_shift=4.0)
