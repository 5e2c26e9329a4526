"""Queries that train models on a fleet's lake and apply them to its most recent days."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.functions.times import DAY, timestamp_literal
from gaugeflow.plans.dates import get_as_of_time, get_lookback_period
from gaugeflow.plans.models import (
    comoving,
    faults,
    joint_behaviour,
    load_profiles,
    log_patterns,
)
from gaugeflow.readings import NOMINAL_RANGES, get_variable_points
from gaugeflow.sources.deployment import open_fleet
from gaugeflow.sources.scratch import materialize, new_work_folder

# Holdout period: message-level models score this window and train on all earlier data.
HELD_OUT = 2 * DAY


def similar_day_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each daily load profile, find the three most similar profiles from other devices."""
    return load_profiles.find_similar_days(open_fleet(spark, data_dir).telemetry())


def load_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster devices into four usage types by their normalized daily load profiles."""
    return load_profiles.cluster_load_profiles(open_fleet(spark, data_dir).telemetry())


def power_day_ahead_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day-ahead forecast of hourly power for the last day, alongside the actuals."""
    last_day = (get_as_of_time(spark) - DAY).date()
    return load_profiles.forecast_day_ahead(
        open_fleet(spark, data_dir).telemetry(), last_day
    )


def comoving_device_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each site's devices by correlated pressure to find shared air zones and redundant sensors."""
    fleet = open_fleet(spark, data_dir)
    pressure = get_variable_points(fleet.telemetry(), "pressure")
    nominal_pressure = pressure.filter(
        F.col("value").between(*NOMINAL_RANGES["pressure"])
    )
    return comoving.find_correlated_groups(nominal_pressure, fleet.device_settings())


def fault_day_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a fault model on earlier inspection labels, save it, and score the last three days."""
    fleet = open_fleet(spark, data_dir)
    model_path = new_work_folder(spark, "fault-model")
    readings = fleet.telemetry().filter(
        F.col("event_time") < timestamp_literal(get_as_of_time(spark))
    )
    features = materialize(faults.build_daily_features(readings))
    cutoff_date = get_lookback_period(spark, 3).start.date()
    faults.train_fault_model(
        features, fleet.fault_labels(), before=cutoff_date, path=model_path
    )
    return faults.score_days(
        features.filter(F.col("event_date") >= cutoff_date), model_path
    )


def co2_virtual_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate CO2 from temperature, humidity and power, including for devices without the sensor."""
    readings = open_fleet(spark, data_dir).telemetry()
    is_training = F.col("event_time") < timestamp_literal(
        get_as_of_time(spark) - HELD_OUT
    )
    model = joint_behaviour.train_co2_model(readings.filter(is_training))
    return joint_behaviour.estimate_co2(readings.filter(~is_training), model)


def multivariate_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each recent message against the historical joint distribution of its device's variables."""
    readings = open_fleet(spark, data_dir).telemetry()
    return joint_behaviour.compute_anomaly_scores(
        readings, since=get_as_of_time(spark) - HELD_OUT
    )


def log_pattern_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine patterns from free-text values, flagging those that are rare or first seen on the last day."""
    return log_patterns.discover_patterns(
        open_fleet(spark, data_dir).telemetry(), get_as_of_time(spark) - DAY
    )
