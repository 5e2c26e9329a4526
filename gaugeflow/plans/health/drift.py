"""Level shift detection, sensor drift estimation and battery life forecasting."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.functions.times import DAY, HOUR, Period, elapsed, timestamp_literal
from gaugeflow.operators.robust_lines import fit_huber_lines
from gaugeflow.operators.sizing import join_lookup
from gaugeflow.operators.timeline import with_window_lookups, previous_non_null
from gaugeflow.readings import (
    compute_bucket_means,
    measurements,
    filter_by_variable,
    get_variable_points,
)
from gaugeflow.schemas import DEVICE_KEY

CUSUM_STATE_SCHEMA = (
    "struct<up: double, down: double, "
    "alarms: array<struct<hour_start: timestamp, direction: string, statistic: double>>>"
)


def detect_cusum_alarms(
    values: DataFrame,
    baseline: Period,
    allowance: float = 1.0,
    threshold: float = 8.0,
    min_hours: int = 12,
) -> DataFrame:
    """Return alarms from a two-sided CUSUM chart over each device's hourly means.

    Means after the baseline period are standardized using the baseline mean and standard deviation.
    Deviations beyond ``allowance`` accumulate, so a small sustained shift crosses ``threshold`` even
    if no single hour is an outlier. The chart processes at most 24 values per device per day.
    """

    def update_state(state: Column, hour: Column) -> Column:
        z = F.try_divide(hour["mean"] - F.col("baseline_mean"), "baseline_deviation")
        up = F.greatest(F.lit(0.0), state["up"] + z - allowance)
        down = F.greatest(F.lit(0.0), state["down"] - z - allowance)
        direction = F.when(up > threshold, "up").otherwise("down")
        alarm = F.struct(
            hour["bucket_start"].alias("hour_start"),
            direction.alias("direction"),
            F.greatest(up, down).alias("statistic"),
        )
        reset_state = _cusum_state(
            F.lit(0.0), F.lit(0.0), F.array_append(state["alarms"], alarm)
        )
        accumulated_state = _cusum_state(up, down, state["alarms"])
        return F.when(F.greatest(up, down) > threshold, reset_state).otherwise(
            accumulated_state
        )

    baseline_value = F.when(baseline.contains("bucket_start"), F.col("mean"))
    after_baseline = F.col("bucket_start") >= timestamp_literal(baseline.end)
    monitored_hour = F.when(after_baseline, F.struct("bucket_start", "mean"))
    initial_state = _cusum_state(F.lit(0.0), F.lit(0.0), F.array())
    return (
        compute_bucket_means(
            values.filter(F.col("event_time") >= timestamp_literal(baseline.start)),
            HOUR,
        )
        .groupBy(*DEVICE_KEY)
        .agg(
            F.avg(baseline_value).alias("baseline_mean"),
            F.stddev_samp(baseline_value).alias("baseline_deviation"),
            (
                (F.count(baseline_value) >= min_hours)
                & (F.min(baseline_value) < F.max(baseline_value))
            ).alias("has_baseline"),
            F.sort_array(F.collect_list(monitored_hour)).alias("hours"),
        )
        .filter("has_baseline")
        .select(
            *DEVICE_KEY,
            F.inline(F.aggregate("hours", initial_state, update_state)["alarms"]),
            "baseline_mean"
        )
    )


def _cusum_state(up: Column, down: Column, alarms: Column) -> Column:
    return F.struct(up, down, alarms).cast(CUSUM_STATE_SCHEMA)


def fit_drift_slopes(
    readings: DataFrame, variable: str, period: Period, min_points: int = 20
) -> DataFrame:
    """Estimate each device's daily drift over the period using outlier-robust Huber regression."""
    period_readings = readings.filter(period.contains("event_time"))
    days = elapsed(timestamp_literal(period.start), "event_time", DAY)
    values = get_variable_points(period_readings, variable).select(
        *DEVICE_KEY, days.alias("days"), "value"
    )
    sizing_rows = measurements(filter_by_variable(period_readings, variable))
    fitted_lines = fit_huber_lines(
        values, DEVICE_KEY, "days", "value", min_points, sized_by=sizing_rows
    )
    return fitted_lines.withColumnRenamed("slope", "slope_per_day")


def forecast_battery_life(
    readings: DataFrame,
    now: datetime,
    lower_limit: float = 15.0,
    replacement_threshold: float = 20.0,
    lookback: timedelta = 30 * DAY,
    min_points: int = 5,
) -> DataFrame:
    """Forecast days until each battery reaches ``lower_limit`` from a linear fit of its current cycle.

    An increase greater than ``replacement_threshold`` marks a new battery; earlier readings are ignored.
    """
    recent_readings = readings.filter(
        Period(now - lookback, now).contains("event_time")
    )
    levels = get_variable_points(recent_readings, "battery").filter(
        F.col("value").between(0, 100)
    )
    level_delta = F.col("value") - F.col("previous_value")
    current_cycles = (
        with_window_lookups(
            levels, DEVICE_KEY, previous_value=previous_non_null("value")
        )
        .filter(level_delta.isNull() | (level_delta > replacement_threshold))
        .groupBy(*DEVICE_KEY)
        .agg(F.max("event_time").alias("cycle_start"))
    )

    days = elapsed(timestamp_literal(now), "event_time", DAY)
    is_constant = F.min("value") == F.max("value")
    slope = F.when(is_constant, 0.0).otherwise(F.regr_slope("value", days))
    intercept = F.when(is_constant, F.min("value")).otherwise(
        F.regr_intercept("value", days)
    )
    usable_charge = F.col("level_now") - lower_limit
    discharge_rate = -F.col("slope_per_day")
    return (
        join_lookup(levels, current_cycles, DEVICE_KEY, "event_time")
        .filter(F.col("event_time") >= F.col("cycle_start"))
        .groupBy(*DEVICE_KEY, "cycle_start")
        .agg(
            F.count("*").alias("points"),
            slope.alias("slope_per_day"),
            intercept.alias("level_now"),
        )
        .filter(F.col("points") >= min_points)
        .withColumn(
            "days_left",
            F.when(usable_charge <= 0, 0.0).when(
                discharge_rate > 0, usable_charge / discharge_rate
            ),
        )
    )
