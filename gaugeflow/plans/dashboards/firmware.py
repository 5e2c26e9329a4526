"""Device-reported firmware versions: change history, rollout and readings by version."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.functions.columns import all_not_null
from gaugeflow.functions.times import DAY, Period, utc_date
from gaugeflow.operators.as_of import as_of_join
from gaugeflow.operators.runs import find_runs
from gaugeflow.operators.timeline import (
    next_non_null,
    with_window_lookups,
    previous_non_null,
)
from gaugeflow.readings import measurements, filter_by_variable, summary_aggregates
from gaugeflow.schemas import DEVICE_KEY, MESSAGE_KEY
from gaugeflow.sources.scratch import materialize

FIRMWARE = "firmware"


def find_firmware_changes(readings_df: DataFrame) -> DataFrame:
    """Return the start time of each run of a firmware version per device.

    Repeated reports are collapsed, so the result is much smaller than the input.
    """
    reports_df = (
        filter_by_variable(readings_df, FIRMWARE)
        .filter(all_not_null(*MESSAGE_KEY, "string_val"))
        .groupBy(*MESSAGE_KEY)
        .agg(F.max("string_val").alias(FIRMWARE))
    )
    return find_runs(reports_df, DEVICE_KEY, FIRMWARE).select(
        "device_id", "start_time", FIRMWARE
    )


def summarize_by_firmware(readings_df: DataFrame) -> DataFrame:
    """Summarize each variable by the device's last reported firmware as of each reading."""
    values_df = measurements(readings_df).filter(F.col("variable_id") != FIRMWARE)
    changes_df = materialize(find_firmware_changes(readings_df))
    joined_df = as_of_join(
        values_df,
        changes_df,
        DEVICE_KEY,
        "event_time",
        "start_time",
        FIRMWARE,
        [FIRMWARE],
    )
    return joined_df.groupBy("variable_id", FIRMWARE).agg(
        F.count_distinct("device_id").alias("devices"), *summary_aggregates()
    )


def compute_firmware_rollout(readings_df: DataFrame, period: Period) -> DataFrame:
    """Count devices per firmware at the end of each UTC day, and those that switched that day.

    The date range runs from the first to the last reading within ``period``.
    """
    event_date = utc_date("event_time")
    in_period_df = readings_df.filter(period.contains("event_time"))
    min_date, max_date = in_period_df.agg(F.min(event_date), F.max(event_date)).first()
    intervals_df = with_window_lookups(
        materialize(find_firmware_changes(readings_df)),
        DEVICE_KEY,
        "start_time",
        end_time=next_non_null("start_time"),
        replaced=previous_non_null(FIRMWARE),
    )
    start = F.greatest(
        utc_date("start_time"), F.lit(min_date or period.end.date() + DAY)
    )
    end = F.least(
        F.date_sub(utc_date("end_time"), 1), F.lit(max_date or period.start.date())
    )
    is_switch_day = F.col("replaced").isNotNull() & (
        utc_date("start_time") == F.col("event_date")
    )
    return (
        intervals_df.withColumn(
            "event_date", F.explode(F.when(start <= end, F.sequence(start, end)))
        )
        .groupBy("event_date", FIRMWARE)
        .agg(F.count("*").alias("devices"), F.count_if(is_switch_day).alias("switched"))
    )
