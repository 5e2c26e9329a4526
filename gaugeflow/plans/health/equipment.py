"""Equipment metrics from variables only some devices report: door state, vibration and RSSI."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.functions.columns import all_not_null, folded
from gaugeflow.functions.numbers import is_finite, parse_number
from gaugeflow.functions.times import HOUR, SECOND, elapsed, follows_within, utc_date
from gaugeflow.operators.runs import find_runs
from gaugeflow.operators.timeline import next_non_null, with_window_lookups
from gaugeflow.readings import filter_by_variable, point_of, with_setting_as_of
from gaugeflow.schemas import DEVICE_KEY, MESSAGE_KEY
from gaugeflow.sources.scratch import materialize


def find_door_openings(readings: DataFrame, max_gap: timedelta = 3 * HOUR) -> DataFrame:
    """Return each run of door-open reports, with the maximum temperature in those reports.

    ``closed_at`` is the time of the next report, or null if there is none within ``max_gap``.
    """
    door_text = F.when(F.col("variable_id") == "door_open", folded("string_val"))
    is_open = F.bool_or(F.when(door_text.isin("true", "false"), door_text == "true"))
    reports = (
        readings.filter(F.col("variable_id").isin("door_open", "temperature"))
        .filter(all_not_null(*MESSAGE_KEY))
        .groupBy(*MESSAGE_KEY)
        .agg(is_open.alias("is_open"), point_of("temperature"))
        .dropna(subset="is_open")
    )
    aggregations = {"max_temperature": (F.max, "temperature")}
    runs = materialize(
        find_runs(reports, DEVICE_KEY, "is_open", max_pause=max_gap, **aggregations)
    )
    closed_at = F.when(
        follows_within("last_time", "next_time", max_gap), F.col("next_time")
    )
    return (
        with_window_lookups(
            runs, DEVICE_KEY, "start_time", next_time=next_non_null("start_time")
        )
        .filter("is_open")
        .withColumnsRenamed({"start_time": "opened_at", "row_count": "reports"})
        .select(
            *DEVICE_KEY,
            "opened_at",
            closed_at.alias("closed_at"),
            "reports",
            "max_temperature"
        )
    )


def compute_vibration_levels(readings: DataFrame, baseline_days: int = 7) -> DataFrame:
    """Compute the daily RMS, peak and crest factor of each device's vibration sample arrays.

    ``relative_rms`` is the day's RMS divided by the mean daily RMS of the preceding ``baseline_days``.
    Bearing wear appears first in the crest factor, then in this ratio. Resent arrays are deduplicated.
    """
    sample, rms = F.col("sample"), F.col("rms")
    device_window = Window.partitionBy(*DEVICE_KEY).orderBy(F.unix_date("event_date"))
    baseline_rms = F.avg(rms).over(device_window.rangeBetween(-baseline_days, -1))
    sample_arrays = (
        filter_by_variable(readings, "vibration")
        .select(*MESSAGE_KEY, "string_val")
        .dropna()
    )
    return (
        sample_arrays.distinct()
        .filter(F.col("string_val").startswith("["))
        .withColumn("text", F.explode(F.from_json("string_val", "array<string>")))
        .withColumn("sample", parse_number("text"))
        .filter(is_finite(sample))
        .groupBy(*DEVICE_KEY, utc_date("event_time").alias("event_date"))
        .agg(
            F.count("*").alias("samples"),
            F.sqrt(F.avg(sample * sample)).alias("rms"),
            F.max(F.abs(sample)).alias("peak"),
        )
        .withColumn("crest_factor", F.try_divide("peak", rms))
        .withColumn("relative_rms", F.try_divide(rms, baseline_rms))
    )


def compute_loss_by_signal(
    readings: DataFrame,
    settings: DataFrame,
    bucket_width_db: float = 5.0,
    grace_factor: float = 1.5,
) -> DataFrame:
    """Bucket messages by RSSI and compute how often the device's next message was overdue.

    A message is overdue if the gap exceeds ``grace_factor`` times the reporting interval in effect.
    An elevated rate indicates a weak signal; devices below that RSSI need a closer gateway.
    """
    messages = (
        readings.filter(all_not_null(*MESSAGE_KEY))
        .groupBy(*MESSAGE_KEY)
        .agg(point_of("rssi"))
    )
    with_next_time = with_window_lookups(
        messages, DEVICE_KEY, next_time=next_non_null("event_time")
    ).dropna()
    interval = F.col("interval_seconds")
    is_overdue = elapsed("event_time", "next_time", SECOND) > grace_factor * interval
    return (
        with_setting_as_of(with_next_time, settings, "event_time", "interval_seconds")
        .filter(is_finite(interval) & (interval > 0))
        .groupBy(
            (F.col("rssi") - F.pmod("rssi", F.lit(bucket_width_db))).alias("rssi_from")
        )
        .agg(
            F.count_distinct("device_id").alias("devices"),
            F.count("*").alias("messages"),
            F.count_if(is_overdue).alias("overdue"),
        )
        .withColumn("overdue_share", F.col("overdue") / F.col("messages"))
    )
