"""Missing telemetry detection: reporting gaps, device availability and site outages."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.functions.columns import all_not_null
from gaugeflow.functions.times import (
    DAY,
    HOUR,
    MILLISECOND,
    SECOND,
    Period,
    bucket_number,
    floor_time,
    micros,
    micros_between,
    micros_into_bucket,
    shift_time,
    utc_date,
)
from gaugeflow.operators.quantiles import exact_quantiles, nearest_rank
from gaugeflow.operators.sizing import join_lookup
from gaugeflow.operators.timeline import with_window_lookups, previous_non_null
from gaugeflow.readings import with_setting_as_of
from gaugeflow.schemas import DEVICE_KEY, MESSAGE_KEY
from gaugeflow.sources.scratch import materialize


def find_unusual_gaps(
    readings: DataFrame, factor: float = 3, min_gap_count: int = 10
) -> DataFrame:
    """Find gaps between a device's reports that exceed ``factor`` times its median gap."""
    report_times = (
        readings.filter(all_not_null(*MESSAGE_KEY)).select(*MESSAGE_KEY).distinct()
    )
    gaps = materialize(
        with_window_lookups(
            report_times, DEVICE_KEY, gap_start=previous_non_null("event_time")
        )
        .filter(F.col("gap_start").isNotNull())
        .withColumn("pause", micros_between("gap_start", "event_time"))
    )
    median_gaps = exact_quantiles(gaps, DEVICE_KEY, "pause", usual=nearest_rank(50))
    return (
        join_lookup(
            gaps,
            median_gaps.filter(F.col("group_size") >= min_gap_count),
            DEVICE_KEY,
            "event_time",
        )
        .filter(F.col("pause") > factor * F.col("usual"))
        .select(
            *DEVICE_KEY,
            "gap_start",
            F.col("event_time").alias("gap_end"),
            (F.col("pause") / micros(SECOND)).alias("gap_seconds"),
            (F.col("usual") / micros(SECOND)).alias("usual_seconds"),
        )
    )


def availability(readings: DataFrame, settings: DataFrame, period: Period) -> DataFrame:
    """Compute the fraction of reporting slots containing a report, per enabled device and UTC day.

    The slot length is the reporting interval in effect at the start of the day.
    """
    interval = F.col("interval_seconds")
    slot_micros = F.floor(interval * (SECOND / MILLISECOND) + 0.5) * micros(MILLISECOND)
    enabled_device_days = materialize(
        _get_enabled_devices_per_step(settings, period, DAY, "interval_seconds")
        .filter(interval.between(MILLISECOND.total_seconds(), DAY.total_seconds()))
        .select(*DEVICE_KEY, "step_start", slot_micros.alias("slot_micros"))
    )
    device_day_key = [*DEVICE_KEY, "step_start"]
    slot_number = F.floor(micros_into_bucket("event_time", DAY) / F.col("slot_micros"))
    reports = _get_reports_in_period(readings, period).distinct()
    reports = reports.withColumn("step_start", floor_time("event_time", DAY))
    filled_slot_counts = (
        join_lookup(reports, enabled_device_days, device_day_key, "event_time")
        .groupBy(*device_day_key)
        .agg(F.count_distinct(slot_number).alias("filled"))
    )
    return (
        enabled_device_days.join(filled_slot_counts, device_day_key, "left")
        .select(
            *DEVICE_KEY,
            utc_date("step_start").alias("event_date"),
            F.ceil(micros(DAY) / F.col("slot_micros")).alias("expected_slots"),
            F.coalesce("filled", F.lit(0)).alias("filled_slots"),
        )
        .withColumn("availability", F.col("filled_slots") / F.col("expected_slots"))
    )


def detect_site_outages(
    readings: DataFrame,
    settings: DataFrame,
    period: Period,
    min_devices: int = 3,
    min_offline_percent: int = 80,
) -> DataFrame:
    """Find runs of consecutive hours in which most of a site's enabled devices did not report.

    These suggest a site power or network failure, not device faults. ``period`` must start on the hour.
    """
    enabled_devices = _get_enabled_devices_per_step(
        settings, period, HOUR, "site_id"
    ).dropna(subset="site_id")
    hour = floor_time("event_time", HOUR).alias("step_start")
    reporting_devices = (
        _get_reports_in_period(readings, period).select(*DEVICE_KEY, hour).distinct()
    )
    device_count = F.col("members")
    offline_count = F.col("silent")
    outage_hours = (
        enabled_devices.join(
            reporting_devices.withColumn("heard", F.lit(True)),
            [*DEVICE_KEY, "step_start"],
            "left",
        )
        .groupBy("site_id", "step_start")
        .agg(
            F.count("*").alias("members"), F.count_if(F.isnull("heard")).alias("silent")
        )
        .filter(
            (device_count >= min_devices)
            & (100 * offline_count >= min_offline_percent * device_count)
        )
    )
    # Gaps and islands: hour number minus row number is constant across consecutive outage hours.
    row_number = F.row_number().over(
        Window.partitionBy("site_id").orderBy("step_start")
    )
    return (
        outage_hours.withColumn(
            "outage", bucket_number("step_start", HOUR) - row_number
        )
        .groupBy("site_id", "outage")
        .agg(
            F.min("step_start").alias("outage_start"),
            shift_time(F.max("step_start"), HOUR).alias("outage_end"),
            F.count("*").alias("dark_hours"),
            F.max(offline_count).alias("max_silent"),
        )
        .drop("outage")
    )


def _get_reports_in_period(readings: DataFrame, period: Period) -> DataFrame:
    return readings.filter(
        all_not_null(*DEVICE_KEY) & period.contains("event_time")
    ).select(*MESSAGE_KEY)


def _get_enabled_devices_per_step(
    settings: DataFrame, period: Period, step: timedelta, setting_column: str
) -> DataFrame:
    """Return one row per enabled device and ``step_start``, with ``setting_column`` as of that time."""
    devices = settings.select(*DEVICE_KEY).distinct()
    device_steps = devices.withColumn("step_start", F.explode(period.steps(step)))
    return with_setting_as_of(
        device_steps, settings, "step_start", "enabled", setting_column
    ).filter("enabled")
