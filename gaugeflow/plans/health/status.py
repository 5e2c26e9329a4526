"""State timelines, reliability metrics and error context derived from device ``status`` reports."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.functions.times import (
    HOUR,
    MICROSECOND,
    follows_within,
    micros,
    micros_between,
    shift_time,
)
from gaugeflow.operators.runs import find_runs
from gaugeflow.operators.timeline import (
    next_non_null,
    with_window_lookups,
    previous_non_null,
)
from gaugeflow.operators.trailing import with_trailing_stats
from gaugeflow.readings import points, get_status_reports
from gaugeflow.schemas import DEVICE_KEY, SERIES_KEY
from gaugeflow.sources.scratch import materialize

ERROR = "error"
WORKING_STATUSES = ("running", "idle")

# How long a status remains valid without a new report.
STATUS_TIMEOUT = 3 * HOUR


def _is_error_onset() -> Column:
    return (F.col("status") == ERROR) & ~F.col("previous_status").eqNullSafe(ERROR)


def build_state_timeline(
    readings: DataFrame, timeout: timedelta = STATUS_TIMEOUT
) -> DataFrame:
    """Return one row per device and run of consecutive reports with the same status.

    ``end_time`` and ``next_status`` are null if no report follows the run within ``timeout``.
    """
    runs = materialize(
        find_runs(get_status_reports(readings), DEVICE_KEY, "status", max_pause=timeout)
    )
    runs_with_next = with_window_lookups(
        runs,
        DEVICE_KEY,
        "start_time",
        end_time=next_non_null("start_time"),
        next_status=next_non_null("status"),
    )
    within_timeout = follows_within("last_time", "end_time", timeout)
    transition_columns = [
        F.when(within_timeout, F.col(name)).alias(name)
        for name in ("end_time", "next_status")
    ]
    report_count = F.col("row_count").alias("reports")
    return runs_with_next.select(
        *DEVICE_KEY,
        "start_time",
        "last_time",
        "status",
        report_count,
        *transition_columns,
    )


def compute_reliability(
    readings: DataFrame, timeout: timedelta = STATUS_TIMEOUT
) -> DataFrame:
    """Compute hours per status category, failure count, MTBF and MTTR for each device."""
    reports = with_window_lookups(
        get_status_reports(readings),
        DEVICE_KEY,
        previous_status=previous_non_null("status"),
        next_time=next_non_null("event_time"),
    )
    gap_micros = micros_between("event_time", F.coalesce("next_time", "event_time"))
    duration_micros = F.least(gap_micros, F.lit(micros(timeout)))

    def sum_hours(condition: Column) -> Column:
        return F.sum(F.when(condition, duration_micros).otherwise(0)) / micros(HOUR)

    status = F.col("status")
    return (
        reports.groupBy(*DEVICE_KEY)
        .agg(
            sum_hours(status.isin(*WORKING_STATUSES)).alias("up_hours"),
            sum_hours(status == ERROR).alias("error_hours"),
            sum_hours(~status.isin(ERROR, *WORKING_STATUSES)).alias("other_hours"),
            F.count_if(_is_error_onset()).alias("failures"),
        )
        .withColumn("mtbf_hours", F.try_divide("up_hours", "failures"))
        .withColumn("mttr_hours", F.try_divide("error_hours", "failures"))
    )


def compute_error_context(
    readings: DataFrame,
    variables: Sequence[str] = ("temperature", "power"),
    window_duration: timedelta = 3 * HOUR,
) -> DataFrame:
    """Compute each variable's count, mean and maximum before and after every error onset.

    Trailing statistics are read from a probe row at the end of each window. This avoids a range
    join, which would match every onset of a flapping device to thousands of its points.
    """
    reports = with_window_lookups(
        get_status_reports(readings),
        DEVICE_KEY,
        previous_status=previous_non_null("status"),
    )
    onsets = reports.filter(_is_error_onset()).select(
        *DEVICE_KEY, F.col("event_time").alias("error_time")
    )
    window_ends = F.create_map(
        *(F.lit("before"), shift_time("error_time", -MICROSECOND)),
        *(F.lit("after"), shift_time("error_time", window_duration - MICROSECOND)),
    )
    probes = onsets.withColumn("variable_id", F.explode(F.lit(list(variables)))).select(
        "*", F.explode(window_ends).alias("side", "event_time")
    )
    values = points(readings.filter(F.col("variable_id").isin(*variables)))
    trailing_stats = with_trailing_stats(
        values.unionByName(probes, True), SERIES_KEY, window_duration
    )
    aggregations = [
        F.max(F.when(F.col("side") == side, F.col(f"window_{name}"))).alias(
            f"{name}_{side}"
        )
        for side in ("before", "after")
        for name in ("points", "mean", "max")
    ]
    probe_stats = trailing_stats.filter(F.col("side").isNotNull())
    return probe_stats.groupBy(*DEVICE_KEY, "error_time", "variable_id").agg(
        *aggregations
    )
