"""Ingestion lag and clock skew: device-reported event time compared with message arrival time."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.functions.columns import all_not_null
from gaugeflow.functions.times import DAY, HOUR, MILLISECOND, MINUTE, floor_time, micros
from gaugeflow.messages.raw import parse_messages, extract_readings
from gaugeflow.operators.quantiles import exact_quantiles, nearest_rank
from gaugeflow.operators.sizing import join_lookup
from gaugeflow.operators.timeline import (
    slice_by_range,
    in_slices,
    with_window_lookups,
    previous_non_null,
)
from gaugeflow.schemas import (
    DEVICE_KEY,
    LOG_POSITION_COLUMNS,
    MESSAGE_KEY,
    READING_COLUMNS,
)
from gaugeflow.sources.scratch import materialize

LAG_PERCENTILES = (50, 95, 99)


def _lag_ms() -> Column:
    return (F.unix_millis("log_time") - F.unix_millis("event_time")).alias("lag_ms")


def profile_ingestion_lag(
    records: DataFrame, late_threshold: timedelta = HOUR
) -> DataFrame:
    """Compute volume and exact lag percentiles per arrival hour, to tune triggers and watermarks."""
    arrivals = materialize(
        parse_messages(records).select(
            floor_time("log_time", HOUR).alias("hour_start"),
            F.coalesce(F.octet_length("value"), F.lit(0)).alias("size"),
            _lag_ms(),
        )
    )
    lag = F.col("lag_ms")
    totals = arrivals.groupBy("hour_start").agg(
        F.count("*").alias("records"),
        F.sum("size").alias("payload_bytes"),
        F.count(lag).alias("timed"),
        F.count_if(lag > late_threshold // MILLISECOND).alias("late"),
        F.count_if(lag < 0).alias("early"),
    )
    quantile_specs = {
        f"p{percent}_lag_ms": nearest_rank(percent) for percent in LAG_PERCENTILES
    }
    lag_quantiles = exact_quantiles(
        arrivals.filter(lag.isNotNull()), ["hour_start"], "lag_ms", **quantile_specs
    )
    percentile_cols = [F.col(name).cast("long") for name in quantile_specs]
    return totals.join(lag_quantiles, "hour_start", "left").select(
        "hour_start",
        "records",
        "payload_bytes",
        "timed",
        *percentile_cols,
        "late",
        "early",
    )


def audit_clock_skew(records: DataFrame, tolerance: timedelta = MINUTE) -> DataFrame:
    """Report whether each device's clock is ahead or behind, and how often it jumps backwards.

    Skew is estimated from the median lag, which is robust to a few delayed messages. Messages are
    ordered by arrival time first, because offsets are only ordered within a log partition.
    """
    valid_messages = parse_messages(records).filter(all_not_null(*MESSAGE_KEY))
    sent_ms = F.unix_millis("event_time").alias("sent_ms")
    arrival_micros = F.coalesce(F.unix_micros("log_time"), F.lit(0)).alias("time")
    arrival_order = F.struct(arrival_micros, "log_offset").alias("arrival")
    messages = materialize(
        valid_messages.select("device_id", arrival_order, sent_ms, _lag_ms())
    )

    sliced = in_slices(messages, DEVICE_KEY, slice_by_range(messages, "arrival.time"))
    with_previous = with_window_lookups(
        sliced, DEVICE_KEY, "arrival", before_ms=previous_non_null("sent_ms")
    )
    back_step_ms = F.greatest(F.col("before_ms") - F.col("sent_ms"), F.lit(0))
    back_step_stats = with_previous.groupBy(*DEVICE_KEY).agg(
        F.count_if(back_step_ms > 0).alias("back_steps"),
        F.max(back_step_ms).alias("max_back_step_ms"),
    )

    median_lags = exact_quantiles(
        messages, DEVICE_KEY, "lag_ms", median_lag_ms=nearest_rank(50)
    )
    median = F.col("median_lag_ms")
    tolerance_ms = tolerance // MILLISECOND
    clock_status = (
        F.when(median < -tolerance_ms, "ahead")
        .when(median > tolerance_ms, "behind")
        .otherwise("ok")
    )
    return median_lags.join(back_step_stats, DEVICE_KEY).select(
        "device_id",
        F.col("group_size").alias("messages"),
        median.cast("long"),
        clock_status.alias("clock"),
        "back_steps",
        "max_back_step_ms",
    )


def correct_clock_skew(
    records: DataFrame, tolerance: timedelta = MINUTE, max_delay: timedelta = 7 * DAY
) -> DataFrame:
    """Return the readings affected by clock errors, each with its ``corrected_time``.

    An event time more than ``max_delay`` from the arrival time indicates an unset clock and is
    replaced by the arrival time ('unset_clock'). Otherwise, if a device's median lag is outside the
    tolerance, its event times are shifted by that lag, preserving their spacing ('clock_offset').
    """
    valid_messages = parse_messages(records).filter(all_not_null(*MESSAGE_KEY))
    messages = materialize(
        valid_messages.select(*LOG_POSITION_COLUMNS, *MESSAGE_KEY, "entries", _lag_ms())
    )
    is_unset = F.abs("lag_ms") > max_delay // MILLISECOND
    median_lags = exact_quantiles(
        messages.filter(~is_unset), DEVICE_KEY, "lag_ms", offset_ms=nearest_rank(50)
    )
    clock_offsets = median_lags.filter(F.abs("offset_ms") > tolerance // MILLISECOND)

    offset_micros = F.col("offset_ms").cast("long") * micros(MILLISECOND)
    shifted_time = F.timestamp_micros(F.unix_micros("event_time") + offset_micros)
    corrections = {
        "corrected_time": F.when(is_unset, F.col("log_time")).otherwise(shifted_time),
        "correction": F.when(is_unset, "unset_clock").otherwise("clock_offset"),
    }
    with_offset = join_lookup(messages, clock_offsets, DEVICE_KEY, "log_offset", "left")
    corrected = with_offset.withColumns(corrections).dropna(subset="corrected_time")
    readings = extract_readings(corrected, ["log_offset", *corrections])
    return readings.select("log_offset", *READING_COLUMNS, *corrections)
