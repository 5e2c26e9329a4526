"""Streaming alerts for values outside a variable's fixed range or far from a series' baseline."""

from collections.abc import Iterable, Iterator
from datetime import timedelta

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState

from gaugeflow.functions.numbers import robust_z_score
from gaugeflow.functions.times import HOUR, block_of_day
from gaugeflow.messages.wire import decode_readings
from gaugeflow.operators.quantiles import median_and_mad
from gaugeflow.operators.sizing import is_broadcastable, join_salted, prefilter_by_keys
from gaugeflow.operators.timeline import (
    slice_by_range,
    preceding_max,
    in_slices,
    with_window_lookups,
    previous_non_null,
)
from gaugeflow.readings import is_timely, measurements, points, with_range
from gaugeflow.schemas import READING_KEY, SERIES_KEY
from gaugeflow.sources.logs import Log
from gaugeflow.sources.tables import ParquetTable
from gaugeflow.streaming.control import (
    MicroBatch,
    StreamOptions,
    cached,
    start_foreach_batch,
)

RANGE_ALERT_SCHEMA = (
    "log_offset bigint, device_id string, variable_id string, event_time timestamp, "
    "double_val double, alert string"
)
ALERT_STATE_SCHEMA = (
    "device_id string, variable_id string, outside boolean, raised boolean"
)
LATEST_TIME_SCHEMA = "device_id string, variable_id string, newest_micros bigint"
SENTINEL_OFFSET = -(2**62)
BASELINE_SCHEMA = "device_id string, variable_id string, day_block int, median_value double, mad double"
BASELINE_KEY = [*SERIES_KEY, "day_block"]
BASELINE_BLOCK_DURATION = 3 * HOUR
BASELINE_ALERT_SCHEMA = (
    "log_offset bigint, device_id string, variable_id string, event_time timestamp, "
    "double_val double, median_value double, mad double, score double"
)


def range_alert_table(spark: SparkSession, path: str) -> ParquetTable:
    return ParquetTable(spark, path, RANGE_ALERT_SCHEMA)


def alert_state_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the small table of series last seen ``outside`` their range or with alerts ``raised``."""
    return ParquetTable(spark, path, ALERT_STATE_SCHEMA)


def start_range_alerts(
    spark: SparkSession,
    readings: Log,
    ranges: DataFrame,
    alerts: ParquetTable,
    state: ParquetTable,
    options: StreamOptions,
    max_clock_skew: timedelta = HOUR,
) -> StreamingQuery:
    """Raise an alert after two consecutive out-of-range readings; clear it after two in range.

    Each series is processed in arrival order, skipping readings that don't advance its event time.
    Spark's state store holds the max event time per series, while ``state`` holds only series that
    are out of range or alerting. Batch cost therefore scales with the series in the batch and the
    open alerts, not with fleet size.
    """
    alert_status = F.when(F.col("raised"), "raised").otherwise("cleared")

    def process_batch(batch: MicroBatch) -> None:
        state_files = state.contents()
        with (
            cached(batch.rows) as batch_df,
            cached(
                _filter_in_order_readings(batch_df, state_files.read())
            ) as in_order_df,
            cached(_debounce(in_order_df)) as debounced_df,
        ):
            transitions = debounced_df.where("changes_state").withColumn(
                "alert", alert_status
            )
            batch.append_to(alerts, transitions, rebalance=True)
            last_state = F.max_by(F.struct("outside", "raised"), "event_time").alias(
                "last"
            )
            updated_state = (
                debounced_df.groupBy(*SERIES_KEY)
                .agg(last_state)
                .select(*SERIES_KEY, "last.*")
            )
            unchanged_state = state_files.read().join(
                updated_state, SERIES_KEY, "left_anti"
            )
            state.rewrite(
                state_files,
                unchanged_state.union(updated_state.where("outside OR raised")),
                batch.marks,
            )

    decoded_df = decode_readings(options.subscribe(spark, readings))
    on_time_df = measurements(decoded_df).where(
        is_timely(max_clock_skew, max_clock_skew)
    )
    is_out_of_range = ~F.col("double_val").between(
        F.col("min_value"), F.col("max_value")
    )
    flagged_df = with_range(on_time_df, ranges).select(
        "log_offset", *READING_KEY, "double_val", is_out_of_range.alias("outside")
    )
    with_previous_times = flagged_df.unionByName(
        _get_previous_max_times(flagged_df), allowMissingColumns=True
    )
    return start_foreach_batch(with_previous_times, options, state, process_batch)


def _get_previous_max_times(readings: DataFrame) -> DataFrame:
    """Return the max event time from earlier batches, if any, for each series in the batch."""
    event_times = readings.select(
        *SERIES_KEY, F.unix_micros("event_time").alias("micros")
    )
    return (
        event_times.mapInArrow(_preaggregate_max_times, LATEST_TIME_SCHEMA)
        .groupBy(*SERIES_KEY)
        .applyInPandasWithState(
            _update_max_time_state,
            LATEST_TIME_SCHEMA,
            "micros bigint",
            "append",
            "NoTimeout",
        )
    )


def _preaggregate_max_times(
    chunks: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in chunks:
        max_times = (
            pa.table(chunk)
            .group_by(SERIES_KEY, use_threads=False)
            .aggregate([("micros", "max")])
        )
        yield from max_times.rename_columns(
            {"micros_max": "newest_micros"}
        ).to_batches()


def _update_max_time_state(
    series: tuple, parts: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    previous_state = state.getOption or ()
    state.update(
        (max([*previous_state, *(int(pdf.newest_micros.max()) for pdf in parts)]),)
    )
    if previous_state:
        yield pd.DataFrame(
            [(*series, *previous_state)], columns=[*SERIES_KEY, "newest_micros"]
        )


def _filter_in_order_readings(batch_df: DataFrame, alert_state: DataFrame) -> DataFrame:
    """Return each series' previous state row and the readings that advance its max event time."""
    new_readings = batch_df.where(F.col("newest_micros").isNull()).drop("newest_micros")
    previous_times = batch_df.dropna(subset="newest_micros").select(
        *SERIES_KEY,
        F.lit(SENTINEL_OFFSET).alias("log_offset"),
        F.timestamp_micros("newest_micros").alias("event_time"),
    )
    previous_state = previous_times.join(alert_state, SERIES_KEY, "left").fillna(False)
    combined_df = new_readings.unionByName(previous_state, allowMissingColumns=True)
    combined_df = in_slices(
        combined_df, SERIES_KEY, slice_by_range(new_readings, "log_offset")
    )
    with_running_max = with_window_lookups(
        combined_df, SERIES_KEY, "log_offset", newest=preceding_max("event_time")
    )
    is_newer = F.col("newest").isNull() | (F.col("event_time") > F.col("newest"))
    return with_running_max.where(is_newer).drop("newest")


def _debounce(in_order_df: DataFrame) -> DataFrame:
    """Flag whether the alert is ``raised`` after each reading and if the reading ``changes_state``.

    No loop is needed: the state is the last ``outside`` value shared by two consecutive readings.
    """
    lagged_df = with_window_lookups(
        in_order_df, SERIES_KEY, "log_offset", was_outside=previous_non_null("outside")
    )
    is_out_of_range = F.col("outside")
    confirmed_state = F.coalesce(
        "raised", F.when(is_out_of_range == F.col("was_outside"), is_out_of_range)
    )
    was_raised = F.coalesce("was_raised", F.lit(False))
    is_raised = F.coalesce(confirmed_state, was_raised)
    changes_state = F.col("raised").isNull() & (is_raised != was_raised)
    with_previous_state = with_window_lookups(
        lagged_df,
        SERIES_KEY,
        "log_offset",
        was_raised=previous_non_null(confirmed_state),
    )
    return with_previous_state.withColumns(
        {"raised": is_raised, "changes_state": changes_state}
    )


def baseline_table(spark: SparkSession, path: str) -> ParquetTable:
    return ParquetTable(spark, path, BASELINE_SCHEMA)


def learn_baselines(history: DataFrame, min_points: int = 8) -> DataFrame:
    """Compute the median and median absolute deviation per series and time-of-day block."""
    block_cols = {"day_block": block_of_day("event_time", BASELINE_BLOCK_DURATION)}
    baselines_df = median_and_mad(
        points(history).withColumns(block_cols),
        BASELINE_KEY,
        "value",
        sized_by=measurements(history).withColumns(block_cols),
    )
    return baselines_df.where(F.col("group_size") >= min_points).drop("group_size")


def baseline_alert_table(spark: SparkSession, path: str) -> ParquetTable:
    return ParquetTable(spark, path, BASELINE_ALERT_SCHEMA)


def start_baseline_alerts(
    spark: SparkSession,
    readings: Log,
    baselines: ParquetTable,
    alerts: ParquetTable,
    options: StreamOptions,
    threshold: float = 5.0,
) -> StreamingQuery:
    """Append readings that are outliers relative to their series' time-of-day baseline.

    The stream uses the baselines stored at startup and never updates them. If they are too large to
    broadcast, each batch prefilters them by join key and uses a salted join.
    """
    baselines_df = baselines.read()
    can_broadcast = is_broadcastable(baselines_df)

    def write_alerts(batch: MicroBatch, joined_df: DataFrame) -> None:
        scored_df = joined_df.withColumn(
            "score", robust_z_score("double_val", "median_value", "mad")
        )
        batch.append_to(
            alerts, scored_df.where(F.abs("score") > threshold), rebalance=True
        )

    def process_batch(batch: MicroBatch) -> None:
        if can_broadcast:
            write_alerts(
                batch, batch.rows.join(F.broadcast(baselines_df), BASELINE_KEY)
            )
            return
        with cached(batch.rows) as batch_df:
            batch_baselines = prefilter_by_keys(
                baselines_df, batch_df.select(*BASELINE_KEY)
            )
            write_alerts(
                batch,
                join_salted(batch_df, batch_baselines, BASELINE_KEY, "log_offset"),
            )

    measurements_df = measurements(decode_readings(options.subscribe(spark, readings)))
    day_block = block_of_day("event_time", BASELINE_BLOCK_DURATION).alias("day_block")
    bucketed_df = measurements_df.select(
        "log_offset", *READING_KEY, "double_val", day_block
    )
    return start_foreach_batch(bucketed_df, options, alerts, process_batch)
