"""Streaming aggregates of the readings log: hourly trends, windows, latest values, top senders."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gaugeflow.functions.columns import all_not_null
from gaugeflow.functions.numbers import is_finite
from gaugeflow.functions.times import (
    HOUR,
    MINUTE,
    floor_time,
    to_interval_string,
    shift_time,
    utc_date,
)
from gaugeflow.messages.wire import decode_readings
from gaugeflow.operators.ranking import top_per_group
from gaugeflow.readings import (
    final_summary_columns,
    has_key,
    is_timely,
    measurements,
    merge_summary_aggregates,
    partial_summary_aggregates,
    summary_aggregates,
)
from gaugeflow.schemas import SERIES_KEY
from gaugeflow.sources.logs import Log
from gaugeflow.sources.tables import ParquetTable
from gaugeflow.streaming.control import (
    MicroBatch,
    StreamOptions,
    cached,
    start_foreach_batch,
    start_file_sink,
    start_upserts,
)

HOURLY_TREND_SCHEMA = (
    "device_id string, variable_id string, hour_start timestamp, readings bigint, "
    "min_value double, max_value double, value_sum double, event_date date"
)
TREND_KEY = [*SERIES_KEY, "hour_start", "event_date"]
LATEST_READING_SCHEMA = (
    "device_id string, event_time timestamp, variable_id string, string_val string, "
    "double_val double, log_offset bigint, bucket int"
)
NUM_LATEST_BUCKETS = 32
SENDER_COUNTER_SCHEMA = "device_id string, records bigint, log_date date"

# With k counters, a count is underestimated by at most 1/(k+1) of the day's records.
MAX_SENDER_COUNTERS = 400


def trend_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the table written by ``start_hourly_trend`` and read by ``hourly_trend``."""
    return ParquetTable(spark, path, HOURLY_TREND_SCHEMA, ["event_date"])


def start_hourly_trend(
    spark: SparkSession, readings: Log, trend: ParquetTable, options: StreamOptions
) -> StreamingQuery:
    """Upsert aggregates per series and event hour, including arbitrarily late readings."""

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        time_cols = {
            "hour_start": floor_time("event_time", HOUR),
            "event_date": utc_date("event_time"),
        }
        return (
            batch_df.withColumns(time_cols)
            .groupBy(*TREND_KEY)
            .agg(*partial_summary_aggregates())
        )

    def merge_aggregates(hourly_df: DataFrame) -> DataFrame:
        return hourly_df.groupBy(*TREND_KEY).agg(*merge_summary_aggregates())

    measurements_df = measurements(
        decode_readings(options.subscribe(spark, readings), keep=())
    )
    return start_upserts(
        measurements_df, options, trend, aggregate_batch, merge_aggregates
    )


def hourly_trend(trend: ParquetTable) -> DataFrame:
    return trend.read().select(*SERIES_KEY, "hour_start", *final_summary_columns())


def start_sliding_windows(
    spark: SparkSession,
    readings: Log,
    windows_path: str,
    untimely_path: str,
    options: StreamOptions,
    length: timedelta = HOUR,
    slide: timedelta = 15 * MINUTE,
    max_late: timedelta = 2 * HOUR,
    max_early: timedelta = HOUR,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Append finalized sliding windows per variable, and write late or early readings separately.

    Event time is validated against arrival time before the watermark is applied, so future-dated
    readings can't close windows early and the watermark never drops an on-time reading.
    """

    def read_valid_readings(job_options: StreamOptions) -> DataFrame:
        decoded_df = decode_readings(job_options.subscribe(spark, readings))
        return decoded_df.filter(
            all_not_null("variable_id", "event_time") & is_finite("double_val")
        )

    is_on_time = is_timely(max_late, max_early)
    windows_options = options.for_job("windows")
    untimely_options = options.for_job("untimely")
    bounds = [
        F.col(f"window.{bound}").alias(f"window_{bound}") for bound in ("start", "end")
    ]
    windows_df = (
        read_valid_readings(windows_options)
        .filter(is_on_time)
        .withWatermark("event_time", to_interval_string(max_late + max_early))
        .groupBy(
            "variable_id",
            F.window(
                "event_time", to_interval_string(length), to_interval_string(slide)
            ),
        )
        .agg(*summary_aggregates())
        .select(
            "variable_id", *bounds, "readings", "min_value", "max_value", "mean_value"
        )
    )
    return (
        start_file_sink(windows_df, windows_options, windows_path),
        start_file_sink(
            read_valid_readings(untimely_options).filter(~is_on_time),
            untimely_options,
            untimely_path,
        ),
    )


def latest_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the table of each series' latest reading, partitioned by device hash bucket."""
    return ParquetTable(spark, path, LATEST_READING_SCHEMA, ["bucket"])


def latest_state(latest: ParquetTable) -> DataFrame:
    return latest.read().drop("bucket")


def start_latest_state(
    spark: SparkSession,
    readings: Log,
    latest: ParquetTable,
    options: StreamOptions,
    max_early: timedelta = HOUR,
) -> StreamingQuery:
    """Upsert the latest reading per series, breaking event-time ties by highest log offset.

    Readings dated over ``max_early`` after arrival are dropped, as they would block later updates.
    """
    decoded_df = decode_readings(options.subscribe(spark, readings))
    valid_df = decoded_df.filter(
        has_key() & (F.col("event_time") <= shift_time("log_time", max_early))
    )
    return start_upserts(
        valid_df, options, latest, _get_latest_readings, _get_latest_readings
    )


def _get_latest_readings(rows: DataFrame) -> DataFrame:
    reading = F.struct("event_time", "log_offset", "string_val", "double_val")
    bucket = F.pmod(F.hash("device_id"), F.lit(NUM_LATEST_BUCKETS)).alias("bucket")
    latest_df = rows.groupBy(*SERIES_KEY).agg(F.max(reading).alias("newest"))
    return latest_df.select(*SERIES_KEY, "newest.*", bucket)


def sender_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the table of daily device counters. A null-device row counts unattributed records."""
    return ParquetTable(spark, path, SENDER_COUNTER_SCHEMA, ["log_date"])


def start_heavy_senders(
    spark: SparkSession,
    readings: Log,
    senders: ParquetTable,
    options: StreamOptions,
    max_counters: int = MAX_SENDER_COUNTERS,
) -> StreamingQuery:
    """Maintain a daily Misra-Gries heavy-hitters sketch of at most ``max_counters`` devices.

    Each batch's counts are added to the daily counts. The count ranked ``max_counters + 1`` is then
    subtracted from all, leaving at most ``max_counters`` positive counts regardless of fleet size.
    """

    def process_batch(batch: MicroBatch) -> None:
        counts = batch.rows.groupBy("device_id", "log_date").agg(
            F.count("*").alias("records")
        )
        with cached(counts) as batch_counts:
            affected_files = senders.contents(senders.partitions_in(batch_counts))
            senders.rewrite(
                affected_files,
                _prune_counters(
                    batch_counts.unionByName(affected_files.read()), max_counters
                ),
                batch.marks,
            )

    decoded_df = decode_readings(options.subscribe(spark, readings))
    device_dates = decoded_df.select(
        "device_id", utc_date("log_time").alias("log_date")
    ).dropna()
    return start_foreach_batch(device_dates, options, senders, process_batch)


def _prune_counters(rows: DataFrame, max_counters: int) -> DataFrame:
    counts = rows.groupBy("log_date", "device_id").agg(
        F.sum("records").alias("records")
    )
    order_by = [F.desc("records"), "device_id"]
    top_counts = top_per_group(
        counts.dropna(), ["log_date"], order_by, max_counters + 1, "place"
    )
    decrement = _sum_over_day(
        F.when(F.col("place") > max_counters, F.col("records")).otherwise(0)
    )
    adjusted_counts = top_counts.withColumn(
        "records", F.col("records") - decrement
    ).drop("place")
    residual_counts = (
        counts.unionByName(adjusted_counts.withColumn("records", -F.col("records")))
        .groupBy("log_date")
        .agg(F.sum("records").alias("records"))
    )
    return adjusted_counts.unionByName(
        residual_counts, allowMissingColumns=True
    ).filter(F.col("records") > 0)


def heavy_senders(
    senders: ParquetTable,
    min_share: float = 0.02,
    max_counters: int = MAX_SENDER_COUNTERS,
) -> DataFrame:
    """Return all devices with at least ``min_share`` of a day's records; may include near misses."""
    cutoff = (min_share - 1 / (max_counters + 1)) * F.col("day_records")
    return (
        senders.read()
        .withColumn("day_records", _sum_over_day(F.col("records")))
        .filter(F.col("device_id").isNotNull() & (F.col("records") >= cutoff))
        .select(
            "log_date",
            "device_id",
            "day_records",
            F.col("records").alias("estimated_records"),
        )
    )


def _sum_over_day(counts: Column) -> Column:
    return F.sum(counts).over(Window.partitionBy("log_date"))
