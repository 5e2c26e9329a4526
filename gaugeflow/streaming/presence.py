"""Device presence tracking from the raw log: silence alerts and sessionization.

Both jobs detect gaps longer than a threshold. Such a gap cannot fit inside a time bucket as wide as
the threshold, so each batch is pre-aggregated to one span per device and bucket before sorting.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gaugeflow.functions.columns import all_not_null
from gaugeflow.functions.times import (
    HOUR,
    bucket_number,
    follows_within,
    micros,
    shift_time,
    utc_date,
)
from gaugeflow.messages.raw import parse_messages, variable_count
from gaugeflow.operators.sizing import broadcast_if_small
from gaugeflow.schemas import DEVICE_KEY, MESSAGE_KEY
from gaugeflow.sources.logs import Log
from gaugeflow.sources.tables import ParquetTable
from gaugeflow.streaming.control import (
    MicroBatch,
    StreamOptions,
    cached,
    start_foreach_batch,
)

SILENCE_SCHEMA = "device_id string, last_heard timestamp, alert_time timestamp, back_at timestamp, stage string"
REPORTING = "reporting"
WATCHED = "watched"
SILENT = "silent"
RETURNED = "returned"
LOG_CLOCK_MARKER = "latest arrival and next review, in epoch microseconds"

# Number of full scans of the fleet per inactivity timeout period.
CHECKS_PER_TIMEOUT = 3

SESSION_SCHEMA = (
    "device_id string, session_start timestamp, session_end timestamp, messages bigint, "
    "readings bigint, end_date date"
)
MAX_SESSION_DAYS_MARKER = "most days from a session's start to its end"


def silence_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the table of last-seen times and of open ('silent') and resolved ('returned') alerts."""
    return ParquetTable(spark, path, SILENCE_SCHEMA, ["stage"])


def silence_alerts(table: ParquetTable) -> DataFrame:
    """Return all silence alerts. ``back_at`` is null while the device is still silent."""
    return table.read().filter(F.col("stage").isin(SILENT, RETURNED)).drop("stage")


def start_silence_alerts(
    spark: SparkSession,
    raw_log: Log,
    sink: ParquetTable,
    options: StreamOptions,
    timeout: timedelta = 3 * HOUR,
) -> StreamingQuery:
    """Alert when a device is inactive for longer than ``timeout``, and record when it resumes.

    The current time is taken from the latest arrival on the log, so replaying a backlog produces
    the same alerts as a live run. Resolved alerts are append-only.

    Each batch appends the devices it saw. Between full scans of the fleet, it rewrites only the
    'silent' devices and the 'watched' ones, which could time out before the next scan.
    """

    def process_batch(batch: MicroBatch) -> None:
        prev_max_us, next_scan_us = sink.mark(LOG_CLOCK_MARKER, (0, 0))
        bucket = bucket_number("log_time", timeout).alias("bucket")
        spans_df = batch.rows.groupBy(*DEVICE_KEY, bucket).agg(
            F.min("log_time").alias("first_heard"),
            F.max("log_time").alias("last_heard"),
        )
        with cached(spans_df.drop("bucket")) as new_spans_df:
            batch_max_us = new_spans_df.agg(F.max(F.unix_micros("last_heard"))).first()[
                0
            ]
            now_us = max(batch_max_us or 0, prev_max_us)
            stages = [WATCHED, SILENT]
            if now_us >= next_scan_us:
                next_scan_us = now_us + micros(timeout) // CHECKS_PER_TIMEOUT
                stages.append(REPORTING)
            affected = sink.contents([stage] for stage in stages)
            updated_df = _detect_silences(
                new_spans_df.dropna(), affected.read(), now_us, next_scan_us, timeout
            )
            sink.rewrite(
                affected,
                updated_df,
                {**batch.marks, LOG_CLOCK_MARKER: (now_us, next_scan_us)},
            )

    arrivals_df = parse_messages(options.subscribe(spark, raw_log)).select(
        *DEVICE_KEY, "log_time"
    )
    return start_foreach_batch(arrivals_df, options, sink, process_batch)


def _detect_silences(
    new_spans_df: DataFrame,
    state_df: DataFrame,
    now_us: int,
    next_scan_us: int,
    timeout: timedelta,
) -> DataFrame:
    last_seen_df = state_df.select(
        *DEVICE_KEY, F.col("last_heard").alias("first_heard"), "last_heard"
    )
    window = Window.partitionBy(*DEVICE_KEY).orderBy("last_heard", "first_heard")
    back_at = F.col("back_at")
    alert_time = F.col("alert_time")
    stage = (
        F.when(back_at.isNotNull(), F.when(back_at > alert_time, RETURNED))
        .when(F.timestamp_micros(F.lit(now_us)) > alert_time, SILENT)
        .when(F.timestamp_micros(F.lit(next_scan_us)) > alert_time, WATCHED)
        .otherwise(REPORTING)
    )
    return (
        new_spans_df.unionByName(last_seen_df)
        .withColumn("back_at", F.lead("first_heard").over(window))
        .withColumn("alert_time", shift_time("last_heard", timeout))
        .withColumn("stage", stage)
        .dropna(subset="stage")
    )


def session_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the session table: one row per session, partitioned by its current end date."""
    return ParquetTable(spark, path, SESSION_SCHEMA, ["end_date"])


def start_sessions(
    spark: SparkSession,
    raw_log: Log,
    sink: ParquetTable,
    options: StreamOptions,
    max_gap: timedelta = 3 * HOUR,
) -> StreamingQuery:
    """Incrementally sessionize each device's messages by event time.

    An arbitrarily late message can extend a session or merge two. Spark's session windows require
    a watermark that would drop it, so sessions are merged in the table instead. Only partitions
    that a batch could affect are read, and only those containing a changed session are rewritten.
    """

    def process_batch(batch: MicroBatch) -> None:
        prev_max_days = sink.mark(MAX_SESSION_DAYS_MARKER, 0)
        bucket = bucket_number("event_time", max_gap).alias("bucket")
        spans_df = batch.rows.groupBy(*DEVICE_KEY, bucket).agg(
            F.min("event_time").alias("session_start"),
            F.max("event_time").alias("session_end"),
            F.count("*").alias("messages"),
            F.sum("readings").alias("readings"),
        )
        with (
            cached(spans_df.drop("bucket")) as new_spans_df,
            cached(
                _assign_session_ids(
                    new_spans_df,
                    _read_candidate_sessions(sink, new_spans_df, max_gap),
                    max_gap,
                )
            ) as sessionized_df,
        ):
            superseded_df = sessionized_df.dropna(subset="end_date")
            merged_df = _merge_session_spans(sessionized_df)
            affected = sink.contents(sink.partitions_in(superseded_df))
            unchanged_df = affected.read().join(
                superseded_df, [*DEVICE_KEY, "session_start"], "left_anti"
            )
            (batch_max_days,) = merged_df.agg(
                F.max(F.datediff("end_date", utc_date("session_start")))
            ).first()
            markers = {
                **batch.marks,
                MAX_SESSION_DAYS_MARKER: max(prev_max_days, batch_max_days or 0),
            }
            sink.rewrite(affected, unchanged_df.unionByName(merged_df), markers)

    messages_df = parse_messages(options.subscribe(spark, raw_log)).filter(
        all_not_null(*MESSAGE_KEY)
    )
    reading_counts_df = messages_df.select(
        *MESSAGE_KEY, variable_count().alias("readings")
    )
    return start_foreach_batch(reading_counts_df, options, sink, process_batch)


def _read_candidate_sessions(
    table: ParquetTable, spans_df: DataFrame, max_gap: timedelta
) -> DataFrame:
    """Read the stored sessions that could merge with the new spans.

    A candidate ends on a date covered by a span (padded by ``max_gap``), or at most the longest
    session's length after one. All other partitions are pruned, so even a message from a device
    whose clock is stuck in 1970 does not trigger a full table scan.
    """
    start_date = utc_date(shift_time("session_start", -max_gap))
    end_date = utc_date(shift_time("session_end", max_gap))
    day_bounds = F.unix_date(start_date), F.unix_date(end_date) + table.mark(
        MAX_SESSION_DAYS_MARKER, 0
    )
    day_ranges = spans_df.select(*day_bounds).distinct().collect()
    partition_dates = F.lit([day for (day,) in table.partitions()]).cast("array<date>")
    dates_df = spans_df.sparkSession.tvf.explode(partition_dates).selectExpr(
        "string(col)", "unix_date(col)"
    )
    candidates = table.contents(
        [day]
        for day, epoch_day in dates_df.collect()
        if any(low <= epoch_day <= high for low, high in day_ranges)
    )
    if not candidates:
        return candidates.read()
    earliest_df = spans_df.groupBy(*DEVICE_KEY).agg(
        F.min("session_start").alias("earliest")
    )
    return (
        candidates.read()
        .join(broadcast_if_small(earliest_df), DEVICE_KEY)
        .filter(follows_within("session_end", "earliest", max_gap))
        .drop("earliest")
    )


def _assign_session_ids(
    spans_df: DataFrame, existing_df: DataFrame, max_gap: timedelta
) -> DataFrame:
    """Return the new spans and the existing sessions they merge with, labeled by session ID."""
    window = Window.partitionBy(*DEVICE_KEY).orderBy(
        "session_start", "session_end", "end_date"
    )
    prev_max_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    has_new_span = F.bool_or(F.isnull("end_date")).over(
        Window.partitionBy(*DEVICE_KEY, "session")
    )
    return (
        spans_df.unionByName(existing_df, allowMissingColumns=True)
        .withColumn(
            "after_pause", ~follows_within(prev_max_end, "session_start", max_gap)
        )
        .withColumn("session", F.count_if("after_pause").over(window))
        .withColumn("changed", has_new_span)
        .filter("changed")
    )


def _merge_session_spans(sessionized_df: DataFrame) -> DataFrame:
    merged_df = sessionized_df.groupBy(*DEVICE_KEY, "session").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("messages").alias("messages"),
        F.sum("readings").alias("readings"),
    )
    return merged_df.drop("session").withColumn("end_date", utc_date("session_end"))
