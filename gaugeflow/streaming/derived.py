"""Streams derived from the readings log: deduplicated readings, enriched readings, dew points."""

from collections.abc import Callable, Iterator
from contextlib import nullcontext
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gaugeflow.functions.numbers import is_finite
from gaugeflow.functions.times import (
    DAY,
    HOUR,
    SECOND,
    to_interval_string,
    micros,
    utc_date,
)
from gaugeflow.messages.wire import decode_readings, decode_variables
from gaugeflow.operators.sizing import broadcast_if_small, is_broadcastable
from gaugeflow.readings import has_key, is_valid_range, is_timely, with_setting_as_of
from gaugeflow.schemas import (
    LOG_POSITION_COLUMNS,
    MESSAGE_KEY,
    READING_SCHEMA,
    READING_COLUMNS,
    READING_KEY,
)
from gaugeflow.sources.logs import Log
from gaugeflow.sources.tables import ParquetTable
from gaugeflow.streaming.control import (
    MicroBatch,
    StreamOptions,
    cached,
    start_appends,
    start_foreach_batch,
)

LOG_RETENTION = 168 * HOUR
LATEST_ARRIVAL_MARKER = "latest arrival in epoch microseconds"

ENRICHED_READING_SCHEMA = (
    "log_offset bigint, device_id string, event_time timestamp, variable_id string, "
    "double_val double, site_id bigint, unit string, verdict string, event_date date"
)
DEW_POINT_SCHEMA = (
    "device_id string, event_time timestamp, temperature double, humidity double, "
    "dew_point double, event_date date"
)

# Coefficients and valid input ranges for the Magnus formula over water.
MAGNUS_B = 17.62
MAGNUS_C = 243.12
MAGNUS_RANGES = {"temperature": (-45, 60), "humidity": (1, 100)}


def distinct_table(spark: SparkSession, path: str) -> ParquetTable:
    return ParquetTable(spark, path, READING_SCHEMA)


def start_deduplication(
    spark: SparkSession,
    readings: Log,
    sink: ParquetTable,
    options: StreamOptions,
    state_ttl: timedelta = LOG_RETENTION,
) -> StreamingQuery:
    """Deduplicate readings by key and value, so corrections are not treated as duplicates.

    State is retained for ``state_ttl`` after a reading's arrival, regardless of its event time.
    The watermark would drop older records, such as those from an out-of-order archive replay. Each
    batch therefore also carries every record's log position, so that late records can be re-read
    from the log and written. They are delivered at least once: possibly duplicated, but never lost.
    """
    is_position_row = F.col("log_offset").isNotNull()
    arrival_us = F.unix_micros("log_time")

    def append_batch(batch: MicroBatch) -> None:
        prev_max_us = sink.mark(LATEST_ARRIVAL_MARKER, 0)
        is_late = F.coalesce(
            arrival_us <= prev_max_us - micros(state_ttl), F.lit(False)
        )
        with cached(batch.rows) as df:
            row_count, batch_max_us, late_count = df.agg(
                F.count("*"), F.max(arrival_us), F.count_if(is_late)
            ).first()
            output_df = df.filter(~is_position_row & ~is_late).select(*READING_COLUMNS)
            if late_count:
                offsets_df = broadcast_if_small(
                    df.filter(is_position_row & is_late).select("log_offset")
                )
                late_df = (
                    readings.read(spark)
                    .filter(is_late)
                    .join(offsets_df, "log_offset", "semi")
                )
                output_df = output_df.union(
                    decode_readings(late_df, keep=()).filter(has_key()).distinct()
                )
            if row_count:
                markers = {
                    **batch.marks,
                    LATEST_ARRIVAL_MARKER: max(prev_max_us, batch_max_us or 0),
                }
                sink.publish(sink.stage(output_df, rebalance=False), marks=markers)

    records_df = options.subscribe(spark, readings)
    keyed_df = decode_readings(records_df, keep=["log_time"]).filter(has_key())
    deduplicated_df = (
        keyed_df.mapInArrow(_deduplicate_within_chunks, keyed_df.schema)
        .withColumn("number", _normalize_negative_zero("double_val"))
        .withWatermark("log_time", to_interval_string(state_ttl))
        .dropDuplicatesWithinWatermark([*READING_KEY, "string_val", "number"])
        .drop("number")
    )
    with_positions_df = deduplicated_df.unionByName(
        records_df.select(*LOG_POSITION_COLUMNS), allowMissingColumns=True
    )
    return start_foreach_batch(with_positions_df, options, sink, append_batch)


def _deduplicate_within_chunks(
    chunks: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch before the shuffle, keeping each reading's earliest arrival.

    Spark's streaming deduplication has no map-side step, so a burst of duplicates would skew the
    load onto one task.
    """
    for chunk in chunks:
        grouped = pa.table(chunk).group_by(READING_COLUMNS, use_threads=False)
        deduplicated = grouped.aggregate([("log_time", "min")])
        deduplicated = deduplicated.rename_columns({"log_time_min": "log_time"})
        yield from deduplicated.select(chunk.schema.names).to_batches()


def enrich_readings(
    readings_df: DataFrame, settings_df: DataFrame, ranges_df: DataFrame
) -> DataFrame:
    """Add the device's site as of the event time, the variable's unit and a range check result."""
    value = F.col("double_val")
    range_status = (
        F.when(~is_valid_range(), "no_range")
        .when(~is_finite(value), "no_number")
        .when(value < F.col("min_value"), "low")
        .when(value > F.col("max_value"), "high")
        .otherwise("ok")
    )
    return (
        with_setting_as_of(readings_df, settings_df, "event_time", "site_id")
        .join(broadcast_if_small(ranges_df), "variable_id", "left")
        .select(*readings_df.columns, "site_id", "unit", range_status.alias("verdict"))
    )


def enriched_table(spark: SparkSession, path: str) -> ParquetTable:
    return ParquetTable(spark, path, ENRICHED_READING_SCHEMA, ["event_date"])


def start_enrichment(
    spark: SparkSession,
    readings: Log,
    load_settings: Callable[[], DataFrame],
    load_ranges: Callable[[], DataFrame],
    sink: ParquetTable,
    options: StreamOptions,
) -> StreamingQuery:
    """Append enriched readings, reloading settings and ranges per batch to pick up changes."""

    def append_batch(batch: MicroBatch) -> None:
        settings_df = load_settings()
        # Cache only if the settings are too large to broadcast, as the batch is then read twice.
        with (
            nullcontext(batch.rows)
            if is_broadcastable(settings_df)
            else cached(batch.rows)
        ) as df:
            batch.append_to(sink, enrich_readings(df, settings_df, load_ranges()))

    keyed_df = decode_readings(options.subscribe(spark, readings)).filter(has_key())
    readings_df = keyed_df.withColumn("event_date", utc_date("event_time")).drop(
        "log_time", "string_val"
    )
    return start_foreach_batch(readings_df, options, sink, append_batch)


def dew_point(temperature: Column, humidity: Column) -> Column:
    """Compute the dew point in Celsius from temperature (Celsius) and relative humidity (%)."""
    gamma = F.log(humidity / 100) + MAGNUS_B * temperature / (MAGNUS_C + temperature)
    return MAGNUS_C * gamma / (MAGNUS_B - gamma)


def dew_point_table(spark: SparkSession, path: str) -> ParquetTable:
    return ParquetTable(spark, path, DEW_POINT_SCHEMA, ["event_date"])


def start_dew_point(
    spark: SparkSession,
    readings: Log,
    sink: ParquetTable,
    options: StreamOptions,
    max_late: timedelta = DAY,
    max_early: timedelta = HOUR,
) -> StreamingQuery:
    """Pair each message's temperature and humidity, in any arrival order, and append the dew point.

    The state for a message is its set of values, each tagged with its batch timestamp. A batch
    emits only pairs that contain a new value. Unlike a stream-stream join, this deduplicates before
    the shuffle. The watermark evicts a message's state once any further reading would be too late.
    """
    variable = F.col("variable_id")
    value = _normalize_negative_zero("double_val")
    # In a streaming query this is the micro-batch timestamp, which is stable across replays.
    batch_timestamp = F.current_timestamp()

    def collect_observations(variable_id: str) -> Column:
        is_valid = (variable == variable_id) & value.between(
            *MAGNUS_RANGES[variable_id]
        )
        return F.collect_set(F.when(is_valid, F.col("sighting"))).alias(
            f"{variable_id}_seen"
        )

    def is_new_value(variable_id: str) -> Column:
        previous = F.filter(
            f"{variable_id}_seen", lambda obs: obs["batch"] != batch_timestamp
        )
        return ~F.array_contains(previous["value"], F.col(variable_id))

    messages_df = (
        decode_variables(options.subscribe(spark, readings), list(MAGNUS_RANGES))
        .filter(has_key() & is_timely(max_late, max_early))
        .withColumn(
            "sighting", F.struct(value.alias("value"), batch_timestamp.alias("batch"))
        )
        # Add a second: Spark drops rows exactly on the watermark, but these limits are inclusive.
        .withWatermark("event_time", to_interval_string(max_late + max_early + SECOND))
        .groupBy(*MESSAGE_KEY)
        .agg(collect_observations("temperature"), collect_observations("humidity"))
    )
    pairs_df = (
        messages_df.withColumn(
            "temperature", F.explode(F.array_distinct("temperature_seen.value"))
        )
        .withColumn("humidity", F.explode(F.array_distinct("humidity_seen.value")))
        .filter(is_new_value("temperature") | is_new_value("humidity"))
        .withColumn("dew_point", dew_point(F.col("temperature"), F.col("humidity")))
        .withColumn("event_date", utc_date("event_time"))
    )
    return start_appends(pairs_df, options, sink, output_mode="update")


def _normalize_negative_zero(col_name: str) -> Column:
    """Convert -0.0 to 0.0, since the state store compares keys bytewise and the two differ."""
    return F.col(col_name) + 0.0
