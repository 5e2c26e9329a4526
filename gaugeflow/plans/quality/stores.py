"""Data quality metrics for stored readings, and reconciliation of the lake and search indexes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.functions.numbers import finite_or_null, is_finite
from gaugeflow.functions.times import (
    HOUR,
    MILLISECOND,
    floor_time,
    build_date_filter,
    utc_date,
)
from gaugeflow.messages.documents import with_search_fields
from gaugeflow.messages.wire import decode_readings
from gaugeflow.operators.membership import filter_likely_matches
from gaugeflow.readings import has_key, summary_aggregates, with_range
from gaugeflow.schemas import MESSAGE_KEY, READING_COLUMNS, READING_KEY, SERIES_KEY
from gaugeflow.sources.scratch import materialize


def build_quality_scorecard(readings: DataFrame, ranges: DataFrame) -> DataFrame:
    """Count incomplete, unparsed, out-of-range and duplicate rows per day and variable."""
    distinct_readings = readings.groupBy(*READING_COLUMNS).agg(
        F.count("*").alias("copies")
    )
    string_val = F.col("string_val")
    double_val = F.col("double_val")
    checks = {
        "no_device": F.col("device_id").isNull(),
        "no_value": string_val.isNull(),
        "not_numeric": string_val.isNotNull() & double_val.isNull(),
        "not_finite": double_val.isNotNull() & ~is_finite(double_val),
        "out_of_range": is_finite(double_val)
        & ~double_val.between(F.col("min_value"), F.col("max_value")),
    }
    copies = F.col("copies")
    return (
        with_range(distinct_readings, ranges, "left")
        .groupBy(utc_date("event_time").alias("event_date"), "variable_id")
        .agg(
            F.sum(copies).alias("row_count"),
            *(
                F.sum(F.when(failed, copies).otherwise(0)).alias(name)
                for name, failed in checks.items()
            ),
            F.sum(copies - 1).alias("surplus"),
        )
    )


def summarize_daily_contents(readings: DataFrame) -> DataFrame:
    """Summarize a store by UTC day and variable, to verify a writer after startup or an outage."""
    return readings.groupBy(
        utc_date("event_time").alias("event_date"), "variable_id"
    ).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("device_id").alias("devices"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
    )


def compute_daily_store_counts(readings: DataFrame, documents: DataFrame) -> DataFrame:
    """Count each store's rows and summarize the lake's finite values per series and UTC event day.

    Aggregating the union of both stores avoids a join and lets null IDs and dates match.
    """

    def tag_source(df: DataFrame, in_lake: bool) -> DataFrame:
        event_date = utc_date("event_time").alias("event_date")
        return df.select(
            *SERIES_KEY, event_date, "double_val", F.lit(in_lake).alias("in_lake")
        )

    combined = tag_source(readings, True).unionByName(
        tag_source(with_search_fields(documents), False)
    )
    return combined.groupBy(*SERIES_KEY, "event_date").agg(
        F.count_if("in_lake").alias("lake_rows"),
        F.count_if(~F.col("in_lake")).alias("index_rows"),
        *summary_aggregates(F.when(F.col("in_lake"), finite_or_null("double_val"))),
    )


def reconcile_stores(readings: DataFrame, documents: DataFrame) -> DataFrame:
    """Compare lake and index row counts per series and day to detect lost or duplicate flushes."""
    lake_rows = F.col("lake_rows")
    index_rows = F.col("index_rows")
    status = (
        F.when(index_rows == 0, "lake_only")
        .when(lake_rows == 0, "index_only")
        .when(lake_rows == index_rows, "equal")
        .otherwise("differs")
    )
    difference = (lake_rows - index_rows).alias("difference")
    return compute_daily_store_counts(readings, documents).select(
        *SERIES_KEY,
        "event_date",
        lake_rows,
        index_rows,
        difference,
        status.alias("verdict"),
    )


def audit_delivery(
    records: DataFrame, readings: DataFrame, documents: DataFrame
) -> DataFrame:
    """Count the log's readings present in each store, grouped by hour of first arrival.

    Uses the stored data rather than checkpoints to show each writer's progress and any dropped
    readings. Readings are keyed by device, variable and event time truncated to the millisecond.
    """

    def select_keys(df: DataFrame, *extra_columns: Column) -> DataFrame:
        event_time = floor_time("event_time", MILLISECOND).alias("event_time")
        return df.select(*SERIES_KEY, event_time, *extra_columns)

    log_keys = materialize(
        select_keys(decode_readings(records).filter(has_key()), F.col("log_time"))
    )
    is_candidate = has_key() & build_date_filter(log_keys)
    lake_keys = select_keys(readings.filter(is_candidate), F.lit(True).alias("lake"))
    index_keys = select_keys(
        with_search_fields(documents).filter(is_candidate), F.lit(True).alias("index")
    )
    stored_keys = lake_keys.unionByName(index_keys, allowMissingColumns=True)
    return (
        filter_likely_matches(stored_keys, log_keys.select(*MESSAGE_KEY))
        .unionByName(log_keys, allowMissingColumns=True)
        .groupBy(*READING_KEY)
        .agg(*(F.min(name).alias(name) for name in ("log_time", "lake", "index")))
        .dropna(subset="log_time")
        .groupBy(floor_time("log_time", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("readings"),
            F.count("lake").alias("in_lake"),
            F.count("index").alias("in_indexes"),
            F.count_if(F.isnull("lake") & F.isnull("index")).alias("in_neither"),
        )
    )
