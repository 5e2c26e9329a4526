"""Queries on raw readings: time range scans, latest values per series and pivoted exports."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.functions.columns import all_not_null
from gaugeflow.functions.times import (
    DAY,
    HOUR,
    MICROSECOND,
    SECOND,
    Period,
    elapsed,
    timestamp_literal,
    utc_date,
)
from gaugeflow.readings import NOMINAL_RANGES, has_key, point_of
from gaugeflow.schemas import MESSAGE_KEY, READING_COLUMNS, SERIES_KEY
from gaugeflow.sources.lake import in_partition_range
from gaugeflow.sources.tables import ParquetTable


def scan_time_range(
    lake_df: DataFrame,
    start: datetime,
    end: datetime,
    devices: Sequence[str] | None = None,
    variables: Sequence[str] | None = None,
) -> DataFrame:
    """Return the readings from ``start`` (inclusive) to ``end`` (exclusive).

    Partitions are pruned to this date range plus one day on each side, because a writer in another
    time zone may write rows to an adjacent day's partition.
    """
    period = Period(start, end)
    min_date = (period.start - DAY).date()
    max_date = (period.end - MICROSECOND + DAY).date()
    df = lake_df.filter(
        period.contains("event_time") & in_partition_range(min_date, max_date)
    )
    if devices is not None:
        df = df.filter(F.col("device_id").isin(list(devices)))
    if variables is not None:
        df = df.filter(F.col("variable_id").isin(list(variables)))
    return df.select(*READING_COLUMNS)


def get_latest_values(
    readings_df: DataFrame, as_of_time: datetime, stale_after: timedelta = 6 * HOUR
) -> DataFrame:
    """Return the latest reading before ``as_of_time`` for each series.

    The cutoff excludes future-dated readings caused by device clock skew.
    """
    latest_reading = F.max(F.struct("event_time", "string_val", "double_val")).alias(
        "last"
    )
    age_seconds = F.floor(elapsed("event_time", timestamp_literal(as_of_time), SECOND))
    is_stale = age_seconds > stale_after.total_seconds()
    return (
        readings_df.filter(
            has_key() & (F.col("event_time") < timestamp_literal(as_of_time))
        )
        .groupBy(*SERIES_KEY)
        .agg(latest_reading)
        .select(*SERIES_KEY, "last.*")
        .select(
            *READING_COLUMNS, age_seconds.alias("age_seconds"), is_stale.alias("stale")
        )
    )


def pivot_readings(
    readings_df: DataFrame,
    numeric_variables: Sequence[str] = tuple(NOMINAL_RANGES),
    string_variables: Sequence[str] = ("status",),
) -> DataFrame:
    """Pivot to one row per device and timestamp, with a column per listed variable.

    ``other_variables`` counts the distinct variables that are not listed.
    """
    variable = F.col("variable_id")
    other_variables = F.collect_set(
        F.when(~variable.isin(*numeric_variables, *string_variables), variable)
    )
    return (
        readings_df.filter(all_not_null(*MESSAGE_KEY))
        .groupBy(*MESSAGE_KEY)
        .agg(
            *map(point_of, numeric_variables),
            *(
                F.max(F.when(variable == name, F.col("string_val"))).alias(name)
                for name in string_variables
            ),
            F.size(other_variables).cast("long").alias("other_variables"),
        )
    )


def export_by_day(df: DataFrame, path: str) -> ParquetTable:
    """Write Parquet partitioned by UTC ``event_date``, overwriting any export at ``path``."""
    with_date_df = df.withColumn("event_date", utc_date("event_time"))
    table = ParquetTable(df.sparkSession, path, with_date_df.schema, ["event_date"])
    table.overwrite(with_date_df)
    return table
