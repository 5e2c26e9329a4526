"""Completeness checks for the lake: ingestion gaps and numeric values lost in parsing."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.functions.times import (
    DAY,
    MINUTE,
    Period,
    bucket_number,
    bucket_start,
    micros_into_bucket,
    shift_time,
)
from gaugeflow.operators.runs import find_runs
from gaugeflow.operators.sizing import broadcast_if_small
from gaugeflow.schemas import READING_COLUMNS
from gaugeflow.sources.scratch import materialize

# Matches a number with an optional decimal point or comma, and an optional suffix. A comma followed
# by three digits could be a thousands separator, so it is not matched.
NUMBER_AND_SUFFIX_PATTERN = r"^ *([+-]?\d+(?:\.\d+|,\d\d?)?) *([^\d ,.][^ ]*)? *\z"

CELSIUS = "°C"
FAHRENHEIT = ("F", "°F")


def find_ingestion_gaps(
    readings: DataFrame,
    period: Period,
    bucket_size: timedelta = 15 * MINUTE,
    min_share: float = 1 / 3,
) -> DataFrame:
    """Find intervals where the device count is below ``min_share`` of its time-of-day baseline.

    A whole fleet rarely stops reporting at once, so these are the intervals to replay or backfill.
    The baseline is a median weighted by device count, so empty buckets can't lower it. Only readings
    in ``period`` are considered, and gaps are only reported between the first and last buckets with
    enough devices.
    """
    device_counts = materialize(
        readings.filter(period.contains("event_time"))
        .groupBy(bucket_number("event_time", bucket_size).alias("number"))
        .agg(F.count_distinct("device_id").alias("devices"))
    )
    first_bucket, last_bucket = device_counts.agg(
        F.min("number"), F.max("number")
    ).first()
    buckets = readings.sparkSession.range(
        first_bucket or 0, (last_bucket or 0) + 1
    ).toDF("number")
    time_of_day_window = Window.partitionBy(micros_into_bucket("bucket_start", DAY))
    coverage = materialize(
        buckets.join(device_counts, "number", "left")
        .fillna(0)
        .withColumn("bucket_start", bucket_start("number", bucket_size))
        .withColumn(
            "usual",
            F.percentile("devices", 0.5, F.col("devices")).over(time_of_day_window),
        )
        .withColumn("thin", F.col("devices") < min_share * F.col("usual"))
    )
    covered_bounds = (
        coverage.filter("NOT thin").agg(F.min("number"), F.max("number")).first()
    )
    gap_buckets = coverage.filter(
        F.col("thin") & F.col("number").between(*covered_bounds)
    )
    aggregates = {"found": (F.sum, "devices"), "expected": (F.sum, "usual")}
    return find_runs(
        gap_buckets, [], "thin", "bucket_start", max_pause=bucket_size, **aggregates
    ).select(
        F.col("start_time").alias("gap_start"),
        shift_time("last_time", bucket_size).alias("gap_end"),
        (F.col("found") / F.col("row_count")).alias("mean_devices"),
        (F.col("expected") / F.col("row_count")).alias("usual_devices"),
    )


def find_repairable_values(readings: DataFrame, ranges: DataFrame) -> DataFrame:
    """Find readings whose string value holds a number that failed to parse or was parsed incorrectly.

    ``repair`` is 'decimal_comma' for ``24,7``; 'unit_suffix' for ``23.8 °C``, if that is the
    variable's unit; or 'fahrenheit' for ``72F``, which is otherwise stored as 72 degrees Celsius.
    """
    digits = F.col("digits")
    suffix = F.col("suffix")
    unit = F.col("unit")
    number = F.translate(digits, ",", ".").try_cast("double")
    repair_type = (
        F.when(suffix == "", F.when(digits.contains(","), "decimal_comma"))
        .when(suffix == unit, "unit_suffix")
        .when(F.upper(suffix).isin(*FAHRENHEIT) & (unit == CELSIUS), "fahrenheit")
    )
    repaired_value = F.when(
        F.col("repair") == "fahrenheit", (number - 32) * 5 / 9
    ).otherwise(number)
    is_repair_candidate = F.col("double_val").isNull() | F.upper("string_val").contains(
        "F"
    )
    return (
        readings.filter(is_repair_candidate)
        .join(
            broadcast_if_small(ranges.select("variable_id", "unit")),
            "variable_id",
            "left",
        )
        .withColumn(
            "digits", F.regexp_extract("string_val", NUMBER_AND_SUFFIX_PATTERN, 1)
        )
        .withColumn(
            "suffix", F.regexp_extract("string_val", NUMBER_AND_SUFFIX_PATTERN, 2)
        )
        .withColumn("repair", repair_type)
        .dropna(subset="repair")
        .select(*READING_COLUMNS, repaired_value.alias("repaired_value"), "repair")
    )
