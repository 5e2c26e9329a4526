"""Distinct counts, quantiles and samples whose size is independent of series and fleet size."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.functions.times import utc_date
from gaugeflow.operators.ranking import top_per_group
from gaugeflow.readings import has_key, measurements, points, summary_aggregates
from gaugeflow.schemas import READING_KEY, SERIES_KEY
from gaugeflow.sources.tables import ParquetTable

# 2^14 registers: at most 16 kB per sketch, and a standard error of 0.8%.
HLL_PRECISION = 14

DEVICE_SKETCH_SCHEMA = (
    "variable_id string, event_date date, row_count bigint, devices binary"
)


def device_sketch_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the table of HyperLogLog sketches of reporting devices, one per variable and day."""
    return ParquetTable(spark, path, DEVICE_SKETCH_SCHEMA)


def build_device_sketches(readings: DataFrame) -> DataFrame:
    """Build ``device_sketch_table`` rows. IDs are hashed because the sketch skips empty strings."""
    sketch = F.hll_sketch_agg(F.xxhash64("device_id"), HLL_PRECISION)
    return (
        readings.filter(has_key())
        .groupBy("variable_id", utc_date("event_time").alias("event_date"), "device_id")
        .count()
        .groupBy("variable_id", "event_date")
        .agg(F.sum("count").alias("row_count"), sketch.alias("devices"))
    )


def estimate_distinct_devices(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate distinct ``devices`` per variable over an inclusive date range."""
    in_range = sketches.filter(F.col("event_date").between(start_date, end_date))
    estimate = F.hll_sketch_estimate(F.hll_union_agg("devices"))
    return in_range.groupBy("variable_id").agg(estimate.alias("devices"))


def estimate_active_devices(sketches: DataFrame) -> DataFrame:
    """Estimate distinct devices per variable for each day and its trailing seven-day window."""
    is_same_day = F.col("days_later") == 0
    daily_estimate = F.when(is_same_day, F.hll_sketch_estimate("devices"))
    return (
        sketches.withColumn("days_later", F.explode(F.sequence(F.lit(0), F.lit(6))))
        .groupBy(
            "variable_id", F.date_add("event_date", "days_later").alias("event_date")
        )
        .agg(
            F.max(F.when(is_same_day, F.col("row_count"))).alias("row_count"),
            F.max(daily_estimate).alias("devices_day"),
            F.hll_sketch_estimate(F.hll_union_agg("devices")).alias("devices_week"),
        )
        .filter(F.col("row_count").isNotNull())
    )


def estimate_series_quantiles(
    readings: DataFrame,
    percentiles: Sequence[int] = (1, 50, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate percentiles per series, with a relative rank error of at most ``rank_error``."""
    fractions = [percentile / 100 for percentile in percentiles]
    estimates = F.percentile_approx("double_val", fractions, round(1 / rank_error))
    percentile_cols = [
        F.col("estimates")[i].alias(f"p{p:02d}") for i, p in enumerate(percentiles)
    ]
    return (
        measurements(readings)
        .groupBy(*SERIES_KEY)
        .agg(*summary_aggregates(), estimates.alias("estimates"))
        .select(*SERIES_KEY, "readings", "min_value", "max_value", *percentile_cols)
    )


def sample_series(readings: DataFrame, size: int = 20, seed: int = 0) -> DataFrame:
    """Sample up to ``size`` points per series, with a ``weight`` that scales to the full series.

    Selects the points with the smallest hashes, so the sample is uniform and is deterministic for
    the same data and seed.
    """
    values = points(readings)
    hash_order = [F.xxhash64(*READING_KEY, F.lit(seed)), "event_time"]
    sampled = top_per_group(values, SERIES_KEY, hash_order, size, "draw")
    weight = F.greatest(F.count("value") / size, F.lit(1.0))
    weights = values.groupBy(*SERIES_KEY).agg(weight.alias("weight"))
    return sampled.join(weights, SERIES_KEY).select(*READING_KEY, "value", "weight")
