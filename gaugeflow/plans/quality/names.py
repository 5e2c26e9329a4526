"""Checks for schemaless ingestion: series cardinality growth and inconsistent variable names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.functions.columns import folded
from gaugeflow.functions.times import Period, utc_date
from gaugeflow.operators.sizing import join_lookup
from gaugeflow.readings import has_key
from gaugeflow.schemas import SERIES_KEY
from gaugeflow.sources.scratch import materialize


def compute_series_growth(readings: DataFrame, plausible_period: Period) -> DataFrame:
    """Count new series per UTC day and identify the device that created the most.

    ``short_lived`` counts series with no reading on any later day. Many of them from one device
    suggest firmware that embeds data in its keys, which bloats every per-series table. Timestamps
    outside ``plausible_period`` are used only if a series has no others.
    """
    event_date = utc_date("event_time")
    valid_date = F.when(plausible_period.contains("event_time"), event_date)
    first_date, last_date = (
        F.coalesce(agg_fn(valid_date), agg_fn(event_date)) for agg_fn in (F.min, F.max)
    )
    top_device_order = F.struct(-F.col("series"), "device_id")
    return (
        readings.filter(has_key())
        .groupBy(*SERIES_KEY)
        .agg(first_date.alias("event_date"), (first_date == last_date).alias("brief"))
        .groupBy("event_date", "device_id")
        .agg(F.count("*").alias("series"), F.count_if("brief").alias("brief"))
        .groupBy("event_date")
        .agg(
            F.sum("series").alias("new_series"),
            F.sum("brief").alias("short_lived"),
            F.count("*").alias("devices"),
            F.min_by("device_id", top_device_order).alias("top_device_id"),
            F.max("series").alias("top_device_series"),
        )
    )


def find_name_variants(readings: DataFrame) -> DataFrame:
    """Find variable names that differ from the canonical ``usual_name`` only in case or padding.

    Dashboards match names exactly, so they miss these rows. The canonical spelling is the one sent
    by the most devices, so a single high-volume device can't skew the choice.
    """
    name_stats = materialize(
        readings.dropna(subset="variable_id")
        .groupBy("variable_id")
        .agg(
            F.count_distinct("device_id").alias("devices"),
            F.count("*").alias("row_count"),
        )
        .withColumn("folded", folded("variable_id"))
    )
    usage_order = F.struct(-F.col("devices"), -F.col("row_count"), "variable_id")
    canonical_names = name_stats.groupBy("folded").agg(
        F.min_by("variable_id", usage_order).alias("usual_name")
    )
    return (
        join_lookup(name_stats, canonical_names, ["folded"], "variable_id")
        .filter(F.col("variable_id") != F.col("usual_name"))
        .select("variable_id", "usual_name", "devices", "row_count")
    )
