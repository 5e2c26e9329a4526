"""Control limits computed after removing outliers by iterative sigma clipping."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.operators.sizing import dispatch_by_group_size, join_lookup
from gaugeflow.readings import measurements, points
from gaugeflow.schemas import SERIES_KEY
from gaugeflow.sources.scratch import materialize

# Prevents floating-point rounding errors from clipping a constant series.
CLIP_TOLERANCE = 1e-9

CLIP_RESULT_COLUMNS = ["kept", "rounds", "mean_value", "deviation"]


def compute_sigma_clipped_limits(
    readings: DataFrame, sigmas: float = 3.0, min_points: int = 20
) -> DataFrame:
    """Compute each series' clipped mean and control limits at ``sigmas`` standard deviations.

    Series that fit in a single task are clipped in memory. Larger series use one distributed
    aggregation per iteration.
    """
    if sigmas < 1:
        raise ValueError("clipping at less than one deviation can remove every value")
    clipped_stats = dispatch_by_group_size(
        points(readings),
        SERIES_KEY,
        small=lambda values: _clip_in_task(values, sigmas, min_points),
        large=lambda values: _clip_distributed(values, sigmas, min_points),
        sized_by=measurements(readings),
    )
    mean = F.col("mean_value")
    margin = sigmas * F.col("deviation")
    limits = {"lower_limit": mean - margin, "upper_limit": mean + margin}
    return clipped_stats.withColumns(limits).drop("deviation")


def _clip_in_task(values: DataFrame, sigmas: float, min_points: int) -> DataFrame:
    @F.pandas_udf("kept bigint, rounds int, mean_value double, deviation double")
    def sigma_clip_udf(batch: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [_sigma_clip(samples, sigmas) for samples in batch],
            columns=CLIP_RESULT_COLUMNS,
        )

    return (
        values.groupBy(*SERIES_KEY)
        .agg(F.count("*").alias("points"), F.collect_list("value").alias("values"))
        .where(F.col("points") >= min_points)
        .withColumn("clipped", sigma_clip_udf("values"))
        .select(*SERIES_KEY, "points", "clipped.*")
    )


def _sigma_clip(samples: np.ndarray, sigmas: float) -> tuple[int, int, float, float]:
    samples, iterations = np.sort(samples), 0
    while True:
        mean, stddev = samples.mean(), samples.std()
        outlier_mask = np.abs(samples - mean) > sigmas * stddev + CLIP_TOLERANCE
        if not outlier_mask.any():
            return len(samples), iterations, mean, stddev
        samples = samples[~outlier_mask]
        iterations = iterations + 1


def _clip_distributed(values: DataFrame, sigmas: float, min_points: int) -> DataFrame:
    """Clip each series by iteratively narrowing its bounds, since retained values always form a range."""
    values = materialize(values)
    mean = F.col("mean_value")
    margin = sigmas * F.col("deviation") + CLIP_TOLERANCE
    has_outliers = (F.abs(F.col("least") - mean) > margin) | (
        F.abs(F.col("greatest") - mean) > margin
    )
    in_bounds = F.col("value").between(F.col("least"), F.col("greatest"))
    aggregations = [
        F.count("*").alias("kept"),
        F.avg("value").alias("mean_value"),
        F.stddev_pop("value").alias("deviation"),
        F.min("value").alias("least"),
        F.max("value").alias("greatest"),
    ]

    stats = (
        values.groupBy(*SERIES_KEY)
        .agg(*aggregations)
        .where(F.col("kept") >= min_points)
    )
    stats = materialize(
        stats.withColumns({"points": F.col("kept"), "rounds": F.lit(0)})
    )
    while not stats.where(has_outliers).isEmpty():
        clipped_stats = (
            join_lookup(values, stats.where(has_outliers), SERIES_KEY, "event_time")
            .where(in_bounds & (F.abs(F.col("value") - mean) <= margin))
            .groupBy(*SERIES_KEY, "points", (F.col("rounds") + 1).alias("rounds"))
            .agg(*aggregations)
        )
        stats = materialize(stats.where(~has_outliers).unionByName(clipped_stats))
    return stats.select(*SERIES_KEY, "points", *CLIP_RESULT_COLUMNS)
