"""Group devices at the same site whose values are correlated, directly or through other devices."""

from collections.abc import Iterator
from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.functions.times import HOUR, bucket_number
from gaugeflow.operators.components import connected_components
from gaugeflow.operators.sizing import join_lookup, repartition_across_cores
from gaugeflow.readings import compute_bucket_means, get_latest_settings
from gaugeflow.schemas import DEVICE_KEY
from gaugeflow.sources.scratch import materialize

DEVICES_PER_BLOCK = 1024
TILE_KEY = ["site_id", "row", "column"]

# Variance this small relative to the squared values is floating-point error and counts as zero.
VARIANCE_EPSILON = 1e-12


def find_correlated_groups(
    points: DataFrame,
    settings: DataFrame,
    bucket_size: timedelta = 3 * HOUR,
    min_overlap: int = 24,
    min_correlation: float = 0.95,
    block_size: int = DEVICES_PER_BLOCK,
) -> DataFrame:
    """Assign a ``group_id`` and ``group_size`` to each device that has data points and a site.

    Two devices at a site share an edge if their bucket means correlate over their overlapping
    buckets. Device pairs are never materialized as rows. Each site is split into blocks of bounded
    size, and each pair of blocks is correlated by matrix multiplication in a task that emits at most
    one edge per device. This distributes large sites across the cluster and keeps the groups exact.
    """

    def compute_tile_edges(tile: pd.DataFrame) -> pd.DataFrame:
        tile = tile.sort_values("device_id")
        ids = tile["device_id"].to_numpy()
        matrices = _build_aligned_matrices(tile["buckets"], tile["means"])
        rows, columns = (
            np.flatnonzero(tile["own"] == tile[axis]) for axis in ("row", "column")
        )
        adjacency = np.zeros((len(ids), len(ids)), bool)
        adjacency[np.ix_(rows, columns)] = _compute_adjacency_matrix(
            matrices[:, rows], matrices[:, columns], min_overlap, min_correlation
        )
        star_edges = _iter_star_edges(adjacency | adjacency.T)
        return pd.DataFrame(
            [(ids[a], ids[b]) for a, b in star_edges], columns=["a", "b"]
        )

    sorted_history = F.sort_array(F.collect_list(F.struct("bucket", "mean")))
    devices = materialize(
        compute_bucket_means(points, bucket_size)
        .withColumn("bucket", bucket_number("bucket_start", bucket_size))
        .groupBy(*DEVICE_KEY)
        .agg(sorted_history.alias("history"))
        .join(
            get_latest_settings(settings, "site_id").dropna(subset="site_id"),
            DEVICE_KEY,
        )
        .select(*DEVICE_KEY, "site_id", "history")
    )

    candidates = devices.where(F.size("history") >= min_overlap)
    block_counts = candidates.groupBy("site_id").agg(
        F.ceil(F.count("*") / block_size).alias("blocks")
    )
    block_id = F.pmod(F.xxhash64("device_id"), "blocks")
    tiles = (
        join_lookup(candidates, block_counts, ["site_id"], "device_id")
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            *DEVICE_KEY,
            "site_id",
            block_id.alias("own"),
            F.least(block_id, "other").alias("row"),
            F.greatest(block_id, "other").alias("column"),
            F.col("history.bucket").alias("buckets"),
            F.col("history.mean").alias("means"),
        )
    )
    edges = (
        repartition_across_cores(tiles, TILE_KEY)
        .groupBy(*TILE_KEY)
        .applyInPandas(compute_tile_edges, "a string, b string")
    )

    components = connected_components(edges, "a", "b").withColumnRenamed(
        "node", "device_id"
    )
    grouped = devices.join(components, DEVICE_KEY, "left").select(
        *DEVICE_KEY, "site_id", F.coalesce("root", "device_id").alias("group_id")
    )
    group_sizes = grouped.groupBy("group_id").agg(F.count("*").alias("group_size"))
    with_group_size = join_lookup(grouped, group_sizes, ["group_id"], "device_id")
    return with_group_size.select(*grouped.columns, "group_size")


def _build_aligned_matrices(buckets: pd.Series, means: pd.Series) -> np.ndarray:
    """Build two device-by-bucket matrices: a presence mask and the median-centred bucket means."""
    rows = np.repeat(np.arange(len(buckets)), buckets.map(len))
    unique_buckets, columns = np.unique(
        np.concatenate(buckets.tolist()), return_inverse=True
    )
    matrices = np.zeros((2, len(buckets), len(unique_buckets)))
    matrices[0, rows, columns] = 1
    matrices[1, rows, columns] = np.concatenate(
        [values - np.median(values) for values in means]
    )
    return matrices


def _compute_adjacency_matrix(
    left: np.ndarray, right: np.ndarray, min_overlap: int, min_correlation: float
) -> np.ndarray:
    """Flag correlated device pairs. Multiplying by a presence mask sums over overlapping buckets."""
    (mask_x, x), (mask_y, y) = left, right
    overlap = mask_x @ mask_y.T
    count = np.maximum(overlap, 1)
    sum_x, sum_y = x @ mask_y.T, mask_x @ y.T
    sum_sq_x = np.square(x) @ mask_y.T
    sum_sq_y = mask_x @ np.square(y).T
    ss_xx = sum_sq_x - sum_x * sum_x / count
    ss_yy = sum_sq_y - sum_y * sum_y / count
    ss_xy = x @ y.T - sum_x * sum_y / count
    has_variance = (ss_xx > VARIANCE_EPSILON * sum_sq_x) & (
        ss_yy > VARIANCE_EPSILON * sum_sq_y
    )
    is_correlated = ss_xy >= min_correlation * np.sqrt(np.abs(ss_xx * ss_yy))
    return (overlap >= min_overlap) & has_variance & is_correlated


def _iter_star_edges(adjacency: np.ndarray) -> Iterator[tuple[int, int]]:
    """Yield an edge from each non-root device to the root (lowest index) of its connected component."""
    unvisited = np.ones(len(adjacency), bool)
    for root in range(len(adjacency)):
        frontier = [root] if unvisited[root] else []
        while len(frontier):
            unvisited[frontier] = False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
            yield from ((node, root) for node in frontier)
