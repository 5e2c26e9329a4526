"""Exact k-nearest-neighbour search for low-dimensional vectors, without an all-pairs comparison.

A k-d tree, fitted on a bounded sample, partitions the space into cells with similar row counts. Each
vector is first queried against its own cell. The distance to its k-th neighbour there bounds the
search radius, and the vector is replicated only to the other cells within that radius.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.operators.ranking import top_per_group
from gaugeflow.sources.scratch import materialize

CELL_SIZE = 1024
SAMPLE_PER_CELL = 32
MAX_SAMPLE = 2_000_000

# Number of distances a task computes per block, about 32 MB.
BLOCK_DISTANCES = 4_000_000

MATCH_SCHEMA = "id bigint, match_id bigint, distance double"


def nearest_neighbours(df: DataFrame, k: int, cell_size: int = CELL_SIZE) -> DataFrame:
    """Find each row's ``k`` nearest neighbours with a different owner, or all if there are fewer.

    ``df`` has a unique bigint ``id``, an ``owner`` and a ``vector``, and is scanned several times.
    Returns ``id``, ``match_id``, the Euclidean ``distance`` and ``match_rank``.
    """
    salt = F.pmod(F.xxhash64("id"), F.lit(2**40)) / 2**40
    df = df.select("id", "owner", "vector", salt.alias("lot"))
    tree = _fit_tree(df, cell_size)

    @F.pandas_udf("int")
    def assign_cell(vectors: pd.Series, salts: pd.Series) -> pd.Series:
        return pd.Series(tree.home(np.stack(vectors), salts.to_numpy()), dtype="int32")

    def replicate_to_nearby_cells(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        for batch in filter(len, batches):
            row_idx, cells = tree.within(
                np.stack(batch["vector"]), batch["radius"].to_numpy()
            )
            is_other_cell = cells != batch["cell"].to_numpy()[row_idx]
            yield batch.iloc[row_idx[is_other_cell]].assign(
                cell=cells[is_other_cell].astype("int32")
            )

    def search_other_cell(
        queries: pd.DataFrame, candidates: pd.DataFrame
    ) -> pd.DataFrame:
        return _search_cell(queries, candidates, k)

    def search_own_cell(candidates: pd.DataFrame) -> pd.DataFrame:
        return _search_cell(candidates, candidates, k)

    with_cell = materialize(
        df.withColumn("cell", assign_cell("vector", "lot")).drop("lot")
    )
    same_cell_matches = materialize(
        with_cell.groupBy("cell").applyInPandas(search_own_cell, MATCH_SCHEMA)
    )
    kth_distance = F.when(F.count("*") == k, F.max("distance"))
    search_radii = same_cell_matches.groupBy("id").agg(kth_distance.alias("reach"))
    queries = with_cell.join(search_radii, "id", "left").select(
        *with_cell.columns, F.coalesce("reach", F.lit(math.inf)).alias("radius")
    )
    replicated = queries.mapInPandas(replicate_to_nearby_cells, queries.schema)
    cross_cell_matches = (
        replicated.groupBy("cell")
        .cogroup(with_cell.groupBy("cell"))
        .applyInPandas(search_other_cell, MATCH_SCHEMA)
    )
    return top_per_group(
        same_cell_matches.union(cross_cell_matches),
        ["id"],
        ["distance", "match_id"],
        k,
        "match_rank",
    )


@dataclass(frozen=True)
class _KdTree:
    """A complete k-d tree; node ``n`` has the children ``2n`` and ``2n + 1``, and leaves are cells.

    Ties on a split value are broken by a per-row salt (the ``lot`` column), so even identical
    vectors are distributed across cells.
    """

    depth: int
    axis: np.ndarray
    cut: np.ndarray
    cut_lot: np.ndarray

    def home(self, vectors: np.ndarray, salts: np.ndarray) -> np.ndarray:
        row_idx = np.arange(len(vectors))
        nodes = np.ones(len(vectors), int)
        for _ in range(self.depth):
            offset = vectors[row_idx, self.axis[nodes]] - self.cut[nodes]
            nodes = 2 * nodes + (
                (offset > 0) | ((offset == 0) & (salts >= self.cut_lot[nodes]))
            )
        return nodes

    def within(
        self, vectors: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pair each vector's row index with every cell whose box is strictly within its radius."""
        row_idx = np.arange(len(vectors))
        nodes = np.ones(len(vectors), int)
        box_offsets = np.zeros_like(vectors)
        for _ in range(self.depth):
            offset = vectors[row_idx, self.axis[nodes]] - self.cut[nodes]
            far_offsets = box_offsets.copy()
            far_offsets[np.arange(len(row_idx)), self.axis[nodes]] = offset
            far_in_range = np.linalg.norm(far_offsets, axis=1) < radii[row_idx]
            near_nodes = 2 * nodes + (offset > 0)
            row_idx = np.concatenate([row_idx, row_idx[far_in_range]])
            nodes = np.concatenate([near_nodes, near_nodes[far_in_range] ^ 1])
            box_offsets = np.concatenate([box_offsets, far_offsets[far_in_range]])
        has_positive_radius = radii[row_idx] > 0
        return row_idx[has_positive_radius], nodes[has_positive_radius]


def _fit_tree(df: DataFrame, cell_size: int) -> _KdTree:
    """Fit a k-d tree on a sample, splitting each node at the median of its highest-variance axis."""
    num_rows = max(df.count(), 1)
    num_cells = math.ceil(num_rows / cell_size)
    fraction = min(1.0, min(MAX_SAMPLE, 2 * num_cells * SAMPLE_PER_CELL) / num_rows)
    sample = df.select("vector", "lot").sample(fraction, seed=0).toArrow().to_pandas()
    depth = min((num_cells - 1).bit_length(), max(len(sample) // 2, 1).bit_length() - 1)
    tree = _KdTree(
        depth, np.zeros(2**depth, int), np.zeros(2**depth), np.zeros(2**depth)
    )
    if depth == 0:
        return tree

    points_by_node = {1: np.column_stack([np.stack(sample["vector"]), sample["lot"]])}
    for node in range(1, 2**depth):
        points = points_by_node.pop(node)
        axis = int(np.argmax(points[:, :-1].std(axis=0)))
        points = points[np.lexsort((points[:, -1], points[:, axis]))]
        middle = len(points) // 2
        tree.axis[node], tree.cut[node], tree.cut_lot[node] = (
            axis,
            *points[middle, [axis, -1]],
        )
        points_by_node[2 * node], points_by_node[2 * node + 1] = (
            points[:middle],
            points[middle:],
        )
    return tree


def _search_cell(
    queries: pd.DataFrame, candidates: pd.DataFrame, k: int
) -> pd.DataFrame:
    """Find each query's ``k`` nearest candidates with a different owner. Only these are emitted."""
    if queries.empty or candidates.empty:
        return pd.DataFrame()
    candidate_vectors = np.stack(candidates["vector"])
    query_vectors = np.stack(queries["vector"])
    owner_codes = pd.factorize(pd.concat([candidates["owner"], queries["owner"]]))[0]
    candidate_owners = owner_codes[: len(candidates)]
    query_owners = owner_codes[len(candidates) :, None]
    centred = candidate_vectors - candidate_vectors.mean(axis=0)
    k = min(k, len(candidates))
    half_sq_norms = np.square(centred).sum(axis=1) / 2

    block_size = max(1, BLOCK_DISTANCES // len(candidates))
    top_k_blocks = []
    for block in (
        slice(start, start + block_size) for start in range(0, len(queries), block_size)
    ):
        scores = (
            half_sq_norms
            - (query_vectors[block] - candidate_vectors.mean(axis=0)) @ centred.T
        )
        scores[query_owners[block] == candidate_owners] = np.inf
        top_k_blocks.append(np.argpartition(scores, k - 1, axis=1)[:, :k].copy())
    top_k_idx = np.concatenate(top_k_blocks)
    row_idx, col_idx = np.nonzero(candidate_owners[top_k_idx] != query_owners)
    match_idx = top_k_idx[row_idx, col_idx]
    return pd.DataFrame(
        {
            "id": queries["id"].to_numpy()[row_idx],
            "match_id": candidates["id"].to_numpy()[match_idx],
            "distance": np.linalg.norm(
                query_vectors[row_idx] - candidate_vectors[match_idx], axis=1
            ),
        }
    )
