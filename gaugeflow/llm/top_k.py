"""Exact top-k search by inner product, using Fagin's threshold algorithm.

Candidates are hash-partitioned into shards and queries into blocks. Each task sorts one shard along
every dimension and searches those lists for one query block; Spark merges the per-shard results.
Pairs with an *oversized* vector, whose products may overflow int64, are scored by brute force with
Python's arbitrary-precision integers.
"""

import heapq
import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

SHARD_ROWS = 32_768
QUERY_BATCH_SIZE = 64

# Inner products of vectors with a squared norm below this limit cannot overflow int64.
MAX_SQUARED_NORM = 2.0**62
INT64_INFO = np.iinfo(np.int64)
NO_SCORE = INT64_INFO.min + 1

# Scores are clamped to int64. ``excess`` holds the overflow amount, or null if the score fits.
HIT_SCHEMA = pa.schema(
    dict.fromkeys(["query_id", "tag", "vec_id", "score"], pa.int64())
    | {"excess": pa.binary()}
)

# Large enough for the inner product of any two arrays of doubles.
EXCESS_BYTES = 264


def quantize(vector_col: str, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)``, or null if that is null or not finite.

    The results are stored as doubles because large floats would overflow a long.
    """

    def quantize_component(component: Column) -> Column:
        scaled = scale * component.cast("double")
        floored = F.when(F.abs(scaled) < 2.0**53, F.floor(scaled).cast("double"))
        return floored.when(F.abs(scaled) < math.inf, scaled)

    return F.transform(vector_col, quantize_component)


def top_k_by_inner_product(
    queries: DataFrame, candidates: DataFrame, k: int, shard_rows: int = SHARD_ROWS
) -> DataFrame:
    """Return ``query_id``, 1-based ``rank``, ``vec_id`` and ``score`` for each query's top ``k``.

    Both inputs have ``vec_id`` and ``vector``, an array of integers or integer-valued doubles.
    Ties go to the smaller id, and a query never matches its own id. Shorter vectors are
    zero-padded. Ranks are exact for vectors of any size; a ``score`` that overflows int64 is null.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Duplicate
    candidates each take a rank. Identical queries are deduplicated, and different queries sharing
    an id are ranked separately. If either input is empty there are no rows, and other columns are
    ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    n_cores = candidates.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(1, math.ceil(queries.count() / shard_rows))
    n_shards = max(
        math.ceil(n_cores / n_blocks), math.ceil(candidates.count() / shard_rows)
    )

    def assign_tiles(
        df: DataFrame,
        bucket_col: str,
        n_buckets: int,
        replica_col: str,
        n_replicas: int,
    ) -> DataFrame:
        bucket = F.pmod(F.xxhash64("vec_id", "vector"), F.lit(n_buckets)).cast("int")
        replicas = F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
        distinct = _filter_valid_vectors(df).groupBy("vec_id", "vector").count()
        squared_norm = F.aggregate(
            "vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2)
        )
        oversized = (squared_norm >= MAX_SQUARED_NORM).alias("oversized")
        return distinct.select(
            "*", oversized, bucket.alias(bucket_col), replicas.alias(replica_col)
        )

    query_blocks = assign_tiles(
        queries, "block", n_blocks, "shard", n_shards
    ).withColumn("tag", F.xxhash64("vector"))
    candidate_shards = assign_tiles(candidates, "shard", n_shards, "block", n_blocks)
    tiles = query_blocks.groupBy("shard", "block").cogroup(
        candidate_shards.groupBy("shard", "block")
    )
    hits = tiles.applyInArrow(
        lambda block, shard: _search_tile(block, shard, k),
        from_arrow_schema(HIT_SCHEMA),
    )
    excess = F.coalesce("excess", F.lit(_to_sortable_bytes(0)))
    rank_window = Window.partitionBy("query_id", "tag").orderBy(
        F.desc("score"), excess.desc(), "vec_id"
    )
    rank = F.row_number().over(rank_window).alias("rank")
    score = F.when(F.col("excess").isNull(), F.col("score")).alias("score")
    return hits.select("query_id", rank, "vec_id", score).where(F.col("rank") <= k)


class SortedLists:
    """Vectors aligned with their ids, with a sorted index for each dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.vectors = ids, vectors
        self.order = np.argsort(vectors, axis=0)
        self.values = np.take_along_axis(vectors, self.order, axis=0).astype(float)
        self.scored = 0

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top ``k`` ids and scores, padding missing scores with ``NO_SCORE``.

        Each pass doubles the scan depth, reading the lists from the top for positive components and
        from the bottom for negative ones. The values at that depth give an upper bound on the score
        of any unseen vector, and a query stops once its k-th score exceeds that bound.
        """
        best_ids = np.zeros((len(queries), k), np.int64)
        best_scores = np.full((len(queries), k), NO_SCORE)
        tolerance = 1e-12 * (np.abs(queries) @ np.abs(self.values[[0, -1]]).max(axis=0))
        unseen = np.ones(len(self.ids), bool)
        active, depth = np.arange(len(queries)), 0
        while len(active) and unseen.any():
            active_queries = queries[active]
            next_depth = min(2 * depth + 1, len(self.ids))
            visited = np.zeros_like(unseen)
            visited[self.order[depth:next_depth, (active_queries < 0).any(axis=0)]] = (
                True
            )
            visited[
                self.order[::-1][depth:next_depth, (active_queries >= 0).any(axis=0)]
            ] = True
            new_rows = np.flatnonzero(visited & unseen)
            unseen[new_rows], depth = False, next_depth

            scores = _inner_products(active_queries, self.vectors[new_rows])
            scores[query_ids[active, None] == self.ids[new_rows]] = NO_SCORE
            self.scored += scores.size
            ids = np.hstack(
                [best_ids[active], np.broadcast_to(self.ids[new_rows], scores.shape)]
            )
            best_ids[active], best_scores[active] = _select_top_k(
                ids, np.hstack([best_scores[active], scores]), k
            )

            frontier = np.where(
                active_queries < 0, self.values[depth - 1], self.values[-depth]
            )
            upper_bound = (active_queries * frontier).sum(axis=1) + tolerance[active]
            active = active[
                (best_scores[active, -1] <= upper_bound)
                | (best_scores[active, -1] == NO_SCORE)
            ]
        return best_ids, best_scores


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_float = dict(df.dtypes)["vector"] in ("array<float>", "array<double>")
    vector = F.col("vector").cast("array<double>" if is_float else "array<bigint>")
    typed = df.select(F.col("vec_id").cast("long"), vector)
    is_finite = F.forall("vector", lambda x: F.abs(x.cast("double")) < math.inf)
    return typed.where(F.col("vec_id").isNotNull() & is_finite)


def _search_tile(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    if not (block.num_rows and shard.num_rows):
        return HIT_SCHEMA.empty_table()
    sizes = (
        pc.max(pc.list_value_length(table["vector"])).as_py()
        for table in (block, shard)
    )
    width = max(1, *sizes)
    repeats = np.minimum(shard["count"].to_numpy(), k)
    shard = shard.take(np.repeat(np.arange(shard.num_rows), repeats))
    int64_queries = block.filter(pc.invert(block["oversized"]))
    results = [HIT_SCHEMA.empty_table()]
    for search, queries, candidates in [
        (_search_lists, int64_queries, shard.filter(pc.invert(shard["oversized"]))),
        (_search_all_pairs, int64_queries, shard.filter(shard["oversized"])),
        (_search_all_pairs, block.filter(block["oversized"]), shard),
    ]:
        if queries.num_rows and candidates.num_rows:
            results.append(search(queries, candidates, width, k))
    return pa.concat_tables(results)


def _search_lists(block: pa.Table, shard: pa.Table, width: int, k: int) -> pa.Table:
    sorted_lists = SortedLists(
        shard["vec_id"].to_numpy(), _to_matrix(shard["vector"], width)
    )
    results = []
    for start in range(0, block.num_rows, QUERY_BATCH_SIZE):
        batch = block.slice(start, QUERY_BATCH_SIZE)
        query_ids = batch["vec_id"].to_numpy()
        tags = batch["tag"].to_numpy()
        ids, scores = sorted_lists.search(
            query_ids, _to_matrix(batch["vector"], width), k
        )
        query_rows, _ = valid = np.nonzero(scores != NO_SCORE)
        results.append(
            np.stack(
                [query_ids[query_rows], tags[query_rows], ids[valid], scores[valid]]
            )
        )
    hits = np.hstack(results)
    return pa.table([*hits, pa.nulls(hits.shape[1], pa.binary())], schema=HIT_SCHEMA)


def _search_all_pairs(block: pa.Table, shard: pa.Table, width: int, k: int) -> pa.Table:
    ids = shard["vec_id"].to_pylist()
    vectors = _to_wide_matrix(shard["vector"], width)
    queries = _to_wide_matrix(block["vector"], width)
    hits = []
    for query_id, tag, query in zip(
        block["vec_id"].to_pylist(), block["tag"].to_pylist(), queries
    ):
        candidates = (
            pair for pair in zip(-(vectors @ query), ids) if pair[1] != query_id
        )
        for neg_score, vec_id in heapq.nsmallest(k, candidates):
            score = max(INT64_INFO.min, min(INT64_INFO.max, -neg_score))
            excess = -neg_score - score
            hits.append(
                (
                    query_id,
                    tag,
                    vec_id,
                    score,
                    _to_sortable_bytes(excess) if excess else None,
                )
            )
    return pa.Table.from_pylist(
        [dict(zip(HIT_SCHEMA.names, hit)) for hit in hits], HIT_SCHEMA
    )


def _to_sortable_bytes(number: int) -> bytes:
    """Encode a signed integer as bytes whose lexicographic order matches numeric order."""
    return (number + 256**EXCESS_BYTES // 2).to_bytes(EXCESS_BYTES)


def _to_wide_matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), width), object)
    for row, vector in zip(matrix, vectors):
        row[: len(vector)] = [int(component) for component in vector.as_py()]
    return matrix


def _to_matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    mask = np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]
    matrix = np.zeros(mask.shape, np.int64)
    matrix[mask] = pc.list_flatten(vectors).to_numpy()
    return matrix


def _inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute exact inner products, using much faster float64 when every partial sum is exact."""
    upper_bound = float(np.abs(queries).sum(axis=1).max()) * float(
        np.abs(vectors).max(initial=0)
    )
    dtype = np.float64 if upper_bound < 2**53 else np.int64
    return (queries.astype(dtype) @ vectors.astype(dtype).T).astype(np.int64)


def _select_top_k(
    ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` ids and scores in each row, breaking ties by the smaller id."""
    cutoff = np.partition(scores, -k, axis=1)[:, -k, None]
    rows, _ = candidates = np.nonzero(scores >= cutoff)
    ids, scores = ids[candidates], scores[candidates]
    row_starts = rows.searchsorted(np.arange(len(cutoff)))
    top_indices = np.lexsort((ids, -scores, rows))[row_starts[:, None] + np.arange(k)]
    return ids[top_indices], scores[top_indices]
