"""Connected components, by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.operators.sizing import join_lookup
from gaugeflow.sources.scratch import materialize


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each connected non-root ``node`` to its ``root``, the smallest node in its component.

    The number of iterations is logarithmic in a component's diameter. Each step aggregates minima
    and joins them back, so adjacency lists are never collected.
    """
    oriented_edges = materialize(_orient_edges(edges, src_col, dst_col))
    while not _is_star_forest(oriented_edges):
        oriented_edges = materialize(_small_star(_large_star(oriented_edges)))
    return oriented_edges


def _orient_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    oriented = edges.select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("root"),
    )
    return oriented.filter(F.col("node") != F.col("root")).distinct()


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the smallest of the node and its neighbours."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("node", "root")
    joined = join_lookup(edges, min_neighbours, ["root"], "node", "left")
    return joined.select("node", F.coalesce("least", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = _find_min_neighbours(edges)
    neighbour_edges = join_lookup(edges, min_neighbours, ["node"], "root").select(
        "root", "least"
    )
    return _orient_edges(min_neighbours.union(neighbour_edges), "node", "least")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple roots and no root has a root of its own."""
    endpoints = edges.select(
        F.stack(F.lit(2), "node", F.lit(1), "root", F.lit(0)).alias("end", "roots")
    )
    degrees = endpoints.groupBy("end").agg(
        F.sum("roots").alias("roots"), F.count("*").alias("links")
    )
    return degrees.filter((F.col("roots") > 0) & (F.col("links") > 1)).isEmpty()
