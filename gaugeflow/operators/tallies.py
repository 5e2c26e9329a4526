"""Combine counts from several DataFrames into one wide table."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def combine_counts(
    counts_by_name: Mapping[str, DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Return one row per key, with each input's summed ``count`` in its own column (0 if absent).

    Equivalent to a null-safe full outer join, but requires only a single aggregation.
    """
    tagged_dfs = [
        df.select(*keys, F.lit(name).alias("_tally"), "count")
        for name, df in counts_by_name.items()
    ]
    sum_exprs = [
        F.sum(F.when(F.col("_tally") == name, F.col("count")).otherwise(0)).alias(name)
        for name in counts_by_name
    ]
    return reduce(DataFrame.unionByName, tagged_dfs).groupBy(*keys).agg(*sum_exprs)
