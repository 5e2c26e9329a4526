"""Exact quantiles for groups of any size.

Spark's ``percentile`` keeps a group's values in one task's memory. This module does so only for
groups under the size limit. For larger groups, it locates the target ranks by iterative histogram
refinement, so no task ever holds more than one histogram.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.operators.sizing import dispatch_by_group_size, join_lookup
from gaugeflow.settings import get_group_row_limit
from gaugeflow.sources.scratch import materialize

HISTOGRAM_BINS = 4096

# Maps a group's size to a quantile's zero-based position in ascending order, scaled by 100.
QuantilePosition = Callable[[Column], Column]


def interpolated(percent: int) -> QuantilePosition:
    """Select the percentile at position ``percent/100 * (n - 1)``, with linear interpolation."""
    return lambda size: (size - 1) * percent


def nearest_rank(percent: int) -> QuantilePosition:
    """Select the smallest value with at least ``percent`` percent of the values at or below it."""
    return lambda size: (F.greatest(F.ceil(size * percent / 100), F.lit(1)) - 1) * 100


MEDIAN = interpolated(50)


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    sized_by: DataFrame | None = None,
    **quantiles: QuantilePosition,
) -> DataFrame:
    """Return one row per group with the keys, ``group_size`` and each named quantile as a double.

    Keys must not be null, and values must be finite. For ``sized_by``, see
    ``dispatch_by_group_size``.
    """

    def process_small_groups(small_groups: DataFrame) -> DataFrame:
        quantile_cols = [
            _quantile_from_sorted(F.col("_sorted"), position).alias(name)
            for name, position in quantiles.items()
        ]
        return _collect_sorted_values(small_groups, keys).select(
            *keys, "group_size", *quantile_cols
        )

    def process_large_groups(large_groups: DataFrame) -> DataFrame:
        return _quantiles_from_histograms(_tally(large_groups, keys), keys, quantiles)

    values = df.select(*keys, F.col(value_col).cast("double").alias("_value"))
    return dispatch_by_group_size(
        values, keys, process_small_groups, process_large_groups, sized_by
    )


def median_and_mad(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Return one row per group with ``group_size`` and the exact ``median_value`` and ``mad``.

    ``mad`` is the median absolute deviation from the median.
    """

    def process_small_groups(small_groups: DataFrame) -> DataFrame:
        return (
            _collect_sorted_values(small_groups, keys)
            .withColumn("median_value", _quantile_from_sorted(F.col("_sorted"), MEDIAN))
            .withColumn(
                "_sorted", F.sort_array(F.transform("_sorted", _absolute_deviation))
            )
            .withColumn("mad", _quantile_from_sorted(F.col("_sorted"), MEDIAN))
            .drop("_sorted")
        )

    values = df.select(*keys, F.col(value_col).cast("double").alias("_value"))
    return dispatch_by_group_size(
        values,
        keys,
        process_small_groups,
        partial(_large_group_median_and_mad, keys=keys),
        sized_by,
    )


def with_median_and_mad(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Add the group statistics from ``median_and_mad`` to each row, computing the input once."""

    def process_small_groups(small_groups: DataFrame) -> DataFrame:
        window = Window.partitionBy(*keys)
        with_median = small_groups.withColumns(
            {
                "group_size": F.count("*").over(window),
                "median_value": F.median(value_col).over(window),
            }
        )
        return with_median.withColumn(
            "mad", F.median(_absolute_deviation(F.col(value_col))).over(window)
        )

    def process_large_groups(large_groups: DataFrame) -> DataFrame:
        large_groups = materialize(
            large_groups.withColumn("_row", F.monotonically_increasing_id())
        )
        group_stats = _large_group_median_and_mad(
            large_groups.withColumn("_value", F.col(value_col).cast("double")), keys
        )
        return join_lookup(large_groups, group_stats, keys, "_row").drop("_row")

    return dispatch_by_group_size(
        df, keys, process_small_groups, process_large_groups, sized_by
    )


def _absolute_deviation(number: Column) -> Column:
    return F.abs(number - F.col("median_value"))


def _large_group_median_and_mad(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the median and ``mad`` of large groups, reusing the value counts for both."""
    value_counts = _tally(values, keys)
    medians = _quantiles_from_histograms(value_counts, keys, {"median_value": MEDIAN})
    deviations = join_lookup(value_counts, medians, keys, "_value").select(
        *keys, _absolute_deviation(F.col("_value")).alias("_value"), "_copies"
    )
    mads = _quantiles_from_histograms(deviations, keys, {"mad": MEDIAN}).drop(
        "group_size"
    )
    return medians.join(mads, list(keys))


def _collect_sorted_values(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    return values.groupBy(*keys).agg(
        F.count("*").alias("group_size"),
        F.sort_array(F.collect_list("_value")).alias("_sorted"),
    )


def _neighbour_ranks(position: QuantilePosition) -> list[Column]:
    fractional_rank = position(F.col("group_size")) / 100
    return [F.floor(fractional_rank), F.ceil(fractional_rank)]


def _quantile(
    position: QuantilePosition, value_at: Callable[[Column], Column]
) -> Column:
    lower, upper = map(value_at, _neighbour_ranks(position))
    fraction = position(F.col("group_size")) % 100 / 100
    return F.when(fraction == 0.5, lower / 2 + upper / 2).otherwise(
        lower + (upper - lower) * fraction
    )


def _quantile_from_sorted(sorted_values: Column, position: QuantilePosition) -> Column:
    return _quantile(position, lambda rank: F.get(sorted_values, rank.cast("int")))


def _tally(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count each value's occurrences per group as ``_copies``. Sensor data is highly repetitive."""
    return materialize(
        values.groupBy(*keys, "_value").agg(F.count("*").alias("_copies"))
    )


def _quantiles_from_histograms(
    value_counts: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, QuantilePosition],
) -> DataFrame:
    ranks = [
        rank for position in quantiles.values() for rank in _neighbour_ranks(position)
    ]
    search_ranges = materialize(
        value_counts.groupBy(*keys)
        .agg(F.sum("_copies").alias("group_size"), *_value_range())
        .withColumn("_rank", F.explode(F.array_distinct(F.array(*ranks))))
        .withColumn("_smaller", F.lit(0).cast("long"))
    )
    is_unresolved = F.col("_low") < F.col("_high")
    while not search_ranges.filter(is_unresolved).isEmpty():
        narrowed = _narrow_search_ranges(
            value_counts, search_ranges.filter(is_unresolved), keys
        )
        search_ranges = materialize(
            search_ranges.filter(~is_unresolved).unionByName(narrowed)
        )

    value_by_rank = F.map_from_entries(F.collect_list(F.struct("_rank", "_low")))
    resolved = search_ranges.groupBy(*keys, "group_size").agg(
        value_by_rank.alias("_found")
    )
    quantile_cols = [
        _quantile(position, lambda rank: F.col("_found")[rank]).alias(name)
        for name, position in quantiles.items()
    ]
    return resolved.select(*keys, "group_size", *quantile_cols)


def _value_range() -> list[Column]:
    bounds = [F.min("_value").alias("_low"), F.max("_value").alias("_high")]
    return [*bounds, F.count("*").alias("_distinct")]


def _narrow_search_ranges(
    value_counts: DataFrame, search_ranges: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Narrow each search range to the histogram bin that contains its target rank.

    ``_smaller`` counts the group's values below the range. The maximum value gets its own bin, so
    every iteration makes progress even when floating-point precision can't split the range. Once
    the range's distinct values fit in one task, each gets its own bin, which ends the search.
    """
    value = F.col("_value")
    low = F.col("_low")
    high = F.col("_high")
    fraction = F.coalesce(
        F.try_divide(value / 2 - low / 2, high / 2 - low / 2), F.lit(0.0)
    )
    bin_number = (
        F.when(
            F.col("_distinct") <= get_group_row_limit(value_counts.sparkSession), value
        )
        .when(value < high, F.floor(fraction * HISTOGRAM_BINS))
        .otherwise(HISTOGRAM_BINS + 1)
    )
    bins = (
        join_lookup(value_counts, search_ranges, keys, "_value")
        .filter(value.between(low, high))
        .groupBy(*keys, "group_size", "_rank", "_smaller", bin_number.alias("_bin"))
        .agg(F.sum("_copies").alias("_in_bin"), *_value_range())
    )
    cumulative_count = F.sum("_in_bin").over(
        Window.partitionBy(*keys, "_rank").orderBy("_bin")
    )
    return (
        bins.withColumn(
            "_smaller", F.col("_smaller") + cumulative_count - F.col("_in_bin")
        )
        .filter((F.col("_rank") - F.col("_smaller")).between(0, F.col("_in_bin") - 1))
        .select(*search_ranges.columns)
    )
