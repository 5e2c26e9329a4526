"""A daily rollup that is built once from the lake and then refreshed incrementally from the log."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugeflow.functions.times import utc_date
from gaugeflow.messages.wire import decode_readings
from gaugeflow.readings import measurements, summary_aggregates
from gaugeflow.schemas import SERIES_KEY
from gaugeflow.sources.scratch import materialize
from gaugeflow.sources.tables import ParquetTable

SERIES_DAY_KEY = [*SERIES_KEY, "event_date"]

# squared_deviation is the sum of squared deviations from the mean. Unlike a raw sum of squares, it
# merges without losing precision when values are large and their variance is small.
ROLLUP_SCHEMA = (
    "device_id string, variable_id string, readings bigint, min_value double, max_value double, "
    "mean_value double, squared_deviation double, new_readings bigint, event_date date"
)
MERGED_OFFSETS_PROPERTY = "last merged offset per log partition"


def rollup_table(spark: SparkSession, path: str) -> ParquetTable:
    return ParquetTable(spark, path, ROLLUP_SCHEMA, ["event_date"])


def build_rollup(readings: DataFrame, rollup: ParquetTable) -> None:
    """Rebuild the rollup from the readings and reset the merged offsets."""
    daily_stats = _aggregate_daily(readings).withColumn("new_readings", F.lit(0))
    rollup.overwrite(daily_stats, {MERGED_OFFSETS_PROPERTY: {}})


def refresh_rollup(
    records: DataFrame, rollup: ParquetTable, log_partition: Column | None = None
) -> None:
    """Merge the records after the last merged offsets into the rollup by event date.

    Only affected days are read and rewritten, and the new offsets are committed in the same step.
    If the log's offsets increase only within each partition, pass its ``partition()``.
    """
    partition_id = (F.lit(0) if log_partition is None else log_partition).cast("string")
    merged_offsets = rollup.mark(MERGED_OFFSETS_PROPERTY, {})
    unmerged = records.filter(_is_after_offsets(merged_offsets, partition_id))
    end_offsets = dict(
        unmerged.groupBy(partition_id).agg(F.max("log_offset")).collect()
    )
    if not end_offsets:
        return

    incoming = decode_readings(
        unmerged.filter(~_is_after_offsets(end_offsets, partition_id))
    )
    new_stats = materialize(
        _aggregate_daily(incoming).withColumn("new_readings", F.col("readings"))
    )
    affected = rollup.contents(rollup.partitions_in(new_stats))
    merged = _merge(affected.read().unionByName(new_stats))
    rollup.rewrite(
        affected, merged, {MERGED_OFFSETS_PROPERTY: merged_offsets | end_offsets}
    )


def _is_after_offsets(offsets: dict[str, int], partition_id: Column) -> Column:
    """Match records that are after their partition's offset, or whose partition has no offset."""
    if not offsets:
        return F.lit(True)
    offset_map = F.map_from_arrays(F.lit(list(offsets)), F.lit(list(offsets.values())))
    offset = F.try_element_at(offset_map, partition_id)
    return offset.isNull() | (F.col("log_offset") > offset)


def compute_daily_statistics(rollup: ParquetTable) -> DataFrame:
    """Return the rollup with the population standard deviation per series and day."""
    raw_stddev = F.sqrt(F.col("squared_deviation") / F.col("readings"))
    stddev = F.when(F.col("min_value") == F.col("max_value"), 0.0).otherwise(raw_stddev)
    summary_cols = ["readings", "min_value", "max_value", "mean_value"]
    return rollup.read().select(
        *SERIES_DAY_KEY, *summary_cols, stddev.alias("stddev_value"), "new_readings"
    )


def _aggregate_daily(readings: DataFrame) -> DataFrame:
    squared_deviation = F.var_pop("double_val") * F.count("*")
    return (
        measurements(readings)
        .withColumn("event_date", utc_date("event_time"))
        .groupBy(*SERIES_DAY_KEY)
        .agg(*summary_aggregates(), squared_deviation.alias("squared_deviation"))
    )


def _merge(partials: DataFrame) -> DataFrame:
    """Merge the one or two partial aggregates for each series and day.

    The merged ``squared_deviation`` is the within-group plus the between-group sum of squares.
    """
    n = F.col("readings")
    mean = F.col("mean_value")
    window = Window.partitionBy(*SERIES_DAY_KEY)
    between_sum_squares = n * F.pow(mean - F.col("joint_mean"), 2)
    return (
        partials.withColumn(
            "joint_mean", F.sum(n * mean).over(window) / F.sum(n).over(window)
        )
        .groupBy(*SERIES_DAY_KEY)
        .agg(
            F.sum(n).alias("readings"),
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
            F.max("joint_mean").alias("mean_value"),
            F.sum(F.col("squared_deviation") + between_sum_squares).alias(
                "squared_deviation"
            ),
            F.sum("new_readings").alias("new_readings"),
        )
    )
