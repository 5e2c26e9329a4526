"""Size thresholds for choosing execution strategies. These session settings never affect results."""

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import SparkSession

GROUP_ROW_LIMIT_CONF = "spark.gaugeflow.groupRowLimit"
BROADCAST_ROW_LIMIT_CONF = "spark.gaugeflow.broadcastRowLimit"
BROADCAST_BYTE_LIMIT_CONF = "spark.gaugeflow.broadcastByteLimit"
SORT_ROW_LIMIT_CONF = "spark.gaugeflow.sortRowLimit"
SLICE_SECONDS_CONF = "spark.gaugeflow.sliceSeconds"

MAX_SLICE_LENGTH = timedelta(hours=6)


def get_group_row_limit(spark: SparkSession) -> int:
    """Return the maximum rows per group that a task may hold; larger groups stay distributed."""
    return int(spark.conf.get(GROUP_ROW_LIMIT_CONF, "500000"))


def get_broadcast_row_limit(spark: SparkSession) -> int:
    """Return the maximum row count for broadcasting a lookup table; larger tables are shuffled."""
    return int(spark.conf.get(BROADCAST_ROW_LIMIT_CONF, "500000"))


def get_broadcast_byte_limit(spark: SparkSession) -> int:
    """Return the maximum bytes of string data in a broadcast lookup table."""
    return int(spark.conf.get(BROADCAST_BYTE_LIMIT_CONF, str(64 * 1024**2)))


def get_sort_row_limit(spark: SparkSession) -> int:
    """Return the approximate row limit per sort task; larger files are sorted by multiple tasks."""
    return max(1, int(spark.conf.get(SORT_ROW_LIMIT_CONF, "2000000")))


def compute_num_sort_tasks(
    spark: SparkSession, row_count: int, per_task: int | None = None
) -> int:
    """Compute the task count from ``per_task`` or the sort row limit, at least one per shuffle partition."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    shuffle_partitions = int(
        initial_partitions or spark.conf.get("spark.sql.shuffle.partitions")
    )
    return max(
        shuffle_partitions,
        math.ceil(row_count / (per_task or get_sort_row_limit(spark))),
    )


def get_slice_length(spark: SparkSession) -> timedelta:
    """Return the maximum time span of a series per sort task. By default, a week uses every core."""
    duration_per_core = timedelta(weeks=1) / spark.sparkContext.defaultParallelism
    default_seconds = min(MAX_SLICE_LENGTH, duration_per_core).seconds
    return timedelta(
        seconds=max(1, int(spark.conf.get(SLICE_SECONDS_CONF, str(default_seconds))))
    )


def clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Clone the session with config overrides that are isolated from jobs in other threads."""
    return SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession(), dict(overrides)
    )


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting, restoring it on exit."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        elif previous_value != value:
            spark.conf.set(key, previous_value)
