"""Compact the small files produced by frequent commits into fewer, larger files."""

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import replace
from datetime import date
from functools import reduce
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.functions.columns import all_of
from gaugeflow.schemas import DAY_PARTITION_COLUMNS, SERIES_KEY
from gaugeflow.settings import session_setting, get_sort_row_limit
from gaugeflow.sources.tables import (
    ROW_LOCATION_COLUMNS,
    FileListing,
    ParquetTable,
    Partition,
    partition_of,
)

COMPACTED_FILE_BYTES = 1024**3

# Files that reach this fraction of the target size are not compacted.
MIN_FILL_RATIO = 0.75

# Most queries filter on a few variables, so sorting by variable first enables file skipping.
LAKE_SORT_COLUMNS = ("variable_id", "device_id", "event_time")
INDEX_SORT_COLUMNS = ("variable_id", "event_time")

# When enabled, Spark runs a union of single-partition DataFrames in one task.
UNION_OUTPUT_PARTITIONING_CONF = "spark.sql.unionOutputPartitioning"


class CompactionMismatch(RuntimeError):
    """Raised when compaction changes row counts. The compacted files are not published."""


def compact_days(
    lake: ParquetTable,
    days: Sequence[date | None] | None = None,
    target_file_bytes: int = COMPACTED_FILE_BYTES,
) -> None:
    """Compact the given lake days (default: all). A ``None`` day selects null event times."""
    partitions = days and [(d.year, d.month, d.day) if d else (None,) * 3 for d in days]
    compact(lake, LAKE_SORT_COLUMNS, target_file_bytes, partitions)


def compact(
    table: ParquetTable,
    sort_by: Sequence[str],
    target_file_bytes: int = COMPACTED_FILE_BYTES,
    partitions: Sequence[Sequence] | None = None,
) -> None:
    """Merge each partition's small files up to the target file size, without changing any rows.

    Sorted rows compress better, so merged files may be small enough to merge again. Passes repeat
    until nothing can be merged, making a second run a no-op. Concurrent streaming appends are safe.
    """
    listing = table.contents(partitions)
    while merged := _merge_small_files(listing, sort_by, target_file_bytes):
        listing = merged.as_published()


def build_compaction_report(before: FileListing, after: FileListing) -> DataFrame:
    """Return row statistics per lake partition, with file counts before and after compaction."""
    row_stats = (
        after.read()
        .groupBy(*DAY_PARTITION_COLUMNS)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct(F.struct(*SERIES_KEY)).alias("series_count"),
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
        )
    )
    old_counts = _count_files_per_partition(before.files)
    new_counts = _count_files_per_partition(after.files)
    file_counts = {
        partition: (old_counts[partition], count)
        for partition, count in new_counts.items()
    }
    return _with_partition_stats(
        row_stats, after.table, file_counts, ["files_before", "files_after"]
    )


def _merge_small_files(
    listing: FileListing, sort_by: Sequence[str], target_file_bytes: int
) -> FileListing | None:
    """Run one compaction pass. Return the staged listing, or None if no file count would drop."""
    candidates = [
        partition
        for partition, count in _count_files_per_partition(listing.files).items()
        if count > 1
    ]
    if not candidates:
        return None
    threshold_bytes = MIN_FILL_RATIO * target_file_bytes
    small_file_scan = listing.scan.filter(
        F.col("_metadata.file_size") < threshold_bytes
    )
    names, sizes = _measure_small_files(listing.only(candidates), threshold_bytes)
    target_counts = {
        partition: math.ceil(size / target_file_bytes)
        for partition, size in sizes.items()
    }
    plan = {
        key: target_counts[key]
        for key, count in _count_files_per_partition(names).items()
        if target_counts[key] < count
    }
    if not plan:
        return None

    table = listing.table
    source = replace(listing, scan=small_file_scan, files=names).only(plan)
    row_counts = source.row_counts()
    compacted = _stage_sorted(source, plan, row_counts, sort_by)
    if compacted.row_counts() != row_counts:
        raise CompactionMismatch(f"compacting {table.path} changed its row counts")
    table.publish(compacted, removed=source)
    return compacted


def _stage_sorted(
    source: FileListing,
    file_counts: dict[Partition, int],
    row_counts: Counter[Partition],
    sort_by: Sequence[str],
) -> FileListing:
    """Sort each partition's rows and stage them in the number of files given by ``file_counts``.

    A file that exceeds the per-task sort limit is first written as sorted runs: consecutive sort
    key ranges, each sorted by a separate task. The final writer then only streams through them.
    """
    table = source.table
    limit = get_sort_row_limit(source.table.spark)

    def stage(sorted_df: DataFrame) -> FileListing:
        return table.stage(sorted_df, rebalance=False, rows_per_file=0)

    within_limit = {
        key: count
        for key, count in file_counts.items()
        if row_counts[key] <= count * limit
    }
    if within_limit == file_counts:
        return stage(_range_partition_and_sort(source, file_counts, sort_by))

    oversized = file_counts.keys() - within_limit.keys()
    run_counts = {
        key: file_counts[key] * math.ceil(row_counts[key] / file_counts[key] / limit)
        for key in oversized
    }
    runs = stage(_range_partition_and_sort(source, run_counts, sort_by))
    try:
        dfs = list(_concatenate_runs(runs, file_counts))
        if within_limit:
            dfs.append(_range_partition_and_sort(source, within_limit, sort_by))
        with session_setting(table.spark, UNION_OUTPUT_PARTITIONING_CONF, "false"):
            return stage(reduce(DataFrame.unionByName, dfs))
    finally:
        table.discard(runs)


def _concatenate_runs(
    runs: FileListing, file_counts: dict[Partition, int]
) -> Iterator[DataFrame]:
    """Yield a single-task union of runs per output file. Run file names follow the sort order."""
    for partition, partition_runs in groupby(runs.files, partition_of):
        names = list(partition_runs)
        file_index_by_run = {
            name: i * file_counts[partition] // len(names)
            for i, name in enumerate(names)
        }
        for _, file_runs in groupby(names, file_index_by_run.get):
            yield reduce(
                DataFrame.unionByName, map(runs.read_file, file_runs)
            ).coalesce(1)


def _range_partition_and_sort(
    source: FileListing, file_counts: dict[Partition, int], sort_by: Sequence[str]
) -> DataFrame:
    """Repartition and sort the rows so that each task writes one output file.

    A table partition with several output files is range-partitioned on the sort key. A hash of each
    row's source location breaks ties, so even a partition with a single key is split evenly.
    """
    table, dfs = source.table, []
    single_file = [partition for partition, count in file_counts.items() if count == 1]
    if single_file:
        task_ids = {
            partition: (task_id,) for task_id, partition in enumerate(single_file)
        }
        assigned = _with_partition_stats(
            source.only(single_file).read(), table, task_ids, ["task"]
        )
        dfs.append(
            assigned.repartitionById(len(single_file), F.col("task").cast("int")).drop(
                "task"
            )
        )
    for partition in file_counts.keys() - single_file:
        rows = source.only([partition]).read(with_places=True)
        salted = rows.withColumn("lot", F.xxhash64(*ROW_LOCATION_COLUMNS)).drop(
            *ROW_LOCATION_COLUMNS
        )
        dfs.append(
            salted.repartitionByRange(file_counts[partition], *sort_by, "lot").drop(
                "lot"
            )
        )
    return reduce(DataFrame.unionByName, dfs).sortWithinPartitions(
        *table.partition_by, *sort_by
    )


def _count_files_per_partition(file_names: Iterable[str]) -> Counter[Partition]:
    return Counter(map(partition_of, file_names))


def _measure_small_files(
    listing: FileListing, threshold_bytes: float
) -> tuple[tuple[str, ...], Counter[Partition]]:
    """Return small file names and bytes per partition. Skip empty files: they may be mid-write."""
    small_files = {
        name: size
        for name, size in listing.sizes().items()
        if 0 < size < threshold_bytes
    }
    partition_bytes = Counter()
    for name, size in small_files.items():
        partition_bytes[partition_of(name)] += size
    return tuple(small_files), partition_bytes


def _with_partition_stats(
    df: DataFrame,
    table: ParquetTable,
    stats: dict[Partition, tuple[int, ...]],
    column_names: Sequence[str],
) -> DataFrame:
    """Add per-partition integer columns by broadcasting a lookup with one row per partition."""
    keys = [f"_{name}" for name in table.partition_by]
    schema = pa.schema(
        dict.fromkeys(keys, pa.string()) | dict.fromkeys(column_names, pa.int64())
    )
    entries = [dict(zip(schema.names, key + values)) for key, values in stats.items()]
    lookup = table.spark.createDataFrame(pa.Table.from_pylist(entries, schema))
    join_condition = all_of(
        F.col(name).eqNullSafe(F.col(key).cast(table.schema[name].dataType))
        for name, key in zip(table.partition_by, keys)
    )
    return df.join(F.broadcast(lookup), join_condition).drop(*keys)
