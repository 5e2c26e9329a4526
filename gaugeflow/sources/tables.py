"""Plain partitioned Parquet tables, readable by any Parquet reader, with crash-safe commits.

Overwriting Parquet in place loses rows if the job fails midway. Instead, a job writes to
``_staging``, records the files to swap in a manifest, then renames the new files in and the old
ones out. If it is killed during the renames, the next job on the table completes the commit from
the manifest. A stream's latest manifest is retained in ``_progress`` to track its progress.

Replaced files are deleted only if this process wrote them. All others are archived next to the
table, in ``<path>.replaced``, and their owner is responsible for any cleanup.
"""

from __future__ import annotations

import threading
from collections import ChainMap, Counter
from collections.abc import Iterable, Mapping, Sequence
from contextlib import nullcontext
from dataclasses import dataclass, field, replace
from datetime import timedelta
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gaugeflow.settings import session_setting, clone_session
from gaugeflow.sources.files import Folder, is_from_current_run, generate_unique_name

COMPRESSION = "zstd"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
TIMESTAMP_TYPE_CONF = "spark.sql.parquet.outputTimestampType"
REPLACED_SUFFIX = ".replaced"
MAX_WRITE_DURATION = timedelta(days=1)

# One open writer per partition lets a task skip sorting. Past this limit, it sorts remaining rows.
MAX_FILE_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"
MAX_FILE_WRITERS_PER_TASK = 64

# Only the V2 Parquet reader pushes counts down to file footers, but it has no ``_metadata`` column.
AGGREGATE_PUSHDOWN_SETTINGS = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}

# By default, Spark launches one listing task per file when given a long list of paths.
LISTING_PARALLELISM_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# Columns that identify a row's physical location.
ROW_LOCATION_COLUMNS = ["file", "row"]

Partition = tuple[str | None, ...]

_SWAP_LOCK = threading.RLock()


class ConcurrentModificationError(RuntimeError):
    """Another job rewrote the same files first. Nothing was changed; run the job again."""


def partition_of(name: str) -> Partition:
    """Parse partition values, as strings, from a data file or partition directory path."""
    values = (
        unquote(segment.partition("=")[2])
        for segment in name.split("/")
        if "=" in segment
    )
    return tuple(None if value == NULL_PARTITION else value for value in values)


def as_partition(values: Iterable[Any]) -> Partition:
    return tuple(None if value in (None, "") else str(value) for value in values)


@dataclass(frozen=True)
class FileListing:
    """A snapshot of the data files in a table or in one of its staging directories."""

    table: ParquetTable = field(compare=False)
    scan: DataFrame = field(compare=False)
    files: tuple[str, ...]
    staging: str | None = None

    def __bool__(self) -> bool:
        return bool(self.files)

    @property
    def path(self) -> str:
        """The base directory that the file paths are relative to."""
        return (
            f"{self.table.path}/_staging/{self.staging}"
            if self.staging
            else self.table.path
        )

    def read(self, with_places: bool = False) -> DataFrame:
        """Read the files. ``with_places`` adds ``file`` and ``row`` to uniquely identify rows."""
        file_path = F.col("_metadata.file_path")
        row_index = F.col("_metadata.row_index")
        location_cols = (
            [file_path.alias("file"), row_index.alias("row")] if with_places else []
        )
        return self.scan.select(*self.table.schema.names, *location_cols)

    def read_file(self, name: str) -> DataFrame:
        """Read a single file, preserving its row order."""
        return self.table._open(self.path, [name]).select(*self.table.schema.names)

    def sizes(self) -> dict[str, int]:
        """Return each file's size in bytes, using one directory listing per partition."""
        root, file_sizes = Folder(self.table.spark, self.path), {}
        for folder in {name.rpartition("/")[0] for name in self.files}:
            file_sizes |= root.sizes(folder)
        return {name: file_sizes[name] for name in self.files if name in file_sizes}

    def row_counts(self) -> Counter[Partition]:
        """Count the rows in these files per partition, reading only the Parquet footers."""
        if not self:
            return Counter()
        table = self.table
        cores = self.table.spark.sparkContext.defaultParallelism
        spark = clone_session(
            table.spark,
            AGGREGATE_PUSHDOWN_SETTINGS | {LISTING_PARALLELISM_CONF: str(cores)},
        )
        reader = spark.read.schema(table.schema).option("basePath", self.path)
        df = reader.parquet(*(f"{self.path}/{name}" for name in self.files))
        string_cols = [F.col(name).cast("string") for name in table.partition_by]
        counts = df.groupBy(*table.partition_by).count().select(*string_cols, "count")
        return Counter(
            {as_partition(values): count for *values, count in counts.collect()}
        )

    def partitions(self) -> set[Partition]:
        return set(map(partition_of, self.files))

    def only(self, partitions: Iterable[Iterable[Any]]) -> FileListing:
        """Filter the listing to the given partitions, such as ``[(2026, 1, 2)]``."""
        selected = {as_partition(values) for values in partitions}
        files = tuple(name for name in self.files if partition_of(name) in selected)
        return replace(
            self, scan=self.scan.filter(self.table.is_in(selected)), files=files
        )

    def apart_from(self, partitions: Iterable[Iterable[Any]]) -> FileListing:
        return self.only(self.partitions().difference(map(as_partition, partitions)))

    def partitions_of(self, df: DataFrame) -> FileListing:
        """Filter the listing to the partitions present in ``df``."""
        return self.only(self.table.partitions_in(df)) if self else self

    def as_published(self) -> FileListing:
        """List these staged files at their final locations in the table after publishing."""
        listing = self.table.contents(self.partitions())
        published_df = listing.scan.filter(
            F.col("_metadata.file_name").startswith(self.staging)
        )
        return replace(
            listing,
            scan=published_df,
            files=tuple(f for f in listing.files if self.staging in f),
        )


class ParquetTable:
    """A path-based table on a file system with cheap renames. It is empty until the first write.

    Supports any number of concurrent appends alongside at most one rewrite job.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: Sequence[str] = (),
        rows_per_file: int = 0,
    ) -> None:
        self.spark = spark
        self.root = Folder(spark, path)
        self.path = self.root.path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.partition_by = list(partition_by)
        self.rows_per_file = rows_per_file

    def with_columns(self, columns: str) -> ParquetTable:
        """Return the same table with extra columns, which readers of the original schema ignore."""
        schema = StructType([*self.schema, *StructType.fromDDL(columns)])
        return ParquetTable(
            self.spark, self.path, schema, self.partition_by, self.rows_per_file
        )

    def scan(self) -> DataFrame:
        """Read the table as is, like any Parquet reader, without modifying any files."""
        return self._open(self.path, [""]).select(*self.schema.names)

    def read(self) -> DataFrame:
        """Complete any interrupted commits, then read the table."""
        self._finish_swaps()
        return self.scan()

    def contents(
        self, partitions: Iterable[Iterable[Any]] | None = None
    ) -> FileListing:
        """List the table's files. If ``partitions`` is given, skip listing all other partitions."""
        self._finish_swaps()
        if partitions is None:
            return self._list(self.path, [""])
        selected = {as_partition(values) for values in partitions}
        return self._list(
            self.path, [f for f in self._folders() if partition_of(f) in selected]
        )

    def partitions(self) -> set[Partition]:
        """Return all partitions that have a directory, including empty ones."""
        self._finish_swaps()
        return set(map(partition_of, self._folders()))

    def partitions_in(self, df: DataFrame) -> list[Partition]:
        """Return the distinct partition values in ``df``."""
        string_cols = [F.col(name).cast("string") for name in self.partition_by]
        return list(map(as_partition, df.select(*string_cols).distinct().collect()))

    def is_in(self, partitions: Iterable[Partition]) -> Column:
        """Build a predicate that matches these partitions and lets Spark prune the rest."""
        values = (
            F.coalesce(F.col(n).cast("string"), F.lit("")) for n in self.partition_by
        )
        names = sorted(
            "/".join(value or "" for value in partition) for partition in partitions
        )
        return F.concat_ws("/", *values).isin(names)

    def file_name(self, uri: str) -> str:
        """Convert a data file URI reported by Spark to a path relative to the table."""
        return "/".join(unquote(uri).split("/")[-len(self.partition_by) - 1 :])

    def mark(self, name: str, default: Any = None) -> Any:
        """Return the last committed value of the named progress marker."""
        with _SWAP_LOCK:
            self._finish_swaps()
            return ChainMap(*self._progress().values()).get(name, default)

    def stage(
        self, df: DataFrame, rebalance: bool = True, rows_per_file: int | None = None
    ) -> FileListing:
        """Write ``df`` to a staging directory that is hidden from readers of the table.

        Rebalancing coalesces small partitions into one file each and splits large ones across
        tasks; disable it for data that is already well distributed, which is then written
        without a sort. ``rows_per_file=0`` disables the table's limit. Unless the session sets a
        timestamp type, timestamps are written in microseconds so that filters can skip row groups.
        """
        name = generate_unique_name()
        conf = df.sparkSession.conf
        conf.set(
            TIMESTAMP_TYPE_CONF,
            conf.get(TIMESTAMP_TYPE_CONF, None) or "TIMESTAMP_MICROS",
        )
        df = df.select(
            *(F.col(f.name).cast(f.dataType.simpleString()) for f in self.schema)
        )
        if rebalance:
            df = df.hint("rebalance", *self.partition_by)
        max_records = self.rows_per_file if rows_per_file is None else rows_per_file
        writer = df.write.partitionBy(*self.partition_by).option(
            "maxRecordsPerFile", max_records
        )
        concurrent_writers = session_setting(
            df.sparkSession, MAX_FILE_WRITERS_CONF, str(MAX_FILE_WRITERS_PER_TASK)
        )
        with nullcontext() if rebalance else concurrent_writers:
            writer.parquet(f"{self.path}/_staging/{name}", compression=COMPRESSION)
        return replace(self._list(f"{self.path}/_staging/{name}", [""]), staging=name)

    def publish(
        self,
        *added: FileListing,
        removed: FileListing | None = None,
        marks: Mapping[str, Any] | None = None,
    ) -> None:
        """Commit staged files in the order given, then remove ``removed`` and set progress markers.

        Files staged for another table are committed to that table. Concurrent appends are kept.
        The cost depends only on the files involved, not on the table's size or history.
        """
        old_files, marks = removed.files if removed else (), dict(marks or {})
        with _SWAP_LOCK:
            if removed and not set(old_files) <= set(
                self.contents(removed.partitions()).files
            ):
                raise ConcurrentModificationError(
                    f"{self.path} was rewritten while this job ran"
                )
            stale_manifests = [
                name
                for name, old_marks in self._progress().items()
                if old_marks.keys() & marks
            ]
            manifest = {
                "added": [
                    (staged.table.path, staged.staging, staged.files)
                    for staged in added
                ],
                "removed": [*old_files, *stale_manifests],
                "marks": marks,
            }
            self.root.create_json(f"_staging/{generate_unique_name()}.json", manifest)
            self._finish_swaps()
        for staged in added:
            staged.table.discard(staged)

    def discard(self, staged: FileListing) -> None:
        """Delete the staging directory that this process created for these files."""
        self.root.delete_own(f"_staging/{staged.staging}")

    def append(self, df: DataFrame, marks: Mapping[str, Any] | None = None) -> None:
        self.publish(self.stage(df), marks=marks)

    def rewrite(
        self,
        old_files: FileListing,
        df: DataFrame,
        marks: Mapping[str, Any] | None = None,
    ) -> None:
        """Replace ``old_files`` with ``df``, which may also add rows to other partitions."""
        self.publish(self.stage(df), removed=old_files, marks=marks)

    def amend(
        self,
        old_files: FileListing,
        retained: DataFrame,
        added: DataFrame | None = None,
    ) -> None:
        """Replace ``old_files`` with their ``retained`` rows and append ``added``.

        Neither input is shuffled: retained rows come from the table's own files, and added rows are
        written with their existing partitioning.
        """
        dfs = [df for df in (retained if old_files else None, added) if df is not None]
        self.publish(
            *(self.stage(df, rebalance=False) for df in dfs), removed=old_files
        )

    def overwrite(self, df: DataFrame, marks: Mapping[str, Any] | None = None) -> None:
        self.rewrite(self.contents(), df, marks)

    def announce(self, partitions: set[Partition]) -> None:
        """Hook called after each file swap with the partitions that received new files."""

    def _finish_swaps(self) -> None:
        with _SWAP_LOCK:
            for name in self.root.matching("_staging/*.json"):
                if manifest := self.root.read_json(name):
                    self._swap(name, **manifest)

    def _swap(
        self, manifest_path: str, added: list, removed: list[str], marks: dict
    ) -> None:
        updated_partitions = set()
        for path, staging_id, files in added:
            staging_dir = Folder(self.spark, f"{path}/_staging/{staging_id}")
            for name in files:
                folder, slash, file = name.rpartition("/")
                staging_dir.move(name, f"{path}/{folder}{slash}{staging_id}-{file}")
            updated_partitions.update(
                map(partition_of, files if path == self.path else ())
            )
        for name in removed:
            self._take_out(name)
        self.announce(updated_partitions)
        if marks:
            self.root.move(
                manifest_path,
                f"{self.path}/{manifest_path.replace('_staging', '_progress')}",
            )
        else:
            self._take_out(manifest_path)

    def _take_out(self, name: str) -> None:
        if is_from_current_run(name):
            self.root.delete_own(name)
        else:
            self.root.move(name, f"{self.path}{REPLACED_SUFFIX}/{name}")

    def _progress(self) -> dict[str, dict[str, Any]]:
        manifests = {
            name: self.root.read_json(name)
            for name in self.root.matching("_progress/*.json")
        }
        return {
            name: manifest["marks"] for name, manifest in manifests.items() if manifest
        }

    def _folders(self) -> list[str]:
        pattern = "/".join(f"{column}=*" for column in self.partition_by)
        return self.root.matching(pattern) if pattern else [""]

    def _open(self, base_path: str, folders: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(self.schema)
        if not folders or not self.root.exists():
            return reader.parquet()
        return reader.option("basePath", base_path).parquet(
            *(f"{base_path}/{folder}" for folder in folders)
        )

    def _list(self, base_path: str, folders: Sequence[str]) -> FileListing:
        scan = self._open(base_path, folders)
        return FileListing(
            self, scan, tuple(sorted(map(self.file_name, scan.inputFiles())))
        )


def find_stale_folders(spark: SparkSession, path: str) -> list[str]:
    """Find a table's replaced-file archive and uncommitted staging directories from killed jobs."""
    root = Folder(spark, path)
    replaced_dir = Folder(spark, root.path + REPLACED_SUFFIX)
    pending_manifests = root.matching("_staging/*.json")
    orphaned_dirs = (
        []
        if pending_manifests
        else root.matching("_staging/*", older_than=MAX_WRITE_DURATION)
    )
    return [replaced_dir.path] * replaced_dir.exists() + [
        f"{root.path}/{name}" for name in orphaned_dirs
    ]
