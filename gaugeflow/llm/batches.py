"""Helpers for processing partitions in Python using size-bounded Arrow batches."""

import ctypes
import platform
from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_SLICE_BYTES = 4 * 1024**2
OUTPUT_BATCH_ROWS = 1024

Rows = Iterable[tuple]


def document_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def sanitized_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit("")).alias(
        "text"
    )


def text_bytes() -> Column:
    """Return the raw bytes of ``text``, preserving any invalid UTF-8."""
    return F.col("text").cast("string").cast("binary").alias("text")


def document_key() -> Column:
    """Return a join key that distinguishes documents even when IDs are null or duplicated."""
    return F.struct(document_id(), F.xxhash64("text").alias("text_hash"))


def slice_batch(
    batch: pa.RecordBatch, max_bytes: int = MAX_SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices of at most ``max_bytes``. An oversized row gets its own slice."""
    if batch.nbytes <= max_bytes or batch.num_rows == 1:
        yield batch
    else:
        midpoint = batch.num_rows // 2
        yield from slice_batch(batch.slice(0, midpoint), max_bytes)
        yield from slice_batch(batch.slice(midpoint), max_bytes)


def map_slices(
    df: DataFrame, transform: Callable[[Iterable[pa.RecordBatch]], Rows], schema: str
) -> DataFrame:
    """Stream each partition's slices, in order, through a generator function that yields tuples."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = iter(
            transform(chunk for batch in batches for chunk in slice_batch(batch))
        )
        while rows := list(islice(results, OUTPUT_BATCH_ROWS)):
            yield pa.record_batch(
                [list(column) for column in zip(*rows)], schema=arrow_schema
            )
        _release_memory()

    return df.mapInArrow(process_partition, schema)


def map_rows(
    df: DataFrame, transform: Callable[[Rows], Rows], schema: str
) -> DataFrame:
    """Like ``map_slices``, but pass the input rows to ``transform`` as tuples."""

    def iter_rows(batches: Iterable[pa.RecordBatch]) -> Rows:
        for batch in batches:
            yield from zip(*(column.to_pylist() for column in batch.columns))

    return map_slices(df, lambda batches: transform(iter_rows(batches)), schema)


def _release_memory() -> None:
    """Release freed memory to the OS, since idle workers count toward the executor memory limit."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)
