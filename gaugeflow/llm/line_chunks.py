"""Remove duplicate passages from a corpus using content-defined chunking over lines.

Long lines are wrapped first so that a passage within a paragraph also spans multiple lines. A
rolling hash is then computed for each pair of consecutive lines. Chunk boundaries fall where that
hash is a local minimum, and where the set of documents containing the line pair changes, as it does
at the ends of a shared passage. Boundaries do not depend on position, so a passage is chunked the
same way wherever it occurs. Duplicates are then identified by comparing the chunks' bytes.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from gaugeflow.llm.batches import Rows, document_key, map_rows, text_bytes
from gaugeflow.llm.line_wrapping import (
    ByteRange,
    trim_to_whole_lines,
    remove_ranges,
    wrap_lines,
)
from gaugeflow.llm.near_duplicates import SHINGLE_WORDS
from gaugeflow.llm.odd_sketch import Sketcher, hash_shingles
from gaugeflow.llm.screening import KeyLookup
from gaugeflow.sources.scratch import materialize

MAX_CHUNK_LINES = 16

KEY = "key struct<doc_id: bigint, text_hash: bigint>"
EDIT_SCHEMA = "text binary, cuts array<struct<start: int, end: int>>"
ROLLING_HASH_BASE = 1_000_003
ROLLING_MODULUS = 2**61 - 1


@dataclass(frozen=True)
class ChunkRemovalRule:
    """Criteria for removing duplicate chunks. Adjacent chunks are evaluated as a single *run*.

    A run of at least ``min_words`` is removed regardless of line boundaries. The default is half
    of a 50-word passage, because the wrapped lines at a passage's ends include other words and do
    not match. For shorter runs, only whole lines are removed, and only if there are at least two
    totaling at least ``min_bytes``.

    Set ``near_copy_percent`` to the similarity threshold of a downstream near-deduplication step,
    which can drop an edited copy but would not detect its leftover fragments. A document is then
    left intact if it is a verified near-duplicate of the earlier document that most of its content
    comes from. All other documents are processed as usual.
    """

    min_words: int = 25
    min_bytes: int = 40
    near_copy_percent: int | None = None

    def cuts(
        self, text: bytes, duplicate_ranges: Sequence[ByteRange]
    ) -> list[ByteRange]:
        """Return the non-overlapping byte ranges to remove, given sorted ``duplicate_ranges``."""
        removals = []
        for run in _group_adjacent_chunks(text, duplicate_ranges):
            run_start, run_end = run[0][0], run[-1][1]
            if len(text[run_start:run_end].split()) < self.min_words:
                run_start, run_end = trim_to_whole_lines(text, run_start, run_end)
                if (
                    run_end - run_start < self.min_bytes
                    or b"\n" not in text[run_start:run_end].strip()
                ):
                    continue
            for start, end in run:
                removals.append((max(start, run_start), min(end, run_end)))
                run_start = max(run_start, end)
        return [(start, end) for start, end in removals if start < end]


DEFAULT_REMOVAL_RULE = ChunkRemovalRule()


def find_duplicate_chunks(documents: DataFrame) -> DataFrame:
    """Return ``key`` and ``repeats`` (sorted byte ranges) for documents with duplicate chunks.

    A chunk spans at least two wrapped lines. Its first occurrence, ordered by id (nulls last) and
    then by position, does not count as a duplicate.
    """
    return _repeats(_find_shared_chunks(_keyed_texts(documents)))


def deduplicate_lines(
    documents: DataFrame, rule: ChunkRemovalRule = DEFAULT_REMOVAL_RULE
) -> DataFrame:
    """Return ``doc_id``, the deduplicated ``text`` and ``cuts`` (removed byte ranges) for each row.

    Null, empty and very short texts are unchanged; an exact duplicate of a longer text becomes
    empty. Rows with the same id and text are treated as one document and get the same result. Rows
    that share only an id are separate documents. Long texts are not truncated. Empty input returns
    no rows, and other columns are ignored.
    """
    edited = _apply_chunk_removals(documents.select("doc_id", "text"), rule)
    return edited.select(
        "key.doc_id", "text", F.coalesce("cuts", F.array()).alias("cuts")
    )


def drop_duplicate_chunks(
    documents: DataFrame, rule: ChunkRemovalRule = DEFAULT_REMOVAL_RULE
) -> DataFrame:
    """Deduplicate text as ``deduplicate_lines`` does, preserving all input columns.

    ``n_chars``, if present, is recomputed for edited rows. Documents left blank by an edit are dropped.
    """
    is_unchanged = F.col("cuts").isNull()
    updated_row = F.col("row").withField("text", F.col("text"))
    if length_type := dict(documents.dtypes).get("n_chars"):
        updated_row = updated_row.withField(
            "n_chars", F.length("text").cast(length_type)
        )
    output_rows = F.when(is_unchanged, F.array("row")).when(
        F.col("text").rlike(r"\S"), F.array(updated_row)
    )
    return _apply_chunk_removals(documents, rule).select(F.inline(output_rows))


def chunk_ranges(
    hashes: Sequence[int], shared_pairs: dict[int, int]
) -> Iterator[tuple[int, int]]:
    """Yield the first and last line index of each multi-line chunk.

    Pair ``n`` covers lines ``n`` and ``n + 1``. ``shared_pairs`` maps each non-unique pair to a hash
    of the documents containing it. Each run of pairs with the same documents is chunked separately,
    giving the same chunks in each document. The line between two adjacent runs is in a chunk of both.
    """
    for doc_set_hash, run in groupby(range(len(hashes)), shared_pairs.get):
        if doc_set_hash is None:
            continue
        pair_indices = list(run)
        first_line = pair_indices[0]
        for i in pair_indices[1:-1]:
            is_local_min = hashes[i - 1] >= hashes[i] <= hashes[i + 1]
            if (
                is_local_min and i > first_line
            ) or i - first_line + 1 >= MAX_CHUNK_LINES:
                yield first_line, i
                first_line = i + 1
        yield first_line, pair_indices[-1] + 1


def hash_line_pairs(lines: Sequence[bytes]) -> np.ndarray:
    """Return the rolling hash of each pair of consecutive lines."""
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, lines), np.uint64, len(lines))
    return ((hashes[:-1] * ROLLING_HASH_BASE + hashes[1:]) % ROLLING_MODULUS).view(
        np.int64
    )


def _keyed_texts(documents: DataFrame) -> DataFrame:
    return documents.select(document_key().alias("key"), text_bytes())


def _find_shared_chunks(texts: DataFrame) -> DataFrame:
    candidates = KeyLookup(
        materialize(_find_shared_line_pairs(texts)), F.col("key")
    ).matched(texts)

    def extract_chunks(rows: Rows) -> Rows:
        for key, text, shared_pairs in rows:
            yield from (
                (key, *chunk) for chunk in _iter_chunks(text, dict(shared_pairs))
            )

    schema = f"{KEY}, start int, end int, content binary"
    return materialize(
        map_rows(candidates.select("key", "row.text", "shared"), extract_chunks, schema)
    )


def _repeats(chunks: DataFrame) -> DataFrame:
    sort_key = F.struct(F.col("key.doc_id").isNull().alias("unnamed"), "key", "start")
    first_occurrences = (
        chunks.groupBy("content").agg(F.min(sort_key).alias("first")).select("first.*")
    )
    duplicates = (
        chunks.drop("content")
        .join(first_occurrences, ["key", "start"], "left_anti")
        .distinct()
    )
    sorted_ranges = F.sort_array(F.collect_list(F.struct("start", "end")))
    return duplicates.groupBy("key").agg(sorted_ranges.alias("repeats"))


def _find_primary_sources(chunks: DataFrame) -> DataFrame:
    """For each ``key``, return the lower-id ``source`` it copies most and the byte count (``taken``)."""
    chunk_hashes = chunks.where(F.col("key.doc_id").isNotNull()).select(
        "key", F.xxhash64("content").alias("hash"), F.length("content").alias("size")
    )
    first_occurrences = materialize(
        chunk_hashes.groupBy("hash").agg(F.min("key").alias("source"))
    )
    duplicates = chunk_hashes.join(first_occurrences, "hash").where(
        "source.doc_id < key.doc_id"
    )
    bytes_per_source = duplicates.groupBy("key", "source").agg(
        F.sum("size").alias("taken")
    )
    primary_source = F.max(F.struct("taken", "source")).alias("largest")
    return (
        bytes_per_source.groupBy("key").agg(primary_source).select("key", "largest.*")
    )


def _find_duplicate_chunks_excluding_near_duplicates(
    documents: DataFrame, rule: ChunkRemovalRule
) -> DataFrame:
    """Like ``find_duplicate_chunks``, but skip documents that near-deduplication drops if left intact.

    The source may or may not be edited itself, so a document must be similar to both versions of
    it. Documents that chunk removal would empty entirely do not need to be skipped.
    """
    sketcher = Sketcher(rule.near_copy_percent)

    def deduplicate_text(
        text: bytes, duplicate_ranges: list[dict[str, int]] | None
    ) -> bytes:
        removals = rule.cuts(
            text, [(chunk["start"], chunk["end"]) for chunk in duplicate_ranges or ()]
        )
        return remove_ranges(text, removals)

    def verify_near_duplicates(rows: Rows) -> Rows:
        for key, text, duplicate_ranges, source_text, source_ranges in rows:
            if deduplicate_text(text, duplicate_ranges) in (b"", text):
                continue
            versions = (
                text,
                *{source_text, deduplicate_text(source_text, source_ranges)},
            )
            shingle_sets = [
                hash_shingles(version, SHINGLE_WORDS) for version in versions
            ]
            if (
                all(map(len, shingle_sets))
                and sketcher.are_similar(shingle_sets[0], shingle_sets[1:]).all()
            ):
                yield (key,)

    texts = _keyed_texts(documents)
    chunks = _find_shared_chunks(texts)
    duplicates = materialize(_repeats(chunks))
    candidate_lookup = KeyLookup(
        materialize(_find_primary_sources(chunks).join(duplicates, "key")), F.col("key")
    )
    mostly_duplicated = candidate_lookup.matched(texts).where(
        2 * F.col("taken") >= F.length("row.text")
    )
    candidates = materialize(
        mostly_duplicated.select("source", "key", "row.text", "repeats")
    )

    source_lookup = KeyLookup(
        candidates.select(F.col("source").alias("key")), F.col("key")
    )
    sources = source_lookup.suspects(texts).distinct().join(duplicates, "key", "left")
    pairs = candidates.join(
        materialize(sources.toDF("source", "its_text", "its_repeats")), "source"
    )
    return duplicates.join(
        map_rows(pairs.drop("source"), verify_near_duplicates, KEY), "key", "left_anti"
    )


def _find_shared_line_pairs(texts: DataFrame) -> DataFrame:
    """Return ``key`` and ``shared``, mapping each non-unique line pair to a hash of its documents."""
    pair_hashes = materialize(
        map_rows(texts, _hash_document_line_pairs, f"{KEY}, hashes array<bigint>")
    )
    line_pairs = pair_hashes.select("key", F.posexplode("hashes").alias("gap", "hash"))
    hash_stats = line_pairs.groupBy("hash").agg(
        F.count("*").alias("count"), F.sum(F.hash("key"))
    )
    duplicate_hashes = materialize(
        hash_stats.where("count > 1").drop("count").toDF("key", "holders")
    )
    matched_pairs = (
        KeyLookup(duplicate_hashes, F.col("hash"))
        .matched(line_pairs)
        .select("row.*", "holders")
    )
    shared_pairs = F.map_from_entries(F.collect_set(F.struct("gap", "holders")))
    return matched_pairs.groupBy("key").agg(shared_pairs.alias("shared"))


def _hash_document_line_pairs(rows: Rows) -> Rows:
    for key, text in rows:
        if text:
            yield key, hash_line_pairs(
                [text[start:end] for start, end in wrap_lines(text)]
            )


def _iter_chunks(
    text: bytes, shared_pairs: dict[int, int]
) -> Iterator[tuple[int, int, bytes]]:
    lines = wrap_lines(text)
    for first, last in chunk_ranges(
        hash_line_pairs([text[start:end] for start, end in lines]), shared_pairs
    ):
        start, end = lines[first][0], lines[last][1]
        yield start, end, text[start:end]


def _group_adjacent_chunks(
    text: bytes, chunks: Sequence[ByteRange]
) -> Iterator[list[ByteRange]]:
    """Group chunks that overlap or are separated only by whitespace."""
    run: list[ByteRange] = []
    for start, end in chunks:
        if run and text[run[-1][1] : start].strip():
            yield run
            run = []
        run.append((start, end))
    if run:
        yield run


def _apply_chunk_removals(documents: DataFrame, rule: ChunkRemovalRule) -> DataFrame:
    """Return each ``row`` with ``key``, ``cuts`` and new ``text``. Only candidate texts are sent to Python."""
    edit_type = to_arrow_type(StructType.fromDDL(EDIT_SCHEMA))

    def remove_chunks(
        text: bytes | None, duplicate_ranges: list[dict[str, int]] | None
    ) -> tuple | None:
        removals = text and rule.cuts(
            text, [(chunk["start"], chunk["end"]) for chunk in duplicate_ranges]
        )
        return (remove_ranges(text, removals), removals) if removals else None

    @F.arrow_udf(EDIT_SCHEMA)
    def remove_chunks_udf(texts: pa.Array, duplicate_ranges: pa.Array) -> pa.Array:
        return pa.array(
            map(remove_chunks, texts.to_pylist(), duplicate_ranges.to_pylist()),
            edit_type,
        )

    if rule.near_copy_percent is None:
        duplicates = find_duplicate_chunks(documents)
    else:
        duplicates = _find_duplicate_chunks_excluding_near_duplicates(documents, rule)
    duplicate_lookup = KeyLookup(materialize(duplicates), document_key())
    original_text = F.col("row.text").cast("string")
    candidate_text = F.when(F.col("repeats").isNotNull(), original_text.cast("binary"))
    edited = duplicate_lookup.attached(documents).withColumn(
        "edit", remove_chunks_udf(candidate_text, "repeats")
    )
    text = F.coalesce(F.col("edit.text").cast("string"), original_text)
    return edited.select("key", "row", "edit.cuts", text.alias("text"))
