"""Cluster near-duplicates using MinHash LSH, odd sketches and exact Jaccard verification.

1. Compute each text's fingerprint, band keys and odd sketch in one pass; deduplicate shingle sets.
2. Within each LSH bucket, link potentially similar sketches into candidate clusters.
3. Fetch only the candidates' texts and link them within each cluster by exact Jaccard similarity.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.llm.batches import Rows, document_id, map_rows, text_bytes
from gaugeflow.llm.linking import PairPredicate, link_within_groups
from gaugeflow.llm.odd_sketch import Sketcher, hash_shingles
from gaugeflow.llm.screening import KeyLookup
from gaugeflow.sources.scratch import materialize

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
BLOCK_DOCUMENTS = 2048

# Texts longer than this count proportionally more toward the block size.
DOCUMENT_BYTES = 8192


def cluster_near_duplicates(
    documents: DataFrame,
    percent: int = SIMILARITY_PERCENT,
    shingle_words: int = SHINGLE_WORDS,
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    Documents are linked if the Jaccard similarity of their shingle sets is at least ``percent``.
    Each component is identified by its smallest id, and that document is kept. There are no false
    positives, and the false negative rate at the threshold is about one in a million. A task compares
    at most two blocks of about ``block_documents`` at a time; block size never affects the result.

    Null and empty texts have no shingles or links. Rows that share an id are treated as one document
    with the links of all its texts. Rows with a null id have no links or component and are kept.
    Long texts are not truncated. Empty input returns no rows, and other columns are ignored.
    """
    sketcher = Sketcher(percent)
    texts = documents.select(document_id(), text_bytes())
    signatures = materialize(_compute_signatures(texts, sketcher, shingle_words))
    valid_signatures = signatures.dropna()
    unique_signatures = materialize(
        valid_signatures.groupBy("fingerprint").agg(
            F.min("doc_id").alias("node"),
            F.count("*").alias("copies"),
            F.first("bands").alias("bands"),
            F.first("sketch").alias("sketch"),
        )
    )
    canonical_ids = unique_signatures.filter("copies > 1").select(
        "fingerprint", F.col("node").alias("root")
    )
    known_edges = valid_signatures.join(canonical_ids, "fingerprint").select(
        F.col("doc_id").alias("node"), "root"
    )

    buckets = _find_candidate_buckets(unique_signatures).withColumn(
        "share", F.lit(1 / block_documents)
    )
    clusters = link_within_groups(buckets, partial(_build_sketch_predicate, sketcher))

    size_weight = F.greatest(F.length("text") / DOCUMENT_BYTES, F.lit(1.0))
    candidates = _join_texts(clusters, texts).withColumn(
        "share", size_weight / block_documents
    )
    components = link_within_groups(
        candidates,
        partial(_build_exact_predicate, sketcher, shingle_words),
        known_edges,
    )

    labelled = signatures.join(
        components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    component_id = F.coalesce("root", "doc_id")
    is_canonical = component_id.eqNullSafe(F.col("doc_id")).alias("kept")
    return labelled.select(
        "doc_id", "n_shingles", component_id.alias("component_id"), is_canonical
    )


def drop_near_duplicates(
    documents: DataFrame,
    percent: int = SIMILARITY_PERCENT,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Return the canonical document of each near-duplicate cluster, preserving all columns.

    If several rows share its id and text, an arbitrary one is kept. Rows with a null id and
    documents without words are kept. Empty input returns no rows.
    """
    components = cluster_near_duplicates(documents, percent, shingle_words).dropna()
    id_counts = components.groupBy(F.col("doc_id").alias("key"), "kept").count()
    duplicate_ids = materialize(id_counts.filter(~F.col("kept") | (F.col("count") > 1)))
    unique_documents = KeyLookup(duplicate_ids, document_id()).unmatched(documents)
    if duplicate_ids.filter("kept").isEmpty():
        return unique_documents
    duplicate_id_rows = KeyLookup(duplicate_ids.filter("kept"), document_id()).matched(
        documents
    )
    deduplicated = duplicate_id_rows.groupBy("key", "row.text").agg(
        F.first("row").alias("row")
    )
    return unique_documents.union(deduplicated.select("row.*"))


def _compute_signatures(
    texts: DataFrame, sketcher: Sketcher, shingle_words: int
) -> DataFrame:
    def iter_signatures(rows: Rows) -> Rows:
        for doc_id, text in rows:
            shingles = hash_shingles(text or b"", shingle_words)
            if len(shingles):
                fingerprint = xxhash.xxh3_128_digest(shingles)
                yield doc_id, len(shingles), fingerprint, *sketcher.summarize(shingles)
            else:
                yield doc_id, 0, None, None, None

    signature_schema = "fingerprint binary, bands array<bigint>, sketch binary"
    return map_rows(
        texts, iter_signatures, f"doc_id bigint, n_shingles bigint, {signature_schema}"
    )


def _find_candidate_buckets(signatures: DataFrame) -> DataFrame:
    """Return ``group``, ``node`` and ``sketch`` for multi-member buckets, deduplicated by membership."""
    band_entries = signatures.select("node", F.explode("bands").alias("band"))
    membership_hash = F.bit_xor(F.xxhash64("node")).alias("lineup")
    buckets = (
        band_entries.groupBy("band")
        .agg(membership_hash, F.count("*").alias("size"))
        .filter("size > 1")
    )
    distinct_buckets = (
        buckets.groupBy("lineup", "size").agg(F.min("band").alias("key")).select("key")
    )
    members = KeyLookup(materialize(distinct_buckets), F.col("band")).matched(
        band_entries
    )
    assignments = members.select(F.col("key").alias("group"), "row.node")
    return assignments.join(signatures.select("node", "sketch"), "node")


def _join_texts(clusters: DataFrame, texts: DataFrame) -> DataFrame:
    candidate_ids = clusters.select(
        F.col("node").alias("key"), F.col("root").alias("group")
    )
    candidate_texts = (
        KeyLookup(candidate_ids, F.col("doc_id")).suspects(texts).distinct()
    )
    return candidate_texts.toDF("node", "text").join(
        candidate_ids.toDF("node", "group"), "node"
    )


def _build_sketch_predicate(
    sketcher: Sketcher, sketches: Sequence[bytes]
) -> PairPredicate:
    bitmaps = np.frombuffer(b"".join(sketches), np.uint64).reshape(len(sketches), -1)
    return lambda member, candidates: candidates[
        sketcher.may_be_similar(bitmaps[member], bitmaps[candidates])
    ]


def _build_exact_predicate(
    sketcher: Sketcher, shingle_words: int, texts: Sequence[bytes]
) -> PairPredicate:
    shingle_sets = [hash_shingles(text or b"", shingle_words) for text in texts]
    has_shingles = np.array([len(shingles) > 0 for shingles in shingle_sets])
    prefilter = _build_sketch_predicate(
        sketcher, [sketcher.summarize(shingles)[1] for shingles in shingle_sets]
    )

    def find_matches(member: int, candidates: np.ndarray) -> np.ndarray:
        candidates = prefilter(
            member, candidates[has_shingles[candidates] & has_shingles[member]]
        )
        if not len(candidates):
            return candidates
        return candidates[
            sketcher.are_similar(
                shingle_sets[member], [shingle_sets[i] for i in candidates]
            )
        ]

    return find_matches
