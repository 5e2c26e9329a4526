"""Term, range and full-text queries over indexed documents."""

import math
import re
from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.functions.columns import all_of, sum_of
from gaugeflow.functions.json_text import may_contain_text
from gaugeflow.functions.times import timestamp_literal
from gaugeflow.messages.documents import has_search_fields, with_search_fields
from gaugeflow.operators.ranking import top_overall
from gaugeflow.sources.scratch import materialize

Bound = float | datetime | None

TOKEN_PATTERN = r"[\p{L}\p{Nd}]+"

# Standard BM25 parameters: term frequency saturation (k1) and length normalization (b).
BM25_K1 = 1.2
BM25_B = 0.75


def in_indexes(documents: DataFrame, pattern: str) -> DataFrame:
    """Return documents whose index name matches ``pattern``. Only ``*`` is a wildcard."""
    like_pattern = re.sub(r"([\\%_])", r"\\\1", pattern).replace("*", "%")
    return documents.filter(F.col("index_name").like(like_pattern))


def filter_by_terms(documents: DataFrame, terms: Mapping[str, str]) -> DataFrame:
    """Return documents whose keyword fields exactly match ``terms``, with their search fields."""
    if not has_search_fields(documents):
        documents = documents.filter(
            all_of(may_contain_text("document", t) for t in terms.values())
        )
    matches_terms = all_of(F.col(field) == term for field, term in terms.items())
    return with_search_fields(documents).filter(matches_terms)


def search(
    documents: DataFrame,
    index_pattern: str,
    terms: Mapping[str, str],
    ranges: Mapping[str, tuple[Bound, Bound]],
    limit: int,
    shown: Sequence[str] = ("device_id", "event_time", "double_val"),
) -> DataFrame:
    """Return the latest ``limit`` matches, each with the total match count in ``total_hits``.

    Ranges include the lower bound and exclude the upper bound; ``None`` means unbounded.
    """
    range_filter = all_of(_in_range(field, *bounds) for field, bounds in ranges.items())
    output_columns = ["doc_id", "index_name", *shown]
    matches = filter_by_terms(in_indexes(documents, index_pattern), terms).filter(
        range_filter
    )
    total_hits = F.lit(matches.count()).cast("long")
    latest_hits = top_overall(
        matches, [F.desc("event_time"), "doc_id"], limit, "hit_rank"
    )
    return latest_hits.select(
        "hit_rank", *output_columns, total_hits.alias("total_hits")
    )


def _in_range(field: str, low: Bound, high: Bound) -> Column:
    def to_literal(bound: Bound) -> Column:
        return timestamp_literal(bound) if isinstance(bound, datetime) else F.lit(bound)

    condition = F.col(field).isNotNull()
    if low is not None:
        condition &= F.col(field) >= to_literal(low)
    if high is not None:
        condition &= F.col(field) < to_literal(high)
    return condition


def search_text(
    documents: DataFrame, variable: str, words: Sequence[str], limit: int
) -> DataFrame:
    """Search a variable's text values for ``words`` and return the top ``limit`` hits by BM25.

    Tokens are lowercased runs of letters and digits. Document length and term frequencies are
    computed map-side, so tokens are never shuffled. The corpus statistics are a single row.
    """
    tokens = F.col("tokens")
    term_freqs = {
        f"count_{i}": F.size(tokens) - F.size(F.array_remove(tokens, word))
        for i, word in enumerate(dict.fromkeys(word.lower() for word in words))
    }
    if not term_freqs:
        raise ValueError("a text search needs at least one word")
    output_columns = ["doc_id", "device_id", "event_time", "string_val"]
    corpus = materialize(
        filter_by_terms(documents, {"variable_id": variable})
        .filter(F.col("string_val").isNotNull())
        .withColumn(
            "tokens",
            F.regexp_extract_all(F.lower("string_val"), F.lit(TOKEN_PATTERN), 0),
        )
        .withColumns({"length": F.size(tokens), **term_freqs})
        .select(*output_columns, "length", *term_freqs)
    )
    num_docs, mean_length, *doc_freqs = corpus.agg(
        F.count("*"),
        F.avg("length"),
        *(F.count_if(F.col(name) > 0) for name in term_freqs),
    ).first()

    length_norm = BM25_K1 * (
        1 - BM25_B + BM25_B * F.col("length") / (mean_length or 1.0)
    )
    idfs = [
        math.log(1 + (num_docs - doc_freq + 0.5) / (doc_freq + 0.5))
        for doc_freq in doc_freqs
    ]
    score = sum_of(
        idf * F.col(name) / (F.col(name) + length_norm)
        for name, idf in zip(term_freqs, idfs)
    )
    hits = corpus.filter(sum_of(map(F.col, term_freqs)) > 0).select(
        *output_columns, score.alias("score")
    )
    top_hits = top_overall(
        hits, [F.round("score", 6).desc(), "doc_id"], limit, "hit_rank"
    )
    return top_hits.select("hit_rank", *output_columns, "score")
