"""Lexicon-based toxicity scoring for documents, and lexicon training from labelled data."""

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.llm.batches import Rows, document_id, map_rows, sanitized_text
from gaugeflow.llm.lexicon import (
    ENGLISH_INSULTS,
    Lexicon,
    LexiconMatcher,
    normalize_text,
)
from gaugeflow.llm.odd_sketch import hash_shingles
from gaugeflow.sources.scratch import materialize

TOXICITY_THRESHOLD = 0.7
STEM_LENGTHS = (4, 5, 6, 7, 8)

# Minimum log-likelihood ratio for a term's association with toxic texts to be significant.
MIN_EVIDENCE = 8.0

# L2 regularization strength, shrinking the fitted bias and slope towards the seed lexicon's.
RIDGE_PENALTY = 0.05


def score_toxicity(
    documents: DataFrame, lexicon: Lexicon = ENGLISH_INSULTS
) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1), ``density`` and matched ``terms`` for each full text.

    Produces one row per input row, including duplicates and rows with a null id. Null and empty
    texts have density 0 and therefore the lowest score. Empty input gives empty output, and other
    columns are ignored. Does not shuffle.
    """

    def score_rows(rows: Rows) -> Rows:
        matcher = LexiconMatcher(lexicon)
        return ((doc_id, *matcher.assess(text)) for doc_id, text in rows)

    schema = "doc_id bigint, score double, density double, terms array<string>"
    return map_rows(
        documents.select(document_id(), sanitized_text()), score_rows, schema
    )


def drop_toxic(
    documents: DataFrame,
    lexicon: Lexicon = ENGLISH_INSULTS,
    threshold: float = TOXICITY_THRESHOLD,
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving all columns regardless of name.

    Rows are scored independently, so duplicates are either all kept or all dropped. Null and empty
    texts are kept, and empty input gives empty output.
    """

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = LexiconMatcher(lexicon)
        for texts in batches:
            yield pa.array(
                [matcher.assess(text.as_py())[0] for text in texts], pa.float64()
            )

    return documents.filter(score(sanitized_text()) < threshold)


def learn_lexicon(
    documents: DataFrame,
    labels: DataFrame,
    seed_lexicon: Lexicon = ENGLISH_INSULTS,
    max_examples: int = 20_000,
    max_terms: int = 5_000,
) -> Lexicon:
    """Extend a lexicon with words and stems that predict toxicity, and calibrate its score.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Trains on at most ``max_examples`` labelled
    documents, sampled by hash, and adds at most ``max_terms`` entries. Null labels and ids are
    ignored, and a document with conflicting labels counts as toxic. Returns ``seed_lexicon`` if
    either class has no examples.
    """
    examples = materialize(_prepare_training_examples(documents, labels, max_examples))
    word_counts = dict(
        examples.groupBy("toxic").agg(F.sum(F.size(_distinct_words()))).collect()
    )
    if len(word_counts) < 2:
        return seed_lexicon
    terms = _find_discriminative_terms(
        examples, toxic_share=word_counts[1] / (word_counts[0] + word_counts[1])
    )
    top_terms = (
        terms.orderBy(F.desc("evidence"), "term")
        .limit(max_terms)
        .select("term", "weight")
    )
    lexicon = replace(
        seed_lexicon, weights={**seed_lexicon.weights, **dict(top_terms.collect())}
    )
    return _calibrate_lexicon(lexicon, examples)


def _prepare_training_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return the ``toxic`` label and normalized ``text`` for a sample of labelled documents.

    Near-duplicates are removed, since all their rare words would otherwise look significant.
    """
    toxic = (F.col("toxic").cast("int") > 0).cast("int").alias("toxic")
    valid_labels = labels.select(document_id(), toxic).dropna()
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    labelled = documents.select(document_id(), "text").join(
        F.broadcast(sample), "doc_id"
    )

    def add_fingerprint(rows: Rows) -> Rows:
        for toxic, text in rows:
            if normalized := normalize_text(text):
                yield toxic, hash_shingles(normalized.encode(), 3)[
                    0
                ].tobytes(), normalized

    schema = "toxic int, family binary, text string"
    fingerprinted = map_rows(
        labelled.select("toxic", sanitized_text()), add_fingerprint, schema
    )
    return (
        fingerprinted.groupBy("toxic", "family")
        .agg(F.min("text").alias("text"))
        .drop("family")
    )


def _distinct_words() -> Column:
    return F.array_distinct(F.split("text", " "))


def _find_discriminative_terms(examples: DataFrame, toxic_share: float) -> DataFrame:
    """Return words and stems that occur mostly in toxic texts, with ``evidence`` and ``weight``.

    The weight is the fraction of a term's occurrences attributable to toxicity, shrunk towards
    zero for rare terms.
    """
    count_aggs = [F.sum("toxic").alias("toxic"), F.sum("seen").alias("seen")]
    occurrences = examples.select("toxic", F.explode(_distinct_words()).alias("word"))
    word_counts = (
        occurrences.withColumn("seen", F.lit(1)).groupBy("word").agg(*count_aggs)
    )
    stems = [
        F.when(
            F.length("word") >= length,
            F.concat(F.substring("word", 1, length), F.lit("*")),
        )
        for length in STEM_LENGTHS
    ]
    terms = word_counts.withColumn("term", F.explode(F.array("word", *stems))).dropna()
    term_counts = terms.groupBy("term").agg(*count_aggs)

    toxic_count = F.col("toxic")
    total_count = F.col("seen")
    log_likelihood_ratio = sum(
        F.when(count > 0, count * F.log(count / (total_count * prior))).otherwise(0.0)
        for count, prior in [
            (toxic_count, toxic_share),
            (total_count - toxic_count, 1 - toxic_share),
        ]
    )
    weight = (toxic_count - toxic_share * total_count) / (
        (1 - toxic_share) * (total_count + 2)
    )
    scored = term_counts.select(
        "term", log_likelihood_ratio.alias("evidence"), weight.alias("weight")
    )
    return scored.filter((F.col("evidence") >= MIN_EVIDENCE) & (F.col("weight") >= 0.5))


def _calibrate_lexicon(lexicon: Lexicon, examples: DataFrame) -> Lexicon:
    """Fit bias and slope by logistic regression on a histogram of the examples' densities."""

    def compute_densities(rows: Rows) -> Rows:
        matcher = LexiconMatcher(lexicon)
        return ((toxic, round(matcher.assess(text)[1], 2)) for toxic, text in rows)

    densities = map_rows(
        examples.select("toxic", "text"), compute_densities, "toxic int, density double"
    )
    histogram = sorted(densities.groupBy("toxic", "density").count().collect())
    toxic, density, count = np.array(histogram, dtype=float).T

    features = np.column_stack([np.ones_like(density), density])
    prior = np.array([lexicon.bias, lexicon.slope])
    coefs = np.zeros(2)
    for _ in range(100):
        probs = 0.5 + 0.5 * np.tanh(features @ coefs / 2)
        gradient = features.T @ (count * (probs - toxic)) + RIDGE_PENALTY * (
            coefs - prior
        )
        hessian = (
            features.T * (count * probs * (1 - probs))
        ) @ features + RIDGE_PENALTY * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        coefs -= step / max(1.0, np.abs(step).max())
    return replace(lexicon, bias=float(coefs[0]), slope=float(coefs[1]))
