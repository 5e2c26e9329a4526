"""Language identification with a byte-level recurrent network.

Texts are split into windows of the length used in training. The network classifies each byte using
context from both directions, and the byte probabilities are mean-pooled per document.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.llm.batches import document_id, sanitized_text, slice_batch
from gaugeflow.llm.byte_gru import PADDING_ID, ByteGru
from gaugeflow.operators.sizing import join_lookup

UNDETERMINED = "und"
WINDOW_BYTES = 48
INFERENCE_BATCH_SIZE = 512
EXCERPT_CHARACTERS = 512
TRAINING_BATCH_SIZE = 64
LEARNING_RATE = 0.04


@dataclass(frozen=True)
class LanguageModel:
    """A byte-level classifier and the language label for each of its classes."""

    languages: Sequence[str]
    network: ByteGru

    def pool(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the mean probability and the fraction of bytes assigned to each language.

        Both arrays have shape (texts, languages).
        """
        lengths = np.array([len(text) for text in texts], np.int64)
        num_windows = -(-lengths // WINDOW_BYTES)
        text_ids = np.repeat(np.arange(len(texts)), num_windows)
        offsets = (
            np.arange(len(text_ids)) - (num_windows.cumsum() - num_windows)[text_ids]
        ) * WINDOW_BYTES
        byte_mask = np.arange(WINDOW_BYTES) < (lengths[text_ids] - offsets)[:, None]
        windows = np.full(byte_mask.shape, PADDING_ID, np.int16)
        windows[byte_mask] = np.frombuffer(b"".join(texts), np.uint8)

        sums = np.zeros((2, len(texts), len(self.languages)))
        for start in range(0, len(windows), INFERENCE_BATCH_SIZE):
            batch_slice = slice(start, start + INFERENCE_BATCH_SIZE)
            tokens = windows[batch_slice].T.astype(np.intp, order="C")
            probs = self.network.probabilities(tokens)
            token_mask = tokens != PADDING_ID
            predictions = (probs == probs.max(axis=0)) & token_mask
            np.add.at(
                sums[0], text_ids[batch_slice], (probs * token_mask).sum(axis=1).T
            )
            np.add.at(
                sums[1],
                text_ids[batch_slice],
                predictions.sum(axis=1, dtype=np.int16).T,
            )
        means = sums / np.maximum(sums.sum(axis=2, keepdims=True), 1e-9)
        return means[0], means[1]


def train_language_model(
    documents: DataFrame,
    max_examples: int = 4096,
    hidden_size: int = 8,
    steps: int = 400,
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text`` using backpropagation through time.

    Training uses one excerpt from each of up to ``max_examples`` documents, sampled by hash and
    roughly balanced across languages. Rows with no language or no letters are ignored; if none
    remain, the model only predicts ``und``. Training is deterministic regardless of row order.
    """
    excerpts: dict[str, list[bytes]] = {}
    for language, excerpt in _sample_excerpts(documents, max_examples).collect():
        excerpts.setdefault(language, []).extend(_lower_case_bytes(pa.array([excerpt])))
    languages = sorted(excerpts) or [UNDETERMINED]
    rng = np.random.default_rng(0)
    network = ByteGru.initial(hidden_size, len(languages), rng)
    if len(languages) > 1:
        batches = _generate_training_batches(
            [excerpts[language] for language in languages], rng
        )
        network.train(batches, np.linspace(LEARNING_RATE, 0, steps, endpoint=False))
    return LanguageModel(languages, network)


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each document's language from its full text.

    The output contains ``doc_id``, ``lang_pred``, its probability ``score``, and ``shares``, which
    maps each language to its fraction of the bytes and helps detect mixed-language documents. Texts
    that are null or have no letters get ``und``, score 0 and null shares. Ties go to the language
    that sorts first.

    Each input row produces one output row, including duplicates and rows with a null ID. Empty
    input produces no rows, and extra columns are ignored. No shuffle is required.
    """

    def predict_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_batch(batch):
                probs, shares = model.pool(_lower_case_bytes(chunk["text"]))
                columns = {"chances": probs.tolist(), "shares": shares.tolist()}
                yield pa.record_batch({"doc_id": chunk["doc_id"], **columns})

    texts = documents.select(document_id(), sanitized_text())
    inputs = texts.withColumn(
        "text", F.when(_has_letter(), F.col("text")).otherwise("")
    )
    pooled = inputs.mapInArrow(
        predict_batches, "doc_id bigint, chances array<double>, shares array<double>"
    )

    languages = F.lit(list(model.languages))
    score = F.array_max("chances")
    top_language = F.element_at(
        languages, F.array_position("chances", score).cast("int")
    )
    return pooled.select(
        "doc_id",
        F.when(score > 0, top_language).otherwise(UNDETERMINED).alias("lang_pred"),
        score.alias("score"),
        F.when(score > 0, F.map_from_arrays(languages, "shares")).alias("shares"),
    )


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _lower_case_bytes(texts: pa.Array) -> list[bytes]:
    return pc.utf8_lower(texts).cast(pa.large_binary()).to_pylist()


def _sample_excerpts(documents: DataFrame, max_examples: int) -> DataFrame:
    """Return ``lang`` and ``excerpt`` for a hash-based document sample, stratified by language."""
    labelled = documents.select(F.col("lang").cast("string"), sanitized_text()).dropna()
    with_counts = join_lookup(
        labelled, labelled.groupBy("lang").count(), ["lang"], spread_by="text"
    )
    text_hash = F.pmod(F.xxhash64("text"), F.lit(2**52))
    ranked = with_counts.withColumn("place", text_hash / 2**52 * F.col("count"))
    start = (
        F.pmod(
            text_hash, F.greatest(F.length("text") - EXCERPT_CHARACTERS, F.lit(0)) + 1
        )
        + 1
    )
    excerpt = F.col("text").substr(start.cast("int"), F.lit(EXCERPT_CHARACTERS))
    candidates = ranked.filter((F.col("place") < max_examples) & _has_letter())
    deduplicated = candidates.select(
        "place", "lang", excerpt.alias("excerpt")
    ).distinct()
    return (
        deduplicated.orderBy("place", "lang", "excerpt")
        .limit(max_examples)
        .drop("place")
    )


def _generate_training_batches(
    excerpts: list[list[bytes]], rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of windows at random offsets indefinitely, sampling languages uniformly."""
    while True:
        labels = rng.integers(len(excerpts), size=TRAINING_BATCH_SIZE)
        tokens = np.full((WINDOW_BYTES, TRAINING_BATCH_SIZE), PADDING_ID)
        for column, (excerpt_draw, offset_draw) in enumerate(
            rng.random((TRAINING_BATCH_SIZE, 2))
        ):
            candidates = excerpts[labels[column]]
            text = candidates[int(excerpt_draw * len(candidates))]
            start = int(offset_draw * (max(len(text) - WINDOW_BYTES, 0) + 1))
            window = np.frombuffer(text[start : start + WINDOW_BYTES], np.uint8)
            tokens[: len(window), column] = window
        yield tokens, labels
