"""Count tokens under a unigram model, sharing Viterbi scores between words through a trie.

The best segmentation of a word builds on those of its prefixes, so each batch's distinct pre-tokens
are inserted into a trie. Each node's forward score is computed once for all words with that prefix,
and a word's terminal node holds its token count. The trie is built level by level in NumPy arrays.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from gaugeflow.llm.batches import document_id, sanitized_text, slice_batch

WORD_START = "▁"
TRIE_BYTES = 12 * 1024**2
CHARACTER_BITS = 21

# Costs are fixed-point (thousandths of a nat), so sums are exact and ties don't depend on order.
UNITS_PER_NAT = 1000

# Byte-fallback penalty in nats per byte of an unknown character, relative to the rarest piece.
FALLBACK_PENALTY = 10.0

DEAD, ROOT = 0, 1


class UnigramModel:
    """An automaton of pieces and their log probabilities. Unknown characters use a token per byte.

    Path scores are complex numbers, ``cost + 1j * token_count``. NumPy orders these by cost and
    then by token count, so ties between equally likely segmentations go to the shortest.
    """

    def __init__(self, log_probabilities: Mapping[str, float]) -> None:
        edges: dict[int, int] = {}
        scores = [math.inf, math.inf]
        for piece, log_probability in log_probabilities.items():
            state = ROOT
            for character in piece:
                state = edges.setdefault(
                    state << CHARACTER_BITS | ord(character), len(scores)
                )
                if state == len(scores):
                    scores.append(math.inf)
            scores[state] = _encode_score(log_probability)
        sorted_edges = sorted(edges.items()) or [(DEAD, DEAD)]
        self.edges, self.targets = np.array(sorted_edges, np.int64).T.copy()
        self.scores = np.array(scores, complex)
        self.longest = max(map(len, log_probabilities), default=1)
        self.byte_score = _encode_score(
            min(log_probabilities.values(), default=0) - FALLBACK_PENALTY
        )

    @classmethod
    def from_sentencepiece(cls, path: str) -> UnigramModel:
        """Load the vocabulary from a SentencePiece model file.

        A unigram model's scores are log probabilities. A BPE model's scores are only integer ranks,
        so its pieces are assigned probabilities using Zipf's law.
        """
        model = SentencePieceProcessor(model_file=path)
        reserved_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        ids = [
            n
            for n in range(model.get_piece_size())
            if not any(check(n) for check in reserved_checks)
        ]
        scores = [model.get_score(n) for n in ids]
        if all(score.is_integer() for score in scores):
            weights = 1 / np.arange(1, len(ids) + 1)
            scores = np.log(weights / weights.sum()).tolist()
        return cls(dict(zip(map(model.id_to_piece, ids), scores)))

    def follow(self, states: np.ndarray, characters: np.ndarray) -> np.ndarray:
        edge_keys = states << CHARACTER_BITS | characters
        indices = np.minimum(self.edges.searchsorted(edge_keys), len(self.edges) - 1)
        return np.where(self.edges[indices] == edge_keys, self.targets[indices], DEAD)


def _encode_score(log_probability: float) -> complex:
    return complex(round(-log_probability * UNITS_PER_NAT), 1)


def score_words(words: list[str], model: UnigramModel) -> tuple[np.ndarray, int]:
    """Return each word's best score, with ``WORD_START`` prepended, and the trie node count.

    For each of its nearest ancestors, a node tracks the ancestor's score (``ancestor_scores``) and
    the automaton state after consuming the characters since that ancestor (``states``).
    """
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    encoded = WORD_START.join(["", *words]).encode("utf-32-le")
    characters = np.frombuffer(encoded, np.uint32)
    ends = lengths.cumsum()
    word_scores = np.zeros(len(words), complex)

    active = np.arange(len(words))
    cursor = ends - lengths
    node = np.zeros(len(words), np.int64)
    forward = np.zeros(1, complex)
    ancestor_scores = np.zeros((1, 0), complex)
    states = np.zeros((1, 0), np.int64)
    n_nodes = 0
    while len(active):
        edge_keys, node = np.unique(
            node << CHARACTER_BITS | characters[cursor], return_inverse=True
        )
        parent, character = np.divmod(edge_keys, 1 << CHARACTER_BITS)
        ancestor_scores = np.column_stack([forward, ancestor_scores])[
            parent, : model.longest
        ]
        states = np.column_stack([np.full(len(forward), ROOT), states])[
            parent, : model.longest
        ]
        live = states.nonzero()
        states[live] = model.follow(states[live], character[live[0]])

        n_bytes = 1 + np.searchsorted([0x80, 0x800, 0x10000], character, side="right")
        piece_scores = (ancestor_scores + model.scores[states]).min(axis=1)
        forward = np.minimum(
            piece_scores, ancestor_scores[:, 0] + n_bytes * model.byte_score
        )
        n_nodes += len(edge_keys)

        cursor += 1
        done = cursor == ends[active]
        word_scores[active[done]] = forward[node[done]]
        active = active[~done]
        cursor = cursor[~done]
        node = node[~done]
    return word_scores, n_nodes


def count_tokens(documents: DataFrame, model: UnigramModel) -> DataFrame:
    """Return ``doc_id``, ``n_pretokens``, ``n_tokens`` and ``log_probability`` for each full text.

    Text is split into pre-tokens on Unicode whitespace, which adds no cost. Ties between equally
    likely segmentations go to the shortest. Returns one row per input row, including duplicates and
    null ids; null and empty texts get zeros. Empty input produces no rows, and other columns are
    ignored. No shuffle is required.
    """

    def count_batch_tokens(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_batch(batch, TRIE_BYTES):
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"],
                        **_compute_text_totals(chunk["text"], model),
                    }
                )

    schema = (
        "doc_id bigint, n_pretokens bigint, n_tokens bigint, log_probability double"
    )
    return documents.select(document_id(), sanitized_text()).mapInArrow(
        count_batch_tokens, schema
    )


def _compute_text_totals(texts: pa.Array, model: UnigramModel) -> dict[str, np.ndarray]:
    pretokens = pc.utf8_split_whitespace(texts)
    non_empty = pc.not_equal(pretokens.flatten(), "")
    text_indices = pc.list_parent_indices(pretokens).filter(non_empty).to_numpy()
    words = pretokens.flatten().filter(non_empty).dictionary_encode()
    scores = score_words(words.dictionary.to_pylist(), model)[0][
        words.indices.to_numpy()
    ]
    return {
        "n_pretokens": np.bincount(text_indices, minlength=len(texts)),
        "n_tokens": np.bincount(text_indices, scores.imag, len(texts)).astype(np.int64),
        "log_probability": np.bincount(text_indices, -scores.real, len(texts))
        / UNITS_PER_NAT,
    }
