"""Tests for shared-trie token counts against brute-force segmentation and reference tokenizers."""

import math

from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from gaugeflow.llm import queries
from gaugeflow.llm.token_counts import (
    FALLBACK_PENALTY,
    UnigramModel,
    count_tokens,
    score_words,
)
from tests.llm.support import corpus, words
from tests.support import assert_rows_equal, collect_sorted_rows

PIECES = {"▁": -2.0, "▁a": -2.0, "a": -1.0, "b": -1.0, "ab": -2.0, "bb": -3.0}


def segmentations(text, pieces):
    """Yield the cost (in thousandths of a nat) and token count of every segmentation of the text."""
    if not text:
        yield 0, 0
        return
    num_bytes = len(text[0].encode())
    byte_cost = FALLBACK_PENALTY - min(pieces.values(), default=0)
    prefixes = [
        (len(piece), -score, 1)
        for piece, score in pieces.items()
        if text.startswith(piece)
    ]
    for length, cost, tokens in [*prefixes, (1, num_bytes * byte_cost, num_bytes)]:
        for suffix_cost, suffix_tokens in segmentations(text[length:], pieces):
            yield round(1000 * cost) + suffix_cost, tokens + suffix_tokens


@given(
    st.dictionaries(
        st.text("▁abé", min_size=1, max_size=3), st.integers(-4, -1), max_size=10
    ),
    st.lists(st.text("abé😀", min_size=1, max_size=6), unique=True),
)
def test_selects_most_likely_segmentation_with_fewest_tokens_on_ties(
    pieces, unique_words
):
    scores, node_count = score_words(unique_words, UnigramModel(pieces))
    expected = [min(segmentations(f"▁{word}", pieces)) for word in unique_words]
    assert [(score.real, score.imag) for score in scores] == expected
    assert node_count == len(
        {word[:end] for word in unique_words for end in range(len(word) + 1)}
    )


def test_counts_match_unigram_tokenizer(chance):
    vocabulary = {*"▁abc", *(piece[:-1] for piece in words(chance, 300, "▁abcabc"))}
    pieces = {
        piece: -chance.randrange(2000, 9000) / 1000 for piece in sorted(vocabulary)
    }
    tokenizer = Unigram(list(pieces.items()), 0, False)
    unique_words = sorted(set(words(chance, 500, "abc")))
    counts = score_words(unique_words, UnigramModel(pieces))[0].imag
    assert counts.tolist() == [
        len(tokenizer.tokenize(f"▁{word}")) for word in unique_words
    ]


def test_counts_tokens_in_full_text_of_every_row(spark):
    rows_and_counts = [
        ((1, " ab\n　ba  "), (2, 5, -7.0)),
        ((1, " ab\n　ba  "), (2, 5, -7.0)),
        ((None, "é"), (1, 3, -28.0)),
        ((2, None), (0, 0, 0.0)),
        ((3, ""), (0, 0, 0.0)),
        ((4, "a " * 300_000), (300_000, 300_000, -600_000.0)),
        ((5, "ab" * 5000), (1, 5001, -10_001.0)),
    ]
    counts_df = count_tokens(
        corpus(spark, [row for row, _ in rows_and_counts]), UnigramModel(PIECES)
    )
    assert_rows_equal(counts_df, [(row[0], *counts) for row, counts in rows_and_counts])
    assert (
        collect_sorted_rows(count_tokens(corpus(spark, []), UnigramModel(PIECES))) == []
    )
    assert_rows_equal(
        count_tokens(corpus(spark, [(1, None)]), UnigramModel(PIECES)), [(1, 0, 0, 0.0)]
    )


def test_corpus_token_count_approximates_sentencepiece_bpe(
    spark, data_dir, vocabularies
):
    texts = collect_sorted_rows(
        queries.read_table(spark, data_dir, "documents").select("text")
    )
    bpe_tokenizer = SentencePieceProcessor(
        model_file=str(vocabularies / queries.COUNTING_VOCABULARY)
    )
    expected = sum(
        len(bpe_tokenizer.encode(" ".join(text.split()))) for (text,) in texts
    )
    counts = collect_sorted_rows(
        queries.token_counts(spark, data_dir).select("n_tokens")
    )
    assert len(counts) == len(texts)
    assert math.isclose(sum(count for (count,) in counts), expected, rel_tol=0.02)
