"""Tests that packing plans match known optima and documents round-trip through packed sequences."""

import math
import struct
import zlib
from collections import Counter, defaultdict
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gaugeflow.llm import queries, tokenizing
from gaugeflow.llm.configuration_lp import LpRelaxation, plan_sequences
from gaugeflow.llm.packing import assemble_sequences, pack_pieces
from gaugeflow.llm.tokenizing import TokenEncoder, tokenize_into_pieces
from tests.llm.support import corpus, random_text
from tests.support import assert_rows_equal, collect_sorted_rows


@pytest.fixture(scope="module")
def tokenizer_file(vocabularies):
    return str(vocabularies / queries.PACKING_TOKENIZER)


@pytest.fixture(scope="module")
def tokenizer(tokenizer_file):
    return Tokenizer.from_file(tokenizer_file)


def expected_pieces(tokenizer, rows, max_length):
    encodings = tokenizer.encode_batch(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    for (doc_id, _), encoding in zip(rows, encodings):
        token_ids = [*encoding.ids, 0]
        for piece_index, start in enumerate(range(0, len(token_ids), max_length)):
            part = token_ids[start : start + max_length]
            yield doc_id, piece_index, start, len(part), zlib.crc32(
                struct.pack(f"<{len(part)}I", *part)
            )


def contiguous_pack_sizes(packed_df):
    sizes = defaultdict(int)
    placements_df = packed_df.select("sequence_id", "offset", "length")
    for sequence_id, offset, length in sorted(collect_sorted_rows(placements_df)):
        assert offset == sizes[sequence_id]
        sizes[sequence_id] += length
    return list(sizes.values())


@settings(max_examples=40)
@given(st.dictionaries(st.integers(1, 12), st.sampled_from([1, 2, 7, 1000, 10**11])))
def test_plan_assigns_each_piece_once_within_capacity(histogram):
    plan = plan_sequences(histogram, 12)
    assigned_counts = Counter()
    for lengths, count in plan.items():
        assert count > 0 and sum(lengths) <= 12
        for length in lengths:
            assigned_counts[length] += count
    assert assigned_counts == histogram


def test_plan_is_optimal_on_best_fit_decreasing_worst_case():
    assert plan_sequences({51: 600, 27: 600, 26: 600, 23: 1200}, 100).total() == 900


def test_lp_relaxation_finds_optimum_above_volume_bound():
    """Pieces of length 60 and 45 cannot share a sequence, but two of length 45 can."""
    demand = np.zeros(101)
    demand[[60, 45]] = 1000, 3000
    assert LpRelaxation(demand).sequences == pytest.approx(2500, rel=0.005)


@pytest.mark.filterwarnings("error")
def test_highly_skewed_counts_do_not_overflow():
    histogram = {2048: 10**11, 1025: 10**9, 1023: 10**6, 700: 3, 1: 5}
    assert plan_sequences(histogram, 2048).total() == 10**11 + 10**9


def test_plan_is_near_optimal_for_triplet_instances(chance):
    splits = [(chance.randint(66, 94), chance.randint(66, 94)) for _ in range(5000)]
    histogram = Counter(length for a, b in splits for length in (a, b, 256 - a - b))
    assert plan_sequences(histogram, 256).total() <= 1.01 * len(splits)


@given(texts=st.lists(st.text(" \n\t\x1c\x85\xa0aAΣé́'s.,1<|>😀")))
def test_word_by_word_encoding_matches_full_text_encoding(tokenizer, texts):
    encoder = TokenEncoder(tokenizer, {})
    encoded = [text.encode() for text in texts]
    assert (
        encoder.word_by_word(encoded)
        == encoder.word_by_word(encoded)
        == encoder.whole(encoded)
    )


def test_uncached_words_are_batched_into_few_texts(tokenizer):
    encoder = TokenEncoder(tokenizer, {})
    texts = [b" ".join(b"w%d," % n for n in range(1000))]
    expected = encoder.whole(texts)
    with patch.object(encoder, "whole", wraps=encoder.whole) as encode_spy:
        assert encoder.word_by_word(texts) == expected
    assert sum(len(call.args[0]) for call in encode_spy.call_args_list) <= 10


@pytest.mark.parametrize(
    "texts",
    [[], [""], ["a \x01 b\x01", "\x01c"], [" \xa0 \u0301e\x1c<|endoftext|> 's\n", ""]],
)
def test_separators_and_zero_token_words_do_not_change_token_ids(tokenizer, texts):
    encoder = TokenEncoder(tokenizer, {})
    encoded = [text.encode() for text in texts]
    assert encoder.word_by_word(encoded) == encoder.whole(encoded)


def test_full_word_cache_does_not_change_token_ids(tokenizer, chance, monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_WORDS", 10)
    encoder = TokenEncoder(tokenizer, {})
    for _ in range(5):
        texts = [random_text(chance, 30, "ab").encode()]
        assert (
            encoder.word_by_word(texts) == encoder.whole(texts)
            and len(encoder.known) <= 40
        )


@pytest.mark.parametrize("word_by_word", [False, True])
def test_packing_round_trips_documents(
    spark, chance, tokenizer, tokenizer_file, word_by_word
):
    rows = [(n, random_text(chance, chance.randrange(20))) for n in range(40)]
    rows += [
        (40, "a " * 31),
        (41, "a " * 32),
        (42, random_text(chance, 20_000)),
        (43, None),
        (44, ""),
    ]
    rows += [(None, "Ünï <|endoftext|>x"), *rows[:2]]
    documents = corpus(spark, rows)
    pieces_df = tokenize_into_pieces(
        documents, tokenizer_file, 32, word_by_word=word_by_word
    )
    packed_df = pack_pieces(pieces_df, 32, shard_pieces=50)
    assert_rows_equal(
        packed_df.select(pieces_df.columns[:5]), expected_pieces(tokenizer, rows, 32)
    )
    assert max(contiguous_pack_sizes(packed_df)) == 32

    sequences = {
        sequence_id: rest
        for sequence_id, *rest in collect_sorted_rows(assemble_sequences(packed_df))
    }
    for sequence_id, offset, ids in collect_sorted_rows(
        packed_df.select("sequence_id", "offset", "ids")
    ):
        assert (
            sequences[sequence_id][0][4 * offset :].startswith(ids)
            and offset in sequences[sequence_id][1]
        )


def test_packing_preserves_columns_and_leaves_invalid_pieces_unassigned(spark):
    pieces_df = corpus(spark, [[4], [4], [9], [0], [None]], "length int")
    packed_df = pack_pieces(pieces_df.withColumn("offset", F.lit("old")), 8)
    assert packed_df.columns == [*pieces_df.columns, "sequence_id", "offset"]
    assert_rows_equal(
        packed_df.select("length", "sequence_id", "offset", "rank"),
        [
            (4, 0, 0, "mine"),
            (4, 0, 4, "mine"),
            *((n, None, None, "mine") for n in (9, 0, None)),
        ],
    )


def test_empty_input_produces_no_sequences(spark):
    assert collect_sorted_rows(queries.build_packing_plan(corpus(spark, []))) == []


def test_corpus_packing_is_near_optimal(spark, data_root, tokenizer):
    snapshot_dir = str(data_root / "sf0.001")
    rows = collect_sorted_rows(
        queries.read_table(spark, snapshot_dir, "documents").select("doc_id", "text")
    )
    packed_df = queries.packed_sequences(spark, snapshot_dir)
    assert_rows_equal(
        packed_df.drop("sequence_id", "offset"), expected_pieces(tokenizer, rows, 2048)
    )
    sizes = contiguous_pack_sizes(packed_df)
    assert max(sizes) == 2048 and len(sizes) <= math.ceil(sum(sizes) / 2048) + 1
