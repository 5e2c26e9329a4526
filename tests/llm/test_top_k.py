"""Tests for the top-k threshold algorithm against brute-force pairwise scoring."""

import math

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from gaugeflow.llm import queries
from gaugeflow.llm.top_k import NO_SCORE, SortedLists, quantize, top_k_by_inner_product
from gaugeflow.plain_sql import load_plain_sql
from tests.llm.support import corpus
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    make_df,
    collect_sorted_rows,
)

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"


def best(query_id, query, candidates, k):
    scored = [
        (-sum(a * b for a, b in zip(query, v)), n)
        for n, v in candidates
        if n != query_id
    ]
    return [
        (n, -score if -(2**63) <= -score < 2**63 else None)
        for score, n in sorted(scored)[:k]
    ]


@given(
    st.lists(st.tuples(st.integers(-3, 3), st.integers(-3, 3)), min_size=1),
    st.integers(1, 4),
)
def test_early_termination_preserves_results_and_ties(vectors, k):
    index = SortedLists(np.arange(len(vectors)), np.array(vectors))
    for n, query in enumerate(vectors):
        (ids,), (scores,) = index.search(np.array([n]), np.array([query]), k)
        actual = [pair for pair in zip(ids, scores) if pair[1] != NO_SCORE]
        assert actual == best(n, query, enumerate(vectors), k)


def test_search_prunes_most_vectors_in_low_dimensions():
    vectors = np.random.default_rng(0).normal(0, 1000, (20_000, 3)).astype(np.int64)
    index = SortedLists(np.arange(len(vectors)), vectors)
    index.search(np.array([0]), vectors[:1], 10)
    assert index.scored < len(vectors) / 5


@pytest.mark.parametrize("k", [3, 500])
def test_merged_shards_match_exact_ranking(spark, chance, k):
    valid_rows = [(n, [chance.randint(-2, 2) for _ in range(4)]) for n in range(40)]
    valid_rows += [(n, [2, 2, 2, 2]) for n in range(40, 60)] + [(41, [2, 2, 2, 2])] * 2
    valid_rows += [(60, []), (61, [0, 0]), (62, [1, 1, 1, 1, 9])]
    valid_rows += [(63, [2**30 + 1]), (64, [2**30 + 3, 1]), (72, [2**40])]
    invalid_rows = [(None, [1]), (70, None), (71, [1, None])]
    query_rows = [*valid_rows[:42:5], *valid_rows[-6:], (0, [1, -1])]
    dfs = (
        corpus(spark, rows + invalid_rows, VECTOR_SCHEMA)
        for rows in (query_rows + query_rows[:2], valid_rows)
    )
    assert_rows_equal(
        top_k_by_inner_product(*dfs, k, shard_rows=12),
        [
            (n, rank, *hit)
            for n, v in query_rows
            for rank, hit in enumerate(best(n, v, valid_rows, k), 1)
        ],
    )


def test_large_magnitude_vectors_are_ranked_by_exact_score(spark):
    vectors = [
        [1, 0],
        [1, 1],
        [-1, 2],
        [0, 0],
        [2**31],
        [2**63 - 1],
        [2**63 - 1, 1],
        [-(2**63)],
    ]
    vectors += [[-(2**63), -1], [2**62, 2**62], [2**62, 2**62 + 1], [2**62, 1 - 2**62]]
    rows = list(enumerate(vectors))
    df = corpus(spark, rows, VECTOR_SCHEMA)
    assert_rows_equal(
        top_k_by_inner_product(df, df, 10, shard_rows=6),
        [
            (n, rank, *hit)
            for n, v in rows
            for rank, hit in enumerate(best(n, v, rows, 10), 1)
        ],
    )


def test_search_includes_all_finite_embeddings(spark, tmp_path):
    finite_rows = [(0, [0.5, 2.0**-10]), (1, [0.25, 0.5]), (100, [3e6, 0.0])]
    finite_rows += [(2, [0.0, 2.0**100]), (3, [0.0, 2.0**127])]
    df = make_df(
        spark,
        [*finite_rows, (4, [math.inf, 0.0])],
        "vec_id bigint, embedding array<float>",
    )
    df.write.parquet(f"{tmp_path}/embeddings.parquet")
    rows = [(n, [math.floor(1024 * x) for x in v]) for n, v in finite_rows]
    query_rows = [rows[0], rows[2]]
    assert_rows_equal(
        queries.nearest_vectors(spark, str(tmp_path)),
        [
            (n, rank, *hit)
            for n, v in query_rows
            for rank, hit in enumerate(best(n, v, rows, 10), 1)
        ],
    )


def test_quantize_rounds_down_and_nulls_non_finite_values(spark):
    vector = [0.5, -0.0001, math.nan, math.inf, None]
    quantized_df = make_df(spark, [[vector], [None]], "v array<float>").select(
        quantize("v", 1024)
    )
    assert_rows_equal(quantized_df, [[[512, -1, None, None, None]], [None]])


def test_empty_input_or_self_match_returns_no_rows(spark):
    single_row_df = corpus(spark, [(1, [1])], VECTOR_SCHEMA)
    empty_df = corpus(spark, [], VECTOR_SCHEMA)
    for dfs in [
        (single_row_df, empty_df),
        (empty_df, single_row_df),
        (single_row_df, single_row_df),
    ]:
        assert collect_sorted_rows(top_k_by_inner_product(*dfs, k=2)) == []


def test_query_matches_reference_sql(spark, data_dir):
    result_df = queries.nearest_vectors(spark, data_dir)
    assert_matches_sql(result_df, load_plain_sql("nearest_vectors"), data_dir)
