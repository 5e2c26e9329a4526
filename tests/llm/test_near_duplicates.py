"""Tests for near-duplicate clustering against a brute-force pairwise comparison."""

from itertools import combinations

import numpy as np
import pytest

from gaugeflow.llm import odd_sketch, queries
from gaugeflow.llm.linking import resolve_components
from gaugeflow.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from tests.llm.support import corpus, find_words, random_text, with_extra_values, words
from tests.support import assert_rows_equal, make_df, collect_sorted_rows


def shingles(text):
    tokens = find_words(r"[^\x20\x09-\x0D]+", text)
    return {tuple(tokens[n : n + 5]) for n in range(max(len(tokens) - 4, 1))} - {()}


def connected_components(edges):
    components = {}
    for edge in edges:
        merged = set(edge).union(*(components.get(endpoint, ()) for endpoint in edge))
        components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def brute_force_clusters(rows, percent):
    shingled = [(doc_id, shingles(text)) for doc_id, text in rows]
    eligible = [
        (doc_id, shingle_set)
        for doc_id, shingle_set in shingled
        if shingle_set and doc_id is not None
    ]
    roots = connected_components(
        (left_id, right_id)
        for (left_id, a), (right_id, b) in combinations(eligible, 2)
        if 100 * min(len(a), len(b)) >= percent * max(len(a), len(b))
        and (100 + percent) * len(a & b) >= percent * (len(a) + len(b))
    )
    return [
        (n, len(shingle_set), roots.get(n, n), roots.get(n, n) == n)
        for n, shingle_set in shingled
    ]


def family(rng, size):
    """Generate texts by successive one-word edits, so similarities fall on both sides of 0.85."""
    texts = [words(rng, 70)]
    while len(texts) < size:
        edited = list(rng.choice(texts))
        edited[rng.randrange(70)] = random_text(rng, 1)
        texts.append(edited)
    return [" ".join(text) for text in rng.sample(texts, size * 3 // 4)]


@pytest.mark.parametrize("percent, block_documents", [(80, 2048), (85, 8)])
def test_clusters_match_brute_force(spark, chance, percent, block_documents):
    long_text = random_text(chance, 60_000)
    boundary_words = words(chance, 104)
    texts = [
        *family(chance, 80),
        *family(chance, 8),
        long_text,
        long_text + " end",
        *["a b", "A\tb "] * 20,
    ]
    texts += [" ".join(boundary_words[: overlap + 4]) for overlap in (100, 85, 72)]
    texts += [None, None, "", " \n", "É", "é", "a\xa0b", "b a"]
    rows = list(enumerate(chance.sample(texts, len(texts)), -5))
    rows += [rows[0], (None, "a b"), (900, "É"), (900, "b a"), (900, None)]
    clusters_df = cluster_near_duplicates(
        corpus(spark, rows), percent, block_documents=block_documents
    )
    assert_rows_equal(clusters_df, brute_force_clusters(rows, percent))


def test_query_matches_brute_force_on_corpus(spark, data_dir):
    rows = collect_sorted_rows(
        queries.read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    assert_rows_equal(
        queries.near_duplicates(spark, data_dir), brute_force_clusters(rows, 85)
    )


def test_keeps_one_row_per_cluster(spark, chance):
    text = random_text(chance, 60)
    other_text = random_text(chance, 60)
    expected = [(1, text), (4, other_text), (5, None), (6, ""), (7, ""), (None, text)]
    duplicates = [(1, text), (2, text.upper()), (3, text + " more"), (3, text)]
    assert_rows_equal(
        drop_near_duplicates(corpus(spark, expected + duplicates)),
        with_extra_values(expected),
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_rows(drop_near_duplicates(corpus(spark, []))) == []


def test_resolves_components_of_long_chains_and_star_graphs(spark, chance):
    path = chance.sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((999, n) for n in range(300, 350)),
        (500, 501),
        (501, 500),
    ]
    components_df = resolve_components(
        make_df(spark, [*edges, (7000, 7000)], "node bigint, root bigint")
    )
    assert_rows_equal(components_df, connected_components(edges).items())


@pytest.mark.parametrize("percent, tolerance", [(80, 0.025), (85, 0.02), (98, 0.008)])
def test_sketches_are_accurate_and_accept_pairs_at_threshold(percent, tolerance):
    sketcher = odd_sketch.Sketcher(percent)
    rng = np.random.default_rng(0)
    errors = []
    for _ in range(1000):
        union = rng.integers(2**64, size=100, dtype=np.uint64)
        (bands_a, sketch_a), (bands_b, sketch_b) = map(
            sketcher.summarize, (union, union[:percent])
        )
        bitmaps = np.frombuffer(sketch_a, np.uint64), np.frombuffer(sketch_b, np.uint64)
        assert (bands_a == bands_b).any() and sketcher.may_be_similar(*bitmaps)
        estimate = odd_sketch.estimate_jaccard_similarity(
            odd_sketch.hamming_distance(*bitmaps)
        )
        errors.append(estimate - percent / 100)
    assert abs(np.mean(errors)) < 0.003 and np.std(errors) < tolerance
