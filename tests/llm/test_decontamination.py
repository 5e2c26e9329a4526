"""Test phrase search against a brute-force scan, and contamination against reference SQL."""

import re
from pathlib import Path

import pytest

from gaugeflow.llm import queries
from gaugeflow.llm.decontamination import drop_contaminated, measure_contamination
from gaugeflow.llm.positional_index import PositionalIndex
from gaugeflow.plain_sql import load_plain_sql
from gaugeflow.settings import BROADCAST_ROW_LIMIT_CONF, GROUP_ROW_LIMIT_CONF
from gaugeflow.sources.scratch import get_checkpoint_dir
from tests.llm.support import corpus, random_text, with_extra_values, words
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    make_df,
    collect_sorted_rows,
)

ITEM_SCHEMA = "item_id bigint, text string"


def scan(tokens, phrase, slop):
    for start in (n for n, word in enumerate(tokens) if [word] == phrase[:1]):
        remaining = enumerate(tokens[start : start + len(phrase) + slop], start + 1)
        ends = [
            next((end for end, word in remaining if word == term), None)
            for term in phrase
        ]
        if None not in ends:
            yield start, ends[-1]


@pytest.mark.parametrize("slop, broadcast_limit", [(0, 1000), (2, 0)])
def test_phrase_search_matches_brute_force_scan(
    spark, tmp_path, chance, configure, slop, broadcast_limit
):
    configure(BROADCAST_ROW_LIMIT_CONF, broadcast_limit)
    configure(GROUP_ROW_LIMIT_CONF, 100)

    def sample_tokens(count):
        return chance.choices("abcde", weights=[8, 4, 2, 1, 1], k=count)

    tokenized_docs = [sample_tokens(chance.randrange(60)) for _ in range(25)]
    phrases = [
        *(sample_tokens(n % 6 + 1) for n in range(30)),
        ["a", "unseen"],
        ["a", "a", "a"],
        [],
    ]
    rows = [(n, " ".join(tokens)) for n, tokens in enumerate(tokenized_docs)]
    index = PositionalIndex.build(corpus(spark, rows), str(tmp_path / "index"))
    phrases_df = make_df(
        spark, enumerate(phrases), "phrase_id bigint, terms array<string>"
    )
    result = index.search(phrases_df, slop).join(index.documents(), "number")
    assert_rows_equal(
        result.select("phrase_id", "doc.doc_id", "start", "end"),
        [
            (phrase_id, doc_id, *match)
            for phrase_id, phrase in enumerate(phrases)
            for doc_id, tokens in enumerate(tokenized_docs)
            for match in scan(tokens, phrase, slop)
        ],
    )
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", plan)


def test_handles_overlaps_short_items_and_edge_case_rows(spark, chance):
    item_words = words(chance, 20)
    item_text = " ".join(item_words)
    excerpt = " ".join(item_words[3:16])
    items = [(2, item_text), (2, item_text), (10, excerpt), (3, "Éa 7x")]
    items += [(4, None), (5, "..."), (None, "zz9")]
    cases = [
        (
            (1, f"so {item_text.upper().replace(' ', '_, ')}!"),
            (21, 20, [(1, 21)], ["10", "2"], True),
        ),
        (
            (2, f"{random_text(chance, 247)} {excerpt}"),
            (260, 13, [(247, 260)], ["10", "2"], True),
        ),
        (
            (3, f"{random_text(chance, 248)} {excerpt}"),
            (261, 13, [(248, 261)], ["10", "2"], False),
        ),
        (
            (4, "w " * 100_000 + "ÉA-7X"),
            (100_002, 2, [(100_000, 100_002)], ["3"], False),
        ),
        ((5, " ".join(item_words[:12])), (12, 0, [], [], False)),
        ((5, "Éa 7x 😀 zz9"), (4, 3, [(0, 2), (3, 4)], ["3"], True)),
        ((None, "éa 7x"), (2, 0, [], [], False)),
        ((None, "zz9 zz9"), (2, 2, [(0, 2)], [], True)),
        ((6, None), (0, 0, [], [], False)),
        ((7, ""), (0, 0, [], [], False)),
    ]
    cases += cases[:1]
    documents = corpus(spark, [row for row, _ in cases])
    benchmark = corpus(spark, items, ITEM_SCHEMA)
    expected = [
        (
            doc_id,
            n_words,
            n_matched,
            [{"start": start, "end": end} for start, end in spans],
            item_ids,
            contaminated,
        )
        for (doc_id, _), (n_words, n_matched, spans, item_ids, contaminated) in cases
    ]
    result = measure_contamination(documents, benchmark)
    assert_rows_equal(result.select("doc.doc_id", "*").drop("doc"), expected)
    clean_rows = [row for row, metrics in cases if not metrics[-1]]
    assert_rows_equal(
        drop_contaminated(documents, benchmark), with_extra_values(clean_rows)
    )
    assert not any(
        Path(get_checkpoint_dir(spark).removeprefix("file:")).rglob("*-postings")
    )


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        collect_sorted_rows(
            measure_contamination(
                corpus(spark, []), corpus(spark, [(1, "a")], ITEM_SCHEMA)
            )
        )
        == []
    )
    result = drop_contaminated(
        corpus(spark, [(1, "a")]), corpus(spark, [], ITEM_SCHEMA)
    )
    assert_rows_equal(result, with_extra_values([(1, "a")]))


def test_contamination_query_matches_reference_sql(spark, data_dir):
    result = queries.benchmark_contamination(spark, data_dir)
    assert_matches_sql(result, load_plain_sql("benchmark_contamination"), data_dir)
    assert not result.where("contaminated").isEmpty()
