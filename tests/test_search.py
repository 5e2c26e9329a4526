"""Test search parameters and that documents round-trip through bulk request bodies."""

import json
from collections import Counter

import pytest

from gaugeflow.messages.documents import with_search_fields
from gaugeflow.plain_sql import load_plain_sql
from gaugeflow.plans.search import bulk, hits, queries
from gaugeflow.sources.snapshot import INDEX_DOC_SCHEMA
from tests.support import (
    assert_rows_equal,
    at,
    make_df,
    collect_sorted_rows,
    run_sql,
    reading_payload,
)


@pytest.mark.parametrize("typed", [False, True], ids=["parsed", "stored fields"])
def test_search_by_pattern_terms_and_half_open_ranges(spark, typed):
    index_names = ["a_1", "a_1", "a_2", "a_2", "a_2", "ab1"]
    samples = [(1, 5), (2, 6), (3, 9), (4, 10), (0, 7), (5, 7)]
    rows = [
        (n, index_names[n], json.dumps(reading_payload("d", at(h), "v", x)))
        for n, (h, x) in enumerate(samples)
    ]
    documents_df = make_df(
        spark,
        [*rows, (9, "a_1", json.dumps(reading_payload("D", at(6), "v", 7)))],
        INDEX_DOC_SCHEMA,
    )
    result_df = hits.search(
        with_search_fields(documents_df) if typed else documents_df,
        index_pattern="a_*",
        terms={"device_id": "d"},
        ranges={"double_val": (5, 10), "event_time": (at(1), None)},
        limit=2,
    )
    assert_rows_equal(
        result_df.select("hit_rank", "doc_id", "total_hits"), [(1, 2, 3), (2, 1, 3)]
    )


def test_export_includes_each_document_once_in_nearly_full_batches(spark, data_dir):
    exported_df = queries.index_bulk_export(spark, data_dir)
    expected_sql = """SELECT doc_id, '{"index":{"_index":"' || index_name || '"}}', document
                  FROM index_docs"""
    assert_rows_equal(
        exported_df.drop("batch_id"),
        collect_sorted_rows(run_sql(expected_sql, data_dir)),
    )
    batch_sizes = Counter(collect_sorted_rows(exported_df.select("batch_id")))
    assert (
        max(batch_sizes.values()) == 100 and batch_sizes.total() / len(batch_sizes) > 90
    )


def test_export_overwrites_previous_output_and_replaces_embedded_newlines(
    spark, tmp_path
):
    target = bulk.bulk_table(spark, str(tmp_path))
    bulk.export_bodies(make_df(spark, [(1, "old", "{}")], INDEX_DOC_SCHEMA), target)
    documents_df = make_df(
        spark, [(2, 'a"b', '{\r\n"x": 1}'), (3, "c", "")], INDEX_DOC_SCHEMA
    )
    bulk.export_bodies(documents_df, target, size=1)
    assert_rows_equal(
        spark.read.parquet(str(tmp_path)).select("body"),
        [
            ['{"index":{"_index":"a\\"b"}}\n{  "x": 1}\n'],
            ['{"index":{"_index":"c"}}\n\n'],
        ],
    )


def test_bulk_requests_contain_accepted_log_records(spark, awkward_dir):
    request_docs = []
    for _, count, body in collect_sorted_rows(queries.bulk_batches(spark, awkward_dir)):
        lines = body.splitlines()
        assert len(lines) == 2 * count <= 200
        request_docs += zip(
            (json.loads(line)["index"]["_index"] for line in lines[::2]), lines[1::2]
        )
    assert_rows_equal(
        run_sql(load_plain_sql("index_documents"), awkward_dir).drop_columns("doc_id"),
        request_docs,
    )
