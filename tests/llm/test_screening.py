"""Tests that the Bloom filter prunes rows before a join without changing the result."""

import pytest
from pyspark.sql import functions as F

from gaugeflow.llm import screening
from gaugeflow.llm.screening import KeyLookup
from tests.support import assert_rows_equal


@pytest.fixture
def findings(spark):
    return KeyLookup(
        spark.range(0, 2000, 10).selectExpr("id AS key", "-id AS note"), F.col("id")
    )


@pytest.mark.parametrize(
    "words", [1, screening.FILTER_WORDS], ids=["saturated", "roomy"]
)
def test_joins_are_exact_regardless_of_filter_saturation(
    spark, findings, monkeypatch, words
):
    monkeypatch.setattr(screening, "FILTER_WORDS", words)
    df = spark.range(1000)
    expected = [(n, None if n % 10 else -n) for n in range(1000)]
    assert_rows_equal(findings.attached(df).select("row.id", "note"), expected)
    assert_rows_equal(findings.matched(df).select("row.id", "note"), expected[::10])
    assert_rows_equal(findings.unmatched(df), [[n] for n in range(1000) if n % 10])


def test_bloom_filter_has_low_false_positive_rate(spark, findings):
    assert 200 <= findings.suspects(spark.range(100_000)).count() <= 205
