"""Tests for pattern- and entropy-based secret detection. All keys, tokens and passwords are fake."""

import hashlib
import math
import string
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from gaugeflow.llm import queries
from gaugeflow.llm.secret_scan import (
    ALLOWLIST_PATTERNS,
    CHARACTER_CLASSES,
    SecretScanner,
    scan_secrets,
    window_entropies,
)
from tests.llm.support import corpus
from tests.support import assert_rows_equal, collect_sorted_rows

SCANNER = SecretScanner(CHARACTER_CLASSES, ALLOWLIST_PATTERNS)
HIGH_ENTROPY_TOKEN = "q7Zp2LxV9mKd4RtB8wYc3NfH"
DIGEST = hashlib.sha1(b"made up").hexdigest()


@given(st.text("abcdef", max_size=40), st.integers(1, 10))
def test_incremental_entropy_matches_direct_computation(text, window_size):
    windows = [
        Counter(text[n : n + window_size]).values()
        for n in range(len(text) - window_size + 1)
    ]
    expected = [
        -sum(n / window_size * math.log2(n / window_size) for n in counts)
        for counts in windows
    ]
    assert list(window_entropies(text, window_size)) == pytest.approx(
        expected, abs=1e-9
    )


@pytest.mark.parametrize(
    "text, found",
    [
        ('"API_Key" : "abc.def"', [("assign", 'API_Key" : "abc.def')]),
        ("token=short and ſecret=abcdef", []),
        ("token=token:abcdef", []),
        ("AKIA" + "A" * 15 + " AKIA" + "A" * 16, [("access", "AKIA" + "A" * 16)]),
        (
            "a" * 23 + " secret=" + "a" * 24,
            [("assign", "secret=" + "a" * 24), ("hex", "a" * 24)],
        ),
        (f"use ({HIGH_ENTROPY_TOKEN}).", [("entropy_mixed", HIGH_ENTROPY_TOKEN)]),
        (
            f"{'z' * 200}{HIGH_ENTROPY_TOKEN}",
            [("entropy_mixed", f"{'z' * 200}{HIGH_ENTROPY_TOKEN}")],
        ),
        (DIGEST, [("hex", DIGEST), ("entropy_hex", DIGEST)]),
        (f"commit {DIGEST}", [("hex", DIGEST)]),
        (f"data:image/png;base64,{HIGH_ENTROPY_TOKEN} {HIGH_ENTROPY_TOKEN}EXAMPLE", []),
        (string.ascii_letters + string.digits, []),
        ("TheQuickBrownFoxJumpsOverLazyDogs 31415926535897932384626X", []),
    ],
)
def test_detects_secrets_and_respects_allowlist(text, found):
    assert [
        (kind, text[start:end]) for kind, start, end, _ in SCANNER.spans(text)
    ] == found


@pytest.mark.parametrize(
    "alphabet",
    [
        "0123456789ABCDEF",
        string.ascii_uppercase + "234567",
        string.ascii_letters + string.digits,
    ],
)
def test_detects_random_keys_with_high_recall(chance, alphabet):
    keys = ["".join(chance.choices(alphabet, k=32)) for _ in range(500)]
    assert sum(bool(SCANNER.spans(key)) for key in keys) >= 490


def test_scans_and_redacts_full_text_of_every_row(spark):
    filler = "plain words " * 50_000
    rows = [
        (1, f"{filler}token={DIGEST}, {HIGH_ENTROPY_TOKEN}"),
        (None, HIGH_ENTROPY_TOKEN),
        (2, None),
        (3, ""),
        (3, ""),
    ]
    redacted_df = scan_secrets(corpus(spark, rows), redact=True).select(
        "doc_id", "text"
    )
    expected = [
        (1, f"{filler}token=[SECRET], [SECRET]"),
        (None, "[SECRET]"),
        (2, ""),
        *rows[3:],
    ]
    assert_rows_equal(redacted_df, expected)
    assert collect_sorted_rows(scan_secrets(corpus(spark, []))) == []


def test_query_uses_code_point_offsets_and_hashes_only_pattern_matches(spark, tmp_path):
    rows = [(1, f"😀 {HIGH_ENTROPY_TOKEN} passwd={'f' * 24}"), (2, None)]
    corpus(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    pattern_spans = "assign:27:58,hex:34:58"
    assert_rows_equal(
        queries.secret_spans(spark, str(tmp_path)),
        [
            (
                1,
                1,
                0,
                1,
                hashlib.sha256(pattern_spans.encode()).hexdigest(),
                f"entropy_mixed:2:26,{pattern_spans}",
            ),
            (2, 0, 0, 0, hashlib.sha256().hexdigest(), ""),
        ],
    )


def test_assignment_span_includes_name_but_only_value_is_redacted(spark):
    rows = [(1, "my Password = 'hunter22'"), (2, f"{'b' * 23}apikey:abcdef")]
    redacted_df = scan_secrets(corpus(spark, rows), redact=True)
    assert_rows_equal(
        redacted_df.selectExpr("text", "inline(spans)").drop("entropy"),
        [
            ("my Password = '[SECRET]'", "assign", 3, 23),
            ("[SECRET]pikey:[SECRET]", "hex", 0, 24),
            ("[SECRET]pikey:[SECRET]", "assign", 23, 36),
        ],
    )
