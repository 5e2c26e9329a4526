"""Tests for parsing and serializing each payload format. All corrupt payloads are synthetic."""

import json
from datetime import UTC, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gaugeflow.functions.times import parse_time
from gaugeflow.messages.documents import (
    SEARCH_FIELDS,
    route_records,
    with_search_fields,
)
from gaugeflow.messages.raw import normalize
from gaugeflow.messages.wire import (
    as_text,
    decode_readings,
    decode_variables,
    encode_readings,
)
from gaugeflow.plans.intake.structure import discover_schema, flatten_nested
from gaugeflow.schemas import READING_SCHEMA
from gaugeflow.sources.snapshot import INDEX_DOC_SCHEMA
from tests.support import INF, NAN, assert_rows_equal, at, make_df, records


@pytest.fixture(params=[True, False], ids=["ansi", "lenient"])
def either_cast_mode(request, configure):
    configure("spark.sql.ansi.enabled", request.param)


def numbered(cases):
    """Build expected rows by replacing each case's input with its 1-based offset."""
    return [(offset, *case[1:]) for offset, case in enumerate(cases, 1)]


def test_normalize_converts_values_to_string_and_double(spark, either_cast_mode):
    cases = [
        ("21", "21", 21.0),
        ("21.50", "21.5", 21.5),
        ("1e3", "1000.0", 1000.0),
        ("0.00025", "2.5E-4", 0.00025),
        ("null", None, None),
        ("true", "true", None),
        ('{"x": 1.50, "y": [1, 2]}', '{"x":1.5,"y":[1,2]}', None),
        ('" 1.5 "', " 1.5 ", 1.5),
        ('"72F"', "72F", 72.0),
        ('"0x1p3"', "0x1p3", 8.0),
        ('"-.5"', "-.5", -0.5),
        ('"24,7"', "24,7", None),
        ('""', "", None),
        ('"NaN"', "NaN", NAN),
        ('"-inf"', "-inf", -INF),
        ('"1e400"', "1e400", INF),
        ('"info"', "info", None),
    ]
    readings_df = normalize(
        records(spark, [f'{{"v": {case[0]}}}' for case in cases]), ["log_offset"]
    )
    assert_rows_equal(
        readings_df.select("log_offset", "string_val", "double_val"), numbered(cases)
    )


def test_normalize_accepts_only_json_objects_and_keeps_duplicate_keys(
    spark, either_cast_mode
):
    invalid_payloads = [
        None,
        "",
        "42",
        "{}",
        '[{"device_id": "a", "v": 1}]',
        '{"device_id": "a", "v": 1',
    ]
    valid_payloads = [
        '{"device_id": "a", "v": 1, "device_id": "b", "v": 2, "timestamp": "2026-01-01"}',
        '{"device_id": 7, "Device_ID": "x"}',
        b'{"device_id": "a", "device_id": null, "unit": "\xb0C"}',
    ]
    assert_rows_equal(
        normalize(records(spark, invalid_payloads + valid_payloads)),
        [
            ("b", at(), "v", "1", 1.0),
            ("b", at(), "v", "2", 2.0),
            ("7", None, "Device_ID", "x", None),
            (None, None, "unit", "\ufffdC", None),
        ],
    )


def test_parse_time_accepts_only_supported_formats(spark, either_cast_mode):
    valid_cases = [
        ("2026-01-01", at()),
        ("2026-01-01 10:00:00", at(10)),
        ("2026-01-01T10:00:00.1234567Z", at(10, microseconds=123456)),
        ("2025-12-31T23:30:00-02:00", at(1.5)),
        ("2026-01-01T05:30:00+05:30", at()),
        ("2026-01-01T01:00:00.5+0100", at(seconds=0.5)),
        ("2026-01-01T01:00:00-03", at(4)),
        ("2026-01-01 10:30", at(10.5)),
        ("2026-01-01T10:30Z", at(10.5)),
        ("2026-01-01T10:30-0130", at(12)),
    ]
    invalid_inputs = [
        "2026",
        "20260103",
        "1767225600",
        "10:00:00",
        "2026-02-30",
        "now",
        "",
        None,
    ]
    cases = valid_cases + [(text, None) for text in invalid_inputs]
    df = make_df(spark, [case[:1] for case in cases], "text string")
    assert_rows_equal(df.select("text", parse_time("text")), cases)


def test_wire_format_omits_nulls_and_truncates_to_milliseconds(spark):
    rows = [("ü", at(10, microseconds=120999), "v", 'a"\n🔋', NAN), (None,) * 5]
    expected_json = (
        '{"device_id":"ü","event_time":"2026-01-01T10:00:00.120Z","variable_id":"v",'
        '"string_val":"a\\"\\n🔋","double_val":"NaN"}'
    )
    encoded_df = as_text(encode_readings(make_df(spark, rows, READING_SCHEMA)))
    assert_rows_equal(encoded_df, [("ü", expected_json), (None, "{}")])


TEXTS = st.none() | st.text(st.characters(codec="utf-8"))
TIMES = st.none() | st.integers(-(2**41), 2**42).map(
    lambda millis: at(milliseconds=millis)
)


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(TEXTS, TIMES, TEXTS, TEXTS, st.none() | st.floats()), min_size=20
    )
)
def test_encode_decode_round_trip(spark, rows):
    assert_rows_equal(
        decode_readings(encode_readings(make_df(spark, rows, READING_SCHEMA)), keep=()),
        rows,
    )


def test_only_numbers_and_non_finite_literals_decode_as_doubles(
    spark, either_cast_mode
):
    cases = [
        ("7", 7.0),
        ("1e400", INF),
        ('"NaN"', NAN),
        ('"-Infinity"', -INF),
        ('"+Infinity"', None),
        ('"1.5"', None),
        ("[1]", None),
        ('1, "double_val": "unset"', None),
        ('"unset", "double_val": 2', 2.0),
    ]
    json_prefix = '{"device_id": "a", "event_time": "2026-01-01", "variable_id": "v", "string_val": "s"'
    payloads = [f'{json_prefix}, "double_val": {case[0]}}}' for case in cases]
    decoded_df = decode_readings(records(spark, payloads)).filter(
        F.col("device_id") == "a"
    )
    assert_rows_equal(decoded_df.select("log_offset", "double_val"), numbered(cases))


def test_malformed_records_decode_to_nulls(spark):
    payloads = [
        None,
        "",
        "null",
        "[]",
        '[{"device_id": "a"}]',
        '{"device_id": "a", "x": "\\q}',
    ]
    assert_rows_equal(
        decode_readings(records(spark, payloads), keep=()),
        [(None,) * 5] * len(payloads),
    )


def test_prefilter_finds_escaped_variable_names(spark):
    payloads = [
        '{"variable_id": "c\\u006f2"}',
        {"variable_id": "co2"},
        {"device_id": "co2"},
    ]
    decoded_df = decode_variables(records(spark, payloads), ["co2"])
    assert_rows_equal(decoded_df.select("log_offset"), [[1], [2]])


def test_routing_uses_key_presence_and_local_event_date(spark, either_cast_mode):
    valid_payload = {
        "device_id": "a",
        "event_time": "2026-01-01T23:30:00-02:00",
        "variable_id": "v",
    }
    cases = [
        (valid_payload, "p-2026_01_01", None),
        ({**valid_payload, "device_id": None}, "p-2026_01_01", None),
        (
            {"event_time": "2026-01-01", "variable_id": "v", "Device_ID": "a"},
            None,
            "missing_field",
        ),
        ({**valid_payload, "event_time": None}, None, "bad_time"),
        ({**valid_payload, "event_time": 1767225600000}, None, "bad_time"),
        ({**valid_payload, "event_time": "2026-02-30"}, None, "bad_time"),
        (json.dumps(valid_payload)[:-1], None, "malformed"),
        (None, None, "malformed"),
    ]
    routed_df = route_records(records(spark, [case[0] for case in cases]), prefix="p")
    assert_rows_equal(
        routed_df.select("doc_id", "index_name", "reason"), numbered(cases)
    )


def test_extracts_typed_search_fields(spark, either_cast_mode):
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 999000, tzinfo=UTC)
    cases = [
        ('{"event_time": 1767225600001}', None, at(milliseconds=1), None, None, None),
        (
            '{"event_time": "1767225600001", "string_val": null}',
            None,
            None,
            None,
            "null",
            None,
        ),
        (
            '{"event_time": 1.5, "double_val": "NaN", "device_id": 7}',
            "7",
            None,
            None,
            None,
            None,
        ),
        (
            '{"event_time": 99999999999999999, "double_val": 2}',
            None,
            None,
            None,
            None,
            2.0,
        ),
        (
            '{"event_time": "1969-12-31T23:59:59.9995Z"}',
            None,
            before_epoch,
            None,
            None,
            None,
        ),
        ("[1]", None, None, None, None, None),
    ]
    rows = [(doc_id, "index", case[0]) for doc_id, case in enumerate(cases, 1)]
    parsed_df = with_search_fields(make_df(spark, rows, INDEX_DOC_SCHEMA))
    assert_rows_equal(parsed_df.select("doc_id", *SEARCH_FIELDS), numbered(cases))


def test_flatten_keeps_duplicate_keys_and_does_not_parse_json_strings(spark):
    nested_json = '{"d": {"a": 1.50, "a": [true, null, [], "{\\"x\\":1}"], "timestamp": {}}, "s": "[1]"}'
    deep_json = '{"e": ' + "[" * 300 + "7" + "]" * 300 + "}"
    assert_rows_equal(
        flatten_nested(records(spark, [nested_json, deep_json])).select(
            "path", "string_val", "double_val"
        ),
        [
            ("d.a", "1.5", 1.5),
            ("d.a[0]", "true", None),
            ("d.a[1]", None, None),
            ("d.a[2]", "[]", None),
            ("d.a[3]", '{"x":1}', None),
            ("d.timestamp", "{}", None),
            ("e" + "[0]" * 300, "7", 7.0),
        ],
    )


def test_schema_discovery_handles_long_escaped_strings(spark):
    text = 'a "quoted" \\ line\n' * 20_000
    schema_df = discover_schema(records(spark, [{"log": text, "n": "5", "m": 5}]))
    assert_rows_equal(
        schema_df.select("variable_id", "json_type", "max_length"),
        [("log", "string", len(text)), ("n", "string", 1), ("m", "number", 1)],
    )
