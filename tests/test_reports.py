"""Test reports on small inputs against hand-computed results. Malformed payloads are synthetic."""

import json
from datetime import UTC, date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from gaugeflow.catalogue import discover_queries
from gaugeflow.functions.times import MINUTE
from gaugeflow.plans.dashboards.lookups import export_by_day, pivot_readings
from gaugeflow.plans.dashboards.trends import compute_series_trend
from gaugeflow.schemas import LAKE_SCHEMA, LOG_RECORD_SCHEMA
from gaugeflow.sources.snapshot import (
    DEVICE_SETTING_SCHEMA,
    INDEX_DOC_SCHEMA,
    VARIABLE_RANGE_SCHEMA,
)
from tests.support import (
    NAN,
    arrow_table,
    assert_rows_equal,
    at,
    simulate_previous_run,
    lake_rows,
    log_records,
    reading,
    reading_payload,
)

SCHEMAS = {
    "raw_messages": LOG_RECORD_SCHEMA,
    "reading_messages": LOG_RECORD_SCHEMA,
    "telemetry": LAKE_SCHEMA,
    "index_docs": INDEX_DOC_SCHEMA,
    "device_settings": DEVICE_SETTING_SCHEMA,
    "variable_ranges": VARIABLE_RANGE_SCHEMA,
}
UNSET_TIMESTAMP = datetime(1970, 1, 1, tzinfo=UTC)


@pytest.fixture
def query(spark, tmp_path):
    """Return a function that runs a catalogue query on a snapshot built from the given rows."""

    def run_query(name, **tables):
        for table, rows in tables.items():
            pq.write_table(
                arrow_table(rows, SCHEMAS[table]), tmp_path / f"{table}.parquet"
            )
        return discover_queries()[name](spark, str(tmp_path))

    return run_query


def day(offset):
    return at(days=offset).date()


def documents(*payloads):
    return [
        (doc_id, "day", json.dumps(payload)) for doc_id, payload in enumerate(payloads)
    ]


def make_site_settings(site, *devices):
    return [
        (n, device, at(days=-1), site, 600.0, None, True)
        for n, device in enumerate(devices)
    ]


def test_payload_text(query):
    records = log_records((at(), payload) for payload in ["ü", b"a\xffb", b"", None])
    result_df = query("payload_text", raw_messages=records)
    assert_rows_equal(result_df, [(1, "ü"), (2, "a\ufffdb"), (3, ""), (4, None)])


def test_keyed_stream_sink(query):
    messages = [
        {"device_id": "a", "timestamp": "2026-01-01T01:00+0100", "v": 1.50},
        {"on": True},
        "[]",
    ]
    assert_rows_equal(
        query(
            "keyed_stream_sink",
            raw_messages=log_records((at(), message) for message in messages),
        ),
        [
            (
                "a",
                '{"device_id":"a","event_time":"2026-01-01T00:00:00.000Z","variable_id":"v",'
                '"string_val":"1.5","double_val":1.5}',
            ),
            (None, '{"variable_id":"on","string_val":"true"}'),
        ],
    )


def test_compare_stores(query):
    rows = [reading(device, at(), "v", 1) for device in ("both", "lake", "twice")]
    index_docs = documents(
        *(reading_payload(d, at(), "v", 1) for d in ("both", "index", "twice", "twice"))
    )
    assert_rows_equal(
        query("compare_stores", telemetry=rows, index_docs=index_docs),
        [
            ("both", "v", day(0), 1, 1, 0, "equal"),
            ("lake", "v", day(0), 1, 0, 1, "lake_only"),
            ("index", "v", day(0), 0, 1, -1, "index_only"),
            ("twice", "v", day(0), 1, 2, -1, "differs"),
        ],
    )


def test_epoch_timestamps_are_null_only_on_overflow(query):
    index_docs = documents({"event_time": 10**15}, {"event_time": 10**16})
    typed_df = query("index_typed_fields", index_docs=index_docs)
    assert_rows_equal(typed_df.select(F.unix_millis("event_time")), [[10**15], [None]])


def test_trend_with_15_minute_buckets(spark):
    values = [(0, 1), (14, 3), (14, NAN), (15, 7)]
    df = lake_rows(
        spark, [reading("a", at(minutes=minute), "v", x) for minute, x in values]
    )
    assert_rows_equal(
        compute_series_trend(df, bucket=15 * MINUTE),
        [("a", "v", at(), 2, 1.0, 3.0, 2.0), ("a", "v", at(0.25), 1, 7.0, 7.0, 7.0)],
    )


def test_direct_parquet_read_returns_only_latest_wide_export(spark, tmp_path):
    def export_days(days):
        df = lake_rows(
            spark, [reading("a", at(days=offset), "co2", 1) for offset in days]
        )
        export_by_day(pivot_readings(df), str(tmp_path / "wide"))

    with simulate_previous_run():
        export_days([0, 1])
    export_days([1, 2])
    exported_df = spark.read.parquet(str(tmp_path / "wide"))
    assert_rows_equal(exported_df.select("event_date"), [[day(1)], [day(2)]])


def test_load_gaps_are_detected_regardless_of_length_or_age(query):
    event_times = [
        at(quarter / 4, days=offset)
        for offset in (-13, -11, 1)
        for quarter in range(96)
    ]
    rows = [
        reading(device, time, "v", 1)
        for time in [*event_times, UNSET_TIMESTAMP]
        for device in "abcd"
    ]
    rows += [reading("a", at(days=offset), "v", 1) for offset in (-40, -12)]
    assert_rows_equal(
        query("lake_load_gaps", telemetry=rows),
        [
            (at(days=-12), at(days=-11), 1 / 96, 4.0),
            (at(days=-10), at(days=1), 0.0, 4.0),
        ],
    )


def test_value_repair(query):
    rows = [reading("a", at(), "energy", text) for text in ("12,5", "1,250", "3 kWh")]
    rows.append(reading("a", at(), "temperature", "23.8 °C"))
    rows.append(("a", at(), "temperature", "77f", 77.0, 2026, 1, 1))
    ranges = [("temperature", "°C", 0.0, 1.0)]
    result_df = query("lake_value_repair", telemetry=rows, variable_ranges=ranges)
    assert_rows_equal(
        result_df.select("repaired_value", "repair"),
        [(12.5, "decimal_comma"), (23.8, "unit_suffix"), (25.0, "fahrenheit")],
    )


def test_series_first_seen_date_uses_unset_timestamp_only_as_fallback(query):
    reading_keys = [("a", UNSET_TIMESTAMP, "v"), ("b", UNSET_TIMESTAMP, "v")]
    reading_keys += [("a", at(), "v"), ("a", at(), "w"), ("a", at(24), "w")]
    assert_rows_equal(
        query(
            "series_cardinality_growth",
            telemetry=[reading(*key, 1) for key in reading_keys],
        ),
        [(day(0), 2, 1, 1, "a", 2), (date(1970, 1, 1), 1, 1, 1, "b", 1)],
    )


def test_firmware_rollout_covers_full_lake_date_range(query):
    reports = [
        ("a", UNSET_TIMESTAMP, "1"),
        ("b", at(days=-20), "1"),
        ("b", at(days=-5), "2"),
    ]
    rows = [
        reading(device, time, "firmware", version) for device, time, version in reports
    ]
    assert_rows_equal(
        query("firmware_rollout", telemetry=[*rows, reading("a", at(days=-4), "v", 1)]),
        [(day(offset), "1", 2, 0) for offset in range(-20, -5)]
        + [
            (day(-5), "1", 1, 0),
            (day(-5), "2", 1, 1),
            (day(-4), "1", 1, 0),
            (day(-4), "2", 1, 0),
        ],
    )


def test_name_variants(query):
    series_keys = [("a", "co2"), ("b", "co2"), *[("c", " CO2")] * 3, ("c", "power")]
    rows = [reading(device, at(), name, 1) for device, name in series_keys]
    assert_rows_equal(
        query("variable_name_variants", telemetry=rows), [(" CO2", "co2", 1, 3)]
    )


def test_clock_audit_orders_by_arrival_time_across_log_partitions(query):
    def make_record(hour):
        message = {"device_id": "a", "timestamp": at(hour).isoformat()}
        return log_records(
            [(at(hour), message)], first_offset=1000 * (hour % 2) + hour
        )[0]

    result_df = query("device_clock_audit", raw_messages=map(make_record, range(10)))
    assert_rows_equal(result_df, [("a", 10, 0, "ok", 0, 0)])


def test_clock_correction(query):
    events = [("slow", 2, at(0)), ("slow", 3, at(1)), ("slow", 9, at(2))]
    events += [("slow", 5, UNSET_TIMESTAMP), ("ok", 1, at(1))]
    arrivals = [
        (at(h), {"device_id": d, "timestamp": t.isoformat(), "v": 1})
        for d, h, t in events
    ]
    result_df = query("raw_clock_correction", raw_messages=log_records(arrivals))
    assert_rows_equal(
        result_df.select("log_offset", "corrected_time", "correction"),
        [
            *((n, at(n + 1), "clock_offset") for n in (1, 2, 3)),
            (4, at(5), "unset_clock"),
        ],
    )


def test_redelivery_profile(query):
    deliveries = [(0, "v", 1), (0.5, "w", 1), (1, "v", 1), (2, "v", 2)]
    records = log_records(
        (at(hour), reading_payload("a", at(), name, value))
        for hour, name, value in deliveries
    )
    result_df = query("log_redelivery_profile", reading_messages=records)
    assert_rows_equal(result_df, [(at(), 2, 1, 1, 3600.0, 7200.0)])


def test_delivery_audit(query):
    result_df = query(
        "log_delivery_audit",
        reading_messages=log_records(
            (at(1), reading_payload("a", at(), name, 1)) for name in "uvww"
        ),
        telemetry=[reading("a", at(), name, 1) for name in "uvx"],
        index_docs=documents(reading_payload("a", at(), "u", 1)),
    )
    assert_rows_equal(result_df, [(at(1), 3, 2, 1, 1)])


def test_unmapped_fields(query):
    index_docs = documents(
        {"device_id": "a", "unit": "W"}, {"unit": "V"}, {"unit": None}, {}
    )
    assert_rows_equal(
        query("index_unmapped_fields", index_docs=index_docs),
        [("day", "unit", "string", 2), ("day", "unit", "null", 1)],
    )


def test_peak_demand(query):
    power_samples = [
        ("a", 8, 300),
        ("a", 8.5, 100),
        ("b", 8, 100),
        ("a", 9, 50),
        ("b", 9, 200),
    ]
    rows = [
        reading(device, at(hour), "power", watts)
        for device, hour, watts in power_samples
    ]
    result_df = query(
        "site_peak_demand",
        telemetry=rows,
        device_settings=make_site_settings(7, "a", "b"),
    )
    assert_rows_equal(result_df, [(7, day(0), 2, at(8), 300.0, 0.75)])


def test_door_open_episodes(query):
    states = [
        (0, "false"),
        (1, "true"),
        (2, "TRUE"),
        (3, "false"),
        (4, "true"),
        (9, "false"),
    ]
    rows = [reading("a", at(hour), "door_open", state) for hour, state in states]
    rows += [
        reading("a", at(hour), "temperature", value) for hour, value in [(2, 8), (3, 9)]
    ]
    assert_rows_equal(
        query("door_open_episodes", telemetry=rows),
        [("a", at(1), at(3), 2, 8.0), ("a", at(4), None, 1, None)],
    )


def test_vibration_levels(query):
    arrays = [(0, "[1,-1]"), (0, "[1,-1]"), (1, "[0,0,0,-4,null]")]
    rows = [reading("a", at(days=offset), "vibration", text) for offset, text in arrays]
    assert_rows_equal(
        query("vibration_daily_levels", telemetry=rows),
        [("a", day(0), 2, 1.0, 1.0, 1.0, None), ("a", day(1), 4, 2.0, 4.0, 2.0, 2.0)],
    )


def test_signal_loss(query):
    rssi_samples = [(0, -61), (10, -88), (40, -86), (50, -60)]
    rows = [
        reading("a", at(minutes=minute), "rssi", rssi) for minute, rssi in rssi_samples
    ]
    assert_rows_equal(
        query(
            "signal_loss_profile",
            telemetry=rows,
            device_settings=make_site_settings(1, "a"),
        ),
        [(-65.0, 1, 1, 0, 0.0), (-90.0, 1, 2, 1, 0.5)],
    )
