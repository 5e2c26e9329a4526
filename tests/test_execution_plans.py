"""Tests for the physical plan properties required to run at scale."""

import re

import pytest
from pyspark.sql import functions as F

from gaugeflow.catalogue import discover_queries
from gaugeflow.functions.times import Period
from gaugeflow.messages.raw import normalize
from gaugeflow.messages.wire import decode_readings, encode_readings
from gaugeflow.plans.dashboards.lookups import scan_time_range
from gaugeflow.plans.search.hits import in_indexes, search, filter_by_terms
from gaugeflow.plans.upkeep import compaction, index_repair
from gaugeflow.plans.upkeep.queries import restore_indexes, restore_lake
from gaugeflow.readings import measurements
from gaugeflow.sources.lake import lake_table
from gaugeflow.sources.scratch import materialize
from gaugeflow.sources.snapshot import Snapshot
from tests.support import at, lake_rows, reading

QUERIES = discover_queries()


@pytest.fixture
def plan(capsys, configure):
    configure("spark.sql.maxMetadataStringLength", 10_000)

    def get_plan_text(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return get_plan_text


def test_normalize_parses_once_without_shuffle_or_python_udf(spark, awkward_dir, plan):
    raw_df = Snapshot(spark, awkward_dir).raw_messages()
    plan_text = plan(encode_readings(measurements(normalize(raw_df))))
    assert plan_text.count("from_json") == 1
    assert "Exchange" not in plan_text and "Python" not in plan_text


def test_filters_on_decoded_readings_do_not_reparse_json(spark, awkward_dir, plan):
    decoded_df = decode_readings(
        spark.read.parquet(f"{awkward_dir}/reading_messages.parquet")
    )
    assert plan(measurements(decoded_df)).count("from_json") == plan(decoded_df).count(
        "from_json"
    )


def test_range_scan_prunes_partitions_and_pushes_down_filters(
    spark, awkward_dir, tmp_path, plan
):
    lake_df = restore_lake(Snapshot(spark, awkward_dir), str(tmp_path)).read()
    scan_df = scan_time_range(lake_df, at(0), at(24), devices=["a"])
    plan_text = plan(scan_df)
    assert re.search(r"PartitionFilters: \[[^\]]*year", plan_text)
    assert re.search(
        r"PushedFilters: \[.*GreaterThanOrEqual\(event_time.*EqualTo\(device_id",
        plan_text,
    )
    assert scan_df.filter(F.col("device_id") != "a").isEmpty() and not scan_df.isEmpty()


def test_search_on_stored_indexes_does_not_parse_json(
    spark, awkward_dir, tmp_path, plan
):
    documents_df = restore_indexes(Snapshot(spark, awkward_dir), str(tmp_path)).read()
    plan_text = plan(
        filter_by_terms(
            in_indexes(documents_df, "iot-data-2026_*"), {"variable_id": "co2"}
        )
    )
    assert "from_json" not in plan_text and "EqualTo(variable_id,co2)" in plan_text
    assert re.search(r"PartitionFilters: \[[^\]]*index_name", plan_text)


def test_search_uses_top_k_and_pushes_down_range_filter(
    spark, awkward_dir, tmp_path, plan
):
    documents_df = restore_indexes(Snapshot(spark, awkward_dir), str(tmp_path)).read()
    plan_text = plan(
        search(
            documents_df,
            "*",
            {"variable_id": "co2"},
            {"double_val": (1, None)},
            limit=5,
        )
    )
    assert (
        "TakeOrderedAndProject" in plan_text
        and "GreaterThanOrEqual(double_val" in plan_text
    )


def test_index_repair_reads_only_retained_documents(
    spark, awkward_dir, tmp_path, plan, monkeypatch
):
    snapshot, plans = Snapshot(spark, awkward_dir), []
    indexes = restore_indexes(snapshot, str(tmp_path))

    def materialize_spy(df):
        plans.append(plan(df))
        return materialize(df)

    monkeypatch.setattr(index_repair, "materialize", materialize_spy)
    index_repair.repair_indexes(indexes, snapshot.telemetry(), Period(at(), at(days=1)))
    scans = [
        line
        for plan_text in plans
        for line in plan_text.splitlines()
        if "FileScan" in line
    ]
    assert len(scans) == 3 and all(
        "GreaterThanOrEqual(event_time" in scan for scan in scans
    )


def test_compaction_counts_only_swapped_files_using_aggregate_pushdown(
    spark, tmp_path, plan, monkeypatch
):
    lake = lake_table(spark, str(tmp_path / "lake"))
    for day in (0, 0, 0, 1):
        lake.append(lake_rows(spark, [reading("a", at(days=day), "v", 1)]))
    original_collect = type(spark.range(0)).collect
    collect_calls = []

    def collect_spy(df):
        collect_calls.append(
            ("PushedAggregation: [COUNT(*)]" in plan(df), len(df.inputFiles()))
        )
        return original_collect(df)

    monkeypatch.setattr(type(spark.range(0)), "collect", collect_spy)
    compaction.compact_days(lake)
    assert collect_calls == [(True, 3), (True, 1)]


@pytest.mark.parametrize(
    "name",
    [
        "resample_to_grid",
        "energy_from_power",
        "counter_daily_increase",
        "moving_statistics",
        "exponential_smoothing",
        "stuck_sensor_runs",
        "device_reliability",
        "error_context_windows",
        "battery_life_forecast",
        "status_timeline",
        "reporting_gaps",
        "range_violation_episodes",
        "device_clock_audit",
    ],
)
def test_no_window_sorts_full_device_history(
    spark, awkward_dir, plan, monkeypatch, name
):
    # Disable checkpointing so the final plan includes the full lineage.
    monkeypatch.setattr(type(spark.range(0)), "checkpoint", lambda df: df)
    plan_text = plan(QUERIES[name](spark, awkward_dir))
    windows = [line for line in plan_text.splitlines() if "- Window [" in line]
    assert windows and all(re.search(r"_slice|_lane|_block", line) for line in windows)
    assert (
        "Cartesian" not in plan_text
        and "NestedLoop" not in plan_text
        and "Python" not in plan_text
    )


def test_moving_statistics_shuffle_and_sort_narrow_rows(spark, awkward_dir, plan):
    plan_text = plan(QUERIES["moving_statistics"](spark, awkward_dir), "formatted")
    operator_widths = re.findall(
        r"\) (Exchange|Sort)\nInput \[(\d+)\]: .*_offset", plan_text
    )
    assert operator_widths == [("Exchange", "7"), ("Sort", "7"), ("Sort", "10")]


def test_resampling_shuffles_and_sorts_readings_once(spark, awkward_dir, plan):
    plan_text = plan(QUERIES["resample_to_grid"](spark, awkward_dir))
    above_scan, _, remaining_plan = plan_text.partition("FileScan")
    assert (above_scan.count("- Exchange"), above_scan.count("- Sort [")) == (1, 1)
    assert "FileScan" not in remaining_plan


@pytest.mark.parametrize(
    "name", ["top_devices_daily", "index_top_terms", "series_sample"]
)
def test_top_k_applies_group_limit_before_shuffle(spark, awkward_dir, plan, name):
    assert re.search(
        r"WindowGroupLimit .*Partial", plan(QUERIES[name](spark, awkward_dir))
    )
