"""Tests for sort and shuffle behavior on large inputs, simulated by lowering the row limits."""

import json
import random
import re
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from gaugeflow.operators.membership import filter_likely_matches
from gaugeflow.plans.quality.stores import audit_delivery
from gaugeflow.plans.series import intervals
from gaugeflow.plans.series.smoothing import compute_moving_stats
from gaugeflow.plans.upkeep import compaction, merging
from gaugeflow.schemas import READING_KEY
from gaugeflow.settings import (
    BROADCAST_ROW_LIMIT_CONF,
    GROUP_ROW_LIMIT_CONF,
    SORT_ROW_LIMIT_CONF,
)
from gaugeflow.sources.lake import lake_table
from gaugeflow.sources.quarantine import quarantine_table
from gaugeflow.sources.snapshot import INDEX_DOC_SCHEMA
from gaugeflow.sources.tables import MAX_FILE_WRITERS_CONF
from tests.support import (
    assert_rows_equal,
    at,
    make_df,
    lake_rows,
    reading,
    records,
    reading_payload,
)


@pytest.fixture
def lake(spark, tmp_path):
    return lake_table(spark, str(tmp_path / "lake"))


def fleet(num_devices, value=1):
    return [reading(f"d{i}", at(), "v", value) for i in range(num_devices)]


def test_partitioned_write_uses_concurrent_writers_and_restores_session_conf(
    spark, lake
):
    rows = [reading("a", at(days=i % 3), "v", i) for i in range(30)]
    interleaved_df = lake_rows(spark, rows).coalesce(1)
    writer_cls = type(interleaved_df.write)
    writer_limits = []
    original_parquet = writer_cls.parquet

    def parquet_spy(*args, **kwargs):
        writer_limits.append(int(spark.conf.get(MAX_FILE_WRITERS_CONF)))
        original_parquet(*args, **kwargs)

    with patch.object(writer_cls, "parquet", parquet_spy):
        lake.publish(lake.stage(interleaved_df, rebalance=False))
    assert writer_limits[0] >= 3 and spark.conf.get(MAX_FILE_WRITERS_CONF) == "0"
    tables = [
        pq.ParquetFile(f"{lake.path}/{name}").read() for name in lake.contents().files
    ]
    assert [t["double_val"].to_pylist() for t in tables] == [
        [*range(n, 30, 3)] for n in range(3)
    ]


@pytest.mark.parametrize("limit", [0, 1, 1000])
@pytest.mark.parametrize("wanted", [0, 300])
def test_membership_filter_has_no_false_negatives(spark, configure, limit, wanted):
    configure(BROADCAST_ROW_LIMIT_CONF, limit)
    df = make_df(spark, [(i // 2,) for i in range(1000)] + [(None,)], "id bigint")
    matched_df = filter_likely_matches(df, spark.range(wanted)).filter(f"id < {wanted}")
    assert_rows_equal(matched_df, [(i // 2,) for i in range(2 * wanted)])


def test_merge_prefilters_lake_when_log_exceeds_broadcast_limit(spark, configure):
    configure(BROADCAST_ROW_LIMIT_CONF, 10)
    stored_df = lake_rows(spark, fleet(3000))
    incoming_df = lake_rows(spark, fleet(200))
    assert 200 <= merging._prefilter_stored_rows(stored_df, incoming_df).count() < 260


def test_large_upsert_avoids_shuffling_unaffected_rows(
    spark, tmp_path, configure, lake
):
    configure(BROADCAST_ROW_LIMIT_CONF, 10)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    stored_rows = [reading(f"d{i}", at(), "v", i) for i in range(3000)]
    stored_rows.append(reading(None, at(), "v", 3000))
    lake.publish(lake.stage(lake_rows(spark, stored_rows).coalesce(1), rebalance=False))
    corrections_df = records(
        spark, [reading_payload(f"d{i}", at(), "v", -1) for i in range(200)]
    )

    merging.upsert_corrections(
        lake, corrections_df, quarantine_table(spark, str(tmp_path / "rejected"))
    )
    assert_rows_equal(lake.read(), fleet(200, -1) + stored_rows[200:])
    tables = [
        pq.ParquetFile(f"{lake.path}/{name}").read() for name in lake.contents().files
    ]
    unshuffled_values = max(tables, key=len)["double_val"].to_pylist()
    assert len(unshuffled_values) > 2700 and unshuffled_values == sorted(
        unshuffled_values
    )


@pytest.mark.parametrize("others", [[], [reading(None, None, None, None)] * 2])
def test_compaction_sorts_large_partitions_in_runs_into_one_file_each(
    configure, lake, others
):
    configure(SORT_ROW_LIMIT_CONF, 250)
    rows = [reading("a", at(days=n // 1000, seconds=n), "v", n) for n in range(2000)]
    random.Random(0).shuffle(rows)
    rows += others
    for batch in (rows[::2], rows[1::2]):
        lake.append(lake_rows(lake.spark, batch))
    original_stage = lake.stage
    max_file_row_counts = []

    def stage_spy(df, **kwargs):
        staged = original_stage(df, **kwargs)
        max_file_row_counts.append(
            max(staged.read_file(name).count() for name in staged.files)
        )
        return staged

    with patch.object(lake, "stage", stage_spy):
        compaction.compact_days(lake)
    assert max_file_row_counts[0] < 400 and max_file_row_counts[1:] == [1000]
    assert_rows_equal(lake.read(), rows)
    daily_files = lake.contents([(2026, 1, 1), (2026, 1, 2)]).files
    daily_values = [
        pq.ParquetFile(f"{lake.path}/{name}").read()["double_val"]
        for name in daily_files
    ]
    assert [values.to_pylist() for values in daily_values] == [
        [*range(1000)],
        [*range(1000, 2000)],
    ]
    assert len({re.search(r"part-\d+", name)[0] for name in daily_files}) == 2
    assert lake.root.matching("_staging/*") == []


def test_compaction_distributes_hot_key_evenly_across_files(configure, lake):
    configure(SORT_ROW_LIMIT_CONF, 400)
    rng = random.Random(0)
    rows = [reading("busy", at(), "v", rng.random()) for _ in range(2000)]
    for i in range(4):
        lake.append(lake_rows(lake.spark, rows[i::4]))
    total_bytes = sum(
        Path(lake.path, name).stat().st_size for name in lake.contents().files
    )
    compaction.compact_days(lake, target_file_bytes=total_bytes // 2 + 1)
    compacted = lake.contents()
    assert [
        850 < compacted.read_file(name).count() < 1150 for name in compacted.files
    ] == [True] * 2
    assert_rows_equal(lake.read(), rows)


@pytest.mark.parametrize("count, tasks", [(10, 8), (1000, 10), (3000, 30)])
def test_moving_statistics_partition_count_scales_with_input(
    spark, configure, count, tasks
):
    configure(SORT_ROW_LIMIT_CONF, 300)
    df = lake_rows(spark, [reading("busy", at(hour), "v", 1) for hour in range(count)])
    assert compute_moving_stats(df).rdd.getNumPartitions() == tasks


@pytest.mark.parametrize("broadcast_limit", [0, 1000])
def test_resampling_deduplicates_repeated_timestamps_before_sort(
    spark, configure, broadcast_limit
):
    configure(GROUP_ROW_LIMIT_CONF, 100)
    configure(BROADCAST_ROW_LIMIT_CONF, broadcast_limit)
    rows = fleet(5) + [reading("stuck", at(), "v", i) for i in range(1000)]
    with patch.object(
        intervals, "in_slices", wraps=intervals.in_slices
    ) as in_slices_spy:
        resampled_df = intervals.resample(lake_rows(spark, rows))
    assert in_slices_spy.call_args.args[0].count() == 6
    other_device_rows = [(f"d{i}", "v", at(), 1.0, 1.0) for i in range(5)]
    assert_rows_equal(
        resampled_df, [*other_device_rows, ("stuck", "v", at(), 999.0, 999.0)]
    )


def test_resampling_adds_partitions_for_duplicate_readings(spark, configure):
    configure(GROUP_ROW_LIMIT_CONF, 100)
    resampled_dfs = [
        intervals.resample(lake_rows(spark, fleet(1000) * copies)) for copies in (1, 2)
    ]
    assert [df.rdd.getNumPartitions() for df in resampled_dfs] == [10, 20]


def test_delivery_audit_of_large_log_prefilters_rows_before_grouping(spark, configure):
    configure(BROADCAST_ROW_LIMIT_CONF, 10)
    payloads = [reading_payload(f"d{i}", at(), "v", 1) for i in range(3000)]
    index_rows = [
        (n, "iot-data-2026_01_01", json.dumps(payloads[n])) for n in range(150, 3000)
    ]
    stored_df = lake_rows(spark, fleet(3000)[100:])
    original_group_by = type(stored_df).groupBy
    group_by_inputs = {}

    def group_by_spy(df, *keys):
        group_by_inputs[tuple(map(str, keys))] = df
        return original_group_by(df, *keys)

    with patch.object(type(stored_df), "groupBy", group_by_spy):
        audit_df = audit_delivery(
            records(spark, payloads[:200]),
            stored_df,
            make_df(spark, index_rows, INDEX_DOC_SCHEMA),
        )
    assert_rows_equal(audit_df, [(at(), 200, 100, 50, 100)])
    assert group_by_inputs[tuple(READING_KEY)].count() < 500
