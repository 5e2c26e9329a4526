"""Tests for table maintenance jobs, including crash recovery and idempotency."""

import json
import random
from datetime import date
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from gaugeflow.functions.times import DAY, Period
from gaugeflow.messages.documents import with_search_fields
from gaugeflow.plans.upkeep import (
    backfill,
    compaction,
    index_repair,
    merging,
    repairs,
    retention,
    rollup,
)
from gaugeflow.sources.indexes import index_table
from gaugeflow.sources.lake import lake_table
from gaugeflow.sources.logs import KafkaLog, from_kafka
from gaugeflow.sources.quarantine import quarantine_table
from gaugeflow.sources.snapshot import DEVICE_SETTING_SCHEMA, INDEX_DOC_SCHEMA
from gaugeflow.sources.tables import ParquetTable
from tests.support import (
    NAN,
    assert_rows_equal,
    at,
    dies_publishing,
    dies_swapping,
    make_df,
    simulate_previous_run,
    lake_rows,
    payload,
    reading,
    records,
    collect_sorted_rows,
    reading_payload,
)

NULL_ROW = reading(None, None, None, None)


@pytest.fixture
def lake(spark, tmp_path):
    return lake_table(spark, str(tmp_path / "lake"))


@pytest.fixture
def quarantine(spark, tmp_path):
    return quarantine_table(spark, str(tmp_path / "quarantine"))


@pytest.fixture
def indexes(spark, tmp_path):
    return index_table(spark, str(tmp_path / "indexes"))


def append_to_lake(lake, rows):
    lake.append(lake_rows(lake.spark, rows))


def file_sizes(table):
    return [Path(table.path, name).stat().st_size for name in table.contents().files]


def index(indexes, documents):
    rows = [(7, "iot-data-2026_01_01", json.dumps(document)) for document in documents]
    indexes.append(with_search_fields(make_df(indexes.spark, rows, INDEX_DOC_SCHEMA)))


def test_compaction_merges_selected_days_and_preserves_rows(lake):
    rows = [reading("a", at(), "v", NAN), reading("a", at(days=1), "v", 1), NULL_ROW]
    for _ in range(3):
        append_to_lake(lake, rows)
    before = lake.contents()
    with dies_publishing(lake):
        compaction.compact_days(lake)
    assert lake.contents() == before

    compaction.compact_days(lake, days=[date(2026, 1, 1), None])
    assert_rows_equal(lake.read(), rows * 3)
    assert_rows_equal(
        compaction.build_compaction_report(before, lake.contents()),
        [
            (2026, 1, 1, 3, 1, at(), at(), 3, 1),
            (2026, 1, 2, 3, 1, at(days=1), at(days=1), 3, 3),
            (None, None, None, 3, 1, None, None, 3, 1),
        ],
    )


def test_compaction_splits_large_partition_evenly_despite_key_skew(lake):
    rng = random.Random(0)
    for _ in range(4):
        append_to_lake(
            lake, [reading("busy", at(), "v", rng.random()) for _ in range(500)]
        )
    compaction.compact_days(lake, target_file_bytes=sum(file_sizes(lake)) // 2 + 1)
    row_counts = collect_sorted_rows(
        lake.contents().read(with_places=True).groupBy("file").count().select("count")
    )
    assert len(row_counts) == 2 and all(850 < count < 1150 for (count,) in row_counts)


def test_compaction_skips_files_at_target_size(lake):
    rng = random.Random(0)
    append_to_lake(lake, [reading("a", at(), "v", rng.random()) for _ in range(2000)])
    (large_file,), (size,) = lake.contents().files, file_sizes(lake)
    for _ in range(2):
        append_to_lake(lake, [reading("a", at(), "v", 1)])
    compaction.compact_days(lake, target_file_bytes=size)
    assert large_file in lake.contents().files
    assert (len(lake.contents().files), lake.read().count()) == (2, 2002)


def test_compaction_reaches_target_size_despite_row_limit_and_is_idempotent(lake):
    rng, lake.rows_per_file = random.Random(0), 500
    append_to_lake(
        lake,
        [reading("a", at(), rng.choice("vw"), rng.random()) for _ in range(20_000)],
    )
    target_bytes = sum(file_sizes(lake)) // 4 + 1
    compaction.compact_days(lake, target_file_bytes=target_bytes)
    compacted = lake.contents()
    assert [
        0.7 * target_bytes < size < 1.2 * target_bytes for size in file_sizes(lake)
    ] == [True] * 4
    assert (
        compacted.read(with_places=True)
        .select("file", "variable_id")
        .distinct()
        .count()
        <= 5
    )

    compaction.compact_days(lake, target_file_bytes=target_bytes)
    assert lake.contents() == compacted and lake.read().count() == 20_000


def test_compaction_aborts_on_row_count_mismatch(lake):
    for _ in range(2):
        append_to_lake(lake, [reading("a", at(), "v", 1)])
    original_stage = lake.stage
    with patch.object(lake, "stage", lambda df, **kwargs: original_stage(df.limit(1))):
        with pytest.raises(compaction.CompactionMismatch):
            compaction.compact_days(lake)
    assert lake.read().count() == 2


def test_row_counts_include_nulls_and_duplicates_from_listed_files_only(lake):
    assert lake.contents().row_counts() == {}
    lake.rows_per_file = 1
    append_to_lake(lake, [reading("a", at(), "v", NAN)] * 40 + [NULL_ROW] * 2)
    snapshot = lake.contents()
    append_to_lake(lake, [reading("later", at(), "v", 1)])
    assert snapshot.row_counts() == {("2026", "1", "1"): 40, (None, None, None): 2}
    assert lake.contents().read(with_places=True).count() == 43


@pytest.mark.parametrize("partition_by, files", [(["name"], 3), ([], 1)])
def test_compaction_supports_arbitrary_partition_values_and_unpartitioned_tables(
    spark, tmp_path, partition_by, files
):
    table = ParquetTable(
        spark, str(tmp_path / "a table"), "id int, name string", partition_by
    )
    rows = [(1, "a b/c=%20*"), (2, "007"), (None, None)]
    for _ in range(2):
        table.append(make_df(spark, rows, table.schema))
    compaction.compact(table, ["id"])
    assert_rows_equal(table.read(), rows * 2)
    assert len(table.contents().files) == files


def test_compaction_merges_zero_row_files_and_skips_incomplete_files(lake):
    rows = [reading("a", at(), "v", 1)]
    for _ in range(2):
        append_to_lake(lake, rows)
    data_file = Path(lake.path, lake.contents().files[0])
    pq.write_table(
        pq.ParquetFile(data_file).read().slice(0, 0),
        data_file.with_name("no-rows.parquet"),
    )
    data_file.with_name("unfinished.parquet").touch()
    compaction.compact_days(lake)
    assert_rows_equal(lake.read(), rows * 2)
    assert (
        data_file.with_name("unfinished.parquet").exists()
        and len(lake.contents().files) == 2
    )


def test_replay_inserts_only_missing_keys_and_is_idempotent(spark, lake, quarantine):
    existing_rows = [reading("a", at(), "v", 1, filed_under=at(days=5))] * 2
    append_to_lake(lake, existing_rows)
    messages = [
        reading_payload("a", at(hour), "v", value)
        for hour, value in [(0, 9), (1, 2), (1, 3)]
    ]
    log_df = records(spark, [*messages, {}])
    with dies_publishing(lake):
        merging.replay_missing(lake, log_df, quarantine)
    for _ in range(2):
        merging.replay_missing(lake, log_df, quarantine)
        assert_rows_equal(lake.read(), [*existing_rows, reading("a", at(1), "v", 2)])
    assert_rows_equal(quarantine.read(), [(4, at(), b"{}", "null_key")])


def test_upsert_replaces_all_matching_rows_across_partitions(spark, lake, quarantine):
    unchanged_rows = [reading("a", at(1), "v", NAN)] * 2 + [reading(None, at(), "v", 1)]
    stale_rows = [
        reading("a", at(), "v", 1),
        reading("a", at(), "v", None, filed_under=at(days=5)),
    ]
    append_to_lake(lake, unchanged_rows + stale_rows)
    corrections = [("a", at(), "v", 5), ("a", at(), "v", None), ("a", at(1), "v", NAN)]
    corrections.append(("b", at(), "v", 2))
    log_df = records(spark, [reading_payload(*fields) for fields in corrections])

    changes_df = merging.upsert_corrections(lake, log_df, quarantine)
    assert_rows_equal(
        changes_df.select("action", "rows_replaced"), [("updated", 2), ("inserted", 0)]
    )
    assert merging.upsert_corrections(lake, log_df, quarantine).isEmpty()
    assert_rows_equal(
        lake.read(),
        [*unchanged_rows, reading(*corrections[1]), reading(*corrections[3])],
    )


def test_backfill_overwrites_days_passing_audit_and_quarantines_the_rest(
    spark, tmp_path, lake
):
    failed_audits = backfill.failed_audit_table(spark, str(tmp_path / "held"))
    unchanged_row = reading("old", at(days=1), "v", 0)
    append_to_lake(lake, [reading("old", at(), "v", 0), unchanged_row])

    def make_daily_messages(day, valid_count):
        message_without_id = {"timestamp": day, "v": 1}
        return [{"device_id": "a", **message_without_id}] * valid_count + [
            message_without_id
        ]

    log_df = records(
        spark,
        make_daily_messages("2026-01-01", 99) + make_daily_messages("2026-01-02", 98),
    )
    for _ in range(2):
        backfill.backfill(log_df, lake, failed_audits)
    published_rows = [reading("a", at(), "v", 1)] * 99 + [reading(None, at(), "v", 1)]
    assert_rows_equal(lake.read(), [*published_rows, unchanged_row])
    assert_rows_equal(
        failed_audits.read().groupBy("day", "suspect").count(),
        [(2, False, 98), (2, True, 1)],
    )


def test_backfill_skips_days_outside_requested_period(spark, tmp_path, lake):
    failed_audits = backfill.failed_audit_table(spark, str(tmp_path / "held"))
    append_to_lake(lake, [reading("old", at(days=day), "v", 0) for day in (0, 1)])
    messages = [
        {"device_id": "a", "timestamp": f"2026-01-0{day}", "v": 1} for day in (1, 2)
    ]
    backfill.backfill(
        records(spark, messages), lake, failed_audits, Period(at(days=1), at(days=2))
    )
    assert_rows_equal(
        lake.read(), [reading("old", at(), "v", 0), reading("a", at(days=1), "v", 1)]
    )


def test_deduplication_quarantines_null_key_rows_exactly_once(spark, tmp_path, lake):
    null_key_table = lake_table(spark, str(tmp_path / "keyless"))
    conflicting_rows = [
        reading("a", at(), "v", NAN),
        reading("a", at(), "v", 1, at(days=1)),
    ]
    append_to_lake(lake, [*conflicting_rows, NULL_ROW, NULL_ROW])
    for simulated_crash in (dies_publishing(lake), dies_swapping(after_moves=1)):
        with simulated_crash:
            repairs.deduplicate(lake, null_key_table)
    for _ in range(2):
        repairs.deduplicate(lake, null_key_table)
    assert_rows_equal(lake.read(), [reading("a", at(), "v", 1)])
    assert_rows_equal(null_key_table.read(), [NULL_ROW] * 2)


def test_deduplicate_period_preserves_out_of_period_and_null_key_rows(lake):
    unchanged_rows = [reading("a", at(days=1), "v", 1), reading(None, at(), "v", 1)] * 2
    unchanged_rows.append(reading("a", None, "v", 1, filed_under=at()))
    append_to_lake(
        lake,
        [
            reading("a", at(), "v", 1),
            reading("a", at(), "v", 2, at(days=1)),
            *unchanged_rows,
        ],
    )
    repairs.deduplicate_period(lake, Period(at(), at(days=1)))
    assert_rows_equal(lake.read(), [reading("a", at(), "v", 2), *unchanged_rows])


def test_partition_repair_moves_misplaced_rows_and_is_idempotent(lake):
    misplaced_rows = [
        reading("a", at(23), "v", 1, at(days=1)),
        reading("a", None, "v", 2, at(days=1)),
    ]
    append_to_lake(lake, misplaced_rows)
    with dies_publishing(lake):
        repairs.repair_partitions(lake)
    assert_rows_equal(lake.read(), misplaced_rows)

    repairs.repair_partitions(lake)
    assert_rows_equal(
        lake.read(), [reading("a", at(23), "v", 1), reading("a", None, "v", 2)]
    )
    repaired = lake.contents()
    assert repairs.repair_partitions(lake).filter("moved_out + moved_in > 0").isEmpty()
    assert lake.contents() == repaired


def test_retention_archives_expired_rows_exactly_once(spark, tmp_path, lake):
    archive = retention.archive_table(spark, str(tmp_path / "archive"))
    retained_rows = [
        reading("a", at(12), "v", 9),
        reading("a", None, "v", 9, filed_under=at()),
    ]
    append_to_lake(lake, [reading("a", at(minutes=30), "v", 1), *retained_rows])

    def archive_expired():
        retention.archive_expired_readings(lake, archive, now=at(36), retention=DAY)

    for simulated_crash in (dies_publishing(lake), dies_swapping(after_moves=1)):
        with simulated_crash:
            archive_expired()
    assert (archive.scan().count(), lake.scan().count()) == (1, 3)
    archive_expired()
    append_to_lake(lake, [reading("a", at(minutes=10), "v", 5)])
    for _ in range(2):
        archive_expired()
    assert_rows_equal(lake.read(), retained_rows)
    assert_rows_equal(
        retention.read_hourly_archive(archive),
        [("a", "v", at(), 2, 2, 1.0, 5.0, 3.0, "1")],
    )


def test_only_daily_indexes_before_cutoff_expire(spark, indexes):
    retained_names = [
        "iot-data-2026_01_01",
        "iot-data-2025_12_31-restored",
        "audit-2020_01_01",
    ]
    rows = [
        (doc_id, name, "{}")
        for doc_id, name in enumerate([*retained_names, "iot-data-2025_12_31"])
    ]
    indexes.append(with_search_fields(make_df(spark, rows, INDEX_DOC_SCHEMA)))
    for expected in (["iot-data-2025_12_31"], []):
        assert retention.expire_indexes(indexes, before=date(2026, 1, 1)) == expected
    assert_rows_equal(
        indexes.read().select("index_name"), [[name] for name in retained_names]
    )


def test_purge_removes_retired_devices_from_lake_and_indexes(
    spark, tmp_path, lake, indexes
):
    devices = ["retired", "Retired", "revived", None]
    with simulate_previous_run():
        append_to_lake(lake, [reading(device, at(), "v", 1) for device in devices * 2])
    index(indexes, [reading_payload(device, at(), "v", 1) for device in devices])
    history = [("retired", 0, True), ("retired", 0, False)]
    history += [("revived", 1, True), ("revived", 0, False)]
    rows = [
        (n, device, at(h), None, None, None, is_active)
        for n, (device, h, is_active) in enumerate(history)
    ]
    settings_df = make_df(spark, rows, DEVICE_SETTING_SCHEMA)
    deletions = retention.deletion_table(spark, str(tmp_path / "deletions"))

    for _ in range(2):
        retention.purge_retired_devices(lake, indexes, settings_df, deletions)
    assert_rows_equal(
        deletions.read(), [("retired", at(), 2, 1, 0), ("retired", at(), 0, 0, 0)]
    )
    assert_rows_equal(
        lake.read().select("device_id"), [[device] for device in devices[1:] * 2]
    )
    assert_rows_equal(
        indexes.read().select("device_id"), [[device] for device in devices[1:]]
    )
    for file in [
        *Path(lake.path).rglob("*.parquet"),
        *tmp_path.glob("indexes*/**/*.parquet"),
    ]:
        assert "retired" not in pq.ParquetFile(file).read()["device_id"].to_pylist()


def test_index_repair_reconciles_counts_with_lake(spark, indexes):
    missing = ("a", at(days=1), "lost", 1.5)
    duplicated = ("a", at(), "doubled", None)
    index_only = ("a", at(), "only indexed", 3)
    expired = ("a", at(days=-1), "expired", 4)
    lake_df = lake_rows(
        spark, [reading(*fields) for fields in [missing, duplicated, expired] * 2]
    )
    index(
        indexes, [reading_payload(*duplicated)] * 5 + [reading_payload(*index_only)] * 2
    )
    retention_period = Period(at(), at(days=2))

    actions_df = index_repair.repair_indexes(indexes, lake_df, retention_period).select(
        "variable_id", "action"
    )
    assert_rows_equal(
        actions_df, [("lost", "add"), ("doubled", "trim"), ("only indexed", "keep")]
    )
    day = F.substring("index_name", -2, 2)
    assert_rows_equal(
        indexes.read().groupBy(day, "variable_id", "double_val").count(),
        [
            ("02", "lost", 1.5, 2),
            ("01", "doubled", None, 2),
            ("01", "only indexed", 3.0, 2),
        ],
    )
    added_ids = collect_sorted_rows(
        indexes.read().filter("variable_id = 'lost'").select("doc_id")
    )
    assert len(set(added_ids)) == 2 and max(added_ids) < (0,)
    repaired = indexes.contents()
    index_repair.repair_indexes(indexes, lake_df, retention_period)
    assert indexes.contents() == repaired


def test_rollup_merges_each_record_once_with_numerically_stable_stddev(spark, tmp_path):
    table = rollup.rollup_table(spark, str(tmp_path / "rollup"))
    existing_rows = [
        reading("a", at(), "big", 1e9 + 1),
        *[reading("a", at(days=1), "flat", 0.1)] * 3,
    ]
    rollup.build_rollup(lake_rows(spark, existing_rows), table)
    messages = [
        reading_payload("a", at(), "big", 1e9 + 3),
        reading_payload("a", at(days=1), "flat", 0.1),
        None,
    ]
    for batch in (messages[:1], messages, messages):
        rollup.refresh_rollup(records(spark, batch), table)
    daily_stats_df = rollup.compute_daily_statistics(table)
    assert_rows_equal(
        daily_stats_df.select("readings", "mean_value", "stddev_value", "new_readings"),
        [(2, 1e9 + 2, 1.0, 1), (4, 0.1, 0.0, 1)],
    )


def test_rollup_tracks_offsets_per_kafka_partition(spark, tmp_path):
    table = rollup.rollup_table(spark, str(tmp_path / "rollup"))
    log = KafkaLog("broker", "topic")
    schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    partition_offsets = [(0, 10**9), (1, 5), (1, 6), (2, 0)]
    rows = [
        (None, payload(reading_payload("a", at(), "v", 1)), *position, at())
        for position in partition_offsets
    ]
    for count in (2, 4, 4):
        log_df = from_kafka(make_df(spark, rows[:count], schema))
        rollup.refresh_rollup(log_df, table, log.partition())
    assert_rows_equal(table.read().select("readings"), [[4]])
