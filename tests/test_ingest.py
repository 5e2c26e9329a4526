"""Tests for starting, stopping and restarting ingest jobs. Corrupt payloads are synthetic."""

import time
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from gaugeflow.plans.upkeep.compaction import compact_days
from gaugeflow.sources.indexes import index_table
from gaugeflow.sources.lake import CatalogLake, lake_table
from gaugeflow.sources.logs import LATEST, FolderLog
from gaugeflow.sources.quarantine import quarantine_table
from gaugeflow.streaming import ingest
from gaugeflow.streaming.control import StreamOptions, await_all
from tests.support import (
    assert_rows_equal,
    at,
    append_to_log,
    dies_publishing,
    lake_rows,
    log_records,
    reading,
    collect_sorted_rows,
    reading_payload,
)


@pytest.fixture
def log(tmp_path):
    return FolderLog(str(tmp_path / "log"))


@pytest.fixture
def options(tmp_path):
    return StreamOptions.backlog(str(tmp_path / "checkpoint"))


@pytest.fixture
def stores(spark, tmp_path):
    return index_table(spark, str(tmp_path / "idx")), quarantine_table(
        spark, str(tmp_path / "bad")
    )


def append_payloads(log, offset, *payloads):
    append_to_log(log, log_records([(at(), payload) for payload in payloads], offset))


def test_latest_starting_position_applies_only_on_first_start(
    spark, tmp_path, log, options
):
    lake = CatalogLake("from_latest.readings", warehouse=str(tmp_path / "warehouse"))
    options = replace(options, starting_position=LATEST)

    append_payloads(log, 1, reading_payload("a", at(), "skipped", 1))
    await_all(ingest.start_lake_writer(spark, log, lake, options))
    append_payloads(log, 2, reading_payload("a", at(days=-40), "late", 2), "garbage")
    for _ in range(2):
        # Simulate a restart without a metastore, which loses the table's catalog entry.
        spark.sql(f"DROP TABLE {lake.name}")
        await_all(ingest.start_lake_writer(spark, log, lake, options))
    assert_rows_equal(
        lake.read(spark), [reading("a", at(days=-40), "late", 2), (None,) * 8]
    )


def test_batch_replay_is_idempotent(spark, tmp_path, log, options):
    lake = lake_table(spark, str(tmp_path / "lake"))
    append_payloads(log, 1, *[reading_payload("a", at(), "v", 1)] * 2)
    with dies_publishing(lake, after=True):
        await_all(ingest.start_lake_writer(spark, log, lake, options))
    await_all(ingest.start_lake_writer(spark, log, lake, options))
    assert lake.read().count() == 2

    await_all(
        ingest.start_lake_writer(spark, log, lake, options.for_job("another consumer"))
    )
    assert lake.read().count() == 4


def test_index_writer_recovers_from_crash_between_sink_writes(
    spark, log, options, stores
):
    indexes, quarantine = stores
    append_payloads(log, 1, *[reading_payload("a", at(), "v", 1)] * 5, b"\xff cut")
    with dies_publishing(indexes):
        await_all(ingest.start_index_writer(spark, log, *stores, options, flush_size=2))
    await_all(ingest.start_index_writer(spark, log, *stores, options, flush_size=2))

    assert_rows_equal(
        indexes.read().groupBy("index_name").count(), [("iot-data-2026_01_01", 5)]
    )
    assert_rows_equal(quarantine.read(), [(6, at(), b"\xff cut", "malformed")])
    files = Path(indexes.path).glob("index_name=*/*.parquet")
    assert sorted(pq.read_metadata(file).num_rows for file in files) == [1, 2, 2]


def test_jobs_restart_independently_and_flush_on_stop(
    spark, tmp_path, log, options, stores
):
    lake = lake_table(spark, str(tmp_path / "lake"))
    hourly_triggers = {ingest.LAKE_WRITER: "1 hour", ingest.INDEX_WRITER: "1 hour"}
    readings_log = FolderLog(str(tmp_path / "readings"))
    pipeline = ingest.IngestPipeline(
        spark,
        log,
        readings_log,
        lake,
        *stores,
        options,
        trigger_intervals=hourly_triggers,
    )
    append_payloads(log, 1, {"device_id": "a", "timestamp": "2026-01-01", "old": 1})
    pipeline.start()
    try:
        pipeline.queries[ingest.NORMALIZER].processAllAvailable()
        pipeline.queries[ingest.NORMALIZER].stop()
        lake_run_id = pipeline.queries[ingest.LAKE_WRITER].runId

        append_payloads(
            log, 2, {"device_id": "a", "timestamp": "2026-01-02", "new": 2}, {"lost": 3}
        )
        pipeline.start()
        assert pipeline.queries[ingest.LAKE_WRITER].runId == lake_run_id
        pipeline.queries[ingest.NORMALIZER].processAllAvailable()
    finally:
        pipeline.stop()

    indexes, quarantine = stores
    assert not spark.streams.active
    assert_rows_equal(lake.read().select("variable_id"), [["old"], ["new"], ["lost"]])
    assert_rows_equal(indexes.read().select("variable_id"), [["old"], ["new"]])
    assert_rows_equal(
        quarantine.read().select("log_offset", "reason"), [(3 * 4096, "missing_field")]
    )


def test_streams_batch_inserts_compaction_and_sql_share_one_table(
    spark, tmp_path, log, options
):
    lake = CatalogLake("shared.readings", warehouse=str(tmp_path / "warehouse"))
    rows = [("a", at(days=i // 3), "v", i) for i in range(4)]
    lake.ensure(spark)
    lake_rows(spark, [reading(*rows[0])]).write.insertInto(lake.name)
    append_payloads(log, 1, reading_payload(*rows[1]))
    await_all(ingest.start_lake_writer(spark, log, lake, options))
    lake_rows(spark, [reading(*rows[2])]).write.insertInto(lake.name)
    assert spark.table(lake.name).count() == 3

    compact_days(lake.files(spark))
    append_payloads(log, 2, reading_payload(*rows[3]))
    await_all(ingest.start_lake_writer(spark, log, lake, options))
    for df in (
        spark.table(lake.name),
        spark.read.parquet(f"{lake.warehouse}/readings"),
    ):
        assert_rows_equal(df, [reading(*row) for row in rows])
        assert len(df.inputFiles()) == 2


def test_reading_offsets_are_unique_and_stable_across_replays(
    spark, tmp_path, log, options
):
    append_payloads(log, 1, '{"device_id": "a", "v": 1, "v": 1, "w": 2}', {"x": 3})
    results = []
    for run_name in ("first", "replay"):
        readings_log = FolderLog(str(tmp_path / run_name))
        await_all(
            ingest.start_normalizer(spark, log, readings_log, options.for_job(run_name))
        )
        results.append(
            dict(
                collect_sorted_rows(
                    readings_log.read(spark).select("log_offset", "value")
                )
            )
        )
    assert len(results[0]) == 4 and results[0] == results[1]
    assert b'"x"' in results[0][max(results[0])]


def test_writer_respects_trigger_interval(spark, tmp_path, log, options):
    lake = lake_table(spark, str(tmp_path / "lake"))
    long_trigger_options = replace(
        options, trigger_interval="50 weeks", stop_when_caught_up=False
    )
    append_payloads(log, 1, reading_payload("a", at(), "at the start", 1))
    query = ingest.start_lake_writer(spark, log, lake, long_trigger_options)
    try:
        while query.isActive and not query.lastProgress:
            time.sleep(0.1)
        append_payloads(log, 2, reading_payload("a", at(), "too soon", 2))
        query.awaitTermination(3)
    finally:
        query.stop()
    assert [path.name for path in Path(options.checkpoint).glob("offsets/[0-9]*")] == [
        "0"
    ]
    assert_rows_equal(lake.read().select("variable_id"), [["at the start"]])


def test_rejects_unknown_starting_position():
    with pytest.raises(ValueError, match="starting position"):
        StreamOptions("checkpoint", "newest")
