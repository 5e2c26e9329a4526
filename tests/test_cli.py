"""End-to-end CLI tests, from raw message ingestion to lake maintenance."""

import os
import signal
import threading
import time

import pytest

from gaugeflow.cli import main
from gaugeflow.plans.dates import REPORT_DATE_CONF
from gaugeflow.plans.upkeep.rollup import rollup_table
from gaugeflow.sources.indexes import index_table
from gaugeflow.sources.lake import lake_table
from gaugeflow.sources.logs import FolderLog
from gaugeflow.sources.snapshot import FAULT_LABEL_SCHEMA
from gaugeflow.streaming.aggregates import latest_state, latest_table
from tests.support import (
    assert_rows_equal,
    at,
    append_to_log,
    make_df,
    simulate_previous_run,
    lake_rows,
    log_records,
    reading,
    reading_payload,
)

BACKLOG_ARGS = ["--starting-position=earliest", "--until-caught-up"]


def run(base_dir, command, *locations, extra=()):
    main([command, *(f"--{name}={base_dir / name}" for name in locations), *extra])


def test_queries_can_be_listed_and_saved(spark, awkward_dir, tmp_path, capsys):
    main(["list"])
    assert "sensor_trend" in capsys.readouterr().out
    main(["query", "sensor_trend", awkward_dir, "--output", str(tmp_path / "trend")])
    assert not spark.read.parquet(str(tmp_path / "trend")).isEmpty()


def test_ingest_and_maintenance_use_same_lake(spark, tmp_path):
    locations = ("raw", "readings", "lake", "indexes", "quarantine", "checkpoint")
    for i, day in enumerate(["2026-01-01", "2026-01-02", "2026-01-02"]):
        message = {"device_id": "a", "timestamp": day, "v": i}
        append_to_log(
            FolderLog(str(tmp_path / "raw")), log_records([(at(), message)], i)
        )
        run(tmp_path, "ingest", *locations, extra=BACKLOG_ARGS)

    run(tmp_path, "compact", "lake", extra=["--days", "2026-01-02"])
    run(tmp_path, "expire", "lake", "archive", extra=["--now=2026-01-09"])
    lake = lake_table(spark, str(tmp_path / "lake"))
    assert_rows_equal(lake.read(), [reading("a", at(days=1), "v", i) for i in (1, 2)])
    assert len(lake.contents().files) == 1


def test_repair_commands_rebuild_lake_and_indexes_from_logs(spark, tmp_path):
    message = {"device_id": "a", "timestamp": "2026-01-01", "v": 1}
    append_to_log(FolderLog(str(tmp_path / "raw")), log_records([(at(), message)] * 2))
    append_to_log(
        FolderLog(str(tmp_path / "readings")),
        log_records([(at(), reading_payload("b", at(), "v", 2))]),
    )

    date_range_args = ["--first-day=2026-01-01", "--last-day=2026-01-01"]
    run(tmp_path, "backfill", "raw", "lake", "held", extra=date_range_args)
    run(tmp_path, "merge", "readings", "lake", "quarantine")
    run(tmp_path, "deduplicate", "lake", "keyless")
    run(tmp_path, "repair-indexes", "lake", "indexes", extra=date_range_args)
    indexed_df = index_table(spark, str(tmp_path / "indexes")).read()
    assert_rows_equal(
        indexed_df.select("device_id", "double_val"), [("a", 1.0), ("b", 2.0)]
    )


def test_follow_streams_log_into_table(spark, tmp_path):
    append_to_log(
        FolderLog(str(tmp_path / "readings")),
        log_records([(at(), reading_payload("a", at(), "v", 1))]),
    )
    run(
        tmp_path,
        "follow",
        "readings",
        "outputs",
        "checkpoint",
        extra=["latest_state", *BACKLOG_ARGS],
    )
    table = latest_table(spark, str(tmp_path / "outputs/latest_state/result"))
    assert_rows_equal(latest_state(table), [("a", at(), "v", "1", 1.0, 1)])


def test_deployment_file_configures_ingest_follow_and_report_commands(
    spark, tmp_path, configure
):
    configure(REPORT_DATE_CONF, "2000-01-01")
    locations = (
        "raw",
        "readings",
        "lake",
        "indexes",
        "quarantine",
        "checkpoints",
        "outputs",
    )
    deployment_path = tmp_path / "fleet.toml"
    deployment_path.write_text(
        "".join(f'{name} = "{tmp_path / name}"\n' for name in locations)
    )
    messages = [
        {"device_id": "a", "timestamp": at(h).isoformat(), "co2": h} for h in (1, 30)
    ]
    append_to_log(
        FolderLog(str(tmp_path / "raw")),
        log_records((at(), message) for message in messages),
    )

    def run_command(*args):
        main(["--deployment", str(deployment_path), *args])

    def run_and_read_output(*args):
        run_command(*args, "--output", str(tmp_path / args[0]))
        return spark.read.parquet(str(tmp_path / args[0]))

    run_command("ingest", *BACKLOG_ARGS)
    run_command("lake-writer", *BACKLOG_ARGS)
    run_command("follow", "hourly_trend", *BACKLOG_ARGS)

    latest_df = run_and_read_output(
        "query", "latest_series_values", "--date=2026-01-02"
    )
    assert_rows_equal(latest_df, [("a", at(1), "co2", "1", 1.0, 23 * 3600, True)])
    statement = (
        "SELECT count(*), (SELECT sum(mean_value) FROM hourly_trend) FROM telemetry"
    )
    assert_rows_equal(run_and_read_output("sql", statement), [(2, 31.0)])
    hits_df = run_and_read_output(
        "search", "--term", "variable_id", "co2", "--at-least=2"
    )
    assert_rows_equal(
        hits_df.select("index_name", "double_val"), [("iot-data-2026_01_02", 30.0)]
    )


def test_rollup_fault_model_and_dead_letter_commands_persist_outputs(spark, tmp_path):
    rows = [
        reading(device, at(), "temperature", value)
        for device, value in [("a", 22), ("b", 35)]
    ]
    lake_table(spark, str(tmp_path / "lake")).append(lake_rows(spark, rows))
    labels = [(1, "a", at().date(), False), (2, "b", at().date(), True)]
    make_df(spark, labels, FAULT_LABEL_SCHEMA).write.parquet(str(tmp_path / "labels"))
    log_entries = [
        (at(hour), reading_payload("a", at(), "temperature", 24)) for hour in (0, 1)
    ]
    append_to_log(FolderLog(str(tmp_path / "readings")), log_records(log_entries))
    append_to_log(
        FolderLog(str(tmp_path / "raw")),
        log_records([(at(), {"device_id": "a", "v": 1})]),
    )

    run(tmp_path, "build-rollup", "lake", "rollup")
    run(
        tmp_path,
        "refresh-rollup",
        "readings",
        "rollup",
        extra=["--since=2026-01-01T01:00"],
    )
    rollup_df = rollup_table(spark, str(tmp_path / "rollup")).read()
    assert_rows_equal(
        rollup_df.select("device_id", "mean_value"), [("a", 23.0), ("b", 35.0)]
    )

    run(
        tmp_path,
        "train-faults",
        "lake",
        "labels",
        "model",
        extra=["--before=2026-01-02"],
    )
    run(tmp_path, "score-faults", "lake", "model", "output", extra=["--day=2026-01-01"])
    scores_df = spark.read.parquet(str(tmp_path / "output"))
    assert_rows_equal(
        scores_df.select("device_id", "predicted_faulty"), [("a", False), ("b", True)]
    )

    run(tmp_path, "dead-letters", "raw", "rejected", "recovered")
    assert_rows_equal(
        lake_table(spark, str(tmp_path / "recovered")).read(),
        [reading("a", at(), "v", 1)],
    )


def test_rejects_unknown_deployment_key(tmp_path):
    (tmp_path / "fleet.toml").write_text('lakes = "somewhere"')
    with pytest.raises(ValueError, match="unknown keys: lakes"):
        main(["--deployment", str(tmp_path / "fleet.toml"), "list"])


def test_missing_lake_raises_instead_of_reading_as_empty(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="ever written"):
        run(tmp_path, "sql", "lake", extra=["SELECT count(*) FROM telemetry"])


def test_unused_lists_only_replaced_and_orphaned_files(spark, tmp_path, capsys):
    table = lake_table(spark, str(tmp_path / "outputs/job/result"))
    with simulate_previous_run():
        table.append(lake_rows(spark, [reading("a", at(), "v", 1)]))
    table.overwrite(table.read())
    orphaned_dir, _ = (
        f"{table.path}/_staging/{table.stage(table.read()).staging}" for _ in range(2)
    )
    os.utime(orphaned_dir, (1, 1))
    run(tmp_path, "unused", "outputs", "indexes")
    assert capsys.readouterr().out.split() == [f"{table.path}.replaced", orphaned_dir]


def test_maintenance_supports_catalog_table(spark, tmp_path):
    table_args = ["--table=from_commands.readings"]
    log = FolderLog(str(tmp_path / "readings"))
    for offset in range(2):
        append_to_log(
            log, log_records([(at(), reading_payload("a", at(), "v", 1))], offset)
        )
        run(
            tmp_path,
            "lake-writer",
            "readings",
            "warehouse",
            "checkpoint",
            extra=table_args + BACKLOG_ARGS,
        )
    spark.sql("DROP TABLE from_commands.readings")
    run(tmp_path, "deduplicate", "warehouse", "keyless", extra=table_args)
    assert_rows_equal(
        spark.table("from_commands.readings"), [reading("a", at(), "v", 1)]
    )


def test_writer_flushes_pending_records_on_sigterm(spark, tmp_path):
    log = FolderLog(str(tmp_path / "readings"))
    append_to_log(
        log, log_records([(at(), reading_payload("a", at(), "before the start", 1))])
    )

    def append_and_terminate():
        deadline = time.monotonic() + 60
        while signal.getsignal(signal.SIGTERM) is original_handler:
            if time.monotonic() > deadline:
                return
            time.sleep(0.1)
        append_to_log(
            log,
            log_records([(at(), reading_payload("a", at(), "between triggers", 1))], 2),
        )
        os.kill(os.getpid(), signal.SIGTERM)

    original_handler = signal.getsignal(signal.SIGTERM)
    threading.Thread(target=append_and_terminate, daemon=True).start()
    locations = ("readings", "indexes", "quarantine", "checkpoint")
    run(tmp_path, "index-writer", *locations, extra=["--trigger-interval=1 hour"])
    indexed_df = index_table(spark, str(tmp_path / "indexes")).read()
    assert_rows_equal(indexed_df.select("variable_id"), [["between triggers"]])


def test_writer_compacts_lake_while_running(spark, tmp_path):
    lake = lake_table(spark, str(tmp_path / "lake"))
    rows = [reading("a", at(), "v", 1)]
    lake.append(lake_rows(spark, rows))
    append_to_log(
        FolderLog(str(tmp_path / "readings")),
        log_records([(at(), reading_payload("a", at(), "v", 1))]),
    )

    def is_compacted():
        return (
            lake.root.matching("_progress/*.json") and len(lake.contents().files) == 1
        )

    def terminate_after_batch_and_compaction():
        deadline = time.monotonic() + 120
        while not is_compacted() and time.monotonic() < deadline:
            time.sleep(0.2)
        if signal.getsignal(signal.SIGTERM) is not original_handler:
            os.kill(os.getpid(), signal.SIGTERM)

    original_handler = signal.getsignal(signal.SIGTERM)
    threading.Thread(target=terminate_after_batch_and_compaction, daemon=True).start()
    options = ["--starting-position=earliest", "--compact-every=0"]
    run(tmp_path, "lake-writer", "readings", "lake", "checkpoint", extra=options)
    assert_rows_equal(lake.read(), rows * 2)
    assert len(lake.contents().files) == 1
