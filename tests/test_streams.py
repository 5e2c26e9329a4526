"""Tests that streaming job output is unaffected by batching, restarts and crashes."""

import math
import random
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from gaugeflow.functions.numbers import MAD_PER_SIGMA
from gaugeflow.plain_sql import load_plain_sql
from gaugeflow.schemas import LOG_RECORD_SCHEMA
from gaugeflow.settings import BROADCAST_ROW_LIMIT_CONF
from gaugeflow.sources.logs import FolderLog
from gaugeflow.sources.snapshot import VARIABLE_RANGE_SCHEMA, Snapshot
from gaugeflow.streaming import adaptive, aggregates, alerts, derived, presence
from gaugeflow.streaming.control import (
    SHUFFLE_PARTITIONS_CONF,
    StreamOptions,
    await_all,
)
from tests.support import (
    arrow_table,
    assert_matches_sql,
    assert_rows_equal,
    at,
    append_to_log,
    dies_publishing,
    make_df,
    lake_rows,
    log_records,
    reading,
    collect_sorted_rows,
    reading_payload,
)


class ReplayHarness:
    """Replays a log through a streaming job in three batches, restarting after the first."""

    def __init__(self, folder: Path, data_dir: str) -> None:
        folder.mkdir(exist_ok=True)
        self.folder, self.data_dir = folder, data_dir
        self.log = FolderLog(self.path("log"), max_files_per_trigger=1)
        self.options = StreamOptions.backlog(self.path("checkpoint"))

    def path(self, name: str) -> str:
        return str(self.folder / name)

    def run(self, start_job, records="reading_messages", crash_at=None):
        """Replay ``records`` through the job and return the first query of its final run.

        If ``crash_at`` is set, also inject one crash right after publishing to that table.
        """
        if isinstance(records, str):
            records = pq.read_table(f"{self.data_dir}/{records}.parquet").sort_by(
                "log_offset"
            )
        batch_size = math.ceil(len(records) / 3)

        def run_to_completion():
            started = start_job()
            queries = started if isinstance(started, tuple) else (started,)
            await_all(*queries)
            return queries[0]

        append_to_log(self.log, records[:batch_size])
        run_to_completion()
        append_to_log(self.log, records[batch_size : 2 * batch_size])
        append_to_log(self.log, records[2 * batch_size :])
        if crash_at:
            with dies_publishing(crash_at, after=True):
                run_to_completion()
        return run_to_completion()

    def check(self, actual_df, query_name):
        assert_matches_sql(actual_df, load_plain_sql(query_name), self.data_dir)


@pytest.fixture
def replay(tmp_path, awkward_dir, configure):
    configure("spark.sql.shuffle.partitions", 2)
    return ReplayHarness(tmp_path, awkward_dir)


def count_evicted_state_rows(query):
    return sum(
        op.numRowsRemoved
        for progress in query.recentProgress
        for op in progress.stateOperators
    )


def test_hourly_trend(spark, replay):
    trend = aggregates.trend_table(spark, replay.path("trend"))
    args = (spark, replay.log, trend, replay.options)
    replay.run(lambda: aggregates.start_hourly_trend(*args), crash_at=trend)
    replay.check(aggregates.hourly_trend(trend), "stream_hourly_trend")


def test_sliding_windows(spark, replay):
    windows_path = replay.path("windows")
    untimely_path = replay.path("untimely")
    args = (spark, replay.log, windows_path, untimely_path, replay.options)
    query = replay.run(lambda: aggregates.start_sliding_windows(*args))
    replay.check(spark.read.parquet(windows_path), "stream_sliding_windows")
    replay.check(
        spark.read.parquet(untimely_path).select("log_offset"), "untimely_records"
    )
    assert count_evicted_state_rows(query) > 0


def test_latest_state(spark, replay):
    latest = aggregates.latest_table(spark, replay.path("latest"))
    replay.run(
        lambda: aggregates.start_latest_state(spark, replay.log, latest, replay.options)
    )
    replay.check(aggregates.latest_state(latest), "stream_latest_state")


def test_deduplication(spark, replay):
    sink = derived.distinct_table(spark, replay.path("distinct"))
    args = (spark, replay.log, sink, replay.options)
    replay.run(lambda: derived.start_deduplication(*args), crash_at=sink)
    replay.check(spark.read.parquet(sink.path), "stream_deduplicate")


def test_deduplication_emits_records_older_than_state_retention(spark, replay):
    sink = derived.distinct_table(spark, replay.path("distinct"))
    arrivals = [(30, "new"), (30, "new"), (0, "archived")]
    records = log_records(
        (at(days=day), reading_payload(device, at(), "v", 1))
        for day, device in arrivals
    )
    args = (spark, replay.log, sink, replay.options)
    replay.run(
        lambda: derived.start_deduplication(*args),
        arrow_table(records, LOG_RECORD_SCHEMA),
    )
    assert_rows_equal(sink.read().select("device_id"), [["new"], ["archived"]])


def test_state_partitions_use_default_parallelism_unless_configured(spark, replay):
    append_to_log(replay.log, log_records([(at(), reading_payload("a", at(), "v", 1))]))

    def run_and_count_state_partitions(job_name):
        sink = derived.distinct_table(spark, replay.path(job_name))
        query = derived.start_deduplication(
            spark, replay.log, sink, replay.options.for_job(job_name)
        )
        await_all(query)
        return query.lastProgress.stateOperators[0].numShufflePartitions

    assert run_and_count_state_partitions("chosen") == 2
    spark.conf.unset(SHUFFLE_PARTITIONS_CONF)
    assert (
        run_and_count_state_partitions("unset") == spark.sparkContext.defaultParallelism
    )
    assert spark.conf.get(SHUFFLE_PARTITIONS_CONF, None) is None


def test_enrichment(spark, replay):
    snapshot = Snapshot(spark, replay.data_dir)
    enriched = derived.enriched_table(spark, replay.path("enriched"))
    lookups = (snapshot.device_settings, snapshot.variable_ranges)
    args = (spark, replay.log, *lookups, enriched, replay.options)
    replay.run(lambda: derived.start_enrichment(*args))
    replay.check(enriched.read().drop("event_date"), "stream_enrich_readings")


def test_dew_point(spark, replay):
    sink = derived.dew_point_table(spark, replay.path("dew-points"))
    args = (spark, replay.log, sink, replay.options)
    query = replay.run(lambda: derived.start_dew_point(*args), crash_at=sink)
    replay.check(sink.read().drop("event_date"), "stream_dew_point")
    assert count_evicted_state_rows(query) > 0


def test_range_alerts(spark, replay):
    ranges_df = Snapshot(spark, replay.data_dir).variable_ranges()
    sink = alerts.range_alert_table(spark, replay.path("alerts"))
    state = alerts.alert_state_table(spark, replay.path("state"))
    args = (spark, replay.log, ranges_df, sink, state, replay.options)
    replay.run(lambda: alerts.start_range_alerts(*args), crash_at=sink)
    replay.check(sink.read(), "stream_range_alerts")
    assert state.read().filter("NOT outside AND NOT raised").isEmpty()


def test_alert_stays_raised_when_series_is_absent_from_batch(spark, replay):
    values = [("a", 99), ("a", 99), ("b", 1), ("b", 1), ("a", 1), ("a", 1)]
    records = log_records(
        (at(n), reading_payload(device, at(n), "v", x))
        for n, (device, x) in enumerate(values)
    )
    ranges_df = make_df(spark, [("v", None, 0.0, 10.0)], VARIABLE_RANGE_SCHEMA)
    sink = alerts.range_alert_table(spark, replay.path("alerts"))
    state = alerts.alert_state_table(spark, replay.path("state"))
    args = (spark, replay.log, ranges_df, sink, state, replay.options)
    replay.run(
        lambda: alerts.start_range_alerts(*args),
        arrow_table(records, LOG_RECORD_SCHEMA),
    )
    assert_rows_equal(
        sink.read().select("log_offset", "alert"), [(2, "raised"), (6, "cleared")]
    )


@pytest.mark.parametrize("broadcast_limit", [0, 100_000])
def test_baseline_alerts(spark, replay, configure, broadcast_limit):
    configure(BROADCAST_ROW_LIMIT_CONF, broadcast_limit)
    baselines = alerts.baseline_table(spark, replay.path("baselines"))
    baselines.overwrite(
        alerts.learn_baselines(Snapshot(spark, replay.data_dir).telemetry())
    )
    sink = alerts.baseline_alert_table(spark, replay.path("alerts"))
    args = (spark, replay.log, baselines, sink, replay.options)
    replay.run(lambda: alerts.start_baseline_alerts(*args), crash_at=sink)
    replay.check(sink.read(), "stream_baseline_alerts")


def test_silence_alerts(spark, replay):
    silences = presence.silence_table(spark, replay.path("silences"))
    args = (spark, replay.log, silences, replay.options)
    replay.run(
        lambda: presence.start_silence_alerts(*args), "raw_messages", crash_at=silences
    )
    replay.check(presence.silence_alerts(silences), "stream_silence_alerts")


def test_silence_alert_stays_open_until_device_reports_again(spark, replay):
    silences = presence.silence_table(spark, replay.path("silences"))
    steps = [
        ([(at(0), {"device_id": "a"}), (at(3), None)], []),
        ([(at(3, microseconds=1), None)], [("a", at(0), at(3), None)]),
        ([(at(5), {"device_id": "a"})], [("a", at(0), at(3), at(5))]),
    ]
    for step_index, (messages, expected) in enumerate(steps):
        append_to_log(replay.log, log_records(messages, 10 * step_index))
        await_all(
            presence.start_silence_alerts(spark, replay.log, silences, replay.options)
        )
        assert_rows_equal(presence.silence_alerts(silences), expected)


def test_reporting_partition_is_not_rewritten_on_every_batch(spark, replay):
    silences = presence.silence_table(spark, replay.path("silences"))

    def process_message(device, hour):
        append_to_log(
            replay.log, log_records([(at(hour), {"device_id": device})], int(10 * hour))
        )
        await_all(
            presence.start_silence_alerts(spark, replay.log, silences, replay.options)
        )
        return set(silences.contents([[presence.REPORTING]]).files)

    process_message("quiet", 0)
    assert process_message("busy", 2.5) < process_message("busy", 3.1)
    assert_rows_equal(
        presence.silence_alerts(silences), [("quiet", at(0), at(3), None)]
    )


def test_current_day_batch_skips_old_session_partitions(spark, replay):
    sessions = presence.session_table(spark, replay.path("sessions"))

    def process_batch(*hours):
        messages = [
            (at(h), {"device_id": "a", "timestamp": at(h).isoformat()}) for h in hours
        ]
        append_to_log(replay.log, log_records(messages, hours[0]))
        await_all(presence.start_sessions(spark, replay.log, sessions, replay.options))

    process_batch(0, 100)
    (old_file,) = Path(sessions.path).glob("end_date=2026-01-01/*.parquet")
    old_file.write_bytes(b"corrupted on purpose, so that opening it fails")
    process_batch(101, -400_000)
    today_df = sessions.contents([["2026-01-05"]]).read()
    assert_rows_equal(
        today_df.select("session_start", "session_end"), [(at(100), at(101))]
    )


def test_sessions(spark, replay):
    sessions = presence.session_table(spark, replay.path("sessions"))
    args = (spark, replay.log, sessions, replay.options)
    replay.run(
        lambda: presence.start_sessions(*args), "raw_messages", crash_at=sessions
    )
    replay.check(sessions.read().drop("end_date"), "stream_device_sessions")


def test_late_message_merges_sessions_across_days(spark, replay):
    sessions = presence.session_table(spark, replay.path("sessions"))
    messages = [
        {"device_id": "a", "timestamp": at(h).isoformat(), "v": 1} for h in (22, 28, 25)
    ]
    records = arrow_table(
        log_records((at(days=9), message) for message in messages), LOG_RECORD_SCHEMA
    )
    args = (spark, replay.log, sessions, replay.options)
    replay.run(lambda: presence.start_sessions(*args), records)
    assert_rows_equal(sessions.read().drop("end_date"), [("a", at(22), at(28), 3, 3)])


def test_heavy_senders_have_bounded_error_and_state(spark, replay):
    rng = random.Random(0)
    devices = [f"quiet-{rng.randrange(2500)}" for _ in range(5400)] + ["steady"] * 120
    devices = (
        ["early"] * 120
        + rng.sample(devices, len(devices))
        + ["late"] * 301
        + ["few"] * 59
    )
    payloads = [{"device_id": device} for device in devices] + [{}, None]
    records = arrow_table(
        log_records((at(), payload) for payload in payloads), LOG_RECORD_SCHEMA
    )
    senders = aggregates.sender_table(spark, replay.path("senders"))
    args = (spark, replay.log, senders, replay.options)
    replay.run(lambda: aggregates.start_heavy_senders(*args), records, crash_at=senders)

    actual_rows = collect_sorted_rows(aggregates.heavy_senders(senders))
    exact_counts = Counter(devices)
    assert [row[1:3] for row in actual_rows] == [
        ("early", 6000),
        ("late", 6000),
        ("steady", 6000),
    ]
    assert all(
        abs(estimate - exact_counts[device]) <= 0.005 * 6000
        for _, device, _, estimate in actual_rows
    )
    assert senders.read().count() <= aggregates.MAX_SENDER_COUNTERS + 1


def test_adaptive_models_train_on_all_readings_in_high_volume_tick(spark, replay):
    rng = random.Random(0)
    values = [*range(500), *[10] * 101]
    messages = [
        (at(tick / 4), reading_payload("busy", at(tick / 4), "v", value))
        for tick in range(adaptive.WARM_UP_TICKS + 1)
        for value in rng.sample(values, len(values))
    ]
    models = adaptive.seed_table(spark, replay.path("models"))
    scores = adaptive.score_table(spark, replay.path("scores"))
    replay.run(
        lambda: adaptive.start_adaptive_scoring(
            spark, replay.log, models, scores, replay.options
        ),
        arrow_table(log_records(messages), LOG_RECORD_SCHEMA),
    )

    q1, median, q3 = (float(sorted(values)[rank]) for rank in (150, 300, 450))
    scale = (q3 - q1) / (2 * MAD_PER_SIGMA)
    scored_df = (
        scores.read().dropna(subset="score").select("double_val", "expected", "score")
    )
    assert_rows_equal(
        scored_df,
        [(float(value), median, (value - median) / scale) for value in values],
    )


def test_adaptive_scoring_flags_spikes_tracks_drift_and_is_batch_invariant(
    spark, tmp_path, replay, configure
):
    rng = random.Random(0)

    def sample_baseline(hour):
        return 50 + 3 * math.sin(hour * math.pi / 12) + rng.gauss(0, 0.5)

    signals = {
        "spiking": lambda hour: (
            -999 if hour == 10 else sample_baseline(hour) + 15 * (hour == 30)
        ),
        "drifting": lambda hour: sample_baseline(hour) + hour / 2,
        "moved": lambda hour: sample_baseline(hour) + 40 * (hour >= 20),
        "new": sample_baseline,
    }
    past_hours = [step / 4 for step in range(-5 * 96, 0)]
    history = [
        reading(device, at(h), "v", sample_baseline(h))
        for device in list(signals)[:3]
        for h in past_hours
    ]
    messages = [
        (at(step / 8), reading_payload(device, at(step / 8), "v", signal_fn(step / 8)))
        for step in range(48 * 8)
        for device, signal_fn in signals.items()
    ]
    messages.append((at(48), reading_payload("new", at(5), "v", 0)))
    records = arrow_table(log_records(messages), LOG_RECORD_SCHEMA)

    def prepare_job(harness):
        models = adaptive.seed_table(spark, harness.path("models"))
        scores = adaptive.score_table(spark, harness.path("scores"))
        adaptive.seed_models(lake_rows(spark, history), models)
        args = (spark, harness.log, models, scores, harness.options)
        return scores, lambda: adaptive.start_adaptive_scoring(*args)

    scores, start_job = prepare_job(replay)
    replay.run(start_job, records, crash_at=scores)
    configure(BROADCAST_ROW_LIMIT_CONF, 0)
    single_batch_replay = ReplayHarness(tmp_path / "at-once", replay.data_dir)
    single_batch_scores, start_job = prepare_job(single_batch_replay)
    append_to_log(single_batch_replay.log, records)
    await_all(start_job())
    assert_rows_equal(scores.read(), collect_sorted_rows(single_batch_scores.read()))

    def collect_by_verdict(verdict):
        matching_df = scores.read().filter(F.col("verdict") == verdict)
        return collect_sorted_rows(matching_df.select("device_id", "event_time"))

    level_shift_anomalies = [("moved", at(20 + step / 8)) for step in range(6)]
    assert collect_by_verdict("anomalous") == [
        *level_shift_anomalies,
        ("spiking", at(10)),
        ("spiking", at(30)),
    ]
    assert collect_by_verdict("warming_up") == [
        ("new", at(step / 8)) for step in range(24)
    ]
    assert collect_by_verdict("untimely") == [("new", at(5))]
