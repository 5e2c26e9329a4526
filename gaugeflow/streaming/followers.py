"""Streaming views: jobs run with default parameters, each storing its tables in one directory."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from gaugeflow.sources.fleet import FleetData
from gaugeflow.streaming import adaptive, aggregates, alerts, derived, presence
from gaugeflow.streaming.control import StreamOptions


class Follower(ABC):
    """A materialized view updated incrementally from one of a fleet's logs."""

    def __init__(self, fleet: FleetData, base_path: str) -> None:
        self.fleet, self.spark = fleet, fleet.spark
        self.result_path = f"{base_path}/result"
        self.state_path = f"{base_path}/state"
        self.set_aside_path = f"{base_path}/set-aside"

    @abstractmethod
    def start(self, options: StreamOptions) -> list[StreamingQuery]:
        """Start the job, or resume it from its checkpoint."""

    def result(self) -> DataFrame:
        """Return the job's output so far."""
        return self.spark.read.parquet(self.result_path)


class HourlyTrend(Follower):
    def start(self, options: StreamOptions) -> list[StreamingQuery]:
        log = self.fleet.readings_log()
        sink = aggregates.trend_table(self.spark, self.result_path)
        return [aggregates.start_hourly_trend(self.spark, log, sink, options)]

    def result(self) -> DataFrame:
        return aggregates.hourly_trend(
            aggregates.trend_table(self.spark, self.result_path)
        )


class SlidingWindows(Follower):
    def start(self, options: StreamOptions) -> list[StreamingQuery]:
        log = self.fleet.readings_log()
        paths = (self.result_path, self.set_aside_path)
        return list(aggregates.start_sliding_windows(self.spark, log, *paths, options))


class LatestState(Follower):
    def start(self, options: StreamOptions) -> list[StreamingQuery]:
        log = self.fleet.readings_log()
        sink = aggregates.latest_table(self.spark, self.result_path)
        return [aggregates.start_latest_state(self.spark, log, sink, options)]

    def result(self) -> DataFrame:
        return aggregates.latest_state(
            aggregates.latest_table(self.spark, self.result_path)
        )


class HeavySenders(Follower):
    def start(self, options: StreamOptions) -> list[StreamingQuery]:
        log = self.fleet.readings_log()
        sink = aggregates.sender_table(self.spark, self.result_path)
        return [aggregates.start_heavy_senders(self.spark, log, sink, options)]

    def result(self) -> DataFrame:
        return aggregates.heavy_senders(
            aggregates.sender_table(self.spark, self.result_path)
        )


class DistinctReadings(Follower):
    def start(self, options: StreamOptions) -> list[StreamingQuery]:
        log = self.fleet.readings_log()
        sink = derived.distinct_table(self.spark, self.result_path)
        return [derived.start_deduplication(self.spark, log, sink, options)]

    def result(self) -> DataFrame:
        return derived.distinct_table(self.spark, self.result_path).read()


class EnrichedReadings(Follower):
    def start(self, options: StreamOptions) -> list[StreamingQuery]:
        log = self.fleet.readings_log()
        lookup_loaders = (self.fleet.device_settings, self.fleet.variable_ranges)
        sink = derived.enriched_table(self.spark, self.result_path)
        return [
            derived.start_enrichment(self.spark, log, *lookup_loaders, sink, options)
        ]

    def result(self) -> DataFrame:
        return (
            derived.enriched_table(self.spark, self.result_path)
            .read()
            .drop("event_date")
        )


class DewPoints(Follower):
    def start(self, options: StreamOptions) -> list[StreamingQuery]:
        sink = derived.dew_point_table(self.spark, self.result_path)
        return [
            derived.start_dew_point(
                self.spark, self.fleet.readings_log(), sink, options
            )
        ]

    def result(self) -> DataFrame:
        return (
            derived.dew_point_table(self.spark, self.result_path)
            .read()
            .drop("event_date")
        )


class RangeAlerts(Follower):
    def start(self, options: StreamOptions) -> list[StreamingQuery]:
        log = self.fleet.readings_log()
        ranges_df = self.fleet.variable_ranges()
        sink = alerts.range_alert_table(self.spark, self.result_path)
        state = alerts.alert_state_table(self.spark, self.state_path)
        return [
            alerts.start_range_alerts(self.spark, log, ranges_df, sink, state, options)
        ]

    def result(self) -> DataFrame:
        return alerts.range_alert_table(self.spark, self.result_path).read()


class BaselineAlerts(Follower):
    """Baseline alerts. Baselines are computed from the lake and stored before the first run."""

    def start(self, options: StreamOptions) -> list[StreamingQuery]:
        baselines = alerts.baseline_table(self.spark, self.state_path)
        if not baselines.contents():
            baselines.overwrite(alerts.learn_baselines(self.fleet.telemetry()))
        log = self.fleet.readings_log()
        sink = alerts.baseline_alert_table(self.spark, self.result_path)
        return [alerts.start_baseline_alerts(self.spark, log, baselines, sink, options)]

    def result(self) -> DataFrame:
        return alerts.baseline_alert_table(self.spark, self.result_path).read()


class AdaptiveScores(Follower):
    """Adaptive scores. Models are seeded from the lake before the first run."""

    def start(self, options: StreamOptions) -> list[StreamingQuery]:
        seeds = adaptive.seed_table(self.spark, self.state_path)
        if not seeds.contents():
            adaptive.seed_models(self.fleet.telemetry(), seeds)
        log = self.fleet.readings_log()
        sink = adaptive.score_table(self.spark, self.result_path)
        return [adaptive.start_adaptive_scoring(self.spark, log, seeds, sink, options)]

    def result(self) -> DataFrame:
        return (
            adaptive.score_table(self.spark, self.result_path).read().drop("log_date")
        )


class SilenceAlerts(Follower):
    def start(self, options: StreamOptions) -> list[StreamingQuery]:
        sink = presence.silence_table(self.spark, self.result_path)
        return [
            presence.start_silence_alerts(
                self.spark, self.fleet.raw_log(), sink, options
            )
        ]

    def result(self) -> DataFrame:
        return presence.silence_alerts(
            presence.silence_table(self.spark, self.result_path)
        )


class Sessions(Follower):
    def start(self, options: StreamOptions) -> list[StreamingQuery]:
        sink = presence.session_table(self.spark, self.result_path)
        return [
            presence.start_sessions(self.spark, self.fleet.raw_log(), sink, options)
        ]

    def result(self) -> DataFrame:
        return (
            presence.session_table(self.spark, self.result_path).read().drop("end_date")
        )


# Streaming views, keyed by the name used to start them from the CLI and query them in SQL.
STREAMING_VIEWS: dict[str, type[Follower]] = {
    "hourly_trend": HourlyTrend,
    "sliding_windows": SlidingWindows,
    "latest_state": LatestState,
    "heavy_senders": HeavySenders,
    "distinct_readings": DistinctReadings,
    "enriched_readings": EnrichedReadings,
    "dew_points": DewPoints,
    "range_alerts": RangeAlerts,
    "baseline_alerts": BaselineAlerts,
    "adaptive_scores": AdaptiveScores,
    "silence_alerts": SilenceAlerts,
    "sessions": Sessions,
}
