"""Scheduled commands that build derived datasets and models from the logs or the lake."""

from argparse import Namespace
from datetime import date, datetime

from pyspark.sql import functions as F

from gaugeflow.cli.commands import (
    Commands,
    add_lake_locations,
    deployment,
    write_or_show,
    session,
)
from gaugeflow.functions.times import DAY, Period, timestamp_literal
from gaugeflow.plans.dashboards import lookups
from gaugeflow.plans.intake import defects
from gaugeflow.plans.models import faults
from gaugeflow.plans.upkeep import rollup
from gaugeflow.sources.quarantine import quarantine_table


def add_commands(commands: Commands) -> None:
    commands.add("dead-letters", keep_dead_letters, "raw", "rejected", "recovered")

    build = commands.add("build-rollup", build_rollup, "rollup")
    refresh = commands.add("refresh-rollup", refresh_rollup, "readings", "rollup")
    refresh.add_argument(
        "--since",
        type=datetime.fromisoformat,
        required=True,
        help="arrival time from which records were not yet in the lake when the rollup was built",
    )
    export = commands.add("export-wide", export_wide, "export")

    train = commands.add("train-faults", train_faults, "labels", "model")
    train.add_argument("--before", type=date.fromisoformat, required=True)
    score = commands.add("score-faults", score_faults, "model")
    score.add_argument("--day", type=date.fromisoformat, required=True)
    score.add_argument("--output", help="new folder for the scores")

    for lake_command in (build, export, train, score):
        add_lake_locations(lake_command)


def keep_dead_letters(arguments: Namespace) -> None:
    """Quarantine invalid raw messages and store readings with recoverable timestamps."""
    raw_df = deployment(arguments).raw_messages()
    defects.quarantine_dead_letters(
        raw_df, quarantine_table(session(), arguments.rejected)
    )
    defects.recover_readings(
        raw_df, defects.recovered_table(session(), arguments.recovered)
    )


def build_rollup(arguments: Namespace) -> None:
    """Aggregate the lake into a daily rollup per series."""
    table = rollup.rollup_table(session(), arguments.rollup)
    rollup.build_rollup(deployment(arguments).telemetry(), table)


def refresh_rollup(arguments: Namespace) -> None:
    """Merge new readings from the log into the rollup."""
    log = deployment(arguments).readings_log()
    table = rollup.rollup_table(session(), arguments.rollup)
    new_records_df = log.read(session()).filter(
        F.col("log_time") >= timestamp_literal(arguments.since)
    )
    rollup.refresh_rollup(new_records_df, table, log.partition())


def export_wide(arguments: Namespace) -> None:
    """Export one row per device and timestamp, with a column for each standard variable."""
    lookups.export_by_day(
        lookups.pivot_readings(deployment(arguments).telemetry()), arguments.export
    )


def train_faults(arguments: Namespace) -> None:
    """Train and save a daily fault classifier using inspection labels."""
    sources = deployment(arguments)
    history_df = sources.telemetry().filter(
        F.col("event_time") < timestamp_literal(arguments.before)
    )
    features_df = faults.build_daily_features(history_df)
    faults.train_fault_model(
        features_df, sources.fault_labels(), arguments.before, arguments.model
    )


def score_faults(arguments: Namespace) -> None:
    """Score every device for a given day using a saved model."""
    lookback_period = Period.of_days(
        arguments.day - faults.BASELINE_DAYS * DAY, arguments.day
    )
    recent_df = (
        deployment(arguments).telemetry().filter(lookback_period.contains("event_time"))
    )
    features_df = faults.build_daily_features(recent_df).filter(
        F.col("event_date") == arguments.day
    )
    write_or_show(faults.score_days(features_df, arguments.model), arguments.output)
