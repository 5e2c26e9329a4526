"""Test models against brute force where the result is exact, and on held-out data otherwise."""

import itertools
import random
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from gaugeflow.plans.models import comoving, load_profiles, log_patterns, queries
from gaugeflow.readings import NOMINAL_RANGES
from gaugeflow.sources.snapshot import DEVICE_SETTING_SCHEMA
from tests.support import (
    assert_rows_equal,
    at,
    make_df,
    lake_rows,
    load_reference_points,
    reading,
    collect_sorted_rows,
    run_sql,
    to_pandas,
)

START_TIMESTAMP = pd.Timestamp(at())


def block_means(data_dir, *keys):
    power = load_reference_points(data_dir).query(
        "variable_id == 'power' and value > 0"
    )
    power = power.assign(
        event_date=power.event_time.dt.date, block=power.event_time.dt.hour // 3
    )
    return power.pivot_table("value", list(keys), "block").dropna()


def pivot_by_variable(data_dir):
    points = load_reference_points(data_dir)
    sensor_points = points[points.variable_id.isin(NOMINAL_RANGES)]
    return sensor_points.pivot(
        index=["device_id", "event_time"], columns="variable_id", values="value"
    )


def write_modified_snapshot(data_dir, output_dir: Path, **sql_overrides):
    tables = {
        "telemetry": "FROM telemetry",
        "fault_labels": "FROM fault_labels",
        **sql_overrides,
    }
    for name, statement in tables.items():
        pq.write_table(run_sql(statement, data_dir), output_dir / f"{name}.parquet")
    return str(output_dir)


def test_similar_day_search_returns_exact_nearest_neighbours(spark, data_dir):
    profiles = block_means(data_dir, "device_id", "event_date")
    expected = []
    for device_day, profile in profiles.iterrows():
        nearest = np.sqrt(
            ((profiles.drop(device_day[0]) - profile) ** 2).sum(axis=1)
        ).nsmallest(3)
        expected += [
            (*device_day, rank, *neighbour, d)
            for rank, (neighbour, d) in enumerate(nearest.items(), 1)
        ]
    assert_rows_equal(queries.similar_day_search(spark, data_dir), expected)


def test_cluster_inertia_is_close_to_best_kmeans_restart(spark, data_dir):
    means = block_means(data_dir, "device_id")
    profiles = means.div(means.mean(axis=1), axis=0)
    clusters = to_pandas(queries.load_profile_clusters(spark, data_dir)).set_index(
        "device_id"
    )
    clusters = clusters.loc[profiles.index]

    centroids = profiles.groupby(clusters.cluster_id).transform("mean")
    assert np.allclose(clusters.distance, np.linalg.norm(profiles - centroids, axis=1))
    assert list(clusters.cluster_id.unique()) == [0, 1, 2, 3]
    assert clusters.cluster_size.equals(
        clusters.groupby("cluster_id").distance.transform("size")
    )

    def compute_kmeans_inertia(points, centroids):
        for _ in range(15):
            squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            labels = squared_distances.argmin(axis=1)
            centroids = np.array(
                [points[labels == n].mean(axis=0) for n in np.unique(labels)]
            )
        return squared_distances.min(axis=1).sum()

    best_inertia = min(
        compute_kmeans_inertia(
            profiles.values, profiles.sample(4, random_state=n).values
        )
        for n in range(500)
    )
    assert (clusters.distance**2).sum() <= 1.25 * best_inertia


def test_scaled_profiles_share_cluster_with_few_distinct_profiles(spark):
    curves = {"a": [1] * 8, "b": [1, 3] * 4, "c": [64] * 8, "gap": [1] * 7 + [0]}
    rows = [
        reading(d, at(3 * n), "power", w)
        for d in curves
        for n, w in enumerate(curves[d])
    ]
    clusters_df = load_profiles.cluster_load_profiles(lake_rows(spark, rows))
    assert_rows_equal(
        clusters_df, [("a", 0, 2, 0.0), ("b", 1, 1, 0.0), ("c", 0, 2, 0.0)]
    )


def test_load_profiles_handle_extreme_double_values(spark):
    levels = {"huge": 1.7e308, "tiny": 5e-324, "usual": 500}
    rows = [
        reading(d, at(hour), "power", levels[d]) for d in levels for hour in range(24)
    ]
    clusters_df = load_profiles.cluster_load_profiles(lake_rows(spark, rows))
    assert_rows_equal(clusters_df, [(device, 0, 3, 0.0) for device in levels])


def test_correlated_groups_are_transitive_across_blocks(spark):
    def make_sine_wave(phase):
        return [1000 + 10 * np.sin(bucket * np.pi / 8 + phase) for bucket in range(32)]

    chain = random.Random(0).sample([f"chain-{n:02d}" for n in range(12)], 12)
    series = {device: make_sine_wave(0.25 * i) for i, device in enumerate(chain)}
    series |= {
        "flat": [1000.1] * 32,
        "flat too": [1000.1] * 32,
        "brief": make_sine_wave(0)[:23],
    }
    series |= {
        "opposite": make_sine_wave(4.5),
        "elsewhere": make_sine_wave(0),
        "nowhere": make_sine_wave(0),
    }
    sites = dict.fromkeys(series, 1) | {"elsewhere": 2, "nowhere": None}

    rows = [(d, at(3 * n), float(v)) for d in series for n, v in enumerate(series[d])]
    settings = [
        (n, d, at(), site, None, None, True)
        for n, (d, site) in enumerate(sites.items())
    ]
    groups_df = comoving.find_correlated_groups(
        make_df(spark, rows, "device_id string, event_time timestamp, value double"),
        make_df(spark, settings, DEVICE_SETTING_SCHEMA),
        block_size=3,
    )
    singletons = [
        (d, site, d, 1) for d, site in sites.items() if site and d not in chain
    ]
    assert_rows_equal(
        groups_df, [(device, 1, "chain-00", 12) for device in chain] + singletons
    )


def test_fault_model_ranks_held_out_days_without_label_leakage(
    spark, data_dir, tmp_path
):
    predictions = queries.fault_day_classifier(spark, data_dir).toArrow()
    days_sql = """SELECT DISTINCT device_id, event_time::DATE FROM telemetry WHERE device_id IS NOT NULL
              AND event_time::DATE BETWEEN '2025-12-31' AND '2026-01-02'"""
    assert_rows_equal(
        predictions.select(["device_id", "event_date"]),
        collect_sorted_rows(run_sql(days_sql, data_dir)),
    )

    labels_sql = """SELECT device_id, label_date AS event_date, arg_max(faulty, label_id) AS faulty
                FROM fault_labels WHERE faulty IS NOT NULL GROUP BY ALL"""
    labelled = predictions.to_pandas().merge(run_sql(labels_sql, data_dir).to_pandas())
    positive_scores, negative_scores = (
        labelled.fault_probability[labelled.faulty == label] for label in (True, False)
    )
    assert (
        np.mean([a > b for a, b in itertools.product(positive_scores, negative_scores)])
        >= 0.8
    )

    flip_held_out_labels_expr = "faulty = (label_date < '2025-12-31')"
    modified_dir = write_modified_snapshot(
        data_dir,
        tmp_path,
        telemetry="FROM telemetry WHERE event_time < '2026-01-02'",
        fault_labels=f"SELECT * REPLACE ({flip_held_out_labels_expr} AS faulty) FROM fault_labels",
    )
    expected = [
        row
        for row in collect_sorted_rows(predictions)
        if row[1] <= START_TIMESTAMP.date()
    ]
    assert_rows_equal(queries.fault_day_classifier(spark, modified_dir), expected)


def test_forecast_halves_baseline_mae_without_data_leakage(spark, data_dir, tmp_path):
    forecast_df = queries.power_day_ahead_forecast(spark, data_dir)
    forecast = to_pandas(forecast_df)
    assert (
        set(forecast.groupby("device_id").size()) == {24}
        and (forecast.forecast_watts >= 0).all()
    )
    mae = forecast.filter(like="watts").sub(forecast.actual_watts, axis=0).abs().mean()
    assert mae.forecast_watts <= mae.baseline_watts / 2

    power = load_reference_points(data_dir).query(
        "variable_id == 'power' and value > 0"
    )
    hourly_means = power.groupby(
        ["device_id", power.event_time.dt.floor("h")]
    ).value.mean()
    history = hourly_means[hourly_means.index.get_level_values(1) < at(days=1)].groupby(
        "device_id"
    )
    baselines = history.mean()[history.size() >= 48]
    assert_rows_equal(
        forecast_df.select("device_id", "baseline_watts").distinct(), baselines.items()
    )
    actual = forecast.set_index(["device_id", "hour_start"]).actual_watts
    assert np.allclose(actual, hourly_means.reindex(actual.index), equal_nan=True)

    history_sql = "FROM telemetry WHERE event_time < '2026-01-02'"
    modified_dir = write_modified_snapshot(data_dir, tmp_path, telemetry=history_sql)
    rerun_df = queries.power_day_ahead_forecast(spark, modified_dir)
    assert_rows_equal(
        rerun_df.drop("actual_watts"),
        collect_sorted_rows(forecast_df.drop("actual_watts")),
    )


def test_virtual_sensor_halves_baseline_rmse_without_target_leakage(
    spark, data_dir, tmp_path
):
    pivoted = pivot_by_variable(data_dir)
    in_range = pivoted.apply(
        lambda values: values.between(*NOMINAL_RANGES[values.name])
    )
    has_valid_features = in_range.temperature & in_range.humidity & in_range.power
    is_held_out = pivoted.index.get_level_values("event_time") >= START_TIMESTAMP
    training_mean = pivoted.co2[has_valid_features & in_range.co2 & ~is_held_out].mean()

    estimates_df = queries.co2_virtual_sensor(spark, data_dir)
    estimates = to_pandas(estimates_df)
    assert (
        len(estimates) == (has_valid_features & is_held_out).sum()
        and np.isfinite(estimates.estimated_co2).all()
    )
    mse = ((estimates.estimated_co2 - estimates.actual_co2) ** 2).mean()
    assert mse <= ((training_mean - estimates.actual_co2) ** 2).mean() / 4

    drop_held_out_co2_sql = (
        "FROM telemetry WHERE variable_id <> 'co2' OR event_time < '2026-01-01'"
    )
    modified_dir = write_modified_snapshot(
        data_dir, tmp_path, telemetry=drop_held_out_co2_sql
    )
    rerun_df = queries.co2_virtual_sensor(spark, modified_dir)
    assert_rows_equal(
        rerun_df.drop("actual_co2"),
        collect_sorted_rows(estimates_df.drop("actual_co2")),
    )


def test_anomaly_scores_are_squared_mahalanobis_distances(spark, data_dir):
    low, high = np.array(list(NOMINAL_RANGES.values())).T
    scaled = (pivot_by_variable(data_dir)[list(NOMINAL_RANGES)].dropna() - low) / (
        high - low
    )
    expected = []
    for _, samples in scaled.groupby("device_id"):
        is_held_out = samples.index.get_level_values("event_time") >= START_TIMESTAMP
        training = samples[~is_held_out & ((samples >= 0) & (samples <= 1)).all(axis=1)]
        if len(training) >= 30:
            deviations = samples[is_held_out] - training.mean()
            weighted_deviations = np.linalg.solve(
                training.cov() + 1e-6 * np.eye(5), deviations.T
            ).T
            scores = (deviations * weighted_deviations).sum(axis=1)
            expected += [
                (*key, len(training), s, s > 20.515) for key, s in scores.items()
            ]
    assert_rows_equal(queries.multivariate_anomaly_scores(spark, data_dir), expected)


def test_log_patterns_keep_vocabulary_and_generalize_parameters(spark):
    # The log lines and user names are synthetic.
    users = ["ann", "bo", "cy", "dee", "eli", "flo"]
    messages = [f"login by {user} failed" for user in users]
    messages += [
        "Fan OK  E101\nfan stalled E102",
        "fan ok E7",
        "fan ok E8\n" * 3,
        "fan stalled E9",
    ]
    rows = [reading(f"d{n % 2}", at(), "log", text) for n, text in enumerate(messages)]
    rows.append(reading(None, at(days=2), "log", "kernel panic at 0xDEAD"))
    rows += [
        reading("d0", at(days=2), "log", text)
        for text in ["KERNEL_PANIC", "风扇已经停止"]
    ]
    rows += [
        reading("d0", at(), "other", value)
        for value in ["running", '{"a":"b c"}', 5, None]
    ]

    patterns_df = log_patterns.discover_patterns(
        lake_rows(spark, rows), new_since=at(days=1)
    )
    assert_rows_equal(
        patterns_df.select("pattern", "occurrences", "devices", "is_new", "is_rare"),
        [
            ("login by <*> failed", 6, 2, False, False),
            ("fan ok e<n>", 5, 2, False, False),
            ("fan stalled e<n>", 2, 2, False, False),
            ("kernel panic at <n>", 1, 0, True, True),
            ("kernel_panic", 1, 1, True, True),
            ("风扇已经停止", 1, 1, True, True),
        ],
    )
    assert sum(
        row[0] for row in collect_sorted_rows(patterns_df.select("share"))
    ) == pytest.approx(1)


def test_log_patterns_flag_new_tokens_but_not_new_combinations(spark):
    # The log lines are synthetic.
    parts, events = (
        [f"{kind}-{letter}" for letter in "ghijklmnopq"] for kind in ("part", "event")
    )
    frequent_line = "part-g event-g, check soon"
    new_combination = "part-q event-q, check soon"
    lines = [f"{part} {event}, check soon" for part in parts for event in events]
    baseline_log = "\n".join(
        [line for line in lines if line != new_combination] + [frequent_line] * 999
    )
    recent_log = f"{new_combination}\npart-h exploded, check soon"
    rows = [
        reading("a", at(), "log", baseline_log),
        reading("a", at(days=2), "log", recent_log),
    ]

    patterns_df = log_patterns.discover_patterns(
        lake_rows(spark, rows), new_since=at(days=1)
    )
    assert_rows_equal(
        patterns_df.select(
            "pattern", "occurrences", "variants", "new_variants", "is_new", "is_rare"
        ),
        [
            (frequent_line, 1000, 1, 0, False, False),
            ("<*> <*>, check soon", 120, 120, 1, False, False),
            ("<*> exploded, check soon", 1, 1, 1, True, True),
        ],
    )
