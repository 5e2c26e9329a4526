"""Test the distributed operators against local brute-force implementations."""

import itertools
import math
import random
from datetime import timedelta
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from gaugeflow.functions.times import HOUR, build_date_filter
from gaugeflow.operators.as_of import as_of_join
from gaugeflow.operators.components import connected_components
from gaugeflow.operators.neighbours import nearest_neighbours
from gaugeflow.operators.quantiles import (
    exact_quantiles,
    interpolated,
    median_and_mad,
    nearest_rank,
    with_median_and_mad,
)
from gaugeflow.operators.ranking import add_group_row_numbers, repeat_rows
from gaugeflow.operators.robust_lines import fit_huber_lines
from gaugeflow.operators.runs import find_runs
from gaugeflow.operators.sizing import join_lookup
from gaugeflow.operators.timeline import (
    next_non_null,
    preceding_max,
    with_window_lookups,
    previous_non_null,
)
from gaugeflow.operators.trailing import with_trailing_stats
from gaugeflow.settings import (
    BROADCAST_ROW_LIMIT_CONF,
    GROUP_ROW_LIMIT_CONF,
    SLICE_SECONDS_CONF,
    get_slice_length,
)
from tests.support import assert_rows_equal, at, make_df, collect_sorted_rows

TIME_SERIES_SCHEMA = "key string, event_time timestamp, value double"
VECTOR_SCHEMA = "id bigint, owner string, vector array<double>"


def generate_time_series(values, seed=0):
    """Generate series by key: dense, sparse (with empty slices), epoch-spanning and single-row."""
    rng = random.Random(seed)
    series_specs = {
        "dense": (0, 300, 400),
        "sparse": (0, 25, 2000),
        "old": (-20455, 40, 200),
        "one": (0, 1, 9),
    }
    return {
        key: [
            (at(days=day, minutes=15 * step), rng.choice(values))
            for step in sorted(rng.sample(range(num_steps), count))
        ]
        for key, (day, count, num_steps) in series_specs.items()
    }


def flat(rows_by_key):
    return [(key, *row) for key, rows in rows_by_key.items() for row in rows]


def test_window_lookups_span_slices_and_skip_nulls(spark):
    rows_by_key = generate_time_series([None] * 12 + [1.0, 2.0, 3.0, 4.0])
    expected = []
    for key, rows in rows_by_key.items():
        for i, row in enumerate(rows):
            preceding = [value for _, value in rows[:i] if value is not None]
            following = [value for _, value in rows[i + 1 :] if value is not None]
            nearest = (preceding or [None])[-1], (following or [None])[0]
            expected.append((key, *row, *nearest, max(preceding, default=None)))
    lookups = {
        "a": previous_non_null("value"),
        "b": next_non_null("value"),
        "c": preceding_max("value"),
    }
    assert_rows_equal(
        with_window_lookups(
            make_df(spark, flat(rows_by_key), TIME_SERIES_SCHEMA), ["key"], **lookups
        ),
        expected,
    )


@pytest.mark.parametrize(
    "max_pause, min_rows", [(None, 1), (HOUR, 1), (None, 3), (9 * HOUR, 2)]
)
def test_runs_are_merged_across_slices(spark, max_pause, min_rows):
    rows_by_key = generate_time_series([1.0] * 4 + [2.0]) | {
        "constant": [(at(hour), 5.0) for hour in range(60)]
    }
    expected = []
    for key, rows in rows_by_key.items():
        runs = [[rows[0]]]
        for (prev_time, prev_value), row in itertools.pairwise(rows):
            if row[1] != prev_value or row[0] - prev_time > (
                max_pause or timedelta.max
            ):
                runs.append([])
            runs[-1].append(row)
        expected += [
            (
                key,
                run[0][1],
                run[0][0],
                run[-1][0],
                len(run),
                run is runs[-1],
                run[0][1] * len(run),
            )
            for run in runs
            if len(run) >= min_rows
        ]
    rows = make_df(spark, flat(rows_by_key), TIME_SERIES_SCHEMA)
    limits = {"max_pause": max_pause, "min_rows": min_rows}
    assert_rows_equal(
        find_runs(rows, ["key"], "value", **limits, total=(F.sum, "value")), expected
    )


def test_slice_length_decreases_with_parallelism():
    def make_spark_stub(cores):
        return SimpleNamespace(
            sparkContext=SimpleNamespace(defaultParallelism=cores), conf={}
        )

    assert (
        get_slice_length(make_spark_stub(8)),
        get_slice_length(make_spark_stub(8000)),
    ) == (6 * HOUR, timedelta(seconds=75))


@pytest.mark.parametrize("slice_seconds", [21_600, 1800, 2000])
def test_trailing_window_excludes_start_and_includes_end(
    spark, configure, slice_seconds
):
    configure(SLICE_SECONDS_CONF, slice_seconds)
    rows = flat(generate_time_series([1.0, 2.5, -4.0, 1e6])) + flat(
        generate_time_series([None], seed=1)
    )
    expected = []
    for key, time, value in rows:
        key_points = [(t, v) for k, t, v in rows if k == key and v is not None]
        window_values = [v for t, v in key_points if time - 2 * HOUR < t <= time]
        stats = (
            (
                sum(window_values) / len(window_values),
                min(window_values),
                max(window_values),
            )
            if window_values
            else (None,) * 3
        )
        expected.append((key, time, value, len(window_values), *stats))
    assert_rows_equal(
        with_trailing_stats(
            make_df(spark, rows, TIME_SERIES_SCHEMA), ["key"], 2 * HOUR
        ),
        expected,
    )


@pytest.mark.parametrize("slice_seconds", [21_600, 2000])
def test_trailing_window_preserves_duplicates_nulls_and_extra_columns(
    spark, configure, slice_seconds
):
    configure(SLICE_SECONDS_CONF, slice_seconds)
    before_epoch = at(days=-20455, microseconds=1)
    expected = [
        ("a", at(1), 1.0, "first", 2, 2.0, 1.0, 3.0),
        ("a", at(1), 3.0, "repeat", 2, 2.0, 1.0, 3.0),
        ("a", at(3, microseconds=-1), None, "probe", 2, 2.0, 1.0, 3.0),
        ("a", at(3), 8.0, None, 1, 8.0, 8.0, 8.0),
        ("a", None, 7.0, "no time", 1, 7.0, 7.0, 7.0),
        (None, before_epoch, 5.0, "no key", 1, 5.0, 5.0, 5.0),
    ]
    df = make_df(
        spark, [row[:4] for row in expected], f"{TIME_SERIES_SCHEMA}, note string"
    )
    assert_rows_equal(with_trailing_stats(df, ["key"], 2 * HOUR), expected)
    assert_rows_equal(with_trailing_stats(df.limit(0), ["key"], 2 * HOUR), [])


@pytest.mark.parametrize("broadcast_limit", [0, 1000])
def test_as_of_join_selects_version_effective_at_event_time(
    spark, configure, broadcast_limit
):
    configure(BROADCAST_ROW_LIMIT_CONF, broadcast_limit)
    rows = flat(generate_time_series([1.0])) * 2 + [("unknown", at(), 1.0)]
    rng = random.Random(2)
    version_starts = [row[:2] for row in rng.sample(rows[:-1], 20)] * 2
    history = [
        (*start, n, rng.choice(["x", "y", None]))
        for n, start in enumerate(version_starts)
    ]
    expected = [
        (
            *row,
            max(
                (h for h in history if h[0] == row[0] and h[1] <= row[1]),
                default=[None],
            )[-1],
        )
        for row in rows
    ]
    versions_df = make_df(
        spark, history, "key string, since timestamp, saved int, name string"
    )
    facts_df = make_df(spark, rows, TIME_SERIES_SCHEMA)
    joined_df = as_of_join(
        facts_df, versions_df, ["key"], "event_time", "since", "saved", ["name"]
    )
    assert_rows_equal(joined_df, expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_join_distributes_hot_key_and_matches_unsalted_join(
    spark, configure, how
):
    configure(BROADCAST_ROW_LIMIT_CONF, 0)
    configure(GROUP_ROW_LIMIT_CONF, 10)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", False)
    df = make_df(spark, flat(generate_time_series([1.0])), TIME_SERIES_SCHEMA)
    lookup_df = make_df(
        spark, [("dense", 1), ("dense", 2), ("one", 3), ("x", 4)], "key string, n int"
    )
    joined_df = join_lookup(df, lookup_df, ["key"], "event_time", how)
    assert_rows_equal(joined_df, collect_sorted_rows(df.join(lookup_df, "key", how)))
    key_partitions_df = joined_df.select("key", F.spark_partition_id()).distinct()
    assert key_partitions_df.count() > joined_df.select("key").distinct().count()


@pytest.mark.parametrize("group_limit", [2, 100_000])
def test_quantiles_are_exact_for_groups_of_any_size(spark, configure, group_limit):
    configure(GROUP_ROW_LIMIT_CONF, group_limit)
    rng = np.random.default_rng(0)
    groups = {
        "narrow with far outliers": [*(1000 + rng.random(500) / 1e3), -1e12, 1e9],
        "mostly copies": [7.0] * 400 + list(rng.normal(size=101)),
        "adjacent doubles": [0.0, 5e-324, 1e-323, 0.0],
        "two": [1.0, 4.0],
        "one": [3.0],
    }
    pairs = [(key, float(value)) for key, values in groups.items() for value in values]
    df = make_df(spark, pairs, "key string, value double")

    assert_rows_equal(
        exact_quantiles(
            df, ["key"], "value", low=interpolated(5), high=nearest_rank(95)
        ),
        [
            (
                key,
                len(v),
                np.percentile(v, 5),
                sorted(v)[math.ceil(95 * len(v) / 100) - 1],
            )
            for key, v in groups.items()
        ],
    )
    expected_stats = {
        k: (len(v), np.median(v), np.median(abs(v - np.median(v))))
        for k, v in groups.items()
    }
    assert_rows_equal(
        median_and_mad(df, ["key"], "value"),
        [(key, *expected_stats[key]) for key in groups],
    )
    assert_rows_equal(
        with_median_and_mad(df, ["key"], "value"),
        [(*p, *expected_stats[p[0]]) for p in pairs],
    )


def test_repeated_rows_get_distinct_row_numbers_per_group(spark):
    repeat_counts = [("many", 25_001), ("one", 1), ("none", 0), ("owed", -2)]
    counts_df = make_df(spark, repeat_counts, "key string, n int")
    repeated_df = repeat_rows(counts_df, "n").withColumn(
        "id", F.monotonically_increasing_id()
    )
    numbered_df = add_group_row_numbers(repeated_df, "key", ["id"], "number")
    summary_df = numbered_df.groupBy("key").agg(
        F.count("*"), F.count_distinct("number"), F.max("number")
    )
    assert_rows_equal(summary_df, [("many", 25_001, 25_001, 25_001), ("one", 1, 1, 1)])


def test_connected_components_handle_long_chains(spark):
    nodes = random.Random(0).sample(range(100), 100)
    chain = nodes[:60]
    cycle = nodes[60:99]
    isolated_node = nodes[99]
    edges = [
        *itertools.pairwise(chain),
        *itertools.pairwise(cycle + cycle[:1]),
        (isolated_node, isolated_node),
    ]
    result_df = connected_components(make_df(spark, edges, "a int, b int"), "a", "b")
    assert_rows_equal(
        result_df,
        [
            (n, min(component))
            for component in (chain, cycle)
            for n in component
            if n != min(component)
        ],
    )


def test_neighbours_are_exact_across_cells_and_with_duplicate_vectors(spark):
    rng = np.random.default_rng(0)
    vectors = np.vstack([rng.normal(size=(400, 4)), np.ones((200, 4)), [[1e3] * 4]])
    owners = np.where(vectors[:, 0] < -0.3, 0, rng.integers(1, 50, len(vectors)))
    rows = [(n, str(owners[n]), vector.tolist()) for n, vector in enumerate(vectors)]
    df = make_df(spark, rows, VECTOR_SCHEMA)
    result = nearest_neighbours(df, 3, cell_size=20).toArrow()

    distances = np.linalg.norm(vectors[:, None] - vectors, axis=2)
    distances[owners[:, None] == owners] = np.inf
    sorted_distances = np.sort(distances, axis=1)
    expected = [
        (n, sorted_distances[n, rank], rank + 1)
        for n in range(len(rows))
        for rank in range(3)
    ]
    assert_rows_equal(result.select(["id", "distance", "match_rank"]), expected)
    pair_distances = {
        (a, b): distance for a, b, distance, _ in collect_sorted_rows(result)
    }
    assert len(pair_distances) == len(expected)
    assert all(
        distance == pytest.approx(distances[pair])
        for pair, distance in pair_distances.items()
    )


def test_neighbours_include_all_candidates_when_fewer_than_k(spark):
    rows = [(1, "a", [0.0]), (2, "a", [1.0]), (3, "b", [5.0])]
    result_df = nearest_neighbours(make_df(spark, rows, VECTOR_SCHEMA), 3)
    assert_rows_equal(
        result_df, [(1, 3, 5.0, 1), (2, 3, 4.0, 1), (3, 2, 4.0, 1), (3, 1, 5.0, 2)]
    )


def huber_loss(x, y, intercept, slope):
    residual = np.abs(y - intercept - slope * x)
    return np.where(residual <= 1, residual**2 / 2, residual - 0.5).sum()


def minimize_convex(objective, low=-100.0, high=100.0):
    for _ in range(60):
        left = low + (high - low) / 3
        right = high - (high - low) / 3
        low, high = (low, right) if objective(left) < objective(right) else (left, high)
    return objective(low)


@pytest.mark.parametrize("group_limit", [100, 100_000])
def test_huber_regression_minimizes_loss(spark, configure, group_limit):
    configure(GROUP_ROW_LIMIT_CONF, group_limit)
    rng = np.random.default_rng(0)
    x = np.linspace(0, 10, 200)
    drifting = np.where(
        rng.random(200) < 0.05, -999, 22 + 0.3 * x + rng.normal(0, 0.5, 200)
    )
    groups = {
        "drifting": (x, drifting),
        "flat": (x, np.full(200, 21.0)),
        "scattered": (x[::5], rng.normal(0, 40, 40)),
    }
    rows = [
        (key, float(a), float(b))
        for key, points in groups.items()
        for a, b in zip(*points)
    ]
    df = make_df(spark, [*rows, ("short", 0.0, 1.0)], "key string, x double, y double")

    fits = collect_sorted_rows(fit_huber_lines(df, ["key"], "x", "y", min_points=20))
    assert [fit[:2] for fit in fits] == [
        ("drifting", 200),
        ("flat", 200),
        ("scattered", 40),
    ]
    for key, _, intercept, slope, loss in fits:
        points = groups[key]
        min_loss = minimize_convex(
            lambda b: minimize_convex(lambda a: huber_loss(*points, a, b))
        )
        assert loss == pytest.approx(huber_loss(*points, intercept, slope))
        assert loss == pytest.approx(min_loss, rel=1e-6, abs=1e-6)


@pytest.mark.parametrize("days", [[], [0, 1, 2, 5], range(0, 100, 2)])
def test_date_filter_selects_exactly_the_given_dates(spark, days):
    dates_df = make_df(
        spark, [[None], *([at(3, days=day)] for day in days)], "event_time timestamp"
    )
    times = [
        at(days=day, microseconds=offset) for day in range(101) for offset in (0, -1)
    ]
    filtered_df = make_df(
        spark, [[time] for time in times], "event_time timestamp"
    ).filter(build_date_filter(dates_df))
    assert_rows_equal(
        filtered_df, [[time] for time in times if (time - at()).days in days]
    )
