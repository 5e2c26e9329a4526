"""Test time series jobs that have no plain SQL equivalent against brute-force implementations."""

import numpy as np
import pytest

from gaugeflow.functions.times import MINUTE, Period
from gaugeflow.plans.health.drift import fit_drift_slopes
from gaugeflow.plans.series import queries
from gaugeflow.plans.series.intervals import resample
from gaugeflow.plans.series.smoothing import smooth_exponentially
from gaugeflow.settings import GROUP_ROW_LIMIT_CONF, SLICE_SECONDS_CONF
from tests.support import (
    INF,
    NAN,
    assert_rows_equal,
    at,
    lake_rows,
    load_reference_points,
    reading,
    collect_sorted_rows,
)


@pytest.fixture(params=["data_dir", "awkward_dir"])
def any_snapshot(request):
    return request.getfixturevalue(request.param)


def test_seasonal_decomposition_matches_median_polish(spark, any_snapshot):
    power = load_reference_points(any_snapshot).query(
        "variable_id == 'power' and value > 0"
    )
    group_keys = ["device_id", power.event_time.dt.date, power.event_time.dt.hour // 3]
    observed = power.groupby(group_keys).value.mean()
    seasonal_effect = 0
    for _ in range(10):
        level = (observed - seasonal_effect).groupby(level=[0, 1]).transform("median")
        seasonal_effect = (observed - level).groupby(level=[0, 2]).transform("median")
    cells = zip(observed.index, observed, level, level + seasonal_effect)
    expected = [(*key, *values) for key, *values in cells]
    assert_rows_equal(queries.seasonal_decomposition(spark, any_snapshot), expected)


def test_change_points_match_brute_force_binary_segmentation(spark, any_snapshot):
    def find_segments(means):
        splits = [(means.iloc[:i], means.iloc[i:]) for i in range(12, len(means) - 11)]
        if splits:
            left, right = min(
                splits, key=lambda split: sum(s.values.var() * len(s) for s in split)
            )
            if abs(left.mean() - right.mean()) > 4:
                return find_segments(left) + find_segments(right)
        return [(means.index[0], means.index[-1], len(means), means.mean())]

    humidity = load_reference_points(any_snapshot).query(
        "variable_id == 'humidity' and 0 <= value <= 100"
    )
    expected = [
        (device, *segment)
        for device, device_points in humidity.groupby("device_id")
        for segment in find_segments(
            device_points.groupby(device_points.event_time.dt.floor("h")).value.mean()
        )
    ]
    assert_rows_equal(queries.change_point_segments(spark, any_snapshot), expected)


def test_smoothing_handles_short_half_life_and_multi_decade_gaps(spark):
    minutes = [-3e7, 0, 0.5, 2, 255, 256, 257, 600, 601, *range(602, 1800, 3)]
    expected, smoothed = [], 0.0
    for i, minute in enumerate(minutes):
        weight = 0.5 ** (minute - minutes[i - 1]) if i else 0.0
        smoothed = weight * smoothed + (1 - weight) * i**2
        expected.append(("a", "v", at(minutes=minute), float(i**2), smoothed))
    df = lake_rows(
        spark, [reading("a", time, "v", value) for _, _, time, value, _ in expected]
    )
    assert_rows_equal(smooth_exponentially(df, half_life=MINUTE), expected)


def test_smoothing_preserves_constant_series_exactly(spark):
    df = lake_rows(
        spark, [reading("a", at(0.7 * step), "v", 0.1) for step in range(200)]
    )
    assert set(collect_sorted_rows(smooth_exponentially(df).select("smoothed"))) == {
        (0.1,)
    }


@pytest.mark.parametrize(
    "group_limit, slice_seconds", [(1000, 21_600), (1000, 700), (2, 21_600)]
)
def test_resampling_handles_duplicates_and_nulls_at_slice_boundaries(
    spark, configure, group_limit, slice_seconds
):
    configure(GROUP_ROW_LIMIT_CONF, group_limit)
    configure(SLICE_SECONDS_CONF, slice_seconds)
    values = {
        5.25: [1, 2, 2],
        6.1: [NAN, None],
        6.25: [-9, 6, INF, 4],
        6.5: [7, 8],
        12: [3],
    }
    rows = [
        reading("a", at(hour), "v", value) for hour in values for value in values[hour]
    ]
    null_key_rows = [
        reading(None, at(), "v", 1),
        reading("a", None, "v", 1),
        reading("a", at(), None, 1),
    ]
    grid = [(5.5, 2.0, 3.0), (6, 2.0, 5.0), (6.5, 8.0, 8.0), (12, 3.0, 3.0)]
    expected = [
        ("a", "v", at(hour), forward_filled, interpolated)
        for hour, forward_filled, interpolated in grid
    ]
    assert_rows_equal(resample(lake_rows(spark, rows + null_key_rows)), expected)
    assert_rows_equal(resample(lake_rows(spark, null_key_rows)), [])
    assert_rows_equal(resample(lake_rows(spark, [])), [])


def test_drift_ignores_error_codes_duplicates_and_out_of_period_readings(spark):
    values = [-999 if hour % 25 == 3 else 21 + 0.2 * hour / 24 for hour in range(240)]
    rows = [reading("a", at(hour), "t", value) for hour, value in enumerate(values)] * 2
    rows += [reading("a", at(240), "t", 500), reading("a", at(0.5), "t", NAN)]
    rows += [reading("brief", at(hour), "t", 1) for hour in range(19)]
    fits_df = fit_drift_slopes(lake_rows(spark, rows), "t", Period(at(), at(240)))
    ((device, num_points, *coefficients, _),) = collect_sorted_rows(fits_df)
    assert (device, num_points) == ("a", 240)
    assert np.allclose(coefficients, [21, 0.2], atol=[0.1, 0.005])
