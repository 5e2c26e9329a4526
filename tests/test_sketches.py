"""Tests that approximate queries stay within their error bounds of the exact results."""

import math
from datetime import date

import numpy as np
from pyspark.sql import functions as F

from gaugeflow.functions.times import timestamp_literal
from gaugeflow.plain_sql import load_plain_sql
from gaugeflow.plans.sketches import queries, summaries
from gaugeflow.sources.snapshot import Snapshot
from tests.support import (
    assert_rows_equal,
    at,
    load_reference_points,
    collect_sorted_rows,
    run_sql,
    to_pandas,
)

SERIES_KEY = ["device_id", "variable_id"]


def test_small_device_counts_are_exact(spark, awkward_dir):
    exact_sql = """
        WITH sent AS (SELECT *, event_time::DATE AS date FROM telemetry
                      WHERE device_id IS NOT NULL AND variable_id IS NOT NULL AND date IS NOT NULL)
        SELECT variable_id, date, count(*), count(DISTINCT device_id),
               (SELECT count(DISTINCT device_id) FROM sent
                WHERE variable_id = s.variable_id AND date BETWEEN s.date - 6 AND s.date)
        FROM sent AS s GROUP BY variable_id, date"""
    estimated_df = queries.approx_active_devices(spark, awkward_dir)
    assert_rows_equal(
        estimated_df, collect_sorted_rows(run_sql(exact_sql, awkward_dir))
    )


def test_high_cardinality_sketches_merge_across_days(spark):
    row_id = F.col("id")
    readings_df = spark.range(200_000).select(
        (row_id % 150_000).cast("string").alias("device_id"),
        F.when(row_id < 100_000, timestamp_literal(at()))
        .otherwise(timestamp_literal(at(days=1)))
        .alias("event_time"),
        F.lit("v").alias("variable_id"),
    )
    sketches_df = summaries.build_device_sketches(readings_df)
    estimated_df = summaries.estimate_distinct_devices(
        sketches_df, date(2026, 1, 1), date(2026, 1, 2)
    )
    ((_, device_count),) = collect_sorted_rows(estimated_df)
    assert abs(device_count - 150_000) <= 0.05 * 150_000


def test_quantiles_are_within_rank_error(spark, data_dir):
    values_by_series = (
        run_sql(load_plain_sql("measurements"), data_dir)
        .to_pandas()
        .groupby(SERIES_KEY)
        .double_val
    )
    actual_rows = collect_sorted_rows(queries.approx_series_quantiles(spark, data_dir))
    assert len(actual_rows) == values_by_series.ngroups
    for device, variable, count, min_value, max_value, *estimates in actual_rows:
        values = values_by_series.get_group((device, variable)).to_numpy()
        assert (count, min_value, max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        for quantile, estimate in zip((0.01, 0.5, 0.99), estimates):
            assert (values < estimate).sum() <= (quantile + 0.005) * count + 1
            assert (values <= estimate).sum() >= (quantile - 0.005) * count - 1


def test_sample_is_uniform_weighted_and_deterministic(spark, data_dir):
    points_pdf = load_reference_points(data_dir).sort_values("event_time")
    series = points_pdf.groupby(SERIES_KEY)
    points_pdf["points"] = series.value.transform("size")
    for column in ("event_time", "value"):
        points_pdf[f"by_{column}"] = (
            series[column].rank(method="first") - 0.5
        ) / points_pdf.points

    sample_df = queries.series_sample(spark, data_dir)
    sample_pdf = to_pandas(sample_df).merge(points_pdf, validate="one_to_one")
    assert sample_pdf.groupby(SERIES_KEY).size().equals(series.size().clip(upper=20))
    assert np.allclose(sample_pdf.groupby(SERIES_KEY).weight.sum(), series.size())
    for percentile_ranks in (sample_pdf.by_event_time, sample_pdf.by_value):
        assert abs(percentile_ranks.mean() - 0.5) <= 1.5 / math.sqrt(len(sample_pdf))

    repartitioned_df = Snapshot(spark, data_dir).telemetry().repartition(5)
    assert_rows_equal(
        summaries.sample_series(repartitioned_df), collect_sorted_rows(sample_df)
    )


def test_replay_screen_has_no_false_negatives_and_few_false_positives(spark, data_dir):
    key_columns = [*SERIES_KEY, "event_time"]
    screened_pdf = to_pandas(queries.approx_replay_screen(spark, data_dir))
    assert len(screened_pdf) == len(
        run_sql(load_plain_sql("keyed_log_readings"), data_dir)
    )

    stored_keys_pdf = run_sql(
        f"SELECT DISTINCT {', '.join(key_columns)} FROM telemetry", data_dir
    ).to_pandas()
    membership_pdf = screened_pdf.drop(columns="log_offset").drop_duplicates()
    membership_pdf = membership_pdf.merge(
        stored_keys_pdf, "left", indicator=True, validate="one_to_one"
    )
    is_stored = membership_pdf["_merge"] == "both"
    assert is_stored.any() and membership_pdf.maybe_stored[is_stored].all()
    assert membership_pdf.maybe_stored[~is_stored].mean() <= 0.02
