"""Test that each query with a plain SQL equivalent returns the same result as that SQL."""

import pytest

from gaugeflow.catalogue import discover_queries
from gaugeflow.plain_sql import has_plain_sql, load_plain_sql
from gaugeflow.settings import (
    BROADCAST_ROW_LIMIT_CONF,
    GROUP_ROW_LIMIT_CONF,
    SLICE_SECONDS_CONF,
)
from tests.support import assert_matches_sql

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if has_plain_sql(name)]

# Queries that choose a strategy by data size, mapped to a row limit some of their groups exceed.
GROUP_LIMITS = {
    "ingest_lag_profile": 8,
    "device_clock_audit": 80,
    "fleet_daily_percentiles": 130,
    "site_hourly_trend": 1,
    "readings_by_firmware": 1,
    "device_availability": 100,
    "robust_outliers": 230,
    "site_peer_deviation": 3,
    "sigma_clipped_limits": 230,
    "lake_corrections_upsert": 1,
}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_cases(spark, awkward_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, awkward_dir), load_plain_sql(name), awkward_dir
    )


@pytest.mark.parametrize("name", GROUP_LIMITS)
def test_matches_sql_with_large_data_strategies(spark, awkward_dir, configure, name):
    configure(GROUP_ROW_LIMIT_CONF, GROUP_LIMITS[name])
    configure(BROADCAST_ROW_LIMIT_CONF, 0)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    assert_matches_sql(
        QUERIES[name](spark, awkward_dir), load_plain_sql(name), awkward_dir
    )


@pytest.mark.parametrize(
    "name",
    [
        "moving_statistics",
        "exponential_smoothing",
        "error_context_windows",
        "stuck_sensor_runs",
    ],
)
def test_matches_sql_with_short_slices_for_large_clusters(
    spark, awkward_dir, configure, name
):
    configure(SLICE_SECONDS_CONF, 1900)
    assert_matches_sql(
        QUERIES[name](spark, awkward_dir), load_plain_sql(name), awkward_dir
    )
