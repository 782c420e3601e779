"""Parity tests: queries with exact results must match their reference SQL in DuckDB."""

import traceback

import pytest
from curbline.cli.reports import QUERIES
from curbline.quality import queries as quality

NUM_WORKERS = 3

# Approximate, ML and iterative queries. Other modules test their expected properties.
QUERIES_WITHOUT_SQL = {
    "approx_distinct_routes",
    "approx_fare_quantiles",
    "approx_frequent_routes",
    "model_test_failures",
    "tip_likelihood_model",
    "trip_duration_model",
    "zone_demand_clusters",
    "zone_demand_forecast",
    "zone_flow_rank",
    "zone_travel_times",
}


@pytest.mark.parametrize("name", sorted(QUERIES_WITHOUT_SQL))
def test_queries_without_sql_return_no_rows_for_empty_tables(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []
