"""Tests that sketches and iterative algorithms stay within their error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from curbline.analytics import queries
from curbline.session import session_settings
from curbline.sources.sql import ALL_TRIPS, KNOWN_ZONES, TAXI_TRIPS
from tests import brute_force
from tests.support import assert_rows_equal, connect_duckdb, get_data_dir

KNOWN_ZONE_TRIPS_SQL = f"""
FROM ({ALL_TRIPS}) WHERE pulocationid IN (SELECT locationid FROM zone_lookup)
                     AND dolocationid IN (SELECT locationid FROM zone_lookup)
"""


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, awkward_dir):
    return get_data_dir("sf0.1") if request.param == "sample" else awkward_dir


def query_exact_values(data_dir, query):
    """Run a DuckDB query and return each row's last column, keyed by its other columns."""
    return {row[:-1]: row[-1] for row in connect_duckdb(data_dir).sql(query).fetchall()}


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    exact_counts = query_exact_values(
        data_dir,
        f"""
        SELECT service_type, file_month, [
            count(*), count(DISTINCT pulocationid || '>' || dolocationid),
            count(DISTINCT pickup_datetime || coalesce(vendorid::TEXT, dispatching_base_num))]
        FROM ({ALL_TRIPS}) GROUP BY service_type, ROLLUP (file_month)
        """,
    )
    estimates = queries.approx_distinct_routes(spark, data_dir).collect()
    assert len(estimates) == len(exact_counts)
    for row in estimates:
        row_count, *distinct_counts = exact_counts[row.service_type, row.file_month]
        assert row.row_count == row_count
        assert [row.routes, row.trip_keys] == pytest.approx(
            distinct_counts, rel=0.05, abs=2
        )


def test_fare_quantiles_are_observed_values_within_rank_error_bound(spark, data_dir):
    fares_by_group = query_exact_values(
        data_dir,
        f"""
        SELECT service_type, borough, year(pickup_datetime), list_sort(list(fare_amount))
        FROM ({TAXI_TRIPS}) JOIN ({KNOWN_ZONES}) ON pulocationid = locationid
        WHERE pickup_datetime IS NOT NULL AND fare_amount > 0 GROUP BY ALL
        """,
    )
    estimates = queries.approx_fare_quantiles(spark, data_dir).collect()
    assert len(estimates) == len(fares_by_group)
    for row in estimates:
        fares = fares_by_group[row[:3]]
        tolerance = row.trips / 1000 + 1
        assert row.trips == len(fares)
        for quantile, fare in zip((0.5, 0.9, 0.99), row[4:], strict=True):
            min_rank = bisect_left(fares, fare) + 1
            max_rank = bisect_right(fares, fare)
            assert min_rank <= max_rank
            assert min_rank - tolerance <= quantile * row.trips <= max_rank + tolerance


def test_frequent_routes_include_all_heavy_hitters_and_exclude_rare_routes(
    spark, data_dir
):
    exact_counts = query_exact_values(
        data_dir,
        f"""SELECT pulocationid, dolocationid, count(*) FROM ({ALL_TRIPS})
            WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL GROUP BY ALL""",
    )
    total = sum(exact_counts.values())
    estimates = {
        row[:2]: row
        for row in queries.approx_frequent_routes(spark, data_dir).collect()
    }
    assert {
        route for route, trips in exact_counts.items() if trips >= total * 0.002
    } <= estimates.keys()
    for route, row in estimates.items():
        assert row.total_trips == total
        assert exact_counts[route] >= total * 0.001
        assert row.estimated_trips == pytest.approx(
            exact_counts[route], abs=total * 0.001
        )


def test_frequent_routes_handle_empty_partitions(spark, awkward_dir):
    expected = queries.approx_frequent_routes(spark, awkward_dir).collect()
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert_rows_equal(queries.approx_frequent_routes(spark, awkward_dir), expected)


def test_flow_rank_matches_reference_pagerank(spark, data_dir):
    zones = [
        zone
        for (zone,) in query_exact_values(
            data_dir, "SELECT locationid, zone FROM zone_lookup"
        )
    ]
    trip_counts = query_exact_values(
        data_dir,
        f"SELECT pulocationid, dolocationid, count(*) {KNOWN_ZONE_TRIPS_SQL} GROUP BY ALL",
    )
    ranked = queries.zone_flow_rank(spark, data_dir).collect()
    scores = {row.locationid: row.score for row in ranked}
    assert scores == pytest.approx(
        brute_force.reference_pagerank(zones, trip_counts), rel=1e-6
    )
    for row in ranked:
        assert row.trips_out == sum(
            trip_counts.get((row.locationid, dst), 0) for dst in zones
        )
        assert row.trips_in == sum(
            trip_counts.get((src, row.locationid), 0) for src in zones
        )


def test_travel_times_match_reference_shortest_paths(spark, data_dir):
    edge_costs = query_exact_values(
        data_dir,
        f"""SELECT pulocationid, dolocationid, avg(seconds) {KNOWN_ZONE_TRIPS_SQL}
            AND pulocationid != dolocationid AND seconds BETWEEN 60 AND 10800 GROUP BY ALL""",
    )
    path_costs = brute_force.all_pairs_shortest_paths(edge_costs)
    expected = [
        (*pair, seconds, edge_costs.get(pair)) for pair, seconds in path_costs.items()
    ]
    assert_rows_equal(queries.zone_travel_times(spark, data_dir), expected)
