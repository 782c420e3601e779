"""Tests for the reusable operators, checked against brute-force reference implementations."""

import math
from collections import defaultdict
from datetime import datetime, timedelta
from random import Random

import pytest
from pyspark.sql.functions import col, desc, sha2

from curbline.operators import graphs, intervals, ranking
from curbline.operators.joins import broadcast_if_small
from curbline.operators.partitions import repartition_for_parsing
from curbline.operators.percentiles import exact_percentiles
from curbline.session import session_settings
from curbline.storage import materialize
from tests import brute_force
from tests.support import assert_rows_equal, create_df, get_physical_plan

INTERVALS_SCHEMA = "key string, start timestamp_ntz, end timestamp_ntz"
NOON = datetime(2019, 3, 9, 12)


def test_deduplicate_by_key_groups_null_keys_and_sorts_nulls_last(spark):
    df = create_df(
        spark, "key int, value int", [(1, None), (1, 5), (1, 7), (None, 2), (None, 1)]
    )
    assert_rows_equal(
        ranking.deduplicate_by_key(df, ["key"], ["value"]), [(1, 5), (None, 1)]
    )


def test_top_k_is_sorted_with_nulls_last(spark):
    df = create_df(
        spark, "name string, score int", [("b", 2), (None, 2), ("a", 2), ("c", None)]
    )
    top_df = ranking.top_k(df, [desc("score"), "name"], 3)
    assert [row.name for row in top_df.collect()] == ["a", "b", None]


def test_rows_at_max_keeps_all_ties(spark):
    df = create_df(spark, "value int", [(3,), (None,), (3,), (1,)])
    assert_rows_equal(ranking.rows_at_max(df, "value"), [(3,), (3,)])


@pytest.mark.parametrize(
    ("limit", "join"), [(1 << 20, "BroadcastHashJoin"), (64, "SortMergeJoin")]
)
def test_broadcasts_only_below_size_threshold(spark, limit, join):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = spark.range(50).join(
            broadcast_if_small(spark.range(1000), limit), "id"
        )
        assert join in get_physical_plan(joined_df)
        assert joined_df.count() == 50


@pytest.mark.parametrize(
    ("lines", "shuffled"), [(100, False), (20_000, True), (200_000, False)]
)
def test_repartition_for_parsing_shuffles_only_medium_sized_input(
    spark, lines, shuffled
):
    text_df = materialize(
        spark.range(lines).select(sha2(col("id").cast("string"), 256))
    )
    assert (
        "Exchange" in get_physical_plan(repartition_for_parsing(text_df))
    ) == shuffled


def test_exact_percentiles_use_nearest_rank_per_group(spark):
    rng = Random(1)
    groups = {
        size: [rng.randint(-5, 40) for _ in range(size)]
        for size in (1, 2, 10, 100, 701)
    }
    rows = [
        (size, value) for size, values in groups.items() for value in [*values, None]
    ]
    percentiles = {"p50": 50, "p99": 99}
    expected = [
        (
            size,
            size,
            *(
                sorted(values)[math.ceil(size * p / 100) - 1]
                for p in percentiles.values()
            ),
        )
        for size, values in groups.items()
    ]
    result = exact_percentiles(
        create_df(spark, "key int, value int", rows), ["key"], "value", percentiles
    )
    assert_rows_equal(result, expected)


def test_daily_peak_overlap_matches_brute_force_count(spark):
    rng, rows = Random(2), []
    for _ in range(150):
        start = NOON + timedelta(hours=rng.randrange(100))
        duration = timedelta(hours=rng.choice([1, 2, 12, 24]))
        rows.append((rng.choice("aab"), start, start + duration))
    daily_overlaps = defaultdict(list)
    for key, ts, _ in rows:
        overlap_count = sum(
            other_key == key and start <= ts < end for other_key, start, end in rows
        )
        daily_overlaps[key, ts.date()].append((-overlap_count, ts))
    expected = [
        (*group, -min(overlaps)[0], min(overlaps)[1])
        for group, overlaps in daily_overlaps.items()
    ]
    peaks = intervals.daily_peak_overlap(
        create_df(spark, INTERVALS_SCHEMA, rows), "key", "start", "end"
    )
    assert_rows_equal(peaks, expected)


def test_incremental_interval_merge_matches_single_pass(spark):
    rng, max_gap = Random(3), timedelta(minutes=10)
    timestamps = [NOON + timedelta(minutes=rng.randrange(900)) for _ in range(150)]
    expected = []
    for ts in sorted(timestamps):
        if expected and ts - expected[-1][2] <= max_gap:
            expected[-1] = ("a", expected[-1][1], ts, expected[-1][3] + 1)
        else:
            expected.append(("a", ts, ts, 1))

    def create_events(event_times):
        return create_df(
            spark,
            f"{INTERVALS_SCHEMA}, n bigint",
            [("a", ts, ts, 1) for ts in event_times],
        )

    def merge(df):
        return intervals.merge_intervals(df, "key", "start", "end", "n", max_gap)

    assert_rows_equal(
        merge(
            merge(create_events(timestamps[:100])).union(
                create_events(timestamps[100:])
            )
        ),
        expected,
    )


@pytest.mark.parametrize("one_task_bytes", [0, 1 << 20])
def test_connected_components_on_long_chain_and_star_graph(
    spark, monkeypatch, one_task_bytes
):
    monkeypatch.setattr("curbline.operators.partitions._ONE_TASK_BYTES", one_task_bytes)
    chain = Random(4).sample(range(100), 100)
    edges = [*zip(chain, chain[1:]), *((300, leaf) for leaf in range(200, 260))]
    degenerate_edges = [(7, 7), (500, 500), (None, 1), (200, 300)]
    components = graphs.connected_components(
        create_df(spark, "src int, dst int", edges + degenerate_edges)
    )
    star_component = [(node, 200) for node in [*range(201, 260), 300]]
    assert_rows_equal(
        components, [*((node, 0) for node in range(1, 100)), *star_component]
    )


def test_shortest_paths_find_multi_hop_paths_and_omit_unreachable_pairs(spark):
    rng = Random(5)
    pairs = [(rng.randrange(9), rng.randrange(10)) for _ in range(30)]
    costs = {pair: rng.uniform(20, 90) for pair in pairs}
    costs |= {(node, node + 1): 1.0 for node in range(9)} | {(20, 21): 5.0}
    edges = create_df(
        spark, "src int, dst int, cost double", [(*e, c) for e, c in costs.items()]
    )
    expected = [
        (*pair, cost)
        for pair, cost in brute_force.all_pairs_shortest_paths(costs).items()
    ]
    assert_rows_equal(graphs.shortest_paths(edges), expected)


@pytest.mark.parametrize(
    "weights",
    [
        {(0, 1): 9, (0, 2): 1, (1, 0): 3, (2, 2): 2, (2, 3): 1},
        {(0, 1): 1, (1, 0): 1},
        {},
    ],
)
def test_page_rank_handles_dangling_nodes_cycles_and_isolated_nodes(spark, weights):
    nodes = create_df(spark, "node int", [(node,) for node in range(5)])
    edges = create_df(
        spark, "src int, dst int, weight bigint", [(*e, w) for e, w in weights.items()]
    )
    scores = dict(graphs.page_rank(nodes, edges).collect())
    assert scores == pytest.approx(
        brute_force.reference_pagerank(range(5), weights), abs=1e-7
    )
