"""Tests for row-level diffs between builds and the bucketing that avoids a shuffle."""

import logging

import pytest

from curbline.plans.compare import compare_builds
from curbline.session import core_count
from curbline.sinks.warehouse import BucketSpec, Warehouse
from curbline.storage import unique_name
from tests.support import assert_rows_equal, create_df, get_physical_plan

FARES_SCHEMA = "day int, vendor string, fare double, note string"
KEY_COLUMNS = ["day", "vendor"]


@pytest.mark.parametrize("counts", [(0, 0), (3, 3), (3, 5), (0, 3)])
def test_compare_matches_null_and_duplicate_keys_regardless_of_bucketing(
    spark, warehouse, caplog, counts
):
    def write_build(name, rows, num_buckets):
        buckets = BucketSpec(KEY_COLUMNS, num_buckets) if num_buckets else None
        return warehouse.replace_table(
            name, create_df(spark, FARES_SCHEMA, rows), buckets=buckets
        )

    caplog.set_level(logging.INFO, "curbline")
    old = [
        (1, "a", 1.0, "x"),
        (2, "a", 1.0, "x"),
        (2, "a", 2.0, "x"),
        (3, "a", None, None),
    ]
    new = [(1, "a", 1.0, "y"), (2, "a", 2.0, "y"), (0, "", 1.0, "y")]
    old += [(None, None, 1.0, "x"), (None, "a", 1.0, "x")]
    new += [(None, None, 1.0, "y"), (None, "a", None, "y"), (1, None, None, None)]
    builds = map(write_build, ("old", "new"), (old, new), counts)
    assert_rows_equal(
        compare_builds(*builds, KEY_COLUMNS, ignored=["note"], shown=["note", "day"]),
        [
            (2, "a", "changed", "fare", "x", "y", 2, 2),
            (3, "a", "removed", None, None, None, 3, None),
            (0, "", "added", None, None, "y", None, 0),
            (None, "a", "changed", "fare", "x", "y", None, None),
            (1, None, "added", None, None, None, None, 1),
        ],
    )
    assert "{'added': 2, 'removed': 1, 'changed': 2, 'equal': 3}" in caplog.text


def test_compare_handles_builds_with_only_key_columns(spark):
    old_df, new_df = (
        create_df(spark, "id int", rows) for rows in ([(1,), (None,)], [(1,), (2,)])
    )
    assert_rows_equal(
        compare_builds(old_df, new_df, ["id"]),
        [(None, "removed", None), (2, "added", None)],
    )


def test_table_can_be_rebucketed_and_retains_bucketing_without_catalog(
    spark, warehouse
):
    df = spark.range(0, 100, 1, 2)
    for num_buckets in (3, 3, 5, 0, 3):
        warehouse.replace_table(
            "ids", df, buckets=BucketSpec(["id"], num_buckets) if num_buckets else None
        )
        for instance in (
            warehouse,
            Warehouse(spark, unique_name("test"), warehouse.folder.uri),
        ):
            table = instance.table("ids")
            assert len(table.inputFiles()) == (num_buckets or 2)
            assert_rows_equal(table.filter("id IN (7, 8)"), [(7,), (8,)])
            assert_rows_equal(table.distinct(), df.collect())
            assert ("Exchange" in get_physical_plan(table.distinct())) == (
                num_buckets == 0
            )
    tables = spark.catalog.listTables(warehouse.schema)
    assert [table.name for table in tables if not table.isTemporary] == ["ids"]


def test_bucket_count_scales_with_source_size(spark):
    small, medium, large = (
        BucketSpec.sized_for(spark.range(n), ["id"]) for n in (1, 1 << 27, 6 << 27)
    )
    assert (small.count, large.count) == (core_count(spark), 6 * medium.count)
