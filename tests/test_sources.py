"""Tests for reading CSV files, JSON records and messages. Malformed inputs are synthetic."""

import pytest
from pyspark.sql.functions import col

from curbline.schemas import GREEN, JSON_RECORD_SCHEMA
from curbline.sources import json_records
from curbline.sources.tables import read_csv_archive, read_table
from tests.support import assert_rows_equal, create_df, get_physical_plan, write_lines

FARES_SCHEMA = {"VendorID": "bigint", "fare": "double", "note": "string"}


def test_file_filter_is_pushed_down_to_line_scan(spark, awkward_dir):
    archive = read_csv_archive(spark, awkward_dir, GREEN)
    filtered = archive.files_where(col("file_name").rlike("2020-1[0]"))
    assert "GreaterThanOrEqual(file_name,green_tripdata_2020-10" in get_physical_plan(
        filtered.lines
    )


def records(spark, *payloads):
    df = create_df(
        spark,
        JSON_RECORD_SCHEMA,
        [(n, 1, payload) for n, payload in enumerate(payloads)],
    )
    return df.select("payload")


def test_infer_schema_finds_common_type_per_key(spark):
    payloads = [
        '{"n": 1, "x": 1, "mixed": 1, "ok": true, "odd `key: OBJECT<": {"a": [1]}, "unset": null}',
        '{"n": null, "x": 2.5, "mixed": "one"}',
        "[1]",
        '{"cut": ',
    ]
    assert json_records.infer_schema(records(spark, *payloads)) == {
        "mixed": "string",
        "n": "bigint",
        "odd `key: OBJECT<": "string",
        "ok": "boolean",
        "x": "double",
    }


def test_json_key_variants_normalize_to_one_column(spark):
    parsed_df = json_records.discover_columns(
        records(
            spark,
            '{"ID": 1, "homeCity": "Port"}',
            '{"id": 2, "home_city": "Quay"}',
            "junk",
        )
    )
    assert_rows_equal(
        parsed_df.select("id", "home_city"), [(1, "Port"), (2, "Quay"), (None, None)]
    )


def test_json_key_does_not_shadow_load_metadata_column(spark):
    raw_df = create_df(spark, JSON_RECORD_SCHEMA, [(1, 1, '{"loadNo": 9}')])
    assert_rows_equal(
        json_records.discover_columns(raw_df).select("load_no", "load_no__field"),
        [(1, 9)],
    )


def test_json_lines_are_numbered_by_file_and_line(spark, tmp_path):
    write_lines(tmp_path / "b.jsonl", ["3", "", "4"])
    write_lines(tmp_path / "a.jsonl", ["1", "2"])
    ordered_df = json_records.read_json_lines(spark, str(tmp_path)).orderBy("record_no")
    assert [row.payload for row in ordered_df.collect()] == ["1", "2", "3", "4"]
