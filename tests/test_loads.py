"""Tests for load jobs, using real files and synthetic trip and person records."""

import json
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from curbline.analytics.questions import get_distinct_pickup_locations
from curbline.ingest import lake
from curbline.ingest.conform import load_conformed
from curbline.ingest.records import HistoryTable, KeyedTable
from curbline.ingest.trip_merge import MergedTrips
from curbline.schemas import (
    GREEN,
    GREEN_TRIP_SCHEMA,
    JSON_RECORD_SCHEMA,
    PERSON_KEY_SCHEMA,
    YELLOW,
)
from curbline.sources.json_records import discover_columns
from curbline.sources.tables import normalize_trips, read_table, read_trips
from tests.support import (
    assert_rows_equal,
    with_failing_task,
    create_df,
    get_physical_plan,
    write_lines,
)

HEADER = "VendorID,lpep_pickup_datetime,passenger_count,trip_distance"
OCTOBER_LINES = ["1,2020-10-30 08:00:00,1,2.5", "2,2020-10-31 09:00:00,2.0,1", "1,,3,1"]
NOVEMBER_LINES = ["2,2020-10-31 23:59:00,4,1", "1,2020-11-01 01:30:00,5,1"]
UNBILLABLE_LINES = [
    f"1,2020-11-02 10:00:00,{rest}" for rest in ("0,1", ",1", "1,0", "1,-1", "1,NaN")
]


@pytest.fixture
def trip_files(tmp_path):
    write_lines(tmp_path / "in/green_tripdata_2020-10.csv.gz", [HEADER, *OCTOBER_LINES])
    write_lines(
        tmp_path / "in/green_tripdata_2020-11.csv",
        [HEADER, *NOVEMBER_LINES, *UNBILLABLE_LINES],
    )
    return str(tmp_path / "in")


def test_reloading_year_overwrites_only_its_partitions(spark, tmp_path):
    pickup = datetime(2021, 5, 5)
    location = str(tmp_path / "lake")

    def write_source_file(month, fees):
        trips = pa.table({GREEN.pickup_column: [pickup] * len(fees), "ehail_fee": fees})
        pq.write_table(trips, tmp_path / f"green_tripdata_{month}.parquet")

    for month, fees in {"2021-12": [0.5], "2022-01": [1], "2022-02": [0.5]}.items():
        write_source_file(month, fees)
    lake.land_files(spark, str(tmp_path), GREEN, None, location)
    write_source_file("2021-12", [0.5] * 9)
    write_source_file("2022-02", [0.5] * 3)
    lake.land_files(spark, str(tmp_path), GREEN, 2022, location)

    summary_df = lake.summarize_landed_months(spark, GREEN, location).select(
        "file_month", "row_count"
    )
    assert_rows_equal(
        summary_df,
        [(date(2021, 12, 1), 1), (date(2022, 1, 1), 1), (date(2022, 2, 1), 3)],
    )
    assert_rows_equal(
        spark.read.parquet(f"{location}/green/file_month=2022-01-01"), [(pickup, 1)]
    )
    with pytest.raises(FileNotFoundError, match="green_tripdata_2030"):
        lake.land_files(spark, str(tmp_path), GREEN, 2030, location)


def test_partitioned_table_is_clustered_and_prunes_partitions(
    spark, tmp_path, warehouse
):
    trips = [
        {GREEN.pickup_column: day, "pulocationid": zone, "file_month": "2022-06-01"}
        for day, zones in {"2022-05-31": [9], "2022-06-30": [3, 1, 2]}.items()
        for zone in zones
    ]
    lake.land_trips(
        create_df(spark, GREEN_TRIP_SCHEMA, trips), GREEN, str(tmp_path / "lake")
    )
    for _ in range(2):
        tables = lake.publish_year(warehouse, str(tmp_path / "lake"), GREEN, 2022)
    assert all("/lake/" in file for file in tables["external"].inputFiles())
    may_file, june_file = sorted(map(Path.from_uri, tables["partitioned"].inputFiles()))
    assert pq.read_table(june_file)["pulocationid"].to_pylist() == [1, 2, 3]

    may_file.write_bytes(
        b"Made unreadable, so that the query fails if it opens this file."
    )
    partitioned_df = normalize_trips(tables["partitioned"], GREEN)
    june_df = get_distinct_pickup_locations(
        partitioned_df, date(2022, 6, 1), date(2022, 6, 30)
    )
    assert "PartitionFilters: [isnotnull(pickup_date" in get_physical_plan(june_df)
    assert_rows_equal(june_df, [(1,), (2,), (3,)])


def test_publish_year_rejects_schema_drift_until_conformed(spark, tmp_path, warehouse):
    for month, passengers in {"2022-01": [1], "2022-02": [2.0, 2.5]}.items():
        trips = pa.table({"passenger_count": passengers})
        pq.write_table(trips, tmp_path / f"green_tripdata_{month}.parquet")
    location = str(tmp_path / "lake")
    lake.land_files(spark, str(tmp_path), GREEN, 2022, location)
    with pytest.raises(
        ValueError, match="passenger_count is double in green/file_month=2022-02"
    ):
        lake.publish_year(warehouse, location, GREEN, 2022)
    assert not warehouse.has_table("green_tripdata_2022_external")
    lake.land_files(spark, str(tmp_path), GREEN, 2022, location, conformed=True)
    for table in lake.publish_year(warehouse, location, GREEN, 2022).values():
        assert_rows_equal(table.select("passenger_count"), [(1,), (2,), (None,)])


def test_files_with_schema_drift_are_conformed_and_logged(tmp_path, warehouse, caplog):
    months = [date(2022, 1, 1), date(2022, 2, 1)]
    drifted_columns = {
        "FARE": [2**53 + 1, 3],
        "n": [float("nan"), 1e30],
        "surplus": ["a", "b"],
    }
    source_files = {month: str(tmp_path / f"{month}.parquet") for month in months}
    for path, columns in zip(source_files.values(), [{"n": ["7"]}, drifted_columns]):
        pq.write_table(pa.table(columns), path)
    target_schema = {"n": "bigint", "fare": "double", "file_month": "date"}
    expected = [(7, None, months[0]), (None, None, months[1]), (None, 3.0, months[1])]
    assert_rows_equal(
        load_conformed(warehouse, "trips", source_files, target_schema), expected
    )
    assert "2022-01 differs in {'n': 'string', 'fare': 'absent'}" in caplog.text


def test_merged_trips_are_independent_of_load_order(spark, awkward_dir, warehouse):
    trips = read_trips(spark, awkward_dir, YELLOW)
    bulk = MergedTrips(warehouse, "at_once")
    incremental = MergedTrips(warehouse, "in_steps")
    bulk.merge(trips, 1)
    loads = {
        year: trips.filter(F.year("file_month") == year) for year in (2019, 2020, 2022)
    }
    incremental.merge(loads[2022], 2022)
    with pytest.raises(PySparkException):
        incremental.merge(with_failing_task(loads[2019]), 2019)
    for year in (2019, 2020, 2019):
        incremental.merge(loads[year], year)
    assert_rows_equal(incremental.table.read(), bulk.table.read().collect())
    null_key_df = trips.filter("vendorid IS NULL OR pickup_datetime IS NULL")
    assert incremental.set_aside.read().count() == null_key_df.count()


class TestPeople:
    @pytest.fixture
    def loads(self, spark):
        first = [{"ID": n, "Age": 25 + n} for n in range(1, 6)]
        second = [{"ID": n, "Age": 30 + n, "Occupation": "Cook"} for n in range(3, 9)]
        return [
            self.load(spark, people) for people in (first, [*second, {"Name": "No id"}])
        ]

    @staticmethod
    def load(spark, people):
        rows = [
            (record_no, 0, json.dumps(person))
            for record_no, person in enumerate(people)
        ]
        return discover_columns(
            create_df(spark, JSON_RECORD_SCHEMA, rows).drop("load_no"),
            PERSON_KEY_SCHEMA,
        )

    @staticmethod
    def totals(people_df):
        return people_df.agg(count("id"), F.sum("age")).first()

    def test_merge_keeps_latest_version(self, warehouse, loads):
        people = KeyedTable(warehouse, "people", "id")
        people.replace(loads[0], 1)
        for _ in range(2):
            people.merge(loads[1], 2)
        merged_df = warehouse.table("people")
        assert self.totals(merged_df) == (8, 266)
        assert_rows_equal(
            merged_df.filter("id = 3").select("age", "occupation"), [(33, "Cook")]
        )
        assert_rows_equal(people.set_aside.read().select("name"), [("No id",)])

    def test_merge_tolerates_type_mismatches(self, spark, warehouse, loads):
        people = KeyedTable(warehouse, "people", "id")
        people.replace(loads[0], 1)
        updates = [
            {"ID": 1, "Age": "unknown"},
            {"ID": 2, "Age": 50},
            {"ID": "x", "Age": 60},
        ]
        people.merge(self.load(spark, updates), 2)
        merged_df = (
            warehouse.table("people").filter("id <= 3").select("id", "age", "age__text")
        )
        assert_rows_equal(
            merged_df, [(1, None, "unknown"), (2, 50, None), (3, 28, None)]
        )
        assert_rows_equal(
            people.set_aside.read().select("id__text", "age"), [("x", 60)]
        )

    def test_fields_colliding_with_metadata_columns_are_suffixed(
        self, spark, warehouse, loads
    ):
        people = KeyedTable(warehouse, "people", "id")
        people.replace(loads[0], 1)
        updates = [
            {"ID": 1, "Age": 70, "LoadNo": -1, "RecordNo": 5},
            {"ID": 2, "Age": 80},
        ]
        people.merge(self.load(spark, updates), 2)
        merged_df = people.table.read().select(
            "id", "age", "load_no__field", "record_no__field"
        )
        assert_rows_equal(
            merged_df.filter("id <= 2"), [(1, 70, -1, 5), (2, 80, None, None)]
        )

    def test_key_must_match_declared_name_and_type(self, spark, warehouse):
        people = KeyedTable(warehouse, "people", "id")
        people.replace(
            self.load(spark, [{"ID": 2**53}, {"ID": 2**53 + 1}, {"ID": 7.5}]), 1
        )
        people.merge(self.load(spark, [{"id": 3}]), 2)
        assert_rows_equal(people.table.read().select("id"), [(2**53,), (2**53 + 1,)])
        quarantined_df = people.set_aside.read().select("id__text", "id__field")
        assert_rows_equal(quarantined_df, [("7.5", None), (None, 3)])

    def test_upsert_rewrites_only_affected_bucket_and_supports_rebucketing(
        self, spark, warehouse
    ):
        people = KeyedTable(warehouse, "people", "id")
        people.replace(self.load(spark, [{"ID": n, "Age": 1} for n in range(500)]), 1)
        files_before = set(people.table.read().inputFiles())
        people.merge(self.load(spark, [{"ID": 7, "Age": 2}]), 2)
        assert (
            len(files_before) == 16
            and len(files_before - set(people.table.read().inputFiles())) == 1
        )
        rebucketed = KeyedTable(warehouse, "people", "id", buckets=20)
        rebucketed.merge(self.load(spark, [{"ID": 8, "Age": 2}]), 3)
        assert len(rebucketed.table.slices) == 20 and self.totals(
            rebucketed.table.read()
        ) == (500, 502)

    def test_history_closes_version_only_when_record_changes(self, warehouse, loads):
        history = HistoryTable(warehouse, "people", "id")
        for load_df, load_no in [
            (loads[0], 1),
            (loads[1], 2),
            (loads[1], 2),
            (loads[1], 3),
        ]:
            history.apply(load_df, load_no)
        versions = warehouse.table("people").filter("id IN (2, 3)")
        assert_rows_equal(
            versions.select("id", "age", "occupation", "from_load", "to_load"),
            [(2, 27, None, 1, None), (3, 28, None, 1, 2), (3, 33, "Cook", 2, None)],
        )

    def test_new_column_is_null_in_closed_versions(self, spark, warehouse):
        history = HistoryTable(warehouse, "people", "id")
        for load_no, person in enumerate(
            [{"Age": 1}, {"Age": 2}, {"Age": 2, "City": "Port"}]
        ):
            history.apply(self.load(spark, [{"ID": 1, **person}]), load_no)
        versions = warehouse.table("people").select("age", "city")
        assert_rows_equal(versions, [(1, None), (2, None), (2, "Port")])
