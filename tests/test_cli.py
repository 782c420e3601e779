"""End-to-end tests for each CLI command. The trip data and password are fake."""

import shlex
from datetime import date
from decimal import Decimal

import pytest

from curbline import cli
from curbline.cli.options import PASSWORD_ENV_VAR
from curbline.schemas import FHV_CSV_SCHEMA
from curbline.sinks.database import JdbcDatabase
from curbline.sources.tables import read_table
from tests.support import assert_rows_equal, list_parquet_files, write_lines

GREEN_LINES = [
    "VendorID,lpep_pickup_datetime,PULocationID,DOLocationID,passenger_count,trip_distance,extra",
    "1,2020-10-30 08:00:00,1,2,1,2.5,0.5",
    "2,2020-10-31 09:00:00,1,2,0,1.0,1.25",
    "2,never,1,1,1,1.0,4",
]
ZONE_LINES = [
    "LocationID,Borough,Zone,service_zone",
    "1,North,Quay,Boro Zone",
    "2,South,Pier,N/A",
]


@pytest.fixture
def curbline(spark, tmp_path, warehouse, awkward_dir, monkeypatch):
    """Return a CLI runner that substitutes ``{placeholders}`` and uses the test Spark session."""
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)
    placeholders = {
        "trips": write_lines(tmp_path / "green_tripdata_2020-10.csv.gz", GREEN_LINES),
        "zones": write_lines(tmp_path / "zones.csv", ZONE_LINES),
        "warehouse": f"--warehouse {warehouse.folder.uri} --schema {warehouse.schema}",
        "data": awkward_dir,
        "tmp": tmp_path,
    }
    return lambda command: cli.main(shlex.split(command.format(**placeholders)))


def test_ingest_authenticates_and_logs_first_rows(
    curbline, spark, jdbc_url, monkeypatch, caplog
):
    monkeypatch.setenv(PASSWORD_ENV_VAR, "not-a-real-password")
    jdbc_args = f"--jdbc-url {jdbc_url} --schema from_cli --user loader"
    assert (
        curbline("ingest --trips {trips} --zones {zones} --table trips " + jdbc_args)
        == 0
    )
    assert JdbcDatabase(spark, jdbc_url, "from_cli").read("trips").count() == 3
    assert "vendorid=1" in caplog.text


def test_csv_load_commands(curbline, spark, tmp_path, warehouse):
    curbline("etl --trips {trips} --lake {tmp}/lake --allowed-vendors 1 2 {warehouse}")
    assert warehouse.table("green_taxi").count() == 2
    curbline("load-month --trips {trips} --month 2020-10 --dataset {tmp}/months")
    assert spark.read.parquet(f"{tmp_path}/months").count() == 2
    curbline("csv-to-mart --trips {trips} --zones {zones} {warehouse}")
    extras = warehouse.table("dm_monthly_zone_revenue").select("revenue_monthly_extra")
    assert sorted(row[0] for row in extras.collect()) == [Decimal("1.75"), Decimal("4")]
    write_lines(
        tmp_path / "fhv.csv", [",".join(FHV_CSV_SCHEMA), "B1,,,1,2,,", "B2,,,1,2,,"]
    )
    curbline("convert-fhv --trips {tmp}/fhv.csv --output {tmp}/fhv --file-count 2")
    assert len(list_parquet_files(tmp_path / "fhv")) == 2


def test_csv_quarantine_and_inspection(curbline, warehouse, capsys):
    curbline("quarantine --trips {trips} {warehouse}")
    bad_lines = warehouse.table("green_trips_quarantine").select(
        "line_no", "bad_column"
    )
    assert_rows_equal(bad_lines, [(4, "lpep_pickup_datetime")])
    curbline("inspect-csv --trips {trips}")
    assert "integer" in capsys.readouterr().out
    curbline("inspect-csv --trips {trips} --profile")
    assert "never" in capsys.readouterr().out


def test_land_publish_and_merge_monthly_parquet_files(
    curbline, spark, awkward_dir, tmp_path, warehouse
):
    trips = read_table(spark, awkward_dir, "yellow_tripdata").drop("file_month")
    trips.write.parquet(f"{tmp_path}/yellow_tripdata_2022-06.parquet")
    curbline("land --source {tmp} --service yellow --year 2022 --lake {tmp}/lake")
    curbline("publish-year --lake {tmp}/lake --service yellow --year 2022 {warehouse}")
    assert warehouse.table("yellow_tripdata_2022_partitioned").count() == trips.count()
    file_arg = "--file {tmp}/yellow_tripdata_2022-06.parquet"
    curbline("merge-trips --service yellow --month 2022-06 {warehouse} " + file_arg)
    months = warehouse.table("merged_yellow_trips").select("file_month").distinct()
    assert_rows_equal(months, [(date(2022, 6, 1),)])


@pytest.mark.parametrize(
    ("mode", "ages"),
    [("replace", [3]), ("append", [1, 2, 3]), ("merge", [3]), ("history", [2, 3])],
)
def test_load_records_applies_write_mode(curbline, tmp_path, warehouse, mode, ages):
    for load_no, batch_ages in enumerate([[1, 2], [3]], 1):
        write_lines(
            tmp_path / f"{load_no}.jsonl",
            [f'{{"ID": 7, "Age": {n}}}' for n in batch_ages],
        )
        load_args = (
            f"--records {tmp_path}/{load_no}.jsonl --mode {mode} --load-no {load_no}"
        )
        curbline("load-records --table people {warehouse} " + load_args)
    assert_rows_equal(warehouse.table("people").select("age"), [(age,) for age in ages])


def test_build_reads_catalog_tables_and_reports_errors(
    curbline, spark, awkward_dir, warehouse
):
    warehouse.replace_table(
        "green_tripdata", read_table(spark, awkward_dir, "green_tripdata")
    )
    build_command = (
        f"build --raw-schema {warehouse.schema}"
        + " --zones {zones} {warehouse} --select "
    )
    assert curbline(build_command + "dim_zones") == 0
    assert_rows_equal(
        warehouse.table("dim_zones").select("service_zone"), [("Green Zone",), ("N/A",)]
    )
    assert curbline(build_command + "stg_green_tripdata --test-run") == 1
    assert not spark.catalog.getTable(
        warehouse.qualified("stg_green_tripdata")
    ).isTemporary


def test_compare_reports_differences_between_builds(curbline, capsys):
    build_command = "build --data {data} --select dim_zones "
    curbline(build_command + "--warehouse {tmp}/old --schema old_build")
    curbline(build_command + "--warehouse {tmp}/new --schema new_build --zones {zones}")
    curbline(
        "compare --old {tmp}/old --new {tmp}/new --model dim_zones --key locationid"
    )
    assert "removed" in capsys.readouterr().out


def test_small_files_are_compacted(curbline, spark, tmp_path):
    df = spark.range(8).selectExpr(
        "id AS pulocationid", "DATE '2022-03-07' AS pickup_date"
    )
    df.write.partitionBy("pickup_date").parquet(f"{tmp_path}/feed")
    curbline("compact --dataset {tmp}/feed")
    assert len(list_parquet_files(tmp_path / "feed")) == 1


def test_first_refresh_builds_full_mart(curbline, warehouse):
    for expected_flags in ({False}, {True}):
        curbline("refresh-revenue --data {data} --since 2019-01-01 {warehouse}")
        mart = warehouse.table("dm_monthly_zone_revenue_incremental")
        assert {row.refreshed for row in mart.collect()} == expected_flags


def test_consume_prints_destination_ranking_for_published_trips(
    curbline, warehouse, capsys
):
    curbline("publish --trips {trips} --folder {tmp}/topic")
    curbline("consume popular-destinations --folder {tmp}/topic {warehouse}")
    assert "total_count" in capsys.readouterr().out
    ranking = warehouse.table("popular_destinations").select(
        "dolocationid", "total_count"
    )
    assert_rows_equal(ranking, [(2, 2), (1, 1)])


def test_watch_commands(curbline, warehouse):
    curbline(
        "watch-feed busiest-zones --folder {data}/yellow_feed* --zones {zones} {warehouse}"
    )
    assert not warehouse.table("busiest_zones").isEmpty()
    curbline("watch-people --folder {data}/people_records* {warehouse}")
    assert not warehouse.table("people_merged").isEmpty()
    with pytest.raises(SystemExit, match="needs --zones"):
        curbline("watch-feed busiest-zones --folder {data}/yellow_feed* {warehouse}")


def test_run_accepts_query_parameters_as_options(curbline, spark, tmp_path, capsys):
    curbline("run trips_on_date --data {data} --day 2019-10-16")
    assert "2019-10-16" in capsys.readouterr().out
    curbline("run longest_fhv_trips --data {data} --k 3 --output {tmp}/longest")
    assert spark.read.parquet(f"{tmp_path}/longest").count() == 3
