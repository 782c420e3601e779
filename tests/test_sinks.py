"""Tests for sink consistency across reruns, restarts and failures."""

from datetime import UTC, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from curbline.schemas import MESSAGE_SCHEMA
from curbline.session import session_settings
from curbline.sinks.database import (
    JDBC_URL_SETTING,
    CatalogDatabase,
    JdbcDatabase,
    database_for_run,
)
from curbline.sinks.files import export_csv, read_dataset, overwrite_dataset
from curbline.sinks.snapshots import SnapshotTable
from curbline.sinks.topics import FolderTopic, from_kafka_records
from curbline.sinks.warehouse import Warehouse
from curbline.storage import unique_name
from tests.support import (
    assert_rows_equal,
    with_failing_task,
    create_df,
    list_parquet_files,
)

SCORES_SCHEMA = "day int, id int, score int"
KEY_AND_ORDER_COLUMNS = ["day", "id"], ["score"]


def reopen_without_catalog(warehouse):
    """Reopen the warehouse directory, simulating a new session without a metastore."""
    return Warehouse(warehouse.spark, unique_name("test"), warehouse.folder.uri)


@pytest.fixture
def scores(spark, warehouse):
    table = SnapshotTable(warehouse, "scores", slice_by=col("day"))
    table.replace(
        create_df(spark, SCORES_SCHEMA, [(1, 1, 10), (2, 1, 20), (None, 1, 30)])
    )
    return table


class TestSnapshotTable:
    def test_merge_rewrites_only_affected_partitions(self, spark, warehouse, scores):
        unaffected_files = set(scores.read({"1", "none"}).inputFiles())
        assert scores.merge(
            create_df(spark, SCORES_SCHEMA, [(2, 1, 5), (3, 1, 6)]),
            *KEY_AND_ORDER_COLUMNS,
        ) == {"2", "3"}
        assert unaffected_files < set(scores.read().inputFiles())
        assert_rows_equal(
            warehouse.table("scores"), [(1, 1, 10), (2, 1, 5), (3, 1, 6), (None, 1, 30)]
        )

    def test_failed_replace_leaves_table_unchanged(self, spark, warehouse, scores):
        original_rows = scores.read().collect()
        with pytest.raises(PySparkException):
            scores.replace(
                with_failing_task(create_df(spark, SCORES_SCHEMA, [(1, 1, 0)]))
            )
        assert_rows_equal(warehouse.table("scores"), original_rows)
        reopened = SnapshotTable(
            reopen_without_catalog(warehouse), "scores", slice_by=col("day")
        )
        assert_rows_equal(reopened.read(), original_rows)

    def test_replace_with_empty_input_clears_partitions_or_table(
        self, spark, warehouse, scores
    ):
        scores.replace(create_df(spark, SCORES_SCHEMA, []), {"1", "2"})
        assert_rows_equal(warehouse.table("scores"), [(None, 1, 30)])
        scores.replace(create_df(spark, SCORES_SCHEMA, []))
        assert warehouse.table("scores").columns == ["day", "id", "score"]
        assert_rows_equal(warehouse.table("scores"), [])

    def test_numbered_load_is_idempotent_across_restarts(self, spark, warehouse):
        increment_df = create_df(spark, "n bigint", [(1,)])
        for load_no in (0, 0, 1, 1):
            table = SnapshotTable(reopen_without_catalog(warehouse), "total")
            table.update(
                increment_df, lambda df: df.agg(F.sum("n").alias("n")), load_no
            )
        assert_rows_equal(table.read(), [(2,)])

    def test_cleanup_removes_only_stale_versions_from_same_run(self, spark, warehouse):
        for run in range(2):
            table = SnapshotTable(warehouse, "latest")
            for version in range(4):
                table.replace(create_df(spark, "n int", [(run * 4 + version,)]))
        versions = [
            Path(folder).name.split("_")[0] for folder in table.unused_folders()
        ]
        assert versions == ["v3", "v4", "v7"]
        assert_rows_equal(warehouse.table("latest"), [(7,)])

    def test_version_is_removed_with_its_last_partition(self, spark, warehouse, scores):
        for partitions, expected_v1_count in [
            ({"1"}, 1),
            ({"1"}, 1),
            (None, 1),
            (None, 0),
        ]:
            scores.replace(create_df(spark, SCORES_SCHEMA, [(1, 1, 1)]), partitions)
            assert len(warehouse.folder.find("scores/v1_*")) == expected_v1_count
            assert warehouse.table("scores").count() == (3 if partitions else 1)

    def test_rejects_concurrent_writer(self, spark, warehouse, scores):
        concurrent_writer = SnapshotTable(warehouse, "scores", slice_by=col("day"))
        scores.replace(create_df(spark, SCORES_SCHEMA, [(1, 1, 1)]))
        with pytest.raises(FileExistsError):
            concurrent_writer.replace(create_df(spark, SCORES_SCHEMA, [(2, 2, 2)]))
        assert_rows_equal(warehouse.table("scores"), [(1, 1, 1)])

    def test_parallel_merge_writes_one_file_per_small_partition(self, spark, scores):
        updates_df = create_df(
            spark, SCORES_SCHEMA, [(n % 5, n, 1) for n in range(500)]
        )
        with session_settings(spark, {"spark.sql.shuffle.partitions": "32"}):
            scores.merge(updates_df.repartition(32), *KEY_AND_ORDER_COLUMNS)
        assert len(scores.read().inputFiles()) == len(scores.slices) == 6


class TestWarehouse:
    ROWS = ((1, 1, 10), (2, None, 20))

    @pytest.mark.parametrize("partition_by", [[], ["score"]])
    def test_failed_rebuild_after_restart_preserves_rows(
        self, spark, warehouse, partition_by
    ):
        df = create_df(spark, SCORES_SCHEMA, self.ROWS)
        warehouse.replace_table("scores", df, partition_by)
        reopened = reopen_without_catalog(warehouse)
        with pytest.raises(PySparkException):
            reopened.replace_table(
                "scores", with_failing_task(df.limit(1)), partition_by
            )
        assert_rows_equal(reopened.table("scores"), self.ROWS)

    def test_replaces_managed_table_after_restart(self, spark, warehouse):
        for rows in (self.ROWS, self.ROWS[:1]):
            reopened = reopen_without_catalog(warehouse)
            assert_rows_equal(
                reopened.replace_managed_table(
                    "scores", create_df(spark, SCORES_SCHEMA, rows)
                ),
                rows,
            )
        assert (
            spark.catalog.getTable(reopened.qualified("scores")).tableType == "MANAGED"
        )
        assert len(reopened.unused_folders()) == 1

    def test_tables_are_consistent_after_interrupted_swap(
        self, spark, warehouse, monkeypatch
    ):
        def load_tables(value):
            df = create_df(spark, "n int", [(value,)])
            CatalogDatabase(warehouse).replace_tables({"zones": df, "trips": df})

        def interrupt_trips_repoint(name, files):
            if name == "trips":
                raise InterruptedError
            Warehouse.repoint_table(warehouse, name, files)

        load_tables(1)
        monkeypatch.setattr(warehouse, "repoint_table", interrupt_trips_repoint)
        with pytest.raises(InterruptedError):
            load_tables(2)
        reopened = Warehouse(spark, warehouse.schema, warehouse.folder.uri)
        assert_rows_equal(
            reopened.table("zones").union(reopened.table("trips")), [(2,), (2,)]
        )


class TestDatabases:
    TRIPS = "id bigint, time timestamp_ntz, flag string, fare double"
    ROWS = (
        (1, datetime(2019, 3, 10, 2, 30), "é", 2.5),
        (900, datetime(2020, 1, 1), "", -1.0),
        (None, None, None, None),
    )

    def test_replaced_tables_round_trip(self, spark, database):
        for rows in ([self.ROWS[0]], [], self.ROWS):
            database.replace_tables(
                {"trips": create_df(spark, self.TRIPS, rows)}, batch_rows=2
            )
            assert_rows_equal(database.read("trips", split_by="id"), rows)

    def test_failed_load_leaves_tables_unchanged(self, spark, database):
        trips_df = create_df(spark, self.TRIPS, self.ROWS)
        zones_df = create_df(spark, "id bigint", [(1,)])
        database.replace_tables({"zones": zones_df, "trips": trips_df})
        with pytest.raises(PySparkException):
            database.replace_tables(
                {
                    "zones": zones_df.union(zones_df),
                    "trips": with_failing_task(trips_df),
                }
            )
        assert_rows_equal(database.read("zones"), [(1,)])
        assert_rows_equal(database.read("trips"), self.ROWS)

    def test_failed_load_after_restart_leaves_tables_unchanged(self, spark, warehouse):
        trips_df = create_df(spark, self.TRIPS, self.ROWS)
        CatalogDatabase(warehouse).replace_tables({"trips": trips_df})
        reopened = CatalogDatabase(reopen_without_catalog(warehouse))
        with pytest.raises(PySparkException):
            reopened.replace_tables({"trips": with_failing_task(trips_df)})
        assert_rows_equal(warehouse.table("trips"), self.ROWS)
        assert_rows_equal(reopened.read("trips"), self.ROWS)

    def test_task_retry_does_not_duplicate_rows(self, spark, jdbc_url, monkeypatch):
        original_jdbc, modes = DataFrameWriter.jdbc, []

        def duplicate_first_append(writer, url, table, mode, properties):
            for _ in range(2 if mode == "append" and mode not in modes else 1):
                original_jdbc(writer, url, table, mode, properties)
            modes.append(mode)

        monkeypatch.setattr(DataFrameWriter, "jdbc", duplicate_first_append)
        database = JdbcDatabase(spark, jdbc_url, unique_name("test"))
        database.replace_tables({"trips": create_df(spark, self.TRIPS, self.ROWS)})
        assert modes.count("append") == 2
        assert_rows_equal(database.read("trips"), self.ROWS)

    def test_catalog_writes_one_row_group_per_batch(self, spark, warehouse, tmp_path):
        numbers_df = spark.range(2500, numPartitions=1)
        CatalogDatabase(warehouse).replace_tables(
            {"numbers": numbers_df}, batch_rows=1000
        )
        (metadata,) = (
            metadata
            for metadata in map(pq.read_metadata, list_parquet_files(tmp_path))
            if metadata.num_rows
        )
        assert [
            metadata.row_group(n).num_rows for n in range(metadata.num_row_groups)
        ] == [1000, 1000, 500]

    def test_rejects_unsafe_sql_identifier(self, spark):
        with pytest.raises(ValueError, match="plain SQL name"):
            JdbcDatabase(spark, "jdbc:derby:memory:unused", "a; DROP TABLE b")

    def test_session_setting_selects_database_backend(self, spark):
        assert isinstance(database_for_run(spark, "job"), CatalogDatabase)
        with session_settings(spark, {JDBC_URL_SETTING: "jdbc:derby:memory:unused"}):
            assert isinstance(database_for_run(spark, "job"), JdbcDatabase)


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(st.lists(st.none() | st.text(" ,\"'\\\r\n\t#aé😀", max_size=6), max_size=20))
@example(["text", "NULL", '""', "\r\n", " ", "#", "\\", None, ""])
def test_csv_export_round_trips_text(spark, tmp_path_factory, texts):
    timestamp = datetime(2019, 3, 10, 2, 30, 0, 123456)
    schema = "text string, time timestamp_ntz, again string"
    df = create_df(
        spark, schema, [*((text, timestamp, text) for text in texts), (None,) * 3]
    )
    exported_df = export_csv(df, str(tmp_path_factory.getbasetemp() / "export"))
    assert_rows_equal(
        exported_df,
        [*((text or None, timestamp, text or None) for text in texts), (None,) * 3],
    )


def test_skewed_partition_is_written_by_multiple_tasks(spark, tmp_path):
    day = when(col("id") % 100 == 0, col("id") % 700).otherwise(-1)
    skewed_df = spark.range(0, 1_000_000, numPartitions=8).withColumn("day", day)
    overwrite_dataset(skewed_df, str(tmp_path), ["day"])
    assert len(list_parquet_files(tmp_path / "day=-1")) > 2
    assert read_dataset(spark, str(tmp_path), skewed_df.schema).count() == 1_000_000


def test_overwrite_preserves_data_on_failure_and_drops_stale_partitions(
    spark, tmp_path
):
    schema = "id int, day int"
    rows = [(1, 1), (2, None)]
    overwrite_dataset(create_df(spark, schema, rows), str(tmp_path), ["day"])
    unwritable_df = create_df(spark, schema, [(3, 1)]).withColumn("day", lit("x" * 300))
    with pytest.raises(Exception, match="TASK_WRITE_FAILED|Mkdirs failed"):
        overwrite_dataset(unwritable_df, str(tmp_path), ["day"])
    assert_rows_equal(read_dataset(spark, str(tmp_path), schema), rows)
    overwrite_dataset(create_df(spark, schema, [(3, 1)]), str(tmp_path), ["day"])
    assert_rows_equal(read_dataset(spark, str(tmp_path), schema), [(3, 1)])


def test_folder_topic_assigns_unique_offsets(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"), "trips")
    for _ in range(2):
        topic.publish(
            create_df(spark, "msg_value binary", [(b"same",)] * 5).repartition(2)
        )
    assert (
        topic.read(spark).select("msg_partition", "msg_offset").distinct().count() == 10
    )


def test_kafka_records_are_converted_to_message_schema(spark):
    columns = "key binary, value binary, topic string, partition int, offset bigint"
    record = (None, b"{}", "trips", 1, 7, datetime(2019, 3, 10, 2, 30, tzinfo=UTC), 0)
    kafka_df = spark.createDataFrame(
        [record], f"{columns}, timestamp timestamp, timestampType int"
    )
    messages_df = from_kafka_records(kafka_df)
    assert dict(messages_df.dtypes) == MESSAGE_SCHEMA
    assert_rows_equal(
        messages_df, [(None, b"{}", "trips", 1, 7, datetime(2019, 3, 10, 2, 30), 0)]
    )
