"""Tests that compaction preserves all rows, including after an interrupted run is retried."""

import pyarrow.parquet as pq
import pytest

from curbline.sinks.compaction import PartitionedDataset
from tests.support import assert_rows_equal, create_df, list_parquet_files

SCHEMA = "zone int, day int"
ROWS = [
    (n * 7 % 13, day)
    for day, size in {1: 250, 2: 1, None: 30}.items()
    for n in range(size)
]


@pytest.fixture
def dataset(spark, tmp_path):
    create_df(spark, SCHEMA, ROWS).repartition(10).write.partitionBy("day").parquet(
        f"{tmp_path}/rows"
    )
    return PartitionedDataset(spark, f"{tmp_path}/rows", SCHEMA, "day")


def test_compaction_merges_and_sorts_small_files_idempotently(dataset, tmp_path):
    already_compact = list_parquet_files(tmp_path / "rows/day=2")
    assert dataset.compact(["zone"], rows_per_file=100) == 2
    files = list_parquet_files(tmp_path)
    assert already_compact < files and len(files) <= 7
    for zones in (pq.ParquetFile(file).read()["zone"].to_pylist() for file in files):
        assert zones == sorted(zones) and len(zones) <= 100
    assert_rows_equal(dataset.read(), ROWS)
    assert dataset.compact(["zone"], rows_per_file=100) == 0
    assert list_parquet_files(tmp_path) == files


def test_compaction_restores_partition_emptied_by_interrupted_swap(
    spark, dataset, monkeypatch
):
    original_copy = PartitionedDataset._copy

    def fail_during_swap(source, partition_dirs, target, *args):
        if target == dataset:
            create_df(spark, "zone int", []).write.parquet(
                f"{dataset.location}/day=1", "overwrite"
            )
            raise InterruptedError
        original_copy(source, partition_dirs, target, *args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(PartitionedDataset, "_copy", fail_during_swap)
        dataset.compact(["zone"], rows_per_file=100)
    dataset.compact(["zone"], rows_per_file=100)
    assert_rows_equal(dataset.read(), ROWS)
