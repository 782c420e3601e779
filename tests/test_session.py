"""Tests for checkpoint and scratch directories, temporary settings and concurrent actions."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from curbline.session import run_concurrently, session_settings
from curbline.storage import materialize, scratch_folder, get_checkpoint_root


def make_stub_session(master, settings):
    """Return a minimal session stub for resolving the checkpoint root without a cluster."""
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(sparkContext=context, conf=settings)


def test_checkpoint_root_comes_from_cluster_config():
    session = make_stub_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///checkpoints/"}
    )
    assert get_checkpoint_root(session) == "hdfs:///checkpoints"


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_checkpoint_root_has_no_local_fallback_on_cluster(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(make_stub_session(master, {}))


def test_scratch_folder_is_deleted_on_exit(spark):
    with scratch_folder(spark, "test") as scratch_dir:
        assert materialize(spark.range(3), scratch_dir / "numbers").count() == 3
    assert not Path(scratch_dir.uri.removeprefix("file:")).exists()


def test_session_settings_are_restored_after_failure(spark):
    settings = {
        "spark.sql.shuffle.partitions": "99",
        "spark.sql.files.maxPartitionBytes": "1m",
    }
    original_conf = spark.conf.getAll
    with pytest.raises(ZeroDivisionError), session_settings(spark, settings):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "99"
        raise ZeroDivisionError
    assert spark.conf.getAll == original_conf


def test_run_concurrently_returns_results_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(2).count, spark.range(3).count) == [2, 3]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(2).count, lambda: 1 / 0)
