"""Utilities for working directories on the cluster's shared storage.

Jobs store their intermediate data under ``spark.checkpoint.dir``, where it is accessible to every
executor and survives executor loss.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession


class Folder:
    """A directory on any Hadoop file system: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, location: str):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        path = self._path_class(location)
        self._files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri: str = self._files.makeQualified(path).toString()

    def __truediv__(self, name: str) -> str:
        return f"{self.uri}/{name}"

    def _path(self, name: str):
        return self._path_class(self / name)

    def make(self, name: str = "") -> None:
        """Create this directory or the named subdirectory."""
        self._files.mkdirs(self._path(name))

    def find(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob, relative to this directory."""
        depth = pattern.count("/") + 1
        matches = self._files.globStatus(self._path(pattern)) or []
        return sorted(
            "/".join(m.getPath().toString().split("/")[-depth:]) for m in matches
        )

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._files.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_file(self, name: str, content: bytes) -> None:
        """Atomically create a small file. The file must not already exist."""
        temp_name = f".draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._path(temp_name))
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file. The target must not already exist."""
        target = self._path(new_name)
        self._files.mkdirs(target.getParent())
        if self._files.exists(target) or not self._files.rename(
            self._path(name), target
        ):
            raise FileExistsError(self / new_name)

    def discard(self, name: str = "") -> None:
        """Recursively delete a directory. Use only on paths the caller created in this run."""
        self._files.delete(self._path(name), True)

    def discard_at_exit(self) -> None:
        """Create this directory, which must not exist, and delete it on application exit."""
        if self._files.exists(self._path("")):
            raise FileExistsError(self.uri)
        self.make()
        self._files.deleteOnExit(self._path(""))


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; a one-machine session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="curbline-"))
    return sc.getCheckpointDir()


def unique_name(purpose: str) -> str:
    """Generate a name that is unique across runs and valid for directories and catalog schemas."""
    return f"{purpose}_{uuid.uuid4().hex[:12]}"


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path on shared storage."""
    return f"{get_checkpoint_root(spark)}/curbline/{unique_name(purpose)}"


@cache
def _application_folder(spark: SparkSession) -> Folder:
    folder = Folder(spark, new_folder(spark, "application"))
    folder.discard_at_exit()
    return folder


def new_temp_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path for files backing lazy DataFrames, deleted on application exit."""
    return _application_folder(spark) / unique_name(purpose)


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[Folder]:
    """Yield a new directory for intermediate files and delete it when the context exits."""
    folder = Folder(spark, new_folder(spark, purpose))
    try:
        yield folder
    finally:
        folder.discard()


def materialize(frame: DataFrame, location: str | None = None) -> DataFrame:
    """Write a DataFrame to a new directory on shared storage and read it back.

    This truncates the lineage in a way that survives executor loss, and replaces the optimizer's
    size estimate with the actual size. If ``location`` is omitted, the files are deleted on
    application exit.
    """
    spark = frame.sparkSession
    location = location or new_temp_folder(spark, "table")
    frame.write.parquet(location)
    return spark.read.schema(frame.schema).parquet(location)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame within the context. Lineage is kept to recompute lost partitions."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def is_file_scan(frame: DataFrame) -> bool:
    """Return whether a DataFrame's optimized plan is a plain file scan."""
    return frame._jdf.queryExecution().optimizedPlan().nodeName() == "LogicalRelation"


def estimated_bytes(frame: DataFrame) -> int:
    """Return the optimizer's size estimate: exact for file scans, high for derived DataFrames."""
    return int(frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def input_bytes(frame: DataFrame) -> int:
    """Return the total size of the files and other sources that a DataFrame reads."""
    sources = frame._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(sources.apply(index).stats().sizeInBytes())
        for index in range(sources.size())
    )
