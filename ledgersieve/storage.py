"""Utilities for paths, small files and scratch tables on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import tempfile
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

REPLACED_NAME = "_replaced"


@dataclass(frozen=True)
class Location:
    """A file or folder accessed using the session's Hadoop configuration."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def _resolve(self):
        sc = self.spark.sparkContext
        path = sc._jvm.org.apache.hadoop.fs.Path(self.path)
        fs = path.getFileSystem(sc._jsc.hadoopConfiguration())
        return fs, fs.makeQualified(path)

    def uri(self) -> str:
        """Return the path as an absolute, percent-encoded URI."""
        return self._resolve()[1].toUri().toASCIIString()

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def parent(self) -> Location:
        return Location(self.spark, self._resolve()[1].getParent().toString())

    def children(self) -> list[str]:
        """Return the names of the folder's direct children, or an empty list if it is missing."""
        fs, path = self._resolve()
        statuses = fs.listStatus(path) if fs.exists(path) else []
        return [status.getPath().getName() for status in statuses]

    def make_folder(self) -> None:
        fs, path = self._resolve()
        fs.mkdirs(path)

    def move_to(self, target: Location) -> None:
        """Rename this path to ``target``, which must not exist."""
        (fs, source), (_, destination) = self._resolve(), target._resolve()
        if fs.exists(destination):
            raise FileExistsError(
                f"{target.path} exists already, and is left as it is."
            )
        fs.mkdirs(destination.getParent())
        if not fs.rename(source, destination):
            raise OSError(f"{self.path} could not be moved to {target.path}")

    def set_aside(self) -> None:
        """Archive this path by moving it to the sibling ``_replaced``, which no job cleans up."""
        archive_id = (
            f"{time.strftime('%Y%m%dT%H%M%SZ', time.gmtime())}-{uuid.uuid4().hex[:8]}"
        )
        self.move_to(
            self.parent() / REPLACED_NAME / archive_id / self._resolve()[1].getName()
        )

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the folder."""
        fs, path = self._resolve()
        return fs.getContentSummary(path).getLength()

    def overlaps(self, other: Location) -> bool:
        """Return whether the two paths are equal or one contains the other."""
        self_uri, other_uri = (
            f"{location.uri().rstrip('/')}/" for location in (self, other)
        )
        return self_uri.startswith(other_uri) or other_uri.startswith(self_uri)

    def check_replaceable(self, *allowed_globs: str) -> None:
        """Raise unless every entry in the folder is hidden or matches one of ``allowed_globs``.

        This prevents a job from overwriting an unrelated folder that was specified by mistake.
        """
        fs, path = self._resolve()
        if not fs.exists(path):
            return
        pattern = (
            f"{escape_glob(self.path)}/{{{','.join([*allowed_globs, '_*', '.*'])}}}"
        )
        matches = fs.globStatus(Location(self.spark, pattern)._resolve()[1]) or []
        if len(matches) != len(fs.listStatus(path)):
            raise FileExistsError(
                f"{self.path} is not an earlier output, and is left as it is."
            )

    def read_text(self) -> str:
        fs, path = self._resolve()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def read_json(self) -> Any:
        """Parse the file as JSON. A missing or corrupt file raises instead of reading as empty."""
        try:
            return json.loads(self.read_text() if self.exists() else "")
        except ValueError as exc:
            raise ValueError(
                f"{self.path} is missing or damaged; nothing is changed."
            ) from exc

    def write_bytes(self, content: bytes) -> None:
        """Write a small file, overwriting it if it exists."""
        fs, path = self._resolve()
        stream = fs.create(path, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())


def escape_glob(path: str) -> str:
    """Escape the characters that Spark's readers would interpret as glob syntax."""
    return "".join(f"\\{char}" if char in "\\*?[]{}" else char for char in path)


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Name a new folder under ``spark.checkpoint.dir``, which outlives any executor.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgersieve-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/ledgersieve/{purpose}_{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a new scratch folder path that is deleted on success and kept on failure."""
    folder = Location(spark, new_scratch_path(spark, purpose))
    yield folder.path
    fs, path = folder._resolve()
    fs.delete(path, True)


@contextmanager
def staging_folder(parent: Location) -> Iterator[Location]:
    """Yield a hidden staging folder to write and move into place. Leftovers are deleted on exit."""
    folder = parent / f"_staging-{uuid.uuid4().hex}"
    try:
        yield folder
    finally:
        fs, path = folder._resolve()
        fs.delete(path, True)


def write_new(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to a path that must not exist, and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(path))


def write_with_metric(
    df: DataFrame, path: str, metric: Column
) -> tuple[DataFrame, Any]:
    """Like :func:`write_new`, but also return the aggregate ``metric`` observed while writing."""
    observation = Observation()
    written_df = write_new(df.observe(observation, metric.alias("metric")), path)
    return written_df, observation.get["metric"]


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Truncate lineage via a scratch table, so downstream joins are planned on its actual size."""
    return write_new(df, new_scratch_path(df.sparkSession, purpose))


def materialize_with_metric(
    df: DataFrame, purpose: str, metric: Column
) -> tuple[DataFrame, Any]:
    """Like :func:`materialize`, but also return ``metric``; see :func:`write_with_metric`."""
    return write_with_metric(df, new_scratch_path(df.sparkSession, purpose), metric)
