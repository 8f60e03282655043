"""Hadoop file system helpers for operations that Spark's readers and writers don't provide."""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import SparkSession


def join(base_path: str, *parts: str) -> str:
    """Join path components onto ``base_path``, which may be a URL."""
    return posixpath.join(base_path, *parts)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the files and directories matching a path or glob pattern."""
    file_system, path = _resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString() for status in file_system.globStatus(path) or []
    ]


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether a path or glob pattern has any matches."""
    file_system, path = _resolve_hadoop_path(spark, pattern)
    return bool(file_system.globStatus(path))


def has_entry(spark: SparkSession, directory: str, name: str) -> bool:
    """Return whether ``directory`` is a directory containing an entry called ``name``."""
    file_system, path = _resolve_hadoop_path(spark, directory)
    return file_system.isDirectory(path) and file_system.exists(path.suffix(f"/{name}"))


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` is a regular file."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.isFile(path)


def size(spark: SparkSession, directory: str) -> int:
    """Return the total size in bytes of all files under ``directory``."""
    file_system, path = _resolve_hadoop_path(spark, directory)
    return file_system.getContentSummary(path).getLength()


def is_same_path(spark: SparkSession, left_path: str, right_path: str) -> bool:
    """Return whether two paths resolve to the same fully qualified location."""
    left, right = (
        _resolve_hadoop_path(spark, location) for location in (left_path, right_path)
    )
    return left[0].makeQualified(left[1]).equals(right[0].makeQualified(right[1]))


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Write a small text file, such as a marker or a run's configuration."""
    file_system, path = _resolve_hadoop_path(spark, location)
    stream = file_system.create(path)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small text file."""
    file_system, path = _resolve_hadoop_path(spark, location)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


class ScratchFolder:
    """A uniquely named directory owned by this run. A run may only delete directories it owns."""

    def __init__(self, spark: SparkSession, parent_dir: str, prefix: str):
        self.path = join(parent_dir, f"{prefix}-{uuid.uuid4().hex}")
        self._spark = spark

    def hand_over(self, pattern: str, target_dir: str) -> None:
        """Move the files matching ``pattern`` into ``target_dir``."""
        file_system, target_path = _resolve_hadoop_path(self._spark, target_dir)
        for location in glob_paths(self._spark, join(self.path, pattern)):
            source_path = _resolve_hadoop_path(self._spark, location)[1]
            if not file_system.rename(
                source_path, target_path.suffix(f"/{source_path.getName()}")
            ):
                raise OSError(f"{location} couldn't be moved to {target_dir}")

    def remove(self) -> None:
        file_system, path = _resolve_hadoop_path(self._spark, self.path)
        file_system.delete(path, True)


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
