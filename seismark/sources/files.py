"""File system helpers that work on any storage Spark can write to."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import SparkSession


def generate_unique_name() -> str:
    """Return a unique directory name that sorts by creation time."""
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:12]}"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_dir(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file within the same file system."""
    fs, source_path = _get_filesystem_and_path(spark, source)
    if not fs.rename(source_path, _get_filesystem_and_path(spark, target)[1]):
        raise OSError(f"Could not rename {source} to {target}")


def set_modification_time(spark: SparkSession, path: str, epoch_millis: int) -> None:
    """Set a file's modification time, which determines the order in which streams read files."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.setTimes(hadoop_path, epoch_millis, -1)


@contextmanager
def removed_afterwards(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a mutable list of paths, and recursively delete those still listed on exit."""
    cleanup_paths: list[str] = []
    try:
        yield cleanup_paths
    finally:
        for path in cleanup_paths:
            fs, hadoop_path = _get_filesystem_and_path(spark, path)
            fs.delete(hadoop_path, True)


@contextmanager
def temporary_folder(
    spark: SparkSession, parent: str, keep_on_failure: bool = False
) -> Iterator[str]:
    """Create a temporary directory under ``parent``, and delete only that directory on exit."""
    temp_dir = f"{parent}/{generate_unique_name()}"
    make_dirs(spark, temp_dir)
    with removed_afterwards(spark) as cleanup_paths:
        cleanup_paths += [] if keep_on_failure else [temp_dir]
        yield temp_dir
        cleanup_paths[:] = [temp_dir]


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
