"""File system helpers for any Hadoop URI (local, HDFS, S3, ...)."""

import uuid

from pyspark.sql import SparkSession


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths matching a glob; a literal path matches itself if it exists."""
    fs, path = _resolve(spark, pattern)
    return sorted(status.getPath().toString() for status in fs.globStatus(path) or [])


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    fs, path = _resolve(spark, location)
    return fs.exists(path)


def size(spark: SparkSession, location: str) -> int:
    """Return the size of a file in bytes."""
    fs, path = _resolve(spark, location)
    return fs.getFileStatus(path).getLen()


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return ``location`` as a fully qualified URI, so a catalog resolves it to the same path."""
    fs, path = _resolve(spark, location)
    return fs.makeQualified(path).toString()


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create ``folder`` and its parents if they do not exist."""
    fs, path = _resolve(spark, folder)
    if not fs.mkdirs(path):
        raise OSError(f"Could not create {folder}")


def make_temp_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a unique subdirectory of ``parent``; only the subdirectory is deleted on exit."""
    folder = f"{parent}/{prefix}-{uuid.uuid4().hex}"
    make_folder(spark, folder)
    fs, path = _resolve(spark, folder)
    fs.deleteOnExit(path)
    return folder


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``, which must not exist yet."""
    fs, source_path = _resolve(spark, source)
    _, target_path = _resolve(spark, target)
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"Could not move {source} to {target}")


def _resolve(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
