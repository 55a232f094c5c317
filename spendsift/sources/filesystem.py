"""Hadoop FileSystem helpers for operations that DataFrame writers lack, on any file system Spark supports."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_STATUS_FILE = "_STATUS"
_COMPLETE = b"complete\n"


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, including the scheme, so that it resolves the same everywhere."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a directory. The path must exist."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def require_path(spark: SparkSession, path: str, description: str) -> str:
    """Return ``path`` if it exists; otherwise raise ``FileNotFoundError`` with ``description`` in the message."""
    if not exists(spark, path):
        raise FileNotFoundError(f"Cannot find {description} at {path}")
    return path


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, overwriting any existing one."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Create a temporary directory under ``parent`` and delete only that directory on exit."""
    path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` is marked as completely written."""
    fs, marker_path = _resolve(spark, f"{folder}/{_STATUS_FILE}")
    return fs.exists(marker_path) and fs.getFileStatus(marker_path).getLen() == len(
        _COMPLETE
    )


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Write the completion marker for ``folder``."""
    write_bytes(spark, f"{folder}/{_STATUS_FILE}", _COMPLETE)


def mark_incomplete(spark: SparkSession, folder: str) -> None:
    """Clear the completion marker in a single write, before the contents of ``folder`` are replaced."""
    write_bytes(spark, f"{folder}/{_STATUS_FILE}", b"")
