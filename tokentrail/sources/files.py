"""File system operations that Spark's readers and writers do not provide.

These use the session's Hadoop ``FileSystem``, so they work on any path Spark can read.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def has_content(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a non-hidden file or a directory with non-hidden entries."""
    fs, hadoop_path = resolve_path(spark, path)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return any(
        not entry.getPath().getName().startswith(("_", ".")) for entry in entries
    )


def find(spark: SparkSession, base_dir: str, pattern: str) -> list[str]:
    """Return the sorted paths under ``base_dir`` that match a glob pattern."""
    escaped_dir = re.sub(r"([\\*?\[\]{}])", r"\\\1", base_dir)
    fs, glob_path = resolve_path(spark, f"{escaped_dir}/{pattern}")
    return sorted(
        status.getPath().toString() for status in fs.globStatus(glob_path) or []
    )


def count_files(spark: SparkSession, base_dir: str, pattern: str) -> int:
    """Count the paths under ``base_dir`` that match a glob pattern."""
    fs, glob_path = resolve_path(spark, f"{base_dir}/{pattern}")
    return len(fs.globStatus(glob_path) or [])


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 file atomically, so readers never see a partial write."""
    fs, hadoop_path = resolve_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


def move(spark: SparkSession, path: str, target: str) -> None:
    """Move a file within a file system. The target must not already exist."""
    (fs, src_path), (_, dst_path) = resolve_path(spark, path), resolve_path(
        spark, target
    )
    fs.mkdirs(dst_path.getParent())
    if fs.exists(dst_path) or not fs.rename(src_path, dst_path):
        raise OSError(f"cannot move {path} to {target}")


def read_or_create_text(spark: SparkSession, path: str, text: str) -> str:
    """Read a small file, first creating it with ``text`` if it does not exist."""
    if not exists(spark, path):
        create_text(spark, path, text)
    return read_text(spark, path)
