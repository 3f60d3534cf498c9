"""File utilities built on the Hadoop FileSystem API, so they work with any path that Spark can read."""

from __future__ import annotations

import re

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_COMPLETE = "_COMPLETE"


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _glob_status(spark: SparkSession, pattern: str) -> list[JavaObject]:
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return fs.globStatus(hadoop_path) or []


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a path or glob matches any file or folder."""
    return len(_glob_status(spark, path)) > 0


def require_input(spark: SparkSession, path: str) -> None:
    if not exists(spark, path):
        raise FileNotFoundError(f"input not found: {path}")


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def get_folder_size(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_matching_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted names of the files and folders that match a glob."""
    return sorted(status.getPath().getName() for status in _glob_status(spark, pattern))


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    write_bytes(spark, path, text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Write the marker file that `list_complete_folders` looks for. Creating a single file is atomic on any store."""
    write_text(spark, f"{folder}/{_COMPLETE}", "")


def list_complete_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted names of the folders that match a glob and have a completion marker."""
    return sorted(
        status.getPath().getParent().getName()
        for status in _glob_status(spark, f"{pattern}/{_COMPLETE}")
    )


class OwnedFolders:
    """Tracks the folders created by a running job, which are the only ones it may delete."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._created: set[str] = set()

    def claim(self, folder: str) -> str:
        """Register `folder` as owned by this job unless it already exists. Call this before writing to it."""
        if not exists(self._spark, folder):
            self._created.add(folder)
        return folder

    def release(self, folder: str) -> None:
        """Delete `folder` if this job created it; otherwise do nothing."""
        if folder in self._created:
            self._created.remove(folder)
            fs, hadoop_path = _resolve_hadoop_path(self._spark, folder)
            fs.delete(hadoop_path, True)
