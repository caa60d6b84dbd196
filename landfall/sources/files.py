"""File and directory operations for any Hadoop-compatible file system."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of `path`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a directory. The path must exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def find_last_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the last path, in sort order, that matches a glob pattern, or None."""
    fs, glob_path = _resolve_hadoop_path(spark, pattern)
    matches = fs.globStatus(glob_path)
    return matches[len(matches) - 1].getPath().toString() if matches else None


def list_matching_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the basename of every path that matches a glob pattern."""
    fs, glob_path = _resolve_hadoop_path(spark, pattern)
    return [match.getPath().getName() for match in fs.globStatus(glob_path) or ()]


def size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under `path`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def move(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory. `new_path` must not already exist."""
    (fs, source), (_, target) = _resolve_hadoop_path(spark, path), _resolve_hadoop_path(
        spark, new_path
    )
    fs.mkdirs(target.getParent())
    if fs.exists(target) or not fs.rename(source, target):
        raise FileExistsError(f"{new_path} was written by another run")


def delete_owned_path(spark: SparkSession, path: str) -> None:
    """Recursively delete `path`. Use only on uniquely named paths the caller created in this run."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)


def read_json(spark: SparkSession, path: str) -> Any:
    """Read one small JSON document."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def publish_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a JSON file atomically, raising `FileExistsError` if it already exists.

    Concurrent writers are detected only on file systems with atomic rename, such as HDFS.
    """
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    fs, hadoop_path = _resolve_hadoop_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(json.dumps(document, indent=1).encode())
    finally:
        stream.close()
    try:
        move(spark, temp_path, path)
    except FileExistsError:
        delete_owned_path(spark, temp_path)
        raise


def make_folder(spark: SparkSession, path: str) -> bool:
    """Create a directory if it does not exist. Return False on failure."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.mkdirs(hadoop_path)


def make_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named directory that is deleted when the application exits."""
    path = f"{parent}/landfall-scratch-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path
