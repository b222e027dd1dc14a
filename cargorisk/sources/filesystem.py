"""File operations on any Hadoop-compatible file system (HDFS, object stores, local)."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import SparkSession

_HADOOP = "org.apache.hadoop.fs"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> Iterator[str]:
    """List the names of a folder's direct children, excluding those Spark treats as hidden."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return iter(())
    # Fetch all paths as a single string to avoid several JVM calls per path.
    statuses = fs.listStatus(hadoop_path)
    paths = _get_jvm_member(spark._jvm, f"{_HADOOP}.FileUtil", "stat2Paths")(statuses)
    listing = _get_jvm_member(
        spark._jvm, "org.apache.commons.lang3.ArrayUtils", "toString"
    )(paths)
    names = f",{listing[1:-1]}".split(f",{fs.makeQualified(hadoop_path)}/")[1:]
    if len(names) != len(paths):
        names = [path.getName() for path in paths]
    return (name for name in names if not name.startswith(("_", ".")))


def get_file_count_and_size(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the recursive file count and total size in bytes of ``path``."""
    fs, hadoop_path = _resolve_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI that resolves the same way on every node."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file atomically. The file must not already exist."""
    folder, _, name = path.rpartition("/")
    fs, hadoop_path = _resolve_path(spark, path)
    _, temp_path = _resolve_path(spark, f"{folder}/.{name}.{uuid.uuid4().hex}")
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


def move(spark: SparkSession, path: str, target: str) -> None:
    """Move a file within the same file system. ``target`` must not already exist."""
    fs, source_path = _resolve_path(spark, path)
    _, target_path = _resolve_path(spark, target)
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"Cannot move {path} to {target}")


def delete_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder recursively. Intended for unneeded output that the caller just created."""
    fs, hadoop_path = _resolve_path(spark, folder)
    fs.delete(hadoop_path, True)


def disable_local_checksum_files(spark: SparkSession) -> None:
    """Disable local ``.crc`` sidecar files. Parquet pages have their own checksums."""
    get_local_fs = _get_jvm_member(spark._jvm, f"{_HADOOP}.FileSystem", "getLocal")
    get_local_fs(spark._jsc.hadoopConfiguration()).setWriteChecksum(False)


@lru_cache(maxsize=32)
def _get_jvm_member(jvm, class_name: str, name: str | None = None):
    """Return a Java class or static method, cached because each lookup is a JVM call."""
    return (
        getattr(_get_jvm_member(jvm, class_name), name)
        if name
        else getattr(jvm, class_name)
    )


@lru_cache(maxsize=256)
def _resolve_path_in_context(sc: SparkContext, path: str):
    hadoop_path = _get_jvm_member(sc._jvm, f"{_HADOOP}.Path")(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path


def _resolve_path(spark: SparkSession, path: str):
    return _resolve_path_in_context(spark.sparkContext, path)
