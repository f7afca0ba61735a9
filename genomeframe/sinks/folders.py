"""Folders of output, put in place whole through the file system Spark uses."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _resolved(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def folder_exists(spark: SparkSession, path: str) -> bool:
    files, found = _resolved(spark, path)
    return files.exists(found)


def make_folder(spark: SparkSession, path: str) -> None:
    files, new = _resolved(spark, path)
    files.mkdirs(new)


def matching_names(spark: SparkSession, pattern: str) -> list[str]:
    """Names of the files and folders that a pattern with ``*`` fits."""
    files, wanted = _resolved(spark, pattern)
    return [status.getPath().getName() for status in files.globStatus(wanted) or []]


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    files, old = _resolved(spark, source)
    _, new = _resolved(spark, target)
    if not files.rename(old, new):
        raise OSError(f"could not move {source} to {target}")


def remove_folder(spark: SparkSession, path: str) -> None:
    files, found = _resolved(spark, path)
    files.delete(found, True)


def sibling(path: str, label: str) -> str:
    """A new name beside ``path``, hidden from readers of the folder above it."""
    parent, _, name = path.rstrip("/").rpartition("/")
    return f"{parent}/" * bool(parent) + f"_{name}.{label}-{uuid.uuid4().hex[:8]}"


def switch_folder(spark: SparkSession, written: str, path: str) -> None:
    """Put the finished folder ``written`` at ``path``. What stood there before is
    kept beside it as ``_<name>.old-<id>``, for its owner to remove."""
    if folder_exists(spark, path):
        move_folder(spark, path, sibling(path, "old"))
    move_folder(spark, written, path)
