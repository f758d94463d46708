"""Data that is replaced as a whole: each version is written beside the earlier ones.

A version is a folder ``version-<number>-<id>`` and counts once it holds the marker ``_SUCCESS``.
A write that fails or is still running leaves the version before it in use, and readers that
began with an earlier version keep it.
"""

from __future__ import annotations

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

COMPLETE = "_SUCCESS"


def locate(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """The file system of ``path`` and the path in its terms."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    files, place = locate(spark, path)
    return files.exists(place)


def _complete_names(spark: SparkSession, path: str) -> list[str]:
    files, place = locate(spark, path)
    if not files.exists(place):
        return []
    names = [status.getPath().getName() for status in files.listStatus(place)]
    return sorted(name for name in names if name.startswith("version-") and exists(spark, f"{path}/{name}/{COMPLETE}"))


def newest_version(spark: SparkSession, path: str) -> str | None:
    """The folder of the newest complete version under ``path``."""
    names = _complete_names(spark, path)
    return f"{path}/{names[-1]}" if names else None


def next_version(spark: SparkSession, path: str) -> str:
    """A folder, not yet made, for the version after the newest complete one."""
    names = _complete_names(spark, path)
    number = int(names[-1].split("-")[1]) + 1 if names else 1
    return f"{path}/version-{number:010d}-{uuid.uuid4().hex[:8]}"


def mark_complete(spark: SparkSession, version: str) -> None:
    """Put a version of several tables into use (Spark itself marks a single table)."""
    files, marker = locate(spark, f"{version}/{COMPLETE}")
    files.create(marker, False).close()
