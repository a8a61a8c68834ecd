"""Folders whose content is replaced as a whole.

Each version is written to a folder of its own and becomes the current one
with a row in the list of versions, so a stopped run changes nothing.  Earlier
versions stay on disk until the folder's owner removes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import path_exists

VERSION_SCHEMA = "number long, path string, size long"


def versions(spark: SparkSession, folder: str) -> DataFrame:
    """The complete versions of a folder; one small row each."""
    listed = f"{folder.rstrip('/')}/versions"
    if path_exists(spark, listed):
        return spark.read.schema(VERSION_SCHEMA).parquet(listed)
    return spark.createDataFrame([], VERSION_SCHEMA)


def current_version(spark: SparkSession, folder: str) -> str | None:
    """Path of the current version, None before the first."""
    last = versions(spark, folder).orderBy(F.desc("number")).first()
    return last.path if last else None


def publish(spark: SparkSession, folder: str, write: Callable[[str], int], may_shrink: bool = True) -> str:
    """Let ``write`` fill a new path and make that the current version; returns the current path.

    ``write`` returns the size of what it wrote.  Unless the content
    ``may_shrink``, a version smaller than the current one is removed again.
    """
    last = versions(spark, folder).orderBy(F.desc("number")).first()
    number = last.number + 1 if last else 1
    path = f"{folder.rstrip('/')}/{number:06d}-{uuid.uuid4().hex[:8]}"
    size = write(path)
    if last and size < last.size and not may_shrink:
        made_here = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        made_here.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(made_here, True)
        return last.path
    spark.createDataFrame([(number, path, size)], VERSION_SCHEMA).write.mode("append").parquet(f"{folder.rstrip('/')}/versions")
    return path
