"""Read the stored tables of a delivery store.

A store is a folder holding one Parquet dataset per table
(``<folder>/<name>.parquet``).  Timestamps are read as naive local time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = (
    "note_pages",
    "delivery",
    "delivery_history",
    "delivery_discard",
    "delivery_warning",
    "depot_config",
    "gazetteer",
    "routes",
)


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def _naive_timestamps(df: DataFrame) -> DataFrame:
    """Cast zoned timestamps to TIMESTAMP_NTZ; the stores keep naive local time."""
    casts = {
        f.name: F.col(f.name).cast(T.TimestampNTZType())
        for f in df.schema.fields
        if isinstance(f.dataType, T.TimestampType)
    }
    return df.withColumns(casts) if casts else df


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Load one stored table; column pruning and filters reach the Parquet scan."""
    return _naive_timestamps(spark.read.parquet(table_path(base, name)))


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


class Store:
    """Lazy access to the tables of one store folder."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base, name)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base, name)
