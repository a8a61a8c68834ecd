"""Spark session helpers."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

#: Settings every job of this library relies on.  ANSI mode stays on; text is
#: parsed with the ``try_`` functions so bad input becomes NULL, not an error.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "bolla", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Return a session with the library defaults, plus ``conf`` on top."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``, if any.

    The folder is also registered with the SparkContext so that
    ``DataFrame.checkpoint()`` writes there.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if path:
        sc = spark.sparkContext
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(path)
    return path


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once for the several jobs that read it.

    With a shared ``spark.checkpoint.dir`` the rows are written there and the
    lineage is cut, so a lost executor does not recompute the upstream work.
    Without one (a local session), the rows are persisted in memory and on
    disk; a lost block is then recomputed from the lineage.
    """
    persisted = df.persist(StorageLevel.MEMORY_AND_DISK)
    if checkpoint_dir(df.sparkSession):
        # Writing a checkpoint recomputes its input unless that is persisted.
        written = persisted.checkpoint(eager=True)
        persisted.unpersist()
        return written
    persisted.count()
    return persisted
