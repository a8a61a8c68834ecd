"""Intermediate tables and numbering shared by the operators.

Tables that several later jobs read are written once to the folder that all
executors share (``spark.checkpoint.dir``), so a lost executor costs no
recomputation of the work before them.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Most rows of a lookup table that is sent whole to every executor.
MAX_BROADCAST_ROWS = 200_000

#: Bits in one row of a bitmap, and most rows of it: 64 MB in all, however many keys are marked.
BITMAP_BITS = 1 << 15
BITMAP_ROWS = 1 << 14


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new path for ``name`` in the shared folder; nothing is created yet.

    Without ``spark.checkpoint.dir`` a local session gets a temporary folder;
    on a cluster the setting is required, as executors share no local disk.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not spark.sparkContext.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        base = tempfile.mkdtemp(prefix="bolla-shared-")
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to the shared folder and read back, which cuts its lineage."""
    path = shared_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_checked(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` with a broadcast hint if it has at most ``max_rows`` rows, else as it is.

    Above the bound the planner joins by shuffling, and adaptive execution
    splits skewed partitions.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def without(rows: DataFrame, dropped: DataFrame, key: str, max_rows: int = MAX_BROADCAST_ROWS, bitmap_rows: int = BITMAP_ROWS) -> DataFrame:
    """``rows`` whose ``key`` is not among ``dropped`` (key); rows without a key stay.

    More than ``max_rows`` keys are marked in a bitmap by their hashes.  Rows at
    clear places stay without a shuffle.  Of the others only the keys are
    shuffled, to find those that share a marked place by chance.  These are few
    unless very many keys are dropped; then the marked rows are shuffled, but no others.
    """
    dropped = written(dropped.distinct(), "dropped")
    if dropped.count() <= max_rows:
        return rows.join(F.broadcast(dropped), key, "left_anti")
    place = F.pmod(F.xxhash64(key), F.lit(BITMAP_BITS * bitmap_rows))
    places = {"__row": F.floor(place / BITMAP_BITS), "__bit": place % BITMAP_BITS}
    bitmap = written(dropped.withColumns(places).groupBy("__row").agg(F.bitmap_construct_agg("__bit").alias("__bits")), "bitmap")
    byte = F.conv(F.hex(F.substring("__bits", (F.col("__bit") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_marked = F.col(key).isNotNull() & F.coalesce(F.getbit(byte, (F.col("__bit") % 8).cast("int")) == 1, F.lit(False))
    looked_up = rows.withColumns(places).join(F.broadcast(bitmap), "__row", "left").withColumn("__marked", is_marked)
    looked_up = looked_up.drop("__row", "__bit", "__bits")
    marked, clear = looked_up.filter("__marked").drop("__marked"), looked_up.filter("not __marked").drop("__marked")
    by_chance = written(marked.select(key).distinct().join(dropped, key, "left_anti"), "marked-by-chance")
    return clear.unionByName(marked.join(broadcast_checked(by_chance), key, "left_semi"))


def number_rows(df: DataFrame, group: str, spread: Column, order: list[Column], into: str, parts: int) -> DataFrame:
    """Number the rows of each ``group`` from 0 without gaps, as column ``into``.

    A group is cut into ``parts`` slices by ``spread`` (any integer), each
    numbered by a task of its own and shifted by the rows of the slices before
    it, so that a group holding most rows is no single task.  ``df`` is read
    twice and should be a written table.
    """
    sliced = df.withColumn("__slice", F.pmod(spread, F.lit(parts)).cast("int"))
    before = Window.partitionBy(group).orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        sliced.groupBy(group, "__slice")
        .agg(F.count("*").alias("__rows"))
        .select(group, "__slice", F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__start"))
    )
    within = Window.partitionBy(group, "__slice").orderBy(*order)
    return (
        sliced.withColumn(into, F.row_number().over(within).cast("long") - 1)
        .join(broadcast_checked(starts), [group, "__slice"])
        .withColumn(into, F.col(into) + F.col("__start"))
        .drop("__slice", "__start")
    )


def pairs_of_chunks(df: DataFrame, key: str, rows: str, spread: str, chunk_rows: int) -> DataFrame:
    """Deal rows into buckets, as column ``bucket``, such that any two with equal ``key`` meet in one.

    ``rows`` tells how many rows have the row's key.  More than ``chunk_rows``
    are cut into chunks by a hash of ``spread``, and each pair of chunks is a
    bucket, so that no bucket grows with its key.
    """
    chunks = F.ceil(F.col(rows) / chunk_rows).cast("int")
    return (
        df.withColumn("__own", F.pmod(F.xxhash64(spread), chunks).cast("int"))
        .withColumn("__other", F.explode(F.sequence(F.lit(0), chunks - 1)))
        .withColumn("bucket", F.xxhash64(key, F.least("__own", "__other"), F.greatest("__own", "__other")))
        .drop("__own", "__other")
    )
