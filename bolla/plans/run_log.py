"""The run log: what every batch adds to the stored tables, committed as a whole.

Each log table is append-only and partitioned by ``batch_id``
(``<log>/<table>/batch_id=.../``).  A batch ends with one row in ``commits``,
which names the tables it wrote to.  Only committed batches are read, so
whatever a crashed one left behind counts for nothing, and its number goes to
the next batch, which writes over it.  Nightly runs, streams and hand-made
changes share one sequence of numbers.  One writer at a time is assumed.

After many batches a snapshot takes their place (``plans.state``): it holds the
tables as of its last batch, and runs read it and the batches after it.

Every write also feeds a journal, ``changed_periods``: the months whose
reports it changes and the years whose numbering it changes.  Reports and
audits catch up from there, whatever kind of change it was.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from ..functions.text import moment
from ..sources.tables import path_exists

#: One row per finished batch.  ``origin`` tells what it was made from, if that can come again.
COMMIT_SCHEMA = "batch_id string, origin string, as_of timestamp_ntz, tables array<string>"

#: One row per snapshot: the last batch in it, and its folder.
SNAPSHOT_SCHEMA = "batch_id string, path string"

#: Months whose reports changed, and years (without a month) whose numbering did.
JOURNAL_SCHEMA = "scope string, year int, month int, batch_id string"
REPORTS, NUMBERING = "reports", "numbering"


def log_path(log: str, table: str) -> str:
    return f"{log.rstrip('/')}/{table}"


def last_snapshot(spark: SparkSession, log: str | None) -> Row | None:
    """(batch_id, path) of the last complete snapshot."""
    if not log or not path_exists(spark, log_path(log, "snapshots")):
        return None
    return spark.read.schema(SNAPSHOT_SCHEMA).parquet(log_path(log, "snapshots")).orderBy(F.desc("batch_id")).first()


def _block(batch_id: str) -> int:
    """Commits lie in folders of a hundred, so that those before a snapshot needn't be read."""
    return int(batch_id) // 100


def commits(spark: SparkSession, log: str | None) -> DataFrame:
    """The finished batches of a run log; their number grows with the runs, not with the documents."""
    columns = [field.split()[0] for field in COMMIT_SCHEMA.split(", ")]
    snapshot, found = last_snapshot(spark, log), spark.createDataFrame([], COMMIT_SCHEMA)
    if snapshot:
        found = spark.read.schema(COMMIT_SCHEMA).parquet(f"{snapshot.path}/commits")
    if log and path_exists(spark, log_path(log, "commits")):
        since = snapshot.batch_id if snapshot else "0"
        rows = spark.read.schema(f"{COMMIT_SCHEMA}, block int").parquet(log_path(log, "commits"))
        found = found.unionByName(rows.filter((F.col("block") >= _block(since)) & (F.col("batch_id") > since)).select(*columns))
    return found


def last_batch_id(spark: SparkSession, log: str | None) -> str:
    """The number of the last finished batch, padded so that numbers sort as text; zeros before the first."""
    return f"{int(commits(spark, log).agg(F.max('batch_id')).first()[0] or 0):012d}"


def next_batch_id(spark: SparkSession, log: str | None) -> str:
    return f"{int(last_batch_id(spark, log)) + 1:012d}"


def _commit(spark: SparkSession, log: str, batch_id: str, as_of: dt.datetime, tables: list[str], origin: str | None) -> None:
    row = spark.range(1).select(
        F.lit(batch_id).alias("batch_id"),
        F.lit(origin).cast("string").alias("origin"),
        moment(as_of).alias("as_of"),
        F.lit(tables).cast("array<string>").alias("tables"),
        F.lit(_block(batch_id)).alias("block"),
    )
    row.write.mode("append").partitionBy("block").parquet(log_path(log, "commits"))


def record(spark: SparkSession, log: str, tables: dict[str, DataFrame], as_of: dt.datetime, origin: str | None = None) -> str:
    """Write the rows of one batch and commit it; returns its id.

    A batch without rows is committed only if it has an ``origin``, which must
    not be processed again.
    """
    batch_id, written = next_batch_id(spark, log), []
    for table, rows in tables.items():
        counted = Observation()
        (
            rows.withColumn("batch_id", F.lit(batch_id))
            .observe(counted, F.count(F.lit(1)).alias("rows"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(log_path(log, table))
        )
        if counted.get["rows"]:
            written.append(table)
    if written or origin:
        _commit(spark, log, batch_id, as_of, written, origin)
    return batch_id


def logged(spark: SparkSession, log: str | None, table: str, schema=None, after: str = "") -> DataFrame | None:
    """Rows of one log table from the committed batches after number ``after``; None when there are none."""
    if not log or not path_exists(spark, log_path(log, table)):
        return None
    written = [r.batch_id for r in commits(spark, log).filter(F.array_contains("tables", table) & (F.col("batch_id") > after)).collect()]
    if not written:
        return None
    # Each batch is a folder: those not asked for are neither listed nor read.
    paths = [f"{log_path(log, table)}/batch_id={batch_id}" for batch_id in written]
    reader = spark.read.option("basePath", log_path(log, table))
    rows = (reader.schema(schema) if schema else reader).parquet(*paths)
    return rows.withColumn("batch_id", F.lpad(F.col("batch_id").cast("string"), 12, "0"))


def read_log(spark: SparkSession, log: str, table: str) -> DataFrame:
    """One table of the run log, all committed batches; an empty frame without columns before its first row."""
    rows = logged(spark, log, table)
    return spark.createDataFrame([], "batch_id string") if rows is None else rows


def journal(deliveries: DataFrame | None = None, gaps: DataFrame | None = None) -> DataFrame:
    """Journal rows for added, changed or removed ``deliveries``, and for years (document_year) of changed ``gaps``."""
    found = []
    if deliveries is not None:
        found.append(deliveries.select(F.lit(REPORTS).alias("scope"), F.year("delivery_date").alias("year"), F.month("delivery_date").alias("month")))
        gaps_of = deliveries.select(F.year("document_date").alias("document_year"))
        gaps = gaps_of if gaps is None else gaps.select("document_year").unionByName(gaps_of)
    if gaps is not None:
        found.append(gaps.select(F.lit(NUMBERING).alias("scope"), F.col("document_year").cast("int").alias("year"), F.lit(None).cast("int").alias("month")))
    rows = found[0] if len(found) == 1 else found[0].unionByName(found[1])
    return rows.filter("year is not null").distinct()


def _mark_path(log: str, scope: str) -> str:
    return log_path(log, f"done_{scope}")


def done_until(spark: SparkSession, log: str, scope: str) -> str | None:
    """The last batch whose journal rows of ``scope`` have been dealt with; None before the first time."""
    path = _mark_path(log, scope)
    row = spark.read.schema("batch_id string").parquet(path).first() if path_exists(spark, path) else None
    return row.batch_id if row else None


def mark_done(spark: SparkSession, log: str, scope: str, batch_id: str) -> None:
    """Remember ``batch_id`` for ``done_until``; if this breaks off, the work is merely done again."""
    spark.range(1).select(F.lit(batch_id).alias("batch_id")).write.mode("overwrite").parquet(_mark_path(log, scope))


def changed_since(spark: SparkSession, log: str | None, scope: str, batch_id: str) -> DataFrame:
    """Distinct (year, month) that the batches after ``batch_id`` changed in one ``scope`` of the journal."""
    rows = logged(spark, log, "changed_periods", JOURNAL_SCHEMA, after=batch_id)
    if rows is None:
        return spark.createDataFrame([], "year int, month int")
    return rows.filter(F.col("scope") == scope).select("year", "month").distinct()
