"""Drain an inbox folder as a stream of files.

Each micro-batch holds the files that arrived since the last one, in any
format Spark can stream (decoded page tables, or binary documents with a
decoder).  ``foreachBatch`` runs the whole daily run on it: ingest, then the
numbering audit, then the report refresh, so audits and reports run only
when a file arrived.  Spark's file source remembers which files it has read
in the checkpoint, so each file is ingested once, a stopped stream resumes
where it left off, and a file dropped again under a new name is read again.

Duplicate keys stay valid for a whole year and late pages are legitimate, so
a watermark would drop correct data; the state lives in the run log instead
(see ``plans.daily``).  The checkpoint gives the stream its identity: a micro-batch
that comes again after it was committed is not ingested twice, and a stream with
a new checkpoint is another one.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ..plans.daily import daily_run
from ..schemas import PAGE_SCHEMA
from ..sources.documents import BytesDecoder, document_pages


def stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that Spark keeps in a started stream's checkpoint."""
    return json.loads(spark.read.text(f"{checkpoint.rstrip('/')}/metadata").first()[0])["id"]


def inbox_page_stream(spark: SparkSession, inbox_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of decoded inbox pages: Parquet files with the page layout."""
    reader = spark.readStream.schema(PAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(inbox_dir)


def inbox_document_stream(
    spark: SparkSession, inbox_dir: str, decoder: BytesDecoder, glob: str = "*.pdf"
) -> DataFrame:
    """Stream of pages decoded from binary documents arriving in ``inbox_dir``."""
    files = spark.readStream.format("binaryFile").option("pathGlobFilter", glob).load(inbox_dir)
    return document_pages(files, decoder)


def ingest_stream(
    pages: DataFrame,
    store: str,
    log: str,
    checkpoint: str,
    reports_dir: str | None = None,
    clock: Callable[[], dt.datetime] = dt.datetime.now,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the stream that runs the daily run on every micro-batch of ``pages``.

    With ``available_now`` the stream drains what is in the inbox and stops;
    otherwise it polls every ``processing_time``.  ``clock`` gives the run
    time of a micro-batch (the recording date of its deliveries).
    """

    def each_batch(batch: DataFrame, epoch_id: int) -> None:
        if batch.isEmpty():
            return
        daily_run(
            batch.sparkSession,
            batch,
            store,
            log,
            clock(),
            reports_dir=reports_dir,
            origin=f"{stream_id(batch.sparkSession, checkpoint)}/{epoch_id}",
        )

    writer = pages.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
