"""Inbox bookkeeping: which files to read, in what order, and which are replays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import patterns as P
from .broadcasting import maybe_broadcast


def is_inbox_name(name_col: str = "document_source"):
    """True for delivery-note file names (``YYYY_MM_DDT_nnnn_nnnn[_Pnnn...].pdf``)."""
    return F.col(name_col).rlike(P.PATTERN_WORKING_DOC)


def scan_inbox(pages: DataFrame, name_col: str = "document_source") -> DataFrame:
    """One row per valid inbox file: its page rows and whether it is a replay.

    Names that are not delivery-note files are skipped.  Processing order is
    ascending name by code point (binary string order in Spark).
    """
    return (
        pages.filter(is_inbox_name(name_col))
        .groupBy(name_col)
        .agg(F.count(F.lit(1)).alias("page_rows"))
        .withColumn("is_replay", F.col(name_col).rlike(r"_P\d{3}"))
        .orderBy(name_col)
    )


def replay_origin_columns(name_col: str = "document_source") -> dict:
    """Original file name and page of a resubmitted quarantined page; NULL otherwise.

    Only the first ``_Pnnn`` group names the page; later groups are ignored.
    """
    name = F.col(name_col)
    matched = name.rlike(P.PATTERN_DISCARD_DOC)
    return {
        "origin_source": F.when(matched, F.concat(F.regexp_extract(name, P.PATTERN_DISCARD_DOC, 1), F.lit(".pdf"))),
        "origin_page": F.when(matched, F.regexp_extract(name, P.PATTERN_DISCARD_DOC, 2).try_cast("int")),
    }


def parse_replay_name(pages: DataFrame, name_col: str = "document_source") -> DataFrame:
    """Distinct resubmitted file names with their origin file and page."""
    return (
        pages.select(name_col)
        .distinct()
        .filter(F.col(name_col).rlike(P.PATTERN_DISCARD_DOC))
        .withColumns(replay_origin_columns(name_col))
    )


def unprocessed_files(pages: DataFrame, *stored: DataFrame) -> DataFrame:
    """File drops (name, modification time) with no stored row recorded since.

    A drop is handled when a stored table has a row of the same file whose
    ``recording_date`` is not earlier than the file's modification time, so a
    file dropped again later with a newer time is processed again.
    """
    drops = (
        pages.filter(is_inbox_name())
        .groupBy("document_source", "file_modified")
        .agg(F.count_distinct("page_number").alias("pages"))
    )
    return not_recorded_since(drops, *stored)


def not_recorded_since(drops: DataFrame, *stored: DataFrame) -> DataFrame:
    """The file ``drops`` that no stored table has a row of, recorded at or after their modification time."""
    # The latest recording time per file is enough to answer "some row >= t".
    # Only stored rows of the inbox's own file names matter: the names are
    # broadcast (after a size check) to filter each table before aggregating.
    names = maybe_broadcast(drops.select("document_source").distinct())
    recorded = None
    for table in stored:
        part = table.select("document_source", "recording_date").join(names, "document_source", "left_semi")
        recorded = part if recorded is None else recorded.unionByName(part)
    if recorded is None:
        return drops
    last = recorded.groupBy("document_source").agg(F.max("recording_date").alias("_last_recorded"))
    return (
        drops.join(last, "document_source", "left")
        .filter(F.col("_last_recorded").isNull() | (F.col("_last_recorded") < F.col("file_modified")))
        .drop("_last_recorded")
    )
