"""Replay of quarantined pages that come back through the inbox."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import patterns as P
from .inbox import replay_origin_columns
from .quality import complete_flag


def replay_discards(pages: DataFrame, discards: DataFrame) -> DataFrame:
    """Pair each resubmitted page with the open discard it replays.

    One row per replay page (repeats kept) and open discard with the page's
    origin file and page.  ``complete`` tells whether the discard can supply
    every business field.  Pages without an open discard give no row.
    """
    replays = pages.filter(F.col("document_source").rlike(P.PATTERN_DISCARD_DOC)).withColumns(
        replay_origin_columns()
    )
    open_rows = discards.filter(F.col("status").eqNullSafe(True)).select(
        F.col("document_source").alias("origin_source"),
        F.col("page_number").alias("origin_page"),
        F.col("id").alias("discard_id"),
        F.col("id_warning_message").alias("discard_warning_id"),
        complete_flag().alias("complete"),
        *[F.col(c).alias(f"corrected_{c}") for c in (
            "document_number", "document_genre", "document_date", "company_name", "delivery_city",
            "quantity", "delivery_date", "vehicle", "vehicle_driver", "distance")],
    )
    return replays.join(open_rows, ["origin_source", "origin_page"], "inner")
