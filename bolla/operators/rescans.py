"""Inbox pages of documents that are stored already, and where the two contradict each other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .dedup import NUMBER_GENRE_YEAR, SOURCE_PAGE, held_keys, with_document_year
from .extract import extract_fields
from .inbox import is_inbox_name
from .ingest import repair_names

#: The values that a page and a stored document are compared by.
COMPARED = [
    "document_number", "document_genre", "document_date", "company_name", "delivery_city", "quantity", "vehicle", "vehicle_driver",
]


def compare_rescans(pages: DataFrame, stored: DataFrame, roster: DataFrame) -> DataFrame:
    """One row per page and ``stored`` row of the same document (number, genre and year) or the same page of a file.

    ``stored`` holds source_table, id and the columns of a delivery.
    ``differences`` names the values that the page has and the stored row lacks or
    has otherwise; NULL if there are none.
    """
    read = materialize(extract_fields(pages.filter(is_inbox_name())).drop("page_text"))
    values = with_document_year(repair_names(read, roster)).select(*SOURCE_PAGE, "document_year", *COMPARED)
    found = materialize(values)
    held = with_document_year(stored).select("source_table", "id", *SOURCE_PAGE, "document_year", *COMPARED)
    same = {c: F.col(f"page.{c}") == F.col(f"held.{c}") for c in {*SOURCE_PAGE, *NUMBER_GENRE_YEAR}}

    def matched(key: list[str]) -> DataFrame:
        # Only stored rows that some page asks for are shuffled.
        hits = held.join(held_keys(held, found, key), key, "left_semi")
        condition = [same[c] for c in key]
        return found.alias("page").join(hits.alias("held"), condition)

    by_number = matched(NUMBER_GENRE_YEAR)
    number_too = F.coalesce(same["document_number"] & same["document_genre"] & same["document_year"], F.lit(False))
    by_page = matched(SOURCE_PAGE).filter(~number_too)
    differing = F.array_compact(
        F.array(*[F.when(F.col(f"page.{c}").isNotNull() & ~F.col(f"page.{c}").eqNullSafe(F.col(f"held.{c}")), F.lit(c)) for c in COMPARED])
    )

    def result(rows: DataFrame) -> DataFrame:
        return rows.select(
            "page.document_source",
            "page.page_number",
            "held.source_table",
            F.col("held.id").alias("stored_id"),
            F.nullif(F.array_join(differing, ", "), F.lit("")).alias("differences"),
        )

    return result(by_number).unionByName(result(by_page))
