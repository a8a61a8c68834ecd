"""Take back files that were ingested wrongly, with everything they left in the stored tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .inbox import replay_origin_columns
from .warnings import DISCARD, WARNING, discard_fields, similarity_warning_fields


def original_file(name: str = "document_source") -> Column:
    """The file a page first came in: that of a resubmitted page, else its own."""
    return F.coalesce(replay_origin_columns(name)["origin_source"], F.col(name))


def from_files(rows: DataFrame, files: list[str]) -> DataFrame:
    """``rows`` whose document_source is one of the original ``files`` or a page resubmitted from one.

    Resubmitted pages keep the beginning of the name, which lets the scan skip other files.
    """
    if not files:
        return rows.limit(0)
    begins = reduce(Column.__or__, (F.col("document_source").startswith(name.removesuffix(".pdf")) for name in files))
    return rows.filter(begins & original_file().isin(files))


def withdrawn_rows(tables: dict[str, DataFrame], warnings: DataFrame, files: list[str]) -> DataFrame:
    """(table_name, id) of all that the original ``files`` left: rows of ``tables``, and DISCARD and WARNING messages.

    Names match exactly.  GAP messages stay, as they belong to no file.
    """
    named = warnings.select(
        "id",
        F.when(F.col("message_genre") == DISCARD, discard_fields()["document_source"])
        .when(F.col("message_genre") == WARNING, similarity_warning_fields()["document_source"])
        .alias("document_source"),
    )
    found = [from_files(rows, files).select(F.lit(name).alias("table_name"), "id") for name, rows in {**tables, "delivery_warning": named}.items()]
    return reduce(DataFrame.unionByName, found)
