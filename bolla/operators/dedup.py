"""Duplicate detection against the store and within one batch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .broadcasting import maybe_broadcast

SOURCE_PAGE = ["document_source", "page_number"]
NUMBER_GENRE_YEAR = ["document_number", "document_genre", "document_year"]


def with_document_year(df: DataFrame, date_col: str = "document_date") -> DataFrame:
    return df.withColumn("document_year", F.year(date_col))


def held_keys(stored: DataFrame, wanted: DataFrame, key: list[str]) -> DataFrame:
    """The distinct keys of ``wanted`` rows that ``stored`` has as well; NULL keys match nothing.

    The wanted keys are broadcast (after a size check), so that ``stored`` is
    scanned once and only its hits are shuffled.
    """
    return stored.select(*key).join(maybe_broadcast(wanted.select(*key).distinct()), key, "left_semi").distinct()


def flag_duplicates(batch: DataFrame, store: DataFrame) -> DataFrame:
    """Flag batch rows whose document is already stored.

    A row is a duplicate when the store has the same (document_source,
    page_number) or the same (document_number, document_genre, year of
    document_date).  The OR is answered with two equi-joins against the
    store's distinct keys, never with one OR join (which Spark can only run as
    a nested loop).  Adds ``is_duplicate`` and ``reason`` ('source_page',
    'number_genre_year', 'both' or NULL).
    """
    by_page = store.select(*SOURCE_PAGE).distinct().withColumn("_hit_page", F.lit(True))
    by_number = with_document_year(store).select(*NUMBER_GENRE_YEAR).distinct().withColumn("_hit_number", F.lit(True))
    flagged = (
        with_document_year(batch)
        .join(by_page, SOURCE_PAGE, "left")
        .join(by_number, NUMBER_GENRE_YEAR, "left")
        .drop("document_year")
    )
    page = F.coalesce(F.col("_hit_page"), F.lit(False))
    number = F.coalesce(F.col("_hit_number"), F.lit(False))
    return flagged.withColumns(
        {
            "is_duplicate": page | number,
            "reason": F.when(page & number, "both")
            .when(page, "source_page")
            .when(number, "number_genre_year"),
        }
    ).drop("_hit_page", "_hit_number")


def first_wins(batch: DataFrame, eligible: str | None = None) -> DataFrame:
    """Within one batch, the first page of each (number, genre, year) wins.

    The winner has the smallest document_source (code-point order), then
    page_number, then id.  Rows with an incomplete key never compete.  When
    ``eligible`` names a boolean column, only those rows compete and the others
    are left unflagged.  The winner per key is found with a partial
    aggregation (safe for one very hot key) and joined back, rather than
    sorting a hot key's rows in one window task.  Adds ``is_duplicate``.
    """
    keyed = with_document_year(batch)
    complete = F.col("document_number").isNotNull() & F.col("document_genre").isNotNull() & F.col(
        "document_year"
    ).isNotNull()
    if eligible is not None:
        complete = complete & F.coalesce(F.col(eligible), F.lit(False))
    order = F.struct("document_source", "page_number", "id")
    winners = (
        keyed.filter(complete)
        .groupBy(*NUMBER_GENRE_YEAR)
        .agg(F.min(order).alias("_winner"))
    )
    return (
        keyed.join(winners, NUMBER_GENRE_YEAR, "left")
        .withColumn(
            "is_duplicate",
            complete & F.col("_winner").isNotNull() & ~order.eqNullSafe(F.col("_winner")),
        )
        .drop("_winner", "document_year")
    )
