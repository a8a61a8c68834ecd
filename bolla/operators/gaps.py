"""Numbering audit: yearly ranges, missing document numbers and gap warnings.

Documents are numbered per year across genres.  A gap is a number between a
year's smallest and largest number that no live or archived row carries.

Used numbers are kept as intervals.  They are found in buckets of numbers, so that
no year is one window task, and can be stored and merged with those of new
documents.  Holes are kept as ranges and expanded in bounded chunks, so one
misread number that opens a hole of millions never builds one huge array.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .warnings import discard_messages, gap_messages, render_gap

#: Width of a number bucket; one bucket's rows are ordered in one task.
BUCKET_WIDTH = 1 << 16
#: Largest run of gap numbers expanded from one array.
CHUNK = 10_000

_KEY = ["document_year", "document_number"]


def all_deliveries(delivery: DataFrame, history: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Live and archived rows together, repeats kept."""
    cols = columns or ["document_number", "document_genre", "document_date"]
    return delivery.select(*cols).unionByName(history.select(*cols))


def number_months(rows: DataFrame) -> DataFrame:
    """Distinct (year, number) with the highest month of its rows (partial aggregation)."""
    return (
        rows.filter(F.col("document_number").isNotNull() & F.col("document_date").isNotNull())
        .groupBy(
            F.year("document_date").alias("document_year"),
            F.col("document_number").cast("long").alias("document_number"),
        )
        .agg(F.max(F.month("document_date")).alias("month"))
    )


def yearly_number_range(rows: DataFrame) -> DataFrame:
    """Per year: smallest and largest number, rows, distinct numbers and missing count."""
    return (
        rows.filter(F.col("document_date").isNotNull())
        .groupBy(F.year("document_date").alias("document_year"))
        .agg(
            F.min("document_number").alias("min_num"),
            F.max("document_number").alias("max_num"),
            F.count(F.lit(1)).alias("documents"),
            F.count_distinct("document_number").alias("distinct_numbers"),
        )
        .withColumn(
            "missing",
            (F.col("max_num").cast("long") - F.col("min_num").cast("long") + 1 - F.col("distinct_numbers")),
        )
    )


def merged_numbers(intervals: DataFrame) -> DataFrame:
    """Intervals of one year that touch or overlap become one, with the highest month of them."""
    by_number = Window.partitionBy("document_year").orderBy("first_number", "last_number")
    reach = F.max("last_number").over(by_number.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("first_number") > reach + 1, F.lit(True)).cast("int")
    return (
        intervals.withColumn("begins", begins)
        .withColumn("interval", F.sum("begins").over(by_number))
        .groupBy("document_year", "interval")
        .agg(F.min("first_number").alias("first_number"), F.max("last_number").alias("last_number"), F.max("month").alias("month"))
        .drop("interval")
    )


def used_numbers(rows: DataFrame, bucket_width: int = BUCKET_WIDTH) -> DataFrame:
    """Intervals of used document numbers per year: document_year, first_number, last_number and their highest ``month``.

    Numbers are joined inside fixed-width buckets first, so that no task orders a
    whole year; what is left of a year are a few intervals.
    """
    numbers = number_months(rows).withColumn("bucket", F.floor(F.col("document_number") / F.lit(bucket_width)))
    in_bucket = Window.partitionBy("document_year", "bucket").orderBy("document_number")
    # Numbers without a hole between them are equally far from their row number.
    run = F.col("document_number") - F.row_number().over(in_bucket)
    runs = (
        numbers.withColumn("run", run)
        .groupBy("document_year", "bucket", "run")
        .agg(F.min("document_number").alias("first_number"), F.max("document_number").alias("last_number"), F.max("month").alias("month"))
        .drop("bucket", "run")
    )
    return merged_numbers(runs)


def holes(used: DataFrame) -> DataFrame:
    """Runs of missing numbers as ranges ``[gap_from, gap_to]`` with their month.

    ``used`` comes from ``used_numbers``.  ``document_month`` is the highest month
    among all rows of the year with a smaller number.
    """
    by_number = Window.partitionBy("document_year").orderBy("first_number")
    return used.select(
        "document_year",
        (F.col("last_number") + 1).alias("gap_from"),
        (F.lead("first_number").over(by_number) - 1).alias("gap_to"),
        F.max("month").over(by_number.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("document_month"),
    ).filter("gap_to is not null")


def expand_holes(ranges: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """One row per missing number; wide holes are split into chunks first."""
    chunks = ranges.select(
        "document_year",
        "document_month",
        "gap_to",
        F.explode(F.sequence(F.col("gap_from"), F.col("gap_to"), F.lit(chunk))).alias("chunk_from"),
    )
    return chunks.select(
        "document_year",
        "document_month",
        F.explode(
            F.sequence(F.col("chunk_from"), F.least(F.col("chunk_from") + (chunk - 1), F.col("gap_to")))
        ).alias("document_number"),
    )


def explained_by_discards(warnings: DataFrame) -> DataFrame:
    """Distinct (year, number) named by open DISCARD warnings."""
    return (
        discard_messages(warnings)
        .filter(F.col("document_number").isNotNull() & F.col("document_date").isNotNull())
        .select(F.year("document_date").alias("document_year"), "document_number")
        .distinct()
    )


def missing_numbers(used: DataFrame, warnings: DataFrame) -> DataFrame:
    """Every number missing between the ``used`` ones, with its month and whether a discard explains it."""
    gaps = expand_holes(holes(used))
    explained = explained_by_discards(warnings).withColumn("is_discard", F.lit(True))
    return gaps.join(explained, _KEY, "left").select(
        F.col("document_number").cast("int").alias("document_number"),
        F.col("document_year").cast("int").alias("document_year"),
        F.col("document_month").cast("int").alias("document_month"),
        F.coalesce(F.col("is_discard"), F.lit(False)).alias("is_discard"),
    )


def new_gaps(gaps: DataFrame, warnings: DataFrame) -> DataFrame:
    """Gaps neither explained by an open discard nor already warned about.

    Only open GAP warnings suppress a gap, so one closed by hand is raised
    again.  Adds the GAP ``message_text``.
    """
    warned = gap_messages(warnings).select(*_KEY).distinct()
    return (
        gaps.filter(~F.col("is_discard"))
        .join(warned, _KEY, "left_anti")
        .select("document_number", "document_year", render_gap(F.col("document_number"), F.col("document_year")).alias("message_text"))
    )


def delivery_gaps(rows: DataFrame, warnings: DataFrame) -> DataFrame:
    """Every missing number per year with its month and whether a discard explains it."""
    return missing_numbers(used_numbers(rows), warnings)


def gap_audit(rows: DataFrame, warnings: DataFrame) -> DataFrame:
    """New GAP warnings to raise: document_number, document_year, message_text."""
    return new_gaps(delivery_gaps(rows, warnings), warnings)
