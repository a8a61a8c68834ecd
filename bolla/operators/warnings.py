"""Warning messages: render, parse back, close and keep discards in step."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import between_markers, none_to_null, null_as_none
from .broadcasting import maybe_broadcast
from .dedup import NUMBER_GENRE_YEAR, SOURCE_PAGE, held_keys, with_document_year
from .inbox import replay_origin_columns

DISCARD, GAP, WARNING = "DISCARD", "GAP", "WARNING"


def open_of_genre(warnings: DataFrame, genre: str) -> DataFrame:
    return warnings.filter((F.col("message_genre") == genre) & F.col("status").eqNullSafe(True))


def discard_fields(text: str | Column = "message_text") -> dict[str, Column]:
    """Typed fields of a DISCARD text; the word None and bad values become NULL."""
    return {
        "document_number": none_to_null(between_markers(text, "[number: ", ", genre: ")).try_cast("int"),
        "document_genre": none_to_null(between_markers(text, ", genre: ", ", date: ")),
        "document_date": F.try_to_date(none_to_null(between_markers(text, ", date: ", "]")), "yyyy-MM-dd"),
        "error": F.trim(between_markers(text, "for error on ", " [number: ")),
        "document_source": between_markers(text, "of doc ", " discarded"),
        "page_number": between_markers(text, "Page ", " of doc ").try_cast("int"),
    }


def gap_fields(text: str | Column = "message_text") -> dict[str, Column]:
    """Document number and year of a GAP text."""
    return {
        "document_number": between_markers(text, "doc number ", " of year ").try_cast("int"),
        "document_year": between_markers(text, " of year ", None).try_cast("int"),
    }


_WARNING_RE = r"^Had similarity crash for \S+ .* on page (.*) of doc (.*)$"


def similarity_warning_fields(text: str | Column = "message_text") -> dict[str, Column]:
    """File and page named by a similarity WARNING text."""
    t = F.col(text) if isinstance(text, str) else text
    hit = t.rlike(_WARNING_RE)
    return {
        "page_number": F.when(hit, F.regexp_extract(t, _WARNING_RE, 1).try_cast("int")),
        "document_source": F.when(hit, F.regexp_extract(t, _WARNING_RE, 2)),
    }


def discard_messages(warnings: DataFrame) -> DataFrame:
    """Open DISCARD warnings parsed back into document key, errors, file and page."""
    return open_of_genre(warnings, DISCARD).select(
        "id", *[c.alias(n) for n, c in discard_fields().items()]
    ).select(
        "id", "document_number", "document_genre", "document_date", "error", "document_source", "page_number"
    )


def gap_messages(warnings: DataFrame) -> DataFrame:
    """Open GAP warnings parsed back into document number and year."""
    return open_of_genre(warnings, GAP).select("id", *[c.alias(n) for n, c in gap_fields().items()])


#: The whole form of GAP and DISCARD texts.
_GAP_FORM = r"^Found gap for doc number \d+ of year \d+$"
_DISCARD_FORM = r"(?s)^Page .* of doc .* discarded for error on .* \[number: .*, genre: .*, date: .*\]$"


def settled_warnings(warnings: DataFrame, stored: DataFrame) -> DataFrame:
    """Open GAP and DISCARD warnings whose document is ``stored`` by now: id and message_genre.

    A gap is settled by any document of its number and year.  A rejected page is
    settled by a document of its number, genre and year, or by one that was stored
    from the same page, also when resubmitted.  Only the keys of the open warnings
    are looked up, so the stored rows are scanned and not shuffled.
    """
    text = F.col("message_text")
    gap_number = ["document_number", "document_year"]
    open_gaps = open_of_genre(warnings, GAP).filter(text.rlike(_GAP_FORM)).select(
        "id", "message_genre", *[c.alias(n) for n, c in gap_fields().items()]
    )
    filled = held_keys(with_document_year(stored), open_gaps, gap_number)
    settled_gaps = open_gaps.join(filled, gap_number, "left_semi").select("id", "message_genre")

    fields = {n: c for n, c in discard_fields().items() if n != "error"}
    rejected = with_document_year(
        open_of_genre(warnings, DISCARD).filter(text.rlike(_DISCARD_FORM)).select("id", "message_genre", *[c.alias(n) for n, c in fields.items()])
    )
    origin = replay_origin_columns()
    resubmitted = stored.select(origin["origin_source"].alias("document_source"), origin["origin_page"].alias("page_number"))
    pages = stored.select(*SOURCE_PAGE).unionByName(resubmitted)
    by_page = held_keys(pages, rejected, SOURCE_PAGE).withColumn("_page", F.lit(True))
    by_number = held_keys(with_document_year(stored), rejected, NUMBER_GENRE_YEAR).withColumn("_number", F.lit(True))
    settled = rejected.join(by_page, SOURCE_PAGE, "left").join(by_number, NUMBER_GENRE_YEAR, "left").filter("_page or _number")
    return settled_gaps.unionByName(settled.select("id", "message_genre"))


def open_issues(warnings: DataFrame, discards: DataFrame) -> DataFrame:
    """Worklist of every open warning with its document, file and quarantine row."""
    genre = F.col("message_genre")
    d = discard_fields()
    g = gap_fields()
    w = similarity_warning_fields()
    first_discard = discards.filter(F.col("id_warning_message").isNotNull()).groupBy(
        F.col("id_warning_message").alias("id")
    ).agg(F.min("id").alias("discard_id"))
    return (
        warnings.filter(F.col("status").eqNullSafe(True))
        .select(
            "id",
            "message_genre",
            "message_date",
            F.when(genre == GAP, g["document_number"]).when(genre == DISCARD, d["document_number"]).alias(
                "document_number"
            ),
            F.when(genre == GAP, g["document_year"]).when(genre == DISCARD, F.year(d["document_date"])).alias(
                "document_year"
            ),
            F.when(genre == DISCARD, d["document_source"]).when(genre == WARNING, w["document_source"]).alias(
                "document_source"
            ),
            F.when(genre == DISCARD, d["page_number"]).when(genre == WARNING, w["page_number"]).alias("page_number"),
        )
        .join(first_discard, "id", "left")
    )


def render_discard(page: Column, source: Column, errors: Column, number: Column, genre: Column, date: Column) -> Column:
    """DISCARD text; unknown values print as None."""
    return F.format_string(
        "Page %s of doc %s discarded for error on %s [number: %s, genre: %s, date: %s]",
        null_as_none(page),
        source,
        errors,
        null_as_none(number),
        null_as_none(genre),
        null_as_none(F.date_format(date, "yyyy-MM-dd")),
    )


def render_gap(number: Column, year: Column) -> Column:
    return F.format_string("Found gap for doc number %d of year %d", number, year)


def render_similarity(kind: str, record: Column, page: Column, source: Column) -> Column:
    return F.format_string(
        "Had similarity crash for %s %s on page %s of doc %s", F.lit(kind), null_as_none(record), page, source
    )


def warned_years(warnings: DataFrame) -> DataFrame:
    """The years (document_year) of the documents that GAP and DISCARD warnings name, whatever their status."""
    year = F.when(F.col("message_genre") == GAP, gap_fields()["document_year"]).when(
        F.col("message_genre") == DISCARD, F.year(discard_fields()["document_date"])
    )
    return warnings.select(year.alias("document_year")).filter("document_year is not null").distinct()


def close_gap_warnings(page_keys: DataFrame, warnings: DataFrame) -> DataFrame:
    """Open GAP warnings whose (number, year) a scanned page now carries.

    ``page_keys`` holds document_number and document_date of every scanned
    page, whatever its outcome.  Every matching open warning closes, repeats
    included.  Returns id, document_number, document_year.
    """
    seen = (
        page_keys.filter(F.col("document_number").isNotNull() & F.col("document_date").isNotNull())
        .select("document_number", F.year("document_date").alias("document_year"))
        .distinct()
    )
    return gap_messages(warnings).join(seen, ["document_number", "document_year"], "left_semi").select(
        "id", "document_number", "document_year"
    )


def apply_warning_closures(warnings: DataFrame, closed_ids: DataFrame) -> DataFrame:
    """The warning table after setting status false on ``closed_ids`` (column id)."""
    closed = closed_ids.select("id").distinct().withColumn("_closed", F.lit(True))
    return (
        warnings.join(maybe_broadcast(closed), "id", "left")
        .withColumn("status", F.when(F.col("_closed"), F.lit(False)).otherwise(F.col("status")))
        .select("id", "message_genre", "message_text", "message_date", "status")
    )


def sync_discard_status(discards: DataFrame, warnings: DataFrame) -> DataFrame:
    """Each discard's open flag follows its warning's status (any genre).

    Returns id, id_warning_message, status and ``changed`` (status differs
    from the stored one).  A discard whose warning is missing keeps its own.
    """
    w = warnings.select(F.col("id").alias("id_warning_message"), F.col("status").alias("_warning_status"))
    return (
        discards.select("id", "id_warning_message", F.col("status").alias("_stored"))
        .join(w, "id_warning_message", "left")
        .select(
            "id",
            "id_warning_message",
            F.coalesce(F.col("_warning_status"), F.col("_stored")).alias("status"),
            (~F.coalesce(F.col("_warning_status"), F.col("_stored")).eqNullSafe(F.col("_stored"))).alias("changed"),
        )
    )


def _last_edits(edits: DataFrame) -> DataFrame:
    """(id_warning_message, wanted): the status that the last edit of each warning asks for."""
    last = F.max_by("status", F.struct("edited_at", "id"))
    return edits.groupBy("id_warning_message").agg(last.alias("wanted"))


def _edited(edits: DataFrame, warnings: DataFrame) -> DataFrame:
    """Edited warnings that exist, with their status after all edits and whether it changed."""
    wanted = _last_edits(edits).withColumnRenamed("id_warning_message", "id")
    return warnings.join(wanted, "id").select(
        "id", "message_genre", F.col("wanted").alias("status"), (~F.col("wanted").eqNullSafe(F.col("status"))).alias("changed")
    )


def _passed_on(edited: DataFrame, discards: DataFrame) -> DataFrame:
    """Quarantined pages whose own status changes with their edited DISCARD warning."""
    passing = edited.filter(F.col("message_genre") == DISCARD).select(F.col("id").alias("id_warning_message"), F.col("status").alias("wanted"))
    return discards.join(passing, "id_warning_message").filter(~F.col("wanted").eqNullSafe(F.col("status")))


def apply_warning_edits(edits: DataFrame, warnings: DataFrame, discards: DataFrame) -> DataFrame:
    """What edits by hand change: one row per edited warning that exists.

    Edits apply by time, then id.  A DISCARD warning passes its status on to
    its quarantined pages, even if it had that status before.  Returns id,
    message_genre, status, ``changed`` and ``discards_changed``.
    """
    edited = _edited(edits, warnings)
    pages = _passed_on(edited, discards).groupBy(F.col("id_warning_message").alias("id")).agg(F.count("*").alias("pages"))
    return edited.join(pages, "id", "left").select(
        "id", "message_genre", "status", "changed", F.coalesce("pages", F.lit(0)).cast("long").alias("discards_changed")
    )


def edited_statuses(edits: DataFrame, warnings: DataFrame, discards: DataFrame) -> DataFrame:
    """(id, kind, status) of every warning and quarantined page whose status the edits change."""
    edited = _edited(edits, warnings)
    changed = edited.filter("changed").select("id", F.lit("warning").alias("kind"), "status")
    return changed.unionByName(_passed_on(edited, discards).select("id", F.lit("discard").alias("kind"), F.col("wanted").alias("status")))
