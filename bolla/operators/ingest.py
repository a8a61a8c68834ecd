"""Page ingest: inbox page text to stored deliveries, quarantine and warnings.

One batch of inbox pages is processed as a set, against the store as it was
before the batch:

1. pages of valid inbox files are read field by field (``extract``);
2. scanned plates and driver names are repaired against the roster;
3. a resubmitted quarantined page that still fails takes the values of its
   open quarantine row when an operator has completed that row;
4. pages whose document is already stored, or that an earlier page of the
   batch already carries, are duplicates;
5. every page that is not a duplicate gets a road distance;
6. each page gets one outcome, and the sinks are filters of that table.

Outcomes:

============  =====================================================  ==========
outcome       condition                                              stored as
============  =====================================================  ==========
accepted      fields read, not a duplicate, delivery rules pass      delivery
repaired      fields replayed from a completed quarantine row        delivery
duplicate     no errors left, document already stored or earlier     (set aside)
still_open    replayed, but its quarantine row is incomplete or       (set aside)
              breaks a delivery rule
discarded     fields missing or a delivery rule broken               discard
============  =====================================================  ==========

A page is processed in name order (file name, then modification time, then
page), so "earlier in the batch" is well defined.  The page text is dropped
right after extraction and only joined back for pages set aside, so no
later shuffle carries text.  Rows are keyed by a hash of the page
text; identical repeated rows of one file drop count once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import count
from typing import Protocol

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import moment
from ..schemas import BUSINESS_COLUMNS, DISTANCE_TYPE
from ..session import materialize
from .broadcasting import broadcast_if, is_small, lookup, maybe_broadcast
from .dedup import NUMBER_GENRE_YEAR, SOURCE_PAGE, held_keys
from .extract import extract_fields
from .geo import with_distance
from .inbox import is_inbox_name, replay_origin_columns
from .resolve import resolve_driver, resolve_vehicle, roster_entries
from .warnings import DISCARD, WARNING, render_discard, render_similarity

#: Identity of one page of one file drop.
PAGE_KEY = ["document_source", "file_modified", "page_number", "text_hash"]

ACCEPTED, REPAIRED, DUPLICATE, STILL_OPEN, DISCARDED = "accepted", "repaired", "duplicate", "still_open", "discarded"
#: Outcomes whose page is stored in ``delivery``.
STORED = (ACCEPTED, REPAIRED)
#: Outcomes whose page is set aside in the quarantine folder.
SET_ASIDE = (DUPLICATE, STILL_OPEN, DISCARDED)

#: Error code of a page whose values break a rule of the delivery table.
INSERT_DELIVERY = "INSERT_DELIVERY"

#: Rounds in which the duplicates of a batch are decided in parallel, before one task takes the rest if it is small enough.
PARALLEL_ROUNDS = 2

#: Most undecided pages that one task walks through.
MAX_CHAINED = 100_000

_POSITIVE_LONG = 0x7FFFFFFFFFFFFFFF


def stable_id(*parts: Column | str) -> Column:
    """Non-negative 64-bit id from a hash of its parts (same input, same id on a retry)."""
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    return F.xxhash64(*cols).bitwiseAND(F.lit(_POSITIVE_LONG))


def inbox_pages(pages: DataFrame) -> DataFrame:
    """Pages of valid inbox files with the hash of their text."""
    return pages.filter(is_inbox_name()).withColumn("text_hash", F.xxhash64("page_text"))


def read_fields(pages: DataFrame) -> DataFrame:
    """Typed fields of every distinct page of the batch; the text itself is dropped.

    ``pages`` comes from ``inbox_pages``.  Identical repeated rows of one file
    drop collapse into one page.
    """
    fields = extract_fields(pages).drop("page_text")
    return fields.dropDuplicates(PAGE_KEY).withColumn("delivery_date", F.col("document_date"))


def repair_names(fields: DataFrame, roster: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Resolved ``vehicle`` and ``vehicle_driver`` with their unmatched flags.

    Names are repaired only on pages whose plate line was read; elsewhere
    both stay NULL and nothing is flagged.
    """
    entries = roster_entries(roster)
    resolved = resolve_driver(
        resolve_vehicle(fields, roster, threshold, entries=entries), roster, threshold, entries=entries
    )
    read = F.col("raw_vehicle").isNotNull()
    return resolved.withColumns(
        {
            "vehicle": F.when(read, F.col("vehicle")),
            "vehicle_driver": F.when(read, F.col("vehicle_driver")),
            "vehicle_unmatched": read & F.col("vehicle_unmatched"),
            "driver_unmatched": read & F.col("driver_unmatched"),
        }
    )


def open_quarantine(discards: DataFrame) -> DataFrame:
    """One open quarantine row per (file, page): the one with the smallest id.

    ``complete`` is true when the ten business fields and the warning id are
    all filled in, which is what a replay needs.
    """
    values = F.struct(
        F.col("id").alias("discard_id"),
        F.col("id_warning_message").alias("discard_warning_id"),
        *[F.col(c).alias(f"corrected_{c}") for c in BUSINESS_COLUMNS],
    )
    return (
        discards.filter(F.col("status").eqNullSafe(True))
        .groupBy(F.col("document_source").alias("origin_source"), F.col("page_number").alias("origin_page"))
        .agg(F.min_by(values, F.col("id")).alias("_q"))
        .select("origin_source", "origin_page", "_q.*")
        .withColumn(
            "replay_complete",
            reduce(
                lambda a, b: a & b,
                [F.col("discard_warning_id").isNotNull()]
                + [F.col(f"corrected_{c}").isNotNull() for c in BUSINESS_COLUMNS],
            ),
        )
    )


def replay_corrections(fields: DataFrame, discards: DataFrame) -> DataFrame:
    """Apply completed quarantine rows to resubmitted pages that still fail.

    Adds origin_source, origin_page, discard_id, discard_warning_id,
    ``replayed`` (the page still fails and has an open quarantine row) and
    ``corrected`` (that row was complete and replaced every business field).
    A page whose own fields are all read is not replayed.
    """
    named = fields.withColumns(replay_origin_columns())
    replays = named.filter(F.col("origin_source").isNotNull() & (F.col("n_errors") > 0))
    wanted = replays.select("origin_source", "origin_page").distinct()
    # The open quarantine has one row per wanted key at most: one count bounds both sides.
    small = is_small(wanted)
    quarantine = open_quarantine(discards).join(
        broadcast_if(wanted, small), ["origin_source", "origin_page"], "left_semi"
    )
    # Most pages are not replays and have a NULL origin; broadcasting the few
    # quarantine rows keeps those NULL keys from meeting in one shuffle task.
    joined = named.join(broadcast_if(quarantine, small), ["origin_source", "origin_page"], "left")
    replayed = (F.col("n_errors") > 0) & F.col("discard_id").isNotNull()
    corrected = replayed & F.col("replay_complete")
    swapped = {c: F.when(corrected, F.col(f"corrected_{c}")).otherwise(F.col(c)) for c in BUSINESS_COLUMNS}
    swapped["distance"] = F.when(corrected, F.col("corrected_distance")).cast(DISTANCE_TYPE)
    return (
        joined.withColumns(swapped)
        .withColumns({"replayed": replayed, "corrected": corrected})
        .withColumns(
            {
                "discard_id": F.when(replayed, F.col("discard_id")),
                "discard_warning_id": F.when(replayed, F.col("discard_warning_id")),
            }
        )
        .drop("replay_complete", *[f"corrected_{c}" for c in BUSINESS_COLUMNS])
    )


def stored_duplicates(batch: DataFrame, files: DataFrame, documents: DataFrame, candidate: Column) -> DataFrame:
    """Flag candidate pages whose document is already stored or archived.

    ``files`` holds the (file, page) of stored documents, ``documents`` their
    (number, genre, year of document date).  The batch's own keys filter them (see
    ``dedup.held_keys``); the OR is answered with two equi-joins.  Adds
    ``stored_duplicate``.
    """
    keyed = batch.withColumn("document_year", F.year("document_date"))
    wanted = keyed.filter(candidate)
    by_page = lookup(held_keys(files, wanted, SOURCE_PAGE).withColumn("_hit_page", F.lit(True)))
    by_number = lookup(held_keys(documents, wanted, NUMBER_GENRE_YEAR).withColumn("_hit_number", F.lit(True)))
    # Few keys of a batch are stored already: they go to the pages, which are not shuffled.
    flagged = keyed.join(by_page, SOURCE_PAGE, "left").join(by_number, NUMBER_GENRE_YEAR, "left")
    hit = F.coalesce(F.col("_hit_page"), F.lit(False)) | F.coalesce(F.col("_hit_number"), F.lit(False))
    return flagged.withColumn("stored_duplicate", candidate & hit).drop("_hit_page", "_hit_number", "document_year")


def rules_ok() -> Column:
    """True when a page's values pass the rules of the delivery table."""
    return F.coalesce(
        (F.col("document_number") > 0)
        & (F.col("quantity") > 0)
        & (F.coalesce(F.col("distance"), F.lit(0)) >= 0)
        & (F.char_length("document_genre") == 2)
        & (F.char_length("vehicle") == 7)
        & (F.char_length("company_name") <= 255)
        & (F.char_length("delivery_city") <= 255)
        & (F.coalesce(F.char_length("vehicle_driver"), F.lit(0)) <= 255)
        & F.col("document_date").isNotNull()
        & F.col("delivery_date").isNotNull(),
        F.lit(False),
    )


def _first_come(undecided: DataFrame) -> DataFrame:
    """The rows of ``undecided`` that share no key with an earlier accepted one, found by a single task."""

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        taken = set()
        for rows in batches:
            accepted = []
            for source, page, *number in rows[[*SOURCE_PAGE, *NUMBER_GENRE_YEAR]].itertuples(index=False):
                keys = {(source, page), tuple(number)}
                accepted.append(taken.isdisjoint(keys))
                if accepted[-1]:
                    taken |= keys
            yield rows[accepted]

    columns = undecided.select(*PAGE_KEY, *NUMBER_GENRE_YEAR)
    return undecided.coalesce(1).sortWithinPartitions("_order").select(*columns.columns).mapInPandas(walk, columns.schema)


def _sharing_a_key(pages: DataFrame) -> DataFrame:
    """The ``pages`` that have a key in common with another one."""

    def shared(key: list[str], flag: str) -> DataFrame:
        return lookup(pages.groupBy(*key).count().filter("count > 1").select(*key, F.lit(True).alias(flag)))

    return (
        pages.join(shared(SOURCE_PAGE, "_page_shared"), SOURCE_PAGE, "left")
        .join(shared(NUMBER_GENRE_YEAR, "_number_shared"), NUMBER_GENRE_YEAR, "left")
        .filter("_page_shared or _number_shared")
        .select(*pages.columns)
    )


def batch_duplicates(batch: DataFrame, candidate: Column, eligible: Column, max_chained: int = MAX_CHAINED) -> DataFrame:
    """Within the batch, a candidate page is a duplicate when an earlier accepted page shares a key.

    Only ``eligible`` candidates can be accepted; the others break a rule of
    the delivery table, and are still duplicates of what came before them.

    The keys are (file, page) and (number, genre, year of document date);
    "earlier" is processing order.  The set-based form is exact: in each
    round, every undecided page that comes first among the undecided pages
    on both of its keys is accepted (each earlier page sharing a key was
    rejected), and the undecided pages sharing a key with a page accepted in
    that round are rejected.  Each round is two grouped minimums, which combine
    partially before the shuffle, so a hot key never sorts
    its rows in one task.  One or two rounds settle most batches.  What they
    leave are chains, in which each page waits for the one before it: once
    at most ``max_chained`` pages are left, one task walks through them in order.
    Only pages that share a key with another candidate take part; they are few,
    and so the others are neither ordered nor shuffled.
    Adds ``batch_duplicate``.
    """
    order = F.struct("document_source", "file_modified", "page_number", "text_hash")
    keyed = batch.withColumn("document_year", F.year("document_date"))
    candidates = keyed.filter(candidate).select(*PAGE_KEY, *NUMBER_GENRE_YEAR, F.coalesce(eligible, F.lit(False)).alias("_eligible"))
    contested = materialize(_sharing_a_key(candidates).withColumn("_order", order))
    undecided = contested.filter("_eligible").drop("_eligible")
    accepted = None
    for turn in count():
        left = undecided.count()
        if not left:
            break
        if turn >= PARALLEL_ROUNDS and left <= max_chained:
            accepted = accepted.unionByName(_first_come(undecided))
            break
        # Winners are derived from the materialised undecided pages, so reading
        # them twice below costs two small aggregations, not a recomputation.
        first_page = undecided.groupBy(*SOURCE_PAGE).agg(F.min("_order").alias("_first_page"))
        first_number = undecided.groupBy(*NUMBER_GENRE_YEAR).agg(F.min("_order").alias("_first_number"))
        winners = (
            undecided.join(first_page, SOURCE_PAGE)
            .join(first_number, NUMBER_GENRE_YEAR)
            .filter((F.col("_order") == F.col("_first_page")) & (F.col("_order") == F.col("_first_number")))
            .select(*PAGE_KEY, *NUMBER_GENRE_YEAR)
        )
        accepted = winners if accepted is None else accepted.unionByName(winners)
        undecided = materialize(
            undecided.join(winners.select(*SOURCE_PAGE), SOURCE_PAGE, "left_anti").join(
                winners.select(*NUMBER_GENRE_YEAR), NUMBER_GENRE_YEAR, "left_anti"
            )
        )
    if accepted is None:
        return batch.withColumn("batch_duplicate", F.lit(False))
    accepted = materialize(accepted.select(*NUMBER_GENRE_YEAR, "document_source", "page_number", order.alias("_order")))
    by_page = accepted.groupBy(*SOURCE_PAGE).agg(F.min("_order").alias("_page_won"))
    by_number = accepted.groupBy(*NUMBER_GENRE_YEAR).agg(F.min("_order").alias("_number_won"))
    # One of the two is NULL where no accepted page has the key.
    first = F.least("_page_won", "_number_won")
    duplicates = (
        contested.join(by_page, SOURCE_PAGE, "left")
        .join(by_number, NUMBER_GENRE_YEAR, "left")
        .filter(first < F.col("_order"))
        .select("_order", F.lit(True).alias("_later"))
        .distinct()
    )
    return (
        batch.withColumn("_order", order)
        .join(lookup(duplicates), "_order", "left")
        .withColumn("batch_duplicate", F.coalesce(candidate & F.col("_later"), F.lit(False)))
        .drop("_order", "_later")
    )


def route_outcomes(batch: DataFrame) -> DataFrame:
    """The outcome of each page and its final error list (see the module table)."""
    fails = F.col("n_errors") > 0
    candidate = ~fails | F.col("corrected")
    ok = rules_ok()
    outcome = (
        F.when(fails & F.col("replayed") & ~F.col("corrected"), F.lit(STILL_OPEN))
        .when(fails & ~F.col("replayed"), F.lit(DISCARDED))
        .when(candidate & (F.col("stored_duplicate") | F.col("batch_duplicate")), F.lit(DUPLICATE))
        .when(~ok & F.col("replayed"), F.lit(STILL_OPEN))
        .when(~ok, F.lit(DISCARDED))
        .when(F.col("replayed"), F.lit(REPAIRED))
        .otherwise(F.lit(ACCEPTED))
    )
    errors = (
        F.when(fails & ~F.col("corrected"), F.col("errors"))
        .when(F.col("outcome") == DUPLICATE, F.lit("CHECK_DUPLICATE"))
        .when(F.col("outcome").isin(STILL_OPEN, DISCARDED), F.lit(INSERT_DELIVERY))
    )
    return batch.withColumn("outcome", outcome).withColumn("errors", errors)


class Stored(Protocol):
    """What an ingest asks of the stored tables; each answer covers live and archived documents of the given years."""

    discards: DataFrame
    warnings: DataFrame

    def files_of(self, years: list[str]) -> DataFrame: ...

    def documents_of(self, years: list[int]) -> DataFrame: ...

    def city_distances(self) -> DataFrame: ...


def page_outcomes(
    pages: DataFrame,
    stored: Stored,
    roster: DataFrame,
    depot: DataFrame,
    gazetteer: DataFrame,
    routes: DataFrame,
    as_of: dt.datetime,
    batch_id: str,
    threshold: float = 0.5,
) -> DataFrame:
    """One row per distinct inbox page with its values, outcome and new ids.

    ``stored`` is the store before the batch; ``as_of`` is the time the run
    began and becomes the recording date.  New ids are
    hashes of the batch id and the page identity, so a retried batch writes
    the same ids.
    """
    # The text is read once; name repair reads the small field table on several branches.
    fields = materialize(read_fields(inbox_pages(pages)))
    # Written once more with repaired and replayed values: what follows looks up few of their keys, in several passes.
    replayed = materialize(replay_corrections(repair_names(fields, roster, threshold), stored.discards))
    candidate = (F.col("n_errors") == 0) | F.col("corrected")
    # The calendar bounds both lists.
    file_years, years = replayed.filter(candidate).agg(
        F.collect_set(F.substring("document_source", 1, 4)), F.collect_set(F.year("document_date"))
    ).first()
    flagged = stored_duplicates(replayed, stored.files_of(file_years), stored.documents_of(years), candidate)
    # Every page that is not a duplicate of the store gets a distance,
    # failed pages included; a replayed distance of 0 counts as missing.
    enriched = with_distance(flagged, stored.city_distances(), depot, gazetteer, routes, skip=F.col("stored_duplicate"))
    fresh = candidate & ~F.col("stored_duplicate")
    deduped = batch_duplicates(enriched, fresh, fresh & rules_ok())
    routed = route_outcomes(deduped)
    page_id = [F.lit(batch_id), *PAGE_KEY]
    stamp = moment(as_of)
    return routed.select(
        *PAGE_KEY,
        "outcome",
        "errors",
        *[
            F.when(F.col("outcome") != DUPLICATE, F.col(c)).alias(c) if c == "distance" else F.col(c)
            for c in BUSINESS_COLUMNS
        ],
        "raw_vehicle",
        "raw_driver",
        "vehicle_unmatched",
        "driver_unmatched",
        "origin_source",
        "origin_page",
        "discard_id",
        "discard_warning_id",
        F.when(F.col("outcome").isin(*STORED), stable_id(F.lit("delivery"), *page_id)).alias("delivery_id"),
        F.when(F.col("outcome") == DISCARDED, stable_id(F.lit("discard"), *page_id)).alias("new_discard_id"),
        F.when(F.col("outcome") == DISCARDED, stable_id(F.lit(DISCARD), *page_id)).alias("new_warning_id"),
        stamp.alias("recording_date"),
        F.lit(batch_id).alias("batch_id"),
    )


# -- sinks: every one is a filter or projection of the outcome table ------------------


def new_deliveries(outcomes: DataFrame) -> DataFrame:
    """Rows to append to ``delivery``: accepted and repaired pages."""
    return outcomes.filter(F.col("outcome").isin(*STORED)).select(
        F.col("delivery_id").alias("id"), *BUSINESS_COLUMNS, "document_source", "page_number", "recording_date"
    )


def new_discards(outcomes: DataFrame) -> DataFrame:
    """Rows to append to ``delivery_discard``: discarded pages, open, with what could be read."""
    return outcomes.filter(F.col("outcome") == DISCARDED).select(
        F.col("new_discard_id").alias("id"),
        F.col("new_warning_id").alias("id_warning_message"),
        *BUSINESS_COLUMNS,
        "document_source",
        "page_number",
        "recording_date",
        F.lit(True).alias("status"),
    )


def render_warnings(outcomes: DataFrame, batch_id: str) -> DataFrame:
    """Warnings raised by the pages of a run: DISCARD, and WARNING for names.

    One page can raise a vehicle and a driver warning, and neither rejects
    it; duplicates raise name warnings too, as names are repaired before the
    duplicate test.  Returns id, message_genre, message_text, message_date,
    status (open), document_source and page_number.
    """
    page_id = [F.lit(batch_id), *PAGE_KEY]
    src, page = F.col("document_source"), F.col("page_number")
    messages = F.array(
        F.when(
            F.col("outcome") == DISCARDED,
            F.struct(
                F.col("new_warning_id").alias("id"),
                F.lit(DISCARD).alias("message_genre"),
                render_discard(
                    page, src, F.col("errors"), F.col("document_number"), F.col("document_genre"),
                    F.col("document_date"),
                ).alias("message_text"),
            ),
        ),
        F.when(
            F.col("vehicle_unmatched"),
            F.struct(
                stable_id(F.lit("vehicle"), *page_id).alias("id"),
                F.lit(WARNING).alias("message_genre"),
                render_similarity("vehicle", F.col("vehicle"), page, src).alias("message_text"),
            ),
        ),
        F.when(
            F.col("driver_unmatched"),
            F.struct(
                stable_id(F.lit("driver"), *page_id).alias("id"),
                F.lit(WARNING).alias("message_genre"),
                render_similarity("driver", F.col("vehicle_driver"), page, src).alias("message_text"),
            ),
        ),
    )
    return (
        outcomes.select("document_source", "page_number", "recording_date", F.explode(F.array_compact(messages)).alias("m"))
        .select(
            "m.id",
            "m.message_genre",
            "m.message_text",
            F.col("recording_date").alias("message_date"),
            F.lit(True).alias("status"),
            "document_source",
            "page_number",
        )
    )


def quarantine_name(source: Column, page: Column) -> Column:
    """``<stem>_Pnnn.pdf``: the file a set-aside page is saved under (page padded to 3)."""
    stem = F.regexp_replace(source, r"\.pdf$", "")
    return F.format_string("%s_P%03d.pdf", stem, page)


def quarantine_pages(outcomes: DataFrame, pages: DataFrame) -> DataFrame:
    """Every set-aside page as a one-page file, ready to be corrected and resubmitted.

    Returns document_source (the new one-page file name), page_number (1),
    page_text and file_modified (the run time), in the inbox page layout, plus
    origin_source, origin_page and outcome.  The text is joined back from the
    inbox only for these pages.
    """
    aside = outcomes.filter(F.col("outcome").isin(*SET_ASIDE)).select(
        *PAGE_KEY, "outcome", "recording_date"
    )
    # Filter the inbox to the set-aside pages first, so only their text is shuffled.
    texts = inbox_pages(pages).select(*PAGE_KEY, "page_text")
    return (
        texts.join(maybe_broadcast(aside), PAGE_KEY, "inner")
        .dropDuplicates(PAGE_KEY)
        .select(
            quarantine_name(F.col("document_source"), F.col("page_number")).alias("quarantine_source"),
            F.lit(1).alias("quarantine_page"),
            "page_text",
            F.col("recording_date").alias("quarantine_time"),
            F.col("document_source").alias("origin_source"),
            F.col("page_number").alias("origin_page"),
            "outcome",
        )
    )


def as_inbox_pages(quarantine: DataFrame) -> DataFrame:
    """Set-aside pages in the inbox page layout, to resubmit once their quarantine row is completed."""
    return quarantine.select(
        F.col("quarantine_source").alias("document_source"),
        F.col("quarantine_page").alias("page_number"),
        "page_text",
        F.col("quarantine_time").alias("file_modified"),
    )


def closed_warnings(outcomes: DataFrame, warnings: DataFrame) -> DataFrame:
    """Warning ids a run closes: replayed DISCARD warnings and answered GAP warnings.

    A repaired page closes the warning of the quarantine row it replayed.
    Any page that carries a (number, year), whatever its outcome, closes every
    open GAP warning of that number and year.  Returns id and reason.
    """
    from .warnings import close_gap_warnings

    repaired = outcomes.filter(
        (F.col("outcome") == REPAIRED) & F.col("discard_warning_id").isNotNull()
    ).select(F.col("discard_warning_id").alias("id"), F.lit("repaired").alias("reason"))
    gaps = close_gap_warnings(outcomes.select("document_number", "document_date"), warnings).select(
        "id", F.lit("gap_filled").alias("reason")
    )
    return repaired.unionByName(gaps).dropDuplicates(["id"])


def file_counts(outcomes: DataFrame) -> DataFrame:
    """Per file drop: pages read and pages rejected (duplicates included)."""
    return outcomes.groupBy("document_source", "file_modified").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count_if(F.col("outcome").isin(*SET_ASIDE)).alias("rejected"),
    )


@dataclass
class IngestResult:
    """Outputs of one ingest batch; those derived from the outcomes run when a sink reads them."""

    outcomes: DataFrame
    deliveries: DataFrame
    discards: DataFrame
    warnings: DataFrame
    closures: DataFrame


def ingest(
    pages: DataFrame,
    stored: Stored,
    roster: DataFrame,
    depot: DataFrame,
    gazetteer: DataFrame,
    routes: DataFrame,
    as_of: dt.datetime,
    batch_id: str,
    threshold: float = 0.5,
) -> IngestResult:
    """Ingest one batch of inbox pages against the store before the batch."""
    outcomes = materialize(
        page_outcomes(pages, stored, roster, depot, gazetteer, routes, as_of, batch_id, threshold)
    )
    return IngestResult(
        outcomes=outcomes,
        deliveries=new_deliveries(outcomes),
        discards=new_discards(outcomes),
        warnings=render_warnings(outcomes, batch_id),
        closures=materialize(closed_warnings(outcomes, stored.warnings)),
    )
