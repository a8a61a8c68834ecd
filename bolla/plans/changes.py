"""Changes to the stored tables besides the daily run: by hand, after a roster change, at the end of a year.

Each is one batch of the run log, committed as a whole; running it again changes
nothing.  Reports that it makes stale are renewed by the next refresh.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import archive, gaps, geo, ingest, repairs, warnings, withdrawal
from ..operators.extract import extract_header
from ..operators.roster import load_roster
from ..schemas import BUSINESS_COLUMNS, DELIVERY_COLUMNS, DISCARD_COLUMNS
from ..session import materialize
from ..sources.tables import Store
from .daily import gap_warnings, status_events, unaudited_years, years_in
from .run_log import NUMBERING, journal, last_batch_id, mark_done, next_batch_id, read_log, record
from .state import Settings, load_state


def record_corrections(spark: SparkSession, store: str, log: str, corrections: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Append completed versions of open quarantine rows to the run log.

    ``corrections`` holds ``id`` (of the quarantine row) and any of the ten
    business columns; a non-NULL value replaces the stored one.  Only open
    rows are corrected; the next run replays them.  Returns the written rows.
    """
    current = load_state(spark, store, log).discards.filter(F.col("status").eqNullSafe(True))
    given = [c for c in BUSINESS_COLUMNS if c in corrections.columns]
    fixes = corrections.select("id", *[F.col(c).alias(f"_new_{c}") for c in given])
    corrected = current.join(fixes, "id", "inner").select(
        *[
            F.coalesce(F.col(f"_new_{c}"), F.col(c)).cast(current.schema[c].dataType).alias(c) if c in given
            else F.col(c)
            for c in DISCARD_COLUMNS
        ]
    )
    batch_id = record(spark, log, {"delivery_discard": corrected}, as_of)
    return read_log(spark, log, "delivery_discard").filter(F.col("batch_id") == batch_id)


def record_warning_edits(spark: SparkSession, store: str, log: str, edits: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Close or reopen warnings by hand, with the quarantined pages that depend on them.

    ``edits`` has the layout of ``warning_edits``.  Changed statuses are
    committed together; edits that change nothing write nothing.  Returns the
    edits of unknown warnings.
    """
    state = load_state(spark, store, log, follow_warnings=False)
    changes = warnings.edited_statuses(edits, state.warnings, state.discards)
    edited = state.warnings.join(changes.filter("kind = 'warning'").select("id"), "id", "left_semi")
    tables = {"status_events": changes.withColumn("reason", F.lit("edited")), "changed_periods": journal(gaps=warnings.warned_years(edited))}
    record(spark, log, tables, as_of)
    return edits.join(state.warnings.select(F.col("id").alias("id_warning_message")), "id_warning_message", "left_anti")


def record_gap_closures(spark: SparkSession, store: str, log: str, pages: DataFrame, as_of: dt.datetime) -> None:
    """Close the open GAP warnings of documents that ``pages`` carry, in one commit; a rerun changes nothing."""
    closed = materialize(warnings.close_gap_warnings(extract_header(pages), load_state(spark, store, log).warnings))
    events = status_events(closed, "warning", F.lit(False), F.lit("gap_filled"))
    record(spark, log, {"status_events": events, "changed_periods": journal(gaps=closed)}, as_of)


def record_gap_audit(spark: SparkSession, store: str, log: str, as_of: dt.datetime) -> int:
    """Audit the numbering by itself and store a warning for each new gap; returns how many there are."""
    state, batch_id, unaudited = load_state(spark, store, log), next_batch_id(spark, log), unaudited_years(spark, log)
    used = state.used_numbers(None if unaudited is None else years_in(unaudited))
    audit = gaps.new_gaps(gaps.missing_numbers(used, state.warnings), state.warnings)
    raised = materialize(gap_warnings(audit, batch_id, as_of))
    record(spark, log, {"delivery_warning": raised}, as_of)
    mark_done(spark, log, NUMBERING, last_batch_id(spark, log))
    return raised.count()


def record_archive(spark: SparkSession, store: str, log: str, year: int, as_of: dt.datetime) -> None:
    """Move the deliveries of the years before ``year`` to the archive.

    A row keeps its id unless an archived row has it already.  Reports and numbering
    cover the archive too, so neither changes.
    """
    state = load_state(spark, store, log)
    moved = archive.closed_deliveries(state.delivery, state.history, year).filter("archived").drop("archived")
    taken = state.history.select("id", F.lit(True).alias("_taken")).distinct()
    free = F.when(F.col("_taken"), ingest.stable_id(F.lit("archive"), "id")).otherwise(F.col("id"))
    rows = moved.join(taken, "id", "left").select(
        F.col("id").alias("delivery_id"), free.alias("id"), *[c for c in DELIVERY_COLUMNS if c != "id"]
    )
    record(spark, log, {"archived": rows}, as_of)


def _fixed_reports(fixes: DataFrame, delivery: DataFrame) -> DataFrame:
    """Journal rows for the deliveries that get a new value."""
    return journal(delivery.join(fixes.select("id"), "id", "left_semi"))


def record_name_repairs(spark: SparkSession, store: str, log: str, as_of: dt.datetime) -> None:
    """Store the names that the roster now gives to flagged deliveries, and close the flags that this settles."""
    state = load_state(spark, store, log)
    roster = load_roster(Store(spark, store).depot_config)
    repaired = materialize(repairs.repair_flagged_names(state.warnings, state.delivery, roster))
    changed = repaired.filter("not new_value <=> old_value").select(F.col("delivery_id").alias("id"), "field", F.col("new_value").alias("value")).distinct()
    settled = repaired.groupBy("id").agg(F.bool_and("settled").alias("settled")).filter("settled")
    closed = status_events(settled, "warning", F.lit(False), F.lit("name_repaired"))
    record(spark, log, {"value_fixes": changed, "status_events": closed, "changed_periods": _fixed_reports(changed, state.delivery)}, as_of)


def record_distances(spark: SparkSession, store: str, log: str, as_of: dt.datetime) -> None:
    """Store road distances for the deliveries that have none."""
    state, settings = load_state(spark, store, log), Settings.from_store(Store(spark, store))
    found = geo.missing_distances(state.delivery, settings.depot, settings.gazetteer, settings.routes)
    # A distance of 0 says as little as none.
    rounded = geo.metres_to_km(F.col("distance") * 1000)
    fixes = materialize(found.select("id", F.lit("distance").alias("field"), F.nullif(rounded, F.lit(0)).cast("string").alias("value")).filter("value is not null"))
    record(spark, log, {"value_fixes": fixes, "changed_periods": _fixed_reports(fixes, state.delivery)}, as_of)


def record_settled_warnings(spark: SparkSession, store: str, log: str, as_of: dt.datetime) -> None:
    """Close the warnings whose document has been stored or archived since, with the quarantined pages behind them."""
    state = load_state(spark, store, log)
    stored = gaps.all_deliveries(state.delivery, state.history, ["document_number", "document_genre", "document_date", "document_source", "page_number"])
    settled = materialize(warnings.settled_warnings(state.warnings, stored))
    behind = state.discards.filter("status").join(settled.select(F.col("id").alias("id_warning_message")), "id_warning_message", "left_semi")
    reason = F.lit("document_stored")
    events = status_events(settled, "warning", F.lit(False), reason).unionByName(status_events(behind, "discard", F.lit(False), reason))
    record(spark, log, {"status_events": events}, as_of)


def record_withdrawal(spark: SparkSession, store: str, log: str, files: list[str], as_of: dt.datetime) -> None:
    """Take back original ``files`` with all they left, so that the next run reads them again."""
    state = load_state(spark, store, log)
    tables = {"delivery": state.delivery, "delivery_history": state.history, "delivery_discard": state.discards}
    removed = materialize(withdrawal.withdrawn_rows(tables, state.warnings, files))
    documents = gaps.all_deliveries(*(withdrawal.from_files(t, files) for t in (state.delivery, state.history)), ["document_date", "delivery_date"])
    changes = {"withdrawn": removed, "changed_periods": journal(documents)}
    if state.processed_drops is not None:
        # Their drops count as never read.
        changes["withdrawn_files"] = withdrawal.from_files(state.processed_drops, files).select("document_source").distinct()
    record(spark, log, changes, as_of)
