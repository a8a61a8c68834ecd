"""The daily run: ingest the inbox, audit the numbering, refresh the reports.

A run reads the state (``plans.state``), adds one batch to the run log
(``plans.run_log``) and catches up on whatever earlier batches have changed.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import moment
from ..operators import gaps, inbox, ingest, reports, warnings
from ..operators.broadcasting import maybe_broadcast
from ..operators.roster import load_roster
from ..schemas import DELIVERY_COLUMNS, DISCARD_COLUMNS, WARNING_COLUMNS
from ..session import materialize
from ..sources.documents import readable_pages, unreadable_files
from ..sources.dump import back_up
from ..sources.tables import Store
from .run_log import NUMBERING, REPORTS, changed_since, commits, done_until, journal, last_batch_id, mark_done, next_batch_id, record
from .state import Settings, State, batches_since_snapshot, load_state, take_snapshot

#: Batches after which a new snapshot takes their place.
SNAPSHOT_EVERY = 100


def status_events(rows: DataFrame, kind: str, status: Column, reason: Column) -> DataFrame:
    return rows.select("id", F.lit(kind).alias("kind"), status.alias("status"), reason.alias("reason"))


def gap_warnings(audit: DataFrame, batch_id: str, as_of: dt.datetime) -> DataFrame:
    """Open GAP warnings for the new gaps of an audit."""
    return audit.select(
        ingest.stable_id(F.lit(warnings.GAP), F.lit(batch_id), "document_year", "document_number").alias("id"),
        F.lit(warnings.GAP).alias("message_genre"),
        "message_text",
        moment(as_of).alias("message_date"),
        F.lit(True).alias("status"),
    )


def unaudited_years(spark: SparkSession, log: str | None) -> DataFrame | None:
    """Years (document_year) whose numbering changed since the last audit; None before the first, which covers all."""
    done = done_until(spark, log, NUMBERING) if log else None
    return None if done is None else changed_since(spark, log, NUMBERING, done).select(F.col("year").alias("document_year"))


def years_in(rows: DataFrame) -> list[int]:
    """The distinct document_year values of ``rows``; the calendar bounds them."""
    return sorted(r[0] for r in rows.filter("document_year is not null").select("document_year").distinct().collect())


@dataclass
class RunResult:
    """Lazy outputs of one run; ``write_run`` stores them."""

    batch_id: str
    as_of: dt.datetime
    outcomes: DataFrame
    deliveries: DataFrame
    discards: DataFrame
    warnings: DataFrame
    status_events: DataFrame
    quarantine: DataFrame
    new_gaps: DataFrame
    touched: DataFrame
    #: What this batch changes, for the journal of the run log.
    changes: DataFrame


def unprocessed_pages(pages: DataFrame, state: State) -> DataFrame:
    """Pages of the file drops that no earlier run has handled.

    A drop (file name, modification time) is handled when an earlier run of
    the log processed it, or when a stored, archived or quarantined row of
    that file was recorded at or after the file's time; a file dropped
    again later is processed again.  The pages are read once for their drops.  The
    new ones are broadcast (after a size check), so that no page text is shuffled
    to find them.
    """
    key = ["document_source", "file_modified"]
    found = materialize(pages.filter(inbox.is_inbox_name()).select(*key).distinct())
    names = found.agg(F.collect_set(F.substring("document_source", 1, 4)))
    drops = inbox.not_recorded_since(found, state.files_of(names.first()[0]), state.discards)
    if state.processed_drops is not None:
        drops = drops.join(state.processed_drops, key, "left_anti")
    return pages.join(maybe_broadcast(materialize(drops)), key, "left_semi")


def run_batch(
    pages: DataFrame,
    state: State,
    settings: Settings,
    as_of: dt.datetime,
    batch_id: str,
    threshold: float = 0.5,
    skip_handled: bool = True,
    unaudited: DataFrame | None = None,
) -> RunResult:
    """Ingest ``pages``, then audit the numbering, then find the periods to refresh.

    With ``skip_handled`` only file drops no earlier run has handled are
    ingested, so each file is processed once.  The audit sees the
    deliveries, discards and warning changes of this batch, as it runs after
    the ingest.  It covers the years that this batch changes and the
    ``unaudited`` ones (document_year), or all years if that is None; the others
    have no new gaps.  The refresh window ends just after ``as_of``, so this
    batch's deliveries count as recorded in the last day.
    """
    # Every step below reads the quarantine, whose status follows from the warnings.
    state = replace(state, discards=materialize(state.discards))
    if skip_handled:
        pages = unprocessed_pages(pages, state)
    result = ingest.ingest(
        pages, state, settings.roster, settings.depot, settings.gazetteer, settings.routes, as_of, batch_id, threshold
    )
    # Warnings after the ingest: closures applied, new DISCARD and WARNING rows added.
    new_page_warnings = materialize(result.warnings.select(*WARNING_COLUMNS))
    warnings_after_ingest = warnings.apply_warning_closures(state.warnings, result.closures).unionByName(
        new_page_warnings
    )
    new_deliveries = result.deliveries.select(*DELIVERY_COLUMNS)
    changes = materialize(journal(new_deliveries, warnings.warned_years(state.warnings.join(result.closures.select("id"), "id", "left_semi"))))
    years = None
    if unaudited is not None:
        changed = changes.filter(F.col("scope") == NUMBERING).select(F.col("year").alias("document_year"))
        years = years_in(changed.unionByName(unaudited))
    used = gaps.merged_numbers(state.used_numbers(years).unionByName(gaps.used_numbers(new_deliveries)))
    audit = gaps.new_gaps(gaps.missing_numbers(used, warnings_after_ingest), warnings_after_ingest)
    # A discard's status follows its warning: closed with it when repaired.
    touched_discards = state.discards.join(
        result.closures.select(F.col("id").alias("id_warning_message")), "id_warning_message", "left_semi"
    )
    synced = warnings.sync_discard_status(touched_discards, warnings_after_ingest).filter("changed")
    events = status_events(result.closures, "warning", F.lit(False), F.col("reason")).unionByName(
        status_events(synced, "discard", F.col("status"), F.lit("warning_status"))
    )
    refresh_at = as_of + dt.timedelta(microseconds=1)
    return RunResult(
        batch_id=batch_id,
        as_of=as_of,
        outcomes=result.outcomes,
        deliveries=result.deliveries,
        discards=result.discards,
        warnings=new_page_warnings.unionByName(gap_warnings(audit, batch_id, as_of)),
        status_events=events,
        quarantine=ingest.quarantine_pages(result.outcomes, pages),
        new_gaps=audit,
        touched=reports.touched_periods(state.delivery.unionByName(new_deliveries), refresh_at),
        changes=changes,
    )


def run_counts(result: RunResult) -> DataFrame:
    """Per file drop, pages read and rejected; one run row with the new gaps.

    ``level`` is 'file' or 'run'.  The run row has no file and totals the
    pages; ``new_gaps`` is set on it only.
    """
    files = ingest.file_counts(result.outcomes).select(
        F.lit("file").alias("level"), "document_source", "file_modified", "pages", "rejected",
        F.lit(None).cast("long").alias("new_gaps"),
    )
    per_file = files.select("pages", "rejected", F.lit(0).cast("long").alias("gaps"))
    per_gap = result.new_gaps.select(
        F.lit(0).cast("long").alias("pages"), F.lit(0).cast("long").alias("rejected"), F.lit(1).cast("long").alias("gaps")
    )
    run = per_file.unionByName(per_gap).agg(
        F.lit("run").alias("level"),
        F.lit(None).cast("string").alias("document_source"),
        F.lit(None).cast("timestamp_ntz").alias("file_modified"),
        F.coalesce(F.sum("pages"), F.lit(0)).cast("long").alias("pages"),
        F.coalesce(F.sum("rejected"), F.lit(0)).cast("long").alias("rejected"),
        F.coalesce(F.sum("gaps"), F.lit(0)).cast("long").alias("new_gaps"),
    )
    return files.unionByName(run)


def run_summary(result: RunResult) -> DataFrame:
    """One row per step of the run with what it produced, in run order."""
    o = result.outcomes
    steps = [
        ("1_ingest", "pages", o.select(F.count(F.lit(1)))),
        ("1_ingest", "stored", result.deliveries.select(F.count(F.lit(1)))),
        ("1_ingest", "quarantined", result.discards.select(F.count(F.lit(1)))),
        ("1_ingest", "set_aside", o.filter(F.col("outcome").isin(*ingest.SET_ASIDE)).select(F.count(F.lit(1)))),
        ("1_ingest", "warnings_closed", result.status_events.filter("kind = 'warning'").select(F.count(F.lit(1)))),
        ("2_audit", "new_gaps", result.new_gaps.select(F.count(F.lit(1)))),
        ("3_refresh", "months", result.touched.select(F.count(F.lit(1)))),
        ("3_refresh", "years", result.touched.select(F.count_distinct("year"))),
    ]
    out = None
    for step, item, value in steps:
        row = value.toDF("value").select(F.lit(step).alias("step"), F.lit(item).alias("item"), F.col("value").cast("long"))
        out = row if out is None else out.unionByName(row)
    return out.select(F.lit(result.batch_id).alias("batch_id"), "step", "item", "value")


def refresh_reports(spark: SparkSession, store: str, log: str, reports_dir: str, touched: DataFrame | None = None) -> None:
    """Refresh the reports of all periods that the journal names since the last refresh, and of the ``touched`` ones.

    Reports cover live and archived deliveries.  The refresh is remembered at the
    end, so what a stopped run left undone is taken up by the next one.
    """
    last = last_batch_id(spark, log)
    periods = changed_since(spark, log, REPORTS, done_until(spark, log, REPORTS) or "")
    if touched is not None:
        periods = periods.unionByName(touched.select("year", "month")).distinct()
    _write_reports(spark, store, log, reports_dir, materialize(periods))
    mark_done(spark, log, REPORTS, last)


def rebuild_reports(spark: SparkSession, store: str, log: str, reports_dir: str) -> None:
    """Write the reports of every period anew, as after an import."""
    last = last_batch_id(spark, log)
    _write_reports(spark, store, log, reports_dir, None)
    mark_done(spark, log, REPORTS, last)


def _write_reports(spark: SparkSession, store: str, log: str, reports_dir: str, periods: DataFrame | None) -> None:
    if periods is not None and periods.isEmpty():
        return
    state = load_state(spark, store, log)
    reported = reports.report_record(state.delivery, state.history)
    periods = materialize(reports.delivery_months(reported)) if periods is None else periods
    reports.write_reports(reported, load_roster(Store(spark, store).depot_config), periods, reports_dir)


def daily_run(
    spark: SparkSession,
    inbox: DataFrame,
    store: str,
    log: str,
    as_of: dt.datetime,
    reports_dir: str | None = None,
    origin: str | None = None,
    snapshot_every: int = SNAPSHOT_EVERY,
    backup_dir: str | None = None,
) -> RunResult | None:
    """Run one batch over ``inbox`` pages against ``store`` plus ``log``, and store it.

    ``origin`` names an input that may be handed over again, like a stream's
    micro-batch.  If a committed batch has it already, only reports that are
    still missing are refreshed, and the result is None.  Files that could not
    be decoded (see ``sources.documents``) are listed in the log's ``unreadable``.
    After ``snapshot_every`` batches a snapshot is taken.  With ``backup_dir`` the
    run ends with a plain-text dump of the stored tables there.
    """
    if origin and not commits(spark, log).filter(F.col("origin") == origin).isEmpty():
        if reports_dir:
            refresh_reports(spark, store, log, reports_dir)
        return None
    unreadable = None
    if "decode_error" in inbox.columns:
        inbox = materialize(inbox)
        unreadable, inbox = unreadable_files(inbox), readable_pages(inbox)
    state = load_state(spark, store, log)
    settings = Settings.from_store(Store(spark, store))
    result = run_batch(inbox, state, settings, as_of, next_batch_id(spark, log), unaudited=unaudited_years(spark, log))
    tables = {
        "outcomes": result.outcomes.drop("batch_id"),
        "delivery": result.deliveries.select(*DELIVERY_COLUMNS),
        "delivery_discard": result.discards.select(*DISCARD_COLUMNS),
        "delivery_warning": result.warnings.select(*WARNING_COLUMNS),
        "status_events": result.status_events,
        "quarantine": result.quarantine,
        "changed_periods": result.changes,
    }
    if unreadable is not None:
        tables["unreadable"] = unreadable
    touched = materialize(result.touched) if reports_dir else None
    record(spark, log, tables, as_of, origin)
    mark_done(spark, log, NUMBERING, last_batch_id(spark, log))
    if reports_dir:
        refresh_reports(spark, store, log, reports_dir, touched)
    if batches_since_snapshot(spark, log) >= snapshot_every:
        take_snapshot(spark, store, log)
    if backup_dir:
        back_up(spark, load_state(spark, store, log, follow_warnings=False).tables(), backup_dir)
    return result
