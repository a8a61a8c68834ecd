"""Ready-made jobs over a store folder, one per report or audit.

Every function takes ``(spark, folder)``, reads the tables it needs from the
folder (``<folder>/<table>.parquet``) and returns a lazy DataFrame with the
documented columns.  Report periods default to the latest period found in
the data (see ``parameters``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import archive, dedup, extract, gaps, geo, inbox, quality, repairs, replay, reports, rescans, resolve, warnings, withdrawal
from ..operators.roster import depot_coords, load_roster as _load_roster, roster_drivers, roster_plates
from ..operators.matching import fuzzy_match
from ..session import materialize
from ..sources import dump
from ..sources.documents import document_pages, readable_pages
from ..sources.pdf import pdf_pages
from ..sources.tables import Store
from . import daily, parameters
from .run_log import next_batch_id
from .state import Settings, load_state


def _roster(store: Store) -> DataFrame:
    return _load_roster(store.depot_config, "main")


def _all_rows(store: Store) -> DataFrame:
    return gaps.all_deliveries(store.delivery, store.delivery_history)


# -- inbox and extraction ----------------------------------------------------

def scan_inbox(spark: SparkSession, folder: str) -> DataFrame:
    """Valid inbox files in processing order, with page rows and replay flag."""
    return inbox.scan_inbox(Store(spark, folder).note_pages)


def unprocessed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Inbox file drops with no stored row recorded since their modification time."""
    s = Store(spark, folder)
    return inbox.unprocessed_files(s.note_pages, s.delivery, s.delivery_history, s.delivery_discard).select(
        "document_source", "file_modified", "pages"
    )


def parse_replay_name(spark: SparkSession, folder: str) -> DataFrame:
    """Resubmitted quarantined pages with their original file and page."""
    return inbox.parse_replay_name(Store(spark, folder).note_pages)


def extract_header(spark: SparkSession, folder: str) -> DataFrame:
    return extract.extract_header(Store(spark, folder).note_pages).select(
        "document_source", "page_number", "document_number", "document_genre", "document_date"
    )


def extract_consignee(spark: SparkSession, folder: str) -> DataFrame:
    return extract.extract_consignee(Store(spark, folder).note_pages).select(
        "document_source", "page_number", "company_name", "delivery_city"
    )


def extract_quantity(spark: SparkSession, folder: str) -> DataFrame:
    return extract.extract_quantity(Store(spark, folder).note_pages).select("document_source", "page_number", "quantity")


def extract_vehicle_driver(spark: SparkSession, folder: str) -> DataFrame:
    return extract.extract_vehicle_driver(Store(spark, folder).note_pages).select(
        "document_source", "page_number", "raw_vehicle", "raw_driver"
    )


def page_errors(spark: SparkSession, folder: str) -> DataFrame:
    return extract.page_errors(Store(spark, folder).note_pages)


def _decoded_files(store: Store) -> DataFrame:
    files = store.note_files.filter(inbox.is_inbox_name()).select(
        F.col("document_source").alias("path"), F.col("file_modified").alias("modificationTime"), "content"
    )
    return document_pages(files, pdf_pages)


def decode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pages of the binary PDF delivery notes, in the layout of the inbox pages."""
    return readable_pages(_decoded_files(Store(spark, folder)))


def scan_documents(spark: SparkSession, folder: str) -> DataFrame:
    """PDF delivery notes as typed records, one per page; a page without text has no values."""
    return extract.extract_fields(decode_documents(spark, folder)).select(
        "document_source", "page_number", "document_number", "document_genre", "document_date", "company_name",
        "delivery_city", "quantity", "raw_vehicle", "raw_driver",
    )


# -- roster and name repair -------------------------------------------------

def load_roster(spark: SparkSession, folder: str) -> DataFrame:
    return _load_roster(Store(spark, folder).depot_config, "main")


def _observed(store: Store, column: str, candidates: DataFrame) -> DataFrame:
    values = store.delivery_discard.select(F.col(column).alias("observed")).unionByName(
        store.delivery_history.select(F.col(column).alias("observed"))
    )
    return values.filter(F.col("observed").isNotNull()).join(
        candidates.select(F.col("candidate").alias("observed")), "observed", "left_anti"
    )


def fuzzy_match_vehicles(spark: SparkSession, folder: str) -> DataFrame:
    """Unknown plates of the quarantine and archive against the roster plates."""
    s = Store(spark, folder)
    plates = roster_plates(_roster(s))
    return fuzzy_match(_observed(s, "vehicle", plates), plates)


def fuzzy_match_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Unknown driver names of the quarantine and archive against the roster drivers."""
    s = Store(spark, folder)
    names = roster_drivers(_roster(s))
    return fuzzy_match(_observed(s, "vehicle_driver", names), names)


def _scanned_vehicles(store: Store) -> DataFrame:
    """Scanned plates and names, read once: the similarity join reads them on several branches."""
    scanned = materialize(
        extract.extract_vehicle_driver(store.note_pages).select(
            "document_source", "page_number", "raw_vehicle", "raw_driver"
        )
    )
    return scanned.filter(F.col("raw_vehicle").isNotNull())


def resolve_vehicle(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return resolve.resolve_vehicle(_scanned_vehicles(s), _roster(s)).select(
        "document_source", "page_number", "raw_vehicle", "vehicle", "vehicle_unmatched"
    )


def resolve_driver(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    roster = _roster(s)
    return resolve.resolve_driver(resolve.resolve_vehicle(_scanned_vehicles(s), roster), roster).select(
        "document_source", "page_number", "vehicle", "raw_driver", "vehicle_driver", "driver_unmatched"
    )


def off_roster_vehicles(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return quality.off_roster_vehicles(s.delivery, s.delivery_history, _roster(s))


# -- duplicates ---------------------------------------------------------------

def flag_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Archive rows treated as an incoming batch, checked against the live table."""
    s = Store(spark, folder)
    return dedup.flag_duplicates(s.delivery_history, s.delivery).select("id", "is_duplicate", "reason")


def first_wins(spark: SparkSession, folder: str) -> DataFrame:
    """Archive rows treated as one batch: later pages of a document are duplicates."""
    return dedup.first_wins(Store(spark, folder).delivery_history).select("id", "is_duplicate")


# -- distances ------------------------------------------------------------------

def _cities(store: Store) -> DataFrame:
    return store.delivery.select("delivery_city").distinct()


def geocode_cities(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return geo.geocode(_cities(s), "delivery_city", s.gazetteer).select("delivery_city", "lon", "lat")


def route_distance(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return geo.city_routes(_cities(s), depot_coords(s.depot_config), s.gazetteer, s.routes).select(
        "delivery_city", "lon", "lat", "distance"
    )


def leg_distances(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return geo.leg_distances(s.delivery, s.gazetteer, s.routes)


def city_distance_cache(spark: SparkSession, folder: str) -> DataFrame:
    return geo.city_distance_cache(Store(spark, folder).delivery)


def enrich_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Distances for the quarantined pages: own, cached per city, or by road."""
    s = Store(spark, folder)
    return geo.enrich_distance(
        s.delivery_discard, s.delivery, depot_coords(s.depot_config), s.gazetteer, s.routes
    ).select("id", "distance", "origin")


# -- reports ----------------------------------------------------------------

def eligible_trips(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    year = parameters.latest_year(s.delivery)
    return reports.eligible_trips(s.delivery, _roster(s), year).select(
        "id", "document_number", "document_genre", "delivery_date", "vehicle", "vehicle_driver", "distance"
    )


def farthest_per_day(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    year = parameters.latest_year(s.delivery)
    return reports.farthest_per_day(reports.eligible_trips(s.delivery, _roster(s), year)).select(
        "delivery_date", "vehicle", "id", "document_number", "delivery_city", "distance"
    )


def numbered_trips(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    year = parameters.latest_year(s.delivery)
    return reports.trips_of_year(s.delivery, _roster(s), year).select(
        "vehicle", "row_num", "delivery_date", "document_number", "document_date", "delivery_city"
    )


def trip_summary(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    roster = _roster(s)
    year = parameters.latest_year(s.delivery)
    return reports.trip_summary(reports.trips_of_year(s.delivery, roster, year), reports.report_vehicles(roster))


def trip_summary_all_vehicles(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    year = parameters.latest_year(s.delivery)
    return reports.trip_summary_all_vehicles(reports.trips_of_year(s.delivery, _roster(s), year))


def monthly_overview(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    year, month = parameters.latest_month(s.delivery)
    return reports.monthly_overview(s.delivery, year, month)


def overview_display_rows(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    year, month = parameters.latest_month(s.delivery)
    return reports.overview_display_rows(s.delivery, year, month)


def month_calendar(spark: SparkSession, folder: str) -> DataFrame:
    return reports.month_calendar(reports.delivery_months(Store(spark, folder).delivery))


def touched_periods(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return reports.touched_periods(s.delivery, parameters.end_of_last_recording_day(s.delivery))


def refresh_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of every month touched in the last recording day (returned, not written)."""
    s = Store(spark, folder)
    as_of = parameters.end_of_last_recording_day(s.delivery)
    return reports.rows_of_periods(s.delivery, reports.touched_periods(s.delivery, as_of))


def rebuild_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Daily sheets of every month with live or archived deliveries (returned, not written)."""
    s = Store(spark, folder)
    record = reports.report_record(s.delivery, s.delivery_history)
    return reports.daily_sheets(record, reports.delivery_months(record)).drop("year", "month")


def backfill_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Road distances of the deliveries stored without one, over several routes if need be."""
    s = Store(spark, folder)
    return geo.missing_distances(s.delivery, depot_coords(s.depot_config), s.gazetteer, s.routes)


# -- numbering audit --------------------------------------------------------------

def yearly_number_range(spark: SparkSession, folder: str) -> DataFrame:
    return gaps.yearly_number_range(_all_rows(Store(spark, folder)))


def delivery_gaps(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return gaps.delivery_gaps(_all_rows(s), s.delivery_warning)


def gap_audit(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return gaps.gap_audit(_all_rows(s), s.delivery_warning)


# -- warnings -----------------------------------------------------------------

def discard_messages(spark: SparkSession, folder: str) -> DataFrame:
    return warnings.discard_messages(Store(spark, folder).delivery_warning)


def gap_messages(spark: SparkSession, folder: str) -> DataFrame:
    return warnings.gap_messages(Store(spark, folder).delivery_warning)


def open_issues(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return warnings.open_issues(s.delivery_warning, s.delivery_discard).select(
        "id", "message_genre", "message_date", "document_number", "document_year", "document_source",
        "page_number", "discard_id"
    )


def _page_keys(store: Store) -> DataFrame:
    """Number and date of every inbox page, read once.

    The keys are materialised before any filter or join uses them: a filter
    on extracted columns would otherwise be pushed down to the scan, where
    each condition repeats the page regex.
    """
    pages = store.note_pages.filter(inbox.is_inbox_name())
    return materialize(extract.extract_header(pages).select("document_number", "document_date"))


def close_gap_warnings(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return warnings.close_gap_warnings(_page_keys(s), s.delivery_warning)


def apply_warning_closures(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    closed = warnings.close_gap_warnings(_page_keys(s), s.delivery_warning)
    return warnings.apply_warning_closures(s.delivery_warning, closed)


def sync_discard_status(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return warnings.sync_discard_status(s.delivery_discard, s.delivery_warning)


# -- quality and lookups -------------------------------------------------------

def check_constraints(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return quality.check_constraints(s.delivery, s.delivery_history, s.delivery_discard, s.delivery_warning)


def history_overlap(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return quality.history_overlap(s.delivery, s.delivery_history)


def company_lookup(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return quality.company_lookup(s.delivery, s.delivery_history, parameters.first_company(s.delivery))


def file_outcome_counts(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return quality.file_outcome_counts(s.delivery, s.delivery_discard)


def replay_ready_discards(spark: SparkSession, folder: str) -> DataFrame:
    return quality.replay_ready_discards(Store(spark, folder).delivery_discard)


def replay_discards(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return replay.replay_discards(s.note_pages, s.delivery_discard).select("document_source", "page_number", "discard_id", "complete")


def delivery_records_json(spark: SparkSession, folder: str) -> DataFrame:
    return quality.delivery_records_json(Store(spark, folder).delivery)


def apply_warning_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Warnings edited by hand: their status after all edits, and how many quarantined pages follow."""
    s = Store(spark, folder)
    return warnings.apply_warning_edits(s.warning_edits, s.delivery_warning, s.delivery_discard)


def repair_flagged_names(spark: SparkSession, folder: str) -> DataFrame:
    """Names that the roster now gives to deliveries flagged for an unknown plate or driver."""
    s = Store(spark, folder)
    return repairs.repair_flagged_names(s.delivery_warning, s.delivery, _roster(s))


def settle_warnings(spark: SparkSession, folder: str) -> DataFrame:
    """Open warnings whose document has been stored or archived since."""
    s = Store(spark, folder)
    columns = ["document_number", "document_genre", "document_date", "document_source", "page_number"]
    return warnings.settled_warnings(s.delivery_warning, gaps.all_deliveries(s.delivery, s.delivery_history, columns))


def withdraw_files(spark: SparkSession, folder: str) -> DataFrame:
    """All that the file recorded last has left in the stored tables."""
    s = Store(spark, folder)
    tables = {name: s.table(name) for name in ("delivery", "delivery_history", "delivery_discard")}
    return withdrawal.withdrawn_rows(tables, s.delivery_warning, parameters.last_recorded_file(s.delivery))


def compare_rescans(spark: SparkSession, folder: str) -> DataFrame:
    """Inbox pages of stored or archived documents, with the values in which they differ."""
    s = Store(spark, folder)
    named = [s.table(name).withColumn("source_table", F.lit(name)) for name in ("delivery", "delivery_history")]
    return rescans.compare_rescans(s.note_pages, named[0].unionByName(named[1]), _roster(s))


# -- archive, dump and backup ---------------------------------------------------------


def archive_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries of the years before the latest one, and whether the archive can take them."""
    s = Store(spark, folder)
    return archive.closed_deliveries(s.delivery, s.delivery_history, parameters.latest_year(s.delivery)).select("id", "archived")


def import_from_database(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the stored tables in a plain-text database dump."""
    rows = dump.dumped_rows(Store(spark, folder).database_dump)
    return rows.filter("loaded").drop("loaded", "line_number", "line")


def backup_tables(spark: SparkSession, folder: str) -> DataFrame:
    """The stored tables as the lines of a plain-text dump."""
    s = Store(spark, folder)
    return dump.dump_lines({name: s.table(name) for name in dump.DUMPED})


# -- ingest and the daily run -------------------------------------------------------


def _inbox_run(spark: SparkSession, folder: str) -> daily.RunResult:
    """One run over the whole inbox against the stored tables, not written anywhere."""
    s = Store(spark, folder)
    as_of = parameters.inbox_run_time(s.note_pages)
    return daily.run_batch(
        s.note_pages, load_state(spark, folder), Settings.from_store(s), as_of, next_batch_id(spark, None)
    )


def ingest_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every inbox page with its outcome, final values, errors and new ids."""
    return _inbox_run(spark, folder).outcomes.select(
        "document_source", "file_modified", "page_number", "outcome", "errors",
        "document_number", "document_genre", "document_date", "company_name", "delivery_city", "quantity",
        "delivery_date", "vehicle", "vehicle_driver", "distance", "raw_vehicle", "raw_driver",
        "vehicle_unmatched", "driver_unmatched", "origin_source", "origin_page", "discard_id",
        "delivery_id", "new_discard_id", "new_warning_id", "recording_date",
    )


def render_warnings(spark: SparkSession, folder: str) -> DataFrame:
    """Warning messages a run over the inbox raises: DISCARD, WARNING, then GAP from the audit."""
    return _inbox_run(spark, folder).warnings


def quarantine_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Inbox pages set aside by a run, as one-page files named after origin and page."""
    return _inbox_run(spark, folder).quarantine


def run_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Pages read and rejected per inbox file drop, and the new gaps of the run."""
    return daily.run_counts(_inbox_run(spark, folder))


def daily_run(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest, audit and refresh in that order; one row per step with what it produced."""
    return daily.run_summary(_inbox_run(spark, folder))
