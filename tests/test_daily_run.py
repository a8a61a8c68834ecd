"""The written daily run: batches see each other once committed, crashes lose and repeat nothing, reports catch up."""

import datetime as dt
import os
import sys
import tempfile

import pytest
from pyspark.sql import functions as F

from bolla.plans import changes, daily, parameters, run_log
from bolla.schemas import PAGE_SCHEMA
from bolla.sources.tables import Store


@pytest.fixture(scope="module")
def folders():
    work = tempfile.mkdtemp(prefix="daily-run-")
    return {"log": os.path.join(work, "log"), "reports": os.path.join(work, "reports")}


@pytest.fixture(scope="module")
def two_batches(spark, sf0001, folders):
    pages = Store(spark, sf0001).note_pages
    as_of = parameters.inbox_run_time(pages)
    first = pages.filter(F.col("document_source") < "2024_07")
    second = pages.filter(F.col("document_source") >= "2024_07")
    daily.daily_run(spark, first, sf0001, folders["log"], as_of, folders["reports"])
    daily.daily_run(spark, second, sf0001, folders["log"], as_of + dt.timedelta(days=1), folders["reports"])
    return pages, as_of


def log_table(spark, folders, table):
    return run_log.read_log(spark, folders["log"], table)


def test_second_batch_sees_the_first(spark, sf0001, folders, two_batches):
    outcomes = log_table(spark, folders, "outcomes")
    assert {r.batch_id for r in outcomes.select("batch_id").distinct().collect()} == {"000000000001", "000000000002"}
    # No document is stored twice across the two batches, nor twice with the base store.
    stored = log_table(spark, folders, "delivery")
    assert stored.groupBy("document_source", "page_number").count().filter("count > 1").count() == 0
    state = daily.load_state(spark, sf0001, folders["log"])
    keyed = state.delivery.groupBy("document_number", "document_genre", F.year("document_date")).count()
    base = Store(spark, sf0001).delivery
    base_dups = base.groupBy("document_number", "document_genre", F.year("document_date")).count().filter(
        "count > 1"
    ).count()
    assert keyed.filter("count > 1").count() == base_dups


def test_batches_together_equal_one_batch_on_stored_count(spark, sf0001, folders, two_batches):
    pages, as_of = two_batches
    one = daily.run_batch(
        pages, daily.load_state(spark, sf0001), daily.Settings.from_store(Store(spark, sf0001)), as_of, "all"
    )
    together = log_table(spark, folders, "delivery").count()
    assert one.deliveries.count() == together


def test_reports_cover_touched_periods_only(spark, folders, two_batches):
    overview = spark.read.parquet(os.path.join(folders["reports"], "monthly_overview"))
    months = {(r.year, r.month) for r in overview.select("year", "month").distinct().collect()}
    stored = log_table(spark, folders, "delivery")
    touched = {
        (r.y, r.m)
        for r in stored.select(F.year("delivery_date").alias("y"), F.month("delivery_date").alias("m")).distinct().collect()
    }
    assert touched <= months
    summary = spark.read.parquet(os.path.join(folders["reports"], "trip_summary"))
    assert {r.year for r in summary.select("year").distinct().collect()} <= {y for y, _ in months}


def test_handled_drops_are_not_ingested_again(spark, sf0001, tmp_path):
    pages = Store(spark, sf0001).note_pages.filter(F.col("document_source") < "2024_03")
    as_of = parameters.inbox_run_time(pages)
    log = str(tmp_path / "log")
    first = daily.daily_run(spark, pages, sf0001, log, as_of)
    assert first.outcomes.count() > 0
    again = daily.daily_run(spark, pages, sf0001, log, as_of + dt.timedelta(hours=1))
    assert again.outcomes.count() == 0
    # A file dropped again later, with a newer time, is read again.
    later = pages.withColumn("file_modified", F.lit(as_of + dt.timedelta(hours=2)).cast("timestamp_ntz"))
    third = daily.daily_run(spark, later, sf0001, log, as_of + dt.timedelta(hours=3))
    assert third.outcomes.count() == first.outcomes.count()
    assert third.outcomes.filter(F.col("outcome").isin("accepted", "repaired")).count() == 0


def test_discard_correct_resubmit_repair(spark, sf0001, tmp_path):
    """A page quarantined by a run, completed by an operator and resubmitted is stored as repaired."""
    from decimal import Decimal

    from bolla.operators.ingest import as_inbox_pages

    t0 = dt.datetime(2026, 3, 2, 8, 0)
    # A made-up page whose header line is unreadable.
    text = ("DITTA - Documento di trasporto\r\nNum. DDT ?? Pag 1\r\nLuogo di consegna\r\nROSSI S.R.L.\r\n"
            "Via Roma 1\r\n47121 FORLÌ (FC)\r\nTelefono\r\nGasolio L 1.200,000 1,500\r\n"
            "Peso soggetto accisa\r\nAB123CD\r\nMARIO\r\nTarga automezzo\r\n")
    pages = spark.createDataFrame([("2026_03_DDT_0001_0001.pdf", 1, text, t0)], PAGE_SCHEMA)
    log = str(tmp_path / "log")
    first = daily.daily_run(spark, pages, sf0001, log, t0 + dt.timedelta(hours=1))
    row = first.outcomes.first()
    assert row.outcome == "discarded"
    discard_id, warning_id = row.new_discard_id, row.new_warning_id
    plate = Store(spark, sf0001).delivery.first().vehicle
    corrections = spark.createDataFrame(
        [(discard_id, 777001, "AA", dt.date(2026, 3, 2), "ROSSI S.R.L.", "FORLÌ", 1200, dt.date(2026, 3, 2),
          plate, "MARIO", Decimal("12.50"))],
        "id long, document_number int, document_genre string, document_date date, company_name string, "
        "delivery_city string, quantity int, delivery_date date, vehicle string, vehicle_driver string, "
        "distance decimal(7,2)",
    )
    written = changes.record_corrections(spark, sf0001, log, corrections, t0 + dt.timedelta(hours=2))
    assert written.count() == 1
    resubmitted = as_inbox_pages(run_log.read_log(spark, log, "quarantine"))
    assert [r.document_source for r in resubmitted.collect()] == ["2026_03_DDT_0001_0001_P001.pdf"]
    third = daily.daily_run(spark, resubmitted, sf0001, log, t0 + dt.timedelta(hours=3))
    out = third.outcomes.first()
    assert (out.outcome, out.document_number, out.discard_id) == ("repaired", 777001, discard_id)
    state = daily.load_state(spark, sf0001, log)
    assert state.warnings.filter(F.col("id") == warning_id).first().status is False
    assert state.discards.filter(F.col("id") == discard_id).first().status is False
    assert state.delivery.filter(F.col("document_number") == 777001).count() == 1


T0 = dt.datetime(2026, 3, 2, 8, 0)


def inbox_of(spark, *numbers, file=1):
    """Made-up pages of one file, numbered far above the stored documents."""
    text = (
        "Num. D.D.T. {}/AA Data D.D.T. 02/03/2026 Pag 1\r\nLuogo di consegna\r\nROSSI S.R.L.\r\nVia Roma 1\r\n47121 FORLÌ (FC)\r\n"
        "Telefono\r\nGasolio L 1.200,000 1,500\r\nPeso soggetto accisa\r\nAB123CD\r\nTarga automezzo\r\n"
    )
    rows = [(f"2026_03_DDT_0001_{file:04d}.pdf", i + 1, text.format(n), T0) for i, n in enumerate(numbers)]
    return spark.createDataFrame(rows, PAGE_SCHEMA)


def stored_numbers(spark, store, log):
    state = daily.load_state(spark, store, log)
    return sorted(r.document_number for r in state.delivery.filter("document_date = '2026-03-02' and document_number > 777000").collect())


@pytest.mark.parametrize("table", ["quarantine", "commits"])
def test_a_crash_loses_and_repeats_nothing(spark, sf0001, tmp_path, monkeypatch, table):
    log, path_of = str(tmp_path / "log"), run_log.log_path

    def fail(log, name):
        if name == table and sys._getframe(1).f_code.co_name in ("record", "_commit"):
            raise OSError("the run stops here")
        return path_of(log, name)

    with monkeypatch.context() as patched:
        patched.setattr(run_log, "log_path", fail)
        with pytest.raises(OSError, match="stops here"):
            daily.daily_run(spark, inbox_of(spark, 777001, 777002), sf0001, log, T0)
    assert stored_numbers(spark, sf0001, log) == []
    # The next run has other pages as well, and none of what the crashed one set aside.
    daily.daily_run(spark, inbox_of(spark, 777001, 777002), sf0001, log, T0)
    assert stored_numbers(spark, sf0001, log) == [777001, 777002]


def test_stream_batches_and_nightly_runs_share_one_sequence(spark, sf0001, tmp_path):
    log = str(tmp_path / "log")
    assert daily.daily_run(spark, inbox_of(spark, 777001), sf0001, log, T0, origin="stream-a/0") is not None
    assert daily.daily_run(spark, inbox_of(spark, 777001), sf0001, log, T0, origin="stream-a/0") is None
    # A new checkpoint starts again at 0, and replaces nothing.
    daily.daily_run(spark, inbox_of(spark, 777002, file=2), sf0001, log, T0, origin="stream-b/0")
    assert stored_numbers(spark, sf0001, log) == [777001, 777002]
    # The nightly run sees what the streams stored, also under another file name.
    night = daily.daily_run(spark, inbox_of(spark, 777001, 777003, file=3), sf0001, log, T0 + dt.timedelta(days=1))
    assert {r.document_number: r.outcome for r in night.outcomes.collect()} == {777001: "duplicate", 777003: "accepted"}
    assert stored_numbers(spark, sf0001, log) == [777001, 777002, 777003]


def test_reports_catch_up_after_a_crash(spark, sf0001, tmp_path, monkeypatch):
    log, out = str(tmp_path / "log"), str(tmp_path / "reports")
    with monkeypatch.context() as patched:
        patched.setattr(daily.reports, "write_reports", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            daily.daily_run(spark, inbox_of(spark, 777001), sf0001, log, T0, out)
    # Days later nothing new arrives, and the month is refreshed all the same.
    daily.daily_run(spark, inbox_of(spark, 777001), sf0001, log, T0 + dt.timedelta(days=5), out)
    month = spark.read.parquet(os.path.join(out, "monthly_overview")).filter("year = 2026 and month = 3")
    assert month.filter("document_number = 777001").count() == 1


def test_status_edits_are_written_once(spark, sf0001, tmp_path):
    log = str(tmp_path / "log")
    state = daily.load_state(spark, sf0001)
    page = state.discards.filter("status").first()
    edits = spark.createDataFrame(
        [(2, page.id_warning_message, False, T0), (1, page.id_warning_message, True, T0), (3, -5, False, T0)],
        "id long, id_warning_message long, status boolean, edited_at timestamp_ntz",
    )
    assert [r.id for r in changes.record_warning_edits(spark, sf0001, log, edits, T0).collect()] == [3]
    after = daily.load_state(spark, sf0001, log)
    assert after.warnings.filter(F.col("id") == page.id_warning_message).first().status is False
    assert after.discards.filter(F.col("id") == page.id).first().status is False
    changes.record_warning_edits(spark, sf0001, log, edits, T0)
    assert run_log.commits(spark, log).count() == 1


def test_quarantine_follows_its_warnings(spark, sf0001):
    state = daily.load_state(spark, sf0001)
    warnings = state.warnings.select(F.col("id").alias("id_warning_message"), F.col("status").alias("wanted"))
    assert state.discards.join(warnings, "id_warning_message").filter("status != wanted").isEmpty()


def test_audit_and_closures_alone(spark, sf0001, tmp_path):
    log = str(tmp_path / "log")
    assert changes.record_gap_audit(spark, sf0001, log, T0) > 0
    assert changes.record_gap_audit(spark, sf0001, log, T0) == 0
    pages = Store(spark, sf0001).note_pages
    changes.record_gap_closures(spark, sf0001, log, pages, T0)
    done = run_log.commits(spark, log).count()
    changes.record_gap_closures(spark, sf0001, log, pages, T0)
    assert run_log.commits(spark, log).count() == done


def test_run_times_do_not_shift_with_the_time_zone(spark):
    from bolla.functions.text import moment

    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert spark.range(1).select(moment(T0).cast("string")).first()[0] == "2026-03-02 08:00:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
