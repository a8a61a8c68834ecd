"""What changes besides the daily run leave in state, reports and audits, with and without a snapshot."""

import contextlib
import datetime as dt
import io
import os

import pytest
from pyspark.sql import functions as F

from bolla.operators import gaps
from bolla.plans import changes, daily, parameters, run_log, state
from bolla.schemas import DELIVERY_COLUMNS, PAGE_SCHEMA
from bolla.sources.tables import Store
from bolla.sources.versions import current_version

NOW = dt.datetime(2026, 3, 2, 8, 0)


def page(spark, number, genre, date, file="2026_03_DDT_0001_0001.pdf", place=1):
    """A made-up delivery note."""
    text = (
        f"Num. D.D.T. {number}/{genre} Data D.D.T. {date:%d/%m/%Y} Pag 1\r\nLuogo di consegna\r\nROSSI S.R.L.\r\nVia Roma 1\r\n47121 FORLÌ (FC)\r\n"
        "Telefono\r\nGasolio L 1.200,000 1,500\r\nPeso soggetto accisa\r\nAB123CD\r\nTarga automezzo\r\n"
    )
    return spark.createDataFrame([(file, place, text, NOW)], PAGE_SCHEMA)


def month_of(spark, folder, report, day):
    return spark.read.parquet(os.path.join(folder, report)).filter((F.col("year") == day.year) & (F.col("month") == day.month))


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def same_state(a, b):
    for table in ("delivery", "history", "discards", "warnings"):
        one, other = getattr(a, table), getattr(b, table)
        assert one.exceptAll(other.select(*one.columns)).isEmpty() and other.select(*one.columns).exceptAll(one).isEmpty(), table


def test_the_archive_stays_part_of_reports_and_duplicates(spark, sf0001, tmp_path):
    log, out = str(tmp_path / "log"), str(tmp_path / "reports")
    before = state.load_state(spark, sf0001)
    year = parameters.latest_year(before.delivery)
    changes.record_archive(spark, sf0001, log, year, NOW)
    after = state.load_state(spark, sf0001, log)
    moved = after.history.join(before.delivery, ["document_source", "page_number"], "left_semi").orderBy(F.desc("delivery_date")).first()
    day = moved.delivery_date
    held = before.delivery.filter((F.year("delivery_date") == day.year) & (F.month("delivery_date") == day.month)).count()
    inbox = page(spark, 777001, "AA", day).unionByName(page(spark, moved.document_number, moved.document_genre, moved.document_date, place=2))
    result = daily.daily_run(spark, inbox, sf0001, log, NOW, out, backup_dir=str(tmp_path / "backup"))
    lines = spark.read.text(current_version(spark, str(tmp_path / "backup")))
    current = state.load_state(spark, sf0001, log)
    assert lines.count() == 2 * 4 + sum(rows.count() for rows in current.tables().values())
    assert {r.page_number: r.outcome for r in result.outcomes.collect()} == {1: "accepted", 2: "duplicate"}
    assert month_of(spark, out, "monthly_overview", day).count() >= held + 1
    sheet = month_of(spark, out, "daily_sheet", day)
    assert sheet.agg(F.sum("documents")).first()[0] == month_of(spark, out, "monthly_overview", day).count()
    assert sheet.count() == sheet.select(F.dayofmonth(F.last_day("calendar_date"))).first()[0]


def test_repaired_names_and_distances_reach_the_reports(spark, sf0001, tmp_path):
    log, out = str(tmp_path / "log"), str(tmp_path / "reports")
    daily.rebuild_reports(spark, sf0001, log, out)
    before = state.load_state(spark, sf0001).delivery
    changes.record_name_repairs(spark, sf0001, log, NOW)
    changes.record_distances(spark, sf0001, log, NOW)
    daily.refresh_reports(spark, sf0001, log, out)
    after = state.load_state(spark, sf0001, log)
    missing = [df.filter("distance is null or distance = 0").count() for df in (before, after.delivery)]
    assert missing[1] < missing[0] and before.exceptAll(after.delivery).count() >= missing[0] - missing[1]
    days = spark.read.parquet(os.path.join(out, "monthly_overview"))
    from bolla.operators.reports import OVERVIEW_COLUMNS, report_record

    assert rows_of(days.select(*OVERVIEW_COLUMNS)) == rows_of(report_record(after.delivery, after.history).select(*OVERVIEW_COLUMNS))
    done = run_log.commits(spark, log).count()
    changes.record_distances(spark, sf0001, log, NOW)
    assert run_log.commits(spark, log).count() == done


def test_withdrawn_files_are_read_again(spark, sf0001, tmp_path):
    log, out = str(tmp_path / "log"), str(tmp_path / "reports")
    base = Store(spark, sf0001)
    day, file = dt.date(2026, 3, 2), "2026_03_DDT_0001_0001.pdf"
    daily.daily_run(spark, page(spark, 777001, "AA", day), sf0001, log, NOW, out)
    changes.record_withdrawal(spark, sf0001, log, [file, file, "2019_01_DDT_0001_0001.pdf"], NOW)
    current = state.load_state(spark, sf0001, log)
    assert current.delivery.count() == base.delivery.count()
    assert current.warnings.filter(F.col("message_text").contains(file)).isEmpty()
    daily.refresh_reports(spark, sf0001, log, out)
    assert month_of(spark, out, "monthly_overview", day).isEmpty()
    done = run_log.commits(spark, log).count()
    changes.record_withdrawal(spark, sf0001, log, [file], NOW)
    assert state.load_state(spark, sf0001, log).delivery.count() == base.delivery.count()
    assert run_log.commits(spark, log).count() <= done + 1
    again = daily.daily_run(spark, page(spark, 777001, "AA", day), sf0001, log, NOW + dt.timedelta(hours=1), out)
    assert [r.outcome for r in again.outcomes.collect()] == ["accepted"]
    assert month_of(spark, out, "monthly_overview", day).count() == 1


def test_settled_warnings_are_closed_once(spark, sf0001, tmp_path):
    log = str(tmp_path / "log")
    number = Store(spark, sf0001).delivery.agg(F.max("document_number")).first()[0]
    day = dt.date(2026, 3, 2)
    daily.daily_run(spark, page(spark, 1, "AA", day).unionByName(page(spark, number + 9, "AA", day, place=2)), sf0001, log, NOW)
    changes.record_settled_warnings(spark, sf0001, log, NOW)
    done = run_log.commits(spark, log).count()
    changes.record_settled_warnings(spark, sf0001, log, NOW)
    assert run_log.commits(spark, log).count() == done


@pytest.fixture(scope="module")
def run_with_snapshots(spark, sf0001, tmp_path_factory):
    """The same inbox in two batches, once with a snapshot after each batch and once without any."""
    pages = Store(spark, sf0001).note_pages
    as_of = parameters.inbox_run_time(pages)
    logs = {every: str(tmp_path_factory.mktemp("logs") / f"every-{every}") for every in (1, 100)}
    for every, log in logs.items():
        for n in range(2):
            part = pages.filter(F.pmod(F.xxhash64("document_source"), F.lit(2)) == n)
            daily.daily_run(spark, part, sf0001, log, as_of + dt.timedelta(days=n), snapshot_every=every)
    return logs


def test_snapshots_change_no_result(spark, sf0001, run_with_snapshots):
    often, never = (state.load_state(spark, sf0001, log) for log in run_with_snapshots.values())
    assert often.snapshot and not never.snapshot
    same_state(often, never)


def test_audits_of_changed_years_find_all_gaps(spark, sf0001, run_with_snapshots):
    for log in run_with_snapshots.values():
        current = state.load_state(spark, sf0001, log)
        assert gaps.gap_audit(gaps.all_deliveries(current.delivery, current.history), current.warnings).isEmpty()
        columns = ["document_year", "first_number", "last_number", "month"]
        expected = gaps.used_numbers(gaps.all_deliveries(current.delivery, current.history))
        assert rows_of(current.used_numbers().select(*columns)) == rows_of(expected.select(*columns))


def test_a_run_reads_the_years_it_touches(spark, sf0001, run_with_snapshots):
    current = state.load_state(spark, sf0001, run_with_snapshots[1])
    for asked in (current.documents_of([2024]), current.files_of(["2024"]), current.used_numbers([2024])):
        with contextlib.redirect_stdout(io.StringIO()) as plan:
            asked.explain("formatted")
        scans = [line for line in plan.getvalue().splitlines() if "PartitionFilters" in line and "year" in line]
        assert scans and all("2024" in line for line in scans)
        assert {f.split("_year=")[1].split("/")[0] for f in asked.inputFiles() if "_year=" in f} <= {"2024"} or asked.count()


def test_a_stopped_snapshot_changes_nothing(spark, sf0001, tmp_path, monkeypatch):
    log = str(tmp_path / "log")
    daily.daily_run(spark, page(spark, 777001, "AA", NOW.date()), sf0001, log, NOW)
    before = state.load_state(spark, sf0001, log)
    with monkeypatch.context() as patched:
        patched.setattr(state.geo, "distance_summary", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            state.take_snapshot(spark, sf0001, log)
    after = state.load_state(spark, sf0001, log)
    assert after.snapshot is None
    same_state(before, after)
    state.take_snapshot(spark, sf0001, log)
    # Later runs read the snapshot's list of batches and those after it.
    assert run_log.commits(spark, log).count() == 1
    daily.daily_run(spark, page(spark, 777002, "AA", NOW.date(), file="2026_03_DDT_0001_0002.pdf"), sf0001, log, NOW)
    assert [r.batch_id[-1] for r in run_log.commits(spark, log).orderBy("batch_id").collect()] == ["1", "2"]
    assert state.load_state(spark, sf0001, log).delivery.select(*DELIVERY_COLUMNS).filter("document_number > 777000").count() == 2


def test_intervals_of_used_numbers(spark):
    days = [(n, dt.date(2024, m, 1)) for n, m in ((1, 5), (2, 1), (3, 2), (5, 1), (9, 7), (10, 1), (3, 3))]
    rows = spark.createDataFrame(days, "document_number int, document_date date")
    columns = ["first_number", "last_number", "month"]
    for width in (2, 3, 1 << 16):
        assert rows_of(gaps.used_numbers(rows, width).select(*columns)) == [(1, 3, 5), (5, 5, 1), (9, 10, 7)]
    new = gaps.used_numbers(spark.createDataFrame([(4, dt.date(2024, 8, 1))], rows.schema))
    merged = gaps.merged_numbers(gaps.used_numbers(rows).unionByName(new))
    assert rows_of(merged.select(*columns)) == [(1, 5, 8), (9, 10, 7)]
    assert rows_of(gaps.holes(merged)) == [(2024, 6, 8, 8)]
