"""Report outputs: one partition per period, replaced whole, other periods left alone."""

import os
import tempfile

from pyspark.sql import functions as F

from bolla.operators import reports
from bolla.operators.roster import load_roster
from bolla.plans import parameters, queries
from bolla.sources.tables import Store


def test_month_partition_is_replaced_and_others_kept(spark, sf0001):
    s = Store(spark, sf0001)
    out = tempfile.mkdtemp(prefix="reports-")
    year, month = parameters.latest_month(s.delivery)
    earlier = (year, month - 1) if month > 1 else (year - 1, 12)
    reports.write_monthly_overview(s.delivery, *earlier, out)
    reports.write_monthly_overview(s.delivery, year, month, out)
    # A second write of the latest month with fewer rows replaces it whole.
    fewer = s.delivery.filter(F.col("document_number") % 2 == 0)
    reports.write_monthly_overview(fewer, year, month, out)
    written = spark.read.parquet(os.path.join(out, "monthly_overview"))
    latest = written.filter((F.col("year") == year) & (F.col("month") == month))
    expected = reports.monthly_overview(fewer, year, month)
    assert sorted(map(tuple, latest.drop("year", "month").collect())) == sorted(map(tuple, expected.collect()))
    kept = written.filter((F.col("year") == earlier[0]) & (F.col("month") == earlier[1])).count()
    assert kept == reports.monthly_overview(s.delivery, *earlier).count()


def test_empty_month_writes_nothing(spark, sf0001):
    s = Store(spark, sf0001)
    out = tempfile.mkdtemp(prefix="reports-")
    reports.write_monthly_overview(s.delivery, 1990, 1, out)
    path = os.path.join(out, "monthly_overview")
    assert not any(name.startswith("year=") for name in os.listdir(path))


def test_trip_summary_written_equals_query(spark, sf0001):
    s = Store(spark, sf0001)
    out = tempfile.mkdtemp(prefix="reports-")
    year = parameters.latest_year(s.delivery)
    reports.write_trip_summary(s.delivery, load_roster(s.depot_config), year, out)
    written = spark.read.parquet(os.path.join(out, "trip_summary")).filter(F.col("year") == year).drop("year")
    expected = queries.trip_summary(spark, sf0001)
    assert sorted(map(tuple, written.select(*expected.columns).collect())) == sorted(map(tuple, expected.collect()))


def test_refresh_replaces_touched_periods_only(spark, sf0001):
    s = Store(spark, sf0001)
    out = tempfile.mkdtemp(prefix="reports-")
    roster = load_roster(s.depot_config)
    as_of = parameters.end_of_last_recording_day(s.delivery)
    touched = reports.touched_periods(s.delivery, as_of)
    months = {(r.year, r.month) for r in touched.collect()}
    # An untouched month written earlier stays as it is.
    reports.write_monthly_overview(s.delivery, 1999, 1, out)
    old = s.delivery.limit(3).withColumn("delivery_date", F.lit("1999-01-15").cast("date"))
    reports.write_monthly_overview(old, 1999, 1, out)
    reports.write_reports(s.delivery, roster, touched, out)
    written = spark.read.parquet(os.path.join(out, "monthly_overview"))
    assert written.filter("year = 1999 AND month = 1").count() == 3
    got = written.filter("year <> 1999")
    assert {(r.year, r.month) for r in got.select("year", "month").distinct().collect()} == months
    expected = reports.rows_of_periods(s.delivery, touched)
    assert got.count() == expected.count()
    years = {r.year for r in spark.read.parquet(os.path.join(out, "trip_summary")).select("year").distinct().collect()}
    assert years <= {y for y, _ in months}
