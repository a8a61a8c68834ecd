"""Reports: monthly overview, calendar, refresh window and yearly trip summary."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import moment
from ..session import materialize
from ..sources.tables import path_exists
from .broadcasting import maybe_broadcast
from .roster import vehicleless_drivers

OVERVIEW_COLUMNS = [
    "document_number",
    "document_date",
    "company_name",
    "delivery_city",
    "quantity",
    "delivery_date",
    "vehicle",
]


def year_range(col: str, year: int):
    """Half-open date range for one year; unlike ``year(col) = y`` it reaches the Parquet scan."""
    return (F.col(col) >= F.lit(dt.date(year, 1, 1))) & (F.col(col) < F.lit(dt.date(year + 1, 1, 1)))


def month_range(col: str, year: int, month: int):
    """Half-open date range for one month, pushed down to the scan."""
    start = dt.date(year, month, 1)
    end = dt.date(year + (month == 12), month % 12 + 1, 1)
    return (F.col(col) >= F.lit(start)) & (F.col(col) < F.lit(end))


def report_record(delivery: DataFrame, history: DataFrame) -> DataFrame:
    """What reports are made from: all deliveries, and the archived ones whose document isn't among them.

    Moving a document to the archive changes nothing here.
    """
    document = ["document_number", "document_genre", "document_date"]
    return delivery.unionByName(history.select(*delivery.columns).join(delivery.select(*document), document, "left_anti"))


def daily_sheets(record: DataFrame, months: DataFrame) -> DataFrame:
    """Documents and quantity of every calendar day of ``months`` (year, month), days without deliveries included."""
    days = record.groupBy(F.col("delivery_date").alias("calendar_date")).agg(
        F.count("*").alias("documents"), F.sum(F.col("quantity").cast("long")).alias("quantity")
    )
    return month_calendar(months).join(days, "calendar_date", "left").select(
        "year", "month", "calendar_date", F.coalesce("documents", F.lit(0)).alias("documents"), F.coalesce("quantity", F.lit(0)).alias("quantity")
    )


def monthly_overview(delivery: DataFrame, year: int, month: int) -> DataFrame:
    """Documents delivered in one month, in document-number order."""
    return delivery.filter(month_range("delivery_date", year, month)).select(*OVERVIEW_COLUMNS).orderBy(
        "document_number"
    )


def overview_display_rows(delivery: DataFrame, year: int, month: int) -> DataFrame:
    """The monthly overview as display text: grouped integers, ``dd/mm`` dates."""
    return delivery.filter(month_range("delivery_date", year, month)).select(
        F.format_number("document_number", 0).alias("document_number"),
        F.date_format("document_date", "dd/MM").alias("document_date"),
        "company_name",
        "delivery_city",
        F.format_number("quantity", 0).alias("quantity"),
        F.date_format("delivery_date", "dd/MM").alias("delivery_date"),
        "vehicle",
    )


def month_calendar(periods: DataFrame) -> DataFrame:
    """Every calendar date of each (year, month) in ``periods``."""
    first = F.make_date(F.col("year"), F.col("month"), F.lit(1))
    return periods.select("year", "month").distinct().select(
        F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
        F.explode(F.sequence(first, F.last_day(first))).alias("calendar_date"),
    ).select("year", "month", F.dayofmonth("calendar_date").alias("day"), "calendar_date")


def delivery_months(delivery: DataFrame) -> DataFrame:
    """Distinct (year, month) of delivery_date."""
    return delivery.select(
        F.year("delivery_date").alias("year"), F.month("delivery_date").alias("month")
    ).distinct()


def touched_periods(delivery: DataFrame, as_of: dt.datetime) -> DataFrame:
    """(year, month) of deliveries recorded in ``[as_of - 1 day, as_of)``."""
    start = as_of - dt.timedelta(days=1)
    recent = delivery.filter(
        (F.col("recording_date") >= moment(start))
        & (F.col("recording_date") < moment(as_of))
    )
    return delivery_months(recent).orderBy("year", "month")


def within_periods(delivery: DataFrame, first: str, last: str, periods: DataFrame) -> DataFrame:
    """``delivery`` between the first and last date of ``periods``, as a range that reaches the Parquet scan.

    ``first`` and ``last`` are SQL expressions of a period's bounds.  There are
    few periods, as the calendar bounds them.
    """
    span = periods.agg(F.min(F.expr(first)).alias("low"), F.max(F.expr(last)).alias("high")).first()
    if span["low"] is None:
        return delivery.limit(0)
    return delivery.filter((F.col("delivery_date") >= F.lit(span["low"])) & (F.col("delivery_date") <= F.lit(span["high"])))


def rows_of_periods(delivery: DataFrame, periods: DataFrame) -> DataFrame:
    """Delivery rows whose delivery month is one of ``periods``, with year and month."""
    delivery = within_periods(delivery, "make_date(year, month, 1)", "last_day(make_date(year, month, 1))", periods)
    keyed = delivery.withColumns({"year": F.year("delivery_date"), "month": F.month("delivery_date")})
    # Distinct (year, month) pairs are bounded by the calendar, so the broadcast is small.
    return keyed.join(F.broadcast(periods.select("year", "month").distinct()), ["year", "month"], "left_semi").select(
        "year", "month", *OVERVIEW_COLUMNS
    )


def eligible_trips(delivery: DataFrame, roster: DataFrame, year: int) -> DataFrame:
    """One year's deliveries that count for the trip report.

    Rows with an unknown driver, or a driver the roster lists without a
    vehicle, are left out.  NULL roster entries are ignored and an empty list
    excludes nobody.  The roster is configuration, broadcast after a size check.
    """
    excluded = maybe_broadcast(vehicleless_drivers(roster))
    return (
        delivery.filter(year_range("delivery_date", year) & F.col("vehicle_driver").isNotNull())
        .join(excluded, "vehicle_driver", "left_anti")
        .select("id", "document_number", "document_genre", "delivery_date", "vehicle", "vehicle_driver", "distance",
                "document_date", "delivery_city")
    )


def farthest_per_day(eligible: DataFrame) -> DataFrame:
    """One trip per (delivery_date, vehicle): the farthest delivery of that day.

    An unknown distance counts as farthest; ties go to the smaller
    document_number, then document_genre, then id.  Computed as a ``min_by``
    aggregation, which combines partially before the shuffle.
    """
    order = F.struct(
        F.col("distance").isNotNull(),
        -F.col("distance"),
        F.col("document_number"),
        F.col("document_genre"),
        F.col("id"),
    )
    trip = F.struct("id", "document_number", "document_date", "delivery_city", "distance")
    return (
        eligible.groupBy("delivery_date", "vehicle")
        .agg(F.min_by(trip, order).alias("t"))
        .select("delivery_date", "vehicle", "t.*")
    )


def numbered_trips(trips: DataFrame) -> DataFrame:
    """Each vehicle's trips numbered 1, 2, ... in date order (one trip per day)."""
    w = Window.partitionBy("vehicle", F.year("delivery_date")).orderBy("delivery_date")
    return trips.withColumn("row_num", F.row_number().over(w).cast("int"))


def trips_of_year(delivery: DataFrame, roster: DataFrame, year: int) -> DataFrame:
    return numbered_trips(farthest_per_day(eligible_trips(delivery, roster, year)))


def report_vehicles(roster: DataFrame, count: int = 2) -> list[str]:
    """The first ``count`` plates of the roster in ascending order (roster is configuration).

    A plate that the roster lists twice counts twice, so both may be the same.
    """
    plates = roster.filter(F.col("vehicle").isNotNull()).select("vehicle").orderBy("vehicle")
    return [r.vehicle for r in plates.limit(count).collect()]


_TRIP_FIELDS = ("document_number", "document_date", "delivery_city", "delivery_date")
#: Column order of the side-by-side report: vehicle 0, an empty separator, vehicle 1 mirrored.
_SUMMARY_COLUMNS = [
    "document_number_0",
    "document_date_0",
    "delivery_city_0",
    "delivery_date_0",
    "gap",
    "delivery_date_1",
    "delivery_city_1",
    "document_date_1",
    "document_number_1",
]


def _side_by_side(trips: DataFrame, vehicles: list[str], keys: list[str]) -> DataFrame:
    """Two vehicles' trips on one row per key: one grouped aggregation, no join.

    Each (vehicle, key) has at most one trip, so the ``max`` of a value kept
    only for that vehicle is that trip's value, or NULL when it has none.
    """
    sides = {}
    for i in (0, 1):
        v = vehicles[i] if len(vehicles) > i else None
        for c in _TRIP_FIELDS:
            sides[f"{c}_{i}"] = F.max(F.when(F.col("vehicle") == F.lit(v), F.col(c))) if v is not None else F.lit(
                None
            ).cast(trips.schema[c].dataType)
    picked = [v for v in vehicles[:2] if v is not None]
    rows = trips.filter(F.col("vehicle").isin(picked)) if picked else trips.limit(0)
    return (
        rows.groupBy(*keys)
        .agg(*[e.alias(n) for n, e in sides.items()])
        .withColumn("gap", F.lit(None).cast("string"))
        .select(*keys, *_SUMMARY_COLUMNS)
    )


def trip_summary(trips: DataFrame, vehicles: list[str]) -> DataFrame:
    """Side-by-side trips of two vehicles, aligned by trip ordinal.

    ``trips`` comes from ``numbered_trips``.  One row per row_num either
    vehicle has; a vehicle without that trip leaves its side NULL.  ``gap`` is
    an empty separator column.
    """
    return _side_by_side(trips, vehicles, ["row_num"]).orderBy("row_num")


def trip_summary_all_vehicles(trips: DataFrame) -> DataFrame:
    """Every vehicle's n-th trip of the year on one row, ascending by vehicle.

    A row holds at most one element per vehicle of the year, so each group is
    bounded by the fleet size, not by the data volume.
    """
    element = F.struct("vehicle", "document_number", "document_date", "delivery_city", "delivery_date")
    return trips.groupBy("row_num").agg(F.array_sort(F.collect_list(element)).alias("trips"))


def trips_of_years(delivery: DataFrame, roster: DataFrame, years: DataFrame) -> DataFrame:
    """Numbered trips of every year in ``years`` (column ``year``), with ``year``."""
    excluded = maybe_broadcast(vehicleless_drivers(roster))
    delivery = within_periods(delivery, "make_date(year, 1, 1)", "make_date(year, 12, 31)", years)
    eligible = (
        delivery.withColumn("year", F.year("delivery_date"))
        .join(F.broadcast(years.select("year").distinct()), "year", "left_semi")
        .filter(F.col("vehicle_driver").isNotNull())
        .join(excluded, "vehicle_driver", "left_anti")
    )
    return numbered_trips(farthest_per_day(eligible)).withColumn("year", F.year("delivery_date"))


def trip_summary_years(trips: DataFrame, vehicles: list[str]) -> DataFrame:
    """``trip_summary`` for several years at once: sides aligned on (year, row_num)."""
    return _side_by_side(trips, vehicles, ["year", "row_num"])


def _write_partitioned(df: DataFrame, path: str, periods: DataFrame, order: list[str]) -> None:
    """Replace the partitions of ``periods`` by the rows of ``df`` and leave all others (dynamic overwrite).

    The columns of ``periods`` are the partition columns.  Rows are
    range-partitioned on the period and the report order, so a large period is
    split over several tasks, each writing a sorted file of one contiguous slice.
    A period that has lost all its rows is left empty.
    """
    cols = periods.columns
    (
        df.repartitionByRange(*cols, *order)
        .sortWithinPartitions(*cols, *order)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*cols)
        .parquet(path)
    )
    # The calendar bounds the number of periods.
    for period in periods.distinct().join(df.select(*cols).distinct(), cols, "left_anti").collect():
        folder = "/".join([path, *(f"{c}={period[c]}" for c in cols)])
        if path_exists(df.sparkSession, folder):
            df.drop(*cols).limit(0).write.mode("overwrite").parquet(folder)


def _one_period(delivery: DataFrame, **parts: int) -> DataFrame:
    return delivery.sparkSession.range(1).select(*[F.lit(value).alias(name) for name, value in parts.items()])


def write_monthly_overview(delivery: DataFrame, year: int, month: int, out_dir: str) -> None:
    """Write one month's overview as partition ``year=Y/month=M``, replacing it whole."""
    period = _one_period(delivery, year=year, month=month)
    _write_partitioned(rows_of_periods(delivery, period), f"{out_dir.rstrip('/')}/monthly_overview", period, ["document_number"])


def write_trip_summary(delivery: DataFrame, roster: DataFrame, year: int, out_dir: str) -> None:
    """Write one year's two-vehicle trip summary as partition ``year=Y``, replacing it whole."""
    years = _one_period(delivery, year=year)
    summary = trip_summary_years(trips_of_years(delivery, roster, years), report_vehicles(roster))
    _write_partitioned(summary, f"{out_dir.rstrip('/')}/trip_summary", years, ["row_num"])


def write_reports(record: DataFrame, roster: DataFrame, periods: DataFrame, out_dir: str) -> None:
    """Replace the monthly overviews, daily sheets and yearly trip summaries of ``periods`` (year, month).

    ``record`` comes from ``report_record``.  Overviews and sheets are written
    partitioned by year and month, trip summaries by year.  Other periods are left
    untouched, and an empty ``periods`` writes nothing.  Each report is one job.
    """
    base, months, years = out_dir.rstrip("/"), periods.select("year", "month").distinct(), periods.select("year").distinct()
    record = materialize(within_periods(record, "make_date(year, 1, 1)", "make_date(year, 12, 31)", years))
    _write_partitioned(rows_of_periods(record, months), f"{base}/monthly_overview", months, ["document_number"])
    _write_partitioned(daily_sheets(record, months), f"{base}/daily_sheet", months, ["calendar_date"])
    summary = trip_summary_years(trips_of_years(record, roster, years), report_vehicles(roster))
    _write_partitioned(summary, f"{base}/trip_summary", years, ["row_num"])
