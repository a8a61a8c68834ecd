"""Report export: header row, display formats by type, one folder per period."""

import datetime as dt
import glob
import os
import tempfile
from decimal import Decimal

from bolla.functions.display import display_rows
from bolla.sources.exports import export_report


def test_display_formats_by_type(spark):
    df = spark.createDataFrame(
        [(1234567, Decimal("1234.5"), dt.date(2024, 3, 5), dt.datetime(2024, 3, 5, 7, 8, 9), "FORLÌ", None)],
        "n int, km decimal(7,2), d date, t timestamp_ntz, city string, missing int",
    )
    row = display_rows(df).first()
    assert row.asDict() == {
        "n": "1,234,567",
        "km": "1,234.50",
        "d": "05/03/2024",
        "t": "05/03/2024 7:08:09",
        "city": "FORLÌ",
        "missing": None,
    }


def test_export_writes_header_and_periods(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="export-"), "overview")
    df = spark.createDataFrame(
        [(2024, 3, 1500, dt.date(2024, 3, 5)), (2024, 4, 7, dt.date(2024, 4, 1))],
        "year int, month int, quantity int, delivery_date date",
    )
    export_report(df, out, partition_cols=("year", "month"))
    files = glob.glob(os.path.join(out, "year=2024", "month=3", "*.csv"))
    assert len(files) == 1
    with open(files[0], encoding="utf-8") as fh:
        assert fh.read().splitlines() == ["quantity,delivery_date", '"1,500",05/03/2024']
    # A second export of April only leaves March in place.
    export_report(df.filter("month = 4"), out, partition_cols=("year", "month"))
    assert os.path.isdir(os.path.join(out, "year=2024", "month=3"))
