"""Default report parameters taken from the data itself.

Scheduled jobs pass explicit periods; these defaults pick the most recent
period found in the store so that a job run without arguments reports on
current data.  Each is one small aggregate, returned to the driver as a
scalar.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.inbox import is_inbox_name
from ..operators.withdrawal import original_file


def latest_year(delivery: DataFrame) -> int:
    """Year of the latest delivery_date."""
    return int(delivery.agg(F.max(F.year("delivery_date"))).first()[0])


def latest_month(delivery: DataFrame) -> tuple[int, int]:
    """(year, month) of the latest delivery_date."""
    last = delivery.agg(F.max("delivery_date")).first()[0]
    return last.year, last.month


def end_of_last_recording_day(delivery: DataFrame) -> dt.datetime:
    """Midnight after the day of the latest recording_date: the run time of a daily refresh."""
    last = delivery.agg(F.max("recording_date")).first()[0]
    return dt.datetime.combine(last.date() + dt.timedelta(days=1), dt.time())


def first_company(delivery: DataFrame) -> str:
    """Company of the delivery with the smallest id: a customer known to exist."""
    return delivery.agg(F.min_by("company_name", "id")).first()[0]


def inbox_run_time(pages: DataFrame) -> dt.datetime:
    """Midnight after the day the last inbox file arrived: when a nightly run starts."""
    last = pages.agg(F.max("file_modified")).first()[0]
    return dt.datetime.combine(last.date() + dt.timedelta(days=1), dt.time())


def last_recorded_file(delivery: DataFrame) -> list[str]:
    """The original file that was recorded last (the last by name, of several): the one to take back if a run went wrong."""
    last = delivery.filter(is_inbox_name()).agg(F.max_by(original_file(), F.struct("recording_date", original_file()))).first()[0]
    return [last] if last else []
