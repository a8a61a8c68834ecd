"""Scalar text functions: capture groups, clean names, dotted numbers, dates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_name(s: str | Column) -> Column:
    """Upper-case and strip every kind of surrounding white space.

    ``trim`` removes spaces only; names may carry tabs, so a Unicode-aware
    regex is used instead.
    """
    return F.regexp_replace(F.upper(col_(s)), r"(?U)^\s+|\s+$", "")


def normalise_key(s: str | Column) -> Column:
    """Key for name lookups: surrounding white space removed, upper case."""
    return F.regexp_replace(F.upper(col_(s)), r"(?U)^\s+|\s+$", "")


def dotted_int(s: str | Column) -> Column:
    """``12.345`` -> 12345; NULL when the digits do not fit an int."""
    return F.translate(col_(s), ".", "").try_cast("int")


def day_first_date(s: str | Column) -> Column:
    """Parse ``dd/mm/yyyy``; an impossible date (31/02) is NULL."""
    return F.try_to_date(col_(s), "dd/MM/yyyy")


def between_markers(s: str | Column, start: str, end: str | None) -> Column:
    """Text between the first occurrence of ``start`` and that of ``end``.

    With ``end`` None the text runs to the end of the string.  NULL when a
    marker is missing or ``end`` comes before the text begins.
    """
    s = col_(s)
    pos = F.instr(s, start)
    begin = pos + F.lit(len(start))
    if end is None:
        return F.when(pos > 0, s.substr(begin, F.length(s)))
    stop = F.instr(s, end)
    return F.when((pos > 0) & (stop >= begin), s.substr(begin, stop - begin))


def none_to_null(s: str | Column) -> Column:
    """The word ``None`` written by message templates becomes NULL."""
    return F.nullif(col_(s), F.lit("None"))


def null_as_none(s: str | Column) -> Column:
    """Render NULL as the word ``None`` inside message texts."""
    return F.coalesce(col_(s).cast("string"), F.lit("None"))


def moment(at: dt.datetime) -> Column:
    """A naive time as ``timestamp_ntz``, whatever the time zones of Python and the session are."""
    return F.lit(at.isoformat(sep=" ")).cast("timestamp_ntz")
