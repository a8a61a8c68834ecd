"""Broadcast hints behind a size check.

A lookup side is broadcast only after counting that it holds at most a bound
number of rows.  A larger side
is left to the planner, which chooses a sort-merge join and, with adaptive
execution on, may still switch to a broadcast from run-time sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize

#: Largest number of rows of a lookup side this library asks to broadcast.
MAX_BROADCAST_ROWS = 1_000_000


def is_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows."""
    return df.count() <= max_rows


def broadcast_if(df: DataFrame, small: bool) -> DataFrame:
    """``broadcast(df)`` when ``small`` was proven for it, or for a frame it cannot outgrow."""
    return F.broadcast(df) if small else df


def maybe_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged."""
    return broadcast_if(df, is_small(df, max_rows))


def lookup(df: DataFrame) -> DataFrame:
    """A lookup side that several jobs read: ``df`` computed once, and broadcast if it is small enough."""
    return maybe_broadcast(materialize(df))
