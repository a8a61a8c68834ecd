"""Display formats for reports, chosen from each column's type.

Integers are grouped by thousands, fractional numbers keep two decimals,
dates and timestamps are day-first; text passes through.  Everything else is
rendered as text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Day-first layouts of dates and timestamps.
DATE_LAYOUT = "dd/MM/yyyy"
TIMESTAMP_LAYOUT = "dd/MM/yyyy H:mm:ss"


def display_format(col: str, data_type: T.DataType) -> Column:
    """The display text of one column of the given type (NULL stays NULL)."""
    c = F.col(col)
    if isinstance(data_type, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return F.format_number(c, 0)
    if isinstance(data_type, (T.FloatType, T.DoubleType, T.DecimalType)):
        return F.format_number(c, 2)
    if isinstance(data_type, T.DateType):
        return F.date_format(c, DATE_LAYOUT)
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(c, TIMESTAMP_LAYOUT)
    if isinstance(data_type, T.StringType):
        return c
    return c.cast("string")


def display_rows(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every column as display text, except the columns named in ``keep``."""
    return df.select(
        *[
            F.col(f.name) if f.name in keep else display_format(f.name, f.dataType).alias(f.name)
            for f in df.schema.fields
        ]
    )
