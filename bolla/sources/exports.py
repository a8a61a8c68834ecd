"""Export any result as a report file with a header row.

Values are written as display text (see ``functions.display``).  With
``partition_cols`` each period goes to its own folder and an export replaces
only the periods present in the result (dynamic partition overwrite);
without them the export goes to a new folder and an existing one is an
error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..functions.display import display_rows


def export_report(df: DataFrame, path: str, partition_cols: tuple[str, ...] = (), display: bool = True) -> None:
    """Write ``df`` as CSV files with a header, one folder per period when ``partition_cols`` are given."""
    out = display_rows(df, keep=partition_cols) if display else df
    if not partition_cols:
        out.write.mode("errorifexists").option("header", "true").csv(path)
        return
    # Range partitions split a large period over several tasks and files.
    (
        out.repartitionByRange(*partition_cols)
        .write.mode("overwrite")
        .option("header", "true")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .csv(path)
    )
