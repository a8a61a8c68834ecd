"""Import the stored tables from an existing relational database over JDBC.

Each table is read in parallel: the id range is split into
``num_partitions`` slices, each read by one task with its own connection.
The bounds come from one ``MIN``/``MAX`` query run by the database.  The
JDBC driver of the database must be on the cluster's class path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..schemas import DELIVERY_COLUMNS, DISCARD_COLUMNS, WARNING_COLUMNS

#: Tables imported by ``import_tables`` and the columns kept from each.
STORED_TABLES = {
    "delivery": DELIVERY_COLUMNS,
    "delivery_history": DELIVERY_COLUMNS,
    "delivery_discard": DISCARD_COLUMNS,
    "delivery_warning": WARNING_COLUMNS,
}


def _qualified(table: str, schema: str | None) -> str:
    return f"{schema}.{table}" if schema else table


def id_bounds(spark: SparkSession, url: str, table: str, column: str, properties: dict) -> tuple[int, int] | None:
    """Smallest and largest value of ``column``, computed by the database; None for an empty table."""
    bounds = (
        spark.read.format("jdbc")
        .options(url=url, query=f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}", **properties)
        .load()
        .first()
    )
    if bounds is None or bounds[0] is None:
        return None
    return int(bounds[0]), int(bounds[1])


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict,
    partition_column: str = "id",
    num_partitions: int = 64,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read one table in ``num_partitions`` parallel slices of ``partition_column``."""
    reader = spark.read.format("jdbc").options(url=url, dbtable=table, fetchsize=str(fetch_size), **properties)
    bounds = id_bounds(spark, url, table, partition_column, properties)
    if bounds is None:
        return reader.load()
    lo, hi = bounds
    return reader.options(
        partitionColumn=partition_column,
        lowerBound=str(lo),
        upperBound=str(hi + 1),
        numPartitions=str(max(1, num_partitions)),
    ).load()


def import_tables(
    spark: SparkSession,
    url: str,
    properties: dict,
    schema: str | None = None,
    num_partitions: int = 64,
) -> dict[str, DataFrame]:
    """The four stored tables, read in parallel, with their columns in table order."""
    return {
        name: read_jdbc_table(spark, url, _qualified(name, schema), properties, "id", num_partitions).select(*cols)
        for name, cols in STORED_TABLES.items()
    }


def copy_to_store(tables: dict[str, DataFrame], store: str) -> None:
    """Write imported tables as ``<store>/<table>.parquet``, the layout the jobs read.

    A table that already exists in the store is an error; nothing is replaced.
    """
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(f"{store.rstrip('/')}/{name}.parquet")
