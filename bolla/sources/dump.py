r"""The stored tables as a plain-text database dump, in both directions.

A dump lists each table between a line ``COPY schema.table (columns) FROM
stdin;`` and a line ``\.``, one row per line, fields separated by tabs and
``\N`` for null.  Here a dump is a DataFrame of ``line_number`` and ``line``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.broadcasting import maybe_broadcast
from ..schemas import DELIVERY_SCHEMA, DISCARD_SCHEMA, WARNING_SCHEMA
from ..session import materialize
from .versions import publish

#: Dumped tables in the order of a dump.
DUMPED = {
    "delivery": DELIVERY_SCHEMA,
    "delivery_discard": DISCARD_SCHEMA,
    "delivery_history": DELIVERY_SCHEMA,
    "delivery_warning": WARNING_SCHEMA,
}
#: Every column of the dumped tables.
FIELDS = {field.name: field.dataType for schema in (DISCARD_SCHEMA, WARNING_SCHEMA) for field in schema.fields if field.name != "status"}
FIELDS["status"] = T.BooleanType()

NULL, END = r"\N", r"\."
_COPY = r"^COPY (?:[^\t(.]+\.)?([^\t(.]+) \(([^\t)]*)\) FROM stdin;$"
_DATE = r"^\d{4}-\d{2}-\d{2}$"
_TIMESTAMP = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$"

#: Lines that one task puts in order to find the table of each.
LINES_PER_BLOCK = 200_000


def _in_sections(lines: DataFrame, block: int) -> DataFrame:
    """Lines with ``section``, the (table, columns) of the last COPY line before them, empty after its end.

    Lines are ordered in blocks of numbers; one summary row per block carries
    the section over to the next ones.
    """
    copied = F.struct(F.regexp_extract("line", _COPY, 1).alias("table"), F.split(F.regexp_extract("line", _COPY, 2), r",\s*").alias("columns"))
    ended = F.struct(F.lit(None).cast("string").alias("table"), F.lit(None).cast("array<string>").alias("columns"))
    marked = lines.select(
        "line_number",
        "line",
        F.floor(F.col("line_number") / block).alias("block"),
        F.when(F.col("line") == END, ended).when(F.col("line").rlike(_COPY), copied).alias("mark"),
    )
    last = F.max_by("mark", F.when(F.col("mark").isNotNull(), F.col("line_number")))
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = marked.groupBy("block").agg(last.alias("mark")).select("block", F.last("mark", True).over(before).alias("carried"))
    within = Window.partitionBy("block").orderBy("line_number")
    return (
        marked.withColumn("section", F.last("mark", True).over(within))
        .join(maybe_broadcast(carried), "block")
        .filter("mark is null")
        .select("line_number", "line", F.coalesce("section", "carried").alias("section"))
    )


def _unescaped(field: Column) -> Column:
    """Text of a field; pairs of backslashes are taken from left to right."""
    parts = F.transform(
        F.split(field, r"\\\\"),
        lambda part: reduce(lambda text, pair: F.replace(text, F.lit(pair[0]), F.lit(pair[1])), [(r"\t", "\t"), (r"\n", "\n"), (r"\r", "\r")], part),
    )
    return F.array_join(parts, "\\")


def _typed(field: Column, kind: T.DataType) -> Column:
    """Value of a field, NULL if it doesn't fit the type."""
    if isinstance(kind, T.StringType):
        return _unescaped(field)
    if isinstance(kind, T.BooleanType):
        return F.when(field == "t", True).when(field == "f", False)
    if isinstance(kind, T.DateType):
        return F.when(field.rlike(_DATE), field.try_cast(kind))
    if isinstance(kind, T.TimestampNTZType):
        return F.when(field.rlike(_TIMESTAMP), field.try_cast(kind))
    return field.try_cast(kind)


def dumped_rows(lines: DataFrame, block: int = LINES_PER_BLOCK) -> DataFrame:
    """One row per data line of the dumped tables: table_name, all their columns, ``loaded`` and the line.

    Columns that a table lacks are NULL.  ``loaded`` is false for a line with a
    wrong number of fields or with a value that doesn't fit its column.
    Several dumps may follow each other, and repeated data lines stay.
    """
    data = _in_sections(lines, block).filter(F.col("section.table").isin(*DUMPED)).select(
        "line_number", "line", F.col("section.table").alias("table_name"), F.col("section.columns").alias("_columns"), F.split("line", "\t").alias("_fields")
    )
    raw = {name: F.get("_fields", F.array_position("_columns", F.lit(name)).cast("int") - 1) for name in FIELDS}
    given = {name: F.when(field != NULL, field) for name, field in raw.items()}
    typed = {name: _typed(given[name], kind) for name, kind in FIELDS.items()}
    misfits = reduce(lambda a, b: a | b, [given[name].isNotNull() & typed[name].isNull() for name in FIELDS])
    return data.select(
        "table_name",
        *[value.alias(name) for name, value in typed.items()],
        ((F.size("_fields") == F.size("_columns")) & ~misfits).alias("loaded"),
        "line_number",
        "line",
    )


def import_dump(spark: SparkSession, lines: DataFrame, folder: str) -> str:
    """Load a dump as a new store, with the lines that can't be loaded in its ``rejected_lines``.

    The store replaces the one of an earlier import once it is complete (see
    ``versions``).  Returns its folder.
    """
    rows = materialize(dumped_rows(lines))

    def write(store: str) -> int:
        for name, schema in DUMPED.items():
            rows.filter((F.col("table_name") == name) & F.col("loaded")).select(*schema.fieldNames()).write.parquet(f"{store}/{name}.parquet")
        rows.filter("not loaded").select("table_name", "line_number", "line").write.parquet(f"{store}/rejected_lines.parquet")
        return rows.count()

    return publish(spark, folder, write)


def _field(name: str, kind: T.DataType) -> Column:
    """A value as it stands in a dump."""
    value = F.col(name)
    if isinstance(kind, T.StringType):
        pairs = [("\\", r"\\"), ("\t", r"\t"), ("\n", r"\n"), ("\r", r"\r")]
        value = reduce(lambda text, pair: F.replace(text, F.lit(pair[0]), F.lit(pair[1])), pairs, value)
    elif isinstance(kind, T.BooleanType):
        value = F.when(value, "t").when(~value, "f")
    elif isinstance(kind, T.TimestampNTZType):
        text = value.cast("string")
        value = F.concat(F.substring(text, 1, 19), F.lit("."), F.rpad(F.substring(text, 21, 6), 6, "0"))
    return F.coalesce(value.cast("string"), F.lit(NULL))


def dump_lines(tables: dict[str, DataFrame], schema_name: str = "depot") -> DataFrame:
    """The dump of the four tables: line_number, from 1 without holes, and line.  Rows come by ascending id."""
    parts = []
    for place, (name, schema) in enumerate(DUMPED.items()):
        table = tables[name]
        copy = f"COPY {schema_name}.{name} ({', '.join(schema.fieldNames())}) FROM stdin;"
        for part, lines in enumerate((copy, None, END)):
            row = F.concat_ws("\t", *[_field(f.name, f.dataType) for f in schema.fields]) if lines is None else F.lit(lines)
            source = table if lines is None else table.sparkSession.range(1)
            parts.append(source.select(F.lit(3 * place + part).alias("part"), F.col("id").cast("long").alias("id"), row.alias("line")))
    # The id below holds the partition in its upper bits and the place inside it in the lower 33.
    ordered = materialize(
        reduce(DataFrame.unionByName, parts).orderBy("part", "id", "line").select("line", F.monotonically_increasing_id().alias("place"))
    ).select("line", F.shiftright("place", 33).alias("slice"), (F.col("place") % (1 << 33)).alias("place"))
    earlier = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = ordered.groupBy("slice").count().select("slice", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("start"))
    return ordered.join(F.broadcast(starts), "slice").select((F.col("start") + F.col("place") + 1).alias("line_number"), "line")


def back_up(spark: SparkSession, tables: dict[str, DataFrame], folder: str) -> str:
    """Write a dump as text files, which give the whole dump in the order of their names.

    It becomes the current backup only if it is complete and at least as large
    as the last one; otherwise it is dropped.  Returns the folder of the current backup.
    """

    def write(path: str) -> int:
        size = Observation()
        lines = dump_lines(tables).orderBy("line_number").select("line")
        lines.observe(size, F.sum(F.octet_length("line") + 1).alias("bytes")).write.text(path)
        return size.get["bytes"]

    return publish(spark, folder, write, may_shrink=False)
