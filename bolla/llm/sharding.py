"""Spread documents over shards of nearly equal size by sampled splitters.

Records are ordered by a hash of their text, so copies lie side by side.  A
sample drawn with chances in proportion to size gives the quantiles of that
order; they cut the records into many ranges of about equal bytes.  A text
with so many copies that it fills several quantiles has its range subdivided
by document id.  Running sizes inside the ranges, shifted by the exact totals
of the ranges before, then place every record: shard boundaries are exact to
half a record, whatever the sample drew.

Only ids, sizes and hashes are shuffled, never texts.  Everything runs as
DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bolla.llm.storage import written

#: Bytes that a record takes besides its text.
RECORD_OVERHEAD = 8


def _splitters_before(splitters: list[int], key: Column, inclusive: bool) -> Column:
    """How many of the sorted ``splitters`` are below ``key`` (or equal to it, if ``inclusive``): a binary search."""
    if not splitters:
        return F.lit(0)
    # One folded array literal; a literal per element would bloat the plan.
    values = F.expr(f"cast(split('{','.join(map(str, splitters))}', ',') as array<bigint>)")
    steps = [1 << k for k in reversed(range(len(splitters).bit_length()))]

    def step(found: Column, width: Column) -> Column:
        probe = F.get(values, found + width - 1)
        passed = (probe <= key) if inclusive else (probe < key)
        return found + F.when((found + width <= len(splitters)) & passed, width).otherwise(0)

    return F.aggregate(F.lit(steps), F.lit(0), step)


def sampled_splitters(rows: DataFrame, total_bytes: int, ranges: int, draws_per_range: int = 16) -> list[int]:
    """``ranges - 1`` quantiles of ``key`` by bytes, from a size-weighted sample of ``rows`` (id, size, key).

    A row is drawn with chance size * draws / total, decided by a hash of its
    id, so a repeated task draws the same rows.
    """
    chance = F.col("size") * F.lit(ranges * draws_per_range / total_bytes)
    ticket = F.pmod(F.xxhash64(F.lit("splitter"), "id", "key"), F.lit(1 << 40)) / F.lit(float(1 << 40))
    quantiles = F.percentile_approx("key", [i / ranges for i in range(1, ranges)], 50 * ranges)
    found = rows.filter(ticket < chance).agg(quantiles.alias("q")).first()["q"]
    return sorted(found or [])


def shard_by_size(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", shards: int = 24, ranges: int = 1024
) -> DataFrame:
    """Place every document in one of ``shards`` shards of nearly equal bytes.

    Returns, per row of ``documents``: the id column, ``size`` (UTF-8 bytes of
    the text plus 8), ``text_crc32``, ``shard`` (0 to ``shards`` - 1) and
    ``slot`` (0, 1, 2, ... within the shard).

    A null or empty text counts as no bytes and is still placed.  Rows with
    equal ids or equal texts each get a slot of their own.  An empty table
    gives an empty result; other columns are ignored.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = written(
        documents.select(
            F.col(id_column).alias("id"),
            (F.octet_length(text).cast("long") + RECORD_OVERHEAD).alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("key"),
        ),
        "sizes",
    )
    total = rows.agg(F.sum("size")).first()[0] or 0
    splitters = sampled_splitters(rows, total, ranges) if total else []
    first = _splitters_before(splitters, F.col("key"), inclusive=False)
    last = _splitters_before(splitters, F.col("key"), inclusive=True)
    ranged = (
        rows.withColumn("first", first)
        .withColumn("copies", last - F.col("first") + 1)
        .withColumn("range", F.col("first") + F.pmod(F.xxhash64("id"), F.col("copies")).cast("int"))
        .drop("first", "copies")
    )
    # One row per range: at most ``ranges`` rows.
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        ranged.groupBy("range")
        .agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
        .select(
            "range",
            F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("bytes_before"),
            F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("rows_before"),
        )
    )
    inside = Window.partitionBy("range").orderBy("key", "id")
    running = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    middle = F.col("bytes_before") + F.col("through") - F.col("size") / 2
    placed = written(
        ranged.withColumn("through", F.sum("size").over(running))
        .withColumn("nth", F.row_number().over(inside))
        .join(F.broadcast(starts), "range")
        .select(
            "id",
            "size",
            "text_crc32",
            F.least(F.floor(middle * shards / F.lit(float(max(total, 1)))), F.lit(shards - 1)).cast("int").alias("shard"),
            (F.col("rows_before") + F.col("nth") - 1).alias("position"),
        ),
        "placed",
    )
    shard_starts = placed.groupBy("shard").agg(F.min("position").alias("shard_start"))
    return placed.join(F.broadcast(shard_starts), "shard").select(
        F.col("id").alias(id_column),
        "size",
        "text_crc32",
        "shard",
        (F.col("position") - F.col("shard_start")).alias("slot"),
    )
