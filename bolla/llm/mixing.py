"""Mix the sources of a corpus to target weights.

The weights share out the words of the whole corpus.  No source gives more than
a few times its own words: what a small source can't fill goes to the others by
their weights.  A source whose target exceeds its size is taken whole, as often
as it fits, before a part of it is drawn.  That part is a weighted sample without
replacement (Efraimidis and Spirakis): every document gets an exponential key
divided by its quality, and the smallest keys are taken until the budget of words
is used up.  The document at the edge is cut there.

Nothing is sorted but the edge.  The logarithm of the keys is cut into narrow
slices, which hold at most a few thousandths of a source each, whatever the
qualities are.  Sums of the slices tell in which one the budget ends, and only its
documents are put in order.  Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bolla.llm.storage import broadcast_checked, written

#: Weights of the sources in code-point order, from the first again after the last.
WEIGHTS = (5, 2, 1)

#: How often a document is taken at most.
MOST_REPEATS = 3

#: Slices of the logarithm of the keys, per unit.
SLICES = 100

_WORDS = r"[^\x20\x09-\x0D]+"
_SYMBOLS = r"[#*$%&|<>]"


def text_quality(text: Column) -> Column:
    """From 0.05 to 1: the share of lines that repeat no other, less for symbols among the words."""
    lines = F.split(text, "\n")
    symbols = F.regexp_count(text, F.lit(_SYMBOLS)) / (F.regexp_count(text, F.lit(_WORDS)) + 1)
    return F.greatest(F.size(F.array_distinct(lines)) / F.size(lines) / (1 + symbols), F.lit(0.05))


def source_targets(sizes: DataFrame, weights: tuple[int, ...], most_repeats: int) -> DataFrame:
    """``sizes`` (source, source_size; one row per source) with the ``target`` of each.

    A source is full at ``most_repeats`` times its size.  With the sources in the
    order in which a rising level of words per weight fills them, the level at
    which all words are placed is the highest that any of them sees when those
    before it are full.
    """
    by_name = Window.orderBy(F.col("source").isNotNull().desc(), "source")
    weight = F.get(F.array(*map(F.lit, weights)), F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))))
    capped = sizes.withColumn("weight", weight).withColumn("most", F.col("source_size") * most_repeats)
    filling = Window.orderBy(F.col("most") / F.col("weight"), "source")
    full = F.coalesce(F.sum("most").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    everything = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) - full) / open_weight
    return capped.withColumn("level", level).select(
        "source", "source_size", F.least(F.col("most").cast("double"), F.max("level").over(everything) * F.col("weight")).alias("target")
    )


def mix_sources(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    weights: tuple[int, ...] = WEIGHTS,
    most_repeats: int = MOST_REPEATS,
    quality: Column | None = None,
    seed: int = 42,
) -> DataFrame:
    """How many words of every document the mix takes.

    Returns, per row of ``documents``: the id column, ``size`` (words that ASCII
    white space separates), ``source_size`` and ``target`` of its source,
    ``taken`` (words, repeats counted) and ``repeats`` (how often the whole source
    is taken; what ``taken`` holds beyond them are the document's first words).
    ``quality`` is a positive weight, by default ``text_quality``; it is read from
    ``documents``.

    A null or empty text has no words and none are taken.  Rows without a source
    form the last source.  Repeated rows are drawn one by one.  Reruns give the
    same mix.  An empty table gives an empty result; other columns are ignored.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    # 53 random bits of the row, as a number between 0 and 1 that is neither.
    chance = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_column), text), 11) + 0.5) / float(1 << 53)
    key = F.log(-F.log(chance)) - F.log(text_quality(text) if quality is None else quality)
    sized = written(
        documents.select(
            F.col(id_column).alias("id"),
            F.col(source_column).alias("source"),
            F.regexp_count(text, F.lit(_WORDS)).cast("long").alias("size"),
            key.alias("key"),
        ).withColumn("slice", F.floor(F.col("key") * SLICES)),
        "sizes",
    )
    slices = written(sized.groupBy("source", "slice").agg(F.sum("size").alias("words")), "slices")
    targets = source_targets(slices.groupBy("source").agg(F.sum("words").alias("source_size")), weights, most_repeats)
    planned = written(
        # Whole words first: a target that rounds up to the source's size is a complete repeat, with nothing left to draw.
        targets.withColumn("words", F.round("target").cast("long"))
        .withColumn("repeats", F.coalesce(F.floor(F.try_divide("words", "source_size")), F.lit(0)))
        .withColumn("budget", F.col("words") - F.col("repeats") * F.col("source_size"))
        .drop("words"),
        "targets",
    )
    up_to_here = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    through = slices.withColumn("through", F.sum("words").over(up_to_here))
    named = planned.withColumnRenamed("source", "name")
    same_source = F.col("source").eqNullSafe(F.col("name"))
    # The slice in which the budget ends: one row per source.
    edges = (
        through.join(broadcast_checked(named), same_source)
        .filter((F.col("through") - F.col("words") <= F.col("budget")) & (F.col("budget") < F.col("through")))
        .select("name", F.col("slice").alias("edge"), (F.col("budget") - F.col("through") + F.col("words")).alias("left"))
    )
    plan = written(named.join(edges.withColumnRenamed("name", "edge_name"), F.col("name").eqNullSafe(F.col("edge_name")), "left"), "plan")
    drawn = sized.join(broadcast_checked(plan), same_source)
    before = F.sum("size").over(Window.partitionBy("source").orderBy("key", "id", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    at_edge = drawn.filter("slice = edge").withColumn(
        "part", F.greatest(F.lit(0), F.least("size", F.col("left") - before + F.col("size")))
    )
    elsewhere = drawn.filter("not slice <=> edge").withColumn("part", F.when(F.col("slice") < F.col("edge"), F.col("size")).otherwise(0))
    return at_edge.unionByName(elsewhere).select(
        F.col("id").alias(id_column),
        "size",
        "source_size",
        "target",
        (F.col("repeats") * F.col("size") + F.col("part")).alias("taken"),
        "repeats",
    )
