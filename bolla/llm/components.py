"""Connected components of a link table by alternating star contractions.

Every step is a grouped minimum and a join on the links, so no component is
ever gathered in one place; the number of steps grows with the logarithm of
the longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bolla.llm.storage import written


def _hang_on_least(links: DataFrame, only_larger: bool) -> DataFrame:
    """Link the neighbours ``v`` of each ``u`` to the least of them and ``u`` (``only_larger``: those above ``u``)."""
    least = links.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("root"))
    moved = links.join(least, "u")
    if only_larger:
        return moved.filter(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("root").alias("v"))
    own = least.select("u", F.col("root").alias("v"))
    return moved.select(F.col("v").alias("u"), F.col("root").alias("v")).unionByName(own).filter("u != v")


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (u, v), the root being the least node of its component.

    Direction, repeats and self-links don't matter.  A root is not listed as a
    node of its own; nodes without links don't appear.
    """
    state = F.struct(F.count("*"), F.sum(F.pmod(F.xxhash64("u", "v"), F.lit(1 << 31))))
    larger_first = links.filter("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    links, before = written(larger_first.distinct(), "links"), None
    while (now := links.agg(state).first()[0]) != before:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _hang_on_least(both, only_larger=True).distinct()
        small = _hang_on_least(large, only_larger=False).distinct()
        links, before = written(small, "links"), now
    return links.select(F.col("u").alias("node"), F.col("v").alias("root"))
