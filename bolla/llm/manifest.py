"""A Merkle manifest of a dataset: one digest that vouches for every row, and proofs for single rows.

Every row is a leaf.  The leaves of a group, in order of their ids, form a binary
tree, and so do the groups' roots.  Nodes are stored by their digest: a record
holds the digest of a subtree and the digests of its leaves ten levels
below, so a tree over billions of rows is four records deep.

A proof is found by descending from the root.  The binary digits of a leaf's rank
tell which child to follow; the children not followed are the siblings that the
proof needs.  Leaves with the same subtree above them share that part of the way:
only the last ten levels are walked leaf by leaf.  Turned around, the path leads
from the leaf to the root, and folding a received row along it tells whether
it is the one that the manifest was made from.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bolla.llm.storage import broadcast_checked

#: Levels of a tree in one stored record.
LEVELS = 10

#: Stands for the node itself in a step of a proof: the text that is digested into the next node.
NODE = "_"


def row_digest(columns: list[Column]) -> Column:
    """SHA-256 over all ``columns``: each its length in UTF-8 bytes, a colon and its value, or a dash if it is null."""
    texts = [c.cast("string") for c in columns]
    fields = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*fields).cast("binary"), 256)


def digest_of(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def tree_levels(nodes: list[str], height: int) -> list[list[str]]:
    """``nodes`` and the ``height`` levels above them; a node without a neighbour is digested alone."""
    levels = [nodes]
    for _ in range(height):
        below = levels[-1]
        levels.append([digest_of("".join(below[k : k + 2])) for k in range(0, len(below), 2)])
    return levels


def way_up(levels: list[list[str]], rank: int) -> list[str]:
    """The steps from a leaf to the top of ``levels``, found from the top: each the node's place next to its sibling, if any."""
    steps = []
    for depth in reversed(range(len(levels) - 1)):
        place = rank >> depth
        if place & 1:
            steps.append(levels[depth][place - 1] + NODE)
        else:
            steps.append(NODE + "".join(levels[depth][place + 1 : place + 2]))
    return steps[::-1]


def _placed(leaves: DataFrame, path: str) -> DataFrame:
    """``leaves`` with ``tree`` (a number per group, in order) and ``place`` (rank by id in it), written to ``path``.

    The rows are split into ranges and sorted there, so that no group is one task.
    """
    spark = leaves.sparkSession
    groups = leaves.select("group").distinct().withColumn("tree", F.row_number().over(Window.orderBy("group")) - 1)
    groups = groups.withColumnRenamed("group", "name")
    ordered = (
        leaves.join(broadcast_checked(groups), F.col("group").eqNullSafe(F.col("name")))
        .drop("name")
        .repartitionByRange("tree", "id", "leaf")
        .sortWithinPartitions("tree", "id", "leaf")
        .withColumn("row", F.monotonically_increasing_id())
    )
    ordered.write.parquet(f"{path}/ordered")
    ordered = spark.read.parquet(f"{path}/ordered")
    # Row numbers hold the number of their range above the 33rd bit.
    chunk = F.shiftright("row", 33)
    earlier = Window.partitionBy("tree").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = ordered.groupBy("tree", chunk.alias("chunk")).agg(F.min("row").alias("first"), F.count("*").alias("rows"))
    shifts = chunks.select("tree", "chunk", (F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    return (
        ordered.withColumn("chunk", chunk)
        .join(broadcast_checked(shifts), ["tree", "chunk"])
        .withColumn("place", F.col("row") + F.col("shift"))
        .drop("row", "chunk", "shift")
    )


def _height(nodes: Column) -> Column:
    """Levels of a record over a tree that has so many ``nodes`` at its foot: up to the top, or ``LEVELS``."""
    exact = sum((F.when(nodes > 1 << k, 1).otherwise(0) for k in range(LEVELS)), F.lit(0))
    return exact.cast("int")


def _write_trees(nodes: DataFrame, path: str) -> DataFrame:
    """Store the records over ``nodes`` (tree, place, digest) in ``path``; returns (tree, digest, height, tier) of the roots.

    A tier of records covers ``LEVELS`` levels, so there are few tiers at any size.
    """
    spark, tier, roots = nodes.sparkSession, 0, None

    @F.arrow_udf("string")
    def top(children: pa.Array, heights: pa.Array) -> pa.Array:
        pairs = zip(children, heights, strict=True)
        return pa.array([tree_levels(c.as_py(), h.as_py())[-1][0] for c, h in pairs], pa.string())

    while True:
        sizes = nodes.groupBy("tree").agg(F.count("*").alias("nodes"))
        children = F.transform(F.sort_array(F.collect_list(F.struct("place", "digest"))), lambda c: c["digest"])
        segments = nodes.groupBy("tree", F.shiftright("place", LEVELS).alias("place")).agg(children.alias("children"))
        records = segments.join(broadcast_checked(sizes), "tree").withColumn("height", _height(F.col("nodes")))
        records.withColumn("digest", top("children", "height")).write.parquet(f"{path}/tier={tier}")
        stored = spark.read.parquet(f"{path}/tier={tier}")
        whole = F.col("nodes") <= 1 << LEVELS
        tops = stored.filter(whole).select("tree", "digest", "height", F.lit(tier).alias("tier"))
        roots = tops if roots is None else roots.unionByName(tops)
        nodes = stored.filter(~whole).select("tree", "place", "digest")
        if nodes.isEmpty():
            return roots
        tier += 1


def write_manifest(leaves: DataFrame, path: str) -> DataFrame:
    """Write the manifest of ``leaves`` (group, id, leaf and any others but tree and place) to the new folder ``path``.

    Returns the leaves with their ``tree`` and ``place``, as ``verify`` takes them.

    Ids ascend, nulls first; rows with equal ids are ordered by their digest.  Rows
    without a group form the first one.  An empty table has a manifest without a root.
    """
    spark = leaves.sparkSession
    placed = _placed(leaves, path)
    _write_trees(placed.select("tree", "place", F.col("leaf").alias("digest")), f"{path}/rows").write.parquet(f"{path}/subroots")
    groups = spark.read.parquet(f"{path}/subroots").select(F.lit(0).alias("tree"), F.col("tree").cast("long").alias("place"), "digest")
    _write_trees(groups, f"{path}/groups").write.parquet(f"{path}/root")
    return placed


def _descend(tops: DataFrame, records: DataFrame, leaves: DataFrame) -> DataFrame:
    """Follow the digits of every leaf's ``place`` from the root of its tree.

    ``tops`` holds the roots (tree, digest, height, tier), their own way up and
    what else is to be passed on: ``way``, ``subroot`` and ``root``.  ``leaves`` holds
    tree, place, id and ``received``.  Returns them with the ``digest`` stored for
    them, their whole ``way`` and ``folded``, what ``received`` leads to.
    """
    # Equal digests stand for equal subtrees, so one record serves all.
    records = records.select("digest", "height", "children").dropDuplicates(["digest", "height"])
    names = ["tree", "place", "id", "received", "digest", "way", "folded", "subroot", "root"]

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (batch.slice(k, 1) for batch in batches for k in range(batch.num_rows)):
            asked = row["asked"].flatten()
            places, ids, received = asked.field("place"), asked.field("id"), asked.field("received")
            [nodes], [height], [above], [tree], [subroot], [root] = (
                row[c].to_pylist() for c in ("children", "height", "way", "tree", "subroot", "root")
            )
            levels, known = tree_levels(nodes, height), cache(digest_of)
            ranks = [place & (1 << LEVELS) - 1 for place in places.to_pylist()]
            ways, folded = [way_up(levels, rank) + above for rank in ranks], []
            for node, way in zip(received.to_pylist(), ways, strict=True):
                for part in way if node else ():
                    node = known(part.replace(NODE, node))
                folded.append(node)
            same = [pa.array([value] * len(ranks), kind) for value, kind in ((tree, pa.int32()), (subroot, pa.string()), (root, pa.string()))]
            found = [pa.array([nodes[rank] for rank in ranks], pa.string()), pa.array(ways, pa.list_(pa.string())), pa.array(folded, pa.string())]
            yield pa.record_batch([same[0], places, ids, received, *found, *same[1:]], names=names)

    kinds = dict(leaves.dtypes)
    schema = f"tree int, place bigint, id {kinds['id']}, received string, digest string, way array<string>, folded string, subroot string, root string"
    reached = None
    for tier in reversed(range((tops.agg(F.max("tier")).first()[0] or 0) + 1)):
        at = tops.filter(F.col("tier") == tier).select("tree", F.lit(0).cast("long").alias("place"), "digest", "height", "way", "subroot", "root")
        if reached is not None:
            at = at.unionByName(reached.withColumn("height", F.lit(LEVELS)).select(*at.columns))
        wanted = leaves
        if tier:
            above = F.shiftright("place", LEVELS * tier).alias("place")
            wanted = leaves.select("tree", above).distinct().withColumns({"id": F.lit(None).cast(kinds["id"]), "received": F.lit(None).cast("string")})
        asked = wanted.groupBy("tree", F.shiftright("place", LEVELS).alias("place")).agg(
            F.collect_list(F.struct("place", "id", "received")).alias("asked")
        )
        reached = asked.join(at, ["tree", "place"]).join(records, ["digest", "height"]).mapInArrow(step, schema)
    return reached


def verify(spark: SparkSession, path: str, leaves: DataFrame) -> DataFrame:
    """Check the digests ``received`` for ``leaves`` (tree, place, id, received) against the manifest in ``path``.

    Returns, per row: ``id``, ``leaf`` (the digest that the manifest was made
    from), ``subroot``, ``root``, ``way`` (the steps of the proof, from the leaf to the
    root), ``folded_root`` (where ``received`` leads along it) and ``verified``.

    A row without a ``received`` digest isn't verified.  Each leaf is to be asked for
    once or a few times, as those of one stored record are answered together.
    """
    tops = spark.read.parquet(f"{path}/root").withColumns(
        {"way": F.array().cast("array<string>"), "subroot": F.lit(None).cast("string"), "root": F.col("digest")}
    )
    nothing = {"id": F.lit(None).cast("long"), "received": F.lit(None).cast("string")}
    subroots = spark.read.parquet(f"{path}/subroots").select("tree", "height", "tier")
    groups = subroots.select(F.lit(0).alias("tree"), F.col("tree").cast("long").alias("place")).withColumns(nothing)
    of_groups = _descend(tops, spark.read.parquet(f"{path}/groups"), groups).select(
        F.col("place").cast("int").alias("tree"), "digest", "way", F.col("digest").alias("subroot"), "root"
    )
    found = _descend(of_groups.join(subroots, "tree"), spark.read.parquet(f"{path}/rows"), leaves.select("tree", "place", "id", "received"))
    return found.select(
        "id",
        F.col("digest").alias("leaf"),
        "subroot",
        "root",
        "way",
        F.col("folded").alias("folded_root"),
        F.coalesce(F.col("folded") == F.col("root"), F.lit(False)).alias("verified"),
    )


def proof_digest(way: Column) -> Column:
    """SHA-256 over the siblings that a proof names, from the leaf's to those next to the root."""
    return F.sha2(F.translate(F.array_join(way, ""), NODE, "").cast("binary"), 256)
