"""Near duplicates by SimHash: fingerprints, BK-tree search and grouping.

A document's fingerprint has one bit for each of the 64 positions at which
more than half of its shingle hashes have one.  Documents are linked if their
fingerprints differ in few bits.

Only distinct fingerprints are compared.  They are dealt into buckets that
share some of their bit pieces, such that any two within the radius meet in
at least one bucket.  Each bucket grows a BK-tree, whose children are keyed by
their Hamming distance to the parent, and a search follows only edges within
the radius.  The tree is searched as it grows, so each pair is looked at from
one side, and a bucket emits one link per fingerprint at most.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bolla.llm.components import connected_components
from bolla.llm.storage import broadcast_checked, pairs_of_chunks, written

#: Seed of the shingle hash.
SEED = 42

#: Shingles whose bits are counted at once.
_BLOCK = 1 << 16


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included.

    A-Z are lower-cased; words are what ASCII white space separates.  A text
    of fewer words is one shingle; one without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle_words)), strict=False))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), _BLOCK):
        block = hashes[at : at + _BLOCK]
        ones += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, id_column: str, text_column: str, shingle_words: int) -> DataFrame:
    """(id, fingerprint) of every document; the fingerprint is a signed 64-bit integer."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.column(1)), "<u8", len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view("<i8"))], ["id", "fingerprint"])

    narrow = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return narrow.mapInArrow(compute, f"id {narrow.schema['id'].dataType.simpleString()}, fingerprint bigint")


class BKTree:
    """Fingerprints, each below a parent under the edge of its Hamming distance to it."""

    def __init__(self) -> None:
        self._root: tuple[int, int, dict] | None = None

    def add(self, value: int, label: int, radius: int) -> list[int]:
        """Labels of the fingerprints within ``radius`` of ``value``, which is then added with ``label``."""
        if self._root is None:
            self._root = (value, label, {})
            return []
        found, waiting = [], [self._root]
        while waiting:
            other, known, children = waiting.pop()
            distance = (value ^ other).bit_count()
            if distance <= radius:
                found.append(known)
            if children:
                waiting += [children[d] for d in range(distance - radius, distance + radius + 1) if d in children]
        node = self._root
        while (child := node[2].get(d := (value ^ node[0]).bit_count())) is not None:
            node = child
        node[2][d] = (value, label, {})
        return found


def links_in_bucket(values: list[int], radius: int) -> Iterator[tuple[int, int]]:
    """Links that connect whatever lies within ``radius``, directly or through others: one per fingerprint at most."""
    tree, parent = BKTree(), list(range(len(values)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    for i, value in enumerate(values):
        for near in tree.add(value & (1 << 64) - 1, i, radius):
            parent[root(near)] = root(i)
    for i, value in enumerate(values):
        if (top := root(i)) != i:
            yield value, values[top]


def _bucket_keys(radius: int, extra_pieces: int) -> Column:
    """Keys of the buckets of a fingerprint: each choice of ``extra_pieces`` of its bit pieces, with their bits.

    With ``radius + extra_pieces`` pieces, ``radius`` differing bits leave at
    least ``extra_pieces`` pieces equal.
    """
    count = radius + extra_pieces
    edges = [64 * k // count for k in range(count + 1)]
    masks = [sum(1 << b for b in range(low, high)) for low, high in zip(edges, edges[1:], strict=False)]
    keys = []
    for n, chosen in enumerate(combinations(masks, extra_pieces)):
        mask = sum(chosen) - (1 << 64 if sum(chosen) >= 1 << 63 else 0)
        keys.append(F.xxhash64(F.lit(n), F.col("fingerprint").bitwiseAND(F.lit(mask))))
    return F.array(*keys)


def near_links(distinct: DataFrame, radius: int = 3, extra_pieces: int = 2, bucket_rows: int = 2000) -> DataFrame:
    """Links (u, v) that connect all fingerprints of ``distinct`` within ``radius`` bits of each other.

    A bucket of more than ``bucket_rows`` fingerprints is cut into chunks, and
    each pair of chunks is searched by itself, so no task holds more than two.
    """
    dealt = distinct.select("fingerprint", F.explode(_bucket_keys(radius, extra_pieces)).alias("key"))
    sizes = written(dealt.groupBy("key").agg(F.count("*").alias("rows")).filter("rows > 1"), "buckets")
    met = pairs_of_chunks(dealt.join(broadcast_checked(sizes), "key"), "key", "rows", "fingerprint", bucket_rows)
    shared = met.select("bucket", "fingerprint")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_key, held = None, []

        def linked(values: list[int]) -> pa.RecordBatch:
            pairs = list(links_in_bucket(values, radius))
            columns = [pa.array([p[k] for p in pairs], pa.int64()) for k in (0, 1)]
            return pa.RecordBatch.from_arrays(columns, ["u", "v"])

        for batch in batches:
            keys, values = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            starts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
            for low, high in zip(starts, starts[1:], strict=False):
                if low == high:
                    continue
                if keys[low] != held_key:
                    if len(held) > 1:
                        yield linked(held)
                    held_key, held = keys[low], []
                held += values[low:high].tolist()
        if len(held) > 1:
            yield linked(held)

    return shared.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(search, "u bigint, v bigint")


def near_duplicates(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Group documents whose fingerprints are linked by at most ``radius`` differing bits, directly or in steps.

    Returns, per row of ``documents``: the id column, ``fingerprint`` (16 hex
    digits) and ``component_id``, the smallest id in its group.

    Null, empty and blank texts have fingerprint 0 and are linked like any
    other.  Equal texts share a fingerprint.  Null ids belong to a group but
    never name one, unless it holds nothing else.  Repeated ids give repeated
    rows; an empty table gives an empty result; other columns are ignored.
    """
    prints = written(fingerprints(documents, id_column, text_column, shingle_words), "fingerprints")
    least = written(prints.groupBy("fingerprint").agg(F.min("id").alias("least")), "distinct")
    roots = connected_components(near_links(least, radius))
    rooted = least.join(roots, least["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root")
    )
    named = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    groups = written(rooted.join(named, "root").select("fingerprint", "component_id"), "groups")
    return prints.join(broadcast_checked(groups), "fingerprint").select(
        F.col("id").alias(id_column), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
