"""Remove long passages that occur more than once, by merging suffix orders.

A passage is a string of ``LENGTH`` bytes.  Two equal passages hold the same
least hash at the same place, their anchor.  So each text falls into runs of
passages that share an anchor, about one run for every hundred bytes:

1. Runs are grouped by the digest of all bytes that their passages cover.  A
   run that occurs twice is repeated as a whole.
2. Runs with equal anchors but different bytes may still share some passages:
   these are the edges of repeats.  One copy of each is lined up by its anchor,
   and their suffix orders are merged as Burrows-Wheeler transforms are:
   starting at the right end, one stable distribution by the next byte to the
   left refines the interleaving of all shards, and range minima carry the
   common prefixes along.  No suffix is ever sorted anew.  Neighbours with a
   common prefix of ``LENGTH`` bytes are repeats.
3. Each document drops the bytes that its repeated passages cover.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bolla.llm.storage import pairs_of_chunks, written

#: Bytes of a passage.
LENGTH = 200

#: Bytes of an anchor; so many seldom recur by chance.
_GRAM = 32

#: Places in a passage at which its anchor may start.
_WINDOW = LENGTH - _GRAM + 1

#: Passages whose anchors are found at once, and bits that hold a place among them.
_PIECE = 1 << 20
_PLACE_BITS = 21


def _anchors(text: np.ndarray) -> np.ndarray:
    """For every passage of ``text``, the place of its anchor: the least hash, the leftmost of equals."""
    words = np.lib.stride_tricks.sliding_window_view(text, 8).view("<u8")[:, 0]
    count = len(text) - _GRAM + 1
    hashes = words[:count] * np.uint64(0x9E3779B97F4A7C15)
    for at in range(8, _GRAM, 8):
        hashes ^= hashes >> np.uint64(29)
        hashes += words[at : at + count]
        hashes *= np.uint64(0xD6E8FEB86659FD93)
    # The low bits give way to the place, so that the least value tells where it is.
    bits = np.uint64(_PLACE_BITS)
    least = (hashes >> bits << bits) | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while 2 * width <= _WINDOW:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if rest := _WINDOW - width:
        least = np.minimum(least[:-rest], least[rest:])
    return (least & np.uint64((1 << _PLACE_BITS) - 1)).astype(np.int64)


def runs_of(text: bytes) -> Iterator[tuple[int, bytes, int, int, int]]:
    """(anchor, digest, first, last, place): runs of passages, by their starts, and where their anchor is.

    Digests alone decide that runs are equal, so they have 128 bits.
    """
    view = memoryview(text)
    for start in range(0, len(text) - LENGTH + 1, _PIECE):
        places = start + _anchors(np.frombuffer(view[start : start + _PIECE + LENGTH - 1], np.uint8))
        edges = start + np.flatnonzero(places[1:] != places[:-1]) + 1
        for first, end in zip([start, *edges.tolist()], [*edges.tolist(), start + len(places)], strict=True):
            place = int(places[first - start])
            anchor = xxhash.xxh64_intdigest(view[place : place + _GRAM]) - (1 << 63)
            yield anchor, xxhash.xxh3_128_digest(view[first : end - 1 + LENGTH]), first, end - 1, place


def repeated_starts(texts: list[bytes], firsts: np.ndarray) -> np.ndarray:
    """Which passages of the lined-up ``texts`` occur in another of them at the same column.

    ``firsts`` are the columns at which the texts start.  The result has a row
    for each text and a column for each place.
    """
    rows = np.arange(len(texts))
    ends = firsts + np.array([len(t) for t in texts])
    width = int(ends.max())
    columns = np.zeros((width, len(texts)), np.uint8)
    for row, (text, first) in enumerate(zip(texts, firsts.tolist(), strict=True)):
        columns[first : first + len(text), row] = np.frombuffer(text, np.uint8)
    repeated = np.zeros((len(texts), width), bool)
    order, common = rows, np.zeros(len(texts), np.int32)  # common[i]: the prefix that order[i] shares with order[i - 1]
    for column in range(width - 1, -1, -1):
        letters = columns[column][order]
        moved = np.argsort(letters, kind="stable")
        before, after = moved[:-1], moved[1:]
        # The least common prefix between two texts that become neighbours; the odd results are discarded.
        spans = np.column_stack([before + 1, after + 1]).ravel()
        least = np.minimum.reduceat(np.append(common, 0), spans)[::2] if len(spans) else common[:0]
        same = letters[before] == letters[after]
        order = order[moved]
        held = np.where((firsts[order] <= column) & (column < ends[order]), ends[order] - column, 0)
        common = np.zeros(len(texts), np.int32)
        common[1:] = np.where(same, np.minimum(least + 1, np.minimum(held[:-1], held[1:])), 0)
        long = common >= LENGTH
        repeated[order[long], column] = True
        repeated[order[np.flatnonzero(long) - 1], column] = True
    return repeated


def _ranges(flags: np.ndarray) -> list[tuple[int, int]]:
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))
    return [(int(a), int(b) - 1) for a, b in zip(edges[::2], edges[1::2], strict=True)]


def _merge_edges(edges: DataFrame, merged_rows: int) -> DataFrame:
    """(digest, from, to): the repeated passages of runs (bucket, digest, place, covered, ...) with equal anchors, counted from their first."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[bytes, tuple[int, bytes]] = {}  # by digest: a run that several buckets hold is no repeat of itself

        def merged() -> pa.RecordBatch:
            firsts = LENGTH - np.array([place for place, _ in held.values()])
            found = repeated_starts([text for _, text in held.values()], firsts)
            rows = [
                (digest, low - first, high - first)
                for digest, first, flags in zip(held, firsts.tolist(), found, strict=True)
                if flags.any()
                for low, high in _ranges(flags)
            ]
            columns = [pa.array([r[k] for r in rows], kind) for k, kind in ((0, pa.binary()), (1, pa.int32()), (2, pa.int32()))]
            return pa.RecordBatch.from_arrays(columns, ["digest", "from", "to"])

        last = None
        for batch in batches:
            for bucket, digest, place, covered in zip(*(batch.column(k).to_pylist() for k in range(4)), strict=True):
                if bucket != last and len(held) >= merged_rows:
                    yield merged()
                    held.clear()
                last = bucket
                held[digest] = place, covered
        if held:
            yield merged()

    return edges.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(merge, "digest binary, from int, to int")


def remove_repeats(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", merged_rows: int = 15_000) -> DataFrame:
    """Remove every byte that a passage covers which also starts anywhere else, in the same document or another.

    Returns, per row of ``documents``: the id column, ``n_bytes`` (of the text
    in UTF-8), ``n_removed``, ``n_spans`` (maximal runs of removed bytes),
    ``kept_sha256`` and ``kept``, the remaining bytes joined.

    A null text is empty; texts shorter than a passage stay whole.  Equal
    texts, repeated ids and repeated rows are different documents, so long ones
    remove each other.  An empty table gives an empty result; other columns are
    ignored.  ``merged_rows`` bounds the runs that one step lines up.
    """
    text = F.coalesce(F.col(text_column), F.lit("")).cast("binary")
    texts = documents.select(F.col(id_column).alias("id"), text.alias("text")).select(
        "id", "text", F.xxhash64("id", "text").alias("document")
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["document", "anchor", "digest", "first", "last", "place"]
        for batch in batches:
            for document, content in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                if runs := list(runs_of(content.as_py())):
                    types = [pa.int64(), pa.binary(), *[pa.int32()] * 3]
                    columns = [pa.array(c, kind) for c, kind in zip(zip(*runs, strict=True), types, strict=True)]
                    yield pa.RecordBatch.from_arrays([pa.array([document] * len(runs)), *columns], names)

    kinds = "document bigint, anchor bigint, digest binary, first int, last int, place int"
    runs = written(texts.select("document", "text").mapInArrow(cut, kinds), "runs")
    # Most anchors occur once: their passages are found nowhere else.
    # They are written first, so that adaptive execution can split the runs of an anchor that very many share.
    recurring = written(runs.groupBy("anchor").agg(F.count("*").alias("rows")).filter("rows > 1").select("anchor"), "recurring-anchors")
    runs = written(runs.join(recurring, "anchor", "left_semi"), "recurring-runs")
    # One copy of each; its columns come from the same row, as all are taken from the first one.
    one = [F.first(name).alias(name) for name in ("document", "anchor", "first", "last", "place")]
    distinct = written(runs.groupBy("digest").agg(F.count("*").alias("copies"), *one), "distinct-runs")
    contested = distinct.groupBy("anchor").agg(F.count("*").alias("rows")).filter("rows > 1")
    lined_up = distinct.join(contested, "anchor").groupBy("document").agg(
        F.collect_list(F.struct("anchor", "rows", "digest", "first", "last", "place")).alias("runs")
    )
    # Both joins with the texts read the same columns, so that Spark shuffles the texts once for the two.
    covered = (
        texts.join(lined_up, "document")
        .select("id", "text", F.explode("runs").alias("run"))
        .select("id", "run.*", F.expr(f"substring(text, run.first + 1, run.last - run.first + {LENGTH})").alias("covered"))
    )
    edges = pairs_of_chunks(covered.withColumn("place", F.col("place") - F.col("first")), "anchor", "rows", "digest", merged_rows)
    partly = _merge_edges(edges.select("bucket", "digest", "place", "covered", "id"), merged_rows)
    whole = distinct.filter("copies > 1").select("digest", F.lit(0).alias("from"), (F.col("last") - F.col("first")).alias("to"))
    found = whole.unionByName(partly.join(distinct.filter("copies = 1").select("digest"), "digest"))
    spans = (
        runs.join(found, "digest")
        .select("document", F.struct((F.col("first") + F.col("from")).alias("low"), (F.col("first") + F.col("to")).alias("high")).alias("start"))
        .groupBy("document")
        .agg(F.collect_set("start").alias("starts"))
    )

    @F.arrow_udf("struct<n_removed:bigint,n_spans:bigint,kept:binary>")
    def remove(contents: pa.Array, starts: pa.Array) -> pa.Array:
        rows = [without_passages(c.as_py(), s.as_py()) for c, s in zip(contents, starts, strict=True)]
        columns = [pa.array([r[k] for r in rows], kind) for k, kind in ((0, pa.int64()), (1, pa.int64()), (2, pa.binary()))]
        return pa.StructArray.from_arrays(columns, ["n_removed", "n_spans", "kept"])

    return (
        texts.join(spans, "document", "left")
        .select("id", F.octet_length("text").cast("long").alias("n_bytes"), remove("text", "starts").alias("found"))
        .select(
            F.col("id").alias(id_column),
            "n_bytes",
            "found.n_removed",
            "found.n_spans",
            F.sha2("found.kept", 256).alias("kept_sha256"),
            "found.kept",
        )
    )


def without_passages(text: bytes, starts: list[dict] | None) -> tuple[int, int, bytes]:
    """Removed bytes, removed spans and the rest of ``text``, without the passages that start in the ranges ``starts``."""
    kept, end, spans, removed = [], 0, 0, 0
    reached = -1
    for low, high in sorted((s["low"], s["high"] + LENGTH) for s in starts or ()):
        if low > reached:
            kept.append(text[end:low])
            spans += 1
        removed += max(0, high - max(low, reached))
        reached = end = max(reached, high)
    return removed, spans, b"".join(kept) + text[end:]
