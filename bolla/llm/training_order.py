"""Write token sequences in a keyed random order, as binary shards of fixed stride.

Each sequence has a key of its own: its document's id and its number in the
document.  A Feistel network permutes the space of such keys, walking along
its cycle while it lands outside.  The place it ends at decides the shard,
and the order inside the shard; places without a sequence close up.  So the
whole order follows from the seed alone: nothing is collected, and a lost task
writes the same bytes again.

All records have the same length, so a reader can start at any slot by its
offset, and resume where it stopped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bolla.llm.tokens import WordEncoder, read_ranks

#: Stands for a document without an id in the written records.
NO_ID = -(1 << 63)

_ODD = np.uint64(0x9E3779B97F4A7C15)


def record_type(sequence_length: int) -> np.dtype:
    """Layout of a record, little-endian: document, sequence, number of tokens, the tokens, and a line feed."""
    return np.dtype(
        [("doc_id", "<i8"), ("sequence", "<i4"), ("n_tokens", "<i4"), ("tokens", "<u2", (sequence_length,)), ("end", "u1")]
    )


def permuted(keys: np.ndarray, size: int, seed: int) -> np.ndarray:
    """A keyed permutation of 0 to ``size`` - 1, applied to ``keys``."""
    half = np.uint64(max(1, ((size - 1).bit_length() + 1) // 2))
    low = np.uint64((1 << int(half)) - 1)
    rounds = np.random.SeedSequence(seed).generate_state(6, np.uint64)

    def network(x: np.ndarray) -> np.ndarray:
        left, right = x >> half, x & low
        for secret in rounds:
            mixed = (right ^ secret) * _ODD
            mixed = (mixed ^ (mixed >> np.uint64(29))) * _ODD
            left, right = right, left ^ ((mixed ^ (mixed >> np.uint64(32))) & low)
        return left << half | right

    places = network(keys.astype(np.uint64))
    while (outside := places >= size).any():
        places[outside] = network(places[outside])
    return places.astype(np.int64)


def write_training_order(
    documents: DataFrame,
    path: str,
    vocabulary: str,
    seed: int,
    id_column: str = "doc_id",
    text_column: str = "text",
    sequence_length: int = 512,
    shard_bytes: int = 32 << 20,
) -> None:
    """Write the token sequences of all documents to a new folder ``path``, in the order that ``seed`` gives.

    A document's tokens are cut every ``sequence_length``; its last sequence is
    filled up with zeros.  Ids must be integers.  A null id is written as
    ``NO_ID``.  A null or empty text gives one sequence without tokens, and
    repeated ids or rows keep a record each.  An empty table writes no record.
    """
    text = F.col(text_column)
    narrow = documents.select(F.col(id_column).cast("long").alias("id"), text.alias("text"))
    size = F.octet_length("text").cast("long")
    # A byte-level token covers a byte or more, so bytes bound the sequences of a document.
    span = narrow.agg(F.min("id").alias("low"), F.max("id").alias("high"), F.max(size).alias("most"), F.sum(size).alias("bytes")).first()
    low, high = span["low"] or 0, span["high"] or 0
    per_document = (span["most"] or 0) // sequence_length + 1
    keys = (high - low + 2) * per_document  # the first document stands for null ids
    if keys >= 1 << 62:
        raise ValueError("the ids span too wide a range; number the documents first")
    shards = (span["bytes"] or 0) // shard_bytes + 1
    shard_keys = -(-keys // shards)
    layout, shared = record_type(sequence_length), documents.sparkSession.sparkContext.broadcast(read_ranks(vocabulary))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(shared.value)
        for batch in batches:
            ids = np.array([NO_ID if i is None else i for i in batch.column(0).to_pylist()], np.int64)
            tokens = [np.frombuffer(encoder.encode(t.as_py()), "<u2") for t in batch.column(1)]
            counts = np.array([max(1, -(-len(t) // sequence_length)) for t in tokens], np.int64)
            records = np.zeros(counts.sum(), layout)
            records["doc_id"] = np.repeat(ids, counts)
            records["end"] = ord("\n")
            at = 0
            for own, count in zip(tokens, counts.tolist(), strict=True):
                flat = np.zeros(count * sequence_length, "<u2")
                flat[: len(own)] = own
                rows = records[at : at + count]
                rows["tokens"] = flat.reshape(count, sequence_length)
                rows["sequence"] = np.arange(count)
                rows["n_tokens"] = np.clip(len(own) - np.arange(count) * sequence_length, 0, sequence_length)
                at += count
            document = np.where(records["doc_id"] == NO_ID, 0, records["doc_id"] - low + 1)
            places = permuted(document * per_document + records["sequence"], keys, seed)
            # Spark's writer adds the line feed.
            raw = np.ascontiguousarray(records.view(np.uint8).reshape(len(records), layout.itemsize)[:, :-1])
            ends = np.arange(len(records) + 1, dtype=np.int64) * (layout.itemsize - 1)
            body = pa.Array.from_buffers(pa.large_binary(), len(records), [None, pa.py_buffer(ends), pa.py_buffer(raw)])
            shard = pa.array((places // shard_keys).astype(np.int32))
            yield pa.RecordBatch.from_arrays([shard, pa.array(places), body.cast(pa.binary())], ["shard", "place", "record"])

    (
        narrow.mapInArrow(encode, "shard int, place bigint, record binary")
        .repartitionById(int(shards), F.col("shard"))
        .sortWithinPartitions("place", "record")
        .select(F.col("record").cast("string"))
        .write.option("lineSep", "\n")
        .text(path)
    )


def read_training_order(spark: SparkSession, path: str, sequence_length: int = 512) -> DataFrame:
    """One row per written record: ``slot`` in the whole order, ``shard``, ``offset`` in bytes, and what it holds.

    The record's columns are ``doc_id`` (null for ``NO_ID``), ``sequence``,
    ``n_tokens`` and ``tokens``.
    """
    layout = record_type(sequence_length)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    shard = F.regexp_extract("path", r"part-(\d+)-[^/]*$", 1).cast("int")
    # One row per shard, from the lengths of the files alone.
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select(shard.alias("shard"), "length").select(
        "shard", F.coalesce(F.sum((F.col("length") / layout.itemsize).cast("long")).over(earlier), F.lit(0)).alias("start")
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for own, content in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                whole = np.frombuffer(content.as_buffer(), layout)
                for at in range(0, len(whole), 4096):
                    records = whole[at : at + 4096]
                    place = at + np.arange(len(records))
                    flat = np.concatenate([r["tokens"][: r["n_tokens"]] for r in records]).astype(np.int32)
                    ends = np.concatenate([[0], np.cumsum(records["n_tokens"])]).astype(np.int32)
                    columns = [
                        pa.array(np.full(len(records), own, np.int32)),
                        pa.array(place),
                        pa.array(place * layout.itemsize),
                        pa.array(records["doc_id"].copy(), mask=records["doc_id"] == NO_ID),
                        pa.array(records["sequence"].copy()),
                        pa.array(records["n_tokens"].copy()),
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)),
                    ]
                    yield pa.RecordBatch.from_arrays(columns, ["shard", "place", "offset", "doc_id", "sequence", "n_tokens", "tokens"])

    found = files.select(shard.alias("shard"), "content").mapInArrow(
        read, "shard int, place bigint, offset bigint, doc_id bigint, sequence int, n_tokens int, tokens array<int>"
    )
    return found.join(F.broadcast(starts), "shard").select(
        (F.col("start") + F.col("place")).alias("slot"), "shard", "offset", "doc_id", "sequence", "n_tokens", "tokens"
    )
