"""Group sequences of similar length so that batches carry little padding.

The histogram of all sequence lengths decides the buckets: dynamic
programming finds the boundaries with the least total padding.  Inside a
bucket, sequences fill batches up to a token budget.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bolla.llm.storage import number_rows, written
from bolla.llm.tokens import WordEncoder, read_ranks


def best_boundaries(histogram: dict[int, int], buckets: int) -> list[int]:
    """Upper bounds of at most ``buckets`` buckets that minimise the total padding.

    ``histogram`` maps a length to its number of sequences.  Each sequence is
    padded to the bound of its bucket; the last bound is the largest length.
    """
    lengths = np.array(sorted(histogram), dtype=np.int64)
    if not len(lengths):
        return []
    rows = np.concatenate([[0], np.cumsum([histogram[x] for x in lengths.tolist()])])
    # least[j]: slots needed for the first j lengths; slots less tokens are padding, and tokens are constant.
    least = np.where(np.arange(len(lengths) + 1) == 0, 0, np.inf)
    choices = []
    for _ in range(min(buckets, len(lengths))):
        following, choice = least.copy(), np.full(len(least), -1)
        for j in range(1, len(least)):
            slots = least[:j] + lengths[j - 1] * (rows[j] - rows[:j])
            i = int(np.argmin(slots))
            if slots[i] < following[j]:
                following[j], choice[j] = slots[i], i
        choices.append(choice)
        least = following
    bounds, j = [], len(lengths)
    for choice in reversed(choices):
        if j and choice[j] >= 0:
            bounds.append(int(lengths[j - 1]))
            j = int(choice[j])
    return bounds[::-1]


def token_counts(documents: DataFrame, id_column: str, text_column: str, vocabulary: str) -> DataFrame:
    """(id, tokens) of every document's whole text; a null text has no tokens."""
    shared = documents.sparkSession.sparkContext.broadcast(read_ranks(vocabulary))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(shared.value)
        for batch in batches:
            counts = [len(encoder.encode(text.as_py())) // 2 for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64())], ["id", "tokens"])

    narrow = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return narrow.mapInArrow(count, f"id {narrow.schema['id'].dataType.simpleString()}, tokens bigint")


def pack_by_length(
    counts: DataFrame,
    id_column: str = "doc_id",
    buckets: int = 16,
    max_length: int = 4096,
    token_budget: int = 65_536,
    slice_rows: int = 1_000_000,
) -> DataFrame:
    """Assign every sequence of ``counts`` (id, tokens) to a bucket and a batch.

    A document longer than ``max_length`` tokens becomes several sequences.
    Returns one row per sequence: the id column, ``sequence`` (0, 1, ... in
    the document), ``first_token``, ``n_tokens``, ``bucket``, ``padded_length``
    (its bound), ``batch`` (0, 1, ... in the bucket) and ``place`` in the
    batch.  A batch holds as many padded sequences as fit in ``token_budget``,
    one at least.

    A document without tokens keeps one sequence of length 0.  Repeated ids
    are separate documents.  An empty table gives an empty result.
    """
    piece = F.explode(F.sequence(F.lit(0), F.greatest(F.ceil(F.col("tokens") / max_length) - 1, F.lit(0)).cast("int")))
    sequences = written(
        counts.select("id", "tokens", piece.alias("sequence")).select(
            "id",
            "sequence",
            (F.col("sequence").cast("long") * max_length).alias("first_token"),
            F.least(F.col("tokens") - F.col("sequence").cast("long") * max_length, F.lit(max_length))
            .cast("int")
            .alias("n_tokens"),
        ),
        "sequences",
    )
    # At most max_length + 1 rows.
    histogram = {r["n_tokens"]: r["count"] for r in sequences.groupBy("n_tokens").count().collect()}
    bounds = best_boundaries(histogram, buckets) or [0]
    bound = F.lit(bounds)
    bucket = F.size(F.filter(bound, lambda b: b < F.col("n_tokens")))
    sized = sequences.withColumn("bucket", bucket).withColumn("padded_length", F.get(bound, F.col("bucket")))
    order = F.xxhash64("id", "sequence")
    numbered = number_rows(
        sized, "bucket", order, [order, F.col("id"), F.col("sequence")], "number", 64 + sum(histogram.values()) // slice_rows
    )
    batch_rows = F.greatest(F.floor(F.lit(token_budget) / F.greatest("padded_length", F.lit(1))), F.lit(1))
    return numbered.select(
        F.col("id").alias(id_column),
        "sequence",
        "first_token",
        "n_tokens",
        "bucket",
        "padded_length",
        F.floor(F.col("number") / batch_rows).alias("batch"),
        F.pmod(F.col("number"), batch_rows).cast("int").alias("place"),
    )
