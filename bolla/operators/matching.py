"""Similarity join of observed values against a small dictionary (the roster).

Only distinct values that are not already exact dictionary entries are
scored.  The dictionary is shipped to the executors as a broadcast variable
when its size is under a checked bound; a larger dictionary is scored in
bounded slices whose partial winners are reduced with ``max_by``.  The scorer
runs in Arrow batches (``mapInPandas``) and compares a value only with the
entries that share enough of its characters; no observed value is collected.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.similarity import CandidateIndex

#: Largest dictionary shipped in one piece to every executor.
MAX_BROADCAST_CANDIDATES = 50_000

_SCORE_SCHEMA = "observed string, best string, score double, best_position int"


def _score_slice(observed: DataFrame, slice_bc) -> DataFrame:
    def score(batches):
        index = slice_bc.value
        for pdf in batches:
            rows = [index.best(o) for o in pdf["observed"]]
            yield pd.DataFrame(
                {
                    "observed": pdf["observed"],
                    "best": [r[0] for r in rows],
                    "score": pd.Series([r[1] for r in rows], dtype="float64"),
                    "best_position": pd.Series([r[2] for r in rows], dtype="Int32"),
                }
            )

    return observed.mapInPandas(score, _SCORE_SCHEMA)


def _candidate_slices(candidates: DataFrame | list[tuple[int, str]], size: int):
    """(position, candidate) pairs in position order, in slices of at most ``size``.

    A candidate DataFrame larger than one slice is streamed to the driver
    one partition at a time, never collected whole.
    """
    if isinstance(candidates, list):
        pairs = sorted(candidates)
        for start in range(0, len(pairs), size):
            yield pairs[start:start + size]
        return
    ordered = candidates.select(F.col("position").cast("int"), "candidate").orderBy("position")
    chunk: list[tuple[int, str]] = []
    for r in ordered.toLocalIterator():
        chunk.append((int(r.position), r.candidate))
        if len(chunk) == size:
            yield chunk
            chunk = []
    if chunk:
        yield chunk


def fuzzy_match(
    observed: DataFrame,
    candidates: DataFrame | list[tuple[int, str]],
    threshold: float = 0.5,
    max_broadcast: int = MAX_BROADCAST_CANDIDATES,
) -> DataFrame:
    """Best dictionary entry for each distinct observed value.

    ``observed`` has a string column ``observed``; ``candidates`` has
    ``candidate`` and ``position`` (list order, ties go to the lower one), or
    is an already collected list of (position, candidate) pairs.
    Returns observed, best, score and match, where match is ``best`` when its
    score is strictly above ``threshold`` and the observed value otherwise.
    An empty dictionary gives no best and no score.
    """
    spark = observed.sparkSession
    # Scoring is CPU-bound Python work: spread the distinct values over the
    # cluster's cores (an explicit count is never coalesced into one task).
    values = (
        observed.select("observed")
        .filter(F.col("observed").isNotNull())
        .distinct()
        .repartition(spark.sparkContext.defaultParallelism)
    )
    slices = [spark.sparkContext.broadcast(CandidateIndex(chunk)) for chunk in _candidate_slices(candidates, max_broadcast)]
    if not slices:
        slices.append(spark.sparkContext.broadcast(CandidateIndex([])))
    scored = None
    for bc in slices:
        part = _score_slice(values, bc)
        scored = part if scored is None else scored.unionByName(part)
    if len(slices) > 1:
        winner = F.max_by(
            F.struct("best", "score", "best_position"),
            F.struct(F.col("score"), -F.col("best_position")),
        )
        scored = scored.groupBy("observed").agg(winner.alias("w")).select("observed", "w.*")
    return scored.select(
        "observed",
        "best",
        "score",
        F.when(F.col("score") > F.lit(threshold), F.col("best")).otherwise(F.col("observed")).alias("match"),
    )
