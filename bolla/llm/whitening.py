"""Whitening of embeddings: their main components, scaled to unit variance and no correlation.

The components come from a QR factorisation of the centred vectors, not from
their covariance, whose squared condition number would cost half the digits of
the small components.  Rows are never sorted or exchanged for it: a pass over
them multiplies each task's vectors by the inverse of the factor found so far,
by a triangular solve, and sums their Gram matrices.  The Cholesky factor of the
sum makes the next pass's vectors more orthogonal.  The first factors are taken
with a small shift, so that dependent dimensions don't stop them.  The product
of all factors has the singular values and components of the vectors.

What reaches one place is a matrix of the dimensions, however many vectors
there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bolla.llm.storage import written

#: Steps per unit to which entries are rounded down, so that equal vectors and exact sums are well defined.
STEPS = 256

#: Gram passes: one with a large shift and two that restore full precision.
PASSES = 3

#: Singular values below this share of the largest are rounding errors of dependent dimensions.
LEAST_SINGULAR = 1e-11


def stepped_vectors(rows: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """(id, x) of the rows whose vector is complete and finite, x being its entries in whole steps."""
    complete = F.forall(vector_column, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    steps = F.transform(vector_column, lambda c: F.floor(c.cast("double") * STEPS).cast("long"))
    return rows.filter(complete & (F.size(vector_column) > 0)).select(F.col(id_column).alias("id"), steps.alias("x"))


def _matrix(vectors: pa.Array, size: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def summed(vectors: DataFrame, size: int, cells: int, of: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all ``vectors`` (x) of what ``of`` makes of a matrix of them: ``cells`` numbers of type ``kind``.

    Every task sums its own vectors first, then the cells are summed one by one.
    """

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((of(_matrix(batch["x"], size)) for batch in batches if batch.num_rows), np.zeros(cells, kind))
        yield pa.record_batch([pa.array(np.arange(cells)), pa.array(total)], names=["cell", "value"])

    sql_kind = {"int64": "bigint", "float64": "double"}[kind]
    sums = vectors.select("x").mapInArrow(partial, f"cell bigint, value {sql_kind}").groupBy("cell").agg(F.sum("value").alias("value"))
    total = np.zeros(cells, kind)
    for cell, value in sums.collect():
        total[cell] = value
    return total


def solved(centred: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """The rows ``q`` with ``q @ factor = centred``, ``factor`` being upper triangular."""
    q = np.empty_like(centred)
    for k in range(len(factor)):
        q[:, k] = (centred[:, k] - q[:, :k] @ factor[:k, k]) / factor[k, k]
    return q


def _shifted_factor(gram: np.ndarray, n: int) -> np.ndarray:
    """Upper Cholesky factor of ``gram`` plus the shift that outweighs its rounding errors."""
    size = len(gram)
    shift = 11 * (n * size + size * (size + 1)) * np.finfo(float).eps / 2 * np.trace(gram)
    return np.linalg.cholesky(gram + shift * np.eye(size)).T


def _exact_factor(gram: np.ndarray) -> np.ndarray:
    """Upper triangular factor of ``gram`` without a shift; dependent dimensions get zeros."""
    values, vectors = np.linalg.eigh(gram)
    return np.linalg.qr(np.sqrt(np.maximum(values, 0))[:, None] * vectors.T, mode="r")


@dataclass
class Whitening:
    """What ``fit_whitening`` finds: everything but ``components`` is in steps."""

    n: int
    sums: np.ndarray
    #: One unit vector per row, by falling variance.
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float = 0.0

    def apply(self, x: np.ndarray) -> np.ndarray:
        return (x - self.sums / self.n) @ (self.components / np.sqrt(self.variances)[:, None]).T


def fit_whitening(vectors: DataFrame, components: int) -> Whitening | None:
    """The first ``components`` components of the distinct ``vectors`` (x); fewer if the rest has no variance.

    None without vectors.
    """
    fit = written(vectors.select("x").distinct(), "distinct-vectors")
    first = fit.first()
    if first is None:
        return None
    size = len(first["x"])
    *sums, n = summed(fit, size, size + 1, lambda x: np.append(x.sum(axis=0), len(x)), "int64")
    sums, n = np.array(sums), int(n)
    mean, factor = sums / n, np.eye(size)
    for step in range(PASSES):

        def gram_of(x: np.ndarray, known: np.ndarray = factor) -> np.ndarray:
            q = solved(x - mean, known)
            return (q.T @ q).ravel()

        gram = summed(fit, size, size * size, gram_of, "float64").reshape(size, size)
        if not gram.any():
            return Whitening(n, sums, np.zeros((0, size)), np.zeros(0), 0.0)
        factor = (_exact_factor(gram) if step == PASSES - 1 else _shifted_factor(gram, n)) @ factor
    _, singular, directions = np.linalg.svd(factor)
    kept = min(components, int((singular > LEAST_SINGULAR * singular[0]).sum()))
    # The largest entry is positive, so that a rerun gives the same signs.
    signs = np.sign(directions[np.arange(size), np.abs(directions).argmax(axis=1)])
    found = Whitening(n, sums, (directions * signs[:, None])[:kept], singular[:kept] ** 2 / n, float((singular**2).sum() / n))
    covariance = summed(fit, size, kept * kept, lambda x: (found.apply(x).T @ found.apply(x)).ravel(), "float64") / n
    found.identity_error = float(np.abs(covariance.reshape(kept, kept) - np.eye(kept)).max())
    return found


def squared_deviations(x: np.ndarray, n: int, sums: np.ndarray) -> pa.Array:
    """Per row the sum of ``(n * x - sums) ** 2``, exact at any size."""
    largest = n * int(np.abs(x).max(initial=0)) + int(np.abs(sums).max())
    if x.shape[1] * largest**2 < 1 << 63:
        return pa.array(((n * x - sums) ** 2).sum(axis=1)).cast(pa.decimal128(38, 0))
    return pa.array(((n * x.astype(object) - sums.astype(object)) ** 2).sum(axis=1).tolist(), pa.decimal128(38, 0))


def whiten(rows: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", components: int = 4) -> DataFrame:
    """The whitened components of every vector, one row each.

    Returns, per row of ``rows`` and component: the id column, ``component``
    (from 1, by falling variance), ``n`` (distinct vectors that shape the
    estimate), ``deviation`` (the squared distance to their mean, times
    n squared, in steps), ``whitened``, ``explained`` (the component's share of the
    variance) and ``identity_error`` (how far the covariance of the whitened
    vectors is from the identity at most).

    Rows with a null or empty vector, or one with a null or non-finite entry, are
    left out.  Vectors that occur repeatedly shape the estimate once, and each of
    their rows is returned.  Components without variance have no rows, so an empty
    table, or one that repeats a single vector, gives an empty result.  All vectors
    must have the same length; other columns are ignored.
    """
    vectors = written(stepped_vectors(rows, id_column, vector_column), "vectors")
    found = fit_whitening(vectors, components)
    kind = "struct<deviation:decimal(38,0),whitened:array<double>>"

    @F.arrow_udf(kind)
    def transform(x: pa.Array) -> pa.Array:
        matrix = _matrix(x, len(found.sums))
        values = pa.array(list(found.apply(matrix)), pa.list_(pa.float64()))
        return pa.StructArray.from_arrays([squared_deviations(matrix, found.n, found.sums), values], ["deviation", "whitened"])

    if found is None:
        whitened, shares = vectors.withColumn("found", F.lit(None).cast(kind)), []
        found = Whitening(0, np.zeros(0), np.zeros(0), np.zeros(0), 0.0)
    else:
        whitened, shares = vectors.withColumn("found", transform("x")), (found.variances / (found.total_variance or 1)).tolist()
    return whitened.select("id", "found.deviation", F.posexplode("found.whitened").alias("place", "whitened")).select(
        F.col("id").alias(id_column),
        (F.col("place") + 1).alias("component"),
        F.lit(found.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(F.lit(shares).cast("array<double>"), F.col("place")).alias("explained"),
        F.lit(found.identity_error).alias("identity_error"),
    )
