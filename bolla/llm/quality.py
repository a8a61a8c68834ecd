"""Quality rules: fixed limits, then robust outliers among texts of one language and source.

What good text looks like differs by language and source, so each such group
gets its own estimate of centre and covariance of a few transformed
statistics.  Junk must not shape that estimate, so it is the minimum
covariance determinant: the half or more of the group's rows that lie closest
together.  Concentration steps find them, each a grouped sum over all rows: the
rows' distances fall into narrow bins, and the nearest bins that hold the
wanted share give the next centre and covariance.  A step never raises the
determinant, but it can settle on a wrong cluster.  So each group starts from
several centres, those with the least determinants after two steps go on, and
the least of all is the estimate.  A text far from its group's centre, as a
Mahalanobis distance, is rejected.
"""

from __future__ import annotations

from itertools import combinations_with_replacement
from math import erf, exp, gamma, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bolla.llm.storage import broadcast_checked, written
from bolla.llm.text_statistics import COUNTS, count_text

#: Texts with fewer words are rejected.
LEAST_WORDS = 10

#: Most words, in percent, that repeated windows may cover.
MOST_REPEATED = 20

#: Share of a group's rows that shape its estimate.
CORE_SHARE = 0.75

#: Shares of a group's rows below the centres to start from: the middle, and the middle moved along one statistic.
START_SHARES = (0.1, 0.5, 0.9)

#: Concentration steps of all starts, and starts per group that go on after them.
FIRST_STEPS, KEPT_STARTS = 2, 2

#: Chance that a text of a normally distributed group is rejected.
FALSE_ALARM = 1e-6

#: The transformed statistics, each with its least standard deviation, which keeps constant ones from rejecting any change.
#: Added words and lines draw the shares of short texts, which vary by chance, towards the usual.
STATISTICS = {
    "word_length": ("(word_chars + 250) / (n_words + 50)", 0.3),
    "symbols": ("sqrt(n_symbols / (n_words + 5))", 0.06),
    "capitals": ("sqrt(n_upper / (word_chars + 50))", 0.06),
    "repeated_lines": ("n_dup_lines / (n_lines + 5)", 0.08),
    "repeated_words": ("n_repeat_words / (n_words + 50)", 0.06),
}
_NAMES = list(STATISTICS)
_PAIRS = list(combinations_with_replacement(range(len(_NAMES)), 2))


def chi_square_share(x: float, freedom: int) -> float:
    """Share of a chi-square distribution with an odd number of degrees of freedom that lies below ``x``."""
    half, share, a = x / 2, erf(sqrt(x / 2)), 0.5
    while a < freedom / 2:
        share -= half**a * exp(-half) / gamma(a + 1)
        a += 1
    return share


def chi_square_quantile(share: float, freedom: int) -> float:
    low, high = 0.0, 1000.0
    for _ in range(80):
        middle = (low + high) / 2
        low, high = (middle, high) if chi_square_share(middle, freedom) < share else (low, middle)
    return high


def count_texts(documents: DataFrame, id_column: str, text_column: str, keep: list[str]) -> DataFrame:
    """(id, the columns in ``keep``, COUNTS, base_failed) of every whole text."""

    @F.arrow_udf("struct<" + ",".join(f"{name}:bigint" for name in COUNTS) + ">")
    def counts(texts: pa.Array) -> pa.Array:
        rows = np.array([count_text(t.as_py()) for t in texts], np.int64).reshape(-1, len(COUNTS))
        return pa.StructArray.from_arrays([pa.array(column) for column in rows.T.copy()], list(COUNTS))

    found = documents.select(F.col(id_column).alias("id"), *keep, counts(text_column).alias("found")).select("id", *keep, "found.*")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return found.withColumn("base_failed", failed)


def _distance(x: list[Column]) -> Column:
    """Squared Mahalanobis distance to the ``centre`` of the row's group by its ``precision`` matrix (upper triangle)."""
    away = [value - F.get("centre", F.lit(i)) for i, value in enumerate(x)]
    terms = (
        away[i] * away[j] * F.get("precision", F.lit(k)) * (1 if i == j else 2) for k, (i, j) in enumerate(_PAIRS)
    )
    return sum(terms, F.lit(0.0))


def _estimate(rows: pa.Array, sums: pa.Array, products: pa.Array) -> pa.Array:
    """Centre, inverse covariance and its determinant's logarithm from the sums over a group's core.

    The covariance is corrected for leaving out the farthest rows.
    """
    size, floors = len(_NAMES), np.array([least for _, least in STATISTICS.values()])
    core = chi_square_quantile(CORE_SHARE, size)
    consistency = CORE_SHARE / chi_square_share(core, size + 2)
    centres, precisions, volumes = [], [], []
    for n, total, square in zip(rows.to_pylist(), sums.to_pylist(), products.to_pylist(), strict=True):
        centre, covariance = np.array(total) / n, np.zeros((size, size))
        for (i, j), value in zip(_PAIRS, square, strict=True):
            covariance[i, j] = covariance[j, i] = value / n - centre[i] * centre[j]
        covariance = consistency * covariance + np.diag(floors**2)
        inverse = np.linalg.inv(covariance)
        centres.append(centre.tolist())
        precisions.append([float(inverse[i, j]) for i, j in _PAIRS])
        volumes.append(float(np.linalg.slogdet(covariance)[1]))
    kind = pa.list_(pa.float64())
    return pa.StructArray.from_arrays([pa.array(centres, kind), pa.array(precisions, kind), pa.array(volumes)], ["centre", "precision", "volume"])


def _starts(rows: DataFrame, group: list[str]) -> DataFrame:
    """(group, start, centre, precision): the centres from which the search for each group's core begins."""
    middle = START_SHARES.index(0.5)
    levels = [F.percentile_approx(name, list(START_SHARES), 1000).alias(name) for name in _NAMES]
    moves = [(None, middle), *((name, k) for name in _NAMES for k in range(len(START_SHARES)) if k != middle)]
    centres = [F.array(*(F.get(name, F.lit(k if name == moved else middle)) for name in _NAMES)) for moved, k in moves]
    spread = F.array(*(F.lit(1 / STATISTICS[_NAMES[i]][1] ** 2 if i == j else 0.0) for i, j in _PAIRS))
    # Where a statistic hardly varies, moving along it gives the same centre again.
    distinct = F.posexplode(F.array_distinct(F.array(*centres))).alias("start", "centre")
    return rows.groupBy(*group).agg(*levels).select(*group, distinct).withColumn("precision", spread)


def fit_groups(rows: DataFrame, group: list[str], steps: int = 5) -> DataFrame:
    """(group, centre, precision, volume) of every group of ``rows`` (group columns and the ``STATISTICS``).

    ``volume`` is the logarithm of the covariance's determinant.
    """
    x = [F.col(name) for name in _NAMES]
    by = [*group, "start"]
    fitted = written(_starts(rows, group), "starts")
    nearer = Window.partitionBy(*by).orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    least = Window.partitionBy(*group).orderBy("volume", "start")
    estimate = F.arrow_udf(_estimate, "struct<centre:array<double>,precision:array<double>,volume:double>")
    for step in range(steps):
        # Bins of equal ratio, each a tenth wider than the one before.
        binned = rows.join(broadcast_checked(fitted), group).withColumn("bin", F.floor(F.log(1.1, _distance(x) + 1e-3)))
        sums = binned.groupBy(*by, "bin").agg(
            F.count("*").alias("n"),
            F.array(*(F.sum(value) for value in x)).alias("sums"),
            F.array(*(F.sum(x[i] * x[j]) for i, j in _PAIRS)).alias("products"),
        )
        core = sums.withColumn("before", F.coalesce(F.sum("n").over(nearer), F.lit(0))).withColumn(
            "wanted", CORE_SHARE * F.sum("n").over(Window.partitionBy(*by))
        )
        # The last bin counts in part, so that all starts of a group are compared over the same number of rows.
        part = F.least(F.lit(1.0), (F.col("wanted") - F.col("before")) / F.col("n"))
        within = core.filter("before < wanted").withColumn("part", part).groupBy(*by).agg(
            F.sum(F.col("part") * F.col("n")).alias("n"),
            F.array(*(F.sum(F.col("part") * F.get("sums", F.lit(i))) for i in range(len(x)))).alias("sums"),
            F.array(*(F.sum(F.col("part") * F.get("products", F.lit(k))) for k in range(len(_PAIRS)))).alias("products"),
        )
        fitted = within.select(*by, estimate("n", "sums", "products").alias("found")).select(*by, "found.*")
        if step + 1 in (FIRST_STEPS, steps):
            kept = KEPT_STARTS if step + 1 < steps else 1
            fitted = fitted.withColumn("place", F.row_number().over(least)).filter(F.col("place") <= kept).drop("place")
        fitted = written(fitted, "estimates")
    return fitted.drop("start")


def quality(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
    source_column: str = "source",
) -> DataFrame:
    """Count every text and decide whether it is kept.

    Returns, per row of ``documents``: the id column, the ``COUNTS``,
    ``base_failed`` (under ``LEAST_WORDS`` words, or over ``MOST_REPEATED``
    percent of them repeated), ``distance`` (squared, to the group's centre)
    and ``kept``.

    A null or empty text has no words and fails.  Rows without a language or
    source form groups of their own.  Repeated rows are each counted and
    returned.  An empty table gives an empty result; other columns are ignored.
    """
    group = ["language", "origin"]
    named = documents.select(
        F.col(id_column).alias("id"),
        F.col(text_column).alias("text"),
        F.coalesce(F.col(language_column).cast("string"), F.lit("")).alias("language"),
        F.coalesce(F.col(source_column).cast("string"), F.lit("")).alias("origin"),
    )
    counted = written(count_texts(named, "id", "text", group), "counts")
    measured = counted.withColumns({name: F.expr(formula) for name, (formula, _) in STATISTICS.items()})
    fitted = fit_groups(measured.filter(~F.col("base_failed")).select(*group, *_NAMES), group)
    limit = chi_square_quantile(1 - FALSE_ALARM, len(_NAMES))
    distance = _distance([F.col(name) for name in _NAMES])
    judged = measured.join(broadcast_checked(fitted), group, "left").withColumn("distance", distance)
    kept = ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= limit)
    return judged.select(F.col("id").alias(id_column), *COUNTS, "base_failed", "distance", kept.alias("kept"))
