"""Counts of texts, and outliers among texts of one language and source."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from bolla.llm.quality import CORE_SHARE, STATISTICS, _PAIRS, _estimate, chi_square_quantile, chi_square_share, fit_groups, quality
from bolla.llm.text_statistics import COUNTS, count_text
from tests.llm.conftest import documents_of

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    repeated = sum(line in lines[:i] for i, line in enumerate(lines))
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(covered)]


def test_counts():
    rng = random.Random(6)
    parts = ["a", "b", "é", "a b c d e f ", "#", "<|>", " ", "\n", "\t", "\x0b", "\r\n", " ", " ", "\x1c", "same line\n"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 30)))
        assert list(count_text(text)[:5]) == plain_counts(text), repr(text)
    assert count_text(None) == (0,) * len(COUNTS)


@pytest.mark.parametrize("freedom", [1, 3, 5, 7])
def test_chi_square(freedom):
    draws = (np.random.default_rng(1).standard_normal((200_000, freedom)) ** 2).sum(axis=1)
    for share in (0.5, 0.75, 0.99):
        assert (draws < chi_square_quantile(share, freedom)).mean() == pytest.approx(share, abs=0.005)
        assert chi_square_share(chi_square_quantile(share, freedom), freedom) == pytest.approx(share)


def test_noise_goes_and_prose_stays(spark):
    # Made-up prose and noise; a fifth of the texts is noise, and must not shape what counts as usual.
    rng = random.Random(9)

    def prose(n, end=""):
        return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) + end for _ in range(n))

    texts = [prose(rng.choice((12, 60, 900))) for _ in range(160)] + [prose(60, "###") for _ in range(40)]
    texts += [None, "", "too short", "the very same words again " * 20, prose(3000)]
    rows = {r["doc_id"]: r for r in quality(documents_of(spark, texts)).collect()}
    assert [i for i in range(len(texts)) if rows[i]["kept"]] == [*range(160), 204]
    assert [i for i in range(len(texts)) if rows[i]["base_failed"]] == [200, 201, 202, 203]


def least_volume(x):
    """The least determinant (its logarithm) over every subset that holds the wanted share of the rows ``x``."""
    cores = [x[list(chosen)] for chosen in combinations(range(len(x)), int(CORE_SHARE * len(x)))]
    kind = pa.list_(pa.float64())
    sums = pa.array([core.sum(axis=0).tolist() for core in cores], kind)
    products = pa.array([[float(core[:, i] @ core[:, j]) for i, j in _PAIRS] for core in cores], kind)
    return min(_estimate(pa.array([len(core) for core in cores]), sums, products).field("volume").to_pylist())


def test_core_is_as_tight_as_the_best_subset(spark):
    # Made-up statistics: a core, and a quarter of the rows far off in a direction of their own.
    rng = np.random.default_rng(3)
    groups = {}
    for name in "abcdefgh":
        x = rng.normal(size=(12, len(STATISTICS))) * 0.5
        x[9:] += rng.normal(size=len(STATISTICS)) * 6
        groups[name] = x
    rows = [(name, *map(float, row)) for name, x in groups.items() for row in x]
    table = spark.createDataFrame(rows, "name string, " + ", ".join(f"{s} double" for s in STATISTICS))
    found = {r["name"]: r["volume"] for r in fit_groups(table, ["name"]).collect()}
    assert found == {name: pytest.approx(least_volume(x), abs=1e-6) for name, x in groups.items()}


def test_odd_tables(spark):
    schema = "doc_id bigint, text string, lang string, source string"
    words = "these are ten words of which none is said twice here"
    rows = spark.createDataFrame([(1, words, None, None), (1, words, None, None), (None, words, "en", None)], schema)
    assert [r["kept"] for r in quality(rows).collect()] == [True] * 3
    assert quality(spark.createDataFrame([], schema)).collect() == []
    assert [r["kept"] for r in quality(spark.createDataFrame([(1, None, "en", "s")], schema)).collect()] == [False]
