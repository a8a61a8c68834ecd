"""Removal of long repeats against counting every passage."""

import hashlib
import random
from collections import Counter

import pytest

from bolla.llm.repeats import LENGTH, remove_repeats
from tests.llm.conftest import documents_of


def expected(texts):
    texts = [(t or "").encode() for t in texts]
    starts = Counter(t[i : i + LENGTH] for t in texts for i in range(len(t) - LENGTH + 1))
    rows = []
    for t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - LENGTH + 1):
            if starts[t[i : i + LENGTH]] > 1:
                gone[i : i + LENGTH] = b"\1" * LENGTH
        spans = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        kept = bytes(b for b, g in zip(t, gone, strict=True) if not g)
        rows.append((len(t), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return rows


@pytest.mark.parametrize("merged_rows", [3, 50_000])
def test_equals_counting_every_passage(spark, merged_rows):
    # Made-up text: random words, with passages copied between and inside documents at random places.
    rng = random.Random(7)

    def prose(n):
        return "".join(rng.choice("abcdefgh é") for _ in range(n))

    shared = [prose(n) for n in (199, 200, 201, 450, 1200)]
    texts = [None, "", "short", "a" * 700, "ab" * 400, prose(900)]
    for _ in range(25):
        texts.append("".join(prose(rng.randint(0, 300)) + rng.choice(shared) for _ in range(rng.randint(1, 3))))
    texts += [texts[8], texts[8], texts[9][:-40] + "x" + texts[9][-39:]]
    found = remove_repeats(documents_of(spark, texts), merged_rows=merged_rows)
    got = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"]) for r in found.collect()}
    assert [got[i] for i in range(len(texts))] == expected(texts)


def test_repeats_across_the_pieces_of_a_long_text(spark):
    # Made-up text, longer than what is searched at once.
    border = 1 << 20
    text = "".join(random.Random(2).choices("abcdefgh", k=border + 3000))
    rows = documents_of(spark, [text, f"<{text[border - 300 : border + 200]}>"])
    assert sorted((r["n_removed"], r["n_spans"]) for r in remove_repeats(rows).collect()) == [(500, 1), (500, 1)]


def test_repeated_rows_remove_each_other(spark):
    text = "".join(random.Random(1).choice("abcdefgh") for _ in range(300))
    rows = spark.createDataFrame([(1, text), (1, text), (None, "x" * 10)], "doc_id bigint, text string")
    assert sorted((r["n_bytes"], r["n_removed"]) for r in remove_repeats(rows).collect()) == [(10, 0), (300, 300), (300, 300)]


def test_empty_table(spark):
    assert remove_repeats(documents_of(spark, [])).collect() == []
