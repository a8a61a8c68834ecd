"""The source mix against resharing the excess round by round, and what its sample must keep."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from bolla.llm.mixing import mix_sources, text_quality

SCHEMA = "doc_id bigint, text string, source string, size string, target int"


def reshared(sizes, weights=(5, 2, 1), most=3):
    """The target of every source: the excess over its limit is given to the others by weight until none is above."""
    ordered = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(ordered)}
    target, full, excess = dict.fromkeys(sizes, 0.0), set(), float(sum(sizes.values()))
    while excess > 1e-9:
        takers = [s for s in sizes if s not in full]
        share = excess / sum(weight[s] for s in takers)
        excess = 0.0
        for s in takers:
            target[s] += share * weight[s]
            if target[s] >= most * sizes[s]:
                excess += target[s] - most * sizes[s]
                target[s] = float(most * sizes[s])
                full.add(s)
    return target


def mixed(spark, rows, **options):
    found = mix_sources(spark.createDataFrame([(*r, "x", -1) for r in rows], SCHEMA), **options).collect()
    by_id = dict(rows_by_id := [(r[0], r[2]) for r in rows])
    assert len(found) == len(rows_by_id)
    return [(by_id[r.doc_id], r) for r in found]


def test_words_follow_the_targets(spark):
    rng = random.Random(3)
    lengths = {"a": 40, "b": 3, "c": 60, "é": 1, "": 30, None: 20, "empty": 0}
    rows = []
    for source, count in lengths.items():
        rows += [(len(rows) + k, "w x " * rng.randint(1, 60), source) for k in range(count)]
    rows += [(1000, None, "empty"), (1001, " \n\t", "empty"), (1002, "long " * 3000, "c")]
    sizes = defaultdict(int)
    for _, text, source in rows:
        sizes[source] += len((text or "").encode().split())
    wanted = reshared(sizes)
    taken = defaultdict(int)
    for source, r in mixed(spark, rows):
        taken[source] += r.taken
        assert r.source_size == sizes[source] and r.target == pytest.approx(wanted[source])
        assert r.repeats * r.size <= r.taken <= min(3, r.repeats + 1) * r.size
    assert all(abs(taken[s] - wanted[s]) <= 1 for s in wanted)
    assert max(wanted[s] / sizes[s] for s in wanted if sizes[s]) == pytest.approx(3)


def test_a_target_just_below_the_size_takes_the_whole_source(spark):
    # The targets are 5/7 and 2/7 of four words: 2.86 of three and 1.14 of one.
    assert [r.taken for _, r in sorted(mixed(spark, [(1, "one two three", "a"), (2, "one", "b")]))] == [3, 1]


def test_reruns_agree_and_one_document_is_cut(spark):
    rows = [(k, "some words in a row", "ab"[k % 2]) for k in range(200)] + [(7, "some words in a row", "b")] * 30
    first, again = (sorted(tuple(r) for _, r in mixed(spark, rows)) for _ in range(2))
    assert first == again
    assert sum(0 < r[4] - r[5] * r[1] < r[1] for r in first) <= 2


def test_good_documents_are_drawn_more_often(spark):
    rows = [(k, "one two three four", "ab"[k % 2]) for k in range(4000)]
    good = F.when(F.col("doc_id") % 4 < 2, 4.0).otherwise(1.0)
    found = [r for source, r in mixed(spark, rows, quality=good, weights=(3, 1)) if source == "b"]
    drawn = [sum(r.taken for r in found if (r.doc_id % 4 < 2) == kind) for kind in (True, False)]
    # Half the source is drawn: with chances in the ratio 4 to 1, 73 and 27 percent of the two kinds.
    assert drawn[0] / sum(drawn) == pytest.approx(0.73, abs=0.04)


def test_text_quality(spark):
    texts = ["a good line\nanother one", "again\nagain\nagain\nagain", "#### $$$$ ||||", ""]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select(text_quality(F.col("text")))
    good, repeated, symbols, empty = (r[0] for r in rows.collect())
    assert good == 1 and repeated == 0.25 and 0.05 <= symbols < 0.5 and empty == 1


def test_empty_table(spark):
    assert mix_sources(spark.createDataFrame([], SCHEMA)).collect() == []
