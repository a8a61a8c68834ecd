"""Benchmark items found in documents, against comparing all shingles."""

import random

from bolla.llm import decontamination
from bolla.llm.decontamination import BenchmarkIndex, bare_words, benchmark_matches, shingles_of, without_benchmark
from tests.llm.conftest import documents_of


def made_up(rng, count):
    """Prose of random words, most of them common, with a full stop now and then."""
    words = [rng.choice("the of and to in".split()) if rng.random() < 0.4 else f"w{rng.randrange(3000)}" for _ in range(count)]
    return " ".join(w + "." * (rng.random() < 0.1) for w in words)


def benchmark_of(spark, items):
    return spark.createDataFrame(items, "item_id bigint, text string")


def test_equals_comparing_all_shingles(spark):
    rng = random.Random(4)
    items = [(i, made_up(rng, rng.randint(12, 60))) for i in range(60)]
    texts = [made_up(rng, rng.choice((5, 80, 700))) for _ in range(80)]
    for n in range(0, 60, 2):
        words = items[n][1].split()
        if n % 4:
            words[len(words) // 2] = "changed"
        texts[n] += " " + " ".join(words) + "!! " + made_up(rng, 40)
    expected = set()
    for i, text in enumerate(texts):
        held = shingles_of(bare_words(text))
        for item, wanted in items:
            own = shingles_of(bare_words(wanted))
            if len(own & held) >= 0.8 * len(own):
                expected.add((i, item))
    found = benchmark_matches(documents_of(spark, texts), benchmark_of(spark, items)).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == expected
    assert len(found) == len(expected) > 15
    kept = without_benchmark(documents_of(spark, texts), benchmark_of(spark, items))
    assert {r["doc_id"] for r in kept.collect()} == set(range(80)) - {i for i, _ in expected}


def test_block_maxima_drop_nothing_and_spare_most_items():
    rng = random.Random(8)
    items = [(i, made_up(rng, rng.randint(5, 50))) for i in range(100)]
    # Rare words weigh more, as in a real index.
    impacts = [{w: 0.1 if len(w) < 4 else 2.0 + rng.random() for w in text.split()} for _, text in items]
    index = BenchmarkIndex([(*item, i) for item, i in zip(items, impacts, strict=True)], threshold=0.5, overlap=0.8, longest=50)
    share = {i: {w: v / sum(own.values()) for w, v in own.items()} for i, own in enumerate(impacts)}
    asked = 300
    for _ in range(asked):
        words = made_up(rng, 60).split() + rng.choice(items)[1].split()[: rng.randint(1, 50)]
        expected = {index.items[p][0]: score for p, score in index.retrieve(words)}
        scores = {i: sum(v for w, v in own.items() if w in set(words)) for i, own in share.items()}
        assert expected.keys() == {i for i, score in scores.items() if score >= 0.5}
        assert all(abs(scores[i] - score) < 1e-9 for i, score in expected.items())
    assert 0 < index.scored < 0.3 * asked * len(items)


def test_several_indexes_find_the_same(spark, monkeypatch):
    rng = random.Random(9)
    items = [(i, made_up(rng, rng.randint(12, 40))) for i in range(50)]
    texts = [made_up(rng, 100) + " " + " ".join(items[i][1].split()[: rng.randint(10, 40)]) for i in range(50)]
    found = []
    for most in (1000, 7):
        monkeypatch.setattr(decontamination, "INDEX_ITEMS", most)
        found.append(sorted(map(tuple, benchmark_matches(documents_of(spark, texts), benchmark_of(spark, items), threshold=0.4, overlap=0.5).collect())))
    assert len(found[0]) > 20
    assert [r[:3] for r in found[0]] == [r[:3] for r in found[1]]
    assert all(abs(a - b) < 1e-9 for one, other in zip(*found, strict=True) for a, b in zip(one[3:], other[3:], strict=True))


def test_odd_rows(spark):
    items = benchmark_of(spark, [(1, "one two three four five six. seven"), (1, "one two three four five six. seven"), (2, None), (3, " "), (None, "a b c d e f")])
    texts = [None, "", " \n", "a b c d e f", "One two three four five six. Seven"]
    found = benchmark_matches(documents_of(spark, texts), items).collect()
    assert [(r["doc_id"], r["item_id"], r["first_word"]) for r in found] == [(4, 1, 0)]
    assert benchmark_matches(documents_of(spark, []), items).collect() == []
    assert benchmark_matches(documents_of(spark, texts), benchmark_of(spark, [])).collect() == []
    assert without_benchmark(documents_of(spark, texts), benchmark_of(spark, [])).count() == 5
