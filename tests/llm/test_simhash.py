"""Fingerprints, BK-tree search and groups against comparing all pairs."""

import random

import pytest
import xxhash
from pyspark.sql import functions as F

from bolla.llm.components import connected_components
from bolla.llm.simhash import BKTree, fingerprint, near_duplicates, near_links
from tests.llm.conftest import documents_of


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_of(values, radius=3):
    """For each value, the least place of a value that it is linked to, directly or in steps."""
    group = list(range(len(values)))
    for i, a in enumerate(values):
        for j in range(i):
            if (a ^ values[j]).bit_count() <= radius and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def test_fingerprint():
    for text in (None, "", " \n", "one", "one two", "A b C d e", "a b c a b c a b c", "É Straße x y z"):
        assert fingerprint(text) == plain_fingerprint(text)


def test_tree_finds_all_within_radius():
    rng = random.Random(3)
    values = [rng.getrandbits(12) for _ in range(300)]
    tree = BKTree()
    for i, value in enumerate(values):
        near = [j for j in range(i) if (value ^ values[j]).bit_count() <= 2]
        assert sorted(tree.add(value, i, 2)) == near


@pytest.mark.parametrize("bucket_rows", [3, 2000])
def test_links_connect_what_all_pairs_connect(spark, bucket_rows):
    # Made-up fingerprints: random ones, each with a chain of neighbours a few bits away.
    rng = random.Random(5)
    values = []
    for _ in range(40):
        value = rng.getrandbits(64)
        for _ in range(rng.randint(1, 12)):
            values.append(value)
            for _ in range(rng.randint(1, 5)):
                value ^= 1 << rng.randrange(64)
    values = sorted(set(values))
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    rows = spark.createDataFrame([(v,) for v in signed], "fingerprint bigint")
    roots = {r["node"]: r["root"] for r in connected_components(near_links(rows, 3, bucket_rows=bucket_rows)).collect()}
    found, wanted = {}, {}
    for value, group in zip(signed, groups_of(values), strict=True):
        found.setdefault(roots.get(value, value), set()).add(value)
        wanted.setdefault(group, set()).add(value)
    assert sorted(map(sorted, found.values())) == sorted(map(sorted, wanted.values()))


def test_components_of_a_long_chain(spark):
    links = spark.range(300).select(F.col("id").alias("u"), (F.col("id") + 1).alias("v"))
    found = connected_components(links.unionByName(links).unionByName(spark.createDataFrame([(900, 900)], "u bigint, v bigint")))
    assert {(r["node"], r["root"]) for r in found.collect()} == {(i, 0) for i in range(1, 301)}


def test_groups_of_documents(spark):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(500)]
    texts = [" ".join(rng.choices(words, k=n)) for n in (1, 2, 5, 40, 400, 3000)]
    texts += [t.upper() for t in texts] + [texts[5] + " more", None, "", " \t "]
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in near_duplicates(documents_of(spark, texts)).collect()}
    values = [plain_fingerprint(t) for t in texts]
    assert [got[i] for i in range(len(texts))] == [(f"{v:016x}", g) for v, g in zip(values, groups_of(values), strict=True)]
    assert near_duplicates(documents_of(spark, [])).collect() == []


def test_repeated_and_missing_ids(spark):
    rows = spark.createDataFrame([(4, "a b c d"), (4, "a b c d"), (None, "a b c d"), (None, "x y z q r")], "doc_id bigint, text string")
    found = [(r["doc_id"], r["component_id"]) for r in near_duplicates(rows).collect()]
    assert sorted(found, key=str) == sorted([(4, 4), (4, 4), (None, 4), (None, None)], key=str)
