"""Shards of nearly equal bytes, their slots, and a text that fills a third of all rows."""

import zlib
from collections import defaultdict

import pytest

from bolla.llm.sharding import shard_by_size
from tests.llm.conftest import documents_of


def shards_of(rows):
    shards = defaultdict(list)
    for r in rows:
        shards[r["shard"]].append(r)
    return shards


@pytest.mark.parametrize("ranges", [4, 1024])
def test_equal_sizes_and_gapless_slots(spark, ranges):
    texts = [("é" if i % 3 else "copied text ") * (i % 40 + 1) for i in range(3000)] + ["the same line"] * 1500 + [None, "", "x" * 5000]
    rows = shard_by_size(documents_of(spark, texts), shards=7, ranges=ranges).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(texts)))
    for r in rows:
        content = (texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(content) + 8, zlib.crc32(content))
    shards = shards_of(rows)
    assert set(shards) == set(range(7))
    target = sum(r["size"] for r in rows) / 7
    for own in shards.values():
        assert sorted(r["slot"] for r in own) == list(range(len(own)))
        assert abs(sum(r["size"] for r in own) - target) <= 5008


def test_copies_lie_side_by_side(spark):
    texts = [f"text {i // 5}" for i in range(500)]
    rows = shard_by_size(documents_of(spark, texts), shards=4).collect()
    places = defaultdict(set)
    for r in rows:
        places[texts[r["doc_id"]]].add(r["shard"])
    assert sum(len(p) > 1 for p in places.values()) <= 3


def test_fewer_documents_than_shards_and_odd_ids(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, None)], "doc_id bigint, text string")
    shards = shards_of(shard_by_size(rows, shards=24).collect())
    assert sum(map(len, shards.values())) == 4
    for own in shards.values():
        assert sorted(r["slot"] for r in own) == list(range(len(own)))
    assert shard_by_size(documents_of(spark, [])).collect() == []
