"""Archives, binary shards and length buckets: exact round trips and best choices."""

import gzip
import hashlib
import random
from io import BytesIO
from itertools import combinations, product

import numpy as np
import pytest
import tiktoken

from bolla.llm.length_buckets import best_boundaries, pack_by_length, token_counts
from bolla.llm.tokens import SPLIT_PATTERN, WordEncoder, read_ranks
from bolla.llm.training_order import permuted, read_training_order, write_training_order
from bolla.llm.warc import parse_archive, read_archives, resolve_revisits, write_archives
from tests.llm.conftest import documents_of


def test_archives_round_trip(spark, tmp_path):
    # Payloads that look like record ends and headers, and bytes that are no text.
    long = b"<p>\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n" + b"x" * 100
    payloads = [long, b"short", long, b"short", None, b"", bytes(range(256)), bytes(range(256)), b"y" * 100, b"y" * 99]
    rows = [(i + 5, None if i == 3 else f"http://a.example/{i}\r\nX: y", p) for i, p in enumerate(payloads)]
    rows += [(5, "u", long), (None, "u", long)]
    records = spark.createDataFrame(rows, "record_id bigint, url string, payload binary")
    path = str(tmp_path / "archives")
    write_archives(resolve_revisits(records), path, "2024-01-01T00:00:00Z")
    got = {}
    for r in read_archives(spark, path).collect():
        got.setdefault(r["record_id"], []).append((r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"], bytes(r["payload"])))
    first = {}
    for i, payload in enumerate(payloads):
        payload = payload or b""
        original = first.setdefault(payload, i + 5) if len(payload) >= 100 else i + 5
        digest = hashlib.sha256(payload).hexdigest()
        wanted = (len(payload), digest, "response", None, payload) if original == i + 5 else (len(payload), digest, "revisit", str(original), b"")
        assert got[str(i + 5)] == [wanted] * (2 if i == 0 else 1)
    assert got[None][0][2] == "response"
    assert sum(map(len, got.values())) == len(rows)


def test_archives_follow_the_format(spark, tmp_path):
    records = spark.createDataFrame([(1, "http://a.example/", b"z" * 200), (2, "http://b.example/", b"z" * 200)], "record_id bigint, url string, payload binary")
    path = tmp_path / "archives"
    write_archives(resolve_revisits(records), str(path), "2024-01-01T00:00:00Z")
    raw = b"".join(gzip.decompress(p.read_bytes()) for p in path.glob("part-*"))
    fields = {f["warc-record-id"]: f for f, _ in parse_archive(BytesIO(raw))}
    assert raw.startswith(b"WARC/1.1\r\n") and raw.endswith(b"\r\n\r\n")
    assert fields["<urn:record:2>"]["warc-refers-to"] == "<urn:record:1>"
    assert fields["<urn:record:1>"]["content-length"] == "200"
    with pytest.raises(ValueError, match="not the start of a record"):
        list(parse_archive(BytesIO(b"HTTP/1.1 200 OK\r\n")))


@pytest.mark.parametrize("size", [1, 2, 3, 17, 1000, 4097])
def test_permutation(size):
    places = permuted(np.arange(size), size, seed=3)
    assert sorted(places.tolist()) == list(range(size))
    if size > 100:
        assert (places != permuted(np.arange(size), size, seed=4)).mean() > 0.9


def test_word_encoder_equals_the_plain_one(vocabulary):
    ranks = read_ranks(vocabulary)
    plain = tiktoken.Encoding("plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoder, rng = WordEncoder(ranks, max_words=50), random.Random(2)
    parts = ["word", "It's", " ", " ", "  ", "\n", "\t", "é", "123", "!?", " ", "😀", ".", "\x1c"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 12)))
        assert np.frombuffer(encoder.encode(text), "<u2").tolist() == plain.encode_ordinary(text), repr(text)


def test_training_order_round_trip(spark, tmp_path, vocabulary):
    texts = [f"document {i} " * (i % 23) for i in range(200)] + [None, "", "long text " * 3000]
    rows = documents_of(spark, texts).unionByName(spark.createDataFrame([(None, "no id", "en", "s", "x", 1)], documents_of(spark, []).schema))
    path = str(tmp_path / "order")
    write_training_order(rows, path, vocabulary, seed=1, sequence_length=16, shard_bytes=8000)
    found = sorted(read_training_order(spark, path, 16).collect(), key=lambda r: r["slot"])
    assert [r["slot"] for r in found] == list(range(len(found)))
    assert len({r["shard"] for r in found}) > 3
    assert [r["shard"] for r in found] == sorted(r["shard"] for r in found)
    encoder = WordEncoder(read_ranks(vocabulary))
    tokens = {}
    for r in sorted(found, key=lambda r: r["sequence"]):
        assert len(r["tokens"]) == r["n_tokens"] <= 16
        tokens[r["doc_id"]] = tokens.get(r["doc_id"], []) + r["tokens"]
    expected = {i: np.frombuffer(encoder.encode(t or ""), "<u2").tolist() for i, t in [*enumerate(texts), (None, "no id")]}
    assert tokens == expected
    empty = str(tmp_path / "empty")
    write_training_order(documents_of(spark, []), empty, vocabulary, seed=1)
    assert read_training_order(spark, empty).collect() == []


def test_best_boundaries():
    rng = random.Random(5)
    for _ in range(200):
        histogram = {length: rng.randint(1, 9) for length in rng.sample(range(40), rng.randint(1, 8))}
        buckets = rng.randint(1, 4)

        def padding(bounds, histogram=histogram):
            return sum(n * (min(b for b in bounds if b >= length) - length) for length, n in histogram.items())

        top = max(histogram)
        choices = [(*inner, top) for k in range(buckets) for inner in combinations([x for x in histogram if x < top], k)]
        found = best_boundaries(histogram, buckets)
        assert len(found) <= buckets and found[-1] == top
        assert padding(found) == min(map(padding, choices))
    assert best_boundaries({}, 3) == []


def test_batches(spark, vocabulary):
    texts = ["word " * n for n, _ in product((0, 1, 3, 9, 50, 51, 300), range(15))] + [None]
    counts = token_counts(documents_of(spark, texts), "doc_id", "text", vocabulary)
    tokens = {r["id"]: r["tokens"] for r in counts.collect()}
    rows = pack_by_length(counts, buckets=4, max_length=64, token_budget=256, slice_rows=20).collect()
    held, batches = {}, {}
    for r in rows:
        assert r["n_tokens"] <= r["padded_length"] <= 64 and r["first_token"] == 64 * r["sequence"]
        held[r["doc_id"]] = held.get(r["doc_id"], 0) + r["n_tokens"]
        batches.setdefault((r["bucket"], r["batch"]), []).append(r)
    assert held == tokens
    full = {}
    for (bucket, batch), own in batches.items():
        assert sorted(r["place"] for r in own) == list(range(len(own)))
        assert len(own) * own[0]["padded_length"] <= 256
        full.setdefault(bucket, {})[batch] = len(own)
    for sizes in full.values():
        assert sorted(sizes) == list(range(len(sizes)))
        assert len({n for b, n in sizes.items() if b < len(sizes) - 1}) <= 1
    assert pack_by_length(token_counts(documents_of(spark, []), "doc_id", "text", vocabulary)).collect() == []
