"""Find training passages that repeat items of an evaluation benchmark.

The items form a BM25 inverted index, its impacts scaled so that a passage
with all words of an item scores 1 for it.  Every document is cut into
overlapping passages, each a query against the index.  All items above a fixed
threshold are wanted, which block-max WAND finds without scoring the others:
items lie in blocks, and each term knows its largest impact anywhere and in each
block.  Where the sum of a passage's largest impacts stays below the threshold,
nothing is opened; else only the items of blocks whose own sum reaches it are
scored.  A whole document's words bound those of its passages, so most documents
are settled by one look at these maxima.

What scores above the threshold is verified: the passage must hold most of the
item's word shingles, and at least half the words of both its question and its
answer.

Words are weighted by how many items of the whole benchmark hold them.  A benchmark
too large for one index is searched in parts, which changes no result.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bolla.llm.storage import written

#: Most items in one index; a larger benchmark is searched in several passes.
INDEX_ITEMS = 20_000

_SENTENCE_END = re.compile(r"(?<=[.?!])\s+|\n+")
_WORD = re.compile(r"\w+")


def words_of(text: str | None) -> list[str]:
    return (text or "").lower().split()


def bare_words(text: str) -> list[str]:
    """Lower-case words without the punctuation around and inside them."""
    return _WORD.findall(text.lower())


def shingles_of(words: list[str], size: int = 5) -> set[tuple[str, ...]]:
    """The distinct runs of ``size`` words, or the whole sequence if it is shorter."""
    return set(zip(*(words[k:] for k in range(size)), strict=False)) if len(words) >= size else {tuple(words)} - {()}


def question_and_answer(text: str) -> tuple[set[str], set[str]]:
    """The words of an item up to its last sentence, and those of its last sentence; a single sentence is both."""
    sentences = [s for s in _SENTENCE_END.split(text.strip()) if _WORD.search(s)]
    return set(bare_words(" ".join(sentences[:-1] or sentences))), set(bare_words(" ".join(sentences[-1:])))


class BenchmarkIndex:
    """Inverted index of benchmark items with the largest impact of each term, by block and overall."""

    def __init__(self, items: list[tuple[object, str, dict[str, float]]], threshold: float, overlap: float, longest: int, block_items: int = 8):
        """``items`` are (id, text, BM25 impact of each word), ``longest`` the words of the benchmark's longest item."""
        # Items of similar length share a block, which keeps its maxima close to its members' impacts.
        items = sorted(items, key=lambda item: len(item[1]))
        self.items = [(i, text) for i, text, _ in items]
        self.threshold, self.overlap, self.longest, self.block_items = threshold, overlap, longest, block_items
        self.terms = {word: n for n, word in enumerate(dict.fromkeys(w for *_, impacts in items for w in impacts))}
        self.vocabulary = frozenset(self.terms)
        scaled = [{self.terms[w]: impact / sum(impacts.values()) for w, impact in impacts.items()} for *_, impacts in items]
        # The terms of all items in a row, for scoring a run of items at once.
        self.item_starts = np.cumsum([0, *map(len, scaled)])
        self.item_terms = np.array([t for impacts in scaled for t in impacts], dtype=np.int64)
        self.item_impacts = np.array([i for impacts in scaled for i in impacts.values()])
        maxima: list[dict[int, float]] = [defaultdict(float) for _ in self.terms]
        for place, impacts in enumerate(scaled):
            for term, impact in impacts.items():
                block = place // block_items
                maxima[term][block] = max(maxima[term][block], impact)
        self.block_starts = np.cumsum([0, *map(len, maxima)])
        self.blocks = np.array([b for term in maxima for b in term], dtype=np.int64)
        self.block_maxima = np.array([i for term in maxima for i in term.values()])
        self.term_maxima = np.array([max(term.values()) for term in maxima])
        self.shingles = [shingles_of(bare_words(t)) for _, t in self.items]
        self.parts = [question_and_answer(t) for _, t in self.items]
        #: How many items have been scored so far.
        self.scored = 0

    def _open_blocks(self, terms: np.ndarray) -> np.ndarray:
        """Blocks in which the largest impacts of ``terms`` add up to the threshold."""
        low, lengths = self.block_starts[terms], self.block_starts[terms + 1] - self.block_starts[terms]
        ends = np.cumsum(lengths)
        at = np.arange(ends[-1]) + np.repeat(low - ends + lengths, lengths)
        return np.flatnonzero(np.bincount(self.blocks[at], self.block_maxima[at]) >= self.threshold)

    def retrieve(self, words: list[str]) -> list[tuple[int, float]]:
        """(place, score) of all items that the passage scores at least ``threshold`` for."""
        terms = np.array([self.terms[w] for w in self.vocabulary.intersection(words)], dtype=np.int64)
        if not len(terms) or self.term_maxima[terms].sum() < self.threshold:
            return []
        found, present = [], None
        for block in self._open_blocks(terms):
            if present is None:
                present = np.zeros(len(self.terms))
                present[terms] = 1
            first, last = block * self.block_items, min((block + 1) * self.block_items, len(self.items))
            low, high = self.item_starts[first], self.item_starts[last]
            impacts = self.item_impacts[low:high] * present[self.item_terms[low:high]]
            scores = np.add.reduceat(impacts, self.item_starts[first:last] - low)
            self.scored += len(scores)
            found += [(int(first + k), float(scores[k])) for k in np.flatnonzero(scores >= self.threshold)]
        return found

    def matches(self, text: str | None) -> list[tuple[object, int, float, float]]:
        """(item, first word of the passage, score, overlap) of all verified items, each at its best passage."""
        words = words_of(text)
        if not self.items or not self.retrieve(words):
            return []
        best: dict[int, tuple[float, int, float]] = {}
        for start in range(0, max(len(words) - self.longest, 1), self.longest):
            passage = words[start : start + 2 * self.longest]
            found = self.retrieve(passage)
            bare = bare_words(" ".join(passage)) if found else []
            shingles, present = shingles_of(bare), set(bare)
            for place, score in found:
                shared = len(self.shingles[place] & shingles) / len(self.shingles[place])
                both = all(2 * len(part & present) >= len(part) for part in self.parts[place])
                if both and shared >= self.overlap and (shared, -start) > (best.get(place, (0, 0))[:2]):
                    best[place] = (shared, -start, score)
        return sorted((self.items[p][0], -start, score, shared) for p, (shared, start, score) in best.items())


def weighted_items(items: DataFrame) -> DataFrame:
    """(id, text, length, impacts) of the distinct ``items`` (id, text) with words, weighted over all of them.

    ``impacts`` holds the BM25 impact of each of an item's words.
    """

    @F.arrow_udf("array<struct<word:string,n:int>>")
    def counted(texts: pa.Array) -> pa.Array:
        rows = [[{"word": w, "n": n} for w, n in Counter(words_of(t)).items()] if _WORD.search(t or "") else [] for t in texts.to_pylist()]
        return pa.array(rows, pa.list_(pa.struct([("word", pa.string()), ("n", pa.int32())])))

    k1, b = 1.2, 0.75
    words = written(items.distinct().withColumn("words", counted("text")).filter(F.size("words") > 0), "benchmark-words")
    length = F.aggregate("words", F.lit(0), lambda total, w: total + w["n"])
    count, mean = words.agg(F.count("*"), F.avg(length)).first()
    each = words.withColumn("length", length).select("id", "text", "length", F.explode("words").alias("w")).select("id", "text", "length", "w.*")
    held = each.groupBy("word").agg(F.count("*").alias("held_by"))
    idf = F.log(1 + (F.lit(count) - F.col("held_by") + 0.5) / (F.col("held_by") + 0.5))
    impact = idf * F.col("n") * (k1 + 1) / (F.col("n") + k1 * (1 - b + b * F.col("length") / F.lit(mean or 1.0)))
    return each.join(held, "word").groupBy("id", "text", "length").agg(F.collect_list(F.struct("word", impact.alias("impact"))).alias("impacts"))


def benchmark_indexes(benchmark: DataFrame, id_column: str, text_column: str, threshold: float, overlap: float) -> Iterator:
    """One broadcast index for each ``INDEX_ITEMS`` items or fewer, however many there are."""
    items = benchmark.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).filter("id is not null")
    weighted = written(weighted_items(items), "benchmark-items")
    count, longest = weighted.agg(F.count("*"), F.max("length")).first()
    passes = max(1, -(-count // INDEX_ITEMS) * 2 - 1)
    for n in range(passes):
        part = weighted.filter(F.pmod(F.xxhash64("text"), F.lit(passes)) == n)
        rows = [(r["id"], r["text"], {w["word"]: w["impact"] for w in r["impacts"]}) for r in part.collect()]
        yield benchmark.sparkSession.sparkContext.broadcast(BenchmarkIndex(rows, threshold, overlap, longest or 0))


def benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    threshold: float = 0.5,
    overlap: float = 0.8,
) -> DataFrame:
    """All pairs of a document and a benchmark item that one of its passages repeats.

    Returns the document's id, ``item_id``, ``first_word`` of the passage, its
    BM25 ``score`` (1: all words of the item) and ``overlap``, the share of the
    item's five-word shingles that it holds.  A clean document has no
    row.  ``benchmark`` holds ``item_column`` and ``text``.

    Null and blank texts match nothing, neither do items without an id.
    Repeated items count once; repeated documents each keep their rows.
    """
    narrow = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = f"array<struct<item_id:{benchmark.schema[item_column].dataType.simpleString()},first_word:int,score:double,overlap:double>>"
    found = None
    for index in benchmark_indexes(benchmark, item_column, "text", threshold, overlap):
        part = narrow.select("id", F.explode(_matches(index, kind)("text")).alias("match"))
        found = part if found is None else found.unionByName(part)
    return found.select(F.col("id").alias(id_column), "match.*")


def without_benchmark(
    documents: DataFrame, benchmark: DataFrame, text_column: str = "text", threshold: float = 0.5, overlap: float = 0.8
) -> DataFrame:
    """``documents`` without those that repeat an item of ``benchmark`` (item_id, text); all columns stay."""
    for index in benchmark_indexes(benchmark, "item_id", "text", threshold, overlap):
        matches = _matches(index, "array<struct<item_id:string,first_word:int,score:double,overlap:double>>", as_text=True)
        documents = documents.filter(F.size(matches(F.col(text_column))) == 0)
    return documents


def _matches(index, kind: str, as_text: bool = False):
    @F.arrow_udf(kind)
    def find(texts: pa.Array) -> pa.Array:
        rows = [index.value.matches(t.as_py()) for t in texts]
        ids = [m[0] for row in rows for m in row]
        item = pa.array(map(str, ids), pa.string()) if as_text else pa.array(ids, None if ids else pa.int64())
        values = [pa.array([m[k] for row in rows for m in row], t) for k, t in ((1, pa.int32()), (2, pa.float64()), (3, pa.float64()))]
        matches = pa.StructArray.from_arrays([item, *values], ["item_id", "first_word", "score", "overlap"])
        return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, rows)]), pa.int32()), matches)

    return find
