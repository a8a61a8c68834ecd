"""The operators of this subpackage applied to whole stored tables.

Every function takes a session and the folder that holds the tables, and
returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bolla.llm.decontamination import benchmark_matches
from bolla.llm.length_buckets import pack_by_length, token_counts
from bolla.llm.main_text import extract_main_text
from bolla.llm.mixing import mix_sources
from bolla.llm.personal_data import BASE_KINDS, KINDS, personal_data
from bolla.llm.quality import quality
from bolla.llm.repeats import remove_repeats
from bolla.llm.sharding import shard_by_size
from bolla.llm.simhash import near_duplicates
from bolla.llm.storage import shared_folder, written
from bolla.llm.tokens import vocabulary_path
from bolla.llm.training_order import read_training_order, write_training_order
from bolla.llm.warc import read_archives, resolve_revisits, write_archives
from bolla.llm.whitening import whiten


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page, and its length."""
    return extract_main_text(_table(spark, folder, "pages"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every web page as a record of freshly written archives, repeated payloads as revisits."""
    records = _table(spark, folder, "pages").select(
        F.col("page_id").alias("record_id"), "url", F.col("html").cast("binary").alias("payload")
    )
    path = shared_folder(spark, "archives")
    write_archives(resolve_revisits(records), path, written_at="2024-01-01T00:00:00Z")
    return read_archives(spark, path).select(
        F.col("record_id").cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of every document, and whether the quality rules keep it."""
    found = quality(_table(spark, folder, "documents"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return found.select("doc_id", *counts, "base_failed", "kept")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """How much personal data every document holds, and where: kind:start:end, comma-joined."""
    found = personal_data(_table(spark, folder, "documents"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds):
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS]
    base_digest = F.sha2(listed(of(*BASE_KINDS)).cast("binary"), 256).alias("base_sha256")
    return found.select("doc_id", *counts, base_digest, listed(F.col("spans")).alias("spans"))


def document_training_order(spark: SparkSession, folder: str) -> DataFrame:
    """The slot of every token sequence in binary shards written in random order."""
    path = shared_folder(spark, "training-order")
    write_training_order(_table(spark, folder, "documents"), path, vocabulary_path(), seed=42)
    return read_training_order(spark, path).drop("tokens")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group of near duplicates it belongs to."""
    return near_duplicates(_table(spark, folder, "documents"))


def document_benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that repeat an item of the benchmark, with the items."""
    return benchmark_matches(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """A shard of nearly equal bytes for every document, and its slot there."""
    placed = shard_by_size(_table(spark, folder, "documents"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def document_batches(spark: SparkSession, folder: str) -> DataFrame:
    """A length bucket and batch for every token sequence of the documents."""
    return pack_by_length(written(token_counts(_table(spark, folder, "documents"), "doc_id", "text", vocabulary_path()), "lengths"))


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the long passages that occur elsewhere too."""
    return remove_repeats(_table(spark, folder, "documents")).drop("kept")


def embedding_components(spark: SparkSession, folder: str) -> DataFrame:
    """The first four whitened components of every embedding."""
    return whiten(_table(spark, folder, "embeddings")).withColumn("deviation", F.col("deviation").cast("long"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of the sources by weight takes."""
    return mix_sources(_table(spark, folder, "documents")).drop("repeats")
