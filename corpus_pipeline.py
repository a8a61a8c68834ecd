"""From raw documents to training batches, in five stages.

Each stage is a function of (session, documents, folder of tables).  ``run``
writes what a stage returns and hands it to the next one.  All but the last
return documents with the columns they came with.

Ids tell documents apart: rows that share an id share its fate, and rows
without an id are never dropped by the quality rules or as near duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bolla.llm.decontamination import without_benchmark
from bolla.llm.length_buckets import pack_by_length, token_counts
from bolla.llm.personal_data import masked
from bolla.llm.quality import quality
from bolla.llm.simhash import near_duplicates
from bolla.llm.storage import without, written
from bolla.llm.tokens import vocabulary_path


def drop_low_quality(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return without(documents, quality(documents).filter("not kept").select("doc_id"), "doc_id")


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates: that with the smallest id."""
    copies = near_duplicates(documents, shingle_words=3, radius=3).filter("doc_id != component_id").select("doc_id")
    kept = without(documents, copies, "doc_id")
    repeated = written(documents.filter("doc_id is not null").groupBy("doc_id").count().filter("count > 1").select("doc_id"), "repeated")
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return without(kept, repeated, "doc_id").unionByName(once)


def drop_benchmark_leaks(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents that repeat no item of the benchmark."""
    return without_benchmark(documents, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mask_personal_data(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return documents.withColumn("text", masked(F.col("text"))).withColumn("n_chars", F.char_length("text").cast("long"))


def pack_documents(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """A length bucket and batch for every token sequence of the documents."""
    return pack_by_length(written(token_counts(documents, "doc_id", "text", vocabulary_path()), "lengths"))


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("packing", pack_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``folder``; the result is the batches of the last one."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        documents = written(stage(spark, documents, folder), name.replace(" ", "-"))
    return documents
