"""Dropping rows by key, with few and with many keys."""

import pytest

from bolla.llm.storage import without

SCHEMA = "doc_id bigint, text string"


@pytest.mark.parametrize("options", [{}, {"max_rows": 0}, {"max_rows": 0, "bitmap_rows": 1}])
def test_only_dropped_keys_go(spark, options):
    # With one row of the bitmap, some of the kept keys share a place with a dropped one.
    ids = [*range(30_000), 3, 4, None, None]
    rows = spark.createDataFrame([(i, f"text {i}") for i in ids], SCHEMA)
    dropped = spark.createDataFrame([(i,) for i in [*range(0, 30_000, 3), 3, None, 99_999]], "doc_id bigint")
    found = without(rows, dropped, "doc_id", **options)
    assert found.columns == ["doc_id", "text"]
    kept = sorted(tuple(r) for r in found.collect() if r.doc_id is not None)
    assert kept == sorted((i, f"text {i}") for i in ids if i is not None and i % 3)
    assert found.filter("doc_id is null").count() == 2


def test_texts_are_not_shuffled(spark, tmp_path):
    spark.range(1000).selectExpr("id as doc_id", "repeat('a', 100) as text").write.parquet(f"{tmp_path}/documents")
    rows = spark.read.parquet(f"{tmp_path}/documents")
    found = without(rows, rows.filter("doc_id % 2 = 0").select("doc_id"), "doc_id", max_rows=0)
    assert "hashpartitioning" not in found._jdf.queryExecution().executedPlan().toString()
    assert found.count() == 500


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    some = spark.createDataFrame([(1, "a")], SCHEMA)
    assert without(empty, some.select("doc_id"), "doc_id", max_rows=0).collect() == []
    assert without(some, empty.select("doc_id"), "doc_id").count() == 1
