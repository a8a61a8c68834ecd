"""Invariants of one ingest over the whole inbox, on the sf0.01 tables and the odd-rows copy."""

import os

import pytest
from pyspark.sql import functions as F

from bolla.plans import queries
from bolla.sources.tables import Store

STORED = ("accepted", "repaired")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture(scope="module")
def outcomes(spark, folder):
    return queries.ingest_pages(spark, folder).withColumn("document_year", F.year("document_date"))


def test_every_page_has_one_outcome(spark, folder, outcomes):
    allowed = ["accepted", "repaired", "duplicate", "still_open", "discarded"]
    assert outcomes.filter(~F.col("outcome").isin(*allowed) | F.col("outcome").isNull()).count() == 0
    pages = Store(spark, folder).note_pages.filter(F.col("document_source").rlike(r"^\d{4}_\d{2}_DDT_\d{4}_\d{4}(_P\d{3})*\.pdf$"))
    distinct_pages = pages.select("document_source", "file_modified", "page_number", "page_text").distinct().count()
    assert outcomes.count() == distinct_pages


def test_stored_pages_have_free_keys(spark, folder, outcomes):
    stored = outcomes.filter(F.col("outcome").isin(*STORED))
    assert stored.groupBy("document_source", "page_number").count().filter("count > 1").count() == 0
    assert stored.groupBy("document_number", "document_genre", "document_year").count().filter("count > 1").count() == 0
    store = Store(spark, folder).delivery.withColumn("document_year", F.year("document_date"))
    assert stored.join(store, ["document_source", "page_number"], "left_semi").count() == 0
    assert stored.join(store, ["document_number", "document_genre", "document_year"], "left_semi").count() == 0


def test_every_duplicate_meets_an_earlier_or_stored_key(spark, folder, outcomes):
    store = Store(spark, folder).delivery.withColumn("document_year", F.year("document_date"))
    dups = outcomes.filter(F.col("outcome") == "duplicate")
    by_store = dups.join(store, ["document_source", "page_number"], "left_semi").unionByName(
        dups.join(store, ["document_number", "document_genre", "document_year"], "left_semi")
    ).select("document_source", "file_modified", "page_number").distinct()
    order = F.struct("document_source", "file_modified", "page_number")
    stored = outcomes.filter(F.col("outcome").isin(*STORED)).select(
        "document_source", "page_number", "document_number", "document_genre", "document_year",
        order.alias("_stored_order"),
    )
    d = dups.select("document_source", "file_modified", "page_number", "document_number", "document_genre",
                    "document_year", order.alias("_order"))
    by_page = d.join(stored.drop("document_number", "document_genre", "document_year"),
                     ["document_source", "page_number"]).filter(F.col("_stored_order") < F.col("_order"))
    by_number = d.join(stored.drop("document_source", "page_number"),
                       ["document_number", "document_genre", "document_year"]).filter(
        F.col("_stored_order") < F.col("_order"))
    explained = by_store.unionByName(by_page.select("document_source", "file_modified", "page_number")).unionByName(
        by_number.select("document_source", "file_modified", "page_number")).distinct()
    assert explained.count() == dups.count()


def test_ids_and_errors_follow_the_outcome(outcomes):
    assert outcomes.filter(F.col("outcome").isin(*STORED) & F.col("delivery_id").isNull()).count() == 0
    discarded = outcomes.filter(F.col("outcome") == "discarded")
    assert discarded.filter(F.col("errors").isNull() | F.col("new_discard_id").isNull()
                            | F.col("new_warning_id").isNull()).count() == 0
    assert outcomes.filter((F.col("outcome") == "still_open") & F.col("discard_id").isNull()).count() == 0
    assert outcomes.filter((F.col("outcome") == "repaired") & F.col("discard_id").isNull()).count() == 0
    ids = outcomes.filter(F.col("delivery_id").isNotNull())
    assert ids.select("delivery_id").distinct().count() == ids.count()
