"""Each stage of the corpus pipeline on odd rows: nulls, shared ids, clashing columns and empty tables."""

import os

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, kept string, component_id string"
PROSE = "The old mill by the river was sold last spring to a family of bakers, who {} before the first snow fell in the valley."


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    items = [(1, "How many sheep does the farmer count at night? He counts exactly forty two sheep before he sleeps.")]
    spark.createDataFrame(items, "item_id bigint, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def table(spark, rows):
    return spark.createDataFrame([(i, t, "en", "s", None if t is None else len(t), "x", "y") for i, t in rows], SCHEMA)


def ids(df):
    assert df.columns == [f.split()[0] for f in SCHEMA.split(", ")]
    return sorted((r.doc_id for r in df.collect()), key=lambda i: (i is None, i or 0))


def test_low_quality_goes(spark, folder):
    good = PROSE.format("repaired the wheel")
    rows = [(1, good), (2, None), (3, ""), (4, "too short"), (5, "again and again and again " * 30), (None, good), (6, PROSE.format("painted it"))]
    assert ids(pipeline.drop_low_quality(spark, table(spark, rows), folder)) == [1, 6, None]


def test_one_document_of_each_group_stays(spark, folder):
    good = PROSE.format("repaired the wheel")
    rows = [(4, good), (2, good), (9, good), (7, "Something else entirely, with other words and another end to it."), (None, good)]
    assert ids(pipeline.drop_near_duplicates(spark, table(spark, rows), folder)) == [2, 7, None]


def test_benchmark_leaks_go(spark, folder):
    leak = "As they say: how many sheep does the farmer count at night? He counts exactly forty two sheep before he sleeps. So it goes."
    rows = [(1, PROSE.format("left")), (2, leak), (3, None), (2, PROSE.format("stayed"))]
    assert ids(pipeline.drop_benchmark_leaks(spark, table(spark, rows), folder)) == [1, 2, 3]


def test_personal_data_is_masked(spark, folder):
    # Made-up addresses.
    found = pipeline.mask_personal_data(spark, table(spark, [(1, "write to a@b.example"), (2, None), (1, "nothing")]), folder)
    assert sorted((r.doc_id, r.text, r.n_chars) for r in found.collect() if r.text) == [(1, "nothing", 7), (1, "write to <EMAIL>", 16)]
    assert ids(found) == [1, 1, 2]


def test_stages_take_empty_tables(spark, folder):
    empty = table(spark, [])
    for _, stage in pipeline.STAGES[:-1]:
        assert ids(stage(spark, empty, folder)) == []


def test_documents_are_packed(spark, folder):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder of vocabularies")
    packed = pipeline.pack_documents(spark, table(spark, [(1, PROSE), (2, None), (3, "short")]), folder)
    assert {1, 3} <= {r.doc_id for r in packed.collect()}
