"""Physical plans: no nested-loop joins, and filters and columns reach the Parquet scan."""

import contextlib
import io

import pytest

from bolla.plans import queries, reference_sql_names


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


#: Jobs that score similarity in Python; every other job stays in the JVM.
SIMILARITY_JOBS = {"fuzzy_match_vehicles", "fuzzy_match_drivers", "resolve_vehicle", "resolve_driver"}
PYTHON_NODES = ("MapInPandas", "ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "PythonUDF")


@pytest.mark.parametrize("name", reference_sql_names())
def test_no_nested_loop_join(spark, sf0001, name):
    text = plan_text(getattr(queries, name)(spark, sf0001))
    assert "NestedLoopJoin" not in text
    assert "CartesianProduct" not in text
    if name not in SIMILARITY_JOBS:
        assert not [node for node in PYTHON_NODES if node in text]


def test_monthly_overview_prunes_and_pushes_down(spark, sf0001):
    text = plan_text(queries.monthly_overview(spark, sf0001))
    assert "PushedFilters: [IsNotNull(delivery_date), GreaterThanOrEqual(delivery_date" in text
    scan = [line for line in text.splitlines() if "ReadSchema" in line]
    assert scan and "recording_date" not in scan[0] and "vehicle_driver" not in scan[0]


def test_run_counts_has_one_run_row(spark, sf0001):
    rows = queries.run_counts(spark, sf0001).collect()
    run = [r for r in rows if r.level == "run"]
    assert len(run) == 1
    assert run[0].pages == sum(r.pages for r in rows if r.level == "file")
    assert run[0].new_gaps >= 0


def test_new_file_drops_are_found_without_shuffling_text(spark, sf0001):
    from bolla.plans import daily
    from bolla.sources.tables import Store

    pages = Store(spark, sf0001).note_pages
    text = plan_text(daily.unprocessed_pages(pages, daily.load_state(spark, sf0001)))
    assert "BroadcastHashJoin" in text
    assert "SortMergeJoin" not in text and "ShuffledHashJoin" not in text


def test_hot_keys_meet_broadcast_sides(spark, sf0001):
    """Joins of page rows on city, origin or plate broadcast the small side.

    One city carries a third of the made-up page rows; no sort-merge join
    may gather it in one task.
    """
    from pyspark.sql import functions as F

    from bolla.operators import geo, ingest
    from bolla.operators.resolve import resolve_vehicle
    from bolla.operators.roster import depot_coords, load_roster
    from bolla.sources.tables import Store

    s = Store(spark, sf0001)
    rows = spark.range(3000).select(
        F.when(F.col("id") % 3 == 0, F.lit("HOT CITY")).otherwise(F.concat(F.lit("C"), F.col("id") % 97)).alias(
            "delivery_city"
        ),
        F.lit(None).cast("decimal(7,2)").alias("distance"),
        F.when(F.col("id") % 3 == 0, F.lit("AB123CD")).otherwise(F.lit("ZZ999ZZ")).alias("raw_vehicle"),
        F.concat(F.lit("2024_01_DDT_0001_0001"), F.when(F.col("id") % 50 == 0, F.lit("_P001")), F.lit(".pdf")).alias(
            "document_source"
        ),
        F.lit(1).alias("page_number"),
        F.when(F.col("id") % 7 == 0, F.lit(1)).otherwise(F.lit(0)).alias("n_errors"),
    )
    from bolla.schemas import BUSINESS_SCHEMA

    pages = rows.withColumns(
        {f.name: F.lit(None).cast(f.dataType) for f in BUSINESS_SCHEMA.fields if f.name not in rows.columns}
    )
    for df in (
        geo.with_distance(rows, geo.distance_summary(s.delivery), depot_coords(s.depot_config), s.gazetteer, s.routes),
        ingest.replay_corrections(pages, s.delivery_discard),
        resolve_vehicle(rows, load_roster(s.depot_config)),
    ):
        text = plan_text(df)
        assert "SortMergeJoin" not in text
        assert "BroadcastHashJoin" in text
