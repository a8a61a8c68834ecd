"""Rules that span several rows of a stored table."""

import contextlib
import datetime as dt
import io

from bolla.operators.quality import check_constraints
from bolla.schemas import DELIVERY_SCHEMA, DISCARD_SCHEMA, WARNING_SCHEMA


def rows(spark, schema, *values):
    """Rows with the given values; what a rule doesn't need here is valid."""
    day, moment = dt.date(2024, 3, 5), dt.datetime(2024, 3, 6)
    valid = {
        "document_genre": "AA", "document_date": day, "company_name": "ALFA", "delivery_city": "FORLI", "quantity": 5, "delivery_date": day,
        "vehicle": "AB123CD", "recording_date": moment, "id_warning_message": 1, "status": True,
    }
    return spark.createDataFrame([tuple({**valid, **v}.get(name) for name in schema.names) for v in values], schema)


def test_unique_rules_compare_only_rows_whose_key_may_repeat(spark):
    live = rows(
        spark, DELIVERY_SCHEMA,
        {"id": 1, "document_number": 7, "document_source": "a.pdf", "page_number": 1},
        {"id": 2, "document_number": 7, "document_source": "a.pdf", "page_number": 2},
        {"id": 3, "document_number": 8, "document_source": "a.pdf", "page_number": 2},
        {"id": 4, "document_number": 9, "document_source": "b.pdf", "page_number": 1},
    )
    # The archive has a key of the live table, which is no repeat.
    archived = rows(spark, DELIVERY_SCHEMA, {"id": 1, "document_number": 7, "document_source": "a.pdf", "page_number": 1})
    rejected = rows(
        spark, DISCARD_SCHEMA,
        *[{"id": i, "document_source": "c.pdf", "page_number": 4} for i in (1, 2, 3)],
        {"id": 4, "document_source": "d.pdf", "page_number": 4},
    )
    warnings = spark.createDataFrame([(1, "DISCARD", "text", dt.datetime(2024, 3, 6), True)], WARNING_SCHEMA)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        broken = check_constraints(live, archived, rejected, warnings)
        plan = io.StringIO()
        with contextlib.redirect_stdout(plan):
            broken.explain()
        found = {tuple(r) for r in broken.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert found == {
        *[("delivery", i, "unique:number_genre_date") for i in (1, 2)],
        *[("delivery", i, "unique:source_page") for i in (2, 3)],
        *[("delivery_discard", i, "unique:source_page") for i in (1, 2, 3)],
    }
    # Rows are filtered by a broadcast set before any is shuffled by its key.
    assert plan.getvalue().count("LeftSemi, BuildRight") >= 5
