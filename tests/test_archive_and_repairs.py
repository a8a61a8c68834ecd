"""Moves to the archive and repaired names, as later runs see them."""

import datetime as dt

from pyspark.sql import functions as F

from bolla.operators.repairs import repair_flagged_names
from bolla.plans import changes, daily, parameters, run_log
from bolla.schemas import DELIVERY_COLUMNS, DELIVERY_SCHEMA, WARNING_SCHEMA

NOW = dt.datetime(2025, 1, 1)


def test_archive_loses_and_repeats_nothing(spark, sf0001, tmp_path):
    log = str(tmp_path / "log")
    before = daily.load_state(spark, sf0001)
    year = parameters.latest_year(before.delivery)
    changes.record_archive(spark, sf0001, log, year, NOW)
    changes.record_archive(spark, sf0001, log, year, NOW)
    assert run_log.commits(spark, log).count() == 1
    after = daily.load_state(spark, sf0001, log)
    assert after.history.count() > before.history.count()
    values = [c for c in DELIVERY_COLUMNS if c != "id"]
    was = before.delivery.unionByName(before.history).select(*values)
    now = after.delivery.unionByName(after.history).select(*values)
    assert was.exceptAll(now).isEmpty() and now.exceptAll(was).isEmpty()
    assert after.history.groupBy("id").count().filter("count > 1").isEmpty()


def delivery_row(id, page, vehicle, driver):
    day = dt.date(2024, 1, 1)
    return (id, id, "AA", day, "C", "X", 1, day, vehicle, driver, None, "a.pdf", page, NOW)


def test_flagged_names_follow_the_roster(spark):
    roster = spark.createDataFrame(
        [(0, "AB123CD", "ROSSI"), (1, "XY999ZZ", None), (2, "XY999ZZ", "VERDI")], "position int, vehicle string, driver string"
    )
    delivery = spark.createDataFrame(
        [
            delivery_row(1, 1, "AB123CX", None),
            delivery_row(2, 2, "0000000", "BIANCHI"),
            delivery_row(3, 3, "XY999ZZ", None),
            delivery_row(4, 4, "AB123CX", None),
        ],
        DELIVERY_SCHEMA,
    )
    text = "Had similarity crash for {} on page {} of doc a.pdf"
    flags = [("vehicle AB123CX", 1), ("driver None", 1), ("vehicle 0000000", 2), ("driver X", 2), ("driver None", 3), ("driver None", 9)]
    warnings = spark.createDataFrame(
        [(n, "WARNING", text.format(*flag), NOW, True) for n, flag in enumerate(flags)] + [(9, "WARNING", text.format("driver None", 4), NOW, False)],
        WARNING_SCHEMA,
    )
    got = {(r.id, r.delivery_id, r.field, r.old_value, r.new_value, r.settled) for r in repair_flagged_names(warnings, delivery, roster).collect()}
    assert got == {
        (0, 1, "vehicle", "AB123CX", "AB123CD", True),
        (1, 1, "driver", None, "ROSSI", True),
        (2, 2, "vehicle", "0000000", "0000000", False),
        (3, 2, "driver", "BIANCHI", "BIANCHI", False),
        (4, 3, "driver", None, None, False),
    }


def test_repaired_names_are_stored_and_their_flags_closed(spark, sf0001, tmp_path):
    log = str(tmp_path / "log")
    before = daily.load_state(spark, sf0001)
    changes.record_name_repairs(spark, sf0001, log, NOW)
    after = daily.load_state(spark, sf0001, log)
    roster = daily.load_roster(daily.Store(spark, sf0001).depot_config)
    repaired = repair_flagged_names(before.warnings, before.delivery, roster)
    settled = repaired.groupBy("id").agg(F.bool_and("settled").alias("all")).filter("all").select("id")
    assert after.warnings.join(settled, "id").filter("status").isEmpty()
    expected = {(r.delivery_id, r.field): r.new_value for r in repaired.collect()}
    names = {r.id: {"vehicle": r.vehicle, "driver": r.vehicle_driver} for r in after.delivery.collect()}
    assert expected and all(names[id][field] == value for (id, field), value in expected.items())
    assert after.delivery.count() == before.delivery.count()
    committed = run_log.commits(spark, log).count()
    changes.record_name_repairs(spark, sf0001, log, NOW)
    assert run_log.commits(spark, log).count() == committed
