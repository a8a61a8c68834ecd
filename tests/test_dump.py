"""The plain-text dump: reading, writing, and both together."""

import datetime as dt
import os

from bolla.plans import queries
from bolla.sources import dump
from bolla.sources.tables import Store, read_table
from bolla.sources.versions import current_version

WARNINGS = "COPY depot.delivery_warning (id, message_text, message_genre, message_date, status) FROM stdin;"
#: Two dumps made up for the test, the second one with lines that can't be loaded.
LINES = [
    "-- a comment\twith a tab",
    "COPY depot.app_setting (id, name) FROM stdin;",
    "1\tsetting",
    r"\.",
    WARNINGS,
    "1\tback\\\\tab\\tline\\nend\\\\\\t \tGAP\t2024-01-02 03:04:05.06\tt",
    "2\t\\N\t\\\\N\t2024-01-02 03:04:05\tf",
    "2\t\\N\t\\\\N\t2024-01-02 03:04:05\tf",
    r"\.",
    "5\tafter the end\tGAP\t2024-01-02 03:04:05\tt",
    WARNINGS,
    "3\ttoo\tfew\tfields",
    "x\tno number\tGAP\t2024-01-02 03:04:05\tt",
    "4\tno time\tGAP\tyesterday\tt",
    "5\tno flag\tGAP\t2024-01-02 03:04:05\tyes",
    "6\tlast\tGAP\t2024-01-02 03:04:05\t\\N",
    r"\.",
]


def made_up_lines(spark):
    numbered = list(enumerate(LINES, start=1))
    return spark.createDataFrame(numbered[::-1], "line_number long, line string")


def test_data_lines_become_typed_rows(spark):
    for block in (2, 1000):
        rows = dump.dumped_rows(made_up_lines(spark), block).orderBy("line_number").collect()
        assert [(r.line_number, r.loaded) for r in rows] == [
            (6, True), (7, True), (8, True), (12, False), (13, False), (14, False), (15, False), (16, True)
        ]
        first, second = rows[:2]
        assert first.message_text == "back\\tab\tline\nend\\\t "
        assert (first.table_name, first.id, first.message_date) == ("delivery_warning", 1, dt.datetime(2024, 1, 2, 3, 4, 5, 60000))
        assert (first.status, first.vehicle, first.distance) == (True, None, None)
        assert (second.message_text, second.message_genre, second.status) == (None, "\\N", False)


def test_import_replaces_the_last_one(spark, tmp_path):
    folder = str(tmp_path)
    first, second = (dump.import_dump(spark, made_up_lines(spark), folder) for _ in range(2))
    assert first != second == current_version(spark, folder)
    assert read_table(spark, second, "delivery_warning").columns == ["id", "message_genre", "message_text", "message_date", "status"]
    assert read_table(spark, second, "delivery_warning").count() == 4
    assert read_table(spark, second, "delivery").count() == 0
    assert read_table(spark, second, "rejected_lines").count() == 4


def test_dumped_tables_come_back_unchanged(spark, sf001):
    lines = queries.backup_tables(spark, sf001)
    numbers = [r.line_number for r in lines.select("line_number").collect()]
    assert sorted(numbers) == list(range(1, len(numbers) + 1))
    rows = dump.dumped_rows(lines)
    assert rows.filter("not loaded").isEmpty()
    for name, schema in dump.DUMPED.items():
        stored = Store(spark, sf001).table(name).select(*schema.fieldNames())
        back = rows.filter(rows.table_name == name).select(*schema.fieldNames())
        assert back.exceptAll(stored).isEmpty() and stored.exceptAll(back).isEmpty()
        ids = [r.id for r in rows.filter(rows.table_name == name).orderBy("line_number").select("id").collect()]
        assert ids == sorted(ids)


def test_a_smaller_backup_is_dropped(spark, sf0001, tmp_path):
    tables = {name: Store(spark, sf0001).table(name) for name in dump.DUMPED}
    first = dump.back_up(spark, tables, str(tmp_path))
    again = dump.back_up(spark, tables, str(tmp_path))
    assert again != first
    smaller = {**tables, "delivery": tables["delivery"].limit(1)}
    assert dump.back_up(spark, smaller, str(tmp_path)) == again == current_version(spark, str(tmp_path))
    assert len([p for p in os.listdir(tmp_path) if p != "versions"]) == 2
    parts = sorted(p for p in os.listdir(again) if p.startswith("part-"))
    text = "".join(open(os.path.join(again, p), encoding="utf-8", newline="").read() for p in parts)
    expected = [r.line for r in dump.dump_lines(tables).orderBy("line_number").collect()]
    assert text.split("\n")[:-1] == expected
