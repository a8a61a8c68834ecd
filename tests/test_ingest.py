"""Page ingest on handmade pages, and its duplicate rules against a sequential model.

All page texts, names, plates and places below are made up for the tests.
"""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from bolla.operators import extract, ingest
from bolla.plans import daily
from bolla.schemas import DELIVERY_SCHEMA, DISCARD_SCHEMA, PAGE_SCHEMA, WARNING_SCHEMA

AS_OF = dt.datetime(2025, 2, 1)
T0 = dt.datetime(2025, 1, 10, 9, 0)
T1 = dt.datetime(2025, 1, 20, 9, 0)


def note(number="12", genre="AA", date="05/01/2025", company="ROSSI S.R.L.", city="FORLÌ", qty="1.200",
         plate="AB123CD", driver="MARIO", eol="\r\n", header=True):
    """A made-up delivery note page in the right-hand layout."""
    lines = ["DITTA ESEMPIO - Documento di trasporto"]
    if header:
        lines.append(f"Num. D.D.T. {number}/{genre} Data D.D.T. {date} Pag 1")
    lines += ["Luogo di consegna", company, "Via Roma 1", f"47121 {city} (FC)", "Telefono",
              "Quantità Prezzo", f"Gasolio L {qty},000 1,500", "Peso soggetto accisa", plate]
    if driver is not None:
        lines.append(driver)
    lines += ["Targa automezzo", "Firma del conducente"]
    return eol.join(lines) + eol


ROSTER = [("AB123CD", "MARIO"), ("XY987ZW", "LUCA"), (None, "PIETRO")]


@pytest.fixture(scope="module")
def settings(spark):
    depot = spark.createDataFrame([(12.0, 44.0)], "depot_lon double, depot_lat double")
    roster = spark.createDataFrame(
        [(i, v, d) for i, (v, d) in enumerate(ROSTER)], "position int, vehicle string, driver string"
    )
    gazetteer = spark.createDataFrame(
        [("Forlì", "IT", 1, 12.04, 44.22), ("Cesena", "IT", 1, 12.24, 44.14)],
        "address string, country string, rank int, lon double, lat double",
    )
    routes = spark.createDataFrame(
        [(12.0, 44.0, 12.04, 44.22, 25_130.0), (12.0, 44.0, 12.24, 44.14, 40_004.9)],
        "from_lon double, from_lat double, to_lon double, to_lat double, metres double",
    )
    return daily.Settings(roster=roster, depot=depot, gazetteer=gazetteer, routes=routes)


def stored_row(id_, number, genre, date, source, page, city="FORLÌ", distance=None):
    return (id_, number, genre, date, "ROSSI S.R.L.", city, 100, date, "AB123CD", "MARIO", distance, source, page,
            dt.datetime(2025, 1, 2))


@pytest.fixture(scope="module")
def run(spark, settings):
    d = dt.date
    pages = [
        # source, page, text, modified
        ("2025_01_DDT_0001_0001.pdf", 1, note(number="20"), T0),  # accepted
        ("2025_01_DDT_0001_0001.pdf", 1, note(number="20"), T0),  # identical repeated row
        ("2025_01_DDT_0001_0001.pdf", 2, note(number="21", genre="bb", eol="\n"), T0),  # LF, lower-case genre
        ("2025_01_DDT_0001_0001.pdf", 3, note(number="10"), T0),  # number already stored this year
        ("2025_01_DDT_0001_0001.pdf", 10, note(header=False), T0),  # no header: discarded
        ("2025_01_DDT_0001_0001.pdf", 5, note(number="22", date="31/02/2025"), T0),  # impossible date
        ("2025_01_DDT_0001_0001.pdf", 6, note(number="23", qty="0"), T0),  # quantity 0: rule broken
        ("2025_01_DDT_0001_0001.pdf", 7, note(number="24", plate="AB128CD", driver="MARO"), T0),  # repaired names
        ("2025_01_DDT_0001_0001.pdf", 8, note(number="25", plate="QQ111QQ", driver="NOBODY Z"), T0),  # off roster
        ("2025_01_DDT_0001_0001.pdf", 9, note(number="20", genre="AA"), T0),  # same key as page 1: later loses
        ("2025_01_DDT_0001_0002.pdf", 1, note(number="26", city="CESENA"), T0),  # stored file+page
        ("2025_01_DDT_0001_0001.pdf", 1, note(number="20"), T1),  # file dropped again later
        ("2025_01_DDT_0001_0001_P004.pdf", 1, note(header=False), T1),  # replay of a complete quarantine row
        ("2025_01_DDT_0001_0003_P002.pdf", 1, note(header=False), T1),  # replay of an incomplete row
        ("2025_01_DDT_0001_0003_P003.pdf", 1, note(number="30"), T1),  # clean rescan: plain page
        ("scansione 12.pdf", 1, note(number="40"), T0),  # not an inbox name
    ]
    pages_df = spark.createDataFrame(pages, PAGE_SCHEMA)
    delivery = spark.createDataFrame(
        [
            stored_row(1, 10, "AA", d(2025, 1, 2), "2024_12_DDT_0001_0001.pdf", 1, distance=None),
            stored_row(2, 8, "AA", d(2025, 1, 2), "2025_01_DDT_0001_0002.pdf", 1, city="CESENA", distance=Decimal("40.00")),
            stored_row(3, 5, "AA", d(2025, 1, 2), "2024_12_DDT_0001_0001.pdf", 2, city="FORLÌ", distance=Decimal("25.13")),
        ],
        DELIVERY_SCHEMA,
    )
    history = spark.createDataFrame([], DELIVERY_SCHEMA)
    warnings_df = spark.createDataFrame(
        [
            (100, "DISCARD", "Page 4 of doc 2025_01_DDT_0001_0001.pdf discarded for error on PATTERN_DOC_NUMBER "
             "[number: None, genre: None, date: None]", dt.datetime(2025, 1, 3), True),
            (101, "DISCARD", "Page 2 of doc 2025_01_DDT_0001_0003.pdf discarded for error on PATTERN_CITY "
             "[number: 9, genre: AA, date: 2025-01-03]", dt.datetime(2025, 1, 3), True),
            (102, "GAP", "Found gap for doc number 21 of year 2025", dt.datetime(2025, 1, 3), True),
            (103, "GAP", "Found gap for doc number 22 of year 2025", dt.datetime(2025, 1, 3), True),
        ],
        WARNING_SCHEMA,
    )
    discards = spark.createDataFrame(
        [
            (200, 100, 27, "AA", d(2025, 1, 6), "BIANCHI SPA", "CESENA", 500, d(2025, 1, 6), "XY987ZW", "LUCA",
             Decimal("40.00"), "2025_01_DDT_0001_0001.pdf", 4, dt.datetime(2025, 1, 3), True),
            (201, 101, 9, "AA", d(2025, 1, 3), None, None, 300, d(2025, 1, 3), "AB123CD", "MARIO", None,
             "2025_01_DDT_0001_0003.pdf", 2, dt.datetime(2025, 1, 3), True),
        ],
        DISCARD_SCHEMA,
    )
    state = daily.State(delivery=delivery, history=history, discards=discards, warnings=warnings_df)
    return daily.run_batch(pages_df, state, settings, AS_OF, "b-test")


def outcome_of(run, source, page, modified=T0):
    rows = run.outcomes.filter(
        (F.col("document_source") == source) & (F.col("page_number") == page) & (F.col("file_modified") == modified)
    ).collect()
    assert len(rows) == 1, rows
    return rows[0]


def test_invalid_names_and_repeated_rows_are_not_pages(run):
    names = {r.document_source for r in run.outcomes.select("document_source").collect()}
    assert "scansione 12.pdf" not in names
    assert run.outcomes.count() == 14


def test_plain_pages(run):
    r = outcome_of(run, "2025_01_DDT_0001_0001.pdf", 1)
    assert (r.outcome, r.document_number, r.document_genre, r.quantity) == ("accepted", 20, "AA", 1200)
    assert r.delivery_city == "FORLÌ" and r.vehicle == "AB123CD" and r.vehicle_driver == "MARIO"
    r = outcome_of(run, "2025_01_DDT_0001_0001.pdf", 2)
    assert (r.outcome, r.document_genre) == ("accepted", "BB")


def test_distance_comes_from_cache_or_route(run):
    # FORLÌ has one stored value (NULL for row 1 and 25.13 for row 3: two values) -> routed.
    assert float(outcome_of(run, "2025_01_DDT_0001_0001.pdf", 1).distance) == pytest.approx(25.13)


def test_rejections(run):
    assert outcome_of(run, "2025_01_DDT_0001_0001.pdf", 3).outcome == "duplicate"
    r = outcome_of(run, "2025_01_DDT_0001_0001.pdf", 10)
    assert (r.outcome, r.errors) == ("discarded", "PATTERN_DOC_NUMBER")
    r = outcome_of(run, "2025_01_DDT_0001_0001.pdf", 5)
    assert (r.outcome, r.errors) == ("discarded", "PATTERN_DOC_NUMBER")
    r = outcome_of(run, "2025_01_DDT_0001_0001.pdf", 6)
    assert (r.outcome, r.errors, r.quantity) == ("discarded", "INSERT_DELIVERY", 0)
    assert outcome_of(run, "2025_01_DDT_0001_0001.pdf", 9).outcome == "duplicate"
    assert outcome_of(run, "2025_01_DDT_0001_0002.pdf", 1).outcome == "duplicate"
    assert outcome_of(run, "2025_01_DDT_0001_0001.pdf", 1, T1).outcome == "duplicate"


def test_name_repair_and_warnings(run):
    r = outcome_of(run, "2025_01_DDT_0001_0001.pdf", 7)
    assert (r.outcome, r.vehicle, r.vehicle_driver) == ("accepted", "AB123CD", "MARIO")
    r = outcome_of(run, "2025_01_DDT_0001_0001.pdf", 8)
    assert (r.vehicle, r.vehicle_driver, r.vehicle_unmatched, r.driver_unmatched) == ("QQ111QQ", None, True, True)
    texts = {w.message_text for w in run.warnings.filter("message_genre = 'WARNING'").collect()}
    assert texts == {
        "Had similarity crash for vehicle QQ111QQ on page 8 of doc 2025_01_DDT_0001_0001.pdf",
        "Had similarity crash for driver None on page 8 of doc 2025_01_DDT_0001_0001.pdf",
    }


def test_every_flag_raises_one_warning(run):
    flags = run.outcomes.select(
        F.sum(F.col("vehicle_unmatched").cast("int") + F.col("driver_unmatched").cast("int"))
    ).first()[0]
    assert run.warnings.filter("message_genre = 'WARNING'").count() == flags


def test_discard_texts(run):
    texts = {w.message_text for w in run.warnings.filter("message_genre = 'DISCARD'").collect()}
    assert "Page 6 of doc 2025_01_DDT_0001_0001.pdf discarded for error on INSERT_DELIVERY " \
           "[number: 23, genre: AA, date: 2025-01-05]" in texts
    assert "Page 5 of doc 2025_01_DDT_0001_0001.pdf discarded for error on PATTERN_DOC_NUMBER " \
           "[number: None, genre: None, date: None]" in texts
    assert run.discards.count() == 3 == len(texts)


def test_replays(run):
    r = outcome_of(run, "2025_01_DDT_0001_0001_P004.pdf", 1, T1)
    assert (r.outcome, r.document_number, r.company_name, r.vehicle_driver) == ("repaired", 27, "BIANCHI SPA", "LUCA")
    assert float(r.distance) == pytest.approx(40.0)  # its own, completed distance
    r = outcome_of(run, "2025_01_DDT_0001_0003_P002.pdf", 1, T1)
    assert (r.outcome, r.errors) == ("still_open", "PATTERN_DOC_NUMBER")
    assert outcome_of(run, "2025_01_DDT_0001_0003_P003.pdf", 1, T1).outcome == "accepted"


def test_closures_and_status_events(run):
    events = {(e.id, e.kind, e.status) for e in run.status_events.collect()}
    # Warning 100 closes with its repaired page, and discard 200 follows it;
    # gap 21 is filled by page 2; gap 22 only by a page with an impossible date.
    assert events == {(100, "warning", False), (102, "warning", False), (200, "discard", False)}


def test_quarantine_names(run):
    names = {(r.quarantine_source, r.outcome) for r in run.quarantine.collect()}
    assert ("2025_01_DDT_0001_0001_P010.pdf", "discarded") in names
    assert ("2025_01_DDT_0001_0003_P002_P001.pdf", "still_open") in names
    assert len(names) == run.outcomes.filter(F.col("outcome").isin(*ingest.SET_ASIDE)).count()


def test_new_gaps(run):
    gaps = {(g.document_year, g.document_number) for g in run.new_gaps.collect()}
    # 2025 numbers present after the run: 5, 8, 10, 20, 21, 24, 25, 27, 30.  Gap 22 is still warned.
    expected = {(2025, n) for n in range(5, 31)} - {(2025, n) for n in (5, 8, 10, 20, 21, 24, 25, 27, 30)}
    expected -= {(2025, 22), (2025, 23), (2025, 9)}  # 22 warned; 23 and 9 named by open discards
    assert gaps == expected


# -- duplicate rules: set-based plan against a sequential model -----------------------


def sequential(pages, stored_pages, stored_numbers):
    """Pages in processing order; the first with a free key is accepted, unless it breaks a rule."""
    seen_pages, seen_numbers, result = set(stored_pages), set(stored_numbers), {}
    for p in sorted(pages, key=lambda p: (p["document_source"], p["file_modified"], p["page_number"], p["text_hash"])):
        key_page = (p["document_source"], p["page_number"])
        key_number = (p["document_number"], p["document_genre"], p["document_date"].year)
        dup = key_page in seen_pages or key_number in seen_numbers
        if not dup and p["rules_ok"]:
            seen_pages.add(key_page)
            seen_numbers.add(key_number)
        result[(p["document_source"], p["file_modified"], p["page_number"], p["text_hash"])] = dup
    return result


@pytest.mark.parametrize("seed", range(6))
def test_duplicate_rules_match_sequential_model(spark, seed):
    rnd = random.Random(seed)
    sources = [f"2025_01_DDT_0001_000{i}.pdf" for i in range(3)]
    pages = []
    for i in range(40):
        pages.append(
            {
                "document_source": rnd.choice(sources),
                "file_modified": rnd.choice([T0, T0, T1]),
                "page_number": rnd.randint(1, 6),
                "text_hash": i,
                "document_number": rnd.randint(1, 12),
                "document_genre": rnd.choice(["AA", "BB"]),
                "document_date": dt.date(rnd.choice([2024, 2025]), 1, 1),
                "rules_ok": rnd.random() < 0.7,
            }
        )
    # One drop holds each page once, as a file cannot repeat a page.
    uniq = {}
    for p in pages:
        uniq.setdefault((p["document_source"], p["file_modified"], p["page_number"]), p)
    pages = list(uniq.values())
    stored = [(sources[0], 2, 3, "AA", dt.date(2025, 1, 1))]
    expected = sequential(pages, {(s, pg) for s, pg, *_ in stored}, {(n, g, d.year) for *_, n, g, d in stored})
    batch = spark.createDataFrame(
        pages,
        "document_source string, file_modified timestamp_ntz, page_number int, text_hash long, "
        "document_number int, document_genre string, document_date date, rules_ok boolean",
    )
    store = spark.createDataFrame(stored, "document_source string, page_number int, document_number int, "
                                          "document_genre string, document_date date")
    documents = store.withColumn("document_year", F.year("document_date"))
    flagged = ingest.stored_duplicates(batch, store, documents, F.lit(True))
    got = ingest.batch_duplicates(flagged, ~F.col("stored_duplicate"), ~F.col("stored_duplicate") & F.col("rules_ok"))
    result = {
        (r.document_source, r.file_modified, r.page_number, r.text_hash): r.stored_duplicate or r.batch_duplicate
        for r in got.collect()
    }
    assert result == expected


def test_long_chains_take_few_rounds(spark, monkeypatch):
    # Each page shares its number with the page before it and its place in the file with the next one.
    length, rounds, plain = 1000, [], ingest.materialize
    rows = [(f"f{(i + 1) // 2:05}.pdf", T0 + dt.timedelta(seconds=i), 1, i, i // 2, "AA", dt.date(2025, 1, 1)) for i in range(length)]
    schema = "document_source string, file_modified timestamp_ntz, page_number int, text_hash long, document_number int, document_genre string, document_date date"
    batch = spark.createDataFrame(rows, schema)
    monkeypatch.setattr(ingest, "materialize", lambda df: rounds.append(1) or plain(df))
    got = {r.text_hash: r.batch_duplicate for r in ingest.batch_duplicates(batch, F.lit(True), F.lit(True)).collect()}
    pages = [{**dict(zip([f.split()[0] for f in schema.split(", ")], row, strict=True)), "rules_ok": True} for row in rows]
    assert got == {key[3]: duplicate for key, duplicate in sequential(pages, [], []).items()}
    assert len(rounds) <= 4


def test_only_pages_that_share_a_key_are_ordered(spark):
    date = dt.date(2025, 1, 1)
    rows = [(f"f{i:03}.pdf", T0, 1, i, i, "AA", date) for i in range(50)]
    # The same number as page 3, and the same place in the file as page 7.
    rows += [("f900.pdf", T0, 1, 100, 3, "AA", date), ("f007.pdf", T1, 1, 101, 901, "AA", date)]
    schema = "document_source string, file_modified timestamp_ntz, page_number int, text_hash long, document_number int, document_genre string, document_date date"
    batch = spark.createDataFrame(rows, schema)
    contested = ingest._sharing_a_key(batch.withColumn("document_year", F.year("document_date")))
    assert sorted(r.text_hash for r in contested.collect()) == [3, 7, 100, 101]
    got = ingest.batch_duplicates(batch, F.lit(True), F.lit(True))
    assert sorted(r.text_hash for r in got.filter("batch_duplicate").collect()) == [100, 101]
    assert got.count() == len(rows)


def test_pages_in_slightly_more_splits_than_cores_are_spread(spark):
    cores = spark.sparkContext.defaultParallelism
    pages = spark.range(0, 1000, 1, cores + 1)
    spread = extract.spread(pages)
    assert spread.rdd.getNumPartitions() == extract.SPLITS_PER_CORE * cores
    assert spread.count() == 1000
    many = spark.range(0, 1000, 1, extract.SPLITS_PER_CORE * cores)
    assert extract.spread(many) is many
