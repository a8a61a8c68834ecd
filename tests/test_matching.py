"""Similarity join and roster repair, checked against a plain-Python model."""

import random
from difflib import SequenceMatcher

import pytest

from bolla.functions.similarity import CandidateIndex, ratio
from bolla.operators.matching import fuzzy_match
from bolla.operators.resolve import resolve_driver, resolve_vehicle
from bolla.plans import queries
from tests.compare import duckdb_rows
from tests.conftest import data_dir


def brute_best(observed, candidates):
    scores = [(SequenceMatcher(None, c, observed, autojunk=False).ratio(), -i, c) for i, c in enumerate(candidates)]
    if not scores:
        return None, None
    s, _, c = max(scores)
    return c, s


@pytest.mark.parametrize(
    "candidate, observed, expected",
    [
        ("TIDE", "DIET", 0.25),
        ("DIET", "TIDE", 0.5),
        ("AB123CD", "AB128CD", 6 / 7),
        ("ROSSI", "ROSI", 8 / 9),
        ("ROSSI", "MARIO ROSSI", 0.625),
        ("BIANCHI", "BIANKI", 10 / 13),
        ("NERI", "NEXX", 0.5),
        ("", "", 1.0),
    ],
)
def test_ratio_examples(candidate, observed, expected):
    assert ratio(candidate, observed) == pytest.approx(expected)


def test_ties_go_to_the_earlier_candidate():
    assert CandidateIndex([(0, "AX"), (1, "AY")]).best("AB")[0] == "AX"
    assert CandidateIndex([(3, "AY"), (1, "AX")]).best("AB")[0] == "AX"
    assert CandidateIndex([]).best("AB") == (None, None, None)


def test_index_finds_the_winner_with_few_comparisons(monkeypatch):
    rng = random.Random(4)
    plates = ["".join(rng.choices("ABCDEFGH", k=2) + rng.choices("0123456789", k=3) + rng.choices("ABCDEFGH", k=2)) for _ in range(3000)]
    candidates = [*plates, "", "A"]
    index, compared = CandidateIndex([*enumerate(candidates)]), []
    misread = [plate[: (at := rng.randrange(7))] + rng.choice("XYZ0123456789") + plate[at + rng.randint(0, 1) :] for plate in plates[:60]]
    observed = ["", "A", "ZZZ", "9HC", "A1B2C3D4", *misread, *plates[:5]]
    expected = [brute_best(o, candidates) for o in observed]
    plain = SequenceMatcher.ratio
    monkeypatch.setattr(SequenceMatcher, "ratio", lambda self: compared.append(1) or plain(self))
    assert [index.best(o)[:2] for o in observed] == expected
    assert len(compared) < 0.1 * len(observed) * len(candidates)


def test_fuzzy_match_small(spark):
    roster = spark.createDataFrame([(0, "ROSSI"), (1, "BIANCHI"), (2, "NERI")], "position int, candidate string")
    obs = spark.createDataFrame(
        [("ROSI",), ("MARIO ROSSI",), ("BIANKI",), ("NEXX",), ("ZZZ",), (None,), ("ROSI",)], "observed string"
    )
    got = {r.observed: (r.best, r.match) for r in fuzzy_match(obs, roster).collect()}
    assert got == {
        "ROSI": ("ROSSI", "ROSSI"),
        "MARIO ROSSI": ("ROSSI", "ROSSI"),
        "BIANKI": ("BIANCHI", "BIANCHI"),
        "NEXX": ("NERI", "NEXX"),
        "ZZZ": ("ROSSI", "ZZZ"),
    }


def test_fuzzy_match_in_slices_equals_one_piece(spark):
    cands = [(i, c) for i, c in enumerate(["AB123CD", "EF456GH", "AB128CD", "XY999ZZ", "EF456GX"])]
    roster = spark.createDataFrame(cands, "position int, candidate string")
    obs = spark.createDataFrame([(o,) for o in ["AB123CE", "EF456GG", "QQ000QQ", "AB12CD"]], "observed string")
    whole = sorted(map(tuple, fuzzy_match(obs, roster).collect()))
    sliced = sorted(map(tuple, fuzzy_match(obs, roster, max_broadcast=2).collect()))
    assert whole == sliced


def test_empty_dictionary_means_no_match(spark):
    roster = spark.createDataFrame([], "position int, candidate string")
    obs = spark.createDataFrame([("ROSI",)], "observed string")
    (row,) = fuzzy_match(obs, roster).collect()
    assert (row.best, row.score, row.match) == (None, None, "ROSI")


def _roster_lists(folder):
    _, rows = duckdb_rows(folder, "SELECT unnest(members) AS m FROM depot_config WHERE config_name = 'main'")
    members = [r[0] for r in rows]
    plates, drivers = [], []
    for m in members:
        if m["vehicle"] is not None and m["vehicle"] not in plates:
            plates.append(m["vehicle"])
        if m["driver"] is not None and m["driver"] not in drivers:
            drivers.append(m["driver"])
    return members, plates, drivers


@pytest.mark.parametrize("column, kind", [("vehicle", "vehicles"), ("vehicle_driver", "drivers")])
def test_fuzzy_match_jobs_equal_brute_force(spark, sf001, column, kind):
    _, plates, drivers = _roster_lists(sf001)
    cands = plates if kind == "vehicles" else drivers
    _, rows = duckdb_rows(
        sf001,
        f"SELECT DISTINCT {column} FROM (SELECT {column} FROM delivery_discard UNION ALL "
        f"SELECT {column} FROM delivery_history) WHERE {column} IS NOT NULL",
    )
    expected = {}
    for (o,) in rows:
        if o in cands:
            continue
        best, score = brute_best(o, cands)
        expected[o] = (best, pytest.approx(score), best if score > 0.5 else o)
    job = queries.fuzzy_match_vehicles if kind == "vehicles" else queries.fuzzy_match_drivers
    got = {r.observed: (r.best, r.score, r.match) for r in job(spark, sf001).collect()}
    assert got == expected


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_resolve_jobs_equal_brute_force(spark, scale):
    folder = data_dir(scale)
    members, plates, drivers = _roster_lists(folder)
    pages = {(r.document_source, r.page_number, r.raw_vehicle, r.raw_driver)
             for r in queries.extract_vehicle_driver(spark, folder).collect() if r.raw_vehicle is not None}
    expected = []
    for source, page, raw_v, raw_d in pages:
        if raw_v in plates:
            v = raw_v
        else:
            best, score = brute_best(raw_v, plates)
            v = best if best is not None and score > 0.5 else raw_v
        d = raw_d
        if d in drivers:
            drv = d
        else:
            if d == raw_v or d in plates:
                d = None
            best, score = brute_best(d, drivers) if d else (None, None)
            if d and best is not None and score > 0.5:
                drv = best
            else:
                drv = next((m["driver"] for m in members if m["vehicle"] == v), None)
        expected.append((source, page, v, raw_d, drv, drv not in drivers))
    got = [
        (r.document_source, r.page_number, r.vehicle, r.raw_driver, r.vehicle_driver, r.driver_unmatched)
        for r in queries.resolve_driver(spark, folder).collect()
    ]
    assert sorted(set(got), key=repr) == sorted(set(expected), key=repr)
    vehicles = {(r.document_source, r.page_number, r.vehicle, r.vehicle_unmatched)
                for r in queries.resolve_vehicle(spark, folder).collect()}
    assert vehicles == {(s, p, v, v not in plates) for s, p, v, *_ in expected}


def test_resolve_small_roster_cases(spark):
    roster = spark.createDataFrame(
        [(0, "AB123CD", "ROSSI"), (1, "EF456GH", "BIANCHI"), (2, None, "NERI")],
        "position int, vehicle string, driver string",
    )
    pages = spark.createDataFrame(
        [
            ("a", 1, "AB128CD", None),
            ("a", 2, "ZZ999ZZ", None),
            ("a", 3, "AB123CD", "ROSI"),
            ("a", 4, "AB123CD", "MARIO ROSSI"),
            ("a", 5, "EF456GH", "BIANKI"),
            ("a", 6, "AB123CD", "NEXX"),
            ("a", 7, "EF456GH", "EF456GH"),
            ("a", 8, "EF456GH", "AB123CD"),
            ("a", 9, "EF456GH", "NERI"),
        ],
        "document_source string, page_number int, raw_vehicle string, raw_driver string",
    )
    out = {
        r.page_number: (r.vehicle, r.vehicle_unmatched, r.vehicle_driver, r.driver_unmatched)
        for r in resolve_driver(resolve_vehicle(pages, roster), roster).collect()
    }
    assert out == {
        1: ("AB123CD", False, "ROSSI", False),
        2: ("ZZ999ZZ", True, None, True),
        3: ("AB123CD", False, "ROSSI", False),
        4: ("AB123CD", False, "ROSSI", False),
        5: ("EF456GH", False, "BIANCHI", False),
        6: ("AB123CD", False, "ROSSI", False),
        7: ("EF456GH", False, "BIANCHI", False),
        8: ("EF456GH", False, "BIANCHI", False),
        9: ("EF456GH", False, "NERI", False),
    }
