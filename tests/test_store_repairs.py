"""Distances over several routes and pages compared with stored documents, on made-up rows and against plain loops."""

import datetime as dt
import heapq
import os
from collections import defaultdict

import pytest

from bolla.operators.geo import missing_distances
from bolla.operators.rescans import compare_rescans
from bolla.operators.withdrawal import withdrawn_rows
from bolla.plans import queries
from bolla.schemas import DELIVERY_SCHEMA, PAGE_SCHEMA
from bolla.sources.tables import Store

NOW = dt.datetime(2025, 1, 1)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_distances_equal_a_search_of_the_route_graph(spark, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    s = Store(spark, path)
    roads, depot = defaultdict(list), tuple(s.depot_config.filter("config_name = 'main'").first().departure_coords)
    for r in s.routes.collect():
        if r.metres is not None and r.metres >= 0:
            roads[r.from_lon, r.from_lat].append(((r.to_lon, r.to_lat), r.metres))
    best, queue = {}, [(metres, point) for point, metres in roads[depot]]
    heapq.heapify(queue)
    while queue:
        metres, point = heapq.heappop(queue)
        if point not in best:
            best[point] = metres
            for onward, more in roads[point]:
                heapq.heappush(queue, (metres + more, onward))
    straight = {point: min(m for p, m in roads[depot] if p == point) for point, _ in roads[depot]}
    cities = {r.delivery_city: (r.lon, r.lat) for r in queries.geocode_cities(spark, path).collect()}
    found = queries.backfill_distances(spark, path).collect()
    wanted = s.delivery.filter("distance is null or distance = 0").select("id").collect()
    assert sorted(r.id for r in found) == sorted(r.id for r in wanted)
    for r in found:
        point = cities[r.delivery_city]
        metres = straight.get(point, best.get(point))
        assert r.direct == (point in straight)
        assert r.distance == (None if metres is None else pytest.approx(metres / 1000))


def test_chains_are_joined_one_way_only(spark):
    depot = spark.createDataFrame([(0.0, 0.0)], "depot_lon double, depot_lat double")
    points = {"A": (1.0, 0.0), "B": (2.0, 0.0), "C": (3.0, 0.0), "D": (4.0, 0.0), "HOME": (0.0, 0.0)}
    gazetteer = spark.createDataFrame([(n, "IT", 1, *p) for n, p in points.items()], "address string, country string, rank int, lon double, lat double")
    legs = [("HOME", "A", 5000.0), ("A", "B", 1000.0), ("HOME", "B", 9000.0), ("B", "C", 500.0), ("A", "C", -1.0), ("D", "HOME", 10.0), ("A", "HOME", 7.0)]
    routes = spark.createDataFrame([(*points[a], *points[b], m) for a, b, m in legs], "from_lon double, from_lat double, to_lon double, to_lat double, metres double")
    rows = spark.createDataFrame([(k, city, None) for k, city in enumerate([*points, "NOWHERE"])], "id long, delivery_city string, distance decimal(7,2)")
    found = {r.delivery_city: (r.direct, r.distance) for r in missing_distances(rows, depot, gazetteer, routes).collect()}
    # B keeps its straight route, though the way over A is shorter; C is reached by the shorter one.
    assert found == {"A": (True, 5.0), "B": (True, 9.0), "C": (False, 6.5), "D": (False, None), "HOME": (False, 5.007), "NOWHERE": (False, None)}


def delivery_row(id, number, source, page, quantity=1200, driver=None, year=2024):
    day = dt.date(year, 3, 2)
    return (id, number, "AA", day, "ROSSI S.R.L.", "FORLÌ", quantity, day, "AB123CD", driver, None, source, page, NOW)


def test_rescans_show_what_they_contradict(spark):
    # A made-up note, as often as it is scanned again.
    text = (
        "Num. D.D.T. {}/AA Data D.D.T. 02/03/2024 Pag 1\r\nLuogo di consegna\r\nROSSI S.R.L.\r\nVia Roma 1\r\n47121 FORLÌ (FC)\r\n"
        "Telefono\r\nGasolio L 1.200,000 1,500\r\nPeso soggetto accisa\r\nAB123CD\r\nTarga automezzo\r\n"
    )
    file = "2024_03_DDT_0001_0001.pdf"
    pages = [(file, 1, text.format(7), NOW), (file, 1, text.format(7), NOW), (file, 2, text.format(8), NOW), (file, 3, "nothing", NOW), ("x.pdf", 4, text.format(7), NOW)]
    stored = [
        delivery_row(1, 7, file, 1, driver="MARIO"),
        delivery_row(2, 7, "other.pdf", 9, quantity=1),
        delivery_row(3, 99, file, 2),
        delivery_row(4, 7, "other.pdf", 9, year=2023),
        delivery_row(5, 50, file, 3),
    ]
    roster = spark.createDataFrame([(0, "AB123CD", "MARIO")], "position int, vehicle string, driver string")
    table = spark.createDataFrame(stored, DELIVERY_SCHEMA).selectExpr("'delivery' AS source_table", "*")
    found = compare_rescans(spark.createDataFrame(pages, PAGE_SCHEMA), table, roster).collect()
    assert sorted((r.page_number, r.stored_id, r.differences) for r in found if r.differences) == [
        (1, 2, "quantity, vehicle_driver"), (1, 2, "quantity, vehicle_driver"), (2, 3, "document_number, vehicle_driver"),
    ]
    assert sorted((r.page_number, r.stored_id) for r in found if not r.differences) == [(1, 1), (1, 1), (3, 5)]


def test_withdrawn_names_match_exactly(spark):
    file = "2024_03_DDT_0001_0001.pdf"
    names = [file, "2024_03_DDT_0001_0001_P002.pdf", "2024_03_DDT_0001_0001_P002_P001.pdf", "2024_03_DDT_0001_00011.pdf", file.lower(), "2024_03_DDT_0001_0001.PDF"]
    rows = spark.createDataFrame(list(enumerate(names)), "id long, document_source string")
    texts = [("DISCARD", f"Page 1 of doc {file} discarded for error on X [number: None, genre: None, date: None]"), ("WARNING", f"Had similarity crash for driver None on page 2 of doc {file}"),
             ("WARNING", f"Had similarity crash for driver None on page 2 of doc a{file}"), ("GAP", f"Found gap of doc {file} discarded")]
    warnings = spark.createDataFrame([(k, *t) for k, t in enumerate(texts)], "id long, message_genre string, message_text string")
    found = withdrawn_rows({"delivery": rows}, warnings, [file, file, "2020_01_DDT_0001_0001.pdf"])
    assert sorted(map(tuple, found.collect())) == [("delivery", 0), ("delivery", 1), ("delivery", 2), ("delivery_warning", 0), ("delivery_warning", 1)]
    assert withdrawn_rows({"delivery": rows}, warnings, []).isEmpty()
