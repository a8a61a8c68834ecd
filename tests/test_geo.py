"""Address-to-address distances with a country per address.

Places, coordinates and routes are made up for the test.
"""

from bolla.operators.geo import address_distance


def test_address_distance_uses_each_country(spark):
    gazetteer = spark.createDataFrame(
        [
            ("Forlì", "IT", 1, 12.04, 44.22),
            (" FORLÌ ", "IT", 2, 12.00, 44.00),  # lower-ranked second hit
            ("Forlì", "FR", 1, 2.0, 48.0),  # a namesake abroad
            ("Cesena", "IT", 1, 12.24, 44.14),
        ],
        "address string, country string, rank int, lon double, lat double",
    )
    routes = spark.createDataFrame(
        [(12.04, 44.22, 12.24, 44.14, 30_004.9), (12.04, 44.22, 12.24, 44.14, 31_000.0), (2.0, 48.0, 12.24, 44.14, 900_000.0)],
        "from_lon double, from_lat double, to_lon double, to_lat double, metres double",
    )
    pairs = spark.createDataFrame(
        [(1, "forlì", "IT", "CESENA", "IT"), (2, "Forlì", "FR", "Cesena", "IT"), (3, "Cesena", "IT", "Forlì", "IT"),
         (4, "Nowhere", "IT", "Cesena", "IT")],
        "k int, departure string, departure_country string, destination string, destination_country string",
    )
    got = {r.k: r.distance for r in address_distance(pairs, gazetteer, routes).collect()}
    assert float(got[1]) == 30.0  # 30,004.9 m rounds half-up to 30.00 km; shortest of two rows
    assert float(got[2]) == 900.0
    assert got[3] is None  # routes are directed
    assert got[4] is None
