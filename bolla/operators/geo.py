"""Coordinates and road distances from a gazetteer and a route table.

Geocoding is an exact lookup of the normalised place name (trimmed, upper
case; accents matter) within one country, taking the best-ranked hit.  Road
distance is a lookup of the directed route between two exact coordinate
pairs; a missing route gives NULL, never a straight-line estimate.  Both
lookup tables are pre-reduced to one row per key before any join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import normalise_key
from ..schemas import DISTANCE_TYPE
from ..session import materialize
from .broadcasting import broadcast_if, is_small, maybe_broadcast


def best_hits(gazetteer: DataFrame, country: str = "IT") -> DataFrame:
    """One row per normalised address: the hit with the smallest rank, then lon, then lat."""
    return (
        gazetteer.filter(F.col("country") == F.lit(country))
        .groupBy(normalise_key("address").alias("_place"))
        .agg(F.min(F.struct("rank", "lon", "lat")).alias("_hit"))
        .select("_place", F.col("_hit.lon").alias("lon"), F.col("_hit.lat").alias("lat"))
    )


def geocode(df: DataFrame, place_col: str, gazetteer: DataFrame, country: str = "IT", prefix: str = "") -> DataFrame:
    """Add ``<prefix>lon`` and ``<prefix>lat`` for the place in ``place_col`` (NULL if unknown)."""
    hits = maybe_broadcast(best_hits(gazetteer, country)).select(
        "_place", F.col("lon").alias(f"{prefix}lon"), F.col("lat").alias(f"{prefix}lat")
    )
    return df.withColumn("_place", normalise_key(place_col)).join(hits, "_place", "left").drop("_place")


def shortest_routes(routes: DataFrame) -> DataFrame:
    """One row per directed coordinate pair, with the smallest length in metres."""
    return routes.groupBy("from_lon", "from_lat", "to_lon", "to_lat").agg(F.min("metres").alias("metres"))


def metres_to_km(metres) -> F.Column:
    """Metres to kilometres, rounded half-up to two decimals."""
    return F.round(metres.cast("decimal(20,4)") / F.lit(1000), 2).try_cast(DISTANCE_TYPE)


def route_distance(
    pairs: DataFrame,
    routes: DataFrame,
    from_cols: tuple[str, str],
    to_cols: tuple[str, str],
    out_col: str = "distance",
) -> DataFrame:
    """Add the road distance in km from ``from_cols`` to ``to_cols`` (lon, lat)."""
    r = maybe_broadcast(shortest_routes(routes))
    joined = pairs.join(
        r,
        (F.col(from_cols[0]) == r.from_lon)
        & (F.col(from_cols[1]) == r.from_lat)
        & (F.col(to_cols[0]) == r.to_lon)
        & (F.col(to_cols[1]) == r.to_lat),
        "left",
    )
    return joined.withColumn(out_col, metres_to_km(F.col("metres"))).drop(
        "from_lon", "from_lat", "to_lon", "to_lat", "metres"
    )


def city_routes(cities: DataFrame, depot: DataFrame, gazetteer: DataFrame, routes: DataFrame) -> DataFrame:
    """Depot-to-city road distance for distinct cities (column delivery_city).

    ``depot`` is the one-row output of ``roster.depot_coords``.
    """
    located = geocode(cities, "delivery_city", gazetteer)
    row = depot.select("depot_lon", "depot_lat").first()
    if row is None or row.depot_lon is None or row.depot_lat is None:
        return located.withColumn("distance", F.lit(None).cast(DISTANCE_TYPE))
    # The depot is one configured point: its coordinates enter the plan as literals.
    located = located.withColumns({"depot_lon": F.lit(row.depot_lon), "depot_lat": F.lit(row.depot_lat)})
    return route_distance(located, routes, ("depot_lon", "depot_lat"), ("lon", "lat")).drop(
        "depot_lon", "depot_lat"
    )


def city_distance_cache(delivery: DataFrame) -> DataFrame:
    """Per city: how many distinct stored distances (NULL counts as one) and the reusable one.

    ``hit`` is true when the city's rows agree on exactly one value, which may
    itself be NULL.  ``count_distinct`` would skip NULL, so distinct pairs are
    counted instead.
    """
    return (
        delivery.select("delivery_city", "distance")
        .distinct()
        .groupBy("delivery_city")
        .agg(F.count(F.lit(1)).alias("n_values"), F.max("distance").alias("_one"))
        .select(
            "delivery_city",
            "n_values",
            (F.col("n_values") == 1).alias("hit"),
            F.when(F.col("n_values") == 1, F.col("_one")).cast(DISTANCE_TYPE).alias("distance"),
        )
    )


def distance_summary(delivery: DataFrame) -> DataFrame:
    """Per city the lowest and highest stored distance, and whether some are missing.

    Summaries of several sets of deliveries can be put together; one city then has several rows.
    """
    return delivery.groupBy("delivery_city").agg(
        F.min("distance").alias("lowest"), F.max("distance").alias("highest"), F.bool_or(F.col("distance").isNull()).alias("some_missing")
    )


def agreed_distances(summary: DataFrame) -> DataFrame:
    """The distance that all deliveries to a city have, NULL if all lack one; cities that disagree are left out."""
    merged = summary.groupBy("delivery_city").agg(
        F.min("lowest").alias("lowest"), F.max("highest").alias("highest"), F.bool_or("some_missing").alias("some_missing")
    )
    return merged.filter("lowest is null or (lowest = highest and not some_missing)").select("delivery_city", F.col("lowest").alias("distance"))


def with_distance(
    pages: DataFrame,
    known: DataFrame,
    depot: DataFrame,
    gazetteer: DataFrame,
    routes: DataFrame,
    skip: F.Column | None = None,
) -> DataFrame:
    """Give each row a distance: its own, else the city's agreed one, else the road distance.

    A distance of 0 counts as missing.  Rows without a city, and rows where
    ``skip`` is true, keep their own value.  Adds ``distance_origin``
    ('kept', 'cache', 'route' or NULL).  ``known`` is the ``distance_summary`` of
    the store.  Only the distinct cities of the rows are looked up in it (a
    broadcast semi join, after a size check), and only the cities that it has no
    agreed distance for are geocoded and routed.
    """
    skipped = F.coalesce(skip, F.lit(False)) if skip is not None else F.lit(False)
    own = F.col("distance").isNotNull() & (F.col("distance") != 0)
    city = F.col("delivery_city").isNotNull()
    cities = materialize(pages.filter(city & ~own & ~skipped).select("delivery_city").distinct())
    # The cache and the routed cities have at most one row per city: one count bounds all three.
    small = is_small(cities)
    cache = materialize(
        agreed_distances(known.join(broadcast_if(cities, small), "delivery_city", "left_semi")).select(
            "delivery_city", F.lit(True).alias("_hit"), F.col("distance").alias("_cached")
        )
    )
    # One row per city on the small side, broadcast: a hot city never lands in one task.
    staged = pages.join(broadcast_if(cache, small), "delivery_city", "left").withColumn(
        "distance_origin",
        F.when(skipped, F.lit(None).cast("string"))
        .when(own, F.lit("kept"))
        .when(~city, F.lit(None).cast("string"))
        .when(F.col("_hit").eqNullSafe(True), F.lit("cache"))
        .otherwise(F.lit("route")),
    )
    missed = cities.join(broadcast_if(cache, small), "delivery_city", "left_anti")
    routed = materialize(
        city_routes(missed, depot, gazetteer, routes).select("delivery_city", F.col("distance").alias("_routed"))
    )
    return (
        staged.join(broadcast_if(routed, small), "delivery_city", "left")
        .withColumn(
            "distance",
            F.when(F.col("distance_origin") == "cache", F.col("_cached"))
            .when(F.col("distance_origin") == "route", F.col("_routed"))
            .when(F.col("distance_origin") == "kept", F.col("distance"))
            .otherwise(F.when(skipped | ~city, F.col("distance")))
            .cast(DISTANCE_TYPE),
        )
        .drop("_hit", "_cached", "_routed")
    )


def enrich_distance(
    pages: DataFrame, delivery: DataFrame, depot: DataFrame, gazetteer: DataFrame, routes: DataFrame
) -> DataFrame:
    """Give each page with a city a distance: its own, else the city's agreed one, else the road distance.

    A distance of 0 counts as missing.  Pages without a city are left out.
    Adds ``distance`` and ``origin`` ('kept', 'cache' or 'route').
    """
    return with_distance(
        pages.filter(F.col("delivery_city").isNotNull()), distance_summary(delivery), depot, gazetteer, routes
    ).withColumnRenamed("distance_origin", "origin")


def leg_distances(delivery: DataFrame, gazetteer: DataFrame, routes: DataFrame) -> DataFrame:
    """Road distance of each leg between a vehicle's consecutive deliveries of a day.

    Rows of one (vehicle, delivery_date) are ordered by document_number, then
    document_genre, then id; each pair of neighbours is a leg.
    """
    day = Window.partitionBy("vehicle", "delivery_date").orderBy("document_number", "document_genre", "id")
    legs = (
        delivery.select("vehicle", "delivery_date", "document_number", "document_genre", "id", "delivery_city")
        .withColumns({"to_id": F.lead("id").over(day), "to_city": F.lead("delivery_city").over(day)})
        .filter(F.col("to_id").isNotNull())
        .select(
            "vehicle",
            "delivery_date",
            F.col("id").alias("from_id"),
            "to_id",
            F.col("delivery_city").alias("from_city"),
            "to_city",
        )
    )
    located = geocode(geocode(legs, "from_city", gazetteer, prefix="a_"), "to_city", gazetteer, prefix="b_")
    return route_distance(located, routes, ("a_lon", "a_lat"), ("b_lon", "b_lat")).select(
        "vehicle", "delivery_date", "from_id", "to_id", "from_city", "to_city", "distance"
    )


def best_hits_by_country(gazetteer: DataFrame) -> DataFrame:
    """One row per (normalised address, country): the hit with the smallest rank, then lon, then lat."""
    return (
        gazetteer.groupBy(normalise_key("address").alias("_place"), F.col("country").alias("_country"))
        .agg(F.min(F.struct("rank", "lon", "lat")).alias("_hit"))
        .select("_place", "_country", F.col("_hit.lon").alias("lon"), F.col("_hit.lat").alias("lat"))
    )


def geocode_in_countries(
    df: DataFrame, place_col: str, country_col: str, gazetteer: DataFrame, prefix: str = ""
) -> DataFrame:
    """Add ``<prefix>lon`` and ``<prefix>lat`` for a place looked up in the country of its own row."""
    hits = maybe_broadcast(best_hits_by_country(gazetteer)).select(
        "_place", "_country", F.col("lon").alias(f"{prefix}lon"), F.col("lat").alias(f"{prefix}lat")
    )
    keyed = df.withColumns({"_place": normalise_key(place_col), "_country": F.col(country_col)})
    return keyed.join(hits, ["_place", "_country"], "left").drop("_place", "_country")


def address_distance(
    pairs: DataFrame,
    gazetteer: DataFrame,
    routes: DataFrame,
    from_cols: tuple[str, str] = ("departure", "departure_country"),
    to_cols: tuple[str, str] = ("destination", "destination_country"),
    out_col: str = "distance",
) -> DataFrame:
    """Road distance in km between two addresses, each looked up in its own country.

    ``from_cols`` and ``to_cols`` name the address and country columns of
    each end.  NULL when either address is unknown or no route joins them.
    """
    located = geocode_in_countries(
        geocode_in_countries(pairs, from_cols[0], from_cols[1], gazetteer, prefix="_a_"),
        to_cols[0],
        to_cols[1],
        gazetteer,
        prefix="_b_",
    )
    return route_distance(located, routes, ("_a_lon", "_a_lat"), ("_b_lon", "_b_lat"), out_col).drop(
        "_a_lon", "_a_lat", "_b_lon", "_b_lat"
    )


def shortest_chains(depot: DataFrame, routes: DataFrame) -> DataFrame:
    """The shortest way from the depot to every point that routes lead to, joining any number of them.

    Each round follows the routes that leave the points whose way became shorter
    in the round before, so there are as many rounds as the longest shortest way
    has routes.  Returns lon, lat, ``metres`` and ``direct``: the length of the route
    that leads there straight, if there is one.
    """
    known = materialize(shortest_routes(routes.filter("metres >= 0")))
    start = depot.select(F.col("depot_lon").alias("from_lon"), F.col("depot_lat").alias("from_lat"))
    direct = known.join(F.broadcast(start), ["from_lon", "from_lat"], "left_semi").select(
        F.col("to_lon").alias("lon"), F.col("to_lat").alias("lat"), "metres"
    )
    best = changed = materialize(direct)
    while not changed.isEmpty():
        onward = known.join(changed.select(F.col("lon").alias("from_lon"), F.col("lat").alias("from_lat"), F.col("metres").alias("so_far")), ["from_lon", "from_lat"])
        reached = onward.groupBy(F.col("to_lon").alias("lon"), F.col("to_lat").alias("lat")).agg(F.min(F.col("so_far") + F.col("metres")).alias("metres"))
        held = best.withColumnRenamed("metres", "held")
        changed = materialize(reached.join(held, ["lon", "lat"], "left").filter("held is null or metres < held").drop("held"))
        best = materialize(best.unionByName(changed).groupBy("lon", "lat").agg(F.min("metres").alias("metres")))
    return best.join(direct.withColumnRenamed("metres", "direct"), ["lon", "lat"], "left")


def missing_distances(delivery: DataFrame, depot: DataFrame, gazetteer: DataFrame, routes: DataFrame) -> DataFrame:
    """Road distances in km of the deliveries without one (0 counts as none), joining routes where none leads straight there.

    Returns id, delivery_city, ``direct`` and ``distance``; the latter is NULL where
    no chain of routes leads or the city is unknown.
    """
    without = delivery.filter("distance is null or distance = 0").select("id", "delivery_city")
    cities = geocode(without.select("delivery_city").distinct(), "delivery_city", gazetteer)
    found = cities.join(shortest_chains(depot, routes), ["lon", "lat"]).select(
        "delivery_city", F.col("direct").isNotNull().alias("direct"), (F.coalesce("direct", "metres") / 1000).alias("distance")
    )
    return without.join(maybe_broadcast(found), "delivery_city", "left").select(
        "id", "delivery_city", F.coalesce("direct", F.lit(False)).alias("direct"), "distance"
    )
