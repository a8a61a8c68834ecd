"""Repair scanned plates and driver names against the roster.

The roster is configuration, one list in one settings row: it is read once on
the driver and enters the plan as literals (``isin`` lists and a map of each
plate's usual driver), so exact matches cost no join.  Only distinct values
that miss go through the similarity scorer, and the small result is joined
back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .broadcasting import broadcast_if, is_small
from .matching import fuzzy_match


def roster_entries(roster: DataFrame) -> list[tuple[int, str | None, str | None]]:
    """The roster as (position, vehicle, driver) in list order."""
    members = [(int(r.position), r.vehicle, r.driver) for r in roster.select("position", "vehicle", "driver").collect()]
    return sorted(members, key=lambda member: (member[0], member[1] or "", member[2] or ""))


def _first_positions(pairs) -> list[tuple[int, str]]:
    """(position, value) of the first occurrence of each non-null value."""
    first: dict[str, int] = {}
    for position, value in pairs:
        if value is not None and value not in first:
            first[value] = position
    return [(p, v) for v, p in first.items()]


def _member_of(col: Column, values: list[str]) -> Column:
    """True when ``col`` is one of ``values``; false for NULL or an empty list."""
    if not values:
        return F.lit(False)
    return F.coalesce(col.isin(values), F.lit(False))


def _fixed_values(df: DataFrame, unknown: Column, value: Column, candidates, threshold: float) -> DataFrame:
    """Closest candidate above ``threshold`` for each distinct unknown value (_obs, _fixed)."""
    observed = df.filter(unknown).select(value.alias("observed"))
    fixes = fuzzy_match(observed, candidates, threshold).select(
        F.col("observed").alias("_obs"),
        F.when(F.col("score") > F.lit(threshold), F.col("best")).alias("_fixed"),
    )
    # One row per distinct unknown value, broadcast: a hot plate never lands in
    # one task.  The bound is counted on the values, before any scoring.
    return broadcast_if(fixes, is_small(observed.filter(F.col("observed").isNotNull()).distinct()))


def resolve_vehicle(
    df: DataFrame,
    roster: DataFrame,
    threshold: float = 0.5,
    entries: list | None = None,
) -> DataFrame:
    """Add ``vehicle`` and ``vehicle_unmatched`` from ``raw_vehicle``.

    vehicle is the raw plate when it is on the roster, else the closest plate
    when its score is above ``threshold``, else the raw plate, flagged.
    ``entries`` may pass the roster already read by ``roster_entries``.
    """
    entries = roster_entries(roster) if entries is None else entries
    plates = _first_positions((p, v) for p, v, _ in entries)
    plate_list = [v for _, v in plates]
    raw = F.col("raw_vehicle")
    known = _member_of(raw, plate_list)
    fixes = _fixed_values(df, raw.isNotNull() & ~known, raw, plates, threshold)
    out = df.join(fixes, raw == F.col("_obs"), "left").withColumn(
        "vehicle", F.when(known, raw).otherwise(F.coalesce(F.col("_fixed"), raw))
    )
    return out.drop("_obs", "_fixed").withColumn("vehicle_unmatched", ~_member_of(F.col("vehicle"), plate_list))


def resolve_driver(
    df: DataFrame,
    roster: DataFrame,
    threshold: float = 0.5,
    entries: list | None = None,
) -> DataFrame:
    """Add ``vehicle_driver`` and ``driver_unmatched`` from ``raw_driver``.

    A scanned name that is not a roster driver but repeats the scanned plate
    or any roster plate counts as absent.  The driver is the scanned name
    when it is a roster driver, else the closest roster name above
    ``threshold``, else the first roster driver of the resolved ``vehicle``,
    else NULL.  ``driver_unmatched`` is true when the result is not a roster
    driver (NULL included).  ``entries`` may pass the roster
    already read by ``roster_entries``.
    """
    entries = roster_entries(roster) if entries is None else entries
    names = _first_positions((p, d) for p, _, d in entries)
    name_list = [d for _, d in names]
    plate_list = [v for _, v in _first_positions((p, v) for p, v, _ in entries)]
    usual: dict[str, str | None] = {}
    for _, vehicle, driver in entries:
        if vehicle is not None and vehicle not in usual:
            usual[vehicle] = driver
    raw = F.col("raw_driver")
    is_name = _member_of(raw, name_list)
    scanned = (
        F.when(is_name, raw)
        .when((raw == F.col("raw_vehicle")) | _member_of(raw, plate_list), F.lit(None).cast("string"))
        .otherwise(raw)
    )
    staged = df.withColumns({"_is_name": is_name, "_d": scanned})
    fixes = _fixed_values(staged, ~F.col("_is_name") & F.col("_d").isNotNull(), F.col("_d"), names, threshold)
    if usual:
        usual_map = F.create_map(*[F.lit(x) for kv in usual.items() for x in kv])
        usual_driver = F.when(F.col("vehicle").isNotNull(), F.try_element_at(usual_map, F.col("vehicle")))
    else:
        usual_driver = F.lit(None).cast("string")
    resolved = staged.join(fixes, F.col("_d") == F.col("_obs"), "left").withColumn(
        "vehicle_driver",
        F.when(F.col("_is_name"), F.col("_d")).otherwise(F.coalesce(F.col("_fixed"), usual_driver)),
    )
    return resolved.drop("_obs", "_fixed", "_d", "_is_name").withColumn(
        "driver_unmatched", ~_member_of(F.col("vehicle_driver"), name_list)
    )
