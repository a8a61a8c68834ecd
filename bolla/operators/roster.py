"""The fleet roster: ordered (vehicle, driver) pairs from the depot settings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _configuration(settings: DataFrame, config_name: str | None) -> DataFrame:
    """The settings rows of one configuration; every row when ``config_name`` is None."""
    if config_name is None:
        return settings
    return settings.filter(F.col("config_name") == F.lit(config_name))


def load_roster(settings: DataFrame, config_name: str | None = "main") -> DataFrame:
    """One row per roster member of one configuration, in list order.

    Null fields, all-null members and repeated plates are kept exactly as
    stored; ``position`` is 0-based.  An unknown configuration gives no rows.
    """
    return _configuration(settings, config_name).select(
        F.posexplode("members").alias("position", "member")
    ).select(
        F.col("position").cast("int").alias("position"),
        F.col("member.vehicle").alias("vehicle"),
        F.col("member.driver").alias("driver"),
    )


def depot_coords(settings: DataFrame, config_name: str | None = "main") -> DataFrame:
    """The depot of one configuration as a single row (``depot_lon``, ``depot_lat``)."""
    return _configuration(settings, config_name).select(
        F.element_at("departure_coords", 1).alias("depot_lon"),
        F.element_at("departure_coords", 2).alias("depot_lat"),
    )


def roster_plates(roster: DataFrame) -> DataFrame:
    """Distinct non-null plates with the position of their first occurrence."""
    return (
        roster.filter(F.col("vehicle").isNotNull())
        .groupBy(F.col("vehicle").alias("candidate"))
        .agg(F.min("position").alias("position"))
    )


def roster_drivers(roster: DataFrame) -> DataFrame:
    """Distinct non-null drivers with the position of their first occurrence."""
    return (
        roster.filter(F.col("driver").isNotNull())
        .groupBy(F.col("driver").alias("candidate"))
        .agg(F.min("position").alias("position"))
    )


def vehicleless_drivers(roster: DataFrame) -> DataFrame:
    """Distinct non-null drivers listed without a vehicle."""
    return roster.filter(F.col("vehicle").isNull() & F.col("driver").isNotNull()).select(
        F.col("driver").alias("vehicle_driver")
    ).distinct()


def usual_drivers(roster: DataFrame) -> DataFrame:
    """Per plate, the driver of its first roster member (possibly NULL)."""
    return (
        roster.filter(F.col("vehicle").isNotNull())
        .groupBy("vehicle")
        .agg(F.min_by("driver", "position").alias("usual_driver"))
    )
