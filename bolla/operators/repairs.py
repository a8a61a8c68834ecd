"""Repair of stored names that were flagged as unknown, after the roster has changed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .broadcasting import maybe_broadcast
from .resolve import resolve_driver, resolve_vehicle, roster_entries
from .warnings import WARNING, open_of_genre

_FLAG = r"(?s)^Had similarity crash for (vehicle|driver) .* on page (\d+) of doc (.*)$"


def repair_flagged_names(warnings: DataFrame, delivery: DataFrame, roster: DataFrame) -> DataFrame:
    """One row per open name warning and delivery of its page, with the name that the roster gives now.

    Plate and driver are repaired as on a new page, the driver by the repaired
    plate; a stored driver for whom the roster has no answer stays.  A name is
    settled if it is on the roster then.  Returns id (of the warning),
    delivery_id, field, old_value, new_value and settled.
    """
    flags = open_of_genre(warnings, WARNING).filter(F.col("message_text").rlike(_FLAG)).select(
        "id",
        F.regexp_extract("message_text", _FLAG, 1).alias("field"),
        F.regexp_extract("message_text", _FLAG, 2).try_cast("int").alias("page_number"),
        F.regexp_extract("message_text", _FLAG, 3).alias("document_source"),
    )
    stored = delivery.select(
        F.col("id").alias("delivery_id"),
        "document_source",
        "page_number",
        F.col("vehicle").alias("raw_vehicle"),
        F.col("vehicle_driver").alias("raw_driver"),
    )
    flagged = materialize(stored.join(maybe_broadcast(flags), ["document_source", "page_number"]))
    entries = roster_entries(roster)
    repaired = resolve_driver(resolve_vehicle(flagged, roster, entries=entries), roster, entries=entries)
    is_plate = F.col("field") == "vehicle"
    return repaired.select(
        "id",
        "delivery_id",
        "field",
        F.when(is_plate, F.col("raw_vehicle")).otherwise(F.col("raw_driver")).alias("old_value"),
        F.when(is_plate, F.col("vehicle")).otherwise(F.coalesce("vehicle_driver", "raw_driver")).alias("new_value"),
        F.when(is_plate, ~F.col("vehicle_unmatched")).otherwise(~F.col("driver_unmatched")).alias("settled"),
    )
