"""Data-quality audits and lookups over the stored tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import normalise_key
from ..session import materialize
from .broadcasting import maybe_broadcast
from .roster import roster_plates

_LONG_TEXT = ["company_name", "delivery_city", "vehicle_driver", "document_source"]
_REQUIRED = [
    "id",
    "document_number",
    "document_genre",
    "document_date",
    "company_name",
    "delivery_city",
    "quantity",
    "delivery_date",
    "vehicle",
    "document_source",
    "page_number",
    "recording_date",
]
_SOURCE_PAGE = {"unique:source_page": ["document_source", "page_number"]}
_DELIVERY_KEYS = {"unique:number_genre_date": ["document_number", "document_genre", "document_date"], **_SOURCE_PAGE}
#: The unique rules of each table, with their keys.
_UNIQUE = {"delivery": _DELIVERY_KEYS, "delivery_history": _DELIVERY_KEYS, "delivery_discard": _SOURCE_PAGE}


def _rules(checks: list[tuple[str, Column]]) -> Column:
    """Array of the names of the rules that a row breaks (NULL checks never fire)."""
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]))


def _length_checks(fixed: dict[str, int]) -> list[tuple[str, Column]]:
    checks = [(f"length:{c}", F.char_length(c) != n) for c, n in fixed.items()]
    checks += [(f"length:{c}", F.char_length(c) > 255) for c in _LONG_TEXT]
    return checks


def _row_rules(df: DataFrame, table: str, checks: list[tuple[str, Column]]) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), "id", F.explode(_rules(checks)).alias("rule"))


def _complete(keys: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])


def _unique_rule(df: DataFrame, table: str, keys: list[str], rule: str) -> DataFrame:
    """Every row of a key (all parts non-null) shared by two or more rows."""
    rows = df.filter(_complete(keys))
    shared = rows.groupBy(*keys).count().filter(F.col("count") > 1).drop("count")
    return rows.join(shared, keys, "left_semi").select(
        F.lit(table).alias("table_name"), "id", F.lit(rule).alias("rule")
    )


def _unique_rules(tables: dict[str, DataFrame]) -> DataFrame:
    """The rows of ``tables`` that break a unique rule.

    Few rows share a key.  Those whose key has a repeated hash are found first,
    for all rules at once, so that only they are shuffled and compared by their keys.
    """
    found = []
    for table, df in tables.items():
        for rule, keys in _UNIQUE[table].items():
            key_hash = F.when(_complete(keys), F.xxhash64(F.lit(table), F.lit(rule), *keys))
            found.append((table, rule, keys, df.select("id", *keys, key_hash.alias("_hash")).filter("_hash is not null")))
    hashes = reduce(DataFrame.unionByName, [rows.select("_hash") for *_, rows in found])
    repeated = materialize(hashes.groupBy("_hash").count().filter(F.col("count") > 1).select("_hash"))
    repeated = maybe_broadcast(repeated)
    return reduce(
        DataFrame.unionByName,
        [_unique_rule(rows.join(repeated, "_hash", "left_semi"), table, keys, rule) for table, rule, keys, rows in found],
    )


def _delivery_rules(df: DataFrame, table: str) -> DataFrame:
    checks = [(f"not_null:{c}", F.col(c).isNull()) for c in _REQUIRED]
    checks += [(f"positive:{c}", F.col(c) <= 0) for c in ("document_number", "quantity", "page_number")]
    checks += [("nonnegative:distance", F.col("distance") < 0)]
    checks += _length_checks({"document_genre": 2, "vehicle": 7})
    return _row_rules(df, table, checks)


def check_constraints(
    delivery: DataFrame, history: DataFrame, discards: DataFrame, warnings: DataFrame
) -> DataFrame:
    """One row per (table_name, id, rule) broken by a stored row."""
    discard_checks = [
        (f"not_null:{c}", F.col(c).isNull())
        for c in ("id", "id_warning_message", "document_source", "page_number", "recording_date", "status")
    ]
    discard_checks += [(f"positive:{c}", F.col(c) <= 0) for c in ("quantity", "page_number")]
    discard_checks += [("nonnegative:distance", F.col("distance") < 0)]
    discard_checks += _length_checks({"document_genre": 2, "vehicle": 7})
    warning_ids = warnings.select(F.col("id").alias("id_warning_message")).filter(
        F.col("id_warning_message").isNotNull()
    ).distinct()
    orphans = (
        discards.filter(F.col("id_warning_message").isNotNull())
        .join(warning_ids, "id_warning_message", "left_anti")
        .select(F.lit("delivery_discard").alias("table_name"), "id", F.lit("foreign_key:id_warning_message").alias("rule"))
    )
    warning_checks = [(f"not_null:{c}", F.col(c).isNull()) for c in ("id", "message_genre", "message_text", "message_date", "status")]
    warning_checks += [("length:message_text", F.char_length("message_text") > 512)]
    return (
        _delivery_rules(delivery, "delivery")
        .unionByName(_delivery_rules(history, "delivery_history"))
        .unionByName(_row_rules(discards, "delivery_discard", discard_checks))
        .unionByName(_unique_rules({"delivery": delivery, "delivery_history": history, "delivery_discard": discards}))
        .unionByName(orphans)
        .unionByName(_row_rules(warnings, "delivery_warning", warning_checks))
    )


_COMPARED = [
    "document_date",
    "company_name",
    "delivery_city",
    "quantity",
    "delivery_date",
    "vehicle",
    "vehicle_driver",
    "distance",
]


def history_overlap(delivery: DataFrame, history: DataFrame) -> DataFrame:
    """Pairs of live and archived rows of one document (number, genre, year)."""
    key = ["document_number", "document_genre", "document_year"]
    live = delivery.select(
        F.col("id").alias("delivery_id"), "document_number", "document_genre",
        F.year("document_date").alias("document_year"), *[F.col(c).alias(f"l_{c}") for c in _COMPARED]
    )
    old = history.select(
        F.col("id").alias("history_id"), "document_number", "document_genre",
        F.year("document_date").alias("document_year"), *[F.col(c).alias(f"h_{c}") for c in _COMPARED]
    )
    same = reduce(lambda a, b: a & b, [F.col(f"l_{c}").eqNullSafe(F.col(f"h_{c}")) for c in _COMPARED])
    return live.join(old, key).select(
        "delivery_id", "history_id", "document_number", "document_genre", "document_year", same.alias("same_values")
    )


def off_roster_vehicles(delivery: DataFrame, history: DataFrame, roster: DataFrame) -> DataFrame:
    """Plates used in stored deliveries that are not on the roster, with row counts and dates."""
    plates = maybe_broadcast(roster_plates(roster).select(F.col("candidate").alias("vehicle")))
    used = delivery.select("vehicle", "document_date").unionByName(history.select("vehicle", "document_date"))
    return (
        used.filter(F.col("vehicle").isNotNull())
        .join(plates, "vehicle", "left_anti")
        .groupBy("vehicle")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("document_date").alias("first_date"),
            F.max("document_date").alias("last_date"),
        )
    )


def company_lookup(delivery: DataFrame, history: DataFrame, name: str) -> DataFrame:
    """Live and archived deliveries to one customer, matched on the normalised name."""
    cols = ["id", "document_number", "document_genre", "document_date", "delivery_city", "quantity", "vehicle"]
    key = normalise_key(F.lit(name))

    def part(df, label):
        return df.filter(normalise_key("company_name") == key).select(F.lit(label).alias("source_table"), *cols)

    return part(delivery, "delivery").unionByName(part(history, "delivery_history"))


def file_outcome_counts(delivery: DataFrame, discards: DataFrame) -> DataFrame:
    """Per source file: stored pages, quarantined pages and those still open."""
    stored = delivery.select(
        "document_source", F.lit(1).alias("s"), F.lit(0).alias("d"), F.lit(0).alias("o")
    )
    quarantined = discards.select(
        "document_source",
        F.lit(0).alias("s"),
        F.lit(1).alias("d"),
        F.when(F.col("status").eqNullSafe(True), 1).otherwise(0).alias("o"),
    )
    return (
        stored.unionByName(quarantined)
        .groupBy("document_source")
        .agg(
            F.sum("s").cast("long").alias("stored"),
            F.sum("d").cast("long").alias("discarded"),
            F.sum("o").cast("long").alias("open_discards"),
        )
    )


_FILLED = [
    "document_number",
    "document_genre",
    "document_date",
    "company_name",
    "delivery_city",
    "quantity",
    "delivery_date",
    "vehicle",
    "vehicle_driver",
    "distance",
]


def complete_flag() -> Column:
    """True when every business field of a discard is filled in."""
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in _FILLED])


def valid_flag() -> Column:
    """True when a completed discard would pass the delivery rules."""
    return (
        (F.col("document_number") > 0)
        & (F.col("quantity") > 0)
        & (F.col("distance") >= 0)
        & (F.char_length("document_genre") == 2)
        & (F.char_length("vehicle") == 7)
        & (F.char_length("company_name") <= 255)
        & (F.char_length("delivery_city") <= 255)
    )


def replay_ready_discards(discards: DataFrame) -> DataFrame:
    """Open discards an operator has completed, and whether they would be accepted."""
    return discards.filter(
        F.col("status").eqNullSafe(True) & complete_flag() & F.col("id_warning_message").isNotNull()
    ).select("id", "document_source", "page_number", valid_flag().alias("valid"))


def delivery_records_json(delivery: DataFrame) -> DataFrame:
    """Each stored delivery as a one-line JSON object; nulls kept, time cut to the second."""
    opts = {
        "ignoreNullFields": "false",
        "dateFormat": "yyyy-MM-dd",
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
        "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    }
    return delivery.select("id", F.to_json(F.struct(*delivery.columns), opts).alias("record"))
