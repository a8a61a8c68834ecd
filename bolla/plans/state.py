"""The stored tables as a run sees them, and the summaries that spare it from reading them whole.

State lives in a **base store**, the tables as loaded from the existing system
(``<store>/<table>.parquet``, never modified), and in the **run log** of what came
since (``plans.run_log``).  A **snapshot** of both replaces the base store and all
batches up to it.  It also holds what most questions of a run can be answered from:

* the keys of all live and archived documents, in folders by year;
* the intervals of used document numbers of each year;
* per city, the lowest and highest stored distance and whether some are missing.

Each of these can be merged with the rows that later batches add, so a run
reads the years it touches and no others.  Changes that take something away make
a summary invalid; it is then derived from the tables until the next snapshot.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import gaps, geo, warnings
from ..operators.dedup import with_document_year
from ..operators.roster import depot_coords, load_roster
from ..schemas import DELIVERY_COLUMNS, DELIVERY_SCHEMA, DISCARD_COLUMNS, DISCARD_SCHEMA, WARNING_COLUMNS, WARNING_SCHEMA
from ..sources.tables import Store
from .run_log import SNAPSHOT_SCHEMA, commits, last_batch_id, last_snapshot, log_path, logged

#: Columns by which stored documents are found again.
KEY_COLUMNS = ["document_number", "document_genre", "document_date", "document_source", "page_number", "recording_date"]

#: Summaries of a snapshot, with the log tables whose rows make them invalid.
INVALIDATED_BY = {
    "documents": {"withdrawn"},
    "files": {"withdrawn"},
    "used_numbers": {"withdrawn"},
    "city_distances": {"withdrawn", "archived", "value_fixes"},
}

_DROP_SCHEMA = "document_source string, file_modified timestamp_ntz"
_FIXED = {"vehicle": "vehicle", "driver": "vehicle_driver", "distance": "distance"}


@dataclass
class Settings:
    """Configuration tables a run needs: roster, depot, gazetteer and routes."""

    roster: DataFrame
    depot: DataFrame
    gazetteer: DataFrame
    routes: DataFrame

    @classmethod
    def from_store(cls, store: Store, config_name: str = "main") -> "Settings":
        return cls(
            roster=load_roster(store.depot_config, config_name),
            depot=depot_coords(store.depot_config, config_name),
            gazetteer=store.gazetteer,
            routes=store.routes,
        )


def _either(conditions: Iterable[Column]) -> Column:
    return reduce(Column.__or__, conditions, F.lit(False))


def _dated_in(years: list[int]) -> Column:
    """Documents of ``years`` as date ranges, which reach the Parquet scan."""

    def start(year: int) -> Column:
        return F.make_date(F.lit(year), F.lit(1), F.lit(1))

    return _either((F.col("document_date") >= start(y)) & (F.col("document_date") < start(y + 1)) for y in years)


@dataclass
class State:
    """The stored tables as one batch sees them."""

    delivery: DataFrame
    history: DataFrame
    discards: DataFrame
    warnings: DataFrame
    #: File drops (document_source, file_modified) earlier runs processed, if a run log is kept.
    processed_drops: DataFrame | None = None
    #: Folder of the snapshot, the summaries in it that still hold, and the deliveries added since.
    snapshot: str | None = None
    valid: frozenset = frozenset()
    added: DataFrame | None = None

    def tables(self) -> dict[str, DataFrame]:
        """The four stored tables by name."""
        return {"delivery": self.delivery, "delivery_history": self.history, "delivery_discard": self.discards, "delivery_warning": self.warnings}

    def _summary(self, name: str, schema: str) -> DataFrame | None:
        if name not in self.valid:
            return None
        return self.delivery.sparkSession.read.schema(schema).parquet(f"{self.snapshot}/{name}")

    def _with_added(self, summary: DataFrame, of_rows) -> DataFrame:
        return summary if self.added is None else summary.unionByName(of_rows(self.added).select(*summary.columns))

    def _everything(self) -> DataFrame:
        return gaps.all_deliveries(self.delivery, self.history, KEY_COLUMNS)

    def documents_of(self, years: list[int]) -> DataFrame:
        """(document_number, document_genre, document_year) of the live and archived documents of ``years``."""
        held = self._summary("documents", "document_number int, document_genre string, document_year int")
        columns = ["document_number", "document_genre", "document_year"]
        if held is None:
            return with_document_year(self._everything().filter(_dated_in(years))).select(*columns)
        return self._with_added(held, with_document_year).filter(F.col("document_year").isin(years)).select(*columns)

    def files_of(self, years: list[str]) -> DataFrame:
        """(document_source, page_number, recording_date) stored or archived from files whose names begin with ``years``."""
        columns = ["document_source", "page_number", "recording_date"]
        held = self._summary("files", "document_source string, page_number int, recording_date timestamp_ntz, file_year string")
        if held is None:
            return self._everything().filter(_either(F.col("document_source").startswith(y) for y in years)).select(*columns)
        return self._with_added(held, _with_file_year).filter(F.col("file_year").isin(years)).select(*columns)

    def used_numbers(self, years: list[int] | None = None) -> DataFrame:
        """Intervals of used document numbers (see ``gaps.used_numbers``) of ``years``, by default of all."""
        held = self._summary("used_numbers", "first_number long, last_number long, month int, document_year int")
        rows = self._everything() if held is None else self.added
        if years is not None:
            rows = rows.filter(_dated_in(years)) if rows is not None else None
            held = held.filter(F.col("document_year").isin(years)) if held is not None else None
        if rows is None:
            return held
        new = gaps.used_numbers(rows)
        return new if held is None else gaps.merged_numbers(held.unionByName(new.select(*held.columns)))

    def city_distances(self) -> DataFrame:
        """What each city's stored distances have in common (see ``geo.distance_summary``)."""
        held = self._summary("city_distances", "delivery_city string, lowest decimal(7,2), highest decimal(7,2), some_missing boolean")
        if held is None:
            return geo.distance_summary(self.delivery)
        return self._with_added(held, geo.distance_summary)


def _with_file_year(rows: DataFrame) -> DataFrame:
    return rows.withColumn("file_year", F.substring("document_source", 1, 4))


def _latest_status(rows: DataFrame, events: DataFrame | None, kind: str) -> DataFrame:
    """Rows with ``status`` replaced by their latest status event, if any."""
    if events is None:
        return rows
    latest = (
        events.filter(F.col("kind") == kind)
        .groupBy("id")
        .agg(F.max_by("status", "batch_id").alias("_latest"))
    )
    return rows.join(latest, "id", "left").withColumn(
        "status", F.coalesce(F.col("_latest"), F.col("status"))
    ).drop("_latest")


def _latest_versions(base: DataFrame, added: DataFrame) -> DataFrame:
    """Quarantine rows with each id at its latest version: a logged row replaces an older one.

    Runs append new quarantine rows, and operators append completed versions
    of existing ones; the version of the highest batch id wins, and a base row
    loses to any logged version.
    """
    versions = base.withColumn("batch_id", F.lit("")).unionByName(added.select(*DISCARD_COLUMNS, "batch_id"))
    latest = versions.groupBy("id").agg(F.max_by(F.struct(*DISCARD_COLUMNS), "batch_id").alias("_row"))
    return latest.select("_row.*")


def _with_fixes(delivery: DataFrame, fixes: DataFrame | None) -> DataFrame:
    """Deliveries with the latest repaired plate, driver and distance of each."""
    if fixes is None:
        return delivery
    latest = fixes.groupBy("id").agg(
        *[F.max_by("value", F.when(F.col("field") == field, F.col("batch_id"))).alias(f"_{column}") for field, column in _FIXED.items()]
    )
    fixed = {c: F.coalesce(F.col(f"_{c}").cast(delivery.schema[c].dataType), F.col(c)) for c in _FIXED.values()}
    return delivery.join(latest, "id", "left").withColumns(fixed).select(*DELIVERY_COLUMNS)


def _with_batch(schema: T.StructType, *more: T.StructField) -> T.StructType:
    return T.StructType([*more, *schema.fields, T.StructField("batch_id", T.StringType())])


def load_state(spark: SparkSession, store: str, log: str | None = None, follow_warnings: bool = True) -> State:
    """The base store or the last snapshot, plus the committed batches since.

    With ``follow_warnings`` every quarantined page is open or closed as its
    warning is, also where the stored tables disagree.
    """
    snapshot = last_snapshot(spark, log)
    since = snapshot.batch_id if snapshot else ""
    base = Store(spark, snapshot.path if snapshot else store)

    def new(table: str, schema) -> DataFrame | None:
        return logged(spark, log, table, schema, after=since)

    delivery, history = base.delivery.select(*DELIVERY_COLUMNS), base.delivery_history.select(*DELIVERY_COLUMNS)
    discards, warning_rows = base.delivery_discard.select(*DISCARD_COLUMNS), base.delivery_warning.select(*WARNING_COLUMNS)
    added = new("delivery", _with_batch(DELIVERY_SCHEMA))
    if added is not None:
        added = added.select(*DELIVERY_COLUMNS)
        delivery = delivery.unionByName(added)
    if (versions := new("delivery_discard", _with_batch(DISCARD_SCHEMA))) is not None:
        discards = _latest_versions(discards, versions)
    if (raised := new("delivery_warning", _with_batch(WARNING_SCHEMA))) is not None:
        warning_rows = warning_rows.unionByName(raised.select(*WARNING_COLUMNS))
    delivery = _with_fixes(delivery, new("value_fixes", "id long, field string, value string, batch_id string"))
    archived = new("archived", _with_batch(DELIVERY_SCHEMA, T.StructField("delivery_id", T.LongType())))
    if archived is not None:
        delivery = delivery.join(archived.select(F.col("delivery_id").alias("id")), "id", "left_anti").select(*DELIVERY_COLUMNS)
        history = history.unionByName(archived.select(*DELIVERY_COLUMNS))
    events = new("status_events", "id long, kind string, status boolean, reason string, batch_id string")
    warning_rows, discards = _latest_status(warning_rows, events, "warning"), _latest_status(discards, events, "discard")
    drops = new("outcomes", f"{_DROP_SCHEMA}, batch_id string")
    if snapshot:
        earlier = spark.read.schema(f"{_DROP_SCHEMA}, batch_id string").parquet(f"{snapshot.path}/processed_drops")
        drops = earlier if drops is None else earlier.unionByName(drops)
    if (withdrawn := new("withdrawn", "table_name string, id long, batch_id string")) is not None:

        def kept(rows: DataFrame, table: str) -> DataFrame:
            return rows.join(withdrawn.filter(F.col("table_name") == table).select("id"), "id", "left_anti").select(*rows.columns)

        delivery, history = kept(delivery, "delivery"), kept(history, "delivery_history")
        discards, warning_rows = kept(discards, "delivery_discard"), kept(warning_rows, "delivery_warning")
    reread = new("withdrawn_files", "document_source string, batch_id string")
    if reread is not None and drops is not None:
        last = reread.groupBy("document_source").agg(F.max("batch_id").alias("_withdrawn"))
        drops = drops.join(last, "document_source", "left").filter("_withdrawn is null or batch_id > _withdrawn").drop("_withdrawn")
    if follow_warnings:
        current = warnings.sync_discard_status(discards, warning_rows).select("id", "status")
        discards = discards.drop("status").join(current, "id").select(*DISCARD_COLUMNS)
    valid = frozenset()
    if snapshot:
        written = commits(spark, log).filter(F.col("batch_id") > since).select(F.explode("tables").alias("name")).distinct()
        changed = {r.name for r in written.collect()}
        valid = frozenset(name for name, by in INVALIDATED_BY.items() if not by & changed)
    return State(
        delivery=delivery,
        history=history,
        discards=discards,
        warnings=warning_rows,
        processed_drops=drops,
        snapshot=snapshot.path if snapshot else None,
        valid=valid,
        added=added,
    )


def take_snapshot(spark: SparkSession, store: str, log: str) -> str:
    """Write the current tables and their summaries as a snapshot, from which later runs start; returns its folder.

    It counts from the moment it is listed.  If the work breaks off before that,
    nothing changes.  Earlier snapshots and batches stay on disk until the log's
    owner removes them.
    """
    batch_id = last_batch_id(spark, log)
    state = load_state(spark, store, log, follow_warnings=False)
    path = log_path(log, f"snapshot-{batch_id}-{uuid.uuid4().hex[:8]}")
    for name, rows in state.tables().items():
        # In ranges of dates, so that a scan for one period skips the files of others.
        by = "document_date" if "document_date" in rows.columns else "message_date"
        rows.repartitionByRange(by).sortWithinPartitions(by).write.parquet(f"{path}/{name}.parquet")
    drops = state.processed_drops
    if drops is None:
        drops = spark.createDataFrame([], f"{_DROP_SCHEMA}, batch_id string")
    drops.select("document_source", "file_modified", "batch_id").distinct().write.parquet(f"{path}/processed_drops")
    written = State(*(Store(spark, path).table(name) for name in state.tables()))
    everything = written._everything()
    with_document_year(everything).select("document_number", "document_genre", "document_year").repartitionByRange("document_year", "document_number").write.partitionBy(
        "document_year"
    ).parquet(f"{path}/documents")
    _with_file_year(everything).select("document_source", "page_number", "recording_date", "file_year").repartitionByRange("file_year", "document_source").write.partitionBy(
        "file_year"
    ).parquet(f"{path}/files")
    written.used_numbers().repartitionByRange("document_year", "first_number").write.partitionBy("document_year").parquet(f"{path}/used_numbers")
    geo.distance_summary(written.delivery).write.parquet(f"{path}/city_distances")
    commits(spark, log).coalesce(1).write.parquet(f"{path}/commits")
    spark.createDataFrame([(batch_id, path)], SNAPSHOT_SCHEMA).write.mode("append").parquet(log_path(log, "snapshots"))
    return path


def batches_since_snapshot(spark: SparkSession, log: str) -> int:
    snapshot = last_snapshot(spark, log)
    return commits(spark, log).filter(F.col("batch_id") > (snapshot.batch_id if snapshot else "")).count()
