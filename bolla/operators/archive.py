"""The year-end move of old deliveries from the live table to the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Columns that name one document in the archive, each set on its own.
ARCHIVE_KEYS = (["document_number", "document_genre", "document_date"], ["document_source", "page_number"])


def closed_deliveries(delivery: DataFrame, history: DataFrame, year: int) -> DataFrame:
    """Deliveries of documents dated before ``year``, with ``archived``: whether they can move.

    A delivery stays if another one that would move, or an archived one, has
    the same key; of two that share a key both stay.  NULL keys equal nothing.
    """
    closed = delivery.filter(F.col("document_date") < F.make_date(F.lit(year), F.lit(1), F.lit(1)))
    flagged = closed
    for place, key in enumerate(ARCHIVE_KEYS):
        keys = closed.select(*key).unionByName(history.select(*key))
        shared = keys.groupBy(*key).count().filter("count > 1").select(*key, F.lit(True).alias(f"_shared_{place}"))
        flagged = flagged.join(shared, key, "left")
    stays = F.coalesce("_shared_0", "_shared_1", F.lit(False))
    return flagged.select(*[F.col(c) for c in delivery.columns], (~stays).alias("archived"))
