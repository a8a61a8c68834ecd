"""Depot settings from a JSON file: depot coordinates and the ordered roster.

The file holds one settings object or an array of them.  Objects are kept
when every ``key=value`` condition holds; a condition whose value is None
keeps every object.  The result has the layout of the ``depot_config``
table, so ``operators.roster`` reads either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SETTINGS_SCHEMA = (
    "config_name string, departure_coords array<double>, "
    "members array<struct<vehicle:string,driver:string>>, valid_from date"
)


def read_settings(spark: SparkSession, path: str, **match) -> DataFrame:
    """Settings objects of a JSON file that match every ``key=value`` given."""
    settings = spark.read.schema(SETTINGS_SCHEMA).option("multiLine", "true").json(path)
    for key, value in match.items():
        if value is not None:
            settings = settings.filter(F.col(key) == F.lit(value))
    return settings
