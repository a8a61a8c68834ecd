"""Column lists and schemas of the stored tables."""

from __future__ import annotations

from pyspark.sql import types as T

#: The ten business fields of a delivery, in table order.
BUSINESS_COLUMNS = [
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

#: The fourteen columns of ``delivery`` and ``delivery_history``.
DELIVERY_COLUMNS = ["id", *BUSINESS_COLUMNS, "document_source", "page_number", "recording_date"]

#: Columns of ``delivery_discard``.
DISCARD_COLUMNS = [
    "id",
    "id_warning_message",
    *BUSINESS_COLUMNS,
    "document_source",
    "page_number",
    "recording_date",
    "status",
]

#: Columns of ``delivery_warning``.
WARNING_COLUMNS = ["id", "message_genre", "message_text", "message_date", "status"]

DISTANCE_TYPE = T.DecimalType(7, 2)

BUSINESS_SCHEMA = T.StructType(
    [
        T.StructField("document_number", T.IntegerType()),
        T.StructField("document_genre", T.StringType()),
        T.StructField("document_date", T.DateType()),
        T.StructField("company_name", T.StringType()),
        T.StructField("delivery_city", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("delivery_date", T.DateType()),
        T.StructField("vehicle", T.StringType()),
        T.StructField("vehicle_driver", T.StringType()),
        T.StructField("distance", DISTANCE_TYPE),
    ]
)

DELIVERY_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType())]
    + list(BUSINESS_SCHEMA.fields)
    + [
        T.StructField("document_source", T.StringType()),
        T.StructField("page_number", T.IntegerType()),
        T.StructField("recording_date", T.TimestampNTZType()),
    ]
)

DISCARD_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType()), T.StructField("id_warning_message", T.LongType())]
    + list(BUSINESS_SCHEMA.fields)
    + [
        T.StructField("document_source", T.StringType()),
        T.StructField("page_number", T.IntegerType()),
        T.StructField("recording_date", T.TimestampNTZType()),
        T.StructField("status", T.BooleanType()),
    ]
)

WARNING_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("message_genre", T.StringType()),
        T.StructField("message_text", T.StringType()),
        T.StructField("message_date", T.TimestampNTZType()),
        T.StructField("status", T.BooleanType()),
    ]
)

PAGE_SCHEMA = T.StructType(
    [
        T.StructField("document_source", T.StringType()),
        T.StructField("page_number", T.IntegerType()),
        T.StructField("page_text", T.StringType()),
        T.StructField("file_modified", T.TimestampNTZType()),
    ]
)
