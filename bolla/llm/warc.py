"""Web archives without repeated payloads.

Records are WARC 1.1.  Spark's text writer stores them: a record is one
"line", whose separator is the two line ends that close a WARC record.  So
archives are committed like any Spark output, on any storage, and survive lost
executors.  Reading goes by each record's declared length.
"""

from __future__ import annotations

import gzip
from collections.abc import Iterator
from io import BytesIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bolla.llm.storage import written

_LINE = "\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def resolve_revisits(records: DataFrame, least_bytes: int = 100) -> DataFrame:
    """``records`` (record_id, url, payload) with ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to``.

    Of records with equal payloads of at least ``least_bytes``, the smallest
    id is the ``response``, the others are a ``revisit`` of it.  Only ids and
    digests are shuffled to find them.

    A null payload is empty.  Null ids never answer for others.  Rows that
    share the smallest id are all responses.
    """
    payload = F.coalesce(F.col("payload"), F.lit(b""))
    digested = records.select("record_id", "url", payload.alias("payload")).select(
        "*", F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha2("payload", 256).alias("payload_digest")
    )
    headers = written(digested.select("record_id", "payload_bytes", "payload_digest"), "headers")
    originals = (
        headers.filter(F.col("payload_bytes") >= least_bytes)
        .groupBy("payload_digest")
        .agg(F.min("record_id").alias("refers_to"), F.count("*").alias("copies"))
        .filter("copies > 1")
        .drop("copies")
    )
    revisits = (
        headers.filter(F.col("payload_bytes") >= least_bytes)
        .join(originals, "payload_digest")
        .filter("record_id > refers_to")
        .select("record_id", "payload_digest", "refers_to")
        .distinct()
    )
    return digested.join(written(revisits, "revisits"), ["record_id", "payload_digest"], "left").select(
        "record_id",
        "url",
        "payload",
        "payload_bytes",
        "payload_digest",
        F.when(F.col("refers_to").isNull(), "response").otherwise("revisit").alias("record_type"),
        "refers_to",
    )


def _header(written_at: str) -> Column:
    def line(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value, F.lit(_LINE))

    def uri(record: Column) -> Column:
        return F.concat(F.lit("<urn:record:"), record.cast("string"), F.lit(">"))

    kept = F.when(F.col("record_type") == "response", F.col("payload_bytes")).otherwise(0).cast("string")
    return F.concat(
        F.lit(f"WARC/1.1{_LINE}"),
        line("WARC-Type", F.col("record_type")),
        line("WARC-Record-ID", F.coalesce(uri(F.col("record_id")), F.lit("<urn:record:>"))),
        line("WARC-Date", F.lit(written_at)),
        F.coalesce(line("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]", "")), F.lit("")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("payload_digest"))),
        line("WARC-Payload-Length", F.col("payload_bytes").cast("string")),
        F.coalesce(line("WARC-Refers-To", uri(F.col("refers_to"))), F.lit("")),
        F.when(F.col("record_type") == "revisit", F.lit(f"WARC-Profile: {_PROFILE}{_LINE}")).otherwise(""),
        line("Content-Type", F.lit("text/html")),
        line("Content-Length", kept),
        F.lit(_LINE),
    )


def write_archives(resolved: DataFrame, path: str, written_at: str) -> None:
    """Write what ``resolve_revisits`` gives as gzipped archives in the new folder ``path``; revisits carry no payload.

    ``written_at`` is the WARC-Date of the fresh headers, like 2024-01-31T00:00:00Z.
    """
    body = F.when(F.col("record_type") == "response", F.col("payload")).otherwise(F.lit(b""))
    record = F.concat(_header(written_at).cast("binary"), body).cast("string")
    resolved.select(record).write.option("lineSep", _LINE * 2).option("compression", "gzip").text(path)


def parse_archive(stream: BytesIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (by lower-case name) and content block of each record of an archive."""
    while first := stream.readline():
        if not first.strip():
            continue
        if not first.startswith(b"WARC/"):
            raise ValueError(f"not the start of a record: {first[:40]!r}")
        fields = {}
        while line := stream.readline().strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.lower()] = value.strip()
        yield fields, stream.read(int(fields["content-length"]))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records of the gzipped archives in ``path``, ids as strings (null if absent); see ``resolve_revisits``."""
    names = ["record_id", "url", "payload", "payload_bytes", "payload_digest", "record_type", "refers_to"]

    def identity(uri: str | None) -> str | None:
        return uri.removeprefix("<urn:record:").removesuffix(">") or None if uri else None

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.string(), pa.string(), pa.binary(), pa.int64(), pa.string(), pa.string(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows, held = [], 0
                for fields, block in parse_archive(gzip.GzipFile(fileobj=pa.BufferReader(content.as_buffer()))):
                    rows.append(
                        (
                            identity(fields.get("warc-record-id")),
                            fields.get("warc-target-uri"),
                            block,
                            int(fields["warc-payload-length"]),
                            fields["warc-payload-digest"].removeprefix("sha256:"),
                            fields["warc-type"],
                            identity(fields.get("warc-refers-to")),
                        )
                    )
                    held += len(block)
                    if held > 8 << 20 or len(rows) >= 10_000:
                        yield batch_of(rows)
                        rows, held = [], 0
                if rows:
                    yield batch_of(rows)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select("content").mapInArrow(
        read,
        "record_id string, url string, payload binary, payload_bytes bigint, payload_digest string, record_type string, refers_to string",
    )
