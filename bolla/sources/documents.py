"""Binary delivery-note documents to page text rows.

Each file is decoded on an executor by a plug-in decoder ``bytes ->
list[str]`` (one string per page) through ``mapInPandas``.  A file that cannot
be decoded gives one row with ``page_number`` 0, no text and the error message,
so a bad file never stops the job; ``readable_pages`` and ``unreadable_files``
tell the two apart.

``pdf.pdf_pages`` reads PDF files, and ``form_feed_decoder`` plain-text
renderings whose pages are separated by form feeds (the layout text extractors
such as ``pdftotext`` write).
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BytesDecoder = Callable[[bytes], list[str]]

#: Page rows as decoded, with the reason a file could not be read.
DECODED_SCHEMA = (
    "document_source string, page_number int, page_text string, file_modified timestamp_ntz, decode_error string"
)


def form_feed_decoder(encoding: str = "utf-8") -> BytesDecoder:
    """Decoder for text renderings: pages separated by form feeds, a trailing one ignored."""

    def decode(content: bytes) -> list[str]:
        text = content.decode(encoding)
        pages = text.split("\f")
        if len(pages) > 1 and pages[-1] == "":
            pages.pop()
        return pages

    return decode


def read_documents(spark: SparkSession, folder: str, glob: str = "*.pdf") -> DataFrame:
    """Binary files of one folder (top level only) whose name matches ``glob``."""
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "false")
        .load(folder)
    )


def document_pages(files: DataFrame, decoder: BytesDecoder) -> DataFrame:
    """One row per page of every file: base name, 1-based page, text, modification time.

    ``files`` has the ``binaryFile`` columns path, modificationTime and
    content.  Only those columns cross to Python, and the pages of one file
    are handed back before the next file is decoded.
    """

    def decode_batches(batches):
        for files_of_batch in batches:
            for path, modified, content in files_of_batch.itertuples(index=False):
                try:
                    pages = [(number, text, None) for number, text in enumerate(decoder(bytes(content)), start=1)]
                except Exception as exc:  # any decoder failure becomes an error row
                    pages = [(0, None, f"{type(exc).__name__}: {exc}")]
                rows = pd.DataFrame(pages, columns=["page_number", "page_text", "decode_error"])
                yield rows.assign(document_source=posixpath.basename(path), file_modified=modified).astype({"page_number": "int32"})

    return files.select(
        "path", F.col("modificationTime").cast("timestamp_ntz").alias("modificationTime"), "content"
    ).mapInPandas(decode_batches, DECODED_SCHEMA)


def readable_pages(decoded: DataFrame) -> DataFrame:
    """The decoded pages in the inbox page layout."""
    return decoded.filter("decode_error is null").drop("decode_error")


def unreadable_files(decoded: DataFrame) -> DataFrame:
    """Files that could not be decoded, and why; they are no rejected pages."""
    return decoded.filter("decode_error is not null").select("document_source", "file_modified", "decode_error")
