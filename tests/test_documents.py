"""Binary documents to pages and typed records, on files made up for the test."""

import datetime as dt
import zlib

import pytest

from bolla.operators.extract import extract_fields
from bolla.sources.documents import document_pages, form_feed_decoder, readable_pages, unreadable_files
from bolla.sources.pdf import pdf_pages

NOTE = [
    "Num. D.D.T. 1.234/AA Data D.D.T. 05/03/2024 Pag 9",
    "Luogo di consegna",
    "Però & Figli S.r.l.",
    "Via Roma 1",
    "12345 Forlì (FC)",
    "Telefono",
    "Quantità Prezzo",
    "Gasolio L 2.500,000 1,1",
    "Peso soggetto accisa",
    "AB123CD",
    "Rossi",
    "Targa automezzo",
]


def drawing(lines):
    shown = " T*\n".join("(%s) Tj" % line.replace("\\", r"\\").replace("(", r"\(").replace(")", r"\)") for line in lines)
    return f"BT /F1 9 Tf 12 TL 40 800 Td\n{shown}\nET".encode("cp1252")


def pdf(pages, order, packed=True):
    """A PDF file with the given drawings, stored as listed and shown in ``order``."""
    kids = " ".join(f"{10 + 2 * n} 0 R" for n in order)
    parts = [b"%PDF-1.4\n1 0 obj\n<< /Type /Catalog /Pages 2 0 R >>\nendobj\n"]
    parts.append(f"2 0 obj\n<< /Type /Pages /Count {len(order)} /Kids [{kids}] >>\nendobj\n".encode())
    for n, content in enumerate(pages):
        data = zlib.compress(content) if packed else content
        flate = " /Filter /FlateDecode" if packed else ""
        parts.append(f"{10 + 2 * n} 0 obj\n<< /Type /Page /Parent 2 0 R /Contents {11 + 2 * n} 0 R >>\nendobj\n".encode())
        parts.append(f"{11 + 2 * n} 0 obj\n<< /Length {len(data)}{flate} >>\nstream\n".encode() + data + b"\nendstream\nendobj\n")
    return b"".join(parts) + b"trailer\n<< /Root 1 0 R >>\n%%EOF\n"


@pytest.mark.parametrize("packed", [True, False])
def test_pages_come_in_shown_order(packed):
    picture = b"q 100 0 0 100 0 0 cm /Im1 Do Q"
    content = pdf([drawing(["second (2)", "", "back\\slash"]), drawing(["first"]), picture], [1, 0, 2], packed)
    assert pdf_pages(content) == ["first\r\n", "second (2)\r\n\r\nback\\slash\r\n", ""]


def test_lines_are_read_from_top_to_bottom():
    moved = b"BT 1 0 0 1 40 100 Tm (low) Tj ET BT /F1 9 Tf 40 700 Td [(hi) -20 (gh)] TJ 17 0 Td (er) Tj (\\350) ' ET"
    assert pdf_pages(pdf([moved], [0])) == ["higher\xe8\r\nlow\r\n"]


@pytest.mark.parametrize(
    "commands",
    [
        b"BT /F1 10 Tf 40 700 Td [(Luogo) -278 (di) -278 (conse) 15 (gna)] TJ ET",
        b"BT /F1 10 Tf 40 700 Td (Luogo) Tj 31 0 Td (di) Tj 11 0 Td (conse) Tj (gna) Tj ET",
        b"BT /F1 10 Tf 1 0 0 1 71 700 Tm (di) Tj 1 0 0 1 40 700 Tm (Luogo) Tj 1 0 0 1 82 700 Tm (consegna) Tj ET",
    ],
)
def test_words_parted_by_space_alone(commands):
    assert pdf_pages(pdf([commands], [0])) == ["Luogo di consegna\r\n"]


def test_text_moved_with_the_page():
    moved = b"q 1 0 0 1 0 100 cm BT /F1 9 Tf 40 0 Td (second) Tj ET Q q 2 0 0 2 0 0 cm 1 0 0 1 0 150 cm BT 20 0 Td (first) Tj ET Q BT 40 50 Td (third) Tj ET"
    assert pdf_pages(pdf([moved], [0])) == ["first\r\nsecond\r\nthird\r\n"]


def test_fonts_that_cannot_be_read_are_refused():
    font = b"9 0 obj\n<< /Type /Font /Subtype /Type0 /Encoding /Identity-H >>\nendobj\n"
    with pytest.raises(ValueError, match="fonts"):
        pdf_pages(pdf([drawing(["x"])], [0]) + font)


@pytest.mark.parametrize("content", [b"", b"\xff\xd8\xff\xe0 picture", b"%PDF-1.4 cut off"])
def test_other_files_are_refused(content):
    with pytest.raises(ValueError):
        pdf_pages(content)


def test_files_become_typed_records(spark):
    at = dt.datetime(2024, 3, 6)
    files = spark.createDataFrame(
        [("in/a.pdf", at, pdf([drawing(NOTE), b""], [0, 1])), ("in/b.pdf", at, b""), ("in/c.pdf", at, None)],
        "path string, modificationTime timestamp_ntz, content binary",
    )
    decoded = document_pages(files, pdf_pages)
    first, second = extract_fields(readable_pages(decoded)).orderBy("page_number").collect()
    assert (first.document_source, first.document_number, first.document_genre) == ("a.pdf", 1234, "AA")
    assert (first.document_date, first.company_name, first.delivery_city) == (dt.date(2024, 3, 5), "PERÒ & FIGLI S.R.L.", "FORLÌ")
    assert (first.quantity, first.raw_vehicle, first.raw_driver, first.file_modified) == (2500, "AB123CD", "ROSSI", at)
    assert (second.page_number, second.n_errors, second.document_number) == (2, 4, None)
    assert {row.document_source for row in unreadable_files(decoded).collect()} == {"b.pdf", "c.pdf"}


def test_form_feeds_separate_pages():
    assert form_feed_decoder()(b"one\ftwo\f") == ["one", "two"]
