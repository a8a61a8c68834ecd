"""Field extraction in Spark equals a plain line-by-line reading of generated pages.

Pages are generated with accented letters, tabs, stray punctuation, bare LF
line ends, both consignee layouts, optional headings and optional driver
lines.  All texts are made up for the test.
"""

import datetime as dt
import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from bolla.operators.extract import extract_fields

WORD = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyzÀÈÉÌÒÙàèéìòù0123456789_"
COMPANY_CHARS = WORD + " \t.&-'/,()#"
CITY_CHARS = WORD + " \t'-.,"


def dotted(n: int) -> str:
    return f"{n:,}".replace(",", ".")


@st.composite
def pages(draw):
    number = draw(st.integers(0, 2_000_000))
    genre = draw(st.text(alphabet="ABab1_", min_size=1, max_size=3))
    day, month = draw(st.integers(1, 31)), draw(st.integers(1, 13))
    year = draw(st.integers(2000, 2030))
    company = draw(st.text(alphabet=COMPANY_CHARS, min_size=0, max_size=20))
    city = draw(st.text(alphabet=CITY_CHARS, min_size=0, max_size=15))
    zipcode = draw(st.sampled_from(["47121 ", "", "123 ", "00000"]))
    province = draw(st.sampled_from(["(FC)", "FC", "(F)", "(FCX)"]))
    qty = draw(st.integers(0, 99_999_999))
    unit = draw(st.sampled_from(["L", "KG", "LT"]))
    decimals = draw(st.sampled_from(["000", "500", "000"]))
    heading = draw(st.booleans())
    plate = draw(st.text(alphabet=WORD, min_size=5, max_size=8))
    driver = draw(st.one_of(st.none(), st.text(alphabet=WORD + " ", min_size=0, max_size=12)))
    layout = draw(st.sampled_from(["dx", "sx", "none"]))
    eol = draw(st.sampled_from(["\r\n", "\r\n", "\n"]))
    lines = ["DITTA - Documento di trasporto", f"Num. D.D.T. {dotted(number)}/{genre} Data D.D.T. "
             f"{day:02d}/{month:02d}/{year} Pag 1"]
    if layout == "dx":
        lines += ["Luogo di consegna", company, "Via Roma 1", f"{zipcode} {city} {province}".lstrip(), "Telefono"]
    elif layout == "sx":
        lines += ["Luogo di partenza: DEPOSITO", company, f"{zipcode} {city} {province}", "Causale"]
    if heading:
        lines.append("Quantità Prezzo")
    lines += [f"Gasolio {unit} {dotted(qty)},{decimals} 1,500", "Peso soggetto accisa", plate]
    if driver is not None:
        lines.append(driver)
    lines += ["Targa automezzo", "Firma"]
    return eol.join(lines) + eol


def made_of(text: str, extra: str) -> bool:
    return text != "" and all(c.isalnum() or c in "_" + extra for c in text)


def place(line: str, short_postcode: bool) -> str | None:
    """The city of a line with postcode and province."""
    head, space, province = line.rpartition(" ")
    bare = province.removeprefix("(").removesuffix(")")
    if not space or len(bare) != 2 or not made_of(bare, ""):
        return None
    digits = len(head) - len(head.lstrip("0123456789"))
    if not short_postcode:
        city = head[6:]
        return city if digits >= 5 and head[5:6] == " " and made_of(city, "\t '.-") else None
    for n in range(min(digits, 5), -1, -1):
        for rest in (head[n:].removeprefix(" "), head[n:]):
            if made_of(rest, "\t '.-"):
                return rest
    return None


def amount(text: str, last: bool = False) -> str | None:
    found = [m for m in re.finditer(r"(?= (?:L|KG) ([0-9.]+),000\s)", text) if not last or m.start() > 0]
    return found[-1 if last else 0][1] if found else None


def python_model(text: str) -> tuple:
    """The fields of a page, read line by line."""
    ended = text.replace("\r\n", "\n").split("\n")
    lines = [*ended, "", "", "", ""]
    number = genre = date = company = city = quantity = raw_vehicle = raw_driver = None
    header = re.search(r"Num\. D\.D\.T\. ([0-9.]+)/(\w\w) Data D\.D\.T\. (\d\d/\d\d/\d{4}) Pag", text)
    if header:
        try:
            date = dt.datetime.strptime(header[3], "%d/%m/%Y").date()
            number, genre = int(header[1].replace(".", "")), header[2].upper()
        except ValueError:
            date = None
    for i in range(len(ended)):
        found = place(lines[i + 3], True)
        if lines[i] == "Luogo di consegna" and made_of(lines[i + 1], "\t .&-'/()") and lines[i + 2] and found and lines[i + 4] == "Telefono":
            company, city = lines[i + 1], found
            break
    else:
        for i in range(len(ended)):
            found = place(lines[i + 2], False)
            if lines[i].startswith("Luogo di partenza: ") and len(lines[i]) > 19 and made_of(lines[i + 1], "\t .&-'/") and found:
                company, city = lines[i + 1], found
                break
    if company:
        company, city = company.upper().strip(), city.upper().strip()
    for i in range(len(ended)):
        end = "\n" if i < len(ended) - 1 else ""
        following = lines[i + 1] + ("\n" if i < len(ended) - 2 else "")
        digits = (lines[i] == "Quantità Prezzo" and amount(following, last=True)) or amount(lines[i] + end)
        if digits:
            value = int(digits.replace(".", "") or -1)
            quantity = value if 0 <= value < 2**31 else None
            break
    for i in range(len(ended)):
        if lines[i] == "Peso soggetto accisa" and len(lines[i + 1]) == 7 and made_of(lines[i + 1], ""):
            driver = made_of(lines[i + 2], " ") and lines[i + 3].startswith("Targa automezzo")
            if driver or lines[i + 2].startswith("Targa automezzo"):
                raw_vehicle, raw_driver = lines[i + 1].upper(), lines[i + 2].upper() if driver else None
                break
    return number, genre, date, company, city, quantity, raw_vehicle, raw_driver


HEAD = ["Num. D.D.T. 1.234/aa Data D.D.T. 05/03/2024 Pag 1"]
TAIL = ["Peso soggetto accisa", "AB123CD", "Rossi", "Targa automezzo"]


@pytest.mark.parametrize(
    ("lines", "expected"),
    [
        (
            ["Luogo di consegna", "Alfa & Figli S.r.l.", "Via Roma 1", "47121 Forlì (FC)", "Telefono", "Quantità Prezzo", "Gasolio L 12.500,000 1,25", *TAIL],
            ("ALFA & FIGLI S.R.L.", "FORLÌ", 12500, "AB123CD", "ROSSI"),
        ),
        (
            ["Luogo di partenza: Deposito", "Beta Spa", "42121 Reggio Emilia RE", "Gasolio KG 7,000 1,25", *TAIL[:2], TAIL[3]],
            ("BETA SPA", "REGGIO EMILIA", 7, "AB123CD", None),
        ),
        # Announcing words in the middle of a line announce nothing.
        (["Il Luogo di consegna", "Alfa", "Via Roma 1", "47121 Forlì (FC)", "Telefono", "Gasolio L 1,500 x"], (None, None, None, None, None)),
        (["x Peso soggetto accisa", "AB123CD", "Targa automezzo"], (None, None, None, None, None)),
        (["Peso soggetto accisa", "AB123CD", "Mario Targa automezzo"], (None, None, None, None, None)),
        # Below the heading, the last amount of the line counts; elsewhere the first one.
        (["Quantità Prezzo", "A L 1,000 B KG 2,000 x"], (None, None, 2, None, None)),
        (["A L 1,000 B KG 2,000 x"], (None, None, 1, None, None)),
    ],
)
def test_pages_by_hand(spark, lines, expected):
    text = "\r\n".join([*HEAD, *lines]) + "\r\n"
    row = extract_fields(spark.createDataFrame([("a.pdf", 1, text)], "document_source string, page_number int, page_text string")).first()
    assert (row.document_number, row.document_genre, row.document_date) == (1234, "AA", dt.date(2024, 3, 5))
    assert (row.company_name, row.delivery_city, row.quantity, row.raw_vehicle, row.raw_driver) == expected
    assert python_model(text)[3:] == expected


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(pages(), min_size=40, max_size=40))
def test_spark_extraction_equals_the_model(spark, texts):
    df = spark.createDataFrame([(f"doc_{i}.pdf", 1, t) for i, t in enumerate(texts)],
                               "document_source string, page_number int, page_text string")
    got = {
        r.document_source: (r.document_number, r.document_genre, r.document_date, r.company_name, r.delivery_city,
                            r.quantity, r.raw_vehicle, r.raw_driver)
        for r in extract_fields(df).collect()
    }
    for i, t in enumerate(texts):
        assert got[f"doc_{i}.pdf"] == python_model(t), repr(t)
