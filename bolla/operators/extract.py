"""Field extraction from page text.

Every function takes a DataFrame with a text column (``page_text`` by default)
and adds typed columns; all work is done by built-in functions on the
page's lines, so a page never leaves the JVM.  Matching is case-sensitive and
takes the first place that follows the rule.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import patterns as P
from ..functions.text import clean_name, day_first_date, dotted_int

#: Working columns: the lines of a page, and the places of the lines at which its blocks start (NULL if there is none).
_LINES, _CONSIGNEE, _DEPARTURE, _EXCISE = "_lines", "_consignee", "_departure", "_excise"
#: The header line's part that holds number, genre and date, so that the page is searched for it once.
_HEADER = "_header"
#: Number and date of that part, parsed once for the fields that need both.
_NUMBER, _DATE = "_number", "_date"

#: With this many file splits per core, the last ones to end no longer matter.
SPLITS_PER_CORE = 4


def _group(text: Column, pattern: str, group: int) -> Column:
    """Group of the leftmost match; '' (no match or empty group) becomes NULL."""
    return F.nullif(F.regexp_extract(text, pattern, group), F.lit(""))


def _line(at: str | Column, n: int) -> Column:
    """The n-th line from the place ``at``; NULL beyond the last one, or if there is no such place."""
    return F.get(_LINES, (F.col(at) if isinstance(at, str) else at) + n)


def _first_place(rule: Callable[[Callable[[int], Column]], Column]) -> Column:
    """The first line from which on ``rule`` holds, else NULL; ``rule`` gets a function that returns the n-th line from there."""
    places = F.sequence(F.lit(0), F.size(_LINES) - 1)
    return F.get(F.filter(places, lambda at: F.coalesce(rule(lambda n: _line(at, n)), F.lit(False))), F.lit(0))


def _first_marked(marker: str, rule: Callable[[Callable[[int], Column]], Column]) -> Column:
    """The first line that equals ``marker`` and is followed by lines after ``rule``.

    The first marker is looked up and tried by itself.  Lines are searched one by one
    only on pages where it isn't the right one.
    """
    first = (F.array_position(_LINES, marker) - 1).cast("int")
    elsewhere = _first_place(lambda line: (line(0) == marker) & rule(line))
    return F.when(first >= 0, F.when(rule(lambda n: _line(first, n)), first).otherwise(elsewhere))


def _with_blocks(pages: DataFrame, text_col: str) -> DataFrame:
    """Pages with the working columns.

    Lines come without the CRLF or LF that ends them.  Each block is searched
    once, as a column that several fields read; Spark drops those that none reads.
    """
    consignee = _first_marked(
        P.CONSIGNEE_LINE,
        lambda line: (line(4) == P.CONSIGNEE_END_LINE) & (line(2) != "") & line(1).rlike(P.COMPANY) & line(3).rlike(P.CITY),
    )
    # Read only on pages without the other block.
    departure = F.when(
        F.col(_CONSIGNEE).isNull(),
        _first_place(
            lambda line: line(0).startswith(P.DEPARTURE_START)
            & (line(0) != P.DEPARTURE_START)
            & line(1).rlike(P.COMPANY_WITHOUT_BRACKETS)
            & line(2).rlike(P.CITY_WITH_POSTCODE)
        ),
    )
    excise = _first_marked(
        P.EXCISE_LINE,
        lambda line: line(1).rlike(P.PLATE)
        & (line(2).startswith(P.PLATE_START) | (line(2).rlike(P.DRIVER) & F.coalesce(line(3).startswith(P.PLATE_START), F.lit(False)))),
    )
    lines = spread(pages).withColumn(_LINES, F.split(F.replace(text_col, F.lit("\r\n"), F.lit("\n")), "\n"))
    return lines.withColumns({_CONSIGNEE: consignee, _EXCISE: excise}).withColumn(_DEPARTURE, departure)


def _without_blocks(pages: DataFrame) -> DataFrame:
    return pages.drop(_LINES, _CONSIGNEE, _DEPARTURE, _EXCISE, _HEADER, _NUMBER, _DATE)


def _with_header(pages: DataFrame, text_col: str) -> DataFrame:
    header = F.col(_HEADER)
    return pages.withColumn(_HEADER, F.regexp_extract(text_col, P.PATTERN_DOC_NUMBER, 0)).withColumns(
        {
            _NUMBER: dotted_int(_group(header, P.PATTERN_DOC_NUMBER, 1)),
            _DATE: day_first_date(_group(header, P.PATTERN_DOC_NUMBER, 3)),
        }
    )


def header_columns() -> dict[str, Column]:
    """Document number, genre and date; all NULL unless number and date are valid."""
    text, number, date = F.col(_HEADER), F.col(_NUMBER), F.col(_DATE)
    ok = number.isNotNull() & date.isNotNull()
    return {
        "document_number": F.when(ok, number),
        "document_genre": F.when(ok, F.upper(_group(text, P.PATTERN_DOC_NUMBER, 2))),
        "document_date": F.when(ok, date),
    }


def consignee_columns() -> dict[str, Column]:
    """Company and city from the block headed by the consignee line, else from the one beside the departure place.

    Both fields always come from the same block.
    """
    company = F.coalesce(_line(_CONSIGNEE, 1), _line(_DEPARTURE, 1))
    city = F.coalesce(
        F.regexp_extract(_line(_CONSIGNEE, 3), P.CITY, 1), F.regexp_extract(_line(_DEPARTURE, 2), P.CITY_WITH_POSTCODE, 1)
    )
    return {"company_name": clean_name(company), "delivery_city": clean_name(city)}


def quantity_columns() -> dict[str, Column]:
    """Quantity in litres or kilograms (unit dropped); NULL if absent or too big.

    The first amount on the page counts, but below the heading of the goods
    line it is the last one of that line.  Only lines that can lead to an amount
    are searched for one.
    """

    def ended(at: Column) -> Column:
        # White space must follow an amount, and the end of a line counts as such.
        return F.coalesce(F.concat(_line(at, 0), F.when(at < F.size(_LINES) - 1, "\n").otherwise("")), F.lit(""))

    def amount(at: Column) -> Column:
        below = F.when(_line(at, 0) == P.GOODS_LINE, F.regexp_extract(ended(at + 1), P.LAST_AMOUNT, 1))
        return F.coalesce(F.nullif(below, F.lit("")), F.regexp_extract(ended(at), P.AMOUNT, 1))

    places = F.filter(F.sequence(F.lit(0), F.size(_LINES) - 1), lambda at: _line(at, 0).contains(P.AMOUNT_END) | (_line(at, 0) == P.GOODS_LINE))
    found = F.transform(places, amount)
    return {"quantity": dotted_int(F.get(F.filter(found, lambda digits: digits != ""), F.lit(0)))}


def vehicle_driver_columns() -> dict[str, Column]:
    """Raw plate and optional driver line, upper-cased, before roster repair."""
    driver = F.when(_line(_EXCISE, 3).startswith(P.PLATE_START) & _line(_EXCISE, 2).rlike(P.DRIVER), _line(_EXCISE, 2))
    return {"raw_vehicle": F.upper(_line(_EXCISE, 1)), "raw_driver": F.upper(driver)}


def spread(pages: DataFrame) -> DataFrame:
    """Pages spread evenly over the cluster's cores.

    Reading page text is CPU-bound regex work.  An input stored in few file
    splits would run on few cores, and one with slightly more splits than cores
    would leave most of them waiting for the last ones, so both are repartitioned.
    An input with many splits (every very large one) is left as it is and never
    shuffled for this, and so is a stream.
    """
    if pages.isStreaming:
        return pages
    cores = pages.sparkSession.sparkContext.defaultParallelism
    splits = pages.rdd.getNumPartitions()
    if splits < cores:
        return pages.repartition(cores)
    if cores < splits < SPLITS_PER_CORE * cores:
        return pages.repartition(SPLITS_PER_CORE * cores)
    return pages


def extract_header(pages: DataFrame, text_col: str = "page_text") -> DataFrame:
    return _with_header(spread(pages), text_col).withColumns(header_columns()).drop(_HEADER, _NUMBER, _DATE)


def extract_consignee(pages: DataFrame, text_col: str = "page_text") -> DataFrame:
    return _without_blocks(_with_blocks(pages, text_col).withColumns(consignee_columns()))


def extract_quantity(pages: DataFrame, text_col: str = "page_text") -> DataFrame:
    return _without_blocks(_with_blocks(pages, text_col).withColumns(quantity_columns()))


def extract_vehicle_driver(pages: DataFrame, text_col: str = "page_text") -> DataFrame:
    return _without_blocks(_with_blocks(pages, text_col).withColumns(vehicle_driver_columns()))


def error_columns(
    number: str = "document_number",
    company: str = "company_name",
    city: str = "delivery_city",
    quantity: str = "quantity",
    vehicle: str = "raw_vehicle",
) -> dict[str, Column]:
    """Failed patterns joined by ', ' in warning order, and their count."""
    failed = [
        F.col(number).isNull(),
        F.col(company).isNull() | F.col(city).isNull(),
        F.col(quantity).isNull(),
        F.col(vehicle).isNull(),
    ]
    codes = F.array_compact(F.array(*[F.when(f, F.lit(code)) for f, code in zip(failed, P.ERROR_CODES)]))
    return {
        "errors": F.nullif(F.array_join(codes, ", "), F.lit("")),
        "n_errors": F.size(codes).cast("int"),
    }


def extract_fields(pages: DataFrame, text_col: str = "page_text") -> DataFrame:
    """All fields of the delivery-note layout plus the per-page error list.

    Adds document_number, document_genre, document_date, company_name,
    delivery_city, quantity, raw_vehicle, raw_driver, errors and n_errors.
    """
    fields = {
        **header_columns(),
        **consignee_columns(),
        **quantity_columns(),
        **vehicle_driver_columns(),
    }
    read = _with_header(_with_blocks(pages, text_col), text_col)
    return _without_blocks(read.withColumns(fields)).withColumns(error_columns())


def page_errors(pages: DataFrame, text_col: str = "page_text") -> DataFrame:
    """Per page: which field patterns failed (``errors``) and how many."""
    return extract_fields(pages, text_col).select("document_source", "page_number", "errors", "n_errors")
