"""Text of PDF delivery notes, as printed by the fuel depots' software.

Covers files with plain objects and unencrypted, plain or Flate-compressed
page contents in a standard one-byte font.  Encryption, object streams and fonts
with codes of several bytes are not covered: such files are refused, and not read
as if they were empty.
"""

from __future__ import annotations

import re
import zlib

_OBJECT = re.compile(rb"(?<!\d)(\d+)\s+\d+\s+obj\b")
_LENGTH = re.compile(rb"/Length\s+(\d+)(?!\s+\d+\s+R)")
_REFERENCE = re.compile(rb"(\d+)\s+\d+\s+R\b")
_INLINE_IMAGE = re.compile(rb"\bBI\b.*?\bID\s.*?\sEI\b", re.DOTALL)
# A string in brackets may hold escaped characters and pairs of brackets.
_STRING = rb"\((?:\\.|[^\\()]|\((?:\\.|[^\\()])*\))*\)"
_TOKEN = re.compile(rb"(" + _STRING + rb")|<([0-9A-Fa-f\s]*)>|([-+]?\d*\.?\d+)|/[^\s/()<>\[\]]*|([A-Za-z]+\*?|['\"])", re.DOTALL)
_ESCAPE = re.compile(rb"\\([0-7]{1,3}|\r\n|.)", re.DOTALL)
_ESCAPED = {b"n": b"\n", b"r": b"\r", b"t": b"\t", b"b": b"\b", b"f": b"\f", b"\n": b"", b"\r": b"", b"\r\n": b""}


def _objects(content: bytes) -> dict[int, tuple[bytes, bytes]]:
    """(description, stream) of each object by number; a later version replaces an earlier one."""
    found, at = {}, 0
    while head := _OBJECT.search(content, at):
        start, end = head.end(), content.find(b"endobj", head.end())
        end = len(content) if end < 0 else end
        data = content.find(b"stream", start, end)
        if data < 0:
            found[int(head[1])], at = (content[start:end], b""), end
            continue
        description = content[start:data]
        data += len(b"stream")
        data += 2 if content[data : data + 2] == b"\r\n" else 1
        length = _LENGTH.search(description)
        stop = data + int(length[1]) if length else -1
        if stop < 0 or not content[stop : stop + 12].lstrip().startswith(b"endstream"):
            stop = content.find(b"endstream", data)
            stop = len(content) if stop < 0 else stop
        found[int(head[1])], at = (description, content[data:stop]), stop
    return found


def _references(description: bytes, key: bytes) -> list[int]:
    """Objects that an entry names, be it one reference or a list of them."""
    entry = re.search(rb"/" + key + rb"\s*(\[[^\]]*\]|\d+\s+\d+\s+R\b)", description)
    return [int(number) for number in _REFERENCE.findall(entry[1])] if entry else []


def _shown_pages(objects: dict[int, tuple[bytes, bytes]]) -> list[bytes]:
    """Descriptions of the pages in the order in which the document shows them."""
    catalogs = [description for description, _ in objects.values() if re.search(rb"/Type\s*/Catalog\b", description)]
    if not catalogs:
        raise ValueError("PDF file without a catalog")
    pages, seen, waiting = [], set(), _references(catalogs[-1], b"Pages")
    while waiting:
        number = waiting.pop(0)
        if number in seen or number not in objects:
            continue
        seen.add(number)
        description = objects[number][0]
        if re.search(rb"/Type\s*/Pages\b", description):
            waiting = _references(description, b"Kids") + waiting
        else:
            pages.append(description)
    return pages


def _characters(text: bytes) -> str:
    def plain(escape: re.Match) -> bytes:
        code = escape[1]
        return bytes([int(code, 8) & 255]) if code.isdigit() and code < b"8" else _ESCAPED.get(code, code)

    return _ESCAPE.sub(plain, text).decode("cp1252", "replace")


#: A position on the page: x and y move along (a, b) and (c, d) from the origin (e, f).
_Place = tuple[float, float, float, float, float, float]
_ORIGIN: _Place = (1.0, 0.0, 0.0, 1.0, 0.0, 0.0)


def _inside(inner: _Place, outer: _Place) -> _Place:
    """``inner`` as seen from outside ``outer``."""
    (a, b, c, d, e, f), (p, q, r, s, t, u) = inner, outer
    return a * p + b * r, a * q + b * s, c * p + d * r, c * q + d * s, e * p + f * r + t, e * q + f * s + u


def _width(text: str) -> float:
    """About how wide a text is in a standard font, in units of its size."""
    return sum(0.28 if c in " iIjlft.,:;'|!()[]/-" else 0.83 if c in "mMWw%" else 0.7 if c.isupper() else 0.54 for c in text)


def _page_text(drawing: bytes) -> str:
    """Lines that a page's drawing commands show, from top to bottom, each ended by CRLF.

    Text is placed by the commands for the page (cm, q, Q) and for text (Tm, Td and
    others).  Words that only space parts get a space between them.
    """
    shown: dict[float, list[tuple[float, float, str]]] = {}
    page, line, saved = _ORIGIN, _ORIGIN, []
    size, leading, after, numbers, text = 1.0, 0.0, 0.0, [], ""
    for string, digits, number, command in _TOKEN.findall(_INLINE_IMAGE.sub(b" ", drawing)):
        if string:
            text += _characters(string[1:-1])
        elif number:
            numbers.append(float(number))
            # Inside a list of strings, a number moves what follows by thousandths of the size.
            text += " " if text and numbers[-1] < -180 else ""
        elif command:
            if command == b"q":
                saved.append(page)
            elif command == b"Q" and saved:
                page = saved.pop()
            elif command == b"cm":
                page = _inside(tuple(numbers[-6:]), page)
            elif command == b"BT":
                line, after = _ORIGIN, 0.0
            elif command == b"Tf":
                size = abs(numbers[-1]) or 1.0
            elif command == b"TL":
                leading = numbers[-1]
            elif command in (b"Td", b"TD"):
                line, after = _inside((1.0, 0.0, 0.0, 1.0, numbers[-2], numbers[-1]), line), 0.0
                leading = -numbers[-1] if command == b"TD" else leading
            elif command == b"Tm":
                line, after = tuple(numbers[-6:]), 0.0
            elif command in (b"T*", b"'", b'"'):
                line, after = _inside((1.0, 0.0, 0.0, 1.0, 0.0, -leading), line), 0.0
            if command in (b"Tj", b"TJ", b"'", b'"'):
                across, _, _, _, x, y = _inside((size, 0.0, 0.0, size, after, 0.0), _inside(line, page))
                shown.setdefault(round(y, 1), []).append((x, abs(across) or 1.0, text))
                after += size * _width(text)
            numbers, text = [], ""
        elif digits.strip():
            text += bytes.fromhex(digits.decode().replace(" ", "")).decode("cp1252", "replace")
    return "".join(_joined(sorted(shown[y], key=lambda part: part[0])) + "\r\n" for y in sorted(shown, reverse=True))


def _joined(parts: list[tuple[float, float, str]]) -> str:
    """The (x, size, text) parts of one line, with a space where the next part begins well after the end of the last."""
    line, end = "", None
    for x, size, text in parts:
        apart = end is not None and x - end > 0.15 * size and not line.endswith(" ") and not text.startswith(" ")
        line += " " * apart + text
        end = x + size * _width(text)
    return line


def pdf_pages(content: bytes) -> list[str]:
    """Text of each page of a PDF file; '' for a page without text, such as a picture.

    Raises ValueError if the content isn't a PDF file or has no pages that can be found.
    """
    if b"%PDF-" not in content[:1024]:
        raise ValueError("not a PDF file")
    objects = _objects(content)
    for description, _ in objects.values():
        if re.search(rb"/Subtype\s*/Type0\b|/Type\s*/ObjStm\b", description) or re.search(rb"/Filter\s*/Standard\b", description):
            raise ValueError("PDF file with encryption, object streams or composite fonts")

    def drawing(page: bytes) -> bytes:
        parts = []
        for number in _references(page, b"Contents"):
            description, data = objects.get(number, (b"", b""))
            parts.append(zlib.decompressobj().decompress(data) if b"/FlateDecode" in description else data)
        return b"\n".join(parts)

    return [_page_text(drawing(page)) for page in _shown_pages(objects)]
