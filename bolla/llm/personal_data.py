"""Find personal data around anchors: e-mail, IP, card, phone, web address, secret and account.

One Aho-Corasick pass over a text finds the anchors: at-signs, schemes,
digits, and the words that announce credentials and accounts, in any case.  A parser for each kind expands its anchor to the
left and right, and validates what it found.  Every parser moves in one
direction past what it has read, so long texts take linear time.
"""

from __future__ import annotations

import re
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds of spans, in the order in which spans at one place are listed.
KINDS = ("email", "ip", "card", "phone", "url", "secret", "account")

#: Kinds that are found by their form alone; the rest need a scheme or cue.
BASE_KINDS = KINDS[:4]

#: Words that announce a credential when an equals sign or colon follows.
SECRET_CUES = ("token", "secret", "password", "passwd", "api_key", "apikey", "api-key", "access_key")

#: Words that announce an account of any form, and those that announce a bank or insurance number of a known form.
ACCOUNT_CUES = ("account", "acct", "konto")
FORMAL_CUES = ("iban", "ssn", "social security")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_DIGITS_AND_DOTS = re.compile(r"[0-9.]+")
_DIGITS = re.compile(r"[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_ADDRESS = re.compile(r"://[A-Za-z0-9][^\s<>\"']*")
_SECRET = re.compile(r"[\"']?[ \t]{0,3}[=:][ \t]{0,3}[\"']?([A-Za-z0-9_+/=.-]{16,})")

# After the cue: perhaps what kind of number it is, and a sign before it.
_NUMBERED = re.compile(r"(?:[ \t]{1,3}(?:number|num|no|nr|id)\b\.?)?(?:[ \t]{0,3}[:=#]){0,2}[ \t]{0,3}", re.I)
_IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])", re.I)
_INSURED = re.compile(r"(?!000|666|9)[0-9]{3}([- ])(?!00)[0-9]{2}\1(?!0000)[0-9]{4}(?![0-9])")
_ACCOUNT = re.compile(r"[0-9](?:[ -]?[0-9]){5,19}(?![0-9])")


@cache
def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for digit in "0123456789":
        found.add_word(digit, ("digit", 1))
        found.add_word("+" + digit, ("phone", 2))
    found.add_word("@", ("email", 1))
    for scheme in ("http", "https", "ftp"):
        found.add_word(scheme + "://", ("url", len(scheme) + 3))
    for kind, cues in (("secret", SECRET_CUES), ("account", ACCOUNT_CUES), ("formal", FORMAL_CUES)):
        for cue in cues:
            found.add_word(cue, (kind, len(cue)))
    found.make_automaton()
    return found


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def passes_iban(text: str) -> bool:
    """Whether the check digits of an IBAN without spaces fit: moved to its end and read as a number, it leaves 1 by 97."""
    return int("".join(str(int(c, 36)) for c in text[4:] + text[:4])) % 97 == 1


def _account_after(text: str, at: int, any_form: bool) -> tuple[int, int] | None:
    """Boundaries of the number that the cue before ``at`` announces.

    If it can have ``any_form``, it needs a sign or the word number before it, as
    other numbers can follow the cue in prose.
    """
    begin = _NUMBERED.match(text, at).end()
    if iban := _IBAN.match(text, begin):
        # What follows in capitals may look like another group.
        end = iban.end()
        while end > begin + 14:
            if passes_iban(text[begin:end].replace(" ", "")):
                return begin, end
            end = text.rfind(" ", begin, end)
    if insured := _INSURED.match(text, begin):
        return insured.span()
    plain = _ACCOUNT.match(text, begin) if any_form else None
    return plain.span() if plain and text[at:begin].strip() else None


def _lower(text: str) -> str:
    """``text`` in lower case, every character at its place."""
    lower = text.lower()
    return lower if len(lower) == len(text) else "".join(c.lower() if c.isascii() else c for c in text)


def _addresses_in(text: str, low: int, high: int) -> list[tuple[int, int]]:
    """IP addresses in a run of digits and dots: four numbers at a time, of those that single dots join."""
    found, chain = [], []
    for number in _DIGITS.finditer(text, low, high):
        if chain and number.start() != chain[-1].end() + 1:
            chain = []
        chain.append(number)
        if len(chain) == 4:
            # A number of over three significant digits is over 255.
            if all(len(n := part.group().lstrip("0")) <= 3 and int(n or 0) <= 255 for part in chain):
                found.append((chain[0].start(), number.end()))
            chain = []
    return found


def find_spans(text: str | None) -> list[tuple[int, int, int]]:
    """(start, kind, end) of all personal data in ``text``, sorted; kinds are places in ``KINDS``, ends exclusive."""
    if not text:
        return []
    spans = []
    email_end = ip_end = card_end = phone_end = url_end = secret_end = account_end = 0
    for last, (kind, width) in _anchors().iter(_lower(text)):
        at = last - width + 1
        if kind == "digit":
            if at >= card_end:
                if run := _CARD.match(text, at):
                    digits = re.sub("[ -]", "", run.group()) if len(run.group()) < 40 else ""
                    if 12 <= len(digits) <= 19 and passes_luhn(digits):
                        spans.append((at, 2, run.end()))
                    card_end = run.end()
                else:
                    card_end = at + 1
            if at >= ip_end:
                ip_end = _DIGITS_AND_DOTS.match(text, at).end()
                spans += [(low, 1, high) for low, high in _addresses_in(text, at, ip_end)]
        elif kind == "phone":
            if at >= phone_end and (number := _PHONE.match(text, at)):
                if 9 <= sum(c.isdigit() for c in number.group()) <= 15:
                    spans.append((at, 3, number.end()))
                phone_end = number.end()
        elif kind == "email":
            if at >= email_end and (domain := _DOMAIN.match(text, at)):
                start = at
                while start > email_end and text[start - 1] in _LOCAL:
                    start -= 1
                if start < at:
                    spans.append((start, 0, domain.end()))
                    email_end = domain.end()
        elif kind == "url":
            if at >= url_end and (address := _ADDRESS.match(text, last - 2)):
                url_end = at + len(text[at : address.end()].rstrip(".,;:!?)]}*#$&%"))
                spans.append((at, 4, url_end))
        elif kind in ("account", "formal"):
            inside_word = at and text[at - 1].isalnum()
            if at >= account_end and not inside_word and (number := _account_after(text, last + 1, kind == "account")):
                spans.append((number[0], 6, number[1]))
                account_end = number[1]
        elif at >= secret_end and (secret := _SECRET.match(text, last + 1)):
            secret_end = secret.end()
            spans.append((secret.start(1), 5, secret_end))
    return sorted(spans)


def spans_column(text: Column) -> Column:
    """All spans of ``text`` as an array of (start, end, kind), in order; code points, ends exclusive."""

    @F.arrow_udf("array<struct<start:int,end:int,kind:string>>")
    def find(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))
        return pa.array([[(low, high, KINDS[k]) for low, k, high in find_spans(t.as_py())] for t in texts], kind)

    return find(text)


def personal_data(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, spans) of every document, ``spans`` as ``spans_column`` gives them.

    A null or empty text has no spans.  Repeated ids and texts each keep their
    row; an empty table gives an empty result; other columns are ignored.
    """
    return documents.select(F.col(id_column), spans_column(F.col(text_column)).alias("spans"))


def masked(text: Column) -> Column:
    """``text`` with every span replaced by its kind in angle brackets; of overlapping spans, the first one shows."""

    @F.arrow_udf("string")
    def mask(texts: pa.Array) -> pa.Array:
        return pa.array([mask_spans(t.as_py()) for t in texts], pa.string())

    return mask(text)


def mask_spans(text: str | None) -> str | None:
    spans = find_spans(text)
    if not spans:
        return text
    kept, end = [], 0
    for low, kind, high in spans:
        if low >= end:
            kept += [text[end:low], f"<{KINDS[kind].upper()}>"]
        end = max(end, high)
    return "".join(kept) + text[end:]
