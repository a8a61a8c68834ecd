"""Personal data found around anchors, against plain patterns over the whole text.

All addresses, numbers and secrets here are made up for the tests.
"""

import random
import re

import pytest

from bolla.llm.personal_data import KINDS, find_spans, mask_spans, personal_data
from tests.llm.conftest import documents_of

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 if n > 9 else n
    return total % 10 == 0


def by_patterns(text):
    def digits(m):
        return re.sub(r"[^0-9]", "", m.group())

    spans = [(m.start(), 0, m.end()) for m in EMAIL.finditer(text)]
    spans += [(m.start(), 1, m.end()) for m in IP.finditer(text) if all(int(n) <= 255 for n in m.group().split("."))]
    spans += [(m.start(), 2, m.end()) for m in CARD.finditer(text) if 12 <= len(digits(m)) <= 19 and luhn(digits(m))]
    spans += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 9 <= len(digits(m)) <= 15]
    return sorted(spans)


def test_base_kinds_equal_the_patterns():
    rng = random.Random(11)
    parts = ["1", "2", "45", "255", "300", "007", ".", ".", "-", " ", "+", "(", ")", "@", "a", "b.c", "é", "😀", "4111111111111111", "%", "\n", "token=", "://"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 25)))
        assert [s for s in find_spans(text) if s[1] < 4] == by_patterns(text), text


def test_added_kinds():
    text = 'See https://example.org/a?b=1, or token = "0123456789abcdef0123" now.'
    assert [(KINDS[k], text[low:high]) for low, k, high in find_spans(text)] == [
        ("url", "https://example.org/a?b=1"),
        ("secret", "0123456789abcdef0123"),
    ]
    assert find_spans("a token of thanks; http://, token = short") == []


@pytest.mark.parametrize(
    ("text", "found"),
    [
        ("IBAN: DE89 3704 0044 0532 0130 00 PLEASE PAY", ["DE89 3704 0044 0532 0130 00"]),
        ("my iban gb82west12345698765432.", ["gb82west12345698765432"]),
        ("IBAN: DE88 3704 0044 0532 0130 00", []),
        ("Account number: 12-3456-789 and account no. 00123456", ["12-3456-789", "00123456"]),
        ("an account of 12345678 sheep; accounts 123456; account: 12345", []),
        ("SSN 123-45-6789, ssn: 000-12-3456, Social Security number 219-09-9999", ["123-45-6789", "219-09-9999"]),
        ("Kontonr 1 İBAN konto# 1234567", ["1234567"]),
    ],
)
def test_accounts_are_found_from_their_cues(text, found):
    assert [text[low:high] for low, k, high in find_spans(text) if KINDS[k] == "account"] == found


def test_cues_in_any_case():
    text = "Api_Key=0123456789abcdef0 at Https://example.org"
    assert [(KINDS[k], text[low:high]) for low, k, high in find_spans(text)] == [("secret", "0123456789abcdef0"), ("url", "Https://example.org")]


def test_very_long_texts_take_linear_time():
    for part in ("1", "1.", "a", "@", "+1 ", "a@", "token ", "iban aa11", "account: 1 "):
        find_spans(part * 300_000)


def test_masking():
    assert mask_spans("mail a.b@c.example or +49 (30) 123-456-7 x") == "mail <EMAIL> or <PHONE> x"
    assert mask_spans(None) is None
    assert mask_spans("nothing here") == "nothing here"


def test_table(spark):
    rows = {r["doc_id"]: r["spans"] for r in personal_data(documents_of(spark, [None, "", "x 10.0.0.1", "é a@b.co"])).collect()}
    assert {i: [tuple(s) for s in spans] for i, spans in rows.items()} == {0: [], 1: [], 2: [(2, 10, "ip")], 3: [(2, 8, "email")]}
    assert personal_data(documents_of(spark, [])).collect() == []
