"""Counts of words, lines, symbols and repetitions of whole texts."""

from __future__ import annotations

from itertools import compress

#: Characters that prose rarely needs and that markup and noise leave behind.
SYMBOLS = "#*$%&|<>"

#: Words in a window that is compared for repetition.
WINDOW = 5

#: The names of the counts that ``count_text`` returns, in order.
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_distinct_words", "n_upper")


def _repeated_words(words: list[str]) -> int:
    """Words covered by windows of ``WINDOW`` words that occur twice or more in the text."""
    windows = list(zip(*(words[k:] for k in range(WINDOW)), strict=False))
    if len(set(windows)) == len(windows):
        return 0
    seen, again = set(), set()
    for window in windows:
        (again if window in seen else seen).add(window)
    count = end = 0
    for at in compress(range(len(windows)), map(again.__contains__, windows)):
        count += at + WINDOW - max(at, end)
        end = at + WINDOW
    return count


def count_text(text: str | None) -> tuple[int, ...]:
    """The ``COUNTS`` of a text; words are what ASCII white space separates, lines end at a line feed."""
    if not text:
        return (0,) * len(COUNTS)
    # Splitting bytes knows ASCII white space only.
    words = text.encode("utf-8", "replace").split()
    white = sum(map(text.count, " \t\n\v\f\r"))
    symbols = sum(map(text.count, SYMBOLS))
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    upper = sum(map(str.isupper, text))
    return (
        len(words),
        len(text) - white,
        symbols,
        len(lines) - len(set(lines)),
        _repeated_words(words),
        len(lines),
        len(set(words)),
        upper,
    )
