"""Similarity score of two strings, as a ratio of matching characters.

``score(c, o) = 2 * M / (len(c) + len(o))`` where ``M`` is the total length of
the matching blocks: take the longest common substring of ``c`` and ``o``
(ties: earliest in ``c``, then earliest in ``o``), then repeat on the parts to
its left and to its right.  This is the ratio of Python's
``difflib.SequenceMatcher`` with no junk heuristic; the score is not
symmetric, ``c`` is the dictionary candidate and ``o`` the observed value.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from difflib import SequenceMatcher

import numpy as np


def ratio(candidate: str, observed: str) -> float:
    """Similarity of an observed value to a dictionary candidate (0 to 1)."""
    return SequenceMatcher(None, candidate, observed, autojunk=False).ratio()


class CandidateIndex:
    """A dictionary, searchable for the entry most similar to an observed value.

    Matching blocks can't hold more characters than two strings have in common,
    whatever their order.  The index lists, for each character and count, the
    entries that hold it so often.  Adding up the lists of a value's own characters
    bounds the scores of all entries at once, and only those whose bound reaches
    the best score are compared.
    """

    def __init__(self, candidates: list[tuple[int, str]]) -> None:
        """``candidates`` holds (position, candidate) pairs."""
        self.candidates = sorted(candidates)
        self.lengths = np.array([len(c) for _, c in self.candidates], np.int64)
        holders = defaultdict(list)
        for place, (_, candidate) in enumerate(self.candidates):
            for character, count in Counter(candidate).items():
                for n in range(count):
                    holders[character, n].append(place)
        self.holders = {key: np.array(places, np.int32) for key, places in holders.items()}

    def bounds(self, observed: str) -> np.ndarray:
        """For every candidate, a score that its similarity to ``observed`` can't exceed."""
        common = np.zeros(len(self.candidates), np.int64)
        for character, count in Counter(observed).items():
            for n in range(count):
                common[self.holders.get((character, n), [])] += 1
        total = self.lengths + len(observed)
        return np.where(total > 0, 2.0 * common / np.maximum(total, 1), 1.0)

    def best(self, observed: str) -> tuple[str | None, float | None, int | None]:
        """(candidate, score, position) of the highest score; ties go to the lowest position.

        All None for an empty dictionary.
        """
        if not self.candidates:
            return None, None, None
        # Only the observed value is indexed by the matcher, once.
        matcher = SequenceMatcher(None, "", observed, autojunk=False)

        def score(place: int) -> float:
            matcher.set_seq1(self.candidates[place][1])
            return matcher.ratio()

        bounds = self.bounds(observed)
        winner = int(bounds.argmax())
        highest = score(winner)
        hopeful = np.flatnonzero(bounds >= highest)
        for place in hopeful[np.argsort(-bounds[hopeful], kind="stable")].tolist():
            if (bounds[place], -place) <= (highest, -winner):
                break
            found = score(place)
            if (found, -place) > (highest, -winner):
                highest, winner = found, place
        position, candidate = self.candidates[winner]
        return candidate, highest, position
