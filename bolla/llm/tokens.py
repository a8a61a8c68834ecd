"""Token ids of whole texts with a byte-level vocabulary, in Arrow batches."""

from __future__ import annotations

import base64
import os
import re

import numpy as np
import tiktoken

#: How byte-level vocabularies of this kind split a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Default vocabulary file inside the tokenizer folder.
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"

#: White space next to other white space: there the split pattern looks beyond one word.
_RUNS_OF_SPACE = re.compile(r"\s\s|\s\Z")


def vocabulary_path(folder: str | None = None) -> str:
    """The default vocabulary in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class WordEncoder(dict):
    """Encodes texts to little-endian 16-bit token ids, remembering the words it has met.

    Tokens never reach across a single space, so a text is the sum of its
    space-led words.  Texts with runs of white space are encoded as a whole.
    The memory is emptied when it holds ``max_words`` entries.
    """

    def __init__(self, ranks: dict[bytes, int], max_words: int = 200_000):
        super().__init__()
        if max(ranks.values()) >= 1 << 16:
            raise ValueError("token ids must fit in 16 bits")
        self._encoding = tiktoken.Encoding("words", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._max_words = max_words

    def _ids(self, text: str) -> bytes:
        return np.asarray(self._encoding.encode_ordinary(text), dtype="<u2").tobytes()

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self._max_words:
            self.clear()
        ids = self[word] = self._ids(" " + word)
        return ids

    def encode(self, text: str) -> bytes:
        """The token ids of ``text``, two bytes each."""
        if not text:
            return b""
        if _RUNS_OF_SPACE.search(text):
            return self._ids(text)
        first, *words = text.split(" ")
        return self._ids(first) + b"".join(map(self.__getitem__, words))
