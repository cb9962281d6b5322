"""Token ids of whole texts from a tokenizer file, encoding each distinct word once per worker.

Works for tokenizers that drop white space and never merge across it.  Null
and empty texts have no ids.
"""

from __future__ import annotations

import re
import sys
from array import array
from functools import lru_cache

CACHE_BYTES = 100_000_000  # of remembered words, per Python worker; the cache starts anew beyond it
ENTRY_BYTES = 160  # what a remembered word takes besides its letters and ids

_LETTERS = "a-zA-ZÀ-ÖØ-öø-ÿ"  # letters that normalising only lower-cases
_SIMPLE = re.compile(f"([{_LETTERS}]+)([.,;:!?|%#$*&]*)").fullmatch
_SMALL = [chr(c) for c in (*range(0x61, 0x7B), *range(0xDF, 0x100)) if chr(c).isalpha()]
_PROBES = ("the", "quality", "thonster", "zxqj", "".join(_SMALL))


def read_tokenizer(path: str) -> str:
    """The tokenizer file's JSON text, read on the driver and shipped with the tasks."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def _packed(ids: list[int]) -> bytes:
    out = array("I", ids)
    if sys.byteorder == "big":
        out.byteswap()
    return out.tobytes()


class WordEncoder:
    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self._words: dict[bytes, bytes] = {}  # a plain dict of bytes costs the garbage collector nothing
        self._held = 0  # bytes
        # Words of plain letters need no normalising or splitting where the merges alone give the same ids.
        self._merge = self._tokenizer.model.tokenize
        split = self._tokenizer.pre_tokenizer
        self._symbols = {ord(c): "".join(s for s, _ in split.pre_tokenize_str(c)) for c in _SMALL} if split else {}
        self._direct = all(self._merged(w) == self._full(w) for w in _PROBES)

    def _merged(self, letters: str) -> bytes:
        return _packed([t.id for t in self._merge(letters if letters.isascii() else letters.translate(self._symbols))])

    def _full(self, word: str) -> bytes:
        return _packed(self._tokenizer.encode(word, add_special_tokens=False).ids)

    def _encode_word(self, word: bytes) -> bytes:
        text = word.decode()
        simple = _SIMPLE(text) if self._direct else None
        if not simple:
            return self._full(text)
        letters, marks = simple[1].lower(), simple[2]
        if letters == text:
            return self._merged(letters)
        ids = self._words.get(letters.encode()) or self._merged(letters)
        if marks:
            key = marks.encode()
            if key not in self._words:
                self._remember(key, self._full(marks))
            ids += self._words[key]
        return ids

    def _remember(self, word: bytes, ids: bytes) -> None:
        self._words[word] = ids
        self._held += len(word) + len(ids) + ENTRY_BYTES

    def encode(self, text: str) -> bytes:
        """Ids of ``text`` as little-endian unsigned 32-bit integers."""
        if self._held > CACHE_BYTES:
            self._words.clear()
            self._held = 0
        words = text.encode().split()  # ASCII white space only
        for word in set(words).difference(self._words):
            self._remember(word, self._encode_word(word))
        return b"".join(map(self._words.__getitem__, words))


@lru_cache(maxsize=2)
def encoder(tokenizer_json: str) -> WordEncoder:
    """The worker's encoder for this tokenizer; its word cache lives as long as the worker."""
    return WordEncoder(tokenizer_json)
