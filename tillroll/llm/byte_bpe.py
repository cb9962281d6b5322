"""Byte-level BPE through a sentencepiece model built from a rank file.

A rank file lists byte strings and their merge ranks.  The same merges come
out of a sentencepiece BPE model whose pieces are those byte strings, each
byte written as one character, scored by negative rank, with no text
normalisation.  The model is serialised directly from the vocabulary; nothing
is trained.  A text is cut into pre-tokens by the vocabulary's split pattern,
each pre-token is encoded on its own, and ids are decoded by the inverse byte
mapping.

Null and empty texts have no ids.  Token ids are stored as little-endian
unsigned 32-bit integers in one binary value per text.
"""

from __future__ import annotations

import base64
import re
import struct
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_BASE = 0x100  # byte b is written as the character U+0100 + b
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHE_BYTES = 80_000_000  # of remembered words, per Python worker; the cache starts anew beyond it
ENTRY_BYTES = 190  # what a remembered word takes besides its letters and ids

_TO_CHARS = {b: chr(BYTE_BASE + b) for b in range(256)}


def read_ranks(path: str) -> dict[bytes, int]:
    """Byte string -> rank from a rank file (one base64 token and its rank per line)."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _field(number: int, value: bytes | int | float) -> bytes:
    """One protocol-buffer field below number 16."""
    if isinstance(value, float):
        return bytes([number << 3 | 5]) + struct.pack("<f", value)
    if isinstance(value, int):
        return bytes([number << 3]) + _varint(value)
    return bytes([number << 3 | 2]) + _varint(len(value)) + value


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 0x7F:
        out.append(n & 0x7F | 0x80)
        n >>= 7
    return bytes([*out, n])


def model_from_ranks(ranks: dict[bytes, int]) -> bytes:
    """A serialised sentencepiece BPE model with the ids of ``ranks``; the unknown piece comes last."""
    ordered = sorted(ranks, key=ranks.__getitem__)
    if [ranks[t] for t in ordered] != list(range(len(ordered))):
        raise ValueError("ranks must be 0, 1, 2, ... without gaps")
    pieces = [
        _field(1, t.decode("latin-1").translate(_TO_CHARS).encode()) + _field(2, float(-i)) + _field(3, 1)
        for i, t in enumerate(ordered)
    ]
    pieces.append(_field(1, b"<unk>") + _field(2, 0.0) + _field(3, 2))
    trainer = _field(3, 2) + _field(4, len(pieces))  # model type BPE, vocabulary size
    normalizer = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(_field(1, p) for p in pieces) + _field(2, trainer) + _field(3, normalizer)


class ByteBpe:
    """Encoder and decoder of whole texts for one model and split pattern."""

    def __init__(self, model: bytes, pattern: str = SPLIT_PATTERN):
        import regex
        import sentencepiece

        self._sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        self._split = regex.compile(
            pattern.replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}")
        ).findall
        # A space between two other white-space characters, or before the end, belongs to a longer run.
        self._long_gap = re.compile(r"\s (?:\s|\Z)").search
        self._spaces = pattern == SPLIT_PATTERN
        self._pretokens: dict[str, bytes] = {}
        self._words: dict[str, bytes] = {}
        self._held = 0  # bytes
        last = self._sp.get_piece_size() - 1
        self._bytes = [bytes(ord(c) - BYTE_BASE for c in self._sp.id_to_piece(i)) for i in range(last)]

    def _remember(self, known: dict[str, bytes], word: str, ids: bytes) -> None:
        known[word] = ids
        self._held += len(word) + len(ids) + ENTRY_BYTES

    def _encode_pretokens(self, text: str) -> bytes:
        out = []
        for token in self._split(text):
            ids = self._pretokens.get(token)
            if ids is None:
                mapped = token.encode().decode("latin-1").translate(_TO_CHARS)
                ids = np.asarray(self._sp.encode(mapped), "<u4").tobytes()
                self._remember(self._pretokens, token, ids)
            out.append(ids)
        return b"".join(out)

    def encode(self, text: str) -> bytes:
        """Token ids of ``text``.

        Under the standard pattern a single space always opens a pre-token,
        so words between single spaces are encoded once and remembered.
        """
        if self._held > CACHE_BYTES:
            self._words.clear()
            self._pretokens.clear()
            self._held = 0
        if not self._spaces or self._long_gap(text):
            return self._encode_pretokens(text)
        first, *rest = text.split(" ")
        known = self._words
        for word in set(rest).difference(known):
            self._remember(known, word, self._encode_pretokens(" " + word))
        return self._encode_pretokens(first) + b"".join(map(known.__getitem__, rest))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self._bytes.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def _codec(model: bytes, pattern: str) -> ByteBpe:
    return ByteBpe(model, pattern)


def encode(text: Column, model: bytes, pattern: str = SPLIT_PATTERN) -> Column:
    """Binary column with the token ids of ``text``."""

    @F.arrow_udf("binary")
    def token_ids(texts: pa.Array) -> pa.Array:
        codec = _codec(model, pattern)
        return pa.array([codec.encode(t.as_py()) for t in texts], pa.binary())

    return token_ids(F.coalesce(text, F.lit("")))


def decode(ids: Column, model: bytes) -> Column:
    """Binary column with the bytes that the token ids stand for."""

    @F.arrow_udf("binary")
    def token_bytes(rows: pa.Array) -> pa.Array:
        codec = _codec(model, SPLIT_PATTERN)
        return pa.array([codec.decode(r.as_py()) for r in rows], pa.binary())

    return token_bytes(F.coalesce(ids, F.lit(b"")))
