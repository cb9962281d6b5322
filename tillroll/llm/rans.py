"""Range asymmetric numeral coding of token ids with one static frequency table.

A block is coded by ``LANES`` interleaved coders that share one stream of
32-bit words: id i belongs to lane i mod LANES, so every step codes a vector
of ids.  The lane states are kept at every ``CHECKPOINT`` steps together with
the position in the word stream; decoding can start at any of them.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np

SCALE_BITS = 20  # frequencies sum to 2^20
LANES = 1024
CHECKPOINT = 128  # steps, 131,072 ids
_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)
_K = np.uint64(SCALE_BITS)


def scaled_frequencies(counts: np.ndarray) -> np.ndarray:
    """Counts scaled to a sum of 2^SCALE_BITS, every id that occurs keeping at least 1."""
    total = 1 << SCALE_BITS
    counts = np.asarray(counts, np.float64)
    seen = counts > 0
    if not seen.any():
        return np.zeros(len(counts), np.uint64)
    if seen.sum() > total:
        raise ValueError(f"more than {total} different ids")
    freq = np.where(seen, np.maximum(1, np.floor(counts * ((total - seen.sum()) / counts.sum()))), 0).astype(np.int64)
    freq[np.argmax(freq)] += total - freq.sum()
    return freq.astype(np.uint64)


@dataclass(frozen=True)
class Table:
    """Coding table: frequency and first slot per id, and the id of every slot."""

    freq: np.ndarray
    first: np.ndarray
    slots: np.ndarray

    @staticmethod
    def of(freq: np.ndarray) -> "Table":
        freq = np.asarray(freq, np.uint64)
        first = np.concatenate([[0], np.cumsum(freq)[:-1]]).astype(np.uint64)
        return Table(freq, first, np.repeat(np.arange(len(freq), dtype=np.uint32), freq.astype(np.int64)))


@dataclass(frozen=True)
class Block:
    tokens: int
    words: bytes  # the shared stream, little-endian
    states: bytes  # LANES 64-bit states per checkpoint
    positions: list[int]  # word position per checkpoint
    crc32: int  # of the ids as little-endian 32-bit integers


def encode(ids: np.ndarray, table: Table) -> Block:
    """Code ``ids``, every one of which needs a frequency above 0."""
    ids = np.asarray(ids, np.uint32)
    freq, first = table.freq[ids], table.first[ids]
    limit = freq << np.uint64(63 - SCALE_BITS)
    x = np.full(LANES, _LOW, np.uint64)
    spilled, emitted, marks = [], 0, []
    for step in range(-(-len(ids) // LANES) - 1, -1, -1):
        at = slice(step * LANES, min((step + 1) * LANES, len(ids)))
        f = freq[at]
        now = x[: len(f)]
        full = now >= limit[at]
        out = now[full]
        if len(out):
            spilled.append(out.astype("<u4"))
            emitted += len(out)
            now = np.where(full, now >> _WORD, now)
        q = now // f
        x[: len(f)] = (q << _K) + (now - q * f) + first[at]
        if step % CHECKPOINT == 0:
            marks.append((emitted, x.astype("<u8").tobytes()))
    words = np.concatenate(spilled[::-1]) if spilled else np.empty(0, "<u4")
    marks = marks[::-1]
    return Block(
        len(ids), words.tobytes(), b"".join(s for _, s in marks), [emitted - n for n, _ in marks], zlib.crc32(ids.astype("<u4"))
    )


def decode(block: Block, table: Table, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Ids ``start`` to ``stop`` of the block, from the last checkpoint before ``start``.

    A whole block is checked against its checksum.
    """
    stop = block.tokens if stop is None else min(stop, block.tokens)
    if start >= stop:
        return np.empty(0, np.uint32)
    mark = start // (LANES * CHECKPOINT)
    words = np.frombuffer(block.words, "<u4").astype(np.uint64)
    x = np.frombuffer(block.states, "<u8", LANES, mark * LANES * 8).astype(np.uint64)
    pos, begin = block.positions[mark], mark * CHECKPOINT * LANES
    ids = np.empty(stop - begin, np.uint32)
    mask = np.uint64((1 << SCALE_BITS) - 1)
    for at in range(begin, stop, LANES):
        n = min(LANES, block.tokens - at)
        now = x[:n]
        slot = now & mask
        found = table.slots[slot]
        now = table.freq[found] * (now >> _K) + slot - table.first[found]
        low = np.flatnonzero(now < _LOW)
        now[low] = now[low] << _WORD | words[pos : pos + len(low)]
        pos += len(low)
        x[:n] = now
        ids[at - begin : at - begin + n] = found[: stop - at]
    if (start, stop) == (0, block.tokens) and zlib.crc32(ids) != block.crc32:
        raise ValueError("block does not match its checksum")
    return ids[start - begin :]
