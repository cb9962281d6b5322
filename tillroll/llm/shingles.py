"""Hashed word shingles of whole texts.

Words are runs of anything but ASCII white space, with A-Z lower-cased.  A
shingle is ``width`` neighbouring words hashed to 64 bits, so two different
shingles of a corpus of n shingles share a hash with odds of about n^2 / 2^65.
"""

from __future__ import annotations

import numpy as np

_MIX = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit integers."""
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(29))


_SPACES = np.isin(np.arange(256), list(b"\x20\t\n\x0b\x0c\r"))
#: A random number per byte, A-Z with those of a-z and white space with none.
_BYTES = mixed(mixed(np.arange(1, 257, dtype=np.uint64)))
_BYTES[65:91] = _BYTES[97:123]
_BYTES[_SPACES] = 0
_powers = np.ones(1, np.uint64)  # of _MIX, as many as the longest word seen has bytes


def word_hashes(text: str) -> np.ndarray:
    """A hash of every word: the sum of its bytes' numbers times powers of an odd constant."""
    global _powers
    raw = np.frombuffer(text.encode(), np.uint8)
    space = _SPACES[raw]
    starts = np.flatnonzero(~space & np.append(True, space[:-1])[: len(raw)])
    if not len(starts):
        return np.empty(0, np.uint64)
    raw = raw[starts[0] :]
    starts -= starts[0]
    sizes = np.diff(starts, append=len(raw))
    if sizes.max() > len(_powers):
        _powers = np.append(np.uint64(1), np.cumprod(np.full(2 * sizes.max(), _MIX)))
    return mixed(np.add.reduceat(_BYTES[raw] * _powers[np.arange(len(raw)) - np.repeat(starts, sizes)], starts))


def shingle_sequence(text: str, width: int = 5) -> np.ndarray:
    """Hashes of the shingles in text order; a shorter text is one shingle, an empty one none."""
    h = word_hashes(text)
    if not len(h):
        return h
    size = min(width, len(h))
    out = np.full(len(h) - size + 1, size, np.uint64)
    for i in range(size):
        out = out * _MIX + h[i : len(h) - size + 1 + i]
        out ^= out >> np.uint64(31)
    return mixed(out)


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values
