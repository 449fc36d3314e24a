"""Hashes of token sequences, worked out for whole arrays at once."""

from __future__ import annotations

import numpy as np

CHUNK = 1 << 17
_BASE = 0x9E3779B97F4A7C15 | 1
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit numbers so that every bit depends on all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_CODES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def _power(way: str, n: int) -> np.ndarray:
    if len(_powers[way]) < n:
        factor = _BASE if way == "up" else pow(_BASE, -1, 1 << 64)
        steps = np.full(max(n, 2 * CHUNK), factor, np.uint64)
        steps[0] = 1
        _powers[way] = np.cumprod(steps, dtype=np.uint64)
    return _powers[way][:n]


class Sequence:
    """Gives the hash of any stretch of a token array, equal for equal stretches."""

    def __init__(self, tokens: np.ndarray):
        self.sums = np.zeros(len(tokens) + 1, np.uint64)
        np.cumsum(tokens * _power("up", len(tokens)), dtype=np.uint64, out=self.sums[1:])

    def every(self, length: int) -> np.ndarray:
        """The hash of the `length` tokens from each position on."""
        n = max(0, len(self.sums) - length)
        return mixed((self.sums[length:] - self.sums[:n]) * _power("down", n))

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * _power("down", len(self.sums))[starts])


_BREAKS = np.zeros(256, bool)
_BREAKS[[9, 10, 11, 12, 13, 32]] = True


def words(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of the joined texts: their first bytes, their ends, and where each text's words begin.

    A word is a run of bytes other than space and the controls 9 to 13; it never
    crosses two texts.
    """
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~_BREAKS[data]
    change = inside[1:] != inside[:-1]
    first = np.flatnonzero(change & inside[1:])
    last = np.flatnonzero(change & inside[:-1])
    cut = starts[1:-1]
    cut = np.unique(cut[(cut > 0) & (cut < len(data))])
    cut = cut[inside[cut] & inside[cut + 1]]
    if len(cut):
        first, last = np.sort(np.concatenate([first, cut])), np.sort(np.concatenate([last, cut]))
    return first, last, np.searchsorted(first, starts)


def word_codes(data: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """A 64-bit hash for each word, equal for equal bytes."""
    codes = np.empty(len(first), np.uint64)
    a = 0
    while a < len(first):  # in pieces that stay in the processor's cache
        b = max(a + 1, int(np.searchsorted(last, first[a] + CHUNK, "right")))
        codes[a:b] = Sequence(BYTE_CODES[data[first[a]:last[b - 1]]]).between(first[a:b] - first[a], last[a:b] - first[a])
        a = b
    return codes
