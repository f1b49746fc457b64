"""Rolling hashes over long sequences, and phrases cut at their minima."""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np

_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1


@lru_cache(maxsize=1)
def _byte_values() -> np.ndarray:
    return np.random.default_rng(20).integers(1, _MASK, 256, np.uint64, endpoint=True)


_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse modulo 2^64, at least ``n`` of each."""
    if len(_powers[0]) < n:
        size = 1 << (n - 1).bit_length()
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[k] = np.multiply.accumulate(table)
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """Spread differences of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class RangeHash:
    """Hashes of any range of a sequence of 64-bit values, equal for equal
    content wherever it stands."""

    def __init__(self, values: np.ndarray):
        powers, self.inverse = _power_tables(len(values) + 1)
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers[:len(values)], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts])

    def rolling(self, length: int) -> np.ndarray:
        n = len(self.sums) - length
        return mix((self.sums[length:] - self.sums[:n]) * self.inverse[:n])


class Sequences(NamedTuple):
    """Several documents end to end: their values and how many each has."""

    values: np.ndarray
    lengths: np.ndarray


def byte_sequences(texts: list[bytes]) -> Sequences:
    data = np.frombuffer(b"".join(texts), np.uint8)
    return Sequences(_byte_values()[data], np.array([len(t) for t in texts], np.int64))


def word_sequences(texts: list[bytes]) -> Sequences:
    """Words (runs without ASCII white space) as hashes of their bytes."""
    data = np.frombuffer(b" " + b" ".join(texts) + b" ", np.uint8)
    space = (data == 32) | ((data >= 9) & (data <= 13))
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    hashes = RangeHash(_byte_values()[data])(starts, ends)
    bounds = np.cumsum([len(t) + 1 for t in texts])
    counts = np.diff(np.searchsorted(starts, np.r_[0, bounds], side="right"))
    return Sequences(hashes, counts)


class Phrases(NamedTuple):
    """Runs of window starts that share a trigger.

    ``document``, ``first`` (start of the first window, inside its document) and
    ``count`` (of windows) say where a phrase stands; ``key`` is equal for
    phrases that share a window, ``content`` for phrases with all windows equal.
    """

    document: np.ndarray
    first: np.ndarray
    count: np.ndarray
    key: np.ndarray
    content: np.ndarray


def phrases(sequences: Sequences, window: int, reach: int, unit: int) -> Phrases:
    """Cut every document into phrases by the windows of ``window`` values.

    The trigger of a window is the smallest rolling hash (over ``unit`` values,
    the leftmost of equal ones) among its first ``reach``.  It depends on the
    content of the window alone, so equal windows have equal triggers, followed
    by at least ``window - reach + 1`` equal values: the key.
    """
    values, lengths = sequences
    starts_of = np.cumsum(lengths) - lengths
    n_windows = np.maximum(lengths - window + 1, 0)
    total = int(n_windows.sum())
    if not total:
        none = np.zeros(0, np.int64)
        return Phrases(none, none, none, none, none)
    hashes = RangeHash(values)
    local = hashes.rolling(unit)
    low = (local & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(local), dtype=np.uint64)
    span = 1
    while 2 * span <= reach:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    if span < reach:
        low = np.minimum(low[:span - reach], low[reach - span:])
    place = np.repeat(starts_of - (np.cumsum(n_windows) - n_windows), n_windows) + np.arange(total)
    trigger = (low[place] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    cut = np.flatnonzero((trigger[1:] != trigger[:-1]) | (place[1:] != place[:-1] + 1)) + 1
    cut = np.r_[0, cut]
    count = np.diff(np.r_[cut, total])
    first, at = place[cut], trigger[cut]
    key = hashes(at, at + (window - reach + 1))
    shape = mix((count * 2 * reach + (at - first)).astype(np.uint64) + np.uint64(1))
    content = mix(hashes(first, first + count + window - 1) ^ shape)
    document = np.searchsorted(starts_of + lengths, first, side="right")
    return Phrases(document, first - starts_of[document], count, key.view(np.int64), content.view(np.int64))
