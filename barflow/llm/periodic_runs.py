"""Stretches of text that repeat with a fixed period, such as a sentence said over
and over, found with an enhanced suffix array.

Two suffixes of a text that are ``d`` words apart and share exactly ``d`` words
form a square that no longer fits one word further on.  Every run ends in such a
square.  They are found at the intervals of the common-prefix array: an interval
of depth ``d`` splits in two, and each suffix of the smaller side asks whether the
one ``d`` words before or after it stands on the other side.  Squares are then
rotated to the left as far as they go and merged into runs.  No tree is built.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.llm.rolling import RangeHash, Sequences, mix, word_sequences
from barflow.llm.texts import boxed, map_texts

#: Suffixes that ask for their partners at once.
BLOCK = 1 << 22


class Runs(NamedTuple):
    """Runs by document and start; starts count from the document's first word."""

    document: np.ndarray
    start: np.ndarray
    length: np.ndarray
    period: np.ndarray


def least_depth(min_length: int, min_exponent: int) -> int:
    """Each run that counts ends in a square whose half is a whole number of
    periods and at least this long, so shorter common prefixes need no look."""
    shortest = [(q, max(min_length, min_exponent * q)) for q in range(1, min_length + 1)]
    return min(length // (2 * q) * q for q, length in shortest)


def suffix_array(items: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all suffixes in sorted order, and the place of each start in it."""
    n, step = len(items), 1
    rank = np.unique(items, return_inverse=True)[1].astype(np.int64)
    while True:
        key = rank * (n + 1)
        key[:-step] += rank[step:] + 1
        order = np.argsort(key, kind="stable")
        key = key[order]
        place = np.r_[0, np.cumsum(key[1:] != key[:-1])]
        rank[order] = place
        if place[-1] == n - 1:
            return order, rank
        step *= 2


def common_length(hashes: RangeHash, a: np.ndarray, b: np.ndarray, back: bool = False) -> np.ndarray:
    """How many items from ``a`` and ``b`` on are equal, or with ``back`` how many before them."""
    n = len(hashes.sums) - 1
    room = np.minimum(a, b) if back else n - np.maximum(a, b)
    common = np.zeros(len(a), np.int64)
    for k in range(int(room.max(initial=0)).bit_length() - 1, -1, -1):
        size = 1 << k
        at = np.flatnonzero(common + size <= room)
        i, j = ((x[at] - common[at] - size if back else x[at] + common[at]) for x in (a, b))
        common[at[hashes(i, i + size) == hashes(j, j + size)]] += size
    return common


def _sides(depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest boundary before each that is not deeper, and after it that is shallower."""
    depths = depth.tolist()
    before, after, open_ = [-1] * len(depths), [len(depths)] * len(depths), []
    for j, d in enumerate(depths):
        while open_ and depths[open_[-1]] > d:
            after[open_.pop()] = j
        if open_:
            before[j] = open_[-1]
        open_.append(j)
    return np.array(before, np.int64), np.array(after, np.int64)


def branching_squares(items: np.ndarray, hashes: RangeHash, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and half length of all squares of at least ``least`` items a half that
    do not go on one item further."""
    order, rank = suffix_array(items)
    depth = common_length(hashes, order[:-1], order[1:])
    before, after = _sides(depth)
    at = np.flatnonzero(depth >= least)
    # a boundary parts the sorted suffixes before+1..at from at+1..after
    low, high, depth = before[at] + 1, after[at], depth[at]
    left = at - low < high - at - 1
    first = np.where(left, low, at + 1)
    count = np.where(left, at - low + 1, high - at)
    other, last = np.where(left, at + 1, low), np.where(left, high, at)
    starts, halves = [], []
    cuts = np.searchsorted(np.cumsum(count), np.arange(0, count.sum() + BLOCK, BLOCK), side="right")
    for lo, hi in zip(cuts[:-1], cuts[1:]):
        n = count[lo:hi]
        which = np.repeat(np.arange(lo, hi), n)
        suffix = order[first[which] + np.arange(len(which)) - np.repeat(np.cumsum(n) - n, n)]
        for partner in (suffix + depth[which], suffix - depth[which]):
            place = rank[np.clip(partner, 0, len(items) - 1)]
            found = (partner >= 0) & (partner < len(items)) & (place >= other[which]) & (place <= last[which])
            starts.append(np.minimum(suffix, partner)[found])
            halves.append(depth[which[found]])
    return np.concatenate(starts), np.concatenate(halves)


def find_runs(sequences: Sequences, min_length: int = 24, min_exponent: int = 3) -> Runs:
    """All runs of several documents: maximal stretches of words whose smallest
    period fits ``min_exponent`` times or more, ``min_length`` words at least."""
    values, lengths = sequences
    least = least_depth(min_length, min_exponent)
    none = np.zeros(0, np.int64)
    document = np.repeat(np.arange(len(lengths)), lengths)
    values = mix(values ^ mix(document.astype(np.uint64) + np.uint64(1)))  # documents share no word
    # only where some words come again in the document can there be a run
    again = np.zeros(len(values) + 1, np.int64)
    if len(values) >= least:
        grams = RangeHash(values).rolling(least)
        order = np.argsort(grams)
        same = np.flatnonzero(grams[order[1:]] == grams[order[:-1]])
        places = np.unique(np.r_[order[same], order[same + 1]])
        again[places] += 1
        np.add.at(again, places + least, -1)
    used = np.flatnonzero(np.cumsum(again[:-1]))
    if not len(used):
        return Runs(none, none, none, none)
    # parts of the text end to end, each closed by an item of its own
    closed = np.r_[(np.diff(used) > 1) | (np.diff(document[used]) > 0), True]
    place = np.arange(len(used)) + np.cumsum(closed) - closed
    items = np.empty(len(used) + closed.sum(), np.uint64)
    origin = np.zeros(len(items), np.int64)
    items[place], origin[place] = values[used], used
    items[place[closed] + 1] = mix(np.arange(closed.sum(), dtype=np.uint64) + np.uint64(len(values) + 1 << 20))

    hashes = RangeHash(items)
    start, half = branching_squares(items, hashes, least)
    end = start + 2 * half
    start = start - common_length(hashes, start, start + half, back=True)
    by = np.lexsort((half, end, start))
    start, end, period = start[by], end[by], half[by]
    lead = np.r_[True, (start[1:] != start[:-1]) | (end[1:] != end[:-1])][:len(start)]
    start, end, period = start[lead], end[lead], period[lead]
    for q in range(least - 1, 0, -1):  # a square may be several short periods long
        short = np.flatnonzero(end - start > q)
        fits = hashes(start[short], end[short] - q) == hashes(start[short] + q, end[short])
        period[short[fits]] = q
    length = end - start
    good = length >= np.maximum(min_length, min_exponent * period)
    start, length, period = origin[start[good]], length[good], period[good]
    return Runs(document[start], start - (np.cumsum(lengths) - lengths)[document[start]], length, period)


def periodic_runs(docs: DataFrame, min_length: int = 24, min_exponent: int = 3,
                  keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """One row per input row: the ``keep`` columns, n_words, ``runs`` (start, length
    and period in words, by start) and ``collapsed``, the text with each run cut to
    its first period and words joined by one space.

    Words are runs without ASCII white space.  Null and empty texts have none, no
    runs and an empty ``collapsed``.  Rows are judged by their own text, also where
    they repeat.  Texts are taken whole, however long: a task needs some 300 bytes of
    memory for each word of its longest text.
    """
    def run(texts: list[bytes]) -> dict:
        sequences = word_sequences(texts)
        runs = find_runs(sequences, min_length, min_exponent)
        bounds = np.searchsorted(runs.document, np.arange(len(texts) + 1))
        out = {"n_words": sequences.lengths, "starts": [], "lengths": [], "periods": [], "collapsed": []}
        for text, lo, hi in zip(texts, bounds[:-1], bounds[1:]):
            words = text.split()
            start, length, period = (x[lo:hi] for x in runs[1:])
            if hi > lo:
                edges = np.zeros(len(words) + 1, np.int64)
                np.add.at(edges, start + period, 1)
                np.add.at(edges, start + length, -1)
                words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0).tolist()]
            for name, values in zip(("starts", "lengths", "periods"), (start, length, period)):
                out[name].append(values)
            out["collapsed"].append(b" ".join(words))
        out["collapsed"] = [c.decode() for c in out["collapsed"]]
        return out

    found = map_texts(docs, run, "n_words bigint, starts array<bigint>, lengths array<bigint>, "
                                 "periods array<bigint>, collapsed string", keep)
    runs = F.expr("transform(starts, (s, i) -> named_struct('start', s, 'length', lengths[i], 'period', periods[i]))")
    return found.select(*[found[c] for c in keep], "n_words", runs.alias("runs"), "collapsed")


def collapse_runs(docs: DataFrame, min_length: int = 24, min_exponent: int = 3) -> DataFrame:
    """``docs`` with all their columns, each text holding one period of every run.
    Texts without runs, null ones among them, stay as they are."""
    columns = [F.col("document")[c].alias(c) if c != "text" else
               F.when(F.size("runs") > 0, F.col("collapsed")).otherwise(F.col("document.text")).alias("text")
               for c in docs.columns]
    return periodic_runs(boxed(docs), min_length, min_exponent, keep=("document",)).select(*columns)
