"""Quality rules for documents: word and line counts, and repetition found with
a suffix array over each document's words.

Adjacent suffixes of the array share a longest common prefix; those prefixes
are the maximal repeated substrings.  The union of their spans says how much of
a document is said more than once, the longest prefix how long the longest
repeat is, and a document may exceed neither limit.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.llm.periodic_runs import common_length
from barflow.llm.rolling import RangeHash, mix
from barflow.llm.texts import boxed, map_texts

#: Neighbouring suffixes that are compared at once.
BLOCK = 1 << 20

#: Common prefixes up to this length are found item by item.
SHORT = 6

SYMBOLS = b"#*$%&|<>"
_SPACES = b" \t\n\r\x0b\x0c"
_NOT_WORD_CHARS = _SPACES + bytes(range(0x80, 0xC0))

FIELDS = ("n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
          "n_repeat_words bigint, covered_words bigint, longest_repeat bigint")


def longest_repeats(ids: np.ndarray) -> np.ndarray:
    """For each position, how many items starting there also start, equal and in
    the same order, at another position (overlaps count).

    Builds the suffix array by prefix doubling; the common prefix of neighbouring
    suffixes is then found by hashes of ranges, a block of neighbours at a time, so
    memory grows with the number of items alone.
    """
    n = len(ids)
    best = np.zeros(n, np.int64)
    if n < 2:
        return best
    order = np.argsort(ids, kind="stable")
    new = np.r_[True, ids[order][1:] != ids[order][:-1]]
    starts = np.flatnonzero(new)
    rank = np.empty(n, np.int64)
    rank[order] = starts[np.cumsum(new) - 1]
    step = 1
    sizes = np.diff(np.r_[starts, n])
    live = order[np.repeat(sizes > 1, sizes)]
    while len(live):
        after = np.where(live + step < n, rank[np.minimum(live + step, n - 1)], -1)
        old = rank[live]
        by = np.argsort(old * (n + 1) + after + 1, kind="stable")
        live, old, after = live[by], old[by], after[by]
        group = np.r_[True, old[1:] != old[:-1]]
        part = group | np.r_[True, after[1:] != after[:-1]]
        at = np.arange(len(live))
        part_start = np.flatnonzero(part)
        first_of_part = part_start[np.cumsum(part) - 1]
        first_of_group = np.flatnonzero(group)[np.cumsum(group) - 1]
        rank[live] = old + first_of_part - first_of_group
        step *= 2
        sizes = np.diff(np.r_[part_start, len(at)])
        live = live[np.repeat(sizes > 1, sizes)]
    suffixes = np.empty(n, np.int64)
    suffixes[rank] = np.arange(n)
    del rank
    hashes = RangeHash(mix(ids.astype(np.uint64) + np.uint64(1)))
    ended = np.r_[ids, -1]
    for at in range(0, n - 1, BLOCK):
        near = suffixes[at:at + BLOCK + 1]
        same = ids[near[:-1]] == ids[near[1:]]
        a, b = near[:-1][same], near[1:][same]
        common = np.ones(len(a), np.int64)
        more = np.arange(len(a))
        for k in range(1, SHORT):  # most neighbours part soon
            more = more[ended[a[more] + k] == ended[b[more] + k]]
            common[more] += 1
        common[more] = common_length(hashes, a[more], b[more])
        # a suffix stands in one pair as the first and in one as the second
        best[a] = np.maximum(best[a], common)
        best[b] = np.maximum(best[b], common)
    return best


def _covered(starts: np.ndarray, lengths: np.ndarray, n: int) -> np.ndarray:
    """Mask of the positions inside the union of the spans."""
    edges = np.zeros(n + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + lengths, -1)
    return np.cumsum(edges[:-1]) > 0


def measure(texts: list[bytes], min_repeat: int) -> dict:
    numbers = defaultdict(count().__next__)  # of distinct words
    words = [np.fromiter(map(numbers.__getitem__, t.split()), np.int64) for t in texts]
    counts = np.array([len(w) for w in words], np.int64)
    lines = [[x for x in t.split(b"\n") if x.strip()] for t in texts]
    ids = np.concatenate([np.zeros(0, np.int64), *words])
    # items of different documents never equal, nor do the separators between them
    ends = np.cumsum(counts + 1) - 1
    total = len(ids) + len(texts)
    items = np.empty(total, np.int64)
    is_word = np.ones(total, bool)
    is_word[ends] = False
    distinct = len(numbers) + 1
    document = np.arange(len(texts))
    items[is_word] = ids + np.repeat(document, counts) * distinct
    items[ends] = document * distinct + distinct - 1
    repeat = longest_repeats(items)
    starts = ends - counts

    def per_document(mask: np.ndarray) -> np.ndarray:
        sums = np.r_[0, np.cumsum(mask)]
        return sums[ends] - sums[starts]

    thrice = np.flatnonzero(repeat >= 3)
    long = np.flatnonzero(repeat >= min_repeat)
    return {
        "n_words": counts,
        "word_chars": [len(t.translate(None, _NOT_WORD_CHARS)) for t in texts],
        "n_symbols": [len(t) - len(t.translate(None, SYMBOLS)) for t in texts],
        "n_dup_lines": [len(x) - len(set(x)) for x in lines],
        "n_repeat_words": per_document(_covered(thrice, np.full(len(thrice), 3), total)),
        "covered_words": per_document(_covered(long, repeat[long], total)),
        "longest_repeat": np.maximum.reduceat(repeat, starts) if len(texts) else repeat,
    }


def quality_measures(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",), min_repeat: int = 10) -> DataFrame:
    """Counts and repetition of each document, one row per input row.

    Words are runs of non-white-space (ASCII white space); a null or empty text
    has none and measures 0 throughout.  ``covered_words`` counts words inside
    repeated substrings of at least ``min_repeat`` words, ``longest_repeat`` is
    the longest of any length.
    """
    return map_texts(docs, lambda texts: measure(texts, min_repeat), FIELDS, keep)


def judge_quality(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",), min_words: int = 50,
                  max_repeat_percent: int = 50, min_repeat: int = 10, max_covered: float = 0.3,
                  max_longest: float = 0.12, line: int = 20) -> DataFrame:
    """The measures of each document and whether it is kept.

    ``base_failed``: fewer than ``min_words`` words, or over
    ``max_repeat_percent`` of its words in repeated three-word windows.  Of the
    others, those are kept whose repeated substrings cover at most
    ``max_covered`` of their words and whose longest repeat is at most
    ``max_longest`` of them.  One line of up to ``line`` words said twice stays
    within both limits, however short the document.
    """
    m = quality_measures(docs, keep, min_repeat)
    base = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    fine = (F.col("covered_words") <= F.greatest(F.lit(2.0 * line), max_covered * F.col("n_words"))) & (
        F.col("longest_repeat") <= F.greatest(F.lit(1.0 * line), max_longest * F.col("n_words")))
    return m.withColumn("base_failed", base).withColumn("kept", ~F.col("base_failed") & fine)


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass the quality rules, with all their columns.

    The verdict is computed beside each row, so repeated and null ids are
    judged row by row.
    """
    return judge_quality(boxed(docs), keep=("document",)).where("kept").select("document.*")
