"""Removal of repeated word windows behind a count-min sketch.

A first pass over the corpus counts, in a sketch for each partition, the text
that every window shares with its equals; the merged sketch never counts too
low.  The second pass groups exactly only what the sketch says occurs more than
once, so nothing repeated is lost and most unique text is never shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.llm.repeats import Windows, covered, cut_texts, numbered, parse, repeated_windows, with_runs
from barflow.llm.rolling import mix
from barflow.llm.texts import groups

DEPTH = 2
_SLICE = 1 << 20
_SALTS = [np.uint64(0x2545F4914F6CDD1D * (2 * i + 1) % (1 << 64)) for i in range(DEPTH)]


def _cells(keys: np.ndarray, row: int, width: int) -> np.ndarray:
    return (mix(keys.view(np.uint64) ^ _SALTS[row]) & np.uint64(width - 1)).astype(np.int64)


def repeated_cells(rows: DataFrame, windows: Windows, width: int) -> list[np.ndarray]:
    """For each row of the merged sketch a packed bit per cell: counted twice or more.

    A partition's counts are sparse, so they travel as lists of cells, cut into
    slices that are merged apart; the driver gets ``width * DEPTH / 8`` bytes.
    """
    def count(batches):
        cells = [[] for _ in range(DEPTH)]

        def flush():
            for row in range(DEPTH):
                where, n = np.unique(np.concatenate([np.zeros(0, np.int64), *cells[row]]), return_counts=True)
                cells[row] = []
                if not len(where):
                    continue
                part = where // _SLICE
                cuts = np.flatnonzero(np.r_[True, part[1:] != part[:-1]])
                packer = zstandard.ZstdCompressor(level=1)
                numbers, data = [], []
                for lo, hi in zip(cuts, np.r_[cuts[1:], len(where)]):
                    numbers.append(int(part[lo]) * DEPTH + row)
                    once = np.zeros((2, _SLICE), bool)
                    once[0, where[lo:hi] % _SLICE] = True
                    once[1, where[lo:hi] % _SLICE] = n[lo:hi] > 1
                    data.append(packer.compress(np.packbits(once, axis=1).tobytes()))
                yield pa.RecordBatch.from_arrays([pa.array(numbers, pa.int32()), pa.array(data, pa.binary())],
                                                 names=["slice", "counts"])

        held = 0
        for batch in batches:
            texts = batch.column(0).cast(pa.binary()).to_pylist()
            for lo, hi in groups([len(t) for t in texts], 1 << 19):
                keys = windows.phrases(texts[lo:hi]).key
                held += len(keys)
                for row in range(DEPTH):
                    cells[row].append(_cells(keys, row, width))
                if held > 1 << 22:
                    yield from flush()
                    held = 0
        yield from flush()

    def merge(key: tuple[int, ...], parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        once, twice = np.zeros(_SLICE // 8, np.uint8), np.zeros(_SLICE // 8, np.uint8)
        unpack = zstandard.ZstdDecompressor()
        for part in parts:
            for data in part["counts"]:
                one, two = np.frombuffer(unpack.decompress(data), np.uint8).reshape(2, -1)
                twice |= two | (once & one)
                once |= one
        yield pd.DataFrame({"slice": [key[0]], "twice": [twice.tobytes()]})

    sparse = rows.select("text").mapInArrow(count, "slice int, counts binary")
    merged = sparse.groupBy("slice").applyInPandas(merge, "slice int, twice binary")
    out = [np.zeros(width // 8, np.uint8) for _ in range(DEPTH)]
    for number, twice in merged.collect():
        part, row = divmod(number, DEPTH)
        at = part * _SLICE // 8
        out[row][at:at + _SLICE // 8] = np.frombuffer(twice, np.uint8)[:width // 8 - at]
    return out


def sketch_width(rows: DataFrame, most_cells: int) -> int:
    """Four cells for each phrase that texts of this total length may have, as a
    power of two of at most ``most_cells``."""
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(1 << 12, min(most_cells, 1 << int(size // 10).bit_length()))


def remove_repeated_windows(docs: DataFrame, length: int = 20, reach: int = 12, most_cells: int = 1 << 29,
                            with_text: bool = False) -> DataFrame:
    """Remove every word inside a window of ``length`` words whose word sequence
    also starts earlier: in a document with a smaller doc_id, or further ahead in
    the same one.  Words are runs without ASCII white space.

    One row per input row: doc_id, n_words, n_removed, kept_sha256 (of the kept
    words joined by one space), and with ``with_text`` those words as ``kept``.
    Null texts have no words.  Rows that repeat both id and text count as one
    document and get equal results; a null doc_id comes before all others.
    Windows are compared by 64-bit hashes.

    ``most_cells`` bounds the sketch, and so what is sent to every task (a
    quarter of a byte per cell).  In a corpus that fills it, more unique windows
    reach the second pass; the result is the same.
    """
    windows = Windows(length, reach, unit=2, words=True)
    rows = numbered(docs)
    width = sketch_width(rows, most_cells)
    sketch = docs.sparkSession.sparkContext.broadcast(repeated_cells(rows, windows, width))

    def estimated_repeated(keys: np.ndarray) -> np.ndarray:
        out = np.ones(len(keys), bool)
        for row, bits in enumerate(sketch.value):
            cells = _cells(keys, row, width)
            out &= (bits[cells >> 3] >> (7 - (cells & 7)).astype(np.uint8) & 1).astype(bool)
        return out

    runs = repeated_windows(rows, parse(rows, windows, estimated_repeated), windows, later_only=True)
    fields = "n_words bigint, n_removed bigint, kept_sha256 string" + (", kept string" if with_text else "")
    types = [pa.int64(), pa.int64(), pa.string()] + ([pa.string()] if with_text else [])

    def cut(text: bytes, first: np.ndarray, count: np.ndarray) -> tuple:
        words = text.split()
        gone = covered(first, count, length, len(words)) if len(first) else np.zeros(len(words), bool)
        kept = b" ".join(compress(words, ~gone))
        return (len(words), int(gone.sum()), hashlib.sha256(kept).hexdigest(), *([kept.decode()] if with_text else []))

    return cut_texts(with_runs(rows, runs), fields, types, cut)
