"""Removal of repeated byte strings by prefix-free parsing."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from barflow.llm.repeats import Windows, covered, cut_texts, numbered, parse, repeated_windows, with_runs

FIELDS = "n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"


def remove_repeated_bytes(docs: DataFrame, length: int = 400, reach: int = 128, with_text: bool = False) -> DataFrame:
    """Remove every byte inside a string of ``length`` bytes that also starts
    anywhere else, in the same document or another; overlapping strings count.

    One row per input row: doc_id, n_bytes, n_removed, n_spans (maximal removed
    runs), kept_sha256, and with ``with_text`` the remaining bytes as ``kept``,
    which may cut a character in two.  Null texts are empty.  Rows are documents
    of their own even if they repeat: copies remove each other.  Strings are
    compared by 64-bit hashes.

    A smaller ``reach`` makes more and shorter phrases.
    """
    if length < reach + 8:
        raise ValueError("length must exceed reach by 8 at least")
    windows = Windows(length, reach, unit=8, words=False)
    rows = numbered(docs)
    runs = repeated_windows(rows, parse(rows, windows), windows, later_only=False)
    fields = FIELDS + (", kept binary" if with_text else "")
    types = [pa.int64(), pa.int64(), pa.int64(), pa.string()] + ([pa.binary()] if with_text else [])

    def cut(text: bytes, first: np.ndarray, count: np.ndarray) -> tuple:
        if not len(first):
            kept, removed, spans = text, 0, 0
        else:
            gone = covered(first, count, length, len(text))
            kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
            removed, spans = int(gone.sum()), int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
        return (len(text), removed, spans, hashlib.sha256(kept).hexdigest(), *([kept] if with_text else []))

    return cut_texts(with_runs(rows, runs), fields, types, cut)
