"""Packing of tokenised documents by powers of two.

A document of n ids is cut into as many full sequences as it fills, and the
rest into the powers of two that add up to it, largest first.  Each piece is a
sequence of its own whose length is a power of two, so pieces of equal length
form dense batches, no sequence crosses documents and nothing is padded.
"""

from __future__ import annotations

import os
import re
import sys
import zlib
from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.llm.texts import groups, with_fields

#: The split of byte-level BPE vocabularies.  Where no two white-space characters
#: meet, the shorter form with the plain ending gives the same pieces, faster.
_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|"
_FULL_SPLIT, _PLAIN_SPLIT = _WORDS + r"\s+(?!\S)|\s+", _WORDS + r"\s"
_DOUBLE_SPACE = re.compile(r"\s\s")


def _character_bytes() -> dict[int, int]:
    """The byte behind each character that byte-level vocabularies write:
    visible characters stand for themselves, 256 and on for the others in turn."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in visible]
    return {b: b for b in visible} | {256 + i: b for i, b in enumerate(others)}


class TextEncoder:
    """Texts to little-endian 32-bit ids of a byte-level BPE tokenizer file.

    ``tokenizers`` reads the file and defines the ids.  It also encodes texts
    that hold the string of a special token; the others are merged by
    ``tiktoken`` over the same vocabulary, several times faster.
    """

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        added = self.tokenizer.get_added_tokens_decoder()
        self.special = [t.content for t in added.values()]
        table = _character_bytes()
        ranks = {bytes(table[ord(c)] for c in token): i
                 for token, i in self.tokenizer.get_vocab().items() if i not in added}
        self.full, self.plain = (
            tiktoken.Encoding("texts", pat_str=p, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
            for p in (_FULL_SPLIT, _PLAIN_SPLIT))

    def __call__(self, text: str) -> bytes:
        if any(s in text for s in self.special):
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        else:
            ids = (self.full if _DOUBLE_SPACE.search(text) else self.plain)(text)
        return array("I", ids).tobytes() if sys.byteorder == "little" else np.array(ids, "<u4").tobytes()


def piece_lengths(n: int, longest: int) -> list[int]:
    """``n`` as full pieces of ``longest`` (a power of two), then falling powers of two."""
    full, rest = divmod(n, longest)
    return [longest] * full + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


PIECES = "start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint"


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None, longest: int = 1024,
                   end_id: int = 0, with_ids: bool = False) -> DataFrame:
    """One row per piece: doc_id, its place in the document, checksum of its
    ids, the sequence it fills and its place there (always 0).

    Every document ends with ``end_id``, so a null or empty text gives one
    piece of one id.  ``sequence_id`` is unique; ``bucket`` is the exponent of
    the length, to write or read sequences of equal length together.
    ``with_ids`` adds the ids themselves.
    ``tokenizer_path`` defaults to ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``
    and must be readable on every worker.
    """
    if longest & (longest - 1):
        raise ValueError("longest must be a power of two")
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    schema = with_fields(docs.select("doc_id").schema, PIECES + (", ids array<int>" if with_ids else ""))
    end = int(end_id).to_bytes(4, "little")

    def run(batches):
        encode = TextEncoder(path)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for lo, hi in groups([len(t or "") for t in texts]):
                row, start, length, crc, total, ids = [], [], [], [], [], []
                for i in range(lo, hi):
                    data = encode(texts[i] or "") + end
                    at = 0
                    for n in piece_lengths(len(data) // 4, longest):
                        part = data[4 * at:4 * (at + n)]
                        row.append(i)
                        start.append(at)
                        length.append(n)
                        crc.append(zlib.crc32(part))
                        total.append(len(data) // 4)
                        if with_ids:
                            ids.append(np.frombuffer(part, "<i4"))
                        at += n
                columns = [batch.column(0).take(pa.array(row, pa.int64()))]
                columns += [pa.array(x, pa.int64()) for x in (start, length, crc, total)]
                if with_ids:
                    columns.append(pa.array(ids, pa.list_(pa.int32())))
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    pieces = docs.select("doc_id", "text").mapInArrow(run, schema)
    return (pieces.withColumn("bucket", F.log2("length").cast("int"))
            .withColumn("sequence_id", F.monotonically_increasing_id())
            .withColumn("offset", F.lit(0).cast("long")))
