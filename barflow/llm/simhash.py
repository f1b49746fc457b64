"""Near-duplicate documents by SimHash fingerprints and Golay-code keys.

A 64-bit fingerprint is cut into segments of 23, 23 and 18 bits.  Every 23-bit
word lies within three bits of exactly one codeword of the binary Golay code,
and within four bits of one or six; two words at most two bits apart always
share one of those.  When at most four bits differ, either one segment is equal
and another differs in at most two bits, or every segment differs in one or two.
So linked fingerprints share a whole segment and a codeword of another, or
codewords of the first two.  They are joined on such pairs and the links
verified by counting bits.
"""

from __future__ import annotations

from itertools import combinations, permutations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow.llm.components import connected_components
from barflow.llm.texts import keyed_rows, map_texts
from barflow.session import materialize

SEED = 42
SEGMENTS = ((0, 23), (23, 23), (46, 18))
#: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1 generates the code.
GENERATOR = 0b101011100011


def fingerprint(text: bytes, shingle: int) -> int:
    """Bit i is 1 if it is set in over half of the hashes of all word shingles."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    last = ends[min(shingle, len(words)) - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, last)], "<u8")
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[i:i + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 4, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns and ``bits``, the fingerprint as a signed long, of each row."""
    def run(texts: list[bytes]) -> dict:
        return {"bits": np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64)}

    return map_texts(docs, run, "bits bigint", keep)


def _remainders() -> np.ndarray:
    """Remainder by the generator of each single bit of a 23-bit word."""
    out, value = [], 1
    for _ in range(23):
        out.append(value)
        value <<= 1
        if value >> 11:
            value ^= GENERATOR
    return np.array(out, np.int64)


def _codeword_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Remainders of low and high halves, and by remainder the up to six error
    patterns of at most four bits (unused places repeat the first)."""
    single = _remainders()
    half = np.arange(1 << 12)
    bits = half[:, None] >> np.arange(12) & 1
    low = np.bitwise_xor.reduce(bits * single[:12], axis=1)
    high = np.bitwise_xor.reduce(bits[:, :11] * single[12:], axis=1)
    patterns: list[list[int]] = [[] for _ in range(1 << 11)]
    for weight in range(5):
        for places in combinations(range(23), weight):
            rest = 0
            for p in places:
                rest ^= int(single[p])
            patterns[rest].append(sum(1 << p for p in places))
    table = np.array([(p * 6)[:6] if len(p) == 1 else p for p in patterns], np.int64)
    return low, high, table


def golay_keys(bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(position in ``bits``, key) for every pair that may be shared: a whole
    segment and a codeword near another, or codewords near the first two."""
    low, high, table = _codeword_tables()
    whole, near, used = [], [], []
    for start, width in SEGMENTS:
        word = (bits.view(np.uint64) >> np.uint64(start)).astype(np.int64) & ((1 << width) - 1)
        codewords = (word[:, None] ^ table[low[word & 4095] ^ high[word >> 12]]) >> 11
        whole.append(word[:, None])
        near.append(codewords)
        used.append((np.arange(6) == 0) | (codewords[:, :1] != codewords[:, 1:2]))
    rows, keys = [], []

    def add(kind: int, key: np.ndarray, valid: np.ndarray) -> None:
        row, column = np.nonzero(valid)
        rows.append(row)
        keys.append(kind << 40 | key[row, column])

    for kind, (i, j) in enumerate(permutations(range(len(SEGMENTS)), 2)):
        add(kind, whole[i] << 12 | near[j], used[j])
    both = (near[0][:, :, None] << 12 | near[1][:, None, :]).reshape(len(bits), -1)
    add(6, both, (used[0][:, :, None] & used[1][:, None, :]).reshape(len(bits), -1))
    return np.concatenate(rows), np.concatenate(keys)


def _with_keys(nodes: DataFrame) -> DataFrame:
    """Each value of the one column ``bits`` with each of its keys."""
    def run(batches):
        for batch in batches:
            bits = batch.column(0).to_numpy()
            for i in range(0, len(bits), 4096):
                row, key = golay_keys(bits[i:i + 4096])
                yield pa.RecordBatch.from_arrays([pa.array(bits[i:i + 4096][row]), pa.array(key)],
                                                 names=["bits", "key"])

    return nodes.mapInArrow(run, "bits bigint, key bigint")


def _near(a: str | Column, b: str | Column, distance: int) -> Column:
    a, b = (F.col(x) if isinstance(x, str) else x for x in (a, b))
    return (a != b) & (F.bit_count(a.bitwiseXOR(b)) <= distance)


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """doc_id, ``bits`` (fingerprint) and ``component_id`` of every row: the
    smallest doc_id that links of at most ``distance`` (up to 4) differing bits
    lead to.

    Rows are reduced to distinct fingerprints first, so exact copies cost one
    row.  All fingerprints with a key are compared with two of them, which
    settles keys of up to three and joins up groups of many near copies; in
    larger ones only fingerprints still apart are compared with each other, so
    such a group is never expanded into its pairs.

    Texts without words, null ones among them, have fingerprint zero and are
    linked like any other.  Null doc_ids never name a component unless all its
    rows have none.
    """
    if distance > 4:
        raise ValueError("the keys find distances of up to 4 bits")
    marked = materialize(fingerprints(docs, shingle), "simhash-fingerprints")
    nodes = marked.select("bits").distinct()
    keyed = materialize(_with_keys(nodes), "simhash-keys")
    # an order of its own in each key, so that the two members differ from key to key
    salted = F.col("bits").bitwiseXOR(F.xxhash64("key"))
    ends = keyed.groupBy("key").agg(F.min(salted).alias("low"), F.max(salted).alias("high"),
                                    F.count("*").alias("members")).where("members > 1")
    unsalted = [F.col(c).bitwiseXOR(F.xxhash64("key")).alias(c) for c in ("low", "high")]
    ends = materialize(ends.select("key", *unsalted, "members"), "simhash-shared-keys")
    # fingerprints that only chance brings together leave the join at once
    linked = _near("bits", "low", distance) | _near("bits", "high", distance) | (F.col("members") > 3)
    crowd = keyed.join(ends, (keyed["key"] == ends["key"]) & linked).select(keyed["key"], "bits", "low", "high", "members")
    crowd = materialize(crowd, "simhash-candidates")
    pairs = crowd.select("bits", F.explode(F.array("low", "high")).alias("other")).where(_near("bits", "other", distance))
    labels = connected_components(pairs.select(F.col("bits").alias("a"), F.col("other").alias("b")))

    known = nodes.join(labels.withColumnRenamed("node", "bits"), "bits", "left")
    known = materialize(known.select("bits", F.coalesce("label", "bits").alias("label")), "simhash-labels")
    rest = crowd.where("members > 3").select("key", "bits", "low").join(known, "bits")
    rest = rest.join(known.select(F.col("bits").alias("low"), F.col("label").alias("main")), "low")
    minor = rest.where("label != main").select("key", F.col("bits").alias("other"), F.col("label").alias("other_label"))
    links = rest.join(minor, "key").where((F.col("label") != F.col("other_label")) & _near("bits", "other", distance))
    merged = connected_components(links.select(F.col("label").alias("a"), F.col("other_label").alias("b")))
    merged = merged.select(F.col("node").alias("label"), F.col("label").alias("root"))
    roots = known.join(merged, "label", "left").select("bits", F.coalesce("root", "label").alias("root"))
    smallest = marked.groupBy("bits").agg(F.min("doc_id").alias("doc_id")).join(roots, "bits")
    names = smallest.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return marked.join(roots.join(names, "root").select("bits", "component_id"), "bits").select(
        "doc_id", "bits", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """One document of each group of near copies, with all its columns: the one
    with the smallest doc_id, once even if its row repeats.

    Rows without a doc_id stay only where nobody in their group has one.
    Different texts under one doc_id are documents of their own.
    """
    rows = keyed_rows(docs)
    own = F.struct(F.col("document.doc_id").isNull().alias("nameless"), "document.doc_id", "row")
    groups = near_duplicates(rows.select(own.alias("doc_id"), "document.text"), shingle, distance)
    fate = groups.select("doc_id.row", (F.col("doc_id") == F.col("component_id")).alias("kept"))
    fate = fate.groupBy("row").agg(F.max("kept").alias("kept"), F.count("*").alias("n")).where("not kept or n > 1")
    # most documents stay as they are, so only the list of others is joined to them
    others = materialize(fate, "near-duplicate-rows")
    once = rows.join(others, "row", "left_anti")
    repeated = others.where("kept").select("row")
    if not repeated.isEmpty():
        once = once.unionByName(rows.join(repeated, "row", "left_semi").dropDuplicates(["row"]))
    return once.select("document.*")
