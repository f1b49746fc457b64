"""Find all windows of text that occur more than once in a corpus.

Documents are parsed into phrases at rolling-hash triggers.  A phrase and the
text that its last window reaches to form an entry of the dictionary; what
holds for an entry holds wherever the parse names it.  Entries can share a
window only where the text after their trigger agrees, so single windows are
compared only among the distinct entries that agree there.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.llm.rolling import Phrases, RangeHash, Sequences, byte_sequences, phrases, word_sequences
from barflow.llm.texts import groups, with_fields
from barflow.session import materialize


@dataclass(frozen=True)
class Windows:
    """What is compared: runs of ``length`` bytes or words, with triggers over
    ``unit`` of them, at most ``reach`` apart."""

    length: int
    reach: int
    unit: int
    words: bool

    def sequences(self, texts: list[bytes]) -> Sequences:
        return word_sequences(texts) if self.words else byte_sequences(texts)

    def phrases(self, texts: list[bytes]) -> Phrases:
        return phrases(self.sequences(texts), self.length, self.reach, self.unit)


def numbered(docs: DataFrame) -> DataFrame:
    """doc_id, text (null as empty) and ``row``, a hash of both that stands for
    the row in joins."""
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", text.alias("text"), F.xxhash64("doc_id", text).alias("row"))


def parse(rows: DataFrame, windows: Windows, keep: Callable[[np.ndarray], np.ndarray] | None = None) -> DataFrame:
    """The phrases of all documents: doc_id, row, first, count, key, content.
    ``keep`` tells from an array of keys which phrases to return."""
    schema = with_fields(rows.select("doc_id", "row").schema, "first int, count int, key bigint, content bigint")

    def run(batches):
        for batch in batches:
            texts = batch.column(2).cast(pa.binary()).to_pylist()
            for lo, hi in groups([len(t) for t in texts], 1 << 19):
                found = windows.phrases(texts[lo:hi])
                used = np.flatnonzero(keep(found.key)) if keep else np.arange(len(found.key))
                at = pa.array(found.document[used] + lo)
                columns = [batch.column(i).take(at) for i in range(2)]
                columns += [pa.array(found.first[used].astype(np.int32)), pa.array(found.count[used].astype(np.int32)),
                            pa.array(found.key[used]), pa.array(found.content[used])]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return rows.select("doc_id", "row", "text").mapInArrow(run, schema)


def _single_windows(rows: DataFrame, chosen: DataFrame, windows: Windows) -> DataFrame:
    """Hash and place of each window of the ``chosen`` phrases."""
    tasks = chosen.groupBy("row").agg(F.collect_list(F.struct("first", "count", "asked")).alias("phrases"))
    schema = with_fields(rows.select("doc_id", "row").schema, "place int, asked boolean, window bigint")

    def run(batches):
        for batch in batches:
            texts = batch.column(2).cast(pa.binary()).to_pylist()
            lists = batch.column(3)
            for i, text in enumerate(texts):
                todo = lists[i].values.flatten()
                first, count = (np.asarray(x, np.int64) for x in todo[:2])
                hashes = RangeHash(windows.sequences([text]).values)
                step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                place = np.repeat(first, count) + step
                asked = np.repeat(todo[2].to_numpy(zero_copy_only=False), count)
                window = hashes(place, place + windows.length).view(np.int64)
                at = pa.array(np.full(len(place), i))
                columns = [batch.column(k).take(at) for k in range(2)]
                columns += [pa.array(place.astype(np.int32)), pa.array(asked), pa.array(window)]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    joined = rows.join(tasks, "row").select("doc_id", "row", "text", "phrases")
    return joined.mapInArrow(run, schema)


def repeated_windows(rows: DataFrame, parsed: DataFrame, windows: Windows, later_only: bool) -> DataFrame:
    """row, first, count: runs of window starts whose windows occur elsewhere in
    the corpus, or with ``later_only`` whose windows occur earlier (at a smaller
    doc_id, or in the same document further ahead).

    ``rows`` come from :func:`numbered`, ``parsed`` from :func:`parse`.  All
    groupings count before they shuffle, and the joins back onto a key are left
    to adaptive execution to split, so a passage that very many documents share
    is spread over tasks.
    """
    keys = parsed.groupBy("key").agg(F.count("*").alias("n"), F.min("content").alias("low"),
                                     F.max("content").alias("high"))
    # a join can split a hot key only if neither side is grouped in the same stage
    keys = materialize(keys.where("n > 1").select("key", (F.col("low") != F.col("high")).alias("mixed")),
                       "repeated-keys")
    hits = materialize(parsed.join(keys, "key").drop("key"), "repeated-phrases")
    place = F.struct("doc_id", "first", "row")
    entries = materialize(hits.groupBy("content").agg(F.count("*").alias("n"), F.min(place).alias("lead")),
                          "repeated-entries")
    marked = hits.join(entries, "content").withColumn("leads", F.col("lead") == place)
    whole = F.expr("not leads") if later_only else F.expr("n > 1")
    asked = F.lit(True) if later_only else F.expr("n = 1")
    chosen = marked.where("leads and mixed").withColumn("asked", asked)

    single = materialize(_single_windows(rows, chosen, windows), "single-windows")
    here = F.struct("doc_id", "place", "row")
    shared = single.groupBy("window").agg(F.count("*").alias("n"), F.min(here).alias("lead")).where("n > 1")
    again = single.where("asked").join(shared, "window")
    if later_only:
        again = again.where(F.col("lead") != here)
    return marked.where(whole).select("row", "first", "count").unionByName(
        again.select("row", F.col("place").alias("first"), F.lit(1).alias("count")))


def covered(first: np.ndarray, count: np.ndarray, window: int, n: int) -> np.ndarray:
    """Mask over ``n`` values of those inside a window that starts in a run."""
    edges = np.zeros(n + 1, np.int64)
    np.add.at(edges, first, 1)
    np.add.at(edges, first + count + window - 1, -1)
    return np.cumsum(edges[:-1]) > 0


def with_runs(rows: DataFrame, runs: DataFrame) -> DataFrame:
    """``rows`` with ``runs``, the list of (first, count) of each, or null."""
    lists = runs.groupBy("row").agg(F.collect_list(F.struct("first", "count")).alias("runs"))
    return rows.join(lists, "row", "left").select("doc_id", "text", "runs")


def cut_texts(rows: DataFrame, fields: str, types: list[pa.DataType],
              cut: Callable[[bytes, np.ndarray, np.ndarray], tuple]) -> DataFrame:
    """``cut(text, first, count)`` of each row that :func:`with_runs` returns."""
    schema = with_fields(rows.select("doc_id").schema, fields)
    none = np.zeros(0, np.int64)

    def run(batches):
        for batch in batches:
            texts, lists = batch.column(1).cast(pa.binary()).to_pylist(), batch.column(2)
            for lo, hi in groups([len(t) for t in texts]):
                out = []
                for i in range(lo, hi):
                    if lists[i].is_valid:
                        first, count = (np.asarray(x, np.int64) for x in lists[i].values.flatten())
                    else:
                        first = count = none
                    out.append(cut(texts[i], first, count))
                columns = [pa.array(c, t) for c, t in zip(zip(*out), types)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(lo, hi - lo), *columns], names=schema.names)

    return rows.mapInArrow(run, schema)
