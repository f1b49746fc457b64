"""Hard negatives for contrastive training: for each anchor and each of its most
similar rows of the same label, the most similar rows of other labels that are still
clearly less similar.

Anchors of one label are put into clusters.  For a cluster, the candidates are
sorted once by an upper bound of their inner product with any member: the length of
the candidate times the cosine of its angle to the centre less the widest angle of a
member.  Every member walks this list and stops where the bound proves that nothing
further on can enter its result.

Candidates are dealt into stripes of bounded size, each with lists of its own, so
that a task holds one stripe while the anchors stream past it, cluster by cluster.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barflow.session import materialize

#: Members of a cluster that walk a list together, and candidates on one stretch of it.
MEMBERS, STRETCH = 512, 4096
#: Integers up to here, and so all sums of fewer, are exact as single-precision floats.
EXACT = 1 << 24


RESULT = ("anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, "
          "negative_score bigint")


class Rows(NamedTuple):
    label: np.ndarray
    ids: np.ndarray
    vectors: np.ndarray


def scaled_rows(table: DataFrame, scale: int) -> DataFrame:
    """vec_id, label and ``vector``, each component times ``scale`` and rounded down.

    Rows with a null id, label, vector or component, an empty vector, or a component
    that is not finite, are left out.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = table.where("vec_id is not null and label is not null and size(embedding) > 0").where(sound)
    return rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                       whole.alias("vector"))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """One row for each vector, in single precision where that is exact."""
    flat = np.concatenate([c.flatten().to_numpy(zero_copy_only=False) for c in column.chunks])
    if np.abs(flat).max(initial=0) < EXACT:
        flat = flat.astype(np.float32)
    return flat.reshape(len(column), -1)


def fit_centres(anchors: DataFrame, clusters: int, max_rows: int = 4096, rounds: int = 8) -> np.ndarray:
    """Unit centres for the directions of the anchors, fitted on at most ``max_rows``
    of them, chosen by a hash of the id.  They decide only how soon walks end."""
    sample = anchors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(max_rows).select("vector").toArrow()
    vectors = _matrix(sample.column(0)).astype(np.float64)
    unit = vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)
    centres = unit[:clusters]
    for _ in range(rounds):
        sums = np.zeros_like(centres)
        np.add.at(sums, np.argmax(unit @ centres.T, axis=1), unit)
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(size > 0, sums / np.maximum(size, 1e-300), centres)
    return centres


def walk(candidates: Rows, members: Rows, low: np.ndarray, high: np.ndarray, centre: np.ndarray,
         same_label: bool, top: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, int]:
    """The ``top`` best candidates for each range of scores (``low`` to ``high``, a
    column for each range) of each member of one label: member, range, candidate id
    and score, then how much of the list was walked.  Of equal scores the smaller id
    is better.

    Candidates are those of the members' label, or with ``same_label`` false all others.
    """
    ours = candidates.label == members.label[0]
    listed = np.flatnonzero(ours if same_label else ~ours)
    length = np.linalg.norm(candidates.vectors[listed].astype(np.float64), axis=1)
    size = np.linalg.norm(members.vectors.astype(np.float64), axis=1)
    exact = np.float32 if length.max(initial=0) * size.max() < EXACT else np.float64
    vectors, asking = candidates.vectors[listed].astype(exact), members.vectors.astype(exact)
    angle = np.arccos(np.clip(vectors @ centre / np.maximum(length, 1e-30), -1, 1))
    widest = np.arccos(np.clip(asking @ centre / np.maximum(size, 1e-30), -1, 1)).max()
    # a little more than the true bound, to cover rounding; zero stands for all negative bounds
    bound = length * np.maximum(np.cos(np.clip(angle - widest - 1e-3, 0, np.pi)), 0) * (1 + 1e-5)
    order = np.argsort(-bound, kind="stable")
    bound, listed_ids = bound[order], candidates.ids[listed[order]]

    ranges = low.shape[1]
    worst = low.copy()  # what a score must reach to enter the result
    slots = ids = np.zeros(0, np.int64)
    scores = np.zeros(0)
    live, at, stretch = np.arange(len(size)), 0, 256
    while at < len(order) and len(live):
        products = asking[live] @ vectors[order[at:at + stretch]].T
        found = [(slots, ids, scores)]
        for r in range(ranges):
            i, j = np.nonzero((products >= worst[live, r, None]) & (products <= high[live, r, None]))
            found.append((live[i] * ranges + r, listed_ids[at + j], products[i, j].astype(np.float64)))
        slots, ids, scores = (np.concatenate(x) for x in zip(*found))
        if same_label:
            others = ids != members.ids[slots // ranges]
            slots, ids, scores = slots[others], ids[others], scores[others]
        by = np.lexsort((ids, -scores, slots))
        place = np.arange(len(by)) - np.searchsorted(slots[by], slots[by])
        last = by[place == top - 1]
        worst.reshape(-1)[slots[last]] = scores[last]
        by = by[place < top]
        slots, ids, scores = slots[by], ids[by], scores[by]
        at += stretch
        stretch = min(2 * stretch, STRETCH)
        if at < len(order):
            live = live[size[live] * bound[at] >= worst[live].min(axis=1)]
    return slots // ranges, slots % ranges, ids, scores, min(at, len(order))


def _clusters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Sorted rows cut where label or cluster changes, into tables of bounded size;
    the candidates of the stripe come first, as one table."""
    held: list[pa.RecordBatch] = []
    key, n = None, 0
    for batch in batches:
        keys = np.stack([batch.column(c).to_numpy() for c in ("cluster", "label")])
        keys[1, keys[0] < 0] = 0
        cuts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
        for lo, hi in zip(np.r_[0, cuts], np.r_[cuts, batch.num_rows]):
            own = tuple(keys[:, lo]) if hi > lo else key
            if held and (own != key or (key[0] >= 0 and n >= MEMBERS)):
                yield pa.Table.from_batches(held)
                held, n = [], 0
            key, n = own, n + hi - lo
            held.append(batch.slice(lo, hi - lo))
    if held:
        yield pa.Table.from_batches(held)


def _best(rows: DataFrame, members: DataFrame, stripes: int, centres: np.ndarray, same_label: bool, top: int,
          floor_percent: int = 0, ceiling_percent: int = 0) -> DataFrame:
    """The ``top`` best candidates of each stripe for each member: of its own label, or
    of others for each of its ``positives``, within the percentages of their scores."""
    stripe = F.pmod(F.xxhash64("vec_id"), F.lit(stripes)).cast("int")
    none = F.expr("cast(array() as array<struct<id: bigint, score: bigint>>)")
    candidates = rows.select(stripe.alias("stripe"), F.lit(-1).alias("cluster"), "label", "vec_id", "vector",
                             none.alias("positives"))
    asking = members.select(F.explode(F.sequence(F.lit(0), F.lit(stripes - 1))).alias("stripe"), "cluster", "label",
                            "vec_id", "vector", "positives")
    dealt = candidates.unionByName(asking).repartitionById(stripes, F.col("stripe"))
    dealt = dealt.sortWithinPartitions("cluster", "label", "vec_id", "vector").drop("stripe")
    names = ["anchor_id", "positive_id", "positive_score", "found_id", "score"]

    def read(table: pa.Table) -> Rows:
        first = np.unique(table["vec_id"].to_numpy(), return_index=True)[1]  # copies of a row count once
        return Rows(*(x[first] for x in (table["label"].to_numpy(), table["vec_id"].to_numpy(),
                                         _matrix(table["vector"]))))

    def run(batches):
        held = None
        for table in _clusters(batches):
            cluster = table["cluster"][0].as_py()
            if cluster < 0:
                held = read(table)
                continue
            if held is None:
                return
            members = Rows(table["label"].to_numpy(), table["vec_id"].to_numpy(), _matrix(table["vector"]))
            if same_label:
                low, high = np.full((len(members.ids), 1), -np.inf), np.full((len(members.ids), 1), np.inf)
                positive = score = np.zeros((len(members.ids), 1), np.int64)
            else:
                lists = [[(p["id"], p["score"]) for p in x] for x in table["positives"].to_pylist()]
                width = max(map(len, lists))
                known = np.array([x + [(0, 0)] * (width - len(x)) for x in lists], np.int64)
                positive, score = known[:, :, 0], known[:, :, 1]
                blank = np.arange(width) >= np.array([len(x) for x in lists])[:, None]
                low = np.where(blank, np.inf, -(-floor_percent * score // 100))
                high = (ceiling_percent * score // 100).astype(np.float64)
            member, r, ids, found, _ = walk(held, members, low, high, centres[cluster], same_label, top)
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (members.ids[member], positive[member, r], score[member, r], ids,
                                       found.astype(np.int64))], names=names)

    return dealt.mapInArrow(run, ", ".join(f"{n} bigint" for n in names))


def _with_cluster(anchors: DataFrame, centres: np.ndarray) -> DataFrame:
    """``anchors`` with the number of the centre nearest to each."""
    def run(batches):
        for batch in batches:
            if batch.num_rows:
                nearest = np.argmax(_matrix(pa.chunked_array([batch.column("vector")])) @ centres.T, axis=1)
                yield batch.append_column("cluster", pa.array(nearest.astype(np.int32)))

    return anchors.mapInArrow(run, anchors.withColumn("cluster", F.lit(0)).schema)


def _ranked(found: DataFrame, top: int, *key: str) -> DataFrame:
    order = Window.partitionBy(*key).orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def mine_hard_negatives(table: DataFrame, anchor: Column, scale: int = 256, positives: int = 5, negatives: int = 10,
                        floor_percent: int = 30, ceiling_percent: int = 90, stripe_rows: int = 200_000) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    ``table`` has vec_id, embedding and label; other columns are ignored.  The rows
    for which ``anchor`` holds are the anchors.  A score is the inner product of two
    vectors whose components were multiplied by ``scale`` and rounded down; of equal
    scores the smaller vec_id comes first.  The positives of an anchor are its first
    ``positives`` other rows of its label.  For each, the first ``negatives`` rows of
    other labels follow whose score is at least ``floor_percent`` and at most
    ``ceiling_percent`` of the positive's.

    Rows without an id, a label or a sound vector take no part (see
    :func:`scaled_rows`), nor do vectors shorter than the longest.  Copies of a row
    count once; of different rows under one id, that with the smallest label and
    vector does.  An anchor alone in its label has no positives and no rows here; an
    empty table gives none.  Scores are exact below 2^53.

    All candidates are compared: ``stripe_rows`` only bounds the memory of a task.
    """
    rows = scaled_rows(table, scale)
    asked = scaled_rows(table.where(anchor), scale).groupBy("vec_id").agg(
        F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.label", "row.vector")
    asked = materialize(asked, "anchors")
    size = rows.agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("longest")).first()
    n_anchors = asked.count()
    if not size["n"] or not n_anchors:
        return table.sparkSession.createDataFrame([], RESULT)
    rows, asked = (x.where(F.size("vector") == size["longest"]) for x in (rows, asked))
    centres = fit_centres(asked, clusters=min(64, math.ceil(n_anchors / MEMBERS)))
    cores = table.sparkSession.sparkContext.defaultParallelism
    stripes = max(math.ceil(size["n"] / stripe_rows), min(cores, math.ceil(size["n"] / 1000)))

    members = _with_cluster(asked, centres)
    none = F.expr("cast(array() as array<struct<id: bigint, score: bigint>>)")
    same = _best(rows, members.withColumn("positives", none), stripes, centres, same_label=True, top=positives)
    same = _ranked(same, positives, "anchor_id").groupBy("anchor_id").agg(
        F.collect_list(F.struct(F.col("found_id").alias("id"), "score")).alias("positives"))
    members = materialize(members.join(same, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id"), "positives")
    other = _best(rows, members, stripes, centres, same_label=False, top=negatives, floor_percent=floor_percent,
                  ceiling_percent=ceiling_percent)
    return _ranked(other, negatives, "anchor_id", "positive_id").select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
