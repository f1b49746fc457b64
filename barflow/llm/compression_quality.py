"""Quality scores by compression.

Two zstandard dictionaries are built, from good and from bad labelled texts.
What resembles good texts compresses better with the first, so the difference
of the two compressed sizes, relative to their sum, tells good from bad; a
logistic curve fitted on further labelled texts turns it into a probability.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow.llm.texts import map_texts


@dataclass(frozen=True)
class CompressionModel:
    """Dictionaries and the logistic curve over the size difference."""

    good: bytes
    bad: bytes
    slope: float
    intercept: float
    block: int = 2048
    level: int = 3

    def differences(self, texts: list[bytes]) -> np.ndarray:
        """(bad - good) / (bad + good) of the compressed sizes of each whole text.

        Texts are compressed in blocks, so that the dictionaries count all the
        way through long ones.
        """
        sizes = []
        for content in (self.good, self.bad):
            dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            dictionary.precompute_compress(level=self.level)
            packer = zstandard.ZstdCompressor(dict_data=dictionary, write_content_size=False, write_checksum=False,
                                              write_dict_id=False)
            sizes.append(np.array([sum(len(packer.compress(t[i:i + self.block]))
                                       for i in range(0, len(t), self.block)) for t in texts], float))
        good, bad = sizes
        return (bad - good) / np.maximum(bad + good, 1)

    def scores(self, texts: list[bytes]) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.slope * self.differences(texts) + self.intercept)))


def _dictionary(texts: list[bytes], size: int, piece: int = 512) -> bytes:
    """Equal pieces from all over ``texts``, joined up to ``size`` bytes."""
    pieces = [t[i:i + piece] for t in texts for i in range(0, len(t), piece)]
    step = max(1, math.ceil(len(pieces) * piece / size))
    return b"".join(pieces[::step])[-size:]


def _logistic(x: np.ndarray, y: np.ndarray, rounds: int = 50) -> tuple[float, float]:
    """Slope and intercept by Newton's method, with a light penalty on the slope."""
    scale = x.std() or 1.0
    design, weights = np.c_[x / scale, np.ones(len(x))], np.zeros(2)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-design @ weights))
        gradient = design.T @ (p - y) + [1e-2 * weights[0], 0]
        curvature = (design * (p * (1 - p))[:, None]).T @ design + np.diag([1e-2, 1e-6])
        step = np.linalg.solve(curvature, gradient)
        weights -= step
        if np.abs(step).max() < 1e-8:
            break
    return float(weights[0] / scale), float(weights[1])


def labelled_texts(docs: DataFrame, labels: DataFrame, max_texts: int = 2000) -> DataFrame:
    """text and quality of at most ``max_texts`` documents of each label, chosen by
    a hash of doc_id.  The choice is made among the labels, so that only its ids,
    at most twice ``max_texts``, are sent to the documents."""
    chosen = [labels.where(F.col("quality") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_texts)
              for label in (0, 1)]
    ids = chosen[0].unionByName(chosen[1]).select("doc_id", "quality")
    return docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id").select("text", "quality")


def _sample(max_chars: int, piece: int = 1000) -> Column:
    """``text``, or of a longer one than ``max_chars`` as many characters in equal
    pieces, evenly spaced from its beginning to its end."""
    n = max(2, max_chars // piece)
    size = max_chars // n
    spread = F.expr(f"transform(sequence(0, {n - 1}), i -> substring(text, "
                    f"int(1 + i * (length(text) - {size}L) div {n - 1}), {size}))")
    return F.when(F.length("text") <= max_chars, F.col("text")).otherwise(F.array_join(spread, ""))


def fit_compression_model(labelled: DataFrame, max_texts: int = 2000, max_chars: int = 20_000,
                          dictionary_bytes: int = 1 << 18) -> CompressionModel | None:
    """Fit on rows with text and quality (1 good, 0 bad; others are ignored).

    The driver gets at most ``max_texts`` texts of each label, chosen by a hash
    of the text, and of each text at most ``max_chars`` characters, taken from
    all over it.  Half of them fill the dictionaries, the others fit the curve.
    None if a label has fewer than two texts.
    """
    rows = []
    clean = labelled.where("text is not null and length(text) > 0").select(
        "quality", _sample(max_chars).alias("text"), F.xxhash64("text").alias("by"))
    for label in (0, 1):
        rows.append([r.text.encode() for r in
                     clean.where(F.col("quality") == label).orderBy("by", "text").limit(max_texts).collect()])
    bad, good = rows
    if min(len(bad), len(good)) < 2:
        return None
    model = CompressionModel(_dictionary(good[::2], dictionary_bytes), _dictionary(bad[::2], dictionary_bytes), 1, 0)
    x = model.differences(good[1::2] + bad[1::2])
    y = np.r_[np.ones(len(good[1::2])), np.zeros(len(bad[1::2]))]
    slope, intercept = _logistic(x, y)
    return CompressionModel(model.good, model.bad, slope, intercept)


def score_quality(docs: DataFrame, model: CompressionModel | None, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns and ``score``, the probability of good quality, of
    every row; null and empty texts compress to nothing and get the score of no
    difference.  Without a model every score is 0.5."""
    if model is None:
        return docs.select(*keep).withColumn("score", F.lit(0.5))
    return map_texts(docs, lambda texts: {"score": model.scores(texts)}, "score double", keep)
