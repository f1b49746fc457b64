"""URL filtering: host and path rules first, then gradient-boosted trees over
lexical features of the URL for the rest.

The trees learn from URLs whose verdict the rules state, on features that do
not name a host: lengths, depth, shares of digits and symbols, entropy, numbers
of parameters, and how common the host's suffix is among all URLs.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class UrlRule:
    """``target`` is a host, then the start of a path; it fits subdomains too."""

    verdict: str
    target: str

    @property
    def host(self) -> str:
        return self.target.partition("/")[0]

    @property
    def path(self) -> str:
        return "/" + self.target.partition("/")[2]


RULES = (
    UrlRule("block", "net/"),
    UrlRule("allow", "example.net/en/"),
    UrlRule("block", "example.com/de/"),
    UrlRule("allow", "org/fr/"),
)

LEXICAL = ("url_length", "host_length", "path_length", "host_labels", "path_depth", "digit_ratio", "symbol_ratio",
           "entropy", "n_parameters", "longest_token")
FEATURES = LEXICAL + ("suffix_size", "suffix_depth")


def host_of(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    return F.translate(F.coalesce(host, F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules: tuple[UrlRule, ...]) -> Column:
    """Struct of the longest rule that fits and its verdict; null if none does."""
    ordered = sorted(rules, key=lambda r: -len(r.target))

    def fits(r: UrlRule) -> Column:
        return ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)

    def value(r: UrlRule) -> Column:
        return F.struct(F.lit(r.target).alias("rule"), F.lit(r.verdict).alias("verdict"))

    return reduce(lambda out, r: out.when(fits(r), value(r)), ordered[1:], F.when(fits(ordered[0]), value(ordered[0])))


def lexical_features(url: str | None) -> tuple[float, ...]:
    text = url or ""
    rest = text.partition("://")[2]
    host = rest.split("/")[0].split("?")[0].split("#")[0]
    path = rest[len(host):].split("?")[0].split("#")[0]
    n = max(len(text), 1)
    entropy = -sum(c / n * math.log2(c / n) for c in Counter(text).values())
    letters = "".join(c if c.isalnum() else " " for c in text)
    digits = sum(c.isdigit() for c in text)
    symbols = len(text) - sum(c.isalnum() for c in text)
    query = text.partition("?")[2].partition("#")[0]
    return (len(text), len(host), len(path), len(host.split(".")), sum(1 for p in path.split("/") if p), digits / n,
            symbols / n, entropy, len([p for p in query.split("&") if p]), max(map(len, letters.split()), default=0))


def with_features(urls: DataFrame) -> DataFrame:
    """``urls`` (with columns url, host and path) and the feature columns.

    Suffix statistics cover all rows: the number of URLs under the host's last two
    labels, as a logarithm, and the mean depth of their paths.
    """
    schema = urls.withColumns({c: F.lit(0.0) for c in LEXICAL}).schema

    def run(batches):
        for batch in batches:
            rows = [lexical_features(u) for u in batch.column("url").to_pylist()]
            columns = list(batch.columns) + [pa.array([float(r[i]) for r in rows], pa.float64())
                                             for i in range(len(LEXICAL))]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    found = urls.mapInArrow(run, schema).withColumn("suffix", F.substring_index("host", ".", -2))
    suffixes = found.groupBy("suffix").agg(F.log10(F.count("*")).alias("suffix_size"),
                                           F.avg("path_depth").alias("suffix_depth"))
    return found.join(suffixes, "suffix").drop("suffix")


def fit_url_model(labelled: DataFrame, max_rows: int = 20_000, trees: int = 12, depth: int = 4,
                  seed: int = 7) -> GBTClassificationModel | None:
    """Boosted trees from rows with ``FEATURES`` and ``blocked`` (0 or 1), fitted
    on at most ``max_rows`` of them, chosen by a hash of the URL.  None if there
    are not both blocked and allowed rows to learn from."""
    sample = labelled.orderBy(F.xxhash64("url"), "url").limit(max_rows).select(*FEATURES, "blocked")
    rows = sample.toPandas()
    if rows["blocked"].nunique() < 2:
        return None
    spark = labelled.sparkSession
    training = spark.createDataFrame(rows).coalesce(1)
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(training)
    model = GBTClassifier(labelCol="blocked", featuresCol="features", maxIter=trees, maxDepth=depth, maxBins=32,
                          seed=seed, cacheNodeIds=False)
    vectors = vectors.cache()
    try:
        return model.fit(vectors)
    finally:
        vectors.unpersist()


def judge_urls(pages: DataFrame, rules: tuple[UrlRule, ...] = RULES, max_training_rows: int = 20_000) -> DataFrame:
    """page_id, host, path, rule and verdict (``allow`` or ``block``) of every row.

    The longest rule that fits decides (``rule`` names it); elsewhere the trees
    do, and ``score`` is their probability of a block.  Null URLs and those
    without ``://`` have an empty host and path and are judged by the trees.
    Where the rules give no two kinds of URL to learn from, the rest is allowed.
    """
    urls = pages.select("page_id", "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    urls = urls.withColumn("found", rule_for(F.col("host"), F.col("path"), rules))
    urls = urls.select("page_id", "url", "host", "path", F.col("found.rule").alias("rule"),
                       F.col("found.verdict").alias("stated"))
    features = with_features(urls)
    labelled = features.where("stated is not null").withColumn("blocked", (F.col("stated") == "block").cast("double"))
    model = fit_url_model(labelled, max_training_rows)
    if model is None:
        scored = urls.withColumn("score", F.lit(0.0))
    else:
        vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(features)
        scored = model.transform(vectors).withColumn("score", _second(F.col("probability")))
    learned = F.when(F.col("score") >= 0.5, "block").otherwise("allow")
    return scored.select("page_id", "host", "path", "rule", F.coalesce("stated", learned).alias("verdict"), "score")


def _second(probability: Column) -> Column:
    from pyspark.ml.functions import vector_to_array

    return vector_to_array(probability)[1]
