"""Document fingerprints that do not depend on the order of paragraphs.

Each paragraph hashes to a wide vector of ones and zeros, and a document's
fingerprint is their sum, each component modulo a power of two.  So adding or
removing a paragraph is adding or subtracting its vector, fingerprints of parts add
up to that of the whole, and equal collections of paragraphs have equal fingerprints.
As sums of random signs, two fingerprints also tell how many paragraphs their
documents share.  Everything is expressed in Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Components of 30 bits, two in a long; two free bits above each take its carry.
BITS, LANE = 30, 32
ONES = 1 | 1 << LANE
MODULUS = ONES << BITS
FULL = MODULUS - ONES
#: Each hash of a paragraph gives 64 components.  The first long of a fingerprint counts paragraphs.
HASHES = 2


def paragraphs(text: Column) -> Column:
    """Lines of a text, also parted after sentences, so that a text of one line has
    parts too.  Some may be empty or begin or end with white space."""
    for end in ".!?":
        text = F.replace(text, F.lit(end + " "), F.lit(end + "\n"))
    return F.split(text, "\n")


def fingerprint_documents(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",), text: str = "text") -> DataFrame:
    """The ``keep`` columns and ``fingerprint`` of each document: an array of longs.

    White space around paragraphs does not count, nor do empty ones; a null or empty
    text has a fingerprint of zeros.  Rows that repeat the ``keep`` columns and the
    text give one row.  Vectors are summed before they are shuffled.
    """
    names = [f"keep_{i}" for i in range(len(keep))]
    # a null in front stands for the row itself
    parts = F.concat(F.array(F.lit(None).cast("string")), F.coalesce(paragraphs(docs[text]), F.array()))
    rows = docs.select(*[docs[c].alias(n) for c, n in zip(keep, names)], F.xxhash64(docs[text]).alias("row"),
                       parts.alias("parts"))
    parts = rows.select(*names, "row", F.explode("parts").alias("part"))
    parts = parts.withColumn("part", F.btrim("part", F.lit(" \t\r\x0b\x0c"))).where("part is null or part != ''")
    hashes = [F.when(F.col("part").isNotNull(), F.xxhash64("part", F.lit(seed))).alias(f"hash_{seed}")
              for seed in range(HASHES)]
    parts = parts.select(*names, "row", "part", *hashes)
    sums = [F.sum(F.shiftrightunsigned(f"hash_{seed}", i).bitwiseAND(ONES)).alias(f"sum_{seed}_{i}")
            for seed in range(HASHES) for i in range(LANE)]
    found = parts.groupBy(*names, "row").agg(
        F.count("part").alias("n"), F.count_if(F.col("part").isNull()).alias("copies"), *sums)
    # copies of a row were added up together
    longs = [F.expr("n div copies")] + [F.expr(f"coalesce(sum_{seed}_{i}, 0L) div copies & {FULL}")
                                         for seed in range(HASHES) for i in range(LANE)]
    return found.select(*[F.col(n).alias(c) for c, n in zip(keep, names)], F.array(*longs).alias("fingerprint"))


def combined(a: Column, b: Column) -> Column:
    """The fingerprint of the paragraphs of both."""
    return F.zip_with(a, b, lambda x, y: (x + y).bitwiseAND(FULL))


def without(a: Column, b: Column) -> Column:
    """The fingerprint of what is left of ``a`` when the paragraphs of ``b`` are taken out."""
    return F.zip_with(a, b, lambda x, y: (x + MODULUS - y).bitwiseAND(FULL))


def _signs(fingerprint: Column) -> Column:
    """Ones less zeros in each component."""
    longs = F.slice(fingerprint, 2, LANE * HASHES)
    low = F.transform(longs, lambda x: (2 * x.bitwiseAND((1 << BITS) - 1) - fingerprint[0]).cast("double"))
    return F.concat(low, F.transform(longs, lambda x: (2 * F.shiftright(x, LANE) - fingerprint[0]).cast("double")))


def _product(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of paragraphs that two documents have in common: twice the
    common ones over those of both, from 0 to 1.

    Equal fingerprints give 1; a text without paragraphs and one with some give 0.
    The standard error is at most 0.09, and less the more is shared.
    """
    signs = F.array(F.struct(_signs(a).alias("a"), _signs(b).alias("b")))  # one element: computed once
    share = F.transform(signs, lambda s: 2 * _product(s["a"], s["b"]) / F.greatest(
        _product(s["a"], s["a"]) + _product(s["b"], s["b"]), F.lit(1.0)))[0]
    return F.when(a == b, 1.0).otherwise(F.least(F.greatest(share, F.lit(0.0)), F.lit(1.0)))


def as_text(fingerprint: Column) -> Column:
    """The fingerprint in hexadecimal digits, 16 for each long."""
    return F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.lower(F.hex(x)), 16, "0")), "")
