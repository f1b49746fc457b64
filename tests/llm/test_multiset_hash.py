"""Order-free fingerprints: what must leave them alone, and what they measure."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from barflow.llm.multiset_hash import HASHES, LANE, as_text, combined, fingerprint_documents, likeness, without

SCHEMA = "doc_id bigint, text string, row string, fingerprint int, part int, n int, hash_0 int"


def documents(spark, texts: list):
    return spark.createDataFrame([(i, t, "r", 1, 2, 3, 4) for i, t in enumerate(texts)], SCHEMA).repartition(3)


def test_equal_collections_of_paragraphs(spark):
    lines = [f"Line {i}" for i in range(40)] + ["Line 3"]
    mixed = lines[::-1]
    random.Random(1).shuffle(mixed)
    texts = ["\n".join(lines), "\r\n \n".join(mixed) + "\n", "\n".join(lines[:-1]), "", None, " \n\t\n", "Line  3",
             "Line 1. Line 2! é", "é\nLine 2!\nLine 1."]
    docs = documents(spark, texts)
    found = fingerprint_documents(docs.union(docs.where("doc_id < 6")), ("doc_id", "row", "fingerprint")).collect()
    assert len(found) == len(texts) and {r[1:3] for r in found} == {("r", 1)}
    one, other, fewer, empty, null, blank, words, sentences, again = [r[3] for r in sorted(found)]
    assert one == other != fewer and len(one) == 1 + LANE * HASHES and one[0] == 41
    assert empty == null == blank == [0] * len(one) and any(words)
    assert sentences == again
    assert fingerprint_documents(docs.where("false")).count() == 0


def test_many_and_long_paragraphs(spark):
    docs = documents(spark, ["x\n" * 3_000_000, "x", "word " * 2_000_000])
    many, one, _ = [r.fingerprint for r in fingerprint_documents(docs).sort("doc_id").collect()]
    assert many == [3_000_000 * x for x in one]


def test_adding_and_taking_out(spark):
    rng = random.Random(4)
    rows = []
    for i in range(50):
        a, b = ([str(rng.randint(0, 9)) for _ in range(rng.randint(0, 30))] for _ in "ab")
        rows.append((i, "\n".join(a), "\n".join(b), "\n".join(a + b)))
    table = spark.createDataFrame(rows, "id int, a string, b string, both string")
    prints = None
    for c in ("a", "b", "both"):
        own = fingerprint_documents(table, ("id",), c).withColumnRenamed("fingerprint", c)
        prints = own if prints is None else prints.join(own, "id")
    for r in prints.select("a", "both", combined(F.col("a"), F.col("b")).alias("sum"),
                           without(F.col("both"), F.col("b")).alias("rest")).collect():
        assert r["sum"] == r.both and r.rest == r.a


def test_likeness(spark):
    rng = random.Random(7)
    rows = []
    for share in (0.0, 0.25, 0.5, 0.9, 1.0):
        for _ in range(60):
            n = rng.choice([8, 40, 200])
            a, b = ([str(rng.random()) for _ in range(n)] for _ in "ab")
            rows.append((len(rows), share, "\n".join(a), "\n".join(a[:int(share * n)] + b[int(share * n):])))
    rows += [(1000, 0.0, "", "x"), (1001, 1.0, None, "\n"), (1002, 1.0, "x\nx", "x\nx\n")]
    table = spark.createDataFrame(rows, "id int, share double, a string, b string")
    a, b = (fingerprint_documents(table, ("id", "share"), c).withColumnRenamed("fingerprint", c) for c in "ab")
    made = a.join(b, ["id", "share"]).select("share", likeness(F.col("a"), F.col("b")).alias("found")).collect()
    assert len(made) == len(rows)
    for share in {r.share for r in made}:
        found = [r.found for r in made if r.share == share]
        assert abs(sum(found) / len(found) - share) < 0.06 and max(abs(x - share) for x in found) < 0.4
    assert {r.found for r in made if r.share == 1.0} == {1.0}


def test_as_text(spark):
    text = fingerprint_documents(documents(spark, ["a\nb"])).select(as_text(F.col("fingerprint")).alias("t")).first().t
    assert len(text) == 16 * (1 + LANE * HASHES) and text.startswith("0" * 15 + "2")
