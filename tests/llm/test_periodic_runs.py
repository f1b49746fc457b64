"""Periodic runs against a plain search through all periods."""

from __future__ import annotations

import random

import pytest

from barflow.llm.periodic_runs import collapse_runs, periodic_runs

SCHEMA = "doc_id bigint, text string, runs int, document string, n_words string"


def plain_runs(words: list[str], min_length: int, min_exponent: int) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for q in range(1, len(words) // min_exponent + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j > i and j + q - i >= max(min_length, min_exponent * q):
                found.setdefault((i, j + q - i), q)
            i = max(j, i + 1)
    return sorted((i, n, q) for (i, n), q in found.items())


def made_up_texts() -> list[str | None]:
    rng = random.Random(3)
    texts: list[str | None] = [None, "", " \n\t", "one", "x " * 23, "x " * 24, "é  ß\x0b" * 500, "a b c " * 8 + "a b d"]
    for _ in range(150):
        words = []
        for _ in range(rng.randint(1, 5)):
            letters = "abcdefghijklm"[:rng.choice([1, 2, 3, 13])]
            part = rng.choices(letters, k=rng.randint(1, 14))
            words += [part[i % len(part)] for i in range(rng.randint(1, 60))]
        texts.append(" ".join(words))
    return texts + texts[-3:]


@pytest.mark.parametrize(("min_length", "min_exponent"), [(24, 3), (8, 2), (10, 4)])
def test_periodic_runs(spark, min_length, min_exponent):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, 1, "d", "n") for i, t in enumerate(texts)], SCHEMA).repartition(3)
    got = {r.doc_id: r for r in periodic_runs(docs, min_length, min_exponent).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").split()
        runs = plain_runs(words, min_length, min_exponent)
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert [tuple(r) for r in got[i].runs] == runs, text
        assert got[i].n_words == len(words)
        assert got[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in gone)


def test_collapse_keeps_rows_and_columns(spark):
    rows = [(1, "so it is\n" + "again and " * 20, 5, "d", None), (1, "line one\nline two", None, None, "n"),
            (None, None, 7, "d", "n"), (None, None, 7, "d", "n")]
    kept = collapse_runs(spark.createDataFrame(rows, SCHEMA))
    assert kept.columns == ["doc_id", "text", "runs", "document", "n_words"]
    want = [(1, "so it is again and", 5, "d", None), *rows[1:]]
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, want))
    assert collapse_runs(spark.createDataFrame([], SCHEMA)).count() == 0
