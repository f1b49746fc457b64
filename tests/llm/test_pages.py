"""Web archives and URL filtering, on pages made up here."""

from __future__ import annotations

import random

import pytest

from barflow.llm import url_filter, warc

SCHEMA = "page_id bigint, url string, html string, host string, last int, size int"


@pytest.fixture(scope="module")
def pages(spark):
    rows = [(1, "http://a.net/x", "<p>é</p>"), (2, None, "<p>é</p>"), (9, "http://b.org", "<p>é</p>"), (4, "u", None),
            (5, "u", ""), (6, "http://c\r\nd", "WARC/1.1\r\n\r\n\x1f x"), (7, "big", "z" * (17 << 20)), (None, "n", "<p>é</p>")]
    return spark.createDataFrame([(*r, "h", 1, 2) for r in rows], SCHEMA).repartition(3)


def test_round_trip(spark, pages, tmp_path):
    warc.write_archives(pages, f"file://{tmp_path}/w")
    rows = warc.read_archives(spark, f"file://{tmp_path}/w").collect()
    assert {r.entry for r in rows} == {"record"} and len(rows) == 8
    got = {r.page_id: r for r in rows}
    assert {k: r.refers_to for k, r in got.items()} == {1: 9, 2: 9, 9: None, 4: 5, 5: None, 6: None, 7: None, None: None}
    for page in pages.collect():
        payload, r = (page.html or "").encode(), got[page.page_id]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), warc.digest(payload))
        assert r.payload == (payload if r.record_type == "response" else None)


def test_salvage_recovers_all_other_records():
    """Archives are damaged on purpose here."""
    rng = random.Random(3)
    plain = [warc.build_record(i, "u", rng.randbytes(200), None) for i in range(12)]
    for records in (plain, [warc.compress_record(r) for r in plain]):
        whole = b"".join(records)
        assert len(warc.salvage(whole).records) == 12 and warc.salvage(whole).gaps == []
        start = sum(map(len, records[:5]))
        broken = bytearray(whole)
        broken[start + len(records[5]) - 50] ^= 0xFF
        for data, lost, size in ((bytes(broken), {5}, len(records[5])),
                                 (whole[:start] + b"junk\x1f\x8b\x08WARC/" + whole[start:], set(), 12),
                                 (whole[:-9], {11}, len(records[11]) - 9)):
            found = warc.salvage(data)
            assert {int(h["page-id"]) for h, _ in found.records} == set(range(12)) - lost
            assert sum(b - a for a, b, _ in found.gaps) == size and len(found.gaps) == 1
    assert warc.salvage(b"").records == []


def test_rules_and_trees(spark):
    urls = {"http://X.net/a?b": ("x.net", "/a", "net/", "block"), "https://example.net/en/1": ("example.net", "/en/1", "example.net/en/", "allow"),
            "http://m.example.com/de/": ("m.example.com", "/de/", "example.com/de/", "block"), "http://q.org/fr/x#y": ("q.org", "/fr/x", "org/fr/", "allow"),
            "http://x.net": ("x.net", "", None, None), "http://notexample.com/de/": ("notexample.com", "/de/", None, None),
            "nothing": ("", "", None, None), None: ("", "", None, None), "a://b?c://d/e": ("b", "", None, None)}
    rows = [(i, u, "", "h", 1, 2) for i, u in enumerate(urls)]
    got = {r.page_id: r for r in url_filter.judge_urls(spark.createDataFrame(rows, SCHEMA)).collect()}
    for i, (host, path, rule, verdict) in enumerate(urls.values()):
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, rule)
        assert got[i].verdict == verdict if verdict else got[i].verdict in ("allow", "block")
    assert url_filter.judge_urls(spark.createDataFrame([], SCHEMA)).collect() == []


def test_trees_learn_lexical_differences(spark):
    rng = random.Random(2)
    rows = [(f"http://h{i}.com/" + ("".join(rng.choices("0123456789", k=30)) if i % 2 else "about/us"), float(i % 2)) for i in range(300)]
    urls = spark.createDataFrame(rows, "url string, blocked double").withColumns(
        {"host": url_filter.host_of(url_filter.F.col("url")), "path": url_filter.path_of(url_filter.F.col("url"))})
    table = url_filter.with_features(urls)
    model = url_filter.fit_url_model(table.where("hash(url) % 3 != 0"))
    tested = url_filter.VectorAssembler(inputCols=list(url_filter.FEATURES), outputCol="features").transform(
        table.where("hash(url) % 3 = 0"))
    right = model.transform(tested).where("prediction = blocked").count()
    assert right > 0.95 * tested.count()


def test_no_pages(spark, tmp_path):
    empty = spark.createDataFrame([], "page_id bigint, url string, html string, size int")
    warc.write_archives(empty, str(tmp_path / "none"))
    assert warc.read_archives(spark, str(tmp_path / "none")).where("entry = 'record'").count() == 0
