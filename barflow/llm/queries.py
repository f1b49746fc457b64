"""Named jobs over a folder of Parquet tables: each applies one operator to the
whole ``documents`` or ``pages`` table and returns a digest of its result that
is easy to compare and store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.llm import (compression_quality, decontamination, packing, quality_rules, secrets, simhash,
                         substring_dedup, url_filter, warc, window_dedup)
from barflow.llm.texts import read_table
from barflow.session import new_run_dir


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without strings of 400 bytes that occur elsewhere."""
    return substring_dedup.remove_repeated_bytes(read_table(spark, data_dir, "documents"), length=400)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of every tokenised document and the sequence that it fills."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), longest=1024).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "bucket")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in each document: counts and places of assignments, access keys and
    long hexadecimal strings, and the places of all secrets."""
    found = secrets.find_secrets(read_table(spark, data_dir, "documents"))
    base = [r.kind for r in secrets.BASE_RULES]

    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    of_base = secrets.spans_text(F.filter("spans", lambda s: s["kind"].isin(base)))
    return found.select("doc_id", *map(count, base), F.sha2(of_base, 256).alias("base_sha256"),
                        secrets.spans_text(F.col("spans")).alias("spans"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of each document from a compression model that never saw the
    fifth of the documents marked as held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = read_table(spark, data_dir, "labels").select("doc_id", "quality").where(~held_out)
    training = compression_quality.labelled_texts(docs, labels)
    scored = compression_quality.score_quality(docs, compression_quality.fit_compression_model(training))
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives, read them back and list their records."""
    path = new_run_dir(spark, "web-archives") + "/archives"
    warc.write_archives(read_table(spark, data_dir, "pages"), path)
    read = warc.read_archives(spark, path).where("entry = 'record'")
    return read.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL, by rule or by the trained trees."""
    return url_filter.judge_urls(read_table(spark, data_dir, "pages"))


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in each document."""
    return decontamination.find_benchmark_text(read_table(spark, data_dir, "documents"),
                                               read_table(spark, data_dir, "benchmark"))


def repeated_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without windows of 20 words seen earlier."""
    return window_dedup.remove_repeated_windows(read_table(spark, data_dir, "documents"), length=20)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and group of near copies of each document."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"), shingle=4, distance=4)
    return found.select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of each document and whether the rules keep it."""
    return quality_rules.judge_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "covered_words", "longest_repeat")
