"""Versioned tables on a shared file system.

A table lives in a root folder holding immutable version folders and a
``_published`` folder of small marker files, one per published version, named
so that they sort by publication time.  A writer fills a new version folder
completely and only then creates its marker (written aside and renamed into
place), so readers never see a half-written table and a job that dies
mid-write leaves the previous version live.  Nothing is overwritten or
deleted; re-running a deterministic job publishes an identical version.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

PUBLISHED = "_published"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p, jvm


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create ``path`` holding ``text``: written under a temporary name, then
    renamed, so the file appears whole or not at all."""
    fs, p, jvm = _fs(spark, path)
    tmp = jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if not fs.rename(tmp, p):
        raise FileExistsError(path)


def _read_text(spark: SparkSession, path: str) -> str | None:
    fs, p, jvm = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    line = reader.readLine()
    reader.close()
    return line


def _list_names(spark: SparkSession, folder: str) -> list[str]:
    fs, p, _ = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if not s.getPath().getName().endswith(".tmp"))


def current_version(spark: SparkSession, root: str) -> str | None:
    """Path of the live (latest published) version of the table at ``root``."""
    root = root.rstrip("/")
    names = _list_names(spark, f"{root}/{PUBLISHED}")
    if not names:
        return None
    return _read_text(spark, f"{root}/{PUBLISHED}/{names[-1]}")


def read_current(spark: SparkSession, root: str) -> DataFrame:
    path = current_version(spark, root)
    if path is None:
        raise FileNotFoundError(f"no version published under {root}")
    return spark.read.parquet(path)


def publish(df: DataFrame, root: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version under ``root`` and make it the live one."""
    spark = df.sparkSession
    root = root.rstrip("/")
    name = f"{time.time_ns():020d}-{uuid.uuid4().hex}"
    path = f"{root}/v-{name}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    _write_text(spark, f"{root}/{PUBLISHED}/{name}", path)
    return path
