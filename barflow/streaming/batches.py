"""Exactly-once batch output for ``foreachBatch`` sinks.

Structured Streaming may replay a micro-batch after a failure.  Each batch's
output is written to a fresh folder and then committed by a small marker file
named after the batch id; a replayed batch whose marker exists is skipped, and
readers only see committed folders.  Nothing is ever overwritten or deleted,
so a crash at any point leaves either the old state or the new one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barflow.sources.store import _list_names, _read_text, _write_text

DONE = "_committed"


def _marker(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{DONE}/{batch_id:012d}"


def is_committed(spark: SparkSession, root: str, batch_id: int) -> bool:
    return _read_text(spark, _marker(root, batch_id)) is not None


def commit_batch(df: DataFrame, root: str, batch_id: int) -> str | None:
    """Write ``df`` as batch ``batch_id`` of the table at ``root`` unless that
    batch is already committed; returns the written folder."""
    spark = df.sparkSession
    if is_committed(spark, root, batch_id):
        return None
    path = f"{root.rstrip('/')}/batch={batch_id:012d}-{uuid.uuid4().hex}"
    df.withColumn("_batch", F.lit(batch_id).cast("bigint")).write.mode("errorifexists").parquet(path)
    _write_text(spark, _marker(root, batch_id), path)
    return path


def committed_paths(spark: SparkSession, root: str) -> list[str]:
    names = _list_names(spark, f"{root.rstrip('/')}/{DONE}")
    return [_read_text(spark, f"{root.rstrip('/')}/{DONE}/{n}") for n in names]


def read_committed(spark: SparkSession, root: str, schema) -> DataFrame:
    """Every committed batch of the table at ``root`` (with ``_batch``)."""
    paths = committed_paths(spark, root)
    if not paths:
        fields = list(schema.fields)
        if "_batch" not in schema.names:
            fields.append(T.StructField("_batch", T.LongType()))
        return spark.createDataFrame([], T.StructType(fields))
    return spark.read.parquet(*paths)
