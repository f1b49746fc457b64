"""Shared helpers for operators that work on whole texts in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Texts handed to one call of a batch function add up to about this many bytes.
GROUP_BYTES = 1 << 21

ARROW_TYPES = {
    "bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(), "boolean": pa.bool_(),
    "string": pa.string(), "binary": pa.binary(), "array<bigint>": pa.list_(pa.int64()),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def with_fields(schema: StructType, fields: str) -> StructType:
    """``schema`` and the fields of a DDL string."""
    return StructType(schema.fields + StructType.fromDDL(fields).fields)


def groups(sizes: list[int], limit: int = GROUP_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges whose sizes add up to at most ``limit``; a larger row stands alone."""
    start = total = 0
    for i, size in enumerate(sizes):
        if i > start and total + size > limit:
            yield start, i
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield start, len(sizes)


def boxed(docs: DataFrame) -> DataFrame:
    """``text``, and all columns as the one column ``document``, so that no name
    among them can clash with a computed one."""
    return docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("document"), docs["text"])


def keyed_rows(docs: DataFrame) -> DataFrame:
    """``row``, a hash of doc_id and text that stands for a row in joins also where
    ids are missing or repeat, and all columns as the one column ``document``."""
    return docs.select(F.xxhash64(docs["doc_id"], docs["text"]).alias("row"),
                       F.struct(*[docs[c] for c in docs.columns]).alias("document"))


def map_texts(docs: DataFrame, function: Callable[[list[bytes]], dict], fields: str,
              keep: tuple[str, ...] = ("doc_id",), text: str = "text",
              limit: int = GROUP_BYTES) -> DataFrame:
    """One output row per input row: the ``keep`` columns and those that
    ``function`` returns for a list of UTF-8 texts (null texts arrive empty).

    ``fields`` declares the returned columns as DDL.  Other columns of ``docs``
    are ignored, whatever their names.
    """
    added = StructType.fromDDL(fields)
    schema = with_fields(StructType([docs.schema[c] for c in keep]), fields)
    names = [f.name for f in schema.fields]
    types = [ARROW_TYPES[f.dataType.simpleString()] for f in added.fields]
    n_keep = len(keep)

    def run(batches):
        for batch in batches:
            texts = [t or b"" for t in batch.column(n_keep).cast(pa.binary()).to_pylist()]
            for lo, hi in groups([len(t) for t in texts], limit):
                out = function(texts[lo:hi])
                columns = [batch.column(i).slice(lo, hi - lo) for i in range(n_keep)]
                columns += [pa.array(out[n], t) for n, t in zip(names[n_keep:], types)]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    return docs.select(*[docs[c] for c in keep], docs[text].alias("__text")).mapInArrow(run, schema)
