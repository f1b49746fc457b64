"""Readers for the stored tables, always with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barflow import schemas


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


def scan_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six bar columns for every symbol, read with the declared schema.

    Filters and projections applied afterwards reach the Parquet scan, so a
    date cut or a column subset reads only what it needs.
    """
    return read_table(spark, data_dir, "bars").select(
        "symbol", "date", "open", "high", "low", "close", "volume")
