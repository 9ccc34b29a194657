"""Typed record tables: Parquet folders written in one job, replacing earlier output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feedstream import paths


def write_table(df: DataFrame, path: str) -> None:
    """Write `df` as a Parquet table at `path`, replacing earlier output (and only that)."""
    if not isinstance(path, str) or not path.strip():
        raise ValueError("table path must be a non-empty string")
    paths.check_replaceable(df.sparkSession, path)
    df.write.mode("overwrite").parquet(path)


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A record table read with its fixed schema."""
    return spark.read.schema(schema).parquet(path)
