"""Tables written between the steps of a job, and small helpers that several jobs share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedstream import paths


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write a step's rows to the session's shared folder and read them back.

    This cuts the lineage: what follows reads files that every executor can reach, so a
    lost executor costs only its running tasks.
    """
    spark = df.sparkSession
    folder = paths.scratch_dir(spark, label)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def broadcast_if_small(written: DataFrame, rows: int = 200_000) -> DataFrame:
    """Mark a written table of narrow rows for broadcasting if it has at most so many rows;
    a larger one is joined by a shuffle."""
    return F.broadcast(written) if written.count() <= rows else written
