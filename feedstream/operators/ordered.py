"""Work that needs all rows of a group in order, for groups of any size.

A window function takes each group to one task. Here the rows are first sorted into ranges, so
that a large group lies in many ranges next to each other. Only the first group of a range can
have begun before it, so what ranges need to know of each other is one row a range.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedstream import paths


def in_ranges(df: DataFrame, by: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The rows written in order of `by` and `order`, nulls first, with `_range`, the number of
    the range they lie in, and `_at`, their place among all rows (ascending, with gaps).

    The sorted rows are written to the session's shared folder, so ranges stay what they are
    however often they are read. Rows spread evenly if `by` and `order` tell them apart.
    """
    spark = df.sparkSession
    folder = paths.scratch_dir(spark, "ordered")
    rows = df.repartitionByRange(*by, *order).sortWithinPartitions(*by, *order)
    rows = rows.withColumn("_at", F.monotonically_increasing_id())
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder).withColumn("_range", F.shiftrightunsigned("_at", 33))


def _with_earlier(rows: DataFrame, by: Sequence[str], part: Column, merge: Callable[[str], Column]) -> DataFrame:
    """Add `_before`: what a row's group had in earlier ranges, or null.

    `part` sums up a group's rows within a range, and `merge` those of several ranges.
    """
    earlier = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy(*by, "_range").agg(part.alias("_part"))
    before = parts.select("_range", F.struct(*by).alias("_group"), merge("_part").over(earlier).alias("_before"))
    before = F.broadcast(before.where("_before is not null"))  # at most one row for each range
    joined = rows.join(before, "_range", "left")
    return joined.withColumn("_before", F.when(F.struct(*by).eqNullSafe(F.col("_group")), F.col("_before")))


def number_rows(df: DataFrame, by: Sequence[str], order: Sequence[str], into: str = "position") -> DataFrame:
    """Number each group's rows from 1 without gaps, in order of `order`, nulls first.

    Equals `row_number` over the same groups. Rows that `order` does not tell apart may change
    places from run to run.
    """
    rows = _with_earlier(in_ranges(df, by, order), by, F.count("*"), F.sum)
    within = F.row_number().over(Window.partitionBy("_range", *by).orderBy("_at"))
    return rows.select(*df.columns, (within + F.coalesce("_before", F.lit(0))).cast("long").alias(into))


def carry_forward(df: DataFrame, by: Sequence[str], order: Sequence[str], value: str) -> DataFrame:
    """Fill nulls of `value` with the last value before them in their group, in order of `order`."""
    latest = F.max_by(value, F.when(F.col(value).isNotNull(), F.col("_at")))
    rows = _with_earlier(in_ranges(df, by, order), by, latest, lambda c: F.last(c, ignorenulls=True))
    so_far = Window.partitionBy("_range", *by).orderBy("_at").rowsBetween(Window.unboundedPreceding, 0)
    filled = F.coalesce(F.last(value, ignorenulls=True).over(so_far), "_before")
    return rows.select(*[filled.alias(c) if c == value else F.col(c) for c in df.columns])
