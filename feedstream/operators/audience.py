"""How many different authors write posts that match a keyword rule, over any span of days.

The authors of each rule and day are kept as a mergeable sketch, so a span is answered from its
days' sketches, without reading statuses again.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedstream.operators.filters import match_keywords

# A sketch has 2 ** PRECISION counters of a byte each; estimates are then within 0.6% as a rule.
PRECISION = 15

DAILY = "keyword_id BIGINT, day DATE, authors BINARY"


def write_daily_authors(statuses: DataFrame, rules: DataFrame, table: str) -> None:
    """Write a sketch of the authors of each rule's matching posts for each UTC day of creation.

    Posts without an author or time of creation are left out. An author is a screen name as
    written; the empty one counts too.
    """
    posts = statuses.where("user.screen_name is not null and created_at is not null")
    day = F.date_from_unix_date(F.floor(F.unix_seconds("created_at") / 86400).cast("int"))
    # Sketches ignore empty strings, so every name gets a first character.
    posts = posts.select("text", day.alias("day"), F.concat(F.lit("@"), "user.screen_name").alias("author"))
    matched = match_keywords(posts, rules.select("keyword_id", "keyword"))
    matched.groupBy("keyword_id", "day").agg(F.hll_sketch_agg("author", PRECISION).alias("authors")).write.parquet(table)


def read_daily_authors(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(DAILY).parquet(table)


def rolling_audience(daily: DataFrame, days: int = 7) -> DataFrame:
    """keyword_id, day and audience: the authors of that day and the `days` - 1 before it, for
    each day that has any."""
    span = Window.partitionBy("keyword_id").orderBy(F.unix_date("day")).rangeBetween(1 - days, 0)
    merged = daily.select("keyword_id", "day", F.hll_union_agg("authors").over(span).alias("authors"))
    return merged.select("keyword_id", "day", F.hll_sketch_estimate("authors").cast("double").alias("audience"))


def audience_between(daily: DataFrame, first: datetime.date, last: datetime.date) -> DataFrame:
    """keyword_id and audience: the authors of all days from `first` to `last`."""
    own = daily.where(F.col("day").between(F.lit(first), F.lit(last)))
    return own.groupBy("keyword_id").agg(F.hll_sketch_estimate(F.hll_union_agg("authors")).cast("double").alias("audience"))
