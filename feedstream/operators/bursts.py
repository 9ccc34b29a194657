"""Bursts of attention: runs of matching posts with only short pauses between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedstream.operators.filters import match_keywords


def keyword_bursts(statuses: DataFrame, rules: DataFrame, *, pause: str = "30 minutes", lateness: str = "4 days") -> DataFrame:
    """keyword_id, start, stop, and posts of every burst: a rule's matching posts, each less than `pause`
    after the one before.

    `start` and `stop` are the creation times of the first and the last post. A post counts
    once, however often it is delivered. Posts without a creation time are left out.

    On a stream, a burst is given out once posts have arrived that are `lateness` newer than its
    end. Until then a late post lengthens its burst, or joins two into one.
    """
    posts = statuses.select("id", "text", F.col("created_at").alias("at")).where("at is not null")
    if posts.isStreaming:
        posts = posts.withWatermark("at", lateness)
    matched = match_keywords(posts, rules.select("keyword_id", "keyword")).select("keyword_id", "id", "at")
    if posts.isStreaming:
        matched = matched.dropDuplicatesWithinWatermark(["keyword_id", "id"])
    else:
        return _bursts(matched.groupBy("keyword_id", "id").agg(F.min("at").alias("at")), pause)
    found = matched.groupBy("keyword_id", F.session_window("at", pause).alias("_burst")).agg(
        F.min("at").alias("start"), F.max("at").alias("stop"), F.count("*").alias("posts")
    )
    return found.select("keyword_id", "start", "stop", "posts")


def _bursts(posts: DataFrame, pause: str) -> DataFrame:
    """The bursts of a table's posts.

    Posts within one window as long as the pause always belong together. They are counted where
    they are, so only one row a window, not every post of a rule, comes to the rule's task.
    """
    windows = posts.groupBy("keyword_id", F.window("at", pause)).agg(F.min("at").alias("start"), F.max("at").alias("stop"), F.count("*").alias("posts"))
    order = Window.partitionBy("keyword_id").orderBy("start")
    opens = F.coalesce(F.col("start") >= F.lag("stop").over(order) + F.expr(f"interval {pause}"), F.lit(True))
    burst = windows.withColumn("opens", opens.cast("long")).withColumn("burst", F.sum("opens").over(order))
    found = burst.groupBy("keyword_id", "burst").agg(F.min("start").alias("start"), F.max("stop").alias("stop"), F.sum("posts").alias("posts"))
    return found.select("keyword_id", "start", "stop", "posts")
