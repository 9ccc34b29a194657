"""What readers have been given, set against the log it came from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedstream.operators.dedupe import drop_redeliveries
from feedstream.operators.latest import valid_records
from feedstream.operators.ordered import carry_forward
from feedstream.schemas import TWEET_INFO
from feedstream.streaming.subscription import mode_used


def counts_at_delivery(
    messages: DataFrame, deliveries: DataFrame, tweets_topic: str = "tweets", info_topic: str = "tweets-info"
) -> DataFrame:
    """For every delivery of a post message, the counts record that the log held at that moment.

    That is the latest valid counts record with the post's key that was published no later than
    delivered_at, ties to the greatest message_id. Returns message_id, subscription,
    delivered_at, key, counts_message_id, favCount and retweetCount; the last three are null if there was none. Every
    delivery gives a row, also repeated ones; those of messages that `tweets_topic` doesn't store give none.

    Deliveries and counts records are put in one order by key and time, and each delivery takes
    the last record before it. A key with very many of them is split over tasks.
    """
    posts = drop_redeliveries(messages.where(F.col("topic") == F.lit(tweets_topic)).select("message_id", "key"))
    given = deliveries.select("message_id", "subscription", "delivered_at").join(posts, "message_id")
    counts = F.struct(F.col("message_id").alias("counts_message_id"), "_r.favCount", "_r.retweetCount")
    published = valid_records(messages, info_topic, TWEET_INFO).select(
        "key", F.col("publish_time").alias("at"), F.lit(0).alias("after"), "message_id", counts.alias("counts")
    )
    asked = given.select("key", F.col("delivered_at").alias("at"), F.lit(1).alias("after"), "message_id", "subscription")
    events = published.unionByName(asked, allowMissingColumns=True)
    known = carry_forward(events, ["key"], ["at", "after", "message_id", "subscription"], "counts").where("after = 1")
    return known.select("message_id", "subscription", F.col("at").alias("delivered_at"), "key", "counts.*")


def unfinished(messages: DataFrame, subscriptions: DataFrame, deliveries: DataFrame) -> DataFrame:
    """The messages that some subscription of their topic still needs, one for each id.

    A message is finished once every accepted subscription of its topic has been given it. A topic without
    an accepted subscription keeps all its messages. Deliveries to other names don't count.
    """
    readers = subscriptions.where(mode_used("mode").isNotNull()).select("subscription", "topic").distinct()
    needed = readers.groupBy("topic").agg(F.count("*").alias("_needed"))
    given = deliveries.select("subscription", "message_id").distinct().join(readers, "subscription")
    given = given.groupBy("topic", "message_id").agg(F.count("*").alias("_given"))
    finished = given.join(needed, "topic").where("_given = _needed").select("topic", "message_id")
    return drop_redeliveries(messages).join(finished, ["topic", "message_id"], "left_anti").select(messages.columns)
