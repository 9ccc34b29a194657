"""Current state of keyed topics: the latest valid record per message key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedstream.functions.records import parse_records, with_parsed_payload
from feedstream.schemas import TWEET, TWEET_INFO

# Order of the messages of one key; the greatest is the current one.
MESSAGE_ORDER = ["publish_time", "message_id"]


def _order():
    return F.struct(*[F.col(c) for c in MESSAGE_ORDER])


def valid_records(messages: DataFrame, topic: str, schema) -> DataFrame:
    """Keyed messages of `topic` whose payload is a valid record, with the record decoded."""
    keyed = messages.where((F.col("topic") == F.lit(topic)) & F.col("key").isNotNull())
    return (
        parse_records(keyed.select("key", *MESSAGE_ORDER, "value"), schema)
        .where(F.col("_r.valid"))
        .drop("value")
    )


def compact(messages: DataFrame, topic: str = "tweets-info", schema=TWEET_INFO) -> DataFrame:
    """The latest valid record of `topic` per message key.

    Among a key's valid messages the one with the greatest publish_time wins, ties to the
    greatest message_id. Returns key, message_id, publish_time and the record's fields.
    One aggregation (`max_by`), partially merged in each map task before the shuffle, so
    a key republished very often does not flood one reducer.
    """
    latest = (
        valid_records(messages, topic, schema)
        .groupBy("key")
        .agg(F.max_by(F.struct("message_id", "publish_time", "_r"), _order()).alias("_l"))
    )
    return latest.select(
        "key",
        "_l.message_id",
        "_l.publish_time",
        *[F.col(f"_l._r.{f.name}").alias(f.name) for f in schema.fields],
    )


def rejoin(
    messages: DataFrame, tweets_topic: str = "tweets", info_topic: str = "tweets-info"
) -> DataFrame:
    """One row per key holding both its latest valid post record and counts record.

    Instead of compacting each topic and joining the two results (two shuffles and a
    join), both topics are aggregated together by key in one shuffle: each row offers its
    record to the side of its topic, and `max_by` ignores rows whose ordering is null.
    Keys present on only one topic give no row.
    """
    both = messages.where(
        F.col("topic").isin(tweets_topic, info_topic) & F.col("key").isNotNull()
    )
    is_post = F.col("topic") == F.lit(tweets_topic)
    parsed = with_parsed_payload(both.select("key", "topic", _order().alias("_o"), "value"))
    parsed = parse_records(parse_records(parsed, TWEET, into="_t"), TWEET_INFO, into="_i")
    parsed = parsed.select(
        "key",
        "_o",
        F.when(is_post, F.col("_t")).alias("_t"),
        F.when(~is_post, F.col("_i")).alias("_i"),
    )
    latest = parsed.groupBy("key").agg(
        F.max_by("_t", F.when(F.col("_t.valid"), F.col("_o"))).alias("_t"),
        F.max_by("_i", F.when(F.col("_i.valid"), F.col("_o"))).alias("_i"),
    )
    return latest.where(F.col("_t").isNotNull() & F.col("_i").isNotNull()).select(
        "key",
        *[F.col(f"_t.{f.name}").alias(f.name) for f in TWEET.fields],
        *[F.col(f"_i.{f.name}").alias(f.name) for f in TWEET_INFO.fields if f.name != "Id"],
    )
