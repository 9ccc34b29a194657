"""Audits of a message log: diverging topics, mismatched keys, attached properties."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedstream.functions.records import parse_records, with_parsed_payload
from feedstream.schemas import TWEET, TWEET_INFO


def topic_key_divergence(
    messages: DataFrame, tweets_topic: str = "tweets", info_topic: str = "tweets-info"
) -> DataFrame:
    """Keys found on exactly one of the two keyed topics, with the topic they are on.

    Null keys are ignored; payloads are not looked at. A single aggregation by key keeps
    the smallest and largest topic name seen: when they are equal, the key is on one
    topic only. Partial aggregation folds repeated keys before the shuffle.
    """
    keyed = messages.where(
        F.col("topic").isin(tweets_topic, info_topic) & F.col("key").isNotNull()
    )
    seen = keyed.groupBy("key").agg(
        F.min("topic").alias("_lo"), F.max("topic").alias("_hi")
    )
    return seen.where(F.col("_lo") == F.col("_hi")).select("key", F.col("_lo").alias("only_on"))


def key_payload_mismatch(
    messages: DataFrame, tweets_topic: str = "tweets", info_topic: str = "tweets-info"
) -> DataFrame:
    """Valid keyed records whose message key is not their payload's Id in decimal.

    Reported when the key is null, the payload Id is null, or the key is not exactly the
    Id's decimal digits (so leading zeros or a plus sign count as a mismatch). One row per
    log row, copies included: message_id, topic, key, payload_id.
    """
    rows = messages.where(F.col("topic").isin(tweets_topic, info_topic))
    is_post = F.col("topic") == F.lit(tweets_topic)
    parsed = with_parsed_payload(rows.select("message_id", "topic", "key", "value"))
    parsed = parse_records(parse_records(parsed, TWEET, into="_t"), TWEET_INFO, into="_i")
    decoded = parsed.select(
        "message_id",
        "topic",
        "key",
        F.when(is_post, F.col("_t.Id")).otherwise(F.col("_i.Id")).alias("payload_id"),
        F.when(is_post, F.col("_t.valid")).otherwise(F.col("_i.valid")).alias("_valid"),
    )
    mismatch = (
        F.col("key").isNull()
        | F.col("payload_id").isNull()
        | (F.col("key") != F.col("payload_id").cast("string"))
    )
    return decoded.where(F.col("_valid") & mismatch).select(
        "message_id", "topic", "key", "payload_id"
    )


def message_properties(messages: DataFrame) -> DataFrame:
    """One row per property entry of each message: message_id, topic, prop_key, prop_value.

    A null or empty map gives no row; a redelivered copy repeats its entries.
    """
    return messages.select(
        "message_id", "topic", F.explode("properties").alias("prop_key", "prop_value")
    )
