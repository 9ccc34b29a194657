"""Projections of statuses into the published records and into log messages.

Each takes a batch or streaming DataFrame of statuses and only selects columns, so the
whole chain from scan to sink stays one narrow, code-generated stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedstream.functions.records import encode_json
from feedstream.functions.text import encode_text, flatten_newlines, message_key
from feedstream.schemas import ENVELOPE_COLUMNS


def null_properties() -> Column:
    return F.lit(None).cast("map<string,string>")


def tweet_text(statuses: DataFrame) -> DataFrame:
    """The one-line text of each status, as column `text`."""
    return statuses.select(flatten_newlines("text").alias("text"))


def tweet_columns() -> list[Column]:
    """Columns of the post record: id, one-line text, author, creation time."""
    return [
        F.col("id").alias("Id"),
        flatten_newlines("text").alias("text"),
        F.col("user.screen_name").alias("userScreenName"),
        F.col("created_at").alias("tweetDate"),
    ]


def tweet_info_columns() -> list[Column]:
    """Columns of the engagement record: id, counts, language, the place's country."""
    return [
        F.col("id").alias("Id"),
        F.col("favorite_count").alias("favCount"),
        F.col("retweet_count").alias("retweetCount"),
        F.col("lang").alias("tweetLang"),
        F.col("place.country").alias("country"),
    ]


def tweets(statuses: DataFrame) -> DataFrame:
    """Every status as a post record. A null user gives a null screen name."""
    return statuses.select(*tweet_columns())


def tweet_info(statuses: DataFrame) -> DataFrame:
    """Every status as an engagement record, values copied unchanged."""
    return statuses.select(*tweet_info_columns())


def message(
    topic: str | Column,
    value: Column,
    key: Column | None = None,
    properties: Column | None = None,
) -> Column:
    """One log message as a struct (topic, key, value, properties)."""
    topic_col = F.lit(topic) if isinstance(topic, str) else topic
    return F.struct(
        topic_col.alias("topic"),
        (key if key is not None else F.lit(None).cast("string")).alias("key"),
        value.alias("value"),
        (properties if properties is not None else null_properties()).alias("properties"),
    )


def as_messages(df: DataFrame, *msgs: Column) -> DataFrame:
    """Turn each input row into one message per struct in `msgs`, in one pass.

    With several messages this is a fan-out: the input is read once and each row yields
    one message on each topic, all in the same micro-batch and the same commit.
    """
    if not msgs:
        raise ValueError("at least one message is needed")
    if len(msgs) == 1:
        return df.select(msgs[0].alias("m")).select(*[f"m.{c}" for c in ENVELOPE_COLUMNS])
    return df.select(F.inline(F.array(*msgs))).select(*ENVELOPE_COLUMNS)


def text_message(topic: str | Column) -> Column:
    """An unkeyed message whose value is the status's one-line text in UTF-8."""
    return message(topic, encode_text(flatten_newlines("text")))


def tweet_message(topic: str | Column) -> Column:
    """The post record of a status as keyed JSON."""
    return message(topic, encode_json(F.struct(*tweet_columns())), key=message_key("id"))


def tweet_info_message(topic: str | Column) -> Column:
    """The engagement record of a status as keyed JSON."""
    return message(topic, encode_json(F.struct(*tweet_info_columns())), key=message_key("id"))


def tagged_text_message(topic: str) -> Column:
    """The one-line text keyed by post id, with language and author as properties."""
    props = F.create_map(
        F.lit("lang"), F.col("lang"), F.lit("screen_name"), F.col("user.screen_name")
    )
    return message(topic, encode_text(flatten_newlines("text")), key=message_key("id"), properties=props)


def raw_text_message(topic: str) -> Column:
    """The text exactly as delivered, unflattened, as schemaless UTF-8 bytes."""
    return message(topic, encode_text("text"))
