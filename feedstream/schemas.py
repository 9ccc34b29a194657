"""Fixed schemas of the feed, of the two published records and of the message log.

Nothing is inferred from data: every reader passes one of these, so a landed file with
extra columns or odd values cannot change the shape of a table.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# A post as the live feed delivers it: the eight fields the publishers use.
STATUS = StructType(
    [
        StructField("id", LongType()),
        StructField("text", StringType()),
        StructField("user", StructType([StructField("screen_name", StringType())])),
        StructField("created_at", TimestampType()),
        StructField("favorite_count", IntegerType()),
        StructField("retweet_count", IntegerType()),
        StructField("lang", StringType()),
        StructField("place", StructType([StructField("country", StringType())])),
    ]
)

# The landed form of a post adds the time the feed delivered it.
FEED_STATUS = StructType(STATUS.fields + [StructField("received_at", TimestampType())])

# The post record. Field names become JSON keys, so their case is part of the format.
TWEET = StructType(
    [
        StructField("Id", LongType()),
        StructField("text", StringType()),
        StructField("userScreenName", StringType()),
        StructField("tweetDate", TimestampType()),
    ]
)

# The engagement (counts) record.
TWEET_INFO = StructType(
    [
        StructField("Id", LongType()),
        StructField("favCount", IntegerType()),
        StructField("retweetCount", IntegerType()),
        StructField("tweetLang", StringType()),
        StructField("country", StringType()),
    ]
)

# One message as a publisher writes it. `topic` is the partition column of a log.
ENVELOPE = StructType(
    [
        StructField("key", StringType()),
        StructField("value", BinaryType()),
        StructField("properties", MapType(StringType(), StringType())),
        StructField("topic", StringType()),
    ]
)

# One stored message of a log that also records the log's id and store time.
MESSAGE = StructType(
    [
        StructField("message_id", LongType()),
        StructField("topic", StringType()),
        StructField("key", StringType()),
        StructField("value", BinaryType()),
        StructField("properties", MapType(StringType(), StringType())),
        StructField("publish_time", TimestampType()),
    ]
)

# A keyword rule: statuses whose text contains `keyword` go to `topic`.
KEYWORD_RULE = StructType(
    [
        StructField("keyword_id", LongType()),
        StructField("keyword", StringType()),
        StructField("topic", StringType()),
    ]
)

# A configured subscription of a topic.
SUBSCRIPTION = StructType(
    [
        StructField("subscription", StringType()),
        StructField("topic", StringType()),
        StructField("mode", StringType()),
        StructField("workers", IntegerType()),
    ]
)

# Column order in which publishers return the messages of a log.
ENVELOPE_COLUMNS = ["topic", "key", "value", "properties"]
