"""Positions of messages in their topics, so that readers can page, seek and replay by position."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedstream import paths
from feedstream.operators.dedupe import drop_redeliveries
from feedstream.operators.ordered import number_rows

POSITION = "message_id BIGINT, topic STRING, position BIGINT, publish_time TIMESTAMP"


def topic_positions(messages: DataFrame) -> DataFrame:
    """message_id, topic, position and publish_time of every message, one row for each id.

    Positions count from 1 without gaps within a topic, in order of publish_time, ties by
    message_id, so a topic's greatest position is its number of messages. A topic that holds most
    of the log is numbered by all tasks. Keys and payloads are not read.
    """
    unique = drop_redeliveries(messages.select("message_id", "topic", "publish_time"))
    return number_rows(unique, ["topic"], ["publish_time", "message_id"]).select("message_id", "topic", "position", "publish_time")


def index_topics(log: DataFrame, index: str) -> None:
    """Write the positions of a log's messages to a new folder, ordered so that a reader of a few
    positions skips the rest of the index."""
    if paths.exists(log.sparkSession, index):
        raise ValueError(f"{index} exists already; write an index into a new folder")
    found = topic_positions(log)
    found.repartitionByRange("topic", "position").sortWithinPartitions("topic", "position").write.parquet(index)


def read_index(spark: SparkSession, index: str) -> DataFrame:
    return spark.read.schema(POSITION).parquet(index)


def read_positions(log: DataFrame, index: str, topic: str, first: int, last: int | None = None) -> DataFrame:
    """The messages of a topic from position `first` to `last` (or to the end), each once, with
    all columns of the log and `position`. Order by `position` to replay them.

    The log is filtered to the time span of these positions, which prunes its files.
    """
    wanted = read_index(log.sparkSession, index).where((F.col("topic") == F.lit(topic)) & (F.col("position") >= first))
    if last is not None:
        wanted = wanted.where(F.col("position") <= last)
    span = wanted.agg(F.min("publish_time").alias("start"), F.max("publish_time").alias("stop")).first()
    stored = log.where((F.col("topic") == F.lit(topic)) & F.col("publish_time").between(F.lit(span.start), F.lit(span.stop)))
    return drop_redeliveries(stored).join(wanted.select("message_id", "position"), "message_id").select(*log.columns, "position")
