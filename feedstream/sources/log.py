"""Reading a message log: the messages of one topic, their payloads, their records.

A log is a Parquet table of messages with a `topic` column; a log written by this
library is partitioned by topic and committed through Spark's file sink. It is always
read at its root and filtered on topic, never through a topic folder: at the root Spark
reads the sink's commit log, so a reader sees only whole commits, and the topic filter
still prunes the other topics' folders (or is pushed into the Parquet scan).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedstream.functions.records import decode_records
from feedstream.functions.text import decode_text
from feedstream.schemas import ENVELOPE, MESSAGE
from feedstream.sources.files import open_files


def read_log(
    spark: SparkSession,
    log: str,
    *,
    schema: StructType = MESSAGE,
    stream: bool = False,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """All stored messages of a log, copies included, with the given message schema."""
    return open_files(
        spark, log, schema, stream=stream, max_files_per_trigger=max_files_per_trigger
    )


def read_messages(
    spark: SparkSession,
    log: str,
    topic: str,
    *,
    schema: StructType = MESSAGE,
    stream: bool = False,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Every stored message of one topic (exact, case-sensitive name), columns unchanged."""
    if not isinstance(topic, str) or not topic:
        raise ValueError(f"topic must be a non-empty string, got {topic!r}")
    df = read_log(
        spark, log, schema=schema, stream=stream, max_files_per_trigger=max_files_per_trigger
    )
    return df.where(F.col("topic") == F.lit(topic))


def read_envelopes(spark: SparkSession, log: str, *, stream: bool = False) -> DataFrame:
    """The messages of a log written by a publisher, in envelope column order."""
    return read_log(spark, log, schema=ENVELOPE, stream=stream).select(
        "topic", "key", "value", "properties"
    )


def read_values(
    spark: SparkSession, log: str, topic: str, *, schema: StructType = MESSAGE, stream: bool = False
) -> DataFrame:
    """The payloads of one text topic as a string column `value`, never failing on bad bytes."""
    return read_messages(spark, log, topic, schema=schema, stream=stream).select(
        decode_text("value").alias("value")
    )


def read_records(
    spark: SparkSession,
    log: str,
    topic: str,
    record_schema: StructType,
    *,
    schema: StructType = MESSAGE,
    mode: str = "FAILFAST",
    stream: bool = False,
) -> DataFrame:
    """The JSON records of one topic as typed columns (see `decode_records` for modes)."""
    return decode_records(
        read_messages(spark, log, topic, schema=schema, stream=stream), record_schema, mode=mode
    )
