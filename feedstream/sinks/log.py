"""Publishing messages to a log: a Parquet table partitioned by topic, one writer per log.

Every write goes through Structured Streaming's file sink. Each micro-batch's files are
recorded in the log's `_spark_metadata` commit log in one step, so readers of the log's
root see all of a micro-batch or none of it, every topic of it together. The query's
checkpoint (by default `<log>/_publisher`) records which input was published, so a
restart continues where the last commit ended and a replayed micro-batch is skipped.

A one-off backfill is the same query run with `available_now=True`: it publishes all
input present at start, commits, and stops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedstream.schemas import ENVELOPE
from feedstream.sinks.owner import claim

# Default interval between micro-batches of a long-running publisher.
DEFAULT_INTERVAL = "20 seconds"

def default_checkpoint(log: str) -> str:
    return f"{log.rstrip('/')}/_publisher"


def publish(
    messages: DataFrame,
    log: str,
    *,
    checkpoint: str | None = None,
    available_now: bool = False,
    interval: str = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Start a query that appends a stream of messages to a log.

    `messages` is a streaming DataFrame with columns topic, key, value, properties (see
    `feedstream.operators.projections.as_messages`); each message is stored with a
    `publish_time`, the time of the micro-batch that commits it. Returns the running
    query. A second writer of the same log, in this session or with another checkpoint,
    is refused.
    """
    if not isinstance(log, str) or not log.strip():
        raise ValueError("log must be a non-empty path")
    if not messages.isStreaming:
        raise TypeError("publish takes a streaming DataFrame; read the input as a file stream")
    missing = [f.name for f in ENVELOPE.fields if f.name not in messages.columns]
    if missing:
        raise ValueError(f"messages lack envelope columns {missing}")
    checkpoint = (checkpoint or default_checkpoint(log)).rstrip("/")
    name = f"publisher[{log.rstrip('/')}]"
    spark = messages.sparkSession
    if any(q.name == name for q in spark.streams.active):
        raise RuntimeError(f"{log} already has an active publisher")
    claim(spark, log, checkpoint)
    if "publish_time" not in messages.columns:
        # the store time of a message: the time of the micro-batch that commits it
        messages = messages.withColumn("publish_time", F.current_timestamp())
    writer = (
        messages.select(*[f.name for f in ENVELOPE.fields], "publish_time")
        .writeStream.format("parquet")
        .partitionBy("topic")
        .outputMode("append")
        .queryName(name)
        .option("checkpointLocation", checkpoint)
        .option("compression", "zstd")  # payloads repeat their field names, and several topics hold the same ones
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start(log)


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Wait for a query started with `available_now=True`; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
