"""End-to-end jobs: publishers from the feed to a log, and archivers from a log to lines.

Publishers read landed status files as a file stream and write through `publish`, so a
long-running publisher (a micro-batch every 20 seconds) and a one-off backfill
(`available_now=True`) are the same plan; batch boundaries never change the rows.
Parameters are checked before anything is read or written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from feedstream import paths
from feedstream.functions.records import parse_records, with_parsed_payload
from feedstream.functions.text import decode_text, encode_text, flatten_newlines
from feedstream.operators.filters import filter_keyword, match_keywords
from feedstream.operators.projections import (
    as_messages,
    message,
    raw_text_message,
    tagged_text_message,
    text_message,
    tweet_info_message,
    tweet_message,
)
from feedstream.schemas import MESSAGE, TWEET, TWEET_INFO
from feedstream.sinks.lines import write_lines, write_topic_lines
from feedstream.sinks.log import DEFAULT_INTERVAL, publish
from feedstream.sinks.owner import claim
from feedstream.sources.feed import read_statuses
from feedstream.sources.files import spread
from feedstream.sources.log import read_log, read_messages
from feedstream.streaming.subscription import subscribe


def _check_keyword(keyword) -> None:
    if not isinstance(keyword, str):
        raise ValueError(f"keyword must be a string, got {keyword!r}")


def _check_topic(topic) -> None:
    if not isinstance(topic, str) or not topic or "/" in topic:
        raise ValueError(f"topic must be a non-empty name without '/', got {topic!r}")


def _feed(spark, statuses: str, max_files_per_trigger, format: str):
    return read_statuses(
        spark, statuses, format=format, stream=True, max_files_per_trigger=max_files_per_trigger
    )


def publish_tweet_text(
    spark: SparkSession,
    statuses: str,
    log: str,
    *,
    keyword: str,
    topic: str,
    available_now: bool = False,
    interval: str = DEFAULT_INTERVAL,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
    format: str = "parquet",
) -> StreamingQuery:
    """Text publisher: the one-line text of each matching status, unkeyed, on `topic`."""
    _check_keyword(keyword)
    _check_topic(topic)
    feed = filter_keyword(_feed(spark, statuses, max_files_per_trigger, format), keyword)
    return publish(
        as_messages(feed, text_message(topic)),
        log,
        checkpoint=checkpoint,
        available_now=available_now,
        interval=interval,
    )


def publish_tweet_records(
    spark: SparkSession,
    statuses: str,
    log: str,
    *,
    keyword: str,
    tweets_topic: str = "tweets",
    info_topic: str = "tweets-info",
    available_now: bool = False,
    interval: str = DEFAULT_INTERVAL,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
    format: str = "parquet",
) -> StreamingQuery:
    """Structured publisher: each matching status as a keyed post record and counts record.

    Both messages of a status come from one read of the input and land in the same
    micro-batch commit, so the two topics never differ in keys after any commit.
    """
    _check_keyword(keyword)
    _check_topic(tweets_topic)
    _check_topic(info_topic)
    if tweets_topic == info_topic:
        raise ValueError("the post and counts topics must differ")
    feed = filter_keyword(_feed(spark, statuses, max_files_per_trigger, format), keyword)
    return publish(
        as_messages(feed, tweet_message(tweets_topic), tweet_info_message(info_topic)),
        log,
        checkpoint=checkpoint,
        available_now=available_now,
        interval=interval,
    )


def publish_tagged_text(
    spark: SparkSession,
    statuses: str,
    log: str,
    *,
    keyword: str,
    topic: str,
    available_now: bool = False,
    interval: str = DEFAULT_INTERVAL,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
    format: str = "parquet",
) -> StreamingQuery:
    """Text publisher keyed by post id, with language and author as message properties."""
    _check_keyword(keyword)
    _check_topic(topic)
    feed = filter_keyword(_feed(spark, statuses, max_files_per_trigger, format), keyword)
    return publish(
        as_messages(feed, tagged_text_message(topic)),
        log,
        checkpoint=checkpoint,
        available_now=available_now,
        interval=interval,
    )


def publish_raw_strings(
    spark: SparkSession,
    statuses: str,
    log: str,
    *,
    topic: str,
    available_now: bool = False,
    interval: str = DEFAULT_INTERVAL,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
    format: str = "parquet",
) -> StreamingQuery:
    """Every non-null status text as it was typed, as schemaless UTF-8 bytes on `topic`."""
    _check_topic(topic)
    feed = _feed(spark, statuses, max_files_per_trigger, format).where(F.col("text").isNotNull())
    return publish(
        as_messages(feed, raw_text_message(topic)),
        log,
        checkpoint=checkpoint,
        available_now=available_now,
        interval=interval,
    )


def route_by_keyword(
    spark: SparkSession,
    statuses: str,
    rules: DataFrame,
    log: str,
    *,
    available_now: bool = False,
    interval: str = DEFAULT_INTERVAL,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
    format: str = "parquet",
) -> StreamingQuery:
    """Many text publishers in one pass: each rule (keyword, topic) publishes its matches.

    The statuses are read once and matched against all rules together; every message of
    a micro-batch, whatever its topic, lands in one commit of one log.
    """
    feed = _feed(spark, statuses, max_files_per_trigger, format)
    matched = match_keywords(feed, rules.select("keyword", F.col("topic").alias("_rule_topic")))
    msgs = as_messages(
        matched, message(F.col("_rule_topic"), encode_text(flatten_newlines("text")))
    )
    return publish(msgs, log, checkpoint=checkpoint, available_now=available_now, interval=interval)


def route_tweet_records(
    spark: SparkSession,
    statuses: str,
    rules: DataFrame,
    log: str,
    *,
    available_now: bool = False,
    interval: str = DEFAULT_INTERVAL,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
    format: str = "parquet",
) -> StreamingQuery:
    """Many structured publishers in one pass: each rule's matches as keyed post records on the
    rule's topic and counts records on the topic of that name with `-info` after it.

    The statuses are read once for all rules, and all topics share one commit.
    """
    feed = _feed(spark, statuses, max_files_per_trigger, format)
    matched = match_keywords(feed, rules.select("keyword", F.col("topic").alias("_rule_topic")))
    topic = F.col("_rule_topic")
    msgs = as_messages(matched, tweet_message(topic), tweet_info_message(F.concat(topic, F.lit("-info"))))
    return publish(msgs, log, checkpoint=checkpoint, available_now=available_now, interval=interval)


def archive_topic(
    spark: SparkSession, log: str, topic: str, out: str, *, schema: StructType = MESSAGE
) -> None:
    """Batch archiver: one line per message of `topic`, replacing the folder's contents."""
    _check_topic(topic)
    if not isinstance(out, str) or not out.strip() or out.rstrip("/") == log.rstrip("/"):
        raise ValueError(f"output folder must be a path other than the log, got {out!r}")
    write_lines(read_messages(spark, log, topic, schema=schema).select(decode_text("value").alias("value")), out)


def archive_every_topic(spark: SparkSession, log: str, out: str, *, schema: StructType = MESSAGE) -> None:
    """Archive the whole log in one pass, one folder of lines per topic."""
    if not isinstance(out, str) or not out.strip() or out.rstrip("/") == log.rstrip("/"):
        raise ValueError(f"output folder must be a path other than the log, got {out!r}")
    write_topic_lines(read_log(spark, log, schema=schema).select("topic", decode_text("value").alias("value")), out)


def archive_topic_stream(
    spark: SparkSession,
    log: str,
    topic: str,
    out: str,
    *,
    cursors: str,
    mode: str | None = None,
    workers: int | None = None,
    schema: StructType = MESSAGE,
    available_now: bool = False,
    interval: str = DEFAULT_INTERVAL,
    max_files_per_trigger: int | None = None,
    failover_timeout: float | None = None,
) -> StreamingQuery:
    """Long-running archiver: a named subscription appending one line per message.

    The mode is validated before anything is written. Lines are appended per committed
    micro-batch; the subscription's checkpoint makes a restart continue with the first
    unwritten message. In shared mode each worker's lines go to its own sub-folder
    (`worker=<n>`); read them back with `read_worker_lines`.
    """
    sub = subscribe(log, topic, cursors=cursors, mode=mode, workers=workers, schema=schema)
    if not isinstance(out, str) or not out.strip():
        raise ValueError("output folder must be a non-empty path")
    claim(spark, out, sub.checkpoint)
    messages = sub.messages(spark, max_files_per_trigger=max_files_per_trigger)
    line = F.coalesce(decode_text("value"), F.lit("")).alias("value")
    shared = sub.mode == "shared"
    lines = messages.select(line, "worker") if shared else messages.select(line)

    def sink(writer):
        writer = writer.format("text").option("lineSep", "\n")
        # in shared mode each worker's lines go to its own folder, worker=<n>
        return (writer.partitionBy("worker") if shared else writer).start(out)

    return sub.start(
        lines, sink, available_now=available_now, interval=interval, failover_timeout=failover_timeout
    )


def read_worker_lines(spark: SparkSession, out: str) -> DataFrame:
    """The lines of a shared archive, as columns worker and value."""
    lines = spark.read.schema("value STRING, worker STRING").option("lineSep", "\n").text(out)
    return lines.select(F.col("worker").cast("int").alias("worker"), "value")


def split_records(
    spark: SparkSession,
    log: str,
    out: str,
    *,
    tweets_topic: str = "tweets",
    info_topic: str = "tweets-info",
    schema: StructType = MESSAGE,
) -> dict[str, str]:
    """Load both JSON topics into typed tables and set every invalid message aside.

    One pass: the two topics are read and decoded once, each message is given its
    outcome, and a single write partitioned by outcome produces the three tables,
    `<out>/outcome=tweets` (valid post records), `<out>/outcome=tweets_info` (valid counts
    records) and `<out>/outcome=quarantine` (message_id, topic, key and raw value bytes of
    every invalid message). Every message lands in exactly one of them, replacing earlier
    output. Returns the three table paths.
    """
    root = out.rstrip("/")
    paths.check_replaceable(spark, root)
    targets = {name: f"{root}/outcome={name}" for name in ("tweets", "tweets_info", "quarantine")}
    rows = spread(
        read_log(spark, log, schema=schema).where(F.col("topic").isin(tweets_topic, info_topic))
    )
    parsed = with_parsed_payload(rows.select("message_id", "topic", "key", "publish_time", "value"))
    parsed = parse_records(parse_records(parsed, TWEET, into="_t"), TWEET_INFO, into="_i")
    is_post = F.col("topic") == F.lit(tweets_topic)
    valid = F.when(is_post, F.col("_t.valid")).otherwise(F.col("_i.valid"))
    outcome = F.when(~valid, F.lit("quarantine")).when(is_post, F.lit("tweets")).otherwise(F.lit("tweets_info"))
    post_fields = [F.when(is_post, F.col(f"_t.{f.name}")).alias(f.name) for f in TWEET.fields if f.name != "Id"]
    info_fields = [F.when(~is_post, F.col(f"_i.{f.name}")).alias(f.name) for f in TWEET_INFO.fields if f.name != "Id"]
    (
        parsed.select(
            "message_id",
            "topic",
            "key",
            "publish_time",
            F.when(~valid, F.col("value")).alias("value"),
            F.when(is_post, F.col("_t.Id")).otherwise(F.col("_i.Id")).alias("Id"),
            *post_fields,
            *info_fields,
            outcome.alias("outcome"),
        )
        .write.mode("overwrite")
        .partitionBy("outcome")
        .parquet(root)
    )
    return targets


def split_tables(spark: SparkSession, targets: dict[str, str]) -> dict[str, DataFrame]:
    """The three tables written by `split_records`, each read with its own typed columns."""
    message = ["message_id BIGINT", "key STRING", "publish_time TIMESTAMP"]
    posts = ", ".join(message + [f"{f.name} {f.dataType.simpleString()}" for f in TWEET.fields])
    infos = ", ".join(message + [f"{f.name} {f.dataType.simpleString()}" for f in TWEET_INFO.fields])
    return {
        "tweets": spark.read.schema(posts).parquet(targets["tweets"]),
        "tweets_info": spark.read.schema(infos).parquet(targets["tweets_info"]),
        "quarantine": spark.read.schema("message_id BIGINT, topic STRING, key STRING, value BINARY").parquet(
            targets["quarantine"]
        ),
    }
