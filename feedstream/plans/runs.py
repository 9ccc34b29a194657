"""Every job of the library, run over a folder of the feed's tables with its usual settings.

Each function takes a SparkSession and a folder holding `statuses.parquet`,
`messages.parquet`, `keywords.parquet`, `subscriptions.parquet` and `deliveries.parquet`, runs the job on
whole tables, and returns the job's result as a DataFrame. Jobs that write (logs, line
folders, state tables) write into a new folder under the session's shared checkpoint
folder and return what a reader sees there afterwards.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedstream import paths
from feedstream.functions.records import decode_records
from feedstream.operators import audience, audit, bursts, dedupe, delivered, latest, positions, projections
from feedstream.operators.filters import filter_keyword, match_keywords
from feedstream.plans import jobs, upkeep
from feedstream.schemas import ENVELOPE, KEYWORD_RULE, MESSAGE, SUBSCRIPTION, TWEET, TWEET_INFO
from feedstream.sinks.lines import read_lines, read_topic_lines, write_lines
from feedstream.sinks.log import run_to_end
from feedstream.sinks.tables import read_table, write_table
from feedstream.sources.feed import read_statuses as _read_statuses
from feedstream.sources.files import spread
from feedstream.sources.log import read_envelopes, read_log, read_messages, read_values
from feedstream.streaming import backlog, pairs, state
from feedstream.streaming.subscription import check_subscriptions, subscribe

KEYWORD = "stream"


def table(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _statuses(spark, tables_dir, **kw) -> DataFrame:
    return _read_statuses(spark, table(tables_dir, "statuses"), **kw)


def _messages(spark, tables_dir) -> DataFrame:
    return read_log(spark, table(tables_dir, "messages"))


def _decoded_messages(spark, tables_dir, topic: str | None = None) -> DataFrame:
    """Messages about to be JSON-decoded, spread over the session's cores first."""
    df = _messages(spark, tables_dir)
    if topic is not None:
        df = df.where(F.col("topic") == F.lit(topic))
    return spread(df)


def _drain(query: StreamingQuery) -> None:
    """Let a long-running publisher take the input landed before it started, then stop it.

    With no per-trigger file limit the first micro-batch, which starts at once, takes
    every file already landed, however long that takes; the query is stopped when that
    batch is committed rather than after a trigger that finds nothing new.
    """
    try:
        while query.isActive and query.lastProgress is None:
            query.awaitTermination(0.1)
    finally:
        query.stop()
    if query.exception() is not None:
        raise query.exception()


# Feed: reading, selecting, projecting.


def read_statuses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _statuses(spark, tables_dir)


def keyword_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filter_keyword(_statuses(spark, tables_dir, with_received_at=True), KEYWORD)


def tweet_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = paths.scratch_dir(spark, "tweets")
    write_table(projections.tweets(_statuses(spark, tables_dir)), out)
    return read_table(spark, out, TWEET)


def tweet_info_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = paths.scratch_dir(spark, "tweet-info")
    write_table(projections.tweet_info(_statuses(spark, tables_dir)), out)
    return read_table(spark, out, TWEET_INFO)


def write_status_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = paths.scratch_dir(spark, "status-lines")
    write_lines(_statuses(spark, tables_dir), out, value="text")
    return read_lines(spark, out)


def multi_keyword_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    rules = spark.read.schema(KEYWORD_RULE).parquet(table(tables_dir, "keywords"))
    return match_keywords(_statuses(spark, tables_dir), rules.select("keyword_id", "keyword")).select(
        "keyword_id", "id"
    )


def dedupe_statuses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedupe.latest_status(_statuses(spark, tables_dir, with_received_at=True))


# Publishers: feed to log.


def _published(spark, log) -> DataFrame:
    return read_envelopes(spark, log)


def publish_tweet_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    log = paths.scratch_dir(spark, "text-log")
    run_to_end(
        jobs.publish_tweet_text(
            spark, table(tables_dir, "statuses"), log, keyword=KEYWORD, topic="tweets", available_now=True
        )
    )
    return _published(spark, log)


def publish_tweet_text_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    log = paths.scratch_dir(spark, "text-log")
    _drain(jobs.publish_tweet_text(spark, table(tables_dir, "statuses"), log, keyword=KEYWORD, topic="tweets"))
    return _published(spark, log)


def publish_tweet_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    log = paths.scratch_dir(spark, "record-log")
    run_to_end(
        jobs.publish_tweet_records(spark, table(tables_dir, "statuses"), log, keyword=KEYWORD, available_now=True)
    )
    return _published(spark, log)


def publish_tweet_records_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    log = paths.scratch_dir(spark, "record-log")
    _drain(jobs.publish_tweet_records(spark, table(tables_dir, "statuses"), log, keyword=KEYWORD))
    return _published(spark, log)


def publish_with_properties(spark: SparkSession, tables_dir: str) -> DataFrame:
    log = paths.scratch_dir(spark, "tagged-log")
    run_to_end(
        jobs.publish_tagged_text(
            spark, table(tables_dir, "statuses"), log, keyword=KEYWORD, topic="tweets-tagged", available_now=True
        )
    )
    return _published(spark, log)


def publish_raw_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    log = paths.scratch_dir(spark, "raw-log")
    run_to_end(
        jobs.publish_raw_strings(spark, table(tables_dir, "statuses"), log, topic="tweets-raw", available_now=True)
    )
    return _published(spark, log)


def route_by_keyword(spark: SparkSession, tables_dir: str) -> DataFrame:
    log = paths.scratch_dir(spark, "routed-log")
    rules = spark.read.schema(KEYWORD_RULE).parquet(table(tables_dir, "keywords"))
    run_to_end(jobs.route_by_keyword(spark, table(tables_dir, "statuses"), rules, log, available_now=True))
    return _published(spark, log)


def text_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    log = paths.scratch_dir(spark, "text-log")
    out = paths.scratch_dir(spark, "text-archive")
    run_to_end(
        jobs.publish_tweet_text(
            spark, table(tables_dir, "statuses"), log, keyword=KEYWORD, topic="tweets", available_now=True
        )
    )
    jobs.archive_topic(spark, log, "tweets", out, schema=ENVELOPE)
    return read_lines(spark, out)


def record_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    log = paths.scratch_dir(spark, "record-log")
    run_to_end(
        jobs.publish_tweet_records(spark, table(tables_dir, "statuses"), log, keyword=KEYWORD, available_now=True)
    )
    envelopes = read_log(spark, log, schema=ENVELOPE)
    posts = decode_records(
        envelopes.where(F.col("topic") == "tweets"), TWEET, keep=["topic", "key"]
    ).drop("valid")
    infos = decode_records(
        envelopes.where(F.col("topic") == "tweets-info"), TWEET_INFO, keep=["topic", "key"]
    ).drop("valid")
    return posts.unionByName(infos, allowMissingColumns=True).select(
        "topic", "key", "Id", "text", "userScreenName", "tweetDate",
        "favCount", "retweetCount", "tweetLang", "country",
    )


# Readers and archivers: log to columns and lines.


def read_topic_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_values(spark, table(tables_dir, "messages"), "tweets-text")


def read_topic_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_messages(spark, table(tables_dir, "messages"), "tweets")


def archive_topic_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = paths.scratch_dir(spark, "archive")
    jobs.archive_topic(spark, table(tables_dir, "messages"), "tweets-text", out)
    return read_lines(spark, out)


def archive_every_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = paths.scratch_dir(spark, "archive-all")
    jobs.archive_every_topic(spark, table(tables_dir, "messages"), out)
    return read_topic_lines(spark, out)


def archive_topic_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = paths.scratch_dir(spark, "archiver")
    run_to_end(
        jobs.archive_topic_stream(
            spark,
            table(tables_dir, "messages"),
            "tweets-text",
            f"{work}/lines",
            cursors=f"{work}/cursors",
            mode="exclusive",
            available_now=True,
        )
    )
    return read_lines(spark, f"{work}/lines")


def archive_topic_shared(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A shared archiver of 'tweets-text' with three workers, one folder of lines each."""
    work = paths.scratch_dir(spark, "shared-archiver")
    run_to_end(
        jobs.archive_topic_stream(
            spark,
            table(tables_dir, "messages"),
            "tweets-text",
            f"{work}/lines",
            cursors=f"{work}/cursors",
            mode="shared",
            workers=3,
            available_now=True,
        )
    )
    return jobs.read_worker_lines(spark, f"{work}/lines")


def subscribe_exclusive(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = paths.scratch_dir(spark, "exclusive")
    sub = subscribe(table(tables_dir, "messages"), "tweets", cursors=f"{work}/cursors", mode="exclusive")
    out = f"{work}/delivered"
    run_to_end(sub.start(sub.messages(spark), lambda w: w.format("parquet").start(out), available_now=True))
    return spark.read.schema(MESSAGE).parquet(out)


def shared_consumption(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = paths.scratch_dir(spark, "shared")
    sub = subscribe(
        table(tables_dir, "messages"), "tweets-text", cursors=f"{work}/cursors", mode="shared", workers=3
    )
    out = f"{work}/delivered"
    handled = sub.messages(spark).select(
        "message_id", "worker", F.make_valid_utf8(F.col("value").cast("string")).alias("value")
    )
    run_to_end(sub.start(handled, lambda w: w.format("parquet").start(out), available_now=True))
    return spark.read.schema("message_id BIGINT, worker INT, value STRING").parquet(out)


def subscription_mode_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    subs = spark.read.schema(SUBSCRIPTION).parquet(table(tables_dir, "subscriptions"))
    return check_subscriptions(subs)


# Log maintenance and audits.


def dedupe_redelivered_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedupe.drop_redeliveries(_messages(spark, tables_dir))


def dedupe_redelivered_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = paths.scratch_dir(spark, "dedupe")
    run_to_end(
        state.drop_redeliveries_stream(
            spark, table(tables_dir, "messages"), f"{work}/table", checkpoint=f"{work}/checkpoint", available_now=True
        )
    )
    return spark.read.schema(MESSAGE).parquet(f"{work}/table")


def compact_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest.compact(_decoded_messages(spark, tables_dir, "tweets-info"), "tweets-info", TWEET_INFO)


def compact_topic_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = paths.scratch_dir(spark, "compact")
    run_to_end(
        state.compact_stream(
            spark, table(tables_dir, "messages"), f"{work}/table", checkpoint=f"{work}/checkpoint", available_now=True
        )
    )
    return state.current_state(spark, f"{work}/table")


def rejoin_tweet_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest.rejoin(_decoded_messages(spark, tables_dir))


def decode_tweet_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode_records(_decoded_messages(spark, tables_dir, "tweets"), TWEET, mode="PERMISSIVE")


def decode_tweet_info_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode_records(_decoded_messages(spark, tables_dir, "tweets-info"), TWEET_INFO, mode="PERMISSIVE")


def quarantine_bad_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = paths.scratch_dir(spark, "records")
    return jobs.split_tables(spark, jobs.split_records(spark, table(tables_dir, "messages"), out))["quarantine"]


def topic_key_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.topic_key_divergence(_messages(spark, tables_dir))


def key_payload_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.key_payload_mismatch(_decoded_messages(spark, tables_dir))


def message_properties(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.message_properties(_messages(spark, tables_dir))


def route_tweet_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    log = paths.scratch_dir(spark, "log")
    rules = spark.read.schema(KEYWORD_RULE).parquet(table(tables_dir, "keywords"))
    run_to_end(jobs.route_tweet_records(spark, table(tables_dir, "statuses"), rules, log, available_now=True))
    return read_envelopes(spark, log)


def keyword_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matching posts per keyword rule and hour, from the table that the trend stream keeps."""
    work = paths.scratch_dir(spark, "trends")
    rules = spark.read.schema(KEYWORD_RULE).parquet(table(tables_dir, "keywords"))
    run_to_end(
        state.keyword_trends_stream(
            spark, table(tables_dir, "statuses"), rules, f"{work}/table", checkpoint=f"{work}/checkpoint", available_now=True
        )
    )
    return state.current_state(spark, f"{work}/table", state.TREND_KEY)


def repair_topic_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log without redeliveries and bad records, with right keys and current payloads."""
    log, _ = upkeep.repair_log(spark, table(tables_dir, "messages"), paths.scratch_dir(spark, "repaired"))
    return read_log(spark, log)


def archive_backlogs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every accepted subscription had not read, as archived for it."""
    subs = spark.read.schema(SUBSCRIPTION).parquet(table(tables_dir, "subscriptions"))
    given = spark.read.schema(upkeep.DELIVERY).parquet(table(tables_dir, "deliveries"))
    run = upkeep.archive_backlogs(spark, table(tables_dir, "messages"), subs, given, paths.scratch_dir(spark, "backlogs"))
    return upkeep.archived(spark, run)


def number_topic_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The position of every stored message in its topic."""
    index = paths.scratch_dir(spark, "positions")
    positions.index_topics(_messages(spark, tables_dir), index)
    return positions.read_index(spark, index)


def counts_at_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The engagement counts that the log held for a post when a reader was given it."""
    given = spark.read.schema(upkeep.DELIVERY).parquet(table(tables_dir, "deliveries"))
    return delivered.counts_at_delivery(_decoded_messages(spark, tables_dir), given)


def trim_topic_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log without the messages that all of their topic's subscriptions have been given."""
    subs = spark.read.schema(SUBSCRIPTION).parquet(table(tables_dir, "subscriptions"))
    given = spark.read.schema(upkeep.DELIVERY).parquet(table(tables_dir, "deliveries"))
    log = paths.scratch_dir(spark, "trimmed")
    upkeep.trim_log(spark, table(tables_dir, "messages"), subs, given, log)
    return read_log(spark, log)


def rejoin_topics_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post and counts records paired as they arrive, and those left alone when the log ends."""
    work = paths.scratch_dir(spark, "pairs")
    run = lambda: run_to_end(
        pairs.pair_records_stream(
            spark, table(tables_dir, "messages"), f"{work}/table", checkpoint=f"{work}/checkpoint", available_now=True
        )
    )
    run()
    pairs.end_of_log(spark, f"{work}/table")
    run()
    return pairs.read_pairs(spark, f"{work}/table")


def trending_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most used hashtags of each hour, from the counts that the stream keeps."""
    work = paths.scratch_dir(spark, "hashtags")
    run_to_end(
        state.hashtag_counts_stream(
            spark, table(tables_dir, "statuses"), f"{work}/table", checkpoint=f"{work}/checkpoint", available_now=True
        )
    )
    return state.top_hashtags(spark, f"{work}/table")


def rule_audience(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Different authors per keyword rule in the week up to each day, from daily sketches."""
    rules = spark.read.schema(KEYWORD_RULE).parquet(table(tables_dir, "keywords"))
    daily = paths.scratch_dir(spark, "authors")
    audience.write_daily_authors(_statuses(spark, tables_dir), rules, daily)
    return audience.rolling_audience(audience.read_daily_authors(spark, daily))


def keyword_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of posts that match a keyword rule, with pauses under half an hour."""
    rules = spark.read.schema(KEYWORD_RULE).parquet(table(tables_dir, "keywords"))
    return bursts.keyword_bursts(_statuses(spark, tables_dir), rules)


def expected_sql(name: str) -> str:
    """DuckDB SQL stating the result of a run, over views named after the tables."""
    return (Path(__file__).with_name("sql") / f"{name}.sql").read_text()


def topic_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many stored messages every configured subscription has not been given."""
    subs = spark.read.schema(SUBSCRIPTION).parquet(table(tables_dir, "subscriptions"))
    given = spark.read.schema(upkeep.DELIVERY).parquet(table(tables_dir, "deliveries"))
    return backlog.topic_backlog(_messages(spark, tables_dir), subs, given)
