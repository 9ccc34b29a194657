"""Jobs over a whole stored log: repairing it, and archiving what subscriptions have not read."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedstream import paths
from feedstream.functions.records import encode_json, parse_records, with_parsed_payload
from feedstream.functions.text import decode_text
from feedstream.operators.dedupe import drop_redeliveries
from feedstream.operators.delivered import unfinished
from feedstream.schemas import MESSAGE, TWEET, TWEET_INFO
from feedstream.sources.log import read_log
from feedstream.streaming.subscription import mode_used

DELIVERY = "subscription STRING, message_id BIGINT, delivered_at TIMESTAMP"


def repair_log(
    spark: SparkSession, log: str, out: str, *, tweets_topic: str = "tweets", info_topic: str = "tweets-info"
) -> tuple[str, str]:
    """Write a log anew without redeliveries, with right keys and current payloads.

    On the two record topics, a message is good if its payload is a valid record with an Id.
    It gets the Id as its key and its record encoded anew. All others of these topics go to
    the quarantine unchanged; messages of other topics stay as they are. One write, partitioned
    by outcome, produces both tables, so every message id lands in exactly one. `out` must be
    a new folder; the old log is only read. Returns the paths of the new log and of the quarantine,
    both with the columns of a log.
    """
    root = out.rstrip("/")
    if paths.exists(spark, root):
        raise ValueError(f"{out} exists already; repair a log into a new folder")
    topic = F.col("topic")
    is_post, is_info = topic == F.lit(tweets_topic), topic == F.lit(info_topic)
    rows = drop_redeliveries(read_log(spark, log)).withColumn("_payload", F.when(is_post | is_info, F.col("value")))
    parsed = with_parsed_payload(rows, "_payload")
    parsed = parse_records(parse_records(parsed, TWEET, payload="_payload", into="_t"), TWEET_INFO, payload="_payload", into="_i")
    record = lambda name, schema: encode_json(F.struct(*[F.col(f"{name}.{f.name}").alias(f.name) for f in schema.fields]))
    post_id, info_id = (F.when(F.col(f"{r}.valid"), F.col(f"{r}.Id")) for r in ("_t", "_i"))
    found = parsed.select("*", F.when(is_post, post_id).when(is_info, info_id).alias("_id"))
    good = F.col("_id").isNotNull()
    new = {
        "key": F.when(good, F.col("_id").cast("string")).otherwise(F.col("key")),
        "value": F.when(good & is_post, record("_t", TWEET)).when(good & is_info, record("_i", TWEET_INFO)).otherwise(F.col("value")),
    }
    outcome = F.when((is_post | is_info) & ~good, F.lit("quarantine")).otherwise(F.lit("log"))
    columns = [new.get(f.name, F.col(f.name)).alias(f.name) for f in MESSAGE.fields]
    found.select(*columns, outcome.alias("outcome")).write.partitionBy("outcome").parquet(root)
    return f"{root}/outcome=log", f"{root}/outcome=quarantine"


def trim_log(spark: SparkSession, log: str, subscriptions: DataFrame, deliveries: DataFrame, out: str) -> None:
    """Write a log anew without the messages that no subscription needs any more (see
    `unfinished`). `out` must be a new folder; the old log is only read."""
    if paths.exists(spark, out):
        raise ValueError(f"{out} exists already; trim a log into a new folder")
    unfinished(read_log(spark, log), subscriptions, deliveries).write.parquet(out)


def archive_backlogs(spark: SparkSession, log: str, subscriptions: DataFrame, deliveries: DataFrame, archive: str) -> str:
    """Give every accepted subscription the messages of its topic that it has not been given.

    `deliveries` (subscription, message_id) says what was delivered before; so do the earlier
    runs into `archive`. Subscriptions of an unknown mode get nothing. Returns the run's folder:

    * `messages`: subscription, message_id and value, the text archived;
    * `lines/subscription=<name>`: the texts as lines, a folder for each subscription;
    * `deliveries`: what this run delivered, written last. A run that stopped before has
      delivered nothing, and the next one starts over in a folder of its own.
    """
    accepted = subscriptions.where(mode_used("mode").isNotNull()).select("subscription", "topic")
    given = deliveries.select("subscription", "message_id").unionByName(delivered(spark, archive).select("subscription", "message_id"))
    run = f"{archive.rstrip('/')}/run={uuid.uuid4().hex}"
    messages = drop_redeliveries(read_log(spark, log).select("message_id", "topic", "value"))
    due = messages.join(accepted, "topic").join(given, ["subscription", "message_id"], "left_anti")
    due.select("subscription", "message_id", F.coalesce(decode_text("value"), F.lit("")).alias("value")).write.parquet(f"{run}/messages")
    due = archived(spark, run)
    due.select("subscription", "value").write.partitionBy("subscription").option("lineSep", "\n").text(f"{run}/lines")
    due.select("subscription", "message_id", F.current_timestamp().alias("delivered_at")).write.parquet(f"{run}/deliveries")
    return run


def archived(spark: SparkSession, run: str) -> DataFrame:
    """The messages that one run of `archive_backlogs` delivered."""
    return spark.read.schema("subscription STRING, message_id BIGINT, value STRING").parquet(f"{run}/messages")


def delivered(spark: SparkSession, archive: str) -> DataFrame:
    """What all finished runs into an archive delivered."""
    root = archive.rstrip("/")
    folders = [f"{root}/{name}/deliveries" for name in paths.list_names(spark, root)]
    done = [f for f in folders if paths.exists(spark, f"{f}/_SUCCESS")]
    return spark.read.schema(DELIVERY).parquet(*done) if done else spark.createDataFrame([], DELIVERY)
