"""Watch a log for half-published posts: post and counts records that were not stored together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedstream import paths
from feedstream.functions.records import parse_records
from feedstream.schemas import MESSAGE, TWEET, TWEET_INFO
from feedstream.sinks.log import DEFAULT_INTERVAL
from feedstream.sinks.owner import claim
from feedstream.sources.log import read_log

PAIR = (
    "key STRING, tweet_message_id BIGINT, text STRING, userScreenName STRING, tweetDate TIMESTAMP, "
    "info_message_id BIGINT, favCount INT, retweetCount INT, tweetLang STRING, country STRING"
)

_PAIR_COLUMNS = [c.split()[0] for c in PAIR.split(", ")]

# A post that is republished all the time has records without end under one key. Records are therefore
# matched by key and period; a period is this many times as long as partners may be apart.
PERIOD = 20

# Folder, within a job's table, that the end of a log is announced in. Readers of the table skip it.
ENDS = "_ends"


def _records(messages: DataFrame, topic: str, schema, side: str, lateness: str) -> DataFrame:
    """The valid records of a topic, each message once, with columns named after their side.

    A record without a key gets one of its own to be matched by, so it finds no partner.
    """
    own = messages.where(F.col("topic") == F.lit(topic)).withWatermark("publish_time", lateness)
    own = parse_records(own.dropDuplicatesWithinWatermark(["message_id"]), schema).where("_r.valid")
    partner = F.coalesce(F.concat(F.lit("k"), "key"), F.concat(F.lit(side), F.col("message_id").cast("string")))
    fields = [F.col(f"_r.{f.name}").alias(f.name) for f in schema.fields if f.name != "Id"]
    names = {"key": f"{side}_key", "message_id": f"{side}_message_id", "publish_time": f"{side}_time"}
    return own.select(*[F.col(c).alias(n) for c, n in names.items()], partner.alias(f"{side}_partner"), *fields)


def pair_records_stream(
    spark: SparkSession,
    log: str,
    table: str,
    *,
    checkpoint: str,
    within: str = DEFAULT_INTERVAL,
    lateness: str = "1 hour",
    tweets_topic: str = "tweets",
    info_topic: str = "tweets-info",
    available_now: bool = False,
    interval: str = DEFAULT_INTERVAL,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append to `table` every pair of partners, and every record that is left alone.

    A post record and a counts record are partners if they have the same key and were published at
    most `within` apart, the publishers' batch interval. A record may have several partners. A pair is
    written as soon as both are there. A record is reported alone, with nulls for the other side,
    once the log is `lateness` past the time a partner could have had; or when `end_of_log` is
    called. Read the table with `read_pairs`.

    Records meet within periods of time. A counts record near the end of one waits in both periods, and
    is written once for each that it is left alone in, with their number in `periods`.

    Both topics wait in the query's checkpointed state until then, so results don't depend on
    micro-batches, restarts or order. Messages stored more than `lateness` after newer ones are ignored.
    """
    root = table.rstrip("/")
    claim(spark, root, checkpoint)
    ends = f"{root}/{ENDS}"
    if not paths.exists(spark, ends):
        spark.createDataFrame([], MESSAGE).write.parquet(ends)
    messages = read_log(spark, log, stream=True, max_files_per_trigger=max_files_per_trigger)
    messages = messages.unionByName(read_log(spark, ends, stream=True))
    posts = _records(messages, tweets_topic, TWEET, "tweet", lateness)
    infos = _records(messages, info_topic, TWEET_INFO, "info", lateness)
    span = F.expr(f"interval {within}")
    near = F.col("info_time").between(F.col("tweet_time") - span, F.col("tweet_time") + span)
    start = F.lit(0).cast("timestamp")
    length = F.greatest(PERIOD * (F.unix_micros(start + span) - F.unix_micros(start)), F.lit(1_000_000))
    period = lambda time: F.floor(F.unix_micros(time) / length)
    posts = posts.withColumn("tweet_period", period(F.col("tweet_time")))
    infos = infos.withColumn("_periods", F.sequence(period(F.col("info_time") - span), period(F.col("info_time") + span)))
    infos = infos.select("*", F.size("_periods").alias("periods"), F.explode("_periods").alias("info_period")).drop("_periods")
    same = (F.col("tweet_partner") == F.col("info_partner")) & (F.col("tweet_period") == F.col("info_period"))
    pairs = posts.join(infos, same & near, "full_outer")
    pairs = pairs.withColumn("periods", F.when(F.col("tweet_message_id").isNull(), F.col("periods")))
    columns = [*_PAIR_COLUMNS, "periods"]
    writer = (
        pairs.withColumn("key", F.coalesce("tweet_key", "info_key"))
        .select(*columns)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .queryName(f"pairs[{root}]")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start(root)


def end_of_log(spark: SparkSession, table: str, *, tweets_topic: str = "tweets", info_topic: str = "tweets-info") -> None:
    """Tell the job that writes `table` that its log has ended: its next run reports all records
    that still wait for a partner, and takes no more after that.

    A message from the far future on each topic moves the stream's time past all others.
    """
    last = [(i, topic, None, bytearray(b"{}"), None) for i, topic in ((-1, tweets_topic), (-2, info_topic))]
    ends = spark.createDataFrame(last, "message_id BIGINT, topic STRING, key STRING, value BINARY, properties MAP<STRING, STRING>")
    ends.withColumn("publish_time", F.lit("9000-01-01").cast("timestamp")).write.mode("append").parquet(f"{table.rstrip('/')}/{ENDS}")


def read_pairs(spark: SparkSession, table: str) -> DataFrame:
    """Every pair, and every record that was left alone: a counts record only if it was in all its periods."""
    rows = spark.read.schema(f"{PAIR}, periods INT").parquet(table)
    alone = rows.where("periods > 1").groupBy(*_PAIR_COLUMNS, "periods").count().where("count >= periods")
    return rows.where("coalesce(periods, 1) = 1").select(*_PAIR_COLUMNS).unionByName(alone.select(*_PAIR_COLUMNS))
