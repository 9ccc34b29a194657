"""Stateful streaming jobs: tables of current rows (latest records of a log, keyword trends of
the feed) and redelivery removal."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedstream import paths
from feedstream.operators.dedupe import drop_redeliveries
from feedstream.operators.filters import match_keywords
from feedstream.operators.latest import MESSAGE_ORDER, valid_records
from feedstream.schemas import MESSAGE, TWEET_INFO
from feedstream.sinks.log import DEFAULT_INTERVAL
from feedstream.sinks.owner import claim
from feedstream.sources.feed import read_statuses
from feedstream.sources.log import read_log, read_messages


# Every this many micro-batches the compaction writes a snapshot of the whole current
# state, so a reader merges at most this many change sets on top of it.
FOLD_EVERY = 100

# What a row of the trend table is about.
TREND_KEY = ["keyword_id", "hour_start"]
HASHTAG_KEY = ["hour_start", "hashtag"]


def compact_stream(
    spark: SparkSession,
    log: str,
    table: str,
    *,
    checkpoint: str,
    topic: str = "tweets-info",
    schema=TWEET_INFO,
    available_now: bool = False,
    interval: str = DEFAULT_INTERVAL,
    max_files_per_trigger: int | None = None,
    fold_every: int = FOLD_EVERY,
) -> StreamingQuery:
    """Keep `table` equal to the latest valid record per key of `topic`, as the log streams in.

    A streaming aggregation (`max_by` over publish_time, message_id) holds the current
    record of every key in the query's checkpointed state store; in update mode each
    micro-batch emits just the keys it changed, and `foreachBatch` upserts them into the
    table as that batch's change set (`batch_id=<n>`, overwritten if the batch is
    replayed, so a restart neither loses nor reapplies messages). Every `fold_every`
    batches the whole current state is also written as a snapshot (`_snapshots/upto=<n>`),
    so readers merge a bounded number of change sets. Once two snapshots are newer, the
    change sets and snapshots that this run wrote earlier are removed; the last snapshot but
    one stays for readers that are still at it. A message that arrives late but is
    older than the stored one never replaces it. `current_state` reads the table as one
    row per key.
    """
    msgs = read_messages(
        spark, log, topic, schema=MESSAGE, stream=True, max_files_per_trigger=max_files_per_trigger
    )
    order = F.struct(*[F.col(c) for c in MESSAGE_ORDER])
    latest = (
        valid_records(msgs, topic, schema)
        .groupBy("key")
        .agg(F.max_by(F.struct("message_id", "publish_time", "_r"), order).alias("_l"))
        .select(
            "key",
            "_l.message_id",
            "_l.publish_time",
            *[F.col(f"_l._r.{f.name}").alias(f.name) for f in schema.fields],
        )
    )
    return _keep_current(
        spark, latest, table, ["key"], name="compact", checkpoint=checkpoint, available_now=available_now,
        interval=interval, fold_every=fold_every,
    )


def keyword_trends_stream(
    spark: SparkSession,
    feed: str,
    rules: DataFrame,
    table: str,
    *,
    checkpoint: str,
    format: str = "parquet",
    available_now: bool = False,
    interval: str = DEFAULT_INTERVAL,
    max_files_per_trigger: int | None = None,
    fold_every: int = FOLD_EVERY,
) -> StreamingQuery:
    """Keep `table` equal to the number of matching posts per keyword rule and UTC hour.

    A post counts in the hour of its creation, however late it arrives, and once however
    often it is delivered: the ids counted for each rule and hour stay in the query's
    checkpointed state (run a large feed with the RocksDB state store provider). Read the table
    with `current_state(spark, table, TREND_KEY)`: keyword_id, hour_start and posts.
    """
    statuses = read_statuses(spark, feed, format=format, stream=True, max_files_per_trigger=max_files_per_trigger)
    posts = statuses.select("id", "text", _hour("created_at").alias("hour_start"))
    matched = match_keywords(posts, rules.select("keyword_id", "keyword")).select(*TREND_KEY, "id")
    trends = matched.dropDuplicates([*TREND_KEY, "id"]).groupBy(*TREND_KEY).agg(F.count("*").alias("posts"))
    return _keep_current(
        spark, trends, table, TREND_KEY, name="trends", checkpoint=checkpoint, available_now=available_now,
        interval=interval, fold_every=fold_every,
    )


def hashtag_counts_stream(
    spark: SparkSession,
    feed: str,
    table: str,
    *,
    checkpoint: str,
    format: str = "parquet",
    available_now: bool = False,
    interval: str = DEFAULT_INTERVAL,
    max_files_per_trigger: int | None = None,
    fold_every: int = FOLD_EVERY,
) -> StreamingQuery:
    """Keep `table` equal to the number of posts per hashtag and UTC hour of creation.

    A hashtag is a piece of text between spaces, tabs and line ends that begins with '#' and
    goes on, compared exactly. A post counts once for each of its hashtags, however often it is
    delivered, and in the hour of its creation, however late. `top_hashtags` reads the board.
    """
    statuses = read_statuses(spark, feed, format=format, stream=True, max_files_per_trigger=max_files_per_trigger)
    tags = F.filter(F.split("text", r"[ \t\n\r]+"), lambda t: t.startswith("#") & (t != "#"))
    used = statuses.select("id", _hour("created_at").alias("hour_start"), F.explode(F.array_distinct(tags)).alias("hashtag"))
    counts = used.dropDuplicates([*HASHTAG_KEY, "id"]).groupBy(*HASHTAG_KEY).agg(F.count("*").alias("posts"))
    return _keep_current(
        spark, counts, table, HASHTAG_KEY, name="hashtags", checkpoint=checkpoint, available_now=available_now,
        interval=interval, fold_every=fold_every,
    )


def top_hashtags(spark: SparkSession, table: str, n: int = 10) -> DataFrame:
    """The board kept by `hashtag_counts_stream`: hour_start, rank (from 1), hashtag and posts of the
    `n` hashtags that most posts of each hour used, ties to the first in byte order."""
    order = Window.partitionBy("hour_start").orderBy(F.desc("posts"), "hashtag")
    ranked = current_state(spark, table, HASHTAG_KEY).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= n).select("hour_start", "rank", "hashtag", "posts")


def _hour(time: str) -> Column:
    """The start of a time's UTC hour, whatever the session's time zone."""
    seconds = F.unix_seconds(time)
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600)))


def _keep_current(
    spark: SparkSession,
    rows: DataFrame,
    table: str,
    key: list[str],
    *,
    name: str,
    checkpoint: str,
    available_now: bool,
    interval: str,
    fold_every: int,
) -> StreamingQuery:
    """Write the rows that each micro-batch changes, and now and then all current rows."""
    if fold_every < 1:
        raise ValueError("fold_every must be at least 1")
    root = table.rstrip("/")
    claim(spark, root, checkpoint)
    written: dict[str, int] = {}  # folders that this run made, by the last batch they hold

    def upsert(changed: DataFrame, batch_id: int) -> None:
        session, changes = changed.sparkSession, f"{root}/batch_id={batch_id}"
        if not paths.exists(session, changes):
            written[changes] = batch_id
        changed.write.mode("overwrite").parquet(changes)
        if batch_id % fold_every == fold_every - 1:
            older = _latest_snapshot(session, root, before=batch_id)
            target = f"{root}/{SNAPSHOTS}/upto={batch_id}"
            if not paths.exists(session, target):
                written[target] = batch_id
            # built from older snapshots alone, so a replayed batch never reads what it replaces
            _state_after(session, root, older, key).write.mode("overwrite").parquet(target)
            for folder, last in list(written.items()):
                if older is not None and (last < older or (last == older and SNAPSHOTS not in folder)):
                    paths.remove_folder(session, folder)
                    del written[folder]

    writer = (
        rows.writeStream.outputMode("update")
        .foreachBatch(upsert)
        .option("checkpointLocation", checkpoint)
        .queryName(f"{name}[{root}]")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


SNAPSHOTS = "_snapshots"


def _latest_snapshot(spark: SparkSession, root: str, before: int | None = None) -> int | None:
    done = [
        int(n.split("=", 1)[1])
        for n in paths.list_names(spark, f"{root}/{SNAPSHOTS}")
        if n.startswith("upto=") and paths.exists(spark, f"{root}/{SNAPSHOTS}/{n}/_SUCCESS")
    ]
    return max((n for n in done if before is None or n < before), default=None)


def current_state(spark: SparkSession, table: str, key: Sequence[str] = ("key",)) -> DataFrame:
    """One row per key of a table kept by `compact_stream` or `keyword_trends_stream`.

    Reads the newest complete snapshot, if any, and the change sets written after it
    (partition pruning skips the older ones), and keeps each key's most recent row.
    """
    root = table.rstrip("/")
    return _state_after(spark, root, _latest_snapshot(spark, root), key)


def _state_after(spark: SparkSession, root: str, upto: int | None, key: Sequence[str]) -> DataFrame:
    """The current rows from the snapshot up to a batch, if any, and all later change sets."""
    changes = spark.read.parquet(root)
    cols = [c for c in changes.columns if c != "batch_id"]
    if upto is not None:
        base = spark.read.parquet(f"{root}/{SNAPSHOTS}/upto={upto}").withColumn("batch_id", F.lit(upto))
        changes = base.unionByName(changes.where(F.col("batch_id") > F.lit(upto)))
    return (
        changes.groupBy(*key)
        .agg(F.max_by(F.struct(*cols), F.col("batch_id")).alias("_c"))
        .select(*[F.col(f"_c.{c}").alias(c) for c in cols])
    )


def drop_redeliveries_stream(
    spark: SparkSession,
    log: str,
    table: str,
    *,
    checkpoint: str,
    available_now: bool = False,
    interval: str = DEFAULT_INTERVAL,
    max_files_per_trigger: int | None = None,
    within: str | None = None,
) -> StreamingQuery:
    """Append each message id of the log to `table` once, as the log streams in.

    Seen ids live in the query's checkpointed state, so a copy arriving in a later
    micro-batch or after a restart is not emitted again. By default the state keeps every
    distinct id, which is exact; on a large log run it with the RocksDB state store
    provider. With `within` (say "7 days"), ids are kept only while their publish_time is
    within that delay of the newest one seen, which bounds the state, but a copy
    redelivered later than that is emitted again and a first delivery arriving later than
    that is dropped.
    """
    claim(spark, table, checkpoint)
    msgs = read_log(spark, log, schema=MESSAGE, stream=True, max_files_per_trigger=max_files_per_trigger)
    if within is None:
        unique = drop_redeliveries(msgs)
    else:
        unique = msgs.withWatermark("publish_time", within).dropDuplicatesWithinWatermark(["message_id"])
    writer = (
        unique
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .queryName(f"dedupe[{table.rstrip('/')}]")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start(table)
