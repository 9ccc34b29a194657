"""Folders with one owner, old files, failed readers and replayed batches."""

from __future__ import annotations

import os
import threading
import time

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from compare import spark_rows
from feedstream import paths
from feedstream.functions.records import decode_records
from feedstream.plans import jobs
from feedstream.schemas import MESSAGE, TWEET
from feedstream.sinks.log import run_to_end
from feedstream.sources.log import read_envelopes
from feedstream.streaming import state
from feedstream.streaming.subscription import subscribe


def _published(spark, landing, log, **options):
    run_to_end(jobs.publish_tweet_text(spark, landing, log, keyword="stream", topic="t", available_now=True, **options))
    return read_envelopes(spark, log)


def test_files_with_old_dates_are_published_once(spark, sf01, scratch):
    work = scratch("old")
    landing = f"{work}/landing"
    statuses = spark.read.parquet(f"{sf01}/statuses.parquet")
    statuses.where("pmod(xxhash64(id), 2) = 0").coalesce(1).write.parquet(landing)
    first = _published(spark, landing, f"{work}/log").count()
    before = set(paths.list_names(spark, landing))
    statuses.where("pmod(xxhash64(id), 2) = 1").coalesce(1).write.mode("append").parquet(landing)
    folder = landing.removeprefix("file:")
    for name in set(paths.list_names(spark, landing)) - before:
        os.utime(f"{folder}/{name}", (time.time() - 30 * 86400,) * 2)
    both = _published(spark, landing, f"{work}/log").count()
    assert first < both == statuses.where("contains(text, 'stream')").count()


def test_json_files_publish_what_parquet_files_do(spark, sf01, scratch):
    work = scratch("json")
    statuses = spark.read.parquet(f"{sf01}/statuses.parquet")
    statuses.write.json(f"{work}/json")
    from_json = _published(spark, f"{work}/json", f"{work}/a", format="json", max_files_per_trigger=1)
    assert spark_rows(from_json) == spark_rows(_published(spark, f"{sf01}/statuses.parquet", f"{work}/b"))


def test_a_second_topic_cannot_share_an_archive(spark, sf01, scratch):
    work = scratch("owner")
    start = lambda topic: jobs.archive_topic_stream(
        spark, f"{sf01}/messages.parquet", topic, f"{work}/lines", cursors=f"{work}/cursors", available_now=True
    )
    run_to_end(start("tweets-text"))
    with pytest.raises(ValueError, match="is written by"):
        start("tweets")
    assert not paths.exists(spark, f"{work}/cursors/tweets-subscription")


def test_standbys_take_turns_after_a_reader_fails(spark, sf01, scratch):
    work = scratch("failover")
    sub = subscribe(f"{sf01}/messages.parquet", "tweets-text", cursors=f"{work}/cursors", mode="failover")
    release = threading.Event()

    def broken(batch, batch_id):
        release.wait(60)
        raise RuntimeError("this reader fails")

    first = sub.start(sub.messages(spark), lambda w: w.foreachBatch(broken).start(), available_now=True)
    started = []
    read = lambda: started.append(run_to_end(sub.start(sub.messages(spark), lambda w: w.format("parquet").start(f"{work}/out"), available_now=True)))
    standbys = [threading.Thread(target=read) for _ in range(2)]
    for t in standbys:
        t.start()
    time.sleep(1)
    assert first.isActive and not started
    release.set()
    for t in standbys:
        t.join(120)
    with pytest.raises(StreamingQueryException):
        first.awaitTermination()
    assert len(started) == 2
    expected = spark.read.parquet(f"{sf01}/messages.parquet").where("topic = 'tweets-text'").count()
    assert spark.read.schema(MESSAGE).parquet(f"{work}/out").count() == expected


def test_a_replayed_snapshot_batch_and_bounded_folders(spark, sf01, scratch):
    work = scratch("compact")
    log = f"{work}/log"
    messages = spark.read.schema(MESSAGE).parquet(f"{sf01}/messages.parquet").where("topic = 'tweets-info'")
    messages.repartition(8).write.parquet(log)
    run = lambda: run_to_end(state.compact_stream(
        spark, log, f"{work}/table", checkpoint=f"{work}/checkpoint", available_now=True, max_files_per_trigger=1, fold_every=2
    ))
    run()
    expected = spark_rows(state.current_state(spark, f"{work}/table"))
    assert len([n for n in paths.list_names(spark, f"{work}/table") if n.startswith("batch_id=")]) <= 4
    last = max((n for n in paths.list_names(spark, f"{work}/checkpoint/commits") if n.isdigit()), key=int)
    for name in (last, f".{last}.crc"):  # as after a stop before the commit
        os.remove(f"{work}/checkpoint/commits/{name}".removeprefix("file:"))
    run()
    assert spark_rows(state.current_state(spark, f"{work}/table")) == expected
    with pytest.raises(ValueError, match="is written by"):
        state.compact_stream(spark, log, f"{work}/table", checkpoint=f"{work}/other", available_now=True)


def test_large_and_deep_payloads_are_valid(spark):
    fields = '"Id":1,"text":"%s","userScreenName":"a","tweetDate":null'
    payloads = [
        "{" + fields % ("x" * 21_000_000) + "}",
        "{" + fields % "x" + ',"more":' + "1" * 1500 + "}",
        "{" + fields % "x" + ',"more":' + "[" * 1100 + "]" * 1100 + "}",
        "{'Id':1}",
    ]
    rows = spark.createDataFrame(list(enumerate(payloads)), "message_id bigint, value string").withColumn("value", F.col("value").cast("binary"))
    decoded = decode_records(rows, TWEET, mode="PERMISSIVE", keep=["message_id"]).select("message_id", "valid").collect()
    assert dict(map(tuple, decoded)) == {0: True, 1: True, 2: True, 3: False}
