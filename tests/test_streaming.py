"""Streaming behaviour: batch boundaries, restarts, replays, one writer per log, subscription modes."""

from __future__ import annotations

import threading
from collections import Counter

import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from feedstream import paths
from feedstream.operators import latest
from feedstream.plans import jobs
from feedstream.schemas import MESSAGE
from feedstream.sinks.lines import read_lines
from feedstream.sinks.log import default_checkpoint, run_to_end
from feedstream.sources.log import read_envelopes, read_log
from feedstream.streaming import state
from feedstream.streaming.subscription import subscribe


def land(df, folder, files):
    df.repartition(files).write.mode("append").parquet(folder)


@pytest.fixture(scope="module")
def statuses(spark, sf01):
    return spark.read.parquet(f"{sf01}/statuses.parquet")


@pytest.fixture(scope="module")
def messages(spark, sf01):
    return spark.read.parquet(f"{sf01}/messages.parquet")


def batch_records(spark, sf01, scratch):
    log = scratch("batch-log")
    run_to_end(jobs.publish_tweet_records(spark, f"{sf01}/statuses.parquet", log, keyword="stream", available_now=True))
    return spark_rows(read_envelopes(spark, log))


def test_micro_batches_do_not_change_rows(spark, sf01, statuses, scratch):
    landing, log = scratch("landing"), scratch("log")
    land(statuses, landing, 5)
    q = run_to_end(
        jobs.publish_tweet_records(
            spark, landing, log, keyword="stream", available_now=True, max_files_per_trigger=1
        )
    )
    assert len([p for p in q.recentProgress if p["numInputRows"] > 0]) >= 5
    assert spark_rows(read_envelopes(spark, log)) == batch_records(spark, sf01, scratch)


def test_topics_never_diverge_after_a_commit(spark, statuses, scratch):
    landing, log = scratch("landing"), scratch("log")
    land(statuses, landing, 4)
    q = jobs.publish_tweet_records(spark, landing, log, keyword="stream", available_now=True, max_files_per_trigger=1)
    seen = []
    while q.isActive:
        q.awaitTermination(0.2)
        env = read_envelopes(spark, log)
        keys = env.groupBy("topic").agg(F.sort_array(F.collect_list("key")).alias("k")).collect()
        seen.append({r.topic: r.k for r in keys})
    run_to_end(q)
    for snapshot in seen:
        assert snapshot.get("tweets", []) == snapshot.get("tweets-info", [])


def test_restart_replay_and_idle_run(spark, sf01, statuses, scratch):
    landing, log = scratch("landing"), scratch("log")
    cut = F.lit("2026-11-16T00:00:00Z").cast("timestamp")
    early, late = statuses.where(F.col("received_at") < cut), statuses.where(F.col("received_at") >= cut)

    def run():
        return run_to_end(
            jobs.publish_tweet_records(spark, landing, log, keyword="stream", available_now=True, max_files_per_trigger=1)
        )

    land(early, landing, 2)
    run()
    first = read_envelopes(spark, log).count()
    # a stop after the last batch was written but before its commit was recorded
    commits = f"{default_checkpoint(log)}/commits"
    last = max((n for n in paths.list_names(spark, commits) if n.isdigit()), key=int)
    jvm = spark.sparkContext._jvm
    for name in (last, f".{last}.crc"):
        p = jvm.org.apache.hadoop.fs.Path(f"{commits}/{name}")
        p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, False)
    run()
    assert read_envelopes(spark, log).count() == first  # the replayed batch added nothing
    land(late, landing, 2)
    run()
    run()  # no new input
    assert spark_rows(read_envelopes(spark, log)) == batch_records(spark, sf01, scratch)


def test_second_writer_is_refused(spark, sf01, scratch):
    log = scratch("log")
    src = f"{sf01}/statuses.parquet"
    q = jobs.publish_tweet_text(spark, src, log, keyword="stream", topic="tweets", interval="30 seconds")
    try:
        with pytest.raises(RuntimeError, match="active publisher"):
            jobs.publish_tweet_text(spark, src, log, keyword="stream", topic="tweets", available_now=True)
    finally:
        q.stop()
    with pytest.raises(ValueError, match="written by the query"):
        jobs.publish_tweet_text(
            spark, src, log, keyword="stream", topic="tweets", available_now=True, checkpoint=scratch("other")
        )
    with pytest.raises(ValueError, match="topic"):
        jobs.publish_tweet_text(spark, src, scratch("log"), keyword="stream", topic="", available_now=True)


def test_exclusive_second_reader_fails_first_keeps_running(spark, sf01, scratch):
    work = scratch("excl")
    sub = subscribe(f"{sf01}/messages.parquet", "tweets", cursors=f"{work}/c", mode="exclusive")
    first = sub.start(sub.messages(spark), lambda w: w.format("parquet").start(f"{work}/out"), interval="30 seconds")
    try:
        with pytest.raises(RuntimeError, match="active reader"):
            sub.start(sub.messages(spark), lambda w: w.format("parquet").start(f"{work}/out2"), available_now=True)
        assert first.isActive
        first.processAllAvailable()
    finally:
        first.stop()
    # a restart of the same subscription delivers nothing twice
    run_to_end(sub.start(sub.messages(spark), lambda w: w.format("parquet").start(f"{work}/out"), available_now=True))
    got = spark.read.schema(MESSAGE).parquet(f"{work}/out")
    assert spark_rows(got) == spark_rows(spark.read.parquet(f"{sf01}/messages.parquet").where("topic = 'tweets'"))


def test_failover_reader_waits_then_resumes(spark, messages, scratch):
    work = scratch("failover")
    landing = f"{work}/landing"
    cut = F.lit("2026-11-16T00:00:00Z").cast("timestamp")
    early, late = messages.where(F.col("publish_time") < cut), messages.where(F.col("publish_time") >= cut)
    land(early, landing, 3)
    sub = subscribe(landing, "tweets-info", cursors=f"{work}/c", mode="FAILOVER")
    assert sub.mode == "failover"

    def start(available_now):
        return sub.start(
            sub.messages(spark, max_files_per_trigger=1),
            lambda w: w.format("parquet").start(f"{work}/out"),
            available_now=available_now,
            interval="1 second",
        )

    active = start(True)
    box = {}
    waiter = threading.Thread(target=lambda: box.setdefault("q", start(False)))
    waiter.start()
    while active.isActive and active.lastProgress is None:
        active.awaitTermination(0.1)
    land(late, landing, 2)
    assert "q" not in box or not box["q"].isActive or not active.isActive
    run_to_end(active)
    waiter.join()
    try:
        box["q"].processAllAvailable()
    finally:
        box["q"].stop()
    got = spark_rows(spark.read.schema(MESSAGE).parquet(f"{work}/out"))
    assert got == spark_rows(messages.where("topic = 'tweets-info'"))


@pytest.mark.parametrize("mode", ["other", " shared ", "", 7])
def test_rejected_modes_write_nothing(spark, sf01, scratch, mode):
    out = scratch("never")
    with pytest.raises(ValueError):
        jobs.archive_topic_stream(spark, f"{sf01}/messages.parquet", "tweets-text", out, cursors=scratch("c"), mode=mode)
    assert not paths.exists(spark, out)


def test_shared_rejects_zero_workers(sf01, scratch):
    with pytest.raises(ValueError, match="worker"):
        subscribe(f"{sf01}/messages.parquet", "tweets", cursors=scratch("c"), mode="Shared", workers=0)


def test_compaction_stream_equals_batch_and_ignores_older_late_messages(spark, messages, scratch):
    landing, table, ckpt = scratch("landing"), scratch("table"), scratch("ckpt")
    cut = F.lit("2026-11-16T00:00:00Z").cast("timestamp")
    land(messages.where(F.col("publish_time") >= cut), landing, 3)  # the newer half lands first
    run_to_end(state.compact_stream(spark, landing, table, checkpoint=ckpt, available_now=True, max_files_per_trigger=1))
    land(messages.where(F.col("publish_time") < cut), landing, 3)
    run_to_end(state.compact_stream(spark, landing, table, checkpoint=ckpt, available_now=True, max_files_per_trigger=1))
    assert spark_rows(state.current_state(spark, table)) == spark_rows(latest.compact(messages))


def test_redelivery_stream_emits_each_id_once(spark, messages, scratch):
    landing, table, ckpt = scratch("landing"), scratch("table"), scratch("ckpt")
    land(messages, landing, 4)
    run_to_end(state.drop_redeliveries_stream(spark, landing, table, checkpoint=ckpt, available_now=True, max_files_per_trigger=1))
    early = messages.where(F.col("publish_time") < F.lit("2026-11-16T00:00:00Z").cast("timestamp"))
    land(early, landing, 1)  # the first half of the ids delivered again, later
    run_to_end(state.drop_redeliveries_stream(spark, landing, table, checkpoint=ckpt, available_now=True))
    got = spark.read.schema(MESSAGE).parquet(table)
    assert got.count() == got.select("message_id").distinct().count() == messages.select("message_id").distinct().count()


def test_archiver_restart_appends_only_unread(spark, messages, scratch):
    work = scratch("arch")
    landing = f"{work}/landing"
    cut = F.lit("2026-11-16T00:00:00Z").cast("timestamp")
    early, late = messages.where(F.col("publish_time") < cut), messages.where(F.col("publish_time") >= cut)
    land(early, landing, 2)
    args = dict(cursors=f"{work}/c", available_now=True)
    run_to_end(jobs.archive_topic_stream(spark, landing, "tweets-text", f"{work}/out", mode="exclusive", **args))
    n1 = read_lines(spark, f"{work}/out").count()
    run_to_end(jobs.archive_topic_stream(spark, landing, "tweets-text", f"{work}/out", **args))
    assert read_lines(spark, f"{work}/out").count() == n1
    land(late, landing, 2)
    run_to_end(jobs.archive_topic_stream(spark, landing, "tweets-text", f"{work}/out", mode="failover", **args))
    expected = Counter()
    for r in messages.where("topic = 'tweets-text'").select(F.make_valid_utf8(F.col("value").cast("string")).alias("v")).collect():
        expected.update((line,) for line in (r.v or "").split("\n"))
    assert spark_rows(read_lines(spark, f"{work}/out")) == expected
    assert read_log(spark, landing).count() == messages.count()


def test_append_lines_per_committed_batch(spark, statuses, scratch):
    from feedstream.sinks.lines import append_lines
    from feedstream.sources.feed import read_statuses

    landing, out = scratch("landing"), scratch("lines")
    land(statuses, landing, 3)
    stream = read_statuses(spark, landing, stream=True, max_files_per_trigger=1)
    run_to_end(append_lines(stream, out, checkpoint=scratch("ckpt"), value="text", available_now=True))
    expected = Counter()
    for r in statuses.select("text").collect():
        expected.update((line,) for line in (r.text or "").split("\n"))
    assert spark_rows(read_lines(spark, out)) == expected


def test_published_messages_carry_their_batch_time(spark, sf01, scratch):
    log = scratch("log")
    run_to_end(jobs.publish_tweet_text(spark, f"{sf01}/statuses.parquet", log, keyword="stream", topic="t", available_now=True))
    times = read_log(spark, log).select("publish_time").distinct().collect()
    assert len(times) == 1 and times[0].publish_time is not None


def test_logs_are_stored_compactly(spark, scratch):
    import pyarrow.parquet as pq

    landing, log = scratch("landing"), scratch("log")
    spark.range(5).select("id", F.lit("some a text").alias("text")).write.parquet(landing)
    rules = spark.createDataFrame([("a", "one"), ("text", "two")], "keyword string, topic string")
    run_to_end(jobs.route_tweet_records(spark, landing, rules, log, available_now=True))
    files = [f.removeprefix("file:") for f in read_envelopes(spark, log).inputFiles()]
    assert {pq.ParquetFile(f.replace("///", "/")).metadata.row_group(0).column(0).compression for f in files} == {"ZSTD"}


def test_redelivery_stream_within_a_delay(spark, messages, scratch):
    landing, table, ckpt = scratch("landing"), scratch("table"), scratch("ckpt")
    land(messages, landing, 3)
    run_to_end(
        state.drop_redeliveries_stream(
            spark, landing, table, checkpoint=ckpt, available_now=True, max_files_per_trigger=1, within="60 days"
        )
    )
    got = spark.read.schema(MESSAGE).parquet(table)
    assert got.count() == got.select("message_id").distinct().count() == messages.select("message_id").distinct().count()


def test_shared_reader_of_a_published_log_uses_every_worker(spark, sf01, scratch):
    log, work = scratch("log"), scratch("shared")
    run_to_end(jobs.publish_tweet_text(spark, f"{sf01}/statuses.parquet", log, keyword="stream", topic="t", available_now=True))
    run_to_end(
        jobs.archive_topic_stream(
            spark, log, "t", f"{work}/lines", cursors=f"{work}/c", mode="shared", workers=3, available_now=True
        )
    )
    got = jobs.read_worker_lines(spark, f"{work}/lines")
    assert {r.worker for r in got.select("worker").distinct().collect()} == {0, 1, 2}
    assert got.count() == read_envelopes(spark, log).count()


def test_compaction_snapshots_bound_the_read(spark, messages, scratch):
    landing, table, ckpt = scratch("landing"), scratch("table"), scratch("ckpt")
    land(messages, landing, 5)
    run_to_end(
        state.compact_stream(
            spark, landing, table, checkpoint=ckpt, available_now=True, max_files_per_trigger=1, fold_every=2
        )
    )
    assert state._latest_snapshot(spark, table) == 3  # after batches 0-1 and 2-3
    plan = state.current_state(spark, table)._jdf.queryExecution().executedPlan().toString()
    assert "Union" in plan and "> 3)" in plan  # the snapshot plus only the change sets after it
    assert spark_rows(state.current_state(spark, table)) == spark_rows(latest.compact(messages))


def test_status_stream_restart_reads_only_new_files(spark, statuses, scratch):
    from feedstream.sources.feed import read_statuses

    landing, out, ckpt = scratch("landing"), scratch("out"), scratch("ckpt")
    cut = F.lit("2026-11-16T00:00:00Z").cast("timestamp")
    early = statuses.where(F.col("received_at") < cut)
    late = statuses.where(F.col("received_at") >= cut)

    def run():
        stream = read_statuses(spark, landing, stream=True, with_received_at=True)
        writer = stream.writeStream.format("parquet").option("checkpointLocation", ckpt).trigger(availableNow=True)
        return run_to_end(writer.start(out))

    land(early, landing, 2)
    first = run()
    assert sum(p["numInputRows"] for p in first.recentProgress) == early.count()
    land(late, landing, 2)
    second = run()
    assert sum(p["numInputRows"] for p in second.recentProgress) == late.count()
    assert spark_rows(spark.read.parquet(out)) == spark_rows(statuses)


def test_topic_values_stream_equals_batch(spark, sf01, scratch):
    from feedstream.sources.log import read_values

    out = scratch("values")
    stream = read_values(spark, f"{sf01}/messages.parquet", "tweets-text", stream=True)
    run_to_end(stream.writeStream.format("parquet").option("checkpointLocation", scratch("c")).trigger(availableNow=True).start(out))
    batch = read_values(spark, f"{sf01}/messages.parquet", "tweets-text")
    assert spark_rows(spark.read.parquet(out)) == spark_rows(batch)
