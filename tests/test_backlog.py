"""Subscription backlog: stored messages of a topic minus those recorded as delivered."""

from __future__ import annotations

from pyspark.sql import functions as F

from feedstream.schemas import MESSAGE, SUBSCRIPTION
from feedstream.sinks.log import run_to_end
from feedstream.sources.log import read_log
from feedstream.streaming import recording_deliveries, subscribe, topic_backlog

DELIVERY = "subscription STRING, message_id BIGINT, delivered_at TIMESTAMP"


def test_backlog_follows_a_reader(spark, sf01, scratch):
    work = scratch("backlog")
    landing, given, out = f"{work}/landing", f"{work}/given", f"{work}/out"
    msgs = spark.read.parquet(f"{sf01}/messages.parquet")
    msgs.repartition(3, "message_id").write.parquet(landing)  # three landed files, one read per micro-batch
    subs = spark.createDataFrame(
        [("reader", "tweets-text", "exclusive", None), ("never", "tweets-info", None, None), ("bad", "tweets", "odd", 1)],
        SUBSCRIPTION,
    )
    spark.createDataFrame([], DELIVERY).write.parquet(given)

    def report():
        rows = topic_backlog(read_log(spark, landing), subs, spark.read.schema(DELIVERY).parquet(given))
        return {r.subscription: r for r in rows.collect()}

    before = report()
    assert before["reader"].delivered == 0 and before["reader"].backlog == before["reader"].stored > 0
    sub = subscribe(landing, "tweets-text", cursors=f"{work}/cursors")
    sink = recording_deliveries(given, "reader", lambda batch: batch.write.mode("append").parquet(out))
    q = sub.start(sub.messages(spark, max_files_per_trigger=1), sink, interval="1 hour")
    while q.lastProgress is None and q.isActive:
        q.awaitTermination(0.1)
    q.stop()
    first = spark.read.parquet(out).select("message_id").distinct().count()
    mid = report()["reader"]
    assert 0 < first == mid.delivered < mid.stored and mid.backlog == mid.stored - first
    run_to_end(sub.start(sub.messages(spark), sink, available_now=True))
    after = report()
    assert after["reader"].backlog == 0 and after["reader"].delivered == after["reader"].stored
    assert after["never"].delivered == 0 and after["never"].backlog == after["never"].stored
    assert after["bad"].accepted is False


def test_messages_without_an_id_are_never_delivered(spark):
    log = spark.createDataFrame([], MESSAGE).unionByName(
        spark.range(4).select(F.when(F.col("id") > 1, F.lit(7)).cast("long").alias("message_id"), F.lit("t").alias("topic")), allowMissingColumns=True
    )
    subs = spark.createDataFrame([("a", "t", None, None), ("b", "none", None, None)], SUBSCRIPTION)
    given = spark.createDataFrame([("a", 7, None), ("a", 7, None), ("a", None, None), ("a", 8, None), ("A", 7, None)], DELIVERY)
    rows = {r.subscription: (r.stored, r.delivered, r.backlog) for r in topic_backlog(log, subs, given).collect()}
    assert rows == {"a": (3, 1, 2), "b": (0, 0, 0)}
