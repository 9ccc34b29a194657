"""Bursts of matching posts on a stream whose posts arrive late."""

from __future__ import annotations

import datetime

from feedstream.operators.bursts import keyword_bursts
from feedstream.sinks.log import run_to_end

SCHEMA = "id long, text string, created_at timestamp"


def test_a_late_post_joins_two_bursts(spark, scratch):
    at = lambda minute: datetime.datetime(2026, 11, 1) + datetime.timedelta(minutes=minute)
    rules = spark.createDataFrame([(1, "a"), (2, "b")], "keyword_id long, keyword string")
    landing, out = scratch("landing"), scratch("bursts")
    arrivals = [
        [(1, "a", at(0)), (2, "a", at(50)), (3, "a b", at(200))],
        [(4, "a", at(25)), (2, "a", at(50)), (5, "c", at(60))],  # 4 closes the gap; 2 is delivered again
        [(6, "c", at(10_000)), (7, "a", at(10_000))],
    ]
    for rows in arrivals:
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        found = keyword_bursts(spark.readStream.schema(SCHEMA).parquet(landing), rules)
        run_to_end(found.writeStream.format("parquet").option("checkpointLocation", f"{out}-checkpoint").trigger(availableNow=True).start(out))
    closed = {(1, at(0), at(50), 3), (1, at(200), at(200), 1), (2, at(200), at(200), 1)}
    assert {tuple(r) for r in spark.read.parquet(out).collect()} == closed
    whole = keyword_bursts(spark.read.schema(SCHEMA).parquet(landing), rules)
    assert {tuple(r) for r in whole.collect()} == closed | {(1, at(10_000), at(10_000), 1)}


def test_a_table_sends_windows_not_posts_to_a_rules_task(spark):
    """Many posts within few minutes, then one exactly a pause later and one just under it."""
    start = datetime.datetime(2026, 11, 1, 0, 20)
    at = lambda seconds: start + datetime.timedelta(seconds=seconds)
    rows = [(i, "a", at(i)) for i in range(1200)] + [(1200, "a", at(1199 + 1800)), (1201, "a", at(1199 + 3599))]
    rules = spark.createDataFrame([(1, "a")], "keyword_id long, keyword string")
    found = keyword_bursts(spark.createDataFrame(rows, SCHEMA), rules)
    assert {tuple(r) for r in found.collect()} == {(1, at(0), at(1199), 1200), (1, at(2999), at(4798), 2)}
    assert "session_window" not in found._jdf.queryExecution().optimizedPlan().toString()
