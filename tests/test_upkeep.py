"""Repairing a log, archiving backlogs and keeping keyword trends, also over several runs."""

from __future__ import annotations

import datetime
import json

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import models
from compare import spark_rows
from feedstream.plans import runs, upkeep
from feedstream.schemas import SUBSCRIPTION
from feedstream.sinks.lines import read_lines
from feedstream.sinks.log import run_to_end
from feedstream.sources.log import read_log
from feedstream.streaming import state

FIELDS = {"tweets": models.TWEET_FIELDS, "tweets-info": models.INFO_FIELDS}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def messages(tables):
    """The log's messages, one for each id."""
    return {m["message_id"]: m for m in pq.read_table(f"{tables}/messages.parquet").to_pylist()}


def test_repaired_log(spark, tables, messages, scratch):
    good, bad = {}, set()
    for i, m in messages.items():
        ok, record = models.decode_record(m["value"], FIELDS[m["topic"]]) if m["topic"] in FIELDS else (True, None)
        if not ok or (record and record["Id"] is None):
            bad.add(i)
            continue
        if record and record.get("tweetDate"):
            utc = record["tweetDate"].astimezone(datetime.timezone.utc)
            record["tweetDate"] = f"{utc:%Y-%m-%dT%H:%M:%S}.{utc.microsecond // 1000:03}Z"
        good[i] = (m["topic"], str(record["Id"]) if record else m["key"], list(record.items()) if record else m["value"])
    log, quarantine = upkeep.repair_log(spark, f"{tables}/messages.parquet", scratch("repaired"))
    rows = read_log(spark, log).collect()
    value = lambda r: list(json.loads(r.value).items()) if r.topic in FIELDS else r.value and bytes(r.value)
    assert {r.message_id: (r.topic, r.key, value(r)) for r in rows} == good and len(rows) == len(good)
    assert all(dict(r.properties or {}) == dict(messages[r.message_id]["properties"] or {}) for r in rows)
    aside = read_log(spark, quarantine).collect()
    assert bad and sorted(r.message_id for r in aside) == sorted(bad)
    assert all((r.key, r.value and bytes(r.value)) == (messages[r.message_id]["key"], messages[r.message_id]["value"]) for r in aside)

    again, nothing = upkeep.repair_log(spark, log, scratch("repaired-again"))
    assert spark_rows(read_log(spark, again)) == spark_rows(read_log(spark, log))
    with pytest.raises(ValueError, match="exists already"):
        upkeep.repair_log(spark, log, again)


def test_archived_backlogs(spark, tables, messages, scratch):
    subs = pq.read_table(f"{tables}/subscriptions.parquet").to_pylist()
    given = {(d["subscription"], d["message_id"]) for d in pq.read_table(f"{tables}/deliveries.parquet").to_pylist()}
    expected = {
        (s["subscription"], i): models.decode_text(m["value"]) or ""
        for s in subs
        if s["mode"] is None or s["mode"].lower() in ("exclusive", "failover", "shared")
        for i, m in messages.items()
        if m["topic"] == s["topic"] and (s["subscription"], i) not in given
    }
    archive = scratch("backlogs")
    tables_of = lambda: (spark.read.schema(SUBSCRIPTION).parquet(f"{tables}/subscriptions.parquet"), spark.read.schema(upkeep.DELIVERY).parquet(f"{tables}/deliveries.parquet"))
    run = upkeep.archive_backlogs(spark, f"{tables}/messages.parquet", *tables_of(), archive)
    rows = upkeep.archived(spark, run).collect()
    assert expected and len(rows) == len(expected)
    assert {(r.subscription, r.message_id): r.value for r in rows} == expected
    name = next(iter(expected))[0]
    lines = "\n".join(sorted(r.value for r in read_lines(spark, f"{run}/lines/subscription={name}").collect()))
    own = [line for (s, _), text in expected.items() if s == name for line in text.split("\n")]
    assert lines == "\n".join(sorted(own))
    second = upkeep.archive_backlogs(spark, f"{tables}/messages.parquet", *tables_of(), archive)
    assert upkeep.archived(spark, second).isEmpty()
    assert upkeep.delivered(spark, archive).count() == len(expected)


def test_trends_over_restarts(spark, tables, scratch):
    """Landed in parts with copies of earlier posts, the feed gives the trends of one run."""
    feed, work = scratch("feed"), scratch("trends")
    statuses = spark.read.parquet(f"{tables}/statuses.parquet")
    rules = spark.read.parquet(f"{tables}/keywords.parquet")
    for part in range(3):
        statuses.where(F.abs(F.hash("id")) % 3 <= part).coalesce(1).write.mode("append").parquet(feed)
        run_to_end(
            state.keyword_trends_stream(
                spark, feed, rules, f"{work}/table", checkpoint=f"{work}/checkpoint", available_now=True, fold_every=2
            )
        )
    found = state.current_state(spark, f"{work}/table", state.TREND_KEY)
    assert spark_rows(found) == spark_rows(runs.keyword_trends(spark, tables))
