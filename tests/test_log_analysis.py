"""Counts at delivery, record pairs, rule audiences and log comparison against Python models."""

from __future__ import annotations

import datetime
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import models
from compare import assert_same_rows, spark_rows
from feedstream.operators import audience
from feedstream.operators.compare import compare_logs
from feedstream.plans import runs
from feedstream.schemas import MESSAGE
from feedstream.sinks.log import run_to_end
from feedstream.sources.log import read_log
from feedstream.streaming import pairs

FIELDS = {"tweets": models.TWEET_FIELDS, "tweets-info": models.INFO_FIELDS}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def records(tables):
    """(topic, message, record) of each valid record, one for each message id."""
    unique = {m["message_id"]: m for m in pq.read_table(f"{tables}/messages.parquet").to_pylist()}
    found = []
    for m in unique.values():
        if m["topic"] in FIELDS:
            valid, record = models.decode_record(m["value"], FIELDS[m["topic"]])
            if valid:
                found.append((m["topic"], m, record))
    return found


def test_counts_at_delivery(spark, tables, records):
    posts = {m["message_id"]: m["key"] for m in pq.read_table(f"{tables}/messages.parquet").to_pylist() if m["topic"] == "tweets"}
    counts = defaultdict(list)
    for topic, m, record in records:
        if topic == "tweets-info" and m["key"] is not None:
            counts[m["key"]].append((m["publish_time"], m["message_id"], record["favCount"], record["retweetCount"]))
    expected = Counter()
    for d in pq.read_table(f"{tables}/deliveries.parquet").to_pylist():
        if d["message_id"] in posts:
            key = posts[d["message_id"]]
            last = max((c for c in counts.get(key, ()) if c[0] <= d["delivered_at"]), key=lambda c: c[:2], default=(None,) * 4)
            expected[(d["message_id"], d["subscription"], (d["delivered_at"] - models.EPOCH) // models.MICROSECOND, key, *last[1:])] += 1
    assert_same_rows(spark_rows(runs.counts_at_delivery(spark, tables)), expected)


def paired(records):
    """Every pair of partners, and the records without any, as the rows of the pairs table."""
    infos, used, expected = defaultdict(list), set(), Counter()
    for topic, m, record in records:
        if topic == "tweets-info":
            infos[m["key"]].append((m, record))
    micros = lambda t: t and (t - models.EPOCH) // models.MICROSECOND
    post = lambda m, r: (m["message_id"], r["text"], r["userScreenName"], micros(r["tweetDate"]))
    info = lambda m, r: (m["message_id"], r["favCount"], r["retweetCount"], r["tweetLang"], r["country"])
    for topic, m, record in records:
        if topic == "tweets":
            near = [i for i in infos[m["key"]] if m["key"] is not None and abs(i[0]["publish_time"] - m["publish_time"]) <= datetime.timedelta(seconds=20)]
            used |= {i[0]["message_id"] for i in near}
            expected.update([(m["key"], *post(m, record), *info(*i)) for i in near] or [(m["key"], *post(m, record), *[None] * 5)])
    for topic, m, record in records:
        if topic == "tweets-info" and m["message_id"] not in used:
            expected[(m["key"], *[None] * 4, *info(m, record))] += 1
    return expected


def test_record_pairs(spark, tables, records):
    assert_same_rows(spark_rows(runs.rejoin_topics_stream(spark, tables)), paired(records))


def test_record_pairs_in_any_order_and_after_restarts(spark, tables, records, scratch):
    landed, work = scratch("landed"), scratch("pairs")
    messages = spark.read.schema(MESSAGE).parquet(f"{tables}/messages.parquet")
    run = lambda: run_to_end(
        pairs.pair_records_stream(
            spark, landed, f"{work}/table", checkpoint=f"{work}/checkpoint", lateness="60 days", available_now=True, max_files_per_trigger=2
        )
    )
    for part in (2, 0, 1):  # messages arrive shuffled, in six files and three runs
        messages.where(F.pmod(F.hash("message_id"), F.lit(3)) == part).repartition(2).write.mode("append").parquet(landed)
        run()
    pairs.end_of_log(spark, f"{work}/table")
    run()
    assert_same_rows(spark_rows(pairs.read_pairs(spark, f"{work}/table")), paired(records))


def test_records_of_one_post_meet_in_many_tasks(spark, scratch):
    log, work = scratch("log"), scratch("pairs")
    rows, expected = [], set()
    for i in range(50):  # each post is republished just before a period ends, its counts just after
        apart = 10 if i % 2 else 21
        end = 1_793_491_200 + 400 * i
        rows += [(i, "tweets", end - 5), (100 + i, "tweets-info", end - 5 + apart)]
        expected |= {(i, 100 + i)} if i % 2 else {(i, None), (None, 100 + i)}
    messages = spark.createDataFrame(rows, "message_id BIGINT, topic STRING, seconds BIGINT")
    messages = messages.select("message_id", "topic", F.lit("1").alias("key"), F.encode(F.lit("{}"), "utf-8").alias("value"), F.timestamp_seconds("seconds").alias("publish_time"))
    messages.write.mode("append").parquet(log)
    run = lambda: run_to_end(pairs.pair_records_stream(spark, log, f"{work}/table", checkpoint=f"{work}/checkpoint", available_now=True))
    run()
    pairs.end_of_log(spark, f"{work}/table")
    run()
    found = [tuple(r) for r in pairs.read_pairs(spark, f"{work}/table").select("tweet_message_id", "info_message_id").collect()]
    assert len(found) == len(expected) and set(found) == expected
    matched = spark.read.parquet(f"{work}/table").where("tweet_message_id is not null and info_message_id is not null")
    assert matched.select(F.input_file_name()).distinct().count() > 1


def test_rule_audience(spark, tables, scratch):
    names, first = defaultdict(set), datetime.date(1970, 1, 1)
    rules = pq.read_table(f"{tables}/keywords.parquet").to_pylist()
    for s in pq.read_table(f"{tables}/statuses.parquet").to_pylist():
        name = s["user"] and s["user"]["screen_name"]
        for rule in rules if name is not None else ():
            if models.keyword_matches(s["text"], rule["keyword"]):
                names[rule["keyword_id"], (s["created_at"].date() - first).days].add(name)
    found = {(r.keyword_id, (r.day - first).days): r.audience for r in runs.rule_audience(spark, tables).collect()}
    assert found.keys() == names.keys()
    for (rule, day), estimate in found.items():
        exact = len(set().union(*(names.get((rule, d), ()) for d in range(day - 6, day + 1))))
        assert abs(estimate - exact) <= 0.03 * exact


def test_audience_of_a_span_reads_only_sketches(spark, scratch):
    day = lambda d: datetime.datetime(2026, 11, d, 23, 30, tzinfo=datetime.timezone.utc)
    rows = [("a b", (name,), day(d)) for d, name in ((1, "x"), (1, ""), (2, "x"), (3, "y"), (9, "z"), (3, None))]
    statuses = spark.createDataFrame([*rows, ("a", None, day(2)), (None, ("x",), day(2))], "text string, user struct<screen_name: string>, created_at timestamp")
    rules = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "keyword_id long, keyword string")
    audience.write_daily_authors(statuses, rules, table := scratch("authors"))
    daily = audience.read_daily_authors(spark, table)
    span = audience.audience_between(daily, datetime.date(2026, 11, 1), datetime.date(2026, 11, 3))
    assert {tuple(r) for r in span.collect()} == {(1, 3.0), (2, 3.0)}


def test_compared_logs(spark, tables):
    log = read_log(spark, f"{tables}/messages.parquet")
    changed = {
        "value": F.when(F.col("message_id") % 89 == 0, F.lit(b"")).otherwise(F.col("value")),
        "properties": F.when(F.col("message_id") % 83 == 0, F.create_map().cast("map<string,string>")).otherwise(F.col("properties")),
        "key": F.when(F.col("message_id") % 79 == 0, F.lit(None)).otherwise(F.col("key")),
    }
    original, copy = log.where("message_id % 101 <> 0"), log.where("message_id % 97 <> 0").withColumns(changed)
    plain = lambda df: {r.message_id: (r.topic, r.key, r.value and bytes(r.value) or (r.value is None), r.properties, r.publish_time) for r in df.collect()}
    old, new = plain(original), plain(copy)
    expected = Counter()
    for i in old.keys() | new.keys():
        if old.get(i) != new.get(i):
            expected[(i, (old.get(i) or new[i])[0], "missing" if i not in new else "added" if i not in old else "changed")] += 1
    assert len({k[2] for k in expected}) == 3
    assert_same_rows(spark_rows(compare_logs(original, copy)), expected)
    swapped = {"missing": "added", "added": "missing", "changed": "changed"}
    assert_same_rows(spark_rows(compare_logs(copy, original)), Counter({(i, t, swapped[d]): n for (i, t, d), n in expected.items()}))
    assert compare_logs(log, log.union(log.limit(100)).repartition(3)).count() == 0
    assert compare_logs(log.where("false"), log.where("false")).count() == 0


def test_compared_properties_ignore_order_but_not_nulls(spark):
    at = datetime.datetime(2026, 11, 1)
    said = [({"a": "1", "b": "2"}, {"b": "2", "a": "1"}), ({"a": None}, {"a": ""}), (None, {}), ({"a": "1 2"}, {"a 1": "2"}), (None, None)]
    log = lambda side: spark.createDataFrame([(i, "t", None, None, p[side], at) for i, p in enumerate(said)], MESSAGE_DDL)
    assert {r.message_id for r in compare_logs(log(0), log(1)).collect()} == {1, 2, 3}


MESSAGE_DDL = "message_id BIGINT, topic STRING, key STRING, value BINARY, properties MAP<STRING, STRING>, publish_time TIMESTAMP"
