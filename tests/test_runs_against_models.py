"""Jobs whose result SQL cannot state (byte decoding, strict JSON rules) against Python models."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq
import pytest

import models
from compare import _norm, assert_same_rows, spark_rows
from feedstream.plans import runs


def load(tables_dir, name):
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


def as_counter(rows, df):
    fields = df.schema.fields
    return Counter(tuple(_norm(v, f.dataType) for v, f in zip(r, fields)) for r in rows)


def test_multi_keyword_match(spark, tables):
    statuses, rules = load(tables, "statuses"), load(tables, "keywords")
    expected = Counter(
        (k["keyword_id"], s["id"]) for k in rules for s in statuses if models.keyword_matches(s["text"], k["keyword"])
    )
    assert_same_rows(spark_rows(runs.multi_keyword_match(spark, tables)), expected)


@pytest.mark.parametrize(
    "limits", [{"max_loop_rules": 0}, {"max_loop_rules": 0, "max_automaton_rules": 4}], ids=["automaton", "chunks"]
)
def test_rule_matching_strategies_agree_with_model(spark, tables, limits):
    from feedstream.operators.filters import match_keywords
    from feedstream.schemas import KEYWORD_RULE

    statuses, rules = load(tables, "statuses"), load(tables, "keywords")
    expected = Counter(
        (k["keyword_id"], s["id"]) for k in rules for s in statuses if models.keyword_matches(s["text"], k["keyword"])
    )
    rule_df = spark.read.schema(KEYWORD_RULE).parquet(f"{tables}/keywords.parquet").select("keyword_id", "keyword")
    got = match_keywords(spark.read.parquet(f"{tables}/statuses.parquet"), rule_df, **limits).select("keyword_id", "id")
    assert_same_rows(spark_rows(got), expected)


def test_keyword_filter_ids(spark, tables):
    expected = Counter(s["id"] for s in load(tables, "statuses") if models.keyword_matches(s["text"], "stream"))
    actual = Counter(r.id for r in runs.keyword_filter(spark, tables).select("id").collect())
    assert actual == expected


def topic_rows(tables, topic):
    return [m for m in load(tables, "messages") if m["topic"] == topic]


def lines_of(values):
    out = Counter()
    for v in values:
        out.update((line,) for line in ((v or "").split("\n")))
    return out


def test_read_topic_values(spark, tables):
    expected = Counter((models.decode_text(m["value"]),) for m in topic_rows(tables, "tweets-text"))
    assert_same_rows(spark_rows(runs.read_topic_values(spark, tables)), expected)


@pytest.mark.parametrize("run", ["archive_topic_lines", "archive_topic_stream"])
def test_archived_lines(spark, tables, run):
    expected = lines_of(models.decode_text(m["value"]) for m in topic_rows(tables, "tweets-text"))
    assert_same_rows(spark_rows(getattr(runs, run)(spark, tables)), expected)


def test_archive_every_topic(spark, tables):
    expected = Counter()
    for m in load(tables, "messages"):
        expected.update((m["topic"], line) for line in (models.decode_text(m["value"]) or "").split("\n"))
    assert_same_rows(spark_rows(runs.archive_every_topic(spark, tables)), expected)


def decoded(tables, topic, fields):
    out = []
    for m in topic_rows(tables, topic):
        ok, values = models.decode_record(m["value"], fields)
        out.append((m, ok, values))
    return out


def test_decode_tweet_records(spark, tables):
    df = runs.decode_tweet_records(spark, tables)
    rows = [
        (m["message_id"], m["key"], *[(v or {}).get(n) for n, _ in models.TWEET_FIELDS], ok)
        for m, ok, v in decoded(tables, "tweets", models.TWEET_FIELDS)
    ]
    assert_same_rows(spark_rows(df), as_counter(rows, df))


def test_decode_tweet_info_records(spark, tables):
    df = runs.decode_tweet_info_records(spark, tables)
    rows = [
        (m["message_id"], m["key"], *[(v or {}).get(n) for n, _ in models.INFO_FIELDS], ok)
        for m, ok, v in decoded(tables, "tweets-info", models.INFO_FIELDS)
    ]
    assert_same_rows(spark_rows(df), as_counter(rows, df))


def test_quarantine_bad_payloads(spark, tables):
    df = runs.quarantine_bad_payloads(spark, tables)
    rows = [
        (m["message_id"], m["topic"], m["key"], m["value"])
        for topic, fields in (("tweets", models.TWEET_FIELDS), ("tweets-info", models.INFO_FIELDS))
        for m, ok, _ in decoded(tables, topic, fields)
        if not ok
    ]
    assert rows
    assert_same_rows(spark_rows(df), as_counter(rows, df))


def latest_valid(tables, topic, fields):
    best = {}
    for m, ok, v in decoded(tables, topic, fields):
        if not ok or m["key"] is None:
            continue
        order = (m["publish_time"], m["message_id"])
        if m["key"] not in best or order > best[m["key"]][0]:
            best[m["key"]] = (order, m, v)
    return best


@pytest.mark.parametrize("run", ["compact_topic", "compact_topic_stream"])
def test_compact_topic(spark, tables, run):
    df = getattr(runs, run)(spark, tables)
    rows = [
        (key, m["message_id"], m["publish_time"], *[v[n] for n, _ in models.INFO_FIELDS])
        for key, (_, m, v) in latest_valid(tables, "tweets-info", models.INFO_FIELDS).items()
    ]
    assert_same_rows(spark_rows(df), as_counter(rows, df))


def test_rejoin_tweet_topics(spark, tables):
    posts = latest_valid(tables, "tweets", models.TWEET_FIELDS)
    infos = latest_valid(tables, "tweets-info", models.INFO_FIELDS)
    df = runs.rejoin_tweet_topics(spark, tables)
    rows = [
        (key, *[posts[key][2][n] for n, _ in models.TWEET_FIELDS], *[infos[key][2][n] for n, _ in models.INFO_FIELDS[1:]])
        for key in posts.keys() & infos.keys()
    ]
    assert_same_rows(spark_rows(df), as_counter(rows, df))


def test_key_payload_mismatch(spark, tables):
    df = runs.key_payload_mismatch(spark, tables)
    rows = []
    for topic, fields in (("tweets", models.TWEET_FIELDS), ("tweets-info", models.INFO_FIELDS)):
        for m, ok, v in decoded(tables, topic, fields):
            if ok and (m["key"] is None or v["Id"] is None or m["key"] != str(v["Id"])):
                rows.append((m["message_id"], topic, m["key"], v["Id"]))
    assert rows
    assert_same_rows(spark_rows(df), as_counter(rows, df))


def test_shared_consumption(spark, tables):
    df = runs.shared_consumption(spark, tables)
    got = df.collect()
    assert {r.worker for r in got} <= {0, 1, 2}
    assert len({r.worker for r in got}) == 3
    expected = Counter((m["message_id"], models.decode_text(m["value"])) for m in topic_rows(tables, "tweets-text"))
    assert Counter((r.message_id, r.value) for r in got) == expected
    # every copy of a message id went to one worker
    per_id = {}
    for r in got:
        per_id.setdefault(r.message_id, set()).add(r.worker)
    assert all(len(w) == 1 for w in per_id.values())


def test_dedupe_statuses_keeps_latest_delivery(spark, tables):
    statuses = load(tables, "statuses")
    best = {}
    for s in statuses:
        rank = tuple((x is not None, x) for x in (s["received_at"], s["favorite_count"], s["retweet_count"]))
        if s["id"] not in best or rank > best[s["id"]]:
            best[s["id"]] = rank
    got = runs.dedupe_statuses(spark, tables).collect()
    assert len(got) == len(best) == len({r.id for r in got})
    for r in got:
        rank = tuple((x is not None, x) for x in (r.received_at, r.favorite_count, r.retweet_count))
        assert (rank[0][1].replace(tzinfo=None), rank[1:]) == (best[r.id][0][1].replace(tzinfo=None), best[r.id][1:])


def test_split_puts_every_message_in_exactly_one_table(spark, tables, scratch):
    from feedstream.plans import jobs

    parts = jobs.split_tables(spark, jobs.split_records(spark, f"{tables}/messages.parquet", scratch("split")))
    n = {name: df.count() for name, df in parts.items()}
    both = [m for m in load(tables, "messages") if m["topic"] in ("tweets", "tweets-info")]
    assert sum(n.values()) == len(both)
    valid_posts = sum(1 for m, ok, _ in decoded(tables, "tweets", models.TWEET_FIELDS) if ok)
    assert n["tweets"] == valid_posts
    assert parts["tweets"].columns == ["message_id", "key", "publish_time", "Id", "text", "userScreenName", "tweetDate"]


def test_archive_topic_shared(spark, tables):
    got = runs.archive_topic_shared(spark, tables).collect()
    assert {r.worker for r in got} == {0, 1, 2}
    expected = lines_of(models.decode_text(m["value"]) for m in topic_rows(tables, "tweets-text"))
    assert Counter((r.value,) for r in got) == expected
