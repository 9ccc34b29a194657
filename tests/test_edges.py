"""Edge rows the shared tables lack: keyword corner cases, odd bytes, odd payloads."""

from __future__ import annotations

import json

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import models
from feedstream.functions import (
    decode_records,
    decode_text,
    encode_json,
    flatten_newlines,
    keyword_column_matches,
    message_key,
)
from feedstream.operators.filters import filter_keyword, match_keywords
from feedstream.operators.projections import tweet_columns, tweet_info_columns
from feedstream.schemas import STATUS, TWEET
from feedstream.sinks.lines import read_lines, write_lines

BIG = 9007199254740993  # 2^53 + 1: changes if it ever passes through a double

# Invented statuses; absent fields are null.
EDGE_STATUSES = [
    {"id": 1, "text": "spark stream demo", "user": {"screen_name": "ada"}, "created_at": "2024-01-01T00:00:07.179Z",
     "favorite_count": 3, "retweet_count": 1, "lang": "en", "place": {"country": "Canada"}},
    {"id": 2, "text": "livestreaming now", "favorite_count": 0, "retweet_count": 0, "lang": "en"},
    {"id": 3, "text": "Stream it"},
    {"id": 4, "text": "#stream! stream"},
    {"id": 5, "text": "up\nstream\n\nend"},
    {"id": 6, "text": "str\neam"},
    {"id": 7, "text": "a\r\nstream"},
    {"id": 8, "text": "流 stream 😀"},
    {"id": 9, "text": ""},
    {"id": 10, "text": "   "},
    {"id": 11, "text": None},
    {"id": BIG, "text": "stream"},
    {"id": BIG, "text": "stream"},
]


@pytest.fixture(scope="module")
def edge(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("edge") / "statuses.jsonl"
    path.write_text("\n".join(json.dumps(r, ensure_ascii=False) for r in EDGE_STATUSES) + "\n", encoding="utf-8")
    return spark.read.schema(STATUS).json(str(path))


@pytest.mark.parametrize(
    "keyword,ids",
    [
        ("stream", [1, 2, 4, 5, 7, 8, BIG, BIG]),
        ("Stream", [3]),
        ("spark stream", []),
        ("p\ns", [5]),
        ("str.am", []),
        ("str%", []),
        ("", [1, 2, 3, 4, 5, 6, 7, 8, 9, BIG, BIG]),
    ],
)
def test_keyword_filter_edges(edge, keyword, ids):
    got = sorted(r.id for r in filter_keyword(edge, keyword).collect())
    assert got == sorted(ids)


def test_keyword_rules_agree_with_single_keyword(spark, edge):
    rules = spark.createDataFrame(
        [(i, k) for i, k in enumerate(["stream", "Stream", "spark stream", "p\ns", "", None, "\r", "流"])],
        "keyword_id BIGINT, keyword STRING",
    )
    strategies = [{}, {"max_loop_rules": 0}, {"max_loop_rules": 0, "max_automaton_rules": 3}]
    for limits in strategies:  # literal rules, one automaton, several
        pairs = sorted((r.keyword_id, r.id) for r in match_keywords(edge, rules, **limits).collect())
        expected = sorted(
            (i, s["id"]) for i, k in enumerate(["stream", "Stream", "spark stream", "p\ns", "", None, "\r", "流"])
            for s in EDGE_STATUSES if models.keyword_matches(s["text"], k)
        )
        assert pairs == expected


def test_flatten_and_key(edge):
    rows = {r.id: r for r in edge.select("id", flatten_newlines("text").alias("t"), message_key("id").alias("k")).collect()}
    assert rows[5].t == "up stream  end"
    assert rows[7].t == "a\r stream"
    assert rows[11].t is None
    assert rows[BIG].k == "9007199254740993"


def test_json_payloads(edge):
    out = edge.where(F.col("id").isin(1, 2)).select(
        "id",
        encode_json(F.struct(*tweet_columns())).alias("tweet"),
        encode_json(F.struct(*tweet_info_columns())).alias("info"),
    )
    rows = {r.id: r for r in out.collect()}
    assert bytes(rows[1].tweet).decode() == (
        '{"Id":1,"text":"spark stream demo","userScreenName":"ada","tweetDate":"2024-01-01T00:00:07.179Z"}'
    )
    assert bytes(rows[1].info).decode() == '{"Id":1,"favCount":3,"retweetCount":1,"tweetLang":"en","country":"Canada"}'
    assert bytes(rows[2].info).decode() == '{"Id":2,"favCount":0,"retweetCount":0,"tweetLang":"en","country":null}'


def test_decode_text_replaces_bad_bytes(spark):
    # made-up payloads holding invalid UTF-8 sequences
    df = spark.createDataFrame(
        [(bytes.fromhex("61FF62"),), (bytes.fromhex("61E282FF62C0AF"),), (b"",), (None,)], "value BINARY"
    )
    got = [r.v for r in df.select(decode_text("value").alias("v")).collect()]
    assert got == ["a�b", bytes.fromhex("61E282FF62C0AF").decode("utf-8", "replace"), "", None]


# (payload, valid); all invented for the test.
EDGE_PAYLOADS = [
    ('{"Id":1}', True),
    ('{"Id":1,"z":2}', True),
    ('{"id":1}', True),
    (' {"Id":1}\n', True),
    ('{"Id":1} trailing', False),
    ('{"Id":1}]', False),
    ('{"Id":1},0]', False),
    ('{"Id":"x","text":"a"}', False),
    ('{"Id":1.0}', False),
    ('{"Id":1e3}', False),
    ('{"Id":true}', False),
    ('{"Id":99999999999999999999}', False),
    ('{"text":5}', False),
    ('{"tweetDate":1730419200000}', True),
    ('{"tweetDate":"2026-11-01T00:00:07.179Z"}', True),
    ('{"tweetDate":"2026-11-01T00:00:07+02:00"}', True),
    ('{"tweetDate":"2026-11-01 00:00:07"}', False),
    ('{"tweetDate":"1730419200000"}', False),
    ('{"text":"caf\\u00e9 \\ud83d\\ude00"}', True),
    ("nope", False),
    ("null", False),
    ('[{"Id":1}]', False),
    ("", False),
    (None, False),
]


def test_record_validity(spark):
    df = spark.createDataFrame(
        [(i, None if p is None else p.encode()) for i, (p, _) in enumerate(EDGE_PAYLOADS)], "message_id BIGINT, value BINARY"
    )
    got = {r.message_id: r for r in decode_records(df, TWEET, mode="PERMISSIVE").collect()}
    for i, (payload, valid) in enumerate(EDGE_PAYLOADS):
        assert got[i].valid is valid, payload
        assert models.decode_record(None if payload is None else payload.encode(), models.TWEET_FIELDS)[0] is valid
    assert got[0].Id == 1 and got[2].Id is None
    assert got[13].tweetDate is not None and got[14].tweetDate is not None
    assert got[18].text == "café 😀"
    assert all(v is None for v in (got[7].Id, got[7].text))


def test_failfast_raises_on_invalid(spark):
    df = spark.createDataFrame([(1, b'{"Id":1}'), (2, b"nope")], "message_id BIGINT, value BINARY")
    with pytest.raises(Exception, match="invalid record payload"):
        decode_records(df, TWEET).collect()
    assert decode_records(df.where("message_id = 1"), TWEET).count() == 1


def test_lines_write_verbatim_and_replace(spark, scratch):
    out = scratch("lines")
    df = spark.createDataFrame([("a\r\nb",), ("",), (None,), ("c\n",)], "value STRING")
    write_lines(df, out)
    write_lines(df, out)  # writing again replaces, does not add
    got = sorted(r.value for r in read_lines(spark, out).collect())
    assert got == sorted(["a\r", "b", "", "", "c", ""])


def test_lines_refuse_to_replace_other_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("kept")
    with pytest.raises(ValueError, match="refusing to replace"):
        write_lines(spark.createDataFrame([("x",)], "value STRING"), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "kept"


texts = st.text(alphabet=st.sampled_from(list("ab \n\t\r流")), max_size=12)


@settings(max_examples=1, deadline=None, derandomize=True)
@given(pairs=st.lists(st.tuples(texts, texts.filter(lambda k: len(k) <= 3)), min_size=300, max_size=300))
def test_keyword_rule_equals_tokenizing_model(spark, pairs):
    df = spark.createDataFrame([(i, t, k) for i, (t, k) in enumerate(pairs)], "i INT, text STRING, keyword STRING")
    got = {r.i: r.m for r in df.select("i", keyword_column_matches("text", "keyword").alias("m")).collect()}
    for i, (t, k) in enumerate(pairs):
        assert got[i] is models.keyword_matches(t, k), (t, k)


@settings(max_examples=30, deadline=None, derandomize=True)
@given(text=texts, keyword=texts)
def test_plan_time_keyword_rule_equals_model(spark, text, keyword):
    df = spark.createDataFrame([(text,)], "text STRING")
    assert (filter_keyword(df, keyword).count() == 1) is models.keyword_matches(text, keyword)


no_surrogates = st.characters(blacklist_categories=("Cs",))
record_rows = st.lists(
    st.tuples(
        st.one_of(st.none(), st.integers(-(2**63), 2**63 - 1)),
        st.one_of(st.none(), st.text(alphabet=no_surrogates, max_size=30)),
        st.one_of(st.none(), st.text(alphabet=no_surrogates, max_size=8)),
        st.one_of(st.none(), st.integers(-62135596800000, 253402300799999)),
    ),
    min_size=200,
    max_size=200,
)


@settings(max_examples=2, deadline=None, derandomize=True, phases=[Phase.explicit, Phase.generate])
@given(rows=record_rows)
def test_decoding_undoes_encoding(spark, rows):
    df = spark.createDataFrame(
        [(i, *r) for i, r in enumerate(rows)], "i INT, Id BIGINT, text STRING, userScreenName STRING, ms BIGINT"
    ).withColumn("tweetDate", F.timestamp_millis("ms"))
    payloads = df.select(
        F.col("i").cast("bigint").alias("message_id"),
        encode_json(F.struct("Id", "text", "userScreenName", "tweetDate")).alias("value"),
    )
    decoded = decode_records(payloads, TWEET).select(
        "message_id", "valid", "Id", "text", "userScreenName", F.unix_millis("tweetDate").alias("ms")
    )
    got = {r.message_id: r for r in decoded.collect()}
    for i, (post_id, text, name, ms) in enumerate(rows):
        g = got[i]
        assert g.valid
        assert (g.Id, g.text, g.userScreenName, g.ms) == (post_id, text, name, ms)


alphabet = st.sampled_from(list("ab e\t\r") + ["\u00e9", "\u0301", "\U0001F600", "\u6d41"])
short_texts = st.text(alphabet=alphabet, max_size=10)


@settings(max_examples=2, deadline=None, derandomize=True, phases=[Phase.explicit, Phase.generate])
@given(
    texts=st.lists(st.one_of(st.none(), short_texts), min_size=150, max_size=150),
    keywords=st.lists(st.one_of(st.none(), st.text(alphabet=alphabet, max_size=3)), min_size=1, max_size=12),
)
def test_rule_strategies_equal_the_model(spark, texts, keywords):
    statuses = spark.createDataFrame(list(enumerate(texts)), "id BIGINT, text STRING")
    rules = spark.createDataFrame(list(enumerate(keywords)), "keyword_id BIGINT, keyword STRING")
    expected = sorted(
        (k, i) for k, kw in enumerate(keywords) for i, t in enumerate(texts) if models.keyword_matches(t, kw)
    )
    for limits in ({}, {"max_loop_rules": 0}, {"max_loop_rules": 0, "max_automaton_rules": 2}):
        got = match_keywords(statuses, rules, **limits).select("keyword_id", "id").collect()
        assert sorted((r.keyword_id, r.id) for r in got) == expected, limits


def test_lines_replace_output_left_by_a_failed_write(spark, scratch):
    out = scratch("lines")
    df = spark.createDataFrame([("x",)], "value STRING")
    write_lines(df, out)
    from feedstream import paths

    paths.write_small_text(spark, f"{out}/_temporary/0/leftover", "")  # what an aborted job leaves
    write_lines(df, out)
    assert [r.value for r in read_lines(spark, out).collect()] == ["x"]


def test_topic_lines_replace_earlier_output(spark, scratch):
    from feedstream.sinks.lines import read_topic_lines, write_topic_lines

    out = scratch("topics")
    df = spark.createDataFrame([("a", "x"), ("b", "y\nz"), ("a", None)], "topic STRING, value STRING")
    write_topic_lines(df, out)
    write_topic_lines(df, out)
    got = sorted((r.topic, r.value) for r in read_topic_lines(spark, out).collect())
    assert got == [("a", ""), ("a", "x"), ("b", "y"), ("b", "z")]


def test_an_empty_topic_keeps_its_name(spark, scratch):
    from feedstream.sinks.lines import read_topic_lines, write_topic_lines

    rows = [("", "a"), (" ", "b"), ("a=b/c%", "c")]
    write_topic_lines(spark.createDataFrame(rows, "topic string, value string"), out := scratch("topics"))
    assert sorted(tuple(r) for r in read_topic_lines(spark, out).collect()) == rows
