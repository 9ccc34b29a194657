"""Each job run over whole tables returns the rows its DuckDB statement states."""

from __future__ import annotations

import pytest

from compare import assert_same_rows, duck_for, duck_rows, spark_rows
from feedstream.plans import runs

# (run, SQL file stating its result)
CASES = [
    ("read_statuses", "read_statuses"),
    ("keyword_filter", "keyword_filter"),
    ("tweet_records", "tweet_records"),
    ("tweet_info_records", "tweet_info_records"),
    ("write_status_lines", "write_status_lines"),
    ("multi_keyword_match", "multi_keyword_match"),
    ("route_by_keyword", "route_by_keyword"),
    ("route_tweet_records", "route_tweet_records"),
    ("dedupe_statuses", "dedupe_statuses"),
    ("publish_tweet_text", "publish_tweet_text"),
    ("publish_tweet_text_stream", "publish_tweet_text"),
    ("publish_tweet_records", "publish_tweet_records"),
    ("publish_tweet_records_stream", "publish_tweet_records"),
    ("publish_with_properties", "publish_with_properties"),
    ("publish_raw_strings", "publish_raw_strings"),
    ("text_round_trip", "text_round_trip"),
    ("record_round_trip", "record_round_trip"),
    ("read_topic_messages", "read_topic_messages"),
    ("subscribe_exclusive", "subscribe_exclusive"),
    ("subscription_mode_check", "subscription_mode_check"),
    ("dedupe_redelivered_messages", "dedupe_redelivered_messages"),
    ("dedupe_redelivered_stream", "dedupe_redelivered_stream"),
    ("topic_key_divergence", "topic_key_divergence"),
    ("message_properties", "message_properties"),
    ("topic_backlog", "topic_backlog"),
    ("keyword_trends", "keyword_trends"),
    ("number_topic_messages", "number_topic_messages"),
    ("keyword_bursts", "keyword_bursts"),
    ("trim_topic_log", "trim_topic_log"),
    ("trending_hashtags", "trending_hashtags"),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def duck(tables):
    return duck_for(tables)


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0] for c in CASES])
def test_run_matches_sql(spark, tables, duck, run, sql):
    df = getattr(runs, run)(spark, tables)
    expected = duck_rows(duck, runs.expected_sql(sql), df.schema)
    actual = spark_rows(df)
    assert sum(expected.values()) > 0
    assert_same_rows(actual, expected)
