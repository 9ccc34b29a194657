"""Physical plans: filters reach the scan, only needed columns are read, no Python runs per
row, and the narrow jobs do not shuffle."""

from __future__ import annotations

import pytest

from feedstream.operators import projections
from feedstream.operators.filters import filter_keyword, match_keywords
from feedstream.plans import runs
from feedstream.schemas import KEYWORD_RULE
from feedstream.sources.feed import read_statuses
from feedstream.sources.log import read_messages

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_keyword_filter_is_pushed_to_the_scan(spark, sf01):
    p = plan(filter_keyword(read_statuses(spark, f"{sf01}/statuses.parquet"), "stream"))
    assert "StringContains(text,stream)" in p
    assert "Exchange" not in p


def test_keyword_with_space_reads_nothing(spark, sf01):
    p = plan(filter_keyword(read_statuses(spark, f"{sf01}/statuses.parquet"), "a b"))
    assert "FileScan" not in p


def test_projection_reads_only_its_columns(spark, sf01):
    p = plan(projections.tweet_info(read_statuses(spark, f"{sf01}/statuses.parquet")))
    scan = [line for line in p.splitlines() if "FileScan" in line][0]
    assert "received_at" not in scan and "text" not in scan and "user" not in scan


def test_topic_filter_is_pushed_to_the_scan(spark, sf01):
    p = plan(read_messages(spark, f"{sf01}/messages.parquet", "tweets"))
    assert "EqualTo(topic,tweets)" in p


def test_small_rule_table_is_compiled_into_the_plan(spark, sf01):
    rules = spark.read.schema(KEYWORD_RULE).parquet(f"{sf01}/keywords.parquet")
    p = plan(match_keywords(read_statuses(spark, f"{sf01}/statuses.parquet"), rules))
    assert "NestedLoopJoin" not in p and "CartesianProduct" not in p
    assert "Contains(text#" in p and "explode" in p
    assert "BroadcastHashJoin" in p and "Exchange hashpartitioning" not in p


def test_large_rule_table_needs_one_scan_of_the_statuses(spark, sf01):
    rules = spark.read.schema(KEYWORD_RULE).parquet(f"{sf01}/keywords.parquet")
    p = plan(
        match_keywords(read_statuses(spark, f"{sf01}/statuses.parquet"), rules, max_loop_rules=5, max_automaton_rules=5)
    )
    python = [line for line in p.splitlines() if "ArrowEvalPython" in line and "scan(" in line]
    assert python and all(line.count("scan(text") == 4 for line in python)  # 19 rules can match, 5 per automaton
    assert p.count("statuses.parquet") == 1 and "NestedLoopJoin" not in p


def test_mid_size_rule_table_is_scanned_by_automaton(spark, sf01):
    rules = spark.read.schema(KEYWORD_RULE).parquet(f"{sf01}/keywords.parquet")
    p = plan(match_keywords(read_statuses(spark, f"{sf01}/statuses.parquet"), rules, max_loop_rules=5))
    assert "ArrowEvalPython" in p
    assert "NestedLoopJoin" not in p and "Exchange hashpartitioning" not in p


@pytest.mark.parametrize(
    "run",
    [
        "keyword_filter", "tweet_records", "dedupe_statuses", "multi_keyword_match", "read_topic_values",
        "compact_topic", "rejoin_tweet_topics", "decode_tweet_records", "key_payload_mismatch",
        "topic_key_divergence", "message_properties", "dedupe_redelivered_messages", "subscription_mode_check",
    ],
)
def test_no_python_per_row(spark, sf01, run):
    p = plan(getattr(runs, run)(spark, sf01))
    assert not any(node in p for node in PYTHON_NODES)


def test_latest_per_key_is_one_shuffle_with_partial_merge(spark, sf01):
    p = plan(runs.rejoin_tweet_topics(spark, sf01))
    assert p.count("Exchange hashpartitioning(key") == 1
    assert "SortMergeJoin" not in p and "BroadcastHashJoin" not in p
    assert "partial_max_by" in p


def test_spread_widens_only_narrow_scans(spark, sf01):
    from feedstream.sources.files import spread

    scan = read_statuses(spark, f"{sf01}/statuses.parquet")
    assert spread(scan).rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert spread(scan, min_partitions=1) is scan


def test_spread_splits_a_hot_key_evenly(spark):
    from pyspark.sql import functions as F

    from feedstream.sources.files import spread

    # every row is a copy of one message id, as a message redelivered over and over
    hot = spark.range(8000).select(F.lit(7).alias("message_id"), F.col("id").alias("n")).coalesce(1)
    sizes = spread(hot, min_partitions=8).groupBy(F.spark_partition_id().alias("p")).count().collect()
    assert len(sizes) == 8 and max(r["count"] for r in sizes) <= 1100
