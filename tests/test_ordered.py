"""Work in order over groups that reach across many ranges, against Python lists."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from feedstream.operators import positions
from feedstream.operators.ordered import carry_forward, number_rows


@pytest.fixture
def rows(spark):
    """One group of most rows, small ones and a null one, in many ranges."""
    rng = random.Random(1)
    groups = ["large"] * 900 + [None] * 40 + [f"g{i % 30}" for i in range(100)]
    made = [(g, rng.randint(0, 50), i, rng.choice([None, None, None, i])) for i, g in enumerate(groups)]
    rng.shuffle(made)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "23")
    yield made, spark.createDataFrame(made, "g string, at int, id int, seen int")
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.shuffle.partitions", "8")


def ordered(made):
    groups = defaultdict(list)
    for row in sorted(made, key=lambda r: r[1:3]):
        groups[row[0]].append(row)
    return groups


def test_numbers_have_no_gaps(rows):
    made, df = rows
    found = {(r.id, r.n) for r in number_rows(df, ["g"], ["at", "id"], "n").collect()}
    assert found == {(row[2], n) for own in ordered(made).values() for n, row in enumerate(own, 1)}


def test_last_value_is_carried_across_ranges(rows):
    made, df = rows
    expected = {}
    for own in ordered(made).values():
        last = None
        for row in own:
            last = expected[row[2]] = last if row[3] is None else row[3]
    result = carry_forward(df, ["g"], ["at", "id"], "seen")
    assert result.columns == df.columns
    assert {r.id: r.seen for r in result.collect()} == expected


def test_no_rows(spark):
    none = spark.createDataFrame([], "g string, at int, id int, seen int")
    assert number_rows(none, ["g"], ["at"]).count() == 0
    assert carry_forward(none, ["g"], ["at"], "seen").count() == 0


def test_messages_are_read_by_position(spark, sf01, scratch):
    log = spark.read.parquet(f"{sf01}/messages.parquet")
    positions.index_topics(log, index := scratch("index"))
    ids = [r.message_id for r in log.where("topic = 'tweets'").dropDuplicates(["message_id"]).orderBy("publish_time", "message_id").collect()]
    page = positions.read_positions(log, index, "tweets", 101, 150).orderBy("position").collect()
    assert [(r.position, r.message_id) for r in page] == list(enumerate(ids, 1))[100:150]
    assert positions.read_positions(log, index, "tweets", len(ids) - 4).count() == 5
    assert positions.read_positions(log, index, "tweets", len(ids) + 1).count() == 0
    assert positions.read_positions(log, index, "none", 1).count() == 0
    with pytest.raises(ValueError, match="exists already"):
        positions.index_topics(log.where(F.lit(False)), index)
