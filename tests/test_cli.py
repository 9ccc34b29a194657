"""The command-line launchers run the same jobs."""

from __future__ import annotations

import pytest

from feedstream.cli import main
from feedstream.sinks.lines import read_lines
from feedstream.sources.log import read_envelopes


def test_publish_then_archive_from_the_command_line(spark, sf01, scratch):
    log, work = scratch("log"), scratch("cli")
    statuses = f"{sf01}/statuses.parquet"
    assert main(["publish-records", "--statuses", statuses, "--log", log, "--keyword", "stream", "--once"]) == 0
    env = read_envelopes(spark, log)
    n = env.where("topic = 'tweets'").count()
    assert n > 0 and env.where("topic = 'tweets-info'").count() == n
    args = ["archive", "--log", log, "--topic", "tweets-info", "--out", f"{work}/out", "--cursors", f"{work}/c"]
    assert main([*args, "--mode", "Exclusive", "--once"]) == 0
    assert read_lines(spark, f"{work}/out").count() == n


def test_bad_mode_is_refused(spark, sf01, scratch):
    args = ["archive", "--log", f"{sf01}/messages.parquet", "--topic", "tweets", "--out", scratch("o"), "--cursors", scratch("c")]
    with pytest.raises(ValueError):
        main([*args, "--mode", "other", "--once"])


def test_publish_text_from_the_command_line(spark, sf01, scratch):
    log = scratch("log")
    argv = ["publish-text", "--statuses", f"{sf01}/statuses.parquet", "--log", log, "--keyword", "stream", "--topic", "t"]
    assert main([*argv, "--once"]) == 0
    env = read_envelopes(spark, log)
    assert env.count() > 0 and {r.topic for r in env.select("topic").distinct().collect()} == {"t"}
    assert env.where("key IS NOT NULL OR properties IS NOT NULL").count() == 0
