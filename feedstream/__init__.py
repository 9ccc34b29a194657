"""Spark jobs for a feed of short posts and the message topics fed from it.

Posts are selected by keyword, put on one line and split into typed post and engagement
records; those are published as text or keyed JSON messages to topics kept in a log
table, and topics are read back through resumable subscriptions into typed columns,
current-state tables or folders of text lines. Every step is a DataFrame plan of
built-in expressions that runs the same in batch and in Structured Streaming.
"""

from feedstream.schemas import ENVELOPE, FEED_STATUS, MESSAGE, STATUS, TWEET, TWEET_INFO

__all__ = ["ENVELOPE", "FEED_STATUS", "MESSAGE", "STATUS", "TWEET", "TWEET_INFO"]
