"""Structured Streaming pieces: named subscriptions and stateful jobs over a log."""

from feedstream.streaming.backlog import recording_deliveries, topic_backlog
from feedstream.streaming.state import compact_stream, current_state, drop_redeliveries_stream
from feedstream.streaming.subscription import (
    Subscription,
    check_subscriptions,
    mode_used,
    reader_name,
    resolve_mode,
    subscribe,
)

__all__ = [
    "Subscription",
    "check_subscriptions",
    "compact_stream",
    "current_state",
    "drop_redeliveries_stream",
    "mode_used",
    "reader_name",
    "recording_deliveries",
    "resolve_mode",
    "subscribe",
    "topic_backlog",
]
