"""Readers of landed feed files and of message logs, in batch or as file streams."""

from feedstream.sources.feed import read_statuses
from feedstream.sources.log import read_envelopes, read_log, read_messages, read_records, read_values

__all__ = ["read_envelopes", "read_log", "read_messages", "read_records", "read_statuses", "read_values"]
