"""Writers: the message log (one committed writer per log), folders of text lines, record tables."""

from feedstream.sinks.lines import append_lines, read_lines, read_topic_lines, write_lines, write_topic_lines
from feedstream.sinks.log import publish, run_to_end
from feedstream.sinks.tables import read_table, write_table

__all__ = [
    "append_lines",
    "publish",
    "read_lines",
    "read_table",
    "read_topic_lines",
    "run_to_end",
    "write_lines",
    "write_table",
    "write_topic_lines",
]
