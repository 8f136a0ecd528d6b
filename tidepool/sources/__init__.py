"""Readers for topic logs, lines of text and consumer-group commit logs.

Each reader returns a DataFrame with a fixed schema, static or streaming, so the same
transforms run on both.
"""

from tidepool.sources.commits import read_group_commits
from tidepool.sources.lines import read_line_table, read_text_lines, socket_lines
from tidepool.sources.topics import kafka_options, read_kafka, read_topic_log, stream_topic_log

__all__ = [
    "kafka_options",
    "read_group_commits",
    "read_kafka",
    "read_line_table",
    "read_text_lines",
    "read_topic_log",
    "socket_lines",
    "stream_topic_log",
]
