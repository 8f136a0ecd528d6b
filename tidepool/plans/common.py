"""Shared steps of the jobs: locating tables and reading each record once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.batches import batch_start
from tidepool.operators.records import drop_copies
from tidepool.schemas import RECORD_KEY
from tidepool.sources.topics import read_topic_log

# Topic names of the system: ratings and names share the feed log, text topics the text log.
RATING_TOPIC = "test"
NAME_TOPIC = "topic1"
LINES_TOPIC = "lines"
CHAT_TOPIC = "chat"
RELAY_TOPIC = "topic2"
TEXT_TOPICS = (LINES_TOPIC, CHAT_TOPIC)
FEED_TOPICS = (RATING_TOPIC, NAME_TOPIC)

# Length of one batch of the stream, in seconds.
BATCH_SECONDS = 5


def table(folder: str, name: str) -> str:
    """Path of a landed table in ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def log(spark: SparkSession, folder: str, name: str, topics=None) -> DataFrame:
    """A landed topic log, optionally routed to some topics."""
    return read_topic_log(spark, table(folder, name), topics)


def records(df: DataFrame, columns: list[str]) -> DataFrame:
    """The record key and ``columns``, each record once."""
    cols = list(RECORD_KEY) + [c for c in columns if c not in RECORD_KEY]
    return drop_copies(df.select(*cols))


def with_batch(df: DataFrame, seconds: int = BATCH_SECONDS) -> DataFrame:
    """Add ``batch_start``, the start of the record's epoch-aligned interval."""
    return df.withColumn("batch_start", batch_start("timestamp", seconds))


def ordered_nulls_first(df: DataFrame, col: str) -> DataFrame:
    return df.orderBy(F.col(col).asc_nulls_first())


# Reference SQL, in DuckDB's dialect, states what some jobs return.  The tests run it over
# the same tables and compare.  These helpers build the shared parts of those statements.

# A valid UTF-8 sequence, and the longest invalid start of one, as upper-case hex pairs.
_UTF8_VALID = (
    "[0-7][0-9A-F]|(?:C[2-9A-F]|D[0-9A-F])[89AB][0-9A-F]|E0[AB][0-9A-F][89AB][0-9A-F]"
    "|E[1-9A-CEF][89AB][0-9A-F][89AB][0-9A-F]|ED[89][0-9A-F][89AB][0-9A-F]"
    "|F0[9AB][0-9A-F](?:[89AB][0-9A-F]){2}|F[1-3](?:[89AB][0-9A-F]){3}|F48[0-9A-F](?:[89AB][0-9A-F]){2}"
)
_UTF8_INVALID = (
    "E0[AB][0-9A-F]|E[1-9A-CEF][89AB][0-9A-F]|ED[89][0-9A-F]"
    "|F0[9AB][0-9A-F](?:[89AB][0-9A-F])?|F[1-3][89AB][0-9A-F](?:[89AB][0-9A-F])?"
    "|F48[0-9A-F](?:[89AB][0-9A-F])?|[0-9A-F]{2}"
)


def utf8_sql(blob: str) -> str:
    """SQL decoding a BLOB as UTF-8, each invalid sequence becoming one U+FFFD.

    The bytes are written as hex; each valid sequence is kept and each invalid one becomes
    EF BF BD (U+FFFD) before the hex is turned back into text.
    """
    marked = f"regexp_replace(hex({blob}), '({_UTF8_VALID})|({_UTF8_INVALID})', '\\1|\\2#', 'g')"
    replaced = f"regexp_replace({marked}, '\\|[0-9A-F]+#', 'EFBFBD', 'g')"
    return f"decode(unhex(regexp_replace({replaced}, '\\|#', '', 'g')))"


def tokens_sql(text: str) -> str:
    """SQL list of the space-separated tokens of ``text``, trailing empty tokens dropped."""
    return (
        f"CASE WHEN {text} IS NULL OR ({text} <> '' AND rtrim({text}, ' ') = '') THEN []::VARCHAR[] "
        f"ELSE string_split(rtrim({text}, ' '), ' ') END"
    )


def batch_sql(ts: str, seconds: int = BATCH_SECONDS) -> str:
    """SQL start of the epoch-aligned interval holding ``ts``, as a UTC timestamp."""
    w = seconds * 1_000_000
    return f"make_timestamp(epoch_us({ts}) - (((epoch_us({ts}) % {w}) + {w}) % {w}))"


def once_sql(name: str, where: str = "") -> str:
    """SQL subquery with each record of a topic log once."""
    cond = f" WHERE {where}" if where else ""
    return f'(SELECT DISTINCT ON (topic, "partition", "offset") * FROM {name}{cond})'
