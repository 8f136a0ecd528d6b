"""Word-count jobs over text topics and socket lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators.offsets import from_offsets, latest_commits, partition_bounds, positions_of, start_positions
from tidepool.operators.ranking import top_n
from tidepool.operators.records import decode_payload, route
from tidepool.operators.snapshots import running_totals
from tidepool.operators.words import word_counts
from tidepool.plans.common import (
    LINES_TOPIC,
    TEXT_TOPICS,
    batch_sql,
    log,
    once_sql,
    records,
    table,
    tokens_sql,
    utf8_sql,
    with_batch,
)
from tidepool.sources.commits import read_group_commits
from tidepool.sources.lines import read_line_table

TOP_WORDS = 10


def word_order() -> list:
    """Most frequent first, ties broken by word in code-point order."""
    return [F.col("n").desc(), F.col("word").asc()]


def text_of(df: DataFrame, by_batch: bool = False, by_topic: bool = False) -> DataFrame:
    """Each record once, its payload decoded to ``text``, with its batch and topic if asked."""
    recs = records(df, ["value"] + (["timestamp"] if by_batch else []))
    if by_batch:
        recs = with_batch(recs)
    keep = (["batch_start"] if by_batch else []) + (["topic"] if by_topic else [])
    return decode_payload(recs, keep=keep)


def running_word_counts_of(df: DataFrame, topics=TEXT_TOPICS, by_topic: bool = False) -> DataFrame:
    """Count of every word over all records of ``topics`` (per topic if ``by_topic``)."""
    text = text_of(route(df, topics), by_topic=by_topic)
    return word_counts(text, by=["topic"] if by_topic else [])


def running_word_counts_two_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Count of every word over both text topics, as one subscription."""
    return running_word_counts_of(log(spark, folder, "text_log", TEXT_TOPICS))


def running_word_counts_by_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Count of every word per text topic."""
    return running_word_counts_of(log(spark, folder, "text_log", TEXT_TOPICS), by_topic=True)


def running_top_words(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most frequent words over both text topics, ties broken by word."""
    counts = running_word_counts_of(log(spark, folder, "text_log", TEXT_TOPICS))
    return top_n(counts, TOP_WORDS, word_order()).select(F.col("rank").cast("int"), "word", "n")


def batch_word_counts_of(df: DataFrame, topic: str = LINES_TOPIC) -> DataFrame:
    """Count of every word within each 5-second batch of one topic; nothing carries over."""
    return word_counts(text_of(route(df, topic), by_batch=True), by=["batch_start"])


def batch_top_words(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch of topic lines, the ten most frequent words, ranked."""
    counts = batch_word_counts_of(log(spark, folder, "text_log", LINES_TOPIC))
    ranked = top_n(counts, TOP_WORDS, word_order(), by=["batch_start"])
    return ranked.select("batch_start", F.col("rank").cast("int"), "word", "n")


def running_word_count_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch of topic lines, the new running total of each word seen in the batch."""
    counts = batch_word_counts_of(log(spark, folder, "text_log", LINES_TOPIC))
    return running_totals(counts, ["word"]).select("batch_start", "word", "n")


def socket_running_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count of every word in lines read from a socket; a repeated line counts each time."""
    lines = read_line_table(spark, table(folder, "socket_lines"))
    return word_counts(lines, "value")


def group_start_offsets(spark: SparkSession, folder: str, group: str, topic: str) -> dict[str, dict[int, int]]:
    """Where ``group`` resumes in each partition of ``topic`` of the text log.

    Brought to the driver as a consumer holds its positions: one entry per partition.  A
    partition whose latest commit lies outside its offsets starts at the end of the log.
    The log is read here only for its offset bounds, a partial min/max per partition.
    """
    commits = read_group_commits(spark, table(folder, "group_commits")).where(
        (F.col("group_id") == group) & (F.col("topic") == topic)
    )
    bounds = partition_bounds(log(spark, folder, "text_log", topic))
    return positions_of(start_positions(latest_commits(commits), bounds))


def group_batch_word_counts(spark: SparkSession, folder: str, group: str, topic: str = LINES_TOPIC) -> DataFrame:
    """Per-batch word counts of the records ``group`` reads from its committed positions.

    A partition whose latest commit lies outside the log, or that has no commit, is read
    from its end, which yields nothing from the landed log.
    """
    offsets = group_start_offsets(spark, folder, group, topic)
    lines = from_offsets(log(spark, folder, "text_log", topic), offsets)
    return batch_word_counts_of(lines, topic)


def batch_word_counts_auto_commit(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch of topic lines read as group02, ten word counts, the most frequent first."""
    counts = group_batch_word_counts(spark, folder, "group02")
    return top_n(counts, TOP_WORDS, word_order(), by=["batch_start"]).select("batch_start", "word", "n")


# Reference SQL (DuckDB) of the jobs above.

_TEXT_WORDS = f"""
t AS (SELECT topic, {batch_sql('"timestamp"')} AS batch_start, {utf8_sql("value")} AS text
      FROM {once_sql("text_log", "topic IN ('lines', 'chat')")}),
w AS (SELECT topic, batch_start, unnest({tokens_sql("text")}) AS word FROM t)
"""

WORD_COUNTS_TWO_TOPICS_SQL = f"WITH {_TEXT_WORDS} SELECT word, count(*) AS n FROM w GROUP BY word"

WORD_COUNTS_BY_TOPIC_SQL = f"WITH {_TEXT_WORDS} SELECT topic, word, count(*) AS n FROM w GROUP BY topic, word"

TOP_WORDS_SQL = f"""
WITH {_TEXT_WORDS}, c AS (SELECT word, count(*) AS n FROM w GROUP BY word)
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INT) AS rank, word, n FROM c)
WHERE rank <= 10
"""

_BATCH_WORDS = f"""
{_TEXT_WORDS}, c AS (SELECT batch_start, word, count(*) AS n FROM w WHERE topic = 'lines' GROUP BY ALL)
"""

BATCH_TOP_WORDS_SQL = f"""
WITH {_BATCH_WORDS}
SELECT * FROM (
  SELECT batch_start, CAST(row_number() OVER (PARTITION BY batch_start ORDER BY n DESC, word) AS INT) AS rank,
         word, n FROM c)
WHERE rank <= 10
"""

WORD_COUNT_UPDATES_SQL = f"""
WITH {_BATCH_WORDS}
SELECT batch_start, word, CAST(sum(n) OVER (PARTITION BY word ORDER BY batch_start) AS BIGINT) AS n FROM c
"""

SOCKET_WORD_COUNTS_SQL = f"""
SELECT word, count(*) AS n FROM (SELECT unnest({tokens_sql("value")}) AS word FROM socket_lines) GROUP BY word
"""

def group_batch_words_sql(group: str, top: int | None = None) -> str:
    """Reference SQL of per-batch word counts read from ``group``'s positions on topic lines."""
    limit = f"QUALIFY row_number() OVER (PARTITION BY batch_start ORDER BY n DESC, word) <= {top}" if top else ""
    return f"""
WITH latest AS (
  SELECT topic, "partition", arg_max(committed_offset, commit_seq) AS c FROM group_commits
  WHERE group_id = '{group}' AND topic = 'lines' GROUP BY ALL),
bounds AS (
  SELECT topic, "partition", min("offset") AS lo, max("offset") + 1 AS hi FROM text_log
  WHERE topic = 'lines' GROUP BY ALL),
starts AS (
  SELECT topic, "partition", CASE WHEN c BETWEEN lo AND hi THEN c ELSE hi END AS s
  FROM latest JOIN bounds USING (topic, "partition")),
r AS (
  SELECT l.* FROM {once_sql("text_log", "topic = 'lines'")} l
  JOIN starts s ON l.topic = s.topic AND l."partition" = s."partition" AND l."offset" >= s.s),
t AS (SELECT {batch_sql('"timestamp"')} AS batch_start, {utf8_sql("value")} AS text FROM r),
w AS (SELECT batch_start, unnest({tokens_sql("text")}) AS word FROM t),
c AS (SELECT batch_start, word, count(*) AS n FROM w GROUP BY ALL)
SELECT batch_start, word, n FROM c
{limit}
"""


GROUP02_TOP_BATCH_WORDS_SQL = group_batch_words_sql("group02", TOP_WORDS)
GROUP03_BATCH_WORDS_SQL = group_batch_words_sql("group03")
