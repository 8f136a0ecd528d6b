"""Record-level jobs: decoding, routing, typing and per-key counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.text import utf8_text
from tidepool.operators.records import decode_key_value, decode_payload, route, type_payload
from tidepool.operators.words import tokens
from tidepool.plans.common import NAME_TOPIC, RATING_TOPIC, log, once_sql, records, tokens_sql, utf8_sql
from tidepool.schemas import ENVELOPE_COLUMNS, NAME, RATING


def payload_text_of(df: DataFrame) -> DataFrame:
    """Each record's payload as UTF-8 text, beside its topic, partition and offset."""
    return decode_payload(records(df, ["value"]), keep=["topic", "partition", "offset"])


def payload_text(spark: SparkSession, folder: str) -> DataFrame:
    """Payloads of the text log as text; nothing is trimmed or normalised."""
    return payload_text_of(log(spark, folder, "text_log"))


def key_value_text_of(df: DataFrame) -> DataFrame:
    return decode_key_value(records(df, ["key", "value"]), keep=["topic", "partition", "offset"])


def key_value_text(spark: SparkSession, folder: str) -> DataFrame:
    """Keys and payloads of the feed log as text, side by side."""
    return key_value_text_of(log(spark, folder, "feed_log"))


def line_tokens_of(df: DataFrame) -> DataFrame:
    text = decode_payload(records(df, ["value"]), keep=["topic", "partition", "offset"])
    return tokens(text, "text", keep=["topic", "partition", "offset"], position="position")


def line_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """One row per space-separated token of each text record, with its position."""
    return line_tokens_of(log(spark, folder, "text_log"))


def route_by_topic_of(df: DataFrame, topic: str = NAME_TOPIC) -> DataFrame:
    return records(route(df, topic), ENVELOPE_COLUMNS).select(*ENVELOPE_COLUMNS)


def route_by_topic(spark: SparkSession, folder: str, topic: str = NAME_TOPIC) -> DataFrame:
    """The records of one topic of the feed, envelopes unchanged."""
    return route_by_topic_of(log(spark, folder, "feed_log"), topic)


def rating_records_of(df: DataFrame, keep_timestamp: bool = False) -> DataFrame:
    keep = ["partition", "offset"] + (["timestamp"] if keep_timestamp else [])
    recs = records(route(df, RATING_TOPIC), ["value"] + (["timestamp"] if keep_timestamp else []))
    typed = type_payload(recs, RATING, keep=keep)
    cols = ["partition", "offset", "id", "year", "rating", "duration"] + (["timestamp"] if keep_timestamp else [])
    return typed.select(*cols)


def rating_records(spark: SparkSession, folder: str) -> DataFrame:
    """Rating payloads typed into id, year, rating and duration; bad ones give nulls."""
    return rating_records_of(log(spark, folder, "feed_log", RATING_TOPIC))


def ratings_with_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Typed ratings with each record's timestamp kept beside the fields."""
    return rating_records_of(log(spark, folder, "feed_log", RATING_TOPIC), keep_timestamp=True)


def name_records_of(df: DataFrame) -> DataFrame:
    recs = records(route(df, NAME_TOPIC), ["value"])
    return type_payload(recs, NAME, keep=["partition", "offset"]).select("partition", "offset", "id", "name")


def name_records(spark: SparkSession, folder: str) -> DataFrame:
    """Name payloads typed into id and name; tombstones and bad payloads give nulls."""
    return name_records_of(log(spark, folder, "feed_log", NAME_TOPIC))


def retried_messages_of(df: DataFrame) -> DataFrame:
    """Records that repeat the key and value of the record at the offset just before them.

    A producer that retries a send after a lost acknowledgement appends the same key and
    value again at the next offset.  Each record meets its predecessor through an equi-join
    on (topic, partition, offset - 1), which spreads evenly over tasks however the topics
    and partitions are sized; null keys and values compare equal to null.
    """
    recs = records(df, ["key", "value"])
    prev = recs.select(
        "topic",
        "partition",
        (F.col("offset") + 1).alias("offset"),
        F.col("key").alias("prev_key"),
        F.col("value").alias("prev_value"),
    )
    same = F.col("key").eqNullSafe(F.col("prev_key")) & F.col("value").eqNullSafe(F.col("prev_value"))
    return (
        recs.join(prev, ["topic", "partition", "offset"], "inner")
        .where(same)
        .select("topic", "partition", "offset", utf8_text("key").alias("key"), utf8_text("value").alias("value"))
    )


def retried_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Producer retries in the feed: a record equal in key and value to the one before it."""
    return retried_messages_of(log(spark, folder, "feed_log"))


def counts_by_key_of(df: DataFrame) -> DataFrame:
    recs = records(df, ["key"])
    return recs.groupBy("topic", utf8_text("key").alias("key")).agg(F.count(F.lit(1)).alias("n"))


def running_counts_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Records per topic and message key, to find hot keys; a null key is its own group."""
    return counts_by_key_of(log(spark, folder, "feed_log"))


# Reference SQL (DuckDB) of the jobs above whose result SQL can state exactly.

PAYLOAD_TEXT_SQL = f"""
SELECT topic, "partition", "offset", {utf8_sql("value")} AS text FROM {once_sql("text_log")}
"""

KEY_VALUE_TEXT_SQL = f"""
SELECT topic, "partition", "offset", {utf8_sql("key")} AS key, {utf8_sql("value")} AS value
FROM {once_sql("feed_log")}
"""

LINE_TOKENS_SQL = f"""
WITH t AS (SELECT topic, "partition", "offset", {utf8_sql("value")} AS text FROM {once_sql("text_log")}),
w AS (SELECT topic, "partition", "offset", {tokens_sql("text")} AS words FROM t)
SELECT topic, "partition", "offset", CAST(unnest(range(len(words))) AS INT) AS position, unnest(words) AS word
FROM w
"""

ROUTE_BY_TOPIC_SQL = f"""
SELECT key, value, topic, "partition", "offset", timezone('UTC', "timestamp") AS "timestamp", timestampType
FROM {once_sql("feed_log", "topic = 'topic1'")}
"""

RETRIED_MESSAGES_SQL = f"""
WITH r AS {once_sql("feed_log")}
SELECT a.topic, a."partition", a."offset", {utf8_sql("a.key")} AS key, {utf8_sql("a.value")} AS value
FROM r a JOIN r b
  ON a.topic = b.topic AND a."partition" = b."partition" AND a."offset" = b."offset" + 1
 AND a.key IS NOT DISTINCT FROM b.key AND a.value IS NOT DISTINCT FROM b.value
"""

COUNTS_BY_KEY_SQL = f"""
SELECT topic, {utf8_sql("key")} AS key, count(*) AS n FROM {once_sql("feed_log")} GROUP BY ALL
"""
