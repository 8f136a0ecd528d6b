"""Record-level operators: dropping re-delivered copies, decoding, routing, typing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.functions.payloads import with_payload
from tidepool.functions.text import utf8_text
from tidepool.schemas import RECORD_KEY


def drop_copies(df: DataFrame, watermark_delay: str | None = None) -> DataFrame:
    """Keep one row of each record, a record being identified by (topic, partition, offset).

    A topic log may deliver a record more than once.  On a static DataFrame the rows are
    shuffled once by record key and copies meet in the same task; only the columns the query
    reads are shuffled.  Of copies that differ, the greatest row stays, whole: unlike the first,
    it does not depend on row order, so a retried task computes the same result.  As the other
    columns are aggregated, filters on them (including the not-null filters a join infers) stay
    above the aggregate, and a payload parsed before it is parsed once per row.

    On a stream the state holds only the record key; without ``watermark_delay`` it is kept for
    the life of the query, since a copy may arrive at any later time.  With a delay, keys are
    dropped from state once the event-time watermark passes them.
    """
    missing = [c for c in RECORD_KEY if c not in df.columns]
    if missing:
        raise ValueError(f"drop_copies needs the record key columns, missing {missing}")
    if not df.isStreaming:
        by_key = df.repartition(*RECORD_KEY)
        others = [c for c in df.columns if c not in RECORD_KEY]
        if not others:
            return by_key.distinct()
        row = by_key.groupBy(*RECORD_KEY).agg(F.max(F.struct(*others)).alias("__row"))
        return row.select(*[F.col(c) if c in RECORD_KEY else F.col("__row")[c].alias(c) for c in df.columns])
    if watermark_delay:
        return df.withWatermark("timestamp", watermark_delay).dropDuplicatesWithinWatermark(RECORD_KEY)
    return df.dropDuplicates(RECORD_KEY)


def spread(df: DataFrame) -> DataFrame:
    """Deal rows round-robin over the cluster's cores when the input has fewer splits.

    A Parquet row group is read by one task, so a log landed as a few large row groups
    would be decoded and parsed by a few tasks while the rest of the cluster idles.  Large
    inputs have many splits and pass through unchanged, with no extra shuffle; only the
    plan of the scan is built to count them.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)


def route(df: DataFrame, topics) -> DataFrame:
    """Keep the records of one topic, or of a list of topics; names compare exactly.

    A plain filter on the topic column, so on a landed log it reaches the Parquet scan.
    """
    if isinstance(topics, str):
        return df.where(F.col("topic") == F.lit(topics))
    topics = list(topics)
    if len(topics) == 1:
        return df.where(F.col("topic") == F.lit(topics[0]))
    return df.where(F.col("topic").isin(topics))


def decode_payload(df: DataFrame, keep: list[str] | None = None, name: str = "text") -> DataFrame:
    """The payload as UTF-8 text beside the ``keep`` columns."""
    return df.select(*(keep or []), utf8_text("value").alias(name))


def decode_key_value(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Key and payload as UTF-8 text, side by side; null stays null."""
    return df.select(*(keep or []), utf8_text("key").alias("key"), utf8_text("value").alias("value"))


def type_payload(
    df: DataFrame,
    schema: T.StructType,
    keep: list[str] | None = None,
    valid_col: str | None = None,
    whole_record: bool = True,
) -> DataFrame:
    """Decode and parse the JSON payload into top-level columns of ``schema``."""
    return with_payload(
        df.select(*(keep or []), utf8_text("value").alias("__text")),
        "__text",
        schema,
        keep=keep,
        valid_col=valid_col,
        whole_record=whole_record,
    )
