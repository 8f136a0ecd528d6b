"""Sinks for streaming DataFrames.

Durable sinks always take a checkpoint folder: progress is recorded there only after a
micro-batch's output is written, and a restarted query replays an unfinished batch under
the same id.  Writes keyed by that id replace only that batch's folder from the earlier
attempt, so a replay leaves one copy and nothing else in the output is removed.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tidepool.sources.files import folders

BATCH_ID = "micro_batch"


def _trigger(writer: DataStreamWriter, trigger: str | None, available_now: bool) -> DataStreamWriter:
    if available_now:
        return writer.trigger(availableNow=True)
    if trigger:
        return writer.trigger(processingTime=trigger)
    return writer


@contextmanager
def _state_width(spark: SparkSession, partitions: int | None):
    """Start a query with ``partitions`` shuffle partitions, then restore the session's.

    A stateful query keeps the shuffle width it first started with for the life of its
    checkpoint (its state is split that many ways), and it copies the session's settings
    when it starts, so the width only needs to be in place at the start.
    """
    if not partitions:
        yield
        return
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(int(partitions)))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def _start(writer: DataStreamWriter, df: DataFrame, state_partitions: int | None, path: str | None = None):
    with _state_width(df.sparkSession, state_partitions):
        return writer.start(path) if path else writer.start()


def to_console(
    df: DataFrame,
    mode: str = "complete",
    truncate: bool = True,
    num_rows: int = 20,
    trigger: str | None = None,
    checkpoint: str | None = None,
    available_now: bool = False,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Print each emitted batch on the driver's console."""
    w = df.writeStream.format("console").outputMode(mode).option("truncate", str(truncate).lower())
    w = w.option("numRows", str(num_rows))
    if checkpoint:
        w = w.option("checkpointLocation", checkpoint)
    return _start(_trigger(w, trigger, available_now), df, state_partitions)


def to_table(
    df: DataFrame,
    path: str,
    checkpoint: str,
    partition_by: list[str] | None = None,
    trigger: str | None = None,
    available_now: bool = False,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Append new rows to a Parquet table; the sink's log makes each batch land once."""
    w = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    if partition_by:
        w = w.partitionBy(*partition_by)
    return _start(_trigger(w, trigger, available_now), df, state_partitions, path)


def for_each_batch(
    df: DataFrame,
    fn: Callable[[DataFrame, int], None],
    checkpoint: str,
    mode: str = "append",
    trigger: str | None = None,
    available_now: bool = False,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Run a static computation on each micro-batch; progress is saved after it returns.

    ``state_partitions`` sets how many ways the query's state is split, for the life of
    its checkpoint (by default the session's shuffle width when it first starts).
    """
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(fn)
    return _start(_trigger(w, trigger, available_now), df, state_partitions)


def replace_batch(batch: DataFrame, batch_id: int, path: str, partition_by: list[str] | None = None) -> None:
    """Write a micro-batch's rows under ``micro_batch=<id>``, replacing an earlier attempt.

    Only that batch's folder is overwritten (dynamic partition overwrite), so the table keeps
    one copy of every batch however often a batch is replayed.
    """
    (
        batch.withColumn(BATCH_ID, F.lit(int(batch_id)).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_ID, *(partition_by or []))
        .parquet(path)
    )


def latest_snapshot(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The newest complete table stored by a complete-mode query at ``path``.

    Each batch's table is kept under its own ``micro_batch=<id>`` folder; the newest is
    found by listing those folders, without reading the older tables.  A query that had
    nothing to count has stored none, which is an empty table.
    """
    ids = [int(name.split("=", 1)[1]) for name in folders(spark, path) if name.startswith(f"{BATCH_ID}=")]
    return stored_rows(spark, f"{path}/{BATCH_ID}={max(ids, default=0)}", schema)


def stored_rows(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """The columns of ``schema`` of what a query wrote at ``path``; no rows if it had none to write."""
    nothing = spark.createDataFrame([], schema)
    if not folders(spark, path, files=True):
        return nothing
    return spark.read.schema(nothing.schema).parquet(path).select(*nothing.columns)


def to_topic(
    df: DataFrame,
    topic: str,
    checkpoint: str,
    servers: str | None = None,
    path: str | None = None,
    trigger: str | None = None,
    available_now: bool = False,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Write ``key`` and ``value`` columns to a topic.

    With ``servers`` this is Spark's Kafka sink (at-least-once: a replayed batch may send
    twice).  Otherwise the topic is landed as a Parquet table at ``path`` with a ``topic``
    column, written exactly once through the file sink's log.
    """
    out = df.withColumn("topic", F.lit(topic))
    if servers:
        w = (
            out.writeStream.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("topic", topic)
            .option("checkpointLocation", checkpoint)
        )
        return _start(_trigger(w, trigger, available_now), out, state_partitions)
    if not path:
        raise ValueError("to_topic needs servers or a path")
    return to_table(out, path, checkpoint, trigger=trigger, available_now=available_now,
                    state_partitions=state_partitions)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for a query that was started with an available-now trigger; raise its error."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err
