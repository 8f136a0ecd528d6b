"""Topic logs: from Kafka, or from topics landed as Parquet with the envelope schema.

Both give the same seven envelope columns, so everything between source and sink runs the
same on either.  Subscribing to several topics reads them as one DataFrame with each row
tagged by its topic; routing by topic is a plain filter, which reaches the Parquet scan as a
pushed filter.
"""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tidepool.operators.records import route
from tidepool.schemas import ENVELOPE
from tidepool.sources.files import stream_location


def _topics(topics: str | Iterable[str] | None) -> list[str] | None:
    if topics is None:
        return None
    if isinstance(topics, str):
        return [t for t in topics.split(",") if t]
    return list(topics)


def _route(df: DataFrame, topics: list[str] | None) -> DataFrame:
    return route(df, topics) if topics else df


def read_topic_log(spark: SparkSession, path: str | list[str], topics=None) -> DataFrame:
    """Read landed topic logs as a static DataFrame with the envelope schema."""
    paths = [path] if isinstance(path, str) else list(path)
    df = spark.read.schema(ENVELOPE).parquet(*paths)
    return _route(df, _topics(topics))


def stream_topic_log(
    spark: SparkSession,
    path: str,
    topics=None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a landed topic log as a stream: a folder of Parquet files, or one file.

    New files in the folder become new micro-batches; ``max_files_per_trigger`` bounds how
    many files one micro-batch takes.
    """
    reader = spark.readStream.schema(ENVELOPE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _route(reader.parquet(stream_location(spark, path)), _topics(topics))


def kafka_options(
    servers: str,
    topics,
    group_id: str | None = None,
    starting_offsets: str | dict | None = None,
    max_offsets_per_trigger: int | None = None,
    fail_on_data_loss: bool = True,
) -> dict[str, str]:
    """Options of Spark's Kafka source for a subscription.

    ``starting_offsets`` is ``"earliest"``, ``"latest"`` or a mapping
    ``{topic: {partition: offset}}``; it applies only when the query has no checkpoint yet,
    after which the checkpoint holds the progress.  ``group_id`` names the consumer group.
    A query stops if the cluster has already dropped records that it has yet to read, unless
    ``fail_on_data_loss`` is turned off.
    """
    opts = {
        "kafka.bootstrap.servers": servers,
        "subscribe": ",".join(_topics(topics) or []),
        "failOnDataLoss": str(fail_on_data_loss).lower(),
    }
    if group_id:
        opts["kafka.group.id"] = group_id
    if starting_offsets is not None:
        if isinstance(starting_offsets, dict):
            starting_offsets = json.dumps(
                {t: {str(p): int(o) for p, o in parts.items()} for t, parts in starting_offsets.items()},
                sort_keys=True,
            )
        opts["startingOffsets"] = starting_offsets
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return opts


def read_kafka(spark: SparkSession, servers: str, topics, streaming: bool = True, **options) -> DataFrame:
    """Subscribe to topics on a Kafka cluster; needs Spark's Kafka connector on the classpath."""
    reader = spark.readStream if streaming else spark.read
    return reader.format("kafka").options(**kafka_options(servers, topics, **options)).load()
