"""Offset jobs: batch ranges, consumer lag and where groups resume."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidepool.operators.offsets import (
    consumer_lag as lag_of,
    latest_commits,
    offset_ranges,
    partition_bounds,
    remaining_counts,
    start_positions,
)
from tidepool.plans.common import TEXT_TOPICS, batch_sql, log, once_sql, records, table, with_batch
from tidepool.sources.commits import read_group_commits
from tidepool.sources.topics import read_topic_log


def batch_offset_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Per 5-second batch, topic and partition: the offset range covered and its records."""
    recs = with_batch(records(log(spark, folder, "text_log", TEXT_TOPICS), ["timestamp"]))
    return offset_ranges(recs, ["batch_start", "topic", "partition"]).select(
        "batch_start", "topic", "partition", "from_offset", "until_offset", "n"
    )


def _both_logs(spark: SparkSession, folder: str) -> DataFrame:
    return read_topic_log(spark, [table(folder, "text_log"), table(folder, "feed_log")])


def consumer_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Per group and partition: latest committed offset, end of the log and the lag."""
    latest = latest_commits(read_group_commits(spark, table(folder, "group_commits")))
    return lag_of(latest, partition_bounds(_both_logs(spark, folder)))


def group_start_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Per group and partition: where it resumes, the end of the log and records left."""
    logs = _both_logs(spark, folder)
    latest = latest_commits(read_group_commits(spark, table(folder, "group_commits")))
    starts = start_positions(latest, partition_bounds(logs))
    keys = records(logs, [])
    left = remaining_counts(keys, starts)
    return starts.join(left, ["group_id", "topic", "partition"], "inner").select(
        "group_id", "topic", "partition", "start_offset", "end_offset", "remaining"
    )


# Reference SQL (DuckDB) of the jobs above.

BATCH_OFFSET_RANGES_SQL = f"""
SELECT {batch_sql('"timestamp"')} AS batch_start, topic, "partition", min("offset") AS from_offset,
       max("offset") + 1 AS until_offset, count(*) AS n
FROM {once_sql("text_log", "topic IN ('lines', 'chat')")} GROUP BY ALL
"""

_POSITIONS = """
logs AS (SELECT topic, "partition", "offset" FROM text_log UNION ALL SELECT topic, "partition", "offset" FROM feed_log),
bounds AS (SELECT topic, "partition", min("offset") AS lo, max("offset") + 1 AS end_offset FROM logs GROUP BY ALL),
latest AS (SELECT group_id, topic, "partition", arg_max(committed_offset, commit_seq) AS committed_offset
           FROM group_commits GROUP BY ALL)
"""

CONSUMER_LAG_SQL = f"""
WITH {_POSITIONS}
SELECT group_id, topic, "partition", committed_offset, end_offset, end_offset - committed_offset AS lag
FROM latest JOIN bounds USING (topic, "partition")
"""

GROUP_START_POSITIONS_SQL = f"""
WITH {_POSITIONS},
starts AS (
  SELECT group_id, topic, "partition",
         CASE WHEN committed_offset BETWEEN lo AND end_offset THEN committed_offset ELSE end_offset END AS start_offset,
         end_offset
  FROM latest JOIN bounds USING (topic, "partition")),
keys AS (SELECT DISTINCT topic, "partition", "offset" FROM logs)
SELECT s.group_id, s.topic, s."partition", s.start_offset, s.end_offset, count(k."offset") AS remaining
FROM starts s LEFT JOIN keys k
  ON k.topic = s.topic AND k."partition" = s."partition" AND k."offset" >= s.start_offset
GROUP BY ALL
"""
