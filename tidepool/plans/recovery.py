"""What a consumer that commits on a timer loses or repeats when it crashes and restarts.

A per-batch word count that lets its consumer commit positions automatically (on a timer,
unrelated to output) can crash between a commit and the output of the records it covers.
On restart it resumes from the last committed offset:

- records below that offset whose batch had not been output yet are never counted (lost);
- records at or above it whose batch had already been output are counted again (repeated).

For every commit of the group, this job assumes a crash right after it.  A batch counts as
output once its 5-second interval has ended by the commit time; the output frontier of a
partition is then one past the greatest offset of the records in ended batches (with
broker append times, which grow with the offset, output batches cover a prefix of the
offsets).  A commit outside the partition's offsets restarts at the end of the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.operators.offsets import PARTITION_KEY, partition_bounds, remaining_counts
from tidepool.plans.common import BATCH_SECONDS, LINES_TOPIC, log, records, table, with_batch
from tidepool.sources.commits import read_group_commits


def output_frontiers(recs: DataFrame, commits: DataFrame, bounds: DataFrame) -> DataFrame:
    """One past the greatest offset output by each commit's time, per partition.

    An as-of lookup without pairing rows: ended batches and commits are put on one time
    line per partition and the running greatest offset is carried forward to each commit.
    The window holds one row per batch and commit of a partition, bounded by the time the
    log spans and the size of the commit log, not by the records.
    """
    ended = (
        with_batch(recs)
        .groupBy(*PARTITION_KEY, "batch_start")
        .agg((F.max("offset") + 1).alias("upto"))
        .select(
            *PARTITION_KEY,
            (F.col("batch_start") + F.expr(f"INTERVAL {BATCH_SECONDS} SECONDS")).alias("at"),
            F.lit(0).alias("kind"),
            "upto",
            F.lit(None).cast("long").alias("commit_seq"),
        )
    )
    marks = commits.select(
        *PARTITION_KEY,
        F.col("commit_ts").alias("at"),
        F.lit(1).alias("kind"),
        F.lit(None).cast("long").alias("upto"),
        "commit_seq",
    )
    w = Window.partitionBy(*PARTITION_KEY).orderBy("at", "kind").rowsBetween(Window.unboundedPreceding, 0)
    line = ended.unionByName(marks).withColumn("frontier", F.max("upto").over(w))
    return (
        line.where(F.col("kind") == 1)
        .join(bounds, PARTITION_KEY, "inner")
        .select("commit_seq", F.coalesce("frontier", "least_offset").alias("output_offset"))
    )


def auto_commit_crash_recovery(
    spark: SparkSession, folder: str, group: str = "group02", topic: str = LINES_TOPIC
) -> DataFrame:
    """Per commit of ``group`` on ``topic``: restart offset, output frontier, lost and repeated."""
    recs = records(log(spark, folder, "text_log", topic), ["timestamp"])
    bounds = partition_bounds(recs)
    commits = read_group_commits(spark, table(folder, "group_commits")).where(
        (F.col("group_id") == group) & (F.col("topic") == topic)
    )
    frontier = output_frontiers(recs, commits, bounds)
    inside = (F.col("committed_offset") >= F.col("least_offset")) & (F.col("committed_offset") <= F.col("end_offset"))
    points = (
        commits.join(bounds, PARTITION_KEY, "inner")
        .join(frontier, "commit_seq", "inner")
        .select(
            "commit_seq",
            "group_id",
            *PARTITION_KEY,
            "commit_ts",
            "committed_offset",
            F.when(inside, F.col("committed_offset")).otherwise(F.col("end_offset")).alias("restart_offset"),
            "output_offset",
        )
    )
    starts = points.select("commit_seq", *PARTITION_KEY, F.col("restart_offset").alias("at"), F.lit("r").alias("which"))
    starts = starts.unionByName(
        points.select("commit_seq", *PARTITION_KEY, F.col("output_offset").alias("at"), F.lit("o").alias("which"))
    )
    rem = remaining_counts(recs.select(*PARTITION_KEY, "offset"), starts, by=["commit_seq", "which"], start="at")
    at_restart = rem.where(F.col("which") == "r").select("commit_seq", F.col("remaining").alias("rem_r"))
    at_output = rem.where(F.col("which") == "o").select("commit_seq", F.col("remaining").alias("rem_o"))
    return (
        points.join(at_restart, "commit_seq")
        .join(at_output, "commit_seq")
        .select(
            "commit_seq",
            "group_id",
            *PARTITION_KEY,
            "commit_ts",
            "committed_offset",
            "restart_offset",
            "output_offset",
            F.greatest(F.col("rem_o") - F.col("rem_r"), F.lit(0)).alias("lost"),
            F.greatest(F.col("rem_r") - F.col("rem_o"), F.lit(0)).alias("repeated"),
        )
    )
