"""Offsets: ranges covered by batches, log ends, consumer-group positions and lag."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PARTITION_KEY = ["topic", "partition"]


def offset_ranges(records: DataFrame, by: list[str]) -> DataFrame:
    """Half-open offset range ``[from_offset, until_offset)`` and record count per group.

    ``by`` should include topic and partition.  ``records`` should hold each record once.
    """
    return records.groupBy(*by).agg(
        F.min("offset").alias("from_offset"),
        (F.max("offset") + 1).alias("until_offset"),
        F.count(F.lit(1)).alias("n"),
    )


def partition_bounds(log: DataFrame) -> DataFrame:
    """Least offset and end (greatest offset + 1) of each topic partition.

    Copies of a record share its offset, so they need not be dropped first; the aggregate
    reads two columns and shuffles one row per partition per task.
    """
    return log.groupBy(*PARTITION_KEY).agg(
        F.min("offset").alias("least_offset"),
        (F.max("offset") + 1).alias("end_offset"),
    )


def latest_commits(commits: DataFrame) -> DataFrame:
    """The commit with the greatest ``commit_seq`` per group and topic partition.

    Commit time is ignored: it may step back against the sequence.
    """
    return commits.groupBy("group_id", *PARTITION_KEY).agg(
        F.max_by("committed_offset", "commit_seq").alias("committed_offset")
    )


def consumer_lag(latest: DataFrame, bounds: DataFrame) -> DataFrame:
    """Lag of each group partition: end of the log minus its latest committed offset.

    Negative when the commit lies beyond the end.  Partitions without records give no row.
    """
    return latest.join(bounds, PARTITION_KEY, "inner").select(
        "group_id",
        *PARTITION_KEY,
        "committed_offset",
        "end_offset",
        (F.col("end_offset") - F.col("committed_offset")).alias("lag"),
    )


def start_positions(latest: DataFrame, bounds: DataFrame) -> DataFrame:
    """Where a group resumes in each partition it committed.

    The latest committed offset when it lies within ``[least_offset, end_offset]``,
    otherwise the end of the log (a consumer whose offset is out of range and whose reset
    policy is "latest" reads only new records).
    """
    inside = (F.col("committed_offset") >= F.col("least_offset")) & (F.col("committed_offset") <= F.col("end_offset"))
    return latest.join(bounds, PARTITION_KEY, "inner").select(
        "group_id",
        *PARTITION_KEY,
        F.when(inside, F.col("committed_offset")).otherwise(F.col("end_offset")).alias("start_offset"),
        "end_offset",
        inside.alias("in_range"),
    )


def from_offsets(records: DataFrame, offsets: dict[str, dict[int, int]]) -> DataFrame:
    """Records at or after the start offset of their partition, as a consumer reads them.

    ``offsets`` maps topic to partition to the first offset to read, one entry per partition,
    as a consumer holds its positions; partitions without an entry give no record.  The
    positions are broadcast, bounded by the partition count, and the least of them and the
    topics are plain filters that reach the scan.  Works on static and streaming DataFrames.
    """
    rows = [(t, int(p), int(o)) for t, parts in offsets.items() for p, o in parts.items()]
    if not rows:
        return records.where(F.lit(False))
    starts = records.sparkSession.createDataFrame(rows, "__topic string, __partition int, __start long")
    near = records.where(F.col("topic").isin(sorted({r[0] for r in rows})) & (F.col("offset") >= min(r[2] for r in rows)))
    at = (F.col("topic") == F.col("__topic")) & (F.col("partition") == F.col("__partition"))
    return near.join(F.broadcast(starts), at).where(F.col("offset") >= F.col("__start")).select(*records.columns)


def positions_of(starts: DataFrame) -> dict[str, dict[int, int]]:
    """Start offsets of one group as ``{topic: {partition: offset}}``, on the driver.

    ``starts`` holds one group's positions: one row per partition it committed, so what is
    collected is bounded by the topics' partition counts, not by the data.
    """
    out: dict[str, dict[int, int]] = {}
    for r in starts.select("topic", "partition", "start_offset").collect():
        out.setdefault(r["topic"], {})[int(r["partition"])] = int(r["start_offset"])
    return out


def remaining_counts(
    record_keys: DataFrame,
    starts: DataFrame,
    block: int = 1 << 16,
    by: list[str] | tuple[str, ...] = ("group_id",),
    start: str = "start_offset",
) -> DataFrame:
    """Number of records at or above each start offset: ``by..., topic, partition, remaining``.

    Offsets are cut into blocks of ``block``.  Records in blocks above a start's block are
    counted from per-block totals: blocks and starts are laid on one line per partition,
    in descending block order, and a running sum carries the total of the blocks above to
    each start.  Within a block, records and starts lie on one line by offset, and a running
    count gives each start the records at or above it.  Nothing is paired: a window holds
    either one row per block and start of a partition, or the records and starts of one block.

    ``record_keys`` holds (topic, partition, offset) once per record; ``starts`` holds the
    ``by`` columns, topic, partition and the ``start`` offset.
    """
    by = list(by)
    keys = [*by, *PARTITION_KEY]
    keyed = record_keys.select(*PARTITION_KEY, "offset", F.floor(F.col("offset") / block).alias("__blk"))
    per_block = keyed.groupBy(*PARTITION_KEY, "__blk").agg(F.count(F.lit(1)).alias("__n"))
    s = starts.select(*keys, F.col(start).alias("__start"), F.floor(F.col(start) / block).alias("__blk"))

    blocks = per_block.select(*PARTITION_KEY, "__blk", F.lit(1).alias("__kind"), "__n", *[F.lit(None).alias(c) for c in by])
    marks = s.select(*PARTITION_KEY, "__blk", F.lit(0).alias("__kind"), F.lit(None).cast("long").alias("__n"), *by)
    w = (
        Window.partitionBy(*PARTITION_KEY)
        .orderBy(F.col("__blk").desc(), F.col("__kind").asc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    line = blocks.unionByName(marks, allowMissingColumns=True).withColumn("__above", F.sum("__n").over(w))
    above = line.where(F.col("__kind") == 0).select(*keys, "__above")
    records = keyed.select(*PARTITION_KEY, "__blk", F.col("offset").alias("__at"), F.lit(0).alias("__kind"))
    points = s.select(*keys, "__blk", F.col("__start").alias("__at"), F.lit(1).alias("__kind"))
    down = (
        Window.partitionBy(*PARTITION_KEY, "__blk")
        .orderBy(F.col("__at").desc(), F.col("__kind").asc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    in_block = (
        points.unionByName(records, allowMissingColumns=True)
        .withColumn("__within", F.sum(1 - F.col("__kind")).over(down))
        .where(F.col("__kind") == 1)
        .select(*keys, "__within")
    )
    return (
        s.select(*keys)
        .join(above, keys, "left")
        .join(in_block, keys, "left")
        .select(
            *keys,
            (F.coalesce(F.col("__above"), F.lit(0)) + F.coalesce(F.col("__within"), F.lit(0))).cast("long").alias(
                "remaining"
            ),
        )
    )
