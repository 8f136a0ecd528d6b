"""Comparing a relayed topic with its source, record by record but without moving equal blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.schemas import RECORD_KEY

OFFSETS_PER_BLOCK = 1 << 10


def _digests(rows: DataFrame, side: str) -> DataFrame:
    """One row per block of offsets: the number of its records and two sums of their hashes, whatever their order."""
    sums = [F.sum(F.xxhash64(F.lit(seed), *RECORD_KEY, F.isnull("key"), "key", F.isnull("value"), "value").cast("decimal(38,0)")) for seed in (1, 2)]
    return rows.groupBy("topic", "partition", "block").agg(F.struct(F.count(F.lit(1)), *sums).alias(side))


def relay_differences(source: DataFrame, relayed: DataFrame, block: int = OFFSETS_PER_BLOCK) -> DataFrame:
    """``topic, partition, offset, status`` of every record that differs between a topic and its relay.

    Both have the position of the record in the source (``topic, partition, offset``) and its
    ``key`` and ``value`` as text; the source has each record once.  A record is ``missing`` if it
    was never relayed, ``changed`` if the key or value of any copy differs, ``repeated`` if it was
    relayed more than once without change, and ``extra`` if the source does not have it.

    Digests of blocks of offsets are compared first, and only records of blocks that differ
    are shuffled.
    """
    both = [df.select(*RECORD_KEY, "key", "value", F.floor(F.col("offset") / block).alias("block")) for df in (source, relayed)]
    ours, theirs = (_digests(df, side) for df, side in zip(both, ("ours", "theirs")))
    differ = ours.join(theirs, ["topic", "partition", "block"], "full").where(~F.col("ours").eqNullSafe(F.col("theirs"))).select("topic", "partition", "block")
    opened = [df.join(differ, ["topic", "partition", "block"], "left_semi").select(*RECORD_KEY, F.struct("key", "value").alias("text")) for df in both]
    rows = opened[0].withColumn("own", F.lit(True)).union(opened[1].withColumn("own", F.lit(False)))
    found = rows.groupBy(*RECORD_KEY).agg(
        F.count_if("own").alias("held"), F.count_if(~F.col("own")).alias("copies"), F.min("text").alias("least"), F.max("text").alias("most"))
    same = F.col("least.key").eqNullSafe(F.col("most.key")) & F.col("least.value").eqNullSafe(F.col("most.value"))
    status = F.when(F.col("held") == 0, "extra").when(F.col("copies") == 0, "missing").when(~same, "changed").when(F.col("copies") > 1, "repeated")
    return found.select(*RECORD_KEY, status.alias("status")).where("status IS NOT NULL")
