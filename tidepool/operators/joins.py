"""Equi-joins that stay balanced when one key holds a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SALT = "__salt"
SALTS = "__salts"


def hot_keys(df: DataFrame, key: str, partitions: int | None = None) -> list[tuple[object, int]]:
    """Keys of ``df`` that hold more rows than a task should join, with a split factor each.

    A key is hot when it holds more than a quarter of an even share of one of ``partitions``
    (by default the session's shuffle width).  So fewer than four times ``partitions`` keys can
    be hot, whatever the data: that bounds what is brought to the driver and broadcast.  A key
    with c rows is split into ``ceil(c / threshold)`` parts.  Null keys never join and are left
    out after the count: as a filter, the optimizer could push that below a costly projection
    of the key, such as a JSON parse, and evaluate it twice.
    """
    partitions = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
    # The total comes from the same counts, whose shuffle Spark runs once: ``df`` is read once.
    share = counts.agg(F.greatest(F.lit(1), F.floor(F.sum("__n") / (4 * partitions))).alias("__share"))
    hot = counts.join(F.broadcast(share)).where("__n > __share").collect()
    return [(r[key], -(-r["__n"] // r["__share"])) for r in hot if r[key] is not None]


def hot_key_table(spark, hot: list[tuple[object, int]], key: str, key_type: T.DataType) -> DataFrame:
    """The hot keys and their split factors as a small DataFrame (see ``hot_keys`` for their bound)."""
    return spark.createDataFrame(hot, T.StructType([T.StructField(key, key_type), T.StructField(SALTS, T.IntegerType())]))


def split_hot_rows(df: DataFrame, hot_df: DataFrame, key: str, spread: list[str], part: str = "part") -> DataFrame:
    """Give each row a part: a hash of ``spread`` modulo its key's split factor, else 0."""
    return (
        df.join(F.broadcast(hot_df), key, "left")
        .withColumn(
            part,
            F.when(F.col(SALTS).isNull(), F.lit(0)).otherwise(F.pmod(F.xxhash64(*spread), F.col(SALTS))).cast("int"),
        )
        .drop(SALTS)
    )


def copy_to_parts(df: DataFrame, hot_df: DataFrame, key: str, part: str = "part") -> DataFrame:
    """Copy each row of a hot key to every part of it; other rows go to part 0."""
    return (
        df.join(F.broadcast(hot_df), key, "left")
        .withColumn(
            part,
            F.explode(F.when(F.col(SALTS).isNull(), F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.col(SALTS) - 1))),
        )
        .drop(SALTS)
    )
