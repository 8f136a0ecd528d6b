"""Running totals over ordered batches, as a stream with a stateful aggregate emits them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_totals(per_batch: DataFrame, keys: list[str], batch: str = "batch_start", n: str = "n") -> DataFrame:
    """Replace each per-batch count by the total over that and all earlier batches.

    Only (batch, key) rows present in ``per_batch`` are kept: the changed rows that an
    update-mode stream emits after each batch.  A key's window holds one row per batch it
    occurs in, so its size is bounded by the number of batches, not by the data.
    """
    w = Window.partitionBy(*keys).orderBy(batch).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_batch.withColumn(n, F.sum(n).over(w))


def number_in_order(values: DataFrame, col: str, day_micros: int = 86_400_000_000) -> DataFrame:
    """Number distinct timestamps 0, 1, 2, ... in order: ``col, __bi, __nb`` (count of all).

    Timestamps are numbered within their day in parallel; a running sum over the per-day
    counts (one row per day) gives each day's first number.  No window holds more than one
    day of values, or more than one row per day.
    """
    day = F.floor(F.unix_micros(col) / F.lit(day_micros))
    by_day = values.select(col, day.alias("__day"))
    days = by_day.groupBy("__day").agg(F.count(F.lit(1)).alias("__k"))
    earlier = Window.orderBy("__day").rowsBetween(Window.unboundedPreceding, -1)
    starts = days.select(
        "__day",
        F.coalesce(F.sum("__k").over(earlier), F.lit(0)).alias("__first"),
        F.sum("__k").over(Window.partitionBy()).alias("__nb"),
    )
    within = Window.partitionBy("__day").orderBy(col)
    return by_day.join(starts, "__day").select(
        col,
        (F.col("__first") + F.row_number().over(within) - 1).alias("__bi"),
        "__nb",
    )


def snapshots(per_batch: DataFrame, keys: list[str], batch: str = "batch_start", n: str = "n") -> DataFrame:
    """The complete result table after each batch: every key seen so far, with its total.

    Batches are those present in ``per_batch``.  They are numbered in order: within each
    day in parallel, offset by the number of batches on earlier days (a running sum over
    one row per day).  Each key is then expanded to the batch numbers from its first batch
    to the last, joined to its per-batch counts on (key, number) and summed in order.  The
    expansion emits exactly the rows of the result.  Null keys are a group of their own.
    """
    numbered = number_in_order(per_batch.select(batch).distinct(), batch)
    counts = per_batch.join(numbered, batch).select(*keys, "__bi", "__nb", n)
    firsts = counts.groupBy(*keys).agg(F.min("__bi").alias("__first"), F.max("__nb").alias("__nb"))
    grid = firsts.select(*keys, F.explode(F.sequence("__first", F.col("__nb") - 1)).alias("__bi"))
    g, c = grid.alias("g"), counts.alias("c")
    cond = [F.col(f"g.{k}").eqNullSafe(F.col(f"c.{k}")) for k in keys] + [F.col("g.__bi") == F.col("c.__bi")]
    filled = g.join(c, cond, "left").select(
        *[F.col(f"g.{k}").alias(k) for k in keys],
        F.col("g.__bi").alias("__bi"),
        F.coalesce(F.col(f"c.{n}"), F.lit(0)).alias(n),
    )
    w = Window.partitionBy(*keys).orderBy("__bi").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = filled.withColumn(n, F.sum(n).over(w))
    return totals.join(numbered.select(batch, "__bi"), "__bi").select(batch, *keys, n)
