"""Top-n rows, overall or per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, n: int, order: list[Column], by: list[str] | None = None, rank: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order``, overall or within each ``by`` group, numbered 1..n.

    ``order`` must be a total order (end it with a unique column) so that the result is
    repeatable.  Overall, this is Spark's distributed take-ordered: each task keeps its own
    top n and only those are merged.  Per group, the row-number filter lets Spark insert a
    partial group limit before the shuffle, so at most n rows per group leave each task.
    """
    if not by:
        head = df.orderBy(*order).limit(n)
        # Numbering n rows in one partition: the set is already cut to n.
        return head.withColumn(rank, F.row_number().over(Window.orderBy(*order)))
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= n)
