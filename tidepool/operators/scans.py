"""Steps along a line of rows, such as a log or a time axis, without one task reading all of it.

Each line is cut into cells.  Rows are ordered inside their cell only; one more window runs over
one row per cell, and what it carries from earlier cells is joined back.  ``cell`` names a column
that never decreases along the line.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _joined(rows: DataFrame, cells: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` beside what was found for their cell; null keys meet too."""
    named = cells.select(*[F.col(k).alias(f"__{k}") for k in keys], "__carried")
    same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in keys])
    return rows.join(named, same).drop(*[f"__{k}" for k in keys])


def neighbour(df: DataFrame, by: list[str], cell: str, order: list[str], value: str, name: str, after: bool = False) -> DataFrame:
    """Add ``name``: a struct with the ``value`` of the row before (or ``after``) on the same line, null if there is none.

    ``order`` must be a total order of a line's rows.
    """
    step, end = (F.lead, F.min_by) if after else (F.lag, F.max_by)
    inside = step(F.struct(value)).over(Window.partitionBy(*by, cell).orderBy(*order))
    cells = df.groupBy(*by, cell).agg(end(F.struct(value), F.struct(*order)).alias("__end"))
    cells = cells.withColumn("__carried", step("__end").over(Window.partitionBy(*by).orderBy(cell)))
    return _joined(df.withColumn(name, inside), cells, [*by, cell]).withColumn(name, F.coalesce(name, "__carried")).drop("__carried")


def running(
    df: DataFrame, by: list[str], cell: str, order: str, value: str, name: str,
    over: Callable[[str], Column] = F.sum, both: Callable[[Column, Column], Column] = lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)),
) -> DataFrame:
    """Add ``name``: ``over`` (by default the sum) of ``value`` from the start of the line up to each row.

    ``both`` combines that of the earlier cells with that inside the cell.
    """
    inside = Window.partitionBy(*by, cell).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*by).orderBy(cell).rowsBetween(Window.unboundedPreceding, -1)
    cells = df.groupBy(*by, cell).agg(over(value).alias("__sum")).withColumn("__carried", over("__sum").over(earlier))
    return _joined(df.withColumn(name, over(value).over(inside)), cells, [*by, cell]).withColumn(
        name, both(F.col("__carried"), F.col(name))).drop("__carried")
