"""Tokens and word counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.functions.text import space_tokens


def tokens(df: DataFrame, text: str = "text", keep: list[str] | None = None, position: str | None = None) -> DataFrame:
    """One row per space-separated token of ``text``, in a ``word`` column.

    With ``position`` the token's index within its text (0 first) is kept as well.  Cast,
    split and explode fuse into the scan's code-generated stage.
    """
    keep = list(keep or [])
    if position:
        return df.select(*keep, F.posexplode(space_tokens(text)).alias(position, "word")).withColumn(
            position, F.col(position).cast("int")
        )
    return df.select(*keep, F.explode(space_tokens(text)).alias("word"))


def word_counts(df: DataFrame, text: str = "text", by: list[str] | None = None) -> DataFrame:
    """Count tokens equal to each word, per ``by`` group: columns ``by..., word, n``.

    The count is partial-aggregated before the shuffle, so a very common word costs one row
    per map task, not one per occurrence.
    """
    by = list(by or [])
    return tokens(df, text, keep=by).groupBy(*by, "word").agg(F.count(F.lit(1)).alias("n"))
