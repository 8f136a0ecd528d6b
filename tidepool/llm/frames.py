"""Small helpers the corpus operators share: inputs, shared tables and column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.session import stored

# A filter has 64 bits for each hash, within these bounds (8 to 256 KB).
LEAST_BITS, MOST_BITS = 1 << 16, 1 << 21

__all__ = ["hash_filter", "let", "lower_ascii", "sampled", "split_by_id", "stored", "table", "text_key", "without"]

ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` refers to it.

    A plain reference from inside a lambda is inlined by the optimizer and computed again
    for every element.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case, every other letter as it is.  Pure ASCII texts take the fast built-in."""
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        F.translate(text, ASCII_UPPER, ASCII_UPPER.lower())
    )


def hash_filter(df: DataFrame, column: str, count: int) -> Callable[[Column], Column]:
    """A test that is true for every hash in ``column`` and false for most others.

    One bit per hash goes into a constant of at most 256 KB, so the test runs inside a scan and
    spares a later join most rows.  ``count`` is the number of hashes; many more than the bits
    make the test pass more rows, never fewer.
    """
    bits = LEAST_BITS
    while bits < min(64 * count, MOST_BITS):
        bits *= 2
    at = F.pmod(column, F.lit(bits))
    rows = (
        df.select((at / 64).cast("int").alias("word"), (at % 64).cast("int").alias("bit"))
        .groupBy("word").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("value")).toArrow()
    )
    held = dict(zip(*(c.to_pylist() for c in rows.columns)))
    words = F.split(F.lit(",".join(str(held.get(i, 0)) for i in range(bits // 64))), ",").cast("array<bigint>")
    return lambda h: let(F.pmod(h, F.lit(bits)), lambda b: F.getbit(
        F.element_at(words, F.shiftright(b, 6).cast("int") + 1), (b % 64).cast("int")) == 1)


def text_key() -> Column:
    """A checksum of the text: names what was found in it even where ids are null or repeat."""
    return F.sha2("text", 256)


def split_by_id(documents: DataFrame, ids: DataFrame, by: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """The documents that cannot be among ``ids``, and those that may be, which alone need a join.

    ``ids`` has a column ``doc_id`` and is read twice, so it should be a stored table.  With ``by``,
    it holds values of that instead of the documents' own ids.
    """
    own = F.xxhash64("doc_id" if by is None else by)
    may_be = hash_filter(ids.select(F.xxhash64("doc_id").alias("h")), "h", ids.count())(own)
    return documents.where(~may_be), documents.where(may_be)


def without(documents: DataFrame, ids: DataFrame, by: Column | None = None) -> DataFrame:
    """The documents whose ``doc_id`` (or ``by``) is not among ``ids``; only few texts are shuffled."""
    ids = stored(ids.distinct(), "left-out")
    clear, other = split_by_id(documents, ids, by)
    ids = ids.withColumnRenamed("doc_id", "left_out_id")
    return clear.union(other.join(ids, (other["doc_id"] if by is None else by) == ids["left_out_id"], "left_anti"))


def sampled(ids: DataFrame, count: int) -> DataFrame:
    """At most ``count`` rows, chosen by a hash of ``doc_id``: the same ones on every run.

    Small enough to broadcast, by its bound.
    """
    return F.broadcast(ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(count))
