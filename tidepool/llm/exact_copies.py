"""Exact copies of texts, found without shuffling the texts that have none.

Every text has a bit in a filter, chosen by its checksum.  The first pass sets the bits that two
or more texts share.  The second pass tests every row: one whose bit is not set has no copy and
passes straight through, and only the others, copies and a few more, are shuffled and grouped.

A filter has eight bits for each row.  Tables for which that is more than one executor should
hold are dealt into slices by checksum, each with a filter of its own, so a filter always fits
and tells as well as that of a small table.  All steps are Spark's own functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.frames import stored, table

BITS_A_ROW = 8
# The filter of a slice is broadcast: 128 MB at most.
LEAST_BITS, MOST_BITS = 1 << 16, 1 << 30


def _bit(bits: int) -> Column:
    # The bitmap functions count from 1.
    return F.pmod(F.xxhash64("digest"), F.lit(bits)) + 1


def _shared_bits(rows: DataFrame, bits: int) -> DataFrame:
    """``slice, bucket, bitmap``: the bits that two or more rows have, in buckets of 4 KB."""
    hits = rows.groupBy("slice", _bit(bits).alias("bit")).agg(F.count("*").alias("n")).where("n > 1")
    return hits.groupBy("slice", F.bitmap_bucket_number("bit").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bitmap"))


def _may_repeat(bits: int) -> Column:
    """Whether the bit of a row is set in the bucket joined to it."""
    place = F.bitmap_bit_position(_bit(bits))
    byte = F.conv(F.hex(F.substring("bitmap", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    return F.coalesce(F.getbit(byte, (place % 8).cast("int")) == 1, F.lit(False))


def exact_copies(documents: DataFrame, key: str = "doc_id", text: str = "text", keep: tuple[Column, ...] = ()) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` and the columns in ``keep`` for every row.

    Texts are equal when all their characters are; a null text equals an empty one.  Of equal
    texts the row with the largest id stays: ``keep_id`` is that id, ``group_size`` the number of
    rows.  If several rows have that id and text, exactly one of them is ``kept``.  Rows without
    an id stay only if no row with an equal text has one.  Texts of any length are read whole.
    Other columns are ignored.
    """
    count = documents.count()
    bits = LEAST_BITS
    while bits < min(BITS_A_ROW * count, MOST_BITS):
        bits *= 2
    slices = -(-BITS_A_ROW * count // bits) or 1
    digest = F.sha2(F.coalesce(F.col(text), F.lit("")), 256)
    rows = documents.select(F.col(key).alias("doc_id"), digest.alias("digest"), *([F.struct(*keep).alias("other")] if keep else []))
    rows = rows.withColumns({"row": F.monotonically_increasing_id(), "slice": F.pmod(F.xxhash64("digest", F.lit(1)), F.lit(slices)).cast("int")})
    # Stored by slice, so each is read alone; from here on a row keeps its number.
    rows = stored(rows, "texts", by=["slice"] if slices > 1 else [])
    shared = stored(_shared_bits(rows, bits), "shared-bits")

    def tested(part: int) -> DataFrame:
        held = F.broadcast(shared.where(F.col("slice") == part).drop("slice"))
        return rows.where(F.col("slice") == part).withColumn("bucket", F.bitmap_bucket_number(_bit(bits))).join(held, "bucket", "left")

    both = reduce(DataFrame.union, (tested(part) for part in range(slices))).withColumn("again", _may_repeat(bits))
    names = ["doc_id", "digest", "row", *(["other"] if keep else [])]
    alone = both.where(~F.col("again")).select(*names, F.lit(None).cast("struct<doc_id:bigint,row:bigint>").alias("last"), F.lit(1).cast("long").alias("n"))
    again = both.where("again").select(*names)
    groups = stored(again.groupBy("digest").agg(F.max(F.struct("doc_id", "row")).alias("last"), F.count("*").alias("n")).where("n > 1"), "copies")
    found = again.join(groups, "digest", "left").select(*names, "last", F.coalesce("n", F.lit(1)).alias("n"))
    return alone.union(found).select(
        "doc_id", F.when(F.col("n") > 1, F.col("last.doc_id")).otherwise(F.col("doc_id")).alias("keep_id"), F.col("n").alias("group_size"),
        ((F.col("n") == 1) | (F.col("last.row") == F.col("row"))).alias("kept"), F.col("digest").alias("text_sha256"),
        *(["other.*"] if keep else []))


def distinct_texts(documents: DataFrame) -> DataFrame:
    """One row of each text, with all its columns: the one with the largest ``doc_id``."""
    whole = F.struct(*[documents[c] for c in documents.columns]).alias("whole")
    return exact_copies(documents, keep=(whole,)).where("kept").select("whole.*")


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy of it that stays."""
    return exact_copies(table(spark, folder, "documents"))
