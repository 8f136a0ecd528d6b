"""Benchmark decontamination: find and remove training text that repeats benchmark passages.

Both sides are normalised to lower-case words.  Every window of ``n`` consecutive benchmark
words is hashed; a bitmap of those hashes, of bounded size, is part of the scan of the
documents, so only the few windows that may match leave the scan.  They are then joined to
the benchmark windows on the hash and compared word by word.  Only DataFrame functions run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.frames import hash_filter, let, lower_ascii, stored, table, text_key, without

# Words are runs of digits, letters and all characters beyond ASCII.
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

WINDOW = 13
# Up to so many windows, about 30 MB, the join broadcasts them; beyond, both sides shuffle.
BROADCAST_WINDOWS = 200_000


def words(text: Column) -> Column:
    """The normalised words of a text, in order; none for null."""
    return F.filter(F.split(lower_ascii(F.coalesce(text, F.lit(""))), GAP), lambda w: w != "")


def _phrase(tokens: Column, start: Column, size) -> Column:
    return F.array_join(F.slice(tokens, start, size), " ")


def _window_hash(hashes: Column, start: Column, size) -> Column:
    return F.xxhash64(F.slice(hashes, start, size))


def benchmark_windows(benchmark: DataFrame, n: int = WINDOW, item: str = "item_id", text: str = "text") -> DataFrame:
    """One row per distinct window of each item: item_id, size, hash, phrase.

    An item of fewer than ``n`` words is one window of its own size; one without words has none.
    """
    def of(tokens: Column) -> Column:
        size = F.least(F.size(tokens), F.lit(n))
        return let(F.transform(tokens, lambda w: F.xxhash64(w)), lambda h: F.transform(
            F.sequence(F.lit(1), F.size(tokens) - size + 1),
            lambda i: F.struct(size.alias("size"), _window_hash(h, i, size).alias("hash"),
                               _phrase(tokens, i, size).alias("phrase")),
        ))

    tokens = words(F.col(text))
    return (
        benchmark.select(F.col(item).cast("string").alias("item_id"), let(
            tokens, lambda w: F.when(F.size(w) > 0, of(w))).alias("windows"))
        .select("item_id", F.explode("windows").alias("w"))
        .select("item_id", "w.size", "w.hash", "w.phrase")
        .distinct()
    )


def contamination(
    documents: DataFrame, benchmark: DataFrame, n: int = WINDOW, share: float = 0.05,
    key: str = "doc_id", text: str = "text",
) -> DataFrame:
    """How far each document repeats benchmark text.

    Returns one row per document id: ``doc_id, n_words, n_hit`` (words inside any occurrence
    of a benchmark window), ``spans`` (covered runs of word positions, from 0, end exclusive),
    ``items`` (ids of items with an occurring window, as sorted strings) and ``contaminated``
    (hits make up at least ``share`` of the words).  Null and empty texts have no words and no
    hits; an item with a null id counts as a hit but names no item.  Rows that repeat an id are
    taken for copies of one document.  Other columns are ignored.
    """
    windows = stored(benchmark_windows(benchmark, n), "benchmark-windows")
    facts = windows.groupBy("size").count().collect()  # at most n rows
    total = sum(r["count"] for r in facts)

    docs = documents.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    if facts:
        may_hold = hash_filter(windows, "hash", total)

        def may_match(hashes: Column, size: int):
            return lambda i: may_hold(_window_hash(hashes, i, size))

        def candidates(tokens: Column) -> Column:
            return let(F.transform(tokens, lambda w: F.xxhash64(w)), lambda h: F.concat(*[
                F.transform(
                    F.when(F.size(tokens) >= size, F.filter(
                        F.sequence(F.lit(1), F.size(tokens) - size + 1), may_match(h, size),
                    )).otherwise(F.array().cast("array<int>")),
                    lambda i: F.struct(
                        (i - 1).alias("start"), F.lit(size).alias("size"),
                        _window_hash(h, i, size).alias("hash"), _phrase(tokens, i, size).alias("phrase")),
                ) for size in sorted(r["size"] for r in facts)
            ]))

        found = let(words(F.col("text")), lambda w: F.struct(F.size(w).alias("n_words"), candidates(w).alias("seen")))
        seen = (
            docs.select("doc_id", found.alias("f"))
            .select("doc_id", "f.n_words", F.explode_outer("f.seen").alias("s"))
            .select("doc_id", "n_words", "s.start", "s.size", "s.hash", "s.phrase")
        )
        known = windows.groupBy("size", "hash", "phrase").agg(F.collect_set("item_id").alias("ids"))
        if total <= BROADCAST_WINDOWS:
            known = F.broadcast(known)
        hits = seen.join(known, ["size", "hash", "phrase"], "left").select(
            "doc_id", "n_words", "ids", F.when(F.col("ids").isNotNull(), F.struct("start", "size")).alias("hit"))
    else:
        hits = docs.select("doc_id", F.size(words(F.col("text"))).alias("n_words"), F.lit(None).cast("array<string>").alias("ids"),
                           F.lit(None).cast("struct<start:int,size:int>").alias("hit"))
    spans = _merged(F.array_sort("hits"))
    return (
        hits.groupBy("doc_id")
        .agg(F.max("n_words").cast("long").alias("n_words"), F.collect_set("hit").alias("hits"), F.collect_set("ids").alias("ids"))
        .select("doc_id", "n_words", spans.alias("spans"), F.array_sort(F.array_distinct(F.flatten("ids"))).alias("items"))
        .withColumn("n_hit", F.aggregate("spans", F.lit(0).cast("long"), lambda a, s: a + s["end"] - s["start"]))
        .withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") >= F.lit(share) * F.col("n_words")))
        .select("doc_id", "n_words", "n_hit", "spans", "items", "contaminated")
    )


def _merged(hits: Column) -> Column:
    """Sorted (start, size) hits as disjoint runs.

    A hit opens a run where the furthest end before it lies before its start, so one pass that
    carries the furthest end finds the runs' starts.
    """
    empty = F.struct(F.array().cast("array<struct<start:int,end:int>>").alias("runs"),
                     F.lit(-1).alias("start"), F.lit(-1).alias("end"))

    def add(a: Column, h: Column) -> Column:
        end = h["start"] + h["size"]
        run = F.array(F.struct(a["start"].alias("start"), a["end"].alias("end")))
        return F.when(h["start"] <= a["end"], F.struct(
            a["runs"].alias("runs"), a["start"].alias("start"), F.greatest(a["end"], end).alias("end"),
        )).otherwise(F.struct(
            F.when(a["end"] < 0, a["runs"]).otherwise(F.concat(a["runs"], run)).alias("runs"),
            h["start"].alias("start"), end.alias("end"),
        ))

    return F.aggregate(hits, empty, add, lambda a: F.when(a["end"] < 0, a["runs"]).otherwise(
        F.concat(a["runs"], F.array(F.struct(a["start"].alias("start"), a["end"].alias("end"))))))


def without_contaminated(documents: DataFrame, benchmark: DataFrame, n: int = WINDOW, share: float = 0.05) -> DataFrame:
    """The documents, with all their columns, that do not repeat the benchmark; see ``contamination``."""
    found = contamination(documents.select(text_key().alias("doc_id"), "text"), benchmark, n, share)
    return without(documents, found.where("contaminated").select("doc_id"), text_key())


def without_passages(documents: DataFrame, benchmark: DataFrame, n: int = WINDOW) -> DataFrame:
    """``doc_id, text`` with every covered run of words cut out, each word with the gap after it."""
    spans = contamination(documents, benchmark, n).select("doc_id", "spans")
    text = F.coalesce(F.col("text"), F.lit(""))
    word = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+[^0-9A-Za-z\x{80}-\x{10FFFF}]*"
    lead = F.regexp_extract(text, r"^[^0-9A-Za-z\x{80}-\x{10FFFF}]*", 0)
    kept = let(F.regexp_extract_all(text, F.lit(word), F.lit(0)), lambda w: F.array_join(F.filter(
        w, lambda _, i: ~F.exists("spans", lambda s: (i >= s["start"]) & (i < s["end"]))), ""))
    return documents.select("doc_id", "text").join(spans, "doc_id", "left").select(
        "doc_id", F.when(F.size("spans") > 0, F.concat(lead, kept)).otherwise(F.col("text")).alias("text"))


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its share of benchmark text, in windows of 13 words."""
    found = contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"),
        "spans",
    )
