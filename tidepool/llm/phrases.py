"""Phrases: words that stand together far more often than chance would put them there.

A phrase is frequent only if every two neighbours in it are.  So a first reading counts words and
pairs of neighbours, by hash, to make a filter of the frequent ones; a second one counts the longer
phrases that pass it.  The third reading, which needs the text itself, is left with little else
than frequent phrases.

The counts are then kept as two streams of sorted rows: in prefix order, where each phrase meets
what it begins with, and in suffix order, where it meets what it ends with.  Both are merged in
step with the sorted counts, which gives the left and right counts of every cut of a phrase, and
tells which phrases only ever occur inside a longer one.  No table of counts is held in memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.frames import stored, table
from tidepool.llm.textblocks import LOWER, by_block, mixed, word_bounds, word_hashes
from tidepool.operators.ranking import top_n
from tidepool.session import bound_batches

LONGEST = 5
LEAST_COUNT = 100
MOST_PHRASES = 2000

CUTS = np.zeros(256, bool)
CUTS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
BETWEEN = CUTS.copy()
BETWEEN[[0x20, 0x09]] = True

# Words and pairs of so many bytes of text are summed up together.
BUCKET_BYTES = 1 << 25
# A task passes its counts on when it holds so many.
HELD = 1 << 22
# A filter has 64 bits for each frequent phrase, up to 16 MB; a fuller one passes more, never fewer.
LEAST_BITS, MOST_BITS = 1 << 16, 1 << 27

_WEIGHTS = np.random.default_rng(17).integers(1, 1 << 63, LONGEST, dtype=np.uint64) | np.uint64(1)


class Words:
    """The words of some texts, in lower case: where they are, their hashes, and how far each piece of text goes on."""

    def __init__(self, languages: list[str], data: np.ndarray, starts: np.ndarray):
        self.data = LOWER[data]
        self.begin, self.end, first = word_bounds(self.data, starts, BETWEEN)
        self.language = np.repeat(np.arange(len(languages)), np.diff(first))
        salt = np.array([int.from_bytes(blake2b(x.encode(), digest_size=8).digest(), "little") for x in languages], np.uint64)
        self._words = word_hashes(self.data, self.begin, self.end) ^ salt[self.language]
        turns = np.zeros(len(data) + 1, np.int64)
        turns[:-1] = CUTS[data]
        np.add.at(turns, starts[:-1], 1)
        piece = np.cumsum(turns)[self.begin]
        # The number of words from each one to the end of its piece.
        last = np.append(np.flatnonzero(np.diff(piece)), len(piece) - 1)
        self.ahead = last[np.searchsorted(last, np.arange(len(piece)))] - np.arange(len(piece)) + 1

    def phrases(self, size: int, at: np.ndarray) -> np.ndarray:
        """The hashes of the phrases of ``size`` words that begin at some words."""
        sums = np.full(len(at), size, np.uint64)
        for i in range(size):
            sums += self._words[at + i] * _WEIGHTS[i]
        return mixed(sums)

    def texts(self, size: int, at: np.ndarray) -> pa.Array:
        """The phrases themselves, with one space between words."""
        sizes = self.end[at[:, None] + np.arange(size)] - self.begin[at[:, None] + np.arange(size)] + 1
        ends = np.cumsum(sizes.ravel())
        source = np.repeat(self.begin[at[:, None] + np.arange(size)].ravel() - ends + sizes.ravel(), sizes.ravel()) + np.arange(ends[-1] if len(ends) else 0)
        out = np.append(self.data, np.uint8(32))[source]
        out[ends - 1] = 32
        # Each phrase without the space behind its last word.
        keep = np.ones(len(out), bool)
        keep[ends[size - 1:: size] - 1] = False
        offsets = np.concatenate([[0], np.cumsum(sizes.sum(1) - 1)]).astype(np.int64)
        return pa.LargeStringArray.from_buffers(len(at), pa.py_buffer(offsets), pa.py_buffer(out[keep])).cast(pa.string())


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each key once, in order, with the sum of its counts."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    return keys[first], np.add.reduceat(counts[order], first) if len(first) else counts[:0]


def _counted(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys = np.sort(keys)
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    return keys[first], np.diff(np.append(first, len(keys))).astype(np.uint32)


COUNTS = pa.schema([("bucket", pa.int32()), ("keys", pa.binary()), ("counts", pa.binary())])


class _CountHashes:
    """Counts words and pairs of neighbours by hash, packed by bucket: a bucket is a range of hashes.

    With a filter of pairs, it counts longer phrases instead, if all pairs in them pass.
    """

    def __init__(self, bits: int, longest: int, passing: np.ndarray | None = None):
        self._bits, self._longest, self._passing, self._held = bits, longest, passing, []

    def __call__(self, rows, data, starts):
        words = Words(rows.column("lang").to_pylist(), data, starts)
        pairs = np.flatnonzero(words.ahead > 1)
        if self._passing is None:
            self._held += [words.phrases(1, np.arange(len(words.begin))), words.phrases(2, pairs)]
        else:
            at = pairs[_passes(self._passing, words.phrases(2, pairs))]
            good = np.zeros(len(words.begin), bool)
            good[at] = True
            for size in range(3, self._longest + 1):
                at = at[words.ahead[at] >= size]
                at = at[good[at + size - 2]]
                self._held.append(words.phrases(size, at))
        return self.finish() if sum(map(len, self._held)) > HELD else [[], [], []]

    def finish(self):
        keys, counts = _counted(np.concatenate([np.zeros(0, np.uint64), *self._held]))
        self._held = []
        edges = np.searchsorted(keys, np.arange(1 << self._bits, dtype=np.uint64) << np.uint64(64 - self._bits)) if self._bits else np.zeros(1, np.int64)
        spans = [(i, a, b) for i, (a, b) in enumerate(zip(edges.tolist(), [*edges[1:].tolist(), len(keys)])) if a < b]
        return [[i for i, _, _ in spans], [keys[a:b].tobytes() for _, a, b in spans], [counts[a:b].tobytes() for _, a, b in spans]]


def _frequent(batches, least: int) -> Iterator[pa.RecordBatch]:
    """The hashes counted often enough, one bucket at a time; rows come sorted by bucket."""
    def found() -> pa.RecordBatch:
        keys, counts = _summed(np.frombuffer(b"".join(k for k, _ in held), np.uint64), np.frombuffer(b"".join(c for _, c in held), np.uint32).astype(np.int64))
        return pa.RecordBatch.from_arrays([pa.array(keys[counts >= least].view(np.int64))], ["key"])

    now, held = None, []
    for batch in batches:
        for bucket, keys, counts in zip(*(c.to_pylist() for c in batch.columns)):
            if bucket != now and held:
                yield found()
                held = []
            now = bucket
            held.append((keys, counts))
    if held:
        yield found()


def _filter(keys: DataFrame) -> np.ndarray:
    """One bit for each hash, as bytes; a power of two of them."""
    count, bits = keys.count(), LEAST_BITS
    while bits < min(64 * count, MOST_BITS):
        bits *= 2
    at = F.pmod("key", F.lit(bits)) + 1
    rows = keys.groupBy((F.bitmap_bucket_number(at) - 1).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("bitmap")).collect()
    out = np.zeros((bits // (1 << 15), 1 << 12), np.uint8)
    for r in rows:
        out[r.bucket] = np.frombuffer(r.bitmap, np.uint8)
    return out.ravel()


def _passes(passing: np.ndarray, keys: np.ndarray) -> np.ndarray:
    at = keys & np.uint64(8 * len(passing) - 1)
    return (passing[(at >> np.uint64(3)).astype(np.int64)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1


# Phrases of one bucket travel in one row: a task meets most frequent phrases.
PACKED = pa.schema([("bucket", pa.int32()), ("lang", pa.list_(pa.string())), ("phrase", pa.list_(pa.string())), ("n", pa.list_(pa.int64()))])
PHRASES = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("n", pa.int64())])


def _by_phrase(tables: list[pa.Table]) -> pa.Table:
    """Each phrase once, with the sum of its counts."""
    if not tables:
        return PHRASES.empty_table()
    return pa.concat_tables(tables).group_by(["lang", "phrase"]).aggregate([("n", "sum")]).rename_columns(PHRASES.names)


def _often(batches, least: int) -> Iterator[pa.RecordBatch]:
    """The phrases counted often enough, and the empty one, bucket by bucket; rows come sorted by bucket."""
    def found() -> Iterator[pa.RecordBatch]:
        sums = _by_phrase(held)
        yield from sums.filter((pc.field("n") >= least) | (pc.field("phrase") == "")).to_batches()

    now, held = None, []
    for batch in batches:
        for i, bucket in enumerate(batch.column("bucket").to_pylist()):
            if bucket != now and held:
                yield from found()
                held = []
            now = bucket
            held.append(pa.table([batch.column(c).slice(i, 1).flatten() for c in PHRASES.names], schema=PHRASES))
    if held:
        yield from found()


class _CountPhrases:
    """Counts the phrases that pass the filter with all they begin with; the empty phrase counts all words."""

    def __init__(self, passing: np.ndarray, longest: int, bits: int):
        self._passing, self._longest, self._bits, self._held = passing, longest, bits, []

    def __call__(self, rows, data, starts):
        languages = rows.column("lang").to_pylist()
        words = Words(languages, data, starts)
        held = np.bincount(words.language, minlength=len(languages))
        names = pa.array(languages, pa.string())
        self._held.append(pa.table([names, pa.array([""] * len(names), pa.string()), pa.array(held)], schema=PHRASES))
        at = np.arange(len(words.begin))
        for size in range(1, self._longest + 1):
            at = at[words.ahead[at] >= size]
            keys = words.phrases(size, at)
            good = _passes(self._passing, keys)
            at, keys = at[good], keys[good]
            if not len(at):
                break
            order = np.argsort(keys)
            first = np.flatnonzero(np.append(True, keys[order][1:] != keys[order][:-1]))
            one = at[order[first]]
            self._held.append(pa.table([names.take(pa.array(words.language[one])), words.texts(size, one),
                                        pa.array(np.diff(np.append(first, len(at))))], schema=PHRASES))
        return self._summed() if sum(map(len, self._held)) > HELD // 8 else [[], [], [], []]

    def _summed(self, all_of_it: bool = False):
        sums = _by_phrase(self._held)
        self._held = [sums]
        if not len(sums) or not all_of_it and len(sums) < HELD // 16:
            return [[], [], [], []]
        self._held = []
        bucket = np.array([crc32(x.encode()) for x in sums.column("phrase").to_pylist()], np.int64) & ((1 << self._bits) - 1)
        order = np.argsort(bucket, kind="stable")
        first = np.flatnonzero(np.append(True, np.diff(bucket[order]) > 0))
        offsets = pa.array(np.append(first, len(order)), pa.int32())
        sorted_ = sums.take(pa.array(order)).combine_chunks()
        return [bucket[order][first], *[pa.ListArray.from_arrays(offsets, pa.concat_arrays(c.chunks)) for c in sorted_.columns]]

    def finish(self):
        return self._summed(all_of_it=True)


def phrase_counts(documents: DataFrame, longest: int = LONGEST, least: int = LEAST_COUNT) -> DataFrame:
    """``lang, phrase, n`` of every phrase of up to ``longest`` words that occurs ``least`` times, and of all words as the empty phrase."""
    bound_batches(documents.sparkSession)
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = (size // BUCKET_BYTES).bit_length()

    def frequent(passing: np.ndarray | None = None) -> DataFrame:
        hashes = documents.mapInArrow(by_block(lambda: _CountHashes(bits, longest, passing), COUNTS), "bucket int, keys binary, counts binary")
        return stored(hashes.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(lambda x: _frequent(x, least), "key long"), "frequent")

    pairs = frequent()
    passing = _filter(pairs.union(frequent(_filter(pairs))))
    counted = documents.mapInArrow(by_block(lambda: _CountPhrases(passing, longest, bits), PACKED), "bucket int, lang array<string>, phrase array<string>, n array<long>")
    return stored(counted.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(
        lambda x: _often(x, least), "lang string, phrase string, n long"), "phrase-counts")


def phrases(documents: DataFrame, language: str = "lang", text: str = "text", longest: int = LONGEST, least: int = LEAST_COUNT,
            most: int = MOST_PHRASES) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``most`` strongest phrases of each language.

    Texts are taken in lower case (A-Z) and cut at ``.,;:!?`` and line ends; words lie between
    spaces and tabs.  A phrase has two to ``longest`` words and occurs ``a`` times, ``least`` or more.
    Cut in two, its parts occur ``l`` and ``r`` times among the ``n`` words of the language, and score
    1000 * a * n / (l * r), rounded down; the cut with the lowest score counts, the first of equal
    ones.  Phrases that never occur outside a longer one are left out.

    A null language is ``und``.  Null and empty texts hold no words, long ones are read whole, and
    repeated rows count each time.  Other columns are ignored.
    """
    counts = phrase_counts(documents.select(F.coalesce(language, F.lit("und")).alias("lang"), F.col(text).alias("text")), longest, least)
    words = F.split("phrase", " ")
    size = F.size(words)
    cut = counts.where(F.instr("phrase", " ") > 0).select("lang", "phrase", F.col("n").alias("a"), words.alias("words"), F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cut = cut.select("lang", "phrase", "a", "k", F.size("words").alias("size"), F.array_join(F.slice("words", F.lit(1), F.col("k")), " ").alias("head"),
                     F.array_join(F.slice("words", F.col("k") + 1, F.size("words")), " ").alias("tail"))
    # In prefix order, then in suffix order; both sides of a merge are sorted streams.
    heads = counts.select("lang", F.col("phrase").alias("head"), F.col("n").alias("l"))
    tails = counts.select("lang", F.col("phrase").alias("tail"), F.col("n").alias("r"))
    cut = stored(cut.join(heads.hint("merge"), ["lang", "head"]).join(tails.hint("merge"), ["lang", "tail"]), "cut-phrases")
    # A part with the count of the whole, one word longer, never occurs without that word.
    inside = cut.where((F.col("k") == F.col("size") - 1) & (F.col("l") == F.col("a"))).select("lang", F.col("head").alias("phrase")).union(
        cut.where((F.col("k") == 1) & (F.col("r") == F.col("a"))).select("lang", F.col("tail").alias("phrase"))).distinct()
    totals = counts.where("phrase = ''").select("lang", "n")
    whole = {c: F.col(c).cast("decimal(19,0)") for c in "alrn"}
    scored = cut.join(totals, "lang").withColumns({f"whole_{c}": x for c, x in whole.items()}).withColumn(
        "score", F.expr("(whole_a * whole_n * 1000) div (whole_l * whole_r)"))
    lowest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    strong = lowest.join(inside.hint("merge"), ["lang", "phrase"], "left_anti").select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    ranked = top_n(strong, most, [F.col("score").desc(), F.col("a").desc(), F.col("phrase").asc()], by=["lang"])
    return ranked.select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of each language in the documents."""
    return phrases(table(spark, folder, "documents"))
