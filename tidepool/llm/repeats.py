"""Removal of passages that an earlier document already holds, byte for byte.

Every string of 50 bytes has one seed: of the 16-byte strings inside it, the one with the least
hash.  Equal strings have equal seeds, so only strings that share a seed need comparing, and
neighbouring strings with the same seed travel together as one stretch of text.

Stretches that are equal as a whole are settled by their hash.  Of the others, those that may
overlap meet by seed, and their suffixes are sorted: prefix hashes give the common beginning of
any two suffixes by binary search, so a comparison in the merge sort takes a few steps however
long the texts are.  Neighbours in that order with 50 equal bytes, checked byte by byte, repeat.

A passage may stand in a third of all documents.  Of equal stretches that a task meets together
only the first goes on to be compared, the others are known to repeat.  Where very many different
stretches share a seed, as at the edges of such a passage, each of their strings is compared by
itself, so they are spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.frames import split_by_id, stored, table, without
from tidepool.llm.textblocks import PrefixHash, by_block, mixed

LENGTH = 50
SEED = 16
# Texts of so many bytes share a bucket, whose stretches one task compares at once.
BUCKET_BYTES = 1 << 22
# With more different stretches than this, a seed is split into strings.
MOST_STRETCHES = 4096
SPLIT = np.uint64(1 << 63)


def stretches(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of strings with the same seed: their text, first byte, end, seed and hash."""
    counts = np.maximum(0, np.diff(starts) - LENGTH + 1)
    if not counts.sum():
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    hashes = PrefixHash(data)
    at = np.arange(len(data) - SEED + 1)
    least = mixed(hashes(at, at + SEED))
    # The minimum over a window of so many seeds, from minima over powers of two.
    spread, width = LENGTH - SEED + 1, 1
    while 2 * width <= spread:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[: len(least) - (spread - width)], least[spread - width:])
    text = np.repeat(np.arange(len(counts)), counts)
    window = np.arange(len(text)) + np.repeat(starts[:-1] - np.cumsum(counts) + counts, counts)
    least = least[window]
    new = np.ones(len(window), bool)
    new[1:] = (least[1:] != least[:-1]) | (text[1:] != text[:-1])
    begin = np.flatnonzero(new)
    a, b = window[begin], window[np.append(begin[1:], len(window)) - 1] + LENGTH
    # 48 bits of a seed are enough to bring stretches together.
    return text[begin], a, b, least[begin] >> np.uint64(16), mixed(hashes(a, b) + (b - a).astype(np.uint64))


def common(hashes: PrefixHash, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many bytes, up to LENGTH, the suffixes at ``a`` and ``b`` have in common: a binary search by hash."""
    length = np.zeros(len(a), np.int64)
    step = 1 << (LENGTH.bit_length() - 1)
    while step:
        fits = length + step <= LENGTH
        grown = np.where(fits, length + step, length)
        length = np.where(fits & (hashes(a, a + grown) == hashes(b, b + grown)), grown, length)
        step //= 2
    return length


def suffix_order(data: np.ndarray, hashes: PrefixHash, at: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sorts the suffixes at ``at`` by their first LENGTH bytes, within consecutive groups of the given sizes.

    A bottom-up merge sort of all groups at once: an element's place in a merged run is its own
    rank plus its rank in the other run, found by binary search.
    """
    order = np.arange(len(at))
    group = np.repeat(np.cumsum(sizes) - sizes, sizes)
    size = np.repeat(sizes, sizes)
    rank = order - group
    width = 1
    while width < sizes.max(initial=0):
        live = np.flatnonzero(size > width)
        mine, base = rank[live], group[live]
        run = mine // width
        other = (run ^ 1) * width
        low = np.minimum(other, size[live])
        high = np.minimum(other + width, size[live])
        first = low.copy()
        right = (run & 1).astype(bool)
        own = at[order[live]]
        while (open_ := np.flatnonzero(low < high)).size:
            middle = (low[open_] + high[open_]) // 2
            a, b = own[open_], at[order[base[open_] + middle]]
            same = common(hashes, a, b)
            end = np.minimum(same, LENGTH - 1)
            # Ties: what stood in the left run stays first.
            after = np.where(same == LENGTH, right[open_], data[b + end] < data[a + end])
            low[open_] = np.where(after, middle + 1, low[open_])
            high[open_] = np.where(after, high[open_], middle)
        place = base + (run // 2) * 2 * width + mine % width + low - first
        moved = order[live]
        order[place] = moved
        width *= 2
    return order


def _planes(x: np.ndarray) -> bytes:
    """The first bytes of all values, then the second ones and so on: alike ones compress well."""
    return np.ascontiguousarray(x.view(np.uint8).reshape(-1, x.itemsize).T).tobytes()


def _values(parts: tuple[bytes, ...], kind: str) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.concatenate([np.zeros(0, kind), *(
        np.ascontiguousarray(np.frombuffer(p, np.uint8).reshape(size, -1).T).view(kind).ravel() for p in parts)])


def packed(bucket: np.ndarray, *columns: np.ndarray) -> list:
    """One row for each bucket, with its part of every column as bytes: a shuffle moves few, large rows."""
    order = np.argsort(bucket, kind="stable")
    bucket = bucket[order]
    edges = [0, *(np.flatnonzero(np.diff(bucket)) + 1).tolist(), len(bucket)] if len(bucket) else [0]
    return [bucket[edges[:-1]], *[[_planes(x[a:b]) for a, b in zip(edges, edges[1:])] for x in (c[order] for c in columns)]]


def unpacked(batches, types: str) -> Iterator[list[np.ndarray]]:
    """The columns of each bucket, one bucket at a time; rows come sorted by bucket."""
    now, held = None, []
    for batch in batches:
        for bucket, *columns in zip(*(c.to_pylist() for c in batch.columns)):
            if bucket != now and held:
                yield [_values(x, t) for x, t in zip(zip(*held), types)]
                held = []
            now = bucket
            held.append(columns)
    if held:
        yield [_values(x, t) for x, t in zip(zip(*held), types)]


def _bucket(seed: np.ndarray, buckets: int) -> np.ndarray:
    return (mixed(seed) % np.uint64(buckets)).astype(np.int32)


def _schema(*columns: str) -> pa.Schema:
    return pa.schema([("bucket", pa.int32()), *((c, pa.binary()) for c in columns)])


def _ddl(schema: pa.Schema) -> str:
    return ", ".join(f"{f.name} {'int' if f.name == 'bucket' else 'binary'}" for f in schema)


FOUND = _schema("seed", "hash", "doc", "start", "size")
# Places in documents: removed ones have seed 0, those to compare further have theirs.
PLACES = _schema("doc", "start", "size", "seed")
TEXTS = _schema("seed", "doc", "start", "size", "bytes")


def _again(digest: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether an earlier document has the same digest here, and where the first one that has it is."""
    order = np.lexsort((doc, digest))
    new = np.append(True, digest[order][1:] != digest[order][:-1])[: len(order)]
    first = np.empty(len(order), np.int64)
    first[order] = order[np.flatnonzero(new)][np.cumsum(new) - 1]
    return doc > doc[first], first


def _settled(batches, buckets: int, most: int):
    """Of stretches with the same seed: repeats of a whole one are removed, the first of each is compared further.

    A seed of 0 says that a stretch is known to repeat; a seed with more than ``most`` stretches is marked to be split.
    """
    for seed, digest, doc, start, size in unpacked(batches, "QQqii"):
        known = seed == 0
        places = packed((doc[known] % buckets).astype(np.int32), doc[known], start[known], size[known], seed[known])
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(places, PLACES.types)], schema=PLACES)
        seed, digest, doc, start, size = (x[~known] for x in (seed, digest, doc, start, size))
        if not len(seed):
            continue
        order = np.lexsort((doc, digest, seed))
        seed, digest, doc, start, size = (x[order] for x in (seed, digest, doc, start, size))
        new_seed = np.append(True, seed[1:] != seed[:-1])
        new = new_seed | np.append(True, digest[1:] != digest[:-1])
        firsts = np.flatnonzero(new)
        least = np.repeat(doc[firsts], np.diff(np.append(firsts, len(doc))))
        at = np.flatnonzero(new_seed)
        stretches, sizes = np.add.reduceat(new.astype(np.int64), at), np.diff(np.append(at, len(doc)))
        several = np.repeat((stretches > 1) & (np.minimum.reduceat(doc, at) < np.maximum.reduceat(doc, at)), sizes)
        removed = doc > least
        # A seed of 0 marks removal; the chance that a text has it is that of any one hash.
        told = np.where(removed, np.uint64(0), np.where(np.repeat(stretches > most, sizes), seed | SPLIT, seed))
        keep = removed | several
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(packed((doc[keep] % buckets).astype(np.int32), doc[keep], start[keep], size[keep], told[keep]), PLACES.types)],
            schema=PLACES)


def _compared(batches, buckets: int):
    """Sorts the suffixes of stretches with the same seed and removes what an earlier document has."""
    for seed, doc, start, size, data in unpacked(batches, "QqiiB"):
        known = seed == 0
        places = packed((doc[known] % buckets).astype(np.int32), doc[known], start[known], size[known], seed[known])
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(places, PLACES.types)], schema=PLACES)
        data = data[np.repeat(~known, size)]
        seed, doc, start, size = (x[~known] for x in (seed, doc, start, size))
        begin = np.cumsum(size, dtype=np.int64) - size
        order = np.argsort(seed, kind="stable")
        count = (size - LENGTH + 1)[order]
        which = np.repeat(order, count)
        nth = np.repeat(np.arange(len(order)), count)
        at = np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count) + begin[which]
        hashes = PrefixHash(data)
        # Only strings whose hash occurs again can repeat.
        digest = hashes(at, at + LENGTH)
        by_hash = np.argsort(digest, kind="stable")
        same = digest[by_hash][1:] == digest[by_hash][:-1]
        again = np.zeros(len(at), bool)
        again[by_hash[1:][same]] = again[by_hash[:-1][same]] = True
        if not again.any():
            continue
        all_which, all_at, digest, nth = which[again], at[again], digest[again], nth[again]
        # Monotonous text repeats within a stretch: one string stands for its equals there.
        alike = np.lexsort((digest, nth))
        first = np.append(True, (nth[alike][1:] != nth[alike][:-1]) | (digest[alike][1:] != digest[alike][:-1]))
        stands = np.empty(len(alike), np.int64)
        stands[alike] = np.cumsum(first) - 1
        which, at = all_which[alike[first]], all_at[alike[first]]
        edges = np.flatnonzero(np.append(True, seed[which][1:] != seed[which][:-1]))
        order = suffix_order(data, hashes, at, np.diff(np.append(edges, len(at))))
        which, at = which[order], at[order]
        equal = common(hashes, at[1:], at[:-1]) == LENGTH
        near = np.flatnonzero(equal)
        for part in range(0, len(near), 100_000):  # checks what the hashes say
            k = near[part: part + 100_000, None]
            equal[k[:, 0]] = (data[at[k + 1] + np.arange(LENGTH)] == data[at[k] + np.arange(LENGTH)]).all(1)
        firsts = np.flatnonzero(np.append(True, ~equal))
        least = np.repeat(np.minimum.reduceat(doc[which], firsts), np.diff(np.append(firsts, len(at))))
        gone = np.empty(len(at), bool)
        gone[order] = doc[which] > least
        gone = gone[stands]
        owner, place = all_which[gone], (all_at - begin[all_which] + start[all_which])[gone]
        # Neighbouring strings of a document become one place.
        order = np.lexsort((place, owner))
        owner, place = owner[order], place[order]
        new = np.flatnonzero(np.append(True, (owner[1:] != owner[:-1]) | (place[1:] != place[:-1] + 1))[: len(owner)])
        last = np.append(new[1:], len(owner))[: len(new)] - 1
        docs, first = doc[owner[new]], place[new].astype(np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(packed(
            (docs % buckets).astype(np.int32), docs, first, (place[last] - first + LENGTH).astype(np.int32), np.zeros(len(docs), np.uint64)), PLACES.types)],
            schema=PLACES)


class _AtText:
    """Brings places and texts of a bucket together; places come first.

    Of the places, those to remove count, or else those to compare further.
    """

    def __init__(self, removed: bool):
        self._removed = removed
        self._bucket, self._held, self._places = None, [], None

    def _of(self, doc: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        if self._places is None:
            docs, start, size, seed = (_values(x, t) for x, t in zip(zip(*self._held) if self._held else [()] * 4, "qiiQ"))
            order = np.flatnonzero((seed == 0) == self._removed)
            order = order[np.argsort(docs[order], kind="stable")]
            self._places = docs[order], start[order].astype(np.int64), size[order].astype(np.int64), seed[order]
        docs, *rest = self._places
        a, b = np.searchsorted(docs, doc), np.searchsorted(docs, doc, "right")
        return tuple(x[a:b] for x in rest)

    def texts(self, rows: pa.RecordBatch) -> Iterator[tuple]:
        """Row number, document and its places, for every row that is a text."""
        for i, (bucket, doc, *places) in enumerate(zip(*(rows.column(c).to_pylist() for c in ("bucket", "doc_id", "doc", "start", "size", "seed")))):
            if bucket != self._bucket:
                self._bucket, self._held, self._places = bucket, [], None
            if doc is None:
                self._held.append(places)
            else:
                yield i, doc, *self._of(doc)


class _Cut(_AtText):
    """The text of every stretch that is to be compared further, packed by seed.

    Stretches whose seed is to be split become strings, each with its own hash for a seed.
    """

    def __init__(self, buckets: int):
        super().__init__(removed=False)
        self._buckets = buckets

    def __call__(self, rows, data, starts):
        found = [(doc, start + starts[i], start, size, seed) for i, doc, start, size, seed in self.texts(rows) if len(start)]
        if not found:
            return [[]] * 6
        doc = np.repeat(np.array([f[0] for f in found], np.int64), [len(f[1]) for f in found])
        at, start, size, seed = (np.concatenate([f[k] for f in found]) for k in range(1, 5))
        split = seed >= SPLIT
        if split.any():
            count = size[split] - LENGTH + 1
            within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            own, string = np.repeat(doc[split], count), np.repeat(at[split], count) + within
            digest = PrefixHash(data)(string, string + LENGTH)
            again, first = _again(digest, own)
            for part in np.array_split(np.flatnonzero(again), 1 + again.sum() // 100_000):  # checks what the hashes say
                again[part] = (data[string[part, None] + np.arange(LENGTH)] == data[string[first[part], None] + np.arange(LENGTH)]).all(1)
            digest = np.where(again, np.uint64(0), (mixed(digest) >> np.uint64(16)) | np.uint64(1))
            doc, at, start, size, seed = (np.concatenate([x[~split], y]) for x, y in (
                (doc, own), (at, string), (start, np.repeat(start[split], count) + within), (size, np.full(len(own), LENGTH)), (seed, digest)))
        bucket = np.where(seed == 0, (doc % self._buckets).astype(np.int32), _bucket(seed, self._buckets))
        order = np.argsort(bucket, kind="stable")
        bucket, seed, doc, at, start, size = (x[order] for x in (bucket, seed, doc, at, start, size))
        columns = packed(bucket, seed, doc, start.astype(np.int32), size.astype(np.int32))
        chars = data[np.repeat(at - np.cumsum(size) + size, size) + np.arange(size.sum())]
        ends = np.cumsum(size)[np.append(np.flatnonzero(np.diff(bucket)), len(bucket) - 1)]
        return [*columns, [chars[a:b].tobytes() for a, b in zip([0, *ends[:-1]], ends)]]


KEPT = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()),
                  ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), ("kept", pa.binary())])


class _Remove(_AtText):
    """Every text without its removed places."""

    def __init__(self):
        super().__init__(removed=True)

    def __call__(self, rows, data, starts):
        docs, sizes, spans, kept = [], [], [], []
        for i, doc, start, size, _ in self.texts(rows):
            text = data[starts[i]: starts[i + 1]]
            steps = np.bincount(start, minlength=len(text) + 1) - np.bincount(start + size, minlength=len(text) + 1)
            gone = np.cumsum(steps)[:-1] > 0
            turns = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]))).reshape(-1, 2)
            docs.append(doc), sizes.append(len(text)), kept.append(text[~gone].tobytes())
            spans.append([{"start": a, "end": b} for a, b in turns.tolist()])
        return [docs, sizes, spans, kept]


def without_repeats(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_bytes, spans, kept``: every document less the bytes that repeat an earlier one.

    A byte goes if a string of 50 bytes covers it that also starts in a document with a smaller
    id, in the texts as given.  ``spans`` are the removed runs of bytes (end exclusive), ``kept``
    the bytes left, which may begin or end inside a character.  A null text is empty.  Rows
    without an id are left out.  Rows that repeat an id and its text all lose the same bytes; where
    one id has several texts, they stay whole and count as earlier than nothing.
    Other columns are ignored.
    """
    documents = documents.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    same = ["n_bytes", "hash", "check"]
    facts = stored(documents.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), F.xxhash64("text").alias("hash"),
                                    F.xxhash64(F.lit(1), "text").alias("check")), "texts")
    # An id with several texts does not tell which is earlier.
    unclear = stored(facts.groupBy("doc_id").agg(F.min("hash").alias("least"), F.max("hash").alias("most")).where("least < most").select("doc_id"), "shared-ids")
    facts = facts.where(F.col("n_bytes") >= LENGTH)
    # Whole copies of an earlier text are all repeat; only the others need a search.
    facts = facts.join(unclear, "doc_id", "left_anti")
    least = facts.groupBy(*same).agg(F.min("doc_id").alias("least"), F.count("*").alias("n")).where("n > 1")
    copies = stored(facts.join(least, same).where("doc_id > least").select("doc_id", "n_bytes"), "copies")
    buckets = 1 + (facts.agg(F.sum("n_bytes")).first()[0] or 0) // BUCKET_BYTES
    most = MOST_STRETCHES
    single = without(documents, copies.select("doc_id").union(unclear))
    whole = split_by_id(documents, unclear)[1].join(unclear, "doc_id", "left_semi")

    def post(rows, data, starts):
        which, a, b, seed, digest = stretches(data, starts)
        doc = rows.column("doc_id").to_numpy()[which]
        again, _ = _again(digest, doc)
        bucket = np.where(again, (doc % buckets).astype(np.int32), _bucket(seed, buckets))
        seed = np.where(again, np.uint64(0), seed)
        return packed(bucket, seed, digest, doc, (a - starts[which]).astype(np.int32), (b - a).astype(np.int32))

    def by_bucket(df: DataFrame) -> DataFrame:
        return df.repartition("bucket").sortWithinPartitions("bucket")

    def at_texts(places: DataFrame) -> DataFrame:
        """The places in documents, then the texts, by bucket of the document."""
        own = single.select(F.pmod("doc_id", F.lit(buckets)).cast("int").alias("bucket"), "doc_id", "text")
        both = own.unionByName(places, allowMissingColumns=True)
        return both.repartition("bucket").sortWithinPartitions("bucket", F.col("doc_id").isNotNull())

    found = single.mapInArrow(by_block(lambda: post, FOUND), _ddl(FOUND))
    places = stored(by_bucket(found).mapInArrow(lambda x: _settled(x, buckets, most), _ddl(PLACES)), "places")
    cut = at_texts(places).mapInArrow(by_block(lambda: _Cut(buckets), TEXTS), _ddl(TEXTS))
    more = stored(by_bucket(cut).mapInArrow(lambda x: _compared(x, buckets), _ddl(PLACES)), "more-places")
    kept = at_texts(places.union(more)).mapInArrow(
        by_block(_Remove, KEPT), "doc_id long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary")
    span = "array<struct<start:bigint,end:bigint>>"
    return kept.union(copies.select("doc_id", "n_bytes", F.array(F.struct(F.lit(0), F.col("n_bytes"))).cast(span), F.lit(b""))).union(
        whole.select("doc_id", F.octet_length("text").cast("long"), F.array().cast(span), F.col("text").cast("binary")))


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with what repeats an earlier one, and a checksum of the rest."""
    return without_repeats(table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"]).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"), "spans")
