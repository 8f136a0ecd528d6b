"""Similarity join of documents on their word shingles, exact for a Jaccard similarity of 0.8.

Two sets this similar share one of the first few shingles of each, in any order common to all
documents.  Putting frequent shingles last makes such shared ones rare, so documents that only
have a passage in common seldom meet.  Pairs that meet under one order must also share a
leading shingle under further orders before their whole sets are compared.

Documents with equal sets are one node, so copies meet once.  Where many near copies share a
shingle, each is first compared with one of them only; what that leaves unconnected is then
compared in full, after a filter that never drops a similar pair.  So groups are found without
testing every pair inside them.

Links are counted afterwards, when the groups are known.  Each set is reduced to the shingles that
tell it from the centre of its group.  Sets close to the centre are similar whatever these are, so
they are counted by their distances alone; only those further off are compared, block by block, and
only sums leave a task, never pairs.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.llm.components import components
from tidepool.llm.frames import hash_filter, split_by_id, stored, table, without
from tidepool.llm.textblocks import LOWER, by_block, distinct, mixed, word_bounds, word_hashes

WORDS = 5
# Similar: 100 * common >= 80 * together.
COMMON, TOGETHER = 100, 80
# Seeds of the orders; the first finds candidates, the others confirm them.
ORDERS = (11, 23, 47)
# Shingles are counted in so many cells, to tell the frequent ones: 1 MB for the tasks.
CELLS = 1 << 20
PARTS = 64
# Comparisons with one node are spread over so many groups, so no node makes one large task.
SPREAD = 16
# About so many sets of a group tell its centre, and so many are held against it at a time.
SAMPLE, AROUND = 8, 1024
# Sets far from the centre are compared between blocks of about so many, with so many shingles in all.
BLOCK_SETS, BLOCK_SHINGLES = 1024, 1 << 20
# Sketches with the same key are compared between blocks of about so many.
BLOCK_SKETCHES = 1024

_WEIGHTS = np.random.default_rng(5).integers(1, 1 << 63, WORDS, dtype=np.uint64) | np.uint64(1)


def shingle_sets(data: np.ndarray, starts: np.ndarray) -> list[np.ndarray]:
    """The sorted, distinct shingle hashes of every text; a text of fewer words is one shingle."""
    data = LOWER[data]
    begin, end, first = word_bounds(data, starts)
    words = np.concatenate([word_hashes(data, begin, end), np.zeros(WORDS, np.uint64)])
    n = len(begin)
    sums = np.zeros(n, np.uint64)
    for j, weight in enumerate(_WEIGHTS):
        sums += words[j: n + j] * weight
    hashes = mixed(sums)
    out = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= WORDS:
            out.append(distinct(hashes[a: b - WORDS + 1]))
        elif b > a:
            # The number of words tells it from a longer one.
            out.append(mixed((words[a:b] * _WEIGHTS[: b - a]).sum(keepdims=True) ^ np.uint64(b - a)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def leading(shingles: np.ndarray, levels: np.ndarray, order: int) -> np.ndarray:
    """The keys of the first shingles in an order, as many as two similar sets need to share one.

    A key holds the shingle's frequency level above its hash for this order.
    """
    n = len(shingles)
    size = n - -(-TOGETHER * n // COMMON) + 1
    level = levels[(shingles & np.uint64(CELLS - 1)).astype(np.int64)].astype(np.uint64)
    keys = (level << np.uint64(58)) | (mixed(shingles ^ np.uint64(order)) >> np.uint64(6))
    return np.partition(keys, size - 1)[:size] if size < n else keys


def _node(shingles: np.ndarray) -> int:
    """One number for a set, equal for equal sets only (but for a chance of 2^-64 a pair)."""
    return int(mixed(np.array([mixed(shingles ^ np.uint64(3)).sum() + np.uint64(len(shingles))])).view(np.int64)[0])


SETS = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("node", pa.int64()), ("part", pa.int32()), ("counts", pa.binary())])


class _Measure:
    """Size and node of every set, and at the end how often shingles fall in each cell."""

    def __init__(self):
        self._counts = np.zeros(CELLS, np.int64)

    def __call__(self, rows, data, starts):
        sets = shingle_sets(data, starts)
        self._counts += np.bincount((np.concatenate(sets) & np.uint64(CELLS - 1)).astype(np.int64), minlength=CELLS)
        n = len(sets)
        return [rows.column("doc_id"), [len(x) for x in sets], [_node(x) if len(x) else None for x in sets], [None] * n, [None] * n]

    def finish(self):
        none = [None] * PARTS
        return [none, none, none, range(PARTS), [x.astype("<i4").tobytes() for x in self._counts.reshape(PARTS, -1)]]


def _summed(batches):
    """Adds up the counts of each part; a task holds one sum for each of its parts."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, counts in zip(batch.column("part").to_pylist(), batch.column("counts").to_pylist()):
            sums[part] = sums.get(part, 0) + np.frombuffer(counts, "<i4").astype(np.int64)
    yield pa.RecordBatch.from_pydict({"part": pa.array(sums, pa.int32()), "counts": pa.array([x.tobytes() for x in sums.values()], pa.binary())})


def _levels(measured: DataFrame) -> np.ndarray:
    """The frequency level of each cell: 0 up to 1.5 times the mean, then one more for each doubling."""
    counts = measured.where("part is not null").select("part", "counts")
    rows = counts.repartition(PARTS, "part").mapInArrow(_summed, "part int, counts binary").collect()
    sums = np.zeros((PARTS, CELLS // PARTS))
    for r in rows:
        sums[r.part] = np.frombuffer(r.counts, np.int64)
    sums = sums.ravel()
    return np.clip(np.floor(np.log2(np.maximum(sums, 1) / max(1.0, 1.5 * sums.mean()))) + 1, 0, 40).astype(np.uint8)


POSTINGS = pa.schema([("bucket", pa.int32()), ("keys", pa.binary()), ("nodes", pa.binary()), ("sizes", pa.binary())])


class _Post:
    """Leading shingles of every set, packed by bucket; a set that a task meets again is left out."""

    def __init__(self, levels: np.ndarray, buckets: int):
        self._levels, self._buckets, self._seen = levels, buckets, set()

    def __call__(self, rows, data, starts):
        keys, nodes, sizes = [], [], []
        for shingles in shingle_sets(data, starts):
            if len(shingles) and (node := _node(shingles)) not in self._seen:
                self._seen.add(node)
                keys.append(leading(shingles, self._levels, ORDERS[0]))
                nodes.append(node), sizes.append(len(shingles))
        if not keys:
            return [[], [], [], []]
        count = [len(k) for k in keys]
        keys = np.concatenate(keys)
        bucket = (mixed(keys) % np.uint64(self._buckets)).astype(np.int32)
        order = np.argsort(bucket, kind="stable")
        bucket, columns = bucket[order], [x[order] for x in (
            keys, np.repeat(np.array(nodes, np.int64), count), np.repeat(np.array(sizes, np.int32), count))]
        cuts = np.flatnonzero(np.diff(bucket)) + 1
        edges = list(zip([0, *cuts], [*cuts, len(bucket)]))
        return [bucket[[a for a, _ in edges]], *[[x[a:b].tobytes() for a, b in edges] for x in columns]]


SHARED = pa.schema([("key", pa.int64()), ("node", pa.int64()), ("n", pa.int32())])


def _shared(batches):
    """The postings of every key that two or more sets have."""
    def found(held: list[tuple]) -> pa.RecordBatch:
        keys, nodes, sizes = (np.frombuffer(b"".join(x), t) for x, t in zip(zip(*held), (np.int64, np.int64, np.int32)))
        order = np.lexsort((nodes, keys))
        keys, nodes, sizes = keys[order], nodes[order], sizes[order]
        once = np.ones(len(keys), bool)  # tasks that met the same set
        once[1:] = (keys[1:] != keys[:-1]) | (nodes[1:] != nodes[:-1])
        keys, nodes, sizes = keys[once], nodes[once], sizes[once]
        same = np.concatenate([[False], keys[1:] == keys[:-1], [False]])
        live = same[1:] | same[:-1]
        return pa.RecordBatch.from_arrays([pa.array(x[live]) for x in (keys, nodes, sizes)], schema=SHARED)

    now, held = None, []
    for batch in batches:
        for bucket, *columns in zip(*(c.to_pylist() for c in batch.columns)):
            if bucket != now and held:
                yield found(held)
                held = []
            now = bucket
            held.append(columns)
    if held:
        yield found(held)


class _Compare:
    """Compares texts with the text that leads their group, which comes first."""

    def __init__(self, levels: np.ndarray):
        self._levels, self._group = levels, None

    def _prefixes(self, shingles: np.ndarray) -> list[np.ndarray]:
        return [leading(shingles, self._levels, order) for order in ORDERS[1:]]

    def __call__(self, rows, data, starts):
        a, b = [], []
        sets = shingle_sets(data, starts)
        for lead, spread, node, mine in zip(*(rows.column(c).to_pylist() for c in ("a", "spread", "b")), sets):
            if lead == node:
                self._group, self._set, self._first = (lead, spread), mine, self._prefixes(mine)
            elif self._group == (lead, spread):
                if all(len(np.intersect1d(x, y, True)) for x, y in zip(self._first, self._prefixes(mine))):
                    common = len(np.intersect1d(self._set, mine, True))
                    if COMMON * common >= TOGETHER * (len(self._set) + len(mine) - common):
                        a.append(lead), b.append(node)
        return [a, b]


class _Sketch:
    """For each set, the parity of its shingles' count in each of 2 to 4 times as many bits.

    The bits in which two sketches differ are at most the shingles that only one set has.  A
    longer sketch becomes one of half the length by xor of its halves.
    """

    def __call__(self, rows, data, starts):
        out = []
        for shingles in shingle_sets(data, starts):
            bits = max(64, 1 << (2 * len(shingles) - 1).bit_length())
            odd = np.bincount((mixed(shingles ^ np.uint64(5)) & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
            out.append(np.packbits(odd.astype(bool), bitorder="little").tobytes())
        return [rows.column("node"), out]


def _halved(x: np.ndarray) -> np.ndarray:
    return x[..., : x.shape[-1] // 2] ^ x[..., x.shape[-1] // 2:]


def _differences(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.bitwise_count(x ^ y).sum(-1, dtype=np.int64)


def _allowed(differences: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Whether two sets of so many shingles together can be similar if at least so many differ."""
    return differences * (COMMON + TOGETHER) <= (COMMON - TOGETHER) * sizes


def _plausible(batches):
    """The pairs whose sketches allow similarity."""
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])
    for batch in batches:
        good = []
        for x, y, n in zip(*(batch.column(c).to_pylist() for c in ("sketch_a", "sketch_b", "n"))):
            x, y = np.frombuffer(x, "<u8"), np.frombuffer(y, "<u8")
            while len(x) != len(y):
                x, y = (_halved(x), y) if len(x) > len(y) else (x, _halved(y))
            good.append(bool(_allowed(_differences(x, y), n)))
        yield pa.RecordBatch.from_arrays([batch.column(c).filter(pa.array(good, pa.bool_())) for c in ("a", "b")], schema=schema)


def _block_pairs(rows: DataFrame) -> DataFrame:
    """Every row once for each pair (``low``, ``high``) of blocks that its own ``block`` is in.

    ``blocks`` is the number of blocks.  So any two rows meet, and no task holds more than two blocks at once.
    """
    return _met(rows.withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int")))


def _met(dealt: DataFrame) -> DataFrame:
    """Every row once for each of the first ``blocks`` blocks that its ``block`` is to meet."""
    other = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return other.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("other")


NEAR = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("choice", pa.int64()), ("differ", pa.int64())])


def _near(batches, closest: bool):
    """Pairs from different components, both with the same key, whose sketches allow similarity.

    With ``closest``, each node outside the largest component names only the one that differs
    least.  If a key has several blocks, it names one for each pair of them; of those with the
    same ``choice``, the one that differs least counts.
    """
    def found(rows: list[tuple]) -> set[tuple[int, int, int, int]]:
        keys, low, high, blocks, block, nodes, sizes, parts, raw = zip(*rows)
        choose, across = closest and blocks[0] > 1, low[0] < high[0]
        block, nodes, sizes, parts = np.array(block), np.array(nodes), np.array(sizes), np.array(parts)
        width = np.array([len(x) for x in raw])
        sketches = {w: (at := np.flatnonzero(width == w), np.frombuffer(b"".join(raw[i] for i in at), "<u8").reshape(len(at), -1))
                    for w in set(width.tolist())}
        values, which, count = np.unique(parts, return_inverse=True, return_counts=True)
        main = which == count.argmax()
        pairs = set()
        for w, (own_at, own) in sketches.items():
            # Similar sets are at most one width apart.
            others = [(at, _halved(x) if v > w else x, v < w) for v, (at, x) in sketches.items() if w // 2 <= v <= 2 * w]
            for i, mine in zip(own_at, own):
                if main[i]:
                    continue
                found = []
                for at, other, narrow in others:
                    differ = _differences(other, _halved(mine) if narrow else mine)
                    good = (parts[at] != parts[i]) & _allowed(differ, sizes[at] + sizes[i])
                    if across:
                        good &= block[at] != block[i]
                    found += zip(differ[good].tolist(), nodes[at[good]].tolist(), main[at[good]].tolist())
                if closest:
                    found = [min(found)] if found else []
                pairs.update((int(nodes[i]), j, keys[0] if choose else j, differ if choose else 0)
                             for differ, j, of_main in found if closest or of_main or nodes[i] < j)
        return pairs

    now, held, told = None, [], set()
    for batch in batches:
        for row in zip(*(batch.column(c).to_pylist() for c in ("key", "low", "high", "blocks", "block", "node", "n", "part", "sketch"))):
            if row[:3] != now and held:
                told |= found(held)
                held = []
            now = row[:3]
            held.append(row)
    if held:
        told |= found(held)
    yield pa.RecordBatch.from_arrays([pa.array([p[i] for p in told], pa.int64()) for i in range(4)], schema=NEAR)


class _Texts:
    """Finds the texts of some nodes: one document for each."""

    def __init__(self, documents: DataFrame, sets: DataFrame):
        self._documents, self._sets = documents, sets

    def of(self, nodes: DataFrame) -> DataFrame:
        held = stored(self._sets.join(nodes.select("node").distinct(), "node").groupBy("node").agg(F.min("doc_id").alias("doc_id")), "nodes")
        wanted = hash_filter(held.select(F.xxhash64("doc_id").alias("h")), "h", held.count())
        return self._documents.where(wanted(F.xxhash64("doc_id"))).join(held, "doc_id").select("node", "text")


def _verified(pairs: DataFrame, texts: _Texts, levels: np.ndarray) -> DataFrame:
    """The pairs (a, b) that are similar.

    Each text travels once for every pair it is ``b`` of; that of ``a`` once for each group its pairs are spread over.
    """
    pairs = stored(pairs.where("a != b").distinct(), "pairs")
    text = stored(texts.of(pairs.select(F.col("a").alias("node")).union(pairs.select("b"))), "pair-texts")
    rows = pairs.select("a", F.pmod(F.xxhash64("b"), F.lit(SPREAD)).alias("spread"), F.col("b"))
    rows = rows.union(rows.select("a", "spread", "a").distinct())
    rows = rows.join(text.withColumnRenamed("node", "b"), "b").select("a", "spread", "b", "text")
    grouped = rows.repartition("a", "spread").sortWithinPartitions("a", "spread", (F.col("a") != F.col("b")))
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])
    return stored(grouped.mapInArrow(by_block(lambda: _Compare(levels), schema), "a long, b long"), "similar")


APART = pa.schema([("component", pa.int64()), ("node", pa.int64()), ("copies", pa.int64()), ("excess", pa.int64()), ("apart", pa.binary())])


class _Apart:
    """The shingles in which each set differs from the centre of its group.

    The centre has the shingles that more than half of a sample have; the sample comes first in
    each part of a group, and is told only where ``own`` is set.  Any centre gives the same
    links, a good one with less work.

    Two sets are similar if the sum of their ``excess`` is at most ``2 * (COMMON + TOGETHER)`` for
    each differing shingle that they share; so if it is not above 0, they are in any case.
    """

    def __init__(self):
        self._group, self._sample, self._centre = None, [], np.zeros(0, np.uint64)

    def _told(self, component: int, node: int, copies: int, mine: np.ndarray) -> tuple:
        apart = np.setxor1d(mine, self._centre, True)
        return component, node, copies, (COMMON + TOGETHER) * len(apart) - (COMMON - TOGETHER) * len(mine), apart.tobytes()

    def _settled(self) -> list[tuple]:
        """Finds the centre once the sample is complete."""
        if not self._sample:
            return []
        shingles, count = np.unique(np.concatenate([row[-1] for _, row in self._sample]), return_counts=True)
        self._centre = shingles[2 * count > len(self._sample)]
        out = [self._told(*row) for own, row in self._sample if own]
        self._sample = []
        return out

    def __call__(self, rows, data, starts):
        out = []
        columns = (rows.column(c).to_pylist() for c in ("component", "spread", "sample", "own", "node", "copies"))
        for component, spread, sample, own, node, copies, mine in zip(*columns, shingle_sets(data, starts)):
            if self._group != (component, spread):
                out += self._settled()
                self._group = component, spread
            row = component, node, copies, mine
            if sample:
                self._sample.append((own, row))
            else:
                out += self._settled()
                out.append(self._told(*row))
        return [[row[i] for row in out] for i in range(len(APART))]

    def finish(self):
        out = self._settled()
        return [[row[i] for row in out] for i in range(len(APART))]


LINKS = pa.schema([("node", pa.int64()), ("links", pa.int64())])


def _far_links(batches):
    """For every set of two blocks, the documents in the other block that only shared differences make similar.

    A block paired with itself counts its own sets.  Rows come sorted by pair of blocks.
    """
    def counted(low: int, high: int, rows: list[tuple]) -> pa.RecordBatch:
        ahead, other = ([x for x in rows if x[0] == block] for block in (low, high))
        if not ahead or not other:
            return pa.RecordBatch.from_pylist([], schema=LINKS)
        copies, excess = (np.array([x[i] for x in other]) for i in (2, 3))
        ends = np.cumsum([len(x[4]) // 8 for x in other])
        shingles, which = np.unique(np.frombuffer(b"".join(x[4] for x in other), np.uint64), return_inverse=True)
        links, back = [], np.zeros(len(other), np.int64)
        for i, (_, _, own_copies, own_excess, apart) in enumerate(ahead):
            held = np.zeros(len(shingles), bool)
            mine = np.frombuffer(apart, np.uint64)
            at = np.searchsorted(shingles, mine)
            at, mine = at[at < len(shingles)], mine[at < len(shingles)]
            held[at[shingles[at] == mine]] = True
            common = np.diff(np.concatenate([[0], np.cumsum(held[which])])[ends], prepend=0)
            both = excess + own_excess
            similar = (both > 0) & (both <= 2 * (COMMON + TOGETHER) * common)
            if low == high:
                similar[i] = False
            links.append(int(copies[similar].sum()))
            back[similar] += own_copies
        nodes = [x[1] for x in ahead]
        if low != high:
            nodes, links = nodes + [x[1] for x in other], links + back.tolist()
        return pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(links, pa.int64())], schema=LINKS)

    now, held = None, []
    for batch in batches:
        for *pair, block, node, copies, excess, apart in zip(*(batch.column(c).to_pylist() for c in (
                "component", "low", "high", "block", "node", "copies", "excess", "apart"))):
            if pair != now and held:
                yield counted(*now[1:], held)
                held = []
            now = pair
            held.append((block, node, copies, excess, apart))
    if held:
        yield counted(*now[1:], held)


def _sure_links(apart: DataFrame) -> DataFrame:
    """``node, links``: the other sets' documents near enough to the centre to be similar in any case."""
    there = apart.select("component", F.col("excess").alias("value"), "copies")
    asked = apart.select("component", (-F.col("excess")).alias("value"), F.lit(0).alias("copies"))
    # One row for each distance in a group.
    sums = there.union(asked).groupBy("component", "value").agg(F.sum("copies").alias("copies")).select(
        "component", "value", F.sum("copies").over(Window.partitionBy("component").orderBy("value")).alias("sure"))
    own = F.when(F.col("excess") <= 0, F.col("copies")).otherwise(0)
    return apart.select("component", "node", (-F.col("excess")).alias("value"), own.alias("own")).join(
        sums, ["component", "value"]).select("node", (F.col("sure") - F.col("own")).alias("links"))


def _compared_links(apart: DataFrame) -> DataFrame:
    """``node, links``: the documents of sets that are similar though not both are near the centre."""
    far = F.col("excess") > 0

    def blocks(those):
        shingles = F.sum(F.when(those, F.length("apart") / 8).otherwise(0))
        return F.ceil(F.greatest(F.count_if(those) / BLOCK_SETS, shingles / BLOCK_SHINGLES)).cast("int")

    groups = apart.groupBy("component").agg(
        F.max("excess").alias("most"), blocks(far).alias("far_blocks"), blocks(~far).alias("near_blocks")).where("far_blocks > 0")
    place = F.xxhash64("node")
    # Those near the centre meet the far ones only, and none if even the farthest is near enough to them.
    dealt = apart.join(groups, "component").where(F.col("excess") + F.col("most") > 0).withColumns({
        "block": F.when(far, F.pmod(place, "far_blocks")).otherwise(
            F.col("far_blocks") + F.pmod(place, F.greatest("near_blocks", F.lit(1)))).cast("int"),
        "blocks": F.when(far, F.col("far_blocks") + F.col("near_blocks")).otherwise(F.col("far_blocks"))})
    pair = ["component", "low", "high"]
    return _met(dealt).select(*pair, "block", "node", "copies", "excess", "apart").repartition(*pair).sortWithinPartitions(*pair).mapInArrow(
        _far_links, "node long, links long")


def _link_counts(sets: DataFrame, parts: DataFrame, texts: _Texts) -> DataFrame:
    """``node, n_links``: how many other documents each document with this set is similar to."""
    copies = stored(sets.where("node is not null and doc_id is not null").groupBy("node").agg(
        F.count_distinct("doc_id").alias("copies")), "copies")
    members = parts.join(copies, "node")
    groups = members.groupBy("component").agg(F.count("*").alias("sets"), F.sum("copies").alias("all"))
    members = stored(members.join(groups, "component"), "members")
    # Two linked sets are similar; in larger groups, some may not be.
    two, more = members.where("sets = 2"), members.where("sets > 2")

    parted = more.select(
        "component", "node", "copies", F.ceil(F.col("sets") / AROUND).cast("int").alias("spreads"),
        ((F.col("node") == F.col("component")) | (F.pmod(F.xxhash64("node"), "sets") < SAMPLE)).alias("sample"),
    ).withColumn("place", F.pmod(F.xxhash64("node"), "spreads").cast("int"))
    parted = parted.withColumn("spread", F.explode(F.when(
        F.col("sample"), F.sequence(F.lit(0), F.col("spreads") - 1)).otherwise(F.array("place"))))
    parted = parted.select("component", "spread", "sample", (F.col("spread") == F.col("place")).alias("own"), "node", "copies")
    part = ["component", "spread"]
    apart = stored(parted.join(texts.of(more), "node").repartition(*part).sortWithinPartitions(*part, F.desc("sample")).mapInArrow(
        by_block(_Apart, APART), "component long, node long, copies long, excess long, apart binary"), "apart")

    links = two.select("node", (F.col("all") - F.col("copies")).alias("links")).union(_sure_links(apart)).union(_compared_links(apart))
    links = links.groupBy("node").agg(F.sum("links").alias("links"))
    return copies.join(links, "node", "left").select("node", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))


def _groups(documents: DataFrame) -> tuple[DataFrame, DataFrame, _Texts]:
    """Size and set of every row, the component of every linked set, and the texts of sets."""
    measured = stored(documents.mapInArrow(by_block(_Measure, SETS), "doc_id long, n long, node long, part int, counts binary"), "measured")
    sets = measured.where("part is null").select("doc_id", "n", "node")
    levels = _levels(measured)
    texts = _Texts(documents, sets.where("node is not null and doc_id is not null"))

    buckets = 4 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    posted = documents.where("doc_id is not null").mapInArrow(
        by_block(lambda: _Post(levels, buckets), POSTINGS), "bucket int, keys binary, nodes binary, sizes binary")
    shared = stored(posted.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_shared, "key long, node long, n int"), "shared-shingles")

    sketches = stored(texts.of(shared.select("node")).mapInArrow(
        by_block(_Sketch, pa.schema([("node", pa.int64()), ("sketch", pa.binary())])), "node long, sketch binary"), "sketches")

    # Every set against the first with the same key.
    lead = shared.groupBy("key").agg(F.min(F.struct("node", "n")).alias("lead"))
    first = shared.join(lead, "key").where(
        (COMMON * F.least("n", "lead.n") >= TOGETHER * F.greatest("n", "lead.n"))
    ).groupBy(F.col("lead.node").alias("a"), F.col("node").alias("b")).agg(F.first(F.col("n") + F.col("lead.n")).alias("n")).where("a != b")
    first = first.join(sketches.toDF("a", "sketch_a"), "a").join(sketches.toDF("b", "sketch_b"), "b").mapInArrow(_plausible, "a long, b long")
    links = _verified(first, texts, levels)
    parts = stored(components(links), "components")

    # What is still apart although it shares a key: first each with the closest, then all that is left.
    for closest in (True, False):
        placed = shared.join(parts, "node", "left").select("key", "node", "n", F.coalesce("component", "node").alias("part"))
        apart = placed.groupBy("key").agg(
            F.min("part").alias("low"), F.max("part").alias("high"), F.count("*").alias("sets"),
            F.sum(F.xxhash64("node").cast("decimal(20,0)")).alias("members"),
        ).where("low < high")
        # Near copies share many keys; one of those that the very same sets share is enough.
        apart = apart.groupBy("sets", "members").agg(F.min("key").alias("key")).select(
            "key", F.ceil(F.col("sets") / BLOCK_SKETCHES).cast("int").alias("blocks"))
        pair = ["key", "low", "high"]
        near = _block_pairs(placed.join(apart, "key")).join(sketches, "node").repartition(*pair).sortWithinPartitions(*pair).mapInArrow(
            partial(_near, closest=closest), "a long, b long, choice long, differ long")
        near = near.groupBy("a", "choice").agg(F.min(F.struct("differ", "b")).alias("least")).select("a", "least.b")
        more = _verified(near, texts, levels)
        if not more.isEmpty():
            links = links.union(more)
            parts = stored(components(links), "components")

    return sets, parts, texts


def _with_component(sets: DataFrame, parts: DataFrame) -> DataFrame:
    placed = sets.join(parts, "node", "left").select("doc_id", "n", "node", F.coalesce("component", "node").alias("part"))
    least = placed.where("part is not null").groupBy("part").agg(F.min("doc_id").alias("least"))
    return placed.join(least, "part", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("doc_id").isNotNull(), F.coalesce("least", "doc_id")).alias("component_id"), "node")


def similar_documents(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id, n_links`` for every row.

    Documents are linked when their sets of five-word shingles, A-Z taken as a-z, have a Jaccard
    similarity of 0.8 or more; ``component_id`` is the smallest id that links lead to, and
    ``n_links`` the number of other ids with a direct link.  A text of one to four words is one
    shingle.  Null, empty and blank texts have none and no links.  Rows without an id come back
    with their size and link to nothing.  Other columns are ignored.
    """
    sets, parts, texts = _groups(documents.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text")))
    return _with_component(sets, parts).join(_link_counts(sets, parts, texts), "node", "left").select(
        "doc_id", "n_shingles", "component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("n_links", F.lit(0))).alias("n_links"))


def one_of_each(documents: DataFrame) -> DataFrame:
    """The documents without near copies: of each group, the one with the smallest id stays.

    Of rows that repeat an id and its text, one stays.  Rows without an id are compared with each
    other only, and of equal texts among them one stays.
    """
    sets, parts, _ = _groups(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text"))
    kept = without(documents, _with_component(sets, parts).where("doc_id != component_id").select("doc_id"))
    repeated = stored(documents.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1").select("doc_id"), "repeated-ids")
    once, other = split_by_id(kept, repeated)
    return once.union(other.dropDuplicates(["doc_id", "text"]))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the group of near copies it belongs to, and the number of its links."""
    return similar_documents(table(spark, folder, "documents"))
