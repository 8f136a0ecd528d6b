"""A manifest of a dataset as a hash tree: one root vouches for every record.

Each record has a digest.  The records of a source, in order of their ids, are the leaves of a
tree in which every 16 neighbours have one parent; the roots of the sources are the leaves of one
more tree.  A record's witness is the digests of its siblings on the way up.  With it anyone can
compute the root from the record alone, and gets another root if the record was changed.

Nodes are appended from left to right.  A node waits in an open run with the witness that the
leaves below it have so far; when the run is complete, each witness grows by the siblings.  Runs
are aligned, so blocks of 16^3 neighbours grow in separate tasks, and the roots of the blocks are
appended to the tree above in the same way.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from hashlib import sha256
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.llm.frames import stored

WIDTH = 16
LEVELS = 3

# For every level the digests left and right of the node, each as one text.
PATH = "array<struct<left:string,right:string>>"
_PATH = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))


def record_digest(*fields: Column) -> Column:
    """The SHA-256 of a record: each field as its length in bytes, a colon and its text, or ``-`` if null."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def digest_of(text: str) -> str:
    return sha256(text.encode()).hexdigest()


class Tree:
    """A tree that nodes are appended to; ``witnesses`` holds what is known so far of each one's."""

    def __init__(self):
        self.witnesses: list[list[tuple[str, str]]] = []
        self._open: list[list[tuple[str, list]]] = [[]]
        self._met = [0]

    def append(self, digest: str) -> None:
        self.witnesses.append([])
        self._add(0, digest, self.witnesses[-1:])

    def _add(self, level: int, digest: str, below: list) -> None:
        if level == len(self._open):
            self._open.append([])
            self._met.append(0)
        self._open[level].append((digest, below))
        self._met[level] += 1
        if len(self._open[level]) == WIDTH:
            self._close(level)

    def _close(self, level: int) -> None:
        run, self._open[level] = self._open[level], []
        digests = [d for d, _ in run]
        for i, (_, below) in enumerate(run):
            siblings = "".join(digests[:i]), "".join(digests[i + 1:])
            for witness in below:
                witness.append(siblings)
        self._add(level + 1, digest_of("".join(digests)), [w for _, below in run for w in below])

    def root(self, levels: int | None = None) -> str:
        """Closes the open runs, so many levels up, or else until one node remains."""
        level = 0
        while level < levels if levels else self._met[level] > 1:
            if self._open[level]:
                self._close(level)
            level += 1
        return self._open[level][0][0]


def folded(digest: str, path: Iterable[tuple[str, str]]) -> str:
    """The root that a digest leads to with these siblings."""
    for left, right in path:
        digest = digest_of(left + digest + right)
    return digest


def _placed(nodes: DataFrame, order: list[str]) -> DataFrame:
    """``nodes`` with their place ``pos`` in their tree and its ``size``.

    Sorted by ranges, so a large tree is spread over many tasks; only the number of nodes
    that each task has of each tree is summed up.
    """
    spread = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    lined = stored(spread.withColumn("at", F.monotonically_increasing_id()).withColumn("task", F.shiftright("at", 33)), "in-order")
    runs = lined.groupBy("tree", "task").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    earlier = F.coalesce(F.sum("n").over(tree.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    runs = runs.select(F.col("tree").alias("of"), F.col("task").alias("in"), (earlier - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"))
    return lined.join(runs, lined["tree"].eqNullSafe(runs["of"]) & (lined["task"] == runs["in"])).withColumn(
        "pos", F.col("at") + F.col("shift")).drop("at", "task", "of", "in", "shift")


def _grown(batches: Iterable[pa.RecordBatch], levels: int) -> Iterator[tuple[list[tuple], Tree, str]]:
    """The rows of each block, its tree and root; rows begin with tree, block, size and digest, in order.

    A row without a digest leads its block, and is the first of the rows without being a node.
    """
    rows = chain.from_iterable(zip(*(c.to_pylist() for c in b.columns)) for b in batches)
    for _, block in groupby(rows, lambda row: row[:2]):
        block, tree = list(block), Tree()
        for row in block:
            if row[3] is not None:
                tree.append(row[3])
        yield block, tree, tree.root(levels if block[-1][2] > WIDTH ** levels else None)


def _table(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * len(schema), schema.types)], schema=schema)


ROOTS = pa.schema([("tree", pa.string()), ("pos", pa.int64()), ("size", pa.int64()), ("digest", pa.string())])
NODES = pa.schema([("tree", pa.string()), ("pos", pa.int64()), ("root", pa.string()), ("path", _PATH)])
LEAVES = pa.schema([("row", pa.int64()), ("subroot", pa.string()), ("root", pa.string()), ("proof_sha256", pa.string()), ("folded_root", pa.string())])


def _roots(batches, levels: int):
    for block, _, root in _grown(batches, levels):
        tree, at, size, *_ = block[0]
        yield _table([(tree, at, -(-size // WIDTH ** levels), root)], ROOTS)


def _paths(batches, levels: int):
    """The path of every node: the one inside its block, then that of the block."""
    for (lead, *block), tree, _ in _grown(batches, levels):
        *_, root, above = lead
        above = [(x["left"], x["right"]) for x in above]
        yield _table([(row[0], row[4], root, [{"left": a, "right": b} for a, b in [*path, *above]])
                      for row, path in zip(block, tree.witnesses)], NODES)


def _by_block(nodes: DataFrame, levels: int, others: tuple[str, ...] = (), above: DataFrame | None = None) -> DataFrame:
    """The nodes in the order of their blocks; with ``above``, each block after a row with its root and path."""
    rows = nodes.select("tree", F.floor(F.col("pos") / WIDTH ** levels).alias("block"), "size", "digest", "pos", *others)
    if above is not None:
        rows = rows.unionByName(above.withColumnRenamed("pos", "block").withColumn("pos", F.lit(-1).cast("long")), allowMissingColumns=True)
    return rows.repartition("tree", "block").sortWithinPartitions("tree", "block", "pos")


def _above(nodes: DataFrame, levels: int) -> DataFrame:
    """``tree, pos, root, path`` of every block of the nodes: the tree's root and the way there from the block's."""
    blocks = stored(_by_block(nodes, levels).mapInArrow(partial(_roots, levels=levels), "tree string, pos long, size long, digest string"), "block-roots")
    single = blocks.where("size = 1").select("tree", "pos", F.col("digest").alias("root"), F.array().cast(PATH).alias("path"))
    more = blocks.where("size > 1")
    return single if more.isEmpty() else single.union(_with_paths(more, levels))


def _with_paths(nodes: DataFrame, levels: int) -> DataFrame:
    led = _by_block(nodes, levels, above=_above(nodes, levels))
    return stored(led.mapInArrow(partial(_paths, levels=levels), f"tree string, pos long, root string, path {PATH}"), "paths")


def _witnessed(batches, levels: int):
    """What every leaf's witness gives; it is hashed where it grows, since witnesses are longer than most records."""
    for (lead, *block), tree, _ in _grown(batches, levels):
        *_, subroot, root, above = lead
        above = [(x["left"], x["right"]) for x in above]
        rows = []
        for row, path in zip(block, tree.witnesses):
            path = [*path, *above]
            rows.append((row[5], subroot, root, digest_of("".join(chain.from_iterable(path))), folded(row[6] or row[3], path)))
        yield _table(rows, LEAVES)


def manifest(records: DataFrame, leaf: Column, tree: str = "source", key: str = "doc_id", received: Column | None = None,
             levels: int = LEVELS) -> DataFrame:
    """``key, leaf, subroot, root, proof_sha256, folded_root, verified`` for every record.

    ``leaf`` is the digest of a record (see ``record_digest``) and ``received`` that of the record
    as someone else has it, by default the same.  ``subroot`` is the root of the record's source,
    ``root`` that of all; ``proof_sha256`` is the digest of the witness; ``folded_root`` is the
    root computed from the received digest and the witness, which is ``verified`` if it is the root.

    Records with a null source have a tree of their own, the first one.  Within a tree, null ids
    come first and equal ids are ordered by their digests.  A task grows WIDTH ** ``levels`` leaves
    at once.  Other columns are ignored.
    """
    digests = stored(records.select(
        F.col(key).alias("key"), F.col(tree).cast("string").alias("tree"), leaf.alias("digest"),
        (leaf if received is None else received).alias("received")).withColumn("row", F.monotonically_increasing_id()), "digests")
    leaves = _placed(digests, ["key", "digest", "row"])
    above = _above(leaves, levels)
    subroots = above.groupBy("tree").agg(F.first("root").alias("digest"))
    sources = _placed(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("of_tree"), "digest"), ["of_tree"])
    tops = sources.join(_with_paths(sources, levels).select("pos", F.col("root").alias("whole"), F.col("path").alias("way")), "pos")
    blocks = above.join(tops.select("of_tree", "whole", "way"), above["tree"].eqNullSafe(tops["of_tree"])).select(
        "tree", "pos", F.col("root").alias("subroot"), F.col("whole").alias("root"), F.concat("path", "way").alias("path"))
    found = _by_block(leaves, levels, ("row", "received"), blocks).mapInArrow(
        partial(_witnessed, levels=levels), "row long, subroot string, root string, proof_sha256 string, folded_root string")
    return digests.join(found, "row").select(
        F.col("key").alias(key), F.col("digest").alias("leaf"), "subroot", "root", "proof_sha256", "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"))
