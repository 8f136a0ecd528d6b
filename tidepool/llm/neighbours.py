"""Nearest neighbours by inner product, through random projections and a kd-tree.

Vectors are projected to fewer dimensions with normally distributed weights.  There the squared
distance of two vectors, divided by their true one, follows a chi-square distribution.  A
kd-tree over the projections deals the vectors into cells.  Each query first searches the cell it
lies in, which tells how near its neighbours are at least; then it visits those cells alone whose
box is near enough.  In a cell, vectors are verified by growing projected distance, until the
test says that a nearer one would most likely have shown up by now.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.llm.frames import stored, table

DIMENSIONS = 24
# Normal quantile of the test: a neighbour as far as the last one wanted is found with a chance of 0.95.
QUANTILE = 1.645
# Vectors in a leaf of the tree inside a block, and the first ones verified at once.
LEAF, STEP = 128, 256
# Rows of one block; a cell with more vectors has several, and all of them are searched.
BLOCK, QUERY_BLOCK = 8192, 16384
# The cells are laid out by a sample of so many vectors; every vector is in one of them.
SAMPLE, CELLS = 1 << 15, 1 << 10

FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])


def chi_square(dimensions: int, quantile: float = QUANTILE) -> float:
    """The value that a chi-square variable stays below with the given normal quantile's chance."""
    spread = 2 / (9 * dimensions)
    return dimensions * (1 - spread + quantile * spread ** 0.5) ** 3


def reach(worst: float) -> float:
    """The squared projected distance that ends a search whose last wanted neighbour has this inner product, for unit vectors."""
    return chi_square(DIMENSIONS) * max(2 - 2 * worst, 1e-5)


def projected(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Vectors in few dimensions.

    ``longest`` is at least the length of every vector.  One more coordinate brings all vectors
    to that length, so the largest inner product is the smallest distance.
    """
    unit = vectors / max(longest, 1e-300)
    rest = np.sqrt(np.maximum(0, 1 - (unit ** 2).sum(1)))
    weights = np.random.default_rng(17).normal(size=(vectors.shape[1] + 1, DIMENSIONS))
    return (unit @ weights[:-1] + np.outer(rest, weights[-1])).astype(np.float32)


def directions(queries: np.ndarray) -> np.ndarray:
    return queries / np.linalg.norm(queries, axis=1, keepdims=True)


class Tree:
    """A kd-tree: each split is at the median of the coordinate in which its points differ most."""

    def __init__(self, points: np.ndarray, leaves: int):
        self._splits = []
        at = np.zeros(len(points), int)
        for level in range((max(leaves, 1) - 1).bit_length()):
            axis, value = np.zeros(1 << level, int), np.zeros(1 << level, np.float32)
            for node in np.unique(at):
                held = points[at == node]
                axis[node] = np.ptp(held, axis=0).argmax()
                value[node] = np.median(held[:, axis[node]])
            self._splits.append((axis, value))
            at = self._below(points, at, axis, value)

    @staticmethod
    def _below(points: np.ndarray, at: np.ndarray, axis: np.ndarray, value: np.ndarray) -> np.ndarray:
        return 2 * at + (points[np.arange(len(points)), axis[at]] > value[at])

    def leaf(self, points: np.ndarray) -> np.ndarray:
        at = np.zeros(len(points), int)
        for split in self._splits:
            at = self._below(points, at, *split)
        return at


def box_distances(low: np.ndarray, high: np.ndarray, point: np.ndarray) -> np.ndarray:
    """The least squared distance from a point to each box."""
    return (np.maximum(0, np.maximum(low - point, point - high)) ** 2).sum(1)


def search(
    ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, known: np.ndarray, top: int, longest: float,
) -> Iterator[tuple[int, np.ndarray, np.ndarray, int]]:
    """For each query, up to ``top`` vectors with the largest inner product found: ids, scores, and how many were verified.

    ``known`` is a score that ``top`` vectors elsewhere reach, or minus infinity: lower ones are not wanted.
    """
    points = projected(vectors, longest)
    leaf = Tree(points, -(-len(points) // LEAF)).leaf(points)
    order = np.argsort(leaf, kind="stable")
    ids, vectors, points, leaf = ids[order], vectors[order], points[order], leaf[order]
    starts = np.flatnonzero(np.diff(leaf, prepend=-1))
    sizes = np.diff(starts, append=len(leaf))
    low, high = np.minimum.reduceat(points, starts), np.maximum.reduceat(points, starts)
    squares = (points ** 2).sum(1)
    unit = (vectors / max(longest, 1e-300)).astype(np.float32)
    aims = directions(queries)
    aimed = projected(aims, 1.0)
    for query_id, query, aim, point, least in zip(query_ids, queries, aims.astype(np.float32), aimed, known):
        worst = least / (max(longest, 1e-300) * np.linalg.norm(query))
        rows = np.flatnonzero(np.repeat(box_distances(low, high, point) < reach(worst), sizes))
        away = squares[rows] - 2 * (points[rows] @ point) + point @ point
        near = (away < reach(worst)) & (ids[rows] != query_id)
        rows, away = rows[near], away[near]
        near = np.argsort(away)
        rows, away = rows[near], away[near]
        scores, at, step = np.zeros(0, np.float32), 0, max(STEP, top)
        while at < len(rows) and away[at] < reach(worst):
            scores = np.concatenate([scores, unit[rows[at: at + step]] @ aim])
            at, step = len(scores), 2 * step
            if at >= top:
                worst = max(worst, np.partition(scores, -top)[-top])
        rows = rows[:at][scores >= worst - 1e-5]
        # Exact scores, summed in the same order for every row, so equal vectors tie.
        exact = (vectors[rows] * query).sum(1)
        best = np.lexsort((ids[rows], -exact))[:top]
        yield query_id, ids[rows][best], exact[best], at


def _finite(vectors: DataFrame, key: str, column: str) -> DataFrame:
    """vec_id and its vector in double precision, if that has a direction."""
    rows = vectors.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("vec_id"), F.col(column).cast("array<double>").alias("v"))
    return rows.where(F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0))


def _arrays(rows: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of at least one row."""
    rows = pa.table(rows).combine_chunks()
    return rows.column("vec_id").to_numpy(), rows.column("v").combine_chunks().flatten().to_numpy().reshape(len(rows), -1)


def _with_lists(batch: pa.RecordBatch, name: str, lists: list[np.ndarray]) -> pa.RecordBatch:
    return batch.append_column(name, pa.array(lists, pa.list_(pa.float32() if name == "point" else pa.int32())))


def nearest(
    vectors: DataFrame, queries: DataFrame, top: int = 20, key: str = "vec_id", column: str = "embedding",
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``top`` vectors nearest to each query, itself left out.

    Nearness is the inner product, in double precision; ties go to the smaller id.  Vectors that
    are null, zero, of another length than most, or hold a null or non-finite number take no
    part.  Other columns are ignored.  About one in twenty of the farthest neighbours may be
    missed for a farther one; a query gets fewer than ``top`` only if there are no more vectors.
    """
    held = _finite(vectors, key, column)
    usual = held.groupBy(F.size("v").alias("size")).agg(
        F.count("*").alias("n"), F.max(F.sqrt(F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x))).alias("longest"),
    ).orderBy(F.desc("n"), "size").first()
    size, count, longest = usual or (0, 0, 0.0)
    held, asked = held.where(F.size("v") == size), _finite(queries, key, column).where(F.size("v") == size)

    sample = held.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toArrow()
    tree = Tree(projected(_arrays(sample)[1], longest) if len(sample) else np.zeros((0, DIMENSIONS)), min(CELLS, -(-count // BLOCK)))

    def place(batches):
        for batch in batches:
            if len(batch):
                points = projected(_arrays(batch)[1], longest)
                yield _with_lists(batch, "point", list(points)).append_column("cell", pa.array(tree.leaf(points), pa.int32()))

    placed = stored(held.mapInArrow(place, "vec_id long, v array<double>, point array<float>, cell int"), "vectors")
    axes = [F.get("point", F.lit(i)) for i in range(DIMENSIONS)]
    # At most CELLS rows.
    cells = placed.groupBy("cell").agg(
        F.count("*").alias("n"), F.array(*map(F.min, axes)).alias("low"), F.array(*map(F.max, axes)).alias("high")).orderBy("cell").collect()
    low, high = (np.array([r[c] for r in cells], np.float32).reshape(-1, DIMENSIONS) for c in ("low", "high"))
    numbers = np.array([r.cell for r in cells], np.int32)
    parts = F.broadcast(vectors.sparkSession.createDataFrame([(r.cell, -(-r.n // BLOCK)) for r in cells], "cell int, parts int"))
    own_part = F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int")
    blocks = placed.join(parts, "cell").select("cell", own_part.alias("part"), "vec_id", "v")

    def home(batches):
        for batch in batches:
            if len(batch) and len(numbers):
                points = projected(directions(_arrays(batch)[1]), 1.0)
                yield batch.append_column("home", pa.array([numbers[box_distances(low, high, p).argmin()] for p in points], pa.int32()))

    homes = stored(asked.mapInArrow(home, "vec_id long, v array<double>, home int").join(
        parts.withColumnRenamed("cell", "home"), "home").withColumn("home_part", own_part).drop("parts"), "queries")
    # Queries of neighbouring cells travel together, a bounded number at a time.
    dealt, before = [], 0
    for r in homes.groupBy("home").count().orderBy("home").collect():
        dealt.append((r.home, before, r["count"]))
        before += r["count"]
    dealt = F.broadcast(vectors.sparkSession.createDataFrame(dealt, "home int, before long, own long"))
    homes = homes.join(dealt, "home").withColumn(
        "crowd", F.floor((F.col("before") + F.pmod(F.xxhash64("vec_id"), "own")) / QUERY_BLOCK)).drop("before", "own")

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        out = list(search(*_arrays(left), *_arrays(right), right.column("known").to_numpy(), top, longest)) if len(left) and len(right) else []
        return pa.Table.from_arrays([
            pa.array(np.repeat([q for q, *_ in out], [len(i) for _, i, *_ in out]), pa.int64()),
            pa.array(np.concatenate([np.zeros(0, int), *(i for _, i, *_ in out)]), pa.int64()),
            pa.array(np.concatenate([np.zeros(0), *(s for _, _, s, _ in out)]), pa.float64())], schema=FOUND)

    def searched(visits: DataFrame) -> DataFrame:
        """What queries find in the blocks they visit."""
        at = ["cell", "part", "crowd"]
        return blocks.join(visits.select(at).distinct().toDF(*at), ["cell", "part"]).groupBy(at).cogroup(
            visits.select(*at, "vec_id", "v", "known").groupBy(at)).applyInArrow(run, "query_id long, vec_id long, score double")

    def visited(batches):
        for batch in batches:
            if len(batch):
                queries = _arrays(batch)[1]
                worst = batch.column("known").to_numpy() / (max(longest, 1e-300) * np.linalg.norm(queries, axis=1))
                yield _with_lists(batch, "cells", [
                    numbers[box_distances(low, high, p) < reach(w)] for p, w in zip(projected(directions(queries), 1.0), worst)])

    first = stored(searched(homes.withColumns({"cell": F.col("home"), "part": F.col("home_part"), "known": F.lit(float("-inf"))})), "near-home")
    known = first.groupBy(F.col("query_id").alias("vec_id")).agg(F.min("score").alias("known"), F.count("*").alias("n")).where(F.col("n") >= top).drop("n")
    asks = homes.join(known, "vec_id", "left").select("vec_id", "v", "home", "home_part", "crowd", F.coalesce("known", F.lit(float("-inf"))).alias("known"))
    visits = asks.mapInArrow(
        visited, "vec_id long, v array<double>, home int, home_part int, crowd long, known double, cells array<int>",
    ).withColumn("cell", F.explode("cells")).join(parts, "cell").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    found = first.union(searched(visits.where("cell != home OR part != home_part")))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding, among all others."""
    vectors = table(spark, folder, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))
