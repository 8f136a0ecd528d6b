"""Toxicity scores from positive and unlabelled examples.

Few toxic texts are ever confirmed, and texts without a mark are not all harmless.  So a linear
classifier over the distinct words of a text learns from confirmed toxic texts and unlabelled
ones: the loss of calling unlabelled texts harmless is corrected by the share of toxic texts
that must be among them, and is kept from falling below zero, where it would only overfit.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tidepool.llm.frames import sampled, table
from tidepool.llm.textblocks import LOWER, PrefixHash, by_block, distinct, mixed

# Words are hashed to so many weights.
WEIGHTS = 1 << 18
# Training uses at most so many confirmed and so many unlabelled texts.
MOST_TOXIC, MOST_UNLABELLED = 4000, 8000
# A word counts if it is in so many toxic texts, and so many standard errors more often than in others.
SUPPORT, CERTAIN = 3, 5.0
# The share of toxic texts is taken so much higher: to miss one is worse than a false alarm.
CAUTION = 1.3
EPOCHS, BATCH, RATE, MOMENTUM, SHRINK = 40, 500, 0.015, 0.9, 1e-5

_WORD = np.zeros(256, bool)
_WORD[[*range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = True


def word_cells(data: np.ndarray, starts: np.ndarray) -> list[np.ndarray]:
    """For every text, the cells of its distinct words: runs of letters, A-Z taken as a-z."""
    data = LOWER[data]
    held = np.zeros(len(data) + 2, bool)
    held[1:-1] = _WORD[data]
    first, last = held[1:-1] & ~held[:-2], held[1:-1] & ~held[2:]
    edges = starts[1:-1][(starts[1:-1] > 0) & (starts[1:-1] < len(data))]
    first[edges], last[edges - 1] = held[edges + 1], held[edges]
    begin, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    cells = (mixed(PrefixHash(data)(begin, end)) & np.uint64(WEIGHTS - 1)).astype(np.int32)
    at = np.searchsorted(begin, starts)
    return [distinct(cells[a:b]) for a, b in zip(at[:-1], at[1:])]


@dataclass
class ToxicityModel:
    weights: np.ndarray
    bias: float

    def scores(self, cells: list[np.ndarray]) -> np.ndarray:
        sizes = np.array([len(c) for c in cells])
        sums = np.concatenate([[0], np.cumsum(self.weights[np.concatenate(cells)], dtype=np.float64)]) if len(cells) else np.zeros(1)
        ends = np.cumsum(sizes)
        return 1 / (1 + np.exp(-(self.bias + sums[ends] - sums[ends - sizes])))


def telling(toxic: list[np.ndarray], unlabelled: list[np.ndarray]) -> np.ndarray:
    """Whether each cell holds words that are surely more frequent in toxic texts."""
    a, b = (np.bincount(np.concatenate(x), minlength=WEIGHTS) for x in (toxic, unlabelled))
    share = (a + b) / (len(toxic) + len(unlabelled))
    error = np.sqrt(share * (1 - share) * (1 / len(toxic) + 1 / len(unlabelled)) + 1e-12)
    return (a >= SUPPORT) & (a / len(toxic) - b / len(unlabelled) > CERTAIN * error)


def train(toxic: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, seed: int = 1) -> ToxicityModel:
    """Fits the non-negative positive-unlabelled risk with the logistic loss, in small batches.

    Risk: prior * loss(toxic as toxic) + max(0, loss(unlabelled as harmless) - prior * loss(toxic as harmless)).
    """
    model = ToxicityModel(np.zeros(WEIGHTS, np.float32), float(np.log(prior / (1 - prior))))
    if not toxic or not unlabelled:
        return model
    held = telling(toxic, unlabelled)
    toxic, unlabelled = [c[held[c]] for c in toxic], [c[held[c]] for c in unlabelled]
    # Rare words move faster, as fewer texts of a batch have them.
    pace = (1 / np.sqrt(np.bincount(np.concatenate(unlabelled), minlength=WEIGHTS) / len(unlabelled) + 0.005)).astype(np.float32)
    rng = np.random.default_rng(seed)
    speed, bias_speed = np.zeros(WEIGHTS, np.float32), 0.0
    steps = max(1, len(unlabelled) // BATCH)
    for _ in range(EPOCHS):
        for p, u in zip(np.array_split(rng.permutation(len(toxic)), steps), np.array_split(rng.permutation(len(unlabelled)), steps)):
            if not len(p):
                continue
            rows = [toxic[i] for i in p] + [unlabelled[i] for i in u]
            score = np.minimum(model.scores(rows), 1 - 1e-9)
            sp, su = score[: len(p)], score[len(p):]
            harmless = -np.log1p(-su).mean() + prior * np.log1p(-sp).mean()
            # Slope of the risk in each text's sum of weights; below zero, only the second part is undone.
            if harmless >= 0:
                slope = np.concatenate([np.full(len(p), -prior / len(p)), su / len(u)])
            else:
                slope = np.concatenate([prior * sp / len(p), -su / len(u)])
            slopes = np.bincount(np.concatenate(rows), np.repeat(slope, [len(r) for r in rows]), minlength=WEIGHTS).astype(np.float32)
            speed = MOMENTUM * speed + pace * (slopes + SHRINK * model.weights)
            bias_speed = MOMENTUM * bias_speed + float(slope.sum())
            model.weights -= RATE * speed
            model.bias -= 20 * RATE * bias_speed
    return model


def fit(documents: DataFrame, labels: DataFrame, unlabelled: Column | None = None) -> ToxicityModel:
    """Trains on ``labels`` (doc_id, toxic) and unlabelled documents.

    Confirmed texts are a sample of at most MOST_TOXIC; the others, a sample of at most
    MOST_UNLABELLED of all documents for which ``unlabelled`` holds.  Only the cells of their
    words reach the driver.  The share of toxic texts is that among the labels.
    """
    share = labels.where("toxic is not null").agg(F.avg("toxic")).first()[0]
    schema = pa.schema([("toxic", pa.bool_()), ("cells", pa.list_(pa.int32()))])

    def cells(rows, data, starts):
        return [rows.column("toxic"), word_cells(data, starts)]

    ids = sampled(labels.where("toxic = 1").select("doc_id"), MOST_TOXIC).withColumn("toxic", F.lit(True))
    others = documents if unlabelled is None else documents.where(unlabelled)
    other_ids = sampled(others.select("doc_id"), MOST_UNLABELLED).withColumn("toxic", F.lit(False))
    rows = (
        documents.join(F.broadcast(ids), "doc_id").select("toxic", "text")
        .union(documents.join(F.broadcast(other_ids), "doc_id").select("toxic", "text"))
        .mapInArrow(by_block(lambda: cells, schema), "toxic boolean, cells array<int>").toArrow()
    )
    held = list(zip(rows.column("toxic").to_pylist(), (np.asarray(c.values, np.int32) for c in rows.column("cells"))))
    prior = min(0.9, max(0.001, CAUTION * (share or 0)))
    return train([c for t, c in held if t], [c for t, c in held if not t], prior)


def toxicity(documents: DataFrame, model: ToxicityModel, keep: tuple[Column, ...] = ()) -> DataFrame:
    """``doc_id``, the columns in ``keep`` and ``score`` (0 to 1, higher: likelier toxic) of every row.

    A null or empty text has no words and gets the score of the prior.  Other columns are ignored.
    """


    source = documents.select("doc_id", *keep, "text")
    out = source.drop("text").withColumn("score", F.lit(0.0)).schema

    def score(rows, data, starts):
        return [*rows.columns, model.scores(word_cells(data, starts))]

    return source.mapInArrow(by_block(lambda: score, to_arrow_schema(out)), out)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learned from three quarters of the labels; toxic from 0.3 on."""
    documents, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = fit(documents, labels.where(~held_out), unlabelled=~held_out)
    return toxicity(documents, model, keep=(held_out.alias("held_out"),)).withColumn(
        "predicted", (F.col("score") >= 0.3).cast("int"))
