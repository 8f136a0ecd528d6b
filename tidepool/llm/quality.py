"""Text quality by a small convolutional network that reads bytes.

A text is cut into overlapping chunks that cover all of it.  Learned filters run over the bytes
of each chunk, their strongest responses describe it, and a small layer turns them into odds;
the mean over the chunks gives one probability.  Which filters stay silent counts as much as
which respond, so monotonous text shows as well as odd characters do.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tidepool.llm.frames import sampled, table
from tidepool.llm.textblocks import by_block

CHUNK, OVERLAP = 512, 64
WIDTH, STRIDE = 8, 4
FILTERS, HIDDEN = 32, 16
# Training uses at most so many labelled texts.
MOST_LABELLED = 6000
# Texts are scored so many chunks at a time, however long they are.
CHUNKS_AT_ONCE = 256
# In every epoch, one chunk of each text.
EPOCHS, BATCH, RATE = 12, 64, 0.004


def _codes() -> np.ndarray:
    """Eight numbers for every byte: what kind of sign it is, and some to tell signs apart."""
    code = np.random.default_rng(3).normal(0, 0.5, (257, 8))
    code[:, :5] = 0
    for column, held in enumerate((range(97, 123), range(65, 91), range(48, 58), (9, 10, 13, 32), range(128, 256))):
        code[[*held], column] = 1
    code[256] = 0  # beyond the end of the text
    return code.astype(np.float32)


CODES = _codes()
PLACES = (CHUNK - WIDTH) // STRIDE + 1


@dataclass
class QualityModel:
    filters: np.ndarray  # (WIDTH * 8, FILTERS)
    offsets: np.ndarray
    hidden: np.ndarray  # (FILTERS + 1, HIDDEN)
    out: np.ndarray  # (HIDDEN + 1,)


def chunk_counts(sizes: np.ndarray) -> np.ndarray:
    """How many chunks cover texts of these sizes; an empty text has one, too."""
    return np.maximum(1, -(-(sizes - OVERLAP) // (CHUNK - OVERLAP)))


def chunks(data: np.ndarray, start: np.ndarray, end: np.ndarray, which: np.ndarray) -> np.ndarray:
    """For each text its chunk number ``which`` as a row of byte values, filled up with 256."""
    where = (start + which * (CHUNK - OVERLAP))[:, None] + np.arange(CHUNK)
    out = np.full(where.shape, 256, np.int16)
    inside = where < end[:, None]
    out[inside] = data[where[inside]]
    return out


def _windows(rows: np.ndarray) -> np.ndarray:
    codes = CODES[rows].reshape(len(rows), CHUNK * 8)
    view = np.lib.stride_tricks.sliding_window_view(codes, WIDTH * 8, axis=1)[:, :: STRIDE * 8]
    return np.ascontiguousarray(view).reshape(-1, WIDTH * 8)


def _pooled(model: QualityModel, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    windows = _windows(rows)
    response = (windows @ model.filters).reshape(len(rows), PLACES, FILTERS)
    # The share of the chunk that is filled tells a short text from a monotonous one.
    filled = (rows < 256).mean(1, dtype=np.float32)[:, None]
    return np.concatenate([np.maximum(response.max(1) + model.offsets, 0), filled], 1), response, windows


def odds(model: QualityModel, rows: np.ndarray) -> np.ndarray:
    """The log-odds of good quality of each chunk."""
    pooled, _, _ = _pooled(model, rows)
    return np.maximum(pooled @ model.hidden, 0) @ model.out[:-1] + model.out[-1]


def train(texts: list[np.ndarray], good: np.ndarray, seed: int = 1) -> QualityModel:
    """Fits the network to texts, given as chunks in random order, with Adam; every text counts alike."""
    rng = np.random.default_rng(seed)
    share = min(0.99, max(0.01, float(good.mean()) if len(good) else 0.5))
    model = QualityModel(
        rng.normal(0, 0.2, (WIDTH * 8, FILTERS)).astype(np.float32), np.zeros(FILTERS, np.float32),
        rng.normal(0, 0.3, (FILTERS + 1, HIDDEN)).astype(np.float32),
        np.append(np.zeros(HIDDEN), np.log(share / (1 - share))).astype(np.float32))
    if not len(texts):
        return model
    model.out[:-1] = rng.normal(0, 0.3, HIDDEN)
    values = [model.filters, model.offsets, model.hidden, model.out]
    means, squares = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    step = 0
    for epoch in range(EPOCHS):
        order = rng.permutation(len(texts))
        for part in range(0, len(order), BATCH):
            picked = order[part: part + BATCH]
            rows = np.stack([texts[i][epoch % len(texts[i])] for i in picked])
            pooled, response, windows = _pooled(model, rows)
            inner = np.maximum(pooled @ model.hidden, 0)
            score = 1 / (1 + np.exp(-(inner @ model.out[:-1] + model.out[-1])))
            slope = ((score - good[picked]) / len(picked)).astype(np.float32)
            back = np.outer(slope, model.out[:-1]) * (inner > 0)
            top = (back @ model.hidden.T)[:, :-1] * (pooled[:, :-1] > 0)
            # Each filter learns from the place in the chunk where it responded most.
            place = response.argmax(1) + np.arange(len(rows))[:, None] * PLACES
            filters = np.einsum("bf,bfw->wf", top, windows[place])
            slopes = [filters, top.sum(0), pooled.T @ back, np.append(slope @ inner, slope.sum())]
            step += 1
            for v, m, s, g in zip(values, means, squares, slopes):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                v -= RATE * (1 - epoch / EPOCHS) * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.999 ** step)) + 1e-8)
    return model


def fit(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """Trains on ``labels`` (doc_id, quality): a sample of at most MOST_LABELLED texts.

    Each epoch needs one chunk of a text, drawn from all of its chunks.
    """
    schema = pa.schema([("quality", pa.int32()), ("chunks", pa.binary())])

    def cut(rows, data, starts):
        # By the text's own size, so that a repeated task draws the same.
        drawn = [np.random.default_rng(n).permutation(n)[:EPOCHS] for n in chunk_counts(np.diff(starts))]
        return [rows.column("quality"), [chunks(data, np.full(len(w), a), np.full(len(w), b), w).tobytes() for a, b, w in zip(starts[:-1], starts[1:], drawn)]]

    ids = sampled(labels.where("quality is not null").select("doc_id", F.col("quality").cast("int").alias("quality")), MOST_LABELLED)
    rows = documents.select("doc_id", "text").join(F.broadcast(ids), "doc_id").select("quality", "text").mapInArrow(
        by_block(lambda: cut, schema), "quality int, chunks binary").collect()
    return train([np.frombuffer(r.chunks, np.int16).reshape(-1, CHUNK) for r in rows], np.array([r.quality for r in rows], np.float32))


def quality(documents: DataFrame, model: QualityModel, keep: tuple[Column, ...] = ()) -> DataFrame:
    """``doc_id``, the columns in ``keep`` and ``score`` (0 to 1, higher: likelier good) of every row.

    Null and empty texts are read as one empty chunk.  Other columns are ignored.
    """
    source = documents.select("doc_id", *keep, "text")
    out = source.drop("text").withColumn("score", F.lit(0.0)).schema

    def score(rows, data, starts):
        count = chunk_counts(np.diff(starts))
        ends = np.cumsum(count)
        sums = np.zeros(len(count))
        for first in range(0, ends[-1], CHUNKS_AT_ONCE):
            at = np.arange(first, min(first + CHUNKS_AT_ONCE, ends[-1]))
            text = np.searchsorted(ends, at, "right")
            found = odds(model, chunks(data, starts[text], starts[text + 1], at - ends[text] + count[text]))
            sums += np.bincount(text, found, len(count))
        return [*rows.columns, 1 / (1 + np.exp(-sums / count))]

    return source.mapInArrow(by_block(lambda: score, to_arrow_schema(out)), out)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learned from two thirds of the labels; good from 0.5 on."""
    documents, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = fit(documents, labels.where(~held_out))
    return quality(documents, model, keep=(held_out.alias("held_out"),)).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))
