"""Language identification: which languages a text mixes, and in what proportions.

Counts of letter trigrams over all labelled texts give each language a distribution.  A text
is taken as a mixture of them: expectation-maximisation estimates how much each language
contributes, and the set of languages is the one whose likelihood, less a penalty for every
further language, is highest.  The largest share names the text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tidepool.llm.frames import table
from tidepool.llm.textblocks import LOWER, blocks, by_block

UNKNOWN = "und"
# Trigrams are hashed to so many cells; the model has one number per cell and language.
CELLS = 1 << 15
ROUNDS = 8
# Likelihood that a further language must add, in units of log(trigrams): two parameters' worth,
# doubled because neighbouring trigrams share letters and so repeat evidence.
PENALTY = 2.0

# Letters keep their (lower-case) byte, bytes of letters beyond ASCII too; all else is a gap.
_LETTER = np.zeros(256, bool)
_LETTER[[*range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = True
_SIGN = np.where(_LETTER[LOWER], LOWER, 0).astype(np.uint32)


def trigrams(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The cell of the three bytes at every position, and whether they are to count.

    Those with a gap in the middle, and those that cross into the next text, do not.
    """
    signs = np.zeros(len(data) + 2, np.uint32)
    signs[1:-1] = _SIGN[data]
    cells = signs[:-2] * np.uint32(0x9E3779B1)
    cells += signs[1:-1] * np.uint32(0x85EBCA6B)
    cells += signs[2:] * np.uint32(0xC2B2AE35)
    counts = signs[1:-1] > 0
    edges = starts[1:-1][(starts[1:-1] > 0) & (starts[1:-1] < len(data))]
    counts[edges] = False
    counts[edges - 1] = False
    return (cells ^ (cells >> np.uint32(15))) & np.uint32(CELLS - 1), counts


@dataclass
class LanguageModel:
    names: list[str]
    chance: np.ndarray  # of each cell (row) in each language (column)
    prior: np.ndarray  # share of each language among the labelled texts


def learn(documents: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Count trigrams of every text with a language.  The driver gets one number per cell and language."""
    schema = pa.schema([("lang", pa.string()), ("cell", pa.int32()), ("n", pa.int64())])

    class Count:
        def __init__(self):
            self.names: dict[str, int] = {}
            self.sums = np.zeros((0, CELLS + 1), np.int64)  # the last cell counts texts

        def __call__(self, rows, data, starts):
            cells, good = trigrams(data, starts)
            which = np.array([self.names.setdefault(x, len(self.names)) for x in rows.column("lang").to_pylist()])
            at = np.repeat(which, np.diff(starts))[good] * (CELLS + 1) + cells[good]
            at = np.concatenate([at, which * (CELLS + 1) + CELLS])
            sums = np.bincount(at, minlength=len(self.names) * (CELLS + 1)).reshape(len(self.names), -1)
            sums[: len(self.sums)] += self.sums
            self.sums = sums
            return [[], [], []]

        def finish(self):
            which, cell = np.nonzero(self.sums)
            return [np.array([*self.names], object)[which], cell, self.sums[which, cell]]

    rows = documents.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(
        F.col(lang).alias("lang"), F.col(text).alias("text"))
    sums = (
        rows.mapInArrow(by_block(Count, schema), "lang string, cell int, n long").groupBy("lang", "cell").agg(F.sum("n").alias("n"))
        .groupBy("lang").agg(F.collect_list("cell").alias("cells"), F.collect_list("n").alias("n")).collect()
    )
    names = sorted(r.lang for r in sums)
    counts = np.zeros((CELLS + 1, len(names)))
    for r in sums:
        counts[r.cells, names.index(r.lang)] = r.n
    texts, counts = counts[CELLS], counts[:CELLS]
    # Each language starts from 100 trigrams spread as over all languages, so no cell has chance 0.
    overall = (counts.sum(1) + 0.5) / (counts.sum() + 0.5 * CELLS)
    chance = (counts + 100 * overall[:, None]) / (counts.sum(0) + 100)
    return LanguageModel(names, chance.astype(np.float32), (texts + 1) / (texts.sum() + len(names)))


def _shares(chance: np.ndarray, shares: np.ndarray) -> tuple[np.ndarray, float]:
    """Mixture shares by expectation-maximisation, and the log-likelihood of the result."""
    for _ in range(ROUNDS):
        shares = shares * ((1 / (chance @ shares)) @ chance) / len(chance)
    return shares, float(np.log(chance @ shares).sum())


def mixture(cells: np.ndarray, model: LanguageModel) -> np.ndarray:
    """The share of each language in a text with these trigrams; those it does not use have 0."""
    chance = model.chance[cells]
    prior = model.prior.astype(np.float32)
    alone = np.log(chance).sum(0) + np.log(prior)
    best = int(alone.argmax())
    out = np.zeros(len(prior), np.float32)
    out[best] = 1
    penalty = PENALTY * np.log(len(chance) + 1)
    if len(prior) == 1:
        return out
    shares, likelihood = _shares(chance, prior)
    reached = alone[best]
    # From all languages down to two, leave out the one with the smallest share each time.
    held = np.arange(len(prior))
    while likelihood > alone[best]:  # else no smaller set can do better
        if likelihood - penalty * (len(held) - 1) > reached:
            reached = likelihood - penalty * (len(held) - 1)
            out[:] = 0
            out[held] = shares
        if len(held) == 2:
            break
        keep = np.sort(np.argsort(-shares, kind="stable")[:-1])
        held = held[keep]
        shares, likelihood = _shares(chance[:, keep], shares[keep] / shares[keep].sum())
        chance = chance[:, keep]
    return out


def _named(model: LanguageModel, data: np.ndarray, starts: np.ndarray) -> tuple[list, list, list]:
    """The language of each text, its share, and all shares above 0."""
    cells, good = trigrams(data, starts)
    names, scores, shares_of = [], [], []
    for i in range(len(starts) - 1):
        at = slice(starts[i], starts[i + 1])
        mine, raw = cells[at][good[at]], data[at]
        plain = (LOWER[raw] >= 97) & (LOWER[raw] <= 122)
        if not model.names or not (plain.any() or any(c.isalpha() for c in raw.tobytes().decode(errors="ignore"))):
            names.append(UNKNOWN), scores.append(0.0), shares_of.append([])
            continue
        shares = mixture(mine, model) if len(mine) else model.prior
        best = int(shares.argmax())
        names.append(model.names[best])
        scores.append(min(1.0, float(shares[best])))
        shares_of.append([(model.names[j], float(shares[j])) for j in np.flatnonzero(shares)])
    return names, scores, shares_of


def identify(documents: DataFrame, model: LanguageModel, keep: tuple[Column, ...] = (), key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, lang_pred, score, languages`` and the columns in ``keep`` for every row.

    ``score`` is the share of the named language, ``languages`` all shares above 0.  A text that
    is null, empty or without a letter, and any text if the model knows no language, is ``und``
    with score 0.
    """
    source = documents.select(F.col(key).alias("doc_id"), *keep, F.col(text).alias("text"))
    out = T.StructType([*source.drop("text").schema, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()),
                        T.StructField("languages", T.MapType(T.StringType(), T.DoubleType()))])

    def predict(rows, data, starts):
        return [*rows.columns, *_named(model, data, starts)]

    return source.mapInArrow(by_block(lambda: predict, to_arrow_schema(out)), out)


def known_language(documents: DataFrame) -> DataFrame:
    """The documents that can be named a language; those without a letter go, and all if none is labelled.

    A text in a language that no label names is taken for the most similar one, and stays.
    """
    model = learn(documents)

    def known(batches):
        for batch in batches:
            names = [n for _, _, data, starts in blocks(batch.column("text")) for n in _named(model, data, starts)[0]]
            yield batch.filter(pa.array([n != UNKNOWN for n in names], pa.bool_()))

    return documents.mapInArrow(known, documents.schema)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    documents = table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = learn(documents.where(~held_out))
    return identify(documents, model, keep=(held_out.alias("held_out"),))
