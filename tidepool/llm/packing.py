"""Packing of documents into training sequences of a few lengths, without padding.

Documents are cut into full windows of the longest length, and what is left of each is routed
to the shortest window that holds it.  Each window is then filled up with the largest pieces
of shorter tiers that still fit; only where none fits is a piece cut.  Every task packs its own
documents, so nothing is shuffled.
"""

from __future__ import annotations

import os
from bisect import bisect_right, insort
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidepool.llm.frames import table
from tidepool.llm.textblocks import LOWER, PrefixHash, by_block, merged, mixed, word_bounds

TIERS = (256, 512, 1024, 2048)
END = 1
# Tokens of one training step; a step holds sequences of one length.
STEP = 1 << 15
# Words whose tokens a worker remembers before it starts anew: about 40 MB.
REMEMBERED = 250_000

SCHEMA = "doc_id long, start long, tokens binary, doc_tokens long, sequence_id long, offset long, tier int, step_id long"


# Where a word may be cut for the tokenizer: between a letter (1) and a digit or mark (2), but not
# at letters beyond ASCII, at apostrophes, or at the marks around special tokens.
_KIND = np.zeros(256, np.uint8)
_KIND[0x21:0x7F] = 2
_KIND[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = 1
_KIND[[ord(c) for c in "'<|>"]] = 0


class WordTokens:
    """Token ids of texts, for a tokenizer that never joins words across white space.

    Each different word is encoded once and remembered by its hash.  If the tokenizer also parts
    letters from marks, or takes capitals as small letters, so do the words, which then repeat more.
    """

    def __init__(self, tokenizer: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark has a task for every core
        self._tokenizer = Tokenizer.from_str(tokenizer)
        self._folds = self._plain(["A"]) == self._plain(["a"])
        self._parts = self._plain(["ab,c1"]) == [self._plain(["ab"])[0] + self._plain([","])[0] + self._plain(["c"])[0] + self._plain(["1"])[0]]
        self._forget()

    def _plain(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _forget(self) -> None:
        self._index: dict[int, int] = {}
        self._sizes = np.zeros(0, np.int64)
        self._ids = np.zeros(0, np.uint32)

    def __call__(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and where each text's ids start, with the end of the last."""
        raw = data.tobytes()
        if self._folds and b"<|" not in raw:  # special tokens are told by their capitals
            data = LOWER[data]
            raw = data.tobytes()
        begin, end, first = word_bounds(data, starts)
        if self._parts:
            kinds = _KIND[data]
            cuts = np.flatnonzero(kinds[1:] * kinds[:-1] == 2) + 1
            begin, end = merged(begin, cuts, len(data)), merged(end, cuts, len(data))
            first = np.searchsorted(begin, starts)
        words, sample, which = np.unique(mixed(PrefixHash(data)(begin, end)), return_index=True, return_inverse=True)
        if len(self._index) > REMEMBERED:
            self._forget()
        index, words = self._index, words.tolist()
        new = [i for i, w in enumerate(words) if w not in index]
        if new:
            ids = self._plain([raw[begin[j]: end[j]].decode() for j in sample[new].tolist()])
            index.update(zip([words[i] for i in new], range(len(index), len(index) + len(new))))
            self._sizes = np.concatenate([self._sizes, np.fromiter(map(len, ids), np.int64, len(ids))])
            self._ids = np.concatenate([self._ids, np.fromiter(chain.from_iterable(ids), np.uint32)])
        at = np.fromiter(map(index.__getitem__, words), np.int64, len(words))[which]
        sizes = self._sizes[at]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        from_ = (np.cumsum(self._sizes) - self._sizes)[at] - ends[:-1]
        return self._ids[np.repeat(from_, sizes) + np.arange(ends[-1])], ends[first]


@cache
def word_tokens(tokenizer: str) -> WordTokens:
    """One for all tasks of a worker process, which often meet the same words."""
    return WordTokens(tokenizer)


class Packer:
    """Packs the documents of one task; ``finish`` places what is left when they are through."""

    def __init__(self, tokenizer: str, tiers: tuple[int, ...]):
        self._encode = word_tokens(tokenizer)
        self._tiers = tiers
        self._task = TaskContext.get().partitionId() << 32
        self._sequences = 0
        self._steps: dict[int, tuple[int, int]] = {}  # by tier: the open step and its free tokens
        self._n_steps = 0
        self._waiting: list[tuple[int, int, int, np.ndarray, int]] = []  # by size: size, order, start, ids, doc
        self._order = 0
        self._held = 0
        self._out: list[tuple] = []

    def __call__(self, rows, data, starts):
        ids, bounds = self._encode(data, starts)
        longest = self._tiers[-1]
        for doc, a, b in zip(rows.column("doc_id").to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist()):
            mine = np.append(ids[a:b], np.uint32(END))
            full = len(mine) // longest * longest
            for at in range(0, full, longest):
                self._place([(longest, 0, at, mine, doc)], longest)
            if full < len(mine):
                self._wait(len(mine) - full, full, mine, doc)
        while self._held > 4 * longest:
            self._window()
        return self._rows()

    def finish(self):
        while self._held >= self._tiers[-1]:
            self._window()
        # Less than one long window is left: powers of two take it without padding.
        while self._held:
            self._fill(1 << (self._held.bit_length() - 1))
        return self._rows()

    def _wait(self, size: int, start: int, ids: np.ndarray, doc: int) -> None:
        self._order += 1  # ties in size go by order, so arrays are never compared
        insort(self._waiting, (size, self._order, start, ids, doc))
        self._held += size

    def _window(self) -> None:
        """A window for the largest waiting piece, of the shortest tier that holds it."""
        self._fill(next(t for t in self._tiers if t >= self._waiting[-1][0]))

    def _fill(self, tier: int) -> None:
        free, pieces = tier, []
        while free:
            fits = bisect_right(self._waiting, (free, self._order + 1)) - 1
            size, order, start, ids, doc = self._waiting.pop(max(fits, 0))
            self._held -= size
            if size > free:  # none fits: the smallest gives its head
                self._wait(size - free, start + free, ids, doc)
                size = free
            pieces.append((size, order, start, ids, doc))
            free -= size
        self._place(pieces, tier)

    def _place(self, pieces: list[tuple], tier: int) -> None:
        step, free = self._steps.get(tier, (0, 0))
        if free < tier:
            step, free = self._n_steps, STEP
            self._n_steps += 1
        self._steps[tier] = step, free - tier
        offset = 0
        for size, _, start, ids, doc in pieces:
            self._out.append((doc, start, ids[start: start + size].astype("<u4").tobytes(), len(ids),
                              self._task + self._sequences, offset, tier, self._task + step))
            offset += size
        self._sequences += 1

    def _rows(self) -> list:
        rows, self._out = self._out, []
        return list(map(list, zip(*rows))) or [[]] * 8


def pack(documents: DataFrame, tokenizer: str, tiers: tuple[int, ...] = TIERS, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Pieces of documents placed in sequences; every token lies in exactly one piece.

    ``tokenizer`` is the path of a tokenizer file whose words end at white space; it is read
    here and sent to the tasks.  ``tiers`` are the lengths of sequences, powers of two.  A row
    has ``doc_id``, the piece's ``start`` in its document, its ``tokens`` (little-endian 32-bit
    ids), ``doc_tokens``, ``sequence_id`` and ``offset`` there, the sequence's length as
    ``tier`` and the training step it belongs to.  All sequences are full; the last few of a
    task may be of lower powers of two.  Null and empty texts have the end token alone.
    Repeated rows are packed as often as they occur.  Other columns are ignored.
    """
    with open(tokenizer, encoding="utf-8") as f:
        model = f.read()
    tiers = tuple(sorted(tiers))
    source = documents.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    types = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    schema = pa.schema([(n, types[t]) for n, t in (x.split() for x in SCHEMA.split(", "))])
    return source.mapInArrow(by_block(lambda: Packer(model, tiers), schema), SCHEMA)


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document packed into sequences of up to 2048 tokens, with a checksum of each piece.

    The tokenizer is ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    """
    pieces = pack(table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return pieces.select(
        "doc_id", "start", (F.octet_length("tokens") / 4).cast("long").alias("length"), F.crc32("tokens").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset", "tier", "step_id",
    )
