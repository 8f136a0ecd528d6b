"""Main text of web pages, by a recurrent network that labels every block of a page.

A page becomes a sequence of blocks: stretches of text that no paragraph, heading, list item or
other block element interrupts.  A bidirectional network with memory cells reads them in order,
each as hashed parts of its tag path, hashed words and a few measures, and decides for each
block, with the whole page in view, whether it belongs to the article.

Nobody labels such blocks by hand, so the network learns from the pages themselves: elements
and class names that say what they hold (an article, a menu, an advert) teach it on a sample.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tidepool.llm.frames import table

# Elements whose text is never shown.
HIDDEN = "script style noscript template head iframe object svg math textarea select option title"
# Elements that end the block before them and start a new one.
BLOCKS = ("address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure footer "
          "form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul")
VOID = "area base br col embed hr img input link meta param source track wbr"
# Names of elements, classes and ids that tell what a part of a page is.
AROUND = ("ad ads advert advertisement aside banner breadcrumb breadcrumbs button comment comments cookie consent disqus dialog "
          "footer form header login menu modal nav navbar navigation newsletter notice pagination popup promo related reply replies "
          "share sidebar signup social sponsor sponsored subscribe tags toolbar widget")
ARTICLE = "article content entry main post story text"

_HIDDEN, _BLOCKS, _VOID, _AROUND, _ARTICLE = (frozenset(x.split()) for x in (HIDDEN, BLOCKS, VOID, AROUND, ARTICLE))
# A comment, a declaration, a tag, or text; a lone "<" is text.  A quote opens a value only behind "=".
_PIECE = re.compile(r"""<!--.*?(?:-->|$)|<[!?][^>]*+>|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>|[^<]++|<""", re.S)
# The same for pages in which a quote is never closed.
_UNCLOSED = re.compile(r"""<!--.*?(?:-->|$)|<[!?][^>]*+>|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>|[^<]++|<""", re.S)
# What is left behind the last ">": a comment without an end, or text.
_REST = re.compile(r"<!--.*|((?:[^<]|<(?!!--))++)((?!))?", re.S)
# Elements around a block that describe it, from the inside; pages nest deeper only by mistake.
DEEPEST = 64
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_PARTS = re.compile(r"[a-z0-9]+")
# The end of a tag without content; a slash that ends an unquoted value is part of the value.
_UNQUOTED = re.compile(r"""=\s*[^\s"']*$""")

PATHS, WORDS, MEASURES = 32, 32, 6
INPUTS, HIDDEN_UNITS = PATHS + WORDS + MEASURES, 12
# The network trains on at most so many pages.
MOST_PAGES, EPOCHS, RATE = 600, 10, 0.01


class _Pieces:
    """Reads a page piece by piece, in time proportional to its length whatever it holds."""

    def __init__(self, page: str):
        self._page, self._last, self._pattern = page, page.rfind(">"), _PIECE

    def at(self, at: int) -> re.Match:
        if at > self._last:  # no tag can end here
            return _REST.match(self._page, at)
        m = self._pattern.match(self._page, at)
        if m.end() == at + 1 and m[0] == "<" and self._pattern is _PIECE and self._page[at + 1: at + 3].lstrip("/")[:1].isalpha():
            self._pattern = _UNCLOSED
            m = self._pattern.match(self._page, at)
        return m


def _option_end(page: str, at: int, around: set[str], pieces: _Pieces) -> int:
    """Where an option ends: it needs no end tag before the next one or at the end of an element around it."""
    inside: list[str] = []
    while at < len(page):
        m = pieces.at(at)
        name = (m[2] or "").lower()
        if m[1]:
            if name == "option":
                return m.end()
            if name in inside:
                inside.remove(name)
            elif name in around:
                return at
        elif name in ("option", "optgroup", "hr"):
            return at
        elif name:
            inside.append(name)
        at = m.end()
    return at


def blocks(page: str) -> list[tuple[tuple[str, ...], str, float]]:
    """The blocks of a page in order: tag path with names, text, and the share of it inside links.

    Character references are decoded and white space inside a block is one space.
    """
    found: list[tuple[tuple[str, ...], str, float]] = []
    path: list[tuple[str, tuple[str, ...]]] = []  # element, with what names it
    held: list[str] = []
    pieces, endless = _Pieces(page), set()
    linked = links = 0
    at = 0

    def close() -> None:
        nonlocal linked
        if held:
            text = " ".join(html.unescape("".join(held)).split())
            if text:
                found.append((tuple(n for _, names in path[-DEEPEST:] for n in names), text, linked / max(1, sum(map(len, held)))))
            held.clear()
        linked = 0

    while at < len(page):
        m = pieces.at(at)
        at = m.end()
        name = m[2]
        if name is None:
            if page[m.start()] != "<" or m.end() == m.start() + 1 or m.re is _REST and m[1]:
                held.append(m[0])
                linked += len(m[0]) * (links > 0)
            continue
        name = name.lower()
        if m[1]:
            if name in _BLOCKS:
                close()
            elif name == "a":
                links = max(0, links - 1)
            # An end tag closes what was left open inside its element; without one, nothing.
            for i in range(len(path) - 1, -1, -1):
                if path[i][0] == name:
                    del path[i:]
                    break
            continue
        if name in ("svg", "math") and m[3].endswith("/") and not _UNQUOTED.search(m[3]):
            continue
        if name == "option":
            at = _option_end(page, at, {"datalist", "select", "optgroup", *(n for n, _ in path)}, pieces)
            continue
        if name in _HIDDEN:
            end = None if name in endless else re.compile(rf"</{re.escape(name)}\s*+>", re.I).search(page, at)
            if not end:
                endless.add(name)
            if name != "head" or end:
                at = end.end() if end else len(page)
            continue
        if name in _BLOCKS:
            close()
            if path and path[-1][0] == "p":  # any block ends a paragraph
                path.pop()
            elif name in ("li", "tr", "td", "th", "dt", "dd") and any(n == name for n, _ in path[-3:]):
                while path.pop()[0] != name:  # a new one ends the one before
                    pass
        elif name == "br":
            held.append(" ")
        elif name == "a":
            links += 1
        if name not in _VOID and name in _BLOCKS:
            names = [p for x in _NAMES.findall(m[3]) for p in _PARTS.findall("".join(x).lower())] if m[3] and name not in ("html", "body") else []
            path.append((name, (name, *names)))
    close()
    return found


def hint(path: tuple[str, ...]) -> int:
    """What the names on a path say: -1 around the article, 1 in it, 0 nothing."""
    if not _AROUND.isdisjoint(path):
        return -1
    return int(not _ARTICLE.isdisjoint(path))


@lru_cache(1 << 16)
def _cell(word: str) -> int:
    return crc32(word.encode(errors="replace"))


def described(found: list[tuple[tuple[str, ...], str, float]]) -> np.ndarray:
    """One row of inputs for each block."""
    out = np.zeros((len(found), INPUTS), np.float32)
    for row, (path, text, linked) in zip(out, found):
        for name in path:
            row[_cell(name) % PATHS] += 1
        words = text.split(" ")
        cells = np.bincount([_cell(w) % WORDS for w in words], minlength=WORDS)
        row[PATHS: PATHS + WORDS] = cells / len(words)
        marks = sum(map(text.count, ".,;:!?"))
        row[-MEASURES:] = (np.log1p(len(words)) / 5, linked, min(1, 5 * marks / len(words)), 3 * (hint(path) < 0), 3 * (hint(path) > 0), 1)
    return out


@dataclass
class PageModel:
    """Weights of both directions, each (INPUTS + HIDDEN_UNITS, 4 * HIDDEN_UNITS), and of the last layer."""

    forward: np.ndarray
    backward: np.ndarray
    out: np.ndarray


def _run(weights: np.ndarray, x: np.ndarray, held: np.ndarray) -> tuple[np.ndarray, list]:
    """Hidden states for (steps, pages, INPUTS); where ``held`` is 0, a page has no block and keeps its state."""
    h = c = np.zeros((x.shape[1], HIDDEN_UNITS), np.float32)
    states, kept = [], []
    for step, there in zip(x, held[..., None]):
        both = np.concatenate([step, h], 1)
        z = both @ weights
        gates = 1 / (1 + np.exp(-z[:, : 3 * HIDDEN_UNITS]))
        i, f, o = np.split(gates, 3, 1)
        g = np.tanh(z[:, 3 * HIDDEN_UNITS:])
        new = f * c + i * g
        t = np.tanh(new)
        kept.append((both, i, f, o, g, c, t, there))
        c = there * new + (1 - there) * c
        h = there * o * t + (1 - there) * h
        states.append(h)
    return np.stack(states), kept


def _learn(weights: np.ndarray, kept: list, slopes: np.ndarray) -> np.ndarray:
    """The slope of the loss in the weights, from its slopes in the hidden states."""
    total = np.zeros_like(weights)
    dh = dc = np.zeros_like(slopes[0])
    for (both, i, f, o, g, c, t, there), slope in zip(reversed(kept), slopes[::-1]):
        dh = dh + slope
        own_h, own_c = there * dh, there * dc
        own_c = own_c + own_h * o * (1 - t * t)
        z = np.concatenate([own_c * g * i * (1 - i), own_c * c * f * (1 - f), own_h * t * o * (1 - o), own_c * i * (1 - g * g)], 1)
        total += both.T @ z
        dh = (1 - there) * dh + (z @ weights.T)[:, INPUTS:]
        dc = (1 - there) * dc + own_c * f
    return total


def _batch(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    x = np.zeros((max(map(len, pages)), len(pages), INPUTS), np.float32)
    held = np.zeros(x.shape[:2], np.float32)
    for k, page in enumerate(pages):
        x[: len(page), k], held[: len(page), k] = page, 1
    return x, held


def _both(model: PageModel, x: np.ndarray, held: np.ndarray) -> tuple[np.ndarray, list, list]:
    ahead, kept = _run(model.forward, x, held)
    back, kept_back = _run(model.backward, x[::-1], held[::-1])
    return np.concatenate([ahead, back[::-1]], 2), kept, kept_back


def labels(model: PageModel, pages: list[np.ndarray]) -> list[np.ndarray]:
    """For each page, whether each block belongs to the article.  Pages of like length run together."""
    out: list[np.ndarray] = [np.zeros(0, bool)] * len(pages)
    order = sorted((i for i in range(len(pages)) if len(pages[i])), key=lambda i: len(pages[i]))
    while order:
        # As many pages as keep the padded batch within about 20,000 blocks.
        size = max(1, min(256, 20_000 // len(pages[order[-1]])))
        part, order = order[-size:], order[:-size]
        x, held = _batch([pages[i] for i in part])
        score = _both(model, x, held)[0] @ model.out[:-1] + model.out[-1]
        for k, i in enumerate(part):
            out[i] = score[: len(pages[i]), k] > 0
    return out


def _with_strangers(page, marks, pages, article, rng) -> tuple[np.ndarray, np.ndarray]:
    """The page with two blocks from around the article of another page put in anywhere.

    So the network cannot rely on articles being in one piece.
    """
    other = rng.integers(len(pages))
    strange = np.flatnonzero(~article[other])
    if not len(strange):
        return page, marks
    at = rng.integers(0, len(page) + 1, 2)
    return np.insert(page, at, pages[other][rng.choice(strange, 2)], axis=0), np.insert(marks, at, False)


def train(pages: list[np.ndarray], article: list[np.ndarray], seed: int = 1) -> PageModel:
    """Fits the network to described pages and the marks of their blocks, with Adam."""
    rng = np.random.default_rng(seed)
    shape = (INPUTS + HIDDEN_UNITS, 4 * HIDDEN_UNITS)
    model = PageModel(*(rng.normal(0, 0.15, s).astype(np.float32) for s in (shape, shape, 2 * HIDDEN_UNITS + 1)))
    values = [model.forward, model.backward, model.out]
    means, squares = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    step = 0
    for _ in range(EPOCHS):
        order = rng.permutation(len(pages))
        for part in range(0, len(order), 32):
            picked = order[part: part + 32]
            drawn = [_with_strangers(pages[i], article[i], pages, article, rng) for i in picked]
            x, held = _batch([p for p, _ in drawn])
            # Half of the blocks show only their measures, so those count on pages with unknown names too.
            x[..., : PATHS + WORDS] *= rng.random((*held.shape, 1)) < 0.5
            want = np.zeros(x.shape[:2], np.float32)
            for k, (_, marks) in enumerate(drawn):
                want[: len(marks), k] = marks
            states, ahead, back = _both(model, x, held)
            score = 1 / (1 + np.exp(-(states @ model.out[:-1] + model.out[-1])))
            slope = (score - want) * held / held.sum()
            slopes = slope[..., None] * model.out[:-1]
            grads = [
                _learn(model.forward, ahead, slopes[..., :HIDDEN_UNITS]),
                _learn(model.backward, back, slopes[::-1, :, HIDDEN_UNITS:]),
                np.append((slope[..., None] * states).sum((0, 1)), slope.sum()),
            ]
            step += 1
            for v, m, s, g in zip(values, means, squares, grads):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                v -= RATE * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.999 ** step)) + 1e-8)
    return model


def fit(pages: DataFrame, key: str = "page_id", text: str = "html") -> PageModel:
    """Trains on a sample of at most MOST_PAGES pages, taught by their own element and class names.

    A block belongs to the article if its path names one and nothing around it; on a page whose
    names tell of no article, every block does that is not in a part around it.
    """
    rows = pages.where(F.col(text).isNotNull()).select(F.col(key).alias("id"), F.col(text).alias("html"))
    chosen = F.broadcast(rows.select("id").orderBy(F.xxhash64("id"), "id").limit(MOST_PAGES))
    schema = pa.schema([("inputs", pa.binary()), ("marks", pa.binary())])

    def lessons(batches):
        for batch in batches:
            out = []
            for found in map(blocks, batch.column("html").to_pylist()):
                hints = np.array([hint(path) for path, *_ in found], int)
                out.append((described(found).tobytes(), (hints > 0 if (hints > 0).any() else hints == 0).tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array([o[i] for o in out], pa.binary()) for i in (0, 1)], schema=schema)

    taught = rows.join(chosen, "id", "left_semi").select("html").mapInArrow(lessons, "inputs binary, marks binary").collect()
    taught = [r for r in taught if r.marks]
    return train([np.frombuffer(r.inputs, np.float32).reshape(-1, INPUTS) for r in taught], [np.frombuffer(r.marks, bool) for r in taught])


def main_text(pages: DataFrame, model: PageModel, keep: tuple[Column, ...] = (), key: str = "page_id", text: str = "html") -> DataFrame:
    """``page_id``, the columns in ``keep`` and ``text``, the blocks of the article joined by line ends.

    A null or empty page, and one without an article, has an empty text.  Other columns are ignored.
    """
    source = pages.select(F.col(key).alias("page_id"), *keep, F.col(text).alias("html"))
    out = source.drop("html").withColumn("text", F.lit("")).schema
    schema = to_arrow_schema(out)

    def extract(batches):
        for batch in batches:
            for first in range(0, len(batch), 500):
                part = batch.slice(first, 500)
                found = [blocks(p or "") for p in part.column("html").to_pylist()]
                held = labels(model, [described(f) for f in found])
                texts = ["\n".join(text for (_, text, _), good in zip(f, h) if good) for f, h in zip(found, held)]
                yield pa.RecordBatch.from_arrays([*part.drop_columns(["html"]).columns, pa.array(texts, pa.string())], schema=schema)

    return source.mapInArrow(extract, out)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = table(spark, folder, "pages")
    return main_text(pages, fit(pages), keep=(F.col("url"),)).withColumn("n_chars", F.length("text").cast("long"))
