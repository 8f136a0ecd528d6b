"""Exact copies, phrases and the manifest, against brute-force versions over made-up rows."""

import re
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tidepool.llm import exact_copies
from tidepool.llm.exact_copies import distinct_texts
from tidepool.llm.frames import lower_ascii
from tidepool.llm.manifest import manifest, record_digest
from tidepool.llm.phrases import phrases

LOWER = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})


def digest(text):
    return sha256((text or "").encode()).hexdigest()


@pytest.mark.parametrize("most_bits", [1 << 30, 1 << 8])
def test_exact_copies_match_brute_force(spark, documents, monkeypatch, most_bits):
    monkeypatch.setattr(exact_copies, "MOST_BITS", most_bits)
    monkeypatch.setattr(exact_copies, "LEAST_BITS", 1 << 8)
    rows = documents.select("doc_id", "text").union(spark.createDataFrame(
        [(None, "a"), (None, "no id"), (None, "no id"), (9_000, ""), (9_001, "x" * 120)], "doc_id long, text string"))
    held = defaultdict(list)
    for r in rows.collect():
        held[digest(r.text)].append(r.doc_id)
    last = {d: max((i for i in ids if i is not None), default=None) for d, ids in held.items()}
    got = exact_copies.exact_copies(rows).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == Counter(
        (i, last[d], len(ids), d) for d, ids in held.items() for i in ids)
    assert sorted((r.text_sha256, str(r.doc_id)) for r in got if r.kept) == sorted((d, str(i)) for d, i in last.items())


def test_one_whole_row_of_each_text_stays(documents, nothing):
    kept = distinct_texts(documents)
    assert kept.columns == documents.columns
    assert sorted(digest(r.text) for r in kept.collect()) == sorted({digest(r.text) for r in documents.collect()})
    assert distinct_texts(nothing).count() == 0


def brute_phrases(rows, least, most):
    counts, total, out = defaultdict(Counter), Counter(), set()
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(words)
            for k in range(1, 6):
                counts[lang or "und"].update(tuple(words[i: i + k]) for i in range(len(words) - k + 1))
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {p[i:j] for p, a in often.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and a >= f[p[i:j]]}
        found = []
        for p in often.keys() - inside:
            score, k = min((1000 * often[p] * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -often[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out |= {(lang, i, p.decode(), -a, left, right, total[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(found)[:most], 1)}
    return out


def test_phrases_match_brute_force(spark, documents, nothing):
    # Made-up texts with line ends, tabs, signs and capitals between and inside phrases.
    odd = [("xx", "One two\tthree, one  two three\x0bOne two; three one two"), ("yy", ".,;"), (None, "é ü é ü é ü"), ("und", "É ü\r\né ü")] * 3
    rows = documents.select("lang", "text").union(spark.createDataFrame(odd, "lang string, text string"))
    for most in (2000, 5):
        got = {tuple(r) for r in phrases(rows, least=3, most=most).collect()}
        assert got == brute_phrases([tuple(r) for r in rows.collect()], 3, most) and len(got) >= 15
    assert phrases(nothing).count() == 0
    assert phrases(documents.where("text IS NULL")).count() == 0


def fold(level):
    """The root of some digests and each one's siblings, level by level."""
    paths, below = [[] for _ in level], [[i] for i in range(len(level))]
    while len(level) > 1:
        runs = [range(a, min(a + 16, len(level))) for a in range(0, len(level), 16)]
        for run in runs:
            for i in run:
                for leaf in below[i]:
                    paths[leaf].append(("".join(level[j] for j in run if j < i), "".join(level[j] for j in run if j > i)))
        level, below = [digest("".join(level[i] for i in run)) for run in runs], [sum((below[i] for i in run), []) for run in runs]
    return level[0] if level else None, paths


@pytest.mark.parametrize("levels", [1, 3])
def test_manifest_matches_brute_force(spark, documents, nothing, levels):
    # Some sources, one of them large, one of a single record; some texts change on the way (made up for the test).
    source = F.when(F.col("doc_id") < 20, None).when(F.col("doc_id") == 22, "é").when(F.col("doc_id") < 60, "b").otherwise("a")
    rows = documents.withColumn("source", source).withColumn("received_text", lower_ascii(F.col("text")))
    leaf, received = (record_digest(F.col("doc_id"), F.col("source"), F.col("n_chars"), F.col(t)) for t in ("text", "received_text"))
    trees = defaultdict(list)
    for r in rows.select("doc_id", "source", "n_chars", "text", "received_text").collect():
        told = [digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (*r[:3], t))) for t in r[3:]]
        trees[r.source].append((r.doc_id, *told))
    names = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    subroots = {s: fold([x[1] for x in sorted(trees[s])]) for s in names}
    root, tops = fold([subroots[s][0] for s in names])
    want = Counter()
    for s, top in zip(names, tops):
        for (i, own, other), path in zip(sorted(trees[s]), subroots[s][1]):
            at = other
            for left, right in path + top:
                at = digest(left + at + right)
            want[i, own, subroots[s][0], root, digest("".join(a + b for a, b in path + top)), at, own == other] += 1
    got = manifest(rows, leaf, received=received, levels=levels).collect()
    assert Counter(tuple(r) for r in got) == want
    assert {r.verified for r in got} == {True, False} and all(r.verified for r in manifest(rows, leaf).collect())
    assert manifest(nothing, leaf.alias("leaf")).count() == 0
