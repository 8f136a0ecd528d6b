"""Operators that learn: held-out accuracy on the tables, recall against brute force, odd rows."""

import html
import math
import os
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidepool.llm import language, neighbours, page_text, quality, toxicity
from tidepool.llm.neighbours import nearest


@pytest.fixture(scope="module")
def larger():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def ranked_right(score, good):
    """The chance that a good row scores above another: the area under the ROC curve."""
    order = np.argsort(np.argsort(score))
    n = good.sum()
    return (order[good].sum() - n * (n - 1) / 2) / (n * (len(good) - n))


def test_languages_of_held_out_documents(spark, sf001):
    truth = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    rows = language.document_languages(spark, sf001).join(truth, "doc_id").where("held_out AND lang IS NOT NULL")
    assert rows.where("lang = lang_pred").count() >= 0.97 * rows.count()


def test_mixed_and_letterless_texts(spark, sf001, documents, nothing):
    held = spark.read.parquet(f"{sf001}/documents.parquet")
    model = language.learn(held)
    parts = [held.where((F.col("lang") == x) & (F.length("text") > 2000)).orderBy("doc_id").first().text[:2000] for x in ("de", "es")]
    rows = spark.createDataFrame([(1, " ".join(parts)), (2, None), (3, "12 - 34 !"), (4, "")], "doc_id long, text string")
    got = {r.doc_id: r for r in language.identify(rows, model).collect()}
    assert set(got[1].languages) == {"de", "es"} and 0.35 < got[1].score < 0.65
    assert [got[i].lang_pred for i in (2, 3, 4)] == ["und"] * 3
    kept = language.known_language(documents)
    assert kept.columns == documents.columns and 0 < kept.count() < documents.count()
    assert language.known_language(nothing).count() == 0


def test_quality_of_held_out_documents(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    rows = quality.document_quality(spark, sf001).join(labels, "doc_id").where("held_out AND quality IS NOT NULL").toPandas()
    assert ranked_right(rows.score.values, rows.quality.values == 1) > 0.95
    assert (rows.predicted == rows.quality).mean() > 0.9


def test_toxicity_of_held_out_documents(spark, larger):
    labels = spark.read.parquet(f"{larger}/labels.parquet")
    rows = toxicity.document_toxicity(spark, larger).join(labels, "doc_id").where("held_out AND toxic IS NOT NULL").toPandas()
    assert ranked_right(rows.score.values, rows.toxic.values == 1) > 0.88
    assert (rows.predicted == rows.toxic).mean() > 0.95


@pytest.mark.parametrize("module, scores, column", [(quality, quality.quality, "quality"), (toxicity, toxicity.toxicity, "toxic")])
def test_scores_of_odd_rows_and_without_labels(spark, documents, nothing, module, scores, column):
    labels = spark.createDataFrame([(1, None), (4, 1), (7, 0), (10_000, 1)], f"doc_id long, {column} int")
    for model in (module.fit(documents, labels), module.fit(documents, labels.where("false")), module.fit(nothing, labels)):
        rows = scores(documents, model).collect()
        assert len(rows) == documents.count() and all(0 <= r.score <= 1 for r in rows)
    assert scores(nothing, model).count() == 0


def test_neighbours_recall_and_ties(spark, sf001):
    held = spark.read.parquet(f"{sf001}/embeddings.parquet")
    rows = [(r.vec_id, r.embedding) for r in held.collect()]
    same = rows[3][1]
    rows += [(10_000 + i, same) for i in range(30)]
    odd = [(20_001, None), (20_002, [0.0] * 64), (20_003, [math.nan] * 64), (20_004, [None] * 64), (20_005, [1.0]), (20_006, [])]
    df = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<float>")
    got = {}
    for r in nearest(df, df.where("vec_id % 20 IN (0, 1)")).collect():
        got.setdefault(r.query_id, {})[r.rank] = r.vec_id, r.score
    ids, vectors = np.array([i for i, _ in rows]), np.array([v for _, v in rows], np.float32).astype(float)
    hits = []
    for q in ids[(ids % 20 == 0) | (ids % 20 == 1)]:
        scores = (vectors * vectors[ids == q]).sum(1)
        scores[ids == q] = -9
        best = np.lexsort((ids, -scores))[:20]
        found = [got[q][k] for k in range(1, 21)]
        assert np.allclose([s for _, s in found], sorted((s for _, s in found), reverse=True))
        hits.append(len({i for i, _ in found} & set(ids[best].tolist())) / 20)
    assert np.mean(hits) > 0.9 and set(got) == {int(q) for q in ids if q % 20 in (0, 1)}
    assert nearest(df.where("false"), df.where("false")).count() == 0


def test_search_stops_before_it_has_seen_all():
    rnd = np.random.default_rng(3)
    centres = rnd.normal(size=(40, 64))
    vectors = centres[rnd.integers(0, 40, 6000)] + 0.4 * rnd.normal(size=(6000, 64))
    ids, asked = np.arange(6000), np.arange(0, 6000, 60)
    scores = vectors[asked] @ vectors.T
    scores[np.arange(100), asked] = -np.inf
    best = np.argsort(-scores, axis=1)[:, :20]
    longest = float(np.linalg.norm(vectors, axis=1).max())
    unlimited = np.full(100, -np.inf)
    found = list(neighbours.search(ids, vectors, asked, vectors[asked], unlimited, 20, longest))
    assert np.mean([len({*b} & {*i}) / 20 for b, (_, i, *_) in zip(best, found)]) > 0.9
    seen = np.mean([n for *_, n in found])
    # Scores known from elsewhere spare more of the search and lose nothing that beats them.
    again = list(neighbours.search(ids, vectors, asked, vectors[asked], np.array([s[-1] for _, _, s, _ in found]), 20, longest))
    assert np.mean([n for *_, n in again]) <= seen < 0.5 * len(vectors)
    assert np.mean([len({*b} & {*i}) / 20 for b, (_, i, *_) in zip(best, again)]) > 0.9


@pytest.mark.parametrize("block, crowd", [(64, 8), (8192, 16384)])
def test_neighbours_across_cells(spark, sf001, monkeypatch, block, crowd):
    monkeypatch.setattr(neighbours, "BLOCK", block)
    monkeypatch.setattr(neighbours, "QUERY_BLOCK", crowd)
    monkeypatch.setattr(neighbours, "CELLS", 4)
    held = spark.read.parquet(f"{sf001}/embeddings.parquet")
    ids, vectors = zip(*((r.vec_id, r.embedding) for r in held.collect()))
    ids, vectors = np.array(ids), np.array(vectors)
    got = {}
    for r in neighbours.embedding_neighbours(spark, sf001).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    assert set(got) == set(ids[ids % 20 == 0].tolist())
    hits = []
    for query, rows in got.items():
        scores = np.where(ids == query, -9, (vectors * vectors[ids == query]).sum(1))
        assert sorted(r for r, *_ in rows) == list(range(1, 21)) and len({i for _, i, _ in rows}) == 20
        assert all(np.isclose(s, scores[ids == i][0]) for _, i, s in rows)
        hits.append(len({i for _, i, _ in rows} & set(ids[np.argsort(-scores)[:20]].tolist())) / 20)
    assert np.mean(hits) > 0.9


# A made-up page with parts around the article that the tables lack.
PAGE = """<!doctype html><html><head><title>T</title><script>if (1 < 2) "</p>"</script></head><body><header><a href="/">Home</a></header>
<div class="cookie-notice">We use cookies.</div><article class="post"><h1>Rain &amp;
 wind</h1><p>First <b>part</b>, with a<br>break.<p>Second &lt;part&gt;.<ul><li>One</li><li>Two</li></ul>
<aside class="related">Read this too</aside><form><label>Mail</label><input></form></article>
<section id="comments"><p>I liked it, thank you for the article.</p></section><footer>2026</footer></body></html>"""


@pytest.mark.parametrize("hidden", [
    "<datalist id=x><option>One<option value='</datalist>'>Two</datalist>",
    "<datalist><option value=a><option>One</option><option><b>Two</b></datalist>",
    "<div><option>One <div>Two</div> Three</div>",
    "<select><option>One<option>Two</select>",
    "<svg/>", '<svg class="a=b" />', "<math hidden/>", "<svg href=a/><text>One</text></svg>", "<svg><text>One</text></svg>",
])
def test_hidden_elements_end_where_they_should(hidden):
    page = f"<body><p>Before</p>{hidden}<p>After</p>%s</body>"
    for later in ("", "<select><option>Three</option></select><svg></svg><math></math>"):
        assert [text for _, text, _ in page_text.blocks(page % later)] == ["Before", "After"]


def test_quotes_inside_unquoted_values():
    page = "<p data-x=o'brien>He said it's fine</p><p title = \"a > b\">Two</p><p title='>'>Three</p><p x=\">Four</p>"
    assert [text for _, text, _ in page_text.blocks(page)] == ["He said it's fine", "Two", "Three", "Four"]


@pytest.mark.parametrize("part", ["<a", "<!", "<a b='", "<p x='>'", "<head>", "<!-- >", "<div>a", "<option>"])
def test_broken_pages_take_time_by_their_length(part):
    start = time.process_time()
    page_text.blocks(part * ((1 << 20) // len(part)))
    page_text.blocks(part * ((1 << 18) // len(part)) + ">")
    assert time.process_time() - start < 10


def test_names_of_the_whole_page_say_nothing_about_its_parts(spark, sf001):
    pages = spark.read.parquet(f"{sf001}/pages.parquet").orderBy("page_id").limit(60)
    named = pages.withColumn("html", F.regexp_replace("html", "<body[^>]*>", '<body class="single-post no-sidebar comments-open">'))
    assert named.where("html LIKE '%no-sidebar%'").count() == 60
    model = page_text.fit(pages)
    plain, other = ({r.page_id: r.text for r in page_text.main_text(p, model).collect()} for p in (pages, named))
    assert plain == other and all(plain.values())


def test_article_of_pages(spark, sf001):
    pages = spark.read.parquet(f"{sf001}/pages.parquet")
    model = page_text.fit(pages)
    rows = page_text.main_text(pages.limit(50), model, keep=(F.col("html").alias("page"),)).collect()
    for r in rows:
        article = re.search("<article>(.*)</article>", r.page, re.S)[1]
        assert r.text.split() == html.unescape(re.sub("<[^>]*>", " ", article)).split()
    odd = spark.createDataFrame([(1, PAGE), (2, None), (3, ""), (4, "<"), (5, "<p")], "page_id long, html string")
    got = {r.page_id: r.text for r in page_text.main_text(odd, model).collect()}
    assert got[1] == "Rain & wind\nFirst part, with a break.\nSecond <part>.\nOne\nTwo"
    assert got[2] == got[3] == ""
    assert page_text.main_text(odd.where("false"), page_text.fit(odd.where("false"))).count() == 0
