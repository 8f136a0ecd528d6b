"""The pipeline: each stage passes on whole documents, and the last packs them."""

import corpus_pipeline
from tidepool.llm.frames import stored


def test_stages_keep_columns_and_drop_what_they_should(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, odd), "stage")
        assert docs.columns == columns, name
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] > counts[3] == counts[4] > 0.8 * counts[0]
    assert docs.where("text LIKE '%[secret]%'").count() > 0
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, odd)
    assert packed.select("doc_id").distinct().count() == counts[4]


def test_rows_without_an_id_or_with_a_repeated_one(spark, odd):
    # Made-up texts and credentials.
    words = " ".join(f"w{k}" for k in range(60))
    passage = " ".join(spark.read.parquet(f"{odd}/benchmark.parquet").where("text IS NOT NULL").orderBy("item_id").first().text.split()[:40])
    rows = [(None, "one password: hunter2hunter2 end"), (7, "two secret=abcdefgh1234 end"), (7, "three zz password: hunter2hunter2 and more"),
            (9, words), (9, words), (None, words + " x"), (None, words + " x"), (None, passage), (11, passage)]
    docs = spark.createDataFrame([(i, t, "en", None, len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    stages = dict(corpus_pipeline.STAGES)
    left = stored(stages["near copies"](spark, docs, odd), "stage")
    assert sorted(str(r.doc_id) for r in left.collect()) == ["11", "7", "7", "9", "None", "None", "None"]
    left = stored(stages["decontamination"](spark, left, odd), "stage")
    assert left.where(left.text == passage).count() == 0 and left.count() == 5
    texts = sorted(r.text for r in stages["secrets"](spark, left, odd).collect())
    assert texts[:3] == ["one [secret] end", "three zz [secret] and more", "two [secret] end"]
