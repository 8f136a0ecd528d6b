import random

import pytest

# Names that operators use for columns of their own.
CLASHING = ["node", "n", "a", "b", "part", "spans", "hash", "score", "bucket", "row", "n_words", "held_out"]


@pytest.fixture(scope="session")
def words():
    """Invented words."""
    rnd = random.Random(4)
    return ["".join(rnd.choice("abcdeéßñ") for _ in range(rnd.randint(1, 6))) for _ in range(400)]


@pytest.fixture(scope="session")
def documents(spark, words):
    """Made-up documents: near and whole copies, shared passages, nulls, repeated rows, a long text."""
    rnd = random.Random(8)
    passage = " ".join(rnd.choices(words, k=60))
    texts = [None, "", " \n\t", "a", "One two", "one TWO", "é" * 49, "x" * 120, "x" * 300, "1 2 3", passage]
    for _ in range(30):
        base = rnd.choices(words, k=rnd.randint(5, 120))
        texts.append(" ".join(base))
        for _ in range(rnd.randint(0, 4)):
            copy = list(base)
            for _ in range(rnd.randint(0, 3)):
                copy[rnd.randrange(len(copy))] = rnd.choice(words)
            texts.append(" ".join(copy).title() if rnd.random() < 0.2 else " ".join(copy))
        if rnd.random() < 0.3:
            texts.append(f"{' '.join(rnd.choices(words, k=20))} {passage} {rnd.choice(words)}")
    texts.append(" ".join(rnd.choices(words, k=40_000)))
    rows = [(i * 3 + 1, t, rnd.choice(["xx", "yy", None]), None, len(t or "")) for i, t in enumerate(rnd.sample(texts, len(texts)))]
    rows += rows[5:8]  # repeated rows
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    for name in CLASHING:
        df = df.selectExpr("*", f"'other' AS {name}")
    return df.cache()


@pytest.fixture(scope="session")
def nothing(documents):
    return documents.where("false")
