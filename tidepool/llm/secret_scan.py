"""Secret scan: strong patterns alone, weak parts of credentials only where they meet.

An access identifier, a password-like value or an endpoint alone often means nothing.  Parts
are therefore found separately and joined by position within a scope of text; a weak part is
reported only if its complement lies in the same scope.  Only DataFrame functions run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.llm.frames import split_by_id, stored, table, text_key

# Strong patterns: kind, pattern, the group that must have a least length, that length.
BASE = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]+", 0, 32),
)
# Weak parts, in the same form: a login name, a bare key of 40 characters, the address of a service.
WEAK = (
    ("login", r"""(?i)(user|username|login|client_?id)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.@-]+)""", 2, 3),
    ("key", r"(?<![A-Za-z0-9/+=])[A-Za-z0-9/+]{40}(?![A-Za-z0-9/+=])", 0, 40),
    ("endpoint", r"""https?://[^\s"'<>]+""", 0, 10),
)
ORDER = [kind for kind, *_ in (*BASE, *WEAK)]
# What must lie in the scope of a weak part for it to count, each entry one part of the credential.
COMPLEMENTS = {
    "login": [["assign", "key"]],
    "key": [["access", "login"]],
    "endpoint": [["access", "login"], ["assign", "key"]],
}
# A text without any of these holds no base span and no identifier, so nothing to report.
MAY_HOLD = (
    r"""(?i)(?:password|passwd|secret|token|api_?key|user|username|login|client_?id)["']?\x20*[:=]""",
    r"AKIA[A-Z0-9]",
    r"[0-9a-f]{32}",
)
SCOPE = 200
MASK = "[secret]"


def _matches(pattern: str, kind: str, group: int, least: int) -> Column:
    """Each match of ``pattern`` with the length of the text before it: kind, gap, size, good."""
    text = F.col("text")
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    found = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.length)
    value = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(group)), F.length)
    return F.transform(F.arrays_zip(gaps.alias("gap"), found.alias("size"), value.alias("value")), lambda m: F.struct(
        F.lit(kind).alias("kind"), m["gap"].alias("gap"), m["size"].alias("size"), (m["value"] >= least).alias("good")))


def _parts(documents: DataFrame, key: str, text: str) -> DataFrame:
    """doc_id, kind, start, end of every part, weak or strong, in code points."""
    value = F.col(text)
    held = value.rlike(MAY_HOLD[0])
    for pattern in MAY_HOLD[1:]:
        held = held | value.rlike(pattern)
    before = Window.partitionBy("doc_id", "kind").orderBy("pos")
    return (
        documents.where(held).groupBy(F.col(key).alias("doc_id")).agg(F.min(value).alias("text"))
        .select("doc_id", F.explode(F.array(*[_matches(p, k, g, n) for k, p, g, n in (*BASE, *WEAK)])).alias("found"))
        .select("doc_id", F.posexplode("found").alias("pos", "m"))
        .select("doc_id", "pos", "m.*")
        .withColumn("end", F.sum(F.col("gap") + F.coalesce("size", F.lit(0))).over(before))
        .where("good")
        .select("doc_id", "kind", (F.col("end") - F.col("size")).alias("start"), "end")
    )


def _linked(parts: DataFrame, kind: str, scope: int) -> DataFrame:
    """Parts of a weak ``kind`` that have each of their complements within ``scope`` characters.

    Positions are cut into cells of one scope; a complement is offered to its own and both
    neighbouring cells, so the join compares only parts that lie close together.
    """
    weak = parts.where(F.col("kind") == kind).withColumn("cell", F.floor(F.col("start") / scope))
    for kinds in COMPLEMENTS[kind]:
        other = parts.where(F.col("kind").isin(kinds)).select(
            F.col("doc_id").alias("o_doc"), F.col("start").alias("o_start"), F.col("end").alias("o_end"),
            F.explode(F.sequence(F.floor(F.col("start") / scope) - 1, F.floor(F.col("start") / scope) + 1)).alias("o_cell"),
        )
        weak = weak.join(other, (F.col("doc_id").eqNullSafe(F.col("o_doc"))) & (F.col("cell") == F.col("o_cell"))
                         & (F.abs(F.col("start") - F.col("o_start")) <= scope)
                         & ((F.col("o_end") <= F.col("start")) | (F.col("o_start") >= F.col("end"))), "left_semi")
    return weak.drop("cell")


def secret_spans(documents: DataFrame, scope: int = SCOPE, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every secret found: ``doc_id, kind, start, end, base``, positions in code points.

    ``base`` marks matches of the strong patterns, which always count.  Weak parts (login
    names, bare keys, service addresses) count only beside the parts that complete them.
    Null and empty texts hold none; rows that repeat an id are taken for copies of one
    document.  Other columns are ignored.
    """
    parts = stored(_parts(documents, key, text), "secret-parts")
    strong = parts.where(F.col("kind").isin([k for k, *_ in BASE])).withColumn("base", F.lit(True))
    for kind in COMPLEMENTS:
        strong = strong.unionByName(_linked(parts, kind, scope).withColumn("base", F.lit(False)))
    return strong


def redacted(documents: DataFrame, scope: int = SCOPE) -> DataFrame:
    """The documents with every secret replaced by a mask; all other rows and columns as they are.

    ``n_chars``, if there, is counted anew for the texts that change.
    """
    spans = stored(secret_spans(documents.select(text_key().alias("doc_id"), "text"), scope).groupBy("doc_id").agg(
        F.array_sort(F.collect_set(F.struct("start", "end"))).alias("secret_spans")), "secret-spans")
    clear, other = split_by_id(documents, spans, text_key())
    spans = spans.withColumnRenamed("doc_id", "secret_id")
    start = F.struct(F.lit("").alias("out"), F.lit(0).cast("long").alias("at"))

    def add(a: Column, s: Column) -> Column:
        gap = F.substr(F.col("text"), (a["at"] + 1).cast("int"), (s["start"] - a["at"]).cast("int"))
        return F.when(s["start"] >= a["at"], F.struct(
            F.concat(a["out"], gap, F.lit(MASK)).alias("out"), s["end"].alias("at"),
        )).otherwise(F.struct(a["out"].alias("out"), F.greatest(a["at"], s["end"]).alias("at")))

    clean = F.aggregate("secret_spans", start, add, lambda a: F.concat(
        a["out"], F.substr(F.col("text"), (a["at"] + 1).cast("int"))))
    joined = other.join(spans, text_key() == spans["secret_id"], "left")
    changed = F.col("secret_spans").isNotNull()
    columns = {"text": F.when(changed, clean).otherwise(F.col("text"))}
    if "n_chars" in documents.columns:
        columns["n_chars"] = F.when(changed, F.length(clean).cast("long")).otherwise(F.col("n_chars"))
    return clear.union(joined.select(*[columns.get(c, other[c]).alias(c) for c in documents.columns]))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its secrets: counts by strong pattern, a digest of those, and all spans."""
    documents = table(spark, folder, "documents")
    rank = F.array_position(F.array(*[F.lit(k) for k in ORDER]), F.col("kind"))
    found = secret_spans(documents).groupBy(F.col("doc_id").alias("found_id")).agg(
        *[F.count_if(F.col("kind") == k).alias(f"n_{k}") for k, *_ in BASE],
        F.array_sort(F.collect_list(F.struct("start", rank.alias("rank"), "kind", "end", "base"))).alias("spans"),
    )

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    ids = documents.select("doc_id").distinct()
    spans = F.coalesce("spans", F.array().cast(found.schema["spans"].dataType))
    return ids.join(found, ids["doc_id"].eqNullSafe(found["found_id"]), "left").select(
        "doc_id", *[F.coalesce(f"n_{k}", F.lit(0)).cast("long").alias(f"n_{k}") for k, *_ in BASE],
        F.sha2(listed(F.filter(spans, lambda s: s["base"])).cast("binary"), 256).alias("base_sha256"),
        listed(spans).alias("spans"),
    )
