"""Reports over the whole logs: what an id is called and rated, sessions, trends and late clocks.

Windows here never hold all rows of a partition, id or user.  Rows are first summed up by cells
of offset or time, a window runs over the cells, and what it carries forward is joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.functions.batches import batch_start
from tidepool.functions.text import utf8_text
from tidepool.operators.ranking import top_n
from tidepool.operators.records import decode_payload, drop_copies, type_payload
from tidepool.operators.words import word_counts
from tidepool.plans.common import (
    CHAT_TOPIC,
    FEED_TOPICS,
    NAME_TOPIC,
    RATING_TOPIC,
    TEXT_TOPICS,
    batch_sql,
    log,
    once_sql,
    ordered_nulls_first,
    records,
    tokens_sql,
    utf8_sql,
    with_batch,
)
from tidepool.plans.ratings import ratings_of
from tidepool.schemas import NAME, RATING, RECORD_KEY

OFFSETS_PER_CELL = 1 << 16
CELL_SECONDS = 600
SESSION_PAUSE_SECONDS = 300
TREND_SECONDS = 600
TRENDING = 10


def before(*by: str, order: str) -> Window:
    return Window.partitionBy(*by).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)


def partition_time_skew(spark: SparkSession, folder: str) -> DataFrame:
    """Per partition and 5-second batch, how far producer clocks run behind times already seen.

    The greatest distance behind is the delay a watermark must allow to lose no record.
    """
    rows = log(spark, folder, "feed_log").where("timestampType = 0")
    recs = records(rows, ["timestamp"]).withColumn("cell", F.floor(F.col("offset") / OFFSETS_PER_CELL))
    cells = recs.groupBy("topic", "partition", "cell").agg(F.max("timestamp").alias("latest"))
    cells = cells.withColumn("earlier", F.max("latest").over(before("topic", "partition", order="cell"))).drop("latest")
    seen = F.greatest("earlier", F.max("timestamp").over(before("topic", "partition", "cell", order="offset")))
    late = recs.join(cells, ["topic", "partition", "cell"]).withColumn(
        "behind", F.greatest(F.lit(0), F.coalesce(F.unix_micros(seen) - F.unix_micros("timestamp"), F.lit(0))))
    return with_batch(late).groupBy("topic", "partition", "batch_start").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("behind") > 0).alias("n_behind"),
        F.floor(F.max("behind") / 1000).cast("long").alias("max_behind_ms"),
    )


def retry_free_year_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Records per year over both feed topics, a run of equal records in a row counted once."""
    recs = records(log(spark, folder, "feed_log", FEED_TOPICS), ["key", "value"])
    last = recs.select("topic", "partition", (F.col("offset") + 1).alias("offset"), F.col("key").alias("last_key"), F.col("value").alias("last_value"))
    same = [*[F.col(f"r.{c}") == F.col(f"l.{c}") for c in RECORD_KEY], F.col("key").eqNullSafe(F.col("last_key")), F.col("value").eqNullSafe(F.col("last_value"))]
    once = recs.alias("r").join(last.alias("l"), same, "left_anti")
    return ordered_nulls_first(type_payload(once, RATING).groupBy("year").agg(F.count(F.lit(1)).alias("n")), "year")


def renames(feed: DataFrame) -> DataFrame:
    """Every naming of an id with its time and place; a deletion names it null.

    A record without a value deletes the id that its key spells in decimal.
    """
    rows = feed.where(F.col("topic") == NAME_TOPIC).select(
        *RECORD_KEY, "timestamp", "value", utf8_text("key").alias("key"), F.col("value").isNull().alias("deleted"))
    typed = drop_copies(type_payload(rows, NAME, keep=[*RECORD_KEY, "timestamp", "key", "deleted"]))
    number = F.expr("try_cast(key AS int)")
    own = F.when(F.col("deleted") & (number.cast("string") == F.col("key")), number).otherwise(F.col("id"))
    return typed.select(own.alias("id"), "name", "timestamp", "partition", "offset").where("id IS NOT NULL")


def rating_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per rated id: its current name, how often and how well it was rated, and the total duration."""
    feed = log(spark, folder, "feed_log", FEED_TOPICS)
    rated = ratings_of(feed).where("id IS NOT NULL").groupBy("id").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("avg_rating"), F.sum("duration").alias("total_duration"))
    names = renames(feed).groupBy("id").agg(F.max_by("name", F.struct("timestamp", "partition", "offset")).alias("name"))
    return rated.join(names, "id", "left").select("id", "name", "n_ratings", "avg_rating", "total_duration")


def ratings_with_name_at_time(spark: SparkSession, folder: str) -> DataFrame:
    """Every rating with the name its id had then, so that later renames do not rewrite it."""
    feed = log(spark, folder, "feed_log", FEED_TOPICS)
    ratings = ratings_of(feed, keep=["partition", "offset", "timestamp"])
    named = renames(feed).select("id", "timestamp", "partition", "offset", F.lit(0).alias("kind"), F.struct("name").alias("named"))
    rated = ratings.where("id IS NOT NULL").select("id", "timestamp", "partition", "offset", F.lit(1).alias("kind"), "year", "rating")
    line = named.unionByName(rated, allowMissingColumns=True).withColumn("cell", F.floor(F.unix_seconds("timestamp") / CELL_SECONDS))
    place = F.struct("timestamp", "kind", "partition", "offset")
    cells = line.groupBy("id", "cell").agg(F.max_by("named", F.when(F.col("kind") == 0, place)).alias("last"))
    cells = cells.select("id", "cell", F.last("last", ignorenulls=True).over(before("id", order="cell")).alias("earlier"))
    within = Window.partitionBy("id", "cell").orderBy("timestamp", "kind", "partition", "offset").rowsBetween(Window.unboundedPreceding, 0)
    known = line.withColumn("now", F.last("named", ignorenulls=True).over(within)).where("kind = 1").join(cells, ["id", "cell"])
    known = known.select("partition", "offset", "id", F.coalesce("now", "earlier")["name"].alias("name"), "year", "rating")
    return known.union(ratings.where("id IS NULL").select("partition", "offset", "id", F.lit(None).cast("string"), "year", "rating"))


def trending_words(spark: SparkSession, folder: str) -> DataFrame:
    """For each ten minutes of the text topics, the words whose share of all words rose most."""
    recs = records(log(spark, folder, "text_log", TEXT_TOPICS), ["value", "timestamp"])
    text = decode_payload(recs.withColumn("interval_start", batch_start("timestamp", TREND_SECONDS)), keep=["interval_start"])
    counts = word_counts(text, by=["interval_start"])
    totals = counts.groupBy("interval_start").agg(F.sum("n").alias("total"))
    later = F.col("interval_start") + F.expr(f"INTERVAL {TREND_SECONDS} SECONDS")
    now = counts.join(totals, "interval_start")
    now = now.join(counts.select(later.alias("interval_start"), "word", F.col("n").alias("n_before")), ["interval_start", "word"], "left")
    now = now.join(totals.select(later.alias("interval_start"), F.col("total").alias("total_before")), "interval_start", "left")
    # Shares compare as fractions over both totals, which are the same for all words of an interval.
    whole = {c: F.coalesce(F.col(c), F.lit(d)).cast("decimal(19,0)") for c, d in (("n", 0), ("n_before", 0), ("total", 1), ("total_before", 1))}
    gain = whole["n"] * whole["total_before"] - whole["n_before"] * whole["total"]
    rising = now.withColumn("gain", gain).where("gain > 0").withColumn("n_before", F.coalesce("n_before", F.lit(0)).cast("long"))
    ranked = top_n(rising, TRENDING, [F.col("gain").desc(), F.col("word").asc()], by=["interval_start"])
    return ranked.select("interval_start", F.col("rank").cast("int"), "word", "n", "n_before")


def chat_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of messages of each chat user without a pause of over five minutes.

    Messages within one five-minute cell always belong together, so only cells are compared.
    """
    recs = records(log(spark, folder, "text_log", CHAT_TOPIC), ["key", "timestamp"]).where("key IS NOT NULL")
    cells = recs.groupBy(utf8_text("key").alias("user_key"), batch_start("timestamp", SESSION_PAUSE_SECONDS).alias("cell")).agg(
        F.min("timestamp").alias("first"), F.max("timestamp").alias("last"), F.count(F.lit(1)).alias("n"))
    order = Window.partitionBy("user_key").orderBy("cell")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(order))
    numbered = cells.withColumn("new", F.coalesce(pause > SESSION_PAUSE_SECONDS * 1_000_000, F.lit(True)).cast("int"))
    numbered = numbered.withColumn("session", F.sum("new").over(order))
    return numbered.groupBy("user_key", "session").agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"), F.sum("n").alias("messages")).drop("session")


# Reference SQL (DuckDB) of the jobs above whose result SQL can state exactly.

PARTITION_TIME_SKEW_SQL = f"""
WITH r AS (
  SELECT topic, "partition", "timestamp" AS t,
         max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
  FROM {once_sql("feed_log", "timestampType = 0")}),
b AS (SELECT *, greatest(0, coalesce(epoch_us(seen) - epoch_us(t), 0)) AS behind FROM r)
SELECT topic, "partition", {batch_sql("t")} AS batch_start, count(*) AS n, count(*) FILTER (behind > 0) AS n_behind,
       CAST(max(behind) // 1000 AS BIGINT) AS max_behind_ms
FROM b GROUP BY ALL
"""

TRENDING_WORDS_SQL = f"""
WITH t AS (SELECT {batch_sql('"timestamp"', TREND_SECONDS)} AS i, {utf8_sql("value")} AS text
           FROM {once_sql("text_log", "topic IN ('lines', 'chat')")}),
w AS (SELECT i, unnest({tokens_sql("text")}) AS word FROM t),
c AS (SELECT i, word, count(*) AS n FROM w GROUP BY ALL),
s AS (SELECT i, sum(n) AS total FROM c GROUP BY i),
g AS (
  SELECT c.i, c.word, c.n, coalesce(p.n, 0) AS n_before,
         c.n::HUGEINT * coalesce(q.total, 1)::HUGEINT - coalesce(p.n, 0)::HUGEINT * s.total::HUGEINT AS gain
  FROM c JOIN s USING (i)
  LEFT JOIN c p ON p.i = c.i - INTERVAL {TREND_SECONDS} SECONDS AND p.word = c.word
  LEFT JOIN s q ON q.i = c.i - INTERVAL {TREND_SECONDS} SECONDS)
SELECT i AS interval_start, CAST(row_number() OVER (PARTITION BY i ORDER BY gain DESC, word) AS INT) AS rank, word, n, n_before
FROM g WHERE gain > 0 QUALIFY rank <= {TRENDING}
"""

CHAT_SESSIONS_SQL = f"""
WITH r AS (SELECT {utf8_sql("key")} AS user_key, "timestamp" AS t FROM {once_sql("text_log", "topic = 'chat' AND key IS NOT NULL")}),
g AS (SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY user_key ORDER BY t) <= INTERVAL {SESSION_PAUSE_SECONDS} SECONDS THEN 0 ELSE 1 END AS new FROM r),
n AS (SELECT *, sum(new) OVER (PARTITION BY user_key ORDER BY t ROWS UNBOUNDED PRECEDING) AS k FROM g)
SELECT user_key, timezone('UTC', min(t)) AS session_start, timezone('UTC', max(t)) AS session_end, count(*) AS messages
FROM n GROUP BY user_key, k
"""
