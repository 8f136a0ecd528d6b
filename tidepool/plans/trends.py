"""Jobs that follow logs over time: gaps, shifts in rate, users by period, names and ratings.

No window holds all rows of a partition, topic or id: see ``tidepool.operators.scans``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.text import space_tokens, utf8_text
from tidepool.operators.scans import neighbour, running
from tidepool.plans.common import CHAT_TOPIC, FEED_TOPICS, RATING_TOPIC, TEXT_TOPICS, log, once_sql, records, tokens_sql, utf8_sql
from tidepool.plans.ratings import ratings_of
from tidepool.plans.reports import OFFSETS_PER_CELL, renames
from tidepool.schemas import RECORD_KEY
from tidepool.session import run_folder, stored

HOUR = 3600
MINUTES_PER_DAY = 1440


def missing_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Every run of offsets that no record of a partition has, between its first and last record."""
    both = log(spark, folder, "feed_log").select(*RECORD_KEY).union(log(spark, folder, "text_log").select(*RECORD_KEY))
    recs = records(both, []).withColumn("cell", F.floor(F.col("offset") / OFFSETS_PER_CELL))
    gaps = neighbour(recs, ["topic", "partition"], "cell", ["offset"], "offset", "last").where(F.col("offset") > F.col("last.offset") + 1)
    start = F.col("last.offset") + 1
    return gaps.select("topic", "partition", start.alias("from_offset"), F.col("offset").alias("until_offset"), (F.col("offset") - start).alias("n"))


def shifts(counts: DataFrame, by: list[str]) -> DataFrame:
    """``by..., direction, shift_start, detected_at, shift_end``: when counts per ``minute`` rise or fall for a while.

    Two sums run over the minutes from the first to the last: one of what exceeds 1.5 times the
    mean, one of what falls short of half of it, and neither falls below zero.  A shift lasts as
    long as a sum is above zero and counts once the sum has exceeded five times the mean.
    All sums are taken times twice the number of minutes, so they are exact.
    """
    span = counts.groupBy(*by).agg(F.min("minute").alias("first"), F.max("minute").alias("last"), F.sum("n").cast("decimal(19,0)").alias("total"))
    span = span.withColumn("twice", (2 * (F.col("last") - F.col("first") + 1)).cast("decimal(19,0)"))
    days = span.withColumn("day", F.explode(F.sequence(F.floor(F.col("first") / MINUTES_PER_DAY), F.floor(F.col("last") / MINUTES_PER_DAY))))
    start = F.col("day") * MINUTES_PER_DAY
    minutes = days.withColumn("minute", F.explode(F.sequence(F.greatest("first", start), F.least("last", start + MINUTES_PER_DAY - 1))))
    all_minutes = minutes.join(counts, [*by, "minute"], "left").withColumn("n", F.coalesce("n", F.lit(0)).cast("decimal(19,0)"))
    more, mean = F.col("n") * F.col("twice"), F.col("total")
    steps = all_minutes.withColumn("way", F.explode(F.array(
        F.struct(F.lit("rise").alias("direction"), (more - 3 * mean).cast("decimal(38,0)").alias("step")),
        F.struct(F.lit("fall").alias("direction"), (mean - more).cast("decimal(38,0)").alias("step")))))
    steps = stored(steps.select(*by, "way.direction", "day", "minute", "total", "way.step"), "minutes")
    line = [*by, "direction"]
    summed = running(steps, line, "day", "minute", "step", "all")
    # A sum that is held at zero is the plain one less its least value so far, if that is below zero.
    lowest = running(summed, line, "day", "minute", "all", "low", F.min, F.least)
    held = lowest.withColumn("sum", F.col("all") - F.least("low", F.lit(0))).withColumn("zero", F.when(F.col("sum") == 0, F.col("minute")))
    runs = running(stored(held, "sums"), line, "day", "minute", "zero", "since", F.max, F.greatest).where("sum > 0").groupBy(*line, "since").agg(
        F.min("minute").alias("shift_start"), F.min(F.when(F.col("sum") > 10 * F.col("total"), F.col("minute"))).alias("detected_at"),
        F.min_by("minute", F.struct(-F.col("sum"), "minute")).alias("shift_end"))
    return runs.where("detected_at IS NOT NULL").select(*line, *[F.timestamp_seconds(F.col(c) * 60).alias(c) for c in ("shift_start", "detected_at", "shift_end")])


def rate_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """When the record rate of a text topic rose or fell for a while: bursts and outages."""
    recs = records(log(spark, folder, "text_log", TEXT_TOPICS), ["timestamp"])
    minute = F.floor(F.unix_seconds("timestamp") / 60)
    return shifts(recs.groupBy("topic", minute.alias("minute")).agg(F.count(F.lit(1)).alias("n")), ["topic"])


def active_chat_users(spark: SparkSession, folder: str) -> DataFrame:
    """How many different users wrote in the chat per hour, day and week (from Monday), in UTC.

    Users are made distinct by hour first; days and weeks are then found from those few rows.
    Copies of a record count for the same user and hour, so they need not be dropped.
    """
    rows = log(spark, folder, "text_log", CHAT_TOPIC).where("key IS NOT NULL")
    hours = rows.select(utf8_text("key").alias("user"), F.floor(F.unix_seconds("timestamp") / HOUR).alias("hour")).distinct()
    day = F.floor(F.col("hour") / 24)
    # Day 0, 1970-01-01, was a Thursday.
    starts = {"hour": F.col("hour"), "day": day * 24, "week": (day - F.pmod(day + 3, F.lit(7))) * 24}
    periods = F.explode(F.array(*[F.struct(F.lit(k).alias("period"), v.cast("long").alias("start")) for k, v in starts.items()]))
    users = hours.select("user", periods.alias("p")).select("user", "p.period", "p.start").distinct()
    return users.groupBy("period", F.timestamp_seconds(F.col("start") * HOUR).alias("period_start")).agg(F.count(F.lit(1)).alias("users"))


def rating_summaries(feed: DataFrame) -> DataFrame:
    """``batch_start, year, rating, n``: how often each rating occurs in each batch, enough to find any quantile."""
    return ratings_of(feed, keep=["batch_start"]).where("rating IS NOT NULL").groupBy("batch_start", "year", "rating").agg(F.count(F.lit(1)).alias("n"))


def rating_quartiles(summaries: DataFrame, first=None, last=None) -> DataFrame:
    """Quartiles per year over the batches from ``first`` to ``last`` (by default all), from their summaries alone."""
    if first is not None:
        summaries = summaries.where(F.col("batch_start") >= F.lit(first))
    if last is not None:
        summaries = summaries.where(F.col("batch_start") <= F.lit(last))
    # The arc tangent grows with any number and never leaves its range.
    counts = summaries.groupBy("year", "rating").agg(F.sum("n").alias("n")).withColumn("cell", F.floor(F.atan("rating") * 10_000))
    ranked = running(counts, ["year"], "cell", "rating", "n", "upto")
    total = counts.groupBy(F.col("year").alias("of_year")).agg(F.sum("n").alias("total"))
    quartile = [F.min(F.when(4 * F.col("upto") >= q * F.col("total"), F.col("rating"))).alias(name) for q, name in ((1, "q1"), (2, "median"), (3, "q3"))]
    return ranked.join(total, F.col("year").eqNullSafe(F.col("of_year"))).groupBy("year").agg(F.sum("n").alias("n"), *quartile)


def rating_quartiles_by_year(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Quartiles of the ratings per year; the summaries of the batches stay in the run's folder for other spans."""
    path = f"{run or run_folder(spark, 'rating_quartiles_by_year')}/summaries"
    rating_summaries(log(spark, folder, "feed_log", RATING_TOPIC)).write.mode("overwrite").parquet(path)
    return rating_quartiles(spark.read.schema("batch_start timestamp, year int, rating double, n long").parquet(path))


def name_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every name of every id with the time from which and until which it held."""
    named = renames(log(spark, folder, "feed_log", FEED_TOPICS)).groupBy("id", "timestamp").agg(
        F.max_by(F.struct("name"), F.struct("partition", "offset"))["name"].alias("name"))
    by_day = named.withColumn("cell", F.to_date("timestamp"))
    turns = neighbour(by_day, ["id"], "cell", ["timestamp"], "name", "last").where(~F.col("name").eqNullSafe(F.col("last.name")))
    spans = neighbour(turns.drop("last"), ["id"], "cell", ["timestamp"], "timestamp", "next", after=True)
    return spans.where("name IS NOT NULL").select("id", "name", F.col("timestamp").alias("valid_from"), F.col("next.timestamp").alias("valid_to"))


def word_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Every pair of neighbouring words with its count and its lift: how many times more often than chance."""
    words = space_tokens(utf8_text("value"))
    lines = records(log(spark, folder, "text_log", TEXT_TOPICS), ["value"]).select(words.alias("words")).where(F.size("words") > 1)
    rest = F.size("words") - 1
    pairs = lines.select(F.explode(F.arrays_zip(F.slice("words", F.lit(1), rest).alias("a"), F.slice("words", F.lit(2), rest).alias("b"))).alias("p"))
    counts = pairs.groupBy(F.col("p.a").alias("first_word"), F.col("p.b").alias("second_word")).agg(F.count(F.lit(1)).alias("n"))
    first, second = (counts.groupBy(c).agg(F.sum("n").alias(total)) for c, total in (("first_word", "a"), ("second_word", "b")))
    both = counts.join(first, "first_word").join(second, "second_word").join(F.broadcast(counts.agg(F.sum("n").alias("t"))))
    lift = F.col("n").cast("double") * F.col("t") / (F.col("a").cast("double") * F.col("b"))
    return both.select("first_word", "second_word", "n", lift.alias("lift"))


# Reference SQL (DuckDB) of the jobs above whose result SQL can state exactly.

MISSING_OFFSETS_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset" FROM (SELECT * FROM feed_log UNION ALL SELECT * FROM text_log)),
n AS (SELECT *, lead("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS next FROM r)
SELECT topic, "partition", "offset" + 1 AS from_offset, next AS until_offset, next - "offset" - 1 AS n FROM n WHERE next > "offset" + 1
"""

ACTIVE_CHAT_USERS_SQL = f"""
WITH r AS (SELECT {utf8_sql("key")} AS u, timezone('UTC', "timestamp") AS t FROM text_log WHERE topic = 'chat' AND key IS NOT NULL)
SELECT period, date_trunc(period, t)::TIMESTAMP AS period_start, count(DISTINCT u) AS users
FROM r, (VALUES ('hour'), ('day'), ('week')) p(period) GROUP BY ALL
"""

WORD_PAIRS_SQL = f"""
WITH t AS (SELECT {utf8_sql("value")} AS text FROM {once_sql("text_log", "topic IN ('lines', 'chat')")}),
w AS (SELECT {tokens_sql("text")} AS w FROM t),
p AS (SELECT w[i] AS first_word, w[i + 1] AS second_word FROM (SELECT w, unnest(range(1, len(w))) AS i FROM w)),
c AS (SELECT first_word, second_word, count(*) AS n FROM p GROUP BY ALL)
SELECT *, n * sum(n) OVER ()::DOUBLE / (sum(n) OVER (PARTITION BY first_word)::DOUBLE * sum(n) OVER (PARTITION BY second_word)::DOUBLE) AS lift FROM c
"""
