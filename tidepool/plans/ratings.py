"""Jobs over the JSON feed: year counts, payload checks and the rating-name join."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.batches import batch_start
from tidepool.functions.payloads import with_payload
from tidepool.functions.text import utf8_text
from tidepool.operators.records import drop_copies, route, spread, type_payload
from tidepool.operators.snapshots import snapshots
from tidepool.plans.common import FEED_TOPICS, NAME_TOPIC, RATING_TOPIC, log, ordered_nulls_first, records, with_batch
from tidepool.schemas import NAME, RATING, RECORD_KEY

# Count of records per year, in SQL over a view of typed records.
YEAR_COUNT_SQL = "SELECT year, count(1) AS n FROM {view} GROUP BY year ORDER BY year NULLS FIRST"

# Every rating beside each name of its id.  Ids that hold many ratings are split into parts, and
# a rating meets the names of its part; {columns} may add what else the rows carry.
RATING_NAME_JOIN_SQL = """
SELECT {columns} id, name, year, rating
FROM {ratings} INNER JOIN {names} USING (id, part)
"""


def typed_records(df: DataFrame, topic: str, schema, keep: list[str] | None = None) -> DataFrame:
    """Records of ``topic``, each once, typed by ``schema``, beside the ``keep`` columns.

    ``keep`` may name envelope columns and ``batch_start``, which is derived from the
    record's timestamp.  On a static log every delivered row is parsed once, before copies
    are dropped: copies are identical, so they type alike, and what is shuffled to drop them
    is the typed fields rather than the raw payload.
    """
    keep = list(keep or [])
    source = [c for c in keep if c in df.columns and c not in RECORD_KEY]
    if "batch_start" in keep and "timestamp" not in source:
        source.append("timestamp")
    if df.isStreaming:
        # A stream drops copies first, keeping only record keys in state; the parse then
        # runs after that shuffle, spread over all state partitions.
        recs = records(route(df, topic), ["value", *source])
        if "batch_start" in keep:
            recs = with_batch(recs)
        return type_payload(recs, schema, keep=keep)
    rows = spread(route(df, topic).select(*RECORD_KEY, "value", *source))
    if "batch_start" in keep:
        rows = with_batch(rows)
    key_and_keep = list(RECORD_KEY) + [c for c in keep if c not in RECORD_KEY]
    typed = type_payload(rows, schema, keep=key_and_keep)
    return drop_copies(typed).select(*keep, *[f.name for f in schema.fields])


def ratings_of(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Records of the rating topic, each once, typed by the rating schema."""
    return typed_records(df, RATING_TOPIC, RATING, keep)


def names_of(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Records of the name topic, each once, typed by the name schema."""
    return typed_records(df, NAME_TOPIC, NAME, keep)


def year_counts_sql(typed: DataFrame, view: str = "typed_records") -> DataFrame:
    """Name the typed stream as a view and count records per year in SQL, ordered by year."""
    typed.createOrReplaceTempView(view)
    return typed.sparkSession.sql(YEAR_COUNT_SQL.format(view=view))


def ratings_year_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Records per year over the rating topic only; bad payloads count under null."""
    typed = ratings_of(log(spark, folder, "feed_log", RATING_TOPIC))
    return ordered_nulls_first(typed.groupBy("year").agg(F.count(F.lit(1)).alias("n")), "year")


def year_counts_ordered(spark: SparkSession, folder: str) -> DataFrame:
    """Records per year over both topics of the feed, every value read with the rating schema.

    Name records and bad payloads count under the null year.
    """
    feed = spread(log(spark, folder, "feed_log", FEED_TOPICS).select(*RECORD_KEY, "value"))
    typed = drop_copies(type_payload(feed, RATING, keep=list(RECORD_KEY)))
    return year_counts_sql(typed)


def batch_year_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per 5-second batch of the rating topic, records per year within that batch only."""
    typed = ratings_of(log(spark, folder, "feed_log", RATING_TOPIC), keep=["batch_start"])
    return typed.groupBy("batch_start", "year").agg(F.count(F.lit(1)).alias("n"))


def year_count_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """The complete year-count table as it stands after each 5-second batch of the feed."""
    feed = with_batch(spread(log(spark, folder, "feed_log", FEED_TOPICS).select(*RECORD_KEY, "value", "timestamp")))
    typed = drop_copies(type_payload(feed, RATING, keep=[*RECORD_KEY, "batch_start"]))
    per_batch = typed.groupBy("batch_start", "year").agg(F.count(F.lit(1)).alias("n"))
    return snapshots(per_batch, ["year"])


def payload_error_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per 5-second batch and topic, records arrived and payloads failing their schema."""
    feed = spread(log(spark, folder, "feed_log").select(*RECORD_KEY, "value", "timestamp"))
    # Each parse is a column of its own, read for its topic only, so a row is parsed once.
    for topic, schema, valid in ((RATING_TOPIC, RATING, "is_rating"), (NAME_TOPIC, NAME, "is_name")):
        own = feed.withColumn("text", F.when(F.col("topic") == topic, utf8_text("value")))
        feed = with_payload(own, "text", schema, keep=feed.columns, valid_col=valid).select(*feed.columns, valid)
    failed = (
        F.when(F.col("topic") == RATING_TOPIC, ~F.col("is_rating"))
        .when(F.col("topic") == NAME_TOPIC, ~F.col("is_name"))
        .otherwise(F.col("value").isNull())
    )
    # Copies are dropped on the small result.
    checked = feed.select(*RECORD_KEY, batch_start("timestamp").alias("batch_start"), failed.alias("failed"))
    recs = drop_copies(checked)
    return recs.groupBy("batch_start", "topic").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(F.col("failed").cast("long")).alias("failed"),
    )


def delivered_rating_ids(feed: DataFrame) -> DataFrame:
    """The id of every delivered rating row, copies included: enough to find hot ids."""
    rows = spread(route(feed, RATING_TOPIC).select("value"))
    return type_payload(rows, RATING).select("id")


def rating_name_join(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings joined to names on id; every name of an id pairs with each of its ratings.

    An id may hold a large share of the ratings; adaptive execution splits its partition.
    """
    feed = log(spark, folder, "feed_log", FEED_TOPICS)
    pairs = ratings_of(feed).join(names_of(feed).select("id", "name"), "id")
    return pairs.select("id", "name", "year", "rating")


def join_emission_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Each joined pair with the 5-second batch that completes it (the later of the two)."""
    feed = log(spark, folder, "feed_log", FEED_TOPICS)
    ratings = ratings_of(feed, keep=["batch_start"]).select("id", "year", "rating", F.col("batch_start").alias("r_batch"))
    names = names_of(feed, keep=["batch_start"]).select("id", "name", F.col("batch_start").alias("m_batch"))
    return ratings.join(names, "id").select(F.greatest("r_batch", "m_batch").alias("batch_start"), "id", "name", "year", "rating")


def joined_ratings_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Joined rating-name rows per year, without building the pairs.

    Ratings are counted per (id, year) and names per id before the join, so each id meets
    one row of names however many ratings it has; the joined count for a year is the sum of
    rating count times name count.
    """
    feed = log(spark, folder, "feed_log", FEED_TOPICS)
    r = ratings_of(feed).where(F.col("id").isNotNull()).groupBy("id", "year").agg(F.count(F.lit(1)).alias("nr"))
    m = names_of(feed).where(F.col("id").isNotNull()).groupBy("id").agg(F.count(F.lit(1)).alias("nm"))
    per_year = r.join(m, "id").groupBy("year").agg(F.sum(F.col("nr") * F.col("nm")).alias("n"))
    return ordered_nulls_first(per_year, "year")


def compacted_names_of(df: DataFrame) -> DataFrame:
    """The name topic as log compaction keeps it: per partition and key, the latest record.

    Compaction works per partition and needs a key, so records without a key are left out.
    A key whose latest record is a tombstone (null value) is removed.  The latest record is
    found by a partial aggregate, so a key with many renames costs one row per task.
    """
    recs = records(route(df, NAME_TOPIC), ["key", "value"]).where(F.col("key").isNotNull())
    latest = recs.groupBy("partition", "key").agg(
        F.max("offset").alias("offset"),
        F.max_by("value", "offset").alias("value"),
    )
    live = latest.where(F.col("value").isNotNull())
    typed = type_payload(live.withColumn("key", utf8_text("key")), NAME, keep=["partition", "key", "offset"])
    return typed.select("partition", "key", "offset", "id", "name")


def compacted_names(spark: SparkSession, folder: str) -> DataFrame:
    """The current name behind each key of the name topic, after renames and tombstones."""
    return compacted_names_of(log(spark, folder, "feed_log", NAME_TOPIC))
