"""Jobs whose result is what a streaming query writes: landing, relay, quarantine and
per-batch counts that record progress only after their output.

Each runs its streaming job over the landed logs until everything there is processed, then
reads the output back.  Checkpoint and output lie in a folder of the run: a new one under the
session's shared state root (``spark.checkpoint.dir``), or the one given as ``run``, where a
run that was stopped goes on.  State is split by the size of the log when a run first starts.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.operators.joins import hot_keys
from tidepool.operators.offsets import from_offsets
from tidepool.operators.ranking import top_n
from tidepool.plans.ratings import delivered_rating_ids
from tidepool.plans.common import (
    FEED_TOPICS,
    LINES_TOPIC,
    RATING_TOPIC,
    RELAY_TOPIC,
    TEXT_TOPICS,
    batch_sql,
    log,
    once_sql,
    ordered_nulls_first,
    table,
    tokens_sql,
    utf8_sql,
)
from tidepool.plans.words import TOP_WORDS, batch_word_counts_of, group_start_offsets, word_order
from tidepool.schemas import ENVELOPE, ENVELOPE_COLUMNS, JOINED
from tidepool.session import run_folder
from tidepool.sources.files import pinned_json, size_of
from tidepool.sources.lines import read_line_table
from tidepool.sources.topics import stream_topic_log
from tidepool.streaming.jobs import (
    UNNAMED,
    batch_word_counts_job,
    interval_changes_job,
    landing_job,
    last_hour_counts_job,
    latest_changes,
    line_word_counts_job,
    quarantine_job,
    rating_name_join_job,
    relay_job,
    running_top_words_job,
    running_word_counts_job,
    total_changes,
    unnamed_ratings_job,
    year_count_snapshots_job,
    year_counts_job,
)
from tidepool.streaming.sinks import latest_snapshot, run_to_end, stored_rows


# Files per micro-batch when a landed log is run through once: an available-now trigger
# honours the limit, so a large log is processed as a series of bounded batches.
FILES_PER_BATCH = 1000

# Bytes of a landed log for each part of the state.
STATE_BYTES = 256 << 20

WORD_COUNTS = "batch_start timestamp, word string, n long"


def _landed(spark: SparkSession, folder: str, name: str, topics=None) -> DataFrame:
    """A landed log of ``folder`` as a stream, read in micro-batches of bounded size."""
    return stream_topic_log(spark, table(folder, name), topics, max_files_per_trigger=FILES_PER_BATCH)


def state_partitions(size: int, cores: int) -> int:
    """How many ways to split the state of a log of so many bytes: at least one for each core."""
    return max(cores, -(-size // STATE_BYTES))


def _one_shot(spark: SparkSession, folder: str, *names: str) -> dict:
    """Run once over what is landed, with the state split by the size of the logs read."""
    size = sum(size_of(spark, table(folder, name)) for name in names)
    return {"available_now": True, "state_partitions": state_partitions(size, spark.sparkContext.defaultParallelism)}


def stream_running_word_counts(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Running count of every word over both text topics, run as a stream; its last table.

    The stream subscribes to the landed text log with the envelope schema, keeps its word
    counts in the checkpoint's state store and emits the complete table after every batch;
    the table returned is the one emitted after the last batch.
    """
    run = run or run_folder(spark, "running_word_counts")
    source = _landed(spark, folder, "text_log", TEXT_TOPICS)
    run_to_end(running_word_counts_job(source, f"{run}/checkpoint", f"{run}/snapshots", **_one_shot(spark, folder, "text_log")))
    return latest_snapshot(spark, f"{run}/snapshots", "word string, n long")


def stream_running_top_words(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """The ten most frequent words so far over both text topics, run as a stream.

    The complete, ranked top ten is emitted after every batch; the last one is returned.
    """
    run = run or run_folder(spark, "running_top_words")
    source = _landed(spark, folder, "text_log", TEXT_TOPICS)
    run_to_end(running_top_words_job(source, f"{run}/checkpoint", f"{run}/snapshots", **_one_shot(spark, folder, "text_log")))
    return latest_snapshot(spark, f"{run}/snapshots", "rank int, word string, n long")


def stream_socket_word_counts(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Running word counts of lines read as a stream of one string column; its last table.

    A socket gives the same one-column rows; here the lines come from their landed table.
    """
    run = run or run_folder(spark, "socket_running_word_counts")
    lines = read_line_table(
        spark, table(folder, "socket_lines"), streaming=True, max_files_per_trigger=FILES_PER_BATCH
    )
    run_to_end(line_word_counts_job(lines, f"{run}/checkpoint", f"{run}/snapshots", **_one_shot(spark, folder, "socket_lines")))
    return latest_snapshot(spark, f"{run}/snapshots", "word string, n long")


def _year_counts(spark: SparkSession, folder: str, name: str, topics, run: str | None) -> DataFrame:
    run = run or run_folder(spark, name)
    view = f"typed_records_{uuid.uuid4().hex}"
    source = _landed(spark, folder, "feed_log", topics)
    try:
        query = year_counts_job(
            source, f"{run}/checkpoint", f"{run}/snapshots", topics=topics, view=view, **_one_shot(spark, folder, "feed_log")
        )
        run_to_end(query)
    finally:
        spark.catalog.dropTempView(view)
    return ordered_nulls_first(latest_snapshot(spark, f"{run}/snapshots", "year int, n long"), "year")


def stream_year_counts(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Records per year over both feed topics, counted in SQL over a view of the stream.

    Every value is parsed with the rating schema, so name records and bad payloads count
    under the null year.  The ordered table is emitted after every batch; the last one is
    returned.
    """
    return _year_counts(spark, folder, "year_counts_ordered", FEED_TOPICS, run)


def stream_rating_year_counts(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Records per year of the rating topic, routed before parsing, run as a stream."""
    return _year_counts(spark, folder, "ratings_year_counts", [RATING_TOPIC], run)


def _joined(spark: SparkSession, folder: str, run: str, schema, by_batch: bool) -> DataFrame:
    """Every pair that the streaming join of ratings and names emits over the landed feed.

    Both topics come from one subscription and are routed before parsing; each side waits
    in the join state for the other, and only new pairs are emitted.  Ids that carry a
    large share of the ratings in the landed log are split over several tasks.
    """
    tag = uuid.uuid4().hex
    views = (f"ratings_{tag}", f"names_{tag}")
    hot = hot_keys(delivered_rating_ids(log(spark, folder, "feed_log", FEED_TOPICS)), "id")
    source = _landed(spark, folder, "feed_log", FEED_TOPICS)
    try:
        run_to_end(rating_name_join_job(
            source, f"{run}/checkpoint", f"{run}/pairs", views=views, hot_ids=hot, by_batch=by_batch,
            **_one_shot(spark, folder, "feed_log")))
    finally:
        for v in views:
            spark.catalog.dropTempView(v)
    return stored_rows(spark, f"{run}/pairs", schema)


def stream_rating_name_join(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Ratings joined to names on id by the streaming join; every pair it emitted."""
    return _joined(spark, folder, run or run_folder(spark, "rating_name_join"), JOINED, by_batch=False)


def stream_join_emissions(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Every pair the streaming join emits, with the 5-second batch that completes it."""
    schema = T.StructType([T.StructField("batch_start", T.TimestampType()), *JOINED])
    return _joined(spark, folder, run or run_folder(spark, "join_emission_batches"), schema, by_batch=True)


def topic_landing(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Land every record of both logs once, envelope unchanged, into a table by topic."""
    run = run or run_folder(spark, "topic_landing")
    sources = [_landed(spark, folder, name) for name in ("feed_log", "text_log")]
    run_to_end(landing_job(sources, f"{run}/checkpoint", f"{run}/table", **_one_shot(spark, folder, "feed_log", "text_log")))
    return stored_rows(spark, f"{run}/table", ENVELOPE).select(*ENVELOPE_COLUMNS)


def topic_relay(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Relay the key and value of every feed record, as text, to topic ``topic2``."""
    run = run or run_folder(spark, "topic_relay")
    source = _landed(spark, folder, "feed_log", FEED_TOPICS)
    run_to_end(relay_job(source, f"{run}/checkpoint", RELAY_TOPIC, path=f"{run}/topic", **_one_shot(spark, folder, "feed_log")))
    return stored_rows(spark, f"{run}/topic", (
        "source_topic string, source_partition int, source_offset long, topic string, key string, value string"))


def rating_validation_quarantine(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Typed rows for valid rating records and raw bytes set aside for invalid ones.

    Returns one row per record: its position, whether it was valid, and the typed fields
    (null for a quarantined record).
    """
    run = run or run_folder(spark, "rating_validation_quarantine")
    source = _landed(spark, folder, "feed_log", RATING_TOPIC)
    query = quarantine_job(source, f"{run}/checkpoint", f"{run}/valid", f"{run}/quarantine", **_one_shot(spark, folder, "feed_log"))
    run_to_end(query)
    valid = stored_rows(spark, f"{run}/valid", "partition int, offset long, id int, year int, rating double, duration int").select(
        "partition", "offset", F.lit(True).alias("valid"), "id", "year", "rating", "duration"
    )
    bad = stored_rows(spark, f"{run}/quarantine", "partition int, offset long, key binary, value binary").select(
        "partition",
        "offset",
        F.lit(False).alias("valid"),
        F.lit(None).cast("int").alias("id"),
        F.lit(None).cast("int").alias("year"),
        F.lit(None).cast("double").alias("rating"),
        F.lit(None).cast("int").alias("duration"),
    )
    return valid.unionByName(bad)


def _group_word_counts(spark: SparkSession, folder: str, group: str, run: str, **options) -> DataFrame:
    """Word counts per 5-second batch of topic lines, read from where ``group`` stands.

    The streaming job stores the counts of each micro-batch under its id; a 5-second
    interval split across micro-batches is summed here.
    """
    # Positions are fixed at the first start and kept beside the checkpoint for restarts.
    stored = pinned_json(
        spark, f"{run}/start_offsets.json", lambda: group_start_offsets(spark, folder, group, LINES_TOPIC)
    )
    offsets = {t: {int(p): int(o) for p, o in parts.items()} for t, parts in stored.items()}
    source = from_offsets(_landed(spark, folder, "text_log", LINES_TOPIC), offsets)
    run_to_end(batch_word_counts_job(
        source, f"{run}/checkpoint", f"{run}/out", **options, **_one_shot(spark, folder, "text_log")))
    counts = stored_rows(spark, f"{run}/out/counts", "batch_start timestamp, word string, n long")
    return counts.groupBy("batch_start", "word").agg(F.sum("n").alias("n"))


def batch_word_counts_commit_after_output(
    spark: SparkSession, folder: str, group: str = "group03", run: str | None = None
) -> DataFrame:
    """Per 5-second batch of topic lines read as ``group``: every word count, written before
    progress is recorded.
    """
    return _group_word_counts(spark, folder, group, run or run_folder(spark, "batch_word_counts_commit_after_output"))


def stream_group_top_words(spark: SparkSession, folder: str, group: str = "group02", run: str | None = None) -> DataFrame:
    """Per 5-second batch of topic lines read as ``group``: its ten most frequent words, also printed."""
    run = run or run_folder(spark, "batch_word_counts_auto_commit")
    counts = _group_word_counts(spark, folder, group, run, preview=TOP_WORDS)
    return top_n(counts, TOP_WORDS, word_order(), by=["batch_start"]).select("batch_start", "word", "n")


def stream_word_count_updates(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Per 5-second batch of topic lines, the new running total of each word seen in it.

    The stream keeps the counts of each interval in its state and emits the totals they change.
    """
    run = run or run_folder(spark, "running_word_count_updates")
    counts = batch_word_counts_of(_landed(spark, folder, "text_log", LINES_TOPIC), LINES_TOPIC)
    run_to_end(interval_changes_job(counts, f"{run}/checkpoint", run, total_changes, **_one_shot(spark, folder, "text_log")))
    return latest_changes(spark, run, WORD_COUNTS).select("batch_start", "word", "n")


def last_hour_word_counts(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Word counts of the last hour over both text topics: per 5-second batch, each count that changed."""
    run = run or run_folder(spark, "last_hour_word_counts")
    source = _landed(spark, folder, "text_log", TEXT_TOPICS)
    run_to_end(last_hour_counts_job(source, f"{run}/checkpoint", run, **_one_shot(spark, folder, "text_log")))
    return latest_changes(spark, run, WORD_COUNTS).select("batch_start", "word", "n")


def stream_year_count_snapshots(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """The complete, ordered year-count table as it stands after each 5-second batch of the feed, as last emitted."""
    run = run or run_folder(spark, "year_count_snapshots")
    source = _landed(spark, folder, "feed_log", FEED_TOPICS)
    run_to_end(year_count_snapshots_job(source, f"{run}/checkpoint", f"{run}/snapshots", **_one_shot(spark, folder, "feed_log")))
    return latest_snapshot(spark, f"{run}/snapshots", "batch_start timestamp, year int, n long").orderBy(
        "batch_start", F.col("year").asc_nulls_first())


def unnamed_ratings(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Ratings whose id had no name an hour later: those emitted live, and those decided by the end of the log."""
    run, wait = run or run_folder(spark, "unnamed_ratings"), "1 HOUR"
    source = _landed(spark, folder, "feed_log", FEED_TOPICS)
    run_to_end(unnamed_ratings_job(source, f"{run}/checkpoint", run, wait, **_one_shot(spark, folder, "feed_log")))
    # The log has ended, so the time of its latest record, of whatever topic, decides the rest.
    end = log(spark, folder, "feed_log").agg(F.max("timestamp").alias("end"))
    left = latest_snapshot(spark, f"{run}/waiting", UNNAMED).join(F.broadcast(end)).where(F.col("timestamp") + F.expr(f"INTERVAL {wait}") < F.col("end"))
    return stored_rows(spark, f"{run}/unnamed", UNNAMED).union(left.drop("end"))


# Reference SQL (DuckDB) of the jobs above.

TOPIC_LANDING_SQL = f"""
SELECT key, value, topic, "partition", "offset", timezone('UTC', "timestamp") AS "timestamp", timestampType
FROM {once_sql("feed_log")}
UNION ALL
SELECT key, value, topic, "partition", "offset", timezone('UTC', "timestamp") AS "timestamp", timestampType
FROM {once_sql("text_log")}
"""

TOPIC_RELAY_SQL = f"""
SELECT topic AS source_topic, "partition" AS source_partition, "offset" AS source_offset, 'topic2' AS topic,
       {utf8_sql("key")} AS key, {utf8_sql("value")} AS value
FROM {once_sql("feed_log", "topic IN ('test', 'topic1')")}
"""

LAST_HOUR_WORD_COUNTS_SQL = f"""
WITH r AS (SELECT {batch_sql('"timestamp"')} AS b, {utf8_sql("value")} AS text FROM {once_sql("text_log", "topic IN ('lines', 'chat')")}),
c AS (SELECT b, word, count(*) AS n FROM (SELECT b, unnest({tokens_sql("text")}) AS word FROM r) GROUP BY ALL),
s AS (SELECT b, word, sum(n) AS n FROM (SELECT * FROM c UNION ALL SELECT b + INTERVAL 1 HOUR, word, -n FROM c) GROUP BY ALL HAVING sum(n) <> 0)
SELECT b AS batch_start, word, CAST(sum(n) OVER (PARTITION BY word ORDER BY b) AS BIGINT) AS n FROM s WHERE b <= (SELECT max(b) FROM r)
"""
