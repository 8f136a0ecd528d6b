"""The streaming programs: running counts, per-batch counts, SQL counts and the stream join.

Each ``*_job`` takes a streaming envelope DataFrame (from Kafka or a landed log), a
checkpoint folder and where to write, starts the query and returns it.  Pass
``available_now=True`` to process what is there and stop, or a ``trigger`` interval such as
``"5 seconds"`` to run until stopped.  Running state (word and year counts, join buffers,
keys of records already seen) lives in the checkpoint, so a restarted query resumes it.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidepool.functions.text import space_tokens, utf8_text
from tidepool.operators.joins import copy_to_parts, hot_key_table, split_hot_rows
from tidepool.operators.offsets import offset_ranges
from tidepool.operators.ranking import top_n
from tidepool.operators.records import decode_payload, route, type_payload
from tidepool.operators.snapshots import running_totals, snapshots
from tidepool.operators.words import word_counts
from tidepool.plans.common import FEED_TOPICS, LINES_TOPIC, NAME_TOPIC, RATING_TOPIC, TEXT_TOPICS, records, with_batch
from tidepool.plans.ratings import (
    RATING_NAME_JOIN_SQL,
    YEAR_COUNT_SQL,
    names_of,
    ratings_of,
)
from tidepool.plans.words import batch_word_counts_of, running_word_counts_of, word_order
from tidepool.schemas import NAME, RATING
from tidepool.streaming.sinks import BATCH_ID, for_each_batch, replace_batch, stored_rows, to_console, to_table, to_topic

# A preview brings the words of about so many intervals to the driver at once.
PREVIEW_INTERVALS = 10_000

HOUR_SECONDS = 3600

# A rating whose id has no name.
UNNAMED = "partition int, offset long, id int, year int, rating double, timestamp timestamp"


def _snapshots(
    result: DataFrame,
    checkpoint: str,
    path: str | None,
    console: bool,
    shape: Callable[[DataFrame], DataFrame] | None,
    truncate: bool,
    **trigger,
) -> StreamingQuery:
    """Emit the complete result table after every batch, to the console or a table.

    In a table, each batch's complete result is stored under its batch id; read the newest
    with ``sinks.latest_snapshot``.
    """
    if console:
        return to_console(result, "complete", truncate=truncate, checkpoint=checkpoint, **trigger)
    if not path:
        raise ValueError("give a snapshot path or console=True")

    def write(batch: DataFrame, batch_id: int) -> None:
        if not shape:
            return replace_batch(batch, batch_id, path)
        # A shape may read the table several times.
        batch = batch.persist()
        try:
            replace_batch(shape(batch), batch_id, path)
        finally:
            batch.unpersist()

    return for_each_batch(result, write, checkpoint, mode="complete", **trigger)


def running_word_counts_job(
    source: DataFrame,
    checkpoint: str,
    path: str | None = None,
    topics=TEXT_TOPICS,
    by_topic: bool = False,
    console: bool = False,
    **trigger,
) -> StreamingQuery:
    """Running count of every word over ``topics``, the whole table emitted after every batch."""
    counts = running_word_counts_of(source, topics, by_topic=by_topic)
    return _snapshots(counts, checkpoint, path, console, None, True, **trigger)


def running_top_words_job(
    source: DataFrame, checkpoint: str, path: str, topics=TEXT_TOPICS, n: int = 10, **trigger
) -> StreamingQuery:
    """The top ``n`` words so far, rewritten after every batch from the running counts."""
    counts = running_word_counts_of(source, topics)

    def shape(batch: DataFrame) -> DataFrame:
        return top_n(batch, n, word_order()).select(F.col("rank").cast("int"), "word", "n")

    return _snapshots(counts, checkpoint, path, False, shape, True, **trigger)


def line_word_counts_job(lines: DataFrame, checkpoint: str, path: str | None = None, console: bool = False, **trigger):
    """Running word counts over a stream of text lines (a socket or a folder of text)."""
    return _snapshots(word_counts(lines, "value"), checkpoint, path, console, None, True, **trigger)


def word_count_updates_job(
    source: DataFrame, checkpoint: str, path: str, topic: str = LINES_TOPIC, **trigger
) -> StreamingQuery:
    """After every batch, the new running totals of only the words seen in it.

    Rows are stored under the id of the batch that emitted them.
    """
    counts = running_word_counts_of(source, [topic])

    def write(batch: DataFrame, batch_id: int) -> None:
        replace_batch(batch, batch_id, path)

    return for_each_batch(counts, write, checkpoint, mode="update", **trigger)


def year_counts_job(
    source: DataFrame,
    checkpoint: str,
    path: str | None = None,
    topics=FEED_TOPICS,
    console: bool = False,
    view: str = "typed_records",
    **trigger,
) -> StreamingQuery:
    """Count records per year in SQL over a view of the typed stream, ordered by year.

    Every value of ``topics`` is read with the rating schema, so records of other shapes and
    bad payloads count under the null year.  The ordered table is emitted after every batch,
    with cells untruncated on the console.
    """
    stream = records(route(source, topics), ["value"])
    typed = type_payload(stream, RATING)
    typed.createOrReplaceTempView(view)
    counts = typed.sparkSession.sql(YEAR_COUNT_SQL.format(view=view))
    return _snapshots(counts, checkpoint, path, console, None, False, **trigger)


def rating_name_join_job(
    source: DataFrame,
    checkpoint: str,
    path: str | None = None,
    console: bool = False,
    views: tuple[str, str] = ("ratings", "names"),
    hot_ids: list[tuple[int, int]] | None = None,
    by_batch: bool = False,
    **trigger,
) -> StreamingQuery:
    """Join ratings to names on id in SQL, emitting each new pair once (append mode).

    Both topics come from one subscription and are routed before parsing.  Either side may
    arrive first: each side's rows wait in the join state, kept in the checkpoint.  Rows are
    stored under the id of the batch that emitted them.  With ``by_batch`` a pair also carries
    ``batch_start``, the later of the 5-second intervals of its two records.

    ``hot_ids`` lists ids known to carry a large share of ratings, with a split factor each
    (from ``operators.joins.hot_keys`` over the history).  Their ratings are spread over
    that many parts by record position and their names copied to every part, so neither
    the join work nor the join state of a hot id sits on one task.  Pairs are the same.
    """
    spark = source.sparkSession
    batch = ["batch_start"] if by_batch else []
    ratings = ratings_of(route(source, RATING_TOPIC), keep=["partition", "offset", *batch]).withColumnRenamed("batch_start", "rated_in")
    names = names_of(route(source, NAME_TOPIC), keep=batch).withColumnRenamed("batch_start", "named_in")
    hot = hot_key_table(spark, hot_ids or [], "id", T.IntegerType())
    split_hot_rows(ratings, hot, "id", ["partition", "offset"]).createOrReplaceTempView(views[0])
    copy_to_parts(names.where(F.col("id").isNotNull()), hot, "id").createOrReplaceTempView(views[1])
    columns = "greatest(rated_in, named_in) AS batch_start," if by_batch else ""
    pairs = spark.sql(RATING_NAME_JOIN_SQL.format(ratings=views[0], names=views[1], columns=columns))
    if console:
        return to_console(pairs, "append", truncate=False, checkpoint=checkpoint, **trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        replace_batch(batch, batch_id, path)

    return for_each_batch(pairs, write, checkpoint, mode="append", **trigger)


def year_count_snapshots_job(source: DataFrame, checkpoint: str, path: str, topics=FEED_TOPICS, **trigger) -> StreamingQuery:
    """After every batch, emit the complete, ordered year-count table as it stood after each 5-second interval.

    Counts per interval and year are the query's state, and the table is summed from all of them.
    """
    typed = type_payload(with_batch(records(route(source, topics), ["value", "timestamp"])), RATING, keep=["batch_start"])
    counts = typed.groupBy("batch_start", "year").agg(F.count(F.lit(1)).alias("n"))

    def shape(batch: DataFrame) -> DataFrame:
        return snapshots(batch, ["year"]).orderBy("batch_start", F.col("year").asc_nulls_first())

    return _snapshots(counts, checkpoint, path, False, shape, False, **trigger)


def interval_changes_job(
    counts: DataFrame,
    checkpoint: str,
    path: str,
    changes: Callable[[DataFrame, Column], DataFrame],
    reach_seconds: int | None = None,
    **trigger,
) -> StreamingQuery:
    """After every batch, emit what its records change in a result by 5-second intervals.

    ``counts`` are counts by ``batch_start`` and other columns, kept in the query's state.
    ``changes(counts, since)`` makes the rows of the result from the interval ``since`` on, the
    earliest one that the batch has records of, out of the counts of all intervals, or of those
    from ``reach_seconds`` before it.  What was emitted from ``since`` on is thereby replaced (see
    ``latest_changes``), so an interval may go on over several batches and records may be late.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        replace_batch(batch, batch_id, f"{path}/counts")
        stored = spark.read.schema(f"{', '.join(f'{n} {t}' for n, t in batch.dtypes)}, {BATCH_ID} long").parquet(f"{path}/counts")
        first = stored.where(F.col(BATCH_ID) == batch_id).agg(F.unix_micros(F.min("batch_start"))).first()[0]
        if first is None:
            return
        held = stored.where(F.col(BATCH_ID) <= batch_id)
        if reach_seconds is not None:
            held = held.where(F.col("batch_start") >= F.timestamp_micros(F.lit(first - reach_seconds * 1_000_000)))
        since = F.timestamp_micros(F.lit(first))
        latest = held.groupBy(*[c for c in counts.columns if c != "n"]).agg(F.max_by("n", BATCH_ID).alias("n"))
        replace_batch(changes(latest, since).where(F.col("batch_start") >= since), batch_id, f"{path}/changes")
        replace_batch(spark.range(1).select(since.alias("since")), batch_id, f"{path}/since")

    return for_each_batch(counts, write, checkpoint, mode="update", **trigger)


def latest_changes(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows that ``interval_changes_job`` emitted at ``path`` and that no later batch has replaced."""
    since = stored_rows(spark, f"{path}/since", f"since timestamp, {BATCH_ID} long")
    later = Window.orderBy(BATCH_ID).rowsBetween(1, Window.unboundedFollowing)
    until = since.select(F.col(BATCH_ID).alias("__batch"), F.min("since").over(later).alias("__until"))
    rows = stored_rows(spark, f"{path}/changes", f"{schema}, {BATCH_ID} long")
    held = rows.join(F.broadcast(until), F.col(BATCH_ID) == F.col("__batch"))
    return held.where("__until IS NULL OR batch_start < __until").drop(BATCH_ID, "__batch", "__until")


def total_changes(counts: DataFrame, since: Column) -> DataFrame:
    """The running total of each word in each interval from ``since`` on in which it occurs."""
    earlier = counts.where(F.col("batch_start") < since).groupBy("word").agg(F.sum("n").alias("before"))
    late = running_totals(counts.where(F.col("batch_start") >= since), ["word"]).join(earlier, "word", "left")
    return late.select("batch_start", "word", (F.col("n") + F.coalesce("before", F.lit(0))).alias("n"))


def last_hour_changes(counts: DataFrame, since: Column) -> DataFrame:
    """Counts of the last hour wherever they differ from those one interval earlier.

    A count is added when its interval comes and taken away when it is an hour old, so the hour
    is never summed up anew.  Rows with a null word stand for records, and tell which interval is the last.
    """
    gone = F.col("batch_start") + F.expr(f"INTERVAL {HOUR_SECONDS} SECONDS")
    last = F.broadcast(counts.agg(F.max("batch_start").alias("last")))
    words = counts.where("word IS NOT NULL")
    steps = words.union(words.select(gone, "word", -F.col("n"))).groupBy("batch_start", "word").agg(F.sum("n").alias("n")).where("n <> 0")
    return running_totals(steps.join(last, F.col("batch_start") <= F.col("last")).drop("last"), ["word"])


def last_hour_counts_job(source: DataFrame, checkpoint: str, path: str, topics=TEXT_TOPICS, **trigger) -> StreamingQuery:
    """Word counts of the last hour, brought up to date with every 5-second interval: only changed ones are emitted."""
    text = decode_payload(with_batch(records(route(source, topics), ["value", "timestamp"])), keep=["batch_start"])
    words = text.select("batch_start", F.explode(F.concat(F.array(F.lit(None).cast("string")), space_tokens("text"))).alias("word"))
    counts = words.groupBy("batch_start", "word").agg(F.count(F.lit(1)).alias("n"))
    return interval_changes_job(counts, checkpoint, path, last_hour_changes, reach_seconds=HOUR_SECONDS, **trigger)


def unnamed_ratings_job(source: DataFrame, checkpoint: str, path: str, wait: str = "1 HOUR", **trigger) -> StreamingQuery:
    """Emit each rating whose id has no name ``wait`` after it, once that time is over.

    Names are stamped by the broker, so their times never go back and tell how late it is;
    ratings may come hours late, and one whose time is already over is decided at once.  A batch
    adds when ids were named (``path/named``) and keeps the ratings that still wait
    (``path/waiting``); those without a name are emitted to ``path/unnamed``.
    """
    recs = records(route(source, FEED_TOPICS), ["value", "timestamp", "timestampType"])

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, batch = batch.sparkSession, batch.persist()
        try:
            named = type_payload(route(batch, NAME_TOPIC), NAME, keep=["timestamp"])
            replace_batch(named.groupBy("id").agg(F.min(F.when(F.col("name").isNotNull(), F.col("timestamp"))).alias("named_at"),
                                                  F.max("timestamp").alias("seen_at")), batch_id, f"{path}/named")
            rated = type_payload(route(batch, RATING_TOPIC).where("timestampType <> -1"), RATING, keep=["partition", "offset", "timestamp"])
            rated = rated.where("id IS NOT NULL").select("partition", "offset", "id", "year", "rating", "timestamp")
            before = stored_rows(spark, f"{path}/waiting", f"{UNNAMED}, {BATCH_ID} long").where(F.col(BATCH_ID) == batch_id - 1).drop(BATCH_ID)
            names = stored_rows(spark, f"{path}/named", f"id int, named_at timestamp, seen_at timestamp, {BATCH_ID} long").where(F.col(BATCH_ID) <= batch_id)
            open_ = still_unnamed(before.union(rated), names, wait)
            now = names.agg(F.max("seen_at").alias("now"))
            timed = open_.join(F.broadcast(now)).withColumn("over", F.coalesce(F.col("timestamp") + F.expr(f"INTERVAL {wait}") < F.col("now"), F.lit(False))).persist()
            replace_batch(timed.where("over").drop("over", "now"), batch_id, f"{path}/unnamed")
            replace_batch(timed.where("NOT over").drop("over", "now"), batch_id, f"{path}/waiting")
            timed.unpersist()
        finally:
            batch.unpersist()

    return for_each_batch(recs, write, checkpoint, **trigger)


def still_unnamed(ratings: DataFrame, names: DataFrame, wait: str) -> DataFrame:
    """The ratings whose id had no name up to ``wait`` after them; ``names`` may have several rows for an id."""
    first = names.groupBy(F.col("id").alias("named_id")).agg(F.min("named_at").alias("named_at")).where("named_at IS NOT NULL")
    return ratings.join(first, (F.col("id") == F.col("named_id")) & (F.col("named_at") <= F.col("timestamp") + F.expr(f"INTERVAL {wait}")), "left_anti")


def batch_word_counts_job(
    source: DataFrame,
    checkpoint: str,
    path: str,
    topic: str = LINES_TOPIC,
    preview: int | None = None,
    after_output: Callable[[DataFrame, int], None] | None = None,
    **trigger,
) -> StreamingQuery:
    """Count words within each micro-batch and write every count, then record progress.

    Each micro-batch stores, under its id, the counts per 5-second interval and word
    (``path/counts``) and the offset range it covered per partition (``path/ranges``).  A
    replayed batch replaces its earlier output, and progress is recorded only after both
    writes, so a stop and restart neither loses nor double counts.  With ``preview`` the
    first words of each interval are also printed, most frequent first.  ``after_output`` is
    called with the batch's offset ranges and id once its output is written, the place to
    commit those offsets to a consumer group.
    """
    recs = records(route(source, topic), ["value", "timestamp"])

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            counts = batch_word_counts_of(batch, topic)
            replace_batch(counts, batch_id, f"{path}/counts")
            ranges = offset_ranges(batch, ["topic", "partition"])
            replace_batch(ranges, batch_id, f"{path}/ranges")
            if preview:
                show_top_words(counts, preview)
            if after_output:
                after_output(ranges, batch_id)
        finally:
            batch.unpersist()

    return for_each_batch(recs, write, checkpoint, **trigger)


def show_top_words(counts: DataFrame, n: int) -> None:
    """Print the ``n`` most frequent words of each interval, one word a line.

    The driver holds the rows of one partition at a time, of about PREVIEW_INTERVALS intervals.
    """
    top = top_n(counts, n, word_order(), by=["batch_start"]).select("batch_start", "rank", "word", "n").persist()
    try:
        parts = 1 + top.where("rank = 1").count() // PREVIEW_INTERVALS
        ordered = top.repartitionByRange(parts, "batch_start").sortWithinPartitions("batch_start", "rank")
        for r in ordered.withColumn("batch_start", F.col("batch_start").cast("string")).toLocalIterator():
            print(f"{r.batch_start}\t{r.word}\t{r.n}")
    finally:
        top.unpersist()


def batch_preview_job(
    source: DataFrame,
    checkpoint: str,
    topic: str = LINES_TOPIC,
    n: int = 10,
    **trigger,
) -> StreamingQuery:
    """Count words within each micro-batch and print ``n`` of each interval, most frequent first.

    Nothing durable is written: progress is recorded with each batch whether or not its
    lines were printed, as with a consumer that commits its positions on a timer.  Run it
    with ``trigger="5 seconds"`` for one batch every five seconds.
    """
    recs = records(route(source, topic), ["value", "timestamp"])

    def show(batch: DataFrame, batch_id: int) -> None:
        show_top_words(batch_word_counts_of(batch, topic), n)

    return for_each_batch(recs, show, checkpoint, **trigger)


def planned_offset_ranges(progress: dict) -> list[tuple[str, int, int, int]]:
    """The offset ranges a micro-batch was planned to read, from a Kafka query's progress.

    Returns ``(topic, partition, from_offset, until_offset)`` per partition, half-open.
    Unlike ranges computed from the rows read, these include partitions that delivered
    nothing.  Sources without per-partition offsets are skipped.
    """
    out = []
    for src in progress.get("sources", []):
        start, end = src.get("startOffset"), src.get("endOffset")
        start = json.loads(start) if isinstance(start, str) else start
        end = json.loads(end) if isinstance(end, str) else end
        if not isinstance(end, dict):
            continue
        for topic, parts in end.items():
            if not isinstance(parts, dict):
                continue
            for part, until in parts.items():
                begin = ((start or {}).get(topic) or {}).get(part, until) if isinstance(start, dict) else until
                out.append((topic, int(part), int(begin), int(until)))
    return sorted(out)


def landing_job(sources: list[DataFrame], checkpoint: str, path: str, **trigger) -> StreamingQuery:
    """Land every record of the subscribed topics once, envelope unchanged, by topic."""
    stream = sources[0]
    for other in sources[1:]:
        stream = stream.unionByName(other)
    recs = records(stream, ["key", "value", "timestamp", "timestampType"])
    return to_table(recs, path, checkpoint, partition_by=["topic"], **trigger)


def relay_job(
    source: DataFrame,
    checkpoint: str,
    topic: str,
    servers: str | None = None,
    path: str | None = None,
    **trigger,
) -> StreamingQuery:
    """Relay every record's key and value, as text, to another topic.

    Records are not compared by content: a retried message at a new offset is relayed again.
    The source position travels with each row so a landed relay can be traced back.
    """
    recs = records(source, ["key", "value"])
    out = recs.select(
        F.col("topic").alias("source_topic"),
        F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"),
        utf8_text("key").alias("key"),
        utf8_text("value").alias("value"),
    )
    if servers:
        out = out.select("key", "value")
    return to_topic(out, topic, checkpoint, servers=servers, path=path, **trigger)


def quarantine_job(
    source: DataFrame, checkpoint: str, valid_path: str, quarantine_path: str, **trigger
) -> StreamingQuery:
    """Write valid rating records as typed rows and set invalid ones aside with raw bytes.

    A record is valid when its payload is present and parses as a rating.  Both tables are
    written from one micro-batch under its id, so a replay replaces both and no record is
    written twice.
    """
    recs = records(route(source, RATING_TOPIC), ["key", "value"])
    typed = type_payload(recs, RATING, keep=["partition", "offset", "key", "value"], valid_col="valid")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            valid = batch.where("valid").select("partition", "offset", "id", "year", "rating", "duration")
            replace_batch(valid, batch_id, valid_path)
            bad = batch.where(~F.col("valid")).select("partition", "offset", "key", "value")
            replace_batch(bad, batch_id, quarantine_path)
        finally:
            batch.unpersist()

    return for_each_batch(typed, write, checkpoint, **trigger)


__all__ = [
    "batch_preview_job",
    "batch_word_counts_job",
    "planned_offset_ranges",
    "interval_changes_job",
    "landing_job",
    "last_hour_counts_job",
    "latest_changes",
    "line_word_counts_job",
    "quarantine_job",
    "rating_name_join_job",
    "relay_job",
    "running_top_words_job",
    "running_word_counts_job",
    "unnamed_ratings_job",
    "word_count_updates_job",
    "year_count_snapshots_job",
    "year_counts_job",
]
