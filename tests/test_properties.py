"""Results that must not depend on how records are cut into micro-batches."""

import os
import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from compare import diff
from staging import record, write_batch
from tidepool.plans.ratings import names_of, ratings_of
from tidepool.plans.words import batch_word_counts_of, running_word_counts_of
from tidepool.sources.topics import read_topic_log, stream_topic_log
from tidepool.streaming.jobs import rating_name_join_job, running_word_counts_job
from tidepool.streaming.sinks import BATCH_ID, latest_snapshot, run_to_end

WORDS = ["a", "b", "", "a ", " c", "d  e", "   ", "f\tg"]


def text_log(rnd, n):
    rows = []
    for i in range(n):
        rows.append(record(rnd.choice(["lines", "chat"]), " ".join(rnd.choice(WORDS) for _ in range(rnd.randint(0, 4))),
                           offset=i, partition=i % 2, seconds=rnd.randint(0, 20)))
    # Re-land a few records: copies must count once whichever micro-batch they fall in.
    rows += [dict(r) for r in rnd.sample(rows, 3)]
    return rows


def cut(rows, rnd, parts):
    rnd.shuffle(rows)
    bounds = sorted(rnd.sample(range(1, len(rows)), parts - 1)) if parts > 1 else []
    return [rows[i:j] for i, j in zip([0] + bounds, bounds + [len(rows)])]


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(seed=st.integers(0, 10_000), parts=st.integers(1, 4))
def test_running_counts_do_not_depend_on_batches(spark, tmp_path_factory, seed, parts):
    rnd = random.Random(seed)
    rows = text_log(rnd, 30)
    tmp = tmp_path_factory.mktemp("run")
    log = str(tmp / "log")
    for i, chunk in enumerate(cut(list(rows), rnd, parts)):
        write_batch(log, i, chunk)
    out = str(tmp / "out")
    run_to_end(running_word_counts_job(stream_topic_log(spark, log, max_files_per_trigger=1), str(tmp / "ck"), out,
                                       available_now=True))
    static = running_word_counts_of(read_topic_log(spark, log))
    assert not diff(latest_snapshot(spark, out, "word string, n long").collect(), static.collect())
    # Per-batch counts sum to the running counts.
    per_batch = batch_word_counts_of(read_topic_log(spark, log), "lines").groupBy("word").agg(F.sum("n"))
    lines_only = running_word_counts_of(read_topic_log(spark, log), ["lines"])
    assert not diff(per_batch.collect(), lines_only.collect())


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(seed=st.integers(0, 10_000), parts=st.integers(1, 4))
def test_join_pairs_do_not_depend_on_batches(spark, tmp_path_factory, seed, parts):
    rnd = random.Random(seed)
    rows = []
    for i in range(25):
        rows.append(record("test", f'{{"id":{rnd.choice([1, 1, 1, 2, 3, 9])},"year":{2019 + i % 3},"rating":1.5}}', i))
    for i in range(6):
        ident = rnd.choice(["1", "2", "3", "null", '"x"'])
        rows.append(record("topic1", f'{{"id":{ident},"name":"n{i}"}}', i, partition=1))
    tmp = tmp_path_factory.mktemp("join")
    log = str(tmp / "log")
    for i, chunk in enumerate(cut(list(rows), rnd, parts)):
        write_batch(log, i, chunk)
    out = str(tmp / "out")
    run_to_end(rating_name_join_job(stream_topic_log(spark, log, max_files_per_trigger=1), str(tmp / "ck"), out,
                                    views=(f"r{seed}", f"m{seed}"), available_now=True))
    feed = read_topic_log(spark, log)
    pairs = ratings_of(feed, keep=["partition", "offset"]).join(names_of(feed), "id")
    want = pairs.select("id", "name", "year", "rating").collect()
    emitted = os.path.isdir(out) and any(n.startswith(BATCH_ID) for n in os.listdir(out))
    got = spark.read.parquet(out).select("id", "name", "year", "rating").collect() if emitted else []
    assert not diff(got, want)
