"""Streaming jobs batch by batch: what each batch emits, and restarts on a checkpoint."""

import os

import pytest
from pyspark.sql import functions as F

from staging import record, write_batch
from tidepool.sources.topics import stream_topic_log
from tidepool.streaming.jobs import (
    batch_word_counts_job,
    landing_job,
    quarantine_job,
    rating_name_join_job,
    relay_job,
    running_top_words_job,
    running_word_counts_job,
    word_count_updates_job,
    year_counts_job,
)
from tidepool.streaming.sinks import BATCH_ID, latest_snapshot, run_to_end

# Three batches of topic lines: "a b a", then "b c", then "a  c ".
LINES = ["a b a", "b c", "a  c "]


def lines_batch(i):
    return [record("lines", LINES[i], offset=i, seconds=5 * i)]


def counts(spark, path):
    return {tuple(r) for r in latest_snapshot(spark, path, "word string, n long").collect()}


def test_running_counts_complete_mode_after_each_batch(spark, tmp_path):
    log, ck, out = str(tmp_path / "log"), str(tmp_path / "ck"), str(tmp_path / "out")
    expected = [
        {("a", 2), ("b", 1)},
        {("a", 2), ("b", 2), ("c", 1)},
        {("a", 3), ("b", 2), ("c", 2), ("", 1)},
    ]
    for i in range(3):
        write_batch(log, i, lines_batch(i))
        run_to_end(running_word_counts_job(stream_topic_log(spark, log), ck, out, available_now=True))
        assert counts(spark, out) == expected[i]
    # Every emitted table is kept under its batch id.
    kept = spark.read.parquet(out).groupBy(BATCH_ID).count().collect()
    assert sorted((r[0], r[1]) for r in kept) == [(0, 2), (1, 3), (2, 4)]


def test_update_mode_emits_changed_words_only(spark, tmp_path):
    log, ck, out = str(tmp_path / "log"), str(tmp_path / "ck"), str(tmp_path / "out")
    for i in range(3):
        write_batch(log, i, lines_batch(i))
    run_to_end(word_count_updates_job(stream_topic_log(spark, log, max_files_per_trigger=1), ck, out,
                                      available_now=True))
    rows = spark.read.parquet(out).collect()
    got = {(r[BATCH_ID], r.word, r.n) for r in rows}
    assert got == {(0, "a", 2), (0, "b", 1), (1, "b", 2), (1, "c", 1), (2, "a", 3), (2, "c", 2), (2, "", 1)}


def test_per_batch_counts_restart_after_failure(spark, tmp_path):
    log, ck, out = str(tmp_path / "log"), str(tmp_path / "ck"), str(tmp_path / "out")
    for i in range(3):
        write_batch(log, i, lines_batch(i))
    seen = []

    def crash_once(ranges, batch_id):
        seen.append(batch_id)
        if batch_id == 1 and seen.count(1) == 1:
            raise RuntimeError("made-up failure after the output of batch 1")

    def start():
        source = stream_topic_log(spark, log, max_files_per_trigger=1)
        return batch_word_counts_job(source, ck, out, after_output=crash_once, available_now=True)

    with pytest.raises(Exception):
        run_to_end(start())
    run_to_end(start())
    assert seen == [0, 1, 1, 2]
    stored = spark.read.parquet(f"{out}/counts")
    per_batch = {(r[BATCH_ID], r.word, r.n) for r in stored.collect()}
    assert per_batch == {(0, "a", 2), (0, "b", 1), (1, "b", 1), (1, "c", 1), (2, "a", 1), (2, "c", 1), (2, "", 1)}
    totals = {tuple(r) for r in stored.groupBy("word").agg(F.sum("n")).collect()}
    assert totals == {("a", 3), ("b", 2), ("c", 2), ("", 1)}
    ranges = {(r[BATCH_ID], r.partition, r.from_offset, r.until_offset, r.n)
              for r in spark.read.parquet(f"{out}/ranges").collect()}
    assert ranges == {(0, 0, 0, 1, 1), (1, 0, 1, 2, 1), (2, 0, 2, 3, 1)}


def rating(i, year, r, d, offset, seconds):
    return record("test", f'{{"id":{i},"year":{year},"rating":{r},"duration":{d}}}', offset, seconds=seconds)


def name(i, n, offset, seconds):
    ident = "null" if i is None else i
    return record("topic1", f'{{"id":{ident},"name":"{n}"}}', offset, partition=1, seconds=seconds)


FEED = [
    [rating(1, 2016, 3.5, 8, 0, 0), name(2, "bruno", 0, 0)],
    [rating(2, 2014, 2.2, 6, 1, 5), name(1, "ilse", 1, 5)],
    [rating(1, 2021, 2.5, 5, 2, 10), rating(3, 2020, 4.0, 1, 3, 10), record("test", "not json", 4, seconds=10),
     name(1, "ilse k", 2, 10), name(None, "nobody", 3, 10)],
]


def test_join_and_year_counts_batch_by_batch(spark, tmp_path):
    log = str(tmp_path / "log")
    jck, jout = str(tmp_path / "jck"), str(tmp_path / "jout")
    yck, yout = str(tmp_path / "yck"), str(tmp_path / "yout")
    new_pairs = [
        set(),
        {(1, "ilse", 2016, 3.5), (2, "bruno", 2014, 2.2)},
        {(1, "ilse", 2021, 2.5), (1, "ilse k", 2016, 3.5), (1, "ilse k", 2021, 2.5)},
    ]
    years = [
        [(None, 1), (2016, 1)],
        [(None, 2), (2014, 1), (2016, 1)],
        [(None, 5), (2014, 1), (2016, 1), (2020, 1), (2021, 1)],
    ]
    for i in range(3):
        write_batch(log, i, FEED[i])
        run_to_end(rating_name_join_job(stream_topic_log(spark, log), jck, jout, available_now=True))
        if os.path.isdir(os.path.join(jout, f"{BATCH_ID}={i}")):
            emitted = spark.read.parquet(jout).where(F.col(BATCH_ID) == i)
            got = {(r.id, r.name, r.year, r.rating) for r in emitted.collect()}
        else:
            got = set()
        assert got == new_pairs[i]
        run_to_end(year_counts_job(stream_topic_log(spark, log), yck, yout, available_now=True))
        table = latest_snapshot(spark, yout, "year int, n long").orderBy(F.col("year").asc_nulls_first())
        assert [tuple(r) for r in table.collect()] == years[i]


def test_landing_restart_writes_each_record_once(spark, tmp_path):
    log, ck, out = str(tmp_path / "log"), str(tmp_path / "ck"), str(tmp_path / "out")
    first = [record("lines", "x", 0), record("chat", "y", 0, key="u1"), record("lines", None, 1)]
    # The second file re-lands record (lines, 0, 0) and adds one at a new offset with the same value.
    second = [record("lines", "x", 0), record("lines", "x", 2)]
    write_batch(log, 0, first)
    run_to_end(landing_job([stream_topic_log(spark, log)], ck, out, available_now=True))
    write_batch(log, 1, second)
    run_to_end(landing_job([stream_topic_log(spark, log)], ck, out, available_now=True))
    rows = spark.read.parquet(out).collect()
    assert sorted((r.topic, r.partition, r.offset) for r in rows) == [
        ("chat", 0, 0), ("lines", 0, 0), ("lines", 0, 1), ("lines", 0, 2)]
    assert os.path.isdir(os.path.join(out, "topic=lines"))


def test_relay_resumes_without_skipping(spark, tmp_path):
    log, ck, out = str(tmp_path / "log"), str(tmp_path / "ck"), str(tmp_path / "out")
    write_batch(log, 0, [record("test", b"caf\xe9", 0, key="k")])
    run_to_end(relay_job(stream_topic_log(spark, log), ck, "topic2", path=out, available_now=True))
    write_batch(log, 1, [record("test", "v2", 1), record("test", None, 2, key="k")])
    run_to_end(relay_job(stream_topic_log(spark, log), ck, "topic2", path=out, available_now=True))
    rows = sorted((r.source_offset, r.topic, r.key, r.value) for r in spark.read.parquet(out).collect())
    assert rows == [(0, "topic2", "k", "caf�"), (1, "topic2", None, "v2"), (2, "topic2", "k", None)]


def test_quarantine_splits_valid_and_invalid(spark, tmp_path):
    log, ck = str(tmp_path / "log"), str(tmp_path / "ck")
    valid, bad = str(tmp_path / "valid"), str(tmp_path / "bad")
    write_batch(log, 0, [rating(1, 2016, 3.5, 8, 0, 0), record("test", "{'id':2}", 1), record("test", None, 2),
                         record("test", '{"id":"3"}', 3), record("test", "{}", 4)])
    run_to_end(quarantine_job(stream_topic_log(spark, log), ck, valid, bad, available_now=True))
    assert sorted(r.offset for r in spark.read.parquet(valid).collect()) == [0, 1, 4]
    bad_rows = sorted((r.offset, r.value) for r in spark.read.parquet(bad).collect())
    assert bad_rows == [(2, None), (3, b'{"id":"3"}')]


def test_running_top_words_snapshot(spark, tmp_path):
    log, ck, out = str(tmp_path / "log"), str(tmp_path / "ck"), str(tmp_path / "out")
    write_batch(log, 0, [record("lines", "b a b c", 0), record("chat", "c d", 0)])
    run_to_end(running_top_words_job(stream_topic_log(spark, log), ck, out, n=2, available_now=True))
    assert [tuple(r) for r in latest_snapshot(spark, out, "rank int, word string, n long").orderBy("rank").collect()] == [(1, "b", 2), (2, "c", 2)]


def test_illegal_output_modes_are_rejected(spark, tmp_path):
    log = str(tmp_path / "log")
    write_batch(log, 0, lines_batch(0))
    from tidepool.plans.words import running_word_counts_of

    counts = running_word_counts_of(stream_topic_log(spark, log))
    with pytest.raises(Exception):
        counts.writeStream.outputMode("append").format("memory").queryName("bad_mode").start()


def printed(job: str, log: str, checkpoint: str) -> str:
    """What a streaming job prints; its own process, as the console belongs to Spark's JVM."""
    import subprocess
    import sys

    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = os.environ | {"PYTHONPATH": os.pathsep.join([root, os.environ.get("PYTHONPATH", "")]), "SPARK_LOCAL_IP": "127.0.0.1",
                        "PYSPARK_SUBMIT_ARGS": "--master local[2] --conf spark.ui.enabled=false pyspark-shell"}
    args = [sys.executable, "-m", "tidepool", job, "--landed", log, "--checkpoint", checkpoint, "--console", "--available-now",
            "--max-files-per-trigger", "1", "--state-partitions", "2"]
    return subprocess.run(args, env=env, capture_output=True, text=True, timeout=300, check=True).stdout


def test_console_prints_the_table_of_every_batch(spark, tmp_path):
    log = str(tmp_path / "log")
    for i in range(2):
        write_batch(log, i, lines_batch(i))
    first, second = printed("running-word-counts", log, str(tmp_path / "ck")).split("Batch: ")[1:]
    assert "|   a|  2|" in first and "|   b|  1|" in first
    assert "|   b|  2|" in second and "|   c|  1|" in second


def test_interval_trigger_over_two_batches(spark, tmp_path):
    import time

    log, out = str(tmp_path / "log"), str(tmp_path / "out")
    write_batch(log, 0, lines_batch(0))
    q = running_word_counts_job(stream_topic_log(spark, log), str(tmp_path / "ck"), out, trigger="200 milliseconds", state_partitions=2)
    try:
        q.processAllAvailable()
        write_batch(log, 1, lines_batch(1))
        time.sleep(0.5)
        q.processAllAvailable()
    finally:
        q.stop()
    assert counts(spark, out) == {("a", 2), ("b", 2), ("c", 1)}


def test_streamed_word_counts_equal_the_batch_job(spark, sf001):
    from compare import diff
    from tidepool.plans.sinks import stream_running_word_counts
    from tidepool.plans.words import running_word_counts_two_topics

    assert not diff(stream_running_word_counts(spark, sf001).collect(),
                    running_word_counts_two_topics(spark, sf001).collect())


def test_socket_style_lines_stream(spark, tmp_path):
    from tidepool.sources.lines import read_text_lines
    from tidepool.streaming.jobs import line_word_counts_job

    folder = tmp_path / "lines"
    folder.mkdir()
    (folder / "a.txt").write_text("a b a\n\n b\n")
    ck, out = str(tmp_path / "ck"), str(tmp_path / "out")
    run_to_end(line_word_counts_job(read_text_lines(spark, str(folder), streaming=True), ck, out, available_now=True))
    assert counts(spark, out) == {("a", 2), ("b", 2), ("", 2)}


def test_salted_stream_join_gives_the_same_pairs(spark, tmp_path):
    log = str(tmp_path / "log")
    rows = [rating(500, 2000 + i % 3, 1.0, 1, i, i) for i in range(40)] + [rating(7, 2020, 2.0, 1, 40, 40)]
    rows += [name(500, "hot", 0, 0), name(500, "hot2", 1, 1), name(7, "seven", 2, 2)]
    write_batch(log, 0, rows)
    plain, salted = str(tmp_path / "plain"), str(tmp_path / "salted")
    run_to_end(rating_name_join_job(stream_topic_log(spark, log), str(tmp_path / "ck1"), plain, available_now=True))
    run_to_end(rating_name_join_job(stream_topic_log(spark, log), str(tmp_path / "ck2"), salted,
                                    views=("r2", "n2"), hot_ids=[(500, 4)], available_now=True))
    cols = ["id", "name", "year", "rating"]
    from compare import diff

    got = spark.read.parquet(salted).select(cols).collect()
    assert len(got) == 81
    assert not diff(got, spark.read.parquet(plain).select(cols).collect())


def test_planned_offset_ranges_from_progress():
    from tidepool.streaming.jobs import planned_offset_ranges

    # A made-up progress report of a Kafka source, as a query's lastProgress holds it.
    progress = {"sources": [{
        "description": "KafkaV2[Subscribe[lines]]",
        "startOffset": '{"lines":{"0":10,"1":4}}',
        "endOffset": '{"lines":{"0":15,"1":4,"2":3}}',
    }]}
    assert planned_offset_ranges(progress) == [("lines", 0, 10, 15), ("lines", 1, 4, 4), ("lines", 2, 3, 3)]


def test_preview_prints_the_top_words_of_each_interval(spark, tmp_path, capfd):
    from tidepool.streaming.jobs import batch_preview_job

    log = str(tmp_path / "log")
    write_batch(log, 0, lines_batch(0) + lines_batch(1))
    run_to_end(batch_preview_job(stream_topic_log(spark, log), str(tmp_path / "ck"), n=1, available_now=True))
    rows = [line.split("\t")[1:] for line in capfd.readouterr().out.splitlines() if line.startswith("20")]
    assert rows == [["a", "2"], ["b", "1"]]


def test_preview_of_many_intervals_comes_in_parts(spark, monkeypatch, capfd):
    from tidepool.streaming import jobs

    monkeypatch.setattr(jobs, "PREVIEW_INTERVALS", 7)
    counts = spark.range(150).selectExpr("timestamp_seconds(5 * (id div 3)) AS batch_start", "'w' || id % 3 AS word", "id % 3 AS n")
    jobs.show_top_words(counts, 2)
    assert [line.split("\t")[1:] for line in capfd.readouterr().out.splitlines() if line.startswith("1970")] == [["w2", "2"], ["w1", "1"]] * 50


def test_state_width_is_set_for_the_query_only(spark, tmp_path):
    log, ck, out = str(tmp_path / "log"), str(tmp_path / "ck"), str(tmp_path / "out")
    write_batch(log, 0, lines_batch(0))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    q = running_word_counts_job(stream_topic_log(spark, log), ck, out, available_now=True, state_partitions=3)
    run_to_end(q)
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    widths = {op["numShufflePartitions"] for op in q.lastProgress["stateOperators"]}
    assert widths == {3}


def test_start_positions_are_pinned_for_restarts(spark, tmp_path):
    from tidepool.sources.files import pinned_json

    path = str(tmp_path / "start_offsets.json")
    first = pinned_json(spark, path, lambda: {"lines": {"0": 5}})
    again = pinned_json(spark, path, lambda: {"lines": {"0": 99}})
    assert first == again == {"lines": {"0": 5}}


def test_command_line_starts_a_job(spark, tmp_path):
    from tidepool.__main__ import main

    log, ck, out = str(tmp_path / "log"), str(tmp_path / "ck"), str(tmp_path / "out")
    for i in range(3):
        write_batch(log, i, lines_batch(i))
    main(["running-word-counts", "--landed", log, "--checkpoint", ck, "--out", out, "--available-now",
          "--max-files-per-trigger", "1", "--state-partitions", "2"])
    assert counts(spark, out) == {("a", 3), ("b", 2), ("c", 2), ("", 1)}


def test_quarantine_restart_writes_no_record_twice(spark, tmp_path):
    log, ck = str(tmp_path / "log"), str(tmp_path / "ck")
    valid, bad = str(tmp_path / "valid"), str(tmp_path / "bad")
    write_batch(log, 0, [rating(1, 2016, 3.5, 8, 0, 0), record("test", "not json", 1)])
    run_to_end(quarantine_job(stream_topic_log(spark, log), ck, valid, bad, available_now=True))
    # The second file re-lands both records of the first and adds one of each kind.
    write_batch(log, 1, [rating(1, 2016, 3.5, 8, 0, 0), record("test", "not json", 1),
                         rating(2, 2021, 2.0, 1, 2, 1), record("test", "", 3)])
    run_to_end(quarantine_job(stream_topic_log(spark, log), ck, valid, bad, available_now=True))
    assert sorted(r.offset for r in spark.read.parquet(valid).collect()) == [0, 2]
    assert sorted(r.offset for r in spark.read.parquet(bad).collect()) == [1, 3]


def test_command_line_landing_and_quarantine(spark, tmp_path):
    from tidepool.__main__ import main

    log = str(tmp_path / "log")
    write_batch(log, 0, [rating(1, 2016, 3.5, 8, 0, 0), record("test", "not json", 1), record("lines", "x", 0)])
    land = str(tmp_path / "land")
    main(["landing", "--landed", log, "--checkpoint", str(tmp_path / "ck1"), "--out", land, "--available-now"])
    assert spark.read.parquet(land).count() == 3
    valid, bad = str(tmp_path / "valid"), str(tmp_path / "bad")
    main(["quarantine", "--landed", log, "--checkpoint", str(tmp_path / "ck2"), "--out", valid,
          "--quarantine-out", bad, "--available-now"])
    assert [r.offset for r in spark.read.parquet(valid).collect()] == [0]
    assert [r.offset for r in spark.read.parquet(bad).collect()] == [1]
