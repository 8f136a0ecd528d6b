"""Gaps, shifts, relays and changes on made-up logs that have more of them than the tables."""

import random

import pytest

import brute
from compare import diff
from staging import record, write_batch
from tidepool.operators.audit import relay_differences
from tidepool.plans import sinks, trends


def test_gaps_within_and_across_cells(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(trends, "OFFSETS_PER_CELL", 8)
    rnd = random.Random(3)
    held = {(p, o) for p in (0, 1) for o in rnd.sample(range(200), 60)} | {(2, 5)}
    rows = [record("lines", "x", o, partition=p) for p, o in sorted(held)]
    write_batch(f"{tmp_path}/text_log.parquet", 0, rows + rows[:9])
    write_batch(f"{tmp_path}/feed_log.parquet", 0, [record("test", "x", o) for o in (1, 2, 900)])
    got = {tuple(r) for r in trends.missing_offsets(spark, str(tmp_path)).collect()}
    want = {("test", 0, 3, 900, 897)}
    for p in (0, 1):
        line = sorted(o for q, o in held if q == p)
        want |= {("lines", p, a + 1, b, b - a - 1) for a, b in zip(line, line[1:]) if b > a + 1}
    assert got == want and len(got) > 50


def test_shifts_of_made_up_rates(spark, monkeypatch):
    monkeypatch.setattr(trends, "MINUTES_PER_DAY", 16)
    rnd, rows = random.Random(5), []
    for topic in range(12):
        rate = 4
        for minute in range(-30, 170):
            rate = rnd.choice([0, 1, 4, 4, 9, 30]) if rnd.random() < 0.06 else rate
            if n := rnd.randint(0, 2 * rate):
                rows.append((topic, minute, n))
    got = trends.shifts(spark.createDataFrame(rows, "topic int, minute long, n long"), ["topic"]).collect()
    want = {(t, way, *ms) for t in range(12) for way, *ms in brute.shifts_of([(m, n) for topic, m, n in rows if topic == t])}
    minutes = lambda ts: int(ts.replace(tzinfo=brute.dt.timezone.utc).timestamp() // 60)
    assert {(r.topic, r.direction, *map(minutes, r[2:])) for r in got} == want and len(want) > 20


def test_relay_differences(spark):
    rows = [("test", p, o, f"k{o}" if o % 3 else None, f"v{o}" if o % 7 else None) for p in (0, 1) for o in range(60)]
    relayed, want = [], set()
    for t, p, o, key, value in rows:
        # Made-up damage, in one partition only.
        if p == 1 and o % 10 == 1:
            want.add((t, p, o, "missing"))
        elif p == 1 and o % 10 == 2:
            relayed += [(t, p, o, key, value)] * 2
            want.add((t, p, o, "repeated"))
        elif p == 1 and o % 10 == 3:
            relayed += [(t, p, o, key, value), (t, p, o, key, None if value else "")]
            want.add((t, p, o, "changed"))
        elif p == 1 and o % 10 == 4:
            relayed += [("other", p, o, key, value)]
            want |= {(t, p, o, "missing"), ("other", p, o, "extra")}
        else:
            relayed.append((t, p, o, key, value))
    schema = "topic string, partition int, offset long, key string, value string"
    source, relay = spark.createDataFrame(rows, schema), spark.createDataFrame(relayed, schema)
    assert {tuple(r) for r in relay_differences(source, relay, block=16).collect()} == want
    assert relay_differences(source, source).count() == 0
    assert relay_differences(source, source.where("false")).where("status = 'missing'").count() == len(rows)


@pytest.fixture(scope="module")
def cut_logs(tmp_path_factory):
    """The same made-up logs, landed in one file and in many; ratings come up to hours late."""
    rnd = random.Random(7)
    text = [record(rnd.choice(["lines", "chat"]), rnd.choice(["a b a", "b", "", None, "c a"]), i, seconds=(i // 3) * rnd.choice([5, 90]) if i % 9 else i * 30)
            for i in range(150)]
    text.sort(key=lambda r: r["timestamp"])
    text += [record("lines", "late a", 900, seconds=20)]
    feed = []
    for i in range(120):
        ident = rnd.randint(1, 12)
        if i % 4 == 0:
            feed.append(record("topic1", f'{{"id":{ident},"name":{rnd.choice(["null", chr(34) + "n" + chr(34)])}}}', i, seconds=i * 120))
        else:
            feed.append(record("test", f'{{"id":{ident},"year":2020,"rating":{i}}}', i, seconds=i * 120 - rnd.choice([0, 0, 30, 9000])))
    folders = []
    for parts in (1, 9):
        folder = tmp_path_factory.mktemp("logs")
        for name, rows in (("text_log", text), ("feed_log", feed)):
            size = -(-len(rows) // parts)
            for k in range(parts):
                write_batch(f"{folder}/{name}.parquet", k, rows[k * size: k * size + size])
        folders.append(str(folder))
    return folders


@pytest.mark.parametrize("job", [sinks.last_hour_word_counts, sinks.stream_word_count_updates, sinks.stream_year_count_snapshots, sinks.unnamed_ratings],
                         ids=lambda f: f.__name__)
def test_what_is_emitted_does_not_depend_on_batches(spark, cut_logs, tmp_path, monkeypatch, job):
    whole, cut = cut_logs
    want = job(spark, whole).collect()
    monkeypatch.setattr(sinks, "FILES_PER_BATCH", 1)
    run = str(tmp_path / "run")
    assert not diff(job(spark, cut, run=run).collect(), want) and len(want) > 5
    emitted = {"last_hour_word_counts": "changes", "stream_word_count_updates": "changes", "stream_year_count_snapshots": "snapshots", "unnamed_ratings": "unnamed"}
    batches = spark.read.parquet(f"{run}/{emitted[job.__name__]}").select("micro_batch").distinct().count()
    assert batches > 3
    if job is sinks.unnamed_ratings:
        feed = brute.pq.read_table(f"{whole}/feed_log.parquet")
        brute.pq.write_table(feed, f"{tmp_path}/feed_log.parquet")
        assert not diff(want, brute.unnamed_ratings(str(tmp_path)))
