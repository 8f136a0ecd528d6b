"""Operators on small inputs built by the tests, against brute-force results."""

import datetime as dt
import random
from collections import Counter

from pyspark.sql import functions as F

from compare import diff
from tidepool.operators.joins import copy_to_parts, hot_key_table, hot_keys, split_hot_rows
from tidepool.operators.offsets import remaining_counts
from tidepool.operators.ranking import top_n
from tidepool.operators.snapshots import running_totals, snapshots


def test_join_of_split_hot_keys_equals_plain_join(spark):
    rnd = random.Random(3)
    # One key holds half of the left rows; some keys never match; null keys never match.
    left = [(p, o, rnd.choice([7] * 10 + list(range(20)) + [None]), o % 5) for p in range(3) for o in range(400)]
    right = [(k, f"n{k}-{j}") for k in list(range(0, 25)) + [7, 7, None] for j in range(rnd.randint(1, 3))]
    L = spark.createDataFrame(left, "partition int, offset long, id int, v int")
    R = spark.createDataFrame(right, "id int, name string")
    hot = hot_keys(L, "id", partitions=4)
    assert [k for k, _ in hot] == [7]
    table = hot_key_table(spark, hot, "id", L.schema["id"].dataType)
    split = split_hot_rows(L, table, "id", ["partition", "offset"])
    assert split.where("id = 7").select("part").distinct().count() == hot[0][1]
    got = split.join(copy_to_parts(R, table, "id"), ["id", "part"])
    want = L.join(R, "id")
    cols = ["id", "partition", "offset", "v", "name"]
    assert not diff(got.select(cols).collect(), want.select(cols).collect())


def test_hot_keys_are_bounded(spark):
    df = spark.createDataFrame([(i % 10,) for i in range(1000)], "k int")
    # Every key holds 100 rows: more than a quarter of an even share only from three partitions on.
    assert hot_keys(df, "k", partitions=2) == []
    assert len(hot_keys(df, "k", partitions=3)) == 10


def test_snapshots_and_running_totals(spark):
    t = [dt.datetime(2026, 3, 2, 1, 0, s) for s in (0, 5, 10, 20)]
    per_batch = [(t[0], 2020, 2), (t[0], None, 1), (t[1], 2019, 1), (t[3], 2020, 3)]
    df = spark.createDataFrame(per_batch, "batch_start timestamp, year int, n long")
    want = [
        (t[0], 2020, 2), (t[0], None, 1),
        (t[1], 2020, 2), (t[1], None, 1), (t[1], 2019, 1),
        (t[3], 2020, 5), (t[3], None, 1), (t[3], 2019, 1),
    ]
    got = snapshots(df, ["year"]).select("batch_start", "year", "n").collect()
    assert not diff(got, want)
    totals = running_totals(df, ["year"]).select("batch_start", "year", "n").collect()
    assert not diff(totals, [(t[0], 2020, 2), (t[0], None, 1), (t[1], 2019, 1), (t[3], 2020, 5)])


def test_remaining_counts_against_brute_force(spark):
    rnd = random.Random(9)
    offsets = {("t", p): sorted(rnd.sample(range(0, 3000), 700)) for p in range(3)}
    keys = [(t, p, o) for (t, p), os_ in offsets.items() for o in os_]
    starts = [(g, "t", p, rnd.choice([0, 5, 64, 65, 1000, 2999, 3000, 5000])) for g in ("a", "b") for p in range(3)]
    K = spark.createDataFrame(keys, "topic string, partition int, offset long")
    S = spark.createDataFrame(starts, "group_id string, topic string, partition int, start_offset long")
    got = remaining_counts(K, S, block=64).collect()
    want = [(g, t, p, sum(1 for o in offsets[(t, p)] if o >= s)) for g, t, p, s in starts]
    assert not diff(got, want)


def test_top_n_overall_and_per_group(spark):
    rows = [("x", w, n) for w, n in [("b", 3), ("a", 3), ("c", 1), ("d", 2)]] + [("y", "z", 1)]
    df = spark.createDataFrame(rows, "g string, word string, n long")
    order = [F.col("n").desc(), F.col("word").asc()]
    assert [(r.rank, r.word) for r in top_n(df, 2, order).orderBy("rank").collect()] == [(1, "a"), (2, "b")]
    per = top_n(df, 2, order, by=["g"]).select("g", "rank", "word").collect()
    assert Counter(tuple(r) for r in per) == Counter([("x", 1, "a"), ("x", 2, "b"), ("y", 1, "z")])


def test_from_offsets_filters_per_partition(spark):
    from tidepool.operators.offsets import from_offsets

    rows = [("lines", p, o) for p in range(3) for o in range(10)] + [("chat", 0, 5)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long")
    got = sorted(tuple(r) for r in from_offsets(df, {"lines": {0: 8, 2: 10}}).collect())
    assert got == [("lines", 0, 8), ("lines", 0, 9)]
    assert from_offsets(df, {}).count() == 0


def test_number_in_order_across_days(spark):
    from tidepool.operators.snapshots import number_in_order

    stamps = [dt.datetime(1969, 12, 31, 23, 59, 55), dt.datetime(2026, 3, 2, 0, 0, 5),
              dt.datetime(2026, 3, 2, 23, 59, 55), dt.datetime(2026, 3, 3, 0, 0, 0), dt.datetime(2026, 3, 1, 12)]
    df = spark.createDataFrame([(s,) for s in stamps], "b timestamp")
    got = sorted((r["b"], r["__bi"], r["__nb"]) for r in number_in_order(df, "b").collect())
    assert got == [(s, i, 5) for i, s in enumerate(sorted(stamps))]
