"""Every job on tables without rows, and on tables where a sink has nothing to write."""

import pytest

from staging import record, write_batch
from tidepool.plans import positions, ratings, records, recovery, reports, sinks, trends, words
from tidepool.schemas import ENVELOPE, GROUP_COMMITS, LINE

MODULES = (positions, ratings, records, recovery, reports, sinks, trends, words)
JOBS = [
    f for m in MODULES for f in vars(m).values()
    if callable(f) and getattr(f, "__module__", "") == m.__name__ and not f.__name__.startswith("_")
    and list(f.__code__.co_varnames[:2]) == ["spark", "folder"] and set(f.__code__.co_varnames[2:f.__code__.co_argcount]) <= {"run"}
]


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for name, schema in (("feed_log", ENVELOPE), ("text_log", ENVELOPE), ("socket_lines", LINE), ("group_commits", GROUP_COMMITS)):
        spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job", JOBS, ids=lambda f: f.__name__)
def test_empty_tables_give_an_empty_result(spark, empty, job):
    assert job(spark, empty).collect() == []


@pytest.mark.parametrize("value, valid", [('{"id":4}', True), ("[4]", False)])
def test_quarantine_of_one_kind_only(spark, tmp_path, value, valid):
    write_batch(str(tmp_path / "feed_log.parquet"), 0, [record("test", value, i) for i in range(3)])
    rows = sinks.rating_validation_quarantine(spark, str(tmp_path)).collect()
    assert [r.valid for r in rows] == [valid] * 3


def test_a_run_goes_on_in_its_folder(spark, tmp_path):
    log, run = str(tmp_path / "text_log.parquet"), str(tmp_path / "run")
    write_batch(log, 0, [record("lines", "a b", 0)])
    sinks.stream_running_word_counts(spark, str(tmp_path), run=run)
    write_batch(log, 1, [record("lines", "b", 1)])
    assert sorted(map(tuple, sinks.stream_running_word_counts(spark, str(tmp_path), run=run).collect())) == [("a", 1), ("b", 2)]


def test_state_is_split_by_the_size_of_the_log():
    assert sinks.state_partitions(0, 8) == 8
    assert sinks.state_partitions(100 << 40, 8) == 409_600
