"""Physical plans: no Python in the row path, filters and column pruning at the scan."""

import json

import pytest

from tidepool.plans import positions, ratings, records, words
from tidepool.sources.topics import kafka_options

JOBS = [
    records.payload_text, records.key_value_text, records.line_tokens, records.route_by_topic,
    records.rating_records, records.name_records, records.ratings_with_timestamp, records.running_counts_by_key,
    records.retried_messages, words.running_word_counts_two_topics, words.running_word_counts_by_topic,
    words.running_top_words, words.batch_top_words, words.running_word_count_updates,
    words.socket_running_word_counts, words.batch_word_counts_auto_commit, positions.batch_offset_ranges,
    positions.consumer_lag, positions.group_start_positions, ratings.ratings_year_counts,
    ratings.year_counts_ordered, ratings.batch_year_counts, ratings.year_count_snapshots,
    ratings.payload_error_counts, ratings.joined_ratings_by_year, ratings.compacted_names,
]

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_in_plans(spark, sf001, job):
    text = plan(job(spark, sf001))
    assert not any(n in text for n in PYTHON_NODES)


def test_topic_filter_and_columns_reach_the_scan(spark, sf001):
    text = plan(records.rating_records(spark, sf001))
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,test)]" in text
    scan = [line for line in text.splitlines() if "ReadSchema" in line][0]
    read = scan.split("ReadSchema: ")[1]
    assert "key" not in read and "timestamp" not in read
    assert "value" in read


def test_two_topic_subscription_is_one_pushed_filter(spark, sf001):
    text = plan(words.running_word_counts_two_topics(spark, sf001))
    assert "PushedFilters: [In(topic, [chat,lines])]" in text


def test_json_is_parsed_once_per_row_in_joins(spark, sf001):
    text = plan(ratings.joined_ratings_by_year(spark, sf001))
    # One parse per side: the not-null join filters stay above the copy-dropping aggregate.
    assert text.count("from_json(") == 2


def test_top_words_per_batch_limits_before_the_shuffle(spark, sf001):
    assert "WindowGroupLimit" in plan(words.batch_top_words(spark, sf001))


def test_kafka_options():
    opts = kafka_options("b1:9092,b2:9092", ["lines", "chat"], group_id="group03",
                         starting_offsets={"lines": {0: 5, 1: 7}}, max_offsets_per_trigger=1000)
    assert opts["kafka.bootstrap.servers"] == "b1:9092,b2:9092"
    assert opts["subscribe"] == "lines,chat"
    assert opts["kafka.group.id"] == "group03"
    assert json.loads(opts["startingOffsets"]) == {"lines": {"0": 5, "1": 7}}
    assert opts["maxOffsetsPerTrigger"] == "1000"
    assert opts["failOnDataLoss"] == "true"
    assert kafka_options("b:1", "test,topic1", starting_offsets="latest")["startingOffsets"] == "latest"


def test_session_defaults_apply(spark):
    from tidepool.session import DEFAULTS, build_session, state_root

    session = build_session()
    for key in ("spark.sql.adaptive.enabled", "spark.sql.adaptive.skewJoin.enabled", "spark.sql.session.timeZone"):
        assert session.conf.get(key) == DEFAULTS[key]
    assert state_root(session)
