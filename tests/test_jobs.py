"""Every job over whole tables, against reference SQL or the brute-force model.

Each job runs on the sf0.01 tables and on the odd tables (nulls, copies, repeated keys).
"""

import pytest

import brute
from compare import diff, duck_rows
from tidepool.plans import positions, ratings, records, recovery, reports, sinks, trends, words

SQL_CHECKED = {
    "payload_text": (records.payload_text, records.PAYLOAD_TEXT_SQL),
    "key_value_text": (records.key_value_text, records.KEY_VALUE_TEXT_SQL),
    "line_tokens": (records.line_tokens, records.LINE_TOKENS_SQL),
    "route_by_topic": (records.route_by_topic, records.ROUTE_BY_TOPIC_SQL),
    "running_counts_by_key": (records.running_counts_by_key, records.COUNTS_BY_KEY_SQL),
    "retried_messages": (records.retried_messages, records.RETRIED_MESSAGES_SQL),
    "running_word_counts_two_topics": (words.running_word_counts_two_topics, words.WORD_COUNTS_TWO_TOPICS_SQL),
    "running_word_counts_two_topics/stream": (sinks.stream_running_word_counts, words.WORD_COUNTS_TWO_TOPICS_SQL),
    "running_word_counts_by_topic": (words.running_word_counts_by_topic, words.WORD_COUNTS_BY_TOPIC_SQL),
    "running_top_words": (words.running_top_words, words.TOP_WORDS_SQL),
    "running_top_words/stream": (sinks.stream_running_top_words, words.TOP_WORDS_SQL),
    "batch_top_words": (words.batch_top_words, words.BATCH_TOP_WORDS_SQL),
    "running_word_count_updates": (words.running_word_count_updates, words.WORD_COUNT_UPDATES_SQL),
    "socket_running_word_counts": (words.socket_running_word_counts, words.SOCKET_WORD_COUNTS_SQL),
    "socket_running_word_counts/stream": (sinks.stream_socket_word_counts, words.SOCKET_WORD_COUNTS_SQL),
    "batch_word_counts_auto_commit": (words.batch_word_counts_auto_commit, words.GROUP02_TOP_BATCH_WORDS_SQL),
    "batch_word_counts_auto_commit/stream": (sinks.stream_group_top_words, words.GROUP02_TOP_BATCH_WORDS_SQL),
    "running_word_count_updates/stream": (sinks.stream_word_count_updates, words.WORD_COUNT_UPDATES_SQL),
    "batch_word_counts_commit_after_output": (
        sinks.batch_word_counts_commit_after_output,
        words.GROUP03_BATCH_WORDS_SQL,
    ),
    "batch_offset_ranges": (positions.batch_offset_ranges, positions.BATCH_OFFSET_RANGES_SQL),
    "partition_time_skew": (reports.partition_time_skew, reports.PARTITION_TIME_SKEW_SQL),
    "trending_words": (reports.trending_words, reports.TRENDING_WORDS_SQL),
    "chat_sessions": (reports.chat_sessions, reports.CHAT_SESSIONS_SQL),
    "consumer_lag": (positions.consumer_lag, positions.CONSUMER_LAG_SQL),
    "group_start_positions": (positions.group_start_positions, positions.GROUP_START_POSITIONS_SQL),
    "missing_offsets": (trends.missing_offsets, trends.MISSING_OFFSETS_SQL),
    "active_chat_users": (trends.active_chat_users, trends.ACTIVE_CHAT_USERS_SQL),
    "word_pairs": (trends.word_pairs, trends.WORD_PAIRS_SQL),
    "last_hour_word_counts": (sinks.last_hour_word_counts, sinks.LAST_HOUR_WORD_COUNTS_SQL),
    "topic_landing": (sinks.topic_landing, sinks.TOPIC_LANDING_SQL),
    "topic_relay": (sinks.topic_relay, sinks.TOPIC_RELAY_SQL),
}

BRUTE_CHECKED = {
    "rating_records": records.rating_records,
    "name_records": records.name_records,
    "ratings_with_timestamp": records.ratings_with_timestamp,
    "ratings_year_counts": ratings.ratings_year_counts,
    "ratings_year_counts/stream": sinks.stream_rating_year_counts,
    "year_counts_ordered": ratings.year_counts_ordered,
    "year_counts_ordered/stream": sinks.stream_year_counts,
    "batch_year_counts": ratings.batch_year_counts,
    "year_count_snapshots": ratings.year_count_snapshots,
    "payload_error_counts": ratings.payload_error_counts,
    "rating_name_join": ratings.rating_name_join,
    "rating_name_join/stream": sinks.stream_rating_name_join,
    "join_emission_batches": ratings.join_emission_batches,
    "join_emission_batches/stream": sinks.stream_join_emissions,
    "year_count_snapshots/stream": sinks.stream_year_count_snapshots,
    "joined_ratings_by_year": ratings.joined_ratings_by_year,
    "rating_validation_quarantine": sinks.rating_validation_quarantine,
    "retried_messages": records.retried_messages,
    "compacted_names": ratings.compacted_names,
    "retry_free_year_counts": reports.retry_free_year_counts,
    "rating_report": reports.rating_report,
    "ratings_with_name_at_time": reports.ratings_with_name_at_time,
    "unnamed_ratings": sinks.unnamed_ratings,
    "rate_shifts": trends.rate_shifts,
    "rating_quartiles_by_year": trends.rating_quartiles_by_year,
    "name_history": trends.name_history,
    "auto_commit_crash_recovery": recovery.auto_commit_crash_recovery,
}


@pytest.mark.parametrize("tables", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL_CHECKED))
def test_job_matches_reference_sql(spark, request, tables, name):
    folder = request.getfixturevalue(tables)
    job, sql = SQL_CHECKED[name]
    df = job(spark, folder)
    cols, ref = duck_rows(folder, sql)
    assert list(df.columns) == list(cols)
    problem = diff(df.collect(), ref)
    assert not problem, problem


@pytest.mark.parametrize("tables", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(BRUTE_CHECKED))
def test_job_matches_brute_force(spark, request, tables, name):
    folder = request.getfixturevalue(tables)
    df = BRUTE_CHECKED[name](spark, folder)
    problem = diff(df.collect(), getattr(brute, name.split("/")[0])(folder))
    assert not problem, problem


def test_year_counts_are_ordered_nulls_first(spark, odd):
    for job in (ratings.ratings_year_counts, ratings.year_counts_ordered, ratings.joined_ratings_by_year,
                sinks.stream_rating_year_counts, sinks.stream_year_counts):
        years = [r.year for r in job(spark, odd).collect()]
        assert years[0] is None
        assert years[1:] == sorted(years[1:])


def test_year_counts_sum_to_records(spark, odd):
    n = sum(r.n for r in ratings.ratings_year_counts(spark, odd).collect())
    assert n == len(brute.rating_records(odd))
