"""Start a streaming job: ``python -m tidepool JOB --kafka SERVERS --checkpoint DIR ...``.

The source is a Kafka subscription (``--kafka``) or a landed log (``--landed``); the job
runs until stopped, every ``--trigger`` interval, or once over what is there with
``--available-now``.  Results go to ``--out`` (a table) or the console.
"""

from __future__ import annotations

import argparse

from tidepool.plans.common import FEED_TOPICS, LINES_TOPIC, RELAY_TOPIC, TEXT_TOPICS
from tidepool.session import build_session
from tidepool.sources.lines import read_text_lines, socket_lines
from tidepool.sources.topics import read_kafka, stream_topic_log
from tidepool.streaming import jobs
from tidepool.streaming.sinks import run_to_end

# Default topics each job subscribes to.
TOPICS = {
    "running-word-counts": TEXT_TOPICS,
    "running-top-words": TEXT_TOPICS,
    "word-count-updates": (LINES_TOPIC,),
    "year-counts": FEED_TOPICS,
    "rating-name-join": FEED_TOPICS,
    "batch-word-counts": (LINES_TOPIC,),
    "batch-preview": (LINES_TOPIC,),
    "landing": None,
    "relay": FEED_TOPICS,
    "quarantine": FEED_TOPICS,
    "line-word-counts": None,
}


def parse_args(argv=None) -> argparse.Namespace:
    p = argparse.ArgumentParser(prog="tidepool", description=__doc__.splitlines()[0])
    p.add_argument("job", choices=sorted(TOPICS))
    src = p.add_mutually_exclusive_group(required=True)
    src.add_argument("--kafka", help="bootstrap servers of a Kafka cluster")
    src.add_argument("--landed", help="folder (or file) of a topic log landed as Parquet")
    src.add_argument("--lines", help="folder of text files, one row per line (line-word-counts)")
    src.add_argument("--socket", help="host:port of a text socket (line-word-counts)")
    p.add_argument("--topics", help="comma-separated topics, instead of the job's own")
    p.add_argument("--group", help="consumer group id for a Kafka subscription")
    p.add_argument("--checkpoint", required=True, help="shared folder for the query's progress and state")
    p.add_argument("--out", help="output table (or second table: --quarantine-out for quarantine)")
    p.add_argument("--quarantine-out", help="table for invalid records (quarantine)")
    p.add_argument("--console", action="store_true", help="print results instead of writing a table")
    p.add_argument("--trigger", default=None, help='micro-batch interval, such as "5 seconds"')
    p.add_argument("--available-now", action="store_true", help="process what is there, then stop")
    p.add_argument("--state-partitions", type=int, default=None, help="ways the state is split, fixed at first start")
    p.add_argument("--max-files-per-trigger", type=int, default=None, help="files per micro-batch of a landed log")
    p.add_argument("--starting-offsets", help='where a first Kafka start begins: earliest, latest or JSON such as {"lines":{"0":5}}')
    a = p.parse_args(argv)
    if (a.job == "line-word-counts") != bool(a.lines or a.socket):
        p.error("line-word-counts reads --lines or --socket; every other job reads --kafka or --landed")
    if a.kafka and not (a.topics or TOPICS[a.job]):
        p.error(f"{a.job} from Kafka needs --topics")
    return a


def start(spark, a: argparse.Namespace):
    topics = a.topics.split(",") if a.topics else TOPICS[a.job]
    if a.job == "line-word-counts":
        if a.socket:
            host, port = a.socket.rsplit(":", 1)
            source = socket_lines(spark, host, int(port))
        else:
            source = read_text_lines(spark, a.lines, streaming=True)
    elif a.kafka:
        source = read_kafka(spark, a.kafka, topics or [], group_id=a.group, starting_offsets=a.starting_offsets)
    else:
        source = stream_topic_log(spark, a.landed, topics, max_files_per_trigger=a.max_files_per_trigger)
    run = {"trigger": a.trigger, "available_now": a.available_now, "state_partitions": a.state_partitions}
    ck, out = a.checkpoint, a.out
    if a.job == "running-word-counts":
        return jobs.running_word_counts_job(source, ck, out, topics=topics, console=a.console, **run)
    if a.job == "running-top-words":
        return jobs.running_top_words_job(source, ck, out, topics=topics, **run)
    if a.job == "word-count-updates":
        return jobs.word_count_updates_job(source, ck, out, topic=topics[0], **run)
    if a.job == "year-counts":
        return jobs.year_counts_job(source, ck, out, topics=topics, console=a.console, **run)
    if a.job == "rating-name-join":
        return jobs.rating_name_join_job(source, ck, out, console=a.console, **run)
    if a.job == "batch-word-counts":
        return jobs.batch_word_counts_job(source, ck, out, topic=topics[0], **run)
    if a.job == "batch-preview":
        return jobs.batch_preview_job(source, ck, topic=topics[0], **run)
    if a.job == "landing":
        return jobs.landing_job([source], ck, out, **run)
    if a.job == "relay":
        return jobs.relay_job(source, ck, RELAY_TOPIC, servers=a.kafka, path=out, **run)
    if a.job == "quarantine":
        return jobs.quarantine_job(source, ck, out, a.quarantine_out, **run)
    return jobs.line_word_counts_job(source, ck, out, console=a.console, **run)


def main(argv=None) -> None:
    a = parse_args(argv)
    spark = build_session(app_name=f"tidepool-{a.job}")
    query = start(spark, a)
    run_to_end(query)


if __name__ == "__main__":
    main()
