"""tidepool: message-stream analytics on Spark DataFrames, SQL and Structured Streaming.

The library reads topic logs (Kafka, or topics landed as Parquet), socket or file lines and
consumer-group commit logs; decodes and types payloads; counts words and records per batch
and over time; joins streams; and writes results to tables, topics or the console with
checkpointed recovery.  Every transform is a plain ``DataFrame -> DataFrame`` function that
works on both static and streaming DataFrames.
"""

__all__ = ["schemas", "session"]
