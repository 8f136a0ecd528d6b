"""Fixed schemas of the stream records.

Nothing is inferred: the envelope comes from the topic connector and payload schemas are
applied on read.  All fields are nullable.
"""

from pyspark.sql import types as T

# The record envelope of a topic log, as a Kafka consumer (or a landed log) delivers it.
ENVELOPE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

ENVELOPE_COLUMNS = [f.name for f in ENVELOPE.fields]

# The identity of a record: copies of one record share these three columns.
RECORD_KEY = ["topic", "partition", "offset"]

# One line of text.
LINE = T.StructType([T.StructField("value", T.StringType())])

# Payload of a rating record.
RATING = T.StructType(
    [
        T.StructField("id", T.IntegerType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("duration", T.IntegerType()),
    ]
)

# Payload of a name record.
NAME = T.StructType(
    [
        T.StructField("id", T.IntegerType()),
        T.StructField("name", T.StringType()),
    ]
)

# A rating joined to a name.
JOINED = T.StructType(
    [
        T.StructField("id", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("rating", T.DoubleType()),
    ]
)

# The commit log of consumer groups.
GROUP_COMMITS = T.StructType(
    [
        T.StructField("commit_seq", T.LongType()),
        T.StructField("group_id", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("committed_offset", T.LongType()),
        T.StructField("commit_ts", T.TimestampType()),
        T.StructField("metadata", T.StringType()),
    ]
)
