"""Session settings the jobs are tuned for, and the shared folder for durable state."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on.  Shuffles start wide: adaptive execution merges small partitions
# towards the advisory size and splits skewed ones, but never makes more than there are.
# Streaming state lives in RocksDB on local disk, checkpointed as changelogs, so state far
# larger than memory (every record key, a whole vocabulary, join buffers) stays cheap.
DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "2000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}

# What one batch of rows on its way to or from Python may hold.  By rows alone, as Spark counts
# unless told, a batch of long texts takes gigabytes.
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
DEFAULTS[BATCH_BYTES] = str(8 << 20)


def bound_batches(spark: SparkSession) -> None:
    """Bounds the batches sent to Python in a session that was not built here."""
    spark.conf.set(BATCH_BYTES, DEFAULTS[BATCH_BYTES])


def build_session(master: str | None = None, app_name: str = "tidepool", conf: dict | None = None) -> SparkSession:
    """A session with the defaults above; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULTS, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def state_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output: ``spark.checkpoint.dir``.

    On a cluster this must be a folder every executor and the driver can reach (HDFS, an
    object store); it is the cluster's setting and is read, never invented.  Only a session
    on a local master that has none gets a new local folder, set as its checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if spark.sparkContext.master.split("[")[0] != "local":
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for checkpoints and job output")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tidepool-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder under the state root for one run of a job: its checkpoint and output."""
    return f"{state_root(spark)}/{name}/{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str, by: Sequence[str] = ()) -> DataFrame:
    """``df`` written once to the shared state folder, in folders for each value of ``by``, and read back.

    Cuts the lineage: later steps read the files instead of repeating the work, and a lost
    executor costs only its own tasks.
    """
    path = run_folder(df.sparkSession, name)
    df.write.partitionBy(*by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
