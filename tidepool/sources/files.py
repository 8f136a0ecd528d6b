"""Locating landed files for readers."""

from __future__ import annotations

import json

from pyspark.sql import SparkSession


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def folders(spark: SparkSession, path: str, files: bool = False) -> list[str]:
    """Names of the folders at ``path``, with ``files`` of the files too; none if it does not exist."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p) if files or st.isDirectory()]


def size_of(spark: SparkSession, path: str) -> int:
    """Bytes of the files at ``path``."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(p).getLength()


def stream_location(spark: SparkSession, path: str) -> str:
    """The path to give a file stream: a folder as it is, a single file as a glob.

    A file stream takes a plain path as the folder to watch; a single file is named
    through a glob of one alternative instead.
    """
    if _is_file(spark, path):
        parent, name = path.rstrip("/").rsplit("/", 1)
        return f"{parent}/{{{name}}}"
    return path


def pinned_json(spark: SparkSession, path: str, compute):
    """A small JSON value stored at ``path`` the first time and read back ever after.

    Start positions computed when a stream first starts (such as "the end of the log" for
    a partition) must not move when it restarts, or records landed in between would be
    skipped; keep them beside the checkpoint with this.  ``compute`` is called only when
    nothing is stored yet.
    """
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p):
        stream = fs.open(p)
        try:
            reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
            text = "\n".join(iter(reader.readLine, None))
        finally:
            stream.close()
        return json.loads(text)
    value = compute()
    out = fs.create(p, False)
    try:
        out.write(bytearray(json.dumps(value, sort_keys=True).encode("utf-8")))
    finally:
        out.close()
    return value
