"""Lines of text, one row per line in a single ``value STRING`` column."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidepool.schemas import LINE
from tidepool.sources.files import stream_location


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines read from a TCP socket (Spark's socket source: one receiver, for testing)."""
    return spark.readStream.format("socket").option("host", host).option("port", str(port)).load()


def read_text_lines(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """Lines of the text files in a folder, read in parallel; new files stream in."""
    if streaming:
        return spark.readStream.schema(LINE).text(path)
    return spark.read.schema(LINE).text(path)


def read_line_table(
    spark: SparkSession, path: str, streaming: bool = False, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Lines already landed as a Parquet table with a ``value`` column; new files stream in."""
    if streaming:
        reader = spark.readStream.schema(LINE)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        return reader.parquet(stream_location(spark, path)).select("value")
    return spark.read.parquet(path).select("value")
