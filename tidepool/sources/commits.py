"""The commit log of consumer groups."""

from pyspark.sql import DataFrame, SparkSession

from tidepool.schemas import GROUP_COMMITS


def read_group_commits(spark: SparkSession, path: str) -> DataFrame:
    """One row per commit: ``commit_seq`` orders commits, later ones replace earlier ones."""
    return spark.read.schema(GROUP_COMMITS).parquet(path)
