"""Reading the corpus tables and writing intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.session import fresh_location


def read_corpus(spark: SparkSession, location: str, name: str) -> DataFrame:
    """The table stored as ``<location>/<name>.parquet``."""
    return spark.read.parquet(f"{location.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` stored as Parquet in a new folder under the shared checkpoint folder.

    The result is computed once, and a lost executor rereads the files instead of
    repeating the work that made them.
    """
    path = fresh_location(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
