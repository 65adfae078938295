"""Open the raw tables and kitchen records of a source folder as DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.schemas import KITCHEN_SCHEMAS, RAW_SCHEMAS, RAW_TABLES


def raw_path(location: str, name: str) -> str:
    """Where raw table ``name`` is stored under a source folder."""
    return f"{location.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, location: str, name: str) -> DataFrame:
    """One raw table stored as ``<location>/<name>.parquet``, read with its fixed schema."""
    schema = RAW_SCHEMAS.get(name) or KITCHEN_SCHEMAS[name]
    return spark.read.schema(schema).parquet(raw_path(location, name))


def open_sources(
    spark: SparkSession, location: str, names: tuple[str, ...] = RAW_TABLES
) -> dict[str, DataFrame]:
    """Resolve logical raw-table names to lazy DataFrames.

    Nothing is read until a query runs; Catalyst prunes columns and pushes filters
    into each Parquet scan.
    """
    return {name: read_raw(spark, location, name) for name in names}
