"""Extract jobs: write raw tables back out as CSV extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.session import fresh_location
from larder.sources.extracts import read_extract, write_extracts as write_all
from larder.sources.raw import open_sources

SALES_TABLES = ("sales_order_headers", "sales_order_lines")


def write_extracts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the ticket and ticket-line tables as CSV extracts in the load dialect.

    Returns the line extract read back with the load rules, which reproduces the
    source table row for row.
    """
    folder = fresh_location(spark, "extracts")
    write_all(open_sources(spark, source_dir, SALES_TABLES), folder)
    return read_extract(spark, f"{folder}/sales_order_lines", "sales_order_lines")
