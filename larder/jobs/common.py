"""Shared setup for jobs: the calendar and a star schema over a source folder."""

from __future__ import annotations

from pyspark.sql import SparkSession

from larder.plans.mart import StarSchema
from larder.sources.raw import open_sources

# Business days covered by the operational data: 2023-01-01 through 2025-12-31.
# The date dimension is [start, end), so end is the day after the last business day.
CALENDAR_START = "2023-01-01"
CALENDAR_END = "2026-01-01"


def star_schema(spark: SparkSession, source_dir: str) -> StarSchema:
    return StarSchema(spark, open_sources(spark, source_dir), (CALENDAR_START, CALENDAR_END))
