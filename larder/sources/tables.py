"""Versioned Parquet tables: replace a table whole, and only after a successful write.

A table lives in ``<location>/<name>/``.  Every write goes to a new folder under
``_versions/``; only when the write has finished is the version recorded in the
``_commits`` log (a small Parquet table appended by Spark).  Readers take the last
committed version, so a failed or interrupted load never leaves a half-written or
empty table behind, and a rerun simply commits a new version.  Older versions stay
readable until removed by the owner of the storage.

A version may also be made of several folders, its parts, most of which earlier versions
wrote.  The log then lists them, and a load writes only the parts that it changes.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F


_LOG = "version string, committed_at timestamp, parts array<string>"


def _base(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}"


def new_version_id() -> str:
    """Sortable, unique version id: nanosecond clock plus a random tag."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"


def version_path(location: str, name: str, version: str) -> str:
    return f"{_base(location, name)}/_versions/{version}"


def write_version(df: DataFrame, location: str, name: str, version: str | None = None,
                  partition_by: tuple[str, ...] = ()) -> str:
    """Write ``df`` as an uncommitted version; returns the version id."""
    version = version or new_version_id()
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(version_path(location, name, version))
    return version


def commit_version(spark: SparkSession, location: str, name: str, version: str,
                   parts: Sequence[str] | None = None) -> None:
    """Record ``version`` as the table's current state, made of ``parts`` or of its own folder."""
    log = spark.createDataFrame([(version, dt.datetime.now(), list(parts or [version]))], _LOG)
    log.coalesce(1).write.mode("append").parquet(f"{_base(location, name)}/_commits")


def publish(df: DataFrame, location: str, name: str,
            partition_by: tuple[str, ...] = ()) -> str:
    """Replace table ``name`` with ``df``; returns the path of the new version's files.

    If the write fails the exception propagates and the previous version stays current.
    """
    version = write_version(df, location, name, partition_by=partition_by)
    commit_version(df.sparkSession, location, name, version)
    return version_path(location, name, version)


def _last_commit(spark: SparkSession, location: str, name: str) -> Row | None:
    try:
        log = spark.read.schema(_LOG).parquet(f"{_base(location, name)}/_commits")
    except AnalysisException:
        return None
    return log.agg(F.max(F.struct("version", "parts")).alias("last")).first()["last"]


def current_version(spark: SparkSession, location: str, name: str) -> str | None:
    """Id of the last committed version, or None when the table was never written."""
    last = _last_commit(spark, location, name)
    return last["version"] if last else None


def current_parts(spark: SparkSession, location: str, name: str) -> list[str]:
    """Folders under ``_versions`` that make up the current version; none before the first."""
    last = _last_commit(spark, location, name)
    return (last["parts"] or [last["version"]]) if last else []


def read_parts(spark: SparkSession, location: str, name: str, parts: Sequence[str]) -> DataFrame:
    return spark.read.parquet(*[version_path(location, name, part) for part in parts])


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """The current version of a table; raises if it was never committed."""
    parts = current_parts(spark, location, name)
    if not parts:
        raise FileNotFoundError(f"table {name!r} has no committed version under {location}")
    return read_parts(spark, location, name, parts)


def ensure_database(spark: SparkSession, database: str, database_location: str) -> None:
    """Create catalog namespace ``database`` (stored at ``database_location``) if missing."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{database_location}'")


def register(spark: SparkSession, database: str, name: str, path: str,
             database_location: str | None = None) -> None:
    """Make a published version queryable as ``database.name`` in the session catalog."""
    if database_location:
        ensure_database(spark, database, database_location)
    unregister(spark, database, name)
    spark.sql(f"CREATE TABLE {database}.{name} USING parquet LOCATION '{path}'")


def unregister(spark: SparkSession, database: str, name: str) -> None:
    """Remove the catalog entry ``database.name``, table or view; files are kept."""
    if spark.catalog.tableExists(f"{database}.{name}"):
        kind = spark.catalog.getTable(f"{database}.{name}").tableType
        spark.sql(f"DROP {'VIEW' if kind == 'VIEW' else 'TABLE'} {database}.{name}")


# Jobs submitted at once by ``publish_all``.  Each publish is its own Spark job; running
# several side by side keeps the cluster busy when single tables are small, and the
# scheduler shares executors between them when they are large.
CONCURRENT_PUBLISHES = 8


def publish_all(tables_by_name: Mapping[str, DataFrame], location: str,
                partition_by: Mapping[str, tuple[str, ...]] | None = None,
                workers: int = CONCURRENT_PUBLISHES) -> dict[str, str]:
    """Publish independent tables concurrently; returns name -> path of the new version.

    Every table is committed on its own, so if one write fails the others are still
    published, and the first error is raised after all writes have finished.
    """
    parts = partition_by or {}
    jobs: dict[str, Callable[[], str]] = {
        name: (lambda df=df, name=name: publish(df, location, name, parts.get(name, ())))
        for name, df in tables_by_name.items()
    }
    with ThreadPoolExecutor(max_workers=max(1, min(workers, len(jobs)))) as pool:
        futures = {name: pool.submit(job) for name, job in jobs.items()}
    errors = [f.exception() for f in futures.values() if f.exception() is not None]
    if errors:
        raise errors[0]
    return {name: f.result() for name, f in futures.items()}
