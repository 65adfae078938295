"""Compare a Spark result with DuckDB SQL over the same Parquet tables, as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb
from pyspark.sql import DataFrame

from larder.schemas import KITCHEN_SCHEMAS, RAW_TABLES


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v != 0 else decimal.Decimal(0)
    if isinstance(v, int):
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (dt.datetime, dt.date, str)):
        return v
    return v


def duckdb_rows(sql: str, source_dir: str) -> list[tuple]:
    con = duckdb.connect()
    for t in (*RAW_TABLES, *KITCHEN_SCHEMAS):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()


def spark_rows(df: DataFrame) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def multiset(rows: list[tuple]) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def diff(df: DataFrame, sql: str, source_dir: str) -> tuple[Counter, Counter]:
    """(rows only in Spark, rows only in DuckDB); both empty when the results agree."""
    got = multiset(spark_rows(df))
    want = multiset(duckdb_rows(sql, source_dir))
    return got - want, want - got
