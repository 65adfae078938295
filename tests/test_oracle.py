"""Every report and model that plain SQL can state is compared, row for row, with an
independent DuckDB query over the same Parquet tables: on the sf0.01 tables and on the
small tables with NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from larder.jobs import checks, cogs, extracts, kitchen, mart, menu, purchasing, sales
from larder.plans.reference_sql import REFERENCE_SQL

from tests.oracle import diff

JOB_MODULES = (cogs, mart, sales, purchasing, menu, checks, extracts, kitchen)


def _job(name: str):
    for module in JOB_MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    return None


# The calendar dimensions are models of the mart but read no table; they are checked
# through the facts and the golden tests.
STATED = sorted(n for n in REFERENCE_SQL if _job(n) is not None)


@pytest.mark.parametrize("name", STATED)
@pytest.mark.parametrize("tables", ["sf_medium", "sf_odd"])
def test_matches_sql(spark, request, name, tables):
    source_dir = request.getfixturevalue(tables)
    only_spark, only_sql = diff(_job(name)(spark, source_dir), REFERENCE_SQL[name], source_dir)
    assert not only_spark and not only_sql, (
        f"{name}: {sum(only_spark.values())} rows only in Spark, e.g. {list(only_spark)[:3]}; "
        f"{sum(only_sql.values())} rows only in SQL, e.g. {list(only_sql)[:3]}")


def test_every_stated_query_has_a_job():
    assert {"dim_date", "dim_time_of_day"} >= set(REFERENCE_SQL) - set(STATED)
