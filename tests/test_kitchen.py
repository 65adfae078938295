"""Stock flows over the test tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from larder.plans import kitchen
from larder.schemas import KITCHEN_SCHEMAS, RAW_TABLES
from larder.sources.raw import open_sources


def test_sales_are_split_by_recipe_in_tasks_of_bounded_size(spark, sf_small, monkeypatch):
    tables = open_sources(spark, sf_small, (*RAW_TABLES, *KITCHEN_SCHEMAS))
    lines = tables["sales_order_lines"].count()
    monkeypatch.setattr(kitchen, "LINES_PER_TASK", lines // 20)
    plan = kitchen.stock_flows(tables)._jdf.queryExecution().optimizedPlan().toString()
    assert "RepartitionByExpression [store_id" in plan and f"], {8 + lines // (lines // 20)}" in plan


def test_flows_are_dated_by_the_next_count(spark, sf_small):
    tables = open_sources(spark, sf_small, (*RAW_TABLES, *KITCHEN_SCHEMAS))
    daily = kitchen.stock_flows(tables)
    # Made-up counts: one at the end of each month, none in December.
    counted = daily.select("store_id", "day").distinct().where("month(day) < 12").withColumn(
        "count_date", F.last_day("day"))
    want = daily.where("month(day) < 12").withColumn("day", F.last_day("day"))
    key = ["store_id", "product_primary_key", "day", "flow"]
    got, want = (rows.groupBy(*key).agg(F.sum("quantity").alias("quantity"))
                 for rows in (kitchen.stock_flows(tables, counted), want))
    assert got.count() > 0 and got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
