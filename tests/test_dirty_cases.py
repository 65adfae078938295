"""One fault at a time in the hand-worked mart, each seen in the result it distorts."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal as D

from pyspark.sql import functions as F

from larder.plans import checks, cleaning, cogs
from larder.plans.mart import FACT_NAMES, StarSchema
from tests.golden import CALENDAR_2025, frames, golden_rows


def _mart(spark, change):
    rows = golden_rows()
    change(rows)
    return StarSchema(spark, frames(spark, rows), CALENDAR_2025)


def _cogs(mart):
    return {(r.year_number, r.month_number): r for r in cogs.monthly_cogs(
        mart.fact("fact_inventory_valuation"), mart.fact("fact_purchasing"),
        mart.dimension("dim_date")).collect()}


def _audit(mart):
    facts = {f: mart.fact(f) for f in FACT_NAMES}
    dims = {d: mart.dimension(d) for d in checks.KEY_DIMENSION.values()}
    return {(r.model_name, r.column_name, r.check_name): r.failures
            for r in checks.audit_facts(facts, dims).collect()}


def test_second_count_in_a_month_adds(spark):
    def change(rows):
        rows["inventory_valuation_headers"].append(
            ("V2b", dt.date(2025, 2, 27), "S1", "North", "Ada", "Bo"))
        rows["inventory_valuation_lines"].append(
            ("V2b", "x", "DRY-002", "Dry", "Sugar", "bag", D("10"), D("10.00"), D("100.00")))
    feb = _cogs(_mart(spark, change))[(2025, 2)]
    assert feb.ending_inventory_value == D("308.00") and feb.monthly_cogs == D("62.00")


def test_renamed_employee_multiplies_rows(spark):
    def change(rows):
        h = rows["sales_order_headers"]
        h[0] = (*h[0][:3], "Ada L", *h[0][4:])
    mart = _mart(spark, change)
    assert mart.dimension("dim_employee").count() == 4
    assert mart.fact("fact_sales").count() == 3
    assert mart.fact("fact_purchasing").count() == 8
    audit = _audit(mart)
    assert audit[("fact_sales", "sales_key", "unique")] == 1
    assert audit[("fact_purchasing", "purchasing_key", "unique")] == 3


def test_null_subcategory_gives_null_category_key(spark):
    def change(rows):
        p = rows["master_product_list"]
        p[1] = (p[1][0], None, *p[1][2:])
    mart = _mart(spark, change)
    assert mart.dimension("dim_product_category").where("product_subcategory IS NULL").count() == 1
    audit = _audit(mart)
    assert audit[("fact_purchasing", "product_category_key", "not_null")] == 2
    assert audit[("fact_inventory_valuation", "product_category_key", "not_null")] == 4
    assert audit[("fact_purchasing", "product_category_key", "relationships")] == 0


def test_unknown_vendor_keeps_row(spark):
    def change(rows):
        h = rows["purchase_order_headers"]
        h[0] = (h[0][0], h[0][1], "Cedar", *h[0][3:])
    mart = _mart(spark, change)
    assert mart.fact("fact_purchasing").count() == 5
    audit = _audit(mart)
    assert audit[("fact_purchasing", "vendor_key", "not_null")] == 1
    assert audit[("fact_purchasing", "vendor_key", "relationships")] == 0


def test_unknown_counter(spark):
    def change(rows):
        h = rows["inventory_valuation_headers"]
        h[0] = (*h[0][:4], "Dee", h[0][5])
    audit = _audit(_mart(spark, change))
    assert audit[("fact_inventory_valuation", "counted_by_employee_key", "not_null")] == 2


def test_order_outside_calendar(spark):
    def change(rows):
        h = rows["purchase_order_headers"]
        h[3] = (h[3][0], dt.date(2026, 1, 1), *h[3][2:])
    mart = _mart(spark, change)
    may = _cogs(mart)[(2025, 5)]
    assert may.total_purchases_value is None and may.monthly_cogs is None
    assert _audit(mart)[("fact_purchasing", "date_key", "not_null")] == 1


def test_orphan_line_dropped(spark):
    def change(rows):
        rows["purchase_order_lines"].append(
            ("PO-9", 1, "DRY-001", "x", "Dry", "Flour", "bag", D("1"), D("20.00"), D("20.00"),
             D("0.00"), D("20.00")))
    mart = _mart(spark, change)
    assert mart.fact("fact_purchasing").count() == 5
    assert all(f == 0 for f in _audit(mart).values())
    orphans = checks.lines_without_header(mart.raw).collect()
    assert [(r.table_name, r.document_number, r.orphan_lines) for r in orphans] == [
        ("purchase_order_lines", "PO-9", 1)]


def test_greatest_role_wins(spark):
    def change(rows):
        h = rows["purchase_order_headers"]
        h[2] = (*h[2][:5], "Buyer", *h[2][6:])
    mart = _mart(spark, change)
    role = mart.dimension("dim_employee").where("employee_id = 'E1'").first().employee_role
    assert role == "Chef"


def test_relationship_fails_without_parent(spark):
    mart = _mart(spark, lambda rows: None)
    facts = {f: mart.fact(f) for f in FACT_NAMES}
    dims = {d: mart.dimension(d) for d in checks.KEY_DIMENSION.values()}
    dims["dim_vendor"] = dims["dim_vendor"].where("vendor_name <> 'Acme'")
    audit = {(r.model_name, r.column_name, r.check_name): r.failures
             for r in checks.audit_facts(facts, dims).collect()}
    assert audit[("fact_purchasing", "vendor_key", "relationships")] == 2


def test_copies_of_one_row_are_made_in_several_tasks(spark):
    verdicts = spark.createDataFrame([("A", None, 250_001), ("B", None, 3), ("C", None, 1), ("D", "no_header", 1)],
                                     "line string, reason string, _k bigint")
    clean, bad = cleaning.split_verdicts(verdicts)
    assert sorted(row.line for row in clean.collect()) == ["A", "B", "C"]
    made = bad.withColumn("task", F.spark_partition_id()).groupBy("line", "reason", "task").count().collect()
    totals: Counter[tuple[str, str]] = Counter()
    for row in made:
        totals[row.line, row.reason] += row["count"]
    assert totals == {("A", "duplicate_row"): 250_000, ("B", "duplicate_row"): 2, ("D", "no_header"): 1}
    assert max(row["count"] for row in made) <= 100_000
