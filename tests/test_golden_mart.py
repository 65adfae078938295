"""The hand-worked mart, from raw rows to monthly COGS."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from larder.operators.asof import (
    as_of_join, last_buckets, month_buckets, state_intervals,
)
from larder.operators.spines import period_dates
from larder.plans import checks, cogs, inventory, menu, purchasing, sales
from larder.plans.mart import DIMENSION_NAMES, FACT_NAMES, StarSchema
from larder.plans.staging import stg_menu_item_snapshots
from tests.golden import CALENDAR_2025, frames, golden_rows


@pytest.fixture(scope="module")
def mart(spark):
    return StarSchema(spark, frames(spark, golden_rows()), CALENDAR_2025)


def test_monthly_cogs_golden(mart):
    rows = cogs.monthly_cogs(mart.fact("fact_inventory_valuation"), mart.fact("fact_purchasing"),
                             mart.dimension("dim_date")).collect()
    got = [tuple(r) for r in rows]
    assert got == [
        (2025, 1, "Jan", None, D("200.00"), D("250.00"), None),
        (2025, 2, "Feb", D("250.00"), D("120.00"), D("208.00"), D("162.00")),
        (2025, 3, "Mar", D("208.00"), None, D("125.00"), None),
        (2025, 5, "May", D("125.00"), D("40.00"), D("120.00"), D("45.00")),
    ]


def test_dimension_and_fact_sizes(mart):
    sizes = {n: mart.model(n).count() for n in (*DIMENSION_NAMES, *FACT_NAMES)}
    assert sizes == {
        "dim_date": 365, "dim_time_of_day": 24, "dim_product_category": 2, "dim_product": 2,
        "dim_vendor": 2, "dim_employee": 3, "dim_store_location": 1, "dim_order_channel": 2,
        "dim_menu_item": 1, "fact_sales": 2, "fact_purchasing": 5,
        "fact_inventory_valuation": 8,
    }


def test_dimension_details(mart):
    emp = {r.employee_id: r.employee_role for r in mart.dimension("dim_employee").collect()}
    assert emp == {"E1": "Chef", "E2": "Manager", "E3": None}
    item = mart.dimension("dim_menu_item").collect()[0]
    assert item.price == D("9.00") and item.is_active is False
    hours = {r.hour_of_day: (r.meal_period, r.is_peak_hours)
             for r in mart.dimension("dim_time_of_day").collect()}
    assert hours[12] == ("Lunch", True) and hours[23] == ("Closed", False)
    assert hours[14] == ("Afternoon", False) and hours[21] == ("Late Night", False)
    jan5 = mart.dimension("dim_date").where("date_key = 20250105").collect()[0]
    assert (jan5.day_of_week_name, jan5.day_of_week_number, jan5.is_weekend) == ("Sun", 0, True)
    assert (jan5.month_name, jan5.quarter_number, jan5.year_number) == ("Jan", 1, 2025)


def test_surrogate_keys(mart):
    key = mart.fact("fact_purchasing").where("po_number = 'PO-1'").collect()[0].purchasing_key
    assert key == "1ab299abacb93d7e5659dd21e87c4baf"
    spark = mart.spark
    from larder.functions import surrogate_key
    null_key = spark.range(1).select(surrogate_key(F.lit(None).cast("string"))).first()[0]
    assert null_key == "f14cc5cdce0420f4a5a6b6d9d7b85f39"


def test_sales_hours(mart):
    sales = mart.fact("fact_sales").join(mart.dimension("dim_time_of_day"), "time_key")
    got = {r.order_ticket_number: (r.meal_period, r.is_peak_hours) for r in sales.collect()}
    assert got == {"T-1": ("Lunch", True), "T-2": ("Closed", False)}


def test_all_checks_pass(mart):
    facts = {f: mart.fact(f) for f in FACT_NAMES}
    dims = {d: mart.dimension(d) for d in checks.KEY_DIMENSION.values()}
    audit = checks.audit_facts(facts, dims).collect()
    sources = checks.audit_sources(mart.raw).collect()
    assert len(audit) == 43 and len(sources) == 12
    assert all(r.passed for r in audit + sources)


def test_as_of_boundaries(mart):
    spark = mart.spark
    snaps = stg_menu_item_snapshots(mart.raw["menu_item_snapshots"])
    iv = state_intervals(snaps, "menu_item_business_key", "extract_date", ["price", "is_active"])
    days = [dt.date(2024, 12, 31), dt.date(2025, 2, 28), dt.date(2025, 3, 1), dt.date(2025, 6, 1)]
    events = spark.createDataFrame([("APP-001", d) for d in days],
                                   "menu_item_business_key string, at date")
    events = events.join(last_buckets(iv, "menu_item_business_key"), "menu_item_business_key")
    got = {r.at: (r.price, r.is_active) for r in as_of_join(
        events, month_buckets(iv), "menu_item_business_key", "at", ["price", "is_active"]
    ).collect()}
    assert got == {days[0]: (None, None), days[1]: (D("9.00"), True),
                   days[2]: (D("10.00"), True), days[3]: (D("9.00"), False)}


def test_active_days_and_history(mart):
    snaps = stg_menu_item_snapshots(mart.raw["menu_item_snapshots"])
    active = menu.active_menu_items_by_day(snaps, "2025-01-01", "2025-12-31")
    assert active.count() == 120
    bounds = active.agg(F.min("business_date"), F.max("business_date")).first()
    assert tuple(bounds) == (dt.date(2025, 1, 1), dt.date(2025, 4, 30))
    versions = menu.menu_item_history(snaps).orderBy("effective_date").collect()
    assert [v.effective_date.month for v in versions] == [1, 3, 4, 5]
    assert [v.is_current for v in versions] == [False, False, False, True]
    assert versions[0].expiration_date == dt.date(2025, 3, 1)


def test_sales_at_menu_price(spark):
    rows = golden_rows()
    # A line charged 12.00 at a menu price of 10.00, with a tenth taken off.
    rows["sales_order_lines"].append(("T-2", 2, "1001", "Garden Salad", "Food", "Starter", D("2"),
                                      D("12.00"), D("24.00"), D("2.40"), D("21.60")))
    # Without a discount amount or a price the rate is unknown.
    rows["sales_order_lines"] += [
        ("T-2", 3, "1001", "Garden Salad", "Food", "Starter", D("2"), D("12.00"), D("24.00"), None, None),
        ("T-2", 4, "1001", "Garden Salad", "Food", "Starter", D("1"), D("0.00"), D("0.00"), D("1.00"), D("0.00")),
        ("T-2", 5, "1001", "Garden Salad", "Food", "Starter", D("99999999"), D("1.00"), D("1.00"), D("0.00"),
         D("1.00"))]
    raw = frames(spark, rows)
    got = menu.sales_at_menu_price(raw["sales_order_lines"], raw["sales_order_headers"],
                                   stg_menu_item_snapshots(raw["menu_item_snapshots"]))
    assert sorted((r.order_ticket_number, r.line_number, r.extended_price, r.discount_amount,
                   r.net_amount, r.net_difference) for r in got.collect()) == [
        ("T-1", 1, D("18.00"), D("0.00"), D("18.00"), D("0.00")),
        ("T-2", 1, D("10.00"), D("1.00"), D("9.00"), D("0.00")),
        ("T-2", 2, D("20.00"), D("2.00"), D("18.00"), D("3.60")),
        ("T-2", 3, D("20.00"), None, None, None),
        ("T-2", 4, D("10.00"), None, None, None),
        ("T-2", 5, D("999999990.00"), D("0.00"), D("999999990.00"), D("-999999989.00"))]


def test_discount_outliers(spark):
    """Made-up tickets of one store-month: nineteen without a discount and one with half off."""
    day = dt.datetime(2025, 1, 2, 12)
    headers = [(f"T{k}", day, None if k == 30 else "S1") for k in range(20)] * 2
    headers += [("T30", day, None), ("T31", None, "S1")]
    lines = [(f"T{k}", D("10.00"), D("5.00") if k == 19 else None) for k in range(20)]
    lines += [("T19", D("-10.00"), D("-5.00")), ("T30", D("1.00"), D("1.00")), ("T31", D("1.00"), D("1.00"))]
    (got,) = sales.discount_outlier_tickets(
        spark.createDataFrame(lines, "order_ticket_number string, extended_price decimal(10,2), "
                                     "discount_amount decimal(10,2)"),
        spark.createDataFrame(headers, "order_ticket_number string, order_timestamp timestamp_ntz, "
                                       "store_id string")).collect()
    assert tuple(got)[:7] == ("T19", "S1", 2025, 1, D("10.00"), D("5.00"), 0.5)
    assert (round(got.mean_share, 9), round(got.sd_share, 9)) == (0.025, round((0.025 * 0.475) ** 0.5, 9))


def test_price_index_starts_at_the_first_priced_month(spark):
    """Made-up orders of one product, given away in the first month."""
    headers = [(f"P{k}", dt.date(2025, k, 3)) for k in range(1, 6)] + [("P9", None)]
    lines = [("P1", "A", D("2"), D("0.00")), ("P2", "A", D("2"), D("6.00")), ("P2", "A", D("4"), D("12.00")),
             ("P3", "A", D("1"), D("4.50")), ("P4", "A", D("0"), D("4.50")), ("P9", "A", D("1"), D("1.00")),
             ("P5", None, D("1"), D("1.00")), ("P5", "A", None, D("1.00")), ("P0", "A", D("1"), D("1.00"))]
    got = purchasing.vendor_price_trend(
        spark.createDataFrame(lines, "po_number string, product_primary_key string, "
                                     "quantity_ordered decimal(10,2), extended_price decimal(10,2)"),
        spark.createDataFrame(headers, "po_number string, order_date date")).collect()
    assert sorted(tuple(row)[2:] for row in got) == [
        (1, 0.0, None), (2, 3.0, 100.0), (3, 4.5, 150.0), (4, None, None)]


def test_stock_at_list_price(spark):
    rows = golden_rows()
    rows["inventory_valuation_lines"].append(
        ("V5", "x", "DRY-009", "Dry", "Salt", "bag", D("1"), D("3.00"), D("3.00")))
    raw = frames(spark, rows)
    got = inventory.stock_at_list_price(raw["inventory_valuation_lines"],
                                        raw["inventory_valuation_headers"],
                                        raw["master_product_list"].withColumn(
                                            "wholesale_price", F.col("wholesale_price") + 1))
    assert sorted(tuple(r)[2:] for r in got.collect()) == [
        ("DRY-001", D("5.00"), D("21.00"), D("105.00"), D("100.00")),
        ("DRY-002", D("2.00"), D("11.00"), D("22.00"), D("20.00")),
        ("DRY-009", D("1.00"), None, None, D("3.00"))]


def test_weeks_without_purchase(spark):
    headers = spark.createDataFrame(
        [("S1", dt.date(2025, 1, 7)), ("S1", dt.date(2025, 1, 29)), ("S1", dt.date(2025, 1, 13)),
         ("S2", dt.date(2025, 1, 7)), ("S2", None), (None, dt.date(2025, 3, 1))],
        "store_id string, order_date date")
    assert [tuple(r) for r in purchasing.weeks_without_purchase(headers).collect()] == [
        ("S1", dt.date(2025, 1, 20))]


def test_period_dates(spark):
    start, end = F.lit(dt.date(2025, 1, 15)), F.lit(dt.date(2025, 3, 1))
    starts, ends = spark.range(1).select(period_dates(start, end, "month_start"),
                                         period_dates(start, end, "month_end")).first()
    assert starts == [dt.date(2025, 2, 1), dt.date(2025, 3, 1)]
    assert ends == [dt.date(2025, 1, 31), dt.date(2025, 2, 28)]
