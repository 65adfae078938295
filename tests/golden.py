"""A tiny hand-worked mart: one store, two products, five orders, four counts, one
menu item and two tickets.  The rows are invented for the tests; the expected values
in the tests are worked out by hand from the model definitions."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from larder.schemas import RAW_SCHEMAS

D = Decimal
CALENDAR_2025 = ("2025-01-01", "2026-01-01")


def _day(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def golden_rows() -> dict[str, list[tuple]]:
    products = [
        ("Dry", "Flour", "DRY-001", "Flour 25kg", "bag", D("20.00"), "Acme", "Birch", "App", "d"),
        ("Dry", "Sugar", "DRY-002", "Sugar 10kg", "bag", D("10.00"), "Birch", None, "App", "d"),
    ]
    po_headers = [
        ("PO-1", _day("2025-01-10"), "Acme", "E1", "Ada", "Chef", "S1", "North", "App"),
        ("PO-2", _day("2025-02-05"), "Birch", "E2", "Bo", "Manager", "S1", "North", "App"),
        ("PO-3", _day("2025-04-07"), "Acme", "E1", "Ada", "Chef", "S1", "North", "App"),
        ("PO-4", _day("2025-05-06"), "Birch", "E1", "Ada", "Chef", "S1", "North", "App"),
    ]

    def po_line(po, n, key, qty, price, ext, disc, net):
        cat = "Flour" if key == "DRY-001" else "Sugar"
        return (po, n, key, "x", "Dry", cat, "bag", D(qty), D(price), D(ext), D(disc), D(net))

    po_lines = [
        po_line("PO-1", 1, "DRY-001", "10", "20.00", "200.00", "0.00", "200.00"),
        po_line("PO-2", 1, "DRY-001", "5", "21.00", "105.00", "5.00", "100.00"),
        po_line("PO-2", 2, "DRY-002", "2", "10.00", "20.00", "0.00", "20.00"),
        po_line("PO-3", 1, "DRY-001", "3", "20.00", "60.00", "0.00", "60.00"),
        po_line("PO-4", 1, "DRY-002", "4", "10.00", "40.00", "0.00", "40.00"),
    ]
    inv_headers = [(v, _day(d), "S1", "North", "Ada", "Bo") for v, d in (
        ("V1", "2025-01-31"), ("V2", "2025-02-28"), ("V3", "2025-03-31"), ("V5", "2025-05-31"))]

    def inv_line(v, key, amount, unit, value):
        cat = "Flour" if key == "DRY-001" else "Sugar"
        return (v, "x", key, "Dry", cat, "bag", D(amount), D(unit), D(value))

    inv_lines = [
        inv_line("V1", "DRY-001", "10", "20.00", "200.00"),
        inv_line("V1", "DRY-002", "5", "10.00", "50.00"),
        inv_line("V2", "DRY-001", "8", "21.00", "168.00"),
        inv_line("V2", "DRY-002", "4", "10.00", "40.00"),
        inv_line("V3", "DRY-001", "5", "21.00", "105.00"),
        inv_line("V3", "DRY-002", "2", "10.00", "20.00"),
        inv_line("V5", "DRY-001", "5", "20.00", "100.00"),
        inv_line("V5", "DRY-002", "2", "10.00", "20.00"),
    ]
    menu = [
        (_day(f"2025-{m:02d}-01"), "APP-001", "1001", "Garden Salad", "Food", "Starter",
         D(price), "Greens", m != 5, True, True, True)
        for m, price in ((1, "9.00"), (2, "9.00"), (3, "10.00"), (4, "9.00"), (5, "9.00"))
    ]
    sales_headers = [
        ("T-1", dt.datetime(2025, 2, 28, 12, 15), "E1", "Ada", "S1", "North", "Dine In"),
        ("T-2", dt.datetime(2025, 3, 1, 23, 5), "E3", "Cy", "S1", "North", "Takeout"),
    ]
    sales_lines = [
        ("T-1", 1, "1001", "Garden Salad", "Food", "Starter", D("2"), D("9.00"), D("18.00"),
         D("0.00"), D("18.00")),
        ("T-2", 1, "1001", "Garden Salad", "Food", "Starter", D("1"), D("10.00"), D("10.00"),
         D("1.00"), D("9.00")),
    ]
    return {
        "master_product_list": products,
        "menu_item_snapshots": menu,
        "purchase_order_headers": po_headers,
        "purchase_order_lines": po_lines,
        "inventory_valuation_headers": inv_headers,
        "inventory_valuation_lines": inv_lines,
        "sales_order_headers": sales_headers,
        "sales_order_lines": sales_lines,
    }


def frames(spark: SparkSession, rows: dict[str, list[tuple]]) -> dict[str, DataFrame]:
    return {name: spark.createDataFrame(r, RAW_SCHEMAS[name]) for name, r in rows.items()}
