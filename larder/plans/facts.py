"""The three fact builders: sales and purchasing transactions, stock-count snapshots.

Each joins lines to their headers (inner) and then fetches surrogate keys from the
dimensions with left joins, so a miss gives a NULL key and a natural key found in
several dimension rows repeats the line.  Measures are copied from the lines, never
recomputed.  The dimensions passed in are expected to be lookup-ready (see
``StarSchema.lookup``): Spark broadcasts the small ones, which leaves the line-to-header join
as the only shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions import date_key, surrogate_key
from larder.operators.relational import attach_headers, lookup_key

SALES_MEASURES = ("quantity_sold", "unit_price", "extended_price", "discount_amount",
                  "net_sales_amount")
PURCHASE_MEASURES = ("quantity_ordered", "unit_price", "extended_price", "discount_amount",
                     "net_purchase_amount")
INVENTORY_MEASURES = ("item_amount", "item_unit_value", "inventory_value")


def _with_date_key(df: DataFrame, dim_date: DataFrame, day: F.Column) -> DataFrame:
    df = df.withColumn("_day_key", date_key(day).cast("int"))
    return lookup_key(df, dim_date, on={"_day_key": "date_key"}, take={"date_key": "date_key"})


def fact_sales(lines: DataFrame, headers: DataFrame, dims: Mapping[str, DataFrame]) -> DataFrame:
    """One row per ticket line matched to its ticket, with six dimension keys."""
    h = headers.select("order_ticket_number", "order_timestamp", "employee_id", "store_id",
                       "order_channel")
    df = attach_headers(
        lines.select("order_ticket_number", "line_number", "menu_item_pos_code", *SALES_MEASURES),
        h, "order_ticket_number",
    )
    ts = F.col("order_timestamp")
    df = _with_date_key(df, dims["dim_date"], ts.cast("date"))
    df = lookup_key(df.withColumn("_hour", F.hour(ts)), dims["dim_time_of_day"],
                    on={"_hour": "hour_of_day"}, take={"time_key": "time_key"})
    df = lookup_key(df, dims["dim_employee"], on={"employee_id": "employee_id"},
                    take={"employee_key": "employee_key"})
    df = lookup_key(df, dims["dim_menu_item"], on={"menu_item_pos_code": "menu_item_pos_code"},
                    take={"menu_item_key": "menu_item_key"})
    df = lookup_key(df, dims["dim_order_channel"], on={"order_channel": "order_channel"},
                    take={"channel_key": "channel_key"})
    df = lookup_key(df, dims["dim_store_location"], on={"store_id": "store_id"},
                    take={"store_key": "store_key"})
    return df.select(
        surrogate_key("order_ticket_number", "line_number").alias("sales_key"),
        "order_ticket_number", "date_key", "time_key", "employee_key", "menu_item_key",
        "channel_key", "store_key", *SALES_MEASURES,
    )


def fact_purchasing(
    lines: DataFrame, headers: DataFrame, dims: Mapping[str, DataFrame]
) -> DataFrame:
    """One row per purchase-order line matched to its order, with six dimension keys."""
    h = headers.select("po_number", "order_date", "vendor_name", "employee_id", "store_id")
    df = attach_headers(
        lines.select("po_number", "line_number", "product_business_key", *PURCHASE_MEASURES),
        h, "po_number",
    )
    df = _with_date_key(df, dims["dim_date"], F.col("order_date"))
    df = lookup_key(df, dims["dim_vendor"], on={"vendor_name": "vendor_name"},
                    take={"vendor_key": "vendor_key"})
    df = lookup_key(df, dims["dim_product"], on={"product_business_key": "product_business_key"},
                    take={"product_key": "product_key",
                          "product_category_key": "product_category_key"})
    df = lookup_key(df, dims["dim_employee"], on={"employee_id": "employee_id"},
                    take={"employee_key": "employee_key"})
    df = lookup_key(df, dims["dim_store_location"], on={"store_id": "store_id"},
                    take={"store_key": "store_key"})
    return df.select(
        surrogate_key("po_number", "line_number").alias("purchasing_key"),
        "po_number", "date_key", "vendor_key", "product_key", "product_category_key",
        "employee_key", "store_key", *PURCHASE_MEASURES,
    )


def stock_counts(
    lines: DataFrame, headers: DataFrame, dims: Mapping[str, DataFrame]
) -> DataFrame:
    """One row per product per stock count, with the counter and extender still by name."""
    h = headers.select("valuation_id", "inventory_date", "store_id", "counted_by", "extended_by")
    df = attach_headers(
        lines.select("valuation_id", "product_business_key", *INVENTORY_MEASURES),
        h, "valuation_id",
    )
    df = _with_date_key(df, dims["dim_date"], F.col("inventory_date"))
    df = lookup_key(df, dims["dim_product"], on={"product_business_key": "product_business_key"},
                    take={"product_key": "product_key",
                          "product_category_key": "product_category_key"})
    df = lookup_key(df, dims["dim_store_location"], on={"store_id": "store_id"},
                    take={"store_key": "store_key"})
    return df.select(
        surrogate_key("valuation_id", "product_business_key").alias("inventory_valuation_key"),
        "valuation_id", "date_key", "product_key", "product_category_key",
        "counted_by", "extended_by", "store_key", *INVENTORY_MEASURES,
    )


def fact_inventory_valuation(counts: DataFrame, employees: DataFrame) -> DataFrame:
    """``stock_counts`` with the keys of the counter and extender, two roles of an employee.

    Counts name people without their ids, so a row comes once for each pair of employees who
    share the two names.  The more staff, the more rows a count has.
    """
    df = lookup_key(counts, employees, on={"counted_by": "employee_name"},
                    take={"counted_by_employee_key": "employee_key"})
    df = lookup_key(df, employees, on={"extended_by": "employee_name"},
                    take={"extended_by_employee_key": "employee_key"})
    return df.select(
        "inventory_valuation_key", "valuation_id", "date_key", "product_key", "product_category_key",
        "counted_by_employee_key", "extended_by_employee_key", "store_key", *INVENTORY_MEASURES,
    )
