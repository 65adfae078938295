"""Staging models: row-for-row renames and casts of the raw tables.

No staging model trims, filters or deduplicates; every raw row, repeated rows and
orphans included, passes through with its values unchanged.

Each model is declared once as a column list: (output name, raw column, money flag).
The same list gives the DataFrame model and the SQL text of a catalog view, so the
mart can publish staging models as views over the raw files instead of copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions import money
from larder.schemas import MONEY, RAW_SCHEMAS


def _same(*cols: str) -> list[tuple[str, str, bool]]:
    return [(c, c, False) for c in cols]


def _money(*cols: str) -> list[tuple[str, str, bool]]:
    return [(c, c, True) for c in cols]


def _renamed(out: str, raw: str) -> list[tuple[str, str, bool]]:
    return [(out, raw, False)]


# model -> (raw table, [(output column, raw column, cast to money)]), in output order.
STAGING_COLUMNS: dict[str, tuple[str, list[tuple[str, str, bool]]]] = {
    "stg_master_product_list": ("master_product_list", [
        *_renamed("product_business_key", "primary_key"),
        *_renamed("product_category", "category"),
        *_renamed("product_subcategory", "subcategory"),
        *_renamed("product_name", "item_name"),
        *_same("unit_of_measure"),
        *_money("wholesale_price"),
        *_same("primary_vendor", "secondary_vendor"),
        *_renamed("order_method", "buy_method"),
        *_same("description"),
    ]),
    "stg_menu_item_snapshots": ("menu_item_snapshots", [
        *_renamed("menu_item_business_key", "business_key"),
        *_renamed("menu_item_pos_code", "pos_code"),
        *_same("extract_date", "menu_item_name"),
        *_renamed("menu_item_category", "category"),
        *_renamed("menu_item_subcategory", "subcategory"),
        *_money("price"),
        *_same("description", "is_active", "is_vegetarian", "is_vegan", "is_gluten_free"),
    ]),
    "stg_purchase_order_headers": ("purchase_order_headers", [
        *_same("po_number", "order_date"),
        *_renamed("vendor_name", "vendor"),
        *_same("employee_id", "employee_name", "employee_role", "store_id", "store_name"),
        *_renamed("order_method", "buy_method"),
    ]),
    "stg_purchase_order_lines": ("purchase_order_lines", [
        *_same("po_number", "line_number"),
        *_renamed("product_business_key", "product_primary_key"),
        *_renamed("product_name", "item_name"),
        *_renamed("product_category", "category"),
        *_renamed("product_subcategory", "subcategory"),
        *_same("unit_of_measure"),
        *_money("quantity_ordered", "unit_price", "extended_price", "discount_amount",
                "net_purchase_amount"),
    ]),
    "stg_inventory_valuation_headers": ("inventory_valuation_headers", [
        *_same("valuation_id", "inventory_date", "store_id", "store_name", "counted_by",
               "extended_by"),
    ]),
    "stg_inventory_valuation_lines": ("inventory_valuation_lines", [
        *_same("valuation_id"),
        *_renamed("product_business_key", "item_primary_key"),
        *_renamed("product_name", "item"),
        *_renamed("product_category", "category"),
        *_renamed("product_subcategory", "subcategory"),
        *_renamed("unit_of_measure", "unit"),
        *_money("item_amount", "item_unit_value", "inventory_value"),
    ]),
    "stg_sales_order_headers": ("sales_order_headers", [
        *_same("order_ticket_number", "order_timestamp", "employee_id", "employee_name",
               "store_id", "store_name", "order_channel"),
    ]),
    "stg_sales_order_lines": ("sales_order_lines", [
        *_same("order_ticket_number", "line_number", "menu_item_pos_code", "menu_item_name"),
        *_renamed("menu_item_category", "category"),
        *_renamed("menu_item_subcategory", "subcategory"),
        *_money("quantity_sold", "unit_price", "extended_price", "discount_amount",
                "net_sales_amount"),
    ]),
}


def stage(name: str, raw: DataFrame) -> DataFrame:
    """Staging model ``name`` over its raw table."""
    return raw.select(*[(money(src) if is_money else F.col(src)).alias(out)
                        for out, src, is_money in STAGING_COLUMNS[name][1]])


def staging_view_sql(name: str, source: str) -> str:
    """SELECT text of staging model ``name`` over ``source`` (a table name or a
    ``parquet.`path``` reference), for a catalog view.  Every column is cast to its raw
    type first, so the view reads the files with the same fixed schema as the jobs."""
    raw_types = {f.name: f.dataType.simpleString() for f in RAW_SCHEMAS[STAGING_COLUMNS[name][0]]}

    def column(out: str, src: str, is_money: bool) -> str:
        typed = f"CAST(`{src}` AS {raw_types[src]})"
        return f"CAST({typed} AS {MONEY.simpleString()}) AS `{out}`" if is_money \
            else f"{typed} AS `{out}`"

    return f"SELECT {', '.join(column(*c) for c in STAGING_COLUMNS[name][1])} FROM {source}"


def _model(name: str):
    def build(raw: DataFrame) -> DataFrame:
        return stage(name, raw)

    build.__name__ = name
    build.__doc__ = f"The {name} staging model over its raw table."
    return build


stg_master_product_list = _model("stg_master_product_list")
stg_menu_item_snapshots = _model("stg_menu_item_snapshots")
stg_purchase_order_headers = _model("stg_purchase_order_headers")
stg_purchase_order_lines = _model("stg_purchase_order_lines")
stg_inventory_valuation_headers = _model("stg_inventory_valuation_headers")
stg_inventory_valuation_lines = _model("stg_inventory_valuation_lines")
stg_sales_order_headers = _model("stg_sales_order_headers")
stg_sales_order_lines = _model("stg_sales_order_lines")

STAGING_MODELS = {name: (source, _model(name)) for name, (source, _) in STAGING_COLUMNS.items()}
