"""Fixed schemas of the eight raw operational tables and their extract labels.

Raw tables mirror the source systems: natural string keys, a header/line split,
money and quantities as decimal(10,2), and every column nullable.  Extract files
bind columns by position; the labels are the display names written in the first
line of each extract.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)

_S = T.StringType()
_D = T.DateType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "master_product_list": _struct(
        ("category", _S), ("subcategory", _S), ("primary_key", _S), ("item_name", _S),
        ("unit_of_measure", _S), ("wholesale_price", MONEY), ("primary_vendor", _S),
        ("secondary_vendor", _S), ("buy_method", _S), ("description", _S),
    ),
    "menu_item_snapshots": _struct(
        ("extract_date", _D), ("business_key", _S), ("pos_code", _S), ("menu_item_name", _S),
        ("category", _S), ("subcategory", _S), ("price", MONEY), ("description", _S),
        ("is_active", T.BooleanType()), ("is_vegetarian", T.BooleanType()),
        ("is_vegan", T.BooleanType()), ("is_gluten_free", T.BooleanType()),
    ),
    "purchase_order_headers": _struct(
        ("po_number", _S), ("order_date", _D), ("vendor", _S), ("employee_id", _S),
        ("employee_name", _S), ("employee_role", _S), ("store_id", _S), ("store_name", _S),
        ("buy_method", _S),
    ),
    "purchase_order_lines": _struct(
        ("po_number", _S), ("line_number", T.LongType()), ("product_primary_key", _S),
        ("item_name", _S), ("category", _S), ("subcategory", _S), ("unit_of_measure", _S),
        ("quantity_ordered", MONEY), ("unit_price", MONEY), ("extended_price", MONEY),
        ("discount_amount", MONEY), ("net_purchase_amount", MONEY),
    ),
    "inventory_valuation_headers": _struct(
        ("valuation_id", _S), ("inventory_date", _D), ("store_id", _S), ("store_name", _S),
        ("counted_by", _S), ("extended_by", _S),
    ),
    "inventory_valuation_lines": _struct(
        ("valuation_id", _S), ("item", _S), ("item_primary_key", _S), ("category", _S),
        ("subcategory", _S), ("unit", _S), ("item_amount", MONEY), ("item_unit_value", MONEY),
        ("inventory_value", MONEY),
    ),
    "sales_order_headers": _struct(
        ("order_ticket_number", _S), ("order_timestamp", T.TimestampNTZType()),
        ("employee_id", _S), ("employee_name", _S), ("store_id", _S), ("store_name", _S),
        ("order_channel", _S),
    ),
    "sales_order_lines": _struct(
        ("order_ticket_number", _S), ("line_number", T.LongType()), ("menu_item_pos_code", _S),
        ("menu_item_name", _S), ("category", _S), ("subcategory", _S), ("quantity_sold", MONEY),
        ("unit_price", MONEY), ("extended_price", MONEY), ("discount_amount", MONEY),
        ("net_sales_amount", MONEY),
    ),
}

RAW_TABLES: tuple[str, ...] = tuple(RAW_SCHEMAS)

# Kitchen records that reports read beside the raw tables; no model of the mart needs them.
KITCHEN_SCHEMAS: dict[str, T.StructType] = {
    "recipes": _struct(
        ("menu_item_business_key", _S), ("product_primary_key", _S),
        ("quantity_per_serving", T.DecimalType(10, 4)), ("unit_of_measure", _S),
    ),
    "stock_transfers": _struct(
        ("transfer_id", T.LongType()), ("transfer_date", T.DateType()), ("from_store_id", _S),
        ("to_store_id", _S), ("product_primary_key", _S), ("quantity", MONEY),
    ),
    "waste_log": _struct(
        ("waste_id", T.LongType()), ("waste_date", T.DateType()), ("store_id", _S),
        ("product_primary_key", _S), ("quantity", MONEY), ("reason", _S), ("recorded_by", _S),
    ),
}

# Display labels of the extract files, in column order, as the source systems write them.
EXTRACT_LABELS: dict[str, list[str]] = {
    "master_product_list": [
        "Category", "Subcategory", "Primary Key", "Item Name", "Unit of Measure",
        "Wholesale Price", "Primary Vendor", "Secondary Vendor", "Buy Method", "Description",
    ],
    "menu_item_snapshots": [
        "Extract Date", "Business Key", "POS Code", "Menu Item Name", "Category", "Subcategory",
        "Price", "Description", "Is Active", "Is Vegetarian", "Is Vegan", "Is Gluten Free",
    ],
    "purchase_order_headers": [
        "PO Number", "Order Date", "Vendor", "Employee ID", "Employee Name", "Employee Role",
        "Store ID", "Store Name", "Buy Method",
    ],
    "purchase_order_lines": [
        "PO Number", "Line Number", "Product Primary Key", "Item Name", "Category", "Subcategory",
        "Unit of Measure", "Quantity Ordered", "Unit Price", "Extended Price", "Discount Amount",
        "Net Purchase Amount",
    ],
    "inventory_valuation_headers": [
        "Valuation ID", "Inventory Date", "Store ID", "Store Name", "Counted By", "Extended By",
    ],
    "inventory_valuation_lines": [
        "Valuation ID", "Item", "Item Primary Key", "Category", "Subcategory", "Unit",
        "Item Amount", "Item Unit Value", "Inventory Value",
    ],
    "sales_order_headers": [
        "Order Ticket Number", "Order Timestamp", "Employee ID", "Employee Name", "Store ID",
        "Store Name", "Order Channel",
    ],
    "sales_order_lines": [
        "Order Ticket Number", "Line Number", "Menu Item POS Code", "Menu Item Name", "Category",
        "Subcategory", "Quantity Sold", "Unit Price", "Extended Price", "Discount Amount",
        "Net Sales Amount",
    ],
}

# Natural keys the source systems declare unique, and the line-to-header document numbers.
DECLARED_UNIQUE: dict[str, str] = {
    "master_product_list": "primary_key",
    "purchase_order_headers": "po_number",
    "inventory_valuation_headers": "valuation_id",
    "sales_order_headers": "order_ticket_number",
}

DOCUMENT_PAIRS: tuple[tuple[str, str, str, str], ...] = (
    # (line table, header table, document number column, line amount column)
    ("sales_order_lines", "sales_order_headers", "order_ticket_number", "net_sales_amount"),
    ("purchase_order_lines", "purchase_order_headers", "po_number", "net_purchase_amount"),
    ("inventory_valuation_lines", "inventory_valuation_headers", "valuation_id", "inventory_value"),
)
