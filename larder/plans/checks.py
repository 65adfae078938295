"""Declared data tests of the raw tables and facts, and reconciliation reports."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.operators.quality import failing_rows, table_checks
from larder.operators.relational import stack_sources, stored_lookups
from larder.schemas import DECLARED_UNIQUE, DOCUMENT_PAIRS

# Raw-table tests: the key declared unique (and not null) per header table and
# product master, and the not-null document number of the menu and line tables.
SOURCE_TESTS: tuple[tuple[str, tuple[str, ...], tuple[str, ...]], ...] = (
    ("master_product_list", ("primary_key",), ("primary_key",)),
    ("menu_item_snapshots", (), ("business_key",)),
    ("purchase_order_headers", ("po_number",), ("po_number",)),
    ("purchase_order_lines", (), ("po_number",)),
    ("inventory_valuation_headers", ("valuation_id",), ("valuation_id",)),
    ("inventory_valuation_lines", (), ("valuation_id",)),
    ("sales_order_headers", ("order_ticket_number",), ("order_ticket_number",)),
    ("sales_order_lines", (), ("order_ticket_number",)),
)

# Fact tests: (fact, surrogate key, other not-null columns, columns with a parent
# dimension).  Each relationship points at the dimension keyed by the same column.
FACT_TESTS: tuple[tuple[str, str, tuple[str, ...], tuple[str, ...]], ...] = (
    ("fact_sales", "sales_key", ("order_ticket_number",),
     ("date_key", "time_key", "employee_key", "menu_item_key", "channel_key", "store_key")),
    ("fact_purchasing", "purchasing_key", ("po_number",),
     ("date_key", "vendor_key", "product_key", "product_category_key", "employee_key",
      "store_key")),
    ("fact_inventory_valuation", "inventory_valuation_key",
     ("valuation_id", "counted_by_employee_key", "extended_by_employee_key"),
     ("date_key", "product_key", "product_category_key", "store_key")),
)

KEY_DIMENSION = {
    "date_key": "dim_date",
    "time_key": "dim_time_of_day",
    "employee_key": "dim_employee",
    "menu_item_key": "dim_menu_item",
    "channel_key": "dim_order_channel",
    "store_key": "dim_store_location",
    "vendor_key": "dim_vendor",
    "product_key": "dim_product",
    "product_category_key": "dim_product_category",
}


def audit_sources(raw: Mapping[str, DataFrame]) -> DataFrame:
    """The twelve raw-table checks as (table_name, column_name, check_name, failures, passed)."""
    parts = [
        table_checks(raw[t].select(*{*unique, *not_null}), t, "table_name", unique, not_null)
        for t, unique, not_null in SOURCE_TESTS
    ]
    return stack_sources(*parts)


def _stored_for_checks(facts: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The checked columns of each fact, stored because several checks read them."""
    return stored_lookups({fact: facts[fact].select(key, *not_null, *related)
                           for fact, key, not_null, related in FACT_TESTS})


def audit_facts(facts: Mapping[str, DataFrame], dims: Mapping[str, DataFrame]) -> DataFrame:
    """The forty-three fact checks as (model_name, column_name, check_name, failures, passed)."""
    checked = _stored_for_checks(facts)
    parts = []
    for fact, key, not_null, related in FACT_TESTS:
        rels = {c: dims[KEY_DIMENSION[c]].select(c) for c in related}
        parts.append(table_checks(checked[fact], fact, "model_name", (key,),
                                  (key, *not_null, *related), rels))
    return stack_sources(*parts)


def failed_check_rows(facts: Mapping[str, DataFrame], dims: Mapping[str, DataFrame]) -> DataFrame:
    """The fact rows behind every failed check of ``audit_facts``, one for each check they fail."""
    checked = _stored_for_checks(facts)
    parts = []
    for fact, key, not_null, related in FACT_TESTS:
        # The document number leads the other columns that must not be null.
        rows = checked[fact].withColumns(
            {"fact_key": F.col(key), "document_number": F.col(not_null[0])})
        rels = {c: dims[KEY_DIMENSION[c]].select(c) for c in related}
        found = failing_rows(rows, ("fact_key", "document_number"), (key,),
                             (key, *not_null, *related), rels)
        parts.append(found.select(F.lit(fact).alias("model_name"), "column_name", "check_name",
                                  "fact_key", "document_number", "failing_value"))
    return stack_sources(*parts)


def duplicate_business_keys(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Natural key values listed more than once in a table whose key is declared unique."""
    parts = [
        raw[t].where(F.col(k).isNotNull()).groupBy(F.col(k).alias("key_value")).agg(
            F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") > 1).select(
            F.lit(t).alias("table_name"), "key_value", "occurrences")
        for t, k in DECLARED_UNIQUE.items()
    ]
    return stack_sources(*parts)


FACT_KEYS = {
    "fact_sales": "sales_key",
    "fact_purchasing": "purchasing_key",
    "fact_inventory_valuation": "inventory_valuation_key",
}


def fact_grain_violations(facts: Mapping[str, DataFrame]) -> DataFrame:
    """Fact surrogate keys found on several rows, with copies and distinct full rows.

    Each fact is read once.  Rows that share a key are told apart by a 64-bit hash of all other
    columns, NULLs included, so only keys and hashes are shuffled.
    """
    parts = []
    for name, key in FACT_KEYS.items():
        others = [c for c in facts[name].columns if c != key]
        hashed = F.xxhash64(*others, *[F.col(c).isNull() for c in others])
        rows = facts[name].select(F.col(key).alias("fact_key"), hashed.alias("_row"))
        # Dealt by key, rows are counted by row and then by key without another shuffle.
        parts.append(rows.repartition("fact_key").groupBy("fact_key", "_row").agg(
            F.count(F.lit(1)).alias("_copies")).groupBy("fact_key").agg(
            F.sum("_copies").alias("copies"), F.count(F.lit(1)).alias("distinct_rows")).where(
            "copies > 1").select(F.lit(name).alias("fact_name"), "fact_key", "copies", "distinct_rows"))
    return stack_sources(*parts)


def lines_without_header(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Document numbers on line tables that match no header, with line counts and amounts.

    Lines are reduced to one row per document number before the anti join, so only
    distinct numbers are shuffled against the headers.
    """
    parts = []
    for lines, headers, num, amount in DOCUMENT_PAIRS:
        per_doc = raw[lines].where(F.col(num).isNotNull()).groupBy(num).agg(
            F.count(F.lit(1)).alias("orphan_lines"), F.sum(amount).alias("orphan_amount"))
        orphans = per_doc.join(raw[headers].select(num).distinct(), num, "left_anti")
        parts.append(orphans.select(F.lit(lines).alias("table_name"),
                                    F.col(num).alias("document_number"), "orphan_lines",
                                    "orphan_amount"))
    return stack_sources(*parts)


def headers_without_lines(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Header document numbers that no line carries."""
    parts = []
    for lines, headers, num, _ in DOCUMENT_PAIRS:
        docs = raw[headers].where(F.col(num).isNotNull()).select(num).distinct()
        lonely = docs.join(raw[lines].select(num).distinct(), num, "left_anti")
        parts.append(lonely.select(F.lit(headers).alias("table_name"),
                                   F.col(num).alias("document_number")))
    return stack_sources(*parts)


def employee_identity_conflicts(
    po_headers: DataFrame, sales_headers: DataFrame, inventory_headers: DataFrame
) -> DataFrame:
    """Employee ids seen under several names, and names seen under several ids."""
    pairs = stack_sources(po_headers.select("employee_id", "employee_name"),
                          sales_headers.select("employee_id", "employee_name"))
    per_pair = pairs.groupBy("employee_id", "employee_name").agg(
        F.count(F.lit(1)).alias("_rows"))
    ids = per_pair.where(F.col("employee_id").isNotNull()).groupBy("employee_id").agg(
        F.count("employee_name").alias("variants"), F.sum("_rows").alias("header_rows"),
    ).where(F.col("variants") >= 2).select(
        F.lit("id_with_names").alias("kind"), F.col("employee_id").alias("value"), "variants",
        "header_rows")
    counters = inventory_headers.select(F.explode(F.array_distinct(F.array(
        "counted_by", "extended_by"))).alias("employee_name")).where(
        F.col("employee_name").isNotNull()).groupBy("employee_name").agg(
        F.count(F.lit(1)).alias("_counts"))
    names = per_pair.where(F.col("employee_name").isNotNull()).groupBy("employee_name").agg(
        F.count("employee_id").alias("variants"), F.sum("_rows").alias("_rows"),
    ).where(F.col("variants") >= 2).join(counters, "employee_name", "left").select(
        F.lit("name_with_ids").alias("kind"), F.col("employee_name").alias("value"), "variants",
        (F.col("_rows") + F.coalesce(F.col("_counts"), F.lit(0))).alias("header_rows"))
    return stack_sources(ids, names).select(
        "kind", "value", "variants", F.col("header_rows").cast("bigint").alias("header_rows"))


def _arithmetic_check(lines: DataFrame, doc: str, qty: str, net: str) -> DataFrame:
    measures = [qty, "unit_price", "extended_price", "discount_amount", net]
    exp_ext = F.round(F.col("unit_price") * F.col(qty), 2).cast("decimal(20,2)")
    exp_net = (F.col("extended_price") - F.col("discount_amount")).cast("decimal(20,2)")
    missing = None
    for m in measures:
        missing = F.col(m).isNull() if missing is None else (missing | F.col(m).isNull())
    problem = (F.when(missing, F.lit("missing_value"))
               .when(F.col("extended_price") != exp_ext, F.lit("extended"))
               .when(F.col(net) != exp_net, F.lit("net")))
    return lines.select(doc, "line_number", problem.alias("problem"),
                        exp_ext.alias("expected_extended"), exp_net.alias("expected_net")).where(
        F.col("problem").isNotNull())


def sales_line_arithmetic_check(lines: DataFrame) -> DataFrame:
    """Sales lines whose extended or net amount does not follow from price and quantity."""
    return _arithmetic_check(lines, "order_ticket_number", "quantity_sold", "net_sales_amount")


def purchase_line_arithmetic_check(lines: DataFrame) -> DataFrame:
    """Purchase lines whose extended or net amount does not follow from price and quantity."""
    return _arithmetic_check(lines, "po_number", "quantity_ordered", "net_purchase_amount")


def inventory_valuation_check(lines: DataFrame) -> DataFrame:
    """Stock-count lines whose value differs from amount x unit value (rounded to cents)."""
    expected = F.round(F.col("item_amount") * F.col("item_unit_value"), 2).cast("decimal(21,2)")
    rows = lines.select("valuation_id", "item_primary_key", "inventory_value",
                        expected.alias("expected_value"))
    return rows.where(F.col("expected_value").isNull() | F.col("inventory_value").isNull()
                      | (F.col("inventory_value") != F.col("expected_value"))).withColumn(
        "difference", (F.col("inventory_value") - F.col("expected_value")).cast("decimal(22,2)"))
