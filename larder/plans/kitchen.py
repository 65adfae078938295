"""What recipes say about sales and stock: food cost that should have been, menu items by
popularity and margin, and where stock went between two counts."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.operators.relational import stored_lookup

TICKET = "order_ticket_number"
ITEM = "menu_item_business_key"
PRODUCT = "product_primary_key"
STORE_MONTH = ("store_id", "year_number", "month_number")
TOTAL = "decimal(20,2)"
# Sales are dealt to so many tasks that each has about this many lines to split by recipe.
LINES_PER_TASK = 250_000
FLOWS = ("purchased", "transferred_in", "transferred_out", "sold", "wasted")
Tables = Mapping[str, DataFrame]


def single_items(snapshots: DataFrame) -> DataFrame:
    """POS codes that only one menu item has ever carried, with that item."""
    return snapshots.where("pos_code is not null").groupBy(
        F.col("pos_code").alias("menu_item_pos_code")).agg(
        F.min("business_key").alias(ITEM), F.max("business_key").alias("_last")).where(
        f"{ITEM} = _last").drop("_last")


def serving_costs(recipes: DataFrame, products: DataFrame) -> DataFrame:
    """What the products of one serving cost, for each menu item where that is known: all
    quantities are, and every product has exactly one price."""
    prices = products.groupBy(F.col("primary_key").alias(PRODUCT)).agg(
        F.min("wholesale_price").alias("_price"), F.max("wholesale_price").alias("_highest")).where(
        "_price = _highest")
    part = F.col("quantity_per_serving") * F.col("_price")
    return recipes.select(ITEM, PRODUCT, "quantity_per_serving").distinct().join(
        prices, PRODUCT, "left").groupBy(ITEM).agg(
        F.sum(part).cast("decimal(27,6)").alias("serving_cost"),
        F.count_if(part.isNull()).alias("_unknown")).where("_unknown = 0").drop("_unknown")


def costed_lines(tables: Tables) -> DataFrame:
    """Ticket lines of menu items whose serving cost is known, with what they should have cost.

    Lines without a quantity or a net amount are left out.
    """
    costs = single_items(tables["menu_item_snapshots"]).join(
        serving_costs(tables["recipes"], tables["master_product_list"]), ITEM)
    lines = tables["sales_order_lines"].where("quantity_sold is not null and net_sales_amount is not null")
    return lines.select(TICKET, "menu_item_pos_code", "quantity_sold", "net_sales_amount").join(
        costs, "menu_item_pos_code").select(
        TICKET, ITEM, "quantity_sold", "net_sales_amount",
        (F.col("quantity_sold") * F.col("serving_cost")).alias("cost"))


def theoretical_food_cost(store_ratios: DataFrame, tables: Tables) -> DataFrame:
    """Each store's monthly food-cost ratio next to the one that its recipes allow.

    ``store_ratios`` is ``store_cogs_vs_sales_by_month`` and decides which months have a row.
    What a store spent beyond its recipes was wasted, stolen or served in larger portions.
    """
    at = F.col("order_timestamp")
    tickets = tables["sales_order_headers"].where("store_id is not null").select(
        TICKET, "store_id", F.year(at).alias("year_number"), F.month(at).alias("month_number")).distinct()
    costed = costed_lines(tables).groupBy(TICKET).agg(
        F.sum("cost").alias("cost"), F.sum("net_sales_amount").alias("net")).join(
        tickets, TICKET).groupBy(*STORE_MONTH).agg(F.sum("cost").alias("cost"), F.sum("net").alias("net"))
    zero = F.lit(0)
    return store_ratios.select(*STORE_MONTH, "cost_ratio").join(costed, list(STORE_MONTH), "left").select(
        *STORE_MONTH, "cost_ratio",
        F.coalesce("cost", zero).cast("decimal(38,8)").alias("theoretical_cost"),
        F.coalesce("net", zero).cast(TOTAL).alias("costed_sales")).withColumn(
        "theoretical_ratio", F.try_divide(F.col("theoretical_cost").cast("double"),
                                          F.col("costed_sales").cast("double"))).withColumn(
        "excess_ratio", F.col("cost_ratio") - F.col("theoretical_ratio"))


def menu_engineering(tables: Tables) -> DataFrame:
    """Menu items of each year as stars, plowhorses, puzzles and dogs.

    An item is popular from 70% of the mean quantity of its subcategory, and profitable from
    the subcategory's margin per serving.  Both are compared without division, so exactly.
    """
    tickets = tables["sales_order_headers"].where("order_timestamp is not null").select(
        TICKET, F.year("order_timestamp").alias("year_number")).distinct()
    latest = tables["menu_item_snapshots"].groupBy(F.col("business_key").alias(ITEM)).agg(
        F.max(F.struct("extract_date", "subcategory"))["subcategory"].alias("subcategory"))
    items = costed_lines(tables).join(tickets, TICKET).groupBy("year_number", ITEM).agg(
        F.sum("quantity_sold").cast(TOTAL).alias("quantity_sold"),
        F.sum("net_sales_amount").cast(TOTAL).alias("net_sales"), F.sum("cost").alias("cost")).where(
        "quantity_sold > 0").join(latest, ITEM).withColumn(
        "margin", (F.col("net_sales") - F.col("cost")).cast("decimal(38,8)"))

    group = Window.partitionBy("year_number", "subcategory")
    # Types whose products keep all decimals.
    sold, all_sold = (c.cast("decimal(15,2)") for c in (
        F.col("quantity_sold"), F.sum("quantity_sold").over(group)))
    margin, all_margin = (c.cast("decimal(22,8)") for c in (F.col("margin"), F.sum("margin").over(group)))
    popular = 10 * sold * F.count("*").over(group) >= 7 * all_sold
    profitable = margin * all_sold >= all_margin * sold
    return items.select(
        "year_number", ITEM, "subcategory", "quantity_sold", "net_sales", "margin",
        (F.col("margin").cast("double") / F.col("quantity_sold").cast("double")).alias("margin_per_serving"),
        F.when(popular & profitable, "star").when(popular, "plowhorse").when(profitable, "puzzle")
        .otherwise("dog").alias("menu_class"))


def stock_flows(tables: Tables, counted: DataFrame | None = None) -> DataFrame:
    """What came into and left each store's stock: store_id, product_primary_key, day, flow,
    quantity.

    ``flow`` is one of ``FLOWS``.  Sales use up products by recipe and are added up by item and
    day before they meet the recipes.  With ``counted`` (store_id, day, count_date), flows are
    dated by the count that follows them, and days without one are left out; sales are then few
    before recipes split them into products.
    """
    def dated(rows: DataFrame) -> DataFrame:
        return rows if counted is None else rows.join(counted, ["store_id", "day"]).drop(
            "day").withColumnRenamed("count_date", "day")

    def flow(name: str, rows: DataFrame, store: str, day: str, quantity: str = "quantity") -> DataFrame:
        return rows.where(F.col(store).isNotNull() & F.col(PRODUCT).isNotNull()).select(
            F.col(store).alias("store_id"), PRODUCT, F.col(day).alias("day"), F.lit(name).alias("flow"),
            F.col(quantity).cast("decimal(38,6)").alias("quantity"))

    orders = tables["purchase_order_headers"].select("po_number", "store_id", "order_date")
    bought = tables["purchase_order_lines"].select("po_number", PRODUCT, "quantity_ordered").join(
        orders, "po_number")
    tickets = tables["sales_order_headers"].select(
        TICKET, "store_id", F.to_date("order_timestamp").alias("day")).distinct()
    lines = tables["sales_order_lines"]
    tasks = 8 + lines.count() // LINES_PER_TASK
    served = lines.select(TICKET, "menu_item_pos_code", "quantity_sold").join(
        single_items(tables["menu_item_snapshots"]), "menu_item_pos_code").join(dated(tickets), TICKET).select(
        "store_id", "day", ITEM, "quantity_sold").repartition(tasks, "store_id", "day", ITEM).groupBy(
        "store_id", "day", ITEM).agg(F.sum("quantity_sold").alias("servings"))
    recipes = tables["recipes"].select(ITEM, PRODUCT, "quantity_per_serving").distinct()
    used = served.join(recipes, ITEM).withColumn("quantity", F.col("servings") * F.col("quantity_per_serving"))
    moved = tables["stock_transfers"]
    others = reduce(DataFrame.unionByName, [
        flow("purchased", bought, "store_id", "order_date", "quantity_ordered"),
        flow("transferred_in", moved, "to_store_id", "transfer_date"),
        flow("transferred_out", moved, "from_store_id", "transfer_date"),
        flow("wasted", tables["waste_log"], "store_id", "waste_date")])
    return dated(others).unionByName(flow("sold", used, "store_id", "day"))


def _flow_sums() -> list[Column]:
    return [F.coalesce(F.sum(F.when(F.col("flow") == name, F.col("quantity"))), F.lit(0)).cast(
        "decimal(38,6)").alias(name) for name in FLOWS]


def _counted_stock(tables: Tables) -> DataFrame:
    """Amount of each product that a store counted on a day, all counts of the day together."""
    days = tables["inventory_valuation_headers"].where(
        "store_id is not null and inventory_date is not null").select(
        "valuation_id", "store_id", F.col("inventory_date").alias("count_date")).distinct()
    return tables["inventory_valuation_lines"].select(
        "valuation_id", F.col("item_primary_key").alias(PRODUCT), "item_amount").join(
        days, "valuation_id").groupBy("store_id", PRODUCT, "count_date").agg(
        F.coalesce(F.sum("item_amount"), F.lit(0)).cast(TOTAL).alias("amount"))


def product_usage_breakdown(closings: DataFrame, tables: Tables) -> DataFrame:
    """What each store used of each product between two closing counts, split into sold, wasted
    and unexplained.

    ``closings`` is ``inventory_balance_by_store_month``.  Only products found in both counts
    have a row.  Each day belongs to the count that follows it, so flows find their count by
    store and day, and sales do so before they are split into products.
    """
    before = F.lag("count_date").over(Window.partitionBy("store_id").orderBy("count_date"))
    periods = stored_lookup(closings.select("store_id", "count_date").withColumn("before", before).where(
        "before is not null"))
    days = periods.select("store_id", "count_date", F.explode(
        F.sequence(F.date_add("before", 1), F.col("count_date"))).alias("day"))
    key = ["store_id", PRODUCT, "count_date"]
    flows = stock_flows(tables, days).withColumnRenamed("day", "count_date").groupBy(*key).agg(*_flow_sums())
    stock = _counted_stock(tables).where(F.col(PRODUCT).isNotNull())
    ending = stock.withColumnRenamed("amount", "ending_amount").join(periods, ["store_id", "count_date"])
    beginning = stock.withColumnsRenamed({"count_date": "before", "amount": "beginning_amount"})
    rows = ending.join(beginning, ["store_id", PRODUCT, "before"]).join(flows, key, "left").fillna(
        0, list(FLOWS))
    whole = {name: F.col(name).cast(TOTAL) for name in FLOWS if name != "sold"}
    return rows.withColumns(whole).withColumn("used", F.expr(
        "beginning_amount + purchased + transferred_in - transferred_out - ending_amount").cast(
        "decimal(24,2)")).select(
        *key, "beginning_amount", "purchased", "transferred_in", "transferred_out", "ending_amount",
        "used", "sold", "wasted",
        (F.col("used") - F.col("sold") - F.col("wasted")).cast("decimal(38,6)").alias("unexplained"))


def suggested_purchase_orders(tables: Tables, monday: dt.date) -> DataFrame:
    """What each store should order for the week from ``monday``.

    A store is expected to use what it sold by recipe in an average of the last four weeks, and
    to have what it last counted with everything that moved since.  Only what is dated before
    ``monday`` matters.  A product with several primary vendors, or none, is listed without one.
    """
    stock = _counted_stock(tables).where(F.col("count_date") < monday)
    last = stock.groupBy("store_id").agg(F.max("count_date").alias("count_date"))
    counted = stock.join(last, ["store_id", "count_date"]).select("store_id", PRODUCT, "amount")
    after = F.col("day") > F.col("count_date")
    recent = (F.col("flow") == "sold") & (F.col("day") >= monday - dt.timedelta(days=28))
    change = F.when(F.col("flow").isin("purchased", "transferred_in"), F.col("quantity")).otherwise(
        -F.col("quantity"))
    flows = stock_flows(tables).where(F.col("day") < monday).join(last, "store_id").groupBy(
        "store_id", PRODUCT).agg(F.sum(F.when(recent, F.col("quantity"))).alias("_sold"),
                                 F.sum(F.when(after, change)).alias("_change"))
    vendors = tables["master_product_list"].groupBy(F.col("primary_key").alias(PRODUCT)).agg(
        F.min("primary_vendor").alias("vendor"), F.max("primary_vendor").alias("_last")).where(
        "vendor = _last").drop("_last")
    zero = F.lit(0)
    expected = flows.join(counted, ["store_id", PRODUCT], "left").select(
        "store_id", PRODUCT,
        (F.coalesce("_sold", zero).cast("decimal(30,6)") * F.lit("0.25").cast("decimal(2,2)")).cast(
            "decimal(38,8)").alias("expected_use"),
        F.greatest(F.coalesce("amount", zero) + F.coalesce("_change", zero), zero).cast(
            "decimal(38,6)").alias("expected_stock"))
    missing = F.col("expected_use") - F.col("expected_stock")
    return expected.where(missing > 0).join(vendors, PRODUCT, "left").select(
        "store_id", PRODUCT, "vendor", "expected_use", "expected_stock",
        F.ceil(missing).cast("long").alias("order_quantity"))
