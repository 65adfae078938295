"""Closing stock valued first in, first out.

What a store bought of a product forms layers, one for each day, laid end to end along a line
of units.  The stock on a count date is the last stretch of that line up to the date.  Its cost is
the difference between the running cost at both ends, so each count looks up two places instead
of reading every layer before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.operators.relational import attach_headers
from larder.plans.inventory import TOTAL, VAL, closing_counts

ITEM = ("store_id", "item_primary_key")


def purchase_layers(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Quantity and cost of each store's purchases of a product by day, with what came before:
    day, quantity, cost, units_before, cost_before.

    Lines without a quantity or amount take no part, nor do days whose quantities add up to
    nothing or less.
    """
    bought = attach_headers(
        lines.select("po_number", F.col("product_primary_key").alias("item_primary_key"),
                     "quantity_ordered", "net_purchase_amount"),
        headers.select("po_number", "store_id", F.col("order_date").alias("day")), "po_number").dropna()
    layers = bought.groupBy(*ITEM, "day").agg(
        F.sum("quantity_ordered").alias("quantity"), F.sum("net_purchase_amount").alias("cost")
    ).where("quantity > 0")
    before = Window.partitionBy(*ITEM).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    return layers.select(
        "*", *[F.coalesce(F.sum(value).over(before), F.lit(0)).cast("decimal(24,2)").alias(name)
               for value, name in (("quantity", "units_before"), ("cost", "cost_before"))])


def _latest_layer(counts: DataFrame, layers: DataFrame, at: str, start: str) -> DataFrame:
    """``counts`` with ``layer``, the product's last layer whose ``start`` is not after ``at``."""
    layer = F.struct("quantity", "cost", "units_before", "cost_before")
    both = counts.withColumn("position", F.col(at)).withColumn("counted", F.lit(True)).unionByName(
        layers.select(*ITEM, F.col(start).alias("position"), layer.alias("found"),
                      F.lit(False).alias("counted")), allowMissingColumns=True)
    earlier = Window.partitionBy(*ITEM).orderBy("position", "counted").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return both.withColumn("layer", F.last("found", ignorenulls=True).over(earlier)).where(
        "counted").drop("position", "counted", "found")


def fifo_stock_value(inv_lines: DataFrame, inv_headers: DataFrame, po_lines: DataFrame,
                     po_headers: DataFrame) -> DataFrame:
    """Each closing stock at what the store last paid for it, next to the value it was booked at.

    ``covered_amount`` is the part of the stock that purchases account for, and ``fifo_value`` its
    cost; both are 0 where nothing is in stock or nothing was bought.
    """
    month = ("year_number", "month_number")
    counts = closing_counts(
        inv_lines.select(VAL, "item_primary_key", "item_amount", "inventory_value"), inv_headers
    ).where("item_primary_key is not null").groupBy(*ITEM, *month, "count_date").agg(
        F.coalesce(F.sum("item_amount"), F.lit(0)).cast(TOTAL).alias("amount"),
        F.sum("inventory_value").cast(TOTAL).alias("booked_value"))
    layers = purchase_layers(po_lines, po_headers)

    def reached(units: str, cost: str) -> list[F.Column]:
        return [F.coalesce(F.expr(value), F.lit(0)).cast("decimal(25,2)").alias(name)
                for value, name in ((units, "units"), (cost, "paid"))]

    dated = _latest_layer(counts, layers, "count_date", "day").select(
        *ITEM, *month, "amount", "booked_value",
        *reached("layer.units_before + layer.quantity", "layer.cost_before + layer.cost"))
    covered = dated.withColumn("covered_amount", F.greatest(
        F.least("amount", "units"), F.lit(0)).cast(TOTAL)).withColumn(
        "rest", (F.col("units") - F.col("covered_amount")).cast("decimal(24,2)"))
    used = F.col("rest") - F.col("layer.units_before")
    cost = (F.col("paid") - F.col("layer.cost_before")).cast("double") - (
        used.cast("double") * F.col("layer.cost").cast("double") / F.col("layer.quantity").cast("double"))
    return _latest_layer(covered, layers, "rest", "units_before").select(
        *ITEM, *month, "amount", "booked_value", "covered_amount",
        F.when(F.col("covered_amount") > 0, cost).otherwise(0.0).alias("fifo_value"))
