"""Row-level enrichment: dietary flags, line pricing and stock valuation."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions import contains_any

# Words whose presence marks a dish as containing meat or seafood.
MEAT_SEAFOOD_KEYWORDS = (
    "chicken", "beef", "steak", "salmon", "shrimp", "bacon", "pork",
    "lobster", "calamari", "tuna", "turkey", "ribs", "cod", "wing", "fish",
)
# Words whose presence marks a dish as containing dairy or egg.
DAIRY_EGG_KEYWORDS = (
    "cheese", "cheddar", "mozzarella", "parmesan", "cream", "butter",
    "milk", "egg", "aioli", "yogurt", "alfredo", "sour cream", "mayo",
)
# Words whose presence marks a dish as containing gluten.
GLUTEN_KEYWORDS = (
    "bread", "bun", "pasta", "fettuccine", "linguine", "pizza", "tortilla",
    "dough", "pretzel", "batter", "breaded", "noodle", "cake", "crust",
    "roll", "sandwich", "taco", "burger", "crouton", "beer", "wing",
    "calamari", "onion ring", "mac and cheese", "egg roll",
)


def dietary_flags(
    df: DataFrame,
    name: str,
    description: str,
    meat: Iterable[str] = MEAT_SEAFOOD_KEYWORDS,
    dairy_egg: Iterable[str] = DAIRY_EGG_KEYWORDS,
    gluten: Iterable[str] = GLUTEN_KEYWORDS,
) -> DataFrame:
    """Add computed_vegetarian, computed_vegan and computed_gluten_free.

    The text is lower-case(name + ' ' + description), NULL parts read as empty, and a
    keyword matches as a plain substring ("veggie" contains "egg").  This is a
    labelling heuristic, not allergen advice.
    """
    text = F.lower(F.concat_ws(" ", F.coalesce(F.col(name), F.lit("")),
                               F.coalesce(F.col(description), F.lit(""))))
    veg = ~contains_any(text, meat)
    return df.withColumns({
        "computed_vegetarian": veg,
        "computed_vegan": veg & ~contains_any(text, dairy_egg),
        "computed_gluten_free": ~contains_any(text, gluten),
    })


def price_lines(df: DataFrame, price: str, qty: str, discount_rate: str) -> DataFrame:
    """extended = price x qty, discount = extended x rate, net = extended - discount.

    Each step is rounded half-up to cents in exact decimal arithmetic.
    """
    ext = F.round(F.col(price) * F.col(qty), 2)
    return df.withColumn("extended_price", ext.cast("decimal(20,2)")).withColumn(
        "discount_amount",
        F.round(F.col("extended_price") * F.col(discount_rate), 2).cast("decimal(20,2)"),
    ).withColumn("net_amount",
                 (F.col("extended_price") - F.col("discount_amount")).cast("decimal(20,2)"))


def value_inventory(df: DataFrame, price: str, amount: str) -> DataFrame:
    """item_unit_value = price; inventory_value = amount x price, rounded half-up to cents."""
    return df.withColumn("item_unit_value", F.col(price).cast("decimal(10,2)")).withColumn(
        "inventory_value",
        F.round(F.col(amount) * F.col("item_unit_value"), 2).cast("decimal(20,2)"))
