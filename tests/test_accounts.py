"""Failed checks traced to rows, facts reconciled with their sources, and new product keys."""

from __future__ import annotations

from collections import Counter, defaultdict
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from larder.plans import checks, cleaning, reconcile
from larder.plans.mart import DIMENSION_NAMES, FACT_NAMES, StarSchema
from larder.operators.relational import stored_lookups
from larder.schemas import DOCUMENT_PAIRS, RAW_SCHEMAS
from larder.sources.raw import open_sources

CALENDAR = ("2023-01-01", "2026-01-01")


@pytest.fixture(scope="module")
def stored(spark, sf_odd):
    """All dimensions and facts over rows with NULLs, repeats and unknown keys."""
    stars = StarSchema(spark, open_sources(spark, sf_odd), CALENDAR)
    dims = stored_lookups({name: stars.dimension(name) for name in DIMENSION_NAMES})
    stars = StarSchema(spark, stars.raw, CALENDAR, False, dims)
    return stars, dims, stored_lookups({name: stars.fact(name) for name in FACT_NAMES})


def test_failed_rows_are_as_many_as_the_audit_counts(spark, stored):
    _, dims, facts = stored
    # Without some of its members, a dimension leaves keys of the facts unmatched.
    dims = dims | {"dim_store_location": dims["dim_store_location"].where("store_key > '8'")}
    names = ("model_name", "column_name", "check_name")
    audit = {tuple(row[name] for name in names): row["failures"]
             for row in checks.audit_facts(facts, dims).collect()}
    rows = checks.failed_check_rows(facts, dims).collect()
    found: Counter = Counter()
    repeated = defaultdict(set)
    for row in rows:
        check = tuple(row[name] for name in names)
        if row["check_name"] == "unique":
            repeated[check].add(row["failing_value"])
        else:
            found[check] += 1
            assert (row["failing_value"] is None) == (row["check_name"] == "not_null")
    found.update({check: len(values) for check, values in repeated.items()})
    assert len(audit) == 43
    assert found == {check: n for check, n in audit.items() if n}
    assert {name for *_, name in found} == {"unique", "not_null", "relationships"}


def test_facts_reconcile_with_their_lines(stored):
    stars, _, facts = stored
    rows = reconcile.reconcile_facts(stars).collect()
    for lines, _, _, amount in DOCUMENT_PAIRS:
        name = next(fact for fact, column in reconcile.AMOUNTS.items() if column == amount)
        own = {(row["year_number"], row["month_number"]): row for row in rows if row["fact_name"] == name}
        assert sum(row["source_rows"] for row in own.values()) == stars.raw[lines].count()
        built = facts[name].groupBy(
            F.floor(F.col("date_key") / 10000).alias("y"), F.floor(F.col("date_key") / 100 % 100).alias("m")
        ).agg(F.count("*").alias("n"), F.coalesce(F.sum(amount), F.lit(0)).alias("amount")).collect()
        assert {(r["y"], r["m"]): (r["n"], r["amount"]) for r in built} == {
            month: (row["fact_rows"], row["fact_amount"]) for month, row in own.items() if row["fact_rows"]}
        assert all(row["amount_difference"] == row["fact_amount"] - row["source_amount"] for row in own.values())


def test_every_product_gets_a_key_of_its_own(spark):
    """Made-up products, one category large enough to lie in several tasks."""
    rows = [("Supplies", None, f"SUP-{k // 2:05d}", f"item {k % 7}", "each", D(k), None, None, None, None)
            for k in range(3000)]
    rows += [("Dry Goods & Spices", None, "B", "rice", None, None, None, None, None, None),
             ("Dry Goods & Spices", None, "A", "Rice", None, None, None, None, None, None),
             ("Dry Goods & Spices", None, "A", None, None, None, None, None, None, None),
             ("dry goods & spices", None, "C", "salt", None, None, None, None, None, None),
             (None, None, "D", "salt", None, None, None, None, None, None)]
    products = spark.createDataFrame(rows, RAW_SCHEMAS["master_product_list"]).repartition(4)
    found = cleaning.reissue_product_keys(products).collect()
    keys = {(row["old_primary_key"], row["item_name"], row["wholesale_price"]): row["new_primary_key"]
            for row in found}
    supplies = sorted((row[2], row[3], row[5]) for row in rows[:3000])
    assert {keys[row]: k for k, row in enumerate(supplies, 1)} == {f"SUP-{k:03d}": k for k in range(1, 3001)}
    assert [keys[row] for row in (("A", None, None), ("A", "Rice", None), ("B", "rice", None))] == [
        "DRY-001", "DRY-002", "DRY-003"]
    assert keys["C", "salt", None] is None and keys["D", "salt", None] is None
    assert len(found) == len(rows)


def test_repeated_fact_keys_are_counted_in_one_shuffle(spark):
    rows = [("k1", None, "a"), ("k1", "a", None), ("k1", "a", None), ("k2", "a", "b"), ("k3", "c", "d"),
            ("k3", "c", "d")]
    facts = {fact: spark.createDataFrame(rows, f"{key} string, x string, y string")
             for fact, key in checks.FACT_KEYS.items()}
    found = checks.fact_grain_violations(facts)
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange") == len(facts)
    assert sorted(tuple(row) for row in found.collect()) == sorted(
        (fact, *counts) for fact in facts for counts in (("k1", 3, 2), ("k3", 2, 1)))


def test_rows_are_dealt_out_before_copies_are_counted(spark):
    table = spark.createDataFrame([("a", None), ("a", None), ("b", 1)], "x string, n int")
    counted = cleaning.dedupe_rare_copies(table)
    plan = counted._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and plan.rindex("HashAggregate") < plan.index("Exchange")
    assert {tuple(row) for row in counted.collect()} == {("a", None, 2), ("b", 1, 1)}
