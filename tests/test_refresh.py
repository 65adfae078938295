"""Deliveries to a stored mart against full builds over the same rows.

The rows come from the test tables; a few are added here to rename members, and are made up.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from larder.operators.relational import possible_match
from larder.plans.mart import FACT_NAMES, MODEL_NAMES, StarSchema
from larder.plans.refresh import StoredMart
from larder.schemas import DOCUMENT_PAIRS
from larder.sources import tables
from larder.sources.raw import open_sources

CALENDAR = ("2023-01-01", "2026-01-01")
DAYS = {"purchase_order_headers": "order_date", "inventory_valuation_headers": "inventory_date",
        "sales_order_headers": "order_timestamp"}


def land(rows, folder):
    for name, table in rows.items():
        table.write.parquet(f"{folder}/{name}")
    return {name: f"{folder}/{name}" for name in rows}


@pytest.fixture(scope="module")
def sources(spark, sf_small):
    """All rows without December's documents, and two deliveries: December, and a few renamings."""
    raw = open_sources(spark, sf_small)
    late = {name: raw[name].where(F.col(day) >= F.lit("2025-12-01")) for name, day in DAYS.items()}
    first = dict(raw)
    for lines, headers, document, _ in DOCUMENT_PAIRS:
        keys = late[headers].select(document).distinct()
        late[lines] = raw[lines].join(keys, document, "left_semi").select(*raw[lines].columns)
        for name in (lines, headers):
            first[name] = raw[name].join(keys, document, "left_anti").select(*raw[name].columns)
    order = late["purchase_order_headers"].orderBy("po_number").limit(1)
    renamed = {
        "purchase_order_headers": order.withColumn("po_number", F.lit("PO-NEW")).withColumn(
            "employee_name", F.lit("Another Name")),
        "master_product_list": raw["master_product_list"].orderBy("primary_key").limit(1).withColumn(
            "subcategory", F.lit("Another"))}
    return first, late, renamed


def same(a, b):
    assert a.columns == b.columns
    both = a.withColumn("more", F.lit(1)).unionAll(b.withColumn("more", F.lit(-1)))
    return both.groupBy(*a.columns).agg(F.sum("more").alias("more")).where("more <> 0").count() == 0


def full_build(spark, *parts):
    raw = dict(parts[0])
    for part in parts[1:]:
        raw |= {name: raw[name].unionByName(rows) for name, rows in part.items()}
    return StarSchema(spark, raw, CALENDAR, False)


def test_possible_matches_hold_every_match_and_little_else(spark):
    rows = spark.range(100_000).select(F.col("id").cast("string").alias("document"), "id")
    rows = rows.unionAll(spark.sql("select cast(null as string), -1L"))
    keys = rows.where("id % 100 = 7").select("document")
    marked = possible_match(rows, keys, "document")
    assert marked.columns == ["document", "id", "possible"] and marked.count() == 100_001
    assert marked.where("id % 100 = 7 and not possible").isEmpty()
    assert marked.where("id % 100 <> 7 and possible").count() < 100
    assert possible_match(rows, keys.limit(0), "document").where("possible").isEmpty()


def test_deliveries_end_as_a_full_build(spark, sources, scratch, monkeypatch):
    first, december, renamed = sources
    mart = StoredMart(spark, f"{scratch}/mart", CALENDAR)
    mart.build(land(first, f"{scratch}/first"))
    before = mart.state()
    # Rows are not sorted out by month: a build keeps all months of a fact in one folder.
    assert len(before["fact_purchasing"]) > 1
    assert [len(set(before[fact].values())) for fact in FACT_NAMES] == [1, 1, 1]
    late, names = land(december, f"{scratch}/late"), land(renamed, f"{scratch}/renamed")

    # A refresh that stops before its end leaves the mart as it was.
    def stop(state):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(mart, "_commit", stop)
        mart.refresh("december", late)
    assert mart.state() == before

    months = mart.refresh("december", late)
    after = mart.state()
    everything = full_build(spark, first, december)
    for name in MODEL_NAMES:
        assert same(mart.model(name), everything.model(name)), name
    for fact, touched in months.items():
        kept = {month: path for month, path in before[fact].items() if int(month) not in touched}
        assert 202512 in touched
        assert kept.items() <= after[fact].items()

    # The same delivery again changes nothing.
    version = tables.current_version(spark, mart.location, "mart_state")
    assert mart.refresh("december", late) == {}
    assert tables.current_version(spark, mart.location, "mart_state") == version

    # New names reach old rows of the employee and the product, and no others.
    months = mart.refresh("names", names)
    everything = full_build(spark, first, december, renamed)
    for name in ("fact_purchasing", "fact_inventory_valuation", "dim_employee"):
        assert same(mart.model(name), everything.model(name)), name
    assert len(months["fact_purchasing"]) > 1

    # Taken back, the mart is as before, and both deliveries can come again.
    assert mart.roll_back("december") and not mart.roll_back("december")
    assert mart.state() == before
    for name in FACT_NAMES:
        assert same(mart.model(name), full_build(spark, first).model(name)), name
    assert mart.refresh("names", names)


def test_namesakes_do_not_multiply_stored_counts(spark, sources, scratch):
    """Ten made-up employees for every name on the counts: a hundred rows for a count with both."""
    first = dict(sources[0])
    counts = first["inventory_valuation_headers"]
    people = counts.select(F.explode(F.array("counted_by", "extended_by")).alias("name")).where(
        "name is not null").distinct()
    order = first["purchase_order_headers"].orderBy("po_number").limit(1)
    hired = order.crossJoin(people).crossJoin(spark.range(10)).withColumn(
        "employee_id", F.concat_ws("-", F.lit("NEW"), "name", "id")).withColumn(
        "po_number", F.col("employee_id")).withColumn("employee_name", F.col("name"))
    first["purchase_order_headers"] = first["purchase_order_headers"].unionAll(hired.select(*order.columns))
    mart = StoredMart(spark, f"{scratch}/mart", CALENDAR)
    mart.build(land(first, f"{scratch}/first"))
    fact = mart.model("fact_inventory_valuation")
    assert same(fact, full_build(spark, first).model("fact_inventory_valuation"))
    folders = set(mart.state()["fact_inventory_valuation"].values())
    assert spark.read.parquet(*folders).count() * 50 < fact.count()
