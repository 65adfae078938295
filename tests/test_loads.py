"""Extract loads, CSV round trips and incremental merges, each on small tables built
here with awkward rows (quotes, commas, line breaks, NULLs, repeated rows, late and
repeated batches).  Every row below is made up for the test."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from larder.schemas import RAW_SCHEMAS
from larder.sources import tables
from larder.sources.extracts import ExtractRejected, load_table, read_extract, write_extract
from larder.sources.incremental import last_lines, merge_batches, merge_document_batches

MENU = "menu_item_snapshots"


def _menu_rows():
    day = dt.date(2024, 3, 1)
    return [
        (day, "B-1", "P1", "Fish, Chips & \"Peas\"", "Mains", "Fried", D("12.50"),
         "comma, quote \" and unicode: café", True, False, False, False),
        (day, "B-2", "P2", "Plain", "Sides", None, D("0.00"), None, False, None, True, True),
        (day, "B-3", None, " leading and trailing ", "Sides", "Cold", None, "x", True, True,
         True, False),
        (day, "B-3", None, " leading and trailing ", "Sides", "Cold", None, "x", True, True,
         True, False),
    ]


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_csv_round_trip_is_exact(spark, scratch):
    table = spark.createDataFrame(_menu_rows(), RAW_SCHEMAS[MENU])
    write_extract(table, MENU, f"{scratch}/menu")
    assert _rows(read_extract(spark, f"{scratch}/menu", MENU)) == _rows(table)


def test_csv_round_trip_with_line_breaks(spark, scratch):
    rows = _menu_rows()[:1]
    rows[0] = rows[0][:7] + ("first line\nsecond line",) + rows[0][8:]
    table = spark.createDataFrame(rows, RAW_SCHEMAS[MENU])
    write_extract(table, MENU, f"{scratch}/menu")
    back = read_extract(spark, f"{scratch}/menu", MENU, multi_line=True)
    assert _rows(back) == _rows(table)


def _write_text(folder: str, lines: list[str]) -> str:
    os.makedirs(folder)
    with open(f"{folder}/part-0.csv", "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    return folder


HEADER = ("Extract Date,Business Key,POS Code,Name,Category,Subcategory,Price,Description,"
          "Active,Vegetarian,Vegan,Gluten Free")
GOOD = "2024-03-01,B-1,P1,Soup,Starters,Hot,4.50,warm,True,True,True,False"


@pytest.mark.parametrize("bad", [
    "2024-03-01,B-2,P2,Soup,Starters,Hot,four,warm,True,True,True,False",    # price not a number
    "2024-03-01,B-2,P2,Soup,Starters,Hot,4.567,warm,True,True,True,False",   # too many decimals
    "2024-03-01,B-2,P2,Soup,Starters,Hot,1e3,warm,True,True,True,False",     # an exponent
    "2024-03-01,B-2,P2,Soup,Starters,Hot, 4.5 ,warm,True,True,True,False",   # spaces round a number
    "2024-3-1,B-2,P2,Soup,Starters,Hot,4.50,warm,True,True,True,False",      # date not padded
    "2024-03-01,B-2,P2,Soup,Starters,Hot,4.50,warm,yes,True,True,False",     # not a boolean
    "2024-03-01,B-2,P2,Soup,Starters,Hot,4.50,warm,True,True,True",          # a field short
    "2024-03-01,B-2,P2,Soup,Starters,Hot,4.50,warm,True,True,True,False,x",  # a field too many
])
def test_bad_row_rejects_the_whole_extract(spark, scratch, bad):
    location = f"{scratch}/raw"
    load_table(spark, _write_text(f"{scratch}/good", [HEADER, GOOD]), MENU, location)
    before = tables.current_version(spark, location, MENU)
    with pytest.raises(ExtractRejected, match=MENU):
        load_table(spark, _write_text(f"{scratch}/bad", [HEADER, GOOD, bad]), MENU, location)
    assert tables.current_version(spark, location, MENU) == before
    assert tables.read_table(spark, location, MENU).count() == 1


def _apply_in_order(batches: list[tuple[int, list[tuple]]], key_len: int) -> list[tuple]:
    """Brute force: apply batches one by one, each replacing the keys it carries."""
    state: list[tuple] = []
    for _, rows in sorted(batches, key=lambda b: b[0]):
        keys = {r[:key_len] for r in rows}
        state = [r for r in state if r[:key_len] not in keys] + sorted(set(rows), key=repr)
    return sorted(state, key=repr)


def test_merge_batches_equals_sequential_replacement(spark, scratch):
    batches = [
        (10, [("k1", "a", 1), ("k2", "b", 2), ("k2", "b", 2)]),       # exact repeat in a batch
        (20, [("k2", "c", 3), ("k3", None, None)]),
        (40, [("k1", "d", 4)]),
        (30, [("k4", "e", 5), ("k1", "late", 6)]),                    # arrives late: seq 30 < 40
        (50, [("k2", "c", 3), ("k3", None, None)]),                   # batch 20 delivered again
        (60, [("k5", "f", 7), ("k5", "g", 8)]),                       # two rows of one key
        (70, [(None, "n", 9)]),                                       # a NULL key
        (80, [(None, "m", 10), (None, "m", 10)]),                     # replaces the NULL key
    ]
    rows = [(k, v, n, seq) for seq, rs in batches for (k, v, n) in rs]
    df = spark.createDataFrame(rows, "k string, v string, n int, seq bigint")
    location = f"{scratch}/target"
    assert merge_batches(spark, location, "t", df, ["k"], "seq", max_batches=2) == 20
    assert merge_batches(spark, location, "t", df, ["k"], "seq") == 80
    assert merge_batches(spark, location, "t", df, ["k"], "seq") == 80  # rerun changes nothing
    got = sorted((tuple(r) for r in tables.read_table(spark, location, "t").collect()), key=repr)
    assert got == _apply_in_order(batches, 1)


def test_document_merge_replaces_whole_tickets(spark, scratch):
    headers = spark.createDataFrame([
        ("T1", "S1", 1), ("T2", "S1", 1), ("T1", "S2", 2), ("T3", "S1", 3), ("T1", "S2", 4),
    ], "ticket string, store string, seq bigint")
    lines = spark.createDataFrame([
        ("T1", 1, "a", 1), ("T1", 2, "b", 1), ("T2", 1, "c", 1),
        ("T1", 1, "z", 2),                      # T1 resent with one line only
        ("T3", 1, "d", 3), ("T9", 1, "orphan", 3),
        ("T1", 1, "z", 4),                      # resent again unchanged
    ], "ticket string, line int, item string, seq bigint")
    location = f"{scratch}/target"
    merge_document_batches(spark, location, "h", "l", headers, lines, "ticket", "seq",
                           max_batches=1)
    merge_document_batches(spark, location, "h", "l", headers, lines, "ticket", "seq")
    got_h = sorted(tuple(r) for r in tables.read_table(spark, location, "h").collect())
    got_l = sorted(tuple(r) for r in tables.read_table(spark, location, "l").collect())
    assert got_h == [("T1", "S2"), ("T2", "S1"), ("T3", "S1")]
    assert got_l == [("T1", 1, "z"), ("T2", 1, "c"), ("T3", 1, "d")]


def test_merge_writes_only_parts_that_hold_its_keys(spark, scratch):
    rows = [("a", 1, 10), ("b", 2, 10), ("c", 3, 20), ("d", 4, 30), (None, 5, 30)]
    schema = "k string, v int, seq bigint"

    def parts_after(more: list[tuple]) -> set[str]:
        rows.extend(more)
        merge_batches(spark, scratch, "t", spark.createDataFrame(rows, schema), ["k"], "seq")
        return set(tables.current_parts(spark, scratch, "t"))

    def stored() -> set[tuple]:
        return {tuple(row) for row in tables.read_table(spark, scratch, "t").collect()}

    first = parts_after([])
    assert len(first) == 3
    second = parts_after([("e", 6, 40)])
    assert first < second and len(second) == 4
    third = parts_after([("a", 7, 50)])
    assert len(second - third) == 1 and len(third - second) == 2
    assert stored() == {("a", 7), ("b", 2), ("c", 3), ("d", 4), (None, 5), ("e", 6)}
    fourth = parts_after([("c", 8, 60), (None, 9, 60)])
    # The part that only held c is gone, that of d is written again.
    assert len(third & fourth) == 3 and len(fourth) == 5
    assert stored() == {("a", 7), ("b", 2), ("c", 8), ("d", 4), (None, 9), ("e", 6)}


def test_merge_into_a_table_published_whole(spark, scratch):
    tables.publish(spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int"), scratch, "t")
    batch = spark.createDataFrame([("a", 3, 1)], "k string, v int, seq bigint")
    merge_batches(spark, scratch, "t", batch, ["k"], "seq")
    assert {tuple(row) for row in tables.read_table(spark, scratch, "t").collect()} == {
        ("a", 3), ("b", 2)}


def test_documents_without_lines_leave_an_empty_line_table(spark, scratch):
    headers = spark.createDataFrame([("T1", 1)], "ticket string, seq bigint")
    lines = spark.createDataFrame([], "ticket string, item string, seq bigint")
    merge_document_batches(spark, scratch, "h", "l", headers, lines, "ticket", "seq")
    empty = tables.read_table(spark, scratch, "l")
    assert empty.columns == ["ticket", "item"] and empty.isEmpty()


def test_headers_without_a_number_replace_each_other(spark, scratch):
    headers = spark.createDataFrame([(None, "S1", 1), ("T1", "S1", 1), (None, "S2", 2)],
                                    "ticket string, store string, seq bigint")
    lines = spark.createDataFrame([(None, "a", 2), ("T1", "b", 1)],
                                  "ticket string, item string, seq bigint")
    merge_document_batches(spark, scratch, "h", "l", headers, lines, "ticket", "seq")
    assert {tuple(row) for row in tables.read_table(spark, scratch, "h").collect()} == {
        ("T1", "S1"), (None, "S2")}
    assert {tuple(row) for row in tables.read_table(spark, scratch, "l").collect()} == {("T1", "b")}


def test_lines_dealt_by_document_are_merged_without_another_shuffle(spark):
    lines = spark.createDataFrame([("T1", "a", 1)], "ticket string, item string, seq bigint")
    winners = spark.createDataFrame([("T1", 1)], "ticket string, _winner bigint")
    rows = last_lines(lines.repartition(8, "ticket"), winners.repartition(8, "ticket").hint("merge"),
                      "ticket", "seq").drop("seq").distinct()
    assert rows._jdf.queryExecution().executedPlan().toString().count("Exchange") == 2
    assert [tuple(row) for row in rows.collect()] == [("T1", "a")]
