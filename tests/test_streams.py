"""Streaming jobs run in two deliveries with a stop and restart between them, and the
menu export generator, each checked against a batch or brute-force answer."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal as D

from pyspark.sql import functions as F

from larder.jobs.common import star_schema
from larder.operators.history import expand_snapshots
from larder.schemas import RAW_SCHEMAS
from larder.sources import tables
from larder.streaming import sales
from larder.streaming.sales import (
    read_line_stream, start_daily_store_sales_stream, start_fact_sales_stream,
)

LOOKUPS = ("dim_date", "dim_time_of_day", "dim_employee", "dim_menu_item", "dim_order_channel",
           "dim_store_location")


def _land(df, folder: str) -> None:
    df.repartition(3).write.mode("append").parquet(folder)


def test_fact_stream_equals_batch_fact(spark, sf_small, scratch):
    mart = star_schema(spark, sf_small)
    lines = mart.raw["sales_order_lines"]
    half = F.pmod(F.hash(*lines.columns), F.lit(2))
    lookups = {d: mart.lookup(d) for d in LOOKUPS}
    headers = mart.staging("stg_sales_order_headers")
    for delivery in (0, 1):
        _land(lines.where(half == delivery), f"{scratch}/landing")
        start_fact_sales_stream(read_line_stream(spark, f"{scratch}/landing", 2), headers,
                                lookups, f"{scratch}/fact", f"{scratch}/checkpoint"
                                ).awaitTermination()
    streamed = spark.read.parquet(f"{scratch}/fact")
    batch = mart.fact("fact_sales")
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch.select(*streamed.columns)).count() == 0


def _header_rows():
    ts = dt.datetime
    # Made-up tickets: a NULL timestamp, two stores, a ticket just before midnight.
    return [
        ("T1", ts(2024, 1, 1, 12, 0), "E1", "Ann", "S1", "North", "Dine In"),
        ("T2", ts(2024, 1, 1, 23, 59, 59), "E1", "Ann", "S1", "North", "Online"),
        ("T3", ts(2024, 1, 2, 0, 0), "E2", "Bo", "S2", "South", None),
        ("T4", None, "E2", "Bo", "S2", "South", "Dine In"),
    ]


def _line(ticket, n, amount):
    return (ticket, n, "P1", "Soup", "Starters", "Hot", D("1.00"), amount, amount, D("0.00"),
            amount)


def test_daily_store_sales_stream_counts_late_and_repeated_lines(spark, scratch):
    headers = spark.createDataFrame(_header_rows(), RAW_SCHEMAS["sales_order_headers"])
    first = [_line("T1", 1, D("5.00")), _line("T2", 1, D("2.50")), _line("T3", 1, D("4.00")),
             _line("T4", 1, D("9.99")), _line("T9", 1, D("1.00")), _line("T1", 2, None)]
    # The second delivery holds a late line for the first day and an exact repeat.
    second = [_line("T1", 3, D("1.25")), _line("T3", 1, D("4.00"))]
    schema = RAW_SCHEMAS["sales_order_lines"]
    for rows in (first, second):
        _land(spark.createDataFrame(rows, schema), f"{scratch}/landing")
        start_daily_store_sales_stream(read_line_stream(spark, f"{scratch}/landing", 1), headers,
                                       scratch, "daily", f"{scratch}/checkpoint"
                                       ).awaitTermination()
    want: dict = defaultdict(lambda: [0, set(), None])
    stamp = {h[0]: (h[4], h[1]) for h in _header_rows() if h[1] is not None}
    for ticket, _, *_rest in first + second:
        if ticket not in stamp:
            continue
        store, when = stamp[ticket]
        acc = want[(store, when.date())]
        acc[0] += 1
        acc[1].add(ticket)
        amount = _rest[-1]
        if amount is not None:
            acc[2] = amount if acc[2] is None else acc[2] + amount
    expected = sorted((s, d, n, len(t), a) for (s, d), (n, t, a) in want.items())
    got = sorted(tuple(r) for r in tables.read_table(spark, scratch, "daily").collect())
    assert got == expected


def test_daily_store_sales_stream_keeps_no_state_in_memory(spark, scratch, monkeypatch):
    # Made-up lines: each ticket comes in several micro-batches, one of them without a store.
    monkeypatch.setattr(sales, "TICKET_PARTS", 2)
    headers = spark.createDataFrame(
        [*_header_rows(), ("T5", dt.datetime(2024, 1, 1, 9, 0), "E1", "Ann", None, None, None)],
        RAW_SCHEMAS["sales_order_headers"])
    for n in range(4):
        rows = [_line(ticket, n, D("1.50")) for ticket in ("T1", "T5", "T2")[:2 + n // 3]]
        _land(spark.createDataFrame(rows, RAW_SCHEMAS["sales_order_lines"]).coalesce(1), f"{scratch}/landing")
        query = start_daily_store_sales_stream(read_line_stream(spark, f"{scratch}/landing"), headers,
                                               scratch, "daily", f"{scratch}/checkpoint")
        query.awaitTermination()
        assert not any(progress.stateOperators for progress in query.recentProgress)
    day = dt.date(2024, 1, 1)
    got = {tuple(r) for r in tables.read_table(spark, scratch, "daily").collect()}
    assert got == {(None, day, 4, 1, D("6.00")), ("S1", day, 5, 2, D("7.50"))}


def test_expand_snapshots_matches_month_by_month(spark):
    # Made-up item list: a mid-month launch, a change on the first of a month, a
    # withdrawal without change, and an item launched after the last export month.
    items = [
        ("A", dt.date(2024, 1, 15), D("5.00"), dt.date(2024, 3, 1), D("6.00"), None),
        ("B", dt.date(2023, 11, 1), D("2.00"), None, None, dt.date(2024, 2, 10)),
        ("C", dt.date(2024, 6, 2), D("1.00"), None, None, None),
        ("D", dt.date(2023, 1, 1), None, dt.date(2024, 2, 20), D("3.00"), dt.date(2024, 2, 20)),
    ]
    df = spark.createDataFrame(items, "key string, launch_date date, old_price decimal(10,2), "
                                      "price_change_date date, new_price decimal(10,2), "
                                      "withdrawal_date date")
    start, end = dt.date(2024, 1, 1), dt.date(2024, 5, 1)
    months = [dt.date(2024, m, 1) for m in range(1, 6)]
    want = []
    for key, launch, old, change, new, withdrawn in items:
        for m in months:
            if m < launch:
                continue
            price = new if change is not None and m >= change else old
            active = not (withdrawn is not None and m >= withdrawn)
            want.append((key, m, price, active))
    got = [(r.key, r.extract_date, r.price, r.is_active)
           for r in expand_snapshots(df, start, end).collect()]
    assert sorted(got) == sorted(want)
