"""The approximate reports against exact answers worked out by brute force."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from larder.jobs import sales
from larder.schemas import RAW_TABLES

TICKET_TOTALS = """
WITH t AS (SELECT order_ticket_number, max(order_timestamp) AS ts, max(store_id) AS store_id
           FROM sales_order_headers
           WHERE order_timestamp IS NOT NULL AND store_id IS NOT NULL
           GROUP BY 1),
     v AS (SELECT order_ticket_number, sum(net_sales_amount) AS total
           FROM sales_order_lines GROUP BY 1 HAVING sum(net_sales_amount) IS NOT NULL)
SELECT store_id, year(ts) AS y, month(ts) AS m, CAST(total AS DOUBLE) AS total
FROM t JOIN v USING (order_ticket_number)"""

DISTINCT_TICKETS = """
SELECT l.menu_item_pos_code, year(h.order_timestamp) AS y, month(h.order_timestamp) AS m,
       count(DISTINCT l.order_ticket_number) AS n
FROM sales_order_lines l JOIN sales_order_headers h USING (order_ticket_number)
WHERE h.order_timestamp IS NOT NULL AND l.menu_item_pos_code IS NOT NULL
GROUP BY 1, 2, 3"""


def _duck(sql: str, source_dir: str):
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()


def test_quantiles_within_rank_error(spark, sf_medium):
    groups: dict[tuple, list[float]] = {}
    for store, y, m, total in _duck(TICKET_TOTALS, sf_medium):
        groups.setdefault((store, y, m), []).append(total)
    got = {(r.store_id, r.year_number, r.month_number): r
           for r in sales.approx_ticket_value_quantiles(spark, sf_medium).collect()}
    assert set(got) == set(groups)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        row = got[key]
        assert row.tickets == n
        for p, est in ((0.5, row.p50), (0.9, row.p90)):
            # The estimate is a member of the group whose rank is within 1/accuracy of
            # p; with groups this small that is the exact p-quantile element.
            assert est in values
            assert values[max(0, math.ceil(p * n) - 1)] == est


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01", "odd"])
def test_distinct_tickets_within_five_percent(spark, tables):
    source_dir = os.path.join(os.environ["TEST_DATA_DIR"], tables)
    exact = {(c, y, m): n for c, y, m, n in _duck(DISTINCT_TICKETS, source_dir)}
    got = {(r.menu_item_pos_code, r.year_number, r.month_number): r.tickets_estimate
           for r in sales.approx_distinct_tickets_per_item(spark, source_dir).collect()}
    assert set(got) == set(exact)
    assert [k for k, n in exact.items() if abs(got[k] - n) > 0.05 * n] == []
