"""Independent DuckDB SQL for the mart's models and reports, used to test the Spark plans.

Each constant is one complete DuckDB query over views named after the raw tables.
They restate, in plain SQL, what each model or report returns; the Spark code does
not use them.  The calendar is the operational span, 2023-01-01 through 2025-12-31.
"""

from larder.operators.enrich import (
    DAIRY_EGG_KEYWORDS,
    GLUTEN_KEYWORDS,
    MEAT_SEAFOOD_KEYWORDS,
)

_SK_NULL = "'_dbt_utils_surrogate_key_null_'"


def _sk(*cols: str) -> str:
    parts = " || '-' || ".join(f"coalesce(CAST({c} AS VARCHAR), {_SK_NULL})" for c in cols)
    return f"md5({parts})"


STAGING_CTES = f"""
stg_master_product_list AS (
  SELECT primary_key AS product_business_key, category AS product_category,
         subcategory AS product_subcategory, item_name AS product_name, unit_of_measure,
         CAST(wholesale_price AS DECIMAL(10,2)) AS wholesale_price, primary_vendor,
         secondary_vendor, buy_method AS order_method, description
  FROM master_product_list),
stg_menu_item_snapshots AS (
  SELECT business_key AS menu_item_business_key, pos_code AS menu_item_pos_code, extract_date,
         menu_item_name, category AS menu_item_category, subcategory AS menu_item_subcategory,
         CAST(price AS DECIMAL(10,2)) AS price, description, is_active, is_vegetarian, is_vegan,
         is_gluten_free
  FROM menu_item_snapshots),
stg_purchase_order_headers AS (
  SELECT po_number, order_date, vendor AS vendor_name, employee_id, employee_name,
         employee_role, store_id, store_name, buy_method AS order_method
  FROM purchase_order_headers),
stg_purchase_order_lines AS (
  SELECT po_number, line_number, product_primary_key AS product_business_key,
         item_name AS product_name, category AS product_category,
         subcategory AS product_subcategory, unit_of_measure,
         CAST(quantity_ordered AS DECIMAL(10,2)) AS quantity_ordered,
         CAST(unit_price AS DECIMAL(10,2)) AS unit_price,
         CAST(extended_price AS DECIMAL(10,2)) AS extended_price,
         CAST(discount_amount AS DECIMAL(10,2)) AS discount_amount,
         CAST(net_purchase_amount AS DECIMAL(10,2)) AS net_purchase_amount
  FROM purchase_order_lines),
stg_inventory_valuation_headers AS (
  SELECT valuation_id, inventory_date, store_id, store_name, counted_by, extended_by
  FROM inventory_valuation_headers),
stg_inventory_valuation_lines AS (
  SELECT valuation_id, item_primary_key AS product_business_key, item AS product_name,
         category AS product_category, subcategory AS product_subcategory,
         unit AS unit_of_measure, CAST(item_amount AS DECIMAL(10,2)) AS item_amount,
         CAST(item_unit_value AS DECIMAL(10,2)) AS item_unit_value,
         CAST(inventory_value AS DECIMAL(10,2)) AS inventory_value
  FROM inventory_valuation_lines),
stg_sales_order_headers AS (
  SELECT order_ticket_number, order_timestamp, employee_id, employee_name, store_id,
         store_name, order_channel
  FROM sales_order_headers),
stg_sales_order_lines AS (
  SELECT order_ticket_number, line_number, menu_item_pos_code, menu_item_name,
         category AS menu_item_category, subcategory AS menu_item_subcategory,
         CAST(quantity_sold AS DECIMAL(10,2)) AS quantity_sold,
         CAST(unit_price AS DECIMAL(10,2)) AS unit_price,
         CAST(extended_price AS DECIMAL(10,2)) AS extended_price,
         CAST(discount_amount AS DECIMAL(10,2)) AS discount_amount,
         CAST(net_sales_amount AS DECIMAL(10,2)) AS net_sales_amount
  FROM sales_order_lines)"""

DIMENSION_CTES = f"""
dim_date AS (
  SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, d AS full_date,
         strftime(d, '%a') AS day_of_week_name, CAST(dayofweek(d) AS INTEGER) AS day_of_week_number,
         CAST(day(d) AS INTEGER) AS day_of_month, CAST(month(d) AS INTEGER) AS month_number,
         strftime(d, '%b') AS month_name, CAST(quarter(d) AS INTEGER) AS quarter_number,
         CAST(year(d) AS INTEGER) AS year_number, dayofweek(d) IN (0, 6) AS is_weekend
  FROM (SELECT CAST(ts AS DATE) AS d
        FROM range(TIMESTAMP '2023-01-01', TIMESTAMP '2026-01-01', INTERVAL 1 DAY) r(ts))),
dim_time_of_day AS (
  SELECT CAST(h AS INTEGER) AS time_key, CAST(h AS INTEGER) AS hour_of_day,
         CASE WHEN h BETWEEN 11 AND 13 THEN 'Lunch' WHEN h BETWEEN 14 AND 16 THEN 'Afternoon'
              WHEN h BETWEEN 17 AND 20 THEN 'Dinner' WHEN h BETWEEN 21 AND 22 THEN 'Late Night'
              ELSE 'Closed' END AS meal_period,
         h IN (12, 13, 18, 19, 20) AS is_peak_hours
  FROM range(24) r(h)),
dim_product_category AS (
  SELECT {_sk('product_category', 'product_subcategory')} AS product_category_key,
         product_category, product_subcategory
  FROM (SELECT DISTINCT product_category, product_subcategory FROM stg_master_product_list)),
dim_product AS (
  SELECT {_sk('p.product_business_key')} AS product_key, p.product_business_key,
         c.product_category_key, p.product_name, p.unit_of_measure, p.wholesale_price,
         p.primary_vendor, p.secondary_vendor, p.order_method, p.description
  FROM stg_master_product_list p
  LEFT JOIN dim_product_category c
    ON p.product_category = c.product_category AND p.product_subcategory = c.product_subcategory),
dim_vendor AS (
  SELECT {_sk('vendor_name')} AS vendor_key, vendor_name
  FROM (SELECT DISTINCT vendor_name FROM (
          SELECT primary_vendor AS vendor_name FROM stg_master_product_list
          UNION ALL SELECT secondary_vendor FROM stg_master_product_list)
        WHERE vendor_name IS NOT NULL)),
dim_employee AS (
  SELECT {_sk('employee_id')} AS employee_key, employee_id, employee_name,
         max(employee_role) AS employee_role
  FROM (SELECT employee_id, employee_name, employee_role FROM stg_purchase_order_headers
        UNION ALL
        SELECT employee_id, employee_name, CAST(NULL AS VARCHAR) FROM stg_sales_order_headers)
  GROUP BY employee_id, employee_name),
dim_store_location AS (
  SELECT {_sk('store_id')} AS store_key, store_id, store_name
  FROM (SELECT store_id, store_name FROM stg_purchase_order_headers
        UNION SELECT store_id, store_name FROM stg_inventory_valuation_headers
        UNION SELECT store_id, store_name FROM stg_sales_order_headers)),
dim_order_channel AS (
  SELECT {_sk('order_channel')} AS channel_key, order_channel
  FROM (SELECT DISTINCT order_channel FROM stg_sales_order_headers)),
dim_menu_item AS (
  SELECT {_sk('menu_item_business_key')} AS menu_item_key, menu_item_business_key,
         menu_item_pos_code, menu_item_name, menu_item_category, menu_item_subcategory, price,
         description, is_active, is_vegetarian, is_vegan, is_gluten_free
  FROM (SELECT *, row_number() OVER (PARTITION BY menu_item_business_key
                                     ORDER BY extract_date DESC) AS rn
        FROM stg_menu_item_snapshots)
  WHERE rn = 1)"""

FACT_CTES = f"""
fact_sales AS (
  SELECT {_sk('l.order_ticket_number', 'l.line_number')} AS sales_key, l.order_ticket_number,
         d.date_key, t.time_key, e.employee_key, m.menu_item_key, c.channel_key, s.store_key,
         l.quantity_sold, l.unit_price, l.extended_price, l.discount_amount, l.net_sales_amount
  FROM stg_sales_order_lines l
  JOIN stg_sales_order_headers h ON l.order_ticket_number = h.order_ticket_number
  LEFT JOIN dim_date d
    ON CAST(strftime(CAST(h.order_timestamp AS DATE), '%Y%m%d') AS INTEGER) = d.date_key
  LEFT JOIN dim_time_of_day t ON hour(h.order_timestamp) = t.hour_of_day
  LEFT JOIN dim_employee e ON h.employee_id = e.employee_id
  LEFT JOIN dim_menu_item m ON l.menu_item_pos_code = m.menu_item_pos_code
  LEFT JOIN dim_order_channel c ON h.order_channel = c.order_channel
  LEFT JOIN dim_store_location s ON h.store_id = s.store_id),
fact_purchasing AS (
  SELECT {_sk('l.po_number', 'l.line_number')} AS purchasing_key, l.po_number, d.date_key,
         v.vendor_key, p.product_key, p.product_category_key, e.employee_key, s.store_key,
         l.quantity_ordered, l.unit_price, l.extended_price, l.discount_amount,
         l.net_purchase_amount
  FROM stg_purchase_order_lines l
  JOIN stg_purchase_order_headers h ON l.po_number = h.po_number
  LEFT JOIN dim_date d ON CAST(strftime(h.order_date, '%Y%m%d') AS INTEGER) = d.date_key
  LEFT JOIN dim_vendor v ON h.vendor_name = v.vendor_name
  LEFT JOIN dim_product p ON l.product_business_key = p.product_business_key
  LEFT JOIN dim_employee e ON h.employee_id = e.employee_id
  LEFT JOIN dim_store_location s ON h.store_id = s.store_id),
fact_inventory_valuation AS (
  SELECT {_sk('l.valuation_id', 'l.product_business_key')} AS inventory_valuation_key,
         l.valuation_id, d.date_key, p.product_key, p.product_category_key,
         ec.employee_key AS counted_by_employee_key, ee.employee_key AS extended_by_employee_key,
         s.store_key, l.item_amount, l.item_unit_value, l.inventory_value
  FROM stg_inventory_valuation_lines l
  JOIN stg_inventory_valuation_headers h ON l.valuation_id = h.valuation_id
  LEFT JOIN dim_date d ON CAST(strftime(h.inventory_date, '%Y%m%d') AS INTEGER) = d.date_key
  LEFT JOIN dim_product p ON l.product_business_key = p.product_business_key
  LEFT JOIN dim_employee ec ON h.counted_by = ec.employee_name
  LEFT JOIN dim_employee ee ON h.extended_by = ee.employee_name
  LEFT JOIN dim_store_location s ON h.store_id = s.store_id)"""

MART_CTES = f"WITH {STAGING_CTES},{DIMENSION_CTES},{FACT_CTES}"


def _select_model(name: str) -> str:
    return f"{MART_CTES}\nSELECT * FROM {name}"


MODEL_SQL = {
    name: _select_model(name)
    for name in (
        "stg_master_product_list", "stg_menu_item_snapshots", "stg_purchase_order_headers",
        "stg_purchase_order_lines", "stg_inventory_valuation_headers",
        "stg_inventory_valuation_lines", "stg_sales_order_headers", "stg_sales_order_lines",
        "dim_date", "dim_time_of_day", "dim_product_category", "dim_product", "dim_vendor",
        "dim_employee", "dim_store_location", "dim_order_channel", "dim_menu_item",
        "fact_sales", "fact_purchasing", "fact_inventory_valuation",
    )
}

REFERENCE_SQL: dict[str, str] = {**MODEL_SQL}

_SOLD = """sales_order_lines l JOIN sales_order_headers h
  ON l.order_ticket_number = h.order_ticket_number"""
_YM_TS = ("CAST(year(h.order_timestamp) AS INTEGER) AS year_number, "
          "CAST(month(h.order_timestamp) AS INTEGER) AS month_number")
_MEAL = """CASE WHEN hour(h.order_timestamp) BETWEEN 11 AND 13 THEN 'Lunch'
            WHEN hour(h.order_timestamp) BETWEEN 14 AND 16 THEN 'Afternoon'
            WHEN hour(h.order_timestamp) BETWEEN 17 AND 20 THEN 'Dinner'
            WHEN hour(h.order_timestamp) BETWEEN 21 AND 22 THEN 'Late Night'
            ELSE 'Closed' END"""

DAILY_SALES_BY_CHANNEL = f"""
SELECT CAST(h.order_timestamp AS DATE) AS sales_date, h.order_channel,
       count(DISTINCT l.order_ticket_number) AS tickets,
       CAST(sum(l.net_sales_amount) AS DECIMAL(20,2)) AS net_sales,
       CAST(sum(l.discount_amount) AS DECIMAL(20,2)) AS discount_amount
FROM {_SOLD} WHERE h.order_timestamp IS NOT NULL GROUP BY 1, 2"""

HOURLY_SALES_BY_MEAL_PERIOD = f"""
SELECT h.store_id, {_MEAL} AS meal_period,
       hour(h.order_timestamp) IN (12, 13, 18, 19, 20) AS is_peak_hours,
       count(DISTINCT l.order_ticket_number) AS tickets, count(*) AS lines,
       CAST(sum(l.net_sales_amount) AS DECIMAL(20,2)) AS net_sales
FROM {_SOLD} WHERE h.order_timestamp IS NOT NULL GROUP BY 1, 2, 3"""

DISCOUNT_RATE_BY_EMPLOYEE = f"""
SELECT h.store_id, h.employee_id, count(*) AS lines,
       count(*) FILTER (WHERE l.discount_amount > 0) AS discounted_lines,
       CAST(sum(l.extended_price) AS DECIMAL(20,2)) AS extended_price,
       CAST(sum(l.discount_amount) AS DECIMAL(20,2)) AS discount_amount,
       CASE WHEN sum(l.extended_price) IS NULL OR sum(l.extended_price) = 0 THEN NULL
            ELSE CAST(sum(l.discount_amount) AS DOUBLE) / CAST(sum(l.extended_price) AS DOUBLE)
       END AS discount_rate
FROM {_SOLD} GROUP BY 1, 2"""

AVERAGE_TICKET_BY_CHANNEL_MONTH = """
WITH t AS (SELECT DISTINCT order_ticket_number, order_timestamp, order_channel
           FROM sales_order_headers WHERE order_timestamp IS NOT NULL),
tot AS (SELECT order_ticket_number, sum(net_sales_amount) AS total
        FROM sales_order_lines GROUP BY 1)
SELECT CAST(year(order_timestamp) AS INTEGER) AS year_number,
       CAST(month(order_timestamp) AS INTEGER) AS month_number, order_channel,
       count(*) AS tickets, CAST(sum(coalesce(total, 0)) AS DECIMAL(20,2)) AS net_sales,
       CAST(sum(coalesce(total, 0)) AS DOUBLE) / count(*) AS avg_ticket
FROM t LEFT JOIN tot USING (order_ticket_number) GROUP BY 1, 2, 3"""

TOP_MENU_ITEMS_BY_STORE_MONTH = f"""
WITH a AS (
  SELECT h.store_id, {_YM_TS}, l.menu_item_pos_code,
         CAST(coalesce(sum(l.net_sales_amount), 0) AS DECIMAL(20,2)) AS net_sales,
         CAST(sum(l.quantity_sold) AS DECIMAL(20,2)) AS quantity
  FROM {_SOLD}
  WHERE h.order_timestamp IS NOT NULL AND h.store_id IS NOT NULL
    AND l.menu_item_pos_code IS NOT NULL
  GROUP BY 1, 2, 3, 4),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY store_id, year_number, month_number
                                  ORDER BY net_sales DESC) AS INTEGER) AS sales_rank FROM a)
SELECT * FROM r WHERE sales_rank <= 10"""

MONTHLY_SALES_BY_MENU_CATEGORY = f"""{MART_CTES}
SELECT d.year_number, d.month_number, m.menu_item_category, m.menu_item_subcategory,
       count(*) AS lines,
       CAST(sum(f.quantity_sold) AS DECIMAL(20,2)) AS quantity_sold,
       CAST(sum(f.extended_price) AS DECIMAL(20,2)) AS extended_price,
       CAST(sum(f.discount_amount) AS DECIMAL(20,2)) AS discount_amount,
       CAST(sum(f.net_sales_amount) AS DECIMAL(20,2)) AS net_sales_amount,
       CAST(sum(f.unit_price) AS DOUBLE) / nullif(count(f.unit_price), 0) AS avg_unit_price
FROM fact_sales f JOIN dim_date d ON f.date_key = d.date_key
LEFT JOIN dim_menu_item m ON f.menu_item_key = m.menu_item_key
GROUP BY 1, 2, 3, 4"""

MONTHLY_PURCHASES_BY_VENDOR = f"""{MART_CTES}
SELECT d.year_number, d.month_number, v.vendor_name, count(*) AS lines,
       CAST(sum(f.quantity_ordered) AS DECIMAL(20,2)) AS quantity_ordered,
       CAST(sum(f.extended_price) AS DECIMAL(20,2)) AS extended_price,
       CAST(sum(f.discount_amount) AS DECIMAL(20,2)) AS discount_amount,
       CAST(sum(f.net_purchase_amount) AS DECIMAL(20,2)) AS net_purchase_amount,
       CAST(sum(f.unit_price) AS DOUBLE) / nullif(count(f.unit_price), 0) AS avg_unit_price
FROM fact_purchasing f JOIN dim_date d ON f.date_key = d.date_key
LEFT JOIN dim_vendor v ON f.vendor_key = v.vendor_key
GROUP BY 1, 2, 3"""

_BOUGHT = """purchase_order_lines l JOIN purchase_order_headers h ON l.po_number = h.po_number"""

PURCHASE_PRICE_VARIANCE = f"""
WITH b AS (
  SELECT l.product_primary_key, CAST(year(h.order_date) AS INTEGER) AS year_number,
         CAST(month(h.order_date) AS INTEGER) AS month_number,
         sum(l.quantity_ordered) AS quantity, sum(l.extended_price) AS spend
  FROM {_BOUGHT}
  WHERE l.product_primary_key IS NOT NULL AND h.order_date IS NOT NULL
  GROUP BY 1, 2, 3),
lp AS (SELECT primary_key, max(wholesale_price) AS list_price FROM master_product_list
       WHERE wholesale_price IS NOT NULL GROUP BY 1 HAVING count(DISTINCT wholesale_price) = 1),
x AS (SELECT b.*, lp.list_price,
             CASE WHEN quantity IS NULL OR quantity = 0 THEN NULL
                  ELSE CAST(spend AS DOUBLE) / CAST(quantity AS DOUBLE) END AS avg_paid
      FROM b LEFT JOIN lp ON b.product_primary_key = lp.primary_key)
SELECT product_primary_key, year_number, month_number,
       CAST(quantity AS DECIMAL(20,2)) AS quantity, CAST(spend AS DECIMAL(20,2)) AS spend,
       avg_paid, CAST(list_price AS DECIMAL(10,2)) AS list_price,
       CASE WHEN list_price IS NULL OR list_price = 0 OR avg_paid IS NULL THEN NULL
            ELSE avg_paid / CAST(list_price AS DOUBLE) - 1 END AS variance_ratio
FROM x"""

VENDOR_SPEND_SHARE = f"""
WITH a AS (
  SELECT CAST(year(h.order_date) AS INTEGER) AS year_number, h.vendor,
         count(DISTINCT l.po_number) AS purchase_orders, sum(l.net_purchase_amount) AS net
  FROM {_BOUGHT} WHERE h.order_date IS NOT NULL GROUP BY 1, 2),
t AS (SELECT *, sum(net) OVER (PARTITION BY year_number) AS total FROM a)
SELECT year_number, vendor, purchase_orders, CAST(net AS DECIMAL(20,2)) AS net_purchases,
       CASE WHEN total IS NULL OR total = 0 OR net IS NULL THEN NULL
            ELSE CAST(net AS DOUBLE) / CAST(total AS DOUBLE) END AS share
FROM t"""

_NORM = "trim(regexp_replace(replace(lower({c}), '.', ''), ' +', ' ', 'g'))"

VENDOR_NAME_MISMATCHES = f"""
WITH m AS (SELECT DISTINCT v AS name FROM (
             SELECT primary_vendor AS v FROM master_product_list
             UNION ALL SELECT secondary_vendor FROM master_product_list) WHERE v IS NOT NULL),
forms AS (SELECT {_NORM.format(c='name')} AS form, count(*) AS n, min(name) AS name
          FROM m GROUP BY 1),
p AS (SELECT vendor, count(*) AS purchase_orders FROM purchase_order_headers
      WHERE vendor IS NOT NULL AND vendor NOT IN (SELECT name FROM m) GROUP BY vendor)
SELECT p.vendor, p.purchase_orders, CASE WHEN f.n = 1 THEN f.name END AS normalized_match
FROM p LEFT JOIN forms f ON {_NORM.format(c='p.vendor')} = f.form"""

VENDOR_PRODUCT_BRIDGE = """
SELECT primary_vendor AS vendor_name, primary_key AS product_business_key,
       'primary' AS vendor_role
FROM master_product_list WHERE primary_vendor IS NOT NULL
UNION ALL
SELECT secondary_vendor, primary_key, 'secondary' FROM master_product_list
WHERE secondary_vendor IS NOT NULL"""

_STOCK = """
stock AS (
  SELECT h.store_id, l.item_primary_key, l.category, l.inventory_value, h.inventory_date,
         CAST(year(h.inventory_date) AS INTEGER) AS year_number,
         CAST(month(h.inventory_date) AS INTEGER) AS month_number
  FROM inventory_valuation_lines l JOIN inventory_valuation_headers h
    ON l.valuation_id = h.valuation_id
  WHERE h.inventory_date IS NOT NULL AND h.store_id IS NOT NULL),
last_count AS (
  SELECT store_id, year_number, month_number, max(inventory_date) AS count_date
  FROM stock GROUP BY 1, 2, 3),
closing AS (
  SELECT s.*, c.count_date FROM stock s JOIN last_count c
    ON s.store_id = c.store_id AND s.year_number = c.year_number
   AND s.month_number = c.month_number AND s.inventory_date = c.count_date),
balance AS (
  SELECT store_id, year_number, month_number, count_date,
         CAST(sum(inventory_value) AS DECIMAL(20,2)) AS closing_value, count(*) AS lines
  FROM closing GROUP BY 1, 2, 3, 4)"""

INVENTORY_BALANCE_BY_STORE_MONTH = f"WITH {_STOCK}\nSELECT * FROM balance"

INVENTORY_COUNT_GAPS = """
WITH h AS (SELECT * FROM inventory_valuation_headers
           WHERE store_id IS NOT NULL AND inventory_date IS NOT NULL),
span AS (SELECT store_id, min(inventory_date) AS lo, max(inventory_date) AS hi
         FROM h GROUP BY 1),
months AS (
  SELECT store_id, last_day(CAST(m AS DATE)) AS month_end FROM (
    SELECT store_id, unnest(generate_series(CAST(date_trunc('month', lo) AS TIMESTAMP),
                                            CAST(date_trunc('month', hi) AS TIMESTAMP),
                                            INTERVAL 1 MONTH)) AS m
    FROM span)),
cnt AS (SELECT store_id, last_day(inventory_date) AS month_end,
               count(DISTINCT valuation_id) AS counts FROM h GROUP BY 1, 2)
SELECT months.store_id, months.month_end, coalesce(cnt.counts, 0) AS counts
FROM months LEFT JOIN cnt ON months.store_id = cnt.store_id
                         AND months.month_end = cnt.month_end
WHERE coalesce(cnt.counts, 0) <> 1"""

_STORE_PURCHASES = f"""
store_purchases AS (
  SELECT h.store_id, l.product_primary_key, CAST(year(h.order_date) AS INTEGER) AS year_number,
         CAST(month(h.order_date) AS INTEGER) AS month_number, l.net_purchase_amount
  FROM {_BOUGHT} WHERE h.order_date IS NOT NULL AND h.store_id IS NOT NULL)"""

MONTHLY_COGS_BY_STORE = f"""WITH {_STOCK}, {_STORE_PURCHASES},
p AS (SELECT store_id, year_number, month_number, sum(net_purchase_amount) AS purchases
      FROM store_purchases GROUP BY 1, 2, 3),
x AS (SELECT b.store_id, b.year_number, b.month_number, b.closing_value, p.purchases,
             lag(b.closing_value) OVER (PARTITION BY b.store_id
                                        ORDER BY b.year_number, b.month_number) AS beginning
      FROM balance b LEFT JOIN p ON b.store_id = p.store_id AND b.year_number = p.year_number
                                AND b.month_number = p.month_number)
SELECT store_id, year_number, month_number,
       CAST(beginning AS DECIMAL(20,2)) AS beginning_inventory_value,
       CAST(purchases AS DECIMAL(20,2)) AS total_purchases_value,
       CAST(closing_value AS DECIMAL(20,2)) AS ending_inventory_value,
       CAST(beginning + purchases - closing_value AS DECIMAL(22,2)) AS monthly_cogs
FROM x"""

PRODUCT_USAGE_BY_MONTH = f"""WITH {_STOCK}, {_STORE_PURCHASES},
ending AS (SELECT store_id, item_primary_key, year_number, month_number,
                  sum(inventory_value) AS ending_value
           FROM closing WHERE item_primary_key IS NOT NULL GROUP BY 1, 2, 3, 4),
months AS (SELECT store_id, year_number, month_number,
                  lag(year_number) OVER (PARTITION BY store_id
                                         ORDER BY year_number, month_number) AS py,
                  lag(month_number) OVER (PARTITION BY store_id
                                          ORDER BY year_number, month_number) AS pm
           FROM balance),
p AS (SELECT store_id, product_primary_key, year_number, month_number,
             sum(net_purchase_amount) AS purchases
      FROM store_purchases WHERE product_primary_key IS NOT NULL GROUP BY 1, 2, 3, 4),
usage AS (
  SELECT e.store_id, e.item_primary_key, e.year_number, e.month_number,
         CAST(b.ending_value AS DECIMAL(20,2)) AS beginning_value,
         CAST(coalesce(p.purchases, 0) AS DECIMAL(20,2)) AS purchases_value,
         CAST(e.ending_value AS DECIMAL(20,2)) AS ending_value,
         CAST(b.ending_value + coalesce(p.purchases, 0) - e.ending_value AS DECIMAL(22,2))
           AS usage_value
  FROM ending e
  JOIN months mo ON e.store_id = mo.store_id AND e.year_number = mo.year_number
                AND e.month_number = mo.month_number
  LEFT JOIN ending b ON b.store_id = e.store_id AND b.item_primary_key = e.item_primary_key
                    AND b.year_number = mo.py AND b.month_number = mo.pm
  LEFT JOIN p ON p.store_id = e.store_id AND p.product_primary_key = e.item_primary_key
             AND p.year_number = e.year_number AND p.month_number = e.month_number)"""

NEGATIVE_USAGE_PRODUCTS = f"{PRODUCT_USAGE_BY_MONTH}\nSELECT * FROM usage WHERE usage_value < 0"
PRODUCT_USAGE_BY_MONTH = f"{PRODUCT_USAGE_BY_MONTH}\nSELECT * FROM usage"

MONTHLY_COGS_BY_CATEGORY = f"""
WITH inv AS (
  SELECT l.category, CAST(year(h.inventory_date) AS INTEGER) AS year_number,
         CAST(month(h.inventory_date) AS INTEGER) AS month_number,
         sum(l.inventory_value) AS ending
  FROM inventory_valuation_lines l JOIN inventory_valuation_headers h
    ON l.valuation_id = h.valuation_id
  WHERE h.inventory_date >= DATE '2023-01-01' AND h.inventory_date < DATE '2026-01-01'
  GROUP BY 1, 2, 3),
pur AS (
  SELECT l.category, CAST(year(h.order_date) AS INTEGER) AS year_number,
         CAST(month(h.order_date) AS INTEGER) AS month_number,
         sum(l.net_purchase_amount) AS purchases
  FROM {_BOUGHT}
  WHERE h.order_date >= DATE '2023-01-01' AND h.order_date < DATE '2026-01-01'
  GROUP BY 1, 2, 3),
x AS (
  SELECT inv.*, pur.purchases,
         lag(inv.ending) OVER (PARTITION BY inv.category
                               ORDER BY inv.year_number, inv.month_number) AS beginning
  FROM inv LEFT JOIN pur ON inv.category IS NOT DISTINCT FROM pur.category
                        AND inv.year_number = pur.year_number
                        AND inv.month_number = pur.month_number)
SELECT category, year_number, month_number,
       CAST(beginning AS DECIMAL(20,2)) AS beginning_inventory_value,
       CAST(purchases AS DECIMAL(20,2)) AS total_purchases_value,
       CAST(ending AS DECIMAL(20,2)) AS ending_inventory_value,
       CAST(beginning + purchases - ending AS DECIMAL(22,2)) AS monthly_cogs
FROM x"""

REFERENCE_SQL.update({
    "daily_sales_by_channel": DAILY_SALES_BY_CHANNEL,
    "hourly_sales_by_meal_period": HOURLY_SALES_BY_MEAL_PERIOD,
    "discount_rate_by_employee": DISCOUNT_RATE_BY_EMPLOYEE,
    "average_ticket_by_channel_month": AVERAGE_TICKET_BY_CHANNEL_MONTH,
    "top_menu_items_by_store_month": TOP_MENU_ITEMS_BY_STORE_MONTH,
    "monthly_sales_by_menu_category": MONTHLY_SALES_BY_MENU_CATEGORY,
    "monthly_purchases_by_vendor": MONTHLY_PURCHASES_BY_VENDOR,
    "purchase_price_variance": PURCHASE_PRICE_VARIANCE,
    "vendor_spend_share": VENDOR_SPEND_SHARE,
    "vendor_name_mismatches": VENDOR_NAME_MISMATCHES,
    "vendor_product_bridge": VENDOR_PRODUCT_BRIDGE,
    "inventory_balance_by_store_month": INVENTORY_BALANCE_BY_STORE_MONTH,
    "inventory_count_gaps": INVENTORY_COUNT_GAPS,
    "monthly_cogs_by_store": MONTHLY_COGS_BY_STORE,
    "product_usage_by_month": PRODUCT_USAGE_BY_MONTH,
    "negative_usage_products": NEGATIVE_USAGE_PRODUCTS,
    "monthly_cogs_by_category": MONTHLY_COGS_BY_CATEGORY,
})

_MENU_AT_SALE = """
sold AS (
  SELECT row_number() OVER () AS rid, l.order_ticket_number, l.line_number,
         l.menu_item_pos_code, l.unit_price, l.net_sales_amount,
         CAST(h.order_timestamp AS DATE) AS sale_date
  FROM sales_order_lines l JOIN sales_order_headers h
    ON l.order_ticket_number = h.order_ticket_number),
pairs AS (SELECT DISTINCT pos_code, business_key FROM menu_item_snapshots
          WHERE pos_code IS NOT NULL),
cnt AS (SELECT pos_code, count(*) AS candidates FROM pairs GROUP BY 1),
exports AS (SELECT DISTINCT business_key, extract_date, price, is_active
            FROM menu_item_snapshots),
x AS (SELECT s.*, p.business_key, c.candidates
      FROM sold s LEFT JOIN pairs p
        ON s.menu_item_pos_code = p.pos_code AND s.sale_date IS NOT NULL
      LEFT JOIN cnt c ON p.pos_code = c.pos_code),
st AS (SELECT x.rid, x.business_key, max(e.extract_date) AS d
       FROM x JOIN exports e ON e.business_key = x.business_key AND e.extract_date <= x.sale_date
       GROUP BY 1, 2),
at_sale AS (
  SELECT x.order_ticket_number, x.line_number, x.menu_item_pos_code, x.unit_price,
         x.net_sales_amount, x.sale_date, x.business_key AS menu_item_business_key,
         e.price AS menu_price, e.is_active AS menu_is_active, st.d AS extract_date,
         x.candidates
  FROM x LEFT JOIN st ON st.rid = x.rid AND st.business_key = x.business_key
  LEFT JOIN exports e ON e.business_key = st.business_key AND e.extract_date = st.d)"""

AS_OF_MENU_PRICE = f"""WITH {_MENU_AT_SALE}
SELECT order_ticket_number, line_number, menu_item_pos_code, sale_date, menu_item_business_key,
       menu_price, menu_is_active, extract_date
FROM at_sale"""

MENU_PRICE_MISMATCHES = f"""WITH {_MENU_AT_SALE}
SELECT order_ticket_number, line_number, menu_item_pos_code, sale_date, unit_price, menu_price,
       CAST(unit_price - menu_price AS DECIMAL(11,2)) AS difference
FROM at_sale
WHERE candidates = 1 AND sale_date IS NOT NULL
  AND (menu_price IS NULL OR unit_price IS DISTINCT FROM menu_price)"""

SALES_OF_INACTIVE_ITEMS = f"""WITH {_MENU_AT_SALE}
SELECT order_ticket_number, line_number, menu_item_business_key, sale_date,
       CASE WHEN extract_date IS NULL THEN 'no_export' ELSE 'inactive' END AS reason,
       net_sales_amount
FROM at_sale
WHERE candidates = 1 AND sale_date IS NOT NULL AND (menu_is_active IS NULL OR NOT menu_is_active)"""

ACTIVE_MENU_ITEMS_BY_DAY = """
WITH days AS (SELECT CAST(ts AS DATE) AS d
              FROM range(TIMESTAMP '2023-01-01', TIMESTAMP '2026-01-01', INTERVAL 1 DAY) r(ts)),
exports AS (SELECT DISTINCT business_key, extract_date, price, is_active
            FROM menu_item_snapshots),
st AS (SELECT days.d, e.business_key, max(e.extract_date) AS ed
       FROM days JOIN exports e ON e.extract_date <= days.d GROUP BY 1, 2)
SELECT st.d AS business_date, st.business_key AS menu_item_business_key, e.price
FROM st JOIN exports e ON e.business_key = st.business_key AND e.extract_date = st.ed
WHERE e.is_active"""

_TRACKED_SQL = ("pos_code", "menu_item_name", "category", "subcategory", "price", "description",
                "is_active", "is_vegetarian", "is_vegan", "is_gluten_free")

MENU_ITEM_HISTORY = f"""
WITH e AS (SELECT DISTINCT business_key, extract_date, {", ".join(_TRACKED_SQL)}
           FROM menu_item_snapshots),
m AS (SELECT *, lag(extract_date) OVER w AS prev_date,
             ({" AND ".join(f"(lag({c}) OVER w IS NOT DISTINCT FROM {c})" for c in _TRACKED_SQL)})
               AS same
      FROM e WINDOW w AS (PARTITION BY business_key ORDER BY extract_date)),
v AS (SELECT * FROM m WHERE prev_date IS NULL OR NOT same)
SELECT business_key AS menu_item_business_key, extract_date AS effective_date,
       lead(extract_date) OVER w AS expiration_date,
       lead(extract_date) OVER w IS NULL AS is_current,
       pos_code AS menu_item_pos_code, menu_item_name, category AS menu_item_category,
       subcategory AS menu_item_subcategory, price, description, is_active, is_vegetarian,
       is_vegan, is_gluten_free
FROM v WINDOW w AS (PARTITION BY business_key ORDER BY extract_date)"""

MENU_PRICE_CHANGES = """
WITH e AS (SELECT DISTINCT business_key, extract_date, price FROM menu_item_snapshots),
m AS (SELECT *, lag(price) OVER w AS old, lag(extract_date) OVER w AS pd
      FROM e WINDOW w AS (PARTITION BY business_key ORDER BY extract_date))
SELECT business_key AS menu_item_business_key, extract_date AS change_date, old AS old_price,
       price AS new_price,
       CASE WHEN old IS NULL OR price IS NULL OR old = 0 THEN NULL
            ELSE CAST(price AS DOUBLE) / CAST(old AS DOUBLE) - 1 END AS change_ratio
FROM m WHERE pd IS NOT NULL AND old IS DISTINCT FROM price"""


def _any_word(text: str, words: tuple[str, ...]) -> str:
    return "(" + " OR ".join(f"contains({text}, '{w}')" for w in words) + ")"


DIETARY_FLAG_CHECK = f"""{MART_CTES},
t AS (SELECT *, lower(coalesce(menu_item_name, '') || ' ' || coalesce(description, '')) AS txt
      FROM dim_menu_item),
f AS (SELECT menu_item_business_key, NOT {_any_word('txt', MEAT_SEAFOOD_KEYWORDS)} AS computed_vegetarian,
             NOT {_any_word('txt', MEAT_SEAFOOD_KEYWORDS)} AND NOT {_any_word('txt', DAIRY_EGG_KEYWORDS)} AS computed_vegan,
             NOT {_any_word('txt', GLUTEN_KEYWORDS)} AS computed_gluten_free,
             is_vegetarian, is_vegan, is_gluten_free FROM t)
SELECT * FROM f
WHERE computed_vegetarian IS DISTINCT FROM is_vegetarian OR computed_vegan IS DISTINCT FROM is_vegan
   OR computed_gluten_free IS DISTINCT FROM is_gluten_free"""

POS_CODE_CONFLICTS = f"""{MART_CTES},
c AS (SELECT menu_item_pos_code AS pos_code, count(DISTINCT menu_item_business_key) AS items,
             list_sort(list(DISTINCT menu_item_business_key)) AS business_keys
      FROM dim_menu_item WHERE menu_item_pos_code IS NOT NULL GROUP BY 1
      HAVING count(DISTINCT menu_item_business_key) >= 2)
SELECT c.pos_code, c.items, c.business_keys,
       (SELECT count(*) FROM sales_order_lines s WHERE s.menu_item_pos_code = c.pos_code)
         AS sales_lines
FROM c"""

REFERENCE_SQL.update({
    "as_of_menu_price": AS_OF_MENU_PRICE,
    "menu_price_mismatches": MENU_PRICE_MISMATCHES,
    "sales_of_inactive_items": SALES_OF_INACTIVE_ITEMS,
    "active_menu_items_by_day": ACTIVE_MENU_ITEMS_BY_DAY,
    "menu_item_history": MENU_ITEM_HISTORY,
    "menu_price_changes": MENU_PRICE_CHANGES,
    "dietary_flag_check": DIETARY_FLAG_CHECK,
    "pos_code_conflicts": POS_CODE_CONFLICTS,
})

_SOURCE_TESTS = (
    ("master_product_list", "primary_key", True),
    ("menu_item_snapshots", "business_key", False),
    ("purchase_order_headers", "po_number", True),
    ("purchase_order_lines", "po_number", False),
    ("inventory_valuation_headers", "valuation_id", True),
    ("inventory_valuation_lines", "valuation_id", False),
    ("sales_order_headers", "order_ticket_number", True),
    ("sales_order_lines", "order_ticket_number", False),
)


def _unique_sql(label: str, table: str, col: str) -> str:
    return (f"SELECT '{label}' AS t, '{col}' AS column_name, 'unique' AS check_name, "
            f"(SELECT count(*) FROM (SELECT {col} FROM {table} WHERE {col} IS NOT NULL "
            f"GROUP BY 1 HAVING count(*) > 1)) AS failures")


def _not_null_sql(label: str, table: str, col: str) -> str:
    return (f"SELECT '{label}' AS t, '{col}' AS column_name, 'not_null' AS check_name, "
            f"(SELECT count(*) FROM {table} WHERE {col} IS NULL) AS failures")


def _relationship_sql(label: str, table: str, col: str, parent: str) -> str:
    return (f"SELECT '{label}' AS t, '{col}' AS column_name, 'relationships' AS check_name, "
            f"(SELECT count(*) FROM {table} WHERE {col} IS NOT NULL AND {col} NOT IN "
            f"(SELECT {col} FROM {parent} WHERE {col} IS NOT NULL)) AS failures")


AUDIT_SOURCES = "SELECT t AS table_name, column_name, check_name, failures, failures = 0 AS passed " \
    "FROM (" + " UNION ALL ".join(
        part for table, col, unique in _SOURCE_TESTS
        for part in ([_unique_sql(table, table, col)] if unique else [])
        + [_not_null_sql(table, table, col)]) + ")"

_FACT_TESTS_SQL = (
    ("fact_sales", "sales_key", ("order_ticket_number",),
     (("date_key", "dim_date"), ("time_key", "dim_time_of_day"),
      ("employee_key", "dim_employee"), ("menu_item_key", "dim_menu_item"),
      ("channel_key", "dim_order_channel"), ("store_key", "dim_store_location"))),
    ("fact_purchasing", "purchasing_key", ("po_number",),
     (("date_key", "dim_date"), ("vendor_key", "dim_vendor"), ("product_key", "dim_product"),
      ("product_category_key", "dim_product_category"), ("employee_key", "dim_employee"),
      ("store_key", "dim_store_location"))),
    ("fact_inventory_valuation", "inventory_valuation_key",
     ("valuation_id", "counted_by_employee_key", "extended_by_employee_key"),
     (("date_key", "dim_date"), ("product_key", "dim_product"),
      ("product_category_key", "dim_product_category"), ("store_key", "dim_store_location"))),
)

AUDIT_FACTS = f"""{MART_CTES}
SELECT t AS model_name, column_name, check_name, failures, failures = 0 AS passed FROM (
""" + "\nUNION ALL ".join(
    part for fact, key, nn, rels in _FACT_TESTS_SQL
    for part in [_unique_sql(fact, fact, key), _not_null_sql(fact, fact, key)]
    + [_not_null_sql(fact, fact, c) for c in nn]
    + [_not_null_sql(fact, fact, c) for c, _ in rels]
    + [_relationship_sql(fact, fact, c, p) for c, p in rels]) + ")"

DUPLICATE_BUSINESS_KEYS = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, {c} AS key_value, count(*) AS occurrences FROM {t} "
    f"WHERE {c} IS NOT NULL GROUP BY 2 HAVING count(*) > 1"
    for t, c, unique in _SOURCE_TESTS if unique)

FACT_GRAIN_VIOLATIONS = f"""{MART_CTES}
""" + "\nUNION ALL ".join(
    f"SELECT '{fact}' AS fact_name, {key} AS fact_key, CAST(sum(c) AS BIGINT) AS copies, "
    f"count(*) AS distinct_rows FROM (SELECT *, count(*) AS c FROM {fact} GROUP BY ALL) "
    f"GROUP BY 2 HAVING sum(c) > 1"
    for fact, key, _, _ in _FACT_TESTS_SQL)

_DOCS = (
    ("sales_order_lines", "sales_order_headers", "order_ticket_number", "net_sales_amount"),
    ("purchase_order_lines", "purchase_order_headers", "po_number", "net_purchase_amount"),
    ("inventory_valuation_lines", "inventory_valuation_headers", "valuation_id",
     "inventory_value"),
)

LINES_WITHOUT_HEADER = "\nUNION ALL ".join(
    f"SELECT '{lines}' AS table_name, l.{num} AS document_number, count(*) AS orphan_lines, "
    f"CAST(sum(l.{amount}) AS DECIMAL(20,2)) AS orphan_amount FROM {lines} l "
    f"WHERE l.{num} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {headers} h "
    f"WHERE h.{num} = l.{num}) GROUP BY 2"
    for lines, headers, num, amount in _DOCS)

HEADERS_WITHOUT_LINES = "\nUNION ALL ".join(
    f"SELECT DISTINCT '{headers}' AS table_name, h.{num} AS document_number FROM {headers} h "
    f"WHERE h.{num} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {lines} l WHERE l.{num} = h.{num})"
    for lines, headers, num, _ in _DOCS)

EMPLOYEE_IDENTITY_CONFLICTS = """
WITH pairs AS (SELECT employee_id, employee_name FROM purchase_order_headers
               UNION ALL SELECT employee_id, employee_name FROM sales_order_headers),
inv AS (SELECT name, count(*) AS c FROM (
          SELECT counted_by AS name FROM inventory_valuation_headers
          UNION ALL SELECT extended_by FROM inventory_valuation_headers
          WHERE extended_by IS DISTINCT FROM counted_by)
        WHERE name IS NOT NULL GROUP BY 1),
names AS (SELECT employee_name, count(DISTINCT employee_id) AS variants, count(*) AS r
          FROM pairs WHERE employee_name IS NOT NULL GROUP BY 1
          HAVING count(DISTINCT employee_id) >= 2)
SELECT 'id_with_names' AS kind, employee_id AS value, count(DISTINCT employee_name) AS variants,
       count(*) AS header_rows
FROM pairs WHERE employee_id IS NOT NULL GROUP BY employee_id
HAVING count(DISTINCT employee_name) >= 2
UNION ALL
SELECT 'name_with_ids', n.employee_name, n.variants, n.r + coalesce(inv.c, 0)
FROM names n LEFT JOIN inv ON inv.name = n.employee_name"""


def _arithmetic_sql(table: str, doc: str, qty: str, net: str) -> str:
    measures = (qty, "unit_price", "extended_price", "discount_amount", net)
    missing = " OR ".join(f"{m} IS NULL" for m in measures)
    return f"""
SELECT {doc}, line_number, problem, expected_extended, expected_net FROM (
  SELECT {doc}, line_number,
         CASE WHEN {missing} THEN 'missing_value'
              WHEN extended_price <> round(unit_price * {qty}, 2) THEN 'extended'
              WHEN {net} <> extended_price - discount_amount THEN 'net' END AS problem,
         CAST(round(unit_price * {qty}, 2) AS DECIMAL(20,2)) AS expected_extended,
         CAST(extended_price - discount_amount AS DECIMAL(20,2)) AS expected_net
  FROM {table})
WHERE problem IS NOT NULL"""


SALES_LINE_ARITHMETIC_CHECK = _arithmetic_sql("sales_order_lines", "order_ticket_number",
                                              "quantity_sold", "net_sales_amount")
PURCHASE_LINE_ARITHMETIC_CHECK = _arithmetic_sql("purchase_order_lines", "po_number",
                                                 "quantity_ordered", "net_purchase_amount")

INVENTORY_VALUATION_CHECK = """
SELECT valuation_id, item_primary_key, inventory_value, expected_value,
       CAST(inventory_value - expected_value AS DECIMAL(22,2)) AS difference
FROM (SELECT *, CAST(round(item_amount * item_unit_value, 2) AS DECIMAL(21,2)) AS expected_value
      FROM inventory_valuation_lines)
WHERE expected_value IS NULL OR inventory_value IS NULL OR inventory_value <> expected_value"""

_LINE_COLS = ("order_ticket_number, line_number, menu_item_pos_code, menu_item_name, category, "
              "subcategory, quantity_sold, unit_price, extended_price, discount_amount, "
              "net_sales_amount")

DEDUPE_SALES_LINES = f"SELECT {_LINE_COLS}, count(*) AS copies FROM sales_order_lines GROUP BY ALL"

RENUMBER_ORDER_LINES = """
SELECT order_ticket_number,
       row_number() OVER (PARTITION BY order_ticket_number
                          ORDER BY line_number ASC NULLS FIRST,
                                   menu_item_pos_code ASC NULLS FIRST,
                                   quantity_sold ASC NULLS FIRST, unit_price ASC NULLS FIRST,
                                   extended_price ASC NULLS FIRST,
                                   discount_amount ASC NULLS FIRST,
                                   net_sales_amount ASC NULLS FIRST,
                                   menu_item_name ASC NULLS FIRST) AS new_line_number,
       line_number, menu_item_pos_code
FROM sales_order_lines"""

QUARANTINE_SALES_LINES = f"""
WITH f AS (
  SELECT {_LINE_COLS},
         CASE WHEN NOT EXISTS (SELECT 1 FROM sales_order_headers h
                               WHERE h.order_ticket_number = l.order_ticket_number)
                THEN 'no_header'
              WHEN quantity_sold IS NULL OR unit_price IS NULL OR extended_price IS NULL
                   OR discount_amount IS NULL OR net_sales_amount IS NULL THEN 'null_amount'
              WHEN NOT EXISTS (SELECT 1 FROM menu_item_snapshots m
                               WHERE m.pos_code = l.menu_item_pos_code) THEN 'unknown_pos_code'
         END AS reason
  FROM sales_order_lines l),
ok AS (SELECT {_LINE_COLS}, row_number() OVER (PARTITION BY {_LINE_COLS}) AS rn
       FROM f WHERE reason IS NULL)
SELECT {_LINE_COLS}, reason FROM f WHERE reason IS NOT NULL
UNION ALL
SELECT {_LINE_COLS}, 'duplicate_row' FROM ok WHERE rn > 1"""

REFERENCE_SQL.update({
    "audit_sources": AUDIT_SOURCES,
    "audit_facts": AUDIT_FACTS,
    "duplicate_business_keys": DUPLICATE_BUSINESS_KEYS,
    "fact_grain_violations": FACT_GRAIN_VIOLATIONS,
    "lines_without_header": LINES_WITHOUT_HEADER,
    "headers_without_lines": HEADERS_WITHOUT_LINES,
    "employee_identity_conflicts": EMPLOYEE_IDENTITY_CONFLICTS,
    "sales_line_arithmetic_check": SALES_LINE_ARITHMETIC_CHECK,
    "purchase_line_arithmetic_check": PURCHASE_LINE_ARITHMETIC_CHECK,
    "inventory_valuation_check": INVENTORY_VALUATION_CHECK,
    "dedupe_sales_lines": DEDUPE_SALES_LINES,
    "renumber_order_lines": RENUMBER_ORDER_LINES,
    "quarantine_sales_lines": QUARANTINE_SALES_LINES,
})

BUILD_MART = f"""{MART_CTES}
""" + "\nUNION ALL ".join(f"SELECT '{name}' AS model_name, count(*) AS row_count FROM {name}"
                          for name in MODEL_SQL)

WRITE_EXTRACTS = "SELECT * FROM sales_order_lines"

REFERENCE_SQL.update({"build_mart": BUILD_MART, "write_extracts": WRITE_EXTRACTS})

INVENTORY_TURNOVER_BY_CATEGORY = f"""WITH {_STOCK},
c AS (SELECT store_id, category, year_number * 12 + month_number AS m, inventory_value AS v FROM closing),
both_months AS (SELECT DISTINCT a.store_id, a.m FROM c a JOIN c b ON a.store_id = b.store_id AND a.m = b.m + 1),
held AS (
  SELECT c.category, t.m, c.m = t.m AS now, c.v FROM both_months t JOIN c
    ON c.store_id = t.store_id AND c.m IN (t.m, t.m - 1)),
ends AS (SELECT category, m, coalesce(sum(v) FILTER (NOT now), 0) AS beginning,
                coalesce(sum(v) FILTER (now), 0) AS ending FROM held GROUP BY 1, 2),
bought AS (
  SELECT l.category, t.m, sum(l.net_purchase_amount) AS purchases FROM {_BOUGHT}
  JOIN both_months t ON t.store_id = h.store_id AND t.m = year(h.order_date) * 12 + month(h.order_date)
  GROUP BY 1, 2),
x AS (SELECT e.*, coalesce(b.purchases, 0) AS purchases, beginning + coalesce(b.purchases, 0) - ending AS used
      FROM ends e LEFT JOIN bought b ON e.m = b.m AND e.category IS NOT DISTINCT FROM b.category)
SELECT category, (m - 1) // 12 AS year_number, (m - 1) % 12 + 1 AS month_number, beginning, purchases, ending,
       used, CASE WHEN used > 0 THEN CAST(beginning + ending AS DOUBLE) / 2 / CAST(used AS DOUBLE) END
FROM x"""

STORE_COGS_VS_SALES_BY_MONTH = f"""WITH cogs AS ({MONTHLY_COGS_BY_STORE}),
tickets AS (SELECT DISTINCT order_ticket_number AS id, store_id, year(order_timestamp) AS y,
                   month(order_timestamp) AS m FROM sales_order_headers),
sales AS (SELECT store_id, y, m, sum(net_sales_amount) AS net
          FROM sales_order_lines JOIN tickets ON id = order_ticket_number GROUP BY 1, 2, 3)
SELECT c.store_id, year_number, month_number, monthly_cogs, net,
       CASE WHEN net <> 0 THEN CAST(monthly_cogs AS DOUBLE) / CAST(net AS DOUBLE) END
FROM cogs c LEFT JOIN sales s ON c.store_id = s.store_id AND y = year_number AND m = month_number"""

# Every layer is compared with every later count of its product here.
FIFO_STOCK_VALUE = f"""WITH stocked AS (
  SELECT h.store_id, h.inventory_date AS day, l.* FROM inventory_valuation_lines l
  JOIN inventory_valuation_headers h ON h.valuation_id = l.valuation_id WHERE h.store_id IS NOT NULL),
counts AS (
  SELECT store_id, item_primary_key AS item, day, coalesce(sum(item_amount), 0) AS amount,
         sum(inventory_value) AS booked
  FROM stocked s WHERE item_primary_key IS NOT NULL AND day = (
    SELECT max(day) FROM stocked o WHERE o.store_id = s.store_id AND last_day(o.day) = last_day(s.day))
  GROUP BY 1, 2, 3),
layers AS (
  SELECT h.store_id, l.product_primary_key AS item, h.order_date AS bought, sum(l.quantity_ordered) AS q,
         sum(l.net_purchase_amount) AS cost
  FROM {_BOUGHT} WHERE l.quantity_ordered IS NOT NULL AND l.net_purchase_amount IS NOT NULL
  GROUP BY 1, 2, 3 HAVING sum(l.quantity_ordered) > 0),
met AS (
  SELECT c.*, q, cost, coalesce(sum(q) OVER (PARTITION BY c.store_id, c.item, day ORDER BY bought DESC
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS later
  FROM counts c LEFT JOIN layers l ON l.store_id = c.store_id AND l.item = c.item AND bought <= day),
used AS (SELECT *, CASE WHEN q IS NULL THEN 0 ELSE greatest(least(q, amount - later), 0) END AS part FROM met)
SELECT store_id, item, year(day), month(day), amount, booked, sum(part),
       coalesce(sum(CAST(part AS DOUBLE) * CAST(cost AS DOUBLE) / CAST(q AS DOUBLE)), 0)
FROM used GROUP BY store_id, item, day, amount, booked"""

SALES_BY_MENU_PRICE = """WITH exports AS (
  SELECT DISTINCT business_key, extract_date, pos_code, price, is_active FROM menu_item_snapshots),
dated AS (SELECT *, coalesce(lead(extract_date) OVER (PARTITION BY business_key ORDER BY extract_date),
                             last_day(extract_date) + 1) AS until FROM exports),
valid AS (
  SELECT * FROM dated WHERE is_active AND price IS NOT NULL AND pos_code IN (
    SELECT pos_code FROM menu_item_snapshots GROUP BY 1 HAVING count(DISTINCT business_key) = 1)),
sold AS (
  SELECT l.* , d FROM sales_order_lines l JOIN (
    SELECT DISTINCT order_ticket_number AS id, CAST(order_timestamp AS DATE) AS d FROM sales_order_headers)
  ON id = order_ticket_number),
spans AS (SELECT business_key, price, sum(until - extract_date) AS days FROM valid GROUP BY 1, 2),
sums AS (
  SELECT business_key, price, sum(quantity_sold) AS q, sum(net_sales_amount) AS net FROM valid v
  JOIN sold ON menu_item_pos_code = pos_code AND d >= extract_date AND d < until GROUP BY 1, 2)
SELECT s.business_key, s.price, CAST(days AS BIGINT), coalesce(q, 0), coalesce(net, 0),
       CAST(coalesce(q, 0) AS DOUBLE) / days
FROM spans s LEFT JOIN sums USING (business_key, price)"""

WEEKLY_PURCHASES_BY_STORE = """WITH orders AS (
  SELECT po_number, store_id, CAST(date_trunc('week', order_date) AS DATE) AS week
  FROM purchase_order_headers WHERE store_id IS NOT NULL AND order_date IS NOT NULL),
weeks AS (
  SELECT store_id, CAST(unnest(generate_series(CAST(min(week) AS TIMESTAMP), CAST(max(week) AS TIMESTAMP),
                                               INTERVAL 7 DAY)) AS DATE) AS week
  FROM orders GROUP BY 1)
SELECT w.store_id, w.week, count(DISTINCT o.po_number), coalesce(sum(l.net_purchase_amount), 0)
FROM weeks w LEFT JOIN orders o ON o.store_id = w.store_id AND o.week = w.week
LEFT JOIN purchase_order_lines l ON l.po_number = o.po_number GROUP BY 1, 2"""

REVALUE_LAST_COUNT = """WITH stocked AS (
  SELECT h.store_id, h.inventory_date, l.* FROM inventory_valuation_lines l
  JOIN inventory_valuation_headers h ON h.valuation_id = l.valuation_id
  WHERE h.store_id IS NOT NULL AND h.inventory_date IS NOT NULL),
prices AS (SELECT primary_key, min(wholesale_price) AS price FROM master_product_list
           GROUP BY 1 HAVING count(DISTINCT wholesale_price) = 1)
SELECT store_id, valuation_id, inventory_date, item_primary_key, item_amount, inventory_value, price,
       round(item_amount * price, 2), inventory_value - round(item_amount * price, 2)
FROM stocked s LEFT JOIN prices ON primary_key = item_primary_key
WHERE inventory_date = (SELECT max(inventory_date) FROM stocked o WHERE o.store_id = s.store_id)"""

_SINGLE_ITEMS = """single AS (
  SELECT pos_code AS code, min(business_key) AS item FROM menu_item_snapshots
  GROUP BY 1 HAVING count(DISTINCT business_key) = 1),
tickets AS (SELECT DISTINCT order_ticket_number AS id, store_id, CAST(order_timestamp AS DATE) AS day
            FROM sales_order_headers)"""

_COSTED = f"""{_SINGLE_ITEMS},
portions AS (SELECT DISTINCT menu_item_business_key AS item, product_primary_key AS product,
                    quantity_per_serving AS portion FROM recipes),
prices AS (SELECT primary_key, min(wholesale_price) AS price FROM master_product_list
           GROUP BY 1 HAVING count(DISTINCT wholesale_price) = 1),
servings AS (
  SELECT item, sum(portion * price) AS cost FROM portions LEFT JOIN prices ON primary_key = product
  GROUP BY 1 HAVING count(portion * price) = count(*)),
costed AS (
  SELECT t.*, s.item, quantity_sold AS q, net_sales_amount AS net, quantity_sold * s.cost AS cost
  FROM sales_order_lines JOIN tickets t ON id = order_ticket_number
  JOIN single ON code = menu_item_pos_code JOIN servings s ON s.item = single.item
  WHERE quantity_sold IS NOT NULL AND net_sales_amount IS NOT NULL)"""

THEORETICAL_FOOD_COST = f"""WITH ratios(store_id, y, m, cogs, net_sales, ratio) AS ({STORE_COGS_VS_SALES_BY_MONTH}),
{_COSTED},
found AS (SELECT r.store_id, r.y, r.m, r.ratio, coalesce(sum(c.cost), 0) AS cost, coalesce(sum(c.net), 0) AS net
          FROM ratios r LEFT JOIN costed c ON c.store_id = r.store_id AND year(day) = r.y AND month(day) = r.m
          GROUP BY 1, 2, 3, 4)
SELECT *, CAST(cost AS DOUBLE) / nullif(CAST(net AS DOUBLE), 0),
       ratio - CAST(cost AS DOUBLE) / nullif(CAST(net AS DOUBLE), 0) FROM found"""

MENU_ENGINEERING = f"""WITH {_COSTED},
latest AS (SELECT DISTINCT business_key, subcategory FROM menu_item_snapshots s WHERE extract_date = (
  SELECT max(extract_date) FROM menu_item_snapshots o WHERE o.business_key = s.business_key)),
items AS (
  SELECT year(day) AS y, item, subcategory, sum(q) AS q, sum(net) AS net, sum(net) - sum(cost) AS margin
  FROM costed JOIN latest ON business_key = item WHERE day IS NOT NULL GROUP BY 1, 2, 3 HAVING sum(q) > 0),
marked AS (
  SELECT *, 10 * CAST(q AS DECIMAL(16,2)) * count(*) OVER g >= 7 * sum(q) OVER g AS popular,
         CAST(margin AS DECIMAL(20,8)) * CAST(sum(q) OVER g AS DECIMAL(16,2))
           >= CAST(sum(margin) OVER g AS DECIMAL(20,8)) * CAST(q AS DECIMAL(16,2)) AS profitable
  FROM items WINDOW g AS (PARTITION BY y, subcategory))
SELECT y, item, subcategory, q, net, margin, CAST(margin AS DOUBLE) / CAST(q AS DOUBLE),
       CASE WHEN popular THEN CASE WHEN profitable THEN 'star' ELSE 'plowhorse' END
            WHEN profitable THEN 'puzzle' ELSE 'dog' END FROM marked"""

_FLOWS = f"""{_SINGLE_ITEMS},
flows AS (
  SELECT store_id AS store, product_primary_key AS product, order_date AS day, 'purchased' AS flow,
         CAST(quantity_ordered AS DECIMAL(38,6)) AS q FROM {_BOUGHT}
  UNION ALL SELECT to_store_id, product_primary_key, transfer_date, 'in', quantity FROM stock_transfers
  UNION ALL SELECT from_store_id, product_primary_key, transfer_date, 'out', quantity FROM stock_transfers
  UNION ALL SELECT store_id, product_primary_key, waste_date, 'wasted', quantity FROM waste_log
  UNION ALL SELECT store_id, product_primary_key, day, 'sold', quantity_sold * quantity_per_serving
  FROM sales_order_lines JOIN tickets ON id = order_ticket_number JOIN single ON code = menu_item_pos_code
  JOIN (SELECT DISTINCT menu_item_business_key, product_primary_key, quantity_per_serving FROM recipes)
    ON menu_item_business_key = item),
stocked AS (
  SELECT store_id AS store, item_primary_key AS product, inventory_date AS day, coalesce(sum(item_amount), 0) AS amount
  FROM inventory_valuation_lines l JOIN inventory_valuation_headers h ON l.valuation_id = h.valuation_id
  WHERE store_id IS NOT NULL GROUP BY 1, 2, 3)"""

PRODUCT_USAGE_BREAKDOWN = f"""WITH balances AS ({INVENTORY_BALANCE_BY_STORE_MONTH}), {_FLOWS},
periods AS (SELECT store_id, count_date,
                   lag(count_date) OVER (PARTITION BY store_id ORDER BY count_date) AS before FROM balances),
rows AS (
  SELECT p.*, e.product, b.amount AS beginning, e.amount AS ending FROM periods p
  JOIN stocked e ON e.store = store_id AND e.day = count_date
  JOIN stocked b ON b.store = store_id AND b.day = before AND b.product = e.product),
sums AS (
  SELECT store_id, r.product, count_date, beginning, ending,
         coalesce(sum(q) FILTER (flow = 'purchased'), 0) AS bought, coalesce(sum(q) FILTER (flow = 'in'), 0) AS come,
         coalesce(sum(q) FILTER (flow = 'out'), 0) AS gone, coalesce(sum(q) FILTER (flow = 'sold'), 0) AS sold,
         coalesce(sum(q) FILTER (flow = 'wasted'), 0) AS wasted
  FROM rows r LEFT JOIN flows f ON f.store = store_id AND f.product = r.product AND f.day > before
    AND f.day <= count_date GROUP BY 1, 2, 3, 4, 5)
SELECT store_id, product, count_date, beginning, bought, come, gone, ending,
       beginning + bought + come - gone - ending, sold, wasted,
       beginning + bought + come - gone - ending - sold - wasted FROM sums"""

SUGGESTED_PURCHASE_ORDERS = f"""WITH {_FLOWS},
counts AS (SELECT store, max(day) AS counted FROM stocked WHERE day < DATE '2025-12-15' GROUP BY 1),
moved AS (
  SELECT f.store, f.product, counted,
         coalesce(sum(q) FILTER (flow = 'sold' AND day >= DATE '2025-11-17'), 0) * 0.25 AS use,
         coalesce(sum(CASE WHEN flow IN ('purchased', 'in') THEN q ELSE -q END) FILTER (day > counted), 0) AS more
  FROM flows f JOIN counts c ON c.store = f.store
  WHERE day < DATE '2025-12-15' AND f.product IS NOT NULL GROUP BY 1, 2, 3),
expected AS (
  SELECT m.store, m.product, use, greatest(coalesce(amount, 0) + more, 0) AS stock FROM moved m
  LEFT JOIN stocked s ON s.store = m.store AND s.product = m.product AND s.day = counted),
vendors AS (SELECT primary_key, min(primary_vendor) AS vendor FROM master_product_list
            GROUP BY 1 HAVING count(DISTINCT primary_vendor) = 1)
SELECT store, product, vendor, use, stock, CAST(ceil(use - stock) AS BIGINT)
FROM expected LEFT JOIN vendors ON primary_key = product WHERE use > stock"""

REPRICE_SALES_LINES = f"""WITH {_SINGLE_ITEMS},
exports AS (SELECT DISTINCT business_key, extract_date, price FROM menu_item_snapshots),
sold AS (SELECT l.*, day, item FROM sales_order_lines l JOIN tickets ON id = order_ticket_number
         LEFT JOIN single ON code = menu_item_pos_code WHERE day IS NOT NULL),
priced AS (
  SELECT s.*, e.price, round(e.price * quantity_sold, 2) AS again
  FROM sold s ASOF LEFT JOIN exports e ON item = business_key AND day >= extract_date),
cents AS (
  SELECT *, CAST(again * 100 AS HUGEINT) * CAST(discount_amount * 100 AS HUGEINT) AS x,
         CAST(extended_price * 100 AS HUGEINT) AS p FROM priced),
discounted AS (
  SELECT *, CASE WHEN p <> 0 THEN
                   CAST(sign(x) * sign(p) * ((2 * abs(x) + abs(p)) // (2 * abs(p))) AS DECIMAL(30,2)) / 100
                 WHEN p = 0 AND discount_amount = 0 AND again IS NOT NULL THEN 0 END AS less FROM cents)
SELECT order_ticket_number, line_number, menu_item_pos_code, day, price, again, CAST(less AS DECIMAL(30,2)),
       again - CAST(less AS DECIMAL(30,2)), net_sales_amount,
       net_sales_amount - (again - CAST(less AS DECIMAL(30,2))) FROM discounted"""

REFERENCE_SQL.update({
    "theoretical_food_cost": THEORETICAL_FOOD_COST,
    "menu_engineering": MENU_ENGINEERING,
    "product_usage_breakdown": PRODUCT_USAGE_BREAKDOWN,
    "suggested_purchase_orders": SUGGESTED_PURCHASE_ORDERS,
    "reprice_sales_lines": REPRICE_SALES_LINES,
    "revalue_last_count": REVALUE_LAST_COUNT,
    "weekly_purchases_by_store": WEEKLY_PURCHASES_BY_STORE,
    "inventory_turnover_by_category": INVENTORY_TURNOVER_BY_CATEGORY,
    "store_cogs_vs_sales_by_month": STORE_COGS_VS_SALES_BY_MONTH,
    "fifo_stock_value": FIFO_STOCK_VALUE,
    "sales_by_menu_price": SALES_BY_MENU_PRICE,
})

VENDOR_PRICE_TREND = f"""WITH bought AS (
  SELECT l.product_primary_key, CAST(year(h.order_date) AS INTEGER) AS y,
         CAST(month(h.order_date) AS INTEGER) AS m, sum(l.extended_price) AS spend,
         sum(l.quantity_ordered) AS quantity
  FROM {_BOUGHT}
  WHERE l.product_primary_key IS NOT NULL AND h.order_date IS NOT NULL
    AND l.quantity_ordered IS NOT NULL AND l.extended_price IS NOT NULL
  GROUP BY 1, 2, 3),
paid AS (SELECT *, CASE WHEN quantity <> 0 THEN CAST(spend AS DOUBLE) / CAST(quantity AS DOUBLE) END AS price
         FROM bought),
base AS (SELECT product_primary_key, min(12 * y + m) AS month, arg_min(price, 12 * y + m) AS first_price
         FROM paid WHERE price > 0 GROUP BY 1)
SELECT p.product_primary_key, y, m, price,
       CASE WHEN 12 * y + m >= b.month THEN 100 * price / first_price END
FROM paid p LEFT JOIN base b ON p.product_primary_key = b.product_primary_key"""

REISSUE_PRODUCT_KEYS = """WITH numbered AS (
  SELECT *, CASE category
              WHEN 'Non-Alcoholic Beverage' THEN 'NAB' WHEN 'Alcoholic Beverage' THEN 'ALC'
              WHEN 'Dry Goods & Spices' THEN 'DRY' WHEN 'Frozen/Refrigerated Goods' THEN 'FRZ'
              WHEN 'Liquids/Pastes/Sauces' THEN 'LIQ' WHEN 'Produce & Meat' THEN 'PRD'
              WHEN 'Supplies' THEN 'SUP' END AS prefix,
         CAST(row_number() OVER (PARTITION BY category ORDER BY
           primary_key NULLS FIRST, item_name NULLS FIRST, subcategory NULLS FIRST,
           unit_of_measure NULLS FIRST, wholesale_price NULLS FIRST, primary_vendor NULLS FIRST,
           secondary_vendor NULLS FIRST, buy_method NULLS FIRST, description NULLS FIRST) AS VARCHAR) AS n
  FROM master_product_list)
SELECT primary_key, prefix || '-' || lpad(n, greatest(3, CAST(length(n) AS INTEGER)), '0'), category,
       item_name, wholesale_price
FROM numbered"""

DISCOUNT_OUTLIER_TICKETS = """WITH tickets AS (
  SELECT DISTINCT order_ticket_number, store_id, CAST(year(order_timestamp) AS INTEGER) AS y,
         CAST(month(order_timestamp) AS INTEGER) AS m
  FROM sales_order_headers WHERE order_timestamp IS NOT NULL),
sold AS (
  SELECT order_ticket_number, sum(extended_price) AS extended, coalesce(sum(discount_amount), 0) AS discount
  FROM sales_order_lines WHERE extended_price > 0 GROUP BY 1),
shares AS (
  SELECT t.*, extended, discount, CAST(discount AS DOUBLE) / CAST(extended AS DOUBLE) AS share
  FROM tickets t JOIN sold s ON t.order_ticket_number = s.order_ticket_number),
usual AS (
  SELECT *, avg(share) OVER month AS mean_share, stddev_pop(share) OVER month AS sd_share
  FROM shares WINDOW month AS (PARTITION BY store_id, y, m))
SELECT order_ticket_number, store_id, y, m, extended, discount, share, mean_share, sd_share
FROM usual WHERE share - (mean_share + 3 * sd_share) > 1e-9"""


def _failed_sql(fact: str, key: str, document: str, column: str, check: str, where: str) -> str:
    value = "CAST(NULL AS VARCHAR)" if check == "not_null" else f"CAST({column} AS VARCHAR)"
    return (f"SELECT '{fact}' AS model_name, '{column}' AS column_name, '{check}' AS check_name, "
            f"{key} AS fact_key, {document} AS document_number, {value} AS failing_value "
            f"FROM {fact} WHERE {where}")


FAILED_CHECK_ROWS = f"{MART_CTES}\n" + "\nUNION ALL ".join(
    part for fact, key, nn, rels in _FACT_TESTS_SQL
    for part in [_failed_sql(fact, key, nn[0], key, "unique",
                             f"{key} IN (SELECT {key} FROM {fact} GROUP BY 1 HAVING count(*) > 1)")]
    + [_failed_sql(fact, key, nn[0], c, "not_null", f"{c} IS NULL")
       for c in (key, *nn, *(c for c, _ in rels))]
    + [_failed_sql(fact, key, nn[0], c, "relationships",
                   f"{c} IS NOT NULL AND {c} NOT IN (SELECT {c} FROM {p} WHERE {c} IS NOT NULL)")
       for c, p in rels])


def _reconciled_sql(fact: str, day: str, lines: str, headers: str, document: str, amount: str) -> str:
    return f"""
SELECT '{fact}' AS fact_name, y, m, sum(source_rows), sum(orphans), sum(fact_rows), sum(source_amount),
       sum(fact_amount), sum(fact_amount) - sum(source_amount)
FROM (
  SELECT year(d) AS y, month(d) AS m, count(*) AS source_rows,
         count(*) FILTER (h.document IS NULL) AS orphans, 0 AS fact_rows,
         coalesce(sum({amount}), 0) AS source_amount, 0 AS fact_amount
  FROM {lines} l LEFT JOIN (
    SELECT {document} AS document, max(CASE WHEN CAST({day} AS DATE) BETWEEN DATE '2023-01-01'
                                       AND DATE '2025-12-31' THEN CAST({day} AS DATE) END) AS d
    FROM {headers} GROUP BY 1) h ON l.{document} = h.document
  GROUP BY 1, 2
  UNION ALL
  SELECT date_key // 10000, date_key // 100 % 100, 0, 0, count(*), 0, coalesce(sum({amount}), 0)
  FROM {fact} GROUP BY 1, 2)
GROUP BY y, m"""


RECONCILE_FACTS = f"{MART_CTES}" + "\nUNION ALL ".join(
    _reconciled_sql(fact, day, *documents) for fact, day, documents in zip(
        ("fact_sales", "fact_purchasing", "fact_inventory_valuation"),
        ("order_timestamp", "order_date", "inventory_date"), _DOCS, strict=True))

REFERENCE_SQL.update({
    "vendor_price_trend": VENDOR_PRICE_TREND,
    "reissue_product_keys": REISSUE_PRODUCT_KEYS,
    "discount_outlier_tickets": DISCOUNT_OUTLIER_TICKETS,
    "failed_check_rows": FAILED_CHECK_ROWS,
    "reconcile_facts": RECONCILE_FACTS,
})
