"""DuckDB queries over the input tables that give each streaming job's expected output once all input has arrived."""

from tillhouse.analytics.expected_sql import MART_ROWS, TOTALS
from tillhouse.plans.expected_sql import VALID_ITEM_LINES
from tillhouse.schemas import ITEM

EXPORT_LEDGER = f"""
SELECT file_name, count(*) AS n_lines, count(item_id) AS n_valid,
       count(*) FILTER (line_no <> 1 AND item_id IS NULL) AS n_invalid,
       coalesce(sum(line_total), 0)::DECIMAL(22,2) AS total_amount, max(modified_at) AS max_modified_at
FROM salesorderitem_csv LEFT JOIN ({VALID_ITEM_LINES}) USING (file_name, line_no) GROUP BY file_name"""

ENRICHED_ORDER_VERSIONS = """
SELECT o.*, c.id IS NOT NULL AS known_customer, first_name || ' ' || last_name AS customer_name,
       gender AS customer_gender, email AS customer_email
FROM (FROM (SELECT DISTINCT id, customer_id, modified_at, order_total FROM raw_salesorder)
      WHERE COLUMNS(*) IS NOT NULL) o
LEFT JOIN stored_customer c ON c.id = o.customer_id"""

CURRENT_ORDER_TOTALS = """
WITH headers AS (
        FROM (SELECT id AS order_id, modified_at, order_total FROM raw_salesorder) WHERE COLUMNS(*) IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY modified_at DESC, order_total) = 1),
     items AS (
        FROM (SELECT item_id, order_id, modified_at, line_total FROM raw_salesorderitem)
        WHERE COLUMNS(*) IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY modified_at DESC, order_id, line_total) = 1)
SELECT order_id, order_total, count(item_id) AS n_items, coalesce(sum(line_total), 0)::DECIMAL(22,2) AS items_total
FROM headers FULL JOIN items USING (order_id) GROUP BY ALL"""

DEFECTS_PER_WINDOW = f"""
SELECT to_timestamp(floor(epoch(modified_at) / 21600) * 21600) AS window_start, count(*) AS n_rows,
       count(*) FILTER (has_null) AS n_null, count(*) FILTER (is_negative) AS n_negative,
       count(*) FILTER (is_backwards) AS n_time_order,
       count(*) FILTER (NOT (has_null OR is_negative OR is_backwards)) AS n_valid
FROM (SELECT modified_at, {" OR ".join(f"{name} IS NULL" for name in ITEM.names)} AS has_null,
             qty_ordered < 0 OR price < 0 OR line_total < 0 AS is_negative,
             modified_at < created_at AS is_backwards
      FROM raw_salesorderitem)
GROUP BY window_start"""

MONTHLY_SUMMARY = f"SELECT strftime(month_start, '%Y-%m') AS month, {TOTALS} FROM {MART_ROWS} GROUP BY month_start"

CUSTOMER_TOTALS = f"""
SELECT customer_id, first(customer_name ORDER BY order_created_at DESC, customer_name) AS customer_name,
       min(order_created_at) AS first_order_at, max(order_created_at) AS last_order_at,
       count(DISTINCT order_id) AS frequency, sum(cents) / 100 AS monetary
FROM {MART_ROWS} GROUP BY customer_id"""
