"""DuckDB reference queries that compute the expected results of the exact analyses from the input tables."""

from itertools import combinations

from tillhouse.functions.expected_sql import cents, clean_text, union_all, to_utc
from tillhouse.quality.expected_sql import INVALID_MART_ROWS
from tillhouse.schemas import MART

_MEASURES = (
    "order_total",
    "total_qty_ordered",
    "item_price",
    "item_qty_order",
    "item_unit_total",
)

MART_ROWS = f"""(
    SELECT *, {cents("item_unit_total")} AS cents, {to_utc("order_created_at")}::DATE AS order_date,
           date_trunc('month', order_date)::DATE AS month_start, date_trunc('week', order_date)::DATE AS monday,
           lower(string_split(customer_email, '@')[-1]) AS email_domain
    FROM sales_order_item_flat)"""

TOTALS = """sum(cents) / 100 AS total_sales, count(DISTINCT order_id) AS total_orders,
            sum(item_qty_order)::BIGINT AS total_qty"""

# ---- Sales over time

MONTHLY_SALES = f"""
SELECT strftime(month_start, '%Y-%m') AS order_month, {TOTALS}, month_start AS order_month_start
FROM {MART_ROWS} GROUP BY month_start"""

WEEKLY_SALES = f"""
SELECT monday || '/' || (monday + 6) AS order_week, {TOTALS}, monday AS order_week_start
FROM {MART_ROWS} GROUP BY monday"""

SALES_TREND = f"""
SELECT 'Monthly' AS grain, month_start AS period_start, {TOTALS} FROM {MART_ROWS} GROUP BY month_start
UNION ALL SELECT 'Weekly', monday, {TOTALS} FROM {MART_ROWS} GROUP BY monday"""

WEEKDAY_SALES = f"""
SELECT * RENAME (total_qty AS total_items) FROM (
    SELECT dayname(order_date) AS order_day_of_week, isodow(order_date)::INT AS position, {TOTALS}
    FROM {MART_ROWS} GROUP BY ALL)"""

LOCAL_TIME_SALES = f"""
SELECT rpad(dayname(clock), 9, ' ') AS day_of_week, hour(clock)::INT AS local_hour, count(*) AS n_rows,
       sum(item_qty_order)::BIGINT AS total_qty, sum(cents) / 100 AS total_sales,
       count(*) FILTER (clock::DATE <> order_date) AS n_other_utc_date
FROM (SELECT *, {to_utc("order_created_at")} + INTERVAL 4 HOUR AS clock FROM {MART_ROWS}) GROUP BY ALL"""


def _date_spine(relation: str) -> str:
    return f"""(SELECT first + unnest(range(last - first + 1))::INT AS order_date
                FROM (SELECT min(order_date) AS first, max(order_date) AS last FROM {relation}))"""


ROLLING_DAILY_SALES = f"""
SELECT order_date, total / 100 AS daily_sales,
       avg(total) OVER (ORDER BY order_date ROWS 6 PRECEDING) / 100 AS rolling_7d
FROM (SELECT order_date, coalesce(sum(cents), 0) AS total
      FROM {_date_spine(MART_ROWS)} LEFT JOIN {MART_ROWS} USING (order_date) GROUP BY order_date)"""

ROLLING_WEEKLY_SALES = f"""
SELECT order_week_start, total_sales,
       avg(total_sales) OVER (ORDER BY order_week_start ROWS 3 PRECEDING) AS rolling_4w
FROM ({WEEKLY_SALES})"""

# ---- Customers

_ACTIVITY = f"""(
    SELECT customer_id, customer_name, max(order_created_at) AS last_order_date,
           count(DISTINCT order_id) AS frequency, sum(cents)::BIGINT AS spend,
           (max(max(order_date)) OVER () - max(order_date))::INT AS recency_days
    FROM {MART_ROWS} GROUP BY customer_id, customer_name)"""


def _quintile_bin(column: str) -> str:
    """Return SQL for the zero-based quintile bin of an integer column.

    Scaling by 5 makes the quintile edges integers, so rounding them removes all floating-point error.
    """
    quintiles = f"quantile_cont(5 * {column}::BIGINT, [0, 0.2, 0.4, 0.6, 0.8, 1])"
    edges = f"SELECT DISTINCT round(unnest({quintiles})) AS edge FROM activity"
    return f"greatest((SELECT count(*) FROM ({edges}) WHERE edge < 5 * own.{column}) - 1, 0)"


CUSTOMER_SCORES = f"""
WITH activity AS {_ACTIVITY},
     binned AS (
        SELECT *, {_quintile_bin("recency_days")} AS r, {_quintile_bin("frequency")} AS f,
               {_quintile_bin("spend")} AS m
        FROM activity own)
SELECT customer_id, customer_name, last_order_date, frequency, spend / 100 AS monetary, recency_days,
       (5 - r)::INT AS r_score, (f + 1)::INT AS f_score, (m + 1)::INT AS m_score,
       100 * r_score + 10 * f_score + m_score AS rfm_score,
       CASE WHEN rfm_score <= 100 THEN 'At Risk' WHEN rfm_score <= 200 THEN 'Needs Attention'
            WHEN rfm_score <= 400 THEN 'Potential Loyalist' WHEN rfm_score <= 500 THEN 'Loyal Customers'
            ELSE 'Champions' END AS segment,
       monetary / frequency AS avg_order_value, avg_order_value * frequency AS cltv_score
FROM binned"""

SEGMENT_COUNTS = f"""
SELECT position, segment, count(customer_id) AS n_customers,
       coalesce(sum({cents("monetary")}), 0) / 100 AS total_sales
FROM (VALUES (1, 'Champions'), (2, 'Loyal Customers'), (3, 'Potential Loyalist'), (4, 'Needs Attention'),
             (5, 'At Risk')) segments(position, segment)
LEFT JOIN ({CUSTOMER_SCORES}) USING (segment) GROUP BY ALL"""

TOP_CUSTOMERS = union_all(
    f"""SELECT '{ranking}' AS ranking,
               (row_number() OVER (ORDER BY {sort_col} DESC, customer_id, customer_name))::INT AS position,
               customer_id, customer_name, frequency, spend / 100 AS monetary,
               monetary / frequency AS avg_order_value
        FROM {_ACTIVITY} QUALIFY position <= {limit}"""
    for ranking, sort_col, limit in (
        ("frequency", "frequency", 10),
        ("monetary", "spend", 10),
        ("cltv", "spend", 5),
    )
)

GENDER_SHARES = f"""
SELECT customer_gender, count(*) AS n_rows, count(*) / sum(count(*)) OVER () AS share,
       count(DISTINCT order_id) AS n_orders, sum({cents("order_total")}) / 100 / count(*) AS avg_order_total
FROM sales_order_item_flat WHERE customer_gender IS NOT NULL GROUP BY customer_gender"""

TOP_EMAIL_DOMAINS = f"""
SELECT (row_number() OVER (ORDER BY count(*) DESC, email_domain))::INT AS position, email_domain,
       count(*) AS n_rows, count(DISTINCT customer_id) AS n_customers
FROM {MART_ROWS} GROUP BY email_domain QUALIFY position <= 10"""

COHORT_RETENTION = f"""
WITH firsts AS (SELECT customer_id, min(month_start) AS cohort FROM {MART_ROWS} GROUP BY customer_id),
     sizes AS (SELECT cohort, count(*) AS cohort_size FROM firsts GROUP BY cohort)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, date_diff('month', cohort, month_start)::INT AS months_since,
       cohort_size, count(DISTINCT customer_id) AS n_active, n_active / cohort_size AS retention,
       sum(cents) / 100 AS total_sales
FROM {MART_ROWS} JOIN firsts USING (customer_id) JOIN sizes USING (cohort)
GROUP BY cohort, month_start, cohort_size"""

# ---- Orders

NESTED_ORDERS = f"""
SELECT order_id, min(order_date) AS order_date, sum(item_qty_order)::BIGINT AS order_size,
       first(customer_gender ORDER BY item_id) FILTER (customer_gender IS NOT NULL) AS customer_gender,
       count(*)::INT AS n_lines, first(product_id ORDER BY item_id) AS first_product_id,
       list(struct_pack(item_id, product_id, product_sku, item_qty_order) ORDER BY item_id) AS lines
FROM {MART_ROWS} GROUP BY order_id"""

ORDER_SIZE_BREAKDOWN = f"""
WITH baskets AS ({NESTED_ORDERS}),
     week AS (SELECT dayname(day) AS label, isodow(day)::INT AS position
              FROM range(DATE '2024-01-01', DATE '2024-01-08', INTERVAL 1 DAY) t(day))
SELECT 'gender' AS dimension, customer_gender AS label, NULL::INT AS position, count(*) AS n_orders,
       avg(order_size) AS avg_order_size
FROM baskets WHERE customer_gender IS NOT NULL GROUP BY customer_gender
UNION ALL
SELECT 'weekday', label, position, count(order_id), avg(order_size)
FROM week LEFT JOIN baskets ON isodow(order_date) = position GROUP BY label, position"""

ROLLING_ORDER_SIZE = f"""
WITH baskets AS ({NESTED_ORDERS}),
     days AS (SELECT order_date, count(order_id) AS n_orders, coalesce(avg(order_size), 0) AS avg_order_size
              FROM {_date_spine("baskets")} LEFT JOIN baskets USING (order_date) GROUP BY order_date)
SELECT *, avg(avg_order_size) OVER (ORDER BY order_date ROWS 6 PRECEDING) AS rolling_7d,
       avg(avg_order_size) OVER (ORDER BY order_date ROWS 29 PRECEDING) AS rolling_30d
FROM days"""

# ---- Products

RANKED_PRODUCTS = f"""
SELECT product_id, product_name, sum(item_qty_order)::BIGINT AS total_qty_sold, sum(cents) / 100 AS total_revenue,
       row_number() OVER (ORDER BY sum(item_qty_order) DESC, product_id, product_name) AS qty_rank,
       row_number() OVER (ORDER BY sum(cents) DESC, product_id, product_name) AS revenue_rank
FROM {MART_ROWS} GROUP BY product_id, product_name"""

UNLABELLED_TOP_PRODUCTS = union_all(
    f"""SELECT '{ranking}' AS ranking, {rank_col}::INT AS position, * EXCLUDE (qty_rank, revenue_rank)
        FROM ({RANKED_PRODUCTS}) WHERE {rank_col} <= 10"""
    for ranking, rank_col in (("quantity", "qty_rank"), ("revenue", "revenue_rank"))
)

PRODUCT_GROUPS = f"""
WITH RECURSIVE
     listings AS (SELECT DISTINCT product_id, nullif({clean_text("product_sku")}, '') AS sku
                  FROM raw_salesorderitem WHERE product_id IS NOT NULL),
     reached(product_id, other_id) AS (
        SELECT product_id, product_id FROM listings
        UNION
        SELECT reached.product_id, b.product_id
        FROM reached JOIN listings a ON a.product_id = other_id JOIN listings b ON b.sku = a.sku),
     members AS (SELECT product_id, min(other_id) AS group_id, count(*) AS group_size FROM reached GROUP BY 1),
     skus AS (SELECT group_id, count(DISTINCT sku) AS n_skus
              FROM members JOIN listings USING (product_id) GROUP BY group_id)
SELECT product_id, group_id, group_size, n_skus FROM members JOIN skus USING (group_id)"""

# ---- Features and distributions

MART_FEATURES = f"""
SELECT item_id, order_id, order_date, strftime(order_date, '%Y-%m') AS order_month,
       dayname(order_date) AS order_day_of_week, hour({to_utc("order_created_at")})::INT AS order_hour,
       monday || '/' || (monday + 6) AS order_week,
       5 * cents > round(quantile_cont(5 * cents, 0.8) OVER ()) AS high_value_item,
       item_unit_total > 100 AS over_100, email_domain,
       (dense_rank() OVER (ORDER BY coalesce(customer_gender, 'Unknown')) - 1)::INT AS gender_encoded
FROM {MART_ROWS}"""

MEASURE_SUMMARIES = union_all(
    f"""SELECT '{scope}' AS scope, '{name}' AS column_name, count(*) AS n, avg(v) AS mean, stddev_samp(v) AS std,
               min(v) AS min_value, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS median,
               quantile_cont(v, 0.75) AS q75, max(v) AS max_value
        FROM (SELECT {name}::DOUBLE AS v FROM sales_order_item_flat WHERE {condition})"""
    for scope, condition in (
        ("all", "true"),
        ("nonzero", f"0 NOT IN ({', '.join(_MEASURES)})"),
    )
    for name in _MEASURES
)

LARGEST_TOTALS_HISTOGRAM = f"""
WITH largest AS (SELECT cents FROM {MART_ROWS} ORDER BY cents DESC LIMIT 100),
     spread AS (SELECT if(min(cents) = max(cents), 50, 0) AS pad, min(cents) - pad AS lo, max(cents) + pad AS hi
                FROM largest HAVING count(*) > 0),
     bins AS (SELECT lo, hi, unnest(range(50)) AS k FROM spread)
SELECT k::INT AS bin_no, (lo + (hi - lo) * k / 50) / 100 AS bin_start,
       (lo + (hi - lo) * (k + 1) / 50) / 100 AS bin_end,
       (SELECT count(*) FROM largest
        WHERE 50 * (cents - lo) >= k * (hi - lo) AND (50 * (cents - lo) < (k + 1) * (hi - lo) OR k = 49)
       ) AS n_values
FROM bins"""

HIGHEST_PRICES_BOX = f"""
WITH highest AS (SELECT {cents("item_price")} AS v FROM sales_order_item_flat ORDER BY v DESC LIMIT 100),
     fenced AS (SELECT v, quantile_cont(v, 0.25) OVER () AS a, quantile_cont(v, 0.75) OVER () AS b,
                       a - 1.5 * (b - a) AS low, b + 1.5 * (b - a) AS high FROM highest)
SELECT count(*) AS n, avg(v) / 100 AS mean, a / 100 AS q25, quantile_cont(v, 0.5) / 100 AS median, b / 100 AS q75,
       least(min(v) FILTER (v BETWEEN low AND high), a) / 100 AS low_whisker,
       greatest(max(v) FILTER (v BETWEEN low AND high), b) / 100 AS high_whisker,
       count(*) FILTER (v < low) AS n_low_outliers, count(*) FILTER (v > high) AS n_high_outliers
FROM fenced GROUP BY a, b"""

_PRICE_FIT = """(
    SELECT count(*) AS n, regr_intercept(y, x) AS a, regr_slope(y, x) AS b, regr_sxx(y, x) AS sxx,
           if(min(y) < max(y), regr_r2(y, x), NULL) AS r_squared, avg(x) AS mean, min(x) AS lo, max(x) AS hi,
           greatest(regr_syy(y, x) - b * regr_sxy(y, x), 0) / (n - 2) AS variance
    FROM (SELECT item_price AS x, item_unit_total AS y FROM sales_order_item_flat) HAVING lo < hi)"""

PRICE_REGRESSION = union_all(
    f"""SELECT '{term}' AS term, {estimate} AS coefficient, sqrt(variance * ({variance_factor})) AS std_error,
               coefficient / nullif(std_error, 0) AS t_value, n, r_squared, sqrt(variance) AS residual_std
        FROM {_PRICE_FIT} WHERE n >= 3"""
    for term, estimate, variance_factor in (
        ("const", "a", "1 / n + mean * mean / sxx"),
        ("item_price", "b", "1 / sxx"),
    )
)

PRICE_REGRESSION_LINE = f"""
SELECT k::INT AS point_no, lo + (hi - lo) * k / 99 AS item_price, a + b * item_price AS predicted_total
FROM (SELECT *, unnest(range(100)) AS k FROM {_PRICE_FIT})"""

# ---- Pairwise statistics


def _mean_rank(column: str) -> str:
    return f"rank() OVER (ORDER BY {column}) + (count(*) OVER (PARTITION BY {column}) - 1) / 2"


RANK_CORRELATIONS = union_all(
    f"""SELECT '{a}' AS column_a, '{b}' AS column_b, if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS rho
        FROM (SELECT {_mean_rank(a)} AS x, {_mean_rank(b)} AS y FROM sales_order_item_flat)"""
    for a, b in combinations(_MEASURES, 2)
)


def _histogram_axis(axis: str, column: str) -> str:
    value = cents(f"{column}::DOUBLE")
    low = f"min({value}) OVER ()"
    span = f"greatest(max({value}) OVER () - min({value}) OVER (), 1)"
    return f"""'{column}' AS column_{axis}, least(({value} - {low}) * 50 // {span}, 49)::INT AS bin_{axis},
               ({low} + bin_{axis} * {span} / 50) / 100 AS start_{axis}"""


PAIR_HISTOGRAMS = union_all(
    f"SELECT *, count(*) AS n_rows FROM (SELECT {_histogram_axis('a', a)}, {_histogram_axis('b', b)} FROM {MART_ROWS}) GROUP BY ALL"
    for a, b in combinations(_MEASURES, 2)
)

# ---- Column profiles


def _column_profile(column: str, data_type: str) -> str:
    kind = (
        "id"
        if column.endswith("_id")
        else {"timestamp": "time", "string": "text"}.get(data_type, "number")
    )
    numeric_expr = "v::DOUBLE" if kind == "number" else "NULL::DOUBLE"
    length_expr = "length(v)::INT" if kind == "text" else "NULL::INT"
    time_expr = "v" if kind == "time" else "NULL::TIMESTAMPTZ"
    return f"""
    SELECT '{column}' AS column_name, '{kind}' AS kind, count(*) AS n_rows, count(*) - count(v) AS n_null,
           count(DISTINCT v) AS n_distinct, count(v) FILTER (copies = 1) AS n_once,
           {"count(*) FILTER (v = 0)" if kind == "number" else "NULL::BIGINT"} AS n_zero,
           min({numeric_expr}) AS min_value, max({numeric_expr}) AS max_value, avg({numeric_expr}) AS mean,
           min({length_expr}) AS min_length, max({length_expr}) AS max_length, avg({length_expr}) AS mean_length,
           min({time_expr}) AS min_time, max({time_expr}) AS max_time
    FROM (SELECT {column} AS v, count(*) OVER (PARTITION BY {column}) AS copies FROM sales_order_item_flat)"""


COLUMN_PROFILES = union_all(
    _column_profile(field.name, field.dataType.typeName()) for field in MART
)

MOST_FREQUENT_VALUES = union_all(
    f"""SELECT '{field.name}' AS column_name,
               (row_number() OVER (ORDER BY count(*) DESC, {field.name}::VARCHAR))::INT AS position,
               {field.name}::VARCHAR AS value, count(*) AS n_rows,
               count(*) / (SELECT count(*) FROM sales_order_item_flat) AS share
        FROM sales_order_item_flat WHERE {field.name} IS NOT NULL GROUP BY {field.name} QUALIFY position <= 10"""
    for field in MART
    if field.dataType.typeName() not in ("double", "timestamp")
)

# ---- Analysis job

_OUTPUT_TOTALS = union_all(
    f"SELECT '{name}', count(*), coalesce(sum({cents(sales_col)}), 0) / 100, {orders_expr}::BIGINT FROM ({query})"
    for name, query, sales_col, orders_expr in (
        ("mart_features", "FROM sales_order_item_flat", "item_unit_total", "NULL"),
        ("customer_rfm", CUSTOMER_SCORES, "monetary", "coalesce(sum(frequency), 0)"),
        (
            "sales_monthly",
            MONTHLY_SALES,
            "total_sales",
            "coalesce(sum(total_orders), 0)",
        ),
        (
            "monthly_sales_summary",
            MONTHLY_SALES,
            "total_sales",
            "coalesce(sum(total_orders), 0)",
        ),
        ("sales_weekly", WEEKLY_SALES, "total_sales", "coalesce(sum(total_orders), 0)"),
    )
)

ANALYSIS_CONTROL_TOTALS = f"""
SELECT 'invalid_rows' AS output_name, count(*) AS n_rows, NULL::DOUBLE AS total_sales, NULL::BIGINT AS total_orders
FROM ({INVALID_MART_ROWS})
UNION ALL FROM ({_OUTPUT_TOTALS}) WHERE NOT EXISTS ({INVALID_MART_ROWS})"""

PRODUCT_PAIRS = """
WITH baskets AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS n, count(DISTINCT order_id) OVER () AS total
                 FROM (SELECT DISTINCT order_id, product_id FROM sales_order_item_flat))
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n_orders, a.n AS n_orders_a, b.n AS n_orders_b,
       count(*) / a.total AS support, count(*) / a.n AS confidence_ab, count(*) / b.n AS confidence_ba,
       count(*) * a.total / (a.n * b.n) AS lift
FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.n, b.n, a.total HAVING count(*) >= 2"""
