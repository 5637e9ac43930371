"""Expected results of the load jobs with default parameters, as DuckDB SQL over the input tables."""

from tillhouse.functions.expected_sql import (
    at,
    clean_text,
    normalise_gender,
    is_email,
    union_all,
    to_utc,
    in_time_window,
)
from tillhouse.schemas import CUSTOMER, ITEM, LOAD_AUDIT, MART, ORDER, PRODUCT

# ---- Source load


def _split_lines(table: str) -> str:
    quoted_pattern = '"(?:[^"]|"")*"'
    return rf"""
    SELECT file_name, line_no, list_transform(
        regexp_extract_all(regexp_replace(line, '\r$', '') || ',', '({quoted_pattern}|[^,]*),', 1),
        lambda x: CASE WHEN regexp_full_match(x, '{quoted_pattern}') THEN replace(x[2:-2], '""', '"')
                       WHEN x <> '\N' THEN x END) AS f
    FROM {table}_csv WHERE line_no <> 1"""


def _number(field: str, pattern: str, sql_type: str) -> str:
    return f"CASE WHEN regexp_full_match({field}, '{pattern}') THEN TRY_CAST({field} AS {sql_type}) END"


def _id(field: str) -> str:
    return _number(field, "-?[0-9]{1,18}", "BIGINT")


def _parse_quantity(field: str) -> str:
    return _number(field, "[0-9]{1,9}", "INT")


def _parse_amount(field: str, integer_digits: int) -> str:
    return _number(
        field,
        rf"[0-9]{{1,{integer_digits}}}(\.[0-9]{{1,2}})?",
        f"DECIMAL({integer_digits + 2},2)",
    )


def _parse_timestamp(field: str) -> str:
    local_ts = f"try_strptime({field}, '%Y-%m-%d %H:%M:%S')"
    is_valid = f"strftime({local_ts}, '%Y-%m-%d %H:%M:%S') = {field} AND length({field}) = 19 AND year({local_ts}) > 0"
    return f"CASE WHEN {is_valid} THEN to_timestamp(epoch({local_ts}) - 4 * 3600) END"


def _first_line_per(key: str, query: str) -> str:
    return f"FROM ({query}) QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY file_name, line_no) = 1"


VALID_CUSTOMER_LINES = f"""
FROM (SELECT {_id("f[1]")} AS id, f[2] AS first_name, f[3] AS last_name, {normalise_gender("f[4]")} AS gender,
             f[5] AS email, f[6] AS billing_address, f[7] AS shipping_address, file_name, line_no
      FROM ({_split_lines("customer")}) WHERE len(f) = 7)
WHERE id IS NOT NULL AND length(first_name) <= 100 AND length(last_name) <= 100 AND gender IS NOT NULL
  AND length(email) <= 255 AND {is_email("email")} AND shipping_address IS NOT NULL"""

VALID_ORDER_LINES = f"""
FROM (SELECT {_id("f[1]")} AS id, {_id("f[2]")} AS customer_id, f[3] AS order_number,
             {_parse_timestamp("f[4]")} AS created_at, {_parse_timestamp("f[5]")} AS modified_at,
             {_parse_amount("f[6]", 8)} AS order_total, {_parse_quantity("f[7]")} AS total_qty_ordered, file_name, line_no
      FROM ({_split_lines("salesorder")}) WHERE len(f) = 7)
WHERE COLUMNS(*) IS NOT NULL AND length(order_number) <= 50 AND modified_at >= created_at"""

VALID_ITEM_LINES = f"""
FROM (SELECT {_id("f[1]")} AS item_id, {_id("f[2]")} AS order_id, {_id("f[3]")} AS product_id,
             f[4] AS product_sku, f[5] AS product_name, {_parse_quantity("f[6]")} AS qty_ordered,
             {_parse_amount("f[7]", 8)} AS price, {_parse_amount("f[8]", 10)} AS line_total,
             {_parse_timestamp("f[9]")} AS created_at, {_parse_timestamp("f[10]")} AS modified_at, file_name, line_no
      FROM ({_split_lines("salesorderitem")}) WHERE len(f) = 10)
WHERE COLUMNS(* EXCLUDE (product_name)) IS NOT NULL AND length(product_sku) <= 50
  AND coalesce(length(product_name), 0) <= 255 AND modified_at >= created_at"""

SOURCE_CUSTOMERS = _first_line_per("id", VALID_CUSTOMER_LINES)
SOURCE_ORDERS = _first_line_per(
    "order_number", _first_line_per("id", VALID_ORDER_LINES)
)
SOURCE_ITEMS = _first_line_per("item_id", VALID_ITEM_LINES)


def _line_outcomes(
    table: str, valid_query: str, deduplicated_table: str, loaded_table: str
) -> str:
    def count_rows(relation: str) -> str:
        return f"(SELECT count(*) FROM {relation})"

    counts = {
        "header": count_rows(f"{table}_csv WHERE line_no = 1"),
        "invalid": f"{count_rows(f'{table}_csv WHERE line_no <> 1')} - {count_rows(f'({valid_query})')}",
        "duplicate": f"{count_rows(f'({valid_query})')} - {count_rows(deduplicated_table)}",
        "orphan": f"{count_rows(deduplicated_table)} - {count_rows(loaded_table)}",
        "loaded": count_rows(loaded_table),
    }
    return union_all(
        f"SELECT '{table}' AS table_name, '{outcome}' AS outcome, {count} AS n_lines"
        for outcome, count in counts.items()
    )


EXPORT_LINE_OUTCOMES = f"""
WITH c AS ({SOURCE_CUSTOMERS}), o AS ({SOURCE_ORDERS}), i AS ({SOURCE_ITEMS}),
     loaded_o AS (FROM o WHERE customer_id IN (SELECT id FROM c)),
     loaded_i AS (FROM i WHERE order_id IN (SELECT id FROM loaded_o))
{_line_outcomes("customer", VALID_CUSTOMER_LINES, "c", "c")}
UNION ALL {_line_outcomes("salesorder", VALID_ORDER_LINES, "o", "loaded_o")}
UNION ALL {_line_outcomes("salesorderitem", VALID_ITEM_LINES, "i", "loaded_i")}"""

# ---- Landing

_ORDER_ITEM_JOIN = "raw_salesorderitem i JOIN raw_salesorder o ON o.id = i.order_id"
_EITHER_CHANGED = (
    f"({in_time_window('i.modified_at')} OR {in_time_window('o.modified_at')})"
)

CHANGED_ITEMS = f"SELECT DISTINCT i.* FROM {_ORDER_ITEM_JOIN} WHERE {_EITHER_CHANGED}"
CHANGED_ORDERS = f"SELECT DISTINCT o.* FROM {_ORDER_ITEM_JOIN} WHERE {_EITHER_CHANGED}"
CHANGED_CUSTOMERS = f"""
SELECT DISTINCT c.* FROM {_ORDER_ITEM_JOIN} JOIN raw_customer c ON c.id = o.customer_id WHERE {_EITHER_CHANGED}"""

LANDING_SUMMARY = union_all(
    f"""SELECT 'lz.{table}' AS table_name, count(*) AS n_rows, count(DISTINCT {key}) AS n_ids,
               min({key}) AS min_id, max({key}) AS max_id, {at("2021-07-07")} AS mark FROM ({query})"""
    for table, key, query in (
        ("customer", "id", CHANGED_CUSTOMERS),
        ("salesorder", "id", CHANGED_ORDERS),
        ("salesorderitem", "item_id", CHANGED_ITEMS),
    )
)

ITEMS_BY_TIME_SLICE = f"""
WITH slices AS (
    SELECT k::INT AS slice_no, to_timestamp(epoch({at("2021-07-06")}) + k * 21600) AS slice_start,
           to_timestamp(epoch({at("2021-07-06")}) + (k + 1) * 21600) AS slice_end
    FROM range(4) t(k))
SELECT DISTINCT s.*, i.* FROM {_ORDER_ITEM_JOIN} JOIN slices s
  ON (i.modified_at >= slice_start AND i.modified_at < slice_end)
  OR (o.modified_at >= slice_start AND o.modified_at < slice_end)"""

ITEM_ID_SLICES = f"""
WITH items AS (FROM ({CHANGED_ITEMS}) WHERE item_id IS NOT NULL),
     bounds AS (SELECT min(item_id) AS lo, max(item_id) + 1 AS hi,
                       CASE WHEN hi - lo <= 1000 THEN hi - lo ELSE (hi - lo + 3) // 4 END AS width FROM items),
     starts AS (SELECT *, unnest(range(lo, hi, width)) AS start_id FROM bounds),
     slices AS (SELECT ((start_id - lo) // width)::INT AS slice_no, start_id,
                       least(start_id + width, hi) AS end_id FROM starts)
SELECT s.*, count(item_id) AS n_rows, count(DISTINCT item_id) AS n_ids
FROM slices s LEFT JOIN items ON item_id >= start_id AND item_id < end_id GROUP BY ALL"""

ITEM_PAGES = f"""
WITH numbered AS (
    SELECT row_number() OVER (
        ORDER BY item_id NULLS FIRST, order_id NULLS FIRST, product_id NULLS FIRST, product_sku NULLS FIRST,
                 product_name NULLS FIRST, qty_ordered NULLS FIRST, price NULLS FIRST, line_total NULLS FIRST,
                 created_at NULLS FIRST, modified_at NULLS FIRST) AS row_no, *
    FROM ({CHANGED_ITEMS}))
SELECT row_no, (row_no - 1) // 1000 AS page_no,
       (count(*) OVER (PARTITION BY (row_no - 1) // 1000))::INT AS page_rows, * EXCLUDE (row_no)
FROM numbered"""

CASCADE_ROWS_PER_ID = f"""
WITH i AS (FROM raw_salesorderitem
           WHERE modified_at > {at("2021-07-06")} AND modified_at <= {at("2021-07-07 23:59:59")}),
     o AS (FROM raw_salesorder WHERE id IN (SELECT order_id FROM i)),
     c AS (FROM raw_customer WHERE id IN (SELECT customer_id FROM o))
SELECT 'customer' AS table_name, id AS row_id, count(*) AS n_rows FROM c GROUP BY id
UNION ALL SELECT 'salesorder', id, count(*) FROM o GROUP BY id
UNION ALL SELECT 'salesorderitem', item_id, count(*) FROM i GROUP BY item_id"""


def _touched_order_ids(start: str, end: str) -> str:
    is_changed = in_time_window("modified_at", start, end)
    return f"""SELECT id FROM raw_salesorder WHERE {is_changed}
               UNION SELECT order_id FROM raw_salesorderitem WHERE {is_changed}"""


WHOLE_ORDER_ITEMS = f"""
FROM raw_salesorderitem WHERE order_id IN ({_touched_order_ids("2021-07-06", "2021-07-07")})"""

ACTIVE_CUSTOMERS = f"""
FROM raw_customer WHERE id IN (
    SELECT customer_id FROM raw_salesorder WHERE id IN ({_touched_order_ids("2021-07-09", "2021-07-10")}))"""

INITIAL_LOAD_PER_DAY = union_all(
    f"""SELECT 'lz.{table}' AS table_name, {to_utc("created_at")}::DATE AS created_date, count(*) AS n_rows,
               sum({amount_column})::DECIMAL(22,2) AS total_amount
        FROM raw_{table} WHERE created_date <= DATE '2021-07-06' GROUP BY created_date"""
    for table, amount_column in (
        ("salesorder", "order_total"),
        ("salesorderitem", "line_total"),
    )
)

CATCH_UP_ROWS_PER_DAY = f"""
WITH behind AS (SELECT coalesce(min({to_utc("last_loaded")})::DATE, DATE '2021-07-06') AS first_day
                FROM load_audit WHERE starts_with(table_name, 'lz.')),
     days AS (SELECT first_day + unnest(range(DATE '2021-07-10' - first_day))::INT AS window_day FROM behind),
     pairs AS (SELECT window_day, i AS item, o AS header FROM {_ORDER_ITEM_JOIN} JOIN days
               ON window_day IN ({to_utc("i.modified_at")}::DATE, {to_utc("o.modified_at")}::DATE)),
     landed AS (
        SELECT window_day, 'lz.salesorderitem' AS table_name, count(DISTINCT item) AS n FROM pairs GROUP BY 1
        UNION ALL SELECT window_day, 'lz.salesorder', count(DISTINCT header) FROM pairs GROUP BY 1
        UNION ALL SELECT window_day, 'lz.customer', count(DISTINCT c)
                  FROM pairs JOIN raw_customer c ON c.id = header.customer_id GROUP BY 1)
SELECT window_day, table_name, coalesce(n, 0) AS n_rows
FROM (SELECT window_day, unnest(['lz.customer', 'lz.salesorder', 'lz.salesorderitem']) AS table_name FROM days)
LEFT JOIN landed USING (window_day, table_name)"""

# ---- Cleansing


def _cleansed_customers(source: str) -> str:
    return f"""
    WITH tidy AS (
        SELECT id, left({clean_text("first_name")}, 100) AS first_name,
               left({clean_text("last_name")}, 100) AS last_name, {clean_text("gender")} AS gender,
               left({clean_text("email")}, 255) AS email, {clean_text("billing_address")} AS billing_address,
               {clean_text("shipping_address")} AS shipping_address
        FROM {source}),
    usable AS (
        SELECT * REPLACE ({normalise_gender("gender")} AS gender, lower(email) AS email) FROM tidy
        WHERE id IS NOT NULL AND first_name <> '' AND last_name <> '' AND shipping_address <> ''
          AND (gender IS NULL OR lower(gender) IN ('female', 'male')) AND {is_email("email")})
    FROM usable QUALIFY row_number() OVER (PARTITION BY id ORDER BY
        first_name, last_name, gender NULLS LAST, email, billing_address NULLS LAST, shipping_address) = 1"""


def _cleansed_products(source: str) -> str:
    order_by = "ORDER BY modified_at DESC NULLS FIRST, item_id NULLS LAST, product_id, sku, name"
    return f"""
    WITH tidy AS (
        SELECT product_id, left({clean_text("product_sku")}, 50) AS sku,
               left({clean_text("product_name")}, 255) AS name, modified_at, item_id
        FROM {source}),
    per_id AS (
        FROM tidy WHERE product_id IS NOT NULL AND sku <> '' AND name <> ''
        QUALIFY row_number() OVER (PARTITION BY product_id {order_by}) = 1)
    SELECT product_id, sku AS product_sku, name AS product_name FROM per_id
    QUALIFY row_number() OVER (PARTITION BY sku {order_by}) = 1"""


def _latest_orders(source: str, key: str) -> str:
    return f"""
    FROM {source}
    WHERE COLUMNS(*) IS NOT NULL AND modified_at >= created_at AND order_total >= 0 AND total_qty_ordered >= 0
    QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY
        modified_at DESC, id, customer_id, order_number, created_at, order_total, total_qty_ordered) = 1"""


def _cleansed_orders(source: str) -> str:
    normalised_query = f"SELECT * REPLACE (nullif(left({clean_text('order_number')}, 50), '') AS order_number) FROM {source}"
    return _latest_orders(
        f"({_latest_orders(f'({normalised_query})', 'id')})", "order_number"
    )


def _cleansed_items(source: str) -> str:
    return f"""
    FROM (SELECT * EXCLUDE (product_sku, product_name) FROM {source})
    WHERE COLUMNS(*) IS NOT NULL AND modified_at >= created_at AND least(qty_ordered, price, line_total) >= 0
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY
        modified_at DESC, order_id, product_id, qty_ordered, price, line_total, created_at) = 1"""


CLEANSED_CUSTOMERS = _cleansed_customers("raw_customer")
CLEANSED_PRODUCTS = _cleansed_products("raw_salesorderitem")
CLEANSED_ORDERS = _cleansed_orders("raw_salesorder")
CLEANSED_ITEMS = _cleansed_items("raw_salesorderitem")

WITH_CLEANSED_TABLES = f"""
WITH c AS ({CLEANSED_CUSTOMERS}), p AS ({CLEANSED_PRODUCTS}), o AS ({CLEANSED_ORDERS}), i AS ({CLEANSED_ITEMS}),
     kept_o AS (FROM o WHERE customer_id IN (SELECT id FROM c)),
     kept_i AS (FROM i WHERE order_id IN (SELECT id FROM kept_o) AND product_id IN (SELECT product_id FROM p))
"""

CLEANSING_SUMMARY = WITH_CLEANSED_TABLES + union_all(
    f"""SELECT 'ods.{table}' AS table_name, (SELECT count(*) FROM {raw_table}) AS n_raw,
               (SELECT count(*) FROM {cleansed_table}) AS n_cleansed,
               (SELECT count(*) FROM {cleansed_table}) - count(*) AS n_orphans, count(*) AS n_loaded,
               {total_expr}::DECIMAL(22,2) AS total_amount
        FROM {loaded_table}"""
    for table, raw_table, cleansed_table, loaded_table, total_expr in (
        ("customer", "raw_customer", "c", "c", "NULL"),
        ("product", "raw_salesorderitem", "p", "p", "NULL"),
        (
            "salesorder",
            "raw_salesorder",
            "o",
            "kept_o",
            "coalesce(sum(order_total), 0)",
        ),
        (
            "salesorderitem",
            "raw_salesorderitem",
            "i",
            "kept_i",
            "coalesce(sum(line_total), 0)",
        ),
    )
)

PURGED_ORPHANS = f"""{WITH_CLEANSED_TABLES}
SELECT 'salesorder' AS table_name, id AS row_id, 'customer' AS missing FROM (FROM o EXCEPT FROM kept_o)
UNION ALL
SELECT 'salesorderitem', item_id,
       CASE WHEN order_id IN (SELECT id FROM kept_o) THEN 'product'
            WHEN product_id IN (SELECT product_id FROM p) THEN 'order' ELSE 'order_and_product' END
FROM (FROM i EXCEPT FROM kept_i)"""

REJECTED_ROWS_PER_ID = f"""
WITH judged AS (
    SELECT 'customer' AS table_name, id AS row_id, CASE
        WHEN id IS NULL OR first_name IS NULL OR last_name IS NULL OR email IS NULL
          OR shipping_address IS NULL THEN 'null_value'
        WHEN '' IN ({clean_text("first_name")}, {clean_text("last_name")}, {clean_text("shipping_address")})
          THEN 'blank_text'
        WHEN lower({clean_text("gender")}) NOT IN ('female', 'male') THEN 'bad_gender'
        WHEN NOT {is_email(f"left({clean_text('email')}, 255)")} THEN 'bad_email' END AS reason
    FROM raw_customer
    UNION ALL
    SELECT 'salesorder', id, CASE
        WHEN {" OR ".join(f"{name} IS NULL" for name in ORDER.names)} THEN 'null_value'
        WHEN {clean_text("order_number")} = '' THEN 'blank_text'
        WHEN least(order_total, total_qty_ordered) < 0 THEN 'negative_value'
        WHEN modified_at < created_at THEN 'time_order' END
    FROM raw_salesorder
    UNION ALL
    SELECT 'salesorderitem', item_id, CASE
        WHEN {" OR ".join(f"{name} IS NULL" for name in ITEM.names)} THEN 'null_value'
        WHEN least(qty_ordered, price, line_total) < 0 THEN 'negative_value'
        WHEN modified_at < created_at THEN 'time_order' END
    FROM raw_salesorderitem)
SELECT *, count(*) AS n_rows FROM judged WHERE reason IS NOT NULL GROUP BY ALL"""

ITEMS_MATCHED_BY_SKU = f"""
SELECT item_id, order_id, modified_at, i.product_id AS source_product_id, p.product_id, p.product_sku,
       i.product_id IS DISTINCT FROM p.product_id AS remapped
FROM raw_salesorderitem i JOIN ({CLEANSED_PRODUCTS}) p ON p.product_sku = left({clean_text("i.product_sku")}, 50)"""

MIN_CUSTOMER_VALUES = f"""
SELECT id, left(min(trim(first_name, ' ')), 100) AS first_name, left(min(trim(last_name, ' ')), 100) AS last_name,
       min({normalise_gender("trim(gender, ' ')")}) AS gender, left(min(lower(email)), 255) AS email,
       min(trim(billing_address, ' ')) AS billing_address, min(trim(shipping_address, ' ')) AS shipping_address,
       count(*) AS n_records
FROM raw_customer c
WHERE COLUMNS(c.* EXCLUDE (gender, billing_address)) IS NOT NULL AND {is_email("c.email")}
  AND (c.gender IS NULL OR lower(trim(c.gender, ' ')) IN ('female', 'male'))
GROUP BY id"""

# ---- Mart


def _mart_join(customers: str, products: str, orders: str, items: str) -> str:
    return f"""
    SELECT item_id, order_id, trim(order_number, ' ') AS order_number, o.created_at AS order_created_at,
           order_total::DOUBLE AS order_total, total_qty_ordered, customer_id,
           left(trim(first_name || ' ' || last_name, ' '), 200) AS customer_name, gender AS customer_gender,
           email AS customer_email, product_id, trim(product_sku, ' ') AS product_sku,
           trim(product_name, ' ') AS product_name, price::DOUBLE AS item_price,
           qty_ordered AS item_qty_order, line_total::DOUBLE AS item_unit_total
    FROM ({items}) i
    JOIN ({orders}) o ON o.id = i.order_id
    JOIN ({customers}) c ON c.id = o.customer_id
    JOIN ({products}) p USING (product_id)"""


def _mart_from_raw(customers: str, orders: str, items: str) -> str:
    return _mart_join(
        _cleansed_customers(customers),
        _cleansed_products(items),
        _cleansed_orders(orders),
        _cleansed_items(items),
    )


FULL_MART = _mart_from_raw("raw_customer", "raw_salesorder", "raw_salesorderitem")
ONE_DAY_MART = _mart_from_raw(
    f"({CHANGED_CUSTOMERS})", f"({CHANGED_ORDERS})", f"({CHANGED_ITEMS})"
)

UNCHECKED_MART = f"""
SELECT item_id, order_id, order_number, o.created_at AS order_created_at, order_total::DOUBLE AS order_total,
       total_qty_ordered, customer_id, first_name || ' ' || last_name AS customer_name,
       gender AS customer_gender, email AS customer_email, product_id, product_sku, product_name,
       price::DOUBLE AS item_price, qty_ordered AS item_qty_order, line_total::DOUBLE AS item_unit_total
FROM {_ORDER_ITEM_JOIN} JOIN raw_customer c ON c.id = o.customer_id"""

LENIENT_MART = rf"""
FROM ({UNCHECKED_MART})
WHERE regexp_full_match(customer_email, '[\pL\pN_.-]+@[\pL\pN_.-]+\.[\pL\pN_]+\n?')
  AND COLUMNS(['order_total', 'total_qty_ordered', 'item_price', 'item_qty_order']) IS NOT NULL"""

# ---- Merges


def _merged(
    target: str, batch: str, columns: list[str], key_size: int = 1, preserve: str = ""
) -> str:
    key_columns = columns[:key_size]
    update_columns = [name for name in columns[key_size:] if name != preserve]

    def merge_column(name: str) -> str:
        if name == preserve:
            return f"coalesce(t.{name}, b.{name}) AS {name}"
        return f"CASE WHEN b.{key_columns[0]} IS NULL THEN t.{name} ELSE b.{name} END AS {name}"

    return f"""
    SELECT {", ".join(map(merge_column, columns))},
           CASE WHEN t.{key_columns[0]} IS NULL THEN 'inserted' WHEN b.{key_columns[0]} IS NULL THEN 'kept'
                WHEN {" OR ".join(f"t.{name} IS DISTINCT FROM b.{name}" for name in update_columns)} THEN 'updated'
                ELSE 'unchanged' END AS action
    FROM ({target}) t FULL JOIN ({batch}) b ON {" AND ".join(f"t.{name} = b.{name}" for name in key_columns)}"""


def _filter_by_modified_at(table: str, comparison: str, day: str) -> str:
    return f"(FROM {table} WHERE modified_at {comparison} {at(day)})"


_STORED_ORDERS = _latest_orders(
    _filter_by_modified_at("raw_salesorder", "<", "2021-07-07"), "id"
)
_ORDER_BATCH = _latest_orders(
    _filter_by_modified_at("raw_salesorder", ">=", "2021-07-06"), "id"
)
_STORED_ITEMS = _cleansed_items(
    _filter_by_modified_at("raw_salesorderitem", "<", "2021-07-07")
)
_ITEM_BATCH = _cleansed_items(
    _filter_by_modified_at("raw_salesorderitem", ">=", "2021-07-06")
)

MERGED_CUSTOMERS = _merged("FROM stored_customer", CLEANSED_CUSTOMERS, CUSTOMER.names)
MERGED_PRODUCTS = _merged(
    _cleansed_products(_filter_by_modified_at("raw_salesorderitem", "<", "2021-07-06")),
    _cleansed_products(
        _filter_by_modified_at("raw_salesorderitem", ">=", "2021-07-06")
    ),
    PRODUCT.names,
)
MERGED_ORDERS = _merged(
    _STORED_ORDERS, _ORDER_BATCH, ORDER.names, preserve="created_at"
)
MERGED_ITEMS = _merged(_STORED_ITEMS, _ITEM_BATCH, ITEM.names)
MERGED_MART = _merged("FROM sales_order_item_flat", FULL_MART, MART.names, key_size=2)

MERGE_ACTION_COUNTS = f"""
WITH customers AS ({MERGED_CUSTOMERS}), products AS ({MERGED_PRODUCTS}),
     order_batch AS (SELECT *, customer_id IN (SELECT id FROM customers) AS fits FROM ({_ORDER_BATCH})),
     headers AS ({_merged(_STORED_ORDERS, "FROM order_batch WHERE fits", ORDER.names, preserve="created_at")}),
     item_batch AS (
        SELECT *, order_id IN (SELECT id FROM headers) AND product_id IN (SELECT product_id FROM products) AS fits
        FROM ({_ITEM_BATCH})),
     items AS ({_merged(_STORED_ITEMS, "FROM item_batch WHERE fits", ITEM.names)}),
     actions AS (
        SELECT 'customer' AS table_name, action FROM customers
        UNION ALL SELECT 'product', action FROM products
        UNION ALL SELECT 'salesorder', action FROM headers
        UNION ALL SELECT 'salesorder', 'skipped' FROM order_batch WHERE NOT fits
        UNION ALL SELECT 'salesorderitem', action FROM items
        UNION ALL SELECT 'salesorderitem', 'skipped' FROM item_batch WHERE NOT fits),
     expected AS (
        SELECT table_name, unnest(['inserted', 'updated', 'unchanged', 'kept', 'skipped']) AS action
        FROM unnest(['customer', 'product', 'salesorder', 'salesorderitem']) t(table_name))
SELECT table_name, action, count(actions.action) AS n_rows
FROM expected LEFT JOIN actions USING (table_name, action) GROUP BY ALL"""


def _merged_day(n: int, start: str, end: str) -> str:
    """Build the ``c``, ``p``, ``o`` and ``mart`` CTEs for day ``n`` by upserting into the previous day's tables."""

    def build_merge_cte(
        table: str, batch: str, columns: list[str], **merge_options
    ) -> str:
        merge_query = _merged(f"FROM {table}{n - 1}", batch, columns, **merge_options)
        return f"{table}{n} AS (SELECT * EXCLUDE (action) FROM ({merge_query}))"

    is_changed = f"{in_time_window('i.modified_at', start, end)} OR {in_time_window('o.modified_at', start, end)}"
    orders = f"FROM ({_cleansed_orders(f'landed_o{n}')}) WHERE customer_id IN (SELECT id FROM c{n})"
    return f"""
    landed_i{n} AS (SELECT DISTINCT i.* FROM {_ORDER_ITEM_JOIN} WHERE {is_changed}),
    landed_o{n} AS (SELECT DISTINCT o.* FROM {_ORDER_ITEM_JOIN} WHERE {is_changed}),
    landed_c{n} AS (FROM raw_customer WHERE id IN (SELECT customer_id FROM landed_o{n})),
    {build_merge_cte("c", _cleansed_customers(f"landed_c{n}"), CUSTOMER.names)},
    {build_merge_cte("p", _cleansed_products(f"landed_i{n}"), PRODUCT.names)},
    {build_merge_cte("o", orders, ORDER.names, preserve="created_at")},
    flat{n} AS ({_mart_join(f"FROM c{n}", f"FROM p{n}", f"FROM o{n}", _cleansed_items(f"landed_i{n}"))}),
    {build_merge_cte("mart", f"FROM flat{n}", MART.names, key_size=2)}"""


TWO_DAY_CUMULATIVE_MART = f"""
WITH c0 AS (FROM stored_customer), p0 AS (FROM raw_salesorderitem LIMIT 0), o0 AS (FROM raw_salesorder LIMIT 0),
     mart0 AS (FROM sales_order_item_flat),
     {_merged_day(1, "2021-07-06", "2021-07-07")},
     {_merged_day(2, "2021-07-07", "2021-07-08")}
FROM mart2"""


def _table_totals(
    layer: str,
    table: str,
    source: str,
    amount_column: str | None = None,
    grain: str | None = None,
) -> str:
    total_expr = (
        f"coalesce(sum({amount_column}::DECIMAL(22,2)), 0)" if amount_column else "NULL"
    )
    count_arg = f"DISTINCT {grain}" if grain else "*"
    return f"""SELECT '{layer}' AS layer, '{table}' AS table_name, count({count_arg}) AS n_rows,
                      {total_expr}::DECIMAL(22,2) AS total_amount FROM {source}"""


_ANALYSIS_GRAINS = {
    "mart_features": None,
    "customer_rfm": "(customer_id, customer_name)",
    "sales_monthly": f"date_trunc('month', {to_utc('order_created_at')})",
    "sales_weekly": f"date_trunc('week', {to_utc('order_created_at')})",
    "monthly_sales_summary": f"date_trunc('month', {to_utc('order_created_at')})",
}

FIRST_BUILD_TOTALS = f"""
WITH source_c AS (SELECT * EXCLUDE (file_name, line_no) FROM ({SOURCE_CUSTOMERS})),
     source_o AS (SELECT * EXCLUDE (file_name, line_no) FROM ({SOURCE_ORDERS})
                  WHERE customer_id IN (SELECT id FROM source_c)),
     source_i AS (SELECT * EXCLUDE (file_name, line_no) FROM ({SOURCE_ITEMS})
                  WHERE order_id IN (SELECT id FROM source_o)),
     lz_i AS (FROM source_i),
     lz_o AS (FROM source_o WHERE id IN (SELECT order_id FROM lz_i)),
     lz_c AS (FROM source_c WHERE id IN (SELECT customer_id FROM lz_o)),
     ods_c AS ({_cleansed_customers("lz_c")}), ods_p AS ({_cleansed_products("lz_i")}),
     ods_o AS (FROM ({_cleansed_orders("lz_o")}) WHERE customer_id IN (SELECT id FROM ods_c)),
     ods_i AS (FROM ({_cleansed_items("lz_i")})
               WHERE order_id IN (SELECT id FROM ods_o) AND product_id IN (SELECT product_id FROM ods_p)),
     mart AS ({_mart_join("FROM ods_c", "FROM ods_p", "FROM ods_o", "FROM ods_i")})
""" + union_all(
    [
        *(
            _table_totals(layer, "customer", f"{layer}_c")
            for layer in ("source", "lz", "ods")
        ),
        *(
            _table_totals(layer, "salesorder", f"{layer}_o", "order_total")
            for layer in ("source", "lz", "ods")
        ),
        *(
            _table_totals(layer, "salesorderitem", f"{layer}_i", "line_total")
            for layer in ("source", "lz", "ods")
        ),
        _table_totals("ods", "product", "ods_p"),
        _table_totals("dm", "sales_order_item_flat", "mart", "item_unit_total"),
        *(
            _table_totals("analysis", name, "mart", "item_unit_total", grain)
            for name, grain in _ANALYSIS_GRAINS.items()
        ),
    ]
)

_LANDING_AUDIT_ROWS = union_all(
    f"""SELECT 'lz.{table}' AS table_name, {at("2021-07-07")} AS last_loaded,
               printf('{{"row_count":%d,"null_ids":%d}}', count(*), count(*) - count({key})) AS data_quality
        FROM raw_{table}"""
    for table, key in (
        ("customer", "id"),
        ("salesorder", "id"),
        ("salesorderitem", "item_id"),
    )
)
MERGED_AUDIT = _merged("FROM load_audit", _LANDING_AUDIT_ROWS, LOAD_AUDIT.names)

# ---- Maintenance

CUSTOMER_DUPLICATE_COUNTS = (
    "SELECT *, count(*) AS n_copies FROM raw_customer GROUP BY ALL"
)
EXPORTED_MART = (
    f"FROM sales_order_item_flat WHERE order_created_at >= {at('2016-11-23')}"
)
