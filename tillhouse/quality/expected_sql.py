"""Expected results of the data quality reports, as DuckDB SQL over the input tables."""

from tillhouse.functions.expected_sql import cents, clean_text, is_email, union_all
from tillhouse.plans.expected_sql import (
    ITEMS_BY_TIME_SLICE,
    UNCHECKED_MART,
    WHOLE_ORDER_ITEMS,
    WITH_CLEANSED_TABLES,
)
from tillhouse.schemas import MART


def _build_baseline_checks(
    not_null_columns: str, non_negative_columns: str = ""
) -> dict[str, str]:
    return {
        "row_count": "true",
        **{
            f"{column}_nulls": f"{column} IS NULL"
            for column in not_null_columns.split()
        },
        **{
            f"{column}_negative": f"{column} < 0"
            for column in non_negative_columns.split()
        },
    }


def _duplicate_key_predicate(table: str, key: str) -> str:
    return f"{key} IN (SELECT {key} FROM {table} GROUP BY {key} HAVING count(*) > 1)"


def _invalid_key_predicate(table: str, key: str) -> str:
    return f"{key} IS NULL OR {_duplicate_key_predicate(table, key)}"


def _orphan_predicate(foreign_key: str, parent: str, parent_key: str) -> str:
    return f"{foreign_key} IS NOT NULL AND NOT EXISTS (FROM {parent} parent WHERE parent.{parent_key} = child.{foreign_key})"


def _build_check_counts_sql(
    tag_column: str, tables: dict[str, tuple[str, dict[str, str]]]
) -> str:
    return union_all(
        f"SELECT '{name}' AS {tag_column}, '{check}' AS check_name, count(*) AS n_rows FROM {table} child WHERE {predicate}"
        for name, (table, checks) in tables.items()
        for check, predicate in checks.items()
    )


_CUSTOMER_CHECKS = _build_baseline_checks("email shipping_address")
_ORDER_CHECKS = _build_baseline_checks(
    "order_number created_at modified_at", "order_total total_qty_ordered"
)

LANDING_CHECK_COUNTS = _build_check_counts_sql(
    "table_name",
    {
        "customer": ("raw_customer", _CUSTOMER_CHECKS),
        "salesorder": ("raw_salesorder", _ORDER_CHECKS),
        "salesorderitem": (
            "raw_salesorderitem",
            _build_baseline_checks(
                "product_sku product_name", "qty_ordered price line_total"
            ),
        ),
    },
)

_CLEANSED_CUSTOMER_CHECKS = _CUSTOMER_CHECKS | {
    "key_violations": _invalid_key_predicate("c", "id"),
    "email_malformed": f"NOT {is_email('email')}",
}
_CLEANSED_PRODUCT_CHECKS = _build_baseline_checks("product_sku product_name") | {
    "key_violations": _invalid_key_predicate("p", "product_id"),
    "product_sku_duplicates": _duplicate_key_predicate("p", "product_sku"),
}
_CLEANSED_ORDER_CHECKS = _ORDER_CHECKS | {
    "key_violations": _invalid_key_predicate("o", "id"),
    "order_number_duplicates": _duplicate_key_predicate("o", "order_number"),
    "customer_id_orphans": _orphan_predicate("customer_id", "c", "id"),
}
_CLEANSED_ITEM_CHECKS = _build_baseline_checks("", "qty_ordered price line_total") | {
    "key_violations": _invalid_key_predicate("i", "item_id"),
    "order_id_orphans": _orphan_predicate("order_id", "o", "id"),
    "product_id_orphans": _orphan_predicate("product_id", "p", "product_id"),
}

CLEANSED_CHECK_COUNTS = WITH_CLEANSED_TABLES + _build_check_counts_sql(
    "table_name",
    {
        "customer": ("c", _CLEANSED_CUSTOMER_CHECKS),
        "product": ("p", _CLEANSED_PRODUCT_CHECKS),
        "salesorder": ("o", _CLEANSED_ORDER_CHECKS),
        "salesorderitem": ("i", _CLEANSED_ITEM_CHECKS),
    },
)

_MART_LOAD_CHECKS = _build_baseline_checks(
    "order_number order_created_at customer_email product_sku product_name",
    "item_price item_qty_order item_unit_total",
) | {
    "key_violations": _invalid_key_predicate(
        "sales_order_item_flat", "(item_id || '/' || order_id)"
    ),
    "customer_email_malformed": f"NOT {is_email('customer_email')}",
}

MART_CHECK_COUNTS = _build_check_counts_sql(
    "table_name",
    {"sales_order_item_flat": ("sales_order_item_flat", _MART_LOAD_CHECKS)},
)

ORPHAN_COUNTS = union_all(
    f"""SELECT '{relation}' AS relation, count(*) AS n_children, count(*) - count({foreign_key}) AS n_null_keys,
               count(*) FILTER ({_orphan_predicate(foreign_key, parent, parent_key)}) AS n_orphans,
               count(*) FILTER ({foreign_key} NOT IN (SELECT {parent_key} FROM {parent})) AS n_strict
        FROM {table} child"""
    for relation, table, foreign_key, parent, parent_key in (
        (
            "order_to_raw_customer",
            "raw_salesorder",
            "customer_id",
            "raw_customer",
            "id",
        ),
        (
            "order_to_stored_customer",
            "raw_salesorder",
            "customer_id",
            "stored_customer",
            "id",
        ),
        ("item_to_raw_order", "raw_salesorderitem", "order_id", "raw_salesorder", "id"),
        (
            "item_to_stored_product",
            "raw_salesorderitem",
            "product_id",
            "sales_order_item_flat",
            "product_id",
        ),
    )
)

DUPLICATE_KEYS = union_all(
    f"""SELECT '{table}.{key}' AS key_name, {key}::VARCHAR AS key_value, count(*) AS n_rows,
               count(DISTINCT whole_row) AS n_distinct_rows
        FROM raw_{table} whole_row GROUP BY {key} HAVING count(*) > 1"""
    for table, key in (
        ("customer", "id"),
        ("salesorder", "id"),
        ("salesorder", "order_number"),
        ("salesorderitem", "item_id"),
        ("salesorderitem", "product_sku"),
    )
)

CONSTRAINT_VIOLATIONS = union_all(
    f"""SELECT '{name}' AS constraint_name, count(*) AS n_rows, count(*) = 0 AS passed
        FROM {table} child WHERE {predicate}"""
    for name, table, predicate in (
        ("customer_pk", "raw_customer", _invalid_key_predicate("raw_customer", "id")),
        ("order_pk", "raw_salesorder", _invalid_key_predicate("raw_salesorder", "id")),
        (
            "item_pk",
            "raw_salesorderitem",
            _invalid_key_predicate("raw_salesorderitem", "item_id"),
        ),
        (
            "order_number_unique",
            "raw_salesorder",
            _duplicate_key_predicate("raw_salesorder", "order_number"),
        ),
        (
            "order_customer_fk",
            "raw_salesorder",
            _orphan_predicate("customer_id", "raw_customer", "id"),
        ),
        (
            "item_order_fk",
            "raw_salesorderitem",
            _orphan_predicate("order_id", "raw_salesorder", "id"),
        ),
        ("customer_email", "raw_customer", f"NOT {is_email('email')}"),
        ("customer_gender", "raw_customer", "gender NOT IN ('Female', 'Male')"),
        ("order_amounts", "raw_salesorder", "order_total < 0 OR total_qty_ordered < 0"),
        (
            "item_amounts",
            "raw_salesorderitem",
            "qty_ordered < 0 OR price < 0 OR line_total < 0",
        ),
        ("order_times", "raw_salesorder", "modified_at < created_at"),
        ("item_times", "raw_salesorderitem", "modified_at < created_at"),
    )
)

LINE_TOTAL_MISMATCHES = """
SELECT item_id, order_id, qty_ordered, price, line_total,
       (line_total - qty_ordered * price::DECIMAL(22,2))::DECIMAL(22,2) AS difference,
       coalesce(qty_ordered <= 0, false) AS bad_qty, coalesce(difference <> 0, false) AS bad_total
FROM raw_salesorderitem WHERE bad_qty OR bad_total"""

TIMESTAMP_MISMATCHES = """
SELECT item_id, order_id, i.created_at, i.modified_at,
       o.created_at AS order_created_at, o.modified_at AS order_modified_at
FROM raw_salesorderitem i JOIN raw_salesorder o ON o.id = i.order_id
WHERE i.created_at <> o.created_at OR i.modified_at <> o.modified_at"""

_MART_CHECKS = {
    **{
        f"{column}_null": f"{column} IS NULL"
        for column in MART.names
        if column != "customer_gender"
    },
    **{
        f"{column}_negative": f"{column} < 0"
        for column in (
            "order_total",
            "total_qty_ordered",
            "item_price",
            "item_unit_total",
        )
    },
    "customer_gender_invalid": "customer_gender NOT IN ('Female', 'Male')",
    "customer_email_invalid": f"customer_email IS NULL OR NOT {is_email('customer_email')}",
}

MART_VALIDATION_COUNTS = (
    f"WITH unchecked AS MATERIALIZED ({UNCHECKED_MART})"
    + _build_check_counts_sql(
        "dataset",
        {
            "stored": ("sales_order_item_flat", _MART_CHECKS),
            "unchecked": ("unchecked", _MART_CHECKS),
        },
    )
)

INVALID_MART_ROWS = (
    f"FROM sales_order_item_flat WHERE {' OR '.join(_MART_CHECKS.values())}"
)

DIRTY_TEXT_COUNTS = union_all(
    f"""SELECT '{column}' AS column_name, count(raw) AS n_values, count(*) FILTER (raw <> tidy) AS n_changed,
               count(*) FILTER (tidy = '') AS n_empty,
               coalesce(sum(length(raw) - length(tidy)), 0)::BIGINT AS n_removed,
               count(DISTINCT raw) AS n_distinct_before, count(DISTINCT tidy) AS n_distinct_after
        FROM (SELECT {column} AS raw, {clean_text(column)} AS tidy FROM {table})"""
    for table, columns in (
        (
            "raw_customer",
            "first_name last_name gender email billing_address shipping_address",
        ),
        ("raw_salesorder", "order_number"),
        ("raw_salesorderitem", "product_sku product_name"),
    )
    for column in columns.split()
)

UNRECONCILED_ORDERS = f"""
FROM (SELECT order_id, count(*) AS n_items, (max({cents("order_total")}) * 0.01)::DECIMAL(20,2) AS header_total,
             (sum({cents("item_unit_total")})::BIGINT * 0.01)::DECIMAL(20,2) AS items_total,
             (header_total - items_total)::DECIMAL(20,2) AS total_gap,
             max(total_qty_ordered) AS header_qty, sum(item_qty_order)::BIGINT AS items_qty
      FROM sales_order_item_flat GROUP BY order_id)
WHERE total_gap <> 0 OR header_qty <> items_qty"""

SLICED_VERSUS_WHOLE_ORDERS = f"""
WITH sliced AS (SELECT * EXCLUDE (slice_no, slice_start, slice_end) FROM ({ITEMS_BY_TIME_SLICE})),
     whole_orders AS ({WHOLE_ORDER_ITEMS})
SELECT *, count(*) AS surplus FROM (
    SELECT *, 'sliced' AS side FROM (FROM sliced EXCEPT ALL FROM whole_orders)
    UNION ALL SELECT *, 'whole_orders' FROM (FROM whole_orders EXCEPT ALL FROM sliced))
GROUP BY ALL"""

_SOURCE_METRICS = union_all(
    f"""SELECT '{table}' AS table_name, count(*) AS n_rows, count(*) - count(DISTINCT whole_row) AS n_repeats,
               min({key}) AS min_id, max({key}) AS max_id, min({modified_at}) AS min_modified_at,
               max({modified_at}) AS max_modified_at, count(*) > 0 AS has_rows
        FROM raw_{table} whole_row"""
    for table, key, modified_at in (
        ("customer", "id", "NULL::TIMESTAMPTZ"),
        ("salesorder", "id", "modified_at"),
        ("salesorderitem", "item_id", "modified_at"),
    )
)
SOURCE_READINESS = (
    f"SELECT *, bool_and(has_rows) OVER () AS all_ready FROM ({_SOURCE_METRICS})"
)

ORPHANED_ITEMS = f"""{WITH_CLEANSED_TABLES},
     valid AS (FROM raw_salesorder WHERE COLUMNS(*) IS NOT NULL AND {clean_text("order_number")} <> ''
               AND modified_at >= created_at AND order_total >= 0 AND total_qty_ordered >= 0)
SELECT order_id,
       CASE WHEN order_id IN (SELECT id FROM o) THEN 'no_customer'
            WHEN order_id IN (SELECT id FROM valid) THEN 'lost_number'
            WHEN order_id IN (SELECT id FROM raw_salesorder) THEN 'invalid' ELSE 'not_landed' END AS reason,
       count(*) AS n_rows, count(DISTINCT item_id) AS n_items,
       order_id IN (SELECT order_id FROM sales_order_item_flat) AS in_mart
FROM raw_salesorderitem WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT id FROM kept_o) GROUP BY order_id"""
