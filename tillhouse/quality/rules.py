"""Warehouse table constraints. File storage doesn't enforce them, so loads validate them before publishing."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit, when

from tillhouse.functions.conditions import is_true
from tillhouse.functions.text import GENDERS, is_email
from tillhouse.operators.frames import union_all, union_tagged
from tillhouse.quality.counting import (
    count_key_violations,
    count_duplicates,
    count_where,
    require_no_violations,
)
from tillhouse.schemas import ID_COLUMN, MART_KEY

ROW_COUNT = "row_count"
KEY_VIOLATIONS = "key_violations"
ORDER_AMOUNTS = ("order_total", "total_qty_ordered")
ITEM_AMOUNTS = ("qty_ordered", "price", "line_total")

# Counts by table name and check name.
CheckResults = dict[str, dict[str, int]]


@dataclass(frozen=True)
class TableRules:
    """Constraints for one table. ``parents`` maps each foreign key to the table it references."""

    key: tuple[str, ...]
    critical: tuple[str, ...] = ()
    non_negative: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    emails: tuple[str, ...] = ()
    parents: Mapping[str, str] = field(default_factory=dict)


RULES = {
    "customer": TableRules(
        key=("id",), critical=("email", "shipping_address"), emails=("email",)
    ),
    "product": TableRules(
        key=("product_id",),
        critical=("product_sku", "product_name"),
        unique=("product_sku",),
    ),
    "salesorder": TableRules(
        key=("id",),
        critical=("order_number", "created_at", "modified_at"),
        non_negative=ORDER_AMOUNTS,
        unique=("order_number",),
        parents={"customer_id": "customer"},
    ),
    "salesorderitem": TableRules(
        key=("item_id",),
        critical=("product_sku", "product_name"),
        non_negative=ITEM_AMOUNTS,
        parents={"order_id": "salesorder", "product_id": "product"},
    ),
    "sales_order_item_flat": TableRules(
        key=MART_KEY,
        critical=(
            "order_number",
            "order_created_at",
            "customer_email",
            "product_sku",
            "product_name",
        ),
        non_negative=("item_price", "item_qty_order", "item_unit_total"),
        emails=("customer_email",),
    ),
}


def build_baseline_checks(table_name: str, df: DataFrame) -> dict[str, Column]:
    """Build a table's row count, null and negative value checks, skipping critical columns absent from ``df``."""
    rules = RULES[table_name]
    return {
        ROW_COUNT: lit(True),
        **{
            f"{column}_nulls": isnull(column)
            for column in rules.critical
            if column in df.columns
        },
        **{f"{column}_negative": col(column) < 0 for column in rules.non_negative},
    }


def build_baseline_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``(table_name, check_name, n_rows)`` for the baseline checks, scanning each table once."""
    counts = {
        name: count_where(df, build_baseline_checks(name, df))
        for name, df in tables.items()
    }
    return union_tagged(counts, "table_name")


def build_constraint_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the baseline report plus counts of key, foreign key and email format violations.

    A parent table's primary key is checked in the same shuffle as the foreign key that references it.
    """
    parent_tables = {
        parent for name in tables for parent in RULES[name].parents.values()
    }
    counts: list[tuple[Column, DataFrame]] = []
    for name, df in tables.items():
        rules, table_tag = RULES[name], lit(name)
        email_checks = {
            f"{column}_malformed": ~is_email(column) for column in rules.emails
        }
        counts.append(
            (table_tag, count_where(df, build_baseline_checks(name, df) | email_checks))
        )
        if name not in parent_tables:
            counts.append(
                (
                    table_tag,
                    count_duplicates(df, rules.key, KEY_VIOLATIONS, null_fails=True),
                )
            )
        for column in rules.unique:
            counts.append(
                (
                    table_tag,
                    count_duplicates(
                        df, [column], f"{column}_duplicates", null_fails=False
                    ),
                )
            )
        for column, parent in rules.parents.items():
            relation = (df, column, tables[parent], ID_COLUMN[parent])
            checked_table_tag = when(
                col("check_name") == KEY_VIOLATIONS, parent
            ).otherwise(name)
            counts.append(
                (
                    checked_table_tag,
                    count_key_violations(
                        *relation, f"{column}_orphans", KEY_VIOLATIONS
                    ),
                )
            )
    return union_all(
        counts_df.select(tag.alias("table_name"), "*") for tag, counts_df in counts
    )


def collect_check_results(report: DataFrame, layer: str) -> CheckResults:
    """Collect a report into a dict of counts, keyed by ``<layer>.<table>`` and then by check name."""
    results: CheckResults = {}
    for table, check, count in sorted(report.collect()):
        results.setdefault(f"{layer}.{table}", {})[check] = count
    return results


def enforce_constraints(tables: Mapping[str, DataFrame], layer: str) -> CheckResults:
    """Validate a layer's tables and return the results, or raise an error listing every violated constraint."""
    results = collect_check_results(build_constraint_report(tables), layer)
    require_no_violations(
        {
            f"{table} {check}": count
            for table, counts in results.items()
            for check, count in counts.items()
            if check != ROW_COUNT
        }
    )
    return results


def build_analysis_checks(columns: list[str]) -> dict[str, Column]:
    """Build predicates over the given mart columns that flag rows as invalid for analysis."""
    non_negative = ("order_total", "total_qty_ordered", "item_price", "item_unit_total")
    checks = {
        f"{column}_null": isnull(column)
        for column in columns
        if column != "customer_gender"
    }
    checks |= {
        f"{column}_negative": is_true(col(column) < 0)
        for column in non_negative
        if column in columns
    }
    if "customer_gender" in columns:
        checks["customer_gender_invalid"] = is_true(
            ~col("customer_gender").isin(*GENDERS)
        )
    if "customer_email" in columns:
        checks["customer_email_invalid"] = ~is_true(is_email("customer_email"))
    return checks
