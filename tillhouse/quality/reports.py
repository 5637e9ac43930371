"""Data quality reports for the landing, cleansed and mart layers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, get, isnull, length, lit, when

from tillhouse.functions.conditions import any_negative, modified_before_created
from tillhouse.functions.text import UNWANTED_CHARS_PATTERN, GENDERS, clean, is_email
from tillhouse.operators.frames import (
    create_local_df,
    alias_columns,
    union_all,
    union_tagged,
    with_zero_counts,
)
from tillhouse.operators.joins import skew_join
from tillhouse.plans.cleansing import (
    CleansedTables,
    cleanse,
    mark_orphan_orders,
    filter_valid_orders,
)
from tillhouse.plans.mart import (
    select_customer_columns,
    select_item_columns,
    select_order_columns,
)
from tillhouse.plans.ods import find_cleansed
from tillhouse.quality.counting import (
    count_key_violations,
    count_duplicates,
    count_where,
    compute_orphan_statistics,
    require_no_violations,
)
from tillhouse.quality.rules import (
    ITEM_AMOUNTS,
    ORDER_AMOUNTS,
    build_analysis_checks,
    build_constraint_report,
    build_baseline_report,
)
from tillhouse.schemas import MART
from tillhouse.sources.inputs import RawTables, read_input, read_mart, read_raw
from tillhouse.sources.storage import checkpointed

# The columns of each raw table that are checked for duplicate values.
EXPECTED_UNIQUE_KEYS = {
    "customer": ("id",),
    "salesorder": ("id", "order_number"),
    "salesorderitem": ("item_id", "product_sku"),
}

# Reasons an order isn't stored, indexed by the number of load stages it passed.
ORPHAN_REASONS = ("not_landed", "invalid", "lost_number", "no_customer")


def dq_landing_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the rows, nulls in critical columns and negative values in each landing table."""
    return build_baseline_report(read_raw(spark, source_dir).by_name())


def dq_cleansed_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the rows, nulls, negative values, duplicate keys and orphans in the four cleansed tables.

    For a loaded cleansed layer, everything except the row counts is 0. For raw input, the report shows the
    orphans that remain after cleansing and have yet to be purged.
    """
    tables = find_cleansed(spark, source_dir)
    if tables is None:
        tables = CleansedTables(
            *map(checkpointed, cleanse(read_raw(spark, source_dir)))
        )
    return build_constraint_report(tables.by_name())


def dq_mart_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the rows, critical nulls, negative values, malformed emails and duplicate keys in the stored mart."""
    return build_constraint_report(
        {"sales_order_item_flat": read_mart(spark, source_dir)}
    )


def dq_orphan_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count orphaned landing rows, checking foreign keys against both landing and stored tables.

    ``n_strict`` shows where a null parent key would hide orphans from a ``NOT IN`` check.
    """
    raw = read_raw(spark, source_dir)
    mart = read_mart(spark, source_dir)
    stored_customers = read_input(spark, source_dir, "stored_customer")
    orphan_stats = {
        "order_to_raw_customer": compute_orphan_statistics(
            raw.orders, "customer_id", raw.customers, "id"
        ),
        "order_to_stored_customer": compute_orphan_statistics(
            raw.orders, "customer_id", stored_customers, "id"
        ),
        "item_to_raw_order": compute_orphan_statistics(
            raw.items, "order_id", raw.orders, "id"
        ),
        "item_to_stored_product": compute_orphan_statistics(
            raw.items, "product_id", mart, "product_id"
        ),
    }
    return union_tagged(orphan_stats, "relation").drop("n_bad_parents")


def dq_stranded_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the landed items of each order missing from the cleansed layer, and report why it is missing.

    ``in_mart`` indicates whether an earlier load wrote the order to the mart. The inputs are combined with a
    union and a single aggregation, so an order with many items doesn't become a hot key.
    """
    raw = read_raw(spark, source_dir)
    cleansed = cleanse(raw)
    flagged_orders = mark_orphan_orders(cleansed.orders, cleansed.customers)
    order_status = (
        raw.orders.select(col("id").alias("order_id"), lit(1).alias("passed"))
        .union(filter_valid_orders(raw.orders).select("id", lit(2)))
        .union(flagged_orders.select("id", when(isnull("missing"), 4).otherwise(3)))
    )
    mart_orders = read_mart(spark, source_dir).select(
        "order_id", lit(True).alias("sold")
    )
    for df in (raw.items.groupBy("order_id", "item_id").count(), mart_orders):
        order_status = order_status.unionByName(df, allowMissingColumns=True)
    order_summary = order_status.groupBy("order_id").agg(
        get(lit(list(ORPHAN_REASONS)), coalesce(F.max("passed"), lit(0))).alias(
            "reason"
        ),
        F.sum("count").alias("n_rows"),
        F.count("item_id").alias("n_items"),
        (F.count("sold") > 0).alias("in_mart"),
    )
    return order_summary.dropna()


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the duplicate values of each key column, with their total and distinct row counts."""
    distinct_rows = df.groupBy(*df.columns).agg(F.count("*").alias("n_copies"))
    key_values = distinct_rows.select(
        "n_copies", *[col(key).cast("string") for key in keys]
    )
    return (
        key_values.unpivot("n_copies", list(keys), "key_name", "key_value")
        .groupBy("key_name", "key_value")
        .agg(F.sum("n_copies").alias("n_rows"), F.count("*").alias("n_distinct_rows"))
        .filter(col("n_rows") > 1)
    )


def dq_duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """List duplicate IDs, order numbers and SKUs. A distinct row count of 1 indicates exact duplicates."""
    return union_all(
        find_duplicate_keys(df, EXPECTED_UNIQUE_KEYS[name]).withColumn(
            "key_name", concat(lit(f"{name}."), "key_name")
        )
        for name, df in read_raw(spark, source_dir).by_name().items()
    )


def dq_constraint_violations(
    spark: SparkSession, source_dir: str, *, strict: bool = False
) -> DataFrame:
    """Count the raw rows that violate each of the warehouse's key, foreign key and check constraints.

    With ``strict``, any violation fails the run with an error listing every violated constraint.
    """
    customers, orders, items = read_raw(spark, source_dir)
    invalid_timestamps = modified_before_created()
    counts = [
        count_key_violations(
            orders, "customer_id", customers, "id", "order_customer_fk", "customer_pk"
        ),
        count_key_violations(
            items, "order_id", orders, "id", "item_order_fk", "order_pk"
        ),
        count_duplicates(items, ["item_id"], "item_pk", null_fails=True),
        count_duplicates(
            orders, ["order_number"], "order_number_unique", null_fails=False
        ),
        count_where(
            customers,
            {
                "customer_email": ~is_email("email"),
                "customer_gender": ~col("gender").isin(*GENDERS),
            },
        ),
        count_where(
            orders,
            {
                "order_amounts": any_negative(ORDER_AMOUNTS),
                "order_times": invalid_timestamps,
            },
        ),
        count_where(
            items,
            {
                "item_amounts": any_negative(ITEM_AMOUNTS),
                "item_times": invalid_timestamps,
            },
        ),
    ]
    report = union_all(counts).withColumnRenamed("check_name", "constraint_name")
    if strict:
        report = checkpointed(report)
        require_no_violations(dict(report.collect()))
    return report.withColumn("passed", col("n_rows") == 0)


def validate_unflattened(raw: RawTables) -> DataFrame:
    """Count analysis check failures in the denormalized raw tables without computing the full join.

    Duplicate keys would cause unbounded join fan-out. Each check reads only one table, so every table is
    pre-aggregated to a row count per join key and check result, and the counts are multiplied after joining.
    """

    def aggregate_checks(
        df: DataFrame, join_keys: list[str], skip_columns: list[str], count_column: str
    ) -> DataFrame:
        checks = build_analysis_checks(
            [name for name in df.columns if name not in skip_columns]
        )
        return df.groupBy(*join_keys, *alias_columns(checks)).agg(
            F.count("*").alias(count_column)
        )

    customers = aggregate_checks(
        select_customer_columns(raw.customers),
        ["customer_id"],
        ["customer_id"],
        "n_customers",
    )
    orders = aggregate_checks(
        select_order_columns(raw.orders),
        ["order_id", "customer_id"],
        ["order_id"],
        "n_orders",
    )
    items = aggregate_checks(
        select_item_columns(raw.items), ["order_id"], [], "n_items"
    )
    headers = skew_join(orders, "customer_id", customers, "customer_id")
    group_columns = headers.drop("customer_id", "n_orders", "n_customers").columns
    headers = headers.groupBy(*group_columns).agg(
        F.sum(col("n_orders") * col("n_customers")).alias("n_headers")
    )
    joined = skew_join(items, "order_id", headers, "order_id")
    weighted = joined.withColumn("n_combinations", col("n_items") * col("n_headers"))
    return count_where(
        weighted,
        {name: col(name) for name in build_analysis_checks(MART.names)},
        "n_combinations",
    )


def dq_flat_validation(
    spark: SparkSession, source_dir: str, *, strict: bool = False
) -> DataFrame:
    """Run the analysis checks on the stored mart and on the raw tables denormalized without validation.

    With ``strict``, any invalid row fails the run with one message per violated rule.
    """
    counts_by_dataset = {
        "stored": count_where(
            read_mart(spark, source_dir), build_analysis_checks(MART.names)
        ),
        "unchecked": validate_unflattened(read_raw(spark, source_dir)),
    }
    report = union_tagged(counts_by_dataset, "dataset")
    if strict:
        report = checkpointed(report)
        require_no_violations(
            {f"{dataset} {check}": count for dataset, check, count in report.collect()}
        )
    return report


def dq_dirty_text(
    spark: SparkSession, source_dir: str, *, pattern: str = UNWANTED_CHARS_PATTERN
) -> DataFrame:
    """Profile the effect of cleaning on each raw string column: values changed or emptied, characters removed.

    Values are aggregated first, so each distinct value is cleaned only once.
    """
    tables = [
        df.select(*[name for name, data_type in df.dtypes if data_type == "string"])
        for df in read_raw(spark, source_dir)
    ]
    values = union_all(
        df.unpivot([], df.columns, "column_name", "raw") for df in tables
    ).dropna()
    distinct_values = (
        values.groupBy("column_name", "raw")
        .count()
        .withColumn("cleaned", clean("raw", pattern))
    )
    n_chars_removed = length("raw") - length("cleaned")
    cleaned_value_stats = distinct_values.groupBy("column_name", "cleaned").agg(
        F.sum("count").alias("n_values"),
        F.sum(when(n_chars_removed > 0, col("count"))).alias("n_changed"),
        F.sum(when(col("cleaned") == "", col("count"))).alias("n_empty"),
        F.sum(n_chars_removed * col("count")).alias("n_removed"),
        F.count("*").alias("n_distinct_before"),
        lit(1).alias("n_distinct_after"),
    )
    column_names_df = create_local_df(
        spark, [(name,) for df in tables for name in df.columns], "column_name string"
    )
    return with_zero_counts(cleaned_value_stats.drop("cleaned"), column_names_df)
