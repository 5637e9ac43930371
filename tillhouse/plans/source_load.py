"""Load the CSV exports into typed source tables, enforcing unique and foreign key constraints."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    nullif,
    struct,
    when,
    xxhash64,
)

from tillhouse.operators.dedupe import keep_first
from tillhouse.operators.frames import create_local_df, union_tagged, with_zero_counts
from tillhouse.operators.joins import flag_orphans, skew_join, split_by_keys
from tillhouse.schemas import STRING, WAREHOUSE_TABLES, build_schema
from tillhouse.session import run_concurrently
from tillhouse.sources.exports import HEADER, INVALID, VALID, parse_lines, read_export
from tillhouse.sources.storage import checkpointed
from tillhouse.sources.tables import StagedWrite, Warehouse, publish_all

DUPLICATE = "duplicate"
ORPHAN = "orphan"
LOADED = "loaded"
OUTCOMES = (HEADER, INVALID, DUPLICATE, ORPHAN, LOADED)
LINE_KEY = ["file_name", "line_no"]

# Each table's unique keys in enforcement order, and the foreign key to its parent table.
UNIQUE_KEYS = {
    "customer": ("id",),
    "salesorder": ("id", "order_number"),
    "salesorderitem": ("item_id",),
}
FOREIGN_KEYS = {
    "salesorder": ("customer_id", "customer"),
    "salesorderitem": ("order_id", "salesorder"),
}


def _parse_export(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return parse_lines(
        read_export(spark, source_dir, table), WAREHOUSE_TABLES[f"source.{table}"]
    )


def deduplicate_valid_lines(parsed: DataFrame, table: str) -> DataFrame:
    """Return the first valid line per unique key as a typed row with its file name and line number."""
    valid_df = parsed.filter(col("outcome") == VALID).select(
        *WAREHOUSE_TABLES[f"source.{table}"].names, *LINE_KEY
    )
    for key in UNIQUE_KEYS[table]:
        valid_df = keep_first(valid_df, key, LINE_KEY)
    return valid_df


def _load_source_table(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None, table: str
) -> DataFrame:
    deduplicated_df = deduplicate_valid_lines(
        _parse_export(spark, source_dir, table), table
    )
    return (
        Warehouse(spark, warehouse_dir)
        .table(f"source.{table}")
        .replace(deduplicated_df)
    )


def classify_line_keys(
    parsed: DataFrame, table: str, parent_df: DataFrame | None
) -> DataFrame:
    """Return each valid line's keys, file name, line number and ``outcome``. No other columns are shuffled."""
    foreign_key = FOREIGN_KEYS[table][:1] if table in FOREIGN_KEYS else ()
    lines = parsed.filter(col("outcome") == VALID).select(
        *UNIQUE_KEYS[table], *foreign_key, *LINE_KEY
    )
    lines = lines.withColumn("outcome", lit(LOADED))
    position = struct(*LINE_KEY)
    is_accepted = col("outcome") == LOADED
    for key in UNIQUE_KEYS[table]:
        key_stats = (
            lines.filter(is_accepted)
            .groupBy(key)
            .agg(F.min(position).alias("first"), count("*").alias("n_lines"))
        )
        lines = skew_join(
            lines, key, key_stats.filter("n_lines > 1").drop("n_lines"), key, "left"
        )
        lines = lines.withColumn(
            "outcome",
            when(position > col("first"), DUPLICATE).otherwise(col("outcome")),
        )
        lines = lines.drop("first")
    if parent_df is None:
        return lines
    flagged_df = flag_orphans(
        lines, *foreign_key, parent_df.filter(is_accepted), "id", "is_orphan"
    )
    outcome = when(is_accepted & col("is_orphan"), ORPHAN).otherwise(col("outcome"))
    return flagged_df.withColumn("outcome", outcome).drop("is_orphan")


def _stage_loaded_and_skipped(
    warehouse: Warehouse, table: str, parsed: DataFrame, judged: DataFrame
) -> list[StagedWrite]:
    """Stage the loaded and skipped lines in one pass. Only lines that may match a rejected line are shuffled."""
    line_hash = xxhash64(*LINE_KEY).alias("line_hash")
    rejected_df = judged.filter(col("outcome") != LOADED).select(
        *LINE_KEY, col("outcome").alias("refusal"), line_hash
    )
    candidate_df, unmatched_df = split_by_keys(
        parsed.select("*", line_hash), "line_hash", rejected_df, "line_hash"
    )
    lines = candidate_df.join(
        rejected_df.drop("line_hash"), LINE_KEY, "left"
    ).unionByName(unmatched_df, allowMissingColumns=True)
    outcome = coalesce("refusal", nullif("outcome", lit(VALID)))
    output_df = lines.select(
        *WAREHOUSE_TABLES[f"source.{table}"].names,
        *LINE_KEY,
        when(outcome.isNotNull(), col("line")).alias("line"),
        outcome.alias("outcome"),
    )
    staged_writes = warehouse.stage_with_rejects(
        output_df, isnotnull("outcome"), f"source.{table}", f"source_skipped.{table}"
    )
    return list(staged_writes.values())


def load_exports(source_dir: str, warehouse: Warehouse) -> None:
    """Overwrite the ``source`` and ``source_skipped`` layers. The exports are parsed once each, concurrently."""
    spark = warehouse.spark

    def parse(table: str) -> DataFrame:
        return checkpointed(_parse_export(spark, source_dir, table))

    parsed = run_concurrently(
        spark, {table: partial(parse, table) for table in UNIQUE_KEYS}
    )
    classified = {}
    for table, lines in parsed.items():
        classified[table] = checkpointed(
            classify_line_keys(
                lines,
                table,
                classified[FOREIGN_KEYS[table][1]] if table in FOREIGN_KEYS else None,
            )
        )
    tasks = {
        table: partial(
            _stage_loaded_and_skipped,
            warehouse,
            table,
            parsed[table],
            classified[table],
        )
        for table in parsed
    }
    publish_all(
        write
        for staged_writes in run_concurrently(spark, tasks).values()
        for write in staged_writes
    )


def source_load_customers(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the customer export, keeping the first valid line per id."""
    return _load_source_table(spark, source_dir, warehouse_dir, "customer")


def source_load_orders(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the order export, converting local times to UTC and keeping the first valid line per id and order number."""
    return _load_source_table(spark, source_dir, warehouse_dir, "salesorder")


def source_load_items(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the order-item export, converting local times to UTC and keeping the first valid line per item."""
    return _load_source_table(spark, source_dir, warehouse_dir, "salesorderitem")


def source_load_job(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load all three exports, parent tables first, and count their lines by outcome.

    A row whose parent wasn't loaded is an orphan. Every skipped line is written to the ``source_skipped``
    layer with its file name, line number and outcome.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    load_exports(source_dir, warehouse)

    def read_outcomes(table: str) -> DataFrame:
        loaded_df = warehouse.table(f"source.{table}").read().select(lit(LOADED))
        return (
            warehouse.table(f"source_skipped.{table}")
            .read(build_schema(outcome=STRING))
            .union(loaded_df)
        )

    lines = union_tagged(
        {table: read_outcomes(table) for table in UNIQUE_KEYS}, "table_name"
    )
    table_outcome_pairs = [
        (table, outcome) for table in UNIQUE_KEYS for outcome in OUTCOMES
    ]
    expected_df = create_local_df(
        spark, table_outcome_pairs, "table_name string, outcome string"
    )
    return with_zero_counts(lines.withColumn("n_lines", lit(1)), expected_df)
