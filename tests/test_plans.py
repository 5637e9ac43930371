"""Tests for the physical plan properties needed to scale to large tables."""

import re
from collections.abc import Callable
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from tests.comparing import bag, values
from tests.shop import item, order
from tillhouse.analytics import products, profile, rfm, sales, sketches
from tillhouse.operators.association import cramers_v
from tillhouse.operators.dedupe import keep_first
from tillhouse.operators.joins import skew_join
from tillhouse.operators.ranges import TimeWindow
from tillhouse.plans import cleansing, daily, extracts, mart, source_load, upserts
from tillhouse.quality import reports
from tillhouse.schemas import ORDER
from tillhouse.settings import FIRST_RUN, SECOND_RUN
from tillhouse.sources.exports import parse_lines, read_export
from tillhouse.sources.inputs import read_mart, read_raw


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan, after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_scan_row_counts(df: DataFrame) -> list[int]:
    """Return the output row count of each Parquet scan. AQE must be disabled because it hides the scan nodes."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName().startswith("Scan parquet")
    ]
    return [scan.metrics().apply("numOutputRows").value() for scan in scans]


def get_shuffle_write_bytes(df: DataFrame) -> int:
    """Return the total shuffle bytes written. AQE must be disabled because it hides the Exchange nodes."""
    df.collect()
    nodes = [df._jdf.queryExecution().executedPlan()]
    for node in nodes:
        nodes.extend(map(node.children().apply, range(node.children().size())))
    return sum(
        node.metrics().apply("shuffleBytesWritten").value()
        for node in nodes
        if node.nodeName() == "Exchange"
    )


@pytest.fixture
def scans_of(spark, monkeypatch) -> Callable[[str], int]:
    """Return a function that counts Parquet scans by path substring across all checkpoints, collects and writes."""
    df_class, scanned_paths = type(spark.range(0)), []

    def track_scans(action: Callable) -> Callable:
        def wrapper(df: DataFrame):
            leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
            for leaf in map(leaves.apply, range(leaves.size())):
                if leaf.nodeName().startswith("Scan parquet"):
                    scanned_paths.append(
                        leaf.relation().location().rootPaths().mkString(" ")
                    )
            return action(df)

        return wrapper

    monkeypatch.setattr(df_class, "checkpoint", track_scans(df_class.checkpoint))
    monkeypatch.setattr(df_class, "collect", track_scans(df_class.collect))
    monkeypatch.setattr(df_class, "write", property(track_scans(df_class.write.fget)))
    return lambda substring: sum(substring in path for path in scanned_paths)


@pytest.fixture(autouse=True)
def as_if_large(settings):
    """Simulate large tables by disabling automatic broadcast joins and lowering the skewed partition threshold."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": "40",
            "spark.sql.maxMetadataStringLength": "2000",
        }
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
@pytest.mark.parametrize("key_type", ["long", "string"])
def test_skew_join_splits_hot_key_when_other_side_is_deduplicated(spark, how, key_type):
    join_key = when(col("id") % 3 == 0, 7).otherwise(col("id") % 1000).cast(key_type)
    facts_df = spark.range(0, 60_000, 1, 8).withColumn("key", join_key)
    dim_df = spark.range(2000).select(
        (col("id") % 1000).cast(key_type).alias("key"), col("id").alias("version")
    )
    joined_df = skew_join(facts_df, "key", keep_first(dim_df, "key"), "key", how)
    assert "skew=true" in get_executed_plan(joined_df.groupBy("key").agg(F.sum("id")))


def test_deduplication_drops_older_versions_before_shuffle(spark, unruly_dir):
    plan = get_executed_plan(cleansing.cleanse_items(read_raw(spark, unruly_dir).items))
    assert plan.count("Exchange") == 1
    assert re.search(r"WindowGroupLimit .* Partial", plan.partition("Exchange")[2])


def test_top_values_are_limited_before_shuffle_by_column(spark, unruly_dir):
    plan = get_executed_plan(
        profile.get_top_values(profile.value_counts(read_mart(spark, unruly_dir)))
    )
    assert re.search(r"WindowGroupLimit .* Partial", plan.partition("Exchange")[2])


def test_cramers_v_does_not_shuffle_high_cardinality_value_pairs(spark, settings):
    settings({"spark.sql.adaptive.enabled": "false"})
    n_rows = 30_000
    cardinalities = [n_rows * 100, n_rows, n_rows // 2, *[10] * 12]
    columns = [
        pmod(xxhash64(lit(i), "id"), limit).alias(f"column_{i}")
        for i, limit in enumerate(cardinalities)
    ]
    table_bytes = n_rows * len(columns) * 8
    assert (
        0
        < get_shuffle_write_bytes(
            cramers_v(spark.range(0, n_rows, 1, 2).select(*columns))
        )
        < table_bytes
    )


def test_extract_pushes_down_filters_and_drops_history_before_shuffle(
    spark, unruly_dir
):
    raw = read_raw(spark, unruly_dir)
    keys_plan = get_executed_plan(
        extracts.touched_order_ids(
            raw.orders, raw.items, TimeWindow.ending_at(FIRST_RUN)
        )
    )
    assert (
        len(
            re.findall(
                r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(modified_at", keys_plan
            )
        )
        == 2
    )
    items_plan = get_executed_plan(
        extracts.changed_items(raw.orders, raw.items, TimeWindow.ending_at(FIRST_RUN))
    )
    assert items_plan.count("FileScan") == 2
    plan_above_full_row_scan = re.split(
        r"FileScan parquet \[[^\]]*product_name", items_plan
    )[0]
    assert "BroadcastHashJoin" in plan_above_full_row_scan.rpartition("Exchange")[2]


def test_order_and_item_extracts_read_materialized_candidates(spark, unruly_dir):
    raw = read_raw(spark, unruly_dir)
    for extract_df in extracts.changed_pairs(
        raw.orders, raw.items, TimeWindow.ending_at(FIRST_RUN)
    ):
        assert "FileScan" not in get_executed_plan(extract_df)


@pytest.mark.parametrize(
    ("run_time", "parent_scans"), [(FIRST_RUN, 1), (SECOND_RUN, 4)]
)
def test_cumulative_run_shares_source_scans_and_reuses_merged_parents(
    spark, unruly_dir, scans_of, run_time, parent_scans
):
    daily.warehouse_cumulative_run(spark, unruly_dir, run_time=run_time)
    # One scan finds the changed order IDs; the other reads their rows.
    assert (scans_of("raw_salesorder."), scans_of("raw_salesorderitem.")) == (2, 2)
    # Every daily run audits the tables; the second run also compares its batch against them and rewrites them.
    assert (scans_of("ods/salesorder/"), scans_of("ods/product/")) == (
        parent_scans,
        parent_scans,
    )


def test_mart_upsert_scans_output_once_without_rejoining_batch(
    spark, unruly_dir, scans_of
):
    plan = get_executed_plan(upserts.upsert_mart(spark, unruly_dir))
    assert scans_of("dm/sales_order_item_flat/00000002") == 1
    assert plan.count("FileScan") == 1 and "hashpartitioning(item_id" not in plan


def test_export_lines_are_classified_using_only_key_columns(spark, unruly_dir):
    parsed_df = parse_lines(
        read_export(spark, unruly_dir, "salesorder"), ORDER
    ).checkpoint()
    plan = get_executed_plan(
        source_load.classify_line_keys(parsed_df, "salesorder", None)
    )
    assert not [
        node for node in plan.splitlines() if "line#" in node and "Scan" not in node
    ]


def test_monthly_sketches_are_merged_in_two_stages(spark, unruly_dir):
    plan = get_executed_plan(sketches.approx_monthly_distincts(spark, unruly_dir))
    assert re.search(
        r"hashpartitioning\(period#.*hashpartitioning\([^)]*group#", plan, re.DOTALL
    )


def test_mart_files_are_sorted_by_order_timestamp(spark, unruly_dir, warehouse):
    mart.mart_job(spark, unruly_dir, warehouse.root)
    files = Path(warehouse.root).glob("dm/**/*.parquet")
    timestamps_per_file = [
        pq.read_table(file)["order_created_at"].to_pylist() for file in files
    ]
    assert any(len(set(ts)) > 2 for ts in timestamps_per_file) and all(
        ts == sorted(ts) for ts in timestamps_per_file
    )


def test_mart_and_orphan_counts_need_no_broadcast_or_cross_join(spark, unruly_dir):
    flattened_df = mart.flatten(cleansing.cleanse(read_raw(spark, unruly_dir)))
    for df in (flattened_df, reports.dq_orphan_counts(spark, unruly_dir)):
        assert not re.search("Broadcast|Cartesian", get_executed_plan(df))


def test_monthly_sales_prunes_columns_and_pushes_down_date_filter(spark, unruly_dir):
    plan = get_executed_plan(
        sales.monthly_sales(read_mart(spark, unruly_dir, since=FIRST_RUN))
    )
    columns = re.findall(r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", plan)[1])
    assert columns == [
        "order_id",
        "order_created_at",
        "item_qty_order",
        "item_unit_total",
    ]
    assert "GreaterThanOrEqual(order_created_at" in plan


@pytest.mark.parametrize(
    "job", [products.product_totals, products.product_identity_groups, rfm.rfm_clusters]
)
def test_result_survives_loss_of_shuffle_outputs_and_cached_blocks(
    spark, unruly_dir, job
):
    result_df = job(spark, unruly_dir)
    expected = bag(result_df)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in spark._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    assert bag(result_df) == expected
