"""Tests for warehouse tables, file formats, input readers and shared storage."""

import csv
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from tests.comparing import bag, values
from tests.shop import (
    EDGE_CASE_TEXTS,
    BEFORE,
    DURING,
    customer,
    create_input_df,
    sale,
    utc,
)
from tillhouse import schemas
from tillhouse.operators.frames import create_local_df
from tillhouse.session import QUERY_DEFAULTS, run_concurrently
from tillhouse.sources import storage
from tillhouse.sources.formats import CSV
from tillhouse.sources.inputs import read_customers, read_mart
from tillhouse.sources.tables import Warehouse, publish_all

ID_SCHEMA = schemas.build_schema(id=schemas.LONG)


@pytest.fixture
def table(warehouse):
    return warehouse.table("test.numbers", ID_SCHEMA)


def test_unwritten_table_reads_as_empty(table):
    assert not table.exists()
    assert table.read().schema == ID_SCHEMA
    assert table.read().isEmpty()


def test_staged_rows_are_not_visible_until_published(spark, table):
    table.replace(spark.range(2))
    staged = table.stage(spark.range(5, 7))
    assert (values(table.read(), "id"), values(staged.rows, "id")) == ([0, 1], [5, 6])
    staged.publish()
    assert values(table.read(), "id") == [5, 6]


def test_failed_write_leaves_table_unchanged(spark, table):
    table.replace(spark.range(2))
    failing_df = spark.range(0, 100, 1, 4).select(
        when(col("id") < 99, col("id")).otherwise(raise_error("no"))
    )
    with pytest.raises(PySparkException):
        table.append(failing_df.toDF("id"), "more")
    assert values(table.read(), "id") == [0, 1]
    table.append(spark.range(2, 3), "more")
    assert values(table.read(), "id") == [0, 1, 2]


def test_table_can_be_overwritten_from_itself(spark, table):
    table.replace(spark.range(3))
    table.replace(table.read().filter("id > 0"))
    assert values(table.read(), "id") == [1, 2]


def test_append_replaces_only_batch_with_same_label(spark, table):
    table.stage_hashed(spark.range(1), ["id"]).publish()
    table.append(spark.range(10, 12), "a")
    table.append(spark.range(20, 21), "b")
    table.append(spark.range(12, 13), "a")
    assert values(table.read(), "id") == [0, 12, 20]
    with pytest.raises(ValueError, match="label"):
        table.append(spark.range(1), "../elsewhere")


def test_superseded_writes_are_listed_but_not_deleted(spark, table):
    replaced, abandoned, live, in_progress = (
        table.stage(spark.range(1)) for _ in range(4)
    )
    publish_all([replaced, live])
    assert table.superseded() == [
        replaced.folder,
        f"{replaced.folder}.published",
        abandoned.folder,
    ]
    assert all(
        Path(staged.folder).is_dir()
        for staged in (replaced, abandoned, live, in_progress)
    )


def test_hash_partitioned_write_creates_one_file_per_partition(spark, table):
    staging_dir = Path(
        table.stage_hashed(spark.range(0, 2000, 1, 8), ["id"], partitions=4).folder
    )
    assert sorted(file.parent.name for file in staging_dir.rglob("*.parquet")) == [
        f"partition_no={n}" for n in range(4)
    ]


def test_routes_rows_to_multiple_tables_in_one_pass(spark, warehouse):
    targets = {0: ("test.even", "a"), 1: ("test.odd", "a"), 2: ("test.odd", "none")}
    publish_all(warehouse.stage_routed(spark.range(4), col("id") % 2, targets).values())
    assert values(warehouse.table("test.even", ID_SCHEMA).read(), "id") == [0, 2]
    assert values(warehouse.table("test.odd", ID_SCHEMA).read(), "id") == [1, 3]
    with pytest.raises(ValueError, match="no target"):
        warehouse.stage_routed(spark.range(4), col("id"), targets)
    assert [path.name for path in Path(warehouse.root).iterdir()] == ["test"]


def test_csv_round_trip_preserves_values_nulls_and_empty_strings(spark, warehouse):
    rows = [
        (text, 0.1 + 0.2, utc("1969-12-31 23:59:59.000001"), text)
        for text in (*EDGE_CASE_TEXTS, "first", None)
    ]
    original_df = create_local_df(
        spark,
        [*rows, (None,) * 4],
        "first string, number double, time timestamp, last string",
    )
    table = warehouse.table("test.text", file_format=CSV)
    assert bag(table.replace(original_df)) == bag(original_df)


def test_csv_output_is_compatible_with_stdlib_reader(spark, warehouse):
    table = warehouse.table("test.text", file_format=CSV)
    table.replace(
        create_local_df(
            spark, enumerate(EDGE_CASE_TEXTS), "number int, text string"
        ).coalesce(1)
    )
    with next(Path(table.live_folders()[0]).glob("*.csv")).open(
        newline="", encoding="utf-8"
    ) as csv_file:
        assert [row["text"] for row in csv.DictReader(csv_file)] == list(
            EDGE_CASE_TEXTS
        )


def test_missing_input_raises_file_not_found(spark, tmp_path):
    for source_dir in (tmp_path, tmp_path / "lz"):
        with pytest.raises(FileNotFoundError, match="raw_customer"):
            read_customers(spark, str(source_dir))


def test_warehouse_layer_can_be_used_as_source_dir(spark, warehouse):
    for layer, customer_id in (("source", 1), ("lz", 2)):
        warehouse.table(f"{layer}.customer").replace(
            create_input_df(spark, "raw_customer", [customer(customer_id)])
        )
    assert values(read_customers(spark, f"{warehouse.root}/source"), "id") == [1]
    assert values(read_customers(spark, f"{warehouse.root}/lz/"), "id") == [2]


def test_read_mart_filters_by_utc_start_date(spark, source):
    timestamps = (BEFORE, utc("2021-07-05 23:59:59"), utc("2021-07-06"))
    source_dir = source(
        sales_order_item_flat=[
            sale(n, order_created_at=ts) for n, ts in enumerate(timestamps)
        ]
    )
    assert values(read_mart(spark, source_dir, since=DURING.date()), "item_id") == [2]


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    existing_checkpoints = set(Path(checkpoint_dir).glob("*/rdd-*"))
    df = storage.checkpointed(spark.range(3))
    assert set(Path(checkpoint_dir).glob("*/rdd-*")) - existing_checkpoints
    assert df.count() == 3
    assert Warehouse(spark).root.startswith(checkpoint_dir)
    assert Warehouse(spark).root != Warehouse(spark).root


def test_cluster_without_checkpoint_dir_raises():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_root(cluster_session)


def test_scratch_folder_cleanup_preserves_parent(spark, tmp_path):
    (tmp_path / "other").touch()
    with storage.scratch_folder(spark, str(tmp_path)) as scratch_dir:
        assert Path(scratch_dir).is_dir()
    assert [path.name for path in tmp_path.iterdir()] == ["other"]


def test_explicit_config_overrides_session_defaults(spark):
    assert spark.conf.get("spark.sql.parquet.outputTimestampType") == "TIMESTAMP_MICROS"
    assert (
        spark.conf.get("spark.sql.session.timeZone")
        != QUERY_DEFAULTS["spark.sql.session.timeZone"]
    )


def test_run_concurrently_returns_results_by_name_and_propagates_errors(spark):
    assert run_concurrently(
        spark, {"three": spark.range(3).count, "five": spark.range(5).count}
    ) == {"three": 3, "five": 5}
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, {"fine": spark.range(3).count, "broken": lambda: 1 / 0})
