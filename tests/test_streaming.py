"""Tests that streams produce the same tables regardless of micro-batch boundaries or interruptions."""

import os
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from tests.comparing import assert_matches_sql, bag, collect_as_map, values
from tests.shop import AFTER, DURING, append_input_file, item, order
from tillhouse import schemas
from tillhouse.operators.frames import create_local_df
from tillhouse.plans import expected_sql as plans_sql
from tillhouse.sources.id_ranges import RANGE_BITS
from tillhouse.streaming import corrections, expected_sql, ingest, summaries
from tillhouse.streaming.sinks import COMPACTION_THRESHOLD, AppendOnlyTable, UpsertTable

# Maps each stream to the last table written in a micro-batch and the SQL for its expected final contents.
STREAMS = {
    ingest.stream_export_ingest: ("export_ledger", expected_sql.EXPORT_LEDGER),
    ingest.stream_item_upsert: ("salesorderitem", plans_sql.CLEANSED_ITEMS),
    ingest.stream_quality_windows: ("quality_windows", expected_sql.DEFECTS_PER_WINDOW),
    ingest.stream_order_enrichment: (
        "enriched_orders",
        expected_sql.ENRICHED_ORDER_VERSIONS,
    ),
    corrections.stream_product_dimension: ("product", plans_sql.CLEANSED_PRODUCTS),
    corrections.stream_order_totals: (
        "order_totals",
        expected_sql.CURRENT_ORDER_TOTALS,
    ),
    summaries.stream_monthly_summary: (
        "monthly_sales_summary",
        expected_sql.MONTHLY_SUMMARY,
    ),
    summaries.stream_customer_totals: ("customer_totals", expected_sql.CUSTOMER_TOTALS),
}


@pytest.mark.parametrize("stream", STREAMS)
def test_written_but_uncommitted_batch_is_applied_exactly_once(
    spark, unruly_dir, warehouse, stop_after_publishing, stream
):
    last_table, expected_query = STREAMS[stream]
    stop_after_publishing(f"stream/{last_table}/", "batch-1")
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        stream(spark, unruly_dir, warehouse.root, batch_files=1)
    assert_matches_sql(
        stream(spark, unruly_dir, warehouse.root, batch_files=1),
        unruly_dir,
        expected_query,
    )
    assert list(warehouse.table(f"stream.{last_table}").folders_by_label()) == [
        "batch-0",
        "batch-1",
        "batch-2",
    ]


def test_export_lines_are_appended_exactly_once_after_restart(
    spark, unruly_dir, warehouse, stop_before_publishing
):
    stop_before_publishing("export_quarantine")
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        ingest.stream_export_ingest(spark, unruly_dir, warehouse.root)
    ledger_df = ingest.stream_export_ingest(spark, unruly_dir, warehouse.root)
    schema = schemas.extend_schema(
        schemas.RAW_ITEM, file_name=schemas.STRING, line_no=schemas.INT
    )
    assert_matches_sql(
        warehouse.table("stream.export_items").read(schema),
        unruly_dir,
        plans_sql.VALID_ITEM_LINES,
    )
    quarantined_rows = bag(
        warehouse.table("stream.export_quarantine").read(schemas.EXPORT_LINE).dropna()
    )
    assert (
        len(quarantined_rows)
        == quarantined_rows.total()
        == sum(values(ledger_df, "n_invalid"))
    )


def test_csv_files_are_ingested_as_they_arrive(spark, tmp_path, warehouse):
    (tmp_path / "salesorderitem_csv").mkdir()
    # Both lines, including the malformed one, are synthetic test data.
    valid_line = "1,1,1,S1,Scarf,1,10,10,2021-07-06 03:00:00,2021-07-06 12:00:00"
    malformed_line = "1,broken"
    for name, lines in {
        "a.csv": [valid_line, malformed_line, valid_line],
        "b.csv": [malformed_line],
    }.items():
        (tmp_path / "salesorderitem_csv" / name).write_bytes(
            "\r\n".join(["header", *lines]).encode()
        )
        ledger_df = ingest.stream_export_ingest(spark, str(tmp_path), warehouse.root)
    assert set(bag(ledger_df)) == {
        ("a.csv", 4, 2, 1, 20, DURING),
        ("b.csv", 2, 0, 1, 0, None),
    }
    quarantine_df = warehouse.table("stream.export_quarantine").read(
        schemas.EXPORT_LINE
    )
    assert set(bag(quarantine_df)) == {
        ("a.csv", 3, malformed_line + "\r"),
        ("b.csv", 2, malformed_line),
    }


def test_sku_is_reassigned_to_another_product_and_restored(spark, source, warehouse):
    input_dir = source()

    def ingest_and_get_skus(*records: dict) -> dict:
        append_input_file(input_dir, "raw_salesorderitem", list(records))
        return collect_as_map(
            corrections.stream_product_dimension(spark, input_dir, warehouse.root),
            "product_id",
            "product_sku",
        )

    assert ingest_and_get_skus(item(1, product_id=1), item(3, product_id=3)) == {
        1: "S1",
        3: "S3",
    }
    assert ingest_and_get_skus(
        item(4, product_id=3, product_sku="S1", modified_at=DURING)
    ) == {3: "S1"}
    assert ingest_and_get_skus(
        item(5, product_id=3, product_sku="new", modified_at=AFTER)
    ) == {1: "S1", 3: "new"}


def test_moved_item_is_retracted_from_previous_order_regardless_of_arrival_order(
    spark, source, warehouse
):
    input_dir = source()

    def ingest_and_get_totals(table_name: str, *records: dict) -> set:
        append_input_file(input_dir, table_name, list(records))
        return set(
            bag(corrections.stream_order_totals(spark, input_dir, warehouse.root))
        )

    assert ingest_and_get_totals(
        "raw_salesorderitem", item(1, 1, modified_at=DURING)
    ) == {(1, None, 1, 10)}
    moved_item = item(1, 2, line_total=Decimal(4), modified_at=AFTER)
    assert ingest_and_get_totals("raw_salesorderitem", moved_item, item(1, 3)) == {
        (2, None, 1, 4)
    }
    assert ingest_and_get_totals("raw_salesorder", order(1), order(2)) == {
        (1, 10, 0, 0),
        (2, 10, 1, 4),
    }


def test_stream_without_new_files_writes_nothing(spark, source, warehouse):
    input_dir = source(raw_salesorderitem=[item(1)])
    for _ in range(2):
        assert values(
            ingest.stream_item_upsert(spark, input_dir, warehouse.root), "item_id"
        ) == [1]
    assert len(warehouse.table("stream.salesorderitem").live_folders()) == 1


def test_late_file_with_old_modification_time_is_not_skipped(spark, source, warehouse):
    input_dir = source(raw_salesorderitem=[item(1)])
    ingest.stream_item_upsert(spark, input_dir, warehouse.root)
    os.utime(
        append_input_file(input_dir, "raw_salesorderitem", [item(2)]),
        (DURING.timestamp(),) * 2,
    )
    assert values(
        ingest.stream_item_upsert(spark, input_dir, warehouse.root), "item_id"
    ) == [1, 2]


def test_missing_input_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="raw_salesorderitem"):
        ingest.stream_item_upsert(spark, str(tmp_path))


def test_upsert_table_writes_only_newer_versions(spark, warehouse):
    schema = schemas.build_schema(key=schemas.LONG, version=schemas.INT)
    table = UpsertTable(warehouse, "test.versions", schema, "key")
    latest_first = [desc("version")]
    table.merge_versions(
        create_local_df(spark, [(1, 5), (2, 5), (3, 5)], schema), latest_first, 0
    )
    written_df = table.merge_versions(
        create_local_df(spark, [(1, 4), (2, 5), (3, 6), (3, 7)], schema),
        latest_first,
        1,
    )
    assert collect_as_map(written_df, "key", "version") == {3: 7}
    assert collect_as_map(table.read(), "key", "version") == {1: 5, 2: 5, 3: 7}


def test_compaction_preserves_totals_and_deletes_and_tolerates_batch_replay(
    spark, warehouse
):
    schema = schemas.build_schema(key=schemas.LONG, total=schemas.LONG)
    table = UpsertTable(
        warehouse,
        "test.totals",
        schema,
        "key",
        present=col("total") != 0,
        compact_after=1,
    )
    batches = {0: [(1, 1), (2, 1), (3, 1)], 1: [(1, -1), (2, 1)], 2: [(2, 1)]}
    for batch_id in (0, 1, 2, 2):
        table.merge_totals(
            [create_local_df(spark, batches[batch_id], schema)],
            [F.sum("total").alias("total")],
            batch_id,
        )
    assert collect_as_map(table.read(), "key", "total") == {2: 3, 3: 1}
    assert list(table.table.folders_by_label()) == ["whole", "batch-2"]


def test_compaction_limits_directory_count_with_late_data_and_restart(
    spark, tmp_path, warehouse, stop_after_publishing
):
    for i in range(COMPACTION_THRESHOLD + 3):
        append_input_file(
            tmp_path,
            "raw_salesorderitem",
            [item(i, modified_at=DURING), item(i // 2, i)],
        )
    stop_after_publishing("whole")
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        ingest.stream_item_upsert(spark, str(tmp_path), warehouse.root, batch_files=1)
    items_df = ingest.stream_item_upsert(
        spark, str(tmp_path), warehouse.root, batch_files=1
    )
    assert_matches_sql(items_df, str(tmp_path), plans_sql.CLEANSED_ITEMS)
    assert len(warehouse.table("stream.salesorderitem").live_folders()) == 3


def test_batches_read_and_compact_only_affected_id_ranges(spark, warehouse):
    schema = schemas.build_schema(key=schemas.LONG)
    high_key = 5 << RANGE_BITS
    upsert_sink = UpsertTable(warehouse, "test.keyed", schema, "key", compact_after=1)
    append_sink = AppendOnlyTable(
        warehouse, "test.appended", schema, "key", compact_after=1
    )
    for batch_id, keys in enumerate(
        [[1, high_key], [high_key + 1], [high_key, high_key + 2], [high_key + 3]]
    ):
        batch_df = create_local_df(spark, zip(keys), schema)
        upsert_sink.merge(batch_df, batch_id)
        append_sink.append(append_sink.unseen(batch_df, batch_id), batch_id)
    assert (
        values(upsert_sink.read(), "key")
        == values(append_sink.table.read(), "key")
        == [1, *range(high_key, high_key + 4)]
    )
    for table, df in (
        (upsert_sink.table, upsert_sink.look_up("key", batch_df)),
        (append_sink.table, append_sink.unseen(batch_df, 4)),
    ):
        write_dirs = {
            label: Path(folder).parent.name
            for label, folder in table.folders_by_label().items()
        }
        assert (write_dirs["ids22=0"], write_dirs["ids22=5"], len(write_dirs)) == (
            "00000003-whole",
            "00000005-parts",
            3,
        )
        assert {Path(file).parent.name for file in df.inputFiles()} == {
            "ids22=5",
            "00000006-batch-3",
        }
