"""Tests for parsing and loading CSV exports. All lines, including malformed ones, are synthetic test data."""

from collections import Counter
from decimal import Decimal

import pytest

from tests.comparing import bag, collect_as_map, collect_as_dicts, values
from tests.shop import export, create_input_df, utc
from tillhouse import schemas
from tillhouse.plans.source_load import (
    source_load_customers,
    source_load_job,
    source_load_orders,
)
from tillhouse.sources.exports import number_lines, parse_lines, read_text_blocks

CSV_TIMESTAMPS = "2021-07-06 03:00:00,2021-07-06 04:00:00"


def customer_line(customer_id, address="1 Quay Road") -> str:
    return f"{customer_id},Ada,Marsh,female,ada@shop.example,\\N,{address}"


def order_line(
    order_id,
    customer_id=1,
    number=None,
    times=CSV_TIMESTAMPS,
    total="10.5",
    quantity="1",
) -> str:
    return f"{order_id},{customer_id},{number or f'N{order_id}'},{times},{total},{quantity}"


def item_line(item_id, order_id) -> str:
    return f"{item_id},{order_id},1,S1,\\N,1,10,10,{CSV_TIMESTAMPS}"


def parse_csv_lines(spark, schema, lines):
    return parse_lines(
        create_input_df(spark, "customer_csv", export(*lines)), schema
    ).filter("line_no > 1")


def test_quotes_are_stripped_only_from_fully_quoted_fields(spark):
    addresses = {
        '"1, ""Quay"" Road"\r': '1, "Quay" Road',
        'the "Quay"': 'the "Quay"',
        '"Quay" Road': '"Quay" Road',
        '"': '"',
        '""': "",
        "": "",
        '"\\N"': "\\N",
        " spaced \r\r": " spaced \r",
    }
    expected = {
        customer_line(1, field): address for field, address in addresses.items()
    }
    parsed_df = parse_csv_lines(spark, schemas.CUSTOMER, expected)
    assert collect_as_map(parsed_df, "line", "shipping_address") == expected
    assert set(bag(parsed_df, "outcome", "gender", "billing_address")) == {
        ("valid", "Female", None)
    }


def test_lines_violating_format_or_value_rules_are_invalid(spark):
    lines = [
        "",
        order_line(1) + ",",
        order_line(1).rpartition(",")[0],
        order_line("+1"),
        order_line("1" * 19),
        order_line("\u0663"),
        order_line(1, customer_id="\\N"),
        order_line(1, number="N" * 51),
        order_line(1, total="-1"),
        order_line(1, total="1.005"),
        order_line(1, total="123456789"),
        order_line(1, quantity=" 1"),
        order_line(1, times="2021-02-29 00:00:00,2021-07-06 00:00:00"),
        order_line(1, times="2021-07-06 00:00:01,2021-07-06 00:00:00"),
    ]
    assert collect_as_map(
        parse_csv_lines(spark, schemas.ORDER, lines), "line", "outcome"
    ) == dict.fromkeys(lines, "invalid")


def test_local_timestamps_are_converted_to_utc(spark):
    (row,) = collect_as_dicts(parse_csv_lines(spark, schemas.ORDER, [order_line(-7)]))
    assert (row["id"], row["order_total"]) == (-7, Decimal("10.50"))
    assert (row["created_at"], row["modified_at"]) == (
        utc("2021-07-05 23:00"),
        utc("2021-07-06 00:00"),
    )


def test_deduplication_keeps_first_line_per_id_then_per_order_number(spark, source):
    later_file = export(
        order_line(1, number="X"), order_line(3, number="X"), file_name="a.csv"
    )
    earlier_file = export(
        order_line(1, total="bad"),
        order_line(1),
        order_line(2, number="N1"),
        file_name="Z.csv",
    )
    loaded_df = source_load_orders(
        spark, source(salesorder_csv=later_file + earlier_file)
    )
    assert set(bag(loaded_df, "id", "file_name", "line_no")) == {
        (1, "Z.csv", 3),
        (3, "a.csv", 3),
    }


@pytest.fixture
def exports(source) -> str:
    return source(
        customer_csv=export(customer_line(1), customer_line(1, "again"), "2,broken"),
        salesorder_csv=export(order_line(1), order_line(2, customer_id=2)),
        salesorderitem_csv=export(item_line(1, 1), item_line(2, 2)),
    )


def test_skipped_lines_are_stored_with_their_outcome(spark, exports, warehouse):
    source_load_job(spark, exports, warehouse.root)
    schema = schemas.extend_schema(schemas.EXPORT_LINE, outcome=schemas.STRING)
    skipped_by_table = {
        table: collect_as_map(
            warehouse.table(f"source_skipped.{table}").read(schema),
            "line_no",
            "outcome",
        )
        for table in ("customer", "salesorder", "salesorderitem")
    }
    assert skipped_by_table == {
        "customer": {1: "header", 3: "duplicate", 4: "invalid"},
        "salesorder": {1: "header", 3: "orphan"},
        "salesorderitem": {1: "header", 3: "orphan"},
    }


def test_rerun_after_interruption_is_idempotent(
    spark, exports, warehouse, stop_before_publishing
):
    stop_before_publishing("source/salesorderitem")
    with pytest.raises(InterruptedError):
        source_load_job(spark, exports, warehouse.root)
    counts_df = source_load_job(spark, exports, warehouse.root)
    assert bag(counts_df.filter("outcome = 'loaded'"), "n_lines") == {(1,): 3}
    for table in ("customer", "salesorder", "salesorderitem"):
        assert values(
            warehouse.table(f"source.{table}").read(), schemas.ID_COLUMN[table]
        ) == [1]


def test_line_numbers_are_consecutive_across_file_splits(spark, settings, tmp_path):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "1000",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    files = {
        "long.csv": [f"line {n}\r" for n in range(500)],
        "short.csv": ["header", "", "last"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_bytes("\n".join(lines).encode() + b"\n")
    expected = [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]
    assert bag(number_lines(read_text_blocks(spark.read, str(tmp_path)))) == Counter(
        expected
    )


def test_loads_export_from_csv_directory(spark, tmp_path):
    (tmp_path / "customer_csv").mkdir()
    (tmp_path / "customer_csv" / "a.csv").write_bytes(
        f"\ufeffheader\r\n{customer_line(4)}\r\n".encode()
    )
    assert bag(
        source_load_customers(spark, str(tmp_path)), "id", "shipping_address"
    ) == {(4, "1 Quay Road"): 1}
