"""Test data factories for a small shop. All names, addresses and malformed strings are synthetic."""

import random
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tillhouse.sources.inputs import INPUT_SCHEMAS


def utc(timestamp: str) -> datetime:
    return datetime.fromisoformat(timestamp).replace(tzinfo=timezone.utc)


# Timestamps before, during and after the jobs' default window (6 July 2021).
BEFORE = utc("2021-07-01 08:00")
DURING = utc("2021-07-06 08:00")
AFTER = utc("2021-07-08 08:00")


def customer(customer_id: int | None, **values) -> dict:
    defaults = {
        "id": customer_id,
        "first_name": "Ada",
        "last_name": "Marsh",
        "gender": "Female",
        "email": "ada@shop.example",
        "billing_address": None,
        "shipping_address": "1 Quay Road",
    }
    return defaults | values


def order(order_id: int | None, customer_id: int | None = 1, **values) -> dict:
    defaults = {
        "id": order_id,
        "customer_id": customer_id,
        "order_number": f"N{order_id}",
        "created_at": BEFORE,
        "modified_at": BEFORE,
        "order_total": Decimal(10),
        "total_qty_ordered": 1,
    }
    return defaults | values


def item(
    item_id: int | None, order_id: int | None = 1, product_id: int | None = 1, **values
) -> dict:
    defaults = {
        "item_id": item_id,
        "order_id": order_id,
        "product_id": product_id,
        "product_sku": f"S{product_id}",
        "product_name": "Scarf",
        "qty_ordered": 1,
        "price": Decimal(10),
        "line_total": Decimal(10),
        "created_at": BEFORE,
        "modified_at": BEFORE,
    }
    return defaults | values


def sale(item_id: int, **values) -> dict:
    """Build a mart row that defaults to being the only item in its order."""
    defaults = {
        "item_id": item_id,
        "order_id": item_id,
        "order_number": f"N{item_id}",
        "order_created_at": BEFORE,
        "order_total": 10.0,
        "total_qty_ordered": 1,
        "customer_id": 1,
        "customer_name": "Ada Marsh",
        "customer_gender": "Female",
        "customer_email": "ada@shop.example",
        "product_id": 1,
        "product_sku": "S1",
        "product_name": "Scarf",
        "item_price": 10.0,
        "item_qty_order": 1,
        "item_unit_total": 10.0,
    }
    return defaults | values


def export(*lines: str, file_name: str = "a.csv") -> list[dict]:
    """Build the rows of a CSV export file: a header followed by ``lines``."""
    return [
        {"file_name": file_name, "line_no": n, "line": line}
        for n, line in enumerate(("header", *lines), 1)
    ]


def _to_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(INPUT_SCHEMAS[table_name]))


def create_input_df(
    spark: SparkSession, table_name: str, rows: list[dict]
) -> DataFrame:
    """Create a DataFrame from ``rows`` using the input schema for ``table_name``."""
    return spark.createDataFrame(
        _to_arrow_table(table_name, rows), INPUT_SCHEMAS[table_name]
    )


def append_input_file(folder: Path | str, table_name: str, rows: list[dict]) -> Path:
    """Append a Parquet part file to an input table and return its path."""
    table_dir = Path(folder, f"{table_name}.parquet")
    table_dir.mkdir(exist_ok=True)
    part_path = table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    pq.write_table(_to_arrow_table(table_name, rows), part_path)
    return part_path


def write_inputs(folder: Path, files: int = 1, **tables: list[dict]) -> str:
    """Write each input table to ``folder``, split round-robin across ``files`` files. Omitted tables are empty."""
    assert tables.keys() <= INPUT_SCHEMAS.keys()
    for table_name in INPUT_SCHEMAS:
        for file_index in range(files):
            append_input_file(
                folder, table_name, tables.get(table_name, [])[file_index::files]
            )
    return str(folder)


# Edge cases for cleansing, code point ordering, truncation and CSV handling.
EDGE_CASE_TEXTS = (
    "",
    " ",
    "\u00a0Â",
    " Ada \u00a0",
    "A\tda\x85",
    "ada",
    "Zoë",
    "Zoe\u0308",
    "\uff21da",
    "\U0001d49cda",
    'say "hi", twice',
    '"',
    '""',
    "back\\slash\\",
    "\\N",
    "#1",
    "two\nlines",
    "two\r\nlines",
    "return\r",
    "\x00",
    "\ufeffmark",
    "x" * 49 + " y",
    "\U0001f381" * 99 + " y",
    "z" * 254 + " long",
)
_INVALID_EMAILS = (
    "ada@shop.example\n",
    " ada@shop.example",
    "ada@shop",
    "zoë@shop.example",
    "a@b@Shop.example",
    "",
    "a" * 245 + "@shop.example",
    "a" * 250 + "@shop.example",
)
_VALID_EMAILS = (
    "ada@shop.example",
    "ADA@Shop.Example",
    "bo+1@post.shop.example",
    "cy_d@mail.test",
)
_EDGE_CASE_GENDERS = ("male", "FEMALE", " Male", "Male\u00a0", "Maale", "")
_WINDOW_BOUNDARIES = (
    "1970-01-01",
    "2016-11-23",
    "2021-07-06",
    "2021-07-06 06:00",
    "2021-07-07",
    "2021-07-08",
    "2021-07-10",
)
_BOUNDARY_TIMESTAMPS = tuple(
    utc(boundary) + timedelta(seconds=offset)
    for boundary in _WINDOW_BOUNDARIES
    for offset in (-1, 0, 1)
)
_EDGE_CASE_QUOTING = (
    "",
    "\\N",
    '"\\N"',
    '"',
    '""',
    '"a,b"',
    '"a""b"',
    'a"b',
    '"a"b',
    '"a',
)
_EDGE_CASE_NUMBERS = (
    " 1",
    "1 ",
    "+1",
    "-1",
    "007",
    "1.",
    ".5",
    "1.234",
    "1e2",
    "\u0663",
)
_OVERSIZED_VALUES = (
    "9" * 9,
    "9" * 10,
    "9" * 11,
    "9" * 18,
    "9" * 19,
    "x" * 51,
    "x" * 101,
    "x" * 256,
)
_EDGE_CASE_TIMESTAMPS = (
    "2021-02-30 10:00:00",
    "2021-07-06 24:00:00",
    "2021-07-06 10:00:60",
    "2021-7-6 10:00:00",
    "2021-07-06",
    "2021-07-06T10:00:00",
    "0000-00-00 00:00:00",
    "1582-10-10 00:00:00",
    "2020-02-29 03:59:59",
)
_MALFORMED_FIELDS = (
    *_EDGE_CASE_QUOTING,
    *_EDGE_CASE_NUMBERS,
    *_OVERSIZED_VALUES,
    "a\rb",
    *_EDGE_CASE_TIMESTAMPS,
    "fEMALE",
)


class _RandomValueGenerator(random.Random):
    """Generate low-cardinality random values so that duplicate keys and ties are common."""

    def mostly(self, default, *alternatives, share: float = 0.06):
        return self.choice(alternatives) if self.random() < share else default

    def key(self, cardinality: int) -> int | None:
        return self.mostly(self.randrange(cardinality), None, -5, 10**17, share=0.04)

    def text(self, *defaults: str) -> str:
        return self.mostly(self.choice(defaults), *EDGE_CASE_TEXTS, share=0.2)

    def amount(self) -> Decimal | None:
        default = Decimal(self.choice(("0.1", "10", "19.99")))
        return self.mostly(default, None, 0, Decimal("-0.01"), Decimal("99999999.99"))

    def quantity(self) -> int | None:
        return self.mostly(self.randint(1, 2), None, 0, -1, 2**31 - 1)

    def times(self) -> dict:
        modified_at = self.mostly(
            self.choice((BEFORE, DURING, AFTER)), None, *_BOUNDARY_TIMESTAMPS, share=0.5
        )
        return {
            "created_at": self.mostly(
                BEFORE, None, AFTER, _BOUNDARY_TIMESTAMPS[0], share=0.15
            ),
            "modified_at": modified_at,
        }

    def customer(self) -> dict:
        return customer(
            self.key(60),
            first_name=self.mostly(self.text("Ada", "Bo"), None),
            last_name=self.text("Marsh"),
            gender=self.mostly(
                self.choice(("Female", "Male", None)), *_EDGE_CASE_GENDERS, share=0.2
            ),
            email=self.mostly(
                self.choice(_VALID_EMAILS), None, *_INVALID_EMAILS, share=0.2
            ),
            billing_address=self.mostly(self.text("2 Mill Lane"), None, share=0.4),
            shipping_address=self.mostly(self.text("1 Quay Road"), None),
        )

    def order(self) -> dict:
        order_id = self.key(150)
        order_number = self.mostly(
            f"N{order_id}", None, "N1", "n1", "N2\r", *EDGE_CASE_TEXTS, share=0.15
        )
        totals = {"order_total": self.amount(), "total_qty_ordered": self.quantity()}
        return order(
            order_id, self.key(65), order_number=order_number, **totals, **self.times()
        )

    def item(self) -> dict:
        product_id = self.key(60)
        sku = self.mostly(
            f"S{product_id}",
            f"S{self.randrange(60)}",
            self.mostly(self.text("s1"), None),
            share=0.1,
        )
        return item(
            self.key(250),
            self.key(160),
            product_id,
            product_sku=sku,
            product_name=self.mostly(self.text("Scarf", "Coat"), None),
            qty_ordered=self.quantity(),
            price=self.amount(),
            line_total=self.amount(),
            **self.times(),
        )

    def sale(self, item_id: int, order_id: int) -> dict:
        created_at = utc("2020-11-25") + timedelta(
            hours=41 * order_id + 400 * (order_id // 50)
        )
        cents = self.mostly(self.choice((10, 1999, 2500, 10000)), 0, 10001, 9999999)
        quantity = self.randrange(4)
        return sale(
            item_id,
            order_id=order_id,
            order_number=self.text(f"N{order_id}"),
            order_created_at=self.mostly(created_at, *_BOUNDARY_TIMESTAMPS[3:]),
            order_total=self.choice((0.0, 0.3, 19.99, 10.0)),
            total_qty_ordered=self.randrange(4),
            customer_id=self.mostly(order_id % 40, 7, share=0.3),
            customer_name=self.text("Ada Marsh"),
            customer_gender=self.choice(("Female", "Male", None)),
            customer_email=self.mostly(
                self.choice(_VALID_EMAILS),
                f"a@host{self.randrange(12)}.test",
                share=0.2,
            ),
            product_id=self.mostly(self.randrange(30), 1, share=0.3),
            product_sku=self.text("S1"),
            product_name=self.text(
                "Scarf", "Hand-Stitched Two-Tone Velvet Evening Coat"
            ),
            item_price=cents / 100,
            item_qty_order=quantity,
            item_unit_total=cents * quantity / 100,
        )

    def export(self, records: list[dict]) -> list[dict]:
        def format_field(value) -> str:
            text = (
                f"{value:%Y-%m-%d %H:%M:%S}"
                if isinstance(value, datetime)
                else str(value).replace("\n", "")
            )
            quoted = '"' + text.replace('"', '""') + '"'
            return self.mostly(
                "\\N" if value is None else self.mostly(text, quoted),
                *_MALFORMED_FIELDS,
                share=0.04,
            )

        def format_line(record: dict) -> str:
            text = ",".join(map(format_field, record.values()))
            return self.mostly(
                text, "", text + ",", text.rpartition(",")[0]
            ) + self.mostly("\r", "", "\r\r", share=0.2)

        file_names = ("b.csv", "B.csv", "\uff21.csv", "\U0001d49c.csv")
        return [
            row
            for n, name in enumerate(file_names)
            for row in export(*map(format_line, records[n::4]), file_name=name)
        ]


def generate_dirty_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all input tables with nulls, duplicates, ties, orphans, edge-case text and window boundary timestamps."""
    rng = _RandomValueGenerator(seed)
    tables = {}
    table_specs = (
        ("customer", rng.customer, 200),
        ("salesorder", rng.order, 400),
        ("salesorderitem", rng.item, 700),
    )
    for name, generate_row, n_rows in table_specs:
        rows = [generate_row() for _ in range(n_rows)]
        tables[f"raw_{name}"] = rows + rng.choices(rows, k=n_rows // 10)
        tables[f"{name}_csv"] = rng.export([generate_row() for _ in range(n_rows)])
    mart_keys = {(rng.randrange(250), rng.randrange(160)) for _ in range(500)}
    mart_keys |= {
        (row["item_id"], row["order_id"]) for row in tables["raw_salesorderitem"][:100]
    }
    mart_keys = sorted(
        key for key in mart_keys if None not in key and 0 <= key[1] < 160
    )
    watermarks = {
        "lz.customer": "2021-07-05 23:59:59",
        "lz.other": "2021-07-04",
        "LZ.x": "2020-01-01",
        "lz_x": "2020-01-01",
    }
    return tables | {
        "stored_customer": [
            customer(n, first_name=rng.text("Ada", "Bo")) for n in range(30, 80)
        ],
        "sales_order_item_flat": [rng.sale(*key) for key in mart_keys],
        "load_audit": [
            {"table_name": name, "last_loaded": utc(timestamp)}
            for name, timestamp in watermarks.items()
        ],
    }
