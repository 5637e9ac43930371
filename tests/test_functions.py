"""Tests for text, date and money column expressions. The malformed strings are synthetic test data."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from tests.comparing import collect_as_dicts
from tests.shop import EDGE_CASE_TEXTS, utc
from tillhouse.functions import dates, money, text
from tillhouse.operators.frames import create_local_df


@pytest.fixture
def apply(spark):
    """Return a helper that applies a function to the ``value`` column and maps each input to its result."""

    def evaluate(column_fn, inputs, data_type="string") -> dict:
        df = create_local_df(
            spark, [(value,) for value in inputs], f"value {data_type}"
        )
        results = collect_as_dicts(df.select(column_fn("value").alias("result")))
        return {
            value: record["result"]
            for value, record in zip(inputs, results, strict=True)
        }

    return evaluate


def test_clean_removes_invalid_characters_and_trims_only_ascii_spaces(apply):
    expected = {
        "a b": "a b",
        "a\u00a0b": "ab",
        " \tAda Â\u00a0\r": "Ada",
        "\u00a0": "",
        "\u2003wide\u2003": "\u2003wide\u2003",
        "â": "â",
        None: None,
    }
    assert apply(text.clean, expected) == expected


def test_clean_removes_exactly_the_expected_code_points(apply):
    cleaned = apply(text.clean, [f"<{chr(code_point)}>" for code_point in range(0x300)])
    removed_code_points = [
        ord(before[1]) for before, after in cleaned.items() if after == "<>"
    ]
    assert removed_code_points == [*range(0x20), *range(0x7F, 0xA1), 0xC2]


def test_clean_truncates_by_code_points_after_trimming(apply):
    expected = {"  \U0001f381\U0001f381 b": "\U0001f381\U0001f381 ", "ab": "ab"}
    assert apply(lambda value: text.clean(value, max_length=3), expected) == expected


def test_is_email_requires_full_match(apply):
    expected = {"A.b+c@Shop.example": True, None: None} | dict.fromkeys(
        ("a@b.co\n", " a@b.co", "a@b.c", "a@b"), False
    )
    assert apply(text.is_email, expected) == expected


def test_gender_normalisation_accepts_only_ascii_case_variants(apply):
    expected = {
        "fEMALE": "Female",
        "MALE": "Male",
        "Maale": None,
        "male ": None,
        "\uff2dale": None,
        "": None,
    }
    assert apply(text.spelled_gender, expected) == expected


def test_email_domain_is_extracted_after_last_at_sign(apply):
    expected = {
        "a@b@Shop.Example ": "shop.example ",
        "NO-AT": "no-at",
        "a@ÄÖ.test": "äö.test",
        "a@": "",
    }
    assert apply(text.email_domain, expected) == expected


def test_wrap_breaks_at_spaces_hyphens_and_within_long_words(apply):
    expected = {
        "short": "short",
        "ten chars! and more": "ten chars!\nand more",
        "a two-coloured": "a two-\ncoloured",
        "x" * 23: "xxxxxxxxxx\nxxxxxxxxxx\nxxx",
        "  ": "",
    }
    assert apply(lambda value: text.wrap(value, 10), expected) == expected


def test_wrap_changes_only_whitespace(apply):
    for original, wrapped in apply(
        lambda value: text.wrap(value, 25), EDGE_CASE_TEXTS
    ).items():
        assert "".join(wrapped.split()) == "".join(original.split())
        assert all(len(line) <= 25 for line in wrapped.split("\n"))


def test_date_and_hour_are_extracted_in_utc(apply):
    timestamps = [
        utc("2021-07-06 00:00:00"),
        utc("2021-07-05 23:59:59"),
        utc("1969-12-31 23:30:00"),
    ]
    assert apply(dates.utc_date, timestamps, "timestamp") == {
        ts: ts.date() for ts in timestamps
    }
    assert apply(dates.utc_hour, timestamps, "timestamp") == {
        ts: ts.hour for ts in timestamps
    }


def test_floor_to_minutes_aligns_to_midnight_and_preserves_nulls(apply):
    expected = {
        utc("2021-07-06 11:59:59"): utc("2021-07-06 06:00"),
        utc("1969-12-31 23:00"): utc("1969-12-31 18:00"),
    }
    expected[None] = None
    assert (
        apply(lambda value: dates.floor_to_minutes(value, 360), expected, "timestamp")
        == expected
    )


def test_weeks_span_monday_to_sunday_across_year_boundary(apply):
    expected = {
        date(2021, 1, 3): "2020-12-28/2021-01-03",
        date(2021, 1, 4): "2021-01-04/2021-01-10",
    }
    assert (
        apply(lambda value: dates.week_label(dates.week_start(value)), expected, "date")
        == expected
    )


def test_amounts_convert_to_exact_cents(apply):
    expected = {
        0.1 + 0.2: Decimal("0.30"),
        1.15: Decimal("1.15"),
        9999999999.99: Decimal("9999999999.99"),
    }
    assert (
        apply(
            lambda value: money.cents_to_decimal(money.to_cents(value)),
            expected,
            "double",
        )
        == expected
    )


def test_sum_amount_has_no_floating_point_error(spark):
    amounts_df = spark.range(1000).select(lit(0.1).alias("amount"))
    assert amounts_df.agg(money.sum_amount("amount")).first()[0] == 100.0
