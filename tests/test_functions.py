"""Unit tests for column expressions."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tests.helpers import make_df, money
from tillbook.functions import orders, text, times
from tillbook.functions.money import revenue_columns, round_money
from tillbook.schemas import INT, PRICE, REFUND_AMOUNT


def assert_column_results(spark, column_fn, cases, input_type="string"):
    df = make_df(spark, [(value,) for value in cases], f"value {input_type}")
    assert dict(df.select("value", column_fn(F.col("value"))).collect()) == cases


def test_wall_clock_parses_iso_timestamps_and_ignores_timezone(spark):
    base_ts = dt.datetime(2025, 3, 1, 23, 30)
    cases = {
        "2025-03-01": dt.datetime(2025, 3, 1),
        "2025-03-01 23:30:00": base_ts,
        "2025-03-01T23:30:00Z": base_ts,
        "2025-03-01T23:30:00-05:00": base_ts,
        "2025-03-01T23:30:00+25:00": base_ts,
        "2025-03-01T23:30:00.25+01:00": base_ts.replace(microsecond=250_000),
        "2025-03-01 23:30:00.1234569": base_ts.replace(microsecond=123_456),
        "2025-03-30 02:30:00": dt.datetime(2025, 3, 30, 2, 30),
        "2024-02-29": dt.datetime(2024, 2, 29),
    }
    assert_column_results(spark, times.wall_clock, cases)


def test_wall_clock_returns_null_for_invalid_timestamps(spark):
    invalid_values = [
        None,
        "",
        "2025",
        "2025-3-1",
        "2025-02-29",
        "0000-01-01",
        " 2025-03-01",
        "2025-03-01\n",
        "2025-03-01Z",
        "2025-03-01 10:00",
        "2025-03-01 24:00:00",
        "2025-03-01 10:00:60",
        "2025-03-01 10:00:00.",
        "01/03/2025 10:00",
    ]
    assert_column_results(spark, times.wall_clock, dict.fromkeys(invalid_values))


def test_hour_start_preserves_hour_in_dst_gap(spark):
    cases = {
        dt.datetime(2025, 3, 30, 2, 59, 59): dt.datetime(2025, 3, 30, 2),
        None: None,
    }
    assert_column_results(spark, times.hour_start, cases, "timestamp_ntz")


def test_delivery_date_requires_valid_date_in_filename_prefix(spark):
    invalid_paths = [
        "orders_2025-02-30.json",
        "old/orders_2025-03-01.json",
        "orders_.json",
    ]
    cases = {
        "orders_2025-03-01_007.json": dt.date(2025, 3, 1),
        **dict.fromkeys(invalid_paths),
    }
    assert_column_results(spark, times.delivery_date, cases)


def test_parse_flag_is_case_insensitive(spark):
    cases = {
        **dict.fromkeys(["true", " T", "Yes ", "y", "1"], True),
        **dict.fromkeys(["FALSE", "f", "no", "N", "0"], False),
        **dict.fromkeys(["?", "", "2", "\ttrue", None]),
    }
    assert_column_results(spark, text.parse_flag, cases)


def test_parse_decimal_requires_plain_notation_and_rounds_half_up(spark):
    valid_values = {
        " -1.005 ": "-1.01",
        "+2": "2.00",
        ".5": "0.50",
        "9999999999.99": "9999999999.99",
    }
    invalid_values = ["1e2", "-3,50 €", "NaN", "", "-", "9999999999.995", "1" * 60]
    cases = {
        key: Decimal(value) for key, value in valid_values.items()
    } | dict.fromkeys(invalid_values)
    assert_column_results(
        spark, lambda value: text.parse_decimal(value, REFUND_AMOUNT), cases
    )


def test_parse_decimal_accepts_exponent_when_enabled(spark):
    cases = {"5.0E-5": Decimal("0.0001"), "1e2": Decimal(100), "1e99": None}
    assert_column_results(
        spark, lambda value: text.parse_decimal(value, PRICE, exponent=True), cases
    )


def test_parse_integer_returns_null_for_fractions_and_overflow(spark):
    cases = {
        "2": 2,
        "-2.0": -2,
        "2147483647": 2**31 - 1,
        "2147483648": None,
        "2.5": None,
    }
    assert_column_results(spark, lambda value: text.parse_integer(value, INT), cases)


def test_round_money_supports_half_up_and_half_even(spark):
    def make_cases(*pairs):
        return {money(exact): money(rounded) for exact, rounded in pairs}

    half_up_cases = make_cases(
        ("0.125", "0.13"), ("-1.005", "-1.01"), ("1" + "0" * 16, None)
    )
    assert_column_results(spark, round_money, half_up_cases, "decimal(28,4)")
    half_even_cases = make_cases(
        ("0.125", "0.12"), ("0.135", "0.14"), ("-0.125", "-0.12"), ("0.1251", "0.13")
    )
    assert_column_results(
        spark,
        lambda value: round_money(value, half_even=True),
        half_even_cases,
        "decimal(28,4)",
    )


def test_net_revenue_is_rounded_from_exact_amounts(spark):
    revenue_cols = revenue_columns(F.lit(Decimal("0.005")), F.lit(Decimal("-1.00")))
    assert list(map(str, spark.range(1).select(revenue_cols).first())) == [
        "0.01",
        "-1.00",
        "-1.00",
    ]


def test_reject_message_formats_prices_without_trailing_zeros(spark):
    price_labels = {
        "0": "0.0",
        "-300": "-300.0",
        "-2.45": "-2.45",
        "-0.0001": "-0.0001",
        None: "None",
    }
    cases = {
        money(
            price
        ): f"Article rejeté (prix <= 0): Commande 5%s, SKU None, Prix {label}"
        for price, label in price_labels.items()
    }
    assert_column_results(
        spark,
        lambda price: orders.reject_message(F.lit("5%s"), F.lit(None), price),
        cases,
        "decimal(18,4)",
    )


def test_basket_digest_distinguishes_null_variants(spark):
    baskets = [
        None,
        [],
        [None],
        [(None, None)],
        [("null", None)],
        [(None, 1)],
        [("1", None)],
    ]
    df = make_df(
        spark,
        [(basket,) for basket in baskets],
        "items array<struct<sku:string,qty:int>>",
    )
    assert df.select(orders.basket_digest("items")).distinct().count() == len(baskets)
