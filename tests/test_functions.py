"""Test phone, timestamp and number parsing on edge cases and against a plain Python reference."""

from datetime import datetime, timedelta, timezone
from decimal import Decimal
from itertools import product

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.functions import numbers, phones, text, times
from tests import brute_force
from tests.support import collect_rows, create_df

# Pipe-delimited test inputs. Each list starts with the empty string.
DATES = (
    "|2024-03-10|20240310|2024-W10-7|2020-W53-5|2021-W53-1|2024-W00-1|2024-3-9|2024-02-30"
    "|2023-02-29|0000-01-01|0001-01-01|9999-12-31|9999-W52-7|2024|1582-10-10|1969-12-31|2024-03"
    "|2024-13|10/03/2024|2024-0310|٢٠٢٤-03-10"
).split("|")
TIMES_OF_DAY = (
    "|T|T02| 02:30|T0230|T02:30:59| 023059|T2:3:4|T02:3059|T24:00:00|T23:59:60|T23:59:59.9999999"
    "|T02:30:59,5|T023059.25|T02:30.5|T02:30:59.|T2"
).split("|")
ZONES = "|Z|+05|-0330|+05:30|-23:59|+24:00|+5| Asia/Tokyo| No/Where|z".split("|")


def evaluate(spark, column_fn, values):
    df = create_df(spark, "position int, value string", enumerate(values))
    return [
        row[1]
        for row in sorted(
            collect_rows(df.select("position", column_fn(F.col("value"))))
        )
    ]


def assert_matches_model(spark, column_fn, reference_fn, values):
    results = zip(values, evaluate(spark, column_fn, values))
    assert [
        (value, result) for value, result in results if result != reference_fn(value)
    ] == []


def test_phone_normalization_variants(spark):
    cases = {
        "+91 98000-00001": ("919800000001", "9800000001", "919800000001"),
        "00919800000001": ("919800000001", "9800000001", "919800000001"),
        "+910800000001": ("910800000001", "0800000001", "910800000001"),
        "(980) 000-0001": ("(980)0000001", "80)0000001", "(980)0000001"),
        "\t09800000001\xa0\n": ("9800000001", "9800000001", "9800000001"),
        "++1": ("+1", "+1", "+1"),
        "000": ("", None, ""),
        " ": ("", None, None),
        None: (None, None, None),
    }
    normalizers = (phones.phone_full, phones.phone_last10, phones.phone_or_null)
    results = evaluate(
        spark,
        lambda col: F.array(*(normalize(col) for normalize in normalizers)),
        cases,
    )
    assert list(map(tuple, results)) == list(cases.values())


@settings(max_examples=4, deadline=None, database=None)
@given(
    st.lists(
        st.text("0019+-. e\t\n\xa0\u3000é😀", max_size=14), min_size=100, max_size=100
    )
)
def test_parsers_match_python_reference_on_generated_text(spark, values):
    assert_matches_model(spark, text.strip_to_null, brute_force.stripped, values)
    assert_matches_model(spark, phones.phone_last10, brute_force.phone_key, values)
    assert_matches_model(spark, numbers.parse_integer, brute_force.integer, values)
    assert_matches_model(spark, numbers.parse_money, brute_force.money, values)


def test_parse_integer_accepts_only_plain_32_bit_integers(spark):
    values = [
        "+3",
        "-003",
        "-2147483648",
        "2147483648",
        "2.0",
        "1e3",
        "1_000",
        "٣",
        "3\n",
        "\x013",
    ]
    assert (
        evaluate(spark, numbers.parse_integer, values) == [3, -3, -(2**31)] + [None] * 7
    )


def test_parse_money_rounds_to_cents_and_rejects_overflow_or_invalid_input(spark):
    cases = {
        "10.005": "10.01",
        "-10.005": "-10.01",
        "10.00499999999999999999999999999999999999999999": "10.00",
        ".5": "0.50",
        "5.": "5.00",
        "5e-3": "0.01",
        "0e99": "0.00",
        "1e-999999999": "0.00",
        "0" * 60 + "7": "7.00",
        "9999999999.994": "9999999999.99",
    }
    invalid = [
        "9999999999.995",
        "1e999999999",
        "NaN",
        "Infinity",
        "1,000",
        "1d",
        ".",
        "e5",
    ]
    results = evaluate(spark, numbers.parse_money, [*cases, *invalid])
    assert results == [*map(Decimal, cases.values()), *[None] * len(invalid)]


def test_timestamp_parsing_matches_reference_for_all_date_time_zone_combinations(spark):
    def parse_truncated(value):
        timestamp = brute_force.iso_time(value)
        return timestamp and timestamp.replace(microsecond=0)

    values = list(map("".join, product(DATES, TIMES_OF_DAY, ZONES)))
    assert_matches_model(spark, times.parse_iso_time, brute_force.iso_time, values)
    assert_matches_model(spark, times.coerce_time, brute_force.lenient_time, values)
    assert_matches_model(
        spark,
        lambda col: times.parse_iso_time(col, fraction=False),
        parse_truncated,
        values,
    )
    assert_matches_model(
        spark,
        lambda col: times.truncate_to_seconds(times.parse_iso_time(col)),
        parse_truncated,
        values,
    )


def test_utc_offset_can_cross_month_boundary(spark):
    values = ["2024-03-01T01:00:00+05:30", "0987-06-05"]
    months = evaluate(
        spark, lambda col: times.format_year_month(times.parse_iso_time(col)), values
    )
    assert months == ["2024-02", "0987-06"]


def test_timezone_aware_literal_is_converted_to_utc(spark):
    timestamp = datetime(2024, 3, 10, 4, 30, tzinfo=timezone(timedelta(hours=2)))
    literal = spark.range(1).select(times.timestamp_literal(timestamp)).first()[0]
    assert literal == datetime(2024, 3, 10, 2, 30)
