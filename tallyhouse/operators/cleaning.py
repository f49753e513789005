"""Turn raw feed rows into typed ones. A bad row gets an `error` and never fails the job."""

from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import parse_double, parse_integer, parse_money
from tallyhouse.functions.phones import stripped_phone_last10, phone_last10
from tallyhouse.functions.text import (
    empty_to_null,
    null_to_empty,
    strip,
    strip_to_null,
    too_long,
)
from tallyhouse.functions.times import parse_iso_time
from tallyhouse.operators.frames import with_columns_evaluated_once
from tallyhouse.schemas import LINE_FIELDS

UNKNOWN_REGION = "Unknown"


def clean_customers(rows: DataFrame) -> DataFrame:
    """Clean the four customer fields in place and add `error`: `blank_id`, `too_long` or null.

    The region is not stripped, and a missing one becomes `Unknown`. Other columns pass through.
    """
    cleaned = rows.withColumns(
        {
            "customer_id": null_to_empty(strip("customer_id")),
            "customer_name": null_to_empty(strip("customer_name")),
            "mobile_number": phone_last10("mobile_number"),
            "region": F.coalesce(empty_to_null("region"), F.lit(UNKNOWN_REGION)),
        }
    )
    error = F.when(F.col("customer_id") == "", "blank_id").when(
        too_long("customer_id", "customer_name", "region"), "too_long"
    )
    return cleaned.withColumn("error", error)


def type_lines(rows: DataFrame) -> DataFrame:
    """Type the six order-line fields in place and add `amount_double` and `error`.

    A missing number is zero and an unreadable time is null. `error` is `empty_line`, `bad_count`,
    `bad_amount` or null. Other columns pass through.
    """
    stripped, numbers, others = _build_cast_expressions(rows.sparkSession.sparkContext)
    # The text of the amount is set aside, so that it is parsed as a double only if that is used.
    texts = rows.withColumns(stripped).withColumn(
        "amount_double", F.col("total_amount")
    )
    return with_columns_evaluated_once(texts, numbers).withColumns(others)


def filter_accepted(checked: DataFrame) -> DataFrame:
    """The rows without an `error`."""
    return checked.filter(F.isnull("error")).drop("error")


def filter_rejected(checked: DataFrame) -> DataFrame:
    """The rows with an `error`."""
    return checked.filter(F.isnotnull("error"))


def get_valid_customers(rows: DataFrame) -> DataFrame:
    """The cleaned customer rows that the warehouse's column rules let in."""
    return filter_accepted(clean_customers(rows))


def get_accepted_lines(rows: DataFrame) -> DataFrame:
    """The typed order lines that have no error."""
    return filter_accepted(type_lines(rows))


@lru_cache(maxsize=1)
def _build_cast_expressions(application: SparkContext) -> tuple[dict[str, Column], ...]:
    """The expressions of `type_lines`. Building them is slow enough to do once per application."""

    def or_zero_text(name: str) -> Column:
        return F.coalesce(name, F.lit("0"))

    stripped = {name: strip_to_null(name) for name in LINE_FIELDS}
    numbers = {
        "sku_count": parse_integer(or_zero_text("sku_count")),
        "total_amount": parse_money(or_zero_text("total_amount")),
        "error": F.when(F.coalesce(*LINE_FIELDS).isNull(), "empty_line"),
    }
    bad_number = F.when(F.isnull("sku_count"), "bad_count").when(
        F.isnull("total_amount"), "bad_amount"
    )
    others = {
        "mobile_number": stripped_phone_last10(F.col("mobile_number")),
        "order_date_time": parse_iso_time(F.col("order_date_time"), fraction=False),
        "amount_double": parse_double(or_zero_text("amount_double")),
        "error": F.coalesce("error", bad_number),
    }
    return stripped, numbers, others
