"""Data quality checks to run on the feeds before a load."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import null_to_zero, parse_integer, parse_money
from tallyhouse.functions.phones import phone_full, phone_last10, phone_or_null
from tallyhouse.functions.text import strip, strip_to_null, too_long
from tallyhouse.functions.times import (
    coerce_time,
    format_year_month,
    parse_iso_time,
    truncate_to_seconds,
)
from tallyhouse.operators.cleaning import get_valid_customers
from tallyhouse.operators.frames import union_by_name
from tallyhouse.operators.joins import lookup
from tallyhouse.schemas import CUSTOMER_FIELDS, MAX_LENGTH, ORDER_VALUE_COLUMNS
from tallyhouse.storage.scratch import checkpoint

_PARSERS = {
    "order_date_time": parse_iso_time,
    "sku_count": parse_integer,
    "total_amount": parse_money,
}

# Rule name -> (customer phone normaliser, order line phone normaliser).
_PHONE_RULES = {
    "last10": (phone_last10, phone_last10),
    "full": (phone_full, phone_full),
    "customers_only": (phone_full, strip),
}


def compare_phone_normalizations(df: DataFrame) -> DataFrame:
    """Apply all three phone normalisations to each raw row."""
    return df.select(
        "seq",
        phone_full("mobile_number").alias("phone_full"),
        phone_last10("mobile_number").alias("phone_last10"),
        phone_or_null("mobile_number").alias("phone_or_null"),
    )


def parse_strict_times(raw_lines: DataFrame) -> DataFrame:
    """Parse each line's ISO timestamp at full precision, at warehouse precision and as a month."""
    parsed = raw_lines.select("seq", strip("order_date_time").alias("text")).select(
        "seq", parse_iso_time(F.col("text")).alias("order_time")
    )
    return parsed.withColumns(
        {
            "stored_time": truncate_to_seconds(F.col("order_time")),
            "month": format_year_month("order_time"),
        }
    )


def parse_lenient_times(raw_lines: DataFrame) -> DataFrame:
    """Parse timestamps leniently; `outcome` shows which parsers (lenient, strict) succeeded."""
    text = F.col("text")
    lenient_ok = F.isnotnull("coerced_time")
    strict_ok = F.isnotnull("iso_time")
    outcome = (
        F.when(lenient_ok & strict_ok, "both")
        .when(lenient_ok, "lenient_only")
        .when(strict_ok, "strict_only")
        .otherwise("neither")
    )
    return (
        raw_lines.select("seq", strip("order_date_time").alias("text"))
        .withColumns(
            {"coerced_time": coerce_time(text), "iso_time": parse_iso_time(text)}
        )
        .select("seq", "coerced_time", outcome.alias("outcome"))
    )


def check_columns(df: DataFrame, table_name: str, fields: tuple[str, ...]) -> DataFrame:
    """Count missing, over-length and unparseable values per raw field in a single scan."""

    def profile_column(name: str) -> Column:
        value = F.col(name)
        is_too_long = too_long(name) if name in MAX_LENGTH else F.lit(False)
        parsed = _PARSERS[name](value) if name in _PARSERS else value
        return F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            (F.count("*") - F.count(value)).alias("missing_count"),
            F.count_if(is_too_long).alias("too_long_count"),
            (F.count(value) - F.count(parsed)).alias("invalid_count"),
            null_to_zero(F.max(F.length(value))).alias("max_length"),
        )

    stripped = df.select(*(strip_to_null(name).alias(name) for name in fields))
    return stripped.agg(F.array(*map(profile_column, fields)).alias("all")).select(
        F.inline("all")
    )


def find_duplicate_keys(
    df: DataFrame, key: str, value_columns: tuple[str, ...]
) -> DataFrame:
    """Find duplicate `key` values and count the distinct `value_columns` combinations of each."""
    return (
        df.filter(F.isnotnull(key))
        .groupBy(F.col(key).alias("key_value"), *value_columns)
        .count()
        .groupBy(F.lit(key).alias("key_name"), "key_value")
        .agg(F.sum("count").alias("row_count"), F.count("*").alias("variant_count"))
        .filter(F.col("row_count") > 1)
    )


def check_unique_keys(customers: DataFrame, headers: DataFrame) -> DataFrame:
    """Find duplicate customer ids, phone numbers and order ids in the feeds."""
    return union_by_name(
        [
            find_duplicate_keys(customers, "customer_id", CUSTOMER_FIELDS),
            find_duplicate_keys(customers, "mobile_number", CUSTOMER_FIELDS),
            find_duplicate_keys(headers, "order_id", ORDER_VALUE_COLUMNS),
        ]
    )


def order_line_conflicts(lines: DataFrame) -> DataFrame:
    """Find orders whose lines within one file have conflicting phones, timestamps or totals."""
    order_key = F.struct("file_id", "order_id").alias("order")
    variants = checkpoint(
        lines.filter(F.isnotnull("order_id"))
        .groupBy(
            "file_id", "order_id", "mobile_number", "order_date_time", "total_amount"
        )
        .count()
    )
    # Three distinct counts triple the rows, so compute them only for orders whose lines differ.
    candidates = (
        variants.groupBy("file_id", "order_id")
        .count()
        .filter(F.col("count") > 1)
        .select(order_key)
    )
    return (
        lookup(variants.select("*", order_key), candidates, "order", "left_semi")
        .groupBy("file_id", "order_id")
        .agg(
            F.sum("count").alias("line_count"),
            F.count_distinct("mobile_number").alias("phone_count"),
            F.count_distinct("order_date_time").alias("time_count"),
            F.count_distinct("total_amount").alias("amount_count"),
            F.min("total_amount").alias("min_amount"),
            F.max("total_amount").alias("max_amount"),
        )
        .filter(F.greatest("phone_count", "time_count", "amount_count") > 1)
    )


def phone_match_rates(raw_customers: DataFrame, raw_lines: DataFrame) -> DataFrame:
    """Count the raw lines that match zero, one or multiple customers under each phone rule."""

    def explode_phone_rules(normalizer_index: int) -> Column:
        phones = [
            normalizers[normalizer_index]("raw_phone")
            for normalizers in _PHONE_RULES.values()
        ]
        phones_by_rule = F.map_from_arrays(F.lit(list(_PHONE_RULES)), F.array(*phones))
        return F.explode(phones_by_rule).alias("phone_rule", "phone")

    raw_phone = F.col("mobile_number").alias("raw_phone")
    customer_counts = (
        get_valid_customers(raw_customers.select("*", raw_phone))
        .select("customer_id", explode_phone_rules(0))
        .filter(F.col("phone") != "")
        .groupBy("phone_rule", "phone")
        .agg(F.count_distinct("customer_id").alias("holders"))
    )
    line_counts = (
        raw_lines.groupBy(raw_phone).count().select("count", explode_phone_rules(1))
    )
    matches = (
        union_by_name([line_counts, customer_counts])
        .groupBy("phone_rule", "phone")
        .agg(
            F.sum("count").alias("lines"),
            null_to_zero(F.sum("holders")).alias("holders"),
        )
    )
    rules = raw_lines.sparkSession.range(1).select(
        F.explode(F.lit(list(_PHONE_RULES))).alias("phone_rule")
    )

    def count_lines_if(condition: Column) -> Column:
        return null_to_zero(F.sum(F.when(condition, F.col("lines"))))

    return (
        union_by_name([matches, rules])
        .groupBy("phone_rule")
        .agg(
            count_lines_if(F.col("holders") == 0).alias("unmatched_lines"),
            count_lines_if(F.col("holders") == 1).alias("matched_lines"),
            count_lines_if(F.col("holders") > 1).alias("ambiguous_lines"),
        )
    )
