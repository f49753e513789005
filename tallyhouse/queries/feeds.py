"""Cleaning, type casting and pre-load validation of the customer and order feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators import cleaning, orders
from tallyhouse.operators.frames import union_by_name
from tallyhouse.quality import feeds as checks
from tallyhouse.schemas import CUSTOMER_FIELDS, LINE_FIELDS, ORDER_VALUE_COLUMNS
from tallyhouse.sources.dataset import read_table, read_tables


def feed_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid, cleaned rows of the customer feed."""
    return cleaning.get_valid_customers(read_table(spark, data_dir, "customer_feed"))


def feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accepted, typed lines of the order feed."""
    return cleaning.get_accepted_lines(read_table(spark, data_dir, "order_feed"))


def feed_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the order feed to one header per file and order."""
    return orders.aggregate_order_headers(feed_lines(spark, data_dir))


def normalize_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all three phone normalisations to every row of both feeds."""
    feed_tables = {"customers": "customer_feed", "orders": "order_feed"}
    return union_by_name(
        checks.compare_phone_normalizations(read_table(spark, data_dir, table)).select(
            F.lit(feed).alias("feed"), "*"
        )
        for feed, table in feed_tables.items()
    )


def parse_order_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line's ISO 8601 timestamp to UTC at full, second and month precision."""
    return checks.parse_strict_times(read_table(spark, data_dir, "order_feed"))


def coerce_order_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line's timestamp leniently and report whether strict parsing succeeds."""
    return checks.parse_lenient_times(read_table(spark, data_dir, "order_feed"))


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean every customer row, adding an error reason if the warehouse would reject it."""
    cleaned = cleaning.clean_customers(read_table(spark, data_dir, "customer_feed"))
    return cleaned.select("seq", *CUSTOMER_FIELDS, "error")


def type_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every order line with either its typed values or its rejection reason."""
    typed = cleaning.type_lines(read_table(spark, data_dir, "order_feed"))
    value_columns = (
        F.when(F.isnull("error"), F.col(name)).alias(name)
        for name in (*LINE_FIELDS, "amount_double")
    )
    return typed.select("seq", "file_id", *value_columns, "error")


def lines_to_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one header per file and order, counting the total repeated on its lines once."""
    return feed_headers(spark, data_dir).select(
        "file_id", "order_id", *ORDER_VALUE_COLUMNS, "line_count"
    )


def resolve_customer_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each incoming header's stored customer id by phone, or null if unmatched."""
    headers = feed_headers(spark, data_dir).select(
        "file_id", "order_id", "mobile_number"
    )
    linked = orders.link_by_phone(
        headers, read_table(spark, data_dir, "stored_customers")
    )
    return linked.select(*headers.columns, "customer_id")


def check_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, over-length and unparseable values for each field of both feeds."""
    fields_by_table = {"customer_feed": CUSTOMER_FIELDS, "order_feed": LINE_FIELDS}
    return union_by_name(
        checks.check_columns(read_table(spark, data_dir, table), table, fields)
        for table, fields in fields_by_table.items()
    )


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find repeated ids and phones in the feeds, distinguishing exact duplicates from conflicts."""
    return checks.check_unique_keys(
        feed_customers(spark, data_dir), feed_headers(spark, data_dir)
    )


def order_line_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders with line-level phone, time or total conflicts that their header would hide."""
    return checks.order_line_conflicts(feed_lines(spark, data_dir))


def phone_match_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines that match zero, one or multiple customers under each phone rule."""
    return checks.phone_match_rates(
        *read_tables(spark, data_dir, "customer_feed", "order_feed")
    )
