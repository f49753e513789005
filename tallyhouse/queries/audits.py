"""Warehouse audits: referential integrity, outlier totals and possible duplicate customers."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.quality import deliveries, identity, integrity
from tallyhouse.queries.feeds import feed_customers
from tallyhouse.sources.dataset import read_stored, read_table


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders that reference a missing customer and items that reference a missing order."""
    tables = read_stored(spark, data_dir, "customers", "orders", "order_items")
    return integrity.check_foreign_keys(*tables)


def unlinked_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with no linked customer, which customer reports exclude, and the reason."""
    return integrity.unlinked_orders(
        *read_stored(spark, data_dir, "customers", "orders")
    )


def stale_customer_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose phone does not match their customer's, with its current owner."""
    return integrity.stale_customer_links(
        *read_stored(spark, data_dir, "customers", "orders")
    )


def reconcile_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders that have no items or whose total differs from that on their latest items."""
    return integrity.reconcile_order_items(
        *read_stored(spark, data_dir, "orders", "order_items")
    )


def unusual_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find totals above ten times the customer's median, for customers with five or more orders."""
    return integrity.unusual_order_totals(read_table(spark, data_dir, "stored_orders"))


def dead_letter_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise dead-letter records by month, stage and error type."""
    return deliveries.dead_letter_summary(read_table(spark, data_dir, "dead_letter"))


def collated_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer ids that collide under a case- and accent-insensitive collation."""
    customers = read_table(spark, data_dir, "stored_customers")
    return identity.collated_customer_ids(customers, feed_customers(spark, data_dir))


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stored and incoming customer ids that are connected by shared phone numbers."""
    customers = read_table(spark, data_dir, "stored_customers")
    return identity.customer_identity_groups(customers, feed_customers(spark, data_dir))


def suggest_phone_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest customers for unlinked orders whose phone has one mistyped character."""
    return identity.suggest_phone_matches(
        *read_stored(spark, data_dir, "customers", "orders")
    )


def duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate account pairs by fuzzy matching on phone and name."""
    return identity.duplicate_customers(read_table(spark, data_dir, "stored_customers"))
