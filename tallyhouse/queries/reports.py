"""Standard reports, their line-level variants, and the analyses that build on them."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.cleaning import filter_accepted
from tallyhouse.operators.customers import build_customer_history
from tallyhouse.operators.orders import (
    check_orders,
    is_recent,
    upsert_orders,
    with_customer,
)
from tallyhouse.queries import RUN_AT, SNAPSHOT_AT
from tallyhouse.queries.feeds import feed_customers, feed_headers, feed_lines
from tallyhouse.reports import estimates, lines, loyalty, regions, warehouse
from tallyhouse.sources.dataset import read_stored, read_table, read_tables
from tallyhouse.storage.scratch import materialize


def repeat_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with more than one stored order."""
    return warehouse.repeat_customers(*_read_customers_and_orders(spark, data_dir))


def monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored orders per calendar month."""
    return warehouse.monthly_trends(read_table(spark, data_dir, "stored_orders"))


def regional_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum revenue per customer region, counting each order once, sorted descending."""
    return warehouse.regional_revenue(*_read_customers_and_orders(spark, data_dir))


def top_spenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five customer names by spend in the 30 days before the snapshot."""
    return warehouse.top_spenders(
        *_read_customers_and_orders(spark, data_dir), SNAPSHOT_AT
    )


def recent_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored orders dated no earlier than 30 days before the snapshot."""
    return read_table(spark, data_dir, "stored_orders").filter(is_recent(SNAPSHOT_AT))


def join_orders_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich linked orders with customer name and region, giving the reports' underlying rows."""
    customers, orders = _read_customers_and_orders(spark, data_dir)
    attributes = ("customer_name", "region")
    return with_customer(orders, customers, *attributes).select(
        *orders.columns, *attributes
    )


def line_repeat_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer ids whose phones appear on multiple orders, directly from the feeds."""
    return lines.repeat_customers(*_read_normalized_feeds(spark, data_dir))


def line_monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct orders per month directly from the order feed's lines."""
    return lines.monthly_trends(feed_lines(spark, data_dir))


def line_regional_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum amounts per region directly from the feeds, counting an order's total once per line."""
    return lines.regional_revenue(*_read_normalized_feeds(spark, data_dir))


def line_top_spenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by line amounts over 30 days, directly from the feeds."""
    return lines.top_spenders(*_read_normalized_feeds(spark, data_dir), RUN_AT)


def repeat_customers_notebook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explore repeat customers in the feeds, grouping unmatched orders under a null customer."""
    return lines.repeat_customers(
        *_read_lenient_feeds(spark, data_dir), keep_unmatched=True
    )


def monthly_trends_notebook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explore the feed's distinct orders per leniently parsed month, including the null month."""
    return lines.orders_by_month_start(
        lines.parse_lines_lenient(read_table(spark, data_dir, "order_feed"))
    )


def regional_revenue_notebook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explore the feeds' line amounts per region, grouping unmatched lines under a null region."""
    return lines.regional_revenue(
        *_read_lenient_feeds(spark, data_dir), keep_unmatched=True
    )


def top_spenders_notebook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explore the feeds' top ten spenders by line amounts, which may include the null customer."""
    return lines.top_spenders(
        *_read_lenient_feeds(spark, data_dir), RUN_AT, keep_unmatched=True
    )


def revenue_overcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much summing the order feed's lines overstates each region's revenue."""
    customers = read_table(spark, data_dir, "stored_customers")
    return regions.revenue_overcount(customers, feed_headers(spark, data_dir))


def collated_regional_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum revenue per region, ignoring case, accents and trailing spaces in region names."""
    return regions.collated_regional_revenue(
        *_read_customers_and_orders(spark, data_dir)
    )


def region_month_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, buyers and revenue by region and month, with subtotals and grand total."""
    return regions.region_month_totals(*_read_customers_and_orders(spark, data_dir))


def daily_top_spenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each region's top five by rolling 30-day spend, daily for the snapshot's last year."""
    year = SNAPSHOT_AT.year - 1
    tables = _read_customers_and_orders(spark, data_dir)
    return regions.daily_top_spenders(*tables, date(year, 1, 1), date(year, 12, 31))


def top_skus_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten SKUs by units sold in each region and month."""
    tables = read_stored(spark, data_dir, "customers", "orders", "order_items")
    return regions.top_skus_by_region(*tables)


def revenue_by_region_at_order_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply both feeds, then sum revenue by customers' region at order time and current region."""
    customers, orders = _read_customers_and_orders(spark, data_dir)
    headers = materialize(filter_accepted(check_orders(feed_headers(spark, data_dir))))
    return regions.revenue_by_region_at_order_time(
        build_customer_history(customers, feed_customers(spark, data_dir)),
        upsert_orders(orders, headers, customers, RUN_AT),
    )


def customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's repeat status, lifetime spend and recent spend."""
    return loyalty.customer_value(
        *_read_customers_and_orders(spark, data_dir), SNAPSHOT_AT
    )


def new_and_repeat_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each month's orders and revenue into first orders and repeat orders."""
    return loyalty.new_and_repeat_by_month(read_table(spark, data_dir, "stored_orders"))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers in each monthly acquisition cohort who reorder in each later month."""
    return loyalty.cohort_retention(read_table(spark, data_dir, "stored_orders"))


def reorder_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each customer's orders, adding time since the previous order and cumulative spend."""
    return loyalty.reorder_gaps(read_table(spark, data_dir, "stored_orders"))


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all paying customers by spend, with their cumulative share of revenue."""
    return loyalty.revenue_concentration(*_read_customers_and_orders(spark, data_dir))


def approx_monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct orders and phones in the order feed, per month and overall."""
    return estimates.approx_monthly_trends(feed_lines(spark, data_dir))


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers over a rolling 30-day window for each day and region."""
    return estimates.approx_active_customers(
        *_read_customers_and_orders(spark, data_dir)
    )


def approx_order_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of order totals in each region."""
    return estimates.approx_order_quantiles(
        *_read_customers_and_orders(spark, data_dir)
    )


def heavy_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter phones on at least 0.1% of lines, e.g. trade accounts and placeholders."""
    return estimates.heavy_phones(read_table(spark, data_dir, "order_feed"))


def _read_customers_and_orders(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_stored(spark, data_dir, "customers", "orders")


def _read_normalized_feeds(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    raw_customers, raw_lines = read_tables(
        spark, data_dir, "customer_feed", "order_feed"
    )
    return lines.normalize_customers(raw_customers), lines.normalize_lines(raw_lines)


def _read_lenient_feeds(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    raw_customers, raw_lines = read_tables(
        spark, data_dir, "customer_feed", "order_feed"
    )
    return lines.normalize_customers_lenient(raw_customers), lines.parse_lines_lenient(
        raw_lines
    )
