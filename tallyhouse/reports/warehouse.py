"""The four standard warehouse reports, each of which counts every order once.

Orders are pre-aggregated per customer before the join to the customer table, so even the largest
account contributes a single row and cannot skew the join.
"""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import money_sum
from tallyhouse.functions.times import format_year_month, month_start
from tallyhouse.operators.frames import union_by_name
from tallyhouse.operators.orders import RECENT_DAYS, is_recent

_STACKED_COLUMN_RENAMES = {
    "total_orders": "orders_count",
    "total_revenue": "amount",
    "total_spent": "amount",
}


def customer_totals(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Return customers that have orders, with their `orders_count` and `total_spent`."""
    totals = orders.groupBy("customer_id").agg(
        F.count("*").alias("orders_count"),
        money_sum("order_total").alias("total_spent"),
    )
    return totals.join(customers, "customer_id")


def repeat_customers(
    customers: DataFrame, orders: DataFrame, min_orders: int = 2
) -> DataFrame:
    """Return customers with at least `min_orders` orders."""
    return (
        customer_totals(customers, orders)
        .filter(F.col("orders_count") >= min_orders)
        .select("customer_id", "customer_name", "orders_count")
    )


def monthly_trends(orders: DataFrame) -> DataFrame:
    """Count orders per calendar month, earliest first.

    Orders without a timestamp are grouped under a null month.
    """
    return (
        orders.groupBy(month_start("order_date_time").alias("month"))
        .agg(F.count("*").alias("total_orders"))
        .withColumn("month", format_year_month("month"))
        .orderBy("month")
    )


def regional_revenue(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Sum the revenue of linked orders by customer region, highest first."""
    return (
        customer_totals(customers, orders)
        .groupBy("region")
        .agg(money_sum("total_spent").alias("total_revenue"))
        .orderBy(F.desc("total_revenue"), "region")
    )


def top_spenders(
    customers: DataFrame,
    orders: DataFrame,
    as_of: datetime | None = None,
    days: int = RECENT_DAYS,
    places: int = 5,
    group_cols: tuple[str, ...] = ("customer_name",),
) -> DataFrame:
    """Return the customers with the highest spend in the lookback window.

    Customers with the same name are grouped together unless `group_cols` includes `customer_id`.
    """
    return (
        customer_totals(customers, orders.filter(is_recent(as_of, days)))
        .groupBy(*group_cols)
        .agg(money_sum("total_spent").alias("total_spent"))
        .orderBy(F.desc("total_spent"), *group_cols)
        .limit(places)
    )


def all_reports(
    customers: DataFrame,
    orders: DataFrame,
    as_of: datetime | None = None,
    days: int = RECENT_DAYS,
) -> dict[str, DataFrame]:
    """Return all four reports, keyed by name."""
    return {
        "repeat_customers": repeat_customers(customers, orders),
        "monthly_trends": monthly_trends(orders),
        "regional_revenue": regional_revenue(customers, orders),
        "top_spenders": top_spenders(customers, orders, as_of, days),
    }


def stack_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union the four reports into one DataFrame, filling missing columns with null."""
    return union_by_name(
        report.withColumnsRenamed(_STACKED_COLUMN_RENAMES).withColumn(
            "report", F.lit(name)
        )
        for name, report in reports.items()
    ).select(
        "report",
        "customer_id",
        "customer_name",
        "month",
        "region",
        "orders_count",
        "amount",
    )
