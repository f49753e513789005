"""Customer lifetime value and retention reports."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import money_or_zero, null_to_zero
from tallyhouse.functions.times import format_year_month, month_start, seconds_between
from tallyhouse.operators.orders import RECENT_DAYS, filter_dated_and_linked, is_recent
from tallyhouse.operators.ranking import (
    count_before,
    max_before,
    sum_before,
    with_running_aggregates,
)
from tallyhouse.reports.warehouse import customer_totals
from tallyhouse.schemas import MONEY_TOTAL
from tallyhouse.storage.scratch import checkpoint


def customer_value(
    customers: DataFrame,
    orders: DataFrame,
    as_of: datetime | None = None,
    days: int = RECENT_DAYS,
) -> DataFrame:
    """Return order count, spend and first and last order times per customer, even without orders."""
    order_stats = orders.groupBy("customer_id").agg(
        F.count("*").alias("orders_count"),
        F.sum("order_total").alias("total_spent"),
        F.sum(F.when(is_recent(as_of, days), F.col("order_total"))).alias(
            "recent_spent"
        ),
        F.min("order_date_time").alias("first_order_at"),
        F.max("order_date_time").alias("last_order_at"),
    )
    return customers.join(order_stats, "customer_id", "left").select(
        "customer_id",
        "customer_name",
        "region",
        null_to_zero("orders_count").alias("orders_count"),
        (null_to_zero("orders_count") > 1).alias("is_repeat"),
        money_or_zero("total_spent").alias("total_spent"),
        money_or_zero("recent_spent").alias("recent_spent"),
        "first_order_at",
        "last_order_at",
    )


def new_and_repeat_by_month(orders: DataFrame) -> DataFrame:
    """Split monthly order counts and revenue into first-time and repeat orders."""
    earliest_total = F.min_by("order_total", F.struct("order_date_time", "order_id"))
    customer_months = _aggregate_customer_months(
        orders,
        F.count("*").alias("orders"),
        F.sum("order_total").alias("revenue"),
        earliest_total.alias("earliest_total"),
    )
    is_first_month = F.col("month") == F.col("first_month")
    repeat_count = F.col("orders") - is_first_month.cast("int")
    first_revenue = money_or_zero(
        F.sum(F.when(is_first_month, F.col("earliest_total")))
    )
    return customer_months.groupBy(format_year_month("month").alias("month")).agg(
        F.count_if(is_first_month).alias("first_orders"),
        F.sum(repeat_count).alias("repeat_orders"),
        F.count_if(repeat_count > 0).alias("repeat_buyers"),
        first_revenue.alias("first_revenue"),
        (money_or_zero(F.sum("revenue")) - first_revenue)
        .cast(MONEY_TOTAL)
        .alias("repeat_revenue"),
    )


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first order month."""

    def to_month_index(month_col: str):
        return F.year(month_col) * 12 + F.month(month_col)

    cohort_activity = (
        _aggregate_customer_months(orders, F.count("*"))
        .groupBy(
            format_year_month("first_month").alias("cohort_month"),
            (to_month_index("month") - to_month_index("first_month")).alias(
                "months_since"
            ),
        )
        .agg(F.count("*").alias("active_customers"))
    )
    # Every customer is active in their first month, so the maximum count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohort_activity.withColumn("cohort_size", cohort_size).withColumn(
        "retention", F.col("active_customers") / F.col("cohort_size")
    )


def reorder_gaps(orders: DataFrame) -> DataFrame:
    """Number each customer's orders, with time since the previous order and cumulative spend."""
    sort_cols = ["order_date_time", "order_id"]
    sequenced = with_running_aggregates(
        filter_dated_and_linked(orders).select(
            "customer_id", *sort_cols, "order_total"
        ),
        ["customer_id"],
        sort_cols,
        earlier=count_before(),
        previous=max_before(F.struct(*sort_cols)),
        spent=sum_before(F.col("order_total")),
    )
    gap_seconds = seconds_between(
        F.col("previous.order_date_time"), F.col("order_date_time")
    )
    return sequenced.select(
        "order_id",
        "customer_id",
        (F.col("earlier") + 1).alias("order_number"),
        F.col("previous.order_id").alias("previous_order_id"),
        gap_seconds.alias("gap_seconds"),
        (F.col("spent") + null_to_zero("order_total"))
        .cast(MONEY_TOTAL)
        .alias("spent_so_far"),
    )


def revenue_concentration(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Rank paying customers by lifetime spend, with the cumulative revenue share at each rank."""
    total_spent = F.col("total_spent")
    paying_customers = checkpoint(
        customer_totals(customers, orders)
        .filter(total_spent > 0)
        .select("customer_id", total_spent)
    )
    ranked = with_running_aggregates(
        paying_customers,
        [],
        [-total_spent, "customer_id"],
        above=count_before(),
        spent_above=sum_before(total_spent),
    )
    cumulative_spent = (F.col("spent_above") + total_spent).cast(MONEY_TOTAL)
    total_revenue = paying_customers.agg(F.sum(total_spent).cast("double")).scalar()
    return ranked.select(
        "customer_id",
        "total_spent",
        (F.col("above") + 1).alias("place"),
        cumulative_spent.alias("cumulative_spent"),
        (cumulative_spent.cast("double") / total_revenue).alias("cumulative_share"),
    )


def _aggregate_customer_months(orders: DataFrame, *aggregates) -> DataFrame:
    """Aggregate orders by customer and `month`, adding each customer's `first_month`.

    Aggregating first limits each window partition to one row per month, regardless of order volume.
    """
    return (
        filter_dated_and_linked(orders)
        .groupBy("customer_id", month_start("order_date_time").alias("month"))
        .agg(*aggregates)
        .withColumn(
            "first_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
    )
