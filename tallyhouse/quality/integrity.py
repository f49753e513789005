"""Referential integrity and consistency checks for stored customers, orders and items."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import null_to_zero
from tallyhouse.operators.customers import get_phone_owners
from tallyhouse.operators.frames import union_by_name
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.orders import filter_unlinked
from tallyhouse.operators.ranking import sum_after, sum_before, with_running_aggregates


def find_orphans(child_df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Return child rows whose non-null `key` has no match in the parent table."""
    return lookup(
        child_df.filter(F.isnotnull(key)), parent_df.select(key), key, "left_anti"
    )


def check_foreign_keys(
    customers: DataFrame, orders: DataFrame, items: DataFrame
) -> DataFrame:
    """Find orders that reference a missing customer and items that reference a missing order."""

    def find_violations(
        table: str,
        child_df: DataFrame,
        primary_key: str,
        parent_df: DataFrame,
        foreign_key: str,
    ):
        return find_orphans(
            child_df.select(primary_key, foreign_key), parent_df, foreign_key
        ).select(
            F.lit(table).alias("child_table"),
            F.col(primary_key).cast("string").alias("child_key"),
            F.col(foreign_key).alias("missing_key"),
        )

    return union_by_name(
        [
            find_violations("orders", orders, "order_id", customers, "customer_id"),
            find_violations("order_items", items, "id", orders, "order_id"),
        ]
    )


def unlinked_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Return orders without a customer, with the `reason` and the unlinked count per phone."""
    unlinked = filter_unlinked(orders).select(
        "order_id", "mobile_number", "order_date_time", "order_total"
    )
    phones = (
        unlinked.groupBy("mobile_number")
        .agg(F.count("*").alias("waiting_orders"))
        .join(get_phone_owners(customers), "mobile_number", "left")
    )
    reason = (
        F.when(F.isnull("mobile_number"), "no_phone")
        .when(F.isnotnull("customer_id"), "linkable")
        .otherwise("unknown_phone")
    )
    return lookup(unlinked, phones, "mobile_number").select(
        *unlinked.columns, reason.alias("reason"), "waiting_orders"
    )


def stale_customer_links(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Find orders whose phone no longer matches their customer's, with its current owner."""
    orders_with_phone = orders.filter(F.isnotnull("mobile_number")).select(
        "order_id",
        "customer_id",
        F.col("mobile_number").alias("order_phone"),
        "order_total",
    )
    current_phones = customers.select(
        "customer_id", F.col("mobile_number").alias("customer_phone")
    )
    stale = lookup(orders_with_phone, current_phones, "customer_id", "inner").filter(
        ~F.col("order_phone").eqNullSafe(F.col("customer_phone"))
    )
    owners = get_phone_owners(customers).toDF("order_phone", "phone_owner_id")
    return lookup(stale, owners, "order_phone", stage=True).select(
        "order_id",
        "customer_id",
        "order_phone",
        "customer_phone",
        "phone_owner_id",
        "order_total",
    )


def reconcile_order_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Find orders that have no items or whose total differs from that on their latest items."""
    latest_total = F.max(F.struct("created_at", "line_amount"))["line_amount"]
    item_summary = items.groupBy("order_id").agg(
        F.count("*").alias("item_count"), latest_total.alias("items_total")
    )
    discrepancy = F.when(F.isnull("item_count"), "no_items").when(
        ~F.col("order_total").eqNullSafe(F.col("items_total")), "total_differs"
    )
    return (
        orders.join(item_summary, "order_id", "left")
        .withColumns({"problem": discrepancy, "item_count": null_to_zero("item_count")})
        .filter(F.isnotnull("problem"))
        .select("order_id", "problem", "item_count", "order_total", "items_total")
    )


def unusual_order_totals(
    orders: DataFrame, min_orders: int = 5, factor: int = 10
) -> DataFrame:
    """Find outlier totals above `factor` times the customer's median, e.g. misplaced decimals.

    Only positive totals are considered. The exact lower median is computed from running counts.
    """
    positive_orders = orders.filter(
        F.isnotnull("customer_id") & (F.col("order_total") > 0)
    ).select("order_id", "customer_id", "order_total")
    n_equal = F.col("count")
    n_below = F.col("below")
    n_above = F.col("above")
    running_counts = with_running_aggregates(
        positive_orders.groupBy("customer_id", "order_total").count(),
        ["customer_id"],
        ["order_total"],
        below=sum_before(n_equal),
        above=sum_after(n_equal),
    )
    medians = (
        running_counts.filter(
            (n_below < n_equal + n_above) & (n_below + n_equal >= n_above)
        )
        .select(
            "customer_id",
            F.col("order_total").alias("median_total"),
            (n_below + n_equal + n_above).alias("orders_count"),
        )
        .filter(F.col("orders_count") >= min_orders)
    )
    return (
        lookup(positive_orders, medians, "customer_id", "inner")
        .filter(F.col("order_total") > F.col("median_total") * factor)
        .select(*positive_orders.columns, "median_total", "orders_count")
    )
