"""Monthly order summary, updated incrementally by each load to avoid a full recompute."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import money_or_zero, null_to_zero
from tallyhouse.functions.times import format_year_month, month_start
from tallyhouse.operators.frames import union_by_name
from tallyhouse.operators.orders import get_latest_deliveries
from tallyhouse.schemas import MONEY_TOTAL


def monthly_totals(orders: DataFrame) -> DataFrame:
    """Compute monthly order counts and revenue from scratch, grouping undated orders under null."""
    return (
        orders.groupBy(month_start("order_date_time").alias("month"))
        .agg(
            F.count("*").alias("orders_count"),
            money_or_zero(F.sum("order_total")).alias("revenue"),
        )
        .withColumn("month", format_year_month("month"))
    )


def restate_months(
    summary: DataFrame, orders: DataFrame, headers: DataFrame
) -> DataFrame:
    """Return monthly totals before and after upserting `headers` into `orders`.

    Only incoming orders are processed: the stored version, if any, is subtracted from its month,
    and the latest version is added to its own month.
    """
    contribution = F.struct(
        month_start("order_date_time").alias("month"), "order_total"
    )
    incoming_orders = (
        get_latest_deliveries(headers)
        .select("order_id", contribution.alias("new"))
        .join(orders.select("order_id", contribution.alias("old")), "order_id", "left")
    )
    is_stored = F.isnotnull("old")
    change_records = incoming_orders.select(
        is_stored.alias("is_stored"),
        (is_stored & ~F.col("old.month").eqNullSafe(F.col("new.month"))).alias(
            "has_moved"
        ),
        F.posexplode(F.array_compact(F.array("new", "old"))).alias("side", "entry"),
    )
    is_new_version = F.col("side") == 0
    amount = F.col("entry.order_total")
    monthly_deltas = (
        change_records.groupBy("entry.month")
        .agg(
            F.count_if(~F.col("is_stored")).alias("orders_new"),
            F.count_if(F.col("has_moved") & is_new_version).alias("moved_in"),
            F.count_if(F.col("has_moved") & ~is_new_version).alias("moved_out"),
            F.sum(F.when(is_new_version, amount).otherwise(-amount)).alias(
                "revenue_change"
            ),
        )
        .withColumn("month", format_year_month("month"))
    )

    def sum_or_zero(col_name: str) -> Column:
        return null_to_zero(F.sum(col_name))

    net_orders = (
        sum_or_zero("orders_new") + sum_or_zero("moved_in") - sum_or_zero("moved_out")
    )
    return (
        union_by_name([summary, monthly_deltas])
        .groupBy("month")
        .agg(
            sum_or_zero("orders_count").alias("orders_before"),
            *(
                sum_or_zero(name).alias(name)
                for name in ("orders_new", "moved_in", "moved_out")
            ),
            (sum_or_zero("orders_count") + net_orders).alias("orders_after"),
            sum_or_zero("revenue").cast(MONEY_TOTAL).alias("revenue_before"),
            (sum_or_zero("revenue") + sum_or_zero("revenue_change"))
            .cast(MONEY_TOTAL)
            .alias("revenue_after"),
        )
    )
