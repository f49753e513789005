"""Approximate metrics from fixed-size mergeable sketches, for tables too large to count or sort."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.phones import phone_last10
from tallyhouse.functions.times import to_calendar_date, format_year_month, month_start
from tallyhouse.operators.frames import with_columns_evaluated_once
from tallyhouse.operators.orders import (
    RECENT_DAYS,
    filter_dated_and_linked,
    with_customer,
)
from tallyhouse.storage.scratch import checkpoint

# 2^14 HyperLogLog registers give a standard error of 0.8 percent.
_HLL_LG_CONFIG_K = 14
# The quantile sketch's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_monthly_trends(lines: DataFrame) -> DataFrame:
    """Count lines and estimate distinct orders and phones per month and for `all`, in one pass."""
    monthly_sketches = (
        with_columns_evaluated_once(lines, {"month": month_start("order_date_time")})
        .filter(F.isnotnull("month"))
        .groupBy("month")
        .agg(
            F.count("*").alias("lines"),
            _build_hll_sketch("order_id").alias("orders"),
            _build_hll_sketch("mobile_number").alias("phones"),
        )
    )
    return (
        monthly_sketches.withColumn(
            "period", F.explode(F.array(format_year_month("month"), F.lit("all")))
        )
        .groupBy("period")
        .agg(
            F.sum("lines").alias("line_count"),
            _estimate_distinct_count("orders").alias("approx_orders"),
            _estimate_distinct_count("phones").alias("approx_phones"),
        )
    )


def approx_active_customers(
    customers: DataFrame, orders: DataFrame, days: int = RECENT_DAYS
) -> DataFrame:
    """Count orders and estimate distinct customers over the trailing `days`, per day and region.

    The sliding window merges pre-aggregated daily sketches rather than individual orders.
    """
    dated_orders = filter_dated_and_linked(orders).select(
        "order_id", "customer_id", "order_date_time"
    )
    daily_sketches = (
        with_customer(dated_orders, customers, "region")
        .groupBy(to_calendar_date("order_date_time").alias("day"), "region")
        .agg(
            F.count("*").alias("orders"),
            _build_hll_sketch("customer_id").alias("buyers"),
        )
    )
    return (
        daily_sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
        )
        .groupBy(F.date_add("day", "age").alias("day"), "region")
        .agg(
            F.sum("orders").alias("orders_count"),
            _estimate_distinct_count("buyers").alias("approx_customers"),
        )
    )


def approx_order_quantiles(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of order totals per region."""
    priced_orders = orders.filter(F.isnotnull("order_total")).select(
        "order_id", "customer_id", "order_total"
    )
    quantiles = F.percentile_approx(
        "order_total", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        with_customer(priced_orders, customers, "region")
        .groupBy("region")
        .agg(
            F.count("*").alias("orders_count"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )


def heavy_phones(raw_lines: DataFrame, threshold_divisor: int = 1000) -> DataFrame:
    """Return phone numbers found on at least 1 / `threshold_divisor` of raw lines with a phone.

    Map-side aggregation reduces each heavy hitter to one row per task, so no sketch is needed and
    `approx_lines` is exact despite its name.
    """
    phone_counts = checkpoint(
        raw_lines.groupBy(phone_last10("mobile_number").alias("mobile_number")).agg(
            F.count("*").alias("approx_lines")
        )
    ).filter(F.isnotnull("mobile_number"))
    return phone_counts.withColumn(
        "total_lines", phone_counts.agg(F.sum("approx_lines")).scalar()
    ).filter(F.col("approx_lines") * threshold_divisor >= F.col("total_lines"))


def _build_hll_sketch(key_col: str) -> Column:
    # Hash first because the sketch ignores empty strings, which are valid keys here.
    return F.hll_sketch_agg(
        F.when(F.isnotnull(key_col), F.xxhash64(key_col)), _HLL_LG_CONFIG_K
    )


def _estimate_distinct_count(sketch_col: str) -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg(sketch_col))
