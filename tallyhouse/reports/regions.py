"""Revenue, top spender and top product reports by customer region."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import money_or_zero, money_sum, null_to_zero
from tallyhouse.functions.text import loosely
from tallyhouse.functions.times import (
    to_calendar_date,
    format_year_month,
    month_start,
    timestamp_literal,
)
from tallyhouse.operators.customers import get_phone_owners
from tallyhouse.operators.frames import union_by_name
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.orders import (
    RECENT_DAYS,
    filter_dated_and_linked,
    get_latest_deliveries,
    with_customer,
)
from tallyhouse.operators.ranking import (
    max_before,
    top_n_per_group,
    with_running_aggregates,
)
from tallyhouse.reports.warehouse import customer_totals
from tallyhouse.schemas import MONEY_TOTAL
from tallyhouse.storage.scratch import materialize

# Number of days that share one pruning threshold when computing daily rankings.
_BUCKET_DAYS = 10


def collated_regional_revenue(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate revenue by region, ignoring case, accents and trailing spaces in region names."""
    totals_by_spelling = (
        customer_totals(customers, orders)
        .groupBy("region")
        .agg(
            F.sum("orders_count").alias("orders"), F.sum("total_spent").alias("revenue")
        )
    )
    return (
        totals_by_spelling.groupBy(loosely("region").alias("loose_region"))
        .agg(
            F.min("region").alias("region"),
            F.count("region").alias("spelling_count"),
            F.sum("orders").alias("orders_count"),
            money_sum("revenue").alias("total_revenue"),
        )
        .drop("loose_region")
    )


def region_month_totals(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate orders, distinct customers and revenue over a cube of region and month.

    The `level` column identifies each row's grouping set.
    """
    monthly_totals = orders.groupBy(
        "customer_id", month_start("order_date_time").alias("month")
    ).agg(F.count("*").alias("orders"), F.sum("order_total").alias("revenue"))
    level = F.get(
        F.lit(["region_month", "region", "month", "all"]), F.grouping_id().cast("int")
    )
    return (
        with_customer(monthly_totals, customers, "region")
        .cube("region", "month")
        .agg(
            level.alias("level"),
            F.sum("orders").alias("orders_count"),
            F.count_distinct("customer_id").alias("customers_count"),
            money_sum("revenue").alias("total_revenue"),
        )
        .withColumn("month", format_year_month("month"))
        .select(
            "level",
            "region",
            "month",
            "orders_count",
            "customers_count",
            "total_revenue",
        )
    )


def daily_top_spenders(
    customers: DataFrame,
    orders: DataFrame,
    start_date: date,
    end_date: date,
    days: int = RECENT_DAYS,
    places: int = 5,
) -> DataFrame:
    """Return the top spenders per day and region over a trailing window of `days` days.

    A customer's rolling total is constant over intervals of days, which are split into fixed-size
    buckets. Intervals that span a whole bucket set its threshold, and only intervals that meet the
    threshold are exploded and ranked by day. No total below the threshold can rank in the top
    `places`, so the results are exact.
    """
    intervals = materialize(
        with_customer(
            _build_spend_intervals(orders, start_date, end_date, days),
            customers,
            "region",
        )
    )
    bucket_ids = F.sequence(
        *(F.floor(F.col(bound) / _BUCKET_DAYS) for bound in ("first", "last"))
    )
    bucket_start = F.col("number") * _BUCKET_DAYS
    bucketed = intervals.withColumn("number", F.explode(bucket_ids)).withColumns(
        {
            "stretch": F.struct("region", "number"),
            "first": F.greatest("first", bucket_start),
            "last": F.least("last", bucket_start + _BUCKET_DAYS - 1),
        }
    )
    order_by = [F.desc("total_spent"), "customer_id"]
    full_bucket_intervals = bucketed.filter(
        F.col("last") - F.col("first") + 1 == _BUCKET_DAYS
    )
    thresholds = (
        top_n_per_group(full_bucket_intervals, ["region", "number"], order_by, places)
        .filter(F.col("place") == places)
        .select("stretch", F.col("total_spent").alias("bar"))
    )
    candidates = (
        lookup(bucketed, thresholds, "stretch")
        .filter(F.isnull("bar") | (F.col("total_spent") >= F.col("bar")))
        .withColumn("day", F.explode(F.sequence("first", "last")))
    )
    ranked = top_n_per_group(candidates, ["day", "region"], order_by, places)
    return ranked.join(
        customers.select("customer_id", "customer_name"), "customer_id"
    ).select(
        F.date_from_unix_date("day").alias("day"),
        "region",
        "place",
        "customer_id",
        "customer_name",
        "total_spent",
    )


def top_skus_by_region(
    customers: DataFrame, orders: DataFrame, items: DataFrame, places: int = 10
) -> DataFrame:
    """Return the top SKUs by units sold for each region and month."""
    dated_orders = filter_dated_and_linked(orders).select(
        "order_id", "customer_id", month_start("order_date_time").alias("month")
    )
    order_sku_units = (
        items.filter(F.isnotnull("sku_id"))
        .groupBy("order_id", "sku_id")
        .agg(F.sum(null_to_zero("sku_count")).alias("units"))
    )
    sales = (
        lookup(
            order_sku_units,
            with_customer(dated_orders, customers, "region"),
            "order_id",
            "inner",
        )
        .groupBy("region", "month", "sku_id")
        .agg(F.sum("units").alias("units"), F.count("*").alias("orders_count"))
    )
    return top_n_per_group(
        sales, ["region", "month"], [F.desc("units"), "sku_id"], places
    ).select(
        "region",
        format_year_month("month").alias("month"),
        "place",
        "sku_id",
        "units",
        "orders_count",
    )


def revenue_overcount(customers: DataFrame, headers: DataFrame) -> DataFrame:
    """Compute, per region, how much line-level revenue overstates deduplicated order revenue."""
    orders = get_latest_deliveries(
        headers,
        F.sum("line_count").alias("lines"),
        F.sum("line_sum").alias("line_total"),
    )
    totals_by_phone = orders.groupBy("mobile_number").agg(
        F.count("*").alias("orders"),
        *(F.sum(name).alias(name) for name in ("lines", "order_total", "line_total")),
    )
    overcount = money_sum("line_total") - money_sum("order_total")
    return (
        totals_by_phone.join(
            get_phone_owners(customers, "region"), "mobile_number", "left"
        )
        .groupBy(F.isnotnull("customer_id").alias("is_linked"), "region")
        .agg(
            F.sum("orders").alias("orders_count"),
            F.sum("lines").alias("line_count"),
            money_sum("order_total").alias("order_revenue"),
            money_sum("line_total").alias("line_revenue"),
            overcount.cast(MONEY_TOTAL).alias("overcount"),
        )
    )


def revenue_by_region_at_order_time(history: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate orders and revenue by the customer's region at order time and by current region.

    The as-of join unions versions and orders into one timeline per customer, which avoids joining
    each order to every version.
    """
    state = F.struct("version", "region")
    versions = history.select(
        "customer_id",
        F.col("valid_from").alias("order_date_time"),
        state.alias("state"),
    )
    dated_orders = filter_dated_and_linked(orders).select(
        "customer_id", "order_date_time", "order_id", "order_total"
    )
    # Version rows have a null order_id, so they sort before orders with the same timestamp.
    timeline = with_running_aggregates(
        materialize(union_by_name([dated_orders, versions])),
        ["customer_id"],
        ["order_date_time", "order_id", "state"],
        state_then=max_before(F.col("state")),
    )
    current_regions = history.groupBy("customer_id").agg(
        F.max(state)["region"].alias("now")
    )
    attributed_totals = (
        timeline.filter(F.isnotnull("order_id") & F.isnotnull("state_then"))
        .groupBy("customer_id", F.col("state_then.region").alias("then"))
        .agg(F.count("*").alias("orders"), F.sum("order_total").alias("revenue"))
        .transform(lookup, current_regions, "customer_id")
        .unpivot(["orders", "revenue"], ["then", "now"], "moment", "region")
    )

    def build_aggregates(attribution: str):
        matches = F.col("moment") == attribution
        yield null_to_zero(F.sum(F.when(matches, F.col("orders")))).alias(
            f"orders_{attribution}"
        )
        yield money_or_zero(F.sum(F.when(matches, F.col("revenue")))).alias(
            f"revenue_{attribution}"
        )

    return attributed_totals.groupBy("region").agg(
        *build_aggregates("then"), *build_aggregates("now")
    )


def _build_spend_intervals(
    orders: DataFrame, start_date: date, end_date: date, days: int
) -> DataFrame:
    """Build the intervals over which each customer's rolling `total_spent` is constant.

    `first` and `last` are inclusive bounds in epoch days. An order is added to the total on its
    order date and subtracted `days` days later. Changes are pre-aggregated, so each window
    partition has at most one row per day.
    """
    lookback_start = datetime.combine(start_date - timedelta(days=days - 1), time.min)
    in_range = F.col("order_date_time").between(
        timestamp_literal(lookback_start),
        timestamp_literal(datetime.combine(end_date, time.max)),
    )
    sign = F.col("sign")
    effective_day = F.unix_date(to_calendar_date("order_date_time")) + F.when(
        sign < 0, days
    ).otherwise(0)
    daily_deltas = (
        orders.filter(
            in_range & F.isnotnull("customer_id") & F.isnotnull("order_total")
        )
        .withColumn("sign", F.explode(F.lit([1, -1])))
        .groupBy("customer_id", effective_day.alias("day"))
        .agg(
            F.sum(sign).alias("orders"),
            F.sum(sign * F.col("order_total")).alias("amount"),
        )
    )
    window = Window.partitionBy("customer_id").orderBy("day")
    intervals = daily_deltas.select(
        "customer_id",
        F.greatest("day", F.unix_date(F.lit(start_date))).alias("first"),
        F.least(F.lead("day").over(window) - 1, F.unix_date(F.lit(end_date))).alias(
            "last"
        ),
        F.sum("amount").over(window).cast(MONEY_TOTAL).alias("total_spent"),
        F.sum("orders").over(window).alias("orders"),
    )
    return intervals.filter(
        (F.col("orders") > 0) & (F.col("first") <= F.col("last"))
    ).drop("orders")
