"""Aggregate order lines into headers and upsert them into the orders table."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import null_to_zero
from tallyhouse.functions.text import too_long
from tallyhouse.functions.times import timestamp_literal, utc_now
from tallyhouse.operators.customers import get_phone_owners
from tallyhouse.operators.frames import is_plain_scan, is_broadcastable
from tallyhouse.operators.joins import lookup
from tallyhouse.schemas import ORDER_VALUE_COLUMNS
from tallyhouse.storage.scratch import materialize

RECENT_DAYS = 30


def aggregate_order_headers(lines: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate order lines into one header per `file_id`, `order_id` and any `extra_keys`.

    Each header takes the first non-null phone number and timestamp. Every line repeats the full
    order total, so `order_total` is the maximum amount rather than the sum. `line_count`,
    `line_sum` and the minimum `seq` summarize the header's source lines.
    """

    def first_non_null(name: str) -> Column:
        return F.min_by(name, F.when(F.isnotnull(name), F.col("seq"))).alias(name)

    return (
        lines.filter(F.isnotnull("order_id"))
        .groupBy("file_id", "order_id", *extra_keys)
        .agg(
            first_non_null("mobile_number"),
            first_non_null("order_date_time"),
            F.max("total_amount").alias("order_total"),
            F.count("*").alias("line_count"),
            F.sum("total_amount").alias("line_sum"),
            F.min("seq").alias("seq"),
        )
    )


def check_orders(headers: DataFrame, require_time: bool = False) -> DataFrame:
    """Add an `error` column: `too_long` for an overlong ID, `no_time` for a null required time."""
    error = F.when(too_long("order_id"), "too_long")
    if require_time:
        error = error.when(F.isnull("order_date_time"), "no_time")
    return headers.withColumn("error", error)


def get_latest_deliveries(headers: DataFrame, *aggregates: Column) -> DataFrame:
    """Return each order's latest `file_id` and values, plus `aggregates` over its deliveries."""
    latest = F.max_by(F.struct("file_id", *ORDER_VALUE_COLUMNS), "file_id").alias(
        "latest"
    )
    per_order = headers.groupBy("order_id").agg(latest, *aggregates)
    return per_order.select("*", "latest.*").drop("latest")


def upsert_orders(
    orders: DataFrame, headers: DataFrame, customers: DataFrame, run_at: datetime
) -> DataFrame:
    """Upsert headers into the orders in file order and add a `new_deliveries` count.

    The latest delivery overwrites the phone number, timestamp and total, even with null. A new
    order is linked to a customer by the phone number in its first delivery; an existing order
    keeps its customer and creation time. Other stored columns pass through unchanged.
    """
    linked = link_by_phone(
        headers.select("file_id", "order_id", *ORDER_VALUE_COLUMNS), customers
    )
    incoming = get_latest_deliveries(
        # A file has one header per ID, so sorting for map-side aggregation would gain little.
        linked.repartition("order_id"),
        F.min_by("customer_id", "file_id").alias("owner_id"),
        F.count("*").alias("new_deliveries"),
    ).select(
        "order_id",
        "owner_id",
        "new_deliveries",
        F.struct(*ORDER_VALUE_COLUMNS).alias("sent"),
    )
    merged = orders.withColumn("is_stored", F.lit(True)).join(
        incoming, "order_id", "full"
    )

    def existing_or_default(name: str, default: Column) -> Column:
        return F.when(F.col("is_stored"), F.col(name)).otherwise(default)

    values = F.coalesce("sent", F.struct(*ORDER_VALUE_COLUMNS))
    return merged.withColumns(
        {
            **{name: values[name] for name in ORDER_VALUE_COLUMNS},
            "customer_id": existing_or_default("customer_id", F.col("owner_id")),
            "created_at": existing_or_default("created_at", timestamp_literal(run_at)),
        }
    ).select(*orders.columns, null_to_zero("new_deliveries").alias("new_deliveries"))


def filter_unlinked(orders: DataFrame) -> DataFrame:
    """Return the orders that have no customer ID."""
    return orders.filter(F.isnull("customer_id"))


def link_by_phone(
    df: DataFrame, customers: DataFrame, *columns: str, how: str = "left"
) -> DataFrame:
    """Look up `customer_id` and `columns` by phone number. The join never fans out."""
    return lookup(
        df, get_phone_owners(customers, *columns), "mobile_number", how, stage=True
    )


def backfill_customer_ids(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Fill in missing customer IDs by phone number and add a `backfilled` flag.

    Orders that already have a customer bypass the join.
    """
    if not (is_plain_scan(orders) or is_broadcastable(customers)):
        # The lookup would materialize only the unlinked orders, leaving the rest to be recomputed.
        orders = materialize(orders)
    linked = orders.filter(F.isnotnull("customer_id")).withColumn(
        "backfilled", F.lit(False)
    )
    candidates = link_by_phone(filter_unlinked(orders).drop("customer_id"), customers)
    return linked.unionByName(
        candidates.withColumn("backfilled", F.isnotnull("customer_id"))
    )


def with_customer(orders: DataFrame, customers: DataFrame, *columns: str) -> DataFrame:
    """Inner-join orders to customers, adding the given customer `columns`."""
    return lookup(
        orders, customers.select("customer_id", *columns), "customer_id", "inner"
    )


def filter_dated_and_linked(orders: DataFrame) -> DataFrame:
    """Return the orders that have both a timestamp and a customer ID."""
    return orders.filter(F.isnotnull("customer_id") & F.isnotnull("order_date_time"))


def is_recent(as_of: datetime | None = None, days: int = RECENT_DAYS) -> Column:
    """Return a predicate for orders at most `days` older than `as_of`, which defaults to now.

    There is no upper bound, so future-dated orders count as recent.
    """
    return F.col("order_date_time") >= timestamp_literal(
        (as_of or utc_now()) - timedelta(days=days)
    )
