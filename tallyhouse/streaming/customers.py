"""Streaming jobs that match incoming order lines to customers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.numbers import null_to_zero
from tallyhouse.functions.times import seconds_between
from tallyhouse.operators.cleaning import get_accepted_lines, get_valid_customers
from tallyhouse.operators.frames import union_by_name
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.orders import link_by_phone, filter_unlinked
from tallyhouse.operators.ranking import top_n_per_group
from tallyhouse.session import run_concurrently
from tallyhouse.storage.scratch import materialize
from tallyhouse.storage.tables import Snapshot, TableStore
from tallyhouse.streaming.runner import add_to_totals, deduplicate_stream, start_stream

REPEAT_TABLES = {
    "order_counts": "customer_id string, orders_count bigint",
    "repeat_signals": "customer_id string, second_order_id string, became_repeat_at timestamp_ntz",
}
LINK_TABLES = {
    "first_arrivals": (
        "mobile_number string, "
        "arrival struct<received_at timestamp_ntz, seq bigint, customer_id string>"
    ),
    "line_links": (
        "seq bigint, order_id string, mobile_number string, customer_id string, "
        "wait_seconds bigint, received_at timestamp_ntz"
    ),
}


def repeat_customers(
    rows: DataFrame,
    customers: DataFrame,
    store: TableStore,
    interval: str | None = None,
) -> StreamingQuery:
    """Count distinct orders per customer and append to `repeat_signals` on their second order.

    Raw lines must arrive in `seq` order. The stream keeps one small state entry per phone and
    order, so a high-volume customer's state is distributed across all tasks.
    """

    def apply_batch(snapshot: Snapshot, batch: DataFrame) -> None:
        new_orders = link_by_phone(materialize(batch), customers, how="inner")
        signals = (
            top_n_per_group(new_orders, ["customer_id"], ["seq"], places=2)
            .join(snapshot.read("order_counts"), "customer_id", "left")
            .filter(null_to_zero("orders_count") + F.col("place") == 2)
            .withColumnsRenamed(
                {"order_id": "second_order_id", "received_at": "became_repeat_at"}
            )
        )
        counts = new_orders.select("customer_id", F.lit(1).alias("orders_count"))
        run_concurrently(
            snapshot.spark,
            lambda: snapshot.append("repeat_signals", signals),
            lambda: add_to_totals(snapshot, "order_counts", counts, ["customer_id"]),
        )

    keys = ["mobile_number", "order_id"]
    orders = deduplicate_stream(
        get_accepted_lines(rows).dropna(subset=keys),
        keys,
        F.min("seq").alias("seq"),
        F.min_by("received_at", "seq").alias("received_at"),
    )
    store.initialize(REPEAT_TABLES)
    return start_stream(orders, store, "repeat_customers", apply_batch, interval)


def late_customer_links(
    line_rows: DataFrame,
    customer_rows: DataFrame,
    customers: DataFrame,
    store: TableStore,
    interval: str | None = None,
    wait_days: int = 30,
) -> StreamingQuery:
    """Track lines with unknown phones in `line_links` and link them to late-arriving customers.

    The customer must arrive within `wait_days`. A line can only match the earliest customer row
    for its phone, so the job stores only that row. A stream-stream join would pair every line with
    every matching row, and could not update a link when an earlier row arrives out of order.
    """

    def link_to_arrivals(lines: DataFrame, arrivals: DataFrame) -> DataFrame:
        line_time = F.col("received_at")
        customer_time = F.col("arrival.received_at")
        is_within_window = customer_time <= line_time + F.make_dt_interval(
            F.lit(wait_days)
        )

        def update_if_within_window(value: Column, col_name: str) -> Column:
            return F.when(is_within_window, value).otherwise(F.col(col_name))

        wait_seconds = F.greatest(seconds_between(line_time, customer_time), F.lit(0))
        return lookup(lines, arrivals, "mobile_number", stage=True).withColumns(
            {
                "customer_id": update_if_within_window(
                    F.col("arrival.customer_id"), "customer_id"
                ),
                "wait_seconds": update_if_within_window(wait_seconds, "wait_seconds"),
            }
        )

    def apply_batch(snapshot: Snapshot, batch: DataFrame) -> None:
        events = materialize(batch).filter(F.isnotnull("mobile_number"))
        arrival_updates = _find_first_arrival_updates(
            events, snapshot.read("first_arrivals")
        )
        snapshot.merge("first_arrivals", arrival_updates, ["mobile_number"])

        lines = events.filter(F.isnull("arrival")).drop("arrival")
        unmatched = link_by_phone(lines, customers, how="left_anti")
        resolved_links = []

        def relink(target: DataFrame) -> DataFrame:
            linked = materialize(
                link_to_arrivals(
                    union_by_name([target, unmatched]), snapshot.read("first_arrivals")
                )
            )
            resolved_links.append(linked.dropna(subset="customer_id"))
            return filter_unlinked(linked)

        snapshot.rewrite(
            "line_links",
            lambda target: lookup(
                target, arrival_updates, "mobile_number", "left_semi"
            ),
            relink,
        )
        # Write resolved links to separate files so they are not rewritten with the pending lines.
        snapshot.append("line_links", union_by_name(resolved_links))

    arrival = F.struct("received_at", "seq", "customer_id").alias("arrival")
    combined_stream = union_by_name(
        [
            get_accepted_lines(line_rows).select(
                "seq", "received_at", "order_id", "mobile_number"
            ),
            get_valid_customers(customer_rows).select("mobile_number", arrival),
        ]
    )
    store.initialize(LINK_TABLES)
    return start_stream(
        combined_stream, store, "late_customer_links", apply_batch, interval
    )


def _find_first_arrival_updates(events: DataFrame, existing: DataFrame) -> DataFrame:
    """Return each phone's earliest customer arrival if it is new or precedes the stored one."""
    return materialize(
        events.filter(F.isnotnull("arrival"))
        .groupBy("mobile_number")
        .agg(F.min("arrival").alias("arrival"))
        .join(existing.withColumnRenamed("arrival", "known"), "mobile_number", "left")
        .filter(F.isnull("known") | (F.col("arrival") < F.col("known")))
        .drop("known")
    )
