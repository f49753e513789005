"""Reports maintained incrementally from a stream of raw order lines.

A later file may correct an order. The first three jobs therefore append each order's states to
`order_states`, and a batch retracts a corrected order's old contribution as it adds the new one.
The state store tracks which orders are corrections and when they were first seen, so a batch reads
only that range of the history, and none of it for new orders. A file's lines must arrive in the
same batch, but files may arrive in any order. Use a separate table store for each job.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.times import to_calendar_date, format_year_month
from tallyhouse.operators.cleaning import get_accepted_lines
from tallyhouse.operators.frames import union_by_name, with_columns_evaluated_once
from tallyhouse.operators.joins import filter_by_keys
from tallyhouse.operators.orders import RECENT_DAYS, link_by_phone
from tallyhouse.operators.ranking import top_n_per_group
from tallyhouse.schemas import MONEY, MONEY_TOTAL
from tallyhouse.session import run_concurrently
from tallyhouse.storage.scratch import materialize
from tallyhouse.storage.tables import Snapshot, TableStore, Transform
from tallyhouse.streaming.loads import TYPED_LINES
from tallyhouse.streaming.runner import (
    add_to_totals,
    deduplicate_stream,
    start_stream,
    aggregate_with_state,
)

_TIME_SCHEMA = "order_date_time timestamp_ntz"
_SPEND_SCHEMA = f"customer_id string, order_total {MONEY}"


def monthly_trends(
    rows: DataFrame, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Maintain `monthly_trends`: order counts by month, using each order's latest version."""

    def apply_batch(snapshot: Snapshot, batch: DataFrame) -> None:
        deltas = _record_state_changes(snapshot, batch).select(
            format_year_month("order_date_time").alias("month"),
            F.col("sign").alias("total_orders"),
        )
        add_to_totals(
            snapshot, "monthly_trends", deltas, ["month"], F.col("total_orders") > 0
        )

    store.initialize(
        {
            "order_states": _order_state_schema(_TIME_SCHEMA),
            "monthly_trends": "month string, total_orders bigint",
        }
    )
    return start_stream(
        _get_latest_orders(rows), store, "monthly_trends", apply_batch, interval
    )


def regional_revenue(
    rows: DataFrame,
    customers: DataFrame,
    store: TableStore,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain `regional_revenue`: orders and revenue by customer region, matched on phone."""

    def apply_batch(snapshot: Snapshot, batch: DataFrame) -> None:
        states = _record_state_changes(
            snapshot, batch, lambda df: link_by_phone(df, customers, "region")
        )
        deltas = _with_signed_amounts(states, "total_revenue")
        add_to_totals(
            snapshot, "regional_revenue", deltas, ["region"], F.col("orders_count") > 0
        )

    store.initialize(
        {
            "order_states": _order_state_schema(f"{_SPEND_SCHEMA}, region string"),
            "regional_revenue": f"region string, orders_count bigint, total_revenue {MONEY_TOTAL}",
        }
    )
    return start_stream(
        _get_latest_orders(rows), store, "regional_revenue", apply_batch, interval
    )


def top_spenders(
    rows: DataFrame,
    customers: DataFrame,
    store: TableStore,
    interval: str | None = None,
    days: int = RECENT_DAYS,
    places: int = 10,
) -> StreamingQuery:
    """Maintain `top_spenders` over sliding windows of `days` that end each Monday at midnight.

    Only the windows affected by a batch are re-ranked.
    """

    def apply_batch(snapshot: Snapshot, batch: DataFrame) -> None:
        states = _record_state_changes(
            snapshot, batch, lambda df: link_by_phone(df, customers)
        )
        order_date = to_calendar_date("order_date_time")
        deltas = snapshot.append(
            "spend_changes",
            _with_signed_amounts(states, "total_spent")
            .withColumn("later", F.explode(F.sequence(F.lit(0), F.lit(days), F.lit(7))))
            .withColumn(
                "period_end", F.date_add(F.next_day(order_date, "Monday"), "later")
            )
            .filter(F.col("period_end") <= F.date_add(order_date, days))
            .sortWithinPartitions("period_end"),
        )
        # Safe to collect (at most ~500k Mondays). A literal filter prunes the other periods.
        end_dates = deltas.select(F.unix_date("period_end")).distinct().collect()
        in_list = ", ".join(f"date_from_unix_date({end})" for (end,) in end_dates)
        is_affected = (
            F.expr(f"period_end IN ({in_list})") if end_dates else F.lit(False)
        )
        spend = (
            snapshot.read("spend_changes")
            .filter(is_affected)
            .groupBy("period_end", "customer_id")
            .agg(
                F.sum("total_spent").alias("total_spent"),
                F.sum("orders_count").alias("orders"),
            )
            .filter(F.col("orders") > 0)
        )
        ranked = top_n_per_group(
            spend, ["period_end"], [F.desc("total_spent"), "customer_id"], places
        )
        enriched = ranked.join(
            customers.select("customer_id", "customer_name"), "customer_id", "left"
        )
        unaffected = snapshot.read("top_spenders").filter(~is_affected)
        snapshot.replace("top_spenders", union_by_name([unaffected, enriched]))

    store.initialize(
        {
            "order_states": _order_state_schema(f"{_SPEND_SCHEMA}, {_TIME_SCHEMA}"),
            "spend_changes": (
                f"period_end date, customer_id string, orders_count int, total_spent {MONEY}"
            ),
            "top_spenders": (
                "period_end date, place int, customer_id string, customer_name string, "
                f"total_spent {MONEY_TOTAL}"
            ),
        }
    )
    return start_stream(
        _get_latest_orders(rows), store, "top_spenders", apply_batch, interval
    )


def daily_orders(
    rows: DataFrame, store: TableStore, interval: str | None = None, grace_days: int = 3
) -> StreamingQuery:
    """Maintain `daily_orders` and route lines received after the grace period to `late_lines`.

    Lateness depends only on a line's own order and receipt times, so lines may arrive in any order.
    """
    deadline = F.col("order_date_time") + F.make_dt_interval(F.lit(grace_days))
    lines = (
        with_columns_evaluated_once(
            get_accepted_lines(rows), {"order_date_time": F.col("order_date_time")}
        )
        .dropna(subset="order_date_time")
        .drop("amount_double")
        .withColumns(
            {
                "day": to_calendar_date("order_date_time"),
                "is_late": F.col("received_at") > deadline,
            }
        )
    )
    on_time = lines.filter(~F.col("is_late")).dropna(subset="order_id")
    # Besides its lines, a batch has one row with a null `is_late` for each new (day, order_id).
    events = union_by_name([lines, deduplicate_stream(on_time, ["day", "order_id"])])

    def apply_batch(snapshot: Snapshot, batch: DataFrame) -> None:
        staged = materialize(batch)
        deltas = staged.groupBy("day").agg(
            F.count_if(F.isnull("is_late")).alias("on_time_orders"),
            F.count_if(~F.col("is_late")).alias("on_time_lines"),
            F.count_if("is_late").alias("late_lines"),
        )
        run_concurrently(
            snapshot.spark,
            lambda: snapshot.append("late_lines", staged.filter("is_late")),
            lambda: add_to_totals(snapshot, "daily_orders", deltas, ["day"]),
        )

    store.initialize(
        {
            "daily_orders": (
                "day date, on_time_orders bigint, on_time_lines bigint, late_lines bigint"
            ),
            "late_lines": f"seq bigint, received_at timestamp_ntz, {TYPED_LINES}",
        }
    )
    return start_stream(events, store, "daily_orders", apply_batch, interval)


def _get_latest_orders(rows: DataFrame) -> DataFrame:
    """Return each order in a micro-batch with the values from its latest file so far."""

    def first_non_null_in_latest_file(col_name: str) -> Column:
        sort_key = F.struct(
            "file_id", F.isnotnull(col_name), F.bitwise_not("seq"), col_name
        )
        return F.max(sort_key)[col_name].alias(col_name)

    return aggregate_with_state(
        get_accepted_lines(rows).dropna(subset="order_id"),
        ["order_id"],
        F.max("file_id").alias("file_id"),
        first_non_null_in_latest_file("mobile_number"),
        first_non_null_in_latest_file("order_date_time"),
        F.max(F.struct("file_id", "total_amount"))["total_amount"].alias("order_total"),
    )


def _order_state_schema(columns_ddl: str) -> str:
    state_type = f"struct<file_id bigint, {columns_ddl}>"
    return f"order_id string, first_batch bigint, new {state_type}, old {state_type}"


def _record_state_changes(
    snapshot: Snapshot, batch: DataFrame, enrich: Transform = lambda orders: orders
) -> DataFrame:
    """Append new order states. Return them with `sign` 1, and the states they replace with -1.

    `enrich` adds any state columns that do not come from the order itself.
    """
    history = snapshot.read("order_states")
    incoming = materialize(batch)
    state = F.struct(*history.select("new.*").columns)
    states = enrich(incoming).select("order_id", "first_batch", state.alias("new"))
    existing_orders = incoming.filter(~F.col("is_new"))
    earliest, latest = existing_orders.agg(
        F.min("first_batch"), F.max("first_batch")
    ).first()
    pruned_history = history.filter(F.col("first_batch").between(earliest, latest))
    current = (
        filter_by_keys(pruned_history, existing_orders.select("order_id"))
        .groupBy("order_id")
        .agg(F.max_by("new", "new.file_id").alias("old"))
    )
    is_newer = F.isnull("old") | (F.col("new.file_id") > F.col("old.file_id"))
    changes = snapshot.append(
        "order_states", states.join(current, "order_id", "left").filter(is_newer)
    )
    state_by_sign = F.create_map(F.lit(1), "new", F.lit(-1), "old")
    return (
        changes.select(F.explode(state_by_sign).alias("sign", "state"))
        .filter(F.isnotnull("state"))
        .select("sign", "state.*")
    )


def _with_signed_amounts(states: DataFrame, amount_col: str) -> DataFrame:
    return states.filter(F.isnotnull("customer_id")).withColumns(
        {
            "orders_count": F.col("sign"),
            amount_col: F.col("sign") * F.col("order_total"),
        }
    )
