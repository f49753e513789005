"""Warehouse maintenance between loads. Run each operation inside a `TableStore.transaction`."""

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import row_as_json
from tallyhouse.operators.cleaning import filter_accepted, filter_rejected
from tallyhouse.operators.customers import (
    check_rekeys,
    get_deletions,
    replace_customer_ids,
)
from tallyhouse.operators.dead_letters import (
    extract_dead_letters,
    triage_item_dead_letters,
)
from tallyhouse.operators.items import new_items, remove_reloaded_items
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.orders import check_orders
from tallyhouse.operators.ranking import count_before, with_running_aggregates
from tallyhouse.plans.load import rewrite_orders, store_letters
from tallyhouse.reports.monthly import restate_months
from tallyhouse.session import run_concurrently
from tallyhouse.storage.scratch import materialize
from tallyhouse.storage.tables import Snapshot


def import_rows(tables: Snapshot, rows_by_table: Mapping[str, DataFrame]) -> None:
    """Append existing rows to the named tables as is, without validation."""
    run_concurrently(
        tables.spark, *(partial(tables.append, *pair) for pair in rows_by_table.items())
    )


def delete_customers(tables: Snapshot, requests: DataFrame) -> DataFrame:
    """Delete the requested customers, unlink their orders and return the applied changes."""
    changes = materialize(get_deletions(tables.read("customers"), requests))
    _apply_id_changes(tables, changes)
    return changes


def rekey_customers(
    tables: Snapshot, requests: DataFrame, run_at: datetime
) -> DataFrame:
    """Update customer IDs, cascade them to orders and return the applied changes.

    Rejected requests are dead-lettered under the `customer_rekeys` stage.
    """
    validated = materialize(check_rekeys(tables.read("customers"), requests))

    def store_rejected_requests() -> None:
        rejected = with_running_aggregates(
            filter_rejected(validated), [], ["old_id"], seq=count_before()
        )
        dead_letters = extract_dead_letters(rejected, row_as_json(*requests.columns))
        store_letters(tables, {"customer_rekeys": dead_letters}, run_at)

    changes = filter_accepted(validated)
    run_concurrently(
        tables.spark,
        lambda: _apply_id_changes(tables, changes),
        store_rejected_requests,
    )
    return changes


def replay_dead_letters(tables: Snapshot, run_at: datetime) -> DataFrame:
    """Move items rejected only for arriving early from the dead-letter table to `order_items`.

    Return every dead letter from the item stage with its `outcome` and typed fields.
    """
    dead_letters, orders, items = map(
        tables.read, ("dead_letter", "orders", "order_items")
    )
    triaged = materialize(triage_item_dead_letters(dead_letters, orders, items))
    recovered = triaged.filter(F.col("outcome") == "recovered")
    lines = recovered.withColumnRenamed("id", "seq")
    run_concurrently(
        tables.spark,
        lambda: tables.append("order_items", new_items(lines, items, run_at)),
        lambda: tables.merge(
            "dead_letter",
            recovered,
            ["id"],
            lambda existing: existing.join(recovered, "id", "left_anti"),
        ),
    )
    return triaged


def remove_reloads(tables: Snapshot) -> None:
    """Deduplicate `order_items` by removing loads that repeat an earlier load."""
    tables.replace("order_items", remove_reloaded_items(tables.read("order_items")))


def compact(tables: Snapshot) -> None:
    """Compact the small files that each load adds to the append-only tables."""
    append_only_tables = ("order_items", "ingestion_log", "dead_letter")
    run_concurrently(
        tables.spark, *(partial(tables.compact, table) for table in append_only_tables)
    )


def refresh_monthly_totals(tables: Snapshot, headers: DataFrame) -> DataFrame:
    """Update the `monthly_totals` table for headers that are about to be upserted into the orders.

    Return each month's totals before and after the update.
    """
    monthly_totals, orders = map(tables.read, ("monthly_totals", "orders"))
    restated = materialize(
        restate_months(monthly_totals, orders, filter_accepted(check_orders(headers)))
    )
    updated_totals = restated.withColumnsRenamed(
        {"orders_after": "orders_count", "revenue_after": "revenue"}
    )
    tables.replace("monthly_totals", updated_totals.filter(F.col("orders_count") > 0))
    return restated


def _apply_id_changes(tables: Snapshot, changes: DataFrame) -> None:
    """Map `old_id` to `new_id` in customers and orders. A null `new_id` deletes the customer."""
    old_ids = changes.select(F.col("old_id").alias("customer_id"))

    def filter_affected(df: DataFrame) -> DataFrame:
        return lookup(df, old_ids, "customer_id", "left_semi")

    def update_customers(customers: DataFrame) -> DataFrame:
        return replace_customer_ids(customers, changes).filter(
            F.isnotnull("customer_id")
        )

    run_concurrently(
        tables.spark,
        lambda: tables.rewrite("customers", filter_affected, update_customers),
        lambda: rewrite_orders(
            tables,
            filter_affected,
            lambda orders: replace_customer_ids(orders, changes),
        ),
    )
