"""Individual warehouse write operations: upserts, appends, deletes and repairs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators import customers as customer_steps
from tallyhouse.operators.cleaning import filter_accepted, type_lines
from tallyhouse.operators.frames import union_with_table_name
from tallyhouse.operators.items import check_items, with_item_count
from tallyhouse.plans import load, maintenance
from tallyhouse.quality import deliveries as monitoring
from tallyhouse.queries import RUN_AT
from tallyhouse.queries.feeds import feed_customers, feed_headers
from tallyhouse.queries.workspace import create_empty_store, create_seeded_warehouse
from tallyhouse.reports.monthly import monthly_totals
from tallyhouse.schemas import CUSTOMER_HISTORY, MONTHLY_TOTALS, ORDERS
from tallyhouse.session import run_concurrently
from tallyhouse.sources.dataset import read_table, read_tables
from tallyhouse.storage.tables import Snapshot


def upsert_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the customer feed and return the customers table with each row's change type."""
    return _load_customers(spark, data_dir, loose_ids=False)


def collated_upsert_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert customers, ignoring case, accents and trailing spaces when matching IDs."""
    return _load_customers(spark, data_dir, loose_ids=True)


def upsert_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the order feed into the orders table, with later files taking precedence."""
    headers, rejects = load.stage_orders_with_rejects(
        read_table(spark, data_dir, "order_feed")
    )
    with create_seeded_warehouse(
        spark, data_dir, "customers", "orders"
    ).transaction() as tables:
        run_concurrently(
            spark,
            lambda: load.store_orders(tables, headers, RUN_AT),
            lambda: load.store_letters(tables, rejects, RUN_AT),
        )
    return tables.read("orders")


def collated_upsert_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load orders and items, upserting by collated order ID, and return the orders."""
    orders, _ = _load_orders(spark, data_dir, loose_ids=True)
    return orders


def reject_undated_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load orders and items, rejecting undated orders. Return all orders and new dead letters."""
    orders, dead_letters = _load_orders(spark, data_dir, require_time=True)
    return union_with_table_name(
        orders=orders.drop("created_at"),
        dead_letter=dead_letters.select("source", "seq", "error_message"),
    )


def append_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append an item for each valid line of the order feed and return the new items."""
    lines = load.stage_lines(read_table(spark, data_dir, "order_feed"))
    with create_seeded_warehouse(
        spark, data_dir, "orders", "order_items"
    ).transaction() as tables:
        staged_items = load.stage_items(tables, lines, load.stage_orders(lines))
        items, _ = run_concurrently(
            spark,
            lambda: load.store_items(tables, staged_items, RUN_AT),
            lambda: load.store_letters(tables, load.item_rejects(staged_items), RUN_AT),
        )
    return items


def collect_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all rejects from both feeds to the dead-letter table and return the new records."""
    customers, customer_feed, order_feed = read_tables(
        spark, data_dir, "stored_customers", "customer_feed", "order_feed"
    )
    staged_customers, lines = run_concurrently(
        spark,
        lambda: load.stage_customers(customers, customer_feed),
        lambda: load.stage_lines(order_feed),
    )
    headers = load.stage_orders(lines)
    rejects = (
        load.customer_rejects(staged_customers)
        | load.line_rejects(lines)
        | load.order_rejects(headers)
        | load.item_rejects(
            check_items(filter_accepted(lines), filter_accepted(headers))
        )
    )
    with create_seeded_warehouse(
        spark, data_dir, "dead_letter"
    ).transaction() as tables:
        dead_letters = load.store_letters(tables, rejects, RUN_AT)
    return dead_letters.drop("id")


def load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted and rejected rows per file for both feeds."""
    staged_customers = load.stage_customers(
        *read_tables(spark, data_dir, "stored_customers", "customer_feed")
    )
    return monitoring.load_counts(
        staged_customers, type_lines(read_table(spark, data_dir, "order_feed"))
    )


def backfill_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing customer IDs by phone and return all orders with a `backfilled` flag."""
    with create_seeded_warehouse(
        spark, data_dir, "customers", "orders"
    ).transaction() as tables:
        orders_before = tables.read("orders")
        load.backfill(tables)
    return _with_relinked_flag(tables.read("orders"), orders_before, "backfilled")


def delete_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the requested customers, unlink their orders and return the rows of both tables."""
    requests = read_table(spark, data_dir, "customer_deletes")
    with create_seeded_warehouse(
        spark, data_dir, "customers", "orders"
    ).transaction() as tables:
        orders_before = tables.read("orders")
        changes = maintenance.delete_customers(tables, requests)
    return _build_id_change_result(changes, tables, orders_before)


def rekey_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply customer ID changes, cascade them to orders and return both tables by original key."""
    requests = read_table(spark, data_dir, "customer_rekeys")
    with create_seeded_warehouse(
        spark, data_dir, "customers", "orders"
    ).transaction() as tables:
        orders_before = tables.read("orders")
        changes = maintenance.rekey_customers(tables, requests, RUN_AT)
    return _build_id_change_result(changes, tables, orders_before).drop("mobile_number")


def resolve_rekey_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each requested ID change to the final ID in its chain and report cycles."""
    return customer_steps.resolve_rekey_chains(
        read_table(spark, data_dir, "customer_rekeys")
    )


def replay_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprocess items rejected for arriving before their order and return each outcome."""
    store = create_seeded_warehouse(
        spark, data_dir, "orders", "order_items", "dead_letter"
    )
    with store.transaction() as tables:
        outcomes = maintenance.replay_dead_letters(tables, RUN_AT)
    item_cols = (
        F.when(F.col("outcome") == "recovered", F.col(name)).alias(name)
        for name in ("order_id", "sku_id", "sku_count", "line_amount")
    )
    return outcomes.withColumnRenamed("total_amount", "line_amount").select(
        "id", "outcome", *item_cols
    )


def remove_reloaded_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate items caused by file reloads and return the order items table."""
    with create_seeded_warehouse(
        spark, data_dir, "order_items"
    ).transaction() as tables:
        maintenance.remove_reloads(tables)
    return tables.read("order_items")


def refresh_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the monthly summary, refresh it from the order feed and return per-month changes."""
    schemas = {"orders": ORDERS, "monthly_totals": MONTHLY_TOTALS}
    store = create_seeded_warehouse(spark, data_dir, "orders", schemas=schemas)
    with store.transaction() as tables:
        tables.replace("monthly_totals", monthly_totals(tables.read("orders")))
    with store.transaction() as tables:
        restated = maintenance.refresh_monthly_totals(
            tables, feed_headers(spark, data_dir)
        )
    return restated


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return customer version history, preserving values an upsert would overwrite."""
    history = customer_steps.build_customer_history(
        read_table(spark, data_dir, "stored_customers"), feed_customers(spark, data_dir)
    )
    store = create_empty_store(spark).initialize({"customer_history": CUSTOMER_HISTORY})
    with store.transaction() as tables:
        tables.replace("customer_history", history)
    return tables.read("customer_history")


def _load_customers(spark: SparkSession, data_dir: str, loose_ids: bool) -> DataFrame:
    customer_feed = read_table(spark, data_dir, "customer_feed")
    with create_seeded_warehouse(spark, data_dir, "customers").transaction() as tables:
        customers_before = tables.read("customers")
        staged_customers = load.store_customers(
            tables, customer_feed, loose_ids=loose_ids
        )
        load.store_letters(tables, load.customer_rejects(staged_customers), RUN_AT)
    return customer_steps.with_change_type(customers_before, tables.read("customers"))


def _load_orders(
    spark: SparkSession,
    data_dir: str,
    *,
    require_time: bool = False,
    loose_ids: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Load the order feed and return the orders with item counts, plus the new dead letters."""
    order_feed = read_table(spark, data_dir, "order_feed")
    store = create_seeded_warehouse(
        spark, data_dir, "customers", "orders", "order_items"
    )
    with store.transaction() as tables:
        dead_letters = load.store_order_feed(
            tables, order_feed, RUN_AT, require_time=require_time, loose_ids=loose_ids
        )
    return (
        with_item_count(tables.read("orders"), tables.read("order_items"), loose_ids),
        dead_letters,
    )


def _with_relinked_flag(
    orders: DataFrame, orders_before: DataFrame, flag_col: str
) -> DataFrame:
    previous_ids = orders_before.select(
        "order_id", F.col("customer_id").alias("former_id")
    )
    id_changed = ~F.col("customer_id").eqNullSafe(F.col("former_id"))
    return orders.join(previous_ids, "order_id", "left").select(
        *orders.columns, id_changed.alias(flag_col)
    )


def _build_id_change_result(
    changes: DataFrame, tables: Snapshot, orders_before: DataFrame
) -> DataFrame:
    """Return customers and orders with their original key as `row_key` and a `changed` flag."""
    id_mapping = changes.select("old_id", F.col("new_id").alias("customer_id"))
    value_cols = ("customer_id", "mobile_number")
    customers = (
        tables.read("customers")
        .join(id_mapping, "customer_id", "left")
        .select(F.coalesce("old_id", "customer_id"), *value_cols, F.isnotnull("old_id"))
    )
    orders = _with_relinked_flag(tables.read("orders"), orders_before, "changed")
    return union_with_table_name(
        customers=customers.toDF("row_key", *value_cols, "changed"),
        orders=orders.select(
            F.col("order_id").alias("row_key"), *value_cols, "changed"
        ),
    )
