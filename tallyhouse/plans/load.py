"""Staging and write steps for a warehouse load.

Staging steps parse and validate raw rows once, into scratch storage. Store steps modify a private
snapshot of the tables; within one `TableStore.transaction`, they become visible atomically.

With `loose_ids`, IDs that differ only in case, accents or trailing spaces identify the same row,
which keeps the spelling it was first stored with.
"""

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import null_to_zero
from tallyhouse.functions.text import null_to_empty, row_as_json
from tallyhouse.functions.times import month_start
from tallyhouse.operators import deliveries
from tallyhouse.operators.cleaning import (
    filter_accepted,
    clean_customers,
    filter_rejected,
    type_lines,
)
from tallyhouse.operators.customers import (
    route_rows,
    route_rows_loosely,
    upsert_customers,
)
from tallyhouse.operators.dead_letters import (
    validate_with_raw_data,
    extract_dead_letters,
    build_dead_letters,
)
from tallyhouse.operators.frames import (
    is_broadcastable,
    source_size_bytes,
    union_by_name,
    with_columns_evaluated_once,
)
from tallyhouse.operators.ids import with_new_ids
from tallyhouse.operators.items import check_items, new_items
from tallyhouse.operators.joins import filter_by_keys
from tallyhouse.operators.orders import (
    backfill_customer_ids,
    check_orders,
    aggregate_order_headers,
    link_by_phone,
    filter_unlinked,
    upsert_orders,
)
from tallyhouse.operators.spellings import canonicalize_keys
from tallyhouse.schemas import CUSTOMER_FIELDS, LINE_FIELDS, ORDER_VALUE_COLUMNS
from tallyhouse.session import run_concurrently
from tallyhouse.storage.scratch import materialize
from tallyhouse.storage.tables import Snapshot, Transform

# Rejected rows, keyed by the name of the stage that rejected them.
Rejects = dict[str, DataFrame]

# A batch of at least this fraction of the orders table's size triggers a full-table merge.
BULK_LOAD_FRACTION = 0.25


def read_new_records(
    reader: Callable[..., DataFrame],
    files: DataFrame,
    plan: DataFrame,
    *extra_columns: str,
) -> DataFrame:
    """Read the files that the plan marks for loading, adding `seq` to record the input order."""
    columns = ("file_id", "first_seq", "was_failed", *extra_columns)
    records = reader(deliveries.select_new_files(files, plan), columns)
    return records.withColumn("seq", F.col("first_seq") + F.abs("row_no")).drop(
        "first_seq"
    )


def drop_previously_failed_files(lines: DataFrame) -> DataFrame:
    """Drop malformed files that failed before. They are retried each run but dead-lettered once."""
    return lines.filter(~(F.col("was_failed") & (F.col("row_no") <= 0)))


def quarantine_malformed_records(records: DataFrame, path: str) -> DataFrame:
    """Append records to `path`, with malformed ones in their own partition, and read all back."""
    flagged = records.withColumn("quarantined", F.isnotnull("read_error"))
    flagged.write.mode("append").partitionBy("quarantined").parquet(path)
    return records.sparkSession.read.schema(flagged.schema).parquet(path)


def stage_customers(
    customers: DataFrame, rows: DataFrame, loose_ids: bool = False
) -> DataFrame:
    """Clean raw customer rows and match them against the existing customers."""
    cleaned = materialize(
        validate_with_raw_data(rows, clean_customers, CUSTOMER_FIELDS)
    )
    return (route_rows_loosely if loose_ids else route_rows)(customers, cleaned)


def stage_lines(rows: DataFrame) -> DataFrame:
    """Cast, validate and materialize raw order lines."""
    return materialize(
        validate_with_raw_data(rows, type_lines, LINE_FIELDS).drop("amount_double")
    )


def stage_orders(lines: DataFrame, require_time: bool = False) -> DataFrame:
    """Aggregate accepted staged lines into validated order headers."""
    return check_orders(
        materialize(aggregate_order_headers(filter_accepted(lines))), require_time
    )


def stage_orders_with_rejects(rows: DataFrame) -> tuple[DataFrame, Rejects]:
    """Return validated headers for raw order lines, along with the rejected lines and headers.

    Only items reuse the typed lines. Without items, `stage_lines` and `stage_orders` can run as a
    single pass that never writes the lines: each rejected line is aggregated as its own group.
    """
    reject_key = F.when(
        F.isnotnull("error"), null_to_empty(F.col("seq").cast("string"))
    )
    lines = validate_with_raw_data(rows, type_lines, LINE_FIELDS)
    keyed_lines = with_columns_evaluated_once(
        lines, {"order_id": F.coalesce(reject_key, "order_id")}
    )
    staged = materialize(
        aggregate_order_headers(keyed_lines, "error", "raw_data").drop("line_sum"),
        quick=True,
    )
    rejected_lines = filter_rejected(staged).withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "line_count"))
    )
    headers = check_orders(filter_accepted(staged).drop("raw_data"))
    return headers, line_rejects(rejected_lines) | order_rejects(headers)


def stage_items(
    tables: Snapshot,
    lines: DataFrame,
    validated_headers: DataFrame,
    *,
    loose_ids: bool = False,
) -> DataFrame:
    """Validate staged lines as order items, before their headers are stored."""
    return check_items(
        filter_accepted(lines),
        tables.read("orders"),
        validated_headers,
        loose_ids=loose_ids,
    )


def store_customers(
    tables: Snapshot, rows: DataFrame, *, loose_ids: bool = False
) -> DataFrame:
    """Stage and upsert raw customer rows, and return the routed rows.

    If the table has an `applied_rows` column, increment it by the rows applied to each customer.
    """
    routed = stage_customers(tables.read("customers"), rows, loose_ids)
    target_ids = filter_accepted(routed).select(F.col("target_id").alias("customer_id"))

    def upsert(existing: DataFrame) -> DataFrame:
        return _increment_counter(
            upsert_customers(existing, routed), "applied_rows", "new_rows"
        )

    tables.merge("customers", target_ids, ["customer_id"], upsert)
    return routed


def store_orders(
    tables: Snapshot,
    validated_headers: DataFrame,
    run_at: datetime,
    *,
    then_backfill: bool = False,
    loose_ids: bool = False,
) -> None:
    """Upsert the valid staged headers, optionally backfilling customer IDs in the same write.

    If the table has a `delivery_count` column, increment it by the files applied to each order.
    """
    customers = tables.read("customers")
    headers = filter_accepted(validated_headers)
    if loose_ids:
        # A file may now have several headers per order; apply them in ascending `spelling` order.
        canonicalized = canonicalize_keys(
            headers, tables.read("orders"), "order_id", "file_id"
        )
        headers = canonicalized.withColumn("file_id", F.struct("file_id", "spelling"))

    def filter_affected(orders: DataFrame) -> DataFrame:
        matched = filter_by_keys(orders, headers.select("order_id"))
        return (
            union_by_name([matched, _find_linkable_orders(orders, customers)])
            if then_backfill
            else matched
        )

    def upsert(existing: DataFrame) -> DataFrame:
        orders = upsert_orders(existing, headers, customers, run_at)
        orders = _increment_counter(orders, "delivery_count", "new_deliveries")
        return backfill_customer_ids(orders, customers) if then_backfill else orders

    if _is_bulk_load(validated_headers, tables.read("orders")):
        tables.replace("orders", _rebalance_by_month(upsert(tables.read("orders"))))
    else:
        rewrite_orders(tables, filter_affected, upsert)


def rewrite_orders(
    tables: Snapshot, filter_affected: Transform, transform: Transform
) -> None:
    """Run `Snapshot.rewrite` on the orders table, which must stay clustered by month."""
    tables.rewrite(
        "orders", filter_affected, lambda orders: _rebalance_by_month(transform(orders))
    )


def store_items(
    tables: Snapshot, validated_items: DataFrame, run_at: datetime
) -> DataFrame:
    """Append an item for each line that passed `check_items`, and return the new items."""
    items = new_items(
        filter_accepted(validated_items), tables.read("order_items"), run_at
    )
    tables.append("order_items", items)
    return items


def store_letters(tables: Snapshot, rejects: Rejects, run_at: datetime) -> DataFrame:
    """Append rejected rows to the dead-letter table, and return the new dead letters."""
    dead_letters = build_dead_letters(rejects, tables.read("dead_letter"), run_at)
    tables.append("dead_letter", dead_letters)
    return dead_letters


def store_order_feed(
    tables: Snapshot,
    rows: DataFrame,
    run_at: datetime,
    *,
    require_time: bool = False,
    loose_ids: bool = False,
) -> DataFrame:
    """Store raw order lines as orders, then items and dead letters. Return the new dead letters."""
    lines = stage_lines(rows)
    headers = stage_orders(lines, require_time)
    items = stage_items(tables, lines, headers, loose_ids=loose_ids)
    store_orders(tables, headers, run_at, loose_ids=loose_ids)
    rejects = line_rejects(lines) | order_rejects(headers) | item_rejects(items)
    dead_letters, _ = run_concurrently(
        tables.spark,
        lambda: store_letters(tables, rejects, run_at),
        lambda: store_items(tables, items, run_at),
    )
    return dead_letters


def store_log(
    tables: Snapshot, plan: DataFrame, records: Sequence[DataFrame], run_at: datetime
) -> DataFrame:
    """Log each planned file with the records read from it, and return the new entries."""
    plan_with_ids = with_new_ids(plan, tables.read("ingestion_log"), "first_seq")
    entries = deliveries.build_log_entries(plan_with_ids, records, run_at)
    tables.append("ingestion_log", entries)
    return entries


def backfill(tables: Snapshot) -> None:
    """Backfill customer IDs on unlinked orders whose phone number now matches a customer."""
    customers = tables.read("customers")
    rewrite_orders(
        tables,
        lambda orders: _find_linkable_orders(orders, customers),
        lambda orders: backfill_customer_ids(orders, customers),
    )


def customer_rejects(routed: DataFrame) -> Rejects:
    """Return the customer rows rejected during validation or routing."""
    return {"customers": extract_dead_letters(routed)}


def line_rejects(lines: DataFrame) -> Rejects:
    """Return the staged lines that failed validation."""
    return {"orders": extract_dead_letters(lines)}


def order_rejects(validated_headers: DataFrame) -> Rejects:
    """Return the staged headers that failed validation."""
    return {
        "orders_upsert": extract_dead_letters(
            validated_headers, row_as_json("order_id", *ORDER_VALUE_COLUMNS)
        )
    }


def item_rejects(validated_items: DataFrame) -> Rejects:
    """Return the lines that failed `check_items`."""
    return {
        "order_items": extract_dead_letters(validated_items, row_as_json(*LINE_FIELDS))
    }


def _is_bulk_load(headers: DataFrame, orders: DataFrame) -> bool:
    """Return whether to skip the search for affected files, which would shuffle all IDs again."""
    return not is_broadcastable(headers) and source_size_bytes(
        headers
    ) >= BULK_LOAD_FRACTION * source_size_bytes(orders)


def _find_linkable_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    return link_by_phone(
        filter_unlinked(orders).drop("customer_id"), customers, how="left_semi"
    )


def _rebalance_by_month(orders: DataFrame) -> DataFrame:
    """Cluster orders by month so that reports and corrections on recent data skip old files.

    Rebalancing splits months that are too large for one task and coalesces small ones.
    """
    with_month = orders.withColumn("month", month_start("order_date_time"))
    return with_month.hint("rebalance", "month").sortWithinPartitions("order_date_time")


def _increment_counter(
    rows: DataFrame, counter_col: str, increment_col: str
) -> DataFrame:
    if counter_col not in rows.columns:
        return rows
    return rows.withColumn(
        counter_col, null_to_zero(counter_col) + F.col(increment_col)
    )
