"""The main job: incrementally load input files into the warehouse."""

import logging
from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.times import utc_now
from tallyhouse.operators.deliveries import get_feeds_with_new_files, plan_files
from tallyhouse.plans import load
from tallyhouse.schemas import WAREHOUSE
from tallyhouse.session import run_concurrently
from tallyhouse.sources.customer_csv import read_customer_csv
from tallyhouse.sources.order_xml import read_order_xml
from tallyhouse.storage.scratch import scratch_scope
from tallyhouse.storage.tables import Snapshot, TableStore

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadCounts:
    """Accepted and rejected row counts for a load, plus its distinct order count."""

    customer_rows: int = 0
    rejected_customer_rows: int = 0
    order_lines: int = 0
    rejected_order_lines: int = 0
    orders: int = 0


def run_warehouse(
    store: TableStore,
    files: DataFrame | None = None,
    *,
    initialize: bool = False,
    reset: bool = False,
    backfill: bool = True,
    require_time: bool = False,
    loose_ids: bool = False,
    run_at: datetime | None = None,
    progress: Callable[[str], None] = logger.info,
) -> LoadCounts:
    """Create or reset the tables if requested, then load any new files.

    Customers are stored first, then orders, then order items. Every file is logged and every
    rejected row is dead-lettered. The load commits atomically, so an interrupted load can simply
    be rerun. The `progress` callback is invoked as customers and orders are written.
    With `require_time`, an order with no parseable timestamp is rejected instead of stored undated.
    With `loose_ids`, ID matching ignores case, accents and trailing spaces.
    """
    if initialize or reset:
        store.initialize(WAREHOUSE, reset=reset)
    if files is None:
        return LoadCounts()

    with scratch_scope(), store.transaction() as tables:
        plan = plan_files(files, tables.read("ingestion_log"))
        run = _LoadRun(
            tables, files, plan, run_at or utc_now(), progress, require_time, loose_ids
        )
        feed_handlers = {"customers": run.store_customers, "orders": run.stage_orders}
        run_concurrently(
            store.spark,
            *(feed_handlers[feed] for feed in get_feeds_with_new_files(plan)),
        )
        audit_steps = run.count, run.store_letters, run.store_log
        counts, *_ = run_concurrently(
            store.spark, *audit_steps, lambda: run.store_orders_then_items(backfill)
        )
    logger.info("Loaded %s", counts)
    return counts


@dataclass
class _LoadRun:
    """State shared between the steps of one load. A step with no input is a no-op."""

    tables: Snapshot
    files: DataFrame
    plan: DataFrame
    run_at: datetime
    progress: Callable[[str], None]
    require_time: bool
    loose_ids: bool
    records: dict[str, DataFrame] = field(default_factory=dict)
    rejects: load.Rejects = field(default_factory=dict)
    headers: DataFrame | None = None
    items: DataFrame | None = None

    def store_customers(self) -> None:
        rows = load.read_new_records(read_customer_csv, self.files, self.plan)
        routed = load.store_customers(self.tables, rows, loose_ids=self.loose_ids)
        self.records["customers"] = routed
        self.rejects |= load.customer_rejects(routed)
        self.progress("Customers written")

    def stage_orders(self) -> None:
        rows = load.read_new_records(read_order_xml, self.files, self.plan)
        self.records["orders"] = staged = load.stage_lines(rows)
        if (lines := load.drop_previously_failed_files(staged)).isEmpty():
            return
        self.headers = load.stage_orders(lines, self.require_time)
        self.items = load.stage_items(
            self.tables, lines, self.headers, loose_ids=self.loose_ids
        )
        self.rejects |= load.line_rejects(lines)
        self.rejects |= load.order_rejects(self.headers) | load.item_rejects(self.items)

    def store_orders_then_items(self, backfill: bool) -> None:
        if self.headers is not None:
            options = {"then_backfill": backfill, "loose_ids": self.loose_ids}
            load.store_orders(self.tables, self.headers, self.run_at, **options)
            self.progress("Orders written")
            load.store_items(self.tables, self.items, self.run_at)
        elif backfill:
            load.backfill(self.tables)

    def store_letters(self) -> None:
        if self.rejects:
            load.store_letters(
                self.tables, dict(sorted(self.rejects.items())), self.run_at
            )

    def store_log(self) -> None:
        load.store_log(self.tables, self.plan, list(self.records.values()), self.run_at)

    def count(self) -> LoadCounts:
        is_accepted, counts = F.isnull("error"), {}
        count_exprs = F.count_if(is_accepted), F.count_if(
            ~is_accepted & (F.col("row_no") > 0)
        )
        if "customers" in self.records:
            totals = self.records["customers"].agg(*count_exprs).first()
            counts |= zip(("customer_rows", "rejected_customer_rows"), totals)
        if "orders" in self.records:
            order_count = F.count_distinct(F.when(is_accepted, F.col("order_id")))
            totals = self.records["orders"].agg(*count_exprs, order_count).first()
            counts |= zip(("order_lines", "rejected_order_lines", "orders"), totals)
        return LoadCounts(**counts)
