"""Queries that run the streaming jobs over a dataset's full feeds, restarting halfway through.

Each query returns the job's output table after the stream terminates.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.queries import RUN_AT
from tallyhouse.queries.workspace import create_empty_store, create_seeded_warehouse
from tallyhouse.sources.dataset import read_table
from tallyhouse.sources.landing import unpack_archive
from tallyhouse.storage.scratch import create_scratch_folder
from tallyhouse.streaming import customers as customer_jobs
from tallyhouse.streaming import loads, reports
from tallyhouse.streaming.replay import split_by_range, replay


def stream_order_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest order files on arrival, deduplicated by content, and summarize each distinct file."""
    archive = read_table(spark, data_dir, "landing_files").filter(
        F.col("feed") == "orders"
    )
    store = create_empty_store(spark)
    landing_dir = create_scratch_folder(spark, "landing")
    for batch in split_by_range(archive, "file_id"):
        unpack_archive(batch, landing_dir)
        loads.ingest_order_files(
            landing_dir, store, clock=lambda: RUN_AT
        ).awaitTermination()
    return loads.order_file_summary(store.snapshot())


def stream_customer_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert customers from the customer feed, counting the rows applied to each customer."""
    return _run_customer_upsert_stream(spark, data_dir, loose_ids=False).fillna(
        {"applied_rows": 0}
    )


def stream_collated_customer_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert customers, ignoring case, accents and trailing spaces when matching IDs."""
    return _run_customer_upsert_stream(spark, data_dir, loose_ids=True).drop(
        "applied_rows"
    )


def stream_order_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert orders from the order feed, counting the source files containing each order."""
    return _run_order_upsert_stream(spark, data_dir, loose_ids=False).fillna(
        {"delivery_count": 0}
    )


def stream_collated_order_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert orders by collated ID, so ID variants update the same order across micro-batches."""
    return _run_order_upsert_stream(spark, data_dir, loose_ids=True).drop(
        "delivery_count"
    )


def stream_distinct_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate typed order lines, regardless of how late a duplicate arrives."""
    store = create_empty_store(spark)
    replay(
        lambda df: loads.distinct_lines(df, store), _split_order_feed(spark, data_dir)
    )
    return store.read("distinct_lines")


def stream_daily_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders and lines per day, excluding lines that arrive more than three days late."""
    store = create_empty_store(spark)
    replay(
        lambda df: reports.daily_orders(df, store), _split_order_feed(spark, data_dir)
    )
    return store.read("daily_orders")


def stream_monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain monthly order counts, reassigning orders whose month is corrected."""
    store = create_empty_store(spark)
    replay(
        lambda df: reports.monthly_trends(df, store), _split_order_feed(spark, data_dir)
    )
    return store.read("monthly_trends")


def stream_regional_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain revenue per region, counting only the latest version of each order."""
    store = create_empty_store(spark)
    customers = read_table(spark, data_dir, "stored_customers")
    batches = _split_order_feed(spark, data_dir)
    replay(lambda df: reports.regional_revenue(df, customers, store), batches)
    return store.read("regional_revenue")


def stream_top_spenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the top ten spenders for each 30-day window, sliding weekly."""
    store = create_empty_store(spark)
    customers = read_table(spark, data_dir, "stored_customers")
    replay(
        lambda df: reports.top_spenders(df, customers, store),
        _split_order_feed(spark, data_dir),
    )
    return store.read("top_spenders")


def stream_repeat_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit a signal on each customer's second order and maintain a running order count."""
    store = create_empty_store(spark)
    customers = read_table(spark, data_dir, "stored_customers")
    batches = _split_order_feed(spark, data_dir, "seq")
    replay(lambda df: customer_jobs.repeat_customers(df, customers, store), batches)
    return store.read("order_counts").join(store.read("repeat_signals"), "customer_id")


def stream_late_customer_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link lines with unmatched phone numbers to customers that arrive up to 30 days later."""
    store = create_empty_store(spark)
    customers = read_table(spark, data_dir, "stored_customers")
    replay(
        lambda lines, customer_feed: customer_jobs.late_customer_links(
            lines, customer_feed, customers, store
        ),
        _split_order_feed(spark, data_dir),
        split_by_range(read_table(spark, data_dir, "customer_feed"), "file_id"),
    )
    return store.read("line_links").drop("received_at")


def _run_customer_upsert_stream(
    spark: SparkSession, data_dir: str, loose_ids: bool
) -> DataFrame:
    store = create_seeded_warehouse(
        spark, data_dir, "customers", schemas=loads.CUSTOMER_TABLES
    )
    replay(
        lambda df: loads.upsert_customers(
            df, store, clock=lambda: RUN_AT, loose_ids=loose_ids
        ),
        split_by_range(read_table(spark, data_dir, "customer_feed"), "seq"),
    )
    return store.read("customers")


def _run_order_upsert_stream(
    spark: SparkSession, data_dir: str, loose_ids: bool
) -> DataFrame:
    store = create_seeded_warehouse(
        spark, data_dir, "customers", "orders", schemas=loads.ORDER_TABLES
    )
    replay(
        lambda df: loads.upsert_orders(
            df, store, clock=lambda: RUN_AT, loose_ids=loose_ids
        ),
        _split_order_feed(spark, data_dir),
    )
    return store.read("orders").drop("created_at")


def _split_order_feed(
    spark: SparkSession, data_dir: str, split_col: str = "file_id"
) -> list[DataFrame]:
    return split_by_range(read_table(spark, data_dir, "order_feed"), split_col)
