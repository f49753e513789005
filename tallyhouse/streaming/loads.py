"""Streaming jobs that load files, customers, orders and order lines into tables.

`interval` is the trigger interval of `start_stream`; `clock` gives the creation time of new rows.
With `loose_ids`, the upserts ignore case, accents and trailing spaces in ids, as batch loads do.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse import schemas
from tallyhouse.functions.numbers import null_to_zero
from tallyhouse.functions.times import utc_now
from tallyhouse.operators.cleaning import (
    filter_accepted,
    get_accepted_lines,
    filter_rejected,
)
from tallyhouse.operators.deliveries import plan_files
from tallyhouse.operators.frames import union_by_name
from tallyhouse.plans import load
from tallyhouse.session import run_concurrently
from tallyhouse.sources.landing import describe_files, list_files
from tallyhouse.sources.order_xml import read_order_xml
from tallyhouse.storage.folder import Folder
from tallyhouse.storage.tables import Snapshot, TableStore
from tallyhouse.streaming.runner import deduplicate_stream, start_stream

Clock = Callable[[], datetime]

TYPED_LINES = (
    "order_id string, mobile_number string, order_date_time timestamp_ntz, "
    f"sku_id string, sku_count int, total_amount {schemas.MONEY}"
)
CUSTOMER_TABLES = {
    "customers": f"{schemas.CUSTOMERS}, applied_rows bigint",
    "dead_letter": schemas.DEAD_LETTER,
}
ORDER_TABLES = {
    "customers": schemas.CUSTOMERS,
    "orders": f"{schemas.ORDERS}, delivery_count bigint",
    "dead_letter": schemas.DEAD_LETTER,
}
ORDER_FILE_TABLES = {
    "order_lines": f"file_checksum string, row_no bigint, {TYPED_LINES}",
    "ingestion_log": schemas.INGESTION_LOG,
    "dead_letter": f"{schemas.DEAD_LETTER}, file_checksum string, row_no bigint",
}

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
# By default a file stream ignores files that are a week older than the newest it has seen.
_XML_SOURCE_OPTIONS = {
    "recursiveFileLookup": True,
    "pathGlobFilter": "*.[xX][mM][lL]",
    "maxFileAge": "36500d",
}


def upsert_customers(
    rows: DataFrame,
    store: TableStore,
    interval: str | None = None,
    clock: Clock = utc_now,
    loose_ids: bool = False,
) -> StreamingQuery:
    """Upsert raw customer rows into `customers`. Rows must arrive in `seq` order."""

    def apply_batch(snapshot: Snapshot, batch: DataFrame) -> None:
        routed = load.store_customers(snapshot, batch, loose_ids=loose_ids)
        load.store_letters(snapshot, load.customer_rejects(routed), clock())

    store.initialize(CUSTOMER_TABLES)
    return start_stream(rows, store, "customer_upserts", apply_batch, interval)


def upsert_orders(
    rows: DataFrame,
    store: TableStore,
    interval: str | None = None,
    clock: Clock = utc_now,
    loose_ids: bool = False,
) -> StreamingQuery:
    """Upsert `orders` from raw lines. Each file must arrive in one batch, in `file_id` order."""

    def apply_batch(snapshot: Snapshot, batch: DataFrame) -> None:
        headers, rejects = load.stage_orders_with_rejects(batch)
        run_at = clock()
        run_concurrently(
            snapshot.spark,
            lambda: load.store_orders(snapshot, headers, run_at, loose_ids=loose_ids),
            lambda: load.store_letters(snapshot, rejects, run_at),
        )

    store.initialize(ORDER_TABLES)
    return start_stream(rows, store, "order_upserts", apply_batch, interval)


def distinct_lines(
    rows: DataFrame, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Append typed lines to `distinct_lines`, dropping duplicates however late they arrive."""

    def apply_batch(snapshot: Snapshot, batch: DataFrame) -> None:
        snapshot.append("distinct_lines", batch)

    store.initialize({"distinct_lines": TYPED_LINES})
    new_lines = deduplicate_stream(get_accepted_lines(rows), schemas.LINE_FIELDS)
    return start_stream(new_lines, store, "distinct_lines", apply_batch, interval)


def ingest_order_files(
    folder: str, store: TableStore, interval: str | None = None, clock: Clock = utc_now
) -> StreamingQuery:
    """Watch a folder and append the accepted lines of each distinct XML file to `order_lines`."""
    spark = store.spark
    root = Folder(spark, folder)
    scan = spark.readStream.load(
        root.path, "binaryFile", _BINARY_FILE_SCHEMA, **_XML_SOURCE_OPTIONS
    )
    # Stream only file metadata, so file size is not limited by the maximum size of a column value.
    new_files = scan.select(F.replace("path", F.lit(root / "")), "length").toDF(
        "path", "size_bytes"
    )

    def apply_batch(snapshot: Snapshot, batch: DataFrame) -> None:
        ingestion_log = snapshot.read("ingestion_log")
        run_at = clock()
        # Spark's file source skips empty files and names that start with an underscore.
        skipped_files = (
            list_files(spark, folder)
            .filter(F.lower("path").endswith(".xml"))
            .filter((F.col("size_bytes") == 0) | F.col("path").rlike("(^|/)_"))
            .join(ingestion_log, F.col("path") == F.col("source_file"), "left_anti")
        )
        file_listing = union_by_name(
            [batch, skipped_files.select(*batch.columns)]
        ).distinct()
        files = describe_files(file_listing, root).withColumn(
            "file_id", F.col("source_file")
        )
        plan = plan_files(files, ingestion_log)
        lines = load.stage_lines(
            load.read_new_records(read_order_xml, files, plan, "file_checksum")
        )
        rejected = filter_rejected(load.drop_previously_failed_files(lines))
        rejects = {
            "orders": rejected.select(
                "seq", "error", "raw_data", "file_checksum", "row_no"
            )
        }
        run_concurrently(
            spark,
            lambda: snapshot.append("order_lines", filter_accepted(lines)),
            lambda: load.store_letters(snapshot, rejects, run_at),
            lambda: load.store_log(snapshot, plan, [lines], run_at),
        )

    store.initialize(ORDER_FILE_TABLES)
    return start_stream(new_files, store, "order_files", apply_batch, interval)


def order_file_summary(snapshot: Snapshot) -> DataFrame:
    """Summarize the tables written by `ingest_order_files` by file checksum."""
    written_counts = (
        snapshot.read("order_lines")
        .groupBy("file_checksum")
        .agg(
            F.count("*").alias("lines_written"),
            F.count_distinct("order_id").alias("orders_count"),
            F.sum("sku_count").alias("units"),
        )
    )
    rejected_counts = (
        snapshot.read("dead_letter")
        .groupBy("file_checksum")
        .agg(F.count_if(F.col("row_no") > 0).alias("lines_rejected"))
    )
    processed = snapshot.read("ingestion_log").filter(
        F.col("status").isin("loaded", "failed")
    )
    return (
        processed.select("file_checksum", "status", "rows_int")
        .distinct()
        .join(written_counts, "file_checksum", "left")
        .join(rejected_counts, "file_checksum", "left")
        .select(
            "file_checksum",
            "status",
            null_to_zero("lines_written").alias("lines_written"),
            null_to_zero("lines_rejected").alias("lines_rejected"),
            null_to_zero("orders_count").alias("orders_count"),
            null_to_zero("units").alias("units"),
        )
    )
