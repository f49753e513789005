"""Ingestion monitoring: what arrived, what was loaded and what was rejected."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import null_to_zero
from tallyhouse.functions.times import to_calendar_date, format_year_month
from tallyhouse.operators.deliveries import with_record_count
from tallyhouse.operators.frames import union_by_name
from tallyhouse.sources.customer_csv import read_customer_csv
from tallyhouse.sources.landing import EXTENSIONS
from tallyhouse.sources.order_xml import read_order_xml


def daily_deliveries(files: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Count files and records per feed and `received_at` date, zero-filling gaps in the range."""
    file_metadata = files.select(
        "file_id",
        "feed",
        to_calendar_date("received_at").alias("day"),
        F.isnull("size_bytes").alias("missing"),
    )
    delivered = with_record_count(
        file_metadata, [read_customer_csv(files), read_order_xml(files)]
    )
    date_spine = files.sparkSession.range((end_date - start_date).days + 1).select(
        F.date_add(F.lit(start_date), F.col("id").cast("int")).alias("day"),
        F.explode(F.lit(list(EXTENSIONS))).alias("feed"),
    )
    record_count = null_to_zero("record_count")
    return (
        union_by_name([delivered, date_spine])
        .groupBy("feed", "day")
        .agg(
            F.count("file_id").alias("file_count"),
            F.count_if("missing").alias("missing_files"),
            F.count_if(~F.col("missing") & (record_count == 0)).alias("rowless_files"),
            F.sum(record_count).alias("record_count"),
        )
    )


def ingestion_history(ingestion_log: DataFrame) -> DataFrame:
    """Summarise attempts per file checksum, with the latest one and whether it was loaded once."""
    is_loaded = F.col("status") == "loaded"
    load_count = F.count_if(is_loaded)
    latest = F.max(F.struct("run_at", "id", "status", "source_file"))
    load_status = F.when(load_count == 0, "never_loaded").when(
        load_count == 1, "loaded_once"
    )
    return (
        ingestion_log.filter(F.isnotnull("file_checksum"))
        .groupBy("file_checksum")
        .agg(
            F.count("*").alias("attempts"),
            load_count.alias("loads"),
            null_to_zero(F.sum(F.when(is_loaded, F.col("rows_int")))).alias(
                "rows_loaded"
            ),
            *(
                latest[name].alias(f"last_{name}")
                for name in ("status", "source_file", "run_at")
            ),
            load_status.otherwise("loaded_again").alias("verdict"),
        )
    )


def load_counts(routed_customers: DataFrame, typed_lines: DataFrame) -> DataFrame:
    """Count rows read, accepted and rejected, and distinct accepted orders, per feed and file."""
    is_accepted = F.isnull("error")
    row_counts = (
        F.count("*").alias("rows_read"),
        F.count_if(is_accepted).alias("rows_accepted"),
        F.count("error").alias("rows_rejected"),
    )
    orders_count = F.count_distinct(F.when(is_accepted, F.col("order_id"))).alias(
        "orders_count"
    )

    def group_by_file(df: DataFrame, feed: str):
        return df.groupBy(F.lit(feed).alias("feed"), "file_id")

    return union_by_name(
        [
            group_by_file(routed_customers, "customers").agg(*row_counts),
            group_by_file(typed_lines, "orders").agg(*row_counts, orders_count),
        ]
    )


def dead_letter_summary(dead_letters: DataFrame) -> DataFrame:
    """Count dead-letter records and distinct payloads per month, stage and error type."""
    return dead_letters.groupBy(
        format_year_month("created_at").alias("month"),
        "source",
        F.substring_index("error_message", ":", 1).alias("error_kind"),
    ).agg(
        F.count("*").alias("letter_count"),
        # A payload can be an entire file, so shuffle its hash instead of the raw data.
        F.count_distinct(F.sha2("raw_data", 256)).alias("distinct_rows"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
        F.min("id").alias("example_id"),
    )
