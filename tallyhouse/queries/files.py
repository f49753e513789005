"""Queries that read landing files and track their ingestion."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators import deliveries
from tallyhouse.operators.frames import union_by_name
from tallyhouse.plans import load
from tallyhouse.quality import deliveries as monitoring
from tallyhouse.queries import RUN_AT, SNAPSHOT_AT
from tallyhouse.queries.workspace import restore_landing_files, create_seeded_warehouse
from tallyhouse.schemas import CUSTOMER_FIELDS, LINE_FIELDS
from tallyhouse.sources import customer_csv, inferred, order_xml
from tallyhouse.sources.dataset import read_table
from tallyhouse.sources.landing import read_archive
from tallyhouse.storage.scratch import materialize, create_scratch_folder


def read_customer_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all customer records as strings; flag and quarantine those with too many fields."""
    records = customer_csv.read_customer_csv(
        restore_landing_files(spark, data_dir, "customers")
    )
    return load.quarantine_malformed_records(
        records, create_scratch_folder(spark, "records")
    ).select(
        "file_id",
        "row_no",
        *CUSTOMER_FIELDS,
        F.col("quarantined").alias("too_many_fields")
    )


def read_order_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read order lines from well-formed files as strings; quarantine malformed files in full."""
    records = order_xml.read_order_xml(restore_landing_files(spark, data_dir, "orders"))
    valid_records = load.quarantine_malformed_records(
        records, create_scratch_folder(spark, "records")
    ).filter(~F.col("quarantined"))
    return valid_records.select("file_id", "row_no", *LINE_FIELDS)


def read_inferred_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the records of all files into one DataFrame with an inferred schema."""
    return inferred.read_inferred(restore_landing_files(spark, data_dir))


def infer_file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's field types and report values that would lose leading zeros."""
    return inferred.infer_file_schemas(_read_archived_files(spark, data_dir))


def file_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each received file with its size, its SHA-256 and any earlier file it duplicates."""
    return (
        deliveries.build_file_inventory(restore_landing_files(spark, data_dir))
        .filter(F.isnotnull("file_checksum"))
        .select("file_id", "source_file", "size_bytes", "file_checksum", "repeat_of")
    )


def log_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine which files still need loading and append an ingestion log entry for every file."""
    files = _read_archived_files(spark, data_dir)
    with create_seeded_warehouse(spark, data_dir, "ingestion_log").transaction() as txn:
        plan = deliveries.plan_files(files, txn.read("ingestion_log"))
        new_files = deliveries.select_new_files(files, plan)
        readers = (customer_csv.read_customer_csv, order_xml.read_order_xml)
        records = materialize(
            union_by_name(
                read(new_files).select("file_id", "row_no") for read in readers
            )
        )
        entries = load.store_log(txn, plan, [records], RUN_AT)
    return entries.select(
        "file_id", "source_file", "file_checksum", "rows_int", "status", "run_at"
    )


def daily_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count files and records per feed and day of the year, zero-filling days with no files."""
    end_date = RUN_AT.date() - timedelta(days=1)
    return monitoring.daily_deliveries(
        _read_archived_files(spark, data_dir), SNAPSHOT_AT.date(), end_date
    )


def ingestion_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the ingestion log by checksum, flagging files loaded repeatedly or never."""
    return monitoring.ingestion_history(read_table(spark, data_dir, "ingestion_log"))


def _read_archived_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_archive(read_table(spark, data_dir, "landing_files"))
