"""Detect new files in a delivery and track each file's ingestion status."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import null_to_zero
from tallyhouse.functions.times import timestamp_literal
from tallyhouse.operators.frames import union_by_name
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ranking import sum_before, with_running_aggregates
from tallyhouse.sources.landing import EXTENSIONS
from tallyhouse.storage.scratch import materialize


def build_file_inventory(files: DataFrame) -> DataFrame:
    """Return file metadata. For duplicates, `repeat_of` is the first file with the same checksum."""
    inventory = materialize(files.drop("content"))
    first_occurrences = inventory.groupBy("file_checksum").agg(
        F.min("file_id").alias("repeat_of")
    )
    return lookup(inventory, first_occurrences, "file_checksum").select(
        *inventory.columns, F.nullif("repeat_of", "file_id").alias("repeat_of")
    )


def plan_files(files: DataFrame, ingestion_log: DataFrame) -> DataFrame:
    """Build the load plan: the file inventory with `is_new`, `was_failed` and `first_seq`.

    A file has fewer records than bytes, so offsetting files by cumulative size makes `first_seq`
    plus the record number a unique position in input order, without parsing any file first.
    """
    status_by_checksum = ingestion_log.groupBy("file_checksum").agg(
        *(
            F.bool_or(F.col("status") == status).alias(f"was_{status}")
            for status in ("loaded", "failed")
        )
    )
    is_new = F.isnotnull("file_checksum") & F.isnull("repeat_of") & ~F.col("was_loaded")
    plan = (
        lookup(build_file_inventory(files), status_by_checksum, "file_checksum")
        .fillna(False, ["was_loaded", "was_failed"])
        .withColumn("is_new", is_new)
    )
    first_seq = sum_before(null_to_zero("size_bytes") + 1)
    return materialize(
        with_running_aggregates(plan, [], ["file_id"], first_seq=first_seq)
    )


def select_new_files(files: DataFrame, plan: DataFrame) -> DataFrame:
    """Return the files that the plan marks as new, with `first_seq` and `was_failed`.

    The plan holds the paths of landed files, so skipped files are not read again.
    """
    new_files = plan.filter("is_new")
    if "content" in files.columns:
        return new_files.join(files.select("file_id", "content"), "file_id")
    return new_files


def get_feeds_with_new_files(plan: DataFrame) -> list[str]:
    """Return the feeds that have at least one new file in the plan."""
    count_exprs = (F.count_if(F.col("feed") == feed) for feed in EXTENSIONS)
    counts = plan.filter("is_new").agg(*count_exprs).first()
    return [feed for feed, count in zip(EXTENSIONS, counts) if count]


def with_record_count(files: DataFrame, records: Sequence[DataFrame]) -> DataFrame:
    """Add each file's `record_count` from reader output: 0 if malformed, null if it had no rows."""
    if not records:
        return files.withColumn("record_count", F.lit(None).cast("bigint"))
    row_numbers = union_by_name(df.select("file_id", "row_no") for df in records)
    counts = row_numbers.groupBy("file_id").agg(F.max("row_no").alias("record_count"))
    return files.join(counts, "file_id", "left")


def build_log_entries(
    plan: DataFrame, records: Sequence[DataFrame], run_at: datetime
) -> DataFrame:
    """Build each planned file's ingestion log entry: `missing`, `skipped`, `failed` or `loaded`."""
    is_readable = F.col("feed").isin(*EXTENSIONS) & ~F.col("record_count").eqNullSafe(0)
    status = (
        F.when(F.isnull("file_checksum"), "missing")
        .when(~F.col("is_new"), "skipped")
        .when(is_readable, "loaded")
        .otherwise("failed")
    )
    return with_record_count(plan, records).withColumns(
        {
            "rows_int": null_to_zero("record_count").cast("int"),
            "status": status,
            "run_at": timestamp_literal(run_at),
        }
    )
