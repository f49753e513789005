"""Temporary warehouses and landing directories built from a dataset."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.schemas import WAREHOUSE
from tallyhouse.sources.dataset import WAREHOUSE_COPIES, read_table, table_path
from tallyhouse.sources.landing import read_landing, unpack_archive
from tallyhouse.storage.scratch import create_scratch_folder
from tallyhouse.storage.tables import TableStore


def create_empty_store(spark: SparkSession) -> TableStore:
    """Create a store with no tables in a scratch directory."""
    return TableStore(spark, create_scratch_folder(spark, "store"))


def create_seeded_warehouse(
    spark: SparkSession,
    data_dir: str,
    *table_names: str,
    schemas: Mapping[str, str] = WAREHOUSE
) -> TableStore:
    """Create a warehouse, seeding the named tables from the dataset and leaving the rest empty."""
    store = create_empty_store(spark).initialize(schemas)
    with store.transaction() as snapshot:
        for table_name in table_names:
            snapshot.adopt(
                table_name, table_path(data_dir, WAREHOUSE_COPIES[table_name])
            )
    return store


def restore_landing_files(
    spark: SparkSession, data_dir: str, feed: str | None = None
) -> DataFrame:
    """Extract archived files to a landing directory and read them, optionally for one feed only."""
    archive = read_table(spark, data_dir, "landing_files")
    landing_dir = create_scratch_folder(spark, "landing")
    manifest = unpack_archive(
        archive.filter(archive.feed == feed) if feed else archive, landing_dir
    )
    return read_landing(spark, landing_dir, manifest)
