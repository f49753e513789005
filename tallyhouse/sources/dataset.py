"""Read a dataset: a folder that stores each of a shop's tables as `NAME.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import schemas

TABLES = {
    "customer_feed": schemas.CUSTOMER_FEED,
    "order_feed": schemas.ORDER_FEED,
    "landing_files": schemas.FILE_ARCHIVE,
    "stored_customers": schemas.CUSTOMERS,
    "stored_orders": schemas.ORDERS,
    "stored_order_items": schemas.ORDER_ITEMS,
    "ingestion_log": schemas.INGESTION_LOG,
    "dead_letter": schemas.DEAD_LETTER,
    "customer_deletes": schemas.DELETE_REQUESTS,
    "customer_rekeys": schemas.REKEY_REQUESTS,
}

# Maps each warehouse table to the name of its copy in a dataset.
WAREHOUSE_COPIES = {
    "customers": "stored_customers",
    "orders": "stored_orders",
    "order_items": "stored_order_items",
    "ingestion_log": "ingestion_log",
    "dead_letter": "dead_letter",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a dataset table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named dataset tables, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def read_stored(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    """Read a dataset's copies of the named warehouse tables."""
    return read_tables(spark, data_dir, *(WAREHOUSE_COPIES[table] for table in tables))
