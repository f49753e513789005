"""Helpers for building test DataFrames and comparing results."""

import os
import time
import uuid
from collections import Counter
from collections.abc import Callable, Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.sources.dataset import TABLES, table_path


def sample_dir(scale: str) -> str:
    """Return the sample dataset directory for the given scale factor."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(arrow_table(schema, rows), schema)


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def largest_partition_fraction(df: DataFrame) -> float:
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def count_spark_jobs(spark: SparkSession, action: Callable[[], object]) -> int:
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    action()
    sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(job_group_id))


def read_stored_rows(data_dir: str, table_name: str) -> list[tuple]:
    """Read a dataset table as tuples without using Spark."""
    table = pq.read_table(
        table_path(data_dir, table_name),
        columns=StructType.fromDDL(TABLES[table_name]).names,
    )
    return [tuple(row.values()) for row in table.to_pylist()]


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with a view for each table in the dataset."""
    connection = duckdb.connect()
    for table_name in TABLES:
        connection.read_parquet(table_path(data_dir, table_name)).create_view(
            table_name
        )
    return connection


def write_files(directory: Path, contents: dict[str, str | bytes]) -> str:
    """Write files with identical modification times and return the directory path."""
    now = time.time_ns()
    for name, content in contents.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
        os.utime(directory / name, ns=(now, now))
    return str(directory)


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that rows are equal as multisets, comparing floats to ten significant digits."""
    actual_counts = _to_multiset(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual
    )
    expected_counts = _to_multiset(expected)
    unexpected = list(actual_counts - expected_counts)[:5]
    missing = list(expected_counts - actual_counts)[:5]
    assert not unexpected and not missing, f"surplus: {unexpected}\nmissing: {missing}"


def _to_multiset(rows: Iterable[tuple]) -> Counter:
    def normalize(value):
        if isinstance(value, float):
            return float(f"{value:.10g}")
        return tuple(value) if isinstance(value, list) else value

    return Counter(tuple(map(normalize, row)) for row in rows)
