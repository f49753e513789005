"""Scratch space in the folder that `spark.checkpoint.dir` names, which outlives any executor."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyhouse.session import is_single_process
from tallyhouse.storage.folder import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Dictionary encoding is slow for ids, phones and timestamps, and usually falls back to plain
# encoding anyway. Small row groups let the next step split the files evenly across its tasks.
FAST_WRITE_OPTIONS = {
    "parquet.enable.dictionary": False,
    "parquet.block.size": 8 * 2**20,
}

_SCOPE: ContextVar[list[tuple[Folder, str]] | None] = ContextVar(
    "scratch_scope", default=None
)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the shared scratch root. Only a single-process session may leave it unconfigured."""
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if not is_single_process(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach."
        )
    temp_dir = Folder(spark, Path(tempfile.gettempdir()).as_uri()).make_temporary(
        "scratch"
    )
    spark.sparkContext.setCheckpointDir(temp_dir)
    return spark.sparkContext.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty shared folder that lasts until the `scratch_scope` or application ends."""
    root = Folder(spark, get_scratch_root(spark))
    path = root.make_temporary(label)
    if (scoped_folders := _SCOPE.get()) is not None:
        scoped_folders.append((root, path))
    return path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders created inside the block, including their data."""
    scoped_folders: list[tuple[Folder, str]] = []
    token = _SCOPE.set(scoped_folders)
    try:
        yield
    finally:
        _SCOPE.reset(token)
        for root, path in scoped_folders:
            root.discard(path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Take a reliable checkpoint of a DataFrame, the cheapest way to truncate its lineage."""
    if _SCOPE.get() is not None:
        # Spark only deletes a checkpoint on garbage collection, so it would outlive the scope.
        return materialize(rows)
    sc = rows.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(get_scratch_root(rows.sparkSession))
    return rows.checkpoint()


def materialize(rows: DataFrame, *, quick: bool = False) -> DataFrame:
    """Write a DataFrame to shared scratch storage as Parquet and read it back.

    This truncates the lineage and survives executor loss. Unlike a plain checkpoint, it also
    gives downstream steps accurate size statistics, column pruning and filter pushdown. `quick`
    trades somewhat larger files for a faster write, which suits high-cardinality data.
    """
    spark = rows.sparkSession
    path = create_scratch_folder(spark, "stage")
    rows.write.mode("append").options(**FAST_WRITE_OPTIONS if quick else {}).parquet(
        path
    )
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Return the materialized DataFrame and its row count, observed without an extra job."""
    observation = Observation()
    return (
        materialize(rows.observe(observation, F.count("*").alias("rows"))),
        observation.get["rows"],
    )
