"""Replay historical data through a streaming job, for example to backfill its tables."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.storage.scratch import FAST_WRITE_OPTIONS, create_scratch_folder


def split_by_range(
    df: DataFrame, col_name: str, num_splits: int = 2
) -> list[DataFrame]:
    """Split a DataFrame into contiguous, roughly equal-sized ranges of a non-null column."""
    quantiles = [i / num_splits for i in range(1, num_splits)]
    bounds = (
        df.agg(F.percentile_approx(col_name, quantiles, 100)).first()[0]
        if quantiles
        else None
    )
    splits, remaining = [], df
    for bound in bounds or []:
        splits.append(remaining.filter(F.col(col_name) <= bound))
        remaining = df.filter(F.col(col_name) > bound)
    return [*splits, remaining] + [df.limit(0)] * (num_splits - 1 - len(splits))


def replay(
    start_query: Callable[..., StreamingQuery], *feeds: Sequence[DataFrame]
) -> None:
    """Write each feed's batches to an input folder, letting the job catch up after every batch.

    `start_query` takes one stream per feed. The job stops after each batch and resumes from its
    checkpoint for the next, as a scheduled stream does.
    """
    spark = feeds[0][0].sparkSession
    input_dirs = [create_scratch_folder(spark, "inbox") for _ in feeds]
    for batches in zip(*feeds, strict=True):
        streams = []
        for batch, input_dir in zip(batches, input_dirs):
            batch.write.mode("append").options(**FAST_WRITE_OPTIONS).parquet(input_dir)
            streams.append(spark.readStream.schema(batch.schema).parquet(input_dir))
        start_query(*streams).awaitTermination()
