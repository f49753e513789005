"""Running aggregates and top-N rankings that avoid shuffling a whole group to one task."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.storage.scratch import checkpoint


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the preceding or following rows of a group, excluding the current row."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    looks_ahead: bool = False

    def over(
        self,
        value: Column,
        partition_by: Sequence[str],
        order_by: Sequence[Column | str],
    ) -> Column:
        """Apply this aggregate to `value` as a window function."""
        direction = F.desc if self.looks_ahead else F.asc
        window = Window.partitionBy(*partition_by).orderBy(*map(direction, order_by))
        return self.aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )


def _null_safe_add(left: Column, right: Column) -> Column:
    return F.coalesce(left, F.lit(0)) + F.coalesce(right, F.lit(0))


def sum_before(value: Column) -> RunningAggregate:
    """Sum `value` over the preceding rows, or return zero if there are none."""
    return RunningAggregate(value, F.sum, _null_safe_add)


def sum_after(value: Column) -> RunningAggregate:
    """Sum `value` over the following rows, or return zero if there are none."""
    return RunningAggregate(value, F.sum, _null_safe_add, looks_ahead=True)


def count_before() -> RunningAggregate:
    """Count the preceding rows."""
    return sum_before(F.lit(1))


def max_before(value: Column) -> RunningAggregate:
    """Take the maximum over preceding rows. Acts as `lag` on a struct with the sort key first."""
    return RunningAggregate(value, F.max, F.greatest)


def min_after(value: Column) -> RunningAggregate:
    """Take the minimum over following rows. Acts as `lead` on a struct with the sort key first."""
    return RunningAggregate(value, F.min, F.least, looks_ahead=True)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates within each group of `keys`, or over all rows if there are no keys.

    `order_by` sorts ascending, nulls first, and must be unique within each group.

    A plain window would sort each group in one task. Instead, rows are range-partitioned by `keys`
    and `order_by` into evenly sized blocks, so a large group spans many blocks, and the window runs
    within each block. Only a block's first and last groups can cross its boundaries, so at most
    two rows per block are carried over, regardless of the data distribution.
    """
    partitioned = df.repartitionByRange(*keys, *order_by)
    blocks = checkpoint(
        partitioned.withColumns(
            {"block": F.spark_partition_id(), "block_group": F.lit(0)}
        )
    )
    block_keys = ["block", "block_group"]
    boundary_rows = blocks
    if keys:
        blocks = blocks.withColumn("block_group", F.struct(*keys))
        bounds = F.array_distinct(F.array(F.min("block_group"), F.max("block_group")))
        boundary_groups = blocks.groupBy("block").agg(
            F.explode(bounds).alias("block_group")
        )
        boundary_rows = blocks.join(
            F.broadcast(boundary_groups), block_keys, "left_semi"
        )
    block_totals = boundary_rows.groupBy(*block_keys).agg(
        *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
    )
    carryover = block_totals.select(
        *block_keys,
        *(
            agg.over(F.col(name), ["block_group"], ["block"]).alias(f"carried_{name}")
            for name, agg in aggregates.items()
        ),
    )
    merged_columns = (
        agg.merge(
            agg.over(agg.value, ["block", *keys], order_by), F.col(f"carried_{name}")
        ).alias(name)
        for name, agg in aggregates.items()
    )
    return blocks.join(F.broadcast(carryover), block_keys, "left").select(
        *df.columns, *merged_columns
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], places: int
) -> DataFrame:
    """Return the top `places` rows of each group, with a 1-based row number in `place`.

    Spark also pushes the limit on `row_number` below the shuffle, so each task contributes at most
    `places` rows to a group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= places)
