"""Balanced range partitioning, computed from the sort keys alone so texts are shuffled only once."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tallyhouse.llm.columns import nested_literal
from tallyhouse.operators.frames import source_size_bytes
from tallyhouse.session import get_shuffle_partitions

# One key per range is collected to the driver and embedded in the query plan.
MAX_RANGES = 100_000
# Target size, in stored bytes, of the data that each task sorts.
RANGE_BYTES = 128 << 20

# The value Spark reports for a source of unknown size.
_UNKNOWN_SIZE_BYTES = 2**63 - 1


def estimate_range_count(rows: DataFrame) -> int:
    """Return the shuffle partition count, increased if ranges would exceed `RANGE_BYTES`."""
    size_bytes = source_size_bytes(rows)
    min_ranges = (
        -(-size_bytes // RANGE_BYTES) if size_bytes < _UNKNOWN_SIZE_BYTES else 0
    )
    return max(get_shuffle_partitions(rows.sparkSession), min_ranges)


class RangePartitioner:
    """Splits rows into about `num_ranges` balanced ranges by integer columns (ascending, nulls first).

    Unlike with `repartitionByRange`, the bounds are fixed: every job assigns a row to the same
    range, so per-range totals can be computed in one job and used in the next. No range is empty.
    """

    def __init__(self, rows: DataFrame, sort_cols: Sequence[str], num_ranges: int):
        self._key = F.struct(*sort_cols)
        upper_bounds = (
            rows.select(*sort_cols)
            .repartitionByRange(min(num_ranges, MAX_RANGES), *sort_cols)
            .groupBy(F.spark_partition_id().alias("range"))
            .agg(F.max(self._key).alias("top"))
        )
        sorted_bounds = sorted(upper_bounds.collect(), key=lambda row: row.range)
        self.count = max(len(sorted_bounds), 1)
        self._tops = nested_literal(
            [row.top.asDict() for row in sorted_bounds],
            ArrayType(upper_bounds.schema["top"].dataType),
        )

    def number(self) -> Column:
        """Return the row's zero-based range index, using binary search over the upper bounds."""

        def advance(low: Column, step: Column) -> Column:
            exceeds_bound = F.get(self._tops, low + step - 1) < self._key
            return F.when(exceeds_bound, low + step).otherwise(low)

        steps = [1 << power for power in reversed(range(self.count.bit_length()))]
        return F.aggregate(F.lit(steps), F.lit(0), advance)

    def is_last_of(self, range_index: Column) -> Column:
        """Return whether the row's key equals the upper bound of the given range."""
        return F.get(self._tops, range_index).eqNullSafe(self._key)
