"""Generate surrogate keys for rows appended to a table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.frames import union_by_name
from tallyhouse.operators.ranking import (
    count_before,
    max_before,
    with_running_aggregates,
)

MAX_ID = 2**63 - 1
MIN_ID = -(2**63)
_WIDE_DECIMAL_TYPE = "decimal(22,0)"


def with_new_ids(
    new_rows: DataFrame, existing_rows: DataFrame, position_column: str = "seq"
) -> DataFrame:
    """Add a unique `id` not used in `existing_rows`. `position_column` must hold unique numbers.

    Ids start after the maximum existing id and preserve gaps between positions. This avoids a
    shuffle and is deterministic across task retries. If the ids would overflow, the rows are
    instead numbered consecutively within the largest unused range.
    """
    max_existing_id, min_position, max_position = (
        union_by_name(
            [
                existing_rows.select("id"),
                new_rows.select(F.col(position_column).alias("position")),
            ]
        )
        .agg(F.coalesce(F.max("id"), F.lit(0)), F.min("position"), F.max("position"))
        .first()
    )
    if min_position is None or max_existing_id + (max_position - min_position) < MAX_ID:
        offset = (F.col(position_column) - F.lit(min_position)).cast("bigint")
        return new_rows.withColumn("id", offset + max_existing_id + 1)

    numbered_rows = with_running_aggregates(
        new_rows, [], [position_column], id=count_before()
    )
    gap_start, gap_size = _find_largest_id_gap(existing_rows)
    if gap_size < numbered_rows.count():
        raise OverflowError("The table has no run of free ids that is long enough.")
    return numbered_rows.withColumn("id", F.col("id") + gap_start)


def _find_largest_id_gap(existing_rows: DataFrame) -> tuple[int, int]:
    """Return the start and size of the largest range of unused ids."""
    id_bounds = existing_rows.sparkSession.range(1).select(
        F.explode(F.lit([MIN_ID, MAX_ID])).alias("id")
    )
    used_ids = union_by_name([existing_rows.select("id"), id_bounds]).distinct()
    adjacent_ids = with_running_aggregates(
        used_ids, [], ["id"], below=max_before(F.col("id"))
    ).dropna()
    gap_size = (
        F.col("id").cast(_WIDE_DECIMAL_TYPE)
        - F.col("below").cast(_WIDE_DECIMAL_TYPE)
        - 1
    )
    gap_size, previous_id = adjacent_ids.agg(
        F.max(F.struct(gap_size, "below"))
    ).first()[0]
    return previous_id + 1, int(gap_size)
