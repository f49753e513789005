"""Column expressions shared by the text operators."""

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def sanitize_text(column: Column | str = "text") -> Column:
    """Convert a column to valid UTF-8, replacing null with an empty string."""
    value = F.col(column) if isinstance(column, str) else column
    return F.coalesce(F.make_valid_utf8(value.cast("string")), F.lit(""))


def select_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select `doc_id`, the sanitized `text` and any extra columns."""
    return docs.select(
        F.col("doc_id").cast("bigint"), sanitize_text().alias("text"), *extra_cols
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `func`, avoiding re-evaluation per array element."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def nested_literal(value: object, data_type: DataType | str) -> Column:
    """Build a nested literal from a single JSON string that the optimizer constant-folds."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def in_fold(num_folds: int, fold: int) -> Column:
    """Check if the CRC-32 of the `doc_id` string modulo `num_folds` is `fold`; false if null."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)
