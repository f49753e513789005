"""Fuzzy string matching through equi-joins on signatures, with no false negatives."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.storage.scratch import materialize

MAX_EDITS = 2
# Deletion signatures are the most selective, but their count is quadratic in the string length.
_SHORT_TEXT_LENGTH = 32


def prepare_for_signature_join(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition and hint a DataFrame before it is exploded into signatures and joined.

    Spark sizes both tasks and broadcasts from the data before the explode. To compensate, spread
    the rows over all shuffle partitions and force a sort-merge join.
    """
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys).hint("merge")


def join_on_hamming_distance_one(
    left: DataFrame, left_col: str, right: DataFrame, right_col: str
) -> DataFrame:
    """Join two tables of distinct strings on pairs that differ in exactly one position.

    Such strings are equal after masking that position, and no other. The number of strings that
    share a signature is bounded by the alphabet size, so no signature becomes a hot key.
    """

    def mask_each_position(df: DataFrame, text_col: str) -> DataFrame:
        position = F.col("position")
        remainder = F.concat(
            F.left(text_col, position - 1), F.substr(text_col, position + 1)
        )
        return (
            prepare_for_signature_join(df.filter(F.col(text_col) != ""), text_col)
            .withColumn("position", F.explode(F.sequence(F.lit(1), F.length(text_col))))
            .withColumn("rest", remainder)
        )

    return (
        mask_each_position(left, left_col)
        .join(mask_each_position(right, right_col), ["position", "rest"])
        .filter(F.col(left_col) != F.col(right_col))
        .drop("position", "rest")
    )


def with_edit_signatures(df: DataFrame, group_col: str, text_col: str) -> DataFrame:
    """Emit one row per `signature`, so that a group's strings within `MAX_EDITS` edits share one.

    Long strings use segment signatures. A very frequent segment, such as a common prefix, is never
    used: its strings fall back to deletion signatures, as short strings do. This bounds a string's
    false-positive candidates by its length rather than by the size of its group.
    """
    length = F.length(text_col)
    segments = (
        df.filter(length > _SHORT_TEXT_LENGTH)
        .withColumn(
            "signature",
            F.explode(F.array_distinct(_segment_signatures(F.col(text_col)))),
        )
        .withColumn("signature", F.xxhash64(group_col, "signature"))
    )
    is_common = (F.count("*") > F.pow(F.max(length), 2) / _SHORT_TEXT_LENGTH).alias(
        "is_common"
    )
    common_signatures = materialize(
        segments.groupBy("signature").agg(is_common).filter("is_common")
    )
    fallback_rows = lookup(
        segments, common_signatures, "signature", "left_semi"
    ).select(*df.columns)
    short_rows = df.filter(length <= _SHORT_TEXT_LENGTH + MAX_EDITS)
    deletion_input = prepare_for_signature_join(
        short_rows.union(fallback_rows), group_col, text_col
    ).distinct()
    rare_segments = lookup(segments, common_signatures, "signature", "left_anti")
    return rare_segments.unionByName(
        _with_deletion_signatures(deletion_input, group_col, text_col)
    )


def _with_deletion_signatures(
    df: DataFrame, group_col: str, text_col: str
) -> DataFrame:
    """Hash each variant with up to two characters deleted. Positions past the end are no-ops."""
    first_pos = F.col("first_gap")
    second_pos = F.col("second_gap")
    max_pos = F.length(text_col) + 2
    middle = F.substr(text_col, first_pos + 1, second_pos - first_pos - 1)
    remainder = F.concat(
        F.left(text_col, first_pos - 1), middle, F.substr(text_col, second_pos + 1)
    )
    return (
        df.withColumn("first_gap", F.explode(F.sequence(F.lit(1), max_pos - 1)))
        .withColumn("second_gap", F.explode(F.sequence(first_pos + 1, max_pos)))
        .select(*df.columns, F.xxhash64(group_col, remainder).alias("signature"))
    )


def _segment_signatures(text: Column) -> Column:
    """Hash the string's three segments and each substring that could match a shorter string's.

    Two edits leave one of three segments intact and shift it by at most two positions (Li, Deng,
    Wang and Feng, "Pass-Join", 2011).
    """
    num_segments = MAX_EDITS + 1
    num_shifts = 2 * MAX_EDITS + 1

    def hash_segments(size: Column) -> Column:
        def hash_segment(index: Column) -> Column:
            segment = F.floor(index / num_shifts)
            shift = index % num_shifts - MAX_EDITS
            return F.xxhash64(
                segment,
                F.substr(text, F.greatest(segment * size + shift, F.lit(0)) + 1, size),
            )

        return F.transform(
            F.sequence(F.lit(0), F.lit(num_segments * num_shifts - 1)), hash_segment
        )

    length = F.length(text)
    min_length = F.length(text) - MAX_EDITS
    return F.concat(
        hash_segments(F.floor(length / num_segments)),
        hash_segments(F.floor(min_length / num_segments)),
    )
