"""Key matching that ignores case, accents and trailing spaces, like a database collation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import loosely
from tallyhouse.operators.frames import is_broadcastable, union_by_name
from tallyhouse.operators.joins import SAMPLE_FRACTION, lookup
from tallyhouse.storage.scratch import materialize, materialize_with_count

# Printable ASCII strings are equivalent only if they match apart from case and trailing spaces.
_PRINTABLE_ASCII = r"^[ -~]*+\z"
# Above this fraction of irregular keys, prefiltering to their equivalents is not worth the cost.
_RARE_FRACTION = 0.1


def canonicalize_keys(
    rows: DataFrame, existing: DataFrame, key: str, order_by: str
) -> DataFrame:
    """Replace each row's key with its canonical form and keep the original as `spelling`.

    The canonical form is the smallest equivalent key in `existing` or, if there is none, the first
    equivalent key in `rows` by `order_by`, which must not be null.
    """
    all_keys = union_by_name([existing.select(key), rows.select(key, order_by)]).dropna(
        subset=key
    )
    candidates = _filter_variant_candidates(all_keys, key)
    variants = (
        lookup(candidates, find_ambiguous_keys(candidates, key), key, "left_semi")
        .groupBy(key)
        .agg(F.min(F.struct(order_by, key)).alias("claim"))
        .withColumn("loose_key", loosely(key))
    )
    canonical_keys = variants.groupBy("loose_key").agg(
        F.min("claim")[key].alias("meaning")
    )
    # A hash join computes each collation key once; a sort would recompute it for every comparison.
    key_mapping = (
        variants.join(canonical_keys.hint("shuffle_hash"), "loose_key")
        .filter(F.col(key) != F.col("meaning"))
        .select(key, "meaning")
    )
    return (
        lookup(rows, materialize(key_mapping), key)
        .withColumns({"spelling": F.col(key), key: F.coalesce("meaning", key)})
        .select(*rows.columns, "spelling")
    )


def find_ambiguous_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return the distinct keys that may be equivalent to another key, with no false negatives.

    Grouping by a collation is slow because it collates each key many times. Instead, ASCII keys
    are matched in lowercase, and the collation is only used to find equivalents of the other keys.
    """
    keys = materialize(rows.select(key).dropna().distinct())
    hashed_keys = keys.withColumn("fold", F.xxhash64(_normalize_key(key)))
    duplicate_hashes = materialize(
        hashed_keys.groupBy("fold").count().filter("count > 1").select("fold")
    )
    ambiguous = hashed_keys.join(
        _hint_hash_join(duplicate_hashes), "fold", "left_semi"
    ).select(key)

    non_ascii, non_ascii_count = materialize_with_count(
        keys.filter(~F.col(key).rlike(_PRINTABLE_ASCII))
    )
    if non_ascii_count:
        is_equivalent = loosely(key) == loosely("other")
        ambiguous = ambiguous.union(
            keys.join(
                _hint_hash_join(non_ascii.toDF("other")), is_equivalent, "left_semi"
            )
        )
    return materialize(ambiguous.distinct())


def _filter_variant_candidates(rows: DataFrame, key: str) -> DataFrame:
    """Return a superset of the rows whose key has a variant, avoiding a shuffle if there are few.

    Among equivalent keys, at most one is trimmed printable ASCII in the dominant case, so every
    collision involves an irregular key. A sample picks the case, which only affects performance.
    """
    mismatch_conditions = [
        F.col(key) != to_case(F.rtrim(key)) for to_case in (F.upper, F.lower)
    ]
    sample = rows.sample(SAMPLE_FRACTION, seed=0)
    sample_size, *mismatches = sample.agg(
        F.count("*"), *map(F.count_if, mismatch_conditions)
    ).first()
    if min(mismatches) > _RARE_FRACTION * sample_size:
        return rows
    is_non_ascii = ~F.col(key).rlike(_PRINTABLE_ASCII)
    irregular = materialize(
        rows.select(key)
        .filter(mismatch_conditions[mismatches.index(min(mismatches))] | is_non_ascii)
        .distinct()
    )
    normalize = _normalize_key if irregular.filter(is_non_ascii).isEmpty() else loosely
    is_equivalent = normalize(key) == normalize("unusual")
    return materialize(
        rows.join(
            _hint_hash_join(irregular.toDF("unusual")), is_equivalent, "left_semi"
        )
    )


def _normalize_key(key: str) -> Column:
    return F.lower(F.rtrim(key))


def _hint_hash_join(side: DataFrame) -> DataFrame:
    """Make this DataFrame the build side of a hash join, whether or not it can be broadcast."""
    return side if is_broadcastable(side) else side.hint("shuffle_hash")
