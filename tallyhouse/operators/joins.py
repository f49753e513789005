"""Skew-resistant joins for data where one key accounts for a large share of the rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.frames import is_plain_scan, is_broadcastable
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.storage.scratch import checkpoint, materialize

# Hot keys are detected by their frequency in a sample. The list is capped because it is broadcast.
SAMPLE_FRACTION = 0.01
MIN_SAMPLED_ROWS = 10
MAX_HOT_KEYS = 1000


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    how: str = "left",
    *,
    stage: bool = False
) -> DataFrame:
    """Equi-join a skewed fact table to a dimension table that has few rows per key.

    `how` is `left`, `inner`, `left_semi` or `left_anti`, and the result matches `facts.join`.
    The join key must not have a collation. Skew is handled by the cheapest applicable strategy:

    - Spark broadcasts a dimension within the broadcast threshold, so skew has no effect.
    - Facts scanned from storage are sampled, and hot or null keys are salted across many tasks.
      With `stage`, derived facts are first materialized to scratch storage and then salted. A scan
      joined only to small tables is not materialized, because computing it twice is cheaper.
    - Other derived facts rely on adaptive query execution (AQE) to split skewed partitions.
      AQE does so only if both sides come directly from a shuffle and no downstream step relies on
      the join's partitioning. A second join key ensures both, but does not itself reduce skew.
    """
    if is_broadcastable(dimension):
        return facts.join(dimension, key, how)
    if is_plain_scan(facts, small_joins=stage):
        left, right = _salt_hot_keys(facts, dimension, key)
    elif stage:
        left, right = _salt_hot_keys(materialize(facts), dimension, key)
    else:
        left, right = (
            df.withColumn("key_salt", F.hash(key)) for df in (facts, dimension)
        )
    return left.join(right, [key, "key_salt"], how).drop("key_salt")


def filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of a large table that match `keys`, joining on all columns of `keys`.

    Prefiltering before an outer or anti join avoids shuffling the whole table when the keys are
    small enough to broadcast, as is common for a daily load or a micro-batch.
    """
    return df.join(keys.distinct(), keys.columns, "left_semi")


def find_missing_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the distinct keys that have no match in a large table."""
    candidates = (
        filter_by_keys(df, keys)
        if is_broadcastable(keys) and not is_broadcastable(df)
        else df
    )
    return keys.distinct().join(candidates, keys.columns, "left_anti")


def _salt_hot_keys(
    facts: DataFrame, dimension: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Salt the fact rows of each hot key and replicate its dimension rows once per salt value."""
    num_partitions = get_shuffle_partitions(facts.sparkSession)
    hot_keys = F.broadcast(_detect_hot_keys(facts, key, num_partitions))
    num_salts = F.coalesce("key_spread", F.lit(1))
    salt = F.pmod(
        F.xxhash64(*facts.columns),
        F.when(F.isnull(key), num_partitions).otherwise(num_salts),
    )
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    return (
        facts.join(hot_keys, key, "left")
        .withColumn("key_salt", salt)
        .drop("key_spread"),
        dimension.join(hot_keys, key, "left")
        .withColumn("key_salt", all_salts)
        .drop("key_spread"),
    )


def _detect_hot_keys(facts: DataFrame, key: str, num_partitions: int) -> DataFrame:
    """Return the most frequent keys in a sample, with the number of salt values for each.

    The sample only affects partitioning. The result is checkpointed so that both sides of the
    join, and any retried task, see the same hot keys.
    """
    return checkpoint(
        facts.select(key)
        .dropna()
        .sample(SAMPLE_FRACTION, seed=0)
        .groupBy(key)
        .count()
        .filter(F.col("count") >= MIN_SAMPLED_ROWS)
        .orderBy(F.desc("count"), key)
        .limit(MAX_HOT_KEYS)
        .select(key, F.least("count", F.lit(4 * num_partitions)).alias("key_spread"))
    )
