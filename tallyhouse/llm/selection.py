"""Filter documents by id, broadcasting small id sets to avoid shuffling the text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.columns import sanitize_text
from tallyhouse.storage.scratch import materialize

# Maximum number of ids or row keys to broadcast. Larger sets fall back to a shuffle join.
MAX_BROADCAST_IDS = 500_000


def filter_by_ids(docs: DataFrame, ids: DataFrame, how: str = "left_semi") -> DataFrame:
    """Keep the documents whose `doc_id` is in `ids`, or exclude them if `how` is `left_anti`."""
    ids = _broadcast_if_small(ids.select("doc_id").dropna())
    return docs.join(ids, docs["doc_id"] == ids["doc_id"], how)


def row_key() -> Column:
    """Build a key from `doc_id` and a text hash to distinguish rows with null or duplicate ids."""
    return F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64(sanitize_text()).alias("text_hash"),
    )


def exclude_by_row_key(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Drop the documents whose row key appears in the `row_key` column of `excluded`."""
    keys = _broadcast_if_small(excluded.select("row_key"))
    return docs.join(keys, row_key() == keys["row_key"], "left_anti")


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Keep the first row in sort order for each `doc_id`. Rows with a null id are all kept."""
    counts = docs.select("doc_id").dropna().groupBy("doc_id").count()
    duplicate_ids = materialize(counts.filter("count > 1"))
    if duplicate_ids.isEmpty():
        return docs
    first_row = F.min(F.struct("*"))
    deduplicated = (
        filter_by_ids(docs, duplicate_ids)
        .groupBy("doc_id")
        .agg(first_row.alias("row"))
        .select("row.*")
    )
    return filter_by_ids(docs, duplicate_ids, "left_anti").unionByName(deduplicated)


def _broadcast_if_small(keys: DataFrame) -> DataFrame:
    keys = materialize(keys.distinct())
    return F.broadcast(keys) if keys.count() <= MAX_BROADCAST_IDS else keys
