"""Near-duplicate document detection using MinHash LSH.

The algorithm avoids all-pairs comparison within buckets without capping bucket size:

1. Deduplicate documents with identical shingle sets, using the smallest id as the representative.
2. Compare each bucket's members only with its hub (the most central member), first by signature,
   then on the full sets. This connects a group of near duplicates in linear time.
3. Skip buckets whose members are now all in one connected component. Run an exact similarity join
   on the members of the remaining buckets, excluding pairs that are already connected.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.batches import slice_batches
from tallyhouse.llm.columns import select_texts
from tallyhouse.llm.components import connected_components
from tallyhouse.llm.minhash import MinHash, set_digest
from tallyhouse.llm.selection import filter_by_ids, deduplicate_by_doc_id
from tallyhouse.operators.frames import union_by_name
from tallyhouse.operators.joins import lookup
from tallyhouse.storage.scratch import materialize

SIMILARITY_PERCENT = 75
# Prune pairs whose signature match count is this many standard deviations below the threshold.
_SIGNATURE_DEVIATIONS = 6


def group_near_duplicates(
    docs: DataFrame,
    threshold_pct: int = SIMILARITY_PERCENT,
    minhash: MinHash = MinHash(),
) -> DataFrame:
    """Group near duplicates, returning `doc_id`, `n_shingles`, `component_id` and `kept` per row.

    Documents share an edge if the Jaccard similarity of their shingle sets is at least
    `threshold_pct` percent. `component_id` is the smallest id in the connected component, and only
    that document is `kept`. Every edge is verified on the full sets; see `MinHash` for the false
    negative rate.

    Null texts and texts without words have no shingles and match nothing. Rows with a null id also
    match nothing and are kept with a null component. Rows that share an id are treated as one
    document with the edges of all their texts. Empty input returns no rows.
    """
    texts = select_texts(docs)
    sketches = materialize(_compute_sketches(texts, minhash))
    valid_sketches = sketches.filter(F.isnotnull("doc_id") & (F.col("n_shingles") > 0))
    representatives = materialize(
        valid_sketches.groupBy("digest", "n_shingles").agg(
            F.min("doc_id").alias("doc_id"),
            F.count("*").alias("copies"),
            F.first("buckets").alias("buckets"),
        )
    )
    members = materialize(_find_bucket_collisions(representatives))
    sets = materialize(_compute_shingle_sets(filter_by_ids(texts, members), minhash))

    hub_components = connected_components(
        _confirmed(_pair_with_bucket_hubs(members), sets, threshold_pct, minhash)
    )
    candidates = _prefix_candidates(
        sets.join(_find_unresolved_members(members, hub_components), "doc_id"),
        threshold_pct,
    )
    duplicate_digests = representatives.filter("copies > 1").select(
        "digest", F.col("doc_id").alias("b")
    )
    digests = valid_sketches.select("digest", F.col("doc_id").alias("a"))
    exact_matches = lookup(digests, duplicate_digests, "digest", "inner")
    edges = [
        hub_components.toDF("a", "b"),
        _confirmed(candidates, sets, threshold_pct, minhash),
        exact_matches,
    ]

    components = connected_components(union_by_name(edges)).withColumnRenamed(
        "node", "doc_id"
    )
    return sketches.join(components, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("root", "doc_id").alias("component_id"),
        F.isnull("root").alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold_pct: int = SIMILARITY_PERCENT,
    minhash: MinHash = MinHash(),
) -> DataFrame:
    """Keep the lowest-id document of each group, with all columns, deduplicated by `doc_id`."""
    duplicates = group_near_duplicates(docs, threshold_pct, minhash).filter(
        ~F.col("kept")
    )
    return filter_by_ids(deduplicate_by_doc_id(docs), duplicates, "left_anti")


def _compute_sketches(texts: DataFrame, minhash: MinHash) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, 1 << 19):
            sets = minhash.shingle_sets(batch["text"])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": list(map(len, sets)),
                    "digest": list(map(set_digest, sets)),
                    "buckets": list(minhash.buckets(minhash.signatures(sets))),
                }
            )

    return texts.mapInArrow(
        sketch_batches,
        "doc_id bigint, n_shingles bigint, digest binary, buckets array<bigint>",
    )


def _compute_shingle_sets(texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Compute the shingle set and MinHash signature of each distinct row.

    Sets are larger than the texts, so they are recomputed only for the documents that need them.
    """

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, 1 << 19):
            sets = minhash.shingle_sets(batch["text"])
            signatures = list(minhash.signatures(sets).view(np.int32))
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "signature": signatures, "shingles": sets}
            )

    schema = "doc_id bigint, signature array<int>, shingles array<bigint>"
    sets = texts.distinct().mapInArrow(shingle_batches, schema)
    return sets.withColumn("set_id", F.monotonically_increasing_id())


def _find_bucket_collisions(representatives: DataFrame) -> DataFrame:
    """Return `doc_id`, `bucket` and bucket `size` for members of buckets with multiple documents.

    `company` is the total size of a document's shared buckets. Among near duplicates, it is highest
    for the document with the fewest edits, which is also the most likely to match all the others.
    """
    doc_buckets = representatives.select("doc_id", F.explode("buckets").alias("bucket"))
    shared_buckets = (
        doc_buckets.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    )
    total_size = F.sum("size").over(Window.partitionBy("doc_id"))
    return lookup(
        doc_buckets, materialize(shared_buckets), "bucket", "inner"
    ).withColumn("company", total_size)


def _pair_with_bucket_hubs(members: DataFrame) -> DataFrame:
    """Pair each bucket member `a` with the bucket's hub `b`."""
    # Use the same tie-breaker in every band to limit the number of distinct hubs per document.
    rank = F.shiftleft("company", 20) + F.pmod(F.hash("doc_id"), 1 << 20)
    hubs = members.groupBy("bucket").agg(F.max_by("doc_id", rank).alias("b"))
    joined = lookup(members.select("bucket", "doc_id"), hubs, "bucket", "inner")
    return joined.select(F.col("doc_id").alias("a"), "b")


def _confirmed(
    pairs: DataFrame, sets: DataFrame, threshold_pct: int, minhash: MinHash
) -> DataFrame:
    """Return the pairs (`a`, `b`) that pass the signature prefilter and the exact Jaccard check."""

    def filter_pairs(
        candidates: DataFrame, column: str, condition: Column
    ) -> DataFrame:
        for side in ("a", "b"):
            values = sets.select(
                F.col("doc_id").alias(side), F.col(column).alias(f"of_{side}")
            )
            candidates = lookup(candidates, values, side, "inner")
        return candidates.filter(condition).select("a", "b")

    num_hashes = minhash.bands * minhash.rows
    threshold = threshold_pct / 100
    min_matches = num_hashes * threshold - _SIGNATURE_DEVIATIONS * math.sqrt(
        num_hashes * threshold * (1 - threshold)
    )
    num_matches = F.size(
        F.array_remove(F.zip_with("of_a", "of_b", lambda x, y: x == y), False)
    )
    overlap = F.size(F.array_intersect("of_a", "of_b")).cast("bigint")
    total_size = F.size("of_a").cast("bigint") + F.size("of_b")
    distinct_pairs = pairs.filter(F.col("a") != F.col("b")).distinct()
    prefiltered = filter_pairs(distinct_pairs, "signature", num_matches >= min_matches)
    return filter_pairs(
        prefiltered,
        "shingles",
        (100 + threshold_pct) * overlap >= threshold_pct * total_size,
    )


def _find_unresolved_members(
    members: DataFrame, hub_components: DataFrame
) -> DataFrame:
    """Return `doc_id` and `component` for members of buckets that may hold cross-component edges."""
    labeled_members = materialize(
        members.filter("size > 2")
        .join(hub_components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select("bucket", "doc_id", F.coalesce("root", "doc_id").alias("component"))
    )
    is_mixed = F.min("component") != F.max("component")
    mixed_buckets = (
        labeled_members.groupBy("bucket")
        .agg(is_mixed.alias("is_mixed"))
        .filter("is_mixed")
    )
    return (
        lookup(labeled_members, mixed_buckets, "bucket", "left_semi")
        .select("doc_id", "component")
        .distinct()
    )


def _prefix_candidates(sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Generate cross-component candidates (`a`, `b`) by prefix filtering, with no false negatives.

    With shingles sorted by ascending frequency, similar sets must have overlapping prefixes: from
    their first shared shingle on, both need enough shingles left to reach the threshold (Xiao et
    al., "Efficient Similarity Joins for Near Duplicate Detection", 2008). Common boilerplate sorts
    last, so it generates no candidates.
    """
    shingles = materialize(
        sets.select("set_id", "doc_id", "component", "shingles")
    ).select(
        "set_id",
        "doc_id",
        "component",
        F.size("shingles").cast("bigint").alias("size"),
        F.explode("shingles").alias("shingle"),
    )
    shared_shingles = shingles.groupBy("shingle").count().filter("count > 1")
    frequency_window = Window.partitionBy("set_id").orderBy(F.desc("count"), "shingle")
    suffix_length = F.row_number().over(frequency_window).cast("bigint")
    # Upper bound on the size of a matching set, assuming this is the first shared shingle.
    max_match_size = F.floor(
        (100 + threshold_pct) * suffix_length / threshold_pct
    ) - F.col("size")
    prefixes = materialize(
        lookup(shingles, shared_shingles, "shingle", "inner")
        .select("shingle", "doc_id", "component", "size", max_match_size.alias("reach"))
        .filter(100 * F.col("reach") >= threshold_pct * F.col("size"))
    )

    # Index the smaller set of each pair (`host_*`) and probe with the larger. Probes first join
    # per-component (`party`) aggregates, so pairs within one component are never generated.
    prefix_index = prefixes.filter("reach >= size").toDF(
        "shingle", "b", "party", "host_size", "host_reach"
    )
    component_bounds = prefix_index.groupBy("shingle", "party").agg(
        F.min("host_size").alias("host_size"), F.max("host_reach").alias("host_reach")
    )
    size_filter = F.expr("host_size <= least(size, reach) AND size <= host_reach")
    join_key = F.struct("shingle", "party").alias("place")
    probes = (
        lookup(prefixes, component_bounds, "shingle", "inner")
        .filter((F.col("component") != F.col("party")) & size_filter)
        .select(join_key, F.col("doc_id").alias("a"), "size", "reach")
    )
    candidates = lookup(
        probes,
        prefix_index.select(join_key, "b", "host_size", "host_reach"),
        "place",
        "inner",
    )
    return candidates.filter(size_filter).select("a", "b")
