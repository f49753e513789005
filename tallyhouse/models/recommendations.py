"""Recommend products that each customer has not yet purchased.

Products are clustered by label propagation over the customer-product graph: customers take the
most over-represented label among their products, and products that among their buyers. A
customer's score for a product is the number of products they bought in its cluster, times its
share of the cluster's purchases. Only each cluster's top-ranked products therefore need scoring,
so the cost scales linearly with the number of purchases, without sampling.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.times import timestamp_literal
from tallyhouse.operators.frames import union_by_name
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.orders import filter_dated_and_linked
from tallyhouse.operators.ranking import (
    count_before,
    top_n_per_group,
    with_running_aggregates,
)
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.storage.scratch import materialize

# Number of label propagation iterations. The clusters barely change after the second.
PASSES = 2
_RANKS_PER_ROW = 1000


def get_purchases(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return the customer, SKU and order timestamp of each purchased item."""
    linked_orders = filter_dated_and_linked(orders).select(
        "order_id", "customer_id", "order_date_time"
    )
    items_with_sku = items.filter(F.isnotnull("sku_id")).select(
        "id", "order_id", "sku_id"
    )
    return lookup(items_with_sku, linked_orders, "order_id", "inner").drop(
        "id", "order_id"
    )


def recommend_skus(
    purchases: DataFrame, cutoff: datetime, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` unpurchased products for each customer with a purchase before the cutoff.

    If a customer's own clusters yield too few candidates, fall back to the most popular products
    overall, which get negative scores.
    """
    interactions = materialize(
        purchases.filter(F.col("order_date_time") < timestamp_literal(cutoff))
        .select("customer_id", "sku_id")
        .distinct()
    )
    product_counts = materialize(
        interactions.groupBy("customer_id").agg(F.count("*").alias("products"))
    )
    product_clusters = _cluster_products(interactions, product_counts)
    affinities = (
        lookup(
            interactions, product_clusters.select("sku_id", "group"), "sku_id", "inner"
        )
        .groupBy("customer_id", "group")
        .agg(F.count("*").alias("products"))
    )
    # Add a global cluster of all products and customers for the popularity fallback.
    global_cluster_columns = {"group": F.lit(""), "is_whole": F.lit(True)}
    cluster_key = F.struct("group", F.isnotnull("is_whole").alias("is_whole"))
    affinities, product_popularity = (
        union_by_name(
            [per_cluster, overall.withColumns(global_cluster_columns)]
        ).withColumn("chart", cluster_key)
        for per_cluster, overall in [
            (affinities, product_counts),
            (product_clusters, product_clusters),
        ]
    )
    score = F.when(F.col("chart.is_whole"), -1.0 - F.col("rank")).otherwise(
        F.col("products") * F.col("share")
    )
    candidates = (
        union_by_name(
            [
                _top_ranked_candidates(
                    affinities, product_popularity, top_n
                ).withColumn("score", score),
                interactions,
            ]
        )
        .groupBy("customer_id", "sku_id")
        .agg(
            F.max("score").alias("score"),
            F.bool_or(F.isnull("score")).alias("is_owned"),
        )
        .filter(~F.col("is_owned"))
    )
    return top_n_per_group(
        candidates, ["customer_id"], [F.desc("score"), "sku_id"], top_n
    ).select("customer_id", "place", "sku_id", "score")


def count_hits(
    recommendations: DataFrame, purchases: DataFrame, cutoff: datetime
) -> int:
    """Count the recommended products that the customer purchased at or after the cutoff."""
    join_keys = ["customer_id", "sku_id"]
    holdout_data = (
        purchases.filter(F.col("order_date_time") >= timestamp_literal(cutoff))
        .select(*join_keys)
        .distinct()
    )
    return recommendations.join(holdout_data, join_keys, "left_semi").count()


def _cluster_products(interactions: DataFrame, product_counts: DataFrame) -> DataFrame:
    """Return each product's cluster (`group`), `buyers` count and `share` of the cluster total."""
    # Down-weight customers who buy many products, as they carry little signal. Integer weights
    # keep the sums independent of row order.
    weight = F.ceil(1000 / F.sqrt("products")).alias("weight")
    edges = materialize(
        lookup(interactions, product_counts, "customer_id").select(
            *interactions.columns, weight
        )
    )
    popularity = materialize(
        edges.groupBy("sku_id").agg(
            F.count("*").alias("buyers"), F.sum("weight").alias("volume")
        )
    )
    total_weight = popularity.agg(F.sum("volume")).first()[0]
    customer_labels = (
        lookup(edges, popularity, "sku_id")
        .groupBy("customer_id")
        .agg(
            F.max(F.struct("volume", "sku_id"))["sku_id"].alias("group"),
            F.sum("weight").alias("volume"),
        )
    )
    product_labels = _propagate_labels(
        edges, materialize(customer_labels), "customer_id", "sku_id", total_weight
    )
    for _ in range(PASSES - 1):
        customer_labels = _propagate_labels(
            edges, product_labels, "sku_id", "customer_id", total_weight
        )
        product_labels = _propagate_labels(
            edges, customer_labels, "customer_id", "sku_id", total_weight
        )

    buyer_counts = materialize(
        product_labels.drop("volume").join(popularity.drop("volume"), "sku_id")
    )
    cluster_totals = buyer_counts.groupBy("group").agg(
        F.sum("buyers").alias("all_buyers")
    )
    share = (F.col("buyers") / F.col("all_buyers")).alias("share")
    return materialize(
        lookup(buyer_counts, cluster_totals, "group").select(
            *buyer_counts.columns, share
        )
    )


def _propagate_labels(
    edges: DataFrame,
    source_labels: DataFrame,
    source_column: str,
    target_column: str,
    total_weight: int | None,
) -> DataFrame:
    """Assign each target the label whose share of its edge weight most exceeds the global share."""
    votes = (
        lookup(edges, source_labels.select(source_column, "group"), source_column)
        .groupBy(target_column, "group")
        .agg(F.sum("weight").alias("votes"))
    )
    global_shares = source_labels.groupBy("group").agg(
        (F.sum("volume") / total_weight).alias("usual")
    )
    weighted_degrees = edges.groupBy(target_column).agg(F.sum("weight").alias("volume"))
    excess_share = F.col("votes") / F.col("volume") - F.col("usual")
    return materialize(
        lookup(
            lookup(votes, global_shares, "group", stage=True),
            weighted_degrees,
            target_column,
        )
        .groupBy(target_column, "volume")
        .agg(F.max(F.struct(excess_share, "group"))["group"].alias("group"))
    )


def _top_ranked_candidates(
    affinities: DataFrame, product_popularity: DataFrame, top_n: int
) -> DataFrame:
    """Return enough top products per customer and cluster to include `top_n` unpurchased ones."""
    join_key = F.struct("chart", F.col("rank").cast("bigint").alias("rank")).alias(
        "position"
    )
    ranked_products = with_running_aggregates(
        product_popularity, ["chart"], [-F.col("buyers"), "sku_id"], rank=count_before()
    )
    chunk_start = F.col("first_rank")
    max_rank = F.col("products") + top_n - 1
    # Split long rank ranges into chunks and repartition before exploding them, to avoid skew.
    chunk_starts = F.sequence(F.lit(0), max_rank, F.lit(_RANKS_PER_ROW))
    candidate_ranks = (
        affinities.withColumn("first_rank", F.explode(chunk_starts))
        .repartition(
            get_shuffle_partitions(affinities.sparkSession),
            "customer_id",
            "chart",
            "first_rank",
        )
        .withColumn(
            "rank",
            F.explode(
                F.sequence(
                    chunk_start, F.least(chunk_start + _RANKS_PER_ROW - 1, max_rank)
                )
            ),
        )
        .select("customer_id", "products", "chart", "rank", join_key)
    )
    products_by_rank = ranked_products.select(join_key, "sku_id", "share")
    return lookup(candidate_ranks, products_by_rank, "position", "inner", stage=True)
