"""Frequent itemset mining for products that are ordered together."""

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.frames import empty_table, union_by_name
from tallyhouse.operators.joins import lookup
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.storage.scratch import materialize

# Larger baskets skip pair enumeration and are only checked for candidate pairs from other baskets.
LARGE_BASKET_SIZE = 256

_FREQUENT_SETS_SCHEMA = (
    "sku_ids array<string>, set_size int, orders_count bigint, support double"
)


def frequent_sku_sets(
    items: DataFrame, one_in: int = 2000, min_count: int = 5
) -> DataFrame:
    """Find all sets of two or more SKUs in at least `min_count` baskets and `1 / one_in` of all.

    Frequent pairs are counted exactly first. A larger itemset is then represented by the pairs of
    its rarest product with each of the others. FP-growth therefore mines one short transaction of
    frequent pairs per basket and product, at the actual support threshold, and never processes a
    very large basket.
    """
    spark = items.sparkSession
    basket_items = materialize(items.select("order_id", "sku_id").dropna().distinct())
    num_baskets = basket_items.select("order_id").distinct().count()
    threshold = max(min_count, math.ceil(num_baskets / one_in))

    frequent_skus = (
        basket_items.groupBy("sku_id").count().filter(F.col("count") >= threshold)
    )
    product = F.struct("count", "sku_id").alias("product")
    frequent_items = materialize(
        lookup(basket_items, frequent_skus, "sku_id", "inner").select(
            "order_id", product
        )
    )
    transactions = materialize(
        _frequent_pairs(frequent_items, threshold)
        .groupBy("order_id", "pair.rarer")
        .agg(F.collect_list("pair").alias("items"))
    )
    if not (num_transactions := transactions.count()):
        return empty_table(spark, _FREQUENT_SETS_SCHEMA)

    # Subtract 0.5 so floating-point error cannot raise the minimum count by one.
    fp_growth = FPGrowth(
        minSupport=(threshold - 0.5) / num_transactions,
        numPartitions=get_shuffle_partitions(spark),
    )
    sku_ids = F.array_append("items.other", F.col("items.rarer")[0])
    return fp_growth.fit(transactions).freqItemsets.select(
        F.sort_array(sku_ids).alias("sku_ids"),
        F.size(sku_ids).alias("set_size"),
        F.col("freq").alias("orders_count"),
        (F.col("freq") / num_baskets).alias("support"),
    )


def _frequent_pairs(items: DataFrame, threshold: int) -> DataFrame:
    """Return one row per `order_id` and frequent `pair` in that order.

    With `n` large baskets excluded, a frequent pair must still occur in at least `threshold - n`
    of the remaining baskets. Only those candidate pairs are checked against the large baskets.
    """
    large_baskets = materialize(
        items.groupBy("order_id")
        .count()
        .filter(F.col("count") > LARGE_BASKET_SIZE)
        .orderBy(F.desc("count"), "order_id")
        .limit(threshold - 1)
    )
    regular_items = materialize(lookup(items, large_baskets, "order_id", "left_anti"))
    pair = F.struct(
        F.col("product.sku_id").alias("rarer"), F.col("partner.sku_id").alias("other")
    )
    regular_pairs = materialize(
        lookup(
            regular_items,
            regular_items.toDF("order_id", "partner"),
            "order_id",
            "inner",
        )
        .filter(F.col("product") < F.col("partner"))
        .select("order_id", pair.alias("pair"))
    )
    candidates = materialize(
        regular_pairs.groupBy("pair")
        .count()
        .filter(F.col("count") >= threshold - large_baskets.count())
    )

    large_basket_items = lookup(items, large_baskets, "order_id", "left_semi").select(
        "order_id", "product.sku_id"
    )
    large_basket_pairs = materialize(
        lookup(
            candidates.select("pair", "pair.*"),
            large_basket_items.toDF("order_id", "rarer"),
            "rarer",
            "inner",
        )
        .join(
            large_basket_items.toDF("order_id", "other"),
            ["order_id", "other"],
            "left_semi",
        )
        .select("order_id", "pair")
    )
    frequent_pairs = (
        union_by_name([candidates, large_basket_pairs.withColumn("count", F.lit(1))])
        .groupBy("pair")
        .agg(F.sum("count").alias("count"))
        .filter(F.col("count") >= threshold)
    )
    return lookup(
        union_by_name([regular_pairs, large_basket_pairs]),
        frequent_pairs,
        "pair",
        "left_semi",
    )
