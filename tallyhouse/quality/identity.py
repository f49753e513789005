"""Identity resolution: find IDs, accounts and phones that likely belong to the same person."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import loosely
from tallyhouse.operators.frames import union_by_name
from tallyhouse.operators.graphs import connected_components
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.orders import filter_unlinked
from tallyhouse.operators.similarity import (
    MAX_EDITS,
    join_on_hamming_distance_one,
    with_edit_signatures,
)
from tallyhouse.storage.scratch import materialize

# Above this many distinct names per phone, block on edit signatures instead of comparing all pairs.
PHONE_SKEW_THRESHOLD = 16


def collated_customer_ids(customers: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return stored and incoming IDs that differ from another only in case, accents or padding."""
    stored_ids = customers.select("customer_id", F.lit(True).alias("is_stored"))
    id_variants = (
        union_by_name([stored_ids, incoming_df.select("customer_id")])
        .groupBy("customer_id")
        .agg((F.count("is_stored") > 0).alias("is_stored"))
        .withColumn("loose_id", loosely("customer_id"))
    )
    collision_groups = (
        id_variants.groupBy("loose_id")
        .agg(
            F.min("customer_id").alias("canonical_id"),
            F.count("*").alias("spelling_count"),
        )
        .filter(F.col("spelling_count") > 1)
    )
    # A hash join computes each ID's collation key once; a sort-merge join would per comparison.
    return id_variants.join(collision_groups.hint("shuffle_hash"), "loose_id").select(
        "customer_id", "canonical_id", "spelling_count", "is_stored"
    )


def customer_identity_groups(customers: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Assign each customer ID to a connected component, linking IDs that ever shared a phone."""
    pair_cols = ["customer_id", "mobile_number"]
    pairs = materialize(
        union_by_name(
            [customers.select(*pair_cols), incoming_df.select(*pair_cols)]
        ).distinct()
    )
    # Linking each ID to the phone's minimum ID connects them all without generating every pair.
    phones = (
        pairs.dropna()
        .groupBy("mobile_number")
        .agg(F.min("customer_id").alias("first_holder"))
    )
    edges = lookup(pairs, phones, "mobile_number", "inner").select(
        "customer_id", "first_holder"
    )
    components = connected_components(edges.toDF("a", "b"))

    members = (
        union_by_name(
            [
                pairs.select("customer_id"),
                phones.withColumnRenamed("first_holder", "customer_id"),
            ]
        )
        .groupBy("customer_id")
        .agg(F.count("mobile_number").alias("phones"))
        .join(components.toDF("customer_id", "component"), "customer_id", "left")
        .withColumn("component", F.coalesce("component", "customer_id"))
    )
    group_stats = members.groupBy("component").agg(
        F.min("customer_id").alias("group_id"),
        F.count("*").alias("id_count"),
        F.sum("phones").alias("phone_count"),
    )
    return lookup(members, group_stats, "component").select(
        "customer_id", "group_id", "id_count", "phone_count"
    )


def suggest_phone_matches(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Match unknown phones on unlinked orders to customers whose phone is at Hamming distance 1."""
    accounts = customers.filter(F.isnotnull("mobile_number")).select(
        "customer_id", F.col("mobile_number").alias("customer_phone")
    )
    known_phones = accounts.groupBy("customer_phone").agg(F.count("*").alias("holders"))
    unknown_phones = (
        filter_unlinked(orders)
        .groupBy(F.col("mobile_number").alias("order_phone"))
        .agg(F.count("*").alias("orders_count"))
        .join(
            known_phones, F.col("order_phone") == F.col("customer_phone"), "left_anti"
        )
    )
    matches = materialize(
        join_on_hamming_distance_one(
            unknown_phones, "order_phone", known_phones, "customer_phone"
        )
    )
    candidate_counts = matches.groupBy("order_phone").agg(
        F.sum("holders").alias("candidate_count")
    )
    return lookup(
        accounts,
        matches.join(candidate_counts, "order_phone"),
        "customer_phone",
        "inner",
    ).select(
        "order_phone",
        "customer_id",
        "customer_phone",
        "orders_count",
        "candidate_count",
    )


def duplicate_customers(
    customers: DataFrame, *, crowded: int = PHONE_SKEW_THRESHOLD
) -> DataFrame:
    """Return account pairs with phones within Hamming distance 1 and names within two edits."""
    profile = F.struct(
        F.col("mobile_number").alias("phone"), F.lower("customer_name").alias("name")
    )
    is_complete = (F.col("mobile_number") != "") & (F.col("customer_name") != "")
    accounts = customers.filter(is_complete).select(
        "customer_id", profile.alias("profile")
    )
    profiles = materialize(accounts.select("profile.*").distinct())
    name_distance = F.levenshtein("profile.name", "other.name", MAX_EDITS)
    matches = materialize(
        _generate_candidate_pairs(profiles, crowded)
        .withColumn("name_distance", name_distance)
        .withColumn("phone_distance", F.levenshtein("profile.phone", "other.phone", 1))
        .filter((F.col("name_distance") >= 0) & (F.col("phone_distance") >= 0))
    )
    left_id = F.col("customer_id")
    right_id = F.col("other_id")
    return (
        lookup(accounts, matches, "profile", "inner")
        .transform(lookup, accounts.toDF("other_id", "other"), "other", "inner")
        .filter((F.col("profile") != F.col("other")) | (left_id < right_id))
        .select(
            F.least(left_id, right_id).alias("customer_id"),
            F.greatest(left_id, right_id).alias("other_id"),
            "phone_distance",
            "name_distance",
        )
    )


def _generate_candidate_pairs(profiles: DataFrame, crowded: int) -> DataFrame:
    """Return candidate (`profile`, `other`) pairs whose phones are within Hamming distance 1.

    The result includes every such pair with similar names. If either phone has at most `crowded`
    names, all name combinations are generated, which is linear in the larger side. If both phones
    are skewed (e.g. placeholder numbers), only names that share an edit signature are paired.
    """
    phones = profiles.groupBy("phone").agg(F.count("*").alias("names"))
    other_phones = phones.toDF("other_phone", "other_names")
    phone_pairs = materialize(
        join_on_hamming_distance_one(phones, "phone", other_phones, "other_phone")
        .filter(F.struct("names", "phone") < F.struct("other_names", "other_phone"))
        .unionByName(
            phones.withColumns(
                {"other_phone": F.col("phone"), "other_names": F.col("names")}
            )
        )
        .select("phone", "other_phone", (F.col("names") > crowded).alias("is_crowded"))
    )
    left_profiles = lookup(profiles, phone_pairs, "phone", "inner").select(
        F.struct("phone", "name").alias("profile"), "other_phone", "name", "is_crowded"
    )
    right_profiles = lookup(
        profiles.toDF("other_phone", "name"),
        phone_pairs.select("other_phone", "is_crowded").distinct(),
        "other_phone",
        "inner",
    ).withColumn("profile", F.struct(F.col("other_phone").alias("phone"), "name"))

    join_inputs = materialize(
        union_by_name(
            [left_profiles, right_profiles.withColumn("is_host", F.lit(True))]
        )
    )
    signatures = union_by_name(
        [
            with_edit_signatures(
                join_inputs.filter("is_crowded"), "other_phone", "name"
            ),
            join_inputs.filter(~F.col("is_crowded")).withColumn(
                "signature", F.xxhash64("other_phone")
            ),
        ]
    )
    pairs = lookup(
        signatures.filter("is_host").select(
            F.col("profile").alias("other"), "signature"
        ),
        signatures.filter(F.isnull("is_host"))
        .select("profile", "signature")
        .hint("merge"),
        "signature",
        "inner",
    )
    is_canonical_pair = (F.col("profile.phone") != F.col("other.phone")) | (
        F.col("profile") <= F.col("other")
    )
    return pairs.filter(is_canonical_pair).select("profile", "other").distinct()
