"""Tests that skew-handling operators return exact results and spread hot keys across partitions."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.cleaning import clean_customers
from tallyhouse.operators.customers import route_rows, upsert_customers
from tallyhouse.operators.ids import MAX_ID, MIN_ID, with_new_ids
from tallyhouse.operators.joins import find_missing_keys, lookup
from tallyhouse.operators.ranking import (
    count_before,
    max_before,
    min_after,
    sum_after,
    with_running_aggregates,
)
from tallyhouse.quality.identity import _generate_candidate_pairs, duplicate_customers
from tallyhouse.reports.lines import repeat_customers
from tallyhouse.schemas import CUSTOMERS
from tests.brute_force import Warehouse
from tests.expected import find_near_duplicates
from tests.support import (
    assert_same_rows,
    count_spark_jobs,
    largest_partition_fraction,
    collect_rows,
    create_df,
)


def skewed_facts(spark, num_rows):
    """Build a fact table where half of the rows share one key and a quarter have a null key."""
    key = F.when(F.col("id") % 2 == 0, 0).when(F.col("id") % 4 == 1, F.col("id") % 50)
    return spark.range(num_rows).withColumn("key", key)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(cluster_like, how):
    facts = skewed_facts(cluster_like, 6000)
    dimension = create_df(
        cluster_like,
        "key bigint, label string",
        [(0, "a"), (0, "b"), (5, "c"), (None, "d")],
    )
    assert_same_rows(
        lookup(facts, dimension, "key", how),
        collect_rows(facts.join(dimension, "key", how)),
    )


@pytest.mark.parametrize("is_computed", [False, True])
def test_lookup_spreads_hot_and_null_keys_across_partitions(cluster_like, is_computed):
    facts = skewed_facts(cluster_like, 20_000)
    facts = facts.distinct() if is_computed else facts
    dimension = facts.groupBy("key").agg(F.max("id").alias("top"))
    joined = lookup(facts, dimension, "key", stage=is_computed).filter(
        F.coalesce("top", "id") >= 0
    )
    assert largest_partition_fraction(joined) < 0.4


def test_lookup_uses_aqe_skew_join_for_computed_facts(cluster_like, capsys):
    session = cluster_like.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "2")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    facts = skewed_facts(session, 20_000).distinct()
    dimension = facts.groupBy("key").agg(F.max("id").alias("top"))
    totals = lookup(facts, dimension, "key").groupBy("key").sum("top", "id")
    assert_same_rows(
        totals,
        collect_rows(
            facts.join(dimension, "key", "left").groupBy("key").sum("top", "id")
        ),
    )
    totals.explain()
    assert "skew=true" in capsys.readouterr().out


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates_carry_across_blocks(cluster_like, keys):
    facts = skewed_facts(cluster_like, 400)
    result = with_running_aggregates(
        facts,
        keys,
        ["id"],
        earlier=count_before(),
        previous=max_before(F.col("id")),
        following=min_after(F.col("id")),
        rest=sum_after(F.col("id")),
    )
    groups = defaultdict(list)
    for row in sorted(collect_rows(facts)):
        groups[row[1] if keys else None].append(row)
    expected = []
    for rows in groups.values():
        ids = [None, *(row[0] for row in rows), None]
        expected += [
            (*row, n, ids[n], ids[n + 2], sum(ids[n + 2 : -1]))
            for n, row in enumerate(rows)
        ]
    assert_same_rows(result, expected)


def assert_upsert_matches_sequential(spark, stored, incoming, task_rows):
    reference = Warehouse({row[0]: row[1:] for row in stored})
    for seq, row in enumerate(incoming):
        reference.add_customer(seq, row)
    customers = create_df(spark, CUSTOMERS, stored)
    incoming_df = create_df(
        spark,
        f"seq bigint, {CUSTOMERS}",
        [(seq, *row) for seq, row in enumerate(incoming)],
    )
    routed = route_rows(customers, clean_customers(incoming_df), task_rows=task_rows)
    assert_same_rows(
        upsert_customers(customers, routed),
        [
            (key, *values, reference.applied_rows[key])
            for key, values in reference.customers.items()
        ],
    )
    assert_same_rows(
        routed.select("seq", "error").dropna(),
        [dead_letter[1:] for dead_letter in reference.letters],
    )


@pytest.mark.parametrize(
    "task_rows", [10_000, 40, 1], ids=["replay", "mixed", "shuffles"]
)
def test_customer_upsert_matches_sequential_reference(spark, task_rows):
    rng, stored, incoming = random.Random(5), [], []
    for group in range(1, 41):
        ids = [f"{group}-{n}" for n in range(rng.randint(2, 7))]
        phones = [f"{group}x{n}" for n in range(rng.randint(1, 5))] + [None]
        stored += [
            (key, "old", rng.choice(phones), None)
            for key in rng.sample(ids, len(ids) // 2)
        ]
        incoming += [
            (rng.choice(ids), str(n), rng.choice(phones), "r") for n in range(12)
        ]
    placeholder_rows = [(f"new{n}", "name", "999", "r") for n in range(200)]
    incoming += [
        *placeholder_rows,
        *((f"new{n}", "name", f"7{n}", "r") for n in range(0, 200, 4)),
    ]
    rng.shuffle(incoming)
    assert_upsert_matches_sequential(spark, stored, incoming, task_rows)


@pytest.mark.parametrize("head_moves", [True, False])
def test_upsert_resolves_chained_phone_reassignments(spark, head_moves):
    stored = [(f"C{n}", "old", f"1{n}", "r") for n in range(5)]
    incoming = [(f"C{n}", "new", f"1{n - 1}", "r") for n in range(1, 5)]
    head_update = [("C0", "new", None, "r")] if head_moves else []
    assert_upsert_matches_sequential(spark, stored, head_update + incoming, task_rows=2)


def test_job_count_does_not_scale_with_chain_length_on_placeholder_phone(spark):
    def count_upsert_jobs(chain_length):
        stored = [("owner", "old", "999", "r")]
        stored += [(f"C{n}", "old", f"1{n}", "r") for n in range(chain_length + 1)]
        incoming = [(f"new{n}", "name", "999", "r") for n in range(900)]
        incoming += [("C0", "new", "999", "r"), ("C0", "new", None, "r")]
        incoming += [(f"C{n + 1}", "new", f"1{n}", "r") for n in range(chain_length)]
        incoming += [(f"new{n}", "name", f"7{n}", "r") for n in range(1600)]
        return count_spark_jobs(
            spark,
            lambda: assert_upsert_matches_sequential(
                spark, stored, incoming, task_rows=500
            ),
        )

    assert count_upsert_jobs(200) <= count_upsert_jobs(2) + 5


def test_upsert_and_missing_keys_with_small_batch_and_large_table(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "2k")
    stored = [(f"C{n}", "old", f"1{n // 2}", "r") for n in range(400)]
    incoming = [("C0", "a", "7", "r"), ("new", "b", "10", "r"), ("C5", "c", "10", "r")]
    assert_upsert_matches_sequential(session, stored, incoming, task_rows=100)

    keys = create_df(session, "customer_id string", [("C1",), ("new",), ("new",)])
    assert collect_rows(
        find_missing_keys(create_df(session, CUSTOMERS, stored), keys)
    ) == [("new",)]


@pytest.mark.parametrize("size, phones", [(50_000, 8), (10_000, 20)])
def test_repeat_customers_avoids_join_explosion_on_placeholder_phones(
    spark, size, phones
):
    key = F.col("id").cast("string")
    phone = F.explode(F.lit(["9" * digits for digits in range(phones)])).alias(
        "mobile_number"
    )
    customers = spark.range(size).select(key.alias("customer_id"), phone)
    lines = spark.range(size).select(key.alias("order_id"), phone)
    counts = repeat_customers(customers, lines).groupBy("orders_count").count()
    assert collect_rows(counts) == [(size, size)]


@pytest.mark.parametrize("crowded", [1000, 1])
def test_finds_all_near_duplicates_with_skewed_phones(spark, crowded):
    rng, rows = random.Random(2), []
    for length in (1, 3, 12, 31, 32, 33, 34, 35, 36, 50):
        base_name = rng.choices("abcé😀", k=length)
        for _ in range(12):
            name = list(base_name)
            for _ in range(rng.randint(0, 2)):
                pos = rng.randint(0, len(name))
                name[pos : pos + rng.randint(0, 1)] = rng.choice(["", "A", "x"])
            rows.append(
                (
                    f"C{len(rows)}",
                    "".join(name),
                    rng.choice(["11", "11", "12", "22"]),
                    None,
                )
            )
    duplicates = duplicate_customers(create_df(spark, CUSTOMERS, rows), crowded=crowded)
    assert_same_rows(duplicates, find_near_duplicates(rows))


def test_common_name_prefix_does_not_inflate_candidate_pairs(spark):
    rng = random.Random(4)
    names = [
        "international trading company " + f"{rng.getrandbits(32):08x}"
        for _ in range(400)
    ]
    name_variants = [f"x{name[1:-1]}" for name in names[:10]]
    rows = [
        (f"C{n:03}", name, "999", None) for n, name in enumerate(names + name_variants)
    ]
    duplicates = duplicate_customers(create_df(spark, CUSTOMERS, rows))
    assert_same_rows(duplicates, [(f"C{n:03}", f"C{400 + n}", 0, 2) for n in range(10)])
    profiles = create_df(
        spark, "phone string, name string", [("999", name) for name in names]
    )
    assert _generate_candidate_pairs(profiles, crowded=16).count() < 2 * len(names)


@pytest.mark.parametrize(
    "stored, positions",
    [
        ([], [5, -3]),
        ([7, -9], [0, 10**12]),
        ([MAX_ID, MIN_ID, 0], [1, 2, 3]),
        ([1], [MIN_ID, MAX_ID]),
    ],
)
def test_new_ids_are_unique_at_range_boundaries(spark, stored, positions):
    df = create_df(spark, "seq bigint", zip(positions))
    ids = [
        row.id
        for row in with_new_ids(
            df, create_df(spark, "id bigint", zip(stored))
        ).collect()
    ]
    assert len(set(ids) - set(stored) - {None}) == len(positions)
