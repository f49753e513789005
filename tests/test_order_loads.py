"""Tests that order loads avoid redundant work. All lines, ids and phone numbers are synthetic."""

import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tallyhouse import schemas
from tallyhouse.functions import times
from tallyhouse.operators import joins
from tallyhouse.plans import load
from tallyhouse.storage.scratch import materialize
from tallyhouse.storage.tables import Snapshot, TableStore
from tallyhouse.streaming import loads
from tallyhouse.streaming.replay import replay
from tests.support import (
    assert_same_rows,
    largest_partition_fraction,
    collect_rows,
    create_df,
)
from tests.test_query_plans import HUGE_METHOD_BYTES
from tests.test_spellings import RUN_TIMESTAMP, feed


@pytest.fixture
def staged(monkeypatch):
    """Record each DataFrame that the load steps materialize, along with its row count."""
    materialized = []

    def materialize_spy(df, **options):
        result = materialize(df, **options)
        materialized.append((df, result.count()))
        return result

    monkeypatch.setattr(load, "materialize", materialize_spy)
    return materialized


def test_order_stream_materializes_only_headers_and_rejects(spark, store, staged):
    lines = feed(spark, *((1, "R1", "", total) for total in "123x"), (2, "r1", "", "2"))
    replay(lambda df: loads.upsert_orders(df, store, loose_ids=True), [lines])
    assert_same_rows(
        store.read("orders").select("order_id", "order_total"), [("R1", 2)]
    )
    assert_same_rows(
        store.read("dead_letter").select("error_message"), [("bad_amount",)]
    )
    assert [count for _, count in staged] == [3]


def test_single_pass_staging_matches_two_pass_headers_and_rejects(spark):
    ids = ["1", "R1", None, "x" * 65]
    feed_df = feed(
        spark, *((1, key, "2025-10-12", total) for key in ids for total in "1xx2")
    )
    duplicated_df = feed_df.union(feed_df)
    lines = load.stage_lines(duplicated_df)
    expected = load.stage_orders(lines)
    headers, rejects = load.stage_orders_with_rejects(duplicated_df)
    assert_same_rows(headers, collect_rows(expected.drop("line_sum")))
    for stage, expected_rejects in (
        load.line_rejects(lines) | load.order_rejects(expected)
    ).items():
        assert_same_rows(rejects[stage], collect_rows(expected_rejects))


def test_single_pass_codegen_stays_below_jit_method_limit(spark, staged, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    load.stage_orders_with_rejects(materialize(feed(session, (1, "R1", "", "1"))))
    staged[0][0].explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert 0 < max(map(int, method_sizes)) < HUGE_METHOD_BYTES


def test_only_small_batches_use_file_pruning(cluster_like, tmp_path, monkeypatch):
    tables = (
        TableStore(cluster_like, str(tmp_path)).initialize(schemas.WAREHOUSE).snapshot()
    )

    def load_batch(*lines):
        load.store_orders(
            tables,
            load.stage_orders(load.stage_lines(build_feed(lines))),
            RUN_TIMESTAMP,
        )
        return set(tables.read("orders").inputFiles())

    def build_feed(orders):
        return feed(
            cluster_like, *((1, f"R{n}", "", str(total)) for n, total in orders)
        )

    load_batch((0, 7))
    with monkeypatch.context() as patched:
        patched.delattr(Snapshot, "_files_holding")
        files = load_batch(*((n, n) for n in range(8000)))
    assert files < load_batch((8000, 8000))
    totals = tables.read("orders").select("order_id", "order_total")
    assert_same_rows(totals, [(f"R{n}", n) for n in range(8001)])


def test_facts_joined_to_small_table_are_salted_without_materializing(
    cluster_like, monkeypatch
):
    session = cluster_like.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "100")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    stored = session.range(20_000).withColumn("key", F.col("id") % 2 * F.col("id"))
    facts = stored.join(session.range(3).withColumn("mark", F.col("id")), "id", "left")
    dimension = session.range(20_000).select(
        F.col("id").alias("key"), F.col("id").alias("value")
    )
    monkeypatch.delattr(joins, "materialize")
    joined = joins.lookup(facts, dimension, "key", stage=True)
    assert_same_rows(joined, collect_rows(facts.join(dimension, "key", "left")))
    assert largest_partition_fraction(joined) < 0.4


def test_common_utc_offset_formats_use_fast_parsing_path(spark, monkeypatch):
    monkeypatch.setattr(times, "_iso_date", lambda text: F.lit(None).cast("date"))
    cases = {
        "2025-01-01T01:17:58+05:30": datetime(2024, 12, 31, 19, 47, 58),
        "2024-03-10 02:00:00.25-00:30": datetime(2024, 3, 10, 2, 30, 0, 250_000),
        "2025-02-30T00:00:00+01:00": None,
    }
    df = create_df(spark, "text string", zip(cases))
    assert_same_rows(
        df.select("text", times.parse_iso_time(F.col("text"))), cases.items()
    )
