"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from tallyhouse.queries import audits, feeds, reports
from tallyhouse.sources.customer_csv import read_customer_csv
from tallyhouse.sources.landing import read_landing
from tests.support import sample_dir, write_files

# HotSpot does not JIT-compile methods whose bytecode exceeds this size.
HUGE_METHOD_BYTES = 8000


@pytest.fixture
def plan_of(cluster_like, capsys):
    def explain(query, mode="formatted", session=cluster_like):
        query(session, sample_dir("sf0.001")).explain(mode)
        return capsys.readouterr().out

    return explain


def test_top_spenders_pushes_down_date_filter_and_prunes_columns(plan_of):
    plan = plan_of(reports.top_spenders)
    assert "GreaterThanOrEqual(order_date_time,2024-12-02T00:00)" in plan
    assert "TakeOrderedAndProject" in plan
    assert not re.search(r"ReadSchema: .*(mobile_number|created_at)", plan)


def test_orders_are_aggregated_per_customer_before_join(plan_of):
    plan = plan_of(reports.regional_revenue, "simple")
    assert "partial_sum(order_total" in plan[plan.index("Join") :]


@pytest.mark.parametrize(
    "query",
    [
        reports.repeat_customers,
        reports.customer_value,
        reports.collated_regional_revenue,
        audits.reconcile_order_items,
        feeds.lines_to_orders,
        feeds.phone_match_rates,
    ],
)
def test_plan_has_no_broadcast_cartesian_python_or_single_partition_nodes(
    plan_of, query
):
    assert not re.search("Broadcast|Cartesian|Python|SinglePartition", plan_of(query))


@pytest.mark.parametrize("query", [reports.revenue_concentration, reports.reorder_gaps])
def test_running_total_windows_are_partitioned_by_block(plan_of, query):
    partition_columns = re.findall(
        r"windowspecdefinition\((\w+)#", plan_of(query, "simple")
    )
    assert set(partition_columns) == {"block", "block_group"}


@pytest.mark.parametrize(
    "query", [reports.top_skus_by_region, reports.daily_top_spenders]
)
def test_top_n_applies_partial_limit_before_shuffle(plan_of, query):
    assert re.search(r"WindowGroupLimit .* Partial", plan_of(query, "simple"))


@pytest.mark.parametrize(
    "query", [feeds.feed_lines, feeds.coerce_order_times, feeds.check_columns]
)
def test_parsing_codegen_stays_below_jit_method_limit(spark, plan_of, query):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", plan_of(query, "codegen", session)
    )
    assert 0 < max(map(int, method_sizes)) < HUGE_METHOD_BYTES


def test_reading_one_feed_skips_files_of_other_feeds(spark, tmp_path):
    files = read_landing(
        spark, write_files(tmp_path, {"a.csv": "customer_id\nA", "b.xml": "<o/>"})
    )
    (tmp_path / "b.xml").unlink()
    assert read_customer_csv(files).count() == 1
