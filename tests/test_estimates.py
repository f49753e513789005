"""Test that sketch-based estimates match exact results within their error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from tallyhouse.queries import reports
from tests import brute_force
from tests.awkward_data import generate_edge_case_tables, write_data_set
from tests.support import collect_rows, sample_dir, connect_duckdb, read_stored_rows


@pytest.fixture(scope="module", params=["sample", "awkward"])
def data_dir(request, spark, tmp_path_factory):
    if request.param == "sample":
        return sample_dir("sf0.01")
    return write_data_set(
        str(tmp_path_factory.mktemp("awkward")), generate_edge_case_tables(seed=4)
    )


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_monthly_distinct_counts(spark, data_dir):
    lines_by_period = {}
    for line, error in (
        brute_force.parse_line(row[3:])
        for row in read_stored_rows(data_dir, "order_feed")
    ):
        if not error and line[2]:
            for period in (line[2].isoformat()[:7], "all"):
                lines_by_period.setdefault(period, []).append(line[:2])
    estimates = {
        row[0]: row[1:]
        for row in collect_rows(reports.approx_monthly_trends(spark, data_dir))
    }
    assert estimates == {
        period: (
            len(lines),
            *(approx_count(len(set(values) - {None})) for values in zip(*lines)),
        )
        for period, lines in lines_by_period.items()
    }


def test_sliding_window_distinct_customers(spark, data_dir):
    exact = connect_duckdb(data_dir).sql("""
        SELECT order_date_time::DATE + age::INT, region, count(*), count(DISTINCT customer_id)
        FROM (SELECT *, unnest(range(30)) AS age FROM stored_orders)
        JOIN stored_customers USING (customer_id)
        WHERE order_date_time IS NOT NULL GROUP BY ALL""")
    estimates = {
        row[:2]: row[2:]
        for row in collect_rows(reports.approx_active_customers(spark, data_dir))
    }
    assert estimates == {
        row[:2]: (row[2], approx_count(row[3])) for row in exact.fetchall()
    }
    assert min(customer_count for _, customer_count in estimates.values()) >= 1


def test_quantiles_are_observed_totals_within_rank_error(spark, data_dir):
    exact = connect_duckdb(data_dir).sql("""
        SELECT region, list(order_total ORDER BY order_total)
        FROM stored_orders JOIN stored_customers USING (customer_id)
        WHERE order_total IS NOT NULL GROUP BY ALL""")
    totals_by_region = dict(exact.fetchall())
    for region, count, *quantiles in collect_rows(
        reports.approx_order_quantiles(spark, data_dir)
    ):
        totals = totals_by_region.pop(region)
        assert count == len(totals)
        for prob, value in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(totals, value) + 1
            max_rank = bisect_right(totals, value)
            tolerance = count / 1000 + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= prob * count <= max_rank + tolerance
            )
    assert not totals_by_region
