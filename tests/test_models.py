"""Tests for model accuracy against baselines on held-out orders, data leakage and edge cases."""

import math
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.functions.times import timestamp_literal
from tallyhouse.models import forecast, prices, recommendations, repeat_orders
from tallyhouse.models.baskets import frequent_sku_sets
from tallyhouse.queries import models
from tallyhouse.queries.models import LAST_MONTH, LAST_QUARTER
from tallyhouse.sources.dataset import read_stored
from tests.awkward_data import generate_edge_case_tables, write_data_set
from tests.support import (
    assert_same_rows,
    collect_rows,
    sample_dir,
    connect_duckdb,
    create_df,
)

QUERIES = (
    models.predict_repeat_orders,
    models.segment_customers,
    models.forecast_daily_orders,
    models.recommend_skus,
    models.estimate_sku_prices,
)


def run_all_queries(spark, data_dir):
    with ThreadPoolExecutor(len(QUERIES)) as pool:
        return dict(
            zip(QUERIES, pool.map(lambda query: query(spark, data_dir), QUERIES))
        )


@pytest.fixture(scope="module")
def sample():
    return sample_dir("sf0.01")


@pytest.fixture(scope="module")
def learned(spark, sample):
    return run_all_queries(spark, sample)


def area_under_roc(scores, labels):
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def get_purchase_sets(data_dir):
    """Return the SKUs each customer bought before the cutoff, and those bought on or after it."""
    purchase_sets = defaultdict(set), defaultdict(set)
    purchases = connect_duckdb(data_dir).sql(f"""
        SELECT customer_id, sku_id, order_date_time >= '{LAST_QUARTER}'
        FROM stored_orders JOIN stored_order_items USING (order_id)""")
    for customer, sku, is_holdout in purchases.fetchall():
        if None not in (customer, sku, is_holdout):
            purchase_sets[is_holdout][customer].add(sku)
    return purchase_sets


def assert_lists_are_complete(recommended, purchased):
    catalogue = set().union(*purchased.values())
    entries_by_customer = defaultdict(list)
    for customer, *entry in sorted(collect_rows(recommended)):
        entries_by_customer[customer].append(entry)
    assert set(entries_by_customer) == {
        customer for customer in purchased if purchased[customer] != catalogue
    }
    for customer, entries in entries_by_customer.items():
        ranks, skus, scores = zip(*entries)
        candidates = catalogue - purchased[customer]
        assert ranks == tuple(range(1, min(10, len(candidates)) + 1))
        assert len(set(skus) & candidates) == len(skus)
        assert list(scores) == sorted(scores, reverse=True)


def test_repeat_order_model_is_comparable_to_recency_and_beats_constant_baseline(
    learned, sample
):
    predictions = learned[models.predict_repeat_orders]
    actuals = connect_duckdb(sample).sql(f"""
        SELECT customer_id, max(order_date_time) FILTER (is_past) AS latest,
               count(*) FILTER (is_past) AS earlier, bool_or(NOT is_past) AS again
        FROM (SELECT *, order_date_time < '{LAST_QUARTER}' AS is_past FROM stored_orders)
        WHERE customer_id IS NOT NULL AND order_date_time < '2024-12-30'
        GROUP BY ALL HAVING earlier > 0""")
    pdf = predictions.toPandas().merge(actuals.df(), how="outer")
    assert (pdf.orders_before == pdf.earlier).all() and (
        pdf.ordered_again == pdf.again
    ).all()
    auc = area_under_roc(pdf.probability, pdf.again)
    assert auc >= area_under_roc(pdf.latest, pdf.again) - 0.03
    metrics = repeat_orders.evaluate_predictions(predictions)
    assert metrics.area_under_roc == pytest.approx(auc, abs=0.002)
    assert metrics.squared_error == pytest.approx(
        ((pdf.probability - pdf.again) ** 2).mean()
    )
    assert metrics.squared_error < metrics.constant_squared_error


def test_segments_are_compact_and_rfm_features_are_exact(learned, sample):
    expected = connect_duckdb(sample).sql("""
        SELECT customer_id, DATE '2025-01-01' - max(order_date_time)::DATE, count(*),
               coalesce(sum(order_total), 0)
        FROM stored_orders WHERE customer_id IS NOT NULL AND order_date_time < '2025-01-01'
        GROUP BY customer_id""")
    assert_same_rows(
        learned[models.segment_customers].drop("segment"), expected.fetchall()
    )
    pdf = learned[models.segment_customers].toPandas()
    features = np.log1p(
        pdf[["recency_days", "orders_count", "total_spent"]].astype(float).clip(0)
    )
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(pdf.segment).mean()
    distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert distances[np.arange(len(pdf)), pdf.segment].sum() <= 0.4 * features.size
    assert (distances.argmin(axis=1) == pdf.segment).mean() >= 0.95


def test_forecast_beats_recent_mean_baseline(spark):
    data_dir = sample_dir("sf0.1")
    pdf = models.forecast_daily_orders(spark, data_dir).toPandas()
    order_stats = connect_duckdb(data_dir).sql("""
        SELECT count(*) FILTER (order_date_time < '2024-12-01') / 28,
               count(*) FILTER (order_date_time >= '2024-12-01')
        FROM stored_orders JOIN stored_customers USING (customer_id)
        WHERE order_date_time >= '2024-11-03' AND order_date_time < '2024-12-29'""")
    recent_mean, actual_total = order_stats.fetchall()[0]
    daily = pdf.groupby("day")[["forecast_orders", "actual_orders"]].sum()
    assert len(pdf) == 28 * pdf.region.nunique(dropna=False)
    assert pdf.actual_orders.sum() == actual_total
    error = (daily.forecast_orders - daily.actual_orders).abs().sum()
    assert error <= 0.75 * (recent_mean - daily.actual_orders).abs().sum()


def test_forecast_captures_yearly_seasonality_and_includes_inactive_regions(spark):
    def seasonal_order_count(offset):
        return round(30 + 20 * math.sin(offset * 2 * math.pi / 365.25))

    start = datetime(2024, 12, 1)
    day_offsets = [
        offset for offset in range(-800, 0) for _ in range(seasonal_order_count(offset))
    ]
    rows = [
        (str(n), "AB"[n == 0], start + timedelta(days=offset))
        for n, offset in enumerate(day_offsets)
    ]
    schema = "order_id string, customer_id string, order_date_time timestamp_ntz"
    orders = create_df(spark, schema, rows)
    customers = create_df(
        spark, "customer_id string, region string", [("A", "now"), ("B", "once")]
    )
    forecasts = sorted(
        collect_rows(forecast.forecast_daily_orders(customers, orders, start.date()))
    )
    expected = [seasonal_order_count(offset) for offset in range(28)]
    assert [row[2] for row in forecasts[:28]] == pytest.approx(expected, rel=0.05)
    assert len(forecasts) == 56 and all(row[2] > 0 for row in forecasts)


def test_recommendations_beat_popularity_baseline(learned, sample):
    purchased, holdout = get_purchase_sets(sample)
    recommended = learned[models.recommend_skus]
    assert_lists_are_complete(recommended, purchased)
    buyer_counts = Counter(sku for skus in purchased.values() for sku in skus)
    ranked_skus = sorted(buyer_counts, key=lambda sku: (-buyer_counts[sku], sku))
    baseline_hits = sum(
        len(
            holdout[customer].intersection(
                [sku for sku in ranked_skus if sku not in skus][:10]
            )
        )
        for customer, skus in purchased.items()
    )
    hits = sum(
        sku in holdout[customer] for customer, _, sku, _ in collect_rows(recommended)
    )
    assert hits >= 2 * baseline_hits


def test_estimated_prices_predict_holdout_order_totals(learned, sample):
    connection = connect_duckdb(sample)
    connection.register("prices", learned[models.estimate_sku_prices].toArrow())
    errors = connection.sql(f"""
        SELECT abs(sum(sku_count * unit_price) / order_total - 1) AS error,
               sum(sku_count) / order_total AS units_per_total
        FROM stored_orders JOIN stored_order_items USING (order_id) LEFT JOIN prices USING (sku_id)
        WHERE order_date_time >= '{LAST_QUARTER}' AND order_total > 0
        GROUP BY order_id, order_total
        HAVING count(unit_price) FILTER (sku_count > 0) = count(*)""")
    connection.sql(
        f"""
        CREATE VIEW training AS SELECT order_id, order_total / sum(sku_count) AS per_unit
        FROM stored_orders JOIN stored_order_items USING (order_id)
        WHERE order_date_time < '{LAST_QUARTER}' AND order_total > 0
        GROUP BY order_id, order_total HAVING count(sku_id) FILTER (sku_count > 0) = count(*)"""
    )
    volumes = connection.sql("""
        SELECT sku_id, count(DISTINCT order_id), sum(sku_count)
        FROM training JOIN stored_order_items USING (order_id) GROUP BY sku_id""")
    assert_same_rows(
        learned[models.estimate_sku_prices].drop("unit_price"), volumes.fetchall()
    )
    holdout = errors.df()
    median_price = connection.sql("FROM training").df().per_unit.median()
    baseline_error = (holdout.units_per_total * median_price - 1).abs().median()
    assert holdout.error.median() < min(0.1, baseline_error / 2)


def test_orders_after_cutoff_do_not_leak_into_models(spark, learned, sample):
    customers, orders, items = read_stored(
        spark, sample, "customers", "orders", "order_items"
    )
    train_orders = orders.where(
        F.col("order_date_time") < timestamp_literal(LAST_QUARTER)
    )
    train_only_results = {
        models.predict_repeat_orders: repeat_orders.predict_repeat_orders(
            train_orders, LAST_QUARTER
        ),
        models.forecast_daily_orders: forecast.forecast_daily_orders(
            customers,
            orders.where(F.to_date("order_date_time") < LAST_MONTH),
            LAST_MONTH,
        ),
        models.recommend_skus: recommendations.recommend_skus(
            recommendations.get_purchases(train_orders, items), LAST_QUARTER
        ),
        models.estimate_sku_prices: prices.estimate_sku_prices(
            prices.get_usable_quantities(train_orders, items), LAST_QUARTER
        ),
    }
    label_columns = ("ordered_again", "actual_orders")
    for query, result in train_only_results.items():
        assert_same_rows(
            result.drop(*label_columns),
            collect_rows(learned[query].drop(*label_columns)),
        )


@pytest.mark.parametrize("orders", [0, 1, 200])
def test_model_outputs_are_finite_on_sparse_and_edge_case_data(spark, tmp_path, orders):
    tables = generate_edge_case_tables(seed=5)
    tables["stored_orders"] = tables["stored_orders"][:orders]
    results = run_all_queries(spark, write_data_set(str(tmp_path), tables))
    for result in results.values():
        assert np.isfinite(
            result.toPandas().select_dtypes("number").to_numpy(float)
        ).all()
    assert_lists_are_complete(
        results[models.recommend_skus], get_purchase_sets(str(tmp_path))[0]
    )


def test_very_large_basket_counts_toward_itemset_support(spark):
    catalogue = [f"P{n:05d}" for n in range(20_000)]
    items = [("giant", sku) for sku in catalogue]
    items += [(f"{sku}-{i}", sku) for sku in catalogue for i in range(4)]
    items += [(f"trio-{i}", sku) for sku in catalogue[:3] for i in range(4)]
    items += [(f"near-{i}", sku) for sku in ("P00007", "other") for i in range(4)]
    items += [("alone", "other")]
    itemsets = frequent_sku_sets(
        create_df(spark, "order_id string, sku_id string", items), one_in=10**6
    )
    a, b, c = catalogue[:3]
    expected = [([a, b], 5), ([a, c], 5), ([b, c], 5), ([a, b, c], 5)]
    assert_same_rows(itemsets.select("sku_ids", "orders_count"), expected)


def test_infrequent_itemsets_are_pruned_despite_large_baskets(spark):
    filler_skus = [f"F{n}" for n in range(300)]
    near_threshold_skus = [f"N{n}" for n in range(30)]
    items = [(f"long-{i}", sku) for sku in filler_skus for i in range(2)]
    items += [(f"thrice-{i}", sku) for sku in near_threshold_skus for i in range(3)]
    items += [
        (f"{sku}-{i}", sku)
        for sku in filler_skus + near_threshold_skus
        for i in range(3)
    ]
    items += [(f"pair-{i}", sku) for sku in filler_skus[:2] for i in range(3)]
    itemsets = frequent_sku_sets(
        create_df(spark, "order_id string, sku_id string", items)
    )
    assert_same_rows(itemsets.select("sku_ids", "orders_count"), [(filler_skus[:2], 5)])
