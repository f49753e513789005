"""Models trained on the stored history. Those with a training cutoff log holdout metrics."""

import logging
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models import (
    baskets,
    forecast,
    prices,
    recommendations,
    repeat_orders,
    segments,
)
from tallyhouse.queries import SNAPSHOT_AT
from tallyhouse.sources.dataset import read_stored, read_table
from tallyhouse.storage.scratch import checkpoint

logger = logging.getLogger(__name__)

# The snapshot's last quarter and last month are held out.
LAST_QUARTER = datetime(2024, 10, 1)
LAST_MONTH = date(2024, 12, 1)


def frequent_sku_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent itemsets of SKUs that are ordered together."""
    return baskets.frequent_sku_sets(read_table(spark, data_dir, "stored_order_items"))


def predict_repeat_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's probability of reordering within 90 days, with the actual outcome."""
    orders = read_table(spark, data_dir, "stored_orders")
    predictions = checkpoint(repeat_orders.predict_repeat_orders(orders, LAST_QUARTER))
    logger.info("Repeat orders: %s", repeat_orders.evaluate_predictions(predictions))
    return predictions


def segment_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign customers to five segments by recency, frequency and monetary value (RFM)."""
    orders = read_table(spark, data_dir, "stored_orders")
    return segments.segment_customers(orders, SNAPSHOT_AT.date())


def forecast_daily_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each region's daily orders four weeks ahead, alongside the actuals."""
    customers, orders = read_stored(spark, data_dir, "customers", "orders")
    forecasts = checkpoint(
        forecast.forecast_daily_orders(customers, orders, LAST_MONTH)
    )
    logger.info("Forecast: relative error %s", forecast.forecast_error(forecasts))
    return forecasts


def recommend_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top ten SKUs that each customer has not yet purchased."""
    purchases = recommendations.get_purchases(
        *read_stored(spark, data_dir, "orders", "order_items")
    )
    recommended = checkpoint(recommendations.recommend_skus(purchases, LAST_QUARTER))
    hits = recommendations.count_hits(recommended, purchases, LAST_QUARTER)
    logger.info("Recommendations: %d were bought later", hits)
    return recommended


def estimate_sku_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each SKU's unit price from order totals and quantities."""
    quantities = prices.get_usable_quantities(
        *read_stored(spark, data_dir, "orders", "order_items")
    )
    estimated_prices = prices.estimate_sku_prices(quantities, LAST_QUARTER)
    error = prices.median_price_error(quantities, estimated_prices, LAST_QUARTER)
    logger.info("Prices: median relative error %s on later orders", error)
    return estimated_prices
