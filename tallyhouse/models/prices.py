"""Estimate unit prices, which the feed lacks, from order totals and quantities."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.times import timestamp_literal
from tallyhouse.operators.joins import lookup
from tallyhouse.storage.scratch import materialize

# One value per iteration: the log error beyond which an order is progressively treated as an outlier.
TOLERANCES = (1.0, 0.5, 0.25)
# An order's error is spread across its SKUs, so a step size of 1 would undershoot.
_STEP = 1.5


def get_usable_quantities(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return `units` per order and SKU, with the order's timestamp, total and `order_units`.

    An order is usable if it has a timestamp and a positive total, and all its items have a SKU and
    a positive count.
    """
    is_valid_item = F.isnotnull("sku_id") & (F.col("sku_count") > 0).eqNullSafe(True)
    quantities = items.groupBy("order_id", "sku_id").agg(
        F.sum("sku_count").alias("units"), F.every(is_valid_item).alias("is_sound")
    )
    priced_orders = orders.filter(
        F.isnotnull("order_date_time") & (F.col("order_total") > 0)
    )
    usable_orders = (
        items.groupBy("order_id")
        .agg(
            F.sum("sku_count").alias("order_units"),
            F.every(is_valid_item).alias("is_sound"),
        )
        .filter("is_sound")
        .join(priced_orders, "order_id")
        .select(
            "order_id",
            "order_date_time",
            "order_units",
            F.col("order_total").cast("double"),
        )
    )
    return materialize(
        lookup(quantities.drop("is_sound"), usable_orders, "order_id", "inner")
    )


def estimate_sku_prices(quantities: DataFrame, cutoff: datetime) -> DataFrame:
    """Estimate a `unit_price` for each SKU from the usable orders before the cutoff.

    Prices are initialised from the orders' per-unit prices, weighted towards orders the SKU
    dominates. Each iteration then rescales them using the ratio of actual to predicted order
    totals, weighting each order by the SKU's share of its value and down-weighting outliers.
    """
    training_data = quantities.filter(
        F.col("order_date_time") < timestamp_literal(cutoff)
    )
    initial_log_price = F.log(F.col("order_total") / F.col("order_units"))
    prices = _weighted_prices(
        training_data, initial_log_price, (F.col("units") / F.col("order_units")) ** 2
    )
    for tolerance in TOLERANCES:
        line_values = _with_line_values(training_data, prices)
        predictions = line_values.groupBy("order_id").agg(
            F.sum("value").alias("predicted")
        )
        log_error = F.log(F.col("order_total") / F.col("predicted"))
        prices = _weighted_prices(
            lookup(line_values, predictions, "order_id", "inner"),
            F.log("unit_price") + _STEP * log_error,
            F.col("value") / F.col("predicted") / (1 + (log_error / tolerance) ** 2),
        )
    return prices


def median_price_error(
    quantities: DataFrame, prices: DataFrame, cutoff: datetime
) -> float | None:
    """Return the median relative error on holdout orders whose SKUs all have a price."""
    holdout_data = quantities.filter(
        F.col("order_date_time") >= timestamp_literal(cutoff)
    )
    errors = (
        _with_line_values(holdout_data, prices)
        .groupBy("order_id", "order_total")
        .agg(F.when(F.every(F.isnotnull("value")), F.sum("value")).alias("predicted"))
        .select(F.abs(F.col("predicted") / F.col("order_total") - 1).alias("error"))
    )
    return errors.agg(F.percentile_approx("error", 0.5)).first()[0]


def _with_line_values(quantities: DataFrame, prices: DataFrame) -> DataFrame:
    priced_lines = lookup(quantities, prices.select("sku_id", "unit_price"), "sku_id")
    return priced_lines.withColumn("value", F.col("units") * F.col("unit_price"))


def _weighted_prices(
    quantities: DataFrame, log_price: Column, weight: Column
) -> DataFrame:
    return materialize(
        quantities.groupBy("sku_id").agg(
            F.count("*").alias("orders_count"),
            F.sum("units").alias("units"),
            F.exp(F.sum(weight * log_price) / F.sum(weight)).alias("unit_price"),
        )
    )
