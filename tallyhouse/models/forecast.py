"""Forecast daily order counts per region."""

from datetime import date, datetime, time, timedelta

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import null_to_zero
from tallyhouse.functions.times import to_calendar_date, timestamp_literal
from tallyhouse.operators.frames import union_by_name
from tallyhouse.operators.orders import with_customer
from tallyhouse.storage.scratch import checkpoint

# Training uses the full history before the cutoff. These are the ages at which the recency weight
# decays to a quarter, for trend and seasonality, regional shares, and the current level.
SEASONALITY_DECAY_DAYS = 730
SHARE_DECAY_DAYS = 180
LEVEL_DECAY_DAYS = 30
YEARLY_HARMONICS = 3

_DAYS_PER_YEAR = 365.25
# L2 penalty, in units of orders. Shrinks trend and seasonality towards zero when history is sparse.
_RIDGE_PENALTY = 30.0


def forecast_daily_orders(
    customers: DataFrame, orders: DataFrame, start_date: date, horizon_days: int = 28
) -> DataFrame:
    """Return `forecast_orders` and `actual_orders` per region for `horizon_days` from `start_date`.

    Level, trend, and weekly and yearly seasonality are fitted on all regions combined, since small
    regions are too noisy alone. The total is then allocated by each region's share of orders.
    """
    end_time = datetime.combine(start_date + timedelta(days=horizon_days), time.min)
    day_offset = F.date_diff(to_calendar_date("order_date_time"), F.lit(start_date))
    observed_orders = orders.filter(
        F.col("order_date_time") < timestamp_literal(end_time)
    ).select("order_id", "customer_id", day_offset.alias("ahead"))
    daily_counts = checkpoint(
        with_customer(observed_orders, customers, "region")
        .groupBy("region", "ahead")
        .count()
    )

    history = daily_counts.filter(F.col("ahead") < 0)
    # Safe to collect: there is at most one row per day.
    daily_totals = sorted(history.groupBy("ahead").sum("count").collect())
    day_offsets, counts = np.array(daily_totals, np.int64).reshape(-1, 2).T
    allocation_rates = _extrapolate_totals(day_offsets, counts, horizon_days) / (
        counts @ _recency_weight(day_offsets, SHARE_DECAY_DAYS) or 1
    )

    # Cast to decimal so the sum does not depend on row order.
    weighted_count = (
        F.col("count") * _recency_weight(F.col("ahead"), SHARE_DECAY_DAYS)
    ).cast("decimal(28,14)")
    forecasts = (
        history.groupBy("region")
        .agg(F.sum(weighted_count).alias("trained_on"))
        .select(
            "*", F.posexplode(F.lit(allocation_rates.tolist())).alias("ahead", "rate")
        )
    )
    return (
        union_by_name([forecasts, daily_counts.filter(F.col("ahead") >= 0)])
        .groupBy("region", F.date_add(F.lit(start_date), "ahead").alias("day"))
        .agg(
            F.max(F.col("trained_on") * F.col("rate")).alias("forecast_orders"),
            null_to_zero(F.sum("count")).alias("actual_orders"),
        )
        .filter(F.isnotnull("forecast_orders"))
    )


def forecast_error(forecasts: DataFrame) -> float | None:
    """Return the weighted absolute percentage error (WAPE) of the daily totals, as a fraction."""
    daily_totals = forecasts.groupBy("day").agg(
        F.sum("forecast_orders").alias("forecast"),
        F.sum("actual_orders").alias("actual"),
    )
    absolute_error = F.sum(F.abs(F.col("forecast") - F.col("actual")))
    return daily_totals.agg(F.try_divide(absolute_error, F.sum("actual"))).first()[0]


def _recency_weight(day_offset, decay_days: int):
    """Return the weight of a past day, which decays with age but never reaches zero."""
    return 1 / (1 - day_offset / decay_days) ** 2


def _extrapolate_totals(
    day_offsets: np.ndarray, counts: np.ndarray, horizon_days: int
) -> np.ndarray:
    """Forecast daily totals with a weighted log-linear regression fitted on days with orders."""
    if not len(counts):
        return np.zeros(horizon_days)
    weights = counts * _recency_weight(day_offsets, SEASONALITY_DECAY_DAYS)
    features = _calendar_features(day_offsets)
    penalty = np.diag([0.0] + [_RIDGE_PENALTY] * (features.shape[1] - 1))
    coefficients = np.linalg.solve(
        (features.T * weights) @ features + penalty,
        (features.T * weights) @ np.log(counts),
    )

    def predict(offsets: np.ndarray) -> np.ndarray:
        return np.exp(_calendar_features(offsets) @ coefficients)

    # Calibrate the level over all days, including those with no orders.
    all_offsets = np.arange(day_offsets.min(), 0)
    expected_total = (
        predict(all_offsets) @ _recency_weight(all_offsets, LEVEL_DECAY_DAYS) ** 2
    )
    return (
        predict(np.arange(horizon_days))
        * (counts @ _recency_weight(day_offsets, LEVEL_DECAY_DAYS) ** 2)
        / expected_total
    )


def _calendar_features(day_offsets: np.ndarray) -> np.ndarray:
    """Build the features: intercept, saturating trend, one-hot weekday and yearly Fourier terms."""
    angles = (
        np.outer(day_offsets, np.arange(1, YEARLY_HARMONICS + 1))
        * 2
        * np.pi
        / _DAYS_PER_YEAR
    )
    trend = 5 * np.tanh(day_offsets / (5 * _DAYS_PER_YEAR))
    return np.column_stack(
        [
            np.ones(len(day_offsets)),
            trend,
            np.eye(7)[day_offsets % 7],
            np.sin(angles),
            np.cos(angles),
        ]
    )
