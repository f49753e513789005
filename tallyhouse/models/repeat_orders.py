"""Predict each customer's probability of placing a repeat order."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.times import seconds_between, timestamp_literal
from tallyhouse.operators.orders import filter_dated_and_linked
from tallyhouse.storage.scratch import checkpoint

_FEATURES = ("recency", "tenure", "frequency", "last_quarter", "last_year")
_SCORE_STEPS = 10_000


@dataclass(frozen=True)
class PredictionMetrics:
    """ROC AUC, and the mean squared error of both the model and the best constant baseline."""

    area_under_roc: float | None
    squared_error: float | None
    constant_squared_error: float | None


def predict_repeat_orders(
    orders: DataFrame, cutoff: datetime, horizon_days: int = 90
) -> DataFrame:
    """Return each customer's `probability` of reordering within `horizon_days`, and the outcome.

    Predictions are made as of the cutoff. The logistic regression is trained on features from
    `horizon_days` earlier, so all training labels are known by the cutoff.
    """
    horizon = timedelta(days=horizon_days)
    probability = _fit_logistic_regression(
        checkpoint(_build_labelled_features(orders, cutoff - horizon, horizon))
    )
    return _build_labelled_features(orders, cutoff, horizon).select(
        "customer_id",
        "orders_before",
        probability.alias("probability"),
        "ordered_again",
    )


def evaluate_predictions(predictions: DataFrame) -> PredictionMetrics:
    """Evaluate predictions against their labels. ROC AUC uses a fixed number of score bins."""
    label = F.col("ordered_again").cast("double")
    score_bins = predictions.groupBy(
        F.floor(F.col("probability") * _SCORE_STEPS).alias("step")
    ).agg(
        F.sum(label).alias("yes"),
        F.sum(1 - label).alias("no"),
        F.sum((F.col("probability") - label) ** 2).alias("error"),
    )
    positives, negatives, squared_errors = (
        score_bins.orderBy("step").drop("step").toPandas().to_numpy(float).T
    )
    if not len(positives):
        return PredictionMetrics(None, None, None)
    num_samples = float(positives.sum() + negatives.sum())
    num_pairs = float(positives.sum() * negatives.sum())
    concordant_pairs = float((positives * (negatives.cumsum() - negatives / 2)).sum())
    return PredictionMetrics(
        concordant_pairs / num_pairs if num_pairs else None,
        float(squared_errors.sum()) / num_samples,
        num_pairs / num_samples**2,
    )


def _build_labelled_features(
    orders: DataFrame, cutoff: datetime, horizon: timedelta
) -> DataFrame:
    """Build features from pre-cutoff orders, labelled by whether another follows in the horizon."""
    order_time = F.col("order_date_time")
    is_before_cutoff = order_time < timestamp_literal(cutoff)
    age_days = F.when(
        is_before_cutoff,
        seconds_between(order_time, timestamp_literal(cutoff)) / 86_400,
    )
    features = (
        F.min(age_days),
        F.max(age_days),
        F.count(age_days),
        F.count_if(age_days < 91),
        F.count_if(age_days < 365),
    )
    return (
        filter_dated_and_linked(orders)
        .where(order_time < timestamp_literal(cutoff + horizon))
        .groupBy("customer_id")
        .agg(
            F.count(age_days).alias("orders_before"),
            F.bool_or(~is_before_cutoff).alias("ordered_again"),
            *(
                F.log1p(feature).alias(name)
                for name, feature in zip(_FEATURES, features)
            ),
        )
        .where(F.col("orders_before") > 0)
    )


def _fit_logistic_regression(training_data: DataFrame) -> Column:
    """Fit the model and return its predicted probability as a column expression."""
    num_samples, num_positives = training_data.agg(
        F.count("*"), F.count_if("ordered_again")
    ).first()
    if num_positives in (0, num_samples):
        return F.lit((num_positives + 1) / (num_samples + 2))
    feature_vectors = VectorAssembler(
        inputCols=list(_FEATURES), outputCol="features"
    ).transform(training_data)
    model = LogisticRegression(regParam=1e-3, tol=1e-4, maxIter=30).fit(
        feature_vectors.select(
            "features", F.col("ordered_again").cast("double").alias("label")
        )
    )
    terms = (
        F.col(name) * float(weight)
        for name, weight in zip(_FEATURES, model.coefficients)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
