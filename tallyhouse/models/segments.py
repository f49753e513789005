"""Segment customers by recency, frequency and monetary value (RFM)."""

from datetime import date, datetime, time

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import money_or_zero
from tallyhouse.functions.times import to_calendar_date, timestamp_literal
from tallyhouse.operators.orders import filter_dated_and_linked
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.storage.scratch import checkpoint

_RFM_COLUMNS = ("recency_days", "orders_count", "total_spent")
_CONSTANT_FEATURE_TOLERANCE = 1e-12


def segment_customers(
    orders: DataFrame, as_of: date, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Return each customer's RFM metrics before `as_of` and a zero-based k-means `segment`.

    Features are log-transformed and standardised so that large accounts do not dominate.
    """
    rfm_metrics = checkpoint(
        filter_dated_and_linked(orders)
        .filter(
            F.col("order_date_time")
            < timestamp_literal(datetime.combine(as_of, time.min))
        )
        .groupBy("customer_id")
        .agg(
            F.date_diff(F.lit(as_of), to_calendar_date(F.max("order_date_time"))).alias(
                "recency_days"
            ),
            F.count("*").alias("orders_count"),
            money_or_zero(F.sum("order_total")).alias("total_spent"),
        )
        # Fixed partitioning and row order make the seeded centroid initialisation reproducible.
        .repartition(get_shuffle_partitions(orders.sparkSession), "customer_id")
        .sortWithinPartitions("customer_id")
    )
    log_features = [F.log1p(F.greatest(name, F.lit(0))) for name in _RFM_COLUMNS]
    feature_stats = rfm_metrics.agg(
        *(F.array(F.avg(feature), F.stddev_pop(feature)) for feature in log_features)
    ).first()
    scaled_features = {
        f"scaled_{name}": (feature - mean) / stddev
        for name, feature, (mean, stddev) in zip(
            _RFM_COLUMNS, log_features, feature_stats
        )
        if stddev and stddev > _CONSTANT_FEATURE_TOLERANCE
    }
    if not scaled_features:
        return rfm_metrics.withColumn("segment", F.lit(0))

    assembler = VectorAssembler(inputCols=list(scaled_features), outputCol="features")
    feature_vectors = assembler.transform(rfm_metrics.withColumns(scaled_features))
    model = KMeans(
        k=num_segments, seed=seed, tol=0.01, maxIter=50, predictionCol="segment"
    ).fit(feature_vectors)
    return model.transform(feature_vectors).select(*rfm_metrics.columns, "segment")
