"""Segment customers by recency, frequency and monetary value (RFM) using k-means."""

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import exact_sum
from tillbook.operators.shaping import filter_valid_dates
from tillbook.storage.scratch import stage

NUM_SEGMENTS = 5

_RFM_FEATURES = ("recency_days", "orders", "gross_eur")


def build_rfm_features(orders: DataFrame) -> DataFrame:
    """Compute each customer's recency, order count and total spend from orders with valid dates.

    Recency is the number of days between the customer's last order and the latest order overall.
    """
    customers = stage(
        filter_valid_dates(orders)
        .groupBy("customer_id")
        .agg(
            F.max("date").alias("last_date"),
            F.count("*").alias("orders"),
            exact_sum("total_amount").alias("gross_eur"),
        )
    )
    recency = F.datediff(customers.agg(F.max("last_date")).scalar(), "last_date")
    return customers.withColumn("recency_days", recency).select(
        "customer_id", *_RFM_FEATURES
    )


def segment_customers(
    orders: DataFrame, n_segments: int = NUM_SEGMENTS, n_init: int = 3
) -> DataFrame:
    """Return each customer's RFM features with a zero-based ``segment``.

    Features are log-transformed and standardized. K-means can converge to a poor local optimum,
    so the best of ``n_init`` initializations is used.
    """
    rfm_df = build_rfm_features(orders)
    log_features = [F.log1p(F.greatest(name, F.lit(0))) for name in _RFM_FEATURES]
    stats = rfm_df.agg(
        *(F.array(F.avg(feature), F.stddev_pop(feature)) for feature in log_features)
    ).first()
    if not any(stddev for _, stddev in stats):
        return rfm_df.withColumn("segment", F.lit(0))

    z_scores = [
        (feature - mean) / stddev if stddev else F.lit(0.0)
        for feature, (mean, stddev) in zip(log_features, stats, strict=True)
    ]
    model = _fit_best_model(_weighted_points(rfm_df, z_scores), n_segments, n_init)
    return model.transform(rfm_df.withColumn("features", _to_vector(z_scores))).drop(
        "features"
    )


def _fit_best_model(points: DataFrame, n_segments: int, n_init: int) -> KMeansModel:
    @inheritable_thread_target(points.sparkSession)
    def fit(seed: int) -> KMeansModel:
        estimator = KMeans(k=n_segments, seed=seed, maxIter=100, tol=0.01)
        return estimator.setWeightCol("weight").setPredictionCol("segment").fit(points)

    with ThreadPoolExecutor(n_init) as pool:
        return min(
            pool.map(fit, range(n_init)), key=lambda model: model.summary.trainingCost
        )


def _weighted_points(rfm_df: DataFrame, z_scores: list[Column]) -> DataFrame:
    """Return the distinct feature vectors, weighted by customer count."""
    distinct_points = rfm_df.groupBy(*_RFM_FEATURES).agg(F.count("*").alias("weight"))
    return stage(
        distinct_points.select(_to_vector(z_scores).alias("features"), "weight")
    )


def _to_vector(columns: list[Column]) -> Column:
    return array_to_vector(F.array(*columns))
