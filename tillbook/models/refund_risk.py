"""Predict the probability that an order is refunded within a week, using logistic regression.

Features are the order's channel, city, hour, size and products, plus the customer's historical
refund rate. To avoid target leakage, only outcomes known at the time are used. All features are
encoded as tokens, with numeric values binned, so missing and unseen values need no special handling.
"""

import datetime as dt

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions import orders as rules
from tillbook.operators.joins import skew_aware_join
from tillbook.operators.refunds import with_refund_days
from tillbook.storage.scratch import new_scratch_path, stage

OUTCOME_DAYS = 7

_HASHED_FEATURES = 2**14
_MAX_ITERATIONS = 30
# Prior strengths that shrink weights toward zero and customer refund rates toward the base rate.
_WEIGHT_PRIOR = 30.0
_CUSTOMER_PRIOR = 15.0


def label_refunded(orders: DataFrame, refunds: DataFrame) -> DataFrame:
    """Add a ``refunded`` label: true if the order was refunded within a week after its ``date``."""
    refund_dates = F.col("refund_days.date")
    is_refunded = F.exists(
        refund_dates, lambda day: F.datediff(day, "date").between(0, OUTCOME_DAYS)
    )
    labelled = with_refund_days(orders, refunds).withColumn(
        "refunded", is_refunded.eqNullSafe(True)
    )
    return labelled.drop("refund_days")


def predict_refund_risk(
    baskets: DataFrame, refunds: DataFrame, cutoff_date: dt.date
) -> DataFrame:
    """Return the refund probability and actual outcome of orders on or after ``cutoff_date``.

    The model is trained on orders whose one-week refund window closed before that date.
    """
    is_training = F.col("date") < cutoff_date - dt.timedelta(days=OUTCOME_DAYS)
    orders = stage(label_refunded(_build_order_features(baskets), refunds))
    n_train, n_refunded = (
        orders.filter(is_training).agg(F.count("*"), F.count_if("refunded")).first()
    )
    base_rate = (n_refunded + 1) / (n_train + 2)

    hashing_tf = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=_HASHED_FEATURES
    )
    enriched_orders = stage(
        _with_customer_refund_history(orders, orders.filter(is_training), base_rate)
    )
    examples = hashing_tf.transform(
        enriched_orders.withColumn("tokens", _feature_tokens())
    )
    test_examples = examples.filter(F.col("date") >= cutoff_date)
    if 0 < n_refunded < n_train:
        scored = _fit(examples.filter(is_training), n_train).transform(test_examples)
        probability = vector_to_array(F.col("probability"))[1]
    else:
        scored = test_examples
        probability = F.lit(base_rate)
    return scored.select(
        "order_id", "date", "refunded", probability.alias("probability")
    )


def _feature_token(name: str, value: Column) -> Column:
    return F.concat_ws("=", F.lit(name), value)


def _feature_tokens() -> Column:
    """Build an order's feature tokens.

    They are much wider than the source columns, so they are never shuffled.
    """
    order_tokens = F.array(
        *(
            _feature_token(name, F.col(name))
            for name in ("channel", "city", "hour", "lines", "worth")
        ),
        _feature_token("part_of_day", F.floor(F.col("hour") / 6)),
    )
    return F.array_append(
        F.array_union(order_tokens, "skus"), _feature_token("record", F.col("record"))
    )


def _build_order_features(baskets: DataFrame) -> DataFrame:
    order_amount = F.greatest(rules.basket_amount("items"), F.lit(0))
    return (
        baskets.dropna(subset=["order_id", "date"])
        .withColumn("items", rules.valid_items())
        .select(
            "order_id",
            "customer_id",
            "date",
            "channel",
            "city",
            F.hour("created_at").alias("hour"),
            F.floor(2 * F.log2(F.size("items"))).alias("lines"),
            F.floor(F.log2(1 + order_amount)).alias("worth"),
            F.array_compact("items.sku").alias("skus"),
        )
    )


def _with_customer_refund_history(
    orders: DataFrame, training_orders: DataFrame, base_rate: float
) -> DataFrame:
    """Add ``record``: the customer's binned refund rate from outcomes known by the order date."""
    available_date = F.date_add("date", OUTCOME_DAYS + 1).alias("date")
    outcomes = training_orders.select("customer_id", available_date, "refunded")
    daily_counts = (
        outcomes.unionByName(
            orders.select("customer_id", "date"), allowMissingColumns=True
        )
        .groupBy("customer_id", "date")
        .agg(F.count("refunded").alias("known"), F.count_if("refunded").alias("bad"))
    )
    cumulative_window = Window.partitionBy("customer_id").orderBy("date")
    n_outcomes, n_refunded = (
        F.sum(name).over(cumulative_window) for name in ("known", "bad")
    )
    smoothed_rate = (n_refunded + base_rate * _CUSTOMER_PRIOR) / (
        n_outcomes + _CUSTOMER_PRIOR
    )
    rate_bin = F.round(6 * F.log(smoothed_rate / base_rate)).cast("int").alias("record")
    join_keys = ["customer_id", "date"]
    return skew_aware_join(orders, daily_counts.select(*join_keys, rate_bin), join_keys)


def _fit(examples: DataFrame, size: int) -> LogisticRegressionModel:
    estimator = LogisticRegression(
        regParam=_WEIGHT_PRIOR / size, standardization=False, maxIter=_MAX_ITERATIONS
    )
    model = estimator.fit(
        examples.withColumn("label", F.col("refunded").cast("double"))
    )
    # Save and reload: a newly fitted model references the session, which is not always serializable.
    model_path = new_scratch_path(examples.sparkSession, "model")
    model.save(model_path)
    return LogisticRegressionModel.load(model_path)
