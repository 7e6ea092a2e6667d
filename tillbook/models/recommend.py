"""Recommend the products that each customer is most likely to order next.

Grocery purchases are mostly repeat purchases. Customer preferences are modelled as purchase counts
plus pseudo-counts proportional to overall popularity (a Dirichlet prior). The prior size, or total
pseudo-count, is chosen by maximizing the leave-one-out likelihood.
"""

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.operators.joins import skew_aware_join
from tillbook.storage.scratch import stage

NUM_RECOMMENDATIONS = 10

_PRIOR_SIZES = tuple(2.0**power for power in range(13))


def recommend_skus(
    order_lines: DataFrame, cutoff_date: dt.date, top_k: int = NUM_RECOMMENDATIONS
) -> DataFrame:
    """Return the ``top_k`` products per customer, trained on order lines before ``cutoff_date``.

    ``bought_later`` indicates whether the customer ordered the product on or after that date.
    """
    is_training = F.col("date") < cutoff_date
    purchases = stage(
        order_lines.dropna(subset=["date", "sku"])
        .groupBy("customer_id", "sku")
        .agg(
            F.count_if(is_training).alias("times"),
            F.bool_or(~is_training).alias("bought_later"),
        )
    )
    history = purchases.filter("times > 0").drop("bought_later")
    buyer_counts = history.groupBy("sku").count()
    popularity = stage(
        buyer_counts.select(
            "sku", (F.col("count") / history.agg(F.count("*")).scalar()).alias("share")
        )
    )
    repeat_candidates = skew_aware_join(history, popularity, ["sku"])
    customer_totals = history.groupBy("customer_id").agg(
        F.sum("times").alias("purchases")
    )
    prior_size = _select_prior_size(
        skew_aware_join(repeat_candidates, customer_totals, ["customer_id"])
    )

    # Among products a customer has never bought, only the most popular can rank in the top k.
    bestsellers = popularity.orderBy(F.desc("share"), "sku").limit(top_k)
    bestseller_array = bestsellers.agg(
        F.collect_list(F.struct("sku", "share"))
    ).scalar()
    popular_candidates = customer_totals.withColumn(
        "bestsellers", bestseller_array
    ).select("customer_id", F.lit(0).alias("times"), F.inline("bestsellers"))
    rank_window = Window.partitionBy("customer_id").orderBy(F.desc("score"), "sku")
    ranked = (
        repeat_candidates.unionByName(popular_candidates)
        .groupBy("customer_id", "sku")
        .agg(F.max(F.col("times") + F.col("share") * prior_size).alias("score"))
        .withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= top_k)
    )
    return (
        ranked.join(purchases.filter("bought_later"), ["customer_id", "sku"], "left")
        .fillna({"bought_later": False})
        .select("customer_id", "position", "sku", "bought_later")
    )


def _select_prior_size(purchase_stats: DataFrame) -> float:
    """Return the prior size with the highest leave-one-out likelihood, scoring all in one pass."""
    sku_count, share, total_count = map(F.col, ("times", "share", "purchases"))
    log_likelihoods = purchase_stats.agg(
        *(
            F.sum(
                sku_count
                * F.log((sku_count - 1 + share * size) / (total_count - 1 + size))
            )
            for size in _PRIOR_SIZES
        )
    ).first()
    return max(
        zip(log_likelihoods, _PRIOR_SIZES, strict=True), key=lambda pair: pair[0] or 0.0
    )[1]
