"""Join refunds to their orders.

Refunds are used as received: signs are not validated, duplicates are not removed, and amounts are
not capped at the order total. A refund with a null ``order_id`` matches no order.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import coalesce_zero
from tillbook.operators.joins import skew_aware_join, rebalance_by_key
from tillbook.operators.shaping import with_date
from tillbook.schemas import SUMMARY_KEY
from tillbook.storage.scratch import stage


def aggregate_refunds_by_order_and_date(refunds: DataFrame) -> DataFrame:
    """Compute ``refund_rows`` and the ``refunded`` amount per order and refund date.

    Each order has at most one row per calendar day, regardless of its number of refunds.
    """
    return _aggregate_refunds(with_date(refunds), "order_id", "date")


def with_refund_days(
    orders: DataFrame, refunds: DataFrame, how: str = "left"
) -> DataFrame:
    """Add ``refund_days``: an array of (date, refund_rows, refunded), or null if never refunded.

    The array has at most one element per calendar day, so it stays small for any order.
    """
    refund_days = F.collect_list(F.struct("date", "refund_rows", "refunded")).alias(
        "refund_days"
    )
    refunds_by_order = (
        aggregate_refunds_by_order_and_date(refunds)
        .groupBy("order_id")
        .agg(refund_days)
    )
    return orders.join(refunds_by_order, "order_id", how)


def with_refund_totals(orders: DataFrame, refunds: DataFrame) -> DataFrame:
    """Add each order's all-time ``refund_rows`` and ``refunded`` amount, defaulting to 0."""
    joined = orders.join(_aggregate_refunds(refunds, "order_id"), "order_id", "left")
    return joined.withColumns(
        {name: coalesce_zero(name) for name in ("refund_rows", "refunded")}
    )


def distinct_order_dimensions(orders: DataFrame, *dimensions: str) -> DataFrame:
    """Return each order's distinct ``dimensions`` values, with their record count in ``copies``.

    Joining refunds to this result instead of the order records prevents duplicate orders from
    fanning out the join.
    """
    # An upstream join leaves the records partitioned by customer, which can be heavily skewed.
    rebalanced = rebalance_by_key(orders.select("order_id", *dimensions), "order_id")
    return rebalanced.groupBy("order_id", *dimensions).agg(F.count("*").alias("copies"))


def attribute_refunds(refunds: DataFrame, orders: DataFrame) -> DataFrame:
    """Enrich each refund with its clean order's date, city and channel, and an ``outcome``.

    The outcome is 'counted' if the daily report includes the refund. Otherwise it is the first
    applicable exclusion reason: 'no_clean_order', 'undated', 'null_key' or 'no_sales'.
    """
    sales = stage(with_date(orders).select("order_id", *SUMMARY_KEY))
    order_lookup = sales.withColumnRenamed("date", "order_date").withColumn(
        "has_order", F.lit(True)
    )
    report_keys = (
        sales.select(*SUMMARY_KEY).distinct().withColumn("has_sales", F.lit(True))
    )

    attributed = skew_aware_join(with_date(refunds), order_lookup, ["order_id"], "left")
    outcome = (
        F.when(F.isnull("has_order"), "no_clean_order")
        .when(F.isnull("date"), "undated")
        .when(F.isnull("city") | F.isnull("channel"), "null_key")
        .when(F.isnull("has_sales"), "no_sales")
        .otherwise("counted")
        .alias("outcome")
    )
    return skew_aware_join(attributed, report_keys, SUMMARY_KEY, "left").select(
        "refund_id",
        "order_id",
        "amount",
        "date",
        "order_date",
        "city",
        "channel",
        outcome,
    )


def _aggregate_refunds(refunds: DataFrame, *keys: str) -> DataFrame:
    return refunds.groupBy(*keys).agg(
        F.count("*").alias("refund_rows"), F.sum("amount").alias("refunded")
    )
