"""Reports on refunds."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import coalesce_zero, round_money
from tillbook.functions.times import hour_start
from tillbook.operators.constraints import check_unique, has_multiple_values
from tillbook.operators.joins import skew_aware_join
from tillbook.operators.sequences import exact_quantiles, with_running_total
from tillbook.operators.shaping import filter_valid_dates, with_date
from tillbook.schemas import EXACT_MONEY
from tillbook.storage.scratch import stage


def over_refunded_orders(orders: DataFrame, refunds: DataFrame) -> DataFrame:
    """Find orders whose refunds exceed the order total, and when they first exceeded it."""
    refunds = refunds.dropna(subset=["order_id", "amount"])
    refund_totals = refunds.groupBy("order_id").agg(
        F.count("*").alias("refund_rows"),
        F.count_distinct("refund_id").alias("refund_ids"),
        round_money(F.sum("amount")).alias("refunds_eur"),
    )
    over_refunded = stage(
        orders.select("order_id", "customer_id", "total_amount")
        .join(refund_totals, "order_id")
        .withColumn(
            "balance", (F.col("total_amount") + F.col("refunds_eur")).cast(EXACT_MONEY)
        )
        .filter("balance < 0")
    )

    keys = ["order_id", "total_amount"]
    refunds_by_timestamp = stage(
        skew_aware_join(
            filter_valid_dates(refunds), over_refunded.select(*keys), ["order_id"]
        )
        .groupBy(*keys, "created_at")
        .agg(F.sum("amount").alias("amount"))
    )
    created_at = F.col("created_at")
    first_exceeded = (
        with_running_total(
            refunds_by_timestamp, keys, created_at, hour_start(created_at), "amount"
        )
        .filter("total_amount + running_total < 0")
        .groupBy("order_id")
        .agg(F.min(created_at).alias("exceeded_at"))
    )
    return over_refunded.join(first_exceeded, "order_id", "left")


def refund_reasons_and_delays(orders: DataFrame, refunds: DataFrame) -> DataFrame:
    """Compute refund totals and the exact median and p90 delay in days per reason and channel."""
    keys = ["reason", "channel"]
    order_dims = with_date(orders).select(
        "order_id", "channel", F.col("date").alias("order_date")
    )
    delays = stage(
        skew_aware_join(with_date(refunds), order_dims, ["order_id"]).select(
            *keys, "order_id", "amount", F.datediff("date", "order_date").alias("delay")
        )
    )
    refund_totals = delays.groupBy(*keys).agg(
        F.count("*").alias("refund_rows"),
        F.count_distinct("order_id").alias("orders"),
        round_money(coalesce_zero(F.sum("amount"))).alias("refunds_eur"),
        F.count_if(F.col("delay") == 0).alias("same_day_rows"),
    )
    probabilities = {
        "median_delay_days": Decimal("0.5"),
        "p90_delay_days": Decimal("0.9"),
    }
    quantiles = exact_quantiles(delays, keys, "delay", probabilities)
    return skew_aware_join(refund_totals, quantiles, keys, "left", nulls_match=True)


def duplicate_refund_report(refunds: DataFrame) -> DataFrame:
    """Find refund IDs exported more than once. The daily report counts all of their rows.

    ``excess_eur`` is the signed sum of all rows except the refund with the smallest absolute
    amount, which is treated as the original.
    """
    amount = F.col("amount")
    smallest_refund = F.min_by(
        amount, F.when(amount.isNotNull(), F.struct(F.abs(amount), amount))
    )
    return (
        skew_aware_join(
            refunds, check_unique(refunds, ["refund_id"]), ["refund_id"], "semi"
        )
        .groupBy("refund_id")
        .agg(
            F.count("*").alias("copies"),
            has_multiple_values("order_id").alias("order_differs"),
            has_multiple_values("amount").alias("amount_differs"),
            has_multiple_values("created_at").alias("time_differs"),
            round_money(coalesce_zero(F.sum(amount))).alias("refunds_eur"),
            round_money(coalesce_zero(F.sum(amount) - smallest_refund)).alias(
                "excess_eur"
            ),
        )
    )
