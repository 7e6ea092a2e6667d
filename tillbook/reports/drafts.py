"""Variants of the daily report with fewer business rules, for exploring data before cleaning.

Both aggregate orders and items separately, so that items do not inflate the order count. Keys
with a null city or channel do not match in the join and get null item metrics. Raw orders are
read once, and each items array is summed without exploding it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions import orders as rules
from tillbook.operators import summary
from tillbook.operators.cleaning import dedup_orders, paid_copies, drop_skus
from tillbook.operators.customers import join_active_customers, lookup_city
from tillbook.operators.joins import skew_aware_join
from tillbook.operators.refunds import (
    distinct_order_dimensions,
    aggregate_refunds_by_order_and_date,
)
from tillbook.operators.shaping import with_date
from tillbook.schemas import ARRIVAL_ORDER, SUMMARY_KEY
from tillbook.storage.scratch import stage

_ITEM_FIGURES = ("items_sold", "gross_revenue_eur")


def uncleaned_summary(
    raw_orders: DataFrame,
    customers: DataFrame,
    refunds: DataFrame,
    *,
    approximate: bool = True
) -> DataFrame:
    """Build the daily report without deduplicating or filtering on status, price or customer.

    A refund is counted once per copy of its order. Distinct customer counts are estimated unless
    ``approximate`` is False.
    """
    copies = stage(
        lookup_city(_with_item_sums(drop_skus(raw_orders)), customers).drop(
            *ARRIVAL_ORDER
        )
    )
    order_counts = summary.daily_order_counts(copies, approximate=approximate)
    sales = summary.join_order_and_item_metrics(
        order_counts, _sum_by_summary_key(copies, *_ITEM_FIGURES)
    )

    order_dims = distinct_order_dimensions(copies, "city", "channel")
    order_refunds = skew_aware_join(
        order_dims, aggregate_refunds_by_order_and_date(refunds), ["order_id"]
    ).withColumn("refunds_eur", F.col("refunded") * F.col("copies"))
    return summary.join_sales_refunds(
        sales, _sum_by_summary_key(order_refunds, "refunds_eur")
    )


def two_grain_summary(
    raw_orders: DataFrame, customers: DataFrame, refunds: DataFrame
) -> DataFrame:
    """Summarize active customers' paid orders, deduplicating orders but not their items."""
    paid_orders = drop_skus(paid_copies(raw_orders)).withColumn(
        "items", rules.valid_items()
    )
    copies = stage(join_active_customers(_with_item_sums(paid_orders), customers))
    orders = stage(dedup_orders(copies.drop(*_ITEM_FIGURES)).drop(*ARRIVAL_ORDER))
    item_sales = _sum_by_summary_key(copies, *_ITEM_FIGURES)
    sales = summary.join_order_and_item_metrics(
        summary.daily_order_counts(orders), item_sales
    )
    return summary.join_sales_refunds(sales, summary.daily_refunds(refunds, orders))


def _with_item_sums(copies: DataFrame) -> DataFrame:
    """Return each order copy's keys and item totals; a total with no non-null inputs is null."""
    has_qty = F.array_max("items.qty").isNotNull()
    has_amount = F.exists(
        "items", lambda item: item.qty.isNotNull() & item.unit_price.isNotNull()
    )
    return with_date(copies).select(
        *ARRIVAL_ORDER,
        "order_id",
        "customer_id",
        "date",
        "channel",
        F.when(has_qty, rules.basket_units("items")).alias("items_sold"),
        F.when(has_amount, rules.basket_amount("items")).alias("gross_revenue_eur"),
    )


def _sum_by_summary_key(rows: DataFrame, *metric_cols: str) -> DataFrame:
    return rows.groupBy(*SUMMARY_KEY).agg(
        *(F.sum(name).alias(name) for name in metric_cols)
    )
