"""Reports on products and their prices."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions import orders as rules
from tillbook.functions.money import exact_sum, compute_line_amount, coalesce_zero
from tillbook.functions.times import month_start
from tillbook.operators.cleaning import paid_copies, rejected_lines, valid_lines
from tillbook.operators.joins import skew_aware_join
from tillbook.operators.sequences import as_of_join, exact_quantiles
from tillbook.operators.shaping import parse_created_at
from tillbook.schemas import ARRIVAL_ORDER, EXACT_MONEY, ITEM, ROUNDED_MONEY
from tillbook.storage.scratch import stage


def top_skus_by_city(lines: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` SKUs by revenue for each month and city.

    If ``lines`` has an ``is_repeat`` column, orders are counted without a distinct aggregation.
    """
    if "is_repeat" in lines.columns:
        order_count = F.count_if(~F.col("is_repeat"))
    else:
        # Wrap the order ID in a struct so that a null ID is counted too.
        order_count = F.count_distinct(F.struct("order_id"))
    revenue_rank = F.row_number().over(
        Window.partitionBy("month", "city").orderBy(F.desc("revenue_eur"), "sku")
    )
    return (
        lines.dropna(subset=["date", "sku"])
        .groupBy(month_start("date").alias("month"), "city", "sku")
        .agg(
            exact_sum("line_amount").alias("revenue_eur"),
            coalesce_zero(F.sum("qty")).alias("units"),
            order_count.alias("orders"),
        )
        .withColumn("position", revenue_rank)
        .filter(F.col("position") <= top_n)
        .select("month", "city", "position", "sku", "revenue_eur", "units", "orders")
    )


def sku_net_revenue(baskets: DataFrame) -> DataFrame:
    """Compute net revenue per SKU, prorating each order's refunds by line amount.

    ``baskets`` must be cleaned and include refund totals.
    """
    is_refunded = F.col("refunded") != 0
    orders = baskets.withColumn(
        "total_amount", F.when(is_refunded, rules.basket_amount(rules.valid_items()))
    )
    total = F.col("total_amount")
    refund_cents = F.when(
        total > 0, _prorate_in_cents(F.col("refunded"), F.col("line_amount"), total)
    )
    return (
        valid_lines(orders)
        .groupBy("sku")
        .agg(
            F.count("*").alias("lines"),
            coalesce_zero(F.sum("qty")).alias("units"),
            exact_sum("line_amount").alias("gross_eur"),
            (coalesce_zero(F.sum(refund_cents)) * Decimal("0.01"))
            .cast(ROUNDED_MONEY)
            .alias("refunds_eur"),
        )
        .withColumn(
            "net_eur", (F.col("gross_eur") + F.col("refunds_eur")).cast(EXACT_MONEY)
        )
    )


def price_outliers(lines: DataFrame, factor: int = 10) -> DataFrame:
    """Find lines priced more than ``factor`` times above or below the SKU's exact lower median."""
    lines = stage(
        lines.dropna(subset="sku").select("order_id", "item_pos", *ITEM.names)
    )
    medians = exact_quantiles(
        lines, ["sku"], "unit_price", {"median_price": Decimal("0.5")}
    )
    price = F.col("unit_price")
    median = F.col("median_price")
    return (
        skew_aware_join(lines, medians, ["sku"])
        .filter((price > median * factor) | (price * factor < median))
        .withColumn("excess_eur", compute_line_amount(F.col("qty"), price - median))
    )


def reprice_rejected_items(raw_orders: DataFrame) -> DataFrame:
    """Reprice each rejected item at its SKU's latest valid price as of the order time.

    Prices come from all paid orders, including duplicates. Timestamp ties use the lowest price.
    """
    copies = parse_created_at(paid_copies(raw_orders))
    item_cols = (*ARRIVAL_ORDER, "item_pos", "order_id", "sku", "qty")
    rejected = stage(rejected_lines(copies).select(*item_cols, "created_at"))
    min_price = F.min("unit_price").alias("price")
    price_history = valid_lines(copies).groupBy("sku", "created_at").agg(min_price)
    return as_of_join(rejected, price_history, ["sku"], "created_at").select(
        *item_cols,
        F.col("latest.price").alias("last_price"),
        F.col("latest.created_at").alias("priced_at"),
        (F.col("qty") * F.col("latest.price")).cast(EXACT_MONEY).alias("lost_eur"),
    )


def _prorate_in_cents(amount: Column, part: Column, total: Column) -> Column:
    """Round ``amount * part / total`` to integer cents, half away from zero, for ``total > 0``."""
    # Use integer division: decimal division already rounds, and rounding twice can be a cent off.
    numerator = amount * part
    cents = F.call_function("div", F.abs(numerator) * 200 + total, total * 2)
    return F.when(numerator < 0, -cents).otherwise(cents)
