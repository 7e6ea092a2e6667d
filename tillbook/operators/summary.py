"""The daily report: orders, customers, items and revenue per date, city and channel.

A refund is attributed to its own date and to the city and channel of its order. It is excluded if
it has no matching clean order, if its date, city or channel is null, or if that key has no sales.
"""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.money import coalesce_zero, revenue_columns
from tillbook.operators import ledger
from tillbook.operators.refunds import aggregate_refunds_by_order_and_date
from tillbook.operators.shaping import Days, filter_valid_dates, on_days, with_date
from tillbook.schemas import COUNT_MEASURES, SUMMARY_KEY

CUSTOMER_ESTIMATE_ERROR = 0.05


def daily_city_sales(
    orders: DataFrame, refunds: DataFrame, days: Days | None = None
) -> DataFrame:
    """Build the daily report from stored clean orders: one row per summary key with sales.

    The sales and refund aggregations read only the columns and ``days`` they need. ``orders`` must
    still contain the full history, because an order from any date can be refunded. To build the
    report from raw orders in one pass, use :func:`summarize_entries`.
    """
    sales = daily_sales(on_days(with_date(orders), days))
    return join_sales_refunds(
        sales, daily_refunds(on_days(with_date(refunds), days), orders)
    )


def summarize_entries(entries: DataFrame, *, half_even: bool = False) -> DataFrame:
    """Aggregate ledger entries into the daily report, rounding half-up unless ``half_even``."""
    totals = (
        ledger.filter_reportable_entries(entries)
        .groupBy(*SUMMARY_KEY)
        .agg(
            *_sales_measures(),
            F.sum("refunded").alias("refunds_eur"),
            F.bool_or("is_sale").alias("has_sales"),
        )
    )
    return _select_report_columns(totals.filter("has_sales"), half_even=half_even)


def daily_sales(orders: DataFrame) -> DataFrame:
    """Aggregate sales measures per summary key, leaving gross revenue unrounded."""
    return filter_valid_dates(orders).groupBy(*SUMMARY_KEY).agg(*_sales_measures())


def daily_order_counts(orders: DataFrame, *, approximate: bool = False) -> DataFrame:
    """Count orders and distinct customers per key. Approximating customers saves a shuffle."""
    return (
        filter_valid_dates(orders)
        .groupBy(*SUMMARY_KEY)
        .agg(*_order_measures(approximate=approximate))
    )


def daily_item_sales(
    order_lines: DataFrame, keys: Sequence[str] = SUMMARY_KEY
) -> DataFrame:
    """Sum items and unrounded gross revenue per key. A sum is null if all its inputs are null."""
    return (
        order_lines.dropna(subset="date")
        .groupBy(*keys)
        .agg(
            F.sum("qty").alias("items_sold"),
            F.sum(F.col("qty") * F.col("unit_price")).alias("gross_revenue_eur"),
        )
    )


def daily_refunds(refunds: DataFrame, orders: DataFrame) -> DataFrame:
    """Sum refunds per summary key. ``orders`` must be unique by ``order_id``."""
    return (
        aggregate_refunds_by_order_and_date(filter_valid_dates(refunds))
        .join(orders.select("order_id", "city", "channel"), "order_id")
        .groupBy(*SUMMARY_KEY)
        .agg(coalesce_zero(F.sum("refunded")).alias("refunds_eur"))
    )


def join_order_and_item_metrics(
    order_counts: DataFrame, item_sales: DataFrame
) -> DataFrame:
    """Left-join item metrics to order metrics. Join keys containing a null never match."""
    return order_counts.join(item_sales, list(SUMMARY_KEY), "left")


def join_sales_refunds(sales: DataFrame, refund_totals: DataFrame) -> DataFrame:
    """Join sales and refund totals into the report, dropping refunds for keys without sales."""
    return _select_report_columns(sales.join(refund_totals, list(SUMMARY_KEY), "left"))


def distinct_dates(df: DataFrame) -> DataFrame:
    """Return the distinct non-null values of ``date``."""
    return df.select("date").dropna().distinct()


def collect_dates(df: DataFrame) -> list[dt.date]:
    """Collect the sorted distinct dates. The result is bounded by date range, not data volume."""
    return sorted(row.date for row in distinct_dates(df).collect())


def drop_null_keys(summary: DataFrame) -> DataFrame:
    """Drop rows with a null city or channel."""
    return summary.dropna(subset=["city", "channel"])


def sort_summary(summary: DataFrame) -> DataFrame:
    """Sort the report by date, city and channel, ascending with nulls first."""
    return summary.orderBy(*SUMMARY_KEY)


def limit_sorted_summary(summary: DataFrame, limit: int) -> DataFrame:
    """Return the first ``limit`` rows of the sorted report, numbered by ``position``."""
    position = F.row_number().over(Window.orderBy(*SUMMARY_KEY))
    return sort_summary(summary).limit(limit).select(position.alias("position"), "*")


def _order_measures(*, approximate: bool = False) -> list[Column]:
    customer_count = (
        F.approx_count_distinct("customer_id", CUSTOMER_ESTIMATE_ERROR)
        if approximate
        else F.count_distinct("customer_id")
    )
    return [
        F.count("order_id").alias("orders_count"),
        customer_count.alias("unique_customers"),
    ]


def _sales_measures() -> list[Column]:
    return [
        *_order_measures(),
        coalesce_zero(F.sum("items_sold")).alias("items_sold"),
        F.sum("total_amount").alias("gross_revenue_eur"),
    ]


def _select_report_columns(totals: DataFrame, *, half_even: bool = False) -> DataFrame:
    amounts = revenue_columns(
        F.col("gross_revenue_eur"), F.col("refunds_eur"), half_even=half_even
    )
    return totals.select(*SUMMARY_KEY, *COUNT_MEASURES, *amounts)
