"""Approximate aggregations and ML models. Results are tested against error bounds."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tillbook.models import forecast, recommend, refund_risk, segments
from tillbook.operators.cleaning import (
    clean_baskets,
    clean_headers,
    clean_order_lines,
    clean_orders,
)
from tillbook.operators.summary import daily_order_counts
from tillbook.queries.workspace import Workspace
from tillbook.reports import estimates
from tillbook.sinks.warehouse import TableSpec
from tillbook.sources.tables import RawTables

CUSTOMER_SKETCHES = TableSpec("daily_customer_sketches", estimates.CUSTOMER_SKETCHES)

FORECAST_FROM = dt.date(2025, 4, 17)
PREDICT_FROM = dt.date(2025, 4, 1)


def approx_unique_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders and estimate distinct customers (within about 5%) by day, city and channel."""
    raw = RawTables(spark, data_dir)
    return daily_order_counts(
        clean_headers(raw.orders, raw.customers), approximate=True
    )


def approx_customer_reach(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Store daily customer sketches per city and roll them up by week, month and overall."""
    raw = RawTables(spark, data_dir)
    table = Workspace(spark, work_dir).warehouse.table(CUSTOMER_SKETCHES)
    table.replace(
        estimates.daily_customer_sketches(clean_headers(raw.orders, raw.customers))
    )
    return estimates.customer_reach(table.read())


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of order value by month, city and channel."""
    raw = RawTables(spark, data_dir)
    return estimates.order_value_quantiles(clean_orders(raw.orders, raw.customers))


def forecast_city_revenue(
    spark: SparkSession, data_dir: str, first_day: dt.date = FORECAST_FROM
) -> DataFrame:
    """Return a two-week revenue forecast for each city, alongside actual revenue."""
    raw = RawTables(spark, data_dir)
    return forecast.forecast_city_revenue(
        clean_orders(raw.orders, raw.customers), first_day
    )


def predict_refund_risk(
    spark: SparkSession, data_dir: str, first_day: dt.date = PREDICT_FROM
) -> DataFrame:
    """Predict the seven-day refund probability of each order placed on or after ``first_day``."""
    raw = RawTables(spark, data_dir)
    baskets = clean_baskets(raw.orders, raw.customers)
    return refund_risk.predict_refund_risk(baskets, raw.refunds, first_day)


def segment_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into five segments by recency, frequency and monetary value (RFM)."""
    raw = RawTables(spark, data_dir)
    return segments.segment_customers(clean_orders(raw.orders, raw.customers))


def recommend_skus(
    spark: SparkSession, data_dir: str, first_day: dt.date = PREDICT_FROM
) -> DataFrame:
    """Recommend the ten SKUs each customer is most likely to order on or after ``first_day``."""
    raw = RawTables(spark, data_dir)
    return recommend.recommend_skus(
        clean_order_lines(raw.orders, raw.customers), first_day
    )
