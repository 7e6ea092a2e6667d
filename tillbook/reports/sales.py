"""Revenue reports that supplement the daily report, built from clean orders or ledger entries."""

from decimal import Decimal
from functools import reduce
from itertools import compress, product

import pandas as pd
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillbook.functions.money import (
    exact_sum,
    coalesce_zero,
    revenue_columns,
    round_money,
)
from tillbook.functions.times import month_start
from tillbook.operators.joins import skew_aware_join, rebalance_by_key
from tillbook.operators.ledger import filter_reportable_entries
from tillbook.operators.shaping import filter_valid_dates
from tillbook.schemas import MEASURES, SUMMARY_KEY
from tillbook.storage.scratch import stage

_DAYS_PER_WEEK = 7
_BASELINE_WEEKS = 4


def complete_daily_ledger(entries: DataFrame) -> DataFrame:
    """Build a daily report from all ledger entries, including those with null key columns."""
    return entries.groupBy(*SUMMARY_KEY).agg(
        F.count_if("is_sale").alias("orders"),
        coalesce_zero(F.sum("refund_rows")).alias("refund_rows"),
        *revenue_columns(exact_sum("total_amount"), F.sum("refunded")),
    )


def net_revenue_by_order_date(orders: DataFrame) -> DataFrame:
    """Compute net revenue by order date from clean orders that include refund totals."""
    return (
        filter_valid_dates(orders)
        .groupBy(*SUMMARY_KEY)
        .agg(
            F.count("*").alias("orders"),
            F.count_if(F.col("refund_rows") > 0).alias("refunded_orders"),
            *revenue_columns(F.sum("total_amount"), F.sum("refunded")),
        )
    )


def monthly_sales_cube(entries: DataFrame) -> DataFrame:
    """Build a cube over month, city and channel, with exact distinct customers at every level.

    ``level`` is the grouping ID: a bitmask with 4, 2 and 1 set when month, city and channel,
    respectively, are rolled up. Includes the same refunds as the daily report.
    """
    metric_cols = ("orders", "items_sold", "total_amount", "refunded")
    dimensions = ("month", "city", "channel")
    reportable_entries = stage(
        filter_reportable_entries(entries)
        .withColumn("orders", F.isnotnull("order_id").cast("int"))
        .select(*SUMMARY_KEY, "is_sale", "customer_id", *metric_cols)
    )
    # Pre-aggregate so the cube's eight grouping sets expand daily rows, not orders or customers.
    cube = (
        reportable_entries.groupBy(*SUMMARY_KEY)
        .agg(
            F.bool_or("is_sale").alias("has_sales"),
            *(F.sum(c).alias(c) for c in metric_cols),
        )
        .where("has_sales")
        .withColumn("month", month_start("date"))
        .cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("level"),
            F.sum("orders").alias("orders_count"),
            F.sum("items_sold").alias("items_sold"),
            *revenue_columns(F.sum("total_amount"), F.sum("refunded")),
        )
    )
    sales = reportable_entries.where("is_sale").withColumn("month", month_start("date"))
    keys = ["level", *dimensions]
    customer_counts = _count_customers_per_level(sales, dimensions)
    return skew_aware_join(cube, customer_counts, keys, nulls_match=True).select(
        *keys, *MEASURES
    )


def _count_customers_per_level(
    sales: DataFrame, dimensions: tuple[str, ...]
) -> DataFrame:
    """Count ``unique_customers`` for each cube cell. Each task processes only one ``level``."""
    customer_dims = stage(
        rebalance_by_key(
            sales.select(*dimensions, "customer_id"), "customer_id"
        ).distinct()
    )
    level_counts = (
        customer_dims.groupBy(*compress(dimensions, mask))
        .agg(F.count_distinct("customer_id").alias("unique_customers"))
        .withColumn("level", F.lit(level))
        for level, mask in enumerate(product((True, False), repeat=len(dimensions)))
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), level_counts
    )


def rolling_week_by_city(orders: DataFrame) -> DataFrame:
    """Compute trailing 7-day metrics and month-to-date revenue per city and calendar date.

    Distinct counts are not additive across days. Instead, each customer emits +1 on an order date
    and -1 a week later or on their next order date, whichever is earlier. The running sum of
    these deltas gives the distinct count.
    """
    date = F.col("date")
    customer_days = (
        filter_valid_dates(orders)
        .groupBy("city", "customer_id", "date")
        .agg(F.count("*").alias("orders"), exact_sum("total_amount").alias("gross"))
    )
    next_order_date = F.lead(date).over(
        Window.partitionBy("city", "customer_id").orderBy(date)
    )
    deltas = customer_days.withColumn(
        "until", F.least(next_order_date, date + _DAYS_PER_WEEK)
    ).selectExpr(
        "city",
        "stack(2, date, 1, orders, gross, until, -1, NULL, NULL) (date, entering, orders, gross)",
    )
    daily_deltas = deltas.groupBy("city", "date").agg(
        *(F.sum(name).alias(name) for name in ("entering", "orders", "gross"))
    )

    # Fill date gaps by expanding each row up to the day before the next delta.
    city_window = Window.partitionBy("city")
    running_window = city_window.orderBy(date)
    last_order_date = F.max(F.when(F.col("orders") > 0, date)).over(city_window)
    date_ranges = daily_deltas.withColumn(
        "end", F.least(F.lead(date).over(running_window) - 1, last_order_date)
    )
    date_spine = date_ranges.where(date <= F.col("end")).select(
        "city",
        F.posexplode(F.sequence(date, "end")).alias("offset", "date"),
        F.struct("entering", "orders", "gross").alias("figures"),
    )

    def sum_over(metric: str, window: WindowSpec) -> Column:
        return coalesce_zero(
            F.sum(F.when(F.col("offset") == 0, F.col("figures")[metric])).over(window)
        )

    week_window = running_window.rowsBetween(1 - _DAYS_PER_WEEK, Window.currentRow)
    month_window = Window.partitionBy("city", month_start(date)).orderBy(date)
    return date_spine.select(
        "city",
        "date",
        sum_over("orders", week_window).alias("orders_7d"),
        sum_over("entering", running_window).alias("customers_7d"),
        round_money(sum_over("gross", week_window)).alias("gross_7d_eur"),
        round_money(sum_over("gross", month_window)).alias("gross_month_to_date_eur"),
    )


def daily_city_gross(orders: DataFrame) -> DataFrame:
    """Compute unrounded ``gross_eur`` for each non-null city and date with sales."""
    valid_orders = filter_valid_dates(orders).dropna(subset="city")
    return valid_orders.groupBy("city", "date").agg(
        exact_sum("total_amount").alias("gross_eur")
    )


def daily_revenue_anomalies(orders: DataFrame, factor: int = 2) -> DataFrame:
    """Find days when a city's revenue is more than ``factor`` times above or below its baseline.

    The baseline is the mean for the same weekday over the previous four weeks, and is defined
    only if revenue was positive on all four days. Days with no orders are also checked.
    """
    daily_gross = stage(daily_city_gross(orders))
    weeks_ago = F.col("weeks_ago")
    gross = F.col("gross_eur")
    is_baseline = (weeks_ago > 0) & (gross > 0)
    baseline_mean = exact_sum(F.when(is_baseline, gross)) * (
        Decimal(1) / _BASELINE_WEEKS
    )
    gross_with_baseline = (
        daily_gross.withColumn(
            "weeks_ago", F.explode(F.sequence(F.lit(0), F.lit(_BASELINE_WEEKS)))
        )
        .withColumn("date", F.col("date") + weeks_ago * _DAYS_PER_WEEK)
        .where(F.col("date") <= daily_gross.agg(F.max("date")).scalar())
        .groupBy("city", "date")
        .agg(
            exact_sum(F.when(weeks_ago == 0, gross)).alias("gross_eur"),
            baseline_mean.cast("decimal(30,6)").alias("baseline_eur"),
            F.count_if(is_baseline).alias("baseline_days"),
        )
        .where(F.col("baseline_days") == _BASELINE_WEEKS)
        .drop("baseline_days")
    )
    baseline = F.col("baseline_eur")
    direction = F.when(gross > baseline * factor, "high").when(
        gross * factor < baseline, "low"
    )
    return gross_with_baseline.withColumn("direction", direction).dropna(
        subset="direction"
    )


def city_spelling_variants(orders: DataFrame) -> DataFrame:
    """Find cities with multiple spellings that differ only in padding, case or Unicode form."""

    # Spark has no Unicode normalization. The UDF runs per distinct spelling, not per order.
    @F.pandas_udf("string")
    def normalize_city(city: pd.Series) -> pd.Series:
        return city.str.strip(" ").str.normalize("NFC").str.lower()

    spellings = (
        orders.dropna(subset="city")
        .groupBy("city")
        .agg(F.count("*").alias("orders"), exact_sum("total_amount").alias("gross_eur"))
        .withColumn("canonical", normalize_city("city"))
    )
    window = Window.partitionBy("canonical")
    main_spelling = F.min_by("city", F.struct(-F.col("orders"), "city")).over(window)
    return (
        spellings.withColumns(
            {"main_spelling": main_spelling, "spellings": F.count("*").over(window)}
        )
        .where("spellings > 1")
        .select("city", "main_spelling", "orders", "gross_eur")
    )
