"""Sketch-based estimates of metrics whose exact values would require shuffling all orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from tillbook.functions.times import month_start, week_start
from tillbook.operators.shaping import filter_valid_dates
from tillbook.schemas import COUNT, DATE, TEXT, struct

CUSTOMER_SKETCHES = struct(date=DATE, city=TEXT, orders=COUNT, sketch=BinaryType())

# 2^14 registers: at most 8 KiB per sketch, with a relative error of about 0.8%.
_SKETCH_BITS = 14
# The rank error of a quantile over n values is at most n / 2,000.
_QUANTILE_ACCURACY = 2_000
_QUANTILES = {"p50_eur": 0.5, "p90_eur": 0.9, "p99_eur": 0.99}


def daily_customer_sketches(orders: DataFrame) -> DataFrame:
    """Return the order count and a mergeable HyperLogLog customer sketch per date and city."""
    # Hash the ID first, because the sketch would skip empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("customer_id"), _SKETCH_BITS).alias("sketch")
    return (
        filter_valid_dates(orders)
        .groupBy("date", "city")
        .agg(F.count("*").alias("orders"), sketch)
    )


def customer_reach(sketches: DataFrame) -> DataFrame:
    """Roll up each city's orders and estimated distinct customers by week, month and all time."""
    starts = {
        "week": week_start("date"),
        "month": month_start("date"),
        "all": F.lit(None),
    }
    periods = F.create_map(
        *(col for name, start in starts.items() for col in (F.lit(name), start))
    )
    return (
        sketches.select("*", F.explode(periods).alias("period", "start"))
        .groupBy("city", "period", "start")
        .agg(
            F.coalesce("start", F.min("date")).alias("period_start"),
            F.sum("orders").alias("orders"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("customers"),
        )
        .drop("start")
    )


def order_value_quantiles(orders: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 order value per month, city and channel."""
    estimates = F.percentile_approx(
        "total_amount", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        filter_valid_dates(orders)
        .groupBy(month_start("date").alias("month"), "city", "channel")
        .agg(
            F.count("*").alias("orders"),
            *(estimates[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )
