"""Data quality checks for inputs, warehouse tables and exports."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.orders import PAID
from tillbook.functions.text import trim_and_lower_ascii
from tillbook.functions.times import date_label
from tillbook.operators import constraints
from tillbook.operators.joins import skew_aware_join
from tillbook.operators.reconcile import EXPORT_TOLERANCE, union_sides
from tillbook.schemas import DATE, EXPORT_PREFIX, MEASURES, SUMMARY_KEY, TEXT

PRIMARY_KEYS = {
    "raw_customers": ("customer_id",),
    "raw_orders": ("order_id",),
    "raw_refunds": ("refund_id",),
    "legacy_export": SUMMARY_KEY,
    "migrated_export": SUMMARY_KEY,
}
REQUIRED_COLUMNS = {
    "customers": ("customer_id", "is_active"),
    "refunds": ("refund_id", "order_id", "amount", "created_at"),
    "orders_clean": (
        "order_id",
        "customer_id",
        "channel",
        "items_sold",
        "created_at",
        "payment_status",
    ),
    "daily_city_sales": ("date", "channel", *MEASURES),
}

_KEY_COLUMNS = {"id": TEXT, "date": DATE, "city": TEXT, "channel": TEXT}


def primary_key_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return duplicate keys per table: single-column keys as ``id``, summary keys unchanged."""

    def find_violations(table_name: str, df: DataFrame) -> DataFrame:
        keys = PRIMARY_KEYS[table_name]
        key_exprs = {key if key in _KEY_COLUMNS else "id": F.col(key) for key in keys}
        columns = (
            key_exprs.get(key, F.lit(None)).cast(dtype).alias(key)
            for key, dtype in _KEY_COLUMNS.items()
        )
        duplicates = constraints.check_unique(df, keys)
        return duplicates.select(
            F.lit(table_name).alias("table_name"), *columns, "row_count"
        )

    return reduce(
        DataFrame.union, (find_violations(*table) for table in tables.items())
    )


def required_column_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the nulls in each required column of the given tables."""
    null_counts = (
        constraints.check_not_null(df, REQUIRED_COLUMNS[table_name]).select(
            F.lit(table_name).alias("table_name"), "*"
        )
        for table_name, df in tables.items()
    )
    return reduce(DataFrame.union, null_counts)


def unpaid_documents(raw_orders: DataFrame) -> DataFrame:
    """Find orders failing ``payment_status = 'paid'``; ``near_miss`` flags case or padding errors."""
    status = F.col("payment_status")
    return constraints.check_predicate(raw_orders, status == PAID).select(
        "src_file",
        "src_pos",
        "order_id",
        status,
        (trim_and_lower_ascii(status) == PAID).alias("near_miss"),
    )


def orphan_refunds(
    refunds: DataFrame, orders: DataFrame, raw_orders: DataFrame
) -> DataFrame:
    """Find refunds with no matching clean order, with the ``cause``: unknown or dropped order."""
    orphans = constraints.check_foreign_key(refunds, orders, ["order_id"])
    raw_order_ids = (
        raw_orders.select("order_id")
        .distinct()
        .withColumn("cause", F.lit("dropped_order"))
    )
    return (
        skew_aware_join(orphans, raw_order_ids, ["order_id"], "left")
        .fillna({"cause": "unknown_order"})
        .select("refund_id", "order_id", "amount", "created_at", "cause")
    )


def export_violations(legacy: DataFrame, migrated: DataFrame) -> DataFrame:
    """Return one row per exported row and violated rule. Rules that evaluate to null pass."""
    net_diff = (
        F.col("net_revenue_eur") - F.col("gross_revenue_eur") - F.col("refunds_eur")
    )
    rules = {
        "net_mismatch": F.abs(net_diff) <= EXPORT_TOLERANCE,
        "too_many_customers": F.col("unique_customers") <= F.col("orders_count"),
        "missing_value": F.least(
            *map(F.isnotnull, REQUIRED_COLUMNS["daily_city_sales"])
        ),
        "wrong_file": F.contains(
            "path", F.concat(F.lit(EXPORT_PREFIX), date_label("date"))
        ),
    }
    violations = constraints.check_rules(union_sides(legacy, migrated), rules)
    return violations.select("side", "path", *SUMMARY_KEY, "rule")
