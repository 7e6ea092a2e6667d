"""Customer lookups and joins that enrich orders with the customer's city."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.joins import skew_aware_join, with_hash_join_hint


def dedup_customers(customers: DataFrame) -> DataFrame:
    """Return one (customer_id, city) row per customer, taking the minimum city on conflict."""
    return customers.groupBy("customer_id").agg(F.min("city").alias("city"))


def active_customers(customers: DataFrame) -> DataFrame:
    """Return one (customer_id, city) row per customer with an active row. Null means inactive."""
    return dedup_customers(customers.filter("is_active").dropna(subset="customer_id"))


def join_active_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Add ``city``, and drop the orders of inactive and unknown customers."""
    return skew_aware_join(
        orders, with_hash_join_hint(active_customers(customers)), ["customer_id"]
    )


def mark_active_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Add ``city`` and ``is_active``, keeping every order."""
    return mark_by_lookup(orders, active_customers(customers))


def mark_by_lookup(orders: DataFrame, active_lookup: DataFrame) -> DataFrame:
    """Like :func:`mark_active_customers`, but take the output of :func:`active_customers`."""
    lookup = active_lookup.withColumn("is_active", F.lit(True))
    joined = skew_aware_join(
        orders, with_hash_join_hint(lookup), ["customer_id"], "left"
    )
    return joined.withColumn("is_active", F.isnotnull("is_active"))


def lookup_city(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Add the ``city`` of the customer, active or not; null for an unknown customer."""
    return skew_aware_join(
        orders, with_hash_join_hint(dedup_customers(customers)), ["customer_id"], "left"
    )
