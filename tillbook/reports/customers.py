"""Customer reports: lifetime value, cohort retention and identity resolution."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.money import exact_sum, net_revenue, coalesce_zero, round_money
from tillbook.functions.text import trim_and_lower_ascii
from tillbook.functions.times import week_start
from tillbook.operators.components import connected_components
from tillbook.operators.customers import active_customers
from tillbook.operators.joins import skew_aware_join
from tillbook.operators.refunds import with_refund_totals
from tillbook.operators.sequences import rank_descending
from tillbook.operators.shaping import filter_valid_dates, with_date
from tillbook.storage.scratch import stage

PLACEHOLDER_THRESHOLD = 20


def customer_value(
    orders: DataFrame, customers: DataFrame, refunds: DataFrame
) -> DataFrame:
    """Summarize each active customer's orders and rank by net revenue; ties share a rank.

    ``orders`` may include other customers' orders, which are dropped after aggregation.
    """
    order_stats = (
        with_refund_totals(with_date(orders), refunds)
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("orders"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            exact_sum("total_amount").alias("gross"),
            exact_sum("refunded").alias("refunded"),
        )
    )
    gross = coalesce_zero("gross")
    refunded = coalesce_zero("refunded")
    customer_metrics = (
        active_customers(customers)
        .join(order_stats, "customer_id", "left")
        .select(
            "customer_id",
            "city",
            coalesce_zero("orders").alias("orders"),
            "first_date",
            "last_date",
            round_money(gross).alias("gross_eur"),
            round_money(refunded).alias("refunds_eur"),
            round_money(net_revenue(gross, refunded)).alias("net_eur"),
        )
    )
    return rank_descending(stage(customer_metrics), "net_eur", "value_rank")


def weekly_cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute weekly retention for customer cohorts defined by the week of their first order."""
    cohort_week = F.min("week").over(Window.partitionBy("customer_id"))
    weeks_since = (F.datediff("week", "cohort_week") / 7).cast("int")
    # Every cohort member orders in the first week, so the maximum weekly count is the cohort size.
    cohort_size = F.max("customers").over(Window.partitionBy("cohort_week"))
    return (
        filter_valid_dates(orders)
        .groupBy("customer_id", week_start("date").alias("week"))
        .agg(F.count("*").alias("orders"), exact_sum("total_amount").alias("gross"))
        .withColumn("cohort_week", cohort_week)
        .groupBy("cohort_week", weeks_since.alias("weeks_since"))
        .agg(
            F.count("*").alias("customers"),
            F.sum("orders").alias("orders"),
            round_money(F.sum("gross")).alias("gross_eur"),
        )
        .withColumn("cohort_size", cohort_size)
        .select(
            "cohort_week",
            "weeks_since",
            "cohort_size",
            "customers",
            "orders",
            "gross_eur",
        )
        .withColumn("retention", F.col("customers") / F.col("cohort_size"))
    )


def build_account_edges(
    customers: DataFrame, placeholder_threshold: int = PLACEHOLDER_THRESHOLD
) -> DataFrame:
    """Build edges (a, b) between accounts that share a match key: email, or name and city.

    Each account links only to the smallest account ID with the same key. Keys shared by more
    than ``placeholder_threshold`` accounts are treated as placeholders and ignored.
    """
    email = F.nullif(trim_and_lower_ascii("email"), F.lit(""))
    name_and_city = ("first_name", "last_name", "city")
    match_keys = F.array(
        F.when(email.isNotNull(), F.array(email)),
        F.when(F.concat(*name_and_city).isNotNull(), F.array(*name_and_city)),
    )
    account_keys = (
        customers.select(
            F.col("customer_id").alias("a"), F.explode(match_keys).alias("detail")
        )
        .dropna()
        .distinct()
    )
    shared_keys = (
        account_keys.groupBy("detail")
        .agg(F.min("a").alias("b"), F.count("*").alias("accounts"))
        .filter(F.col("accounts").between(2, placeholder_threshold))
    )
    return skew_aware_join(account_keys, shared_keys, ["detail"]).select("a", "b")


def link_customer_accounts(customers: DataFrame) -> DataFrame:
    """Label each account with the smallest ID and the size of its connected component."""
    components = stage(connected_components(build_account_edges(customers)))
    persons = components.groupBy("component").agg(
        F.min("node").alias("person_id"), F.count("*").alias("accounts")
    )
    linked = skew_aware_join(components, persons, ["component"]).withColumnRenamed(
        "node", "customer_id"
    )
    accounts = customers.select("customer_id").distinct()
    return accounts.join(linked, "customer_id", "left").select(
        "customer_id",
        F.coalesce("person_id", "customer_id").alias("person_id"),
        F.coalesce("accounts", F.lit(1)).alias("accounts"),
    )
