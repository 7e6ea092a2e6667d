"""Audit reports on how cleaning affects row counts and revenue, and on issues it cannot detect."""

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions import orders as rules
from tillbook.functions.money import exact_sum, coalesce_zero
from tillbook.functions.times import delivery_date
from tillbook.operators import cleaning
from tillbook.operators.cleaning import DedupPolicy
from tillbook.operators.constraints import check_unique, has_multiple_values
from tillbook.operators.customers import join_active_customers, mark_active_customers
from tillbook.operators.joins import skew_aware_join
from tillbook.operators.sequences import with_previous_row
from tillbook.operators.shaping import filter_valid_dates, melt, with_date
from tillbook.operators.summary import daily_city_sales
from tillbook.schemas import ARRIVAL_ORDER, EXACT_MONEY, SUMMARY_KEY
from tillbook.storage.scratch import stage

DOUBLE_ORDER_WINDOW = dt.timedelta(minutes=10)


def stage_counts(
    raw_orders: DataFrame, customers: DataFrame, refunds: DataFrame
) -> DataFrame:
    """Return the input and output row counts of each pipeline stage as (stage, row_count)."""
    is_paid = rules.is_paid()
    # All downstream stage counts can be derived from deduplicated orders grouped by summary key.
    counts_by_key = (
        with_date(
            mark_active_customers(cleaning.dedup_valid_orders(raw_orders), customers)
        )
        .groupBy("is_active", *SUMMARY_KEY)
        .agg(F.count("*").alias("orders"), F.sum("copies").alias("copies"))
    )
    is_active = F.col("is_active")
    metrics = [
        customers.agg(
            F.count("*").alias("customer_rows"),
            F.count_if(is_active).alias("active_customer_rows"),
            F.count_distinct(F.when(is_active, F.col("customer_id"))).alias(
                "active_customers"
            ),
        ),
        raw_orders.agg(
            F.count("*").alias("order_copies"),
            F.count_if(is_paid).alias("paid_copies"),
            coalesce_zero(F.sum(F.when(is_paid, rules.rejected_item_count()))).alias(
                "rejected_items"
            ),
        ),
        counts_by_key.agg(
            coalesce_zero(F.sum("copies")).alias("valid_copies"),
            coalesce_zero(F.sum(F.col("copies") - F.col("orders"))).alias(
                "duplicates_removed"
            ),
            coalesce_zero(F.sum(F.when(is_active, F.col("orders")))).alias(
                "clean_orders"
            ),
            F.count(F.when(is_active, F.col("date"))).alias("summary_rows"),
            F.count_distinct(F.when(is_active, F.col("date"))).alias("summary_dates"),
        ),
        refunds.agg(F.count("*").alias("refund_rows")),
    ]
    return reduce(DataFrame.union, (melt(df, "stage", "row_count") for df in metrics))


def order_dispositions(raw_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Label each order document as kept, or with the cleaning rule that dropped it.

    Duplicates also include the source file and position of the first valid copy.
    """
    valid_orders = cleaning.filter_valid_orders(raw_orders).select(
        *ARRIVAL_ORDER, "order_id", "customer_id"
    )
    customer_status = customers.groupBy("customer_id").agg(
        (F.count_if("is_active") > 0).alias("is_active")
    )
    deduped_orders = skew_aware_join(
        cleaning.dedup_orders(valid_orders), customer_status, ["customer_id"], "left"
    )
    rejection_reason = F.when(~rules.is_paid(), "unpaid").when(
        ~rules.has_valid_item(), "no_valid_item"
    )
    classified = skew_aware_join(
        raw_orders.select(*ARRIVAL_ORDER, "order_id", rejection_reason.alias("flaw")),
        deduped_orders.select(
            "order_id", F.struct(*ARRIVAL_ORDER).alias("first"), "is_active"
        ),
        ["order_id"],
        "left",
        nulls_match=True,
    )
    is_duplicate = F.isnull("flaw") & (F.struct(*ARRIVAL_ORDER) != F.col("first"))
    disposition = (
        F.when(is_duplicate, "duplicate")
        .when(F.isnull("is_active"), "unknown_customer")
        .when(~F.col("is_active"), "inactive_customer")
        .otherwise("kept")
    )
    return classified.select(
        *ARRIVAL_ORDER,
        "order_id",
        F.coalesce("flaw", disposition).alias("disposition"),
        F.when(is_duplicate, F.col("first.src_file")).alias("first_file"),
        F.when(is_duplicate, F.col("first.src_pos")).alias("first_pos"),
    )


def duplicate_order_report(raw_orders: DataFrame) -> DataFrame:
    """Report duplicate orders and flag the fields that differ between their copies."""
    # Most orders are unique, so find duplicate IDs first and compare only those orders' contents.
    duplicate_ids = check_unique(raw_orders, ["order_id"])
    return (
        skew_aware_join(raw_orders, duplicate_ids, ["order_id"], "semi")
        .withColumn("items", rules.basket_digest("items"))
        .groupBy("order_id")
        .agg(
            F.count("*").alias("copies"),
            F.count_if(rules.is_paid()).alias("paid_copies"),
            F.count_distinct("src_file").alias("files"),
            F.min("src_file").alias("first_file"),
            F.max("src_file").alias("last_file"),
            has_multiple_values("customer_id").alias("customer_differs"),
            has_multiple_values("channel").alias("channel_differs"),
            has_multiple_values("created_at").alias("time_differs"),
            has_multiple_values("payment_status").alias("status_differs"),
            has_multiple_values("items").alias("items_differ"),
        )
    )


def dedup_policy_impact(raw_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute daily orders, items and revenue per deduplication policy, compared to the default."""
    staged_orders = stage(cleaning.with_totals_and_validity(raw_orders))

    def aggregate_for_policy(policy: DedupPolicy) -> DataFrame:
        return (
            with_date(cleaning.apply_dedup_policy(staged_orders, customers, policy))
            .groupBy("date", F.lit(policy.value).alias("source"))
            .agg(
                F.count("*").alias("orders"),
                F.sum("items_sold").alias("items_sold"),
                exact_sum("total_amount").alias("gross"),
            )
        )

    def select_metric(policy: Column | str, name: str) -> Column:
        return F.when(F.col("source") == policy, F.col(name))

    policy = F.col("policy")
    gross, default_gross = (
        exact_sum(select_metric(p, "gross")) for p in (policy, DedupPolicy.FIRST_VALID)
    )
    # Replicate each total across all policies so a policy with no orders that day still gets a row.
    return (
        reduce(DataFrame.union, map(aggregate_for_policy, DedupPolicy))
        .withColumn("policy", F.explode(F.lit([p.value for p in DedupPolicy])))
        .groupBy("date", "policy")
        .agg(
            *(
                coalesce_zero(F.sum(select_metric(policy, name))).alias(name)
                for name in ("orders", "items_sold")
            ),
            gross.alias("gross_eur"),
            (gross - default_gross).cast(EXACT_MONEY).alias("gross_change_eur"),
        )
    )


def revenue_bridge(
    raw_orders: DataFrame, customers: DataFrame, refunds: DataFrame
) -> DataFrame:
    """Reconcile raw amounts to reported net revenue as exact (line, amount_eur) rows.

    Some lines are the difference between two totals, so each total is emitted as a signed entry
    and the entries are summed per line.
    """
    is_paid = rules.is_paid()
    has_valid_price = rules.is_valid_price(F.col("unit_price"))
    line_amount = F.col("qty") * F.col("unit_price")
    item_totals = cleaning.explode_items(cleaning.drop_skus(raw_orders)).agg(
        exact_sum(line_amount).alias("all_items"),
        exact_sum(F.when(~is_paid, line_amount)).alias("unpaid"),
        exact_sum(F.when(is_paid & ~has_valid_price, line_amount)).alias(
            "invalid_price"
        ),
        exact_sum(F.when(is_paid & has_valid_price, line_amount)).alias("duplicate"),
    )

    deduped_orders = stage(
        mark_active_customers(cleaning.dedup_valid_orders(raw_orders), customers)
    )
    is_active = F.col("is_active")
    is_undated = F.isnull("created_at")
    total = F.col("total_amount")
    gross = exact_sum(F.when(is_active & ~is_undated, total))
    order_totals = deduped_orders.agg(
        exact_sum(-total).alias("duplicate"),
        exact_sum(F.when(~is_active, total)).alias("no_active_customer"),
        exact_sum(F.when(is_active & is_undated, total)).alias("undated"),
        gross.alias("gross"),
        gross.alias("net"),
    )
    all_refunds = refunds.agg(
        exact_sum("amount").alias("all_refunds"),
        exact_sum("amount").alias("refunds_left_out"),
    )
    reported_refunds = daily_city_sales(deduped_orders.filter(is_active), refunds).agg(
        exact_sum(-F.col("refunds_eur")).alias("refunds_left_out"),
        exact_sum("refunds_eur").alias("net"),
    )
    entries = (
        melt(df, "line", "amount")
        for df in (item_totals, order_totals, all_refunds, reported_refunds)
    )
    entries_by_line = reduce(DataFrame.union, entries).groupBy("line")
    return entries_by_line.agg(exact_sum("amount").alias("amount_eur"))


def late_arrival_profile(deduped_orders: DataFrame) -> DataFrame:
    """Compute the cumulative completeness of each date's orders by arrival delay in days."""
    days_late = F.datediff(delivery_date("src_file"), "date").alias("days_late")
    date_window = Window.partitionBy("date")
    return (
        filter_valid_dates(deduped_orders)
        .groupBy("date", days_late)
        .agg(F.count("*").alias("orders"), exact_sum("total_amount").alias("gross_eur"))
        .dropna(subset="days_late")
        .withColumn(
            "orders_so_far", F.sum("orders").over(date_window.orderBy("days_late"))
        )
        .withColumn(
            "share_complete", F.col("orders_so_far") / F.sum("orders").over(date_window)
        )
    )


def suspected_double_orders(
    raw_orders: DataFrame,
    customers: DataFrame,
    max_gap: dt.timedelta = DOUBLE_ORDER_WINDOW,
) -> DataFrame:
    """Find clean orders placed at most ``max_gap`` after one with the same customer and items."""
    basket_digest = rules.basket_digest(F.sort_array(rules.valid_items()))
    deduped_orders = cleaning.dedup_valid_orders(
        raw_orders.withColumn("basket", basket_digest)
    )
    sort_keys = ("basket", "customer_id", "created_at", "order_id")
    orders = join_active_customers(deduped_orders, customers).dropna(subset=sort_keys)

    previous = F.col("previous")
    return (
        with_previous_row(orders.select(*sort_keys, "total_amount"), sort_keys)
        .filter("previous.basket = basket AND previous.customer_id = customer_id")
        .filter(F.col("created_at") - previous.created_at <= max_gap)
        .select(
            "order_id",
            previous.order_id.alias("previous_order_id"),
            "customer_id",
            "created_at",
            previous.created_at.alias("previous_created_at"),
            "total_amount",
        )
    )
