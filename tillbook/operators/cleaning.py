"""Transform raw order documents into clean orders.

An order can be ingested many times; ``src_file`` and ``src_pos`` give the arrival order of its
records. A record is *valid* if it is paid and has an item priced above zero. A *clean* order is a
valid, deduplicated order whose customer is active.
"""

from enum import StrEnum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions import orders as rules
from tillbook.functions.money import exact_sum, compute_line_amount, round_money
from tillbook.operators.customers import join_active_customers
from tillbook.operators.joins import skew_aware_join, rebalance_by_key
from tillbook.operators.shaping import parse_created_at, with_date
from tillbook.schemas import (
    ARRIVAL_ORDER,
    INT,
    ITEM,
    ORDER_HEADER,
    ORDERS_CLEAN,
    REJECTED_ITEMS,
)
from tillbook.storage.scratch import stage

# Maximum records per order compared in one task. Above this, only the earliest is shuffled.
_FEW_COPIES = 1000


class DedupPolicy(StrEnum):
    """Strategy for handling duplicate orders. The choice affects revenue."""

    FIRST_VALID = "first_valid"
    """Keep the earliest valid record."""

    FIRST_RAW = "first_raw"
    """Deduplicate before validating, so an order first sent as pending is dropped."""

    MERGE_ITEMS = "merge_items"
    """Sum the items of paid records with identical headers, so a resend doubles the order."""


def paid_copies(raw_orders: DataFrame) -> DataFrame:
    """Return the order records whose status is exactly 'paid'."""
    return raw_orders.filter(rules.is_paid())


def filter_valid_orders(raw_orders: DataFrame) -> DataFrame:
    """Return the paid order records that have an item priced above zero."""
    return raw_orders.filter(rules.is_valid_order())


def drop_skus(orders: DataFrame) -> DataFrame:
    """Keep only quantities and prices in ``items``, so the scan can prune the SKU field."""
    return orders.withColumn("items", F.arrays_zip("items.qty", "items.unit_price"))


def with_totals(orders: DataFrame) -> DataFrame:
    """Replace ``items`` with the ``items_sold`` and ``total_amount`` of the validly priced items.

    The arrays are summed in place, so items are never exploded or shuffled.
    """
    totals = {
        "items_sold": rules.basket_units("items"),
        "total_amount": rules.basket_amount("items"),
    }
    with_valid_items = drop_skus(orders).withColumn("items", rules.valid_items())
    return with_valid_items.withColumns(totals).drop("items")


def dedup_orders(orders: DataFrame) -> DataFrame:
    """Keep the first row to arrive per ``order_id``, with the order's row count in ``copies``.

    Null IDs are treated as one order. Partial aggregation runs before the shuffle, so each task
    shuffles one row per order regardless of the number of duplicates.
    """
    payload_cols = [
        name for name in orders.columns if name not in (*ARRIVAL_ORDER, "order_id")
    ]
    return (
        orders.groupBy("order_id")
        .agg(
            F.min(F.struct(*ARRIVAL_ORDER, *payload_cols)).alias("first"),
            F.count("*").alias("copies"),
        )
        .select("order_id", "first.*", "copies")
    )


def dedup_wide_orders(orders: DataFrame) -> DataFrame:
    """Deduplicate like :func:`dedup_orders`, for rows too wide to sort a whole input split.

    Rows are shuffled first, then aggregated in the smaller shuffle partitions. To avoid skew,
    heavily duplicated orders are deduplicated beforehand using only their arrival columns.
    """
    arrival = F.struct(*ARRIVAL_ORDER)
    hot_orders = stage(
        dedup_orders(orders.select("order_id", *ARRIVAL_ORDER))
        .filter(F.col("copies") > _FEW_COPIES)
        .select(
            "order_id", arrival.alias("earliest"), F.col("copies").alias("all_copies")
        )
    )
    joined = skew_aware_join(orders, hot_orders, ["order_id"], "left", nulls_match=True)
    candidates = joined.filter(
        F.isnull("earliest") | (arrival == F.col("earliest"))
    ).drop("earliest")
    deduped = dedup_orders(candidates.repartition("order_id"))
    return deduped.withColumn("copies", F.coalesce("all_copies", "copies")).drop(
        "all_copies"
    )


def with_totals_and_validity(raw_orders: DataFrame) -> DataFrame:
    """Replace each record's items with totals and add the ``qualifies`` validity flag."""
    return with_totals(raw_orders.withColumn("qualifies", rules.is_valid_order()))


def dedup_valid_orders(raw_orders: DataFrame) -> DataFrame:
    """Return the earliest valid record per order, with totals and a parsed ``created_at``."""
    return dedup_orders(parse_created_at(with_totals(filter_valid_orders(raw_orders))))


def merge_duplicate_orders(flagged_orders: DataFrame) -> DataFrame:
    """Sum valid records with identical headers, keeping each group's earliest arrival position."""
    merged = (
        flagged_orders.filter("qualifies")
        .groupBy(*ORDER_HEADER.names)
        .agg(
            F.min(F.struct(*ARRIVAL_ORDER)).alias("arrival"),
            F.sum("items_sold").alias("items_sold"),
            exact_sum("total_amount").alias("total_amount"),
        )
    )
    return parse_created_at(merged.select("*", "arrival.*").drop("arrival"))


def apply_dedup_policy(
    flagged_orders: DataFrame,
    customers: DataFrame,
    policy: DedupPolicy = DedupPolicy.FIRST_VALID,
) -> DataFrame:
    """Return clean orders from validity-flagged records, keeping source file and position."""
    parsed = parse_created_at(flagged_orders)
    match DedupPolicy(policy):
        case DedupPolicy.FIRST_VALID:
            return join_active_customers(
                dedup_orders(parsed.filter("qualifies")), customers
            )
        case DedupPolicy.FIRST_RAW:
            return join_active_customers(
                dedup_orders(parsed).filter("qualifies"), customers
            )
        case DedupPolicy.MERGE_ITEMS:
            merged = join_active_customers(
                merge_duplicate_orders(flagged_orders), customers
            )
            output_totals = {
                "items_sold": F.col("items_sold").try_cast(INT),
                "total_amount": round_money("total_amount"),
            }
            # The join leaves all of a hot customer's orders in one task; rebalance before sorting.
            return dedup_orders(rebalance_by_key(merged, "order_id")).withColumns(
                output_totals
            )


def clean_orders(
    raw_orders: DataFrame,
    customers: DataFrame,
    policy: DedupPolicy = DedupPolicy.FIRST_VALID,
) -> DataFrame:
    """Return one row per paid, validly priced order of an active customer, with city and totals."""
    return apply_dedup_policy(
        with_totals_and_validity(raw_orders), customers, policy
    ).select(*ORDERS_CLEAN.names)


def clean_headers(raw_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return clean orders without totals, avoiding the cost of summing their items."""
    headers = parse_created_at(filter_valid_orders(raw_orders).drop("items"))
    return join_active_customers(dedup_orders(headers), customers)


def explode_items(orders: DataFrame) -> DataFrame:
    """Explode ``items`` into one row per item, with its fields and a 1-based ``item_pos``."""
    header_cols = [name for name in orders.columns if name != "items"]
    return orders.select(
        *header_cols, F.posexplode("items").alias("index", "item")
    ).select(*header_cols, (F.col("index") + 1).alias("item_pos"), "item.*")


def valid_lines(orders: DataFrame) -> DataFrame:
    """Return one row per validly priced item, with its unrounded ``line_amount``."""
    price = F.col("unit_price")
    lines = explode_items(orders).filter(rules.is_valid_price(price))
    return lines.withColumn("line_amount", compute_line_amount(F.col("qty"), price))


def rejected_lines(raw_orders: DataFrame) -> DataFrame:
    """Return the line items of paid records that have a zero, negative or null price."""
    return explode_items(paid_copies(raw_orders)).filter(
        ~rules.is_valid_price(F.col("unit_price"))
    )


def rejected_items(raw_orders: DataFrame) -> DataFrame:
    """Build the reject log: every rejected item of every paid record, with its message."""
    message = rules.reject_message(F.col("order_id"), F.col("sku"), F.col("unit_price"))
    return (
        rejected_lines(raw_orders)
        .withColumn("message", message)
        .select(*REJECTED_ITEMS.names)
    )


def dedup_valid_baskets(raw_orders: DataFrame) -> DataFrame:
    """Return the earliest valid record per order, with ``date`` and the full ``items`` array."""
    return with_date(
        dedup_wide_orders(parse_created_at(filter_valid_orders(raw_orders)))
    )


def clean_baskets(raw_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return clean orders with ``date`` and the full ``items`` array instead of totals."""
    return join_active_customers(dedup_valid_baskets(raw_orders), customers)


def clean_order_lines(
    raw_orders: DataFrame, customers: DataFrame, *, mark_repeats: bool = False
) -> DataFrame:
    """Return one row per validly priced item of a clean order, as input to the product reports.

    With ``mark_repeats``, ``is_repeat`` flags lines whose SKU is on an earlier line of the order.
    """
    baskets = clean_baskets(raw_orders, customers)
    flag_cols = []
    if mark_repeats:
        skus = F.transform(
            "items",
            lambda item: F.when(rules.is_valid_price(item.unit_price), item.sku),
        )
        has_duplicate_skus = F.size(F.array_distinct("items.sku")) < F.size("items")
        baskets = baskets.withColumn("skus", F.when(has_duplicate_skus, skus))
        is_repeat = F.expr("array_position(skus, sku) < item_pos").eqNullSafe(True)
        flag_cols.append(is_repeat.alias("is_repeat"))
    header_cols = ("order_id", "item_pos", "customer_id", "date", "city", "channel")
    return valid_lines(baskets).select(
        *header_cols, *ITEM.names, "line_amount", *flag_cols
    )
