"""Build ledger entries for clean orders and their refunds, keyed by (date, city, channel).

Each order produces one entry with ``is_sale`` set, plus one entry per refund date. Refund entries
populate ``refund_rows`` and ``refunded`` and leave the sale columns null, so a single aggregation
can cover both entry types, and raw orders are read and cleaned only once.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.cleaning import dedup_valid_orders, paid_copies, drop_skus
from tillbook.operators.customers import mark_active_customers
from tillbook.operators.joins import skew_aware_join
from tillbook.operators.refunds import with_refund_days
from tillbook.operators.shaping import Days, on_days, with_date
from tillbook.storage.scratch import stage

_SALE_COLUMNS = ("order_id", "customer_id", "items_sold", "total_amount")


def build_ledger_entries(
    raw_orders: DataFrame,
    customers: DataFrame,
    refunds: DataFrame,
    *,
    orphans: bool = False,
) -> DataFrame:
    """Build sale and refund entries for the clean orders in ``raw_orders``.

    With ``orphans``, refunds without a clean order are included, with a null city and channel.
    """
    return build_ledger_entries_from_deduplicated(
        dedup_valid_orders(raw_orders), customers, refunds, orphans=orphans
    )


def build_ledger_entries_for_days(
    raw_orders: DataFrame, customers: DataFrame, raw_refunds: DataFrame, days: Days
) -> DataFrame:
    """Return :func:`build_ledger_entries` output for ``days`` without cleaning the full history.

    Only orders with a paid record or a refund on those days are totalled and deduplicated. Their
    records from all dates are considered, since the earliest may fall outside ``days``.
    """
    # A parseable timestamp starts with its date, so a range filter can prune on Parquet statistics.
    iso_dates = sorted(day.isoformat() for day in days) or [""]
    created_at = F.col("created_at")
    date_filter = created_at.between(iso_dates[0], f"{iso_dates[-1]}~") & F.substring(
        created_at, 1, 10
    ).isin(iso_dates)
    refunds = raw_refunds.filter(date_filter)
    order_ids = (
        paid_copies(raw_orders)
        .filter(date_filter)
        .select("order_id")
        .union(refunds.select("order_id"))
    )
    paid_orders = drop_skus(paid_copies(raw_orders))
    affected_orders = skew_aware_join(
        paid_orders, stage(order_ids.distinct()), ["order_id"], "semi", nulls_match=True
    )
    return on_days(build_ledger_entries(affected_orders, customers, refunds), days)


def build_ledger_entries_from_deduplicated(
    deduped_orders: DataFrame,
    customers: DataFrame,
    refunds: DataFrame,
    *,
    orphans: bool = False,
) -> DataFrame:
    """Like :func:`build_ledger_entries`, but take deduplicated orders that already have totals."""
    # Join refunds first, while the orders are still partitioned by order_id.
    with_refunds = with_refund_days(
        with_date(deduped_orders), refunds, "full" if orphans else "left"
    )
    orders = mark_active_customers(with_refunds, customers)

    # The leading null is a placeholder for the sale entry.
    entries = F.concat(F.array(F.lit(None)), F.coalesce("refund_days", F.array()))
    is_sale = F.isnull("refund")
    is_clean = F.col("is_active")
    return (
        orders.withColumn("refund", F.explode(entries))
        .filter(is_clean | ~is_sale if orphans else is_clean)
        .select(
            F.when(is_sale, F.col("date"))
            .otherwise(F.col("refund.date"))
            .alias("date"),
            "city",
            F.when(is_clean, F.col("channel")).alias("channel"),
            is_sale.alias("is_sale"),
            *(F.when(is_sale, F.col(name)).alias(name) for name in _SALE_COLUMNS),
            "refund.refund_rows",
            "refund.refunded",
        )
    )


def filter_reportable_entries(entries: DataFrame) -> DataFrame:
    """Keep sale entries with a date, and refund entries with a date, city and channel."""
    has_dimensions = F.isnotnull("city") & F.isnotnull("channel")
    return entries.filter(F.isnotnull("date") & (F.col("is_sale") | has_dimensions))
