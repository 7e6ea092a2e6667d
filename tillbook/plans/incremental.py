"""Incremental loads of deliveries and customer files, with the same result as a full reload."""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.changes import apply_changes, diff, anti_join
from tillbook.operators.cleaning import paid_copies, rejected_items
from tillbook.operators.customers import active_customers
from tillbook.operators.ledger import build_ledger_entries_from_deduplicated
from tillbook.operators.summary import summarize_entries
from tillbook.plans.consolidation import load_refunds, report_unreadable_files
from tillbook.plans.history import OrderHistory
from tillbook.plans.publishing import Publisher
from tillbook.schemas import ROUNDED_MONEY, SUMMARY_KEY
from tillbook.session import run_concurrently
from tillbook.sinks.warehouse import (
    ACTIVE_CUSTOMERS,
    REFUNDS,
    REJECTED_ITEMS,
    Warehouse,
)
from tillbook.sources.deliveries import Delivery
from tillbook.storage.scratch import scratch_scope, stage

log = logging.getLogger(__name__)


def apply_incremental_load(
    raw_orders: DataFrame,
    refunds: DataFrame,
    customers: DataFrame,
    publisher: Publisher,
    load_id: str,
) -> DataFrame:
    """Store new and late orders and refunds, restate the affected dates, and return the changes.

    Refund rows are not deduplicated, so a rerun is detected only by its ``load_id``. Reapplying a
    load is idempotent and completes an interrupted run.
    """
    history = OrderHistory(publisher.warehouse)
    history.add(raw_orders, customers, refunds, load_id)
    return _restate_affected_days(history, publisher)


def merge_delivery(
    raw_orders: DataFrame,
    customers: DataFrame,
    refunds: DataFrame,
    publisher: Publisher,
    *,
    staged: bool = False,
) -> DataFrame:
    """Merge a day's new orders and full customer and refund snapshots; return the changes.

    The resulting tables and daily files match a full reload. The warehouse may be empty or come
    from a full load. Rerunning a delivery is idempotent and completes an interrupted run.

    The reject log and the history share one read of ``raw_orders``, which is written to scratch
    storage unless the orders are already ``staged`` there.
    """
    warehouse = publisher.warehouse
    history = OrderHistory(warehouse)
    with warehouse.loading(), scratch_scope(warehouse.spark):
        staged_orders = raw_orders if staged else stage(paid_copies(raw_orders))
        loads = [
            partial(_log_rejected_items, staged_orders, warehouse),
            partial(load_refunds, refunds, warehouse),
        ]
        run_concurrently(warehouse.spark, loads)
        stored_refunds = warehouse.table(REFUNDS).read(bookkeeping=True)
        history.add_with_whole_files(staged_orders, customers, stored_refunds)
    return _restate_affected_days(history, publisher)


def apply_delivery(delivery: Delivery, publisher: Publisher) -> DataFrame:
    """Parse the delivered files, report unreadable ones, and run :func:`merge_delivery`."""
    report_unreadable_files(delivery.parse_all(), publisher.warehouse)
    return merge_delivery(
        delivery.orders, delivery.customers, delivery.refunds, publisher, staged=True
    )


def merge_customer_file(customers: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Merge a full customer snapshot into the active customer lookup; return the changes."""
    table = warehouse.table(ACTIVE_CUSTOMERS)
    changes = stage(diff(table.read(), active_customers(customers), ["customer_id"]))
    if not changes.isEmpty():
        with scratch_scope(warehouse.spark):
            table.replace(stage(apply_changes(table.read(), changes, ["customer_id"])))
    return changes.select("customer_id", "action", "old_city", "new_city")


def restate_for_customers(
    deduped_orders: DataFrame,
    refunds: DataFrame,
    customers: DataFrame,
    publisher: Publisher,
) -> DataFrame:
    """Restate all published dates using a new customer snapshot, and return the changes.

    ``deduped_orders`` holds the first valid copy of every order, regardless of customer status.
    When a customer's city changes, their past orders and refunds are reattributed to the new city.
    """
    changes = publisher.merge(
        summarize_entries(
            build_ledger_entries_from_deduplicated(deduped_orders, customers, refunds)
        )
    )
    old_net, new_net = (
        F.coalesce(f"{prefix}_net_revenue_eur", F.lit(0)) for prefix in ("old", "new")
    )
    return changes.select(
        *SUMMARY_KEY,
        "action",
        "old_orders_count",
        "new_orders_count",
        "old_net_revenue_eur",
        "new_net_revenue_eur",
        (new_net - old_net).cast(ROUNDED_MONEY).alias("net_change_eur"),
    )


def _restate_affected_days(history: OrderHistory, publisher: Publisher) -> DataFrame:
    days = history.unpublished_days()
    log.info("Restating %d dates", len(days))
    changes = publisher.merge(history.report(days), days)
    history.mark_published()
    return changes


def _log_rejected_items(raw_orders: DataFrame, warehouse: Warehouse) -> None:
    """Append rejected items not yet logged, reading only the delivery's ``src_file`` range."""
    table = warehouse.table(REJECTED_ITEMS)
    rejected = stage(rejected_items(raw_orders))
    min_file, max_file = rejected.agg(F.min("src_file"), F.max("src_file")).first()
    if min_file is not None:
        logged = table.read().filter(F.col("src_file").between(min_file, max_file))
        table.append(anti_join(rejected, logged, rejected.columns).hint("rebalance"))
