"""The standard job: load delivered files into the warehouse, then aggregate and publish.

The two phases share only the warehouse tables, so each can run or restart independently.
"""

import datetime as dt
import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tillbook.errors import MissingInputError
from tillbook.functions.money import coalesce_zero
from tillbook.functions.orders import is_valid_order
from tillbook.operators import cleaning
from tillbook.operators.customers import active_customers, mark_by_lookup
from tillbook.operators.shaping import Days, with_date
from tillbook.operators.summary import daily_city_sales
from tillbook.plans.history import reset_history
from tillbook.plans.publishing import Publisher
from tillbook.schemas import ARRIVAL_ORDER
from tillbook.session import run_concurrently
from tillbook.sinks.warehouse import (
    DAILY_CITY_SALES,
    ORDERS_CLEAN,
    ORDERS_DROPPED,
    REFUNDS,
    REJECTED_ITEMS,
    UNREADABLE_FILES,
    Warehouse,
)
from tillbook.sources.deliveries import Delivery
from tillbook.sources.tables import repartition_if_needed
from tillbook.storage.scratch import stage, stage_and_count

log = logging.getLogger(__name__)

_PATHS_IN_LOG = 100


@dataclass(frozen=True)
class OrderLoadStats:
    """Metrics for a single order load."""

    active_customers: int
    rejected_items: int
    valid_copies: int = 0
    duplicates_removed: int = 0
    orders_stored: int = 0


def store_rejected_items(raw_orders: DataFrame, warehouse: Warehouse) -> int:
    """Overwrite the ``rejected_items`` table and return its row count."""
    return warehouse.table(REJECTED_ITEMS).replace_all(
        cleaning.rejected_items(raw_orders)
    )


def report_unreadable_files(delivery: Delivery, warehouse: Warehouse) -> int:
    """Record any unreadable order files in the ``unreadable_files`` table and log a warning."""
    table = warehouse.table(UNREADABLE_FILES)
    if count := table.replace_all(delivery.unreadable_files):
        paths = ", ".join(
            row.path for row in table.read().orderBy("path").take(_PATHS_IN_LOG)
        )
        log.warning(
            "%d order files are unreadable (all are in %s): %s",
            count,
            table.name,
            paths,
        )
    return count


def load_orders(
    raw_orders: DataFrame,
    customers: DataFrame,
    warehouse: Warehouse,
    *,
    keep_dropped: bool = False,
) -> OrderLoadStats:
    """Overwrite ``orders_clean`` and ``rejected_items``.

    Existing orders are left unchanged if the input has no valid paid orders. With
    ``keep_dropped``, orders without an active customer are stored for later deliveries.
    """
    table = warehouse.table(ORDERS_CLEAN)
    input_metrics = Observation()
    paid_orders = cleaning.paid_copies(raw_orders).observe(
        input_metrics, F.count_if(is_valid_order()).alias("valid")
    )
    stage_lookup = partial(stage_and_count, active_customers(customers))
    write_rejects = partial(store_rejected_items, paid_orders, warehouse)
    (lookup, active_count), rejected_count = run_concurrently(
        warehouse.spark, [stage_lookup, write_rejects]
    )
    if not input_metrics.get["valid"] and table.is_complete():
        log.warning("No order document qualifies; %s is left as it is", table.name)
        return OrderLoadStats(active_count, rejected_count)

    deduplicated = cleaning.dedup_valid_orders(
        repartition_if_needed(raw_orders, *ARRIVAL_ORDER)
    )
    output_metrics = Observation()
    flagged = mark_by_lookup(deduplicated, lookup).observe(
        output_metrics,
        coalesce_zero(F.sum(F.col("copies") - 1)).alias("duplicates_removed"),
        F.count_if("is_active").alias("orders_stored"),
    )
    flagged = with_date(stage(flagged) if keep_dropped else flagged)
    writes = [partial(table.replace_all, flagged.filter("is_active"))]
    if keep_dropped:
        dropped_table = warehouse.table(ORDERS_DROPPED)
        writes.append(
            partial(dropped_table.replace_all, flagged.filter("NOT is_active"))
        )
    reset_history(warehouse, possible=False)
    run_concurrently(warehouse.spark, writes)
    reset_history(warehouse, possible=keep_dropped)
    stats = OrderLoadStats(
        active_count, rejected_count, input_metrics.get["valid"], **output_metrics.get
    )
    log.info("Loaded %s: %s", table.name, stats)
    return stats


def load_refunds(refunds: DataFrame, warehouse: Warehouse) -> int:
    """Overwrite the ``refunds`` table with the uncleaned records and return the row count."""
    table = warehouse.table(REFUNDS)
    count = table.replace_all(with_date(refunds))
    log.info("Stored %d rows in %s", count, table.name)
    return count


def load_tables(
    raw_orders: DataFrame,
    customers: DataFrame,
    refunds: DataFrame,
    warehouse: Warehouse,
) -> OrderLoadStats:
    """Overwrite orders and refunds in a single full load that incremental loads can build on."""
    warehouse.table(DAILY_CITY_SALES)
    loads = [
        partial(load_orders, raw_orders, customers, warehouse, keep_dropped=True),
        partial(load_refunds, refunds, warehouse),
    ]
    with warehouse.loading():
        stats, _ = run_concurrently(warehouse.spark, loads)
    return stats


def load(delivery: Delivery, warehouse: Warehouse) -> OrderLoadStats:
    """Create any missing warehouse tables and load ``delivery`` into the warehouse."""
    report_unreadable_files(delivery.parse_all(), warehouse)
    return load_tables(delivery.orders, delivery.customers, delivery.refunds, warehouse)


def summarize_stored(warehouse: Warehouse, days: Days | None = None) -> DataFrame:
    """Build the report from the loaded tables. Raise if no load ran or the last is incomplete."""
    tables = warehouse.table(ORDERS_CLEAN), warehouse.table(REFUNDS)
    if warehouse.note("loading") or not all(table.is_complete() for table in tables):
        raise MissingInputError(f"{warehouse.location} holds no finished load")
    return daily_city_sales(*(table.read(bookkeeping=True) for table in tables), days)


def aggregate(publisher: Publisher) -> list[dt.date]:
    """Publish the report from the publisher's warehouse tables and return the published dates."""
    warehouse = publisher.warehouse
    return publisher.replace_all(
        summarize_stored(warehouse), warehouse.table(ORDERS_CLEAN).read()
    )


def consolidate(delivery: Delivery, publisher: Publisher) -> list[dt.date]:
    """Run the load and aggregation phases and return the published dates."""
    load(delivery, publisher.warehouse)
    return aggregate(publisher)
