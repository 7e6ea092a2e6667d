"""Lightweight variants of the consolidation job that use different deduplication policies."""

import datetime as dt
import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from tillbook.operators import cleaning
from tillbook.operators.cleaning import DedupPolicy, clean_orders
from tillbook.operators.customers import active_customers
from tillbook.operators.ledger import build_ledger_entries_from_deduplicated
from tillbook.operators.shaping import with_date
from tillbook.operators.summary import daily_city_sales, summarize_entries
from tillbook.plans.consolidation import (
    load_refunds,
    report_unreadable_files,
    summarize_stored,
)
from tillbook.plans.history import reset_history
from tillbook.session import run_concurrently
from tillbook.sinks.daily_csv import DAY_FOLDERS, export_report
from tillbook.sinks.warehouse import ORDERS_CLEAN, Warehouse
from tillbook.sources.deliveries import Delivery
from tillbook.storage.scratch import stage_and_count

log = logging.getLogger(__name__)

REPORTS_FOLDER = "_reports"


@dataclass(frozen=True)
class DirectRunStats:
    """Metrics for one direct run."""

    unreadable_files: int
    active_customers: int
    clean_orders: int
    refunds: int
    dates: int


def run_direct(
    delivery: Delivery, output_dir: str, policy: DedupPolicy = DedupPolicy.FIRST_RAW
) -> DirectRunStats:
    """Write one CSV folder per date directly from the delivered files, without a warehouse.

    Unreadable order files are listed in ``_reports`` within the output folder.
    """
    delivery.parse_all()
    spark = delivery.files.sparkSession
    customers = delivery.customers
    refunds = delivery.refunds
    reports = Warehouse(spark, f"{output_dir}/{REPORTS_FOLDER}")
    steps = [
        lambda: stage_and_count(clean_orders(delivery.orders, customers, policy)),
        partial(report_unreadable_files, delivery, reports),
        active_customers(customers).count,
        refunds.count,
    ]
    (orders, n_orders), n_unreadable, n_active, n_refunds = run_concurrently(
        spark, steps
    )
    stats = DirectRunStats(
        unreadable_files=n_unreadable,
        active_customers=n_active,
        clean_orders=n_orders,
        refunds=n_refunds,
        dates=len(
            export_report(daily_city_sales(orders, refunds), output_dir, DAY_FOLDERS)
        ),
    )
    log.info("Finished the direct run: %s", stats)
    return stats


def load_staged(
    delivery: Delivery,
    staging: Warehouse,
    policy: DedupPolicy = DedupPolicy.MERGE_ITEMS,
) -> None:
    """Overwrite the orders_clean and refunds Parquet folders (step 1 of the staged job)."""
    report_unreadable_files(delivery.parse_all(), staging)
    deduped_orders = cleaning.apply_dedup_policy(
        cleaning.with_totals_and_validity(delivery.orders), delivery.customers, policy
    )
    loads = [
        partial(staging.table(ORDERS_CLEAN).replace_all, with_date(deduped_orders)),
        partial(load_refunds, delivery.refunds, staging),
    ]
    with staging.loading():
        reset_history(staging, possible=False)
        run_concurrently(staging.spark, loads)


def export_staged(staging: Warehouse, output_dir: str) -> list[dt.date]:
    """Write one CSV folder per date from the staged data (step 2 of the staged job)."""
    return export_report(summarize_stored(staging), output_dir, DAY_FOLDERS)


def summarize_one_delivery(delivery: Delivery, day: dt.date) -> DataFrame:
    """Build the report from the order files delivered on ``day``, without any order history.

    Matching paid duplicates are summed. Late-arriving orders produce rows for earlier dates, and
    refunds of orders from other files are excluded.
    """
    delivery = delivery.only_orders_of(day)
    merged = cleaning.merge_duplicate_orders(
        cleaning.with_totals_and_validity(delivery.orders)
    )
    deduped_orders = cleaning.dedup_orders(merged)
    return summarize_entries(
        build_ledger_entries_from_deduplicated(
            deduped_orders, delivery.customers, delivery.refunds
        )
    )
