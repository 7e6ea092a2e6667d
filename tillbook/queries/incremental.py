"""Incremental load queries. Each stores an initial state, then applies the remaining data."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.times import wall_clock
from tillbook.operators.cleaning import dedup_valid_orders
from tillbook.operators.customers import active_customers
from tillbook.operators.joins import skew_aware_join
from tillbook.operators.ledger import build_ledger_entries_from_deduplicated
from tillbook.operators.summary import summarize_entries
from tillbook.plans import consolidation, incremental
from tillbook.plans.history import OrderHistory
from tillbook.plans.publishing import Publisher
from tillbook.queries import sql_parts as sql
from tillbook.queries.workspace import Workspace
from tillbook.schemas import MEASURES, ORDERS_CLEAN, SUMMARY_KEY
from tillbook.sinks.warehouse import ACTIVE_CUSTOMERS
from tillbook.sources.tables import RawTables
from tillbook.storage.scratch import stage

CUTOFF = dt.date(2025, 4, 1)
# Date of the earliest order file in each delivery after the initial one.
DELIVERY_DAYS = (dt.date(2025, 4, 29), dt.date(2025, 4, 30))

_REPORT = sql.summary(sql.ORDERS)


def _delivered_before(day: dt.date) -> Column:
    return F.col("src_file") < f"orders_{day}"


def _split_at_cutoff(orders: DataFrame, cutoff: dt.date) -> tuple[DataFrame, DataFrame]:
    return orders.filter(_delivered_before(cutoff)), orders.filter(
        ~_delivered_before(cutoff)
    )


def merge_new_orders(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    cutoff: dt.date = CUTOFF,
) -> DataFrame:
    """Load orders delivered before ``cutoff``, merge in the rest and return all clean orders."""
    raw = RawTables(spark, data_dir)
    history = OrderHistory(Workspace(spark, work_dir).warehouse)
    initial_orders, new_orders = _split_at_cutoff(raw.orders, cutoff)
    history.add(initial_orders, raw.customers)
    history.add(new_orders, raw.customers)
    loaded_by = F.when(_delivered_before(cutoff), "initial").otherwise("increment")
    stored_orders = history.clean_orders(bookkeeping=True)
    return stored_orders.select(*ORDERS_CLEAN.names, loaded_by.alias("loaded_by"))


MERGE_NEW_ORDERS_SQL = f"""
SELECT order_id, customer_id, city, channel, items_sold, created AS created_at, payment_status,
    total_amount, if(src_file < 'orders_{CUTOFF}', 'initial', 'increment') AS loaded_by
FROM ({sql.ORDERS})"""


def upsert_late_summary(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    cutoff: dt.date = CUTOFF,
) -> DataFrame:
    """Publish the report as of ``cutoff``, then upsert late-arriving data.

    Each returned row is labeled as inserted, updated or unchanged.
    """
    raw = RawTables(spark, data_dir)
    publisher = Workspace(spark, work_dir).publisher
    initial_orders, new_orders = _split_at_cutoff(raw.orders, cutoff)
    is_initial = (F.to_date(wall_clock("created_at")) < cutoff).eqNullSafe(True)
    initial_refunds = raw.refunds.filter(is_initial)
    new_refunds = raw.refunds.filter(~is_initial)

    incremental.apply_incremental_load(
        initial_orders, initial_refunds, raw.customers, publisher, "initial"
    )
    changes = incremental.apply_incremental_load(
        new_orders, new_refunds, raw.customers, publisher, "increment"
    )

    actions = changes.select(*SUMMARY_KEY, "action")
    report = skew_aware_join(
        publisher.published(), actions, SUMMARY_KEY, "left", nulls_match=True
    )
    action_labels = {"insert": "inserted", "update": "updated"}
    return report.replace(action_labels, subset="action").fillna(
        {"action": "unchanged"}
    )


_EARLY_REPORT = sql.substitute_tables(
    _REPORT,
    raw_orders=f"SELECT * FROM raw_orders WHERE src_file < 'orders_{CUTOFF}'",
    raw_refunds=f"SELECT * FROM raw_refunds WHERE {sql.CREATED_AT} < DATE '{CUTOFF}'",
)
UPSERT_LATE_SUMMARY_SQL = f"""
SELECT b.*,
    CASE WHEN a.date IS NULL THEN 'inserted'
        WHEN {sql.null_safe_join_condition("a", "b", *MEASURES)} THEN 'unchanged'
        ELSE 'updated'
    END AS action
FROM ({_REPORT}) AS b LEFT JOIN ({_EARLY_REPORT}) AS a ON {sql.null_safe_join_condition("a", "b")}"""


def apply_delivery(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    days: Sequence[dt.date] = DELIVERY_DAYS,
) -> DataFrame:
    """Run a full load of the first delivery, then merge later deliveries incrementally.

    Each returned report row includes the number of the delivery that last changed it.
    """
    raw = RawTables(spark, data_dir)
    publisher = Workspace(spark, work_dir).publisher
    delivery_number_col = sum(
        ((~_delivered_before(day)).cast("int") for day in days), F.lit(1)
    )

    def read_delivery(delivery_number: int) -> tuple[DataFrame, DataFrame, DataFrame]:
        return (
            raw.read("raw_orders").filter(delivery_number_col == delivery_number),
            raw.prior_customers if delivery_number == 1 else raw.customers,
            raw.read("refund_deliveries").filter(F.col("delivery") == delivery_number),
        )

    consolidation.load_tables(*read_delivery(1), publisher.warehouse)
    consolidation.aggregate(publisher)
    changed_keys = (
        publisher.published()
        .filter("false")
        .select(*SUMMARY_KEY, F.lit(1).alias("number"))
    )
    for delivery_number in range(2, len(days) + 2):
        changes = incremental.merge_delivery(*read_delivery(delivery_number), publisher)
        changed_keys = changed_keys.union(
            changes.select(*SUMMARY_KEY, F.lit(delivery_number))
        )

    latest_changes = changed_keys.groupBy(*SUMMARY_KEY).agg(
        F.max("number").alias("changed_by")
    )
    report = skew_aware_join(
        publisher.published(), latest_changes, SUMMARY_KEY, "left", nulls_match=True
    )
    return report.fillna({"changed_by": 1})


def _report_after_delivery_sql(delivery_number: int) -> str:
    cutoffs = DELIVERY_DAYS[delivery_number - 1 :]
    return sql.substitute_tables(
        _REPORT,
        raw_orders="FROM raw_orders"
        + (f" WHERE src_file < 'orders_{cutoffs[0]}'" if cutoffs else ""),
        raw_customers=(
            "FROM prior_customers" if delivery_number == 1 else "FROM raw_customers"
        ),
        raw_refunds=f"FROM refund_deliveries WHERE delivery = {delivery_number}",
    )


APPLY_DELIVERY_SQL = f"""
SELECT c.*,
    CASE WHEN NOT ({sql.null_safe_join_condition("b", "c", *MEASURES)}) THEN 3
        WHEN NOT ({sql.null_safe_join_condition("a", "b", *MEASURES)}) THEN 2
        ELSE 1
    END AS changed_by
FROM ({_report_after_delivery_sql(3)}) AS c
LEFT JOIN ({_report_after_delivery_sql(2)}) AS b ON {sql.null_safe_join_condition("b", "c")}
LEFT JOIN ({_report_after_delivery_sql(1)}) AS a ON {sql.null_safe_join_condition("a", "c")}"""


def merge_customer_snapshot(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Store the prior active-customer lookup, merge the current snapshot and return the changes."""
    raw = RawTables(spark, data_dir)
    warehouse = Workspace(spark, work_dir).warehouse
    warehouse.table(ACTIVE_CUSTOMERS).replace(active_customers(raw.prior_customers))
    return incremental.merge_customer_file(raw.customers, warehouse)


MERGE_CUSTOMER_SNAPSHOT_SQL = f"""
SELECT customer_id,
    CASE WHEN a.customer_id IS NULL THEN 'insert'
        WHEN b.customer_id IS NULL THEN 'delete'
        ELSE 'update'
    END AS action,
    a.city AS old_city, b.city AS new_city
FROM ({sql.substitute_tables(sql.ACTIVE_CUSTOMERS, raw_customers="FROM prior_customers")}) AS a
FULL JOIN ({sql.ACTIVE_CUSTOMERS}) AS b USING (customer_id)
WHERE NOT ({sql.null_safe_join_condition("a", "b", "customer_id", "city")})"""


def restate_after_customer_changes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Store the report using the prior customer snapshot, restate it and return the changes."""
    raw = RawTables(spark, data_dir)
    publisher = Publisher(Workspace(spark, work_dir).warehouse)
    deduped_orders = stage(dedup_valid_orders(raw.orders))
    publisher.replace_all(
        summarize_entries(
            build_ledger_entries_from_deduplicated(
                deduped_orders, raw.prior_customers, raw.refunds
            )
        )
    )
    return incremental.restate_for_customers(
        deduped_orders, raw.refunds, raw.customers, publisher
    )


RESTATE_AFTER_CUSTOMER_CHANGES_SQL = f"""
SELECT coalesce(a.date, b.date) AS date, coalesce(a.city, b.city) AS city,
    coalesce(a.channel, b.channel) AS channel,
    CASE WHEN a.date IS NULL THEN 'insert' WHEN b.date IS NULL THEN 'delete' ELSE 'update' END
        AS action,
    a.orders_count AS old_orders_count, b.orders_count AS new_orders_count,
    a.net_revenue_eur AS old_net_revenue_eur, b.net_revenue_eur AS new_net_revenue_eur,
    {sql.round_to_cents("coalesce(b.net_revenue_eur, 0) - coalesce(a.net_revenue_eur, 0)")} AS net_change_eur
FROM ({sql.substitute_tables(_REPORT, raw_customers="FROM prior_customers")}) AS a
FULL JOIN ({_REPORT}) AS b ON {sql.null_safe_join_condition("a", "b")}
WHERE NOT ({sql.null_safe_join_condition("a", "b", *MEASURES)})"""
