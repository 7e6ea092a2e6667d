"""The stored history of orders and refunds, into which deliveries are merged.

Orders and attributed refunds are partitioned by date. A merge looks up the delivered orders in a
narrow index and writes only the affected partitions. New orders are appended to their partition;
it is rewritten if a stored order changes, and compacted every few deliveries to limit small files.

New partition data is first written to *pending* tables, then committed with a warehouse note.
A failure before the commit changes nothing; after it, the next run completes the pending writes.
"""

import datetime as dt
from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tillbook import schemas
from tillbook.errors import MissingInputError
from tillbook.functions.money import coalesce_zero
from tillbook.operators import summary
from tillbook.operators.changes import diff, upsert, anti_join
from tillbook.operators.cleaning import dedup_valid_orders
from tillbook.operators.customers import (
    active_customers,
    dedup_customers,
    mark_by_lookup,
)
from tillbook.operators.joins import skew_aware_join, fits_broadcast
from tillbook.operators.refunds import aggregate_refunds_by_order_and_date
from tillbook.operators.shaping import Days, filter_valid_dates, on_days, with_date
from tillbook.plans.order_index import (
    ENTRY,
    FIRST_COPY,
    OrderIndex,
    merge_date_arrays,
    build_index_entries,
    order_key,
    build_unmerged_index_entries,
)
from tillbook.schemas import DATE, EXACT_MONEY, BOOLEAN, SUMMARY_KEY, TEXT, struct
from tillbook.session import run_concurrently
from tillbook.sinks.warehouse import (
    DAILY_CITY_SALES,
    ORDERS_CLEAN,
    ORDERS_DROPPED,
    REFUNDS,
    Table,
    TableSpec,
    Warehouse,
)
from tillbook.storage.scratch import scratch_scope, stage

# Refund totals per order, date and load, attributed to the city and channel of the clean order.
REFUND_LEDGER = TableSpec(
    "refund_ledger",
    struct(
        order_key=TEXT,
        date=DATE,
        load=TEXT,
        amount=EXACT_MONEY,
        city=TEXT,
        channel=TEXT,
    ),
    ("date",),
)
# Snapshot of the active customer lookup used to assign cities to the stored orders.
APPLIED_CUSTOMERS = TableSpec("applied_customers", schemas.CUSTOMER_LOOKUP)

_PENDING_ORDERS = TableSpec(
    "pending_orders",
    struct(ORDERS_CLEAN.schema, ORDERS_CLEAN.bookkeeping, is_active=BOOLEAN),
)
_PENDING_REFUNDS = TableSpec("pending_refunds", REFUND_LEDGER.schema)
_PENDING_ENTRIES = TableSpec("pending_entries", ENTRY)

_LEDGER_KEY = ["order_key", "date", "load"]
_FULL_SNAPSHOT_LOAD = ""

# Number of deliveries that may append to an orders partition before the next one compacts it.
_MAX_APPENDS_PER_DATE = 4


def reset_history(warehouse: Warehouse, *, possible: bool) -> None:
    """Reset the history for a full load, recording whether later merges are ``possible``."""
    warehouse.set_notes(
        {"history": "loaded" if possible else "unusable", "pending": None}
    )


class OrderHistory:
    """Stores the first valid copy of every order seen so far, and its daily refund totals.

    The warehouse must be empty, or have been written by this class or by a full load.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self._warehouse = warehouse
        self._index = OrderIndex(warehouse)
        self._clean, self._dropped = map(
            warehouse.table, (ORDERS_CLEAN, ORDERS_DROPPED)
        )
        self._ledger = warehouse.table(REFUND_LEDGER)

        state = warehouse.note("history")
        if state == "loaded":
            self._adopt_full_load()
        elif state is None and not warehouse.table(DAILY_CITY_SALES).partition_values():
            warehouse.set_notes(
                {"history": "indexed", f"{ORDERS_CLEAN.name}_complete": True}
            )
        elif state != "indexed":
            raise MissingInputError(
                f"{warehouse.location} holds no history; consolidate it anew"
            )
        self._finish_pending()

    def clean_orders(self, *, bookkeeping: bool = False) -> DataFrame:
        """Read the ``orders_clean`` table."""
        return self._clean.read(bookkeeping=bookkeeping)

    def add(
        self,
        raw_orders: DataFrame,
        customers: DataFrame,
        refunds: DataFrame | None = None,
        load_id: str = "refunds",
    ) -> None:
        """Upsert orders that are new or precede the stored copy, and the refunds of ``load_id``.

        ``customers`` must be the same in every call.
        """
        with scratch_scope(self._warehouse.spark):
            empty_totals = (
                self._ledger.read().select(*_LEDGER_KEY, "amount").filter("false")
            )
            totals = (
                empty_totals
                if refunds is None
                else stage(_aggregate_refund_totals(refunds, load_id))
            )
            self._merge(raw_orders, active_customers(customers), totals)

    def add_with_whole_files(
        self, raw_orders: DataFrame, customers: DataFrame, refunds: DataFrame
    ) -> None:
        """Merge new orders, applying ``customers`` and ``refunds`` as full snapshots."""
        lookup_table = self._warehouse.table(APPLIED_CUSTOMERS)
        with scratch_scope(self._warehouse.spark):
            customer_lookup = stage(active_customers(customers))
            is_lookup_current = self._warehouse.note("customers_applied")
            previous_lookup = (
                lookup_table.read()
                if is_lookup_current
                else dedup_customers(self.clean_orders())
            )
            changed_customers = stage(
                diff(previous_lookup, customer_lookup, ["customer_id"]).select(
                    "customer_id"
                )
            )

            stored = self._ledger.read().select(*_LEDGER_KEY, "amount")
            changes = diff(
                stored,
                _aggregate_refund_totals(refunds, _FULL_SNAPSHOT_LOAD),
                _LEDGER_KEY,
            )
            totals = stage(
                changes.select(*_LEDGER_KEY, F.col("new_amount").alias("amount"))
            )
            self._merge(raw_orders, customer_lookup, totals, changed_customers)
            lookup_table.replace(customer_lookup)
            self._warehouse.set_notes({"customers_applied": True})

    def report(self, days: Days | None = None) -> DataFrame:
        """Build the daily report for ``days`` (default: all), reading only those partitions."""
        sales = summary.daily_sales(on_days(self.clean_orders(bookkeeping=True), days))
        refunds = on_days(self._ledger.read(), days).groupBy(*SUMMARY_KEY)
        return summary.join_sales_refunds(
            sales, refunds.agg(F.sum("amount").alias("refunds_eur"))
        )

    def unpublished_days(self) -> list[dt.date]:
        """Return the dates changed since the last call to :meth:`mark_published`."""
        return _parse_day_labels(self._warehouse.note("unpublished", []))

    def mark_published(self) -> None:
        """Record that all changes so far have been published."""
        self._warehouse.set_notes({"unpublished": []})

    def _merge(
        self,
        raw_orders: DataFrame,
        customer_lookup: DataFrame,
        refund_totals: DataFrame,
        changed_customers: DataFrame | None = None,
    ) -> None:
        """Stage, commit and apply one change set. A refund total with a null amount is deleted."""
        self._finish_pending()
        # Until the lookup is saved again, the stored orders are the source of truth for cities.
        self._warehouse.set_notes({"customers_applied": False})
        deduped_orders = stage(with_date(dedup_valid_orders(raw_orders)).drop("copies"))
        deduped_orders = deduped_orders.select("*", order_key())
        affected = stage(
            self._affected(
                build_index_entries(deduped_orders, refund_totals), changed_customers
            )
        )
        days = _collect_affected_days(affected)
        if not any(days.values()):
            return

        append_counts = self._warehouse.note("additions", {})
        append_counts |= {
            str(day): append_counts.get(str(day), 0) + 1 for day in days["orders"]
        }
        compaction_days = [
            day
            for day in days["orders"]
            if append_counts[str(day)] > _MAX_APPENDS_PER_DATE
        ]
        append_counts |= dict.fromkeys(map(str, compaction_days), 1)
        rewrite_days = {*days.pop("restated"), *compaction_days}
        days |= {
            "orders": list(rewrite_days),
            "extended": list(set(days["orders"]) - rewrite_days),
        }

        pending = [
            (_PENDING_ENTRIES, affected.filter("is_new OR size(refund_dates) > 0"))
        ]
        if days["orders"] or days["extended"]:
            duplicate_keys = stage(affected.filter("is_resent").select("order_key"))
            incoming = deduped_orders.join(duplicate_keys, "order_key", "anti").drop(
                "order_key"
            )
            orders = self._orders_to_write(
                incoming,
                affected,
                customer_lookup,
                changed_customers,
                _parse_day_labels(rewrite_days),
                _parse_day_labels(compaction_days),
            )
            pending.append((_PENDING_ORDERS, orders))
        if days["refunds"]:
            stored = on_days(self._ledger.read(), _parse_day_labels(days["refunds"]))
            pending.append(
                (
                    _PENDING_REFUNDS,
                    _update_refund_ledger(
                        stored, refund_totals, affected, customer_lookup
                    ),
                )
            )
        writes = [
            partial(self._warehouse.table(spec).replace, rows) for spec, rows in pending
        ]
        run_concurrently(self._warehouse.spark, writes)

        unpublished = set(self._warehouse.note("unpublished", [])).union(*days.values())
        self._warehouse.set_notes(
            {
                "pending": days,
                "additions": append_counts,
                "unpublished": sorted(unpublished - {None}),
            }
        )
        self._finish_pending(resumed=False)

    def _orders_to_write(
        self,
        incoming: DataFrame,
        affected: DataFrame,
        customer_lookup: DataFrame,
        changed_customers: DataFrame | None,
        rewrite_days: Days,
        compaction_days: Days,
    ) -> DataFrame:
        """Return ``incoming`` and the orders retained on ``rewrite_days``, clustered by date.

        Unchanged orders skip the rebalance where possible, except on ``compaction_days``.
        """
        if not rewrite_days:
            return mark_by_lookup(incoming, customer_lookup).hint("rebalance", "date")

        superseded_keys = stage(
            affected.filter("is_new AND held IS NOT NULL").select("order_key")
        )
        stored = on_days(self._all_orders(), rewrite_days).select("*", order_key())
        retained = stored.join(superseded_keys, "order_key", "anti").drop("order_key")
        lookups = [superseded_keys]
        if changed_customers is not None:
            stale_orders = skew_aware_join(
                retained, changed_customers, ["customer_id"], "semi"
            )
            incoming = incoming.unionByName(stale_orders.drop("city", "is_active"))
            retained = skew_aware_join(
                retained, changed_customers, ["customer_id"], "anti"
            )
            lookups.append(changed_customers)

        # A shuffle join loses the clustering by date, so every rewritten date needs a rebalance.
        rebalance_days = set(
            compaction_days if all(map(fits_broadcast, lookups)) else rewrite_days
        )
        to_rebalance = mark_by_lookup(incoming, customer_lookup).unionByName(
            on_days(retained, rebalance_days)
        )
        already_clustered = on_days(retained, set(rewrite_days) - rebalance_days)
        return to_rebalance.hint("rebalance", "date").unionByName(already_clustered)

    def _affected(
        self, entries: DataFrame, changed_customers: DataFrame | None
    ) -> DataFrame:
        """Return affected orders with their current (``first``) and indexed (``held``) copies."""
        index = self._index.read()
        if changed_customers is None:
            entries = entries.withColumn("moved", F.lit(False))
        else:
            order_customers = index.select("order_key", "first.customer_id")
            stale_orders = skew_aware_join(
                order_customers, changed_customers, ["customer_id"], "semi"
            )
            flags = stale_orders.select(
                "order_key", F.lit(True).alias("moved")
            ).distinct()
            entries = entries.join(flags, "order_key", "full").fillna({"moved": False})
            entries = entries.withColumn(
                "refund_dates", F.coalesce("refund_dates", F.array())
            )

        if self._index.exists():
            joined = (
                entries.join(
                    index.toDF("order_key", "held", "held_dates"), "order_key", "left"
                )
                .groupBy(*entries.columns)
                .agg(
                    F.min("held").alias("held"),
                    merge_date_arrays("held_dates").alias("held_dates"),
                )
            )
        else:
            joined = entries.withColumns(
                {
                    "held": F.lit(None).cast(FIRST_COPY),
                    "held_dates": F.array().cast("array<date>"),
                }
            )
        first_copy = F.least("first", "held")
        is_new = ~first_copy.eqNullSafe(F.col("held"))
        return joined.withColumns(
            {
                "first": first_copy,
                "is_new": is_new,
                "is_resent": F.isnotnull("first") & ~is_new,
            }
        )

    def _finish_pending(self, *, resumed: bool = True) -> None:
        if not (days := self._warehouse.note("pending")):
            return
        writes = [
            partial(self._index.add, self._warehouse.table(_PENDING_ENTRIES).read())
        ]
        if days["orders"] or days.get("extended"):
            orders = self._warehouse.table(_PENDING_ORDERS).read()
            for table, condition in (
                (self._clean, "is_active"),
                (self._dropped, "NOT is_active"),
            ):
                writes.append(
                    partial(
                        _store_orders, table, orders.filter(condition), days, resumed
                    )
                )
        if days["refunds"]:
            refunds = self._warehouse.table(_PENDING_REFUNDS).read()
            writes.append(
                partial(self._ledger.replace_partitions, refunds, days["refunds"])
            )
        run_concurrently(self._warehouse.spark, writes)
        self._warehouse.set_notes({"pending": None})

    def _adopt_full_load(self) -> None:
        """Bootstrap the ledger, customer lookup and index from the tables of a full load."""
        refunds = self._warehouse.table(REFUNDS)
        if self._warehouse.note("loading") or not refunds.is_complete():
            raise MissingInputError(
                f"{self._warehouse.location} holds no finished load"
            )
        orders = self._all_orders().select("*", order_key())
        totals = _aggregate_refund_totals(
            refunds.read(bookkeeping=True), _FULL_SNAPSHOT_LOAD
        )
        order_dims = orders.select("order_key", "city", "channel")
        self._ledger.replace_all(totals.join(order_dims, "order_key", "left"))
        order_count = self._adopt_customers(orders)
        self._index.rebuild(
            build_unmerged_index_entries(orders, self._ledger.read()), order_count
        )

        # The load may never have been aggregated, so mark all of its dates as unpublished.
        tables = self._clean, self._dropped, self._warehouse.table(DAILY_CITY_SALES)
        days = {day for table in tables for day in table.non_null_partition_values()}
        self._warehouse.set_notes(
            {
                "history": "indexed",
                "customers_applied": True,
                "unpublished": sorted(days),
            }
        )

    def _adopt_customers(self, orders: DataFrame) -> int:
        """Save the city a full load assigned to each active customer; return the order count."""
        observation = Observation()
        customers = orders.groupBy("customer_id", "city", "is_active").count()
        observed_customers = customers.observe(
            observation, coalesce_zero(F.sum("count")).alias("orders")
        )
        self._warehouse.table(APPLIED_CUSTOMERS).replace(
            observed_customers.filter("is_active")
        )
        return observation.get["orders"]

    def _all_orders(self) -> DataFrame:
        clean = self._clean.read(bookkeeping=True).withColumn("is_active", F.lit(True))
        dropped = self._dropped.read(bookkeeping=True).withColumn(
            "is_active", F.lit(False)
        )
        return clean.union(dropped)


def _store_orders(
    table: Table, rows: DataFrame, days: dict[str, list], resumed: bool
) -> None:
    """Overwrite or append to each date partition. On resume, upsert in case of a partial append."""
    if days["orders"]:
        rewrite_rows = on_days(rows, _parse_day_labels(days["orders"]))
        table.replace_partitions(rewrite_rows, days["orders"], grouped=True)
    if append_days := _parse_day_labels(days.get("extended", [])):
        append_rows = on_days(rows, append_days)
        if resumed:
            table.create()
            stored = on_days(table.read(bookkeeping=True), append_days)
            merged = upsert(stored, append_rows.select(*stored.columns), ["order_id"])
            with scratch_scope(rows.sparkSession):
                table.replace_partitions(stage(merged), append_days)
        else:
            table.append(append_rows)


def _aggregate_refund_totals(refunds: DataFrame, load_id: str) -> DataFrame:
    totals = aggregate_refunds_by_order_and_date(
        filter_valid_dates(refunds).dropna(subset="order_id")
    )
    amount = coalesce_zero("refunded").cast(EXACT_MONEY).alias("amount")
    return totals.select(order_key(), "date", F.lit(load_id).alias("load"), amount)


def _update_refund_ledger(
    stored: DataFrame,
    totals: DataFrame,
    affected: DataFrame,
    customer_lookup: DataFrame,
) -> DataFrame:
    """Upsert ``totals`` into the ledger and refresh the city and channel of ``affected`` orders."""
    null_dims = dict.fromkeys(("city", "channel"), F.lit(None))
    merged = upsert(stored, totals.withColumns(null_dims), _LEDGER_KEY).dropna(
        subset="amount"
    )
    refunded = affected.filter("size(refund_dates) + size(held_dates) > 0")
    orders = mark_by_lookup(refunded.select("order_key", "first.*"), customer_lookup)
    order_dims = orders.select("order_key", F.struct(*null_dims).alias("origin"))
    current_dims = {
        name: F.expr(f"if(origin IS NULL, {name}, origin.{name})") for name in null_dims
    }
    return merged.join(order_dims, "order_key", "left").withColumns(current_dims)


def _collect_affected_days(affected: DataFrame) -> dict[str, list[str | None]]:
    """Collect the dates with changed ``orders`` or ``refunds``; few enough to fit on the driver.

    ``restated`` is the subset of order dates on which a stored order is updated or removed.
    """
    dates = F.expr("""map(
            'orders', CASE
                WHEN is_new AND held IS NOT NULL THEN array(first.date, held.date)
                WHEN is_new OR moved THEN array(first.date)
            END,
            'restated', if((is_new OR moved) AND held IS NOT NULL, array(held.date), NULL),
            'refunds', if(is_new OR moved, concat(refund_dates, held_dates), refund_dates)
        )""")
    pairs = (
        affected.select(F.explode(dates))
        .select("key", F.explode("value"))
        .distinct()
        .collect()
    )
    return {
        kind: [day and day.isoformat() for key, day in pairs if key == kind]
        for kind in ("orders", "restated", "refunds")
    }


def _parse_day_labels(labels: Iterable[str | None]) -> list[dt.date | None]:
    return [label and dt.date.fromisoformat(label) for label in labels]
