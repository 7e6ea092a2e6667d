"""A narrow index that maps each order to its first copy and its refund dates.

It identifies the duplicates in a delivery and the date partitions it affects, so that no other
partitions are read. The index is bucketed by order key and never shuffled for a lookup.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tillbook.schemas import COUNT, DATE, TEXT, struct
from tillbook.sinks.warehouse import Table, TableSpec, Warehouse

# The leading fields sort by arrival order, so the minimum struct is the first copy.
FIRST_COPY = struct(
    src_file=TEXT, src_pos=COUNT, date=DATE, customer_id=TEXT, channel=TEXT
)
ENTRY = struct(order_key=TEXT, first=FIRST_COPY, refund_dates=ArrayType(DATE))

APPENDS_PER_COMPACTION = 8
ENTRIES_PER_BUCKET = 4_000_000

_NOTE = "order_index"


def order_key() -> Column:
    """Build a non-null join key from the order id, as a null-safe join cannot use bucketing."""
    return F.coalesce(F.concat(F.lit("#"), "order_id"), F.lit("")).alias("order_key")


def build_index_entries(orders: DataFrame, refunds: DataFrame) -> DataFrame:
    """Build one entry per ``order_key`` from deduplicated orders and daily refund totals."""
    order_entries = orders.select(
        "order_key", F.struct(*FIRST_COPY.names).alias("first")
    )
    return (
        order_entries.unionByName(
            refunds.select("order_key", "date"), allowMissingColumns=True
        )
        .groupBy("order_key")
        .agg(F.min("first").alias("first"), F.collect_set("date").alias("refund_dates"))
    )


def build_unmerged_index_entries(orders: DataFrame, refunds: DataFrame) -> DataFrame:
    """Like :func:`build_index_entries`, but emit one entry per input row to avoid a shuffle."""
    first_copy = F.struct(*FIRST_COPY.names)
    empty_dates = F.array().cast(ArrayType(DATE))
    refund_entries = refunds.select("order_key", F.lit(None), F.array("date"))
    return (
        orders.select("order_key", first_copy, empty_dates)
        .union(refund_entries)
        .toDF(*ENTRY.names)
    )


def merge_date_arrays(lists: str) -> Column:
    """Aggregate a column of date arrays into one array of distinct dates."""
    return F.array_distinct(F.flatten(F.collect_list(lists)))


class OrderIndex:
    """An append-only index. Entries for the same order are merged, so appends are idempotent.

    Every few appends the index is compacted into a second table, with one file per bucket and a
    bucket count scaled to its size. A warehouse note then marks that table as the current one.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self._warehouse = warehouse

    def read(self) -> DataFrame:
        """Read the stored entries, at most a few per order."""
        return self._table(self._state()).read()

    def exists(self) -> bool:
        """Return whether the index has ever been written."""
        return self._warehouse.note(_NOTE) is not None

    def add(self, entries: DataFrame) -> None:
        """Append ``entries``, and compact the index once the append threshold is reached."""
        state = self._state()
        self._table(state).append(entries)
        self._warehouse.set_notes({_NOTE: state | {"appends": state["appends"] + 1}})
        if state["appends"] + 1 >= APPENDS_PER_COMPACTION:
            agg_exprs = F.min("first").alias("first"), merge_date_arrays(
                "refund_dates"
            ).alias("refund_dates")
            self.rebuild(
                self.read().groupBy("order_key").agg(*agg_exprs), self.read().count()
            )

    def rebuild(self, entries: DataFrame, size: int) -> None:
        """Replace the index with ``entries``, whose approximate row count is ``size``."""
        old_state = self._state()
        num_buckets = max(self._warehouse.buckets, math.ceil(size / ENTRIES_PER_BUCKET))
        new_state = {
            "side": "b" if old_state["side"] == "a" else "a",
            "buckets": num_buckets,
            "appends": 0,
        }
        self._table(new_state).replace(entries)
        was_stored = self._warehouse.note(_NOTE)
        self._warehouse.set_notes({_NOTE: new_state})
        if was_stored:
            self._table(old_state).replace(self.read().filter("false"))

    def _state(self) -> dict:
        initial_state = {"side": "a", "buckets": self._warehouse.buckets, "appends": 0}
        return self._warehouse.note(_NOTE, initial_state)

    def _table(self, state: dict) -> Table:
        name = f"order_index_{state['side']}{state['buckets']}"
        spec = TableSpec(name, ENTRY, bucket_by=("order_key", state["buckets"]))
        return self._warehouse.table(spec)
