"""Match a stream of refunds to the paid orders placed shortly before them.

Late data must still match, so a stream-stream join would need unbounded executor state. It would
also suffer from skew, sending all rows of a heavily refunded order to one task. Instead, both
sides are stored in tables partitioned by period, and each micro-batch reads only its own and
adjacent periods.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillbook.functions.times import wall_clock, interval_to_seconds
from tillbook.operators.changes import anti_join
from tillbook.operators.cleaning import paid_copies
from tillbook.operators.joins import skew_aware_join
from tillbook.schemas import COUNT, INT, REFUND_AMOUNT, TEXT, TIMESTAMP_NTZ, struct
from tillbook.sinks.warehouse import Table, TableSpec, Warehouse
from tillbook.storage.scratch import stage
from tillbook.streaming.runner import Schedule, start_combined_stream

# Maximum delay between an order and a matching refund. Also the length of a partition period.
MATCH_WINDOW = dt.timedelta(days=7)

_REFUNDS_PER_SALT_BUCKET = 256

ORDER_EVENTS = TableSpec(
    "paid_order_events",
    struct(order_id=TEXT, ordered_at=TIMESTAMP_NTZ, period=INT),
    ("period",),
).per_load()
REFUND_EVENTS = TableSpec(
    "refund_events",
    struct(
        refund_id=TEXT,
        order_id=TEXT,
        amount=REFUND_AMOUNT,
        refunded_at=TIMESTAMP_NTZ,
        period=INT,
    ),
    ("period",),
).per_load()
REFUND_MATCHES = TableSpec(
    "refund_matches",
    struct(
        refund_id=TEXT,
        order_id=TEXT,
        amount=REFUND_AMOUNT,
        refunded_at=TIMESTAMP_NTZ,
        ordered_at=TIMESTAMP_NTZ,
        delay_seconds=COUNT,
    ),
).per_load()


def match_refunds(
    raw_orders: DataFrame, refunds: DataFrame, warehouse: Warehouse, config: Schedule
) -> StreamingQuery:
    """Append each distinct match to ``refund_matches`` once, whichever side arrives first."""
    specs = (ORDER_EVENTS, REFUND_EVENTS, REFUND_MATCHES)
    order_table, refund_table, match_table = map(warehouse.table, specs)

    def write_batch(
        order_batch: DataFrame, refund_batch: DataFrame, load_id: str
    ) -> None:
        order_periods = _store_new_events(order_table, order_batch, load_id)
        refund_periods = _store_new_events(refund_table, refund_batch, load_id)
        # A matching refund falls in its order's period or the next one.
        new_orders, existing_orders = _read_new_and_existing_events(
            order_table, load_id, _expand_periods(refund_periods, -1)
        )
        new_refunds, existing_refunds = _read_new_and_existing_events(
            refund_table, load_id, _expand_periods(order_periods, 1)
        )
        matches = _join_refunds_to_orders(
            new_refunds, new_orders.union(existing_orders)
        )
        match_table.replace_load(
            matches.union(_join_refunds_to_orders(existing_refunds, new_orders)),
            load_id,
        )

    order_events = _prepare_events(paid_copies(raw_orders), "ordered_at", "order_id")
    refund_events = _prepare_events(
        refunds, "refunded_at", "refund_id", "order_id", "amount"
    )
    return start_combined_stream(order_events, refund_events, write_batch, config)


def _prepare_events(df: DataFrame, time_col: str, *columns: str) -> DataFrame:
    events = df.select(*columns, wall_clock("created_at").alias(time_col))
    return events.dropna(subset=["order_id", time_col]).withColumn(
        "period", _period_index(time_col)
    )


def _period_index(time_col: str) -> Column:
    return F.floor(F.unix_date(F.to_date(time_col)) / MATCH_WINDOW.days).cast(INT)


def _expand_periods(periods: set[int], offset: int) -> set[int]:
    return periods | {period + offset for period in periods}


def _store_new_events(table: Table, events: DataFrame, load_id: str) -> set[int]:
    """Write events deduplicated against earlier loads, and return all periods in the batch."""
    events = stage(events.distinct())
    periods = {row.period for row in events.select("period").distinct().collect()}
    _, existing = _read_new_and_existing_events(table, load_id, periods)
    table.replace_load(
        anti_join(events, existing, events.columns).hint("rebalance", "period"), load_id
    )
    return periods


def _read_new_and_existing_events(
    table: Table, load_id: str, periods: set[int]
) -> tuple[DataFrame, DataFrame]:
    """Return the events from ``load_id``, and those from other loads within ``periods``."""
    events = table.read()
    is_current_load = F.col("loaded_by") == load_id
    subsets = events.filter(is_current_load), events.filter(
        ~is_current_load & F.col("period").isin(sorted(periods))
    )
    return tuple(df.drop("loaded_by") for df in subsets)


def _join_refunds_to_orders(refunds: DataFrame, orders: DataFrame) -> DataFrame:
    """Join refunds to orders within ``MATCH_WINDOW``, salting the join key to handle skew.

    Refunds are hashed into salt buckets, and each order event is replicated to all its buckets.
    """
    join_keys = ["order_id", "period"]
    bucket_counts = refunds.groupBy(join_keys).agg(
        F.ceil(F.count("*") / _REFUNDS_PER_SALT_BUCKET).alias("parts")
    )
    salt = F.pmod(F.xxhash64(*refunds.columns), F.col("parts"))
    salted_refunds = skew_aware_join(refunds, bucket_counts, join_keys).withColumn(
        "part", salt
    )

    expanded_orders = orders.withColumn(
        "period", F.explode(F.array("period", F.col("period") + 1))
    )
    all_salts = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    salted_orders = (
        skew_aware_join(expanded_orders, bucket_counts, join_keys)
        .withColumn("part", all_salts)
        .drop("parts")
    )
    delay = F.col("refunded_at") - F.col("ordered_at")
    return (
        skew_aware_join(salted_refunds, salted_orders, [*join_keys, "part"])
        .filter(delay.between(dt.timedelta(0), MATCH_WINDOW))
        .withColumn("delay_seconds", interval_to_seconds(delay))
    )
