"""Streaming jobs for order files and order documents."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillbook import schemas
from tillbook.functions import orders as rules
from tillbook.functions.times import hour_start, month_start, wall_clock
from tillbook.operators.changes import upsert
from tillbook.operators.cleaning import rejected_items
from tillbook.plans.history import OrderHistory
from tillbook.plans.incremental import apply_incremental_load
from tillbook.plans.publishing import Publisher
from tillbook.schemas import ARRIVAL_ORDER, COUNT, BOOLEAN, TEXT, TIMESTAMP_NTZ, struct
from tillbook.sinks.warehouse import TableSpec, Warehouse
from tillbook.sources import order_files
from tillbook.sources.files import FileKind, list_empty_files, read_folder_stream
from tillbook.sources.tables import repartition_if_needed
from tillbook.storage.scratch import stage
from tillbook.streaming.runner import Schedule, start, start_combined_stream

LANDED_ORDERS = TableSpec("landed_orders", schemas.RAW_ORDERS).per_load()
QUARANTINED_FILES = TableSpec("quarantined_files", schemas.INPUT_FILES).per_load()
FILE_LEDGER = TableSpec(
    "order_file_ledger",
    struct(
        path=TEXT,
        readable=BOOLEAN,
        documents=COUNT,
        paid_documents=COUNT,
        rejected_items=COUNT,
    ),
).per_load()
REJECT_LOG = TableSpec("reject_log", schemas.REJECTED_ITEMS).per_load()
HOURLY_HEALTH = TableSpec(
    "hourly_order_health",
    struct(
        hour_start=TIMESTAMP_NTZ,
        channel=TEXT,
        documents=COUNT,
        unpaid_documents=COUNT,
        paid_items=COUNT,
        rejected_items=COUNT,
        emptied_documents=COUNT,
        month=TEXT,
    ),
    ("month",),
)


def ingest_folder(
    location: str, warehouse: Warehouse, config: Schedule
) -> StreamingQuery:
    """Run :func:`ingest_order_files` on files arriving under ``location``, including empty ones."""
    spark = warehouse.spark
    ledger = warehouse.table(FILE_LEDGER)

    def add_empty_files(batch: DataFrame, load_id: str) -> DataFrame:
        already_quarantined = ledger.read().filter(
            ~F.col("readable") & (F.col("loaded_by") != load_id)
        )
        empty_files = list_empty_files(spark, location).filter(
            FileKind.ORDERS.matches()
        )
        return stage(
            batch.unionByName(empty_files.join(already_quarantined, "path", "anti"))
        )

    return ingest_order_files(
        read_folder_stream(spark, location), warehouse, config, add_empty_files
    )


def ingest_order_files(
    files: DataFrame,
    warehouse: Warehouse,
    config: Schedule,
    augment_batch: Callable[
        [DataFrame, str], DataFrame
    ] = lambda batch, _load_id: batch,
) -> StreamingQuery:
    """Load order files into the landing table, quarantine unreadable ones and update the ledger.

    ``augment_batch`` can extend each micro-batch with files the streaming source does not detect.
    """
    specs = (LANDED_ORDERS, QUARANTINED_FILES, FILE_LEDGER)
    landing, quarantine, ledger = map(warehouse.table, specs)

    def write_batch(batch: DataFrame, load_id: str) -> None:
        batch = augment_batch(batch, load_id)
        parsed = order_files.parse_order_files(repartition_if_needed(batch, "path"))
        unreadable = batch.join(order_files.unreadable_files(parsed), "path", "semi")
        landing.replace_load(order_files.documents(parsed), load_id)
        quarantine.replace_load(unreadable, load_id)
        ledger.replace_load(order_files.summarize_order_files(parsed), load_id)

    return start(files.filter(FileKind.ORDERS.matches()), write_batch, config)


def maintain_clean_orders(
    raw_orders: DataFrame, customers: DataFrame, warehouse: Warehouse, config: Schedule
) -> StreamingQuery:
    """Merge a stream of order documents into the order history and log rejected items.

    Duplicates must be detected no matter how late they arrive, so deduplication uses a table on
    shared storage rather than executor state.
    """
    history = OrderHistory(warehouse)
    reject_log = warehouse.table(REJECT_LOG)

    def write_batch(batch: DataFrame, load_id: str) -> None:
        reject_log.replace_load(rejected_items(batch), load_id)
        history.add(repartition_if_needed(batch, *ARRIVAL_ORDER), customers)

    return start(raw_orders, write_batch, config)


def maintain_daily_report(
    raw_orders: DataFrame,
    refunds: DataFrame,
    customers: DataFrame,
    publisher: Publisher,
    config: Schedule,
) -> StreamingQuery:
    """Update the daily report incrementally, recomputing only the dates each batch affects."""

    def write_batch(
        order_batch: DataFrame, refund_batch: DataFrame, load_id: str
    ) -> None:
        apply_incremental_load(
            repartition_if_needed(order_batch, *ARRIVAL_ORDER),
            refund_batch,
            customers,
            publisher,
            load_id,
        )

    return start_combined_stream(raw_orders, refunds, write_batch, config)


def compute_hourly_order_health(raw_orders: DataFrame) -> DataFrame:
    """Aggregate order data quality metrics by hour and channel, for batch or streaming input."""
    is_paid = rules.is_paid()
    hour = hour_start("created_at").alias("hour_start")
    return (
        raw_orders.withColumn("created_at", wall_clock("created_at"))
        .groupBy(hour, "channel")
        .agg(
            F.count("*").alias("documents"),
            F.count_if(~is_paid).alias("unpaid_documents"),
            F.sum(F.when(is_paid, rules.item_count()).otherwise(0)).alias("paid_items"),
            F.sum(F.when(is_paid, rules.rejected_item_count()).otherwise(0)).alias(
                "rejected_items"
            ),
            F.count_if(is_paid & ~rules.has_valid_item()).alias("emptied_documents"),
        )
    )


def monitor_order_health(
    raw_orders: DataFrame, warehouse: Warehouse, config: Schedule
) -> StreamingQuery:
    """Upsert metrics into the hourly health table. Stream state is one row per hour and channel."""
    table = warehouse.table(HOURLY_HEALTH)
    month = F.coalesce(month_start("hour_start").cast(TEXT), F.lit("undated"))

    def write_batch(updates: DataFrame, _load_id: str) -> None:
        updates = stage(updates.withColumn("month", month))
        affected_months = [
            row.month for row in updates.select("month").distinct().collect()
        ]
        existing = table.read().filter(F.col("month").isin(affected_months))
        table.replace(
            upsert(existing, updates, ["hour_start", "channel"]).repartition("month")
        )

    return start(compute_hourly_order_health(raw_orders), write_batch, config, "update")
