"""Streaming jobs that process all available input in a data directory and then stop.

Rerunning a stream with the same ``work_dir`` processes only files added since the last run.
"""

from pyspark.sql import DataFrame, SparkSession

from tillbook.plans.history import OrderHistory
from tillbook.plans.publishing import Publisher
from tillbook.queries import sql_parts as sql
from tillbook.queries.cleaning import CLEAN_ORDERS_SQL
from tillbook.queries.files import ORDER_DOCUMENTS, ORDER_FILES
from tillbook.queries.workspace import Workspace
from tillbook.sources.tables import RawTables
from tillbook.streaming import orders, refunds

_REJECTED = "len([1 FOR item IN items IF coalesce(item.unit_price, 0) <= 0])"


def stream_order_files(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Ingest each order file once and return the ledger of per-file statistics."""
    workspace = Workspace(spark, work_dir)
    files = RawTables(spark, data_dir).stream("input_files")
    query = orders.ingest_order_files(
        files, workspace.warehouse, workspace.schedule("order_files")
    )
    query.awaitTermination()
    return workspace.warehouse.table(orders.FILE_LEDGER).read().drop("loaded_by")


STREAM_ORDER_FILES_SQL = f"""
SELECT path, readable, count(src_pos) AS documents,
    count(*) FILTER (payment_status = 'paid') AS paid_documents,
    {sql.integer_total(f"sum({_REJECTED}) FILTER (payment_status = 'paid')")} AS rejected_items
FROM ({ORDER_FILES}) LEFT JOIN ({ORDER_DOCUMENTS}) ON path = src_file
GROUP BY path, readable"""


def stream_clean_orders(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Incrementally update the clean orders from the raw order stream and return them."""
    raw = RawTables(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    query = orders.maintain_clean_orders(
        raw.stream("raw_orders"),
        raw.customers,
        workspace.warehouse,
        workspace.schedule("clean_orders"),
    )
    query.awaitTermination()
    return OrderHistory(workspace.warehouse).clean_orders()


STREAM_CLEAN_ORDERS_SQL = CLEAN_ORDERS_SQL


def stream_daily_city_sales(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Incrementally update the daily report from the order and refund streams and return it."""
    raw = RawTables(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    publisher = Publisher(workspace.warehouse)
    config = workspace.schedule("daily_city_sales")
    query = orders.maintain_daily_report(
        raw.stream("raw_orders"),
        raw.stream("raw_refunds"),
        raw.customers,
        publisher,
        config,
    )
    query.awaitTermination()
    return publisher.published()


STREAM_DAILY_CITY_SALES_SQL = sql.summary(sql.ORDERS)


def stream_refund_matching(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Join streamed refunds to paid orders from the preceding seven days and return the matches."""
    raw = RawTables(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    config = workspace.schedule("refund_matching")
    query = refunds.match_refunds(
        raw.stream("raw_orders"), raw.stream("raw_refunds"), workspace.warehouse, config
    )
    query.awaitTermination()
    return workspace.warehouse.table(refunds.REFUND_MATCHES).read().drop("loaded_by")


STREAM_REFUND_MATCHING_SQL = f"""
SELECT DISTINCT refund_id, order_id, amount, r.created AS refunded_at, o.created AS ordered_at,
    (epoch_us(r.created) - epoch_us(o.created)) // 1000000 AS delay_seconds
FROM ({sql.REFUNDS}) AS r JOIN ({sql.ORDER_COPIES}) AS o USING (order_id)
WHERE payment_status = 'paid' AND r.created BETWEEN o.created AND o.created + INTERVAL 7 DAYS"""


def stream_hourly_order_health(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Monitor the order feed by hour and channel, and return the stored counts."""
    workspace = Workspace(spark, work_dir)
    raw_orders = RawTables(spark, data_dir).stream("raw_orders")
    query = orders.monitor_order_health(
        raw_orders, workspace.warehouse, workspace.schedule("order_health")
    )
    query.awaitTermination()
    return workspace.warehouse.table(orders.HOURLY_HEALTH).read().drop("month")


STREAM_HOURLY_ORDER_HEALTH_SQL = f"""
SELECT date_trunc('hour', created) AS hour_start, channel, count(*) AS documents,
    count(*) FILTER (NOT paid) AS unpaid_documents,
    {sql.integer_total("sum(len(items)) FILTER (paid)")} AS paid_items,
    {sql.integer_total("sum(rejected) FILTER (paid)")} AS rejected_items,
    count(*) FILTER (paid AND rejected IS NOT DISTINCT FROM len(items)) AS emptied_documents
FROM (
    SELECT *, payment_status IS NOT DISTINCT FROM 'paid' AS paid, {_REJECTED} AS rejected
    FROM ({sql.ORDER_COPIES})
)
GROUP BY ALL"""
