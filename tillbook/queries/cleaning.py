"""Queries for clean orders under each deduplication policy, order lines and rejected items."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import cleaning
from tillbook.operators.cleaning import DedupPolicy
from tillbook.plans import consolidation
from tillbook.queries import sql_parts as sql
from tillbook.queries.workspace import Workspace
from tillbook.sinks.warehouse import ORDERS_CLEAN, REJECTED_ITEMS
from tillbook.sources.tables import RawTables

_ORDER_COLUMNS = """order_id, customer_id, city, channel, items_sold, created AS created_at,
    payment_status, total_amount"""


def clean_orders(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Store and return the first paid, validly priced copy of each active customer's orders."""
    raw = RawTables(spark, data_dir)
    warehouse = Workspace(spark, work_dir).warehouse
    consolidation.load_orders(raw.read("raw_orders"), raw.customers, warehouse)
    return warehouse.table(ORDERS_CLEAN).read()


CLEAN_ORDERS_SQL = f"SELECT {_ORDER_COLUMNS} FROM ({sql.ORDERS})"


def clean_orders_first_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clean orders, considering only the first raw copy of each order."""
    raw = RawTables(spark, data_dir)
    return cleaning.clean_orders(raw.orders, raw.customers, DedupPolicy.FIRST_RAW)


FIRST_RAW_ORDERS = f"""
SELECT * FROM ({sql.ORDERS})
SEMI JOIN (SELECT * FROM raw_orders QUALIFY {sql.IS_FIRST_COPY}) USING (src_file, src_pos)"""
CLEAN_ORDERS_FIRST_RAW_SQL = f"SELECT {_ORDER_COLUMNS} FROM ({FIRST_RAW_ORDERS})"


def clean_orders_merged_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clean orders, merging items of matching paid duplicates and rounding order totals."""
    raw = RawTables(spark, data_dir)
    return cleaning.clean_orders(raw.orders, raw.customers, DedupPolicy.MERGE_ITEMS)


MERGED_ORDERS = f"""
SELECT * REPLACE (
    TRY_CAST(items_sold AS INTEGER) AS items_sold, {sql.round_to_cents("total_amount")} AS total_amount
)
FROM ({sql.MERGED_COPIES}) JOIN ({sql.ACTIVE_CUSTOMERS}) USING (customer_id)
QUALIFY {sql.IS_FIRST_COPY}"""
CLEAN_ORDERS_MERGED_ITEMS_SQL = f"SELECT {_ORDER_COLUMNS} FROM ({MERGED_ORDERS})"


def clean_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per validly priced item of a clean order."""
    raw = RawTables(spark, data_dir)
    return cleaning.clean_order_lines(raw.orders, raw.customers)


CLEAN_ORDER_LINES_SQL = f"""
SELECT order_id, item_pos, customer_id, date, city, channel, sku, qty, unit_price, line_amount
FROM ({sql.ORDER_LINES})"""


def rejected_items(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Store and return the items of paid orders that have a null or non-positive price."""
    warehouse = Workspace(spark, work_dir).warehouse
    consolidation.store_rejected_items(
        RawTables(spark, data_dir).read("raw_orders"), warehouse
    )
    return warehouse.table(REJECTED_ITEMS).read()


REJECTED_ITEMS_SQL = f"""
SELECT src_file, src_pos, item_pos, order_id, sku, unit_price,
    'Article rejeté (prix <= 0): Commande ' || coalesce(order_id, 'None')
        || ', SKU ' || coalesce(sku, 'None') || ', Prix '
        || coalesce(regexp_replace(CAST(unit_price AS VARCHAR), '0{{1,3}}$', ''), 'None') AS message
FROM ({sql.ITEMS})
WHERE payment_status = 'paid' AND coalesce(unit_price, 0) <= 0"""
