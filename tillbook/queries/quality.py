"""Constraint checks over the raw tables, the cleaned data and the archived exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.cleaning import clean_headers, clean_orders
from tillbook.operators.shaping import parse_created_at
from tillbook.operators.summary import daily_city_sales
from tillbook.plans.enforcement import QUARANTINE, load_with_constraints
from tillbook.queries import sql_parts as sql
from tillbook.queries.cleaning import CLEAN_ORDERS_SQL
from tillbook.queries.workspace import Workspace
from tillbook.reports import quality
from tillbook.schemas import EXACT_MONEY, MEASURES, TEXT
from tillbook.sources.tables import RawTables
from tillbook.storage.scratch import stage


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate primary keys in the input tables and exports."""
    raw = RawTables(spark, data_dir)
    return quality.primary_key_violations(
        {name: raw.read(name) for name in quality.PRIMARY_KEYS}
    )


CHECK_PRIMARY_KEYS_SQL = """
SELECT table_name, id, date, city, channel, count(*) AS row_count
FROM (
    SELECT 'raw_customers' AS table_name, customer_id AS id FROM raw_customers
    UNION ALL BY NAME SELECT 'raw_orders' AS table_name, order_id AS id FROM raw_orders
    UNION ALL BY NAME SELECT 'raw_refunds' AS table_name, refund_id AS id FROM raw_refunds
    UNION ALL BY NAME SELECT 'legacy_export' AS table_name, * FROM legacy_export
    UNION ALL BY NAME SELECT 'migrated_export' AS table_name, * FROM migrated_export
)
GROUP BY ALL HAVING count(*) > 1"""


def check_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each required column."""
    raw = RawTables(spark, data_dir)
    orders = stage(clean_orders(raw.orders, raw.customers))
    return quality.required_column_counts(
        {
            "customers": raw.customers,
            "refunds": parse_created_at(raw.refunds),
            "orders_clean": orders,
            "daily_city_sales": daily_city_sales(orders, raw.refunds),
        }
    )


_NULL_COUNTS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
        count(*) - count({column}) AS null_count FROM {table}"""
    for table, columns in quality.REQUIRED_COLUMNS.items()
    for column in columns
)
CHECK_REQUIRED_COLUMNS_SQL = f"""
WITH customers AS (SELECT * FROM raw_customers),
refunds AS (SELECT * REPLACE (created AS created_at) FROM ({sql.REFUNDS})),
orders_clean AS ({CLEAN_ORDERS_SQL}),
daily_city_sales AS ({sql.summary(sql.ORDERS)})
SELECT *, null_count = 0 AS passed FROM ({_NULL_COUNTS})"""


def check_paid_constraint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order documents whose status is not 'paid', flagging case or padding variants of it."""
    return quality.unpaid_documents(RawTables(spark, data_dir).read("raw_orders"))


CHECK_PAID_CONSTRAINT_SQL = """
SELECT src_file, src_pos, order_id, payment_status,
    regexp_full_match(payment_status, ' *[pP][aA][iI][dD] *') AS near_miss
FROM raw_orders WHERE payment_status <> 'paid'"""


def check_refund_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphan refunds whose order is unknown or was dropped during cleaning."""
    raw = RawTables(spark, data_dir)
    orders = clean_headers(raw.orders, raw.customers)
    return quality.orphan_refunds(raw.refunds, orders, raw.read("raw_orders"))


CHECK_REFUND_ORDERS_SQL = f"""
SELECT refund_id, order_id, amount, created_at,
    if(order_id IN (SELECT order_id FROM raw_orders), 'dropped_order', 'unknown_order') AS cause
FROM raw_refunds ANTI JOIN ({sql.ORDERS}) USING (order_id)
WHERE order_id IS NOT NULL"""


def check_export_invariants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exported rows with inconsistent totals or counts, missing values or wrong file dates."""
    return quality.export_violations(*RawTables(spark, data_dir).exports)


_A_VALUE_IS_MISSING = " OR ".join(
    f"{name} IS NULL" for name in ("date", "channel", *MEASURES)
)
CHECK_EXPORT_INVARIANTS_SQL = f"""
SELECT * FROM (
    SELECT side, path, date, city, channel, unnest([
        if(abs(net_revenue_eur - gross_revenue_eur - refunds_eur) > 0.01, 'net_mismatch', NULL),
        if(unique_customers > orders_count, 'too_many_customers', NULL),
        if({_A_VALUE_IS_MISSING}, 'missing_value', NULL),
        if(NOT contains(path, 'daily_summary_' || strftime(date, '%Y%m%d')), 'wrong_file', NULL)
    ]) AS rule
    FROM (
        SELECT 'legacy' AS side, * FROM legacy_export
        UNION ALL SELECT 'migrated', * FROM migrated_export
    )
)
WHERE rule IS NOT NULL"""


def enforce_warehouse_constraints(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load the orders and refunds that satisfy the constraints and return the quarantined rows."""
    raw = RawTables(spark, data_dir)
    warehouse = Workspace(spark, work_dir).warehouse
    refunds = raw.refunds.withColumn("src_file", F.lit(None).cast(TEXT))
    load_with_constraints(raw.orders, raw.customers, refunds, warehouse)
    amount = F.coalesce("orders_clean.total_amount", "refunds.amount").cast(EXACT_MONEY)
    quarantined = warehouse.table(QUARANTINE).read()
    return quarantined.select(
        "table_name",
        "rule",
        F.coalesce("orders_clean.order_id", "refunds.order_id").alias("order_id"),
        "refunds.refund_id",
        amount.alias("amount"),
        F.coalesce("orders_clean.created_at", "refunds.created_at").alias("created_at"),
    )


ENFORCE_WAREHOUSE_CONSTRAINTS_SQL = f"""
WITH o AS (
    SELECT *, CASE WHEN order_id IS NULL THEN 'null_order_id'
        WHEN channel IS NULL THEN 'null_channel'
    END AS rule
    FROM ({sql.ORDERS})
), r AS (
    SELECT *, CASE WHEN order_id IS NULL THEN 'null_order_id'
        WHEN amount IS NULL THEN 'null_amount'
        WHEN order_id NOT IN (SELECT order_id FROM o WHERE rule IS NULL) THEN 'no_stored_order'
    END AS broken
    FROM ({sql.REFUNDS})
)
SELECT 'orders_clean' AS table_name, rule, order_id, CAST(NULL AS VARCHAR) AS refund_id,
    total_amount AS amount, created AS created_at
FROM o WHERE rule IS NOT NULL
UNION ALL
SELECT 'refunds', coalesce(broken, 'duplicate_refund_id'), order_id, refund_id, amount, created
FROM r
QUALIFY broken IS NOT NULL OR row_number() OVER (
    PARTITION BY refund_id, broken ORDER BY abs(amount), amount, created NULLS LAST, order_id
) > 1"""
