"""Audit queries on the effects of order cleaning and the issues it does not detect."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.cleaning import with_totals_and_validity, apply_dedup_policy
from tillbook.queries import sql_parts as sql
from tillbook.queries.cleaning import (
    FIRST_RAW_ORDERS,
    MERGED_ORDERS,
    REJECTED_ITEMS_SQL,
)
from tillbook.queries.summaries import ATTRIBUTE_REFUNDS_SQL
from tillbook.reports import audits
from tillbook.sources.tables import RawTables


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the input and output rows of each consolidation stage."""
    raw = RawTables(spark, data_dir)
    return audits.stage_counts(raw.orders, raw.customers, raw.refunds)


STAGE_COUNTS_SQL = f"""
WITH report AS ({sql.summary(sql.ORDERS)}), valid AS ({sql.QUALIFYING_COPIES})
SELECT 'customer_rows' AS stage, count(*) AS row_count FROM raw_customers
UNION ALL SELECT 'active_customer_rows', count(*) FROM raw_customers WHERE is_active
UNION ALL SELECT 'active_customers', count(*) FROM ({sql.ACTIVE_CUSTOMERS})
UNION ALL SELECT 'order_copies', count(*) FROM raw_orders
UNION ALL SELECT 'paid_copies', count(*) FROM raw_orders WHERE payment_status = 'paid'
UNION ALL SELECT 'rejected_items', count(*) FROM ({REJECTED_ITEMS_SQL})
UNION ALL SELECT 'valid_copies', count(*) FROM valid
UNION ALL SELECT 'duplicates_removed', count(*) FROM (FROM valid QUALIFY NOT {sql.IS_FIRST_COPY})
UNION ALL SELECT 'clean_orders', count(*) FROM ({sql.ORDERS})
UNION ALL SELECT 'refund_rows', count(*) FROM raw_refunds
UNION ALL SELECT 'summary_rows', count(*) FROM report
UNION ALL SELECT 'summary_dates', count(DISTINCT date) FROM report"""


def order_dispositions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each order document was kept, or which rule dropped it."""
    raw = RawTables(spark, data_dir)
    return audits.order_dispositions(raw.read("raw_orders"), raw.customers)


ORDER_DISPOSITIONS_SQL = f"""
SELECT o.src_file, o.src_pos, o.order_id,
    CASE WHEN o.payment_status IS DISTINCT FROM 'paid' THEN 'unpaid'
        WHEN q.total_amount IS NULL THEN 'no_valid_item'
        WHEN f.src_file <> o.src_file OR f.src_pos <> o.src_pos THEN 'duplicate'
        WHEN o.customer_id IN (SELECT customer_id FROM raw_customers WHERE is_active) THEN 'kept'
        WHEN o.customer_id IN (SELECT customer_id FROM raw_customers) THEN 'inactive_customer'
        ELSE 'unknown_customer'
    END AS disposition,
    if(q.src_file <> f.src_file OR q.src_pos <> f.src_pos, f.src_file, NULL) AS first_file,
    if(q.src_file <> f.src_file OR q.src_pos <> f.src_pos, f.src_pos, NULL) AS first_pos
FROM raw_orders AS o
LEFT JOIN ({sql.QUALIFYING_COPIES}) AS q ON {sql.null_safe_join_condition("o", "q", "src_file", "src_pos")}
LEFT JOIN ({sql.FIRST_VALID_COPIES}) AS f ON {sql.null_safe_join_condition("o", "f", "order_id")}"""


def duplicate_order_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicated orders and the fields on which their copies conflict."""
    return audits.duplicate_order_report(RawTables(spark, data_dir).read("raw_orders"))


DUPLICATE_ORDER_REPORT_SQL = """
SELECT order_id, count(*) AS copies, count(*) FILTER (payment_status = 'paid') AS paid_copies,
    count(DISTINCT src_file) AS files, min(src_file) AS first_file, max(src_file) AS last_file,
    count(DISTINCT [customer_id]) > 1 AS customer_differs,
    count(DISTINCT [channel]) > 1 AS channel_differs,
    count(DISTINCT [created_at]) > 1 AS time_differs,
    count(DISTINCT [payment_status]) > 1 AS status_differs,
    count(DISTINCT [items]) > 1 AS items_differ
FROM raw_orders WHERE order_id IS NOT NULL
GROUP BY order_id HAVING count(*) > 1"""


def dedup_policy_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily orders, items and revenue across the three deduplication policies."""
    raw = RawTables(spark, data_dir)
    return audits.dedup_policy_impact(raw.orders, raw.customers)


DEDUP_POLICY_IMPACT_SQL = f"""
WITH o AS (
    SELECT 'first_valid' AS policy, date, items_sold, total_amount FROM ({sql.ORDERS})
    UNION ALL SELECT 'first_raw', date, items_sold, total_amount FROM ({FIRST_RAW_ORDERS})
    UNION ALL SELECT 'merge_items', date, items_sold, total_amount FROM ({MERGED_ORDERS})
),
totals AS (
    SELECT g.date, g.policy, count(o.policy) AS orders,
        {sql.integer_total("sum(items_sold)")} AS items_sold, {sql.exact_amount("sum(total_amount)")} AS gross_eur
    FROM (
        SELECT DISTINCT date, unnest(['first_valid', 'first_raw', 'merge_items']) AS policy FROM o
    ) AS g
    LEFT JOIN o ON {sql.null_safe_join_condition("g", "o", "date", "policy")}
    GROUP BY ALL
)
SELECT t.*, {sql.exact_amount("t.gross_eur - v.gross_eur")} AS gross_change_eur
FROM totals AS t JOIN totals AS v ON {sql.null_safe_join_condition("t", "v", "date")} AND v.policy = 'first_valid'"""


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the amounts in the raw files to the reported net revenue."""
    raw = RawTables(spark, data_dir)
    return audits.revenue_bridge(raw.orders, raw.customers, raw.refunds)


REVENUE_BRIDGE_SQL = f"""
WITH classified AS (
    SELECT worth,
        CASE WHEN disposition = 'unpaid' THEN 'unpaid'
            WHEN coalesce(unit_price, 0) <= 0 THEN 'invalid_price'
            WHEN disposition = 'duplicate' THEN 'duplicate'
            WHEN disposition <> 'kept' THEN 'no_active_customer'
            WHEN date IS NULL THEN 'undated'
            ELSE 'gross'
        END AS line
    FROM ({sql.ITEMS}) JOIN ({ORDER_DISPOSITIONS_SQL}) USING (src_file, src_pos)
),
bookings AS (
    SELECT line, worth FROM classified
    UNION ALL SELECT 'all_items', worth FROM classified
    UNION ALL SELECT 'net', worth FROM classified WHERE line = 'gross'
    UNION ALL SELECT 'all_refunds', amount FROM raw_refunds
    UNION ALL SELECT if(outcome = 'counted', 'net', 'refunds_left_out'), amount
        FROM ({ATTRIBUTE_REFUNDS_SQL})
    UNION ALL SELECT unnest([
        'all_items', 'unpaid', 'invalid_price', 'duplicate', 'no_active_customer', 'undated',
        'gross', 'all_refunds', 'refunds_left_out', 'net'
    ]), 0
)
SELECT line, {sql.exact_amount("sum(worth)")} AS amount_eur FROM bookings GROUP BY line"""


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative share of each date's orders received, by days of delay."""
    raw = RawTables(spark, data_dir)
    return audits.late_arrival_profile(
        apply_dedup_policy(with_totals_and_validity(raw.orders), raw.customers)
    )


LATE_ARRIVAL_PROFILE_SQL = rf"""
SELECT *,
    CAST(sum(orders) OVER (PARTITION BY date ORDER BY days_late) AS BIGINT) AS orders_so_far,
    orders_so_far / sum(orders) OVER (PARTITION BY date) AS share_complete
FROM (
    SELECT date,
        CAST(
            TRY_CAST(regexp_extract(src_file, '^orders_(\d{{4}}-\d\d-\d\d)', 1) AS DATE) - date
            AS INTEGER
        ) AS days_late,
        count(*) AS orders, {sql.exact_amount("sum(total_amount)")} AS gross_eur
    FROM ({sql.ORDERS}) GROUP BY ALL
)
WHERE days_late IS NOT NULL"""


def suspected_double_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate orders submitted under different ids."""
    raw = RawTables(spark, data_dir)
    return audits.suspected_double_orders(raw.orders, raw.customers)


SUSPECTED_DOUBLE_ORDERS_SQL = f"""
SELECT order_id, lag(order_id) OVER w AS previous_order_id, customer_id, created AS created_at,
    lag(created) OVER w AS previous_created_at, total_amount
FROM (
    SELECT order_id, customer_id, created, total_amount,
        list(struct_pack(sku, qty, unit_price) ORDER BY sku, qty, unit_price) AS basket
    FROM ({sql.ORDER_LINES}) WHERE order_id IS NOT NULL AND created IS NOT NULL GROUP BY ALL
)
WINDOW w AS (PARTITION BY customer_id, basket ORDER BY created, order_id)
QUALIFY created <= previous_created_at + INTERVAL 600 SECONDS"""
