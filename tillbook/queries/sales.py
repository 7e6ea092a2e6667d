"""Revenue queries by period and city, including the impact of refunds."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.cleaning import clean_headers, clean_orders, dedup_valid_orders
from tillbook.operators.customers import join_active_customers
from tillbook.operators.ledger import build_ledger_entries
from tillbook.operators.refunds import with_refund_totals
from tillbook.queries import sql_parts as sql
from tillbook.queries.summaries import ATTRIBUTE_REFUNDS_SQL
from tillbook.reports import refunds, sales
from tillbook.sources.tables import RawTables


def complete_daily_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily report that includes orphan refunds, undated rows and days without sales."""
    raw = RawTables(spark, data_dir)
    return sales.complete_daily_ledger(
        build_ledger_entries(raw.orders, raw.customers, raw.refunds, orphans=True)
    )


COMPLETE_DAILY_LEDGER_SQL = f"""
SELECT date, city, channel, count(src_file) AS orders, count(refund_id) AS refund_rows,
    {sql.revenue_columns("sum(total_amount)", "sum(amount)")}
FROM (FROM ({sql.ORDERS}) UNION ALL BY NAME FROM ({ATTRIBUTE_REFUNDS_SQL}))
GROUP BY ALL"""


def net_revenue_by_order_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue with refunds attributed to the original order date."""
    raw = RawTables(spark, data_dir)
    orders_with_refunds = with_refund_totals(
        dedup_valid_orders(raw.orders), raw.refunds
    )
    return sales.net_revenue_by_order_date(
        join_active_customers(orders_with_refunds, raw.customers)
    )


NET_REVENUE_BY_ORDER_DATE_SQL = f"""
SELECT date, city, channel, count(*) AS orders, count(refund_rows) AS refunded_orders,
    {sql.revenue_columns("sum(total_amount)", "sum(refunded)")}
FROM ({sql.ORDERS}) LEFT JOIN ({sql.ORDER_REFUNDS}) USING (order_id)
WHERE date IS NOT NULL GROUP BY ALL"""


def monthly_sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the month-end report with subtotals by month, city and channel."""
    raw = RawTables(spark, data_dir)
    return sales.monthly_sales_cube(
        build_ledger_entries(raw.orders, raw.customers, raw.refunds)
    )


MONTHLY_SALES_CUBE_SQL = f"""
SELECT CAST(grouping(month, city, channel) AS INTEGER) AS level, month, city, channel,
    count(order_id) AS orders_count, count(DISTINCT customer_id) AS unique_customers,
    {sql.integer_total("sum(items_sold)")} AS items_sold, {sql.revenue_columns("sum(total_amount)", "sum(amount)")}
FROM (
    SELECT *, CAST(date_trunc('month', date) AS DATE) AS month
    FROM (
        FROM ({sql.ORDERS}) WHERE date IS NOT NULL
        UNION ALL BY NAME
        SELECT date, city, channel, amount FROM ({ATTRIBUTE_REFUNDS_SQL}) WHERE outcome = 'counted'
    )
)
GROUP BY CUBE (month, city, channel) HAVING count(*) > 0"""


def rolling_week_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling seven-day metrics and month-to-date revenue for each city."""
    raw = RawTables(spark, data_dir)
    return sales.rolling_week_by_city(clean_orders(raw.orders, raw.customers))


ROLLING_WEEK_BY_CITY_SQL = f"""
WITH o AS (SELECT * FROM ({sql.ORDERS}) WHERE date IS NOT NULL),
c AS (
    SELECT city, CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date
    FROM o GROUP BY city
)
SELECT c.city, c.date, count(*) FILTER (o.date > c.date - 7) AS orders_7d,
    count(DISTINCT customer_id) FILTER (o.date > c.date - 7) AS customers_7d,
    {sql.round_to_cents("sum(total_amount) FILTER (o.date > c.date - 7)")} AS gross_7d_eur,
    {sql.round_to_cents("sum(total_amount) FILTER (o.date >= date_trunc('month', c.date))")}
        AS gross_month_to_date_eur
FROM c LEFT JOIN o ON {sql.null_safe_join_condition("c", "o", "city")} AND o.date BETWEEN c.date - 31 AND c.date
GROUP BY c.city, c.date"""


def daily_revenue_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a city's revenue deviates sharply from its baseline for that weekday."""
    raw = RawTables(spark, data_dir)
    return sales.daily_revenue_anomalies(clean_orders(raw.orders, raw.customers))


DAILY_REVENUE_ANOMALIES_SQL = f"""
WITH daily AS (
    SELECT city, date, sum(total_amount) AS gross FROM ({sql.ORDERS})
    WHERE city IS NOT NULL AND date IS NOT NULL GROUP BY ALL
),
compared AS (
    SELECT a.city, a.date + 7 AS date, CAST(sum(b.gross) * 0.25 AS DECIMAL(30, 6)) AS baseline_eur
    FROM daily AS a
    JOIN daily AS b ON a.city = b.city AND a.date - b.date IN (0, 7, 14, 21) AND b.gross > 0
    GROUP BY a.city, a.date HAVING count(*) = 4
)
SELECT city, date, {sql.exact_amount("gross")} AS gross_eur, baseline_eur,
    if(gross_eur > baseline_eur, 'high', 'low') AS direction
FROM compared LEFT JOIN daily USING (city, date)
WHERE date <= (SELECT max(date) FROM daily)
    AND (gross_eur > 2 * baseline_eur OR 2 * gross_eur < baseline_eur)"""


def city_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cities reported under multiple spellings, with the revenue for each variant."""
    raw = RawTables(spark, data_dir)
    return sales.city_spelling_variants(clean_orders(raw.orders, raw.customers))


CITY_SPELLING_VARIANTS_SQL = f"""
SELECT city, first_value(city) OVER (w ORDER BY orders DESC, city) AS main_spelling, orders,
    gross_eur
FROM (
    SELECT city, count(*) AS orders, {sql.exact_amount("sum(total_amount)")} AS gross_eur
    FROM ({sql.ORDERS}) WHERE city IS NOT NULL GROUP BY city
)
WINDOW w AS (PARTITION BY lower(nfc_normalize(trim(city, ' '))))
QUALIFY count(*) OVER w > 1"""


def over_refunded_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clean orders whose refunds exceed the order total."""
    raw = RawTables(spark, data_dir)
    over_refunded = refunds.over_refunded_orders(
        dedup_valid_orders(raw.orders), raw.refunds
    )
    return join_active_customers(over_refunded, raw.customers).drop("city")


OVER_REFUNDED_ORDERS_SQL = f"""
SELECT order_id, customer_id, total_amount, count(*) AS refund_rows,
    count(DISTINCT refund_id) AS refund_ids, {sql.round_to_cents("sum(amount)")} AS refunds_eur,
    {sql.exact_amount("total_amount + sum(amount)")} AS balance,
    min(r.created) FILTER (total_amount + so_far < 0) AS exceeded_at
FROM ({sql.ORDERS}) JOIN (
    SELECT *, sum(amount) OVER (PARTITION BY order_id ORDER BY created NULLS LAST) AS so_far
    FROM ({sql.REFUNDS}) WHERE amount IS NOT NULL
) AS r USING (order_id)
GROUP BY order_id, customer_id, total_amount HAVING balance < 0"""


def refund_reasons_and_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize refund amounts and order-to-refund delays by reason and channel."""
    raw = RawTables(spark, data_dir)
    return refunds.refund_reasons_and_delays(
        clean_headers(raw.orders, raw.customers), raw.refunds
    )


REFUND_REASONS_AND_DELAYS_SQL = f"""
SELECT reason, channel, count(*) AS refund_rows, count(DISTINCT order_id) AS orders,
    {sql.round_to_cents("sum(amount)")} AS refunds_eur, count(*) FILTER (delay = 0) AS same_day_rows,
    list(delay ORDER BY delay NULLS LAST)[(count(delay) + 1) // 2] AS median_delay_days,
    list(delay ORDER BY delay NULLS LAST)[(9 * count(delay) + 9) // 10] AS p90_delay_days
FROM (
    SELECT reason, channel, order_id, amount, CAST(r.date - o.date AS INTEGER) AS delay
    FROM ({sql.REFUNDS}) AS r JOIN ({sql.ORDERS}) AS o USING (order_id)
)
GROUP BY reason, channel"""


def duplicate_refund_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate refunds and the amount by which they overstate refund totals."""
    return refunds.duplicate_refund_report(RawTables(spark, data_dir).refunds)


DUPLICATE_REFUND_REPORT_SQL = f"""
SELECT refund_id, count(*) AS copies, count(DISTINCT [order_id]) > 1 AS order_differs,
    count(DISTINCT [amount]) > 1 AS amount_differs,
    count(DISTINCT [created_at]) > 1 AS time_differs, {sql.round_to_cents("sum(amount)")} AS refunds_eur,
    {sql.round_to_cents("sum(amount) - first(amount ORDER BY abs(amount) NULLS LAST, amount)")} AS excess_eur
FROM raw_refunds GROUP BY refund_id HAVING count(*) > 1"""
