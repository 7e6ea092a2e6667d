"""Customer queries: lifetime value, cohort retention and identity resolution."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.cleaning import clean_orders, dedup_valid_orders
from tillbook.queries import sql_parts as sql
from tillbook.reports import customers
from tillbook.sources.tables import RawTables


def customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order statistics, net revenue and revenue rank for each active customer."""
    raw = RawTables(spark, data_dir)
    return customers.customer_value(
        dedup_valid_orders(raw.orders), raw.customers, raw.refunds
    )


CUSTOMER_VALUE_SQL = f"""
SELECT *, rank() OVER (ORDER BY net_eur DESC) AS value_rank
FROM (
    SELECT customer_id, c.city, count(src_file) AS orders, min(date) AS first_date,
        max(date) AS last_date, {sql.round_to_cents("sum(total_amount)")} AS gross_eur,
        {sql.round_to_cents("sum(refunded)")} AS refunds_eur,
        {sql.round_to_cents("sum(total_amount + coalesce(refunded, 0))")} AS net_eur
    FROM ({sql.ACTIVE_CUSTOMERS}) AS c
    LEFT JOIN ({sql.ORDERS}) USING (customer_id)
    LEFT JOIN ({sql.ORDER_REFUNDS}) USING (order_id)
    GROUP BY ALL
)"""


def weekly_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly customer retention, with cohorts defined by first-order week."""
    raw = RawTables(spark, data_dir)
    return customers.weekly_cohort_retention(clean_orders(raw.orders, raw.customers))


WEEKLY_COHORT_RETENTION_SQL = f"""
WITH o AS (
    SELECT *, CAST(date_trunc('week', min(date) OVER (PARTITION BY customer_id)) AS DATE)
        AS cohort_week
    FROM ({sql.ORDERS}) WHERE date IS NOT NULL
)
SELECT cohort_week, CAST((date - cohort_week) // 7 AS INTEGER) AS weeks_since, cohort_size,
    count(DISTINCT customer_id) AS customers, count(*) AS orders,
    {sql.round_to_cents("sum(total_amount)")} AS gross_eur, customers / cohort_size AS retention
FROM o JOIN (
    SELECT cohort_week, count(DISTINCT customer_id) AS cohort_size FROM o GROUP BY ALL
) USING (cohort_week)
GROUP BY 1, 2, 3"""


def link_customer_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign person IDs by transitively linking accounts on email, or on full name and city."""
    return customers.link_customer_accounts(RawTables(spark, data_dir).customers)


LINK_CUSTOMER_ACCOUNTS_SQL = f"""
WITH RECURSIVE details AS (
    SELECT * FROM (
        SELECT customer_id,
            [translate(trim(email, ' '), '{ascii_uppercase}', '{ascii_lowercase}')] AS detail
        FROM raw_customers WHERE trim(email, ' ') <> ''
        UNION
        SELECT customer_id, [first_name, last_name, city] FROM raw_customers
        WHERE first_name IS NOT NULL AND last_name IS NOT NULL AND city IS NOT NULL
    ) QUALIFY count(*) OVER (PARTITION BY detail) <= 20
),
links AS (
    SELECT a.customer_id AS one, b.customer_id AS other
    FROM details AS a JOIN details AS b USING (detail)
),
reached (customer_id, account) AS (
    SELECT customer_id, customer_id FROM raw_customers
    UNION SELECT customer_id, other FROM reached JOIN links ON account = one
)
SELECT customer_id, min(account) AS person_id, count(*) AS accounts FROM reached GROUP BY ALL"""
