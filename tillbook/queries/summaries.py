"""Daily report queries: full refresh, report variants, single-day publishing and backfills."""

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import ledger, refunds, summary
from tillbook.operators.cleaning import clean_headers
from tillbook.operators.shaping import Days
from tillbook.plans import publishing
from tillbook.plans.backfill import backfill
from tillbook.queries import sql_parts as sql
from tillbook.queries.workspace import Workspace
from tillbook.reports import drafts
from tillbook.sinks.daily_csv import export_report
from tillbook.sources.exports import read_export_lines
from tillbook.sources.tables import RawTables

RUN_DATE = dt.date(2025, 3, 2)
BACKFILL_FIRST = dt.date(2025, 3, 1)
BACKFILL_LAST = dt.date(2025, 3, 31)

_FILE_NAME = "'daily_summary_' || strftime(date, '%Y%m%d') || '.csv'"


def _build_report(
    spark: SparkSession, data_dir: str, *, half_even: bool = False
) -> DataFrame:
    raw = RawTables(spark, data_dir)
    entries = ledger.build_ledger_entries(raw.orders, raw.customers, raw.refunds)
    return summary.summarize_entries(entries, half_even=half_even)


def _build_report_for_days(spark: SparkSession, data_dir: str, days: Days) -> DataFrame:
    raw = RawTables(spark, data_dir)
    entries = ledger.build_ledger_entries_for_days(
        raw.read("raw_orders"), raw.customers, raw.refunds, days
    )
    return summary.summarize_entries(entries)


def daily_city_sales(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish orders, customers, items and revenue per day, city and channel; return the table."""
    raw = RawTables(spark, data_dir)
    publisher = Workspace(spark, work_dir).publisher
    report = summary.summarize_entries(
        ledger.build_ledger_entries(raw.orders, raw.customers, raw.refunds)
    )
    publisher.replace_all(report, clean_headers(raw.orders, raw.customers))
    return publisher.published()


DAILY_CITY_SALES_SQL = sql.summary(sql.ORDERS)


def export_daily_csv(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the report as one named CSV file per day and return the exported records."""
    output_dir = Workspace(spark, work_dir).output_dir
    export_report(_build_report(spark, data_dir), output_dir)
    return read_export_lines(spark, output_dir)


def _csv_field_sql(text: str) -> str:
    quoted = f"""'"' || replace({text}, '"', '""') || '"'"""
    return (
        rf"""if(regexp_matches({text}, '[;"\r\n]'), {quoted}, coalesce({text}, ''))"""
    )


EXPORT_DAILY_CSV_SQL = f"""
WITH report AS (SELECT *, {_FILE_NAME} AS file_name FROM ({DAILY_CITY_SALES_SQL}))
SELECT file_name,
    1 + row_number() OVER (PARTITION BY date ORDER BY city NULLS FIRST, channel NULLS FIRST)
        AS line_no,
    concat_ws(
        ';', date, {_csv_field_sql("city")}, {_csv_field_sql("channel")}, orders_count, unique_customers,
        items_sold, gross_revenue_eur, refunds_eur, net_revenue_eur
    ) AS line
FROM report
UNION ALL
SELECT DISTINCT file_name, 1,
    'date;city;channel;orders_count;unique_customers;items_sold;'
        || 'gross_revenue_eur;refunds_eur;net_revenue_eur'
FROM report"""


def publish_previous_day(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    run_date: dt.date = RUN_DATE,
) -> DataFrame:
    """Publish the report for the day before ``run_date``, leaving other days unchanged."""
    publisher = Workspace(spark, work_dir).publisher
    build_report = partial(_build_report_for_days, spark, data_dir)
    return publishing.publish_previous_day(build_report, publisher, run_date)


PUBLISH_PREVIOUS_DAY_SQL = f"""
SELECT * FROM ({DAILY_CITY_SALES_SQL}) WHERE date = DATE '{RUN_DATE}' - 1"""


def backfill_summary_range(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    first: dt.date = BACKFILL_FIRST,
    last: dt.date = BACKFILL_LAST,
    name: str | None = None,
) -> DataFrame:
    """Run or resume a backfill over a date range and return the published totals per day.

    ``name`` identifies the backfill to resume and defaults to the date range. Using a new name
    republishes every day.
    """
    publisher = Workspace(spark, work_dir).publisher
    build_report = partial(_build_report_for_days, spark, data_dir)
    return backfill(
        build_report, publisher, first, last, name=name or f"{first}_to_{last}"
    )


BACKFILL_SUMMARY_RANGE_SQL = f"""
SELECT date, if(count(orders_count) > 0, {_FILE_NAME}, NULL) AS file_name,
    count(orders_count) AS summary_rows, {sql.integer_total("sum(orders_count)")} AS orders_count,
    {sql.round_to_cents("sum(gross_revenue_eur)")} AS gross_revenue_eur,
    {sql.round_to_cents("sum(refunds_eur)")} AS refunds_eur,
    {sql.round_to_cents("sum(net_revenue_eur)")} AS net_revenue_eur
FROM (
    SELECT CAST(generate_series AS DATE) AS date
    FROM generate_series(DATE '{BACKFILL_FIRST}', DATE '{BACKFILL_LAST}', INTERVAL 1 DAY)
) LEFT JOIN ({DAILY_CITY_SALES_SQL}) USING (date)
GROUP BY date"""


def summary_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 50 rows of the sorted report."""
    return summary.limit_sorted_summary(_build_report(spark, data_dir), 50)


SUMMARY_PREVIEW_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY date, city NULLS FIRST, channel NULLS FIRST) AS INTEGER)
    AS position, *
FROM ({DAILY_CITY_SALES_SQL})
QUALIFY position <= 50"""


def summary_without_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report with half-even rounding, dropping groups with a null city or channel."""
    return summary.drop_null_keys(_build_report(spark, data_dir, half_even=True))


def _round_half_even_sql(amount: str) -> str:
    return sql.round_to_cents(
        f"if(abs({amount}) % 0.02 = 0.005, trunc({amount}, 2), round({amount}, 2))"
    )


SUMMARY_WITHOUT_NULL_KEYS_SQL = f"""
SELECT * EXCLUDE (gross, refunded), {_round_half_even_sql("gross")} AS gross_revenue_eur,
    {sql.round_to_cents("refunded")} AS refunds_eur,
    {_round_half_even_sql("gross + coalesce(refunded, 0)")} AS net_revenue_eur
FROM ({sql.unrounded_summary(sql.ORDERS)})
WHERE city IS NOT NULL AND channel IS NOT NULL"""


def attribute_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each refund with its order's city and channel, and whether the report includes it."""
    raw = RawTables(spark, data_dir)
    return refunds.attribute_refunds(
        raw.refunds, clean_headers(raw.orders, raw.customers)
    )


ATTRIBUTE_REFUNDS_SQL = f"""
WITH o AS ({sql.ORDERS})
SELECT refund_id, order_id, amount, r.date, o.date AS order_date, city, channel,
    CASE WHEN o.src_file IS NULL THEN 'no_clean_order'
        WHEN r.date IS NULL THEN 'undated'
        WHEN city IS NULL OR channel IS NULL THEN 'null_key'
        WHEN NOT EXISTS (
            FROM o AS s WHERE s.date = r.date AND s.city = o.city AND s.channel = o.channel
        ) THEN 'no_sales'
        ELSE 'counted'
    END AS outcome
FROM ({sql.REFUNDS}) AS r LEFT JOIN o USING (order_id)"""


def _order_and_item_summary_sql(orders: str, items: str) -> str:
    return f"""
WITH o AS ({orders})
SELECT date, city, channel, orders_count, unique_customers, items_sold,
    CAST(round(gross, 2) AS DECIMAL(18, 2)) AS gross_revenue_eur,
    {sql.round_to_cents("refunded")} AS refunds_eur,
    CAST(round(gross + coalesce(refunded, 0), 2) AS DECIMAL(18, 2)) AS net_revenue_eur
FROM (
    SELECT date, city, channel, count(order_id) AS orders_count,
        count(DISTINCT customer_id) AS unique_customers
    FROM o WHERE date IS NOT NULL GROUP BY ALL
) LEFT JOIN (
    SELECT date, city, channel, CAST(sum(qty) AS BIGINT) AS items_sold, sum(worth) AS gross
    FROM ({items}) GROUP BY ALL
) USING (date, city, channel) LEFT JOIN (
    SELECT r.date, city, channel, sum(amount) AS refunded
    FROM ({sql.REFUNDS}) AS r JOIN o USING (order_id) GROUP BY ALL
) USING (date, city, channel)"""


def uncleaned_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize all raw orders without business rules, using approximate customer counts."""
    raw = RawTables(spark, data_dir)
    return drafts.uncleaned_summary(raw.orders, raw.customers, raw.refunds)


def uncleaned_summary_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize all raw orders without business rules, using exact customer counts."""
    raw = RawTables(spark, data_dir)
    return drafts.uncleaned_summary(
        raw.orders, raw.customers, raw.refunds, approximate=False
    )


_ANY_CITY = """
LEFT JOIN (SELECT customer_id, min(city) AS city FROM raw_customers GROUP BY ALL)
USING (customer_id)"""
UNCLEANED_SUMMARY_EXACT_SQL = _order_and_item_summary_sql(
    f"SELECT * FROM ({sql.ORDER_COPIES}) {_ANY_CITY}",
    f"SELECT * FROM ({sql.ITEMS}) {_ANY_CITY}",
)


def two_grain_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a report that counts each paid order once but sums valid items across all copies."""
    raw = RawTables(spark, data_dir)
    return drafts.two_grain_summary(raw.orders, raw.customers, raw.refunds)


_PAID_AND_ACTIVE = f"""
JOIN ({sql.ACTIVE_CUSTOMERS}) USING (customer_id) WHERE payment_status = 'paid'"""
TWO_GRAIN_SUMMARY_SQL = _order_and_item_summary_sql(
    f"SELECT * FROM ({sql.ORDER_COPIES}) {_PAID_AND_ACTIVE} QUALIFY {sql.IS_FIRST_COPY}",
    f"SELECT * FROM ({sql.ITEMS}) {_PAID_AND_ACTIVE} AND unit_price > 0",
)
