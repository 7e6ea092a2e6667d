"""Individual pipeline steps, for tracing a report metric back to its source rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.times import date_label
from tillbook.operators import cleaning, customers, joins, refunds, summary
from tillbook.operators.shaping import with_date
from tillbook.queries import sql_parts as sql
from tillbook.schemas import ARRIVAL_ORDER, EXACT_MONEY, ITEM, ORDER_HEADER, SUMMARY_KEY
from tillbook.sources.tables import RawTables

_HEADER = (*ARRIVAL_ORDER, *ORDER_HEADER.names)
_LINE = (*ARRIVAL_ORDER, "item_pos", "order_id", *ITEM.names)
_TOTALS = (*ARRIVAL_ORDER, "order_id", "items_sold", "total_amount")


def _read_raw_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return RawTables(spark, data_dir).read("raw_orders")


def _load_clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = RawTables(spark, data_dir)
    return cleaning.clean_orders(raw.orders, raw.customers)


def _cast_to_exact_money(rows: DataFrame, amount: str) -> DataFrame:
    return rows.withColumn(amount, F.col(amount).cast(EXACT_MONEY))


def dedup_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one city per customer, including inactive customers."""
    return customers.dedup_customers(RawTables(spark, data_dir).customers)


DEDUP_CUSTOMERS_SQL = (
    "SELECT customer_id, min(city) AS city FROM raw_customers GROUP BY ALL"
)


def active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one city per active customer."""
    return customers.active_customers(RawTables(spark, data_dir).customers)


ACTIVE_CUSTOMERS_SQL = sql.ACTIVE_CUSTOMERS


def event_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed timestamp and date of each order document."""
    return with_date(_read_raw_orders(spark, data_dir)).select(
        *ARRIVAL_ORDER, "created_at", "date"
    )


EVENT_DATE_SQL = (
    f"SELECT src_file, src_pos, created AS created_at, date FROM ({sql.ORDER_COPIES})"
)


def paid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headers of paid order documents."""
    return cleaning.paid_copies(_read_raw_orders(spark, data_dir)).select(*_HEADER)


PAID_ORDERS_SQL = (
    f"SELECT {', '.join(_HEADER)} FROM raw_orders WHERE payment_status = 'paid'"
)


def nonempty_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headers of paid order documents with at least one validly priced item."""
    return cleaning.filter_valid_orders(_read_raw_orders(spark, data_dir)).select(
        *_HEADER
    )


NONEMPTY_ORDERS_SQL = f"SELECT {', '.join(_HEADER)} FROM ({sql.QUALIFYING_COPIES})"


def explode_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each order document into one row per item."""
    return cleaning.explode_items(_read_raw_orders(spark, data_dir)).select(*_LINE)


EXPLODE_ITEMS_SQL = f"SELECT {', '.join(_LINE)} FROM ({sql.ITEMS})"


def valid_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validly priced items of paid order documents, with their line amounts."""
    paid = cleaning.paid_copies(_read_raw_orders(spark, data_dir))
    return cleaning.valid_lines(paid).select(*_LINE, "line_amount")


VALID_ITEMS_SQL = f"""
SELECT {", ".join(_LINE)}, {sql.exact_amount("worth")} AS line_amount
FROM ({sql.ITEMS}) WHERE payment_status = 'paid' AND unit_price > 0"""


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute items sold and total amount for each valid order document."""
    valid_orders = cleaning.filter_valid_orders(_read_raw_orders(spark, data_dir))
    return cleaning.with_totals(valid_orders).select(*_TOTALS)


ORDER_TOTALS_SQL = f"SELECT {', '.join(_TOTALS)} FROM ({sql.QUALIFYING_COPIES})"


def dedup_orders_first_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first valid copy of each order, with the number of valid copies."""
    return cleaning.dedup_valid_orders(RawTables(spark, data_dir).orders).select(
        *_TOTALS, "copies"
    )


DEDUP_ORDERS_FIRST_VALID_SQL = f"""
SELECT {", ".join(_TOTALS)}, count(*) OVER (PARTITION BY order_id) AS copies
FROM ({sql.QUALIFYING_COPIES}) QUALIFY {sql.IS_FIRST_COPY}"""


def dedup_orders_first_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the header of each order's first copy, valid or not, with the number of copies."""
    deduped_orders = cleaning.dedup_orders(
        _read_raw_orders(spark, data_dir).drop("items")
    )
    return deduped_orders.select(*_HEADER, "copies")


DEDUP_ORDERS_FIRST_RAW_SQL = f"""
SELECT {", ".join(_HEADER)}, count(*) OVER (PARTITION BY order_id) AS copies
FROM raw_orders QUALIFY {sql.IS_FIRST_COPY}"""


def join_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join raw order headers to active customers, adding the customer's city."""
    headers = _read_raw_orders(spark, data_dir).select(*_HEADER)
    return customers.join_active_customers(
        headers, RawTables(spark, data_dir).customers
    )


JOIN_ACTIVE_CUSTOMERS_SQL = f"""
SELECT {", ".join(_HEADER)}, city
FROM raw_orders JOIN ({sql.ACTIVE_CUSTOMERS}) USING (customer_id)"""


def lookup_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join raw order headers to customers, adding the city where known."""
    headers = _read_raw_orders(spark, data_dir).select(*_HEADER)
    return customers.lookup_city(headers, RawTables(spark, data_dir).customers)


LOOKUP_CITY_SQL = f"""
SELECT {", ".join(_HEADER)}, city
FROM raw_orders LEFT JOIN ({DEDUP_CUSTOMERS_SQL}) USING (customer_id)"""


def distinct_order_dims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's distinct (city, channel) pairs, with the number of copies per pair."""
    return refunds.distinct_order_dimensions(
        lookup_city(spark, data_dir), "city", "channel"
    )


DISTINCT_ORDER_DIMS_SQL = f"""
SELECT order_id, city, channel, count(*) AS copies FROM ({LOOKUP_CITY_SQL}) GROUP BY ALL"""


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily report's sales aggregates, before rounding."""
    return _cast_to_exact_money(
        summary.daily_sales(_load_clean_orders(spark, data_dir)), "gross_revenue_eur"
    )


DAILY_SALES_SQL = f"""
SELECT * EXCLUDE (gross, refunded), {sql.exact_amount("gross")} AS gross_revenue_eur
FROM ({sql.unrounded_summary(sql.ORDERS)})"""


def unique_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact order and distinct customer counts per day, city and channel."""
    return summary.daily_order_counts(_load_clean_orders(spark, data_dir))


UNIQUE_CUSTOMERS_SQL = (
    f"SELECT * EXCLUDE (items_sold, gross_revenue_eur) FROM ({DAILY_SALES_SQL})"
)


def daily_item_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum items and revenue per day, city and channel from order lines instead of order totals."""
    raw = RawTables(spark, data_dir)
    lines = cleaning.clean_order_lines(raw.orders, raw.customers)
    return _cast_to_exact_money(summary.daily_item_sales(lines), "gross_revenue_eur")


DAILY_ITEM_SALES_SQL = f"""
SELECT date, city, channel, CAST(sum(qty) AS BIGINT) AS items_sold,
    CAST(sum(worth) AS DECIMAL(28, 4)) AS gross_revenue_eur
FROM ({sql.ORDER_LINES}) WHERE date IS NOT NULL GROUP BY ALL"""


def daily_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily report's refund aggregates, including keys that have no sales."""
    raw_refunds = RawTables(spark, data_dir).refunds
    orders = _load_clean_orders(spark, data_dir)
    return _cast_to_exact_money(
        summary.daily_refunds(raw_refunds, orders), "refunds_eur"
    )


DAILY_REFUNDS_SQL = f"""
SELECT r.date, city, channel, {sql.exact_amount("sum(amount)")} AS refunds_eur
FROM ({sql.REFUNDS}) AS r JOIN ({sql.ORDERS}) USING (order_id)
WHERE r.date IS NOT NULL GROUP BY ALL"""


def join_sales_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join daily sales and refunds into the sorted daily report without publishing it."""
    aggregates = daily_sales(spark, data_dir), daily_refunds(spark, data_dir)
    return summary.sort_summary(summary.join_sales_refunds(*aggregates))


JOIN_SALES_REFUNDS_SQL = sql.summary(sql.ORDERS)


def distinct_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct sales dates with their export labels."""
    dates = summary.distinct_dates(with_date(_load_clean_orders(spark, data_dir)))
    return dates.withColumn("label", date_label("date"))


DISTINCT_DATES_SQL = f"""
SELECT DISTINCT date, strftime(date, '%Y%m%d') AS label
FROM ({sql.ORDERS}) WHERE date IS NOT NULL"""


def outer_join_indicator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join the per-key row counts of the archived migrated and legacy exports."""
    counts = (
        export.groupBy(*SUMMARY_KEY).count()
        for export in RawTables(spark, data_dir).exports
    )
    legacy, migrated = counts
    return joins.outer_join_with_presence(
        migrated, legacy, SUMMARY_KEY, ("migrated_", "legacy_")
    )


OUTER_JOIN_INDICATOR_SQL = """
SELECT date, city, channel, nullif(count(*) FILTER (is_migrated), 0) AS migrated_count,
    nullif(count(*) FILTER (NOT is_migrated), 0) AS legacy_count,
    CASE WHEN legacy_count IS NULL THEN 'left_only'
        WHEN migrated_count IS NULL THEN 'right_only'
        ELSE 'both'
    END AS presence
FROM (
    SELECT *, true AS is_migrated FROM migrated_export
    UNION ALL SELECT *, false FROM legacy_export
)
GROUP BY date, city, channel"""
