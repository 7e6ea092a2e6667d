"""Product queries: sales, pricing and market basket analysis."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.cleaning import (
    clean_baskets,
    clean_order_lines,
    dedup_valid_baskets,
)
from tillbook.operators.customers import join_active_customers
from tillbook.operators.refunds import with_refund_totals
from tillbook.queries import sql_parts as sql
from tillbook.reports import baskets, products
from tillbook.sources.tables import RawTables

_BASKET_MEMBERS = f"""
members AS (SELECT DISTINCT [order_id] AS basket, sku FROM ({sql.ORDER_LINES}) WHERE sku IS NOT NULL),
total AS (SELECT count(DISTINCT basket) AS n FROM members)"""


def top_skus_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten SKUs by revenue for each city and month."""
    raw = RawTables(spark, data_dir)
    order_lines = clean_order_lines(raw.orders, raw.customers, mark_repeats=True)
    return products.top_skus_by_city(order_lines)


TOP_SKUS_BY_CITY_SQL = f"""
SELECT month, city,
    CAST(row_number() OVER (PARTITION BY month, city ORDER BY revenue_eur DESC, sku) AS INTEGER)
        AS position,
    sku, revenue_eur, units, orders
FROM (
    SELECT CAST(date_trunc('month', date) AS DATE) AS month, city, sku,
        {sql.exact_amount("sum(line_amount)")} AS revenue_eur, {sql.integer_total("sum(qty)")} AS units,
        count(DISTINCT [order_id]) AS orders
    FROM ({sql.ORDER_LINES}) WHERE date IS NOT NULL AND sku IS NOT NULL GROUP BY ALL
)
QUALIFY position <= 10"""


def sku_net_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net revenue per SKU, allocating each order's refunds pro rata across its lines."""
    raw = RawTables(spark, data_dir)
    baskets_with_refunds = with_refund_totals(
        dedup_valid_baskets(raw.orders), raw.refunds
    )
    return products.sku_net_revenue(
        join_active_customers(baskets_with_refunds, raw.customers)
    )


SKU_NET_REVENUE_SQL = f"""
SELECT sku, count(*) AS lines, {sql.integer_total("sum(qty)")} AS units,
    {sql.exact_amount("sum(line_amount)")} AS gross_eur,
    {sql.round_to_cents("CAST(sum(sign(n) * ((2 * abs(n) + d) // (2 * d))) AS BIGINT) * 0.01")}
        AS refunds_eur,
    {sql.exact_amount("gross_eur + refunds_eur")} AS net_eur
FROM (
    SELECT *, CAST(refunded * 100 AS HUGEINT) * CAST(line_amount * 10000 AS HUGEINT) AS n,
        if(total_amount > 0, CAST(total_amount * 10000 AS HUGEINT), NULL) AS d
    FROM ({sql.ORDER_LINES}) LEFT JOIN ({sql.ORDER_REFUNDS}) USING (order_id)
)
GROUP BY sku"""


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order lines whose unit price is valid but far from the SKU's median price."""
    raw = RawTables(spark, data_dir)
    return products.price_outliers(clean_order_lines(raw.orders, raw.customers))


PRICE_OUTLIERS_SQL = f"""
WITH lines AS ({sql.ORDER_LINES})
SELECT order_id, item_pos, sku, qty, unit_price, median_price,
    {sql.exact_amount("CAST(unit_price - median_price AS DECIMAL(28, 4)) * qty")} AS excess_eur
FROM lines JOIN (
    SELECT sku, list(unit_price ORDER BY unit_price)[(count(*) + 1) // 2] AS median_price
    FROM lines GROUP BY sku
) USING (sku)
WHERE unit_price > 10 * median_price OR 10 * unit_price < median_price"""


def reprice_rejected_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate revenue lost to invalid prices, using each SKU's last valid price at order time."""
    return products.reprice_rejected_items(RawTables(spark, data_dir).orders)


REPRICE_REJECTED_ITEMS_SQL = f"""
WITH paid AS (SELECT * FROM ({sql.ITEMS}) WHERE payment_status = 'paid')
SELECT src_file, src_pos, item_pos, order_id, r.sku, qty, last_price, priced_at,
    CAST(CAST(last_price AS DECIMAL(28, 4)) * qty AS DECIMAL(28, 4)) AS lost_eur
FROM (FROM paid WHERE coalesce(unit_price, 0) <= 0) AS r
ASOF LEFT JOIN (
    SELECT sku, created AS priced_at, min(unit_price) AS last_price
    FROM paid WHERE unit_price > 0 AND created IS NOT NULL AND sku IS NOT NULL GROUP BY ALL
) AS p ON r.sku = p.sku AND r.created >= p.priced_at"""


def sku_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confidence and lift for pairs of SKUs bought together."""
    raw = RawTables(spark, data_dir)
    return baskets.sku_pair_affinity(clean_baskets(raw.orders, raw.customers))


SKU_PAIR_AFFINITY_SQL = f"""
WITH {_BASKET_MEMBERS},
counted AS (SELECT *, count(*) OVER (PARTITION BY sku) AS holding FROM members)
SELECT a.sku AS sku_a, b.sku AS sku_b, count(*) AS baskets, a.holding AS baskets_a,
    b.holding AS baskets_b, count(*) / a.holding AS confidence,
    count(*) * (SELECT n FROM total) / (a.holding * b.holding) AS lift
FROM counted AS a JOIN counted AS b ON a.basket = b.basket AND a.sku < b.sku
GROUP BY a.sku, b.sku, a.holding, b.holding HAVING count(*) >= 5"""


def frequent_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all frequent itemsets of SKUs, of any size, across order baskets."""
    raw = RawTables(spark, data_dir)
    return baskets.frequent_baskets(clean_baskets(raw.orders, raw.customers))


_IS_FREQUENT = """
count(*) OVER (PARTITION BY grown) >= (SELECT greatest(5, (n + 999) // 1000) FROM total)"""
FREQUENT_BASKETS_SQL = f"""
WITH RECURSIVE {_BASKET_MEMBERS},
found (basket, itemset) AS (
    SELECT * FROM (SELECT basket, [sku] AS grown FROM members) QUALIFY {_IS_FREQUENT}
    UNION ALL
    SELECT * FROM (
        SELECT basket, list_append(itemset, sku) AS grown
        FROM found JOIN members USING (basket) WHERE sku > itemset[-1]
    ) QUALIFY {_IS_FREQUENT}
)
SELECT array_to_string(itemset, '|') AS skus, CAST(len(itemset) AS INTEGER) AS set_size,
    count(*) AS baskets, count(*) / (SELECT n FROM total) AS support
FROM found GROUP BY itemset"""
