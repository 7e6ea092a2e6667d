"""Pieces of DuckDB SQL that the statements beside the queries share."""

CREATED_AT = r"""
CASE WHEN regexp_full_match(
        created_at,
        '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?'
    ) AND created_at NOT LIKE '0000%'
    THEN TRY_CAST(regexp_extract(created_at, '^.{10}(.{9}(\.\d{1,6})?)?') AS TIMESTAMP)
END"""

ORDER_COPIES = (
    f"SELECT *, {CREATED_AT} AS created, CAST(created AS DATE) AS date FROM raw_orders"
)
REFUNDS = (
    f"SELECT *, {CREATED_AT} AS created, CAST(created AS DATE) AS date FROM raw_refunds"
)

ORDER_REFUNDS = """
SELECT order_id, count(*) AS refund_rows, sum(amount) AS refunded FROM raw_refunds GROUP BY ALL"""

ITEMS = f"""
SELECT * EXCLUDE (item), item.sku AS sku, item.qty AS qty, item.unit_price AS unit_price,
    CAST(item.unit_price AS DECIMAL(28, 4)) * item.qty AS worth
FROM (
    SELECT * EXCLUDE (items), unnest(items) AS item,
        CAST(generate_subscripts(items, 1) AS INTEGER) AS item_pos
    FROM ({ORDER_COPIES})
)"""

ACTIVE_CUSTOMERS = """
SELECT customer_id, min(city) AS city FROM raw_customers WHERE is_active GROUP BY customer_id"""

QUALIFYING_COPIES = f"""
SELECT src_file, src_pos, order_id, customer_id, channel, payment_status, created_at, created, date,
    CAST(coalesce(sum(qty), 0) AS BIGINT) AS items_sold,
    CAST(coalesce(sum(worth), 0) AS DECIMAL(28, 4)) AS total_amount
FROM ({ITEMS})
WHERE payment_status = 'paid' AND unit_price > 0
GROUP BY ALL"""

IS_FIRST_COPY = (
    "row_number() OVER (PARTITION BY order_id ORDER BY src_file, src_pos) = 1"
)
FIRST_VALID_COPIES = f"SELECT * FROM ({QUALIFYING_COPIES}) QUALIFY {IS_FIRST_COPY}"
ORDERS = f"SELECT * FROM ({FIRST_VALID_COPIES}) JOIN ({ACTIVE_CUSTOMERS}) USING (customer_id)"

MERGED_COPIES = f"""
SELECT order_id, customer_id, channel, payment_status, created_at, created, date,
    min(src_file) AS src_file, first(q.src_pos ORDER BY q.src_file, q.src_pos) AS src_pos,
    sum(items_sold) AS items_sold, sum(total_amount) AS total_amount
FROM ({QUALIFYING_COPIES}) AS q
GROUP BY ALL"""

ORDER_LINES = f"""
SELECT i.*, o.city, o.total_amount, CAST(coalesce(worth, 0) AS DECIMAL(28, 4)) AS line_amount
FROM ({ITEMS}) AS i JOIN ({ORDERS}) AS o USING (src_file, src_pos)
WHERE unit_price > 0"""


def round_to_cents(amount: str) -> str:
    """An amount rounded to cents; 0 in place of null."""
    return f"CAST(round(coalesce({amount}, 0), 2) AS DECIMAL(18, 2))"


def exact_amount(amount: str) -> str:
    """An unrounded amount; 0 in place of null."""
    return f"CAST(coalesce({amount}, 0) AS DECIMAL(28, 4))"


def integer_total(number: str) -> str:
    """A sum of whole numbers; 0 in place of null."""
    return f"CAST(coalesce({number}, 0) AS BIGINT)"


def revenue_columns(gross: str, refunds: str) -> str:
    """The three published amounts."""
    net = f"coalesce({gross}, 0) + coalesce({refunds}, 0)"
    return (
        f"{round_to_cents(gross)} AS gross_revenue_eur, {round_to_cents(refunds)} AS refunds_eur, "
        f"{round_to_cents(net)} AS net_revenue_eur"
    )


def null_safe_join_condition(left: str, right: str, *columns: str) -> str:
    """A join condition in which null equals null; by default on date, city and channel."""
    return " AND ".join(
        f"{left}.{name} IS NOT DISTINCT FROM {right}.{name}"
        for name in columns or ("date", "city", "channel")
    )


def substitute_tables(statement: str, **tables: str) -> str:
    """``statement`` run over the given queries in place of the tables of those names."""
    sources = ", ".join(f"{name}_source AS ({query})" for name, query in tables.items())
    shadows = ", ".join(f"{name} AS (SELECT * FROM {name}_source)" for name in tables)
    return f"WITH {sources} SELECT * FROM (WITH {shadows} SELECT * FROM ({statement}))"


def unrounded_summary(orders: str) -> str:
    """The daily report over ``orders``, with exact ``gross`` and ``refunded`` amounts."""
    return f"""
WITH summarized AS ({orders})
SELECT * FROM (
    SELECT date, city, channel, count(order_id) AS orders_count,
        count(DISTINCT customer_id) AS unique_customers,
        {integer_total("sum(items_sold)")} AS items_sold, sum(total_amount) AS gross
    FROM summarized WHERE date IS NOT NULL GROUP BY ALL
) LEFT JOIN (
    SELECT r.date, city, channel, sum(amount) AS refunded
    FROM ({REFUNDS}) AS r JOIN summarized USING (order_id) GROUP BY ALL
) USING (date, city, channel)"""


def summary(orders: str) -> str:
    """The daily report over ``orders``."""
    amounts = revenue_columns("gross", "refunded")
    return f"SELECT * EXCLUDE (gross, refunded), {amounts} FROM ({unrounded_summary(orders)})"
