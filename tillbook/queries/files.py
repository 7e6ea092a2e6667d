"""Queries that parse and profile the source files in the ``input_files`` table."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.plans import consolidation
from tillbook.queries import sql_parts as sql
from tillbook.queries.workspace import Workspace
from tillbook.sinks.warehouse import REFUNDS
from tillbook.sources import profiling
from tillbook.sources.deliveries import Delivery
from tillbook.sources.files import FileKind
from tillbook.sources.order_files import flatten_documents
from tillbook.sources.tables import RawTables

_FILES = """
SELECT *, regexp_extract(path, '[^/]*$') AS file_name, regexp_extract(path, '(.*)/', 1) AS folder,
    file_name GLOB 'orders_*.json' AS holds_orders
FROM input_files"""

ORDER_FILES = f"""
SELECT *, if(json_valid(content), json_type(content) = 'ARRAY', false) AS readable
FROM ({_FILES}) WHERE holds_orders"""

_JSON_DOCUMENTS = f"""
SELECT *, CASE json_type(doc, '$.items') WHEN 'ARRAY' THEN doc -> '$.items[*]' END AS elements
FROM (
    SELECT path, unnest(docs) AS doc, generate_subscripts(docs, 1) AS src_pos
    FROM (SELECT path, if(readable, content, '[]') -> '$[*]' AS docs FROM ({ORDER_FILES}))
)
WHERE json_type(doc) = 'OBJECT'"""

ORDER_DOCUMENTS = rf"""
SELECT doc ->> 'order_id' AS order_id, doc ->> 'customer_id' AS customer_id,
    doc ->> 'channel' AS channel, doc ->> 'created_at' AS created_at,
    doc ->> 'payment_status' AS payment_status,
    [
        struct_pack(
            sku := e ->> 'sku',
            qty := TRY_CAST(regexp_extract(e ->> 'qty', '^([+-]?\d+)(\.0*)?$', 1) AS INTEGER),
            unit_price := TRY_CAST(e ->> 'unit_price' AS DECIMAL(18, 4))
        ) FOR e IN elements
    ] AS items,
    path AS src_file, src_pos
FROM ({_JSON_DOCUMENTS})"""

_CSV_FIELDS = rf"""
SELECT path, file_name, record_no, CAST(position AS INTEGER) AS position,
    if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field) AS text
FROM (
    SELECT path, file_name, record_no,
        unnest(fields) AS field, generate_subscripts(fields, 1) AS position
    FROM (
        SELECT path, file_name, generate_subscripts(records, 1) AS record_no,
            regexp_extract_all(unnest(records) || ',', '((?:"[^"]*")+|[^,]*),', 1) AS fields
        FROM (
            SELECT path, file_name,
                regexp_extract_all(ltrim(content, chr(65279)), '(?:"[^"]*"|[^\r\n])+') AS records
            FROM ({_FILES}) WHERE file_name IN ('customers.csv', 'refunds.csv')
        )
    )
)"""

_CSV_CELLS = f"""
WITH fields AS ({_CSV_FIELDS})
SELECT h.path, h.file_name, h.position, h.text AS column_name, v.record_no,
    nullif(v.text, '') AS value
FROM (FROM fields WHERE record_no = 1) AS h
LEFT JOIN (FROM fields WHERE record_no > 1) AS v USING (path, position)"""


def _csv_records_sql(file_name: str, *columns: str) -> str:
    pivot_exprs = ", ".join(
        f"max(value) FILTER (column_name = '{name}') AS {name}" for name in columns
    )
    return f"""
SELECT path AS src_file, {pivot_exprs} FROM ({_CSV_CELLS})
WHERE file_name = '{file_name}' AND record_no IS NOT NULL GROUP BY path, record_no"""


def _load_delivery_by_kind(
    kind: FileKind, spark: SparkSession, data_dir: str
) -> Delivery:
    return Delivery(
        RawTables(spark, data_dir).input_files.filter(kind.matches())
    ).require(kind)


def read_order_files(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Flatten order documents to one row per item, with source file and position."""
    delivery = _load_delivery_by_kind(FileKind.ORDERS, spark, data_dir)
    consolidation.report_unreadable_files(
        delivery, Workspace(spark, work_dir).warehouse
    )
    return flatten_documents(delivery.orders)


READ_ORDER_FILES_SQL = f"""
SELECT src_file, src_pos, CAST(item_pos AS INTEGER) AS item_pos, order_id, customer_id, channel,
    created_at, payment_status, items[item_pos].sku AS sku, items[item_pos].qty AS qty,
    items[item_pos].unit_price AS unit_price
FROM (
    SELECT *, unnest(if(len(items) > 0, generate_series(1, len(items)), [0])) AS item_pos
    FROM ({ORDER_DOCUMENTS})
)"""


def read_customer_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all customer files into typed records, allowing headers to differ between files."""
    return _load_delivery_by_kind(FileKind.CUSTOMERS, spark, data_dir).customers


_CUSTOMER_RECORDS = _csv_records_sql(
    "customers.csv",
    "customer_id",
    "first_name",
    "last_name",
    "name",
    "email",
    "city",
    "is_active",
)
_IS_ACTIVE = """
CASE WHEN lower(trim(is_active, ' ')) IN ('true', 't', 'yes', 'y', '1') THEN true
    WHEN lower(trim(is_active, ' ')) IN ('false', 'f', 'no', 'n', '0') THEN false
END"""
READ_CUSTOMER_FILES_SQL = (
    f"SELECT * REPLACE ({_IS_ACTIVE} AS is_active) FROM ({_CUSTOMER_RECORDS})"
)


def load_refunds(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load all refund files into the typed refunds table and return its contents."""
    warehouse = Workspace(spark, work_dir).warehouse
    consolidation.load_refunds(
        _load_delivery_by_kind(FileKind.REFUNDS, spark, data_dir).refunds, warehouse
    )
    return warehouse.table(REFUNDS).read()


_AMOUNT = (
    r"TRY_CAST(regexp_extract(amount, '^ *([+-]?[\d.]+) *$', 1) AS DECIMAL(12, 2))"
)
LOAD_REFUNDS_SQL = f"""
SELECT * REPLACE ({_AMOUNT} AS amount, {sql.CREATED_AT} AS created_at)
FROM ({_csv_records_sql("refunds.csv", "refund_id", "order_id", "amount", "reason", "created_at")})"""


def infer_csv_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each CSV file from its values."""
    return profiling.infer_csv_schemas(RawTables(spark, data_dir).input_files)


INFER_CSV_SCHEMAS_SQL = rf"""
SELECT path, position, column_name,
    CASE WHEN count(value) = 0 THEN 'string'
        WHEN bool_and(regexp_full_match(value, '[+-]?\d{{1,18}}')) THEN 'bigint'
        WHEN bool_and(regexp_full_match(value, '[+-]?\d+(\.\d+)?([eE][+-]?\d+)?')) THEN 'double'
        WHEN bool_and(lower(value) IN ('true', 'false')) THEN 'boolean'
        WHEN count({sql.CREATED_AT}) = count(value) THEN 'timestamp'
        ELSE 'string'
    END AS inferred_type,
    count(value) AS filled
FROM (SELECT *, value AS created_at FROM ({_CSV_CELLS}))
GROUP BY path, position, column_name"""


def unreadable_csv_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unparseable CSV amounts, timestamps and booleans that would silently load as null."""
    return profiling.unreadable_csv_values(RawTables(spark, data_dir).input_files)


UNREADABLE_CSV_VALUES_SQL = f"""
SELECT path, column_name, value, count(*) AS records
FROM (SELECT *, value AS is_active, value AS amount, value AS created_at FROM ({_CSV_CELLS}))
WHERE value IS NOT NULL AND CASE column_name
    WHEN 'is_active' THEN {_IS_ACTIVE} IS NULL
    WHEN 'amount' THEN {_AMOUNT} IS NULL
    WHEN 'created_at' THEN {sql.CREATED_AT} IS NULL
END
GROUP BY ALL"""


def infer_order_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fields and JSON types observed in the order files."""
    return profiling.infer_order_schema(RawTables(spark, data_dir).input_files)


INFER_ORDER_SCHEMA_SQL = f"""
WITH docs AS ({_JSON_DOCUMENTS}),
objects AS (
    SELECT path, 'order' AS level, doc AS object FROM docs
    UNION ALL SELECT path, 'item', unnest(elements) FROM docs
)
SELECT level, field,
    CASE WHEN kind = 'VARCHAR' THEN 'string'
        WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(kind)
    END AS json_type,
    count(*) AS occurrences, count(DISTINCT path) AS files,
    if(
        level = 'item',
        field IN ('sku', 'qty', 'unit_price'),
        field IN ('order_id', 'customer_id', 'channel', 'created_at', 'payment_status', 'items')
    ) AS declared
FROM (
    SELECT *, json_type(object, '/' || field) AS kind
    FROM (SELECT *, unnest(json_keys(object)) AS field FROM objects)
)
GROUP BY ALL"""


def audit_input_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each input folder is complete and its order files are readable."""
    return profiling.audit_input_folders(RawTables(spark, data_dir).input_files)


AUDIT_INPUT_FOLDERS_SQL = f"""
WITH files AS (
    SELECT f.*, readable, coalesce(n, 0) AS n
    FROM ({_FILES}) AS f
    LEFT JOIN ({ORDER_FILES}) USING (path)
    LEFT JOIN (SELECT path, count(*) AS n FROM ({_JSON_DOCUMENTS}) GROUP BY path) USING (path)
)
SELECT folder, bool_or(file_name = 'customers.csv') AS has_customers,
    bool_or(file_name = 'refunds.csv') AS has_refunds,
    count(*) FILTER (holds_orders) AS order_files,
    count(*) FILTER (NOT holds_orders AND file_name NOT IN ('customers.csv', 'refunds.csv'))
        AS other_files,
    count(*) FILTER (NOT readable) AS unreadable_files,
    count(*) FILTER (readable AND n = 0) AS empty_files,
    {sql.integer_total("sum(n)")} AS documents,
    (SELECT count(DISTINCT file_name) FROM files WHERE holds_orders) - order_files
        AS missing_order_files,
    has_customers AND has_refunds AND unreadable_files = 0 AND documents > 0 AS ready
FROM files
GROUP BY folder"""
