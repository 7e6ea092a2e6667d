"""Explicit schemas for all datasets the library reads and writes.

Monetary values are always decimals: floating-point sums depend on how rows are partitioned, and
results must be deterministic to the cent.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
COUNT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()

PRICE = DecimalType(18, 4)
REFUND_AMOUNT = DecimalType(12, 2)
EXACT_MONEY = DecimalType(28, 4)
ROUNDED_MONEY = DecimalType(18, 2)

ARRIVAL_ORDER = ("src_file", "src_pos")
SUMMARY_KEY = ("date", "city", "channel")
COUNT_MEASURES = ("orders_count", "unique_customers", "items_sold")
MONEY_MEASURES = ("gross_revenue_eur", "refunds_eur", "net_revenue_eur")
MEASURES = COUNT_MEASURES + MONEY_MEASURES

# File name prefix and field delimiter for daily report exports.
EXPORT_PREFIX = "daily_summary_"
EXPORT_SEPARATOR = ";"


def struct(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``bases`` followed by ``columns``."""
    base_fields = [field for base in bases for field in base.fields]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


ITEM = struct(sku=TEXT, qty=INT, unit_price=PRICE)
ORDER_HEADER = struct(
    order_id=TEXT, customer_id=TEXT, channel=TEXT, created_at=TEXT, payment_status=TEXT
)
RAW_ORDERS = struct(ORDER_HEADER, items=ArrayType(ITEM), src_file=TEXT, src_pos=COUNT)
RAW_CUSTOMERS = struct(
    customer_id=TEXT,
    first_name=TEXT,
    last_name=TEXT,
    email=TEXT,
    city=TEXT,
    is_active=BOOLEAN,
)
RAW_REFUNDS = struct(
    refund_id=TEXT, order_id=TEXT, amount=REFUND_AMOUNT, reason=TEXT, created_at=TEXT
)
REFUND_DELIVERIES = struct(RAW_REFUNDS, delivery=INT, src_file=TEXT, src_pos=COUNT)
INPUT_FILES = struct(path=TEXT, content=TEXT)

# A customer file has either `name` or both `first_name` and `last_name`.
CUSTOMER_FILE = struct(
    customer_id=TEXT,
    first_name=TEXT,
    last_name=TEXT,
    name=TEXT,
    email=TEXT,
    city=TEXT,
    is_active=BOOLEAN,
)
REFUND_FILE = struct(
    refund_id=TEXT,
    order_id=TEXT,
    amount=REFUND_AMOUNT,
    reason=TEXT,
    created_at=TIMESTAMP_NTZ,
)
CSV_COLUMNS = struct(CUSTOMER_FILE, REFUND_FILE)

REFUNDS = struct(struct(src_file=TEXT), REFUND_FILE)
CUSTOMER_LOOKUP = struct(customer_id=TEXT, city=TEXT)
ORDERS_CLEAN = struct(
    order_id=TEXT,
    customer_id=TEXT,
    city=TEXT,
    channel=TEXT,
    items_sold=COUNT,
    created_at=TIMESTAMP_NTZ,
    payment_status=TEXT,
    total_amount=EXACT_MONEY,
)
REJECTED_ITEMS = struct(
    src_file=TEXT,
    src_pos=COUNT,
    item_pos=INT,
    order_id=TEXT,
    sku=TEXT,
    unit_price=PRICE,
    message=TEXT,
)

_SUMMARY_COUNTS = struct(
    date=DATE, city=TEXT, channel=TEXT, **dict.fromkeys(COUNT_MEASURES, COUNT)
)
SUMMARY = struct(_SUMMARY_COUNTS, **dict.fromkeys(MONEY_MEASURES, ROUNDED_MONEY))

# Read exports from other systems with four decimal places to expose unrounded amounts.
EXPORTED_SUMMARY = struct(_SUMMARY_COUNTS, **dict.fromkeys(MONEY_MEASURES, EXACT_MONEY))
EXPORT = struct(
    struct(path=TEXT), _SUMMARY_COUNTS, **dict.fromkeys(MONEY_MEASURES, PRICE)
)
