"""Business rules for a single order record and its array of items."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.schemas import COUNT, EXACT_MONEY

PAID = "paid"

# Fixed message template for the reject log, and its placeholder for null values.
REJECT_MESSAGE = "Article rejeté (prix <= 0): Commande %s, SKU %s, Prix %s"
MISSING_VALUE = "None"


def is_paid() -> Column:
    """Return whether ``payment_status`` is exactly 'paid'. Never null."""
    return F.col("payment_status").eqNullSafe(PAID)


def is_valid_price(unit_price: Column) -> Column:
    """Return whether a price is non-null and positive. Never null."""
    return unit_price.isNotNull() & (unit_price > 0)


def has_valid_item() -> Column:
    """Return whether ``items`` contains an item with a valid price. Never null."""
    return F.coalesce(F.array_max("items.unit_price") > 0, F.lit(False))


def is_valid_order() -> Column:
    """Return whether an order record is paid and has an item with a valid price. Never null."""
    return is_paid() & has_valid_item()


def valid_items() -> Column:
    """Filter ``items`` to the elements with a valid price."""
    return F.filter("items", lambda item: item.unit_price > 0)


def item_count() -> Column:
    """Return the size of ``items``, or 0 if the array is null."""
    return F.coalesce(F.array_size("items.unit_price"), F.lit(0))


def rejected_item_count() -> Column:
    """Count the elements of ``items`` whose price is zero, negative or null."""
    invalid_prices = F.filter("items.unit_price", lambda price: ~is_valid_price(price))
    return F.coalesce(F.array_size(invalid_prices), F.lit(0))


def basket_units(items: Column | str) -> Column:
    """Sum the quantities in an array of items."""
    return F.aggregate(
        items, F.lit(0).cast(COUNT), lambda acc, item: F.coalesce(acc + item.qty, acc)
    )


def basket_amount(items: Column | str) -> Column:
    """Return the exact sum of quantity times price over an array of items, skipping nulls."""
    # A maximum-precision decimal accumulator keeps its type on addition, avoiding a cast per item.
    return F.aggregate(
        items,
        F.lit(0).cast("decimal(38,4)"),
        lambda acc, item: F.coalesce(acc + item.qty * item.unit_price, acc),
    ).cast(EXACT_MONEY)


def basket_digest(items: Column | str) -> Column:
    """Hash an array of items with SHA-256 to avoid shuffling the full array."""
    return F.unhex(F.sha2(F.coalesce(F.to_json(items), F.lit("null")), 256))


def reject_message(order_id: Column, sku: Column, unit_price: Column) -> Column:
    """Format a rejected item's log line. Prices have at least one decimal: 0.0, -3.0, -2.45."""
    formatted_price = F.regexp_replace(unit_price.cast("string"), r"(\.\d+?)0*$", "$1")
    format_args = [
        F.coalesce(value, F.lit(MISSING_VALUE))
        for value in (order_id, sku, formatted_price)
    ]
    return F.format_string(REJECT_MESSAGE, *format_args)
