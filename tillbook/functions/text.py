"""Parse string columns into typed values. Malformed input returns null instead of raising."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    IntegralType,
    TimestampNTZType,
)

from tillbook.functions.times import wall_clock

_DECIMAL_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)"
_TRUE_VALUES = ("true", "t", "yes", "y", "1")
_FALSE_VALUES = ("false", "f", "no", "n", "0")


def trim_and_lower_ascii(text: Column | str) -> Column:
    """Trim surrounding spaces and lowercase ASCII letters only."""
    return F.translate(F.trim(text), string.ascii_uppercase, string.ascii_lowercase)


def parse_flag(text: Column) -> Column:
    """Parse true/false, t/f, yes/no, y/n or 1/0 as a boolean, ignoring case."""
    normalized = trim_and_lower_ascii(text)
    return F.when(normalized.isin(*_TRUE_VALUES), True).when(
        normalized.isin(*_FALSE_VALUES), False
    )


def parse_decimal(
    text: Column, data_type: DecimalType, *, exponent: bool = False
) -> Column:
    """Parse a number with '.' as the decimal separator, using HALF_UP rounding."""
    exponent_pattern = r"(?:[eE][+-]?\d{1,3})?" if exponent else ""
    return F.when(
        text.rlike(rf"^ *{_DECIMAL_PATTERN}{exponent_pattern} *\z"),
        text.try_cast(data_type),
    )


def parse_integer(text: Column, data_type: IntegralType) -> Column:
    """Parse an integer, also accepting forms such as ``2.0`` or ``1e7``."""
    decimal_value = parse_decimal(text, DecimalType(38, 18), exponent=True)
    # Skip the decimal arithmetic for plain digits, the common case.
    fast_path = F.when(text.rlike(r"^[+-]?\d++\z"), text.try_cast(data_type))
    return fast_path.when(decimal_value % 1 == 0, decimal_value.try_cast(data_type))


def narrowest_type(text: Column) -> Column:
    """Return an aggregate expression that infers the type of a string column.

    The result is the first of bigint, double, boolean, timestamp and string to match all values.
    """
    type_checks = {
        "bigint": text.rlike(r"^[+-]?\d{1,18}\z"),
        "double": text.rlike(r"^[+-]?\d++(?:\.\d++)?(?:[eE][+-]?\d++)?\z"),
        "boolean": text.rlike(r"(?i)^(?:true|false)\z"),
        "timestamp": F.when(text.isNotNull(), wall_clock(text).isNotNull()),
    }
    candidate_types = [
        F.when(F.bool_and(condition), type_name)
        for type_name, condition in type_checks.items()
    ]
    return F.coalesce(*candidate_types, F.lit("string"))


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse a CSV field as the data type declared in its schema."""
    match data_type:
        case BooleanType():
            return parse_flag(text)
        case DecimalType():
            return parse_decimal(text, data_type)
        case IntegralType():
            return parse_integer(text, data_type)
        case TimestampNTZType():
            return wall_clock(text)
        case _:
            return text.try_cast(data_type)
