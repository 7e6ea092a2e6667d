"""Local timestamp and date functions, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.schemas import COUNT, DATE, TIMESTAMP_NTZ

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIMESTAMP_PATTERN = (
    rf"^({_DATE_PATTERN}(?:\z|[ T]\d\d:\d\d:\d\d(?:\.\d+)?))(?:Z|[+-]\d\d:\d\d)?\z"
)


def wall_clock(text: Column | str) -> Column:
    """Parse ``yyyy-MM-dd`` with optional time, fractional seconds and offset; null if invalid.

    The UTC offset is ignored because sales are dated by the store's local time.
    """
    return _extract_or_null(text, _TIMESTAMP_PATTERN).try_cast(TIMESTAMP_NTZ)


def delivery_date(src_file: Column | str) -> Column:
    """Extract the date from a file name prefix like ``orders_2025-03-01``; null if invalid."""
    return _extract_or_null(src_file, f"^orders_({_DATE_PATTERN})").try_cast(DATE)


def date_label(date: Column | str) -> Column:
    """Format a date as ``yyyyMMdd`` for export file names."""
    return F.translate(F.to_date(date).cast("string"), "-", "")


def week_start(date: Column | str) -> Column:
    """Truncate a date or timestamp to the Monday of its week."""
    return F.trunc(F.to_date(date), "week")


def month_start(date: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(F.to_date(date), "month")


def hour_start(time: Column | str) -> Column:
    """Truncate a local timestamp to the hour, even within a daylight-saving gap."""
    return F.to_date(time).cast(TIMESTAMP_NTZ) + F.make_dt_interval(hours=F.hour(time))


def interval_to_seconds(interval: Column) -> Column:
    """Convert the interval between two local timestamps to seconds, truncating any fraction."""
    return interval.cast("interval second").cast(COUNT)


def _extract_or_null(text: Column | str, pattern: str) -> Column:
    # Return null instead of an empty string on no match: a failed cast is far slower than a null one.
    return F.nullif(F.regexp_extract(text, pattern, 1), F.lit(""))
