"""Common DataFrame transformations shared across jobs."""

import datetime as dt
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.functions.times import wall_clock
from tillbook.schemas import TEXT

# Calendar dates, where None represents rows with a null date.
Days = Collection[dt.date | None]


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select, order and cast columns to match ``schema``."""
    return rows.select(*(F.col(field.name).cast(field.dataType) for field in schema))


def parse_created_at(rows: DataFrame) -> DataFrame:
    """Parse ``created_at`` as a wall-clock timestamp if it is still a string."""
    if rows.schema["created_at"].dataType != TEXT:
        return rows
    return rows.withColumn("created_at", wall_clock("created_at"))


def with_date(rows: DataFrame) -> DataFrame:
    """Derive ``date`` from ``created_at`` (null if unparseable), unless the column exists."""
    if "date" in rows.columns:
        return rows
    if rows.schema["created_at"].dataType == TEXT:
        # The explode blocks predicate pushdown, which would re-parse the string per date filter.
        rows = rows.withColumn(
            "created_at", F.explode(F.array(wall_clock("created_at")))
        )
    return rows.withColumn("date", F.to_date("created_at"))


def filter_valid_dates(rows: DataFrame) -> DataFrame:
    """Return the rows with a parseable ``created_at``, adding ``date``."""
    return with_date(rows).filter(F.col("date").isNotNull())


def on_days(rows: DataFrame, days: Days | None) -> DataFrame:
    """Return the rows whose ``date`` is in ``days``, or all rows if ``days`` is None."""
    if days is None:
        return rows
    date_literals = ", ".join(f"DATE '{day.isoformat()}'" for day in days if day)
    date_filter = f"date IN ({date_literals})" if date_literals else "false"
    return rows.filter(
        f"{date_filter} OR date IS NULL" if None in days else date_filter
    )


def melt(metrics: DataFrame, name_col: str, value_col: str) -> DataFrame:
    """Unpivot a row of metrics into one (``name_col``, ``value_col``) row per column."""
    return metrics.unpivot([], metrics.columns, name_col, value_col)
