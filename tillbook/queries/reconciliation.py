"""Queries that reconcile the archived exports of the legacy and migrated systems."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import reconcile
from tillbook.plans import acceptance
from tillbook.queries import sql_parts as sql
from tillbook.schemas import MEASURES, MONEY_MEASURES
from tillbook.sources.tables import RawTables

_SUMS = ", ".join(f"CAST(sum({name}) AS DECIMAL(28, 4)) AS {name}" for name in MEASURES)
_SIDES = f"""
a AS (SELECT date, city, channel, count(*) AS n, {_SUMS} FROM legacy_export GROUP BY ALL),
b AS (SELECT date, city, channel, count(*) AS n, {_SUMS} FROM migrated_export GROUP BY ALL)"""


def reconcile_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the grand totals of gross revenue, refunds and net revenue between the exports."""
    return reconcile.reconcile_totals(*RawTables(spark, data_dir).exports)


RECONCILE_TOTALS_SQL = " UNION ALL ".join(f"""
SELECT *, {sql.exact_amount("migrated_total - legacy_total")} AS difference
FROM (
    SELECT '{name}' AS measure,
        (SELECT {sql.exact_amount(f"sum({name})")} FROM legacy_export) AS legacy_total,
        (SELECT {sql.exact_amount(f"sum({name})")} FROM migrated_export) AS migrated_total
)""" for name in MONEY_MEASURES)


def reconcile_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows where the exports differ beyond a relative tolerance, before or after rounding."""
    return acceptance.check_rows_match(*RawTables(spark, data_dir).exports).details


def _mismatch_count_sql(decimals: int) -> str:
    return " + ".join(f"""if(
            100000000 * abs(round(b.{name}, {decimals}) - round(a.{name}, {decimals}))
                <= 1 + 1000 * abs(round(a.{name}, {decimals})),
            0, 1
        )""" for name in MEASURES)


RECONCILE_ROWS_SQL = f"""
WITH {_SIDES}
SELECT a.date, a.city, a.channel, {_mismatch_count_sql(4)} AS differing,
    {_mismatch_count_sql(2)} AS differing_rounded,
    a.net_revenue_eur AS legacy_net, b.net_revenue_eur AS migrated_net
FROM a JOIN b ON {sql.null_safe_join_condition("a", "b")}
WHERE differing + differing_rounded > 0"""


def reconcile_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the individual measure values that differ between the exports after rounding."""
    return reconcile.reconcile_cells(*RawTables(spark, data_dir).exports)


_CELLS = " UNION ALL ".join(f"""
    SELECT a.date, a.city, a.channel, '{name}' AS measure,
        CAST(round(a.{name}, 2) AS DECIMAL(28, 2)) AS legacy_value,
        CAST(round(b.{name}, 2) AS DECIMAL(28, 2)) AS migrated_value
    FROM a JOIN b ON {sql.null_safe_join_condition("a", "b")}""" for name in MEASURES)
RECONCILE_CELLS_SQL = f"""
WITH {_SIDES}
SELECT *, CAST(migrated_value - legacy_value AS DECIMAL(28, 2)) AS difference
FROM ({_CELLS})
WHERE legacy_value IS DISTINCT FROM migrated_value"""


def reconcile_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find summary keys that appear in only one of the two exports."""
    return reconcile.reconcile_keys(*RawTables(spark, data_dir).exports)


RECONCILE_KEYS_SQL = f"""
WITH {_SIDES}
SELECT date, city, channel, 'left_only' AS presence, n AS row_count, net_revenue_eur
FROM b ANTI JOIN a ON {sql.null_safe_join_condition("a", "b")}
UNION ALL
SELECT date, city, channel, 'right_only', n, net_revenue_eur
FROM a ANTI JOIN b ON {sql.null_safe_join_condition("a", "b")}"""


def reconcile_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the two exports and return a reconciliation status for each day."""
    return acceptance.check_exports_match(*RawTables(spark, data_dir).exports).details


_FILE_DAY = (
    r"nullif(regexp_extract(split_part(path, 'daily_summary_', 2), '^\d{8}'), '')"
)
_BY_FILE_DAY = (
    f"{_FILE_DAY} AS day, date, city, channel, count(*) AS n, list(path) AS paths"
)
_A_VALUE_DIFFERS = " OR ".join(
    f"abs(a.{name} - b.{name}) > 0.01 OR (a.{name} IS NULL) <> (b.{name} IS NULL)"
    for name in MEASURES
)
RECONCILE_EXPORTS_SQL = f"""
SELECT coalesce(a.day, b.day) AS file_day,
    len(list_distinct(flatten(list(a.paths)))) AS legacy_files,
    len(list_distinct(flatten(list(b.paths)))) AS migrated_files,
    count(*) - count(*) FILTER (a.n = 1 AND b.n = 1) AS unpaired_keys,
    count(*) FILTER (a.n = 1 AND b.n = 1 AND ({_A_VALUE_DIFFERS})) AS differing_keys,
    CASE WHEN legacy_files = 0 THEN 'missing_legacy'
        WHEN migrated_files = 0 THEN 'missing_migrated'
        WHEN legacy_files > 1 OR migrated_files > 1 THEN 'several_files'
        WHEN unpaired_keys > 0 THEN 'keys_differ'
        WHEN differing_keys > 0 THEN 'values_differ'
        ELSE 'match'
    END AS status
FROM (SELECT {_BY_FILE_DAY}, {_SUMS} FROM legacy_export GROUP BY ALL) AS a
FULL JOIN (SELECT {_BY_FILE_DAY}, {_SUMS} FROM migrated_export GROUP BY ALL) AS b
    ON {sql.null_safe_join_condition("a", "b", "day", "date", "city", "channel")}
GROUP BY 1"""
