"""Reconcile summaries between a legacy and a migrated system.

Rows are matched by key, never by position. Key comparison is exact and null-safe, and rows with
duplicate keys on one side are summed first.
"""

import operator
from collections.abc import Callable, Sequence
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.errors import SchemaMismatchError
from tillbook.functions.money import exact_sum
from tillbook.operators.joins import skew_aware_join
from tillbook.schemas import (
    EXACT_MONEY,
    EXPORT_PREFIX,
    MEASURES,
    MONEY_MEASURES,
    SUMMARY_KEY,
)

SIDES = ("legacy", "migrated")

# Tolerances: relative and absolute for single rows, and absolute for whole exports.
RELATIVE_TOLERANCE = Decimal("0.00001")
ABSOLUTE_TOLERANCE = Decimal("0.00000001")
EXPORT_TOLERANCE = Decimal("0.01")

_ROUNDED_DECIMAL_TYPE = "decimal(28,2)"


def require_same_schema(legacy: DataFrame, migrated: DataFrame) -> None:
    """Raise unless both sides have the same columns with the same types, in any order."""
    if differences := sorted(set(legacy.dtypes) ^ set(migrated.dtypes)):
        raise SchemaMismatchError(
            f"The two sides disagree in these columns: {differences}"
        )


def aggregate_sides_by_key(
    legacy: DataFrame,
    migrated: DataFrame,
    keys: Sequence[str] = SUMMARY_KEY,
    measures: Sequence[str] = MEASURES,
) -> DataFrame:
    """Aggregate by key into ``legacy`` and ``migrated`` structs of ``rows`` and summed measures.

    Both sides share a single aggregation. Unlike a join, it cannot fan out on duplicate keys,
    and it partially aggregates them before the shuffle.
    """

    def aggregate_side(side: str) -> Column:
        is_side = F.col("side") == side
        sums = (
            F.sum(F.when(is_side, F.col(name))).cast(EXACT_MONEY).alias(name)
            for name in measures
        )
        return F.struct(F.count_if(is_side).alias("rows"), *sums).alias(side)

    return union_sides(legacy, migrated).groupBy(*keys).agg(*map(aggregate_side, SIDES))


def union_sides(legacy: DataFrame, migrated: DataFrame) -> DataFrame:
    """Union both inputs, tagging each row with its source in ``side``."""
    return legacy.withColumn("side", F.lit("legacy")).unionByName(
        migrated.withColumn("side", F.lit("migrated"))
    )


def reconcile_totals(
    legacy: DataFrame, migrated: DataFrame, measures: Sequence[str] = MONEY_MEASURES
) -> DataFrame:
    """Return each measure's grand total per side and the difference (migrated minus legacy)."""
    totals = _unpivot_measures(
        aggregate_sides_by_key(legacy, migrated, [], measures), [], measures
    )
    old, new = (F.coalesce(side, F.lit(0)).cast(EXACT_MONEY) for side in SIDES)
    return totals.select(
        "measure",
        old.alias("legacy_total"),
        new.alias("migrated_total"),
        (new - old).cast(EXACT_MONEY).alias("difference"),
    )


def reconcile_rows(
    legacy: DataFrame,
    migrated: DataFrame,
    relative: Decimal = RELATIVE_TOLERANCE,
    absolute: Decimal = ABSOLUTE_TOLERANCE,
) -> DataFrame:
    """Return the matched keys that have a null or out-of-tolerance measure.

    ``differing`` counts these measures before rounding and ``differing_rounded`` after rounding
    to cents, which distinguishes real mismatches from precision differences.
    """
    differing, differing_rounded = _count_out_of_tolerance(relative, absolute)
    return (
        _filter_matched_keys(aggregate_sides_by_key(legacy, migrated))
        .select(
            *SUMMARY_KEY,
            differing.alias("differing"),
            differing_rounded.alias("differing_rounded"),
            *(F.col(f"{side}.net_revenue_eur").alias(f"{side}_net") for side in SIDES),
        )
        .filter("differing > 0 OR differing_rounded > 0")
    )


def reconcile_cells(
    legacy: DataFrame,
    migrated: DataFrame,
    keys: Sequence[str] = SUMMARY_KEY,
    measures: Sequence[str] = MEASURES,
) -> DataFrame:
    """Return both values for each matched key and measure that differs at two decimal places."""
    cells = _unpivot_measures(
        _filter_matched_keys(aggregate_sides_by_key(legacy, migrated, keys, measures)),
        keys,
        measures,
    )
    old, new = (F.round(side, 2).cast(_ROUNDED_DECIMAL_TYPE) for side in SIDES)
    return cells.filter(~old.eqNullSafe(new)).select(
        *keys,
        "measure",
        old.alias("legacy_value"),
        new.alias("migrated_value"),
        (new - old).cast(_ROUNDED_DECIMAL_TYPE).alias("difference"),
    )


def reconcile_keys(legacy: DataFrame, migrated: DataFrame) -> DataFrame:
    """Return the keys found only in migrated ('left_only') or only in legacy ('right_only')."""
    only_migrated, only_legacy = (
        F.col(f"{missing_side}.rows") == 0 for missing_side in SIDES
    )
    present_side = F.when(only_migrated, F.col("migrated")).otherwise(F.col("legacy"))
    return (
        aggregate_sides_by_key(legacy, migrated, measures=["net_revenue_eur"])
        .filter(only_migrated | only_legacy)
        .select(
            *SUMMARY_KEY,
            F.when(only_migrated, "left_only")
            .otherwise("right_only")
            .alias("presence"),
            present_side["rows"].alias("row_count"),
            present_side["net_revenue_eur"].alias("net_revenue_eur"),
        )
    )


def compare_exports(
    legacy: DataFrame, migrated: DataFrame, tolerance: Decimal = EXPORT_TOLERANCE
) -> DataFrame:
    """Compare two exports by ``file_day``, the date extracted from each row's ``path``.

    Return file and row counts per side, counts of keys that do not match one-to-one and of other
    keys that differ beyond ``tolerance``, the net revenue difference, and a ``status``.
    """
    require_same_schema(legacy, migrated)
    file_day = F.regexp_extract("path", rf"(?s)^(?>.*?{EXPORT_PREFIX})(\d{{8}})", 1)
    legacy, migrated = (
        df.withColumn("file_day", F.nullif(file_day, F.lit("")))
        for df in (legacy, migrated)
    )

    def is_mismatch(old: Column, new: Column) -> Column:
        return F.coalesce(F.abs(new - old) > tolerance, old.isNull() != new.isNull())

    is_one_to_one = (F.col("legacy.rows") == 1) & (F.col("migrated.rows") == 1)
    old_net, new_net = (exact_sum(f"{side}.net_revenue_eur") for side in SIDES)
    daily_metrics = (
        aggregate_sides_by_key(legacy, migrated, ["file_day", *SUMMARY_KEY])
        .groupBy("file_day")
        .agg(
            *(F.sum(f"{side}.rows").alias(f"{side}_rows") for side in SIDES),
            F.count_if(~is_one_to_one).alias("unpaired_keys"),
            F.count_if(is_one_to_one & (count_measures_where(is_mismatch) > 0)).alias(
                "differing_keys"
            ),
            (new_net - old_net).alias("net_difference_eur"),
        )
    )
    file_counts = (
        union_sides(legacy, migrated)
        .select("file_day", "side", "path")
        .distinct()
        .groupBy("file_day")
        .agg(
            *(
                F.count_if(F.col("side") == side).alias(f"{side}_files")
                for side in SIDES
            )
        )
    )
    status = (
        F.when(F.col("legacy_files") == 0, "missing_legacy")
        .when(F.col("migrated_files") == 0, "missing_migrated")
        .when(F.greatest("legacy_files", "migrated_files") > 1, "several_files")
        .when(F.col("unpaired_keys") > 0, "keys_differ")
        .when(F.col("differing_keys") > 0, "values_differ")
        .otherwise("match")
    )
    daily_summary = skew_aware_join(
        file_counts, daily_metrics, ["file_day"], nulls_match=True
    )
    return daily_summary.withColumn("status", status)


def reconcile_net_revenue_by_date(legacy: DataFrame, migrated: DataFrame) -> DataFrame:
    """Return mismatch counts by type and a breakdown of the net revenue difference per date.

    Migrated net revenue equals legacy net revenue, minus that of legacy-only keys, plus that of
    migrated-only keys, plus the change on matched keys.
    """
    only_in = {
        side: F.col(f"{other}.rows") == 0 for side, other in zip(SIDES, reversed(SIDES))
    }
    is_matched = ~only_in["legacy"] & ~only_in["migrated"]
    row_differs = (
        sum(_count_out_of_tolerance(RELATIVE_TOLERANCE, ABSOLUTE_TOLERANCE)) > 0
    )
    differing_cells = count_measures_where(
        lambda old, new: ~F.round(old, 2).eqNullSafe(F.round(new, 2))
    )

    def sum_net_revenue(side: str, condition: Column) -> Column:
        return exact_sum(F.when(condition, F.col(f"{side}.net_revenue_eur")))

    net_change = (
        sum_net_revenue("migrated", is_matched) - sum_net_revenue("legacy", is_matched)
    ).cast(EXACT_MONEY)
    return (
        aggregate_sides_by_key(legacy, migrated)
        .groupBy("date")
        .agg(
            *(F.count_if(only_in[side]).alias(f"{side}_only_keys") for side in SIDES),
            F.count_if(is_matched & row_differs).alias("differing_rows"),
            F.sum(F.when(is_matched, differing_cells).otherwise(0)).alias(
                "differing_cells"
            ),
            sum_net_revenue("legacy", F.lit(True)).alias("legacy_net"),
            *(
                sum_net_revenue(side, only_in[side]).alias(f"{side}_only_net")
                for side in SIDES
            ),
            net_change.alias("paired_net_change"),
            sum_net_revenue("migrated", F.lit(True)).alias("migrated_net"),
        )
    )


def count_measures_where(predicate: Callable[[Column, Column], Column]) -> Column:
    """Count the measures in a row for which ``predicate(legacy, migrated)`` is true."""
    flags = (
        predicate(F.col(f"legacy.{name}"), F.col(f"migrated.{name}"))
        for name in MEASURES
    )
    return reduce(operator.add, (flag.cast("int") for flag in flags))


def _count_out_of_tolerance(
    relative: Decimal, absolute: Decimal
) -> tuple[Column, Column]:
    """Count null or out-of-tolerance measures, before and after rounding to cents."""

    def is_mismatch(old: Column, new: Column) -> Column:
        return F.coalesce(
            F.abs(new - old) > F.abs(old) * relative + absolute, F.lit(True)
        )

    def is_rounded_mismatch(old: Column, new: Column) -> Column:
        return is_mismatch(F.round(old, 2), F.round(new, 2))

    return count_measures_where(is_mismatch), count_measures_where(is_rounded_mismatch)


def _filter_matched_keys(aggregated: DataFrame) -> DataFrame:
    return aggregated.filter((F.col("legacy.rows") > 0) & (F.col("migrated.rows") > 0))


def _unpivot_measures(
    aggregated: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    def build_measure_struct(name: str) -> Column:
        values = (F.col(f"{side}.{name}").alias(side) for side in SIDES)
        return F.struct(F.lit(name).alias("measure"), *values)

    return aggregated.select(
        *keys, F.inline(F.array(*map(build_measure_struct, measures)))
    )
