"""Reconcile export folders and report which values differ."""

import datetime as dt
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.errors import MissingInputError
from tillbook.operators import reconcile
from tillbook.operators.shaping import conform_to_schema, on_days
from tillbook.plans.acceptance import Verdict, evaluate_check
from tillbook.plans.variants import summarize_one_delivery
from tillbook.schemas import COUNT, EXPORTED_SUMMARY, ROUNDED_MONEY
from tillbook.session import run_concurrently
from tillbook.sinks.daily_csv import NAMED_FILES
from tillbook.sinks.warehouse import TableSpec, Warehouse
from tillbook.sources.deliveries import Delivery
from tillbook.sources.exports import read_export
from tillbook.storage.scratch import stage

_CITY_CHANNEL_KEY = ["city", "channel"]


def compare_export_folders(
    spark: SparkSession, legacy_dir: str, migrated_dir: str, warehouse: Warehouse
) -> Verdict:
    """Compare two folders of daily files, in either layout, and break down differences by date.

    Overwrites the ``totals``, ``differing_rows``, ``differing_cells``, ``one_sided_keys`` and
    ``days`` tables in ``warehouse``. The check passes if no date has a mismatch.
    """
    sides = [
        _empty_strings_to_null(read_export(spark, folder))
        for folder in (legacy_dir, migrated_dir)
    ]
    if all(side.isEmpty() for side in sides):
        raise MissingInputError(
            "Neither folder holds a daily file, so there is nothing to compare"
        )
    reports = {
        "totals": reconcile.reconcile_totals(*sides),
        "differing_rows": reconcile.reconcile_rows(*sides),
        "differing_cells": reconcile.reconcile_cells(*sides),
        "one_sided_keys": reconcile.reconcile_keys(*sides),
        "days": reconcile.reconcile_net_revenue_by_date(*sides),
    }
    tables = {
        name: warehouse.table(TableSpec(name, df.schema))
        for name, df in reports.items()
    }
    writes = [partial(tables[name].replace, df) for name, df in reports.items()]
    with warehouse.loading():
        run_concurrently(spark, writes)
    has_mismatch = F.expr(
        "legacy_only_keys + migrated_only_keys + differing_rows + differing_cells > 0"
    )
    return evaluate_check("days", tables["days"].read(), has_mismatch)


@dataclass(frozen=True)
class SpotCheckResult:
    """The check result per city and channel, both sides' ``totals``, and mismatched ``cells``."""

    verdict: Verdict
    totals: DataFrame
    cells: DataFrame


def spot_check(delivery: Delivery, published_dir: str, day: dt.date) -> SpotCheckResult:
    """Recompute ``day`` from only that day's order files and compare it with the published file.

    Late-arriving or resent orders show up as differences. Published data is not modified.
    """
    spark = delivery.files.sparkSession
    path = NAMED_FILES.path(day)
    recomputed = stage(on_days(summarize_one_delivery(delivery, day), [day]))
    published = read_export(spark, published_dir, path).filter(F.col("path") == path)
    sides = [
        _empty_strings_to_null(conform_to_schema(df, EXPORTED_SUMMARY))
        for df in (recomputed, published)
    ]

    left, right = (F.col(side) for side in reconcile.SIDES)
    presence = F.when(right["rows"] == 0, "left_only").when(
        left["rows"] == 0, "right_only"
    )
    mismatch_count = reconcile.count_measures_where(lambda a, b: ~a.eqNullSafe(b))
    comparison = reconcile.aggregate_sides_by_key(*sides, _CITY_CHANNEL_KEY).select(
        *_CITY_CHANNEL_KEY,
        presence.otherwise("both").alias("presence"),
        left["orders_count"].cast(COUNT).alias("recomputed_orders"),
        right["orders_count"].cast(COUNT).alias("published_orders"),
        left["net_revenue_eur"].try_cast(ROUNDED_MONEY).alias("recomputed_net"),
        right["net_revenue_eur"].try_cast(ROUNDED_MONEY).alias("published_net"),
        F.when(presence.isNull(), mismatch_count).alias("differing"),
    )
    return SpotCheckResult(
        evaluate_check("rows", comparison, ~F.col("differing").eqNullSafe(0)),
        reconcile.reconcile_totals(*sides).toDF(
            "measure", "recomputed", "published", "difference"
        ),
        reconcile.reconcile_cells(*sides, _CITY_CHANNEL_KEY).withColumnsRenamed(
            {"legacy_value": "recomputed", "migrated_value": "published"}
        ),
    )


def _empty_strings_to_null(df: DataFrame) -> DataFrame:
    """Normalize empty cities and channels to null, since named daily files conflate the two."""
    return df.withColumns(
        {name: F.nullif(name, F.lit("")) for name in _CITY_CHANNEL_KEY}
    )
