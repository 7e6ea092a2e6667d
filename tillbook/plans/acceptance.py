"""Acceptance checks for a migration. Each returns a pass/fail result with supporting details."""

import logging
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import round_money
from tillbook.operators import reconcile
from tillbook.plans.consolidation import consolidate
from tillbook.plans.publishing import Publisher
from tillbook.plans.variants import run_direct
from tillbook.sinks.daily_csv import NAMED_FILES
from tillbook.sinks.warehouse import Warehouse
from tillbook.sources.deliveries import Delivery
from tillbook.sources.exports import read_export
from tillbook.storage.scratch import stage

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Verdict:
    """The result of a check: its detail rows, the ``failing`` subset and the failure count."""

    details: DataFrame
    failing: DataFrame
    failures: int

    @property
    def passed(self) -> bool:
        """Whether no rows failed the check."""
        return self.failures == 0


def evaluate_check(unit: str, details: DataFrame, failure_condition: Column) -> Verdict:
    """Materialize ``details``, count failing rows and log the result in ``unit``, e.g. days."""
    details = stage(details)
    failing = details.filter(failure_condition)
    result = Verdict(details, failing, failing.count())
    if result.passed:
        log.info("All %s passed the check", unit)
    else:
        log.warning("%d %s failed the check", result.failures, unit)
    return result


def check_rows_match(legacy: DataFrame, migrated: DataFrame) -> Verdict:
    """Check that rows present in both summaries match within the relative tolerance."""
    return evaluate_check(
        "rows", reconcile.reconcile_rows(legacy, migrated), F.lit(True)
    )


def check_exports_match(legacy: DataFrame, migrated: DataFrame) -> Verdict:
    """Check that two exports have the same days (one file each), keys and values to a cent."""
    daily_comparison = reconcile.compare_exports(legacy, migrated).select(
        "file_day",
        "legacy_files",
        "migrated_files",
        "unpaired_keys",
        "differing_keys",
        "status",
    )
    return evaluate_check("days", daily_comparison, F.col("status") != "match")


def check_migration(delivery: Delivery, work_dir: str) -> Verdict:
    """Run the standard and direct jobs on ``delivery`` and compare their output files.

    The jobs handle duplicate orders differently, so dates with duplicates can fail.
    """
    spark = delivery.files.sparkSession
    original_dir = f"{work_dir}/original"
    migrated_dir = f"{work_dir}/migrated"
    # Null and empty channels are different keys, so the files must distinguish them.
    layout = replace(NAMED_FILES, quote_empty_text=True)
    consolidate(
        delivery,
        Publisher(Warehouse(spark, f"{work_dir}/warehouse"), original_dir, layout),
    )
    run_direct(delivery, migrated_dir)

    daily_comparison = reconcile.compare_exports(
        read_export(spark, original_dir), read_export(spark, migrated_dir)
    )
    report = daily_comparison.select(
        F.to_date("file_day", "yyyyMMdd").alias("date"),
        F.col("legacy_rows").alias("original_rows"),
        "migrated_rows",
        F.col("unpaired_keys").alias("unmatched_keys"),
        "differing_keys",
        round_money("net_difference_eur").alias("net_difference_eur"),
        (F.col("status") == "match").alias("passed"),
    )
    return evaluate_check("days", report, ~F.col("passed"))
