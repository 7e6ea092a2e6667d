"""Full and incremental publishing of the daily report to its table and CSV files."""

import datetime as dt
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillbook.operators.changes import apply_changes, diff
from tillbook.operators.shaping import Days, on_days
from tillbook.operators.summary import collect_dates
from tillbook.schemas import SUMMARY_KEY
from tillbook.session import parallelism
from tillbook.sinks import daily_csv
from tillbook.sinks.daily_csv import NAMED_FILES, Layout
from tillbook.sinks.warehouse import DAILY_CITY_SALES, Warehouse
from tillbook.storage.scratch import scratch_scope, stage

log = logging.getLogger(__name__)

# Computes the daily report for the given days, with the same results as a run over all days.
DailyReportBuilder = Callable[[Days], DataFrame]


class Publisher:
    """Keeps the ``daily_city_sales`` table and, if given, the files in ``output_dir`` in sync.

    The unit of work is a date: one table partition and one file. Every method is safe to retry
    after a failure. Files are written before the table, so a date that is current in the table
    also has a current file.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        output_dir: str | None = None,
        layout: Layout = NAMED_FILES,
    ) -> None:
        self.warehouse = warehouse
        self.output_dir = output_dir
        self.layout = layout
        self._table = warehouse.table(DAILY_CITY_SALES)

    def published(self) -> DataFrame:
        """Read the published report table."""
        return self._table.read()

    def known_days(self) -> set[dt.date]:
        """Return every date ever published, using only catalog metadata."""
        return set(map(dt.date.fromisoformat, self._table.partition_values()))

    def replace_all(
        self, summary: DataFrame, orders: DataFrame | None = None
    ) -> list[dt.date]:
        """Overwrite the whole report with ``summary`` and return the dates written.

        An empty report replaces the existing one only if there are clean ``orders``, which then
        all have null dates. Otherwise the input is assumed to be invalid, and nothing changes.
        """
        written_days = self._write(summary)
        if not written_days and (orders is None or orders.isEmpty()):
            log.warning("There are no clean orders; nothing was published")
            return written_days
        if self.output_dir:
            spark = self.warehouse.spark
            daily_csv.withdraw_days_except(
                spark, written_days, self.output_dir, self.layout
            )
        self._withdraw(self.known_days().difference(written_days))
        return written_days

    def replace_days(self, summary: DataFrame, days: Days) -> list[dt.date]:
        """Overwrite ``days`` with their rows in ``summary``; return the dates that have rows."""
        written_days = self._write(on_days(summary, days)) if days else []
        self._withdraw(set(days).difference(written_days))
        return written_days

    def merge(self, summary: DataFrame, days: Days | None = None) -> DataFrame:
        """Update ``days`` (default: all) to match ``summary``, and return the change set.

        Unchanged dates are not rewritten.
        """
        stored = on_days(self.published(), days)
        changes = stage(diff(stored, on_days(summary, days), SUMMARY_KEY))
        self.replace_days(
            apply_changes(stored, changes, SUMMARY_KEY), collect_dates(changes)
        )
        return changes

    def _write(self, summary: DataFrame) -> list[dt.date]:
        spark = self.warehouse.spark
        with scratch_scope(spark):
            staged_summary = stage(summary)
            if self.output_dir:
                days = daily_csv.export_days(
                    staged_summary, self.output_dir, self.layout
                )
            else:
                days = collect_dates(staged_summary)
            if days:
                by_date = staged_summary.repartition(parallelism(spark), "date")
                with daily_csv.reporting_overflow(
                    by_date, self._table.name
                ) as observed_summary:
                    self._table.replace(observed_summary)
        log.info("Published %d dates to %s", len(days), self._table.name)
        return days

    def _withdraw(self, days: Days) -> None:
        if days and self.output_dir:
            daily_csv.withdraw_days(
                self.warehouse.spark, days, self.output_dir, self.layout
            )
        if days:
            self._table.empty_partitions(days)


def publish_previous_day(
    build_report: DailyReportBuilder, publisher: Publisher, run_date: dt.date
) -> DataFrame:
    """Publish the report for the day before ``run_date``, and return its published rows."""
    days = [run_date - dt.timedelta(days=1)]
    publisher.replace_days(build_report(days), days)
    return on_days(publisher.published(), days)
