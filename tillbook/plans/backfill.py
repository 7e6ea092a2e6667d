"""Backfill a date range in batches, so that an interrupted run can be resumed."""

import datetime as dt
import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import coalesce_zero
from tillbook.functions.times import date_label
from tillbook.operators.shaping import on_days
from tillbook.operators.summary import collect_dates
from tillbook.plans.publishing import Publisher, DailyReportBuilder
from tillbook.schemas import (
    COUNT,
    DATE,
    EXPORT_PREFIX,
    MONEY_MEASURES,
    ROUNDED_MONEY,
    TEXT,
    struct,
)
from tillbook.sinks.warehouse import TableSpec
from tillbook.storage.scratch import scratch_scope, stage

log = logging.getLogger(__name__)

JOURNAL = TableSpec(
    "backfill_journal",
    struct(
        date=DATE,
        file_name=TEXT,
        summary_rows=COUNT,
        orders_count=COUNT,
        **dict.fromkeys(MONEY_MEASURES, ROUNDED_MONEY),
        backfill=TEXT,
    ),
    ("backfill",),
)


def backfill(
    build_report: DailyReportBuilder,
    publisher: Publisher,
    first: dt.date,
    last: dt.date,
    *,
    name: str,
    days_per_step: int = 16,
) -> DataFrame:
    """Republish ``first`` to ``last`` and return a manifest with one row per calendar date.

    Completed dates are recorded in a journal under ``name``. Calling again with the same name
    resumes the backfill; a new name republishes the whole range.
    """
    if last < first or days_per_step < 1 or not name:
        raise ValueError(
            "A backfill needs a name, first <= last and at least one day per step"
        )
    spark = publisher.warehouse.spark
    journal = publisher.warehouse.table(JOURNAL)
    days = [
        first + dt.timedelta(days=offset) for offset in range((last - first).days + 1)
    ]
    calendar = spark.range(len(days), numPartitions=1).select(
        F.date_add(F.lit(first), F.col("id").cast("int")).alias("date")
    )

    def read_manifest() -> DataFrame:
        return on_days(journal.read().filter(F.col("backfill") == name), days).drop(
            "backfill"
        )

    pending_days = sorted(set(days).difference(collect_dates(read_manifest())))
    log.info(
        "Backfill %s: %d of %d dates are still to do",
        name,
        len(pending_days),
        len(days),
    )
    with scratch_scope(spark):
        summary = stage(build_report(pending_days))
        for start in range(0, len(pending_days), days_per_step):
            batch = pending_days[start : start + days_per_step]
            publisher.replace_days(summary, batch)
            entries = _build_manifest(
                on_days(calendar, batch), on_days(summary, batch), publisher
            )
            journal.append(entries.withColumn("backfill", F.lit(name)))
    return read_manifest()


def _build_manifest(
    calendar: DataFrame, summary: DataFrame, publisher: Publisher
) -> DataFrame:
    measures = ("orders_count", *MONEY_MEASURES)
    file_name = F.concat(
        F.lit(EXPORT_PREFIX), date_label("date"), F.lit(publisher.layout.suffix)
    )
    totals = summary.groupBy("date").agg(
        file_name.alias("file_name"),
        F.count("*").alias("summary_rows"),
        *(F.sum(name).alias(name) for name in measures),
    )
    zero_filled_columns = {
        name: coalesce_zero(name) for name in ("summary_rows", *measures)
    }
    return calendar.join(totals, "date", "left").withColumns(zero_filled_columns)
