"""Export the daily report as one CSV file per date.

Files are UTF-8 and ';'-separated, have a header, and are sorted by city and channel. A single
Spark job writes all dates to a hidden staging folder and the files are then renamed, so a file
at its final path is always complete.
"""

import datetime as dt
import logging
import posixpath
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.times import date_label
from tillbook.schemas import EXPORT_PREFIX, EXPORT_SEPARATOR, MONEY_MEASURES, SUMMARY
from tillbook.session import parallelism
from tillbook.storage.filesystem import Folder

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Layout:
    """The path suffix of daily files, and whether to quote empty strings to tell them from null."""

    suffix: str
    quote_empty_text: bool

    def path(self, day: dt.date) -> str:
        """Return the file path for ``day``, relative to the output folder."""
        return f"{EXPORT_PREFIX}{day.isoformat().replace('-', '')}{self.suffix}"


NAMED_FILES = Layout(".csv", quote_empty_text=False)
DAY_FOLDERS = Layout("/part-00000.csv", quote_empty_text=True)


def export_days(
    summary: DataFrame, location: str, layout: Layout = NAMED_FILES
) -> list[dt.date]:
    """Write or overwrite the file for each date in ``summary``, and return those dates."""
    spark = summary.sparkSession
    output = Folder(spark, location)
    labelled_df = summary.select(
        *SUMMARY.names, date_label("date").cast("int").alias("day")
    )
    days = []
    with (
        output.temporary_subfolder("_staging") as staging_dir,
        reporting_overflow(
            labelled_df.repartition(parallelism(spark), "day"), output.uri
        ) as df,
    ):
        sorted_df = df.sortWithinPartitions("day", "city", "channel")
        sorted_df.write.partitionBy("day").option("maxRecordsPerFile", 0).csv(
            f"{output.uri}/{staging_dir}",
            mode="append",
            sep=EXPORT_SEPARATOR,
            escape='"',
            header=True,
            lineSep="\n",
            compression="none",
            emptyValue='""' if layout.quote_empty_text else "",
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )
        for staged_path in output.glob(f"{staging_dir}/day=*/part-*"):
            partition_value = staged_path.split("/")[1].removeprefix("day=")
            days.append(dt.date.fromisoformat(partition_value.zfill(8)))
            output.move(staged_path, layout.path(days[-1]))
    if not days and not summary.isEmpty():
        raise OSError(f"The daily files were written, but not found in {output.uri}")
    _withdraw_sibling_files(output, set(map(layout.path, days)))
    log.info("Wrote %d daily files to %s", len(days), output.uri)
    return sorted(days)


def export_report(
    summary: DataFrame, location: str, layout: Layout = NAMED_FILES
) -> list[dt.date]:
    """Fully refresh the export: write the dates in ``summary`` and withdraw all others."""
    days = export_days(summary, location, layout)
    withdraw_days_except(summary.sparkSession, days, location, layout)
    return days


@contextmanager
def reporting_overflow(summary: DataFrame, target: str) -> Iterator[DataFrame]:
    """Yield ``summary`` for a single write, then log a warning if any amount overflowed."""
    observation = Observation()
    overflowed = F.expr(" OR ".join(f"{name} IS NULL" for name in MONEY_MEASURES))
    metrics = F.count_if(overflowed).alias("rows"), F.min(
        F.when(overflowed, date_label("date"))
    ).alias("first")
    yield summary.observe(observation, *metrics)
    if observation.get["rows"]:
        message = "%(rows)d rows in %(target)s, from %(first)s on, lack an amount of over 16 digits"
        log.warning(message, {**observation.get, "target": target})


def withdraw_days_except(
    spark: SparkSession,
    keep_days: Iterable[dt.date],
    location: str,
    layout: Layout = NAMED_FILES,
) -> None:
    """Withdraw all daily files in either layout, except those for ``keep_days`` in ``layout``."""
    output = Folder(spark, location)
    pattern = EXPORT_PREFIX + "[0-9]" * 8
    existing_paths = {*output.glob(f"{pattern}.csv"), *output.glob(f"{pattern}/*.csv")}
    for path in sorted(existing_paths.difference(map(layout.path, keep_days))):
        _withdraw(output, path)


def withdraw_days(
    spark: SparkSession,
    days: Iterable[dt.date],
    location: str,
    layout: Layout = NAMED_FILES,
) -> None:
    """Soft-delete the files for dates that no longer have sales by renaming them as withdrawn."""
    output = Folder(spark, location)
    for path in filter(output.exists, map(layout.path, days)):
        _withdraw(output, path)


def _withdraw_sibling_files(output: Folder, written_paths: set[str]) -> None:
    """Withdraw any other CSV files in the day folders that were just written to."""
    if day_folders := set(map(posixpath.dirname, written_paths)) - {""}:
        for path in output.glob(f"{EXPORT_PREFIX}*/*.csv"):
            if path not in written_paths and posixpath.dirname(path) in day_folders:
                _withdraw(output, path)


def _withdraw(output: Folder, path: str) -> None:
    output.move(path, f"{path}.withdrawn-{uuid.uuid4().hex[:8]}")
    log.warning("Withdrew %s, which is no longer part of the report", path)
