"""Command-line interface. Exit codes: 0 for success, 1 for a failed check, 2 for invalid input."""

import argparse
import datetime as dt
import inspect
import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.errors import MissingInputError, TillbookError
from tillbook.operators.cleaning import DedupPolicy
from tillbook.operators.summary import sort_summary
from tillbook.plans import (
    acceptance,
    comparison,
    consolidation,
    incremental,
    publishing,
    variants,
)
from tillbook.plans.backfill import backfill as backfill_range
from tillbook.plans.compaction import ROWS_PER_FILE, OrderArchive
from tillbook.plans.enforcement import load_with_constraints
from tillbook.plans.publishing import Publisher
from tillbook.queries.catalog import all_queries
from tillbook.session import build_session
from tillbook.sinks.warehouse import Warehouse
from tillbook.sources.deliveries import Delivery
from tillbook.sources.exports import read_export
from tillbook.sources.files import read_folder
from tillbook.sources.profiling import audit_input_folders
from tillbook.storage.filesystem import Folder
from tillbook.storage.scratch import scratch_scope
from tillbook.streaming.orders import LANDED_ORDERS, ingest_folder
from tillbook.streaming.runner import Schedule

log = logging.getLogger("tillbook")

_ROWS_SHOWN = 50


def load(spark: SparkSession, input_dir: str, warehouse: str) -> None:
    """Clean the input data and overwrite the warehouse tables."""
    consolidation.load(
        Delivery.from_folder(spark, input_dir), Warehouse(spark, warehouse)
    )


def aggregate(spark: SparkSession, warehouse: str, output_dir: str) -> None:
    """Publish the daily report from the warehouse tables."""
    consolidation.aggregate(Publisher(Warehouse(spark, warehouse), output_dir))


def consolidate(
    spark: SparkSession, input_dir: str, warehouse: str, output_dir: str
) -> None:
    """Load and aggregate in a single run."""
    delivery = Delivery.from_folder(spark, input_dir)
    consolidation.consolidate(
        delivery, Publisher(Warehouse(spark, warehouse), output_dir)
    )


def publish_day(
    spark: SparkSession,
    warehouse: str,
    output_dir: str,
    run_date: dt.date | None = None,
) -> None:
    """Publish the report for the day before the run date. The run date defaults to today."""
    publisher = Publisher(Warehouse(spark, warehouse), output_dir)
    build_report = partial(consolidation.summarize_stored, publisher.warehouse)
    publishing.publish_previous_day(
        build_report, publisher, run_date or dt.date.today()
    )


def backfill(
    spark: SparkSession,
    warehouse: str,
    output_dir: str,
    first: dt.date,
    last: dt.date,
    name: str,
) -> None:
    """Republish a date range. Reuse the same name to resume an interrupted backfill."""
    publisher = Publisher(Warehouse(spark, warehouse), output_dir)
    build_report = partial(consolidation.summarize_stored, publisher.warehouse)
    _show(
        backfill_range(build_report, publisher, first, last, name=name).orderBy("date")
    )


def apply(spark: SparkSession, input_dir: str, warehouse: str, output_dir: str) -> None:
    """Merge new orders and full customer and refund snapshots, then republish changed dates."""
    delivery = Delivery.from_folder(spark, input_dir)
    incremental.apply_delivery(
        delivery, Publisher(Warehouse(spark, warehouse), output_dir)
    )


def load_strict(spark: SparkSession, input_dir: str, warehouse: str) -> None:
    """Load only the rows that meet the warehouse's constraints, and quarantine the others."""
    delivery = Delivery.from_folder(spark, input_dir).require()
    target_warehouse = Warehouse(spark, warehouse)
    consolidation.report_unreadable_files(delivery, target_warehouse)
    load_with_constraints(
        delivery.orders, delivery.customers, delivery.refunds, target_warehouse
    )


def one_delivery(
    spark: SparkSession, input_dir: str, day: dt.date, save: str | None = None
) -> None:
    """Summarize only the given day's order files. Show the result, or save it as Parquet."""
    delivery = Delivery.from_folder(spark, input_dir).require()
    _show_or_save(sort_summary(variants.summarize_one_delivery(delivery, day)), save)


def direct(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    policy: DedupPolicy = DedupPolicy.FIRST_RAW,
) -> None:
    """Write one CSV folder per day directly from the input files, without staging."""
    variants.run_direct(Delivery.from_folder(spark, input_dir), output_dir, policy)


def load_staged(
    spark: SparkSession,
    input_dir: str,
    warehouse: str,
    policy: DedupPolicy = DedupPolicy.MERGE_ITEMS,
) -> None:
    """Stage clean orders and refunds as Parquet folders."""
    delivery = Delivery.from_folder(spark, input_dir)
    variants.load_staged(delivery, Warehouse(spark, warehouse), policy)


def export_staged(spark: SparkSession, warehouse: str, output_dir: str) -> None:
    """Write one CSV folder per day from the staged Parquet folders."""
    variants.export_staged(Warehouse(spark, warehouse), output_dir)


def ingest(
    spark: SparkSession,
    input_dir: str,
    warehouse: str,
    checkpoint: str,
    interval: str | None = None,
) -> None:
    """Ingest each new order file exactly once. Set an interval (e.g. '5 minutes') to keep polling."""
    stream_config = Schedule(checkpoint, interval)
    ingest_folder(
        input_dir, Warehouse(spark, warehouse), stream_config
    ).awaitTermination()


def compact(
    spark: SparkSession, warehouse: str, rows_per_file: int = ROWS_PER_FILE
) -> None:
    """Compact the small files written by ingest into a few files per order date partition."""
    OrderArchive(Warehouse(spark, warehouse).table(LANDED_ORDERS)).compact(
        rows_per_file
    )


def audit(spark: SparkSession, input_dir: str) -> bool:
    """Check that every input folder is complete and readable."""
    audit_df = audit_input_folders(read_folder(spark, input_dir))
    return _report_verdict(
        acceptance.evaluate_check("folders", audit_df, ~F.col("ready"))
    )


def compare(spark: SparkSession, legacy_dir: str, migrated_dir: str) -> bool:
    """Check that the legacy and migrated daily exports match for each date."""
    legacy_df = read_export(spark, legacy_dir)
    migrated_df = read_export(spark, migrated_dir)
    if legacy_df.isEmpty() and migrated_df.isEmpty():
        raise MissingInputError(
            "Neither folder holds a daily file, so there is nothing to accept"
        )
    return _report_verdict(acceptance.check_exports_match(legacy_df, migrated_df))


def differences(
    spark: SparkSession, legacy_dir: str, migrated_dir: str, report_dir: str
) -> bool:
    """Compare two daily export folders and save the differences in totals, rows, cells and keys."""
    report_warehouse = Warehouse(spark, report_dir)
    return _report_verdict(
        comparison.compare_export_folders(
            spark, legacy_dir, migrated_dir, report_warehouse
        )
    )


def spot_check(
    spark: SparkSession, input_dir: str, output_dir: str, day: dt.date
) -> bool:
    """Recompute a day's report from that day's order files and compare it to the published file."""
    check = comparison.spot_check(
        Delivery.from_folder(spark, input_dir).require(), output_dir, day
    )
    _show(check.totals)
    if not check.verdict.passed:
        _show(check.cells)
    return _report_verdict(check.verdict)


def check_migration(spark: SparkSession, input_dir: str, output_dir: str) -> bool:
    """Run the standard and the direct job on the same files, and compare their exports."""
    return _report_verdict(
        acceptance.check_migration(Delivery.from_folder(spark, input_dir), output_dir)
    )


def query(
    spark: SparkSession, query_name: str, data_dir: str, save: str | None = None
) -> None:
    """Run a predefined query on a folder of raw tables. Show the result, or save it as Parquet."""
    _show_or_save(
        all_queries()[query_name](spark, Folder(spark, data_dir).require().uri), save
    )


COMMANDS = (
    load,
    aggregate,
    consolidate,
    publish_day,
    backfill,
    apply,
    load_strict,
    one_delivery,
    direct,
    load_staged,
    export_staged,
    ingest,
    compact,
    audit,
    compare,
    differences,
    spot_check,
    check_migration,
    query,
)


def build_parser() -> argparse.ArgumentParser:
    """Build one subcommand per function in ``COMMANDS``, deriving arguments from its signature."""
    argument_options = {
        **dict.fromkeys(
            ("run_date", "first", "last", "day"), {"type": dt.date.fromisoformat}
        ),
        "rows_per_file": {"type": int},
        "policy": {"choices": [policy.value for policy in DedupPolicy]},
        "query_name": {
            "choices": sorted(all_queries()),
            "metavar": "NAME",
            "help": "%(choices)s",
        },
    }
    parser = argparse.ArgumentParser(prog="tillbook", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
        )
        subparser.set_defaults(command=command)
        for name, parameter in list(inspect.signature(command).parameters.items())[1:]:
            if parameter.default is parameter.empty:
                subparser.add_argument(name, **argument_options.get(name, {}))
            else:
                flag = f"--{name.replace('_', '-')}"
                subparser.add_argument(
                    flag, default=parameter.default, **argument_options.get(name, {})
                )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    arguments = vars(build_parser().parse_args(argv))
    command = arguments.pop("command")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        f"tillbook {command.__name__}"
    )
    try:
        with scratch_scope(spark):
            return 1 if command(spark, **arguments) is False else 0
    except TillbookError as error:
        log.error("%s", error)
        return 2


def _report_verdict(result: acceptance.Verdict) -> bool:
    if not result.passed:
        _show(result.failing)
    return result.passed


def _show_or_save(df: DataFrame, save: str | None) -> None:
    if save:
        df.write.parquet(save)
    else:
        _show(df)


def _show(df: DataFrame) -> None:
    df.show(_ROWS_SHOWN, truncate=False)
