"""End-to-end ETL jobs that build tables and exports from the files in ``input_files``."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tillbook.plans import acceptance, consolidation, variants
from tillbook.queries import cleaning, files
from tillbook.queries import sql_parts as sql
from tillbook.queries.workspace import Workspace
from tillbook.schemas import MEASURES
from tillbook.sinks.warehouse import ORDERS_CLEAN
from tillbook.sources.deliveries import Delivery
from tillbook.sources.exports import read_exported_summary
from tillbook.sources.tables import RawTables

DELIVERY_DATE = dt.date(2025, 3, 1)


def _load_delivery(spark: SparkSession, data_dir: str) -> Delivery:
    return Delivery(RawTables(spark, data_dir).input_files)


def _substitute_file_sources(
    statement: str, documents: str = files.ORDER_DOCUMENTS
) -> str:
    return sql.substitute_tables(
        statement,
        raw_orders=documents,
        raw_customers=files.READ_CUSTOMER_FILES_SQL,
        raw_refunds=f"""
            SELECT * REPLACE (CAST(created_at AS VARCHAR) AS created_at)
            FROM ({files.LOAD_REFUNDS_SQL})""",
    )


def load_input_folder(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load the input files into the warehouse tables and return ``orders_clean``."""
    warehouse = Workspace(spark, work_dir).warehouse
    consolidation.load(_load_delivery(spark, data_dir), warehouse)
    return warehouse.table(ORDERS_CLEAN).read()


LOAD_INPUT_FOLDER_SQL = _substitute_file_sources(cleaning.CLEAN_ORDERS_SQL)


def consolidate_input_folder(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load the input files, publish the daily report and return the published table."""
    publisher = Workspace(spark, work_dir).publisher
    consolidation.consolidate(_load_delivery(spark, data_dir), publisher)
    return publisher.published()


CONSOLIDATE_INPUT_FOLDER_SQL = _substitute_file_sources(sql.summary(sql.ORDERS))


def run_direct_summary(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Export the summary to daily CSV folders without staging and return the exported rows.

    Orders are deduplicated by keeping the first occurrence.
    """
    output_dir = Workspace(spark, work_dir).output_dir
    variants.run_direct(_load_delivery(spark, data_dir), output_dir)
    return read_exported_summary(spark, output_dir)


RUN_DIRECT_SUMMARY_SQL = _substitute_file_sources(
    sql.summary(cleaning.FIRST_RAW_ORDERS)
)


def run_staged_summary(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stage the input files as Parquet, export the summary and return the exported rows.

    Matching duplicates of an order are summed.
    """
    workspace = Workspace(spark, work_dir)
    variants.load_staged(_load_delivery(spark, data_dir), workspace.warehouse)
    variants.export_staged(workspace.warehouse, workspace.output_dir)
    return read_exported_summary(spark, workspace.output_dir)


RUN_STAGED_SUMMARY_SQL = _substitute_file_sources(sql.summary(cleaning.MERGED_ORDERS))


def summarize_one_delivery(
    spark: SparkSession, data_dir: str, day: dt.date = DELIVERY_DATE
) -> DataFrame:
    """Build the report using only the order files for ``day``."""
    return variants.summarize_one_delivery(_load_delivery(spark, data_dir), day)


SUMMARIZE_ONE_DELIVERY_SQL = _substitute_file_sources(
    sql.summary(
        f"""SELECT * FROM (SELECT * FROM ({sql.MERGED_COPIES}) QUALIFY {sql.IS_FIRST_COPY})
        JOIN ({sql.ACTIVE_CUSTOMERS}) USING (customer_id)"""
    ),
    f"""SELECT * FROM ({files.ORDER_DOCUMENTS})
    WHERE split_part(src_file, '/', -1) = 'orders_{DELIVERY_DATE}.json'""",
)


def migration_check(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run the standard and direct jobs on the same files and compare their exports by day."""
    location = Workspace(spark, work_dir).location
    return acceptance.check_migration(_load_delivery(spark, data_dir), location).details


_A_MEASURE_DIFFERS = " OR ".join(
    f"abs(a.{name} - b.{name}) > 0.01" for name in MEASURES
)
MIGRATION_CHECK_SQL = _substitute_file_sources(f"""
SELECT coalesce(a.date, b.date) AS date, count(a.date) AS original_rows,
    count(b.date) AS migrated_rows,
    count(*) FILTER (a.date IS NULL OR b.date IS NULL) AS unmatched_keys,
    count(*) FILTER ({_A_MEASURE_DIFFERS}) AS differing_keys,
    {sql.round_to_cents("sum(coalesce(b.net_revenue_eur, 0) - coalesce(a.net_revenue_eur, 0))")}
        AS net_difference_eur,
    unmatched_keys + differing_keys = 0 AS passed
FROM ({sql.summary(sql.ORDERS)}) AS a
FULL JOIN ({sql.summary(cleaning.FIRST_RAW_ORDERS)}) AS b ON {sql.null_safe_join_condition("a", "b")}
GROUP BY 1""")
