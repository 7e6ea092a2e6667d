"""Tests for the batch jobs and their CLI: outputs, reruns and failure recovery."""

import datetime as dt
from functools import partial

import pytest
from pyspark import TaskContext

from tests import shop
from tests.helpers import (
    row_multiset,
    fail_on_call,
    read_csv_texts,
    file_versions,
    make_item,
    make_order,
)
from tillbook import cli
from tillbook.errors import MissingInputError
from tillbook.operators import ledger, summary
from tillbook.operators.shaping import on_days
from tillbook.plans import acceptance, consolidation, variants
from tillbook.plans.backfill import backfill
from tillbook.plans.publishing import Publisher, publish_previous_day
from tillbook.sinks.warehouse import ORDERS_CLEAN, UNREADABLE_FILES, Warehouse
from tillbook.sources.deliveries import Delivery
from tillbook.storage.filesystem import Folder
from tillbook.storage.scratch import stage

FIRST_FILE, SECOND_FILE = shop.expected_report_files()
PART_FILE_SUFFIX = "/part-00000.csv"


@pytest.fixture(scope="module")
def report(raw):
    return stage(summary.summarize_entries(ledger.build_ledger_entries(*raw)))


def run(*args) -> int:
    return cli.main([str(arg) for arg in args])


def test_load_reports_stats_and_unreadable_files(spark, input_dir, warehouse, caplog):
    (input_dir / "orders_2025-03-03.json").write_text("")
    stats = consolidation.load(Delivery.from_folder(spark, str(input_dir)), warehouse)
    assert stats == consolidation.OrderLoadStats(
        active_customers=3,
        rejected_items=3,
        valid_copies=9,
        duplicates_removed=1,
        orders_stored=6,
    )
    assert row_multiset(warehouse.table(UNREADABLE_FILES).read()) == row_multiset(
        [("orders_2025-03-03.json",)]
    )
    assert "orders_2025-03-03.json" in caplog.text


def test_aggregation_requires_only_warehouse_and_is_idempotent(
    spark, input_dir, tmp_path
):
    warehouse_dir = tmp_path / "warehouse"
    output_dir = tmp_path / "output"
    assert run("load", input_dir, warehouse_dir) == 0
    for session_name in ("first_session", "second_session"):
        publisher = Publisher(
            Warehouse(spark, str(warehouse_dir), session_name), str(output_dir)
        )
        assert consolidation.aggregate(publisher) == [shop.MARCH_1, shop.MARCH_2]
        assert row_multiset(publisher.published()) == shop.expected_report_rows()
        assert read_csv_texts(output_dir) == shop.expected_report_files()

    assert (
        run("publish-day", warehouse_dir, tmp_path / "one", "--run-date", "2025-03-03")
        == 0
    )
    assert list(read_csv_texts(tmp_path / "one")) == [SECOND_FILE]
    assert (
        run(
            "backfill",
            warehouse_dir,
            tmp_path / "range",
            "2025-02-28",
            "2025-03-01",
            "b",
        )
        == 0
    )
    assert list(read_csv_texts(tmp_path / "range")) == [FIRST_FILE]


def test_job_runs_on_non_local_filesystem(spark, input_dir, tmp_path):
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop_conf.set("fs.viewfs.mounttable.shop.link./mounted", tmp_path.as_uri())
    locations = [
        f"viewfs://shop/mounted/{name}" for name in ("input", "warehouse", "output")
    ]
    (tmp_path / "output").mkdir()
    (tmp_path / "output" / FIRST_FILE).write_text("left by an earlier run")
    assert run("consolidate", *locations) == 0
    assert read_csv_texts(tmp_path / "output") == shop.expected_report_files()


def test_task_retries_do_not_duplicate_rows(spark, warehouse):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost for the test")

    table = warehouse.table(UNREADABLE_FILES.per_load())
    paths_df = spark.range(50_000, numPartitions=2).selectExpr("string(id) AS path")
    table.replace_load(paths_df.mapInArrow(fail_first_attempt, paths_df.schema), "one")
    assert table.read().count() == 50_000


def test_aggregation_rejects_incomplete_load(spark, input_dir, publisher, monkeypatch):
    delivery = Delivery.from_folder(spark, str(input_dir))
    with pytest.raises(MissingInputError):
        consolidation.aggregate(publisher)
    fail_on_call(monkeypatch, consolidation, "load_refunds")
    with pytest.raises(RuntimeError):
        consolidation.load(delivery, publisher.warehouse)
    with pytest.raises(MissingInputError):
        consolidation.aggregate(publisher)


@pytest.mark.parametrize(
    ("job", "load", "publish"),
    [(consolidation, "load", "aggregate"), (variants, "load-staged", "export-staged")],
)
def test_publish_rejects_reload_that_failed_between_table_writes(
    input_dir, output_dir, tmp_path, monkeypatch, job, load, publish
):
    assert run(load, input_dir, tmp_path / "tables") == 0
    fail_on_call(monkeypatch, job, "load_refunds")
    with pytest.raises(RuntimeError):
        run(load, input_dir, tmp_path / "tables")
    assert run(publish, tmp_path / "tables", output_dir) == 2


@pytest.mark.parametrize(
    ("command", "suffix"), [("consolidate", ".csv"), ("direct", PART_FILE_SUFFIX)]
)
def test_directory_names_are_not_treated_as_globs(tmp_path, command, suffix):
    input_dir = shop.write_input_folder(tmp_path / "in{a}")
    output_dir = tmp_path / "out[2025]"
    (input_dir / "orders_2025-03-03.json").write_text("")
    extra_args = (
        [tmp_path / "wh[1]", output_dir]
        if suffix == ".csv"
        else [output_dir, "--policy", "first_valid"]
    )
    assert run(command, input_dir, *extra_args) == 0
    assert read_csv_texts(output_dir) == shop.expected_report_files(suffix=suffix)


def test_amount_overflow_is_published_as_null_and_logged(spark, publisher, caplog):
    raw = shop.make_raw_dfs(
        spark, [make_order("O1", make_item(1000, "99999999999999"))]
    )
    publisher.replace_all(summary.summarize_entries(ledger.build_ledger_entries(*raw)))
    assert publisher.published().first().gross_revenue_eur is None
    assert "1 rows in" in caplog.text and "from 20250301 on" in caplog.text


def test_load_without_valid_orders_preserves_stored_orders(spark, raw, warehouse):
    consolidation.load_orders(raw[0], raw[1], warehouse)
    unpaid_orders_df, customers_df, _ = shop.make_raw_dfs(
        spark, [make_order("O1", make_item(1, "1"), payment_status="failed")]
    )
    assert (
        consolidation.load_orders(
            unpaid_orders_df, customers_df, warehouse
        ).orders_stored
        == 0
    )
    assert warehouse.table(ORDERS_CLEAN).read().count() == 6


def test_valid_orders_are_counted_without_active_customers(raw, warehouse):
    stats = consolidation.load_orders(raw[0], raw[1].filter("NOT is_active"), warehouse)
    assert (stats.active_customers, stats.valid_copies, stats.orders_stored) == (
        0,
        9,
        0,
    )


def test_empty_report_does_not_overwrite_published_report(
    report, publisher, output_dir
):
    publisher.replace_all(report)
    assert publisher.replace_all(report.filter("false")) == []
    assert row_multiset(publisher.published()) == shop.expected_report_rows()
    assert read_csv_texts(output_dir) == shop.expected_report_files()


def test_removed_date_is_unpublished_and_its_file_archived(
    report, publisher, output_dir
):
    publisher.replace_all(report)
    publisher.replace_all(on_days(report, [shop.MARCH_1]))
    assert summary.collect_dates(publisher.published()) == [shop.MARCH_1]
    assert list(read_csv_texts(output_dir)) == [FIRST_FILE]
    (withdrawn_file,) = output_dir.glob(f"{SECOND_FILE}.withdrawn-*")
    assert withdrawn_file.read_text() == shop.expected_report_files()[SECOND_FILE]


def test_daily_run_rewrites_only_previous_day(report, publisher, output_dir, tmp_path):
    other_partition_dir = tmp_path / "warehouse/daily_city_sales/date=2025-03-01"
    publisher.replace_all(report)
    csv_versions = file_versions(output_dir)
    parquet_versions = file_versions(other_partition_dir, "*.parquet")

    (row,) = publish_previous_day(
        lambda days: report, publisher, run_date=shop.MARCH_3
    ).collect()
    assert (row.date, row.refunds_eur) == (shop.MARCH_2, -2)
    assert file_versions(output_dir)[FIRST_FILE] == csv_versions[FIRST_FILE]
    assert file_versions(output_dir)[SECOND_FILE] != csv_versions[SECOND_FILE]
    assert (
        parquet_versions
        and file_versions(other_partition_dir, "*.parquet") == parquet_versions
    )
    assert row_multiset(publisher.published()) == shop.expected_report_rows()


def test_failed_backfill_resumes_after_last_completed_step(
    report, publisher, output_dir, monkeypatch
):
    def run_backfill(name):
        start_date = shop.MARCH_1 - dt.timedelta(days=1)
        build_report = partial(on_days, report)
        return backfill(
            build_report,
            publisher,
            start_date,
            shop.MARCH_2,
            name=name,
            days_per_step=2,
        )

    fail_on_call(monkeypatch, Folder, "move", call=2)
    with pytest.raises(RuntimeError):
        run_backfill("march")
    assert [path.name for path in output_dir.iterdir()] == [FIRST_FILE]
    first_file_version = file_versions(output_dir)[FIRST_FILE]

    manifest = run_backfill("march").orderBy("date").collect()
    assert [tuple(row)[1:5] for row in manifest] == [
        (None, 0, 0, 0),
        (FIRST_FILE, 3, 5, 62.5),
        (SECOND_FILE, 1, 1, 11),
    ]
    assert file_versions(output_dir)[FIRST_FILE] == first_file_version
    assert read_csv_texts(output_dir) == shop.expected_report_files()
    assert row_multiset(publisher.published()) == shop.expected_report_rows()

    assert row_multiset(run_backfill("march again")) == row_multiset(manifest)
    assert file_versions(output_dir)[FIRST_FILE] != first_file_version


def test_direct_job_rerun_overwrites_each_output_directory(
    spark, input_dir, output_dir
):
    stats = variants.run_direct(
        Delivery.from_folder(spark, str(input_dir)), str(output_dir)
    )
    assert stats == variants.DirectRunStats(
        0, active_customers=3, clean_orders=5, refunds=6, dates=2
    )
    assert read_csv_texts(output_dir) == shop.expected_report_files(
        "first_raw", "/part-00000.csv"
    )
    (output_dir / "daily_summary_20250301/part-of-another-writer.csv").write_text(
        shop.HEADER
    )
    assert run("direct", input_dir, output_dir, "--policy", "first_valid") == 0
    assert read_csv_texts(output_dir) == shop.expected_report_files(
        "first_valid", "/part-00000.csv"
    )


def test_staged_job_exports_from_intermediate_parquet(
    spark, input_dir, output_dir, tmp_path
):
    assert run("load-staged", input_dir, tmp_path / "staged") == 0
    assert spark.read.parquet(f"{tmp_path}/staged/refunds").count() == 6
    assert run("export-staged", tmp_path / "staged", output_dir) == 0
    assert read_csv_texts(output_dir) == shop.expected_report_files(
        "merge_items", "/part-00000.csv"
    )


def test_nothing_is_written_when_input_is_missing(tmp_path, output_dir):
    (tmp_path / "input").mkdir()
    (tmp_path / "input/orders_1.json").write_text("[]")
    assert run("direct", tmp_path / "input", output_dir) == 2
    assert not output_dir.exists()


def test_migration_check_flags_date_with_missing_order(spark, input_dir, tmp_path):
    delivery = Delivery.from_folder(spark, str(input_dir))
    result = acceptance.check_migration(delivery, str(tmp_path / "work"))
    assert not result.passed
    assert row_multiset(result.details) == row_multiset(
        [(shop.MARCH_1, 3, 3, 0, 1, -10, False), (shop.MARCH_2, 1, 1, 0, 0, 0, True)]
    )


def test_compare_exit_code_reflects_result(tmp_path, capsys):
    def write_export(name, contents):
        for path, text in contents.items():
            (tmp_path / name / path).parent.mkdir(parents=True, exist_ok=True)
            (tmp_path / name / path).write_text(text)
        return tmp_path / name

    legacy_dir = write_export(
        "a",
        {p: t.replace(".50;", ".5;") for p, t in shop.expected_report_files().items()},
    )
    migrated_dir = write_export("b", shop.expected_report_files(suffix="/part-7.csv"))
    assert run("compare", legacy_dir, migrated_dir) == 0
    write_export("b", shop.expected_report_files(suffix="/part-8.csv"))
    assert run("compare", legacy_dir, migrated_dir) == 1
    assert "several_files" in capsys.readouterr().out


def test_compare_fails_on_missing_or_empty_directories(tmp_path):
    assert run("compare", tmp_path, tmp_path / "absent") == 2
    assert run("compare", tmp_path, tmp_path) == 2


def test_audit_exit_code_reflects_result(input_dir):
    assert run("audit", input_dir) == 0
    (input_dir / "orders_2025-03-03.json").write_text("")
    assert run("audit", input_dir) == 1


def test_query_result_can_be_saved_as_parquet(spark, data_root, output_dir):
    assert (
        run("query", "reconcile_totals", data_root / "sf0.001", "--save", output_dir)
        == 0
    )
    assert spark.read.parquet(str(output_dir)).count() == 3
