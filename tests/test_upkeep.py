"""Tests for reruns on changed input, strict loads, folder comparisons and compaction."""

import datetime as dt
import math
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import awkward_data, shop
from tests.helpers import (
    row_multiset,
    fail_on_call,
    read_csv_texts,
    file_versions,
    final_plan,
    make_item,
    make_order,
    make_refund,
)
from tillbook import cli
from tillbook.errors import MissingInputError, TillbookError
from tillbook.operators import ledger, summary
from tillbook.operators.shaping import on_days
from tillbook.plans import comparison, consolidation
from tillbook.plans.compaction import OrderArchive
from tillbook.plans.enforcement import QUARANTINE, load_with_constraints
from tillbook.queries.catalog import all_queries
from tillbook.sinks.warehouse import REFUNDS, Table
from tillbook.sources import csv_files
from tillbook.sources.deliveries import Delivery
from tillbook.streaming.orders import LANDED_ORDERS

FIRST_FILE, SECOND_FILE = shop.expected_report_files()
RERUN_QUERIES = [
    "export_daily_csv",
    "run_direct_summary",
    "run_staged_summary",
    "migration_check",
    "consolidate_input_folder",
    "daily_city_sales",
]


def run(*args) -> int:
    return cli.main([str(arg) for arg in args])


def write_text_files(folder, contents):
    for path, text in contents.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_text(text)
    return str(folder)


@pytest.fixture(scope="module")
def inputs(tmp_path_factory):
    """Return data directories for the full shop dataset, a corrected order and an undated order."""

    def write_data_dir(orders):
        folder = tmp_path_factory.mktemp("data")
        paths = shop.write_input_folder(folder / "files", orders).iterdir()
        tables = dict(
            raw_orders=orders, raw_customers=shop.CUSTOMERS, raw_refunds=shop.REFUNDS
        )
        tables["input_files"] = [
            {"path": path.name, "content": path.read_text()} for path in paths
        ]
        return str(awkward_data.write(folder, tables))

    corrected = make_order("O99", make_item(1, "999"))
    return list(
        map(
            write_data_dir, (shop.ORDERS, [corrected], [corrected | {"created_at": ""}])
        )
    )


def test_rerun_on_changed_input_matches_fresh_run(spark, inputs, tmp_path):
    def check_rerun(name):
        query = all_queries()[name]
        work_dir = str(tmp_path / name)
        assert query(spark, inputs[0], work_dir).collect()
        assert row_multiset(query(spark, inputs[1], work_dir)) == row_multiset(
            query(spark, inputs[1])
        ), name
        assert not query(spark, inputs[2], work_dir).collect(), name
        assert not read_csv_texts(tmp_path / name), name

    with ThreadPoolExecutor(len(RERUN_QUERIES)) as pool:
        list(pool.map(check_rerun, RERUN_QUERIES))


def test_backfill_with_new_name_republishes_corrected_input(spark, inputs, tmp_path):
    def get_backfill_gross(data_dir, name=None):
        query = all_queries()["backfill_summary_range"]
        manifest = query(
            spark, data_dir, str(tmp_path), shop.MARCH_1, shop.MARCH_1, name
        )
        return manifest.first().gross_revenue_eur

    assert [
        get_backfill_gross(inputs[0]),
        get_backfill_gross(inputs[1]),
        get_backfill_gross(inputs[1], "again"),
    ] == [62.5, 62.5, 999]


def test_single_day_run_considers_duplicates_and_refunded_orders_from_earlier_days(
    spark,
):
    delivered_today = {"delivered": "2025-03-02"}
    orders = [
        make_order("first dated yesterday", make_item(1, "1")),
        make_order("refunded today", make_item(1, "2"), position=2),
        make_order(
            None, make_item(1, "4"), position=3, created_at="2025-03-02T23:59:59Z"
        ),
        make_order("first dated yesterday", make_item(1, "8"), **delivered_today),
        make_order(None, make_item(1, "16"), position=2, **delivered_today),
        make_order(
            "unreadable",
            make_item(1, "32"),
            position=3,
            created_at="2025-03-02 25:00:00",
        ),
    ]
    refunds = [
        make_refund("R", "refunded today", "-0.50", f"2025-03-0{day}") for day in (1, 2)
    ]
    raw_dfs = shop.make_raw_dfs(spark, orders, refunds=refunds)
    days = [shop.MARCH_2]
    single_day_df = summary.summarize_entries(
        ledger.build_ledger_entries_for_days(*raw_dfs, days)
    )
    assert row_multiset(single_day_df) == row_multiset(
        [(shop.MARCH_2, "Paris", "web", 0, 1, 1, 4, -0.5, 3.5)]
    )
    assert row_multiset(single_day_df) == row_multiset(
        on_days(summary.summarize_entries(ledger.build_ledger_entries(*raw_dfs)), days)
    )


def test_strict_load_quarantines_rows_by_first_violated_rule(
    spark, tmp_path, warehouse, monkeypatch
):
    overrides = [
        {},
        {"channel": None},
        {"order_id": None, "channel": None},
        {"channel": ""},
    ]
    orders = [
        make_order(f"O{n}", make_item(1, "9")) | override
        for n, override in enumerate(overrides)
    ]
    refund_values = [
        ("O0", "-2"),
        ("O0", "-2"),
        ("O0", "-3"),
        ("O1", "-1"),
        ("O0", None),
        (None, None),
    ]
    refunds = [
        make_refund("R", order_id, amount, "2025-03-01")
        for order_id, amount in refund_values
    ]
    folder = shop.write_input_folder(tmp_path / "in", orders, refunds=refunds)
    delivery = Delivery.from_folder(spark, str(folder))

    counts = load_with_constraints(
        delivery.orders, delivery.customers, delivery.refunds, warehouse
    )
    assert counts == {
        ("orders_clean", "stored"): 2,
        ("orders_clean", "null_order_id"): 1,
        ("orders_clean", "null_channel"): 1,
        ("refunds", "stored"): 1,
        ("refunds", "null_order_id"): 1,
        ("refunds", "null_amount"): 1,
        ("refunds", "no_stored_order"): 1,
        ("refunds", "duplicate_refund_id"): 2,
    }
    assert warehouse.table(REFUNDS).read().first().amount == -2
    quarantined_row = (
        warehouse.table(QUARANTINE).read().filter("rule = 'null_channel'").first()
    )
    assert (
        quarantined_row.orders_clean.city,
        quarantined_row.orders_clean.total_amount,
    ) == ("Paris", 9)

    fail_on_call(monkeypatch, Table, "replace_all", call=3)
    with pytest.raises(RuntimeError):
        run("load-strict", folder, warehouse.location)
    with pytest.raises(MissingInputError):
        consolidation.summarize_stored(warehouse)


def test_differences_are_stored_and_sum_to_net_revenue_delta(
    spark, tmp_path, warehouse
):
    legacy_dir = write_text_files(tmp_path / "legacy", shop.expected_report_files())
    first_raw_files = shop.expected_report_files("first_raw", "/part-0.csv").items()
    migrated_files = {
        path: text.replace("02;Paris", "02;PARIS") for path, text in first_raw_files
    }
    migrated_dir = write_text_files(tmp_path / "migrated", migrated_files)

    result = comparison.compare_export_folders(
        spark, legacy_dir, migrated_dir, warehouse
    )
    assert row_multiset(result.failing) == row_multiset(
        [
            (shop.MARCH_1, 0, 0, 1, 4, 56.25, 0, 0, -10, 46.25),
            (shop.MARCH_2, 1, 1, 0, 0, 9, 9, 9, 0, 9),
        ]
    )

    def count_stored_rows():
        table_names = ("totals", "differing_rows", "differing_cells", "one_sided_keys")
        return [
            spark.read.parquet(f"{warehouse.location}/{name}").count()
            for name in table_names
        ]

    assert count_stored_rows() == [3, 1, 4, 2]
    assert run("differences", legacy_dir, legacy_dir, warehouse.location) == 0
    assert count_stored_rows() == [3, 0, 0, 0]


def test_spot_check_detects_late_and_resent_orders(
    spark, input_dir, output_dir, tmp_path
):
    write_text_files(output_dir, shop.expected_report_files())
    published_versions = file_versions(output_dir, "*")
    delivery = Delivery.from_folder(spark, str(input_dir))
    check = comparison.spot_check(delivery, str(output_dir), shop.MARCH_1)
    assert row_multiset(check.verdict.failing) == row_multiset(
        [("Lyon", "app", "both", 1, 2, 12, 16, 4)]
    )
    assert ("Lyon", "app", "items_sold", 6, 4, -2) in row_multiset(check.cells)
    assert ("net_revenue_eur", 52.25, 56.25, 4) in row_multiset(check.totals)
    assert file_versions(output_dir, "*") == published_versions

    (tmp_path / "unpublished").mkdir()
    assert run("spot-check", input_dir, tmp_path / "unpublished", "2025-03-02") == 1
    assert run("one-delivery", input_dir, "2025-03-02", "--save", tmp_path / "day") == 0
    assert spark.read.parquet(f"{tmp_path}/day").count() == 2


def test_spot_check_after_consolidation_does_not_rescan_csv_files(
    spark, input_dir, publisher, monkeypatch
):
    delivery = Delivery.from_folder(spark, str(input_dir))
    fail_on_call(monkeypatch, csv_files, "scan_csv_files", call=2)
    consolidation.consolidate(delivery, publisher)
    check = comparison.spot_check(delivery, publisher.output_dir, shop.MARCH_1)
    assert row_multiset(check.verdict.failing) == row_multiset(
        [("Lyon", "app", "both", 1, 2, 12, 16, 4)]
    )
    assert ("net_revenue_eur", 52.25, 56.25, 4) in row_multiset(check.totals)


def ingest_loads(spark, warehouse, load_ids):
    """Ingest 9 rows per load: 7 on a shared date, 1 on a load-specific date and 1 undated."""
    table = warehouse.table(LANDED_ORDERS)
    item_arrays = [None, [], [None]]
    for load_id in load_ids:
        timestamps = ["2025-03-01 10:00:00"] * 7 + [f"2025-04-0{load_id}", "n/a"]
        orders = [
            make_order(None, position=10 * load_id + n, created_at=timestamp)
            | {"items": item_arrays[n % 3]}
            for n, timestamp in enumerate(timestamps)
        ]
        table.replace_load(shop.make_raw_dfs(spark, orders)[0], str(load_id))
    return row_multiset(zip(map(str, table.read().collect())))


def read_archived_rows(archive):
    return row_multiset(zip(map(str, archive.read().drop("date").collect())))


@pytest.mark.parametrize(("step", "call"), [("replace", 2), ("empty_partitions", 1)])
def test_interrupted_compaction_preserves_all_rows(
    spark, warehouse, tmp_path, monkeypatch, step, call
):
    archive = OrderArchive(warehouse.table(LANDED_ORDERS))
    expected = ingest_loads(spark, warehouse, [1])
    archive.compact(rows_per_file=5)
    expected += ingest_loads(spark, warehouse, [2, 3])

    fail_on_call(monkeypatch, Table, step, call, after=True)
    with pytest.raises(RuntimeError):
        archive.compact(rows_per_file=5)
    assert read_archived_rows(archive) == expected
    assert run("compact", warehouse.location, "--rows-per-file", 5) == 0
    assert read_archived_rows(archive) == expected

    largest_partition_files = (
        tmp_path / "warehouse/landed_orders_by_date/date=2025-03-01"
    ).glob("*.parquet")
    row_counts = [pq.read_metadata(path).num_rows for path in largest_partition_files]
    assert sum(row_counts) == 21 and 0 < min(row_counts) <= max(row_counts) <= 5
    assert len(row_counts) <= math.ceil(2 * 21 / 5)
    assert on_days(archive.by_date.read(), [dt.date(2025, 4, 2), None]).count() == 4

    compacted_versions = file_versions(tmp_path, "*.parquet")
    archive.compact(rows_per_file=5)
    assert file_versions(tmp_path, "*.parquet") == compacted_versions


def test_load_replay_after_compaction_is_idempotent(spark, warehouse):
    archive = OrderArchive(warehouse.table(LANDED_ORDERS))
    for _ in range(2):
        expected = ingest_loads(spark, warehouse, [1])
        assert read_archived_rows(archive) == expected
        archive.compact()
    assert read_archived_rows(archive) == expected


def test_compaction_keeps_source_files_when_output_is_missing_rows(
    spark, warehouse, monkeypatch
):
    expected = ingest_loads(spark, warehouse, [1])
    original_replace = Table.replace
    monkeypatch.setattr(
        Table, "replace", lambda table, df: original_replace(table, df.limit(8))
    )
    archive = OrderArchive(warehouse.table(LANDED_ORDERS))
    with pytest.raises(TillbookError, match="same rows"):
        archive.compact()
    assert read_archived_rows(archive) == expected


def test_compaction_scans_source_files_twice(spark, warehouse, monkeypatch):
    landing_table = warehouse.table(LANDED_ORDERS)
    rows_scanned = spark.sparkContext.accumulator(0)
    expected = ingest_loads(spark, warehouse, [1])
    archive = OrderArchive(landing_table)
    count_row_udf = F.udf(
        lambda: rows_scanned.add(1) is None, "boolean"
    ).asNondeterministic()
    with monkeypatch.context() as patch:
        patch.setattr(
            landing_table,
            "read",
            lambda: Table.read(landing_table).filter(count_row_udf()),
        )
        archive.compact()
    assert rows_scanned.value == 2 * expected.total()
    assert read_archived_rows(archive) == expected


def test_compaction_writes_new_partitions_with_one_scan_and_one_shuffle(
    spark, warehouse, monkeypatch
):
    expected = ingest_loads(spark, warehouse, [1, 2])
    archive = OrderArchive(warehouse.table(LANDED_ORDERS))
    plans, original_replace = [], Table.replace

    def capture_plan_and_replace(table, df):
        plans.append(final_plan(df))
        original_replace(table, df)

    monkeypatch.setattr(Table, "replace", capture_plan_and_replace)
    archive.compact(rows_per_file=5)
    assert (
        "".join(plans).count("FileScan") == "".join(plans).count("Exchange hash") == 1
    )
    assert read_archived_rows(archive) == expected


@pytest.mark.parametrize("name", ["2", None])
def test_interrupted_first_compaction_preserves_duplicate_and_null_rows(
    spark, warehouse, monkeypatch, name
):
    landing_table = warehouse.table(LANDED_ORDERS)
    landing_table.replace_load(
        shop.make_raw_dfs(spark, [{}, make_order("O1", make_item(None, None))] * 2)[0],
        name,
    )
    expected = ingest_loads(spark, warehouse, [1])
    archive = OrderArchive(landing_table)
    fail_on_call(monkeypatch, Table, "replace", after=True)
    with pytest.raises(RuntimeError):
        archive.compact()
    assert read_archived_rows(archive) == expected
    archive.compact()
    assert read_archived_rows(archive) == expected
    assert archive.by_date.read().count() == expected.total()


def test_faulty_partition_overwrite_preserves_compacted_rows(
    spark, warehouse, monkeypatch
):
    expected = ingest_loads(spark, warehouse, [1])
    archive = OrderArchive(warehouse.table(LANDED_ORDERS))
    archive.compact()
    expected += ingest_loads(spark, warehouse, [2])
    with monkeypatch.context() as patch, pytest.raises(
        TillbookError, match="same rows"
    ):
        original_replace = archive.by_date.replace
        patch.setattr(
            archive.by_date,
            "replace",
            lambda df: original_replace(df.filter("src_pos > 12")),
        )
        archive.compact()
    assert read_archived_rows(archive) == expected
    archive.compact()
    assert read_archived_rows(archive) == expected
