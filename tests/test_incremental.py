"""Test that incremental loads match a full reload, including after failures and reruns."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import awkward_data, shop
from tests.helpers import (
    row_multiset,
    make_customer,
    fail_on_call,
    read_csv_texts,
    file_versions,
    final_plan,
    make_df,
    make_item,
    make_order,
    make_refund,
)
from tillbook import cli
from tillbook.errors import MissingInputError
from tillbook.operators import ledger, summary
from tillbook.operators.cleaning import clean_orders, dedup_valid_orders
from tillbook.operators.customers import mark_by_lookup
from tillbook.plans import consolidation, incremental, order_index
from tillbook.plans.history import APPLIED_CUSTOMERS, OrderHistory
from tillbook.sinks.warehouse import (
    ACTIVE_CUSTOMERS,
    ORDERS_CLEAN,
    REJECTED_ITEMS,
    Table,
    Warehouse,
)
from tillbook.sources.exports import read_exported_summary


def apply_load(spark, publisher, load_id, orders=(), refunds=()):
    orders_df, customers_df, refunds_df = shop.make_raw_dfs(
        spark, orders, refunds=refunds
    )
    changes_df = incremental.apply_incremental_load(
        orders_df, refunds_df, customers_df, publisher, load_id
    )
    return row_multiset(changes_df.select("date", "action"))


def recompute_full_report(spark, orders, refunds):
    return row_multiset(
        summary.summarize_entries(
            ledger.build_ledger_entries(
                *shop.make_raw_dfs(spark, orders, refunds=refunds)
            )
        )
    )


def make_file_inputs(spark, *tables, **named_tables):
    orders_df, customers_df, refunds_df = shop.make_raw_dfs(
        spark, *tables, **named_tables
    )
    return (
        orders_df,
        customers_df,
        refunds_df.withColumn("src_file", F.lit("refunds.csv")),
    )


def make_row_counter(spark):
    """Return an accumulator and an always-true predicate that increments it per evaluated row."""
    rows_read = spark.sparkContext.accumulator(0)
    return (
        rows_read,
        F.udf(lambda: rows_read.add(1) is None, "boolean").asNondeterministic()(),
    )


def count_rows_read(monkeypatch, table):
    rows_read, counting_filter = make_row_counter(table.warehouse.spark)
    monkeypatch.setattr(
        table,
        "read",
        lambda **kwargs: Table.read(table, **kwargs).filter(counting_filter),
    )
    return rows_read


def test_merge_matches_full_reload_and_is_idempotent(spark, warehouse, tmp_path):
    duplicate_orders = [
        make_order("O1", make_item(9, "9"), delivered="2025-03-03"),
        make_order("O5", make_item(9, "9"), delivered="2025-03-03", position=2),
    ]
    first_batch_df, customers_df, _ = shop.make_raw_dfs(spark, shop.ORDERS[:10])
    second_batch_df, _, _ = shop.make_raw_dfs(
        spark, shop.ORDERS[10:] + duplicate_orders
    )
    history = OrderHistory(warehouse)
    for batch_df in (first_batch_df, second_batch_df):
        history.add(batch_df, customers_df)
    versions_before = file_versions(tmp_path, "*.parquet")
    history.add(second_batch_df, customers_df)

    assert row_multiset(history.clean_orders()) == row_multiset(
        clean_orders(first_batch_df.union(second_batch_df), customers_df)
    )
    assert spark.table(f"{warehouse.database}.orders_clean").count() == 6
    assert file_versions(tmp_path, "*.parquet") == versions_before


def test_repeated_loads_keep_file_count_bounded_and_increase_buckets(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(order_index, "ENTRIES_PER_BUCKET", 10)
    warehouse = Warehouse(spark, str(tmp_path), buckets=1)
    history = OrderHistory(warehouse)
    customers_df = shop.make_raw_dfs(spark)[1]
    orders = [
        make_order(f"O{i % 18}", make_item(i, "1"), position=i) for i in range(20)
    ]
    for order in orders:
        history.add(shop.make_raw_dfs(spark, [order])[0], customers_df)
        assert len(file_versions(tmp_path, "*.parquet")) <= 16

    assert warehouse.note("order_index")["buckets"] == 2
    assert row_multiset(history.clean_orders()) == row_multiset(
        clean_orders(*shop.make_raw_dfs(spark, orders)[:2])
    )


def test_only_changed_dates_are_rewritten(spark, publisher, output_dir):
    apply_load(spark, publisher, "one", shop.ORDERS, shop.REFUNDS[:2])
    versions_before = file_versions(output_dir)

    assert apply_load(
        spark, publisher, "two", shop.ORDERS[:3], shop.REFUNDS[2:]
    ) == row_multiset([(shop.MARCH_2, "update")])
    versions_after = file_versions(output_dir)
    assert [
        name for name in versions_after if versions_after[name] != versions_before[name]
    ] == ["daily_summary_20250302.csv"]
    assert read_csv_texts(output_dir) == shop.expected_report_files()

    assert not apply_load(spark, publisher, "two", shop.ORDERS[:3], shop.REFUNDS[2:])
    assert file_versions(output_dir) == versions_after
    assert row_multiset(publisher.published()) == shop.expected_report_rows()


def test_unmatched_refund_is_applied_when_late_order_arrives(spark, publisher):
    initial_order = make_order("O1", make_item(1, "10"), delivered="2025-03-02")
    early_refund = make_refund("R1", "O2", "-3.00", "2025-03-02")
    late_order = make_order(
        "O2", make_item(1, "5"), delivered="2025-03-09", created_at="n/a"
    )
    apply_load(spark, publisher, "one", [initial_order], [early_refund])
    assert apply_load(spark, publisher, "two", [late_order]) == row_multiset(
        [(shop.MARCH_2, "update")]
    )
    assert publisher.published().first().net_revenue_eur == 7


@pytest.mark.parametrize(
    ("step", "call"),
    [("replace", 2), ("empty_partitions", 1), ("append", 1), ("empty_partitions", 2)],
)
def test_retry_recovers_from_failure_while_earlier_duplicate_replaces_order(
    spark, publisher, output_dir, monkeypatch, step, call
):
    later_orders = [
        make_order("O1", make_item(1, "10"), delivered="2025-03-03"),
        make_order("O2", make_item(1, "20"), delivered="2025-03-02"),
    ]
    earlier_orders = [make_order("O1", make_item(1, "30"), channel="app")]
    refunds = [
        make_refund("R1", "O1", "-1.00", "2025-03-02"),
        make_refund("R2", "O1", "-2.00", "2025-03-01"),
    ]
    apply_load(spark, publisher, "one", later_orders, refunds[:1])

    fail_on_call(monkeypatch, Table, step, call)
    with pytest.raises(RuntimeError):
        apply_load(spark, publisher, "two", earlier_orders, refunds[1:])
    apply_load(spark, publisher, "two", earlier_orders, refunds[1:])

    expected = recompute_full_report(spark, later_orders + earlier_orders, refunds)
    assert row_multiset(publisher.published()) == expected
    assert row_multiset(read_exported_summary(spark, str(output_dir))) == expected


def test_merge_customer_file_is_idempotent(spark, raw, warehouse):
    updated_customers = [
        make_customer("C1", "paris"),
        make_customer("C3", "Nice"),
        make_customer("C4", None, email="new"),
    ]
    updated_customers_df = shop.make_raw_dfs(spark, customers=updated_customers)[1]
    incremental.merge_customer_file(raw[1], warehouse)
    assert row_multiset(
        incremental.merge_customer_file(updated_customers_df, warehouse)
    ) == row_multiset(
        [
            ("C1", "update", "Paris", "paris"),
            ("C2", "delete", "Lyon", None),
            ("C3", "insert", None, "Nice"),
        ]
    )
    assert incremental.merge_customer_file(updated_customers_df, warehouse).isEmpty()
    stored_df = warehouse.table(ACTIVE_CUSTOMERS).read()
    assert row_multiset(stored_df) == row_multiset(
        [("C1", "paris"), ("C3", "Nice"), ("C4", None)]
    )


def test_restatement_can_delete_all_rows_for_a_date(spark, raw, publisher, output_dir):
    publisher.replace_all(summary.summarize_entries(ledger.build_ledger_entries(*raw)))
    updated_customers_df = shop.make_raw_dfs(
        spark, customers=[make_customer("C2", "Agde"), make_customer("C3", "Nice")]
    )[1]
    deduped_orders_df = dedup_valid_orders(raw[0])
    changes = incremental.restate_for_customers(
        deduped_orders_df, raw[2], updated_customers_df, publisher
    ).collect()

    assert sorted(row.action for row in changes) == ["delete"] * 4 + ["insert"] * 2
    assert row_multiset(publisher.published()) == row_multiset(
        summary.summarize_entries(
            ledger.build_ledger_entries(raw[0], updated_customers_df, raw[2])
        )
    )
    assert list(read_csv_texts(output_dir)) == ["daily_summary_20250301.csv"]


def test_incremental_load_after_full_load_matches_full_reload(
    spark, raw, tmp_path, warehouse, output_dir, monkeypatch
):
    def run_cli(command, input_path):
        return cli.main([command, str(input_path), warehouse.location, str(output_dir)])

    initial_customers = [
        make_customer("C1", "Agde"),
        make_customer("C2", "Lyon", False),
        make_customer("C3", "Nice"),
    ]
    refund_to_delete = make_refund("R9", "O1", "-7.00", "2025-03-02")
    refund_to_update = make_refund("R1", "O2", "-50.00", "2025-03-01 15:00:00")
    full_load_dir = shop.write_input_folder(
        tmp_path / "a",
        shop.ORDERS[:6],
        initial_customers,
        [refund_to_delete, refund_to_update],
    )
    assert run_cli("consolidate", full_load_dir) == 0

    duplicate_order = make_order("O5", make_item(9, "9"), delivered="2025-03-03")
    incremental_dir = shop.write_input_folder(
        tmp_path / "b/rest", [*shop.ORDERS[6:], duplicate_order]
    ).parent
    fail_on_call(monkeypatch, order_index.OrderIndex, "add")
    with pytest.raises(RuntimeError):
        run_cli("apply", incremental_dir)
    assert cli.main(["aggregate", warehouse.location, str(output_dir)]) == 2
    assert run_cli("apply", incremental_dir) == 0
    published_versions = file_versions(output_dir)
    assert run_cli("apply", incremental_dir) == 0

    assert file_versions(output_dir) == published_versions
    assert read_csv_texts(output_dir) == shop.expected_report_files()
    assert (
        row_multiset(consolidation.summarize_stored(warehouse))
        == shop.expected_report_rows()
    )
    assert row_multiset(warehouse.table(ORDERS_CLEAN).read()) == row_multiset(
        clean_orders(*raw[:2])
    )
    rejected_df = warehouse.table(REJECTED_ITEMS).read().select("order_id", "sku")
    assert row_multiset(rejected_df) == row_multiset(
        [("O2", "B"), ("O2", "C"), ("O7", "A")]
    )


def test_each_merge_matches_full_reload_starting_from_empty_warehouse(
    spark, publisher, output_dir
):
    tables = awkward_data.tables(seed=3)
    orders = random.Random(0).sample(tables["raw_orders"], 90)
    customer_snapshots = tables["prior_customers"], tables["raw_customers"], []
    for i, customers in enumerate(customer_snapshots):
        refunds = tables["raw_refunds"][i * 40 :]
        batch_dfs = shop.make_raw_dfs(
            spark, orders[30 * i : 30 * i + 30], customers, refunds
        )
        refunds_with_source_df = batch_dfs[2].withColumn(
            "src_file", F.lit("refunds.csv")
        )
        incremental.merge_delivery(*batch_dfs[:2], refunds_with_source_df, publisher)

        cumulative_dfs = shop.make_raw_dfs(
            spark, orders[: 30 * i + 30], customers, refunds
        )
        assert row_multiset(publisher.published()) == row_multiset(
            summary.summarize_entries(ledger.build_ledger_entries(*cumulative_dfs))
        )
        assert bool(read_csv_texts(output_dir)) == bool(customers)


def test_merge_fails_when_published_report_has_no_history(spark, raw, publisher):
    publisher.replace_all(summary.summarize_entries(ledger.build_ledger_entries(*raw)))
    with pytest.raises(MissingInputError, match="no history"):
        apply_load(spark, publisher, "one", shop.ORDERS[:1])
    assert row_multiset(publisher.published()) == shop.expected_report_rows()


@pytest.mark.parametrize("stopped", [False, True])
def test_late_order_is_appended_exactly_once(
    spark, warehouse, tmp_path, monkeypatch, stopped
):
    orders = [
        make_order("O1", make_item(1, "10")),
        make_order(None, make_item(1, "20"), position=2),
    ]
    orders_df, customers_df, _ = shop.make_raw_dfs(spark, orders)
    history = OrderHistory(warehouse)
    table_dir = tmp_path / "warehouse/orders_clean"
    history.add(orders_df.filter("src_pos = 1"), customers_df)
    versions_before = file_versions(table_dir, "*.parquet")
    if stopped:
        fail_on_call(monkeypatch, order_index.OrderIndex, "add", after=True)
        with pytest.raises(RuntimeError):
            history.add(orders_df, customers_df)
    history.add(orders_df, customers_df)

    assert row_multiset(history.clean_orders()) == row_multiset(
        clean_orders(orders_df, customers_df)
    )
    assert (
        stopped
        or versions_before.items() < file_versions(table_dir, "*.parquet").items()
    )


def test_full_load_is_zstd_compressed_and_indexed_per_row(spark, warehouse, tmp_path):
    refunds = [make_refund("R1", "O1", "-1.00", "2025-03-02")]
    orders_df, customers_df, refunds = shop.make_raw_dfs(
        spark, [make_order("O1", make_item(1, "10"))], refunds=refunds
    )
    refunds_with_source_df = refunds.withColumn("src_file", F.lit("refunds.csv"))
    consolidation.load_tables(
        orders_df, customers_df, refunds_with_source_df, warehouse
    )
    OrderHistory(warehouse)

    index_df = order_index.OrderIndex(warehouse).read()
    assert row_multiset(
        index_df.select("first.src_pos", F.size("refund_dates"))
    ) == row_multiset([(1, 0), (None, 1)])
    (parquet_path,) = (tmp_path / "warehouse/orders_clean").rglob("*.parquet")
    assert pq.read_metadata(parquet_path).row_group(0).column(0).compression == "ZSTD"


def test_ledger_looks_up_only_refunded_orders(spark, warehouse, monkeypatch):
    lookup_keys = []

    def spy_mark_by_lookup(orders, active):
        if "order_key" in orders.columns:
            lookup_keys.extend(row.order_key for row in orders.collect())
        return mark_by_lookup(orders, active)

    monkeypatch.setattr("tillbook.plans.history.mark_by_lookup", spy_mark_by_lookup)
    order_rows = [make_order(f"O{i}", make_item(1, "10"), position=i) for i in range(3)]
    refunds = [make_refund("R1", "O1", "-1.00", "2025-03-01")]
    history = OrderHistory(warehouse)
    history.add(*shop.make_raw_dfs(spark, order_rows, refunds=refunds))
    assert lookup_keys == ["#O1"]
    assert history.report().first().net_revenue_eur == 29


def test_first_batch_skips_aggregation_when_index_is_empty(spark, warehouse):
    entries_df = make_df(spark, [("#O1", None, [shop.MARCH_3])], order_index.ENTRY)
    assert "Aggregate" not in final_plan(
        OrderHistory(warehouse)._affected(entries_df, None)
    )


def test_merge_delivery_scans_orders_once(spark, publisher):
    (orders_df, customers_df, refunds_df), (rows_read, counting_filter) = (
        make_file_inputs(spark),
        make_row_counter(spark),
    )
    incremental.merge_delivery(
        orders_df.filter(counting_filter), customers_df, refunds_df, publisher
    )
    assert rows_read.value == len(shop.ORDERS)
    assert row_multiset(publisher.published()) == shop.expected_report_rows()
    assert publisher.warehouse.table(REJECTED_ITEMS).read().count() == 3


def test_history_bootstrap_needs_no_extra_scan_for_row_count_or_dates(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(order_index, "ENTRIES_PER_BUCKET", 1)
    warehouse = Warehouse(spark, str(tmp_path), buckets=1)
    null_date_order = make_order(None, make_item(1, "1"), position=11, created_at=None)
    null_customer_order = make_order(
        "O11", make_item(1, "1"), delivered="2025-03-03", customer_id=None
    )
    consolidation.load_tables(
        *make_file_inputs(spark, [*shop.ORDERS, null_date_order, null_customer_order]),
        warehouse,
    )
    rows_read = count_rows_read(monkeypatch, warehouse.table(ORDERS_CLEAN))

    assert OrderHistory(warehouse).unpublished_days() == [
        shop.MARCH_1,
        shop.MARCH_2,
        shop.MARCH_3,
    ]
    # The 7 clean orders are scanned once each for the ledger, the customer lookup and the index.
    assert rows_read.value == 3 * 7
    assert warehouse.note("order_index")["buckets"] == 10
    lookup_df = warehouse.table(APPLIED_CUSTOMERS).read()
    assert row_multiset(lookup_df) == row_multiset(
        [("C1", "Paris"), ("C2", "Lyon"), ("C4", None)]
    )


def test_customer_updates_apply_to_full_load_orders_with_null_fields(
    spark, publisher, warehouse
):
    orders_with_nulls = [
        make_order(None, make_item(1, "1"), position=11),
        make_order("undated", make_item(1, "2"), position=12, created_at=None),
        make_order(
            "unowned", make_item(1, "4"), position=13, customer_id=None, channel=None
        ),
    ]
    first_batch = shop.ORDERS[:10] + orders_with_nulls
    second_batch = shop.ORDERS[10:] + orders_with_nulls
    updated_customers = [
        make_customer("C1", None),
        make_customer("C3", "Nice"),
        make_customer("C4", None),
        make_customer(None, ""),
    ]
    consolidation.load_tables(*make_file_inputs(spark, first_batch), warehouse)
    incremental.merge_delivery(
        *make_file_inputs(spark, second_batch, updated_customers), publisher
    )

    cumulative_dfs = shop.make_raw_dfs(
        spark, first_batch + second_batch, updated_customers
    )
    assert row_multiset(warehouse.table(ORDERS_CLEAN).read()) == row_multiset(
        clean_orders(*cumulative_dfs[:2])
    )
    assert row_multiset(publisher.published()) == row_multiset(
        summary.summarize_entries(ledger.build_ledger_entries(*cumulative_dfs))
    )


def test_history_bootstraps_from_empty_full_load(spark, warehouse):
    consolidation.load_tables(*make_file_inputs(spark, [], [], []), warehouse)
    assert OrderHistory(warehouse).unpublished_days() == []
