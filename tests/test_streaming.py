"""Tests that streams match batch results regardless of batching, arrival order and restarts."""

import datetime as dt
import os
import random

import pytest
from pyspark.errors import StreamingQueryException

from tests import awkward_data, shop
from tests.helpers import (
    row_multiset,
    connect_duckdb,
    fail_on_call,
    make_order,
    make_refund,
    write_table,
)
from tillbook import cli
from tillbook.plans.history import OrderHistory
from tillbook.queries import streams
from tillbook.queries.catalog import all_queries, sql_for
from tillbook.sinks.warehouse import Table
from tillbook.sources.tables import TABLE_SCHEMAS, RawTables
from tillbook.streaming import orders as order_streams
from tillbook.streaming.runner import Schedule

STREAMED_TABLES = ("raw_orders", "raw_refunds", "input_files")
NUM_PARTS = 3


@pytest.fixture(scope="module")
def tables():
    records_by_table = awkward_data.tables(seed=2)
    for name in STREAMED_TABLES:
        random.Random(0).shuffle(records_by_table[name])
    return records_by_table


@pytest.fixture(scope="module")
def expected(tables, tmp_path_factory):
    connection = connect_duckdb(
        awkward_data.write(tmp_path_factory.mktemp("whole"), tables)
    )
    return lambda query_name: row_multiset(
        connection.execute(sql_for(query_name)).fetchall()
    )


def write_source_files(data_dir, part, **records_by_table):
    for name, records in records_by_table.items():
        write_table(
            records, data_dir / f"{name}.parquet/{part}.parquet", TABLE_SCHEMAS[name]
        )


def write_source_part(data_dir, tables, part):
    write_source_files(
        data_dir,
        part,
        **{name: tables[name][part::NUM_PARTS] for name in STREAMED_TABLES},
    )


@pytest.mark.parametrize(
    ("name", "owner", "step", "call"),
    [
        ("stream_order_files", Table, "replace_load", 3),
        ("stream_clean_orders", OrderHistory, "add", 1),
        ("stream_daily_city_sales", Table, "replace_partitions", 1),
        ("stream_refund_matching", Table, "replace_load", 3),
        ("stream_hourly_order_health", Table, "replace", 1),
    ],
)
def test_stream_handles_out_of_order_data_and_mid_batch_failure(
    spark, tables, expected, tmp_path, monkeypatch, name, owner, step, call
):
    data_dir = tmp_path / "data"

    def run_stream():
        return all_queries()[name](spark, str(data_dir), str(tmp_path))

    write_source_files(data_dir, 0, raw_customers=tables["raw_customers"])
    write_source_part(data_dir, tables, 0)
    run_stream()

    write_source_part(data_dir, tables, 1)
    fail_on_call(monkeypatch, owner, step, call, after=True)
    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        run_stream()

    write_source_part(data_dir, tables, 2)
    assert row_multiset(run_stream()) == expected(name)
    assert row_multiset(run_stream()) == expected(name)


def test_each_rejected_item_is_logged_once(
    spark, tables, expected, tmp_path, warehouse, monkeypatch
):
    write_source_files(
        tmp_path,
        0,
        raw_customers=tables["raw_customers"],
        raw_orders=tables["raw_orders"],
    )
    fail_on_call(monkeypatch, OrderHistory, "add")
    with pytest.raises(StreamingQueryException):
        streams.stream_clean_orders(spark, str(tmp_path), str(tmp_path))
    streams.stream_clean_orders(spark, str(tmp_path), str(tmp_path))
    reject_log_df = warehouse.table(order_streams.REJECT_LOG).read().drop("loaded_by")
    assert row_multiset(reject_log_df) == expected("rejected_items")


def test_backlog_is_processed_in_bounded_micro_batches(
    spark, tables, expected, tmp_path, warehouse
):
    for part in range(NUM_PARTS):
        write_source_part(tmp_path, tables, part)
    raw_orders_df = RawTables(spark, str(tmp_path)).stream("raw_orders", batch_bytes=1)
    query = order_streams.monitor_order_health(
        raw_orders_df, warehouse, Schedule(f"{tmp_path}/progress")
    )
    query.awaitTermination()
    assert query.lastProgress.batchId == NUM_PARTS - 1
    health_df = warehouse.table(order_streams.HOURLY_HEALTH).read().drop("month")
    assert row_multiset(health_df) == expected("stream_hourly_order_health")


def test_refunds_arriving_before_orders_match_within_inclusive_seven_day_window(
    spark, tmp_path
):
    week = dt.timedelta(days=7)
    microsecond = dt.timedelta(microseconds=1)
    delays = {
        "before": -microsecond,
        "at once": dt.timedelta(0),
        "last": week,
        "after": week + microsecond,
    }
    order_times = [dt.datetime(2025, 3, day, 23, 59, 59) for day in range(24, 31)]
    refunds = [
        make_refund(refund_id, str(order_time), None, str(order_time + delay))
        for order_time in order_times
        for refund_id, delay in delays.items()
    ]
    write_source_files(tmp_path, 0, raw_refunds=refunds, raw_orders=[])
    assert streams.stream_refund_matching(spark, str(tmp_path), str(tmp_path)).isEmpty()

    write_source_files(
        tmp_path,
        1,
        raw_orders=[
            make_order(str(order_time), created_at=str(order_time))
            for order_time in order_times
        ],
    )
    matches_df = streams.stream_refund_matching(spark, str(tmp_path), str(tmp_path))
    actual = row_multiset(matches_df.select("refund_id", "delay_seconds"))
    assert actual == row_multiset(
        [("at once", 0), ("last", 604_800)] * len(order_times)
    )


def test_files_landing_in_a_folder_are_ingested_once(
    input_dir, tmp_path, warehouse, configure
):
    configure({"spark.sql.sources.binaryFile.maxLength": "10000"})
    (input_dir / "too_large_to_be_opened.csv").write_text("x" * 20_000)
    command = ["ingest", str(input_dir), warehouse.location, str(tmp_path / "progress")]
    assert cli.main(command) == 0
    # This file is intentionally truncated and has a very old modification time.
    (input_dir / "orders_2025-03-03.json").write_text("[{")
    os.utime(input_dir / "orders_2025-03-03.json", (0, 0))
    assert cli.main(command) == 0
    for empty_filename in ("orders_2025-03-04.json", "notes.txt"):
        (input_dir / empty_filename).touch()
        assert cli.main(command) == 0

    assert warehouse.table(order_streams.LANDED_ORDERS).read().count() == len(
        shop.ORDERS
    )
    quarantined_df = (
        warehouse.table(order_streams.QUARANTINED_FILES).read().drop("loaded_by")
    )
    assert row_multiset(quarantined_df) == row_multiset(
        [("orders_2025-03-03.json", "[{"), ("orders_2025-03-04.json", "")]
    )


def test_stream_with_new_checkpoint_does_not_overwrite_earlier_loads(
    input_dir, tmp_path, warehouse
):
    other_dir = shop.write_input_folder(tmp_path / "other", shop.ORDERS[:1])
    for folder in (input_dir, other_dir):
        assert (
            cli.main(["ingest", str(folder), warehouse.location, f"{folder}-progress"])
            == 0
        )
    assert (
        warehouse.table(order_streams.LANDED_ORDERS).read().count()
        == len(shop.ORDERS) + 1
    )
