"""Tests for the physical plan properties required to run at scale."""

import datetime as dt
import json
import re

import pytest
from pyspark.sql import functions as F

from tests import shop
from tests.helpers import row_multiset, final_plan, make_df
from tillbook.models import refund_risk
from tillbook.operators import cleaning, ledger, summary
from tillbook.operators.customers import active_customers
from tillbook.operators.joins import skew_aware_join
from tillbook.operators.shaping import filter_valid_dates
from tillbook.plans import consolidation
from tillbook.plans.history import OrderHistory
from tillbook.plans.incremental import apply_incremental_load
from tillbook.plans.order_index import ENTRY
from tillbook.plans.publishing import Publisher
from tillbook.reports import baskets, drafts
from tillbook.schemas import CSV_COLUMNS, SUMMARY
from tillbook.sinks.daily_csv import export_days
from tillbook.sinks.warehouse import Warehouse
from tillbook.sources import order_files
from tillbook.sources.csv_files import parse_csv_files
from tillbook.sources.deliveries import Delivery
from tillbook.sources.tables import RawTables
from tillbook.storage.scratch import stage

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
PARTITION_FILTER_PATTERN = r"PartitionFilters: \[[^\]]*date#\d+ = 2025-03-02"


@pytest.fixture
def tables(spark, data_root):
    return RawTables(spark, str(data_root / "sf0.001"))


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_skew_aware_join_splits_skewed_partition(spark, configure, how):
    configure(
        {
            **NO_BROADCAST_CONF,
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id % 2000) AS key", "xxhash64(id) AS value"
    )
    lookup_df = skewed_df.filter("key < 1000").groupBy("key").count()
    aggregated_df = (
        skew_aware_join(skewed_df, lookup_df, ["key"], how).groupBy("key").max()
    )
    assert "skew=true" in final_plan(aggregated_df)


def test_report_scans_orders_once_and_does_not_shuffle_items(tables, configure):
    configure({**NO_BROADCAST_CONF, "spark.sql.maxMetadataStringLength": "1000"})
    entries_df = ledger.build_ledger_entries(
        tables.read("raw_orders"), tables.customers, tables.refunds
    )
    plan = final_plan(summary.summarize_entries(entries_df))

    assert plan.count("raw_orders.parquet") == 1
    assert "EqualNullSafe(payment_status,paid)" in plan
    assert not re.search(
        "sku|email|reason|Python|Cartesian|NestedLoop|SinglePartition", plan
    )
    assert not re.search(r"explode\((items|filter|_extract)", plan)
    # Orders and refunds are each shuffled once by order_id, after partial aggregation.
    assert (
        len(re.findall(r"hashpartitioning\(order_id#\d+, \d+\).*\n.*partial_", plan))
        == 2
    )
    assert plan.count("Exchange ") == 8


def test_large_order_file_is_cast_to_schema_by_multiple_tasks(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"})
    content = json.dumps([{"order_id": f"O{position}"} for position in range(1, 5001)])
    files_df = make_df(
        spark, [("orders_2025-03-01.json", content)], "path string, content string"
    )
    parsed_df = order_files.parse_order_files(files_df)
    assert len(parsed_df.inputFiles()) > 2
    assert row_multiset(parsed_df.select("src_pos", "order_id")) == row_multiset(
        [(n, f"O{n}") for n in range(1, 5001)]
    )


def test_single_day_report_prunes_order_and_refund_partitions(
    spark, input_dir, warehouse
):
    consolidation.load(Delivery.from_folder(spark, str(input_dir)), warehouse)
    report_df = consolidation.summarize_stored(warehouse, [dt.date(2025, 3, 2)])
    assert len(re.findall(PARTITION_FILTER_PATTERN, final_plan(report_df))) == 2


def test_single_day_run_filters_orders_before_totals_and_deduplication(tables):
    entries_df = ledger.build_ledger_entries_for_days(
        tables.read("raw_orders"), tables.customers, tables.refunds, [shop.MARCH_2]
    )
    downstream_plan, upstream_plan = final_plan(entries_df).split("LeftSemi")
    assert (
        "partial_min(struct(src_file" in downstream_plan
        and "aggregate(" in downstream_plan
    )
    assert "lambdafunction" not in upstream_plan


def test_restatement_scans_only_requested_date_partitions(spark, raw, publisher):
    apply_incremental_load(raw[0], raw[2], raw[1], publisher, "one")
    plan = final_plan(OrderHistory(publisher.warehouse).report([shop.MARCH_2]))
    assert (
        len(re.findall(PARTITION_FILTER_PATTERN, plan)) == plan.count("FileScan") == 2
    )


def test_bucketed_order_index_is_not_shuffled_in_join(spark, raw, tmp_path, configure):
    configure(NO_BROADCAST_CONF)
    apply_incremental_load(
        raw[0], raw[2], raw[1], Publisher(Warehouse(spark, tmp_path, buckets=3)), "one"
    )

    history = OrderHistory(
        Warehouse(spark, tmp_path, "with_another_bucket_count", buckets=5)
    )
    plan = final_plan(
        history._affected(make_df(spark, [("#O1", None, [shop.MARCH_3])], ENTRY), None)
    )
    assert plan.count("Exchange ") == 1
    assert "3 out of 3" in plan and "out of 5" not in plan
    assert row_multiset(history.report()) == shop.expected_report_rows()


@pytest.mark.parametrize("draft", [drafts.uncleaned_summary, drafts.two_grain_summary])
def test_draft_reports_scan_raw_orders_once(tables, configure, monkeypatch, draft):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plans = []
    monkeypatch.setattr(
        drafts, "stage", lambda df: plans.append(final_plan(df)) or stage(df)
    )
    plans.append(
        final_plan(draft(tables.read("raw_orders"), tables.customers, tables.refunds))
    )
    assert "".join(plans).count("raw_orders.parquet") == 1


def test_large_basket_is_expanded_by_multiple_tasks(spark):
    basket = (0, 1, [], [f"{i:04}" for i in range(2000)])
    schema = "set_id long, weight long, prefix array<string>, skus array<string>"
    itemsets_df = make_df(spark, [basket], schema)
    extended_df = baskets._extend_prefixes(itemsets_df).withColumn(
        "task", F.spark_partition_id()
    )
    skus_per_task = [
        total
        for _, total in extended_df.groupBy("task").agg(F.sum(F.size("skus"))).collect()
    ]
    assert sum(skus_per_task) == 2000 * 1999 // 2 > 2.5 * max(skus_per_task)


def test_each_file_is_parsed_once(tables, monkeypatch):
    files_df = tables.read("input_files")
    monkeypatch.setattr(order_files, "stage", final_plan)
    assert order_files.parse_order_files(files_df).count("from_json") == 1
    assert (
        final_plan(parse_csv_files(files_df, CSV_COLUMNS)).count(
            "regexp_extract_all(content"
        )
        == 1
    )
    assert "regexp" not in final_plan(active_customers(Delivery(files_df).customers))


def test_date_filter_does_not_reparse_timestamps(tables):
    assert final_plan(filter_valid_dates(tables.refunds)).count("regexp_extract") == 1


def test_order_totals_need_no_shuffle(tables):
    assert "Exchange" not in final_plan(cleaning.with_totals(tables.read("raw_orders")))


def test_export_job_count_is_independent_of_date_count(spark, tmp_path):
    def count_export_jobs(num_days):
        days = [
            dt.date(2025, 1, 1) + dt.timedelta(offset) for offset in range(num_days)
        ]
        sc = spark.sparkContext
        job_group = f"export of {num_days} days"
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        export_days(
            make_df(spark, [{"date": day} for day in days], SUMMARY), str(tmp_path)
        )
        sc.setLocalProperty("spark.jobGroup.id", None)
        return len(sc.statusTracker().getJobIdsForGroup(job_group))

    assert 0 < count_export_jobs(2) == count_export_jobs(40)


def test_refund_model_does_not_stage_raw_feature_tokens(raw, monkeypatch):
    staged_dfs = []
    monkeypatch.setattr(
        refund_risk, "stage", lambda df: staged_dfs.append(stage(df)) or staged_dfs[-1]
    )
    refund_risk.predict_refund_risk(
        cleaning.clean_baskets(*raw[:2]), raw[2], shop.MARCH_2
    )
    staged_text = str([df.collect() for df in staged_dfs])
    assert "web" in staged_text and "channel=web" not in staged_text
