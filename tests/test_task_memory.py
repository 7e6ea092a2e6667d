"""Tests that no task buffers all rows for a hot customer key or keeps per-order state."""

import re

import pytest

from tests import shop
from tests.helpers import row_multiset, final_plan, make_item, make_order, write_table
from tillbook.operators import cleaning
from tillbook.queries import products, sales, steps
from tillbook.sources.tables import TABLE_SCHEMAS, RawTables


@pytest.fixture
def data_dir(tmp_path, configure):
    """Write the sample shop data as Parquet tables and disable automatic broadcast joins."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    configure({"spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "0"})
    tables = {
        "raw_orders": shop.ORDERS,
        "raw_customers": shop.CUSTOMERS,
        "raw_refunds": shop.REFUNDS,
    }
    for name, records in tables.items():
        write_table(records, tmp_path / f"{name}.parquet", TABLE_SCHEMAS[name])
    return str(tmp_path)


def operators_after_customer_join(plan):
    """Return the plan fragment between the customer hash join and the next shuffle."""
    downstream_plan, _ = re.split(r"ShuffledHashJoin \[hash\(customer_id", plan)
    return downstream_plan.rpartition("Exchange ")[2]


def test_top_skus_keeps_no_per_order_state(spark, data_dir):
    plan = final_plan(products.top_skus_by_city(spark, data_dir))
    assert "order_id" not in operators_after_customer_join(plan)
    assert "count(distinct" not in plan


def test_is_repeat_ignores_earlier_invalid_lines(spark):
    order = make_order(
        None,
        make_item(1, "0"),
        make_item(1, "2"),
        make_item(1, "2", "B"),
        None,
        make_item(1, "3"),
    )
    lines_df = cleaning.clean_order_lines(
        *shop.make_raw_dfs(spark, [order])[:2], mark_repeats=True
    )
    assert row_multiset(lines_df.select("item_pos", "is_repeat")) == row_multiset(
        [(2, False), (3, False), (5, True)]
    )


def test_dedup_of_heavily_duplicated_orders_keeps_first_copy_and_count(
    spark, monkeypatch
):
    monkeypatch.setattr(cleaning, "_FEW_COPIES", 2)
    order_ids = ["O1"] * 5 + [None] * 4 + ["O2"] * 2 + ["O3"]
    orders = [
        make_order(order_id, make_item(n, "1"), position=9 - n // 2)
        for n, order_id in enumerate(order_ids)
    ]
    raw_orders_df = shop.make_raw_dfs(spark, orders)[0]
    assert row_multiset(
        zip(map(str, cleaning.dedup_wide_orders(raw_orders_df).collect()))
    ) == row_multiset(zip(map(str, cleaning.dedup_orders(raw_orders_df).collect())))


def test_merged_orders_are_not_sorted_in_customer_join_stage(spark, data_dir):
    raw_tables = RawTables(spark, data_dir)
    merged_df = cleaning.clean_orders(
        raw_tables.orders, raw_tables.customers, cleaning.DedupPolicy.MERGE_ITEMS
    )
    assert "Sort" not in operators_after_customer_join(final_plan(merged_df))


def test_order_dimensions_are_not_aggregated_in_customer_join_stage(spark, data_dir):
    plan = final_plan(steps.distinct_order_dims(spark, data_dir))
    assert "Aggregate" not in operators_after_customer_join(plan)


def test_sales_cube_does_not_expand_customer_ids_across_grouping_sets(spark, data_dir):
    plan = final_plan(sales.monthly_sales_cube(spark, data_dir))
    assert "Expand" in plan and not re.search("Expand .*customer_id", plan)
