"""Test the business rules that transform raw records into the daily report."""

from decimal import Decimal

import pytest

from tests import awkward_data, shop
from tests.helpers import (
    row_multiset,
    make_customer,
    make_item,
    make_order,
    make_refund,
)
from tillbook.operators import cleaning, ledger, summary
from tillbook.operators.cleaning import DedupPolicy
from tillbook.operators.customers import active_customers
from tillbook.operators.refunds import attribute_refunds
from tillbook.reports import audits, sales


def run_clean_orders(spark, orders, *columns, policy=DedupPolicy.FIRST_VALID):
    orders_df, customers_df, _ = shop.make_raw_dfs(spark, orders)
    return row_multiset(
        cleaning.clean_orders(orders_df, customers_df, policy).select(*columns)
    )


@pytest.fixture(scope="module")
def awkward(spark):
    tables = awkward_data.tables(seed=1)
    return shop.make_raw_dfs(
        spark, tables["raw_orders"], tables["raw_customers"], tables["raw_refunds"]
    )


@pytest.mark.parametrize("policy", DedupPolicy)
def test_report_matches_expected_for_each_dedup_policy(raw, policy):
    orders_df, customers_df, refunds_df = raw
    report_df = summary.daily_city_sales(
        cleaning.clean_orders(orders_df, customers_df, policy), refunds_df
    )
    assert row_multiset(report_df) == shop.expected_report_rows(policy)


def test_ledger_summary_matches_expected_report(raw):
    report_df = summary.summarize_entries(ledger.build_ledger_entries(*raw))
    assert row_multiset(report_df) == shop.expected_report_rows()
    assert summary.drop_null_keys(report_df).count() == 3
    sorted_cities = [row.city for row in summary.sort_summary(report_df).collect()]
    assert sorted_cities == [None, "Lyon", "Paris", "Paris"]


def test_every_refund_has_attribution_outcome(raw):
    orders_df, customers_df, refunds_df = raw
    attributed_df = attribute_refunds(
        refunds_df, cleaning.clean_orders(orders_df, customers_df)
    )
    assert dict(attributed_df.select("refund_id", "outcome").collect()) == {
        **dict.fromkeys(["R1", "R2", "R3"], "counted"),
        "R4": "no_sales",
        "R5": "no_clean_order",
        "R6": "null_key",
    }


def test_rejected_items_keep_their_position(raw):
    rejected_df = cleaning.rejected_items(raw[0]).select(
        "order_id", "item_pos", "unit_price"
    )
    assert row_multiset(rejected_df) == row_multiset(
        [("O2", 2, -3), ("O2", 3, 0), ("O7", 1, -1)]
    )


def test_dedup_keeps_first_record_by_file_then_numeric_position(spark):
    orders = [
        make_order("O1", make_item(1, "1"), delivered="2025-03-02", position=1),
        make_order("O1", make_item(2, "1"), position=10),
        make_order("O1", make_item(3, "1"), position=9),
    ]
    assert run_clean_orders(spark, orders, "items_sold") == row_multiset([(3,)])


def test_later_duplicate_does_not_replace_order_with_inactive_customer(spark):
    orders = [
        make_order("O1", make_item(1, "1"), customer_id="C3"),
        make_order("O1", make_item(2, "1"), position=2),
    ]
    assert not run_clean_orders(spark, orders, "order_id")
    assert run_clean_orders(
        spark, orders, "items_sold", policy="merge_items"
    ) == row_multiset([(2,)])


def test_null_order_ids_are_deduplicated_and_match_no_refunds(spark):
    orders = [
        make_order(None, make_item(1, "5")),
        make_order(None, make_item(1, "7"), position=2),
    ]
    raw_dfs = shop.make_raw_dfs(
        spark, orders, refunds=[make_refund("R1", None, "-1.00", "2025-03-01")]
    )
    assert row_multiset(
        summary.summarize_entries(ledger.build_ledger_entries(*raw_dfs))
    ) == row_multiset([(shop.MARCH_1, "Paris", "web", 0, 1, 1, 5, 0, 5)])


def test_quantities_are_not_validated(spark):
    orders = [
        make_order(
            "O1",
            make_item(None, "9"),
            make_item(-2, "0.3333"),
            None,
            make_item(5, None),
        )
    ]
    assert run_clean_orders(
        spark, orders, "items_sold", "total_amount"
    ) == row_multiset([(-2, Decimal("-0.6666"))])


def test_merge_items_nulls_overflowing_quantity_and_rounds_total(spark):
    orders = [
        make_order("O1", make_item(2**31 - 1, "0.0025"), position=position)
        for position in (1, 2)
    ]
    merged = run_clean_orders(
        spark, orders, "items_sold", "total_amount", policy="merge_items"
    )
    assert merged == row_multiset([(None, Decimal("10737418.24"))])


def test_customer_dedup_uses_min_city_of_active_rows(spark):
    rows = [
        make_customer("C1", "Agde", is_active=False),
        make_customer("C1", None),
        make_customer("C1", "Évry"),
        make_customer("C1", "Zonza"),
        make_customer("C2", "Lyon", is_active=None),
    ]
    assert row_multiset(
        active_customers(shop.make_raw_dfs(spark, customers=rows)[1])
    ) == row_multiset([("C1", "Zonza")])


def test_report_is_independent_of_partitioning_and_ansi_mode(awkward, configure):
    expected = row_multiset(
        summary.summarize_entries(ledger.build_ledger_entries(*awkward))
    )
    configure(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.ansi.enabled": "false",
        }
    )
    repartitioned_dfs = (df.repartition(7) for df in awkward)
    assert (
        row_multiset(
            summary.summarize_entries(ledger.build_ledger_entries(*repartitioned_dfs))
        )
        == expected
    )


def test_revenue_bridge_and_complete_ledger_reconcile(awkward):
    bridge = dict(audits.revenue_bridge(*awkward).collect())
    categories = (
        "unpaid",
        "invalid_price",
        "duplicate",
        "no_active_customer",
        "undated",
        "gross",
    )
    assert sum(bridge[name] for name in categories) == bridge["all_items"]
    assert (
        bridge["net"]
        == bridge["gross"] + bridge["all_refunds"] - bridge["refunds_left_out"]
    )

    daily_rows = sales.complete_daily_ledger(
        ledger.build_ledger_entries(*awkward, orphans=True)
    ).collect()
    assert sum(row.refund_rows for row in daily_rows) == awkward[2].count()
    assert sum(row.refunds_eur for row in daily_rows) == bridge["all_refunds"]
