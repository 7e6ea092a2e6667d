"""Check reports against hand-calculated results for small synthetic boundary cases."""

from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal
from typing import NamedTuple

import pytest

from tests import awkward_data, shop
from tests.helpers import (
    row_multiset,
    make_customer,
    make_item,
    make_order,
    make_refund,
)
from tillbook.queries.catalog import all_queries
from tillbook.schemas import MONEY_MEASURES


class Example(NamedTuple):
    """Input tables and the expected result as semicolon-delimited text with a header row."""

    tables: dict[str, list[dict]]
    result: str


def make_raw_tables(*orders, refunds=(), customers=shop.CUSTOMERS):
    numbered_orders = [
        order | {"src_pos": position} for position, order in enumerate(orders, 1)
    ]
    return {
        "raw_orders": numbered_orders,
        "raw_customers": customers,
        "raw_refunds": list(refunds),
    }


def make_sale(order_id, price, time="03-01", customer_id="C1", **fields):
    created_at = time and f"2025-{time}"
    return make_order(
        order_id,
        make_item(1, price),
        created_at=created_at,
        customer_id=customer_id,
        **fields,
    )


def make_example_refund(order_id, amount, time="03-01", refund_id="R", reason="late"):
    return make_refund(refund_id, order_id, amount, time and f"2025-{time}", reason)


def make_export_row(
    city, net="9", customers=1, path="daily_summary_20250301.csv", channel="web"
):
    amounts = dict(
        zip(MONEY_MEASURES, (Decimal(10), Decimal(-1), net and Decimal(net)))
    )
    counts = {"orders_count": 1, "unique_customers": customers, "items_sold": 1}
    return (
        {"path": path, "date": shop.MARCH_1, "city": city, "channel": channel}
        | counts
        | amounts
    )


def input_files(contents):
    return {
        "input_files": [
            {"path": path, "content": text} for path, text in contents.items()
        ]
    }


SHOP_TABLES = {
    "raw_orders": shop.ORDERS,
    "raw_customers": shop.CUSTOMERS,
    "raw_refunds": shop.REFUNDS,
}
FIFTH_WEEK = {
    "twice": "20",
    "above": "20.0001",
    "half": "5",
    "below": "4.9999",
    "none": "0",
}

EXAMPLES = {
    "stage_counts": Example(
        SHOP_TABLES,
        """stage;row_count
        customer_rows;5
        active_customer_rows;4
        active_customers;3
        order_copies;12
        paid_copies;11
        rejected_items;3
        valid_copies;9
        duplicates_removed;1
        clean_orders;6
        refund_rows;6
        summary_rows;4
        summary_dates;2""",
    ),
    "order_dispositions": Example(
        make_raw_tables(
            make_sale("O1", "1", payment_status="PAID"),
            make_sale("O1", "0"),
            make_sale("O1", "1", customer_id="C3"),
            make_sale("O1", "1"),
            make_sale(None, "1", None),
            make_sale(None, "1", customer_id="C9"),
            make_sale("O2", "1", customer_id=None),
        ),
        """src_pos;disposition;first_pos
        1;unpaid;None
        2;no_valid_item;None
        3;inactive_customer;None
        4;duplicate;3
        5;kept;None
        6;duplicate;5
        7;unknown_customer;None""",
    ),
    "duplicate_order_report": Example(
        make_raw_tables(
            *[make_sale("same", "1"), make_sale(None, "1")] * 2,
            make_sale("text", "1", "03-01"),
            make_sale(
                "text", "1", "03-01 00:00:00", channel=None, delivered="2025-03-02"
            ),
            make_order("empty"),
            make_order("empty", payment_status=None) | {"items": None},
        ),
        """order_id;copies;paid_copies;files;channel_differs;time_differs;items_differ
        same;2;2;1;False;False;False
        text;2;2;2;True;True;False
        empty;2;1;1;False;False;True""",
    ),
    "dedup_policy_impact": Example(
        make_raw_tables(
            *[make_sale("O1", "1.0025")] * 2,
            make_sale("O2", "3", None, payment_status="pending"),
            make_sale("O2", "3", None),
        ),
        """date;policy;orders;items_sold;gross_eur;gross_change_eur
        2025-03-01;first_valid;1;1;1.0025;0.0000
        2025-03-01;first_raw;1;1;1.0025;0.0000
        2025-03-01;merge_items;1;2;2.0100;1.0075
        None;first_valid;1;1;3.0000;0.0000
        None;first_raw;0;0;0.0000;-3.0000
        None;merge_items;1;1;3.0000;0.0000""",
    ),
    "late_arrival_profile": Example(
        make_raw_tables(
            make_sale("O1", "1", delivered="2025-02-28"),
            make_sale("O2", "2", "03-01 23:59:59-05:00"),
            make_sale(None, "3"),
            make_sale("O4", "4", delivered="2025-03-31"),
            make_sale("O2", "9", delivered="2025-03-31"),
            make_sale("O5", "9", delivered="2025-02-30"),
        ),
        """days_late;orders;gross_eur;orders_so_far;share_complete
        -1;1;1.0000;1;0.25
        0;2;5.0000;3;0.75
        30;1;4.0000;4;1.0""",
    ),
    "suspected_double_orders": Example(
        make_raw_tables(
            make_sale("O1", "1", "03-01 23:55:00"),
            make_sale("O3", "1", "03-02 00:05:00", channel="app"),
            make_order(
                "O2",
                make_item(5, "0", "B"),
                make_item(1, "1"),
                created_at="2025-03-02 00:05:00",
            ),
            make_sale("O4", "1", "03-02 00:15:00.000001"),
            make_order(
                "O5",
                make_item(1, "1"),
                make_item(1, "1"),
                created_at="2025-03-02 00:15:01",
            ),
        ),
        """order_id;previous_order_id
        O2;O1
        O3;O2""",
    ),
    "check_export_invariants": Example(
        {
            "legacy_export": [
                make_export_row("cent", "9.01"),
                make_export_row("over", "9.0101"),
            ],
            "migrated_export": [
                make_export_row(None),
                make_export_row("nulls", None, channel=None),
                make_export_row(
                    "two", customers=2, path="daily_summary_20250302/a.csv"
                ),
            ],
        },
        """side;city;rule
        legacy;over;net_mismatch
        migrated;nulls;missing_value
        migrated;two;too_many_customers
        migrated;two;wrong_file""",
    ),
    "unreadable_csv_values": Example(
        input_files(
            {
                "refunds.csv": 'amount,created_at\n -1.005 ,2025-02-29\n"1,5",\n1e2\n1e2\n',
                "customers.csv": "is_active\n YES \nmaybe\n",
            }
        ),
        """column_name;value;records
        created_at;2025-02-29;1
        amount;1,5;1
        amount;1e2;2
        is_active;maybe;1""",
    ),
    "two_grain_summary": Example(
        SHOP_TABLES,
        """date;city;channel;orders_count;items_sold;gross_revenue_eur;refunds_eur;net_revenue_eur
        2025-03-01;Paris;web;3;4;35.50;-6.25;29.25
        2025-03-01;Paris;app;1;None;None;0.00;None
        2025-03-01;Lyon;app;2;7;22.00;0.00;22.00
        2025-03-01;None;web;1;None;None;0.00;None
        2025-03-02;Paris;web;1;2;11.00;-2.00;9.00""",
    ),
    "uncleaned_summary": Example(
        make_raw_tables(
            make_sale("O1", "-3", customer_id="C3", payment_status="failed"),
            make_sale("O1", "10", customer_id="C3"),
            make_sale("O2", None),
            make_sale("O3", "1", customer_id="C9"),
            refunds=[make_example_refund("O1", "-1"), make_example_refund("O3", "-1")],
        ),
        """city;orders_count;unique_customers;items_sold;gross_revenue_eur;refunds_eur
        Nice;2;1;2;7.00;-2.00
        Paris;1;1;1;None;0.00
        None;1;1;None;None;0.00""",
    ),
    "summarize_one_delivery": Example(
        input_files(
            {
                "a/orders_2025-03-01.json": shop.orders_to_json(
                    [make_sale("O1", "2"), make_sale("O2", "5", "02-28")]
                ),
                "b/orders_2025-03-01.json": shop.orders_to_json(
                    [make_sale("O1", "2"), make_sale("O2", "9")]
                ),
                "a/orders_2025-03-02.json": shop.orders_to_json([make_sale("O3", "9")]),
                "customers.csv": "customer_id,city,is_active\nC1,Paris,t",
                "refunds.csv": "order_id,amount,created_at\nO2,-1,2025-03-01\nO3,-9,2025-03-01",
            }
        ),
        """date;orders_count;items_sold;gross_revenue_eur;refunds_eur
        2025-02-28;1;1;5.00;0.00
        2025-03-01;1;2;4.00;-1.00""",
    ),
    "summary_preview": Example(
        make_raw_tables(
            *(
                make_sale(f"O{n}", "1", channel=chr(ord("é") + n) if n else None)
                for n in range(51)
            )
        ),
        "position;channel\n1;None"
        + "".join(f"\n{n + 1};{chr(ord('é') + n)}" for n in range(1, 50)),
    ),
    "monthly_sales_cube": Example(
        make_raw_tables(
            make_sale("O1", "0.005", "03-31", "C4"),
            make_sale("O2", "0.005", "04-01", "C4"),
            refunds=[make_example_refund("O1", "-1", "03-31")],
        ),
        "level;month;orders_count;unique_customers;net_revenue_eur"
        + "".join(
            f"\n{level};2025-0{month}-01;1;1;0.01"
            for level in range(4)
            for month in (3, 4)
        )
        + "".join(f"\n{level};None;2;1;0.01" for level in range(4, 8)),
    ),
    "rolling_week_by_city": Example(
        make_raw_tables(
            make_sale("O1", "1", "02-26"),
            make_sale(None, "2", "02-28"),
            make_sale("O3", "4", "03-05"),
        ),
        """date;orders_7d;customers_7d;gross_7d_eur;gross_month_to_date_eur
        2025-02-26;1;1;1.00;1.00
        2025-02-27;1;1;1.00;1.00
        2025-02-28;2;1;3.00;3.00
        2025-03-01;2;1;3.00;0.00
        2025-03-02;2;1;3.00;0.00
        2025-03-03;2;1;3.00;0.00
        2025-03-04;2;1;3.00;0.00
        2025-03-05;2;1;6.00;4.00""",
    ),
    "daily_revenue_anomalies": Example(
        make_raw_tables(
            *(
                make_sale(f"{city} {time}", price, time, city)
                for city, last_price in FIFTH_WEEK.items()
                for time, price in zip(
                    ("03-01", "03-08", "03-15", "03-22", "03-29"),
                    ("4", "16", "10", "10", last_price),
                )
            ),
            customers=[make_customer(city, city) for city in FIFTH_WEEK],
        ),
        """city;gross_eur;baseline_eur;direction
        above;20.0001;10.000000;high
        below;4.9999;10.000000;low
        none;0.0000;10.000000;low""",
    ),
    "city_spelling_variants": Example(
        make_raw_tables(
            *(make_sale(f"O{n}", "1", None, f"C{n % 4}") for n in range(6)),
            customers=[
                make_customer(f"C{n}", city)
                for n, city in enumerate(["évry", "Évry", "ÉVRY ", "Evry"])
            ],
        ),
        """city;main_spelling;orders
        évry;Évry;2
        Évry;Évry;2
        ÉVRY ;Évry;1""",
    ),
    "net_revenue_by_order_date": Example(
        make_raw_tables(
            *(
                make_sale(order_id, "0.335", customer_id="C4")
                for order_id in ("O1", "O2", None)
            ),
            refunds=[
                make_example_refund("O1", "-1", None),
                make_example_refund("O1", "-1", "04-01"),
                make_example_refund("O2", None),
                make_example_refund(None, "-9"),
            ],
        ),
        """date;city;orders;refunded_orders;gross_revenue_eur;refunds_eur;net_revenue_eur
        2025-03-01;None;3;2;1.01;-2.00;-1.00""",
    ),
    "over_refunded_orders": Example(
        make_raw_tables(
            make_sale("even", "5"),
            make_sale("hair", "4.9999"),
            make_sale("undated", "5"),
            refunds=[
                make_example_refund("even", "-5"),
                make_example_refund("hair", "-9", "03-02"),
                make_example_refund("hair", "5", "03-02"),
                make_example_refund("hair", "-1", "03-03", "other"),
                make_example_refund("undated", "-6", None),
            ],
        ),
        """order_id;refund_rows;refund_ids;balance;exceeded_at
        hair;3;2;-0.0001;2025-03-03 00:00:00
        undated;1;1;-1.0000;None""",
    ),
    "refund_reasons_and_delays": Example(
        make_raw_tables(
            make_sale("O1", "1", "03-02"),
            refunds=[
                *(
                    make_example_refund("O1", "-1", f"03-{day:02}")
                    for day in range(1, 11)
                ),
                make_example_refund("O1", None, None, reason=None),
                make_example_refund("O9", "-1"),
            ],
        ),
        """reason;refund_rows;orders;refunds_eur;same_day_rows;median_delay_days;p90_delay_days
        late;10;1;-10.00;1;3;7
        None;1;1;0.00;0;None;None""",
    ),
    "duplicate_refund_report": Example(
        make_raw_tables(
            refunds=[
                *(
                    make_example_refund("O1", amount, refund_id="R1")
                    for amount in ("-5", "2", "-2", None)
                ),
                *[make_example_refund("O1", "-3", refund_id="R2")] * 2,
                make_example_refund("O1", "-3", refund_id="R3"),
            ]
        ),
        """refund_id;copies;amount_differs;refunds_eur;excess_eur
        R1;4;True;-5.00;-3.00
        R2;2;False;-6.00;-3.00""",
    ),
    "top_skus_by_city": Example(
        make_raw_tables(
            make_order(
                None,
                *(make_item(1, "2", sku) for sku in [*"aJIHGFEDCB", "é", "é", None]),
            )
        ),
        "position;sku;revenue_eur;orders\n1;é;4.0000;1"
        + "".join(
            f"\n{position};{sku};2.0000;1"
            for position, sku in enumerate("BCDEFGHIJ", 2)
        ),
    ),
    "sku_net_revenue": Example(
        make_raw_tables(
            make_order(
                "O1",
                make_item(1, "1", "A"),
                make_item(1, "1", None),
                make_item(1, "0", "X"),
            ),
            make_order("O2", make_item(1, "2", "B"), make_item(-1, "2", "C")),
            refunds=[
                make_example_refund("O1", "-0.01"),
                make_example_refund("O2", "-5"),
            ],
        ),
        """sku;units;gross_eur;refunds_eur;net_eur
        A;1;1.0000;-0.01;0.9900
        None;1;1.0000;-0.01;0.9900
        B;1;2.0000;0.00;2.0000
        C;-1;-2.0000;0.00;-2.0000""",
    ),
    "price_outliers": Example(
        make_raw_tables(
            make_order(
                "O1",
                *(
                    make_item(2, p)
                    for p in ("0.1999", "0.2", "2", "3", "20", "20.0001")
                ),
            )
        ),
        """item_pos;median_price;excess_eur
        1;2.0000;-3.6002
        6;2.0000;36.0002""",
    ),
    "reprice_rejected_items": Example(
        make_raw_tables(
            make_sale("early", "0", "02-28"),
            make_sale("O2", "3"),
            make_order(
                "same", make_item(2, "-1"), make_item(1, "2.5"), created_at="2025-03-01"
            ),
            make_sale("O4", "9", "03-01 00:00:00.000001"),
            make_sale("late", None, "04-30", "C9"),
            make_sale("undated", "0", None),
        ),
        """order_id;last_price;lost_eur
        early;None;None
        same;2.5000;5.0000
        late;9.0000;9.0000
        undated;None;None""",
    ),
    "customer_value": Example(
        make_raw_tables(
            make_sale("O1", "1.995"),
            make_sale("O2", "3.004", None, "C2"),
            refunds=[make_example_refund("O2", "-1", None)],
        ),
        """customer_id;city;orders;first_date;net_eur;value_rank
        C1;Paris;1;2025-03-01;2.00;1
        C2;Lyon;1;None;2.00;1
        C4;None;0;None;0.00;3""",
    ),
    "weekly_cohort_retention": Example(
        make_raw_tables(
            make_sale("O1", "1", "03-03"),
            make_sale("O2", "1", "03-09"),
            make_sale("O3", "1", "03-02 23:59:59"),
            make_sale("O4", "1", "02-24", "C2"),
            make_sale("O5", "1", "03-03", "C4"),
        ),
        """cohort_week;weeks_since;cohort_size;customers;orders;retention
        2025-02-24;0;2;2;2;1.0
        2025-02-24;1;2;1;2;0.5
        2025-03-03;0;1;1;1;1.0""",
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory, request):
    """Run the selected examples concurrently and return their futures, keyed by query name."""

    def run_example(name, data_dir):
        awkward_data.write(data_dir, EXAMPLES[name].tables)
        return all_queries()[name](spark, str(data_dir)).collect()

    selected_tests = (
        test for test in request.session.items if test.function is test_worked_example
    )
    query_names = [test.callspec.params["name"] for test in selected_tests]
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {
            name: pool.submit(run_example, name, tmp_path_factory.mktemp(name))
            for name in query_names
        }


@pytest.mark.parametrize("name", EXAMPLES)
def test_worked_example(results, name):
    columns, *expected = (
        line.lstrip().split(";") for line in EXAMPLES[name].result.split("\n")
    )
    actual = (
        [str(row[column]) for column in columns] for row in results[name].result()
    )
    assert row_multiset(actual) == row_multiset(expected)
