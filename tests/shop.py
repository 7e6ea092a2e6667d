"""A small synthetic shop dataset and its hand-computed report. Each order exercises one rule."""

import csv
import datetime as dt
import json
from decimal import Decimal
from itertools import groupby
from pathlib import Path

from tests.helpers import (
    row_multiset,
    make_customer,
    make_df,
    make_item,
    make_order,
    make_refund,
)
from tillbook import schemas

MARCH_1, MARCH_2, MARCH_3 = (dt.date(2025, 3, day) for day in (1, 2, 3))

CUSTOMERS = [
    make_customer("C1", "Paris"),
    make_customer("C2", "Lyon"),
    make_customer("C2", "Lyon"),
    make_customer("C3", "Nice", is_active=False),
    make_customer("C4", None),
]

_LYON_ORDER_FIELDS = {
    "customer_id": "C2",
    "channel": "app",
    "created_at": "2025-03-01 12:00:00",
}
ORDERS = [
    make_order("O1", make_item(2, "10.00"), make_item(1, "5.50", "B"), position=1),
    make_order(
        "O2",
        make_item(1, "10.00"),
        make_item(1, "-3.00", "B"),
        make_item(4, "0.00", "C"),
        position=2,
    ),
    make_order("O3", make_item(3, "2.00"), position=3, **_LYON_ORDER_FIELDS),
    make_order("O3", make_item(3, "2.00"), position=4, **_LYON_ORDER_FIELDS),
    make_order(
        "O4",
        make_item(1, "10.00"),
        position=5,
        payment_status="pending",
        **_LYON_ORDER_FIELDS,
    ),
    make_order("O5", make_item(1, "10.00"), position=6, customer_id="C3"),
    make_order("O6", make_item(1, "10.00"), position=7, customer_id="C9"),
    make_order("O7", make_item(1, "-1.00"), position=8, channel="app"),
    make_order("O8", make_item(2, "5.50"), position=9, customer_id="C4"),
    make_order("O9", position=10),
    make_order(
        "O4",
        make_item(1, "10.00"),
        position=1,
        delivered="2025-03-02",
        **_LYON_ORDER_FIELDS,
    ),
    make_order("O10", make_item(2, "5.50"), position=2, delivered="2025-03-02"),
]

REFUNDS = [
    make_refund("R1", "O1", "-5.00", "2025-03-01 15:00:00"),
    make_refund("R2", "O1", "-1.25", "2025-03-01 16:00:00"),
    make_refund("R3", "O2", "-2.00", "2025-03-02 09:00:00"),
    make_refund("R4", "O3", "-6.00", "2025-03-02 09:00:00"),
    make_refund("R5", "O5", "-4.00", "2025-03-01 15:00:00"),
    make_refund("R6", "O8", "-1.00", "2025-03-01 15:00:00"),
]

HEADER = ";".join(schemas.SUMMARY.names)
_LYON_LINE = {
    "first_valid": "2025-03-01;Lyon;app;2;1;4;16.00;0.00;16.00",
    "first_raw": "2025-03-01;Lyon;app;1;1;3;6.00;0.00;6.00",
    "merge_items": "2025-03-01;Lyon;app;2;1;7;22.00;0.00;22.00",
}


def expected_report_lines(policy="first_valid") -> list[str]:
    return [
        "2025-03-01;;web;1;1;2;11.00;0.00;11.00",
        _LYON_LINE[policy],
        "2025-03-01;Paris;web;2;1;4;35.50;-6.25;29.25",
        "2025-03-02;Paris;web;1;1;2;11.00;-2.00;9.00",
    ]


def expected_report_rows(policy="first_valid"):
    def parse_line(line):
        day, city, channel, *metrics = line.split(";")
        counts = map(int, metrics[:3])
        amounts = map(Decimal, metrics[3:])
        return dt.date.fromisoformat(day), city or None, channel, *counts, *amounts

    return row_multiset(map(parse_line, expected_report_lines(policy)))


def expected_report_files(policy="first_valid", suffix=".csv") -> dict[str, str]:
    return {
        f"daily_summary_{day.replace('-', '')}{suffix}": "\n".join([HEADER, *lines, ""])
        for day, lines in groupby(
            expected_report_lines(policy), key=lambda line: line[:10]
        )
    }


def make_raw_dfs(spark, orders=ORDERS, customers=CUSTOMERS, refunds=REFUNDS):
    return (
        make_df(spark, orders, schemas.RAW_ORDERS),
        make_df(spark, customers, schemas.RAW_CUSTOMERS),
        make_df(spark, refunds, schemas.RAW_REFUNDS),
    )


def orders_to_json(orders) -> str:
    field_names = [*schemas.ORDER_HEADER.names, "items"]
    return json.dumps(
        [{name: order[name] for name in field_names} for order in orders], default=float
    )


def write_input_folder(
    folder: Path, orders=ORDERS, customers=CUSTOMERS, refunds=REFUNDS
) -> Path:
    folder.mkdir(parents=True)
    for filename, file_orders in groupby(orders, key=lambda order: order["src_file"]):
        (folder / filename).write_text(orders_to_json(file_orders))
    for filename, records in (("customers.csv", customers), ("refunds.csv", refunds)):
        with open(folder / filename, "w", newline="") as file:
            writer = csv.DictWriter(file, list(records[0]))
            writer.writeheader()
            writer.writerows(records)
    return folder
