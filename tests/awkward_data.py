"""Generators for small synthetic raw tables with a high proportion of edge-case values."""

import csv
import datetime as dt
import io
import random
from pathlib import Path

from tests import shop
from tests.helpers import (
    make_customer,
    make_item,
    money,
    make_order,
    make_refund,
    write_table,
)
from tillbook.schemas import COUNT_MEASURES, MONEY_MEASURES
from tillbook.sources.tables import TABLE_SCHEMAS

CITIES = ["E\u0301vry", "ÉVRY ", 'A "b"; c', "two\r\nlines", " #x", "😀", "ﬁ", "", None]
CHANNELS = ["web"] * 6 + ["app", "", None]
STATUSES = ["paid"] * 12 + ["pending", "PAID ", None]
SKUS = ["A"] * 4 + ["B", "B", "C", "D", "a", "", "é", None]
PRICES = ["2.5"] * 4 + ["0.125", "1.005", "0.0001", "990.0", "0", "-2.45", None]
QUANTITIES = [1] * 5 + [2, 3, 0, -1, None]
AMOUNTS = ["-1.00", "-2.50", "-30.00", "4.00", "0.00", None]
DAYS = [
    "2025-03-01",
    "2025-03-08",
    "2025-03-15",
    "2025-03-22",
    "2025-03-29",
    "2025-04-05",
] * 2 + [
    "2025-02-28",
    "2025-03-30",
    "2025-04-01",
    "2025-04-20",
]
# 02:30 on 2025-03-30 does not exist in Europe/Paris because of the DST transition.
TIME_SUFFIXES = [
    "",
    " 02:30:00",
    "T02:40:00",
    " 02:40:00.000001",
    "T23:59:59.5-05:00",
    "T00:00:00Z",
]
INVALID_TIMESTAMPS = [
    None,
    "",
    "n/a",
    "2025-02-30",
    "2025-03-01 24:00:00",
    "2025-3-1",
    "2025-03-01Z",
]


def tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    return {
        "raw_orders": _generate_orders(rng, 600),
        "raw_customers": _generate_customers(rng),
        "prior_customers": _generate_customers(rng),
        "raw_refunds": _generate_refunds(rng, 300),
        "input_files": _generate_input_files(rng),
        "legacy_export": _generate_export_rows(rng, [".csv"]),
        "migrated_export": _generate_export_rows(
            rng, ["/part-0.csv"] * 20 + ["/part-1.csv"]
        ),
        "refund_deliveries": _generate_refund_deliveries(rng),
    }


def write(data_dir: Path, rows_by_table: dict[str, list[dict]]) -> Path:
    """Write every raw table as Parquet. Tables missing from ``rows_by_table`` are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        write_table(rows_by_table.get(name, []), data_dir / f"{name}.parquet", schema)
    return data_dir


def _random_timestamp(rng):
    if rng.random() < 0.08:
        return rng.choice(INVALID_TIMESTAMPS)
    return rng.choice(DAYS) + rng.choice(TIME_SUFFIXES)


def _random_skewed_id(rng, prefix, cardinality):
    """Return a random id, where id 0 is a hot key that accounts for about a third of all values."""
    uniform_id = f"{prefix}{rng.randrange(cardinality)}"
    return rng.choices([f"{prefix}0", uniform_id, "", None], [33, 62, 2, 3])[0]


def _random_items(rng):
    def random_item():
        item = make_item(rng.choice(QUANTITIES), rng.choice(PRICES), rng.choice(SKUS))
        return item if rng.random() > 0.03 else None

    size = rng.choice([0, 1, 1, 1, 1, 2, 3, 6, None])
    return None if size is None else [random_item() for _ in range(size)]


def _generate_orders(rng, count):
    orders = []
    for position in range(1, count + 1):
        order = make_order(
            _random_skewed_id(rng, "O", 400),
            customer_id=_random_skewed_id(rng, "C", 45),
            channel=rng.choice(CHANNELS),
            created_at=_random_timestamp(rng),
            payment_status=rng.choice(STATUSES),
            items=_random_items(rng),
        )
        if orders and rng.random() < 0.2:
            changed_field = rng.choice(
                ["src_pos", "order_id", "payment_status", "customer_id"]
            )
            order = {**rng.choice(orders), changed_field: order[changed_field]}
        delivery_date = rng.choice([*DAYS, "2025-02-31", "extra"])
        orders.append(
            {
                **order,
                "src_file": f"orders_{delivery_date}_000.json",
                "src_pos": position,
            }
        )
    return orders


def _generate_customers(rng):
    def random_customer(number):
        return make_customer(
            f"C{number}",
            rng.choice(["Évry"] * 9 + CITIES),
            rng.choice([True] * 6 + [False, None]),
            first_name=rng.choice(["Ann", 'B, "Bo"', "", None, None, None]),
            last_name=rng.choice(["Roe", "Doe", None]),
            email=rng.choice(
                ["none@example.org"] * 8
                + [
                    f"u{number % 9}@example.org",
                    f" U{number % 7}@Example.org",
                    " ",
                    None,
                ]
            ),
        )

    fixed_customers = [
        make_customer(f"C{number}", city)
        for number, city in enumerate(["Évry", *CITIES])
    ]
    other_ids = range(len(fixed_customers), 40)
    return [
        *fixed_customers,
        make_customer("", "Évry"),
        *map(random_customer, [*other_ids, *rng.sample(other_ids, 15)]),
    ]


def _generate_refunds(rng, count):
    rows = [
        make_refund(
            f"R{rng.randrange(count)}",
            _random_skewed_id(rng, "O", 420),
            rng.choice(AMOUNTS),
            _random_timestamp(rng),
            rng.choice(["late", "Late", 'said "no",\nleft', None]),
        )
        for _ in range(count)
    ]
    return rows + rows[:20]


def _generate_refund_deliveries(rng):
    records = _generate_refunds(rng, 300)
    return [
        record
        | {
            "delivery": delivery,
            "src_file": f"refunds_{delivery}.csv",
            "src_pos": position,
        }
        for delivery in (1, 2, 3)
        for position, record in enumerate(rng.sample(records, 290), 1)
    ]


def _generate_csv(rng, records):
    fieldnames = rng.sample(sorted(records[-1]), len(records[-1]))
    buffer = io.StringIO()
    writer = csv.DictWriter(
        buffer, fieldnames, lineterminator=rng.choice(["\n", "\r\n"])
    )
    writer.writeheader()
    writer.writerows(records)
    return rng.choice(["", "\ufeff"]) + buffer.getvalue() + "\nshort\n"


def _generate_input_files(rng):
    # Some of these files are intentionally malformed.
    files = {
        "c/orders_2025-03-01.json": '[{"order_id": "O1"}, {"order_',
        "c/orders_2025-03-02.json": "",
        "c/orders_2025-03-03.json": '{"error": "timed out"}',
        "c/orders_.json": '[1, "text", null, {"payment_status": "paid", "items": [null, 7]}]',
        "c/customers.csv": "",
        "d/orders_2025-03-01.json": " [ ] ",
        "d/refunds.csv": "amount,refund_id\n",
        "d/Orders_2025-03-01.json": "[{}]",
        "e/f/orders_2025-03-01.json.tmp": "[{}]",
    }
    for prefix in ("", "a/", "b/"):
        files[f"{prefix}customers.csv"] = _generate_csv(rng, _generate_customers(rng))
        files[f"{prefix}refunds.csv"] = _generate_csv(rng, _generate_refunds(rng, 60))
        for day in ("2025-03-01", "2025-03-02"):
            files[f"{prefix}orders_{day}.json"] = shop.orders_to_json(
                _generate_orders(rng, 60)
            )
    return [{"path": path, "content": content} for path, content in files.items()]


def _generate_export_rows(rng, suffixes):
    rows = []
    for day in rng.sample(
        [dt.date(2024, 11, day_of_month) for day_of_month in range(1, 13)], 11
    ):
        for city, channel in (("Évry", "web"), (None, "web"), ("", None)):
            date_label = rng.choice([f"{day:%Y%m%d}"] * 30 + ["20241101", "latest"])
            amounts = ["1000.0"] * 9 + ["1000.005", "1000.01", "1000.0101", "0", None]
            row = {
                "path": f"daily_summary_{date_label}{rng.choice(suffixes)}",
                "date": rng.choice([day] * 30 + [None]),
                "city": city,
                "channel": channel,
                **{name: rng.choice([5] * 20 + [6, None]) for name in COUNT_MEASURES},
                **{name: money(rng.choice(amounts)) for name in MONEY_MEASURES},
            }
            rows += [row] * rng.choice([1] * 20 + [0, 2])
    return rows
