"""Test helpers for building rows and for order-insensitive comparison of results."""

import tomllib
from collections import Counter
from decimal import Decimal
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook.sources.tables import TABLE_SCHEMAS


def money(text):
    return None if text is None else Decimal(text)


def make_item(qty, price, sku="A"):
    return {"sku": sku, "qty": qty, "unit_price": money(price)}


def make_order(order_id, *items, position=1, delivered="2025-03-01", **overrides):
    """Build a paid web order for customer C1, with ``overrides`` replacing any default field."""
    return {
        "order_id": order_id,
        "customer_id": "C1",
        "channel": "web",
        "created_at": f"{delivered} 10:00:00",
        "payment_status": "paid",
        "items": list(items),
        "src_file": f"orders_{delivered}.json",
        "src_pos": position,
        **overrides,
    }


def make_customer(customer_id, city, is_active=True, **fields):
    return {"customer_id": customer_id, "city": city, "is_active": is_active, **fields}


def make_refund(refund_id, order_id, amount, created_at, reason="late"):
    return {
        "refund_id": refund_id,
        "order_id": order_id,
        "amount": money(amount),
        "reason": reason,
        "created_at": created_at,
    }


def make_arrow_table(records, schema: StructType) -> pa.Table:
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row))
        for row in records
    ]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(schema))


def make_df(spark, records, schema):
    """Create a DataFrame from dicts or tuples. ``schema`` is a StructType or a DDL string."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(records, schema), schema)


def write_table(records, path: Path, schema: StructType) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(records, schema), path)


def row_multiset(rows) -> Counter:
    """Convert a DataFrame or iterable of rows to a multiset, rounding floats to 10 significant digits."""
    rows = rows.collect() if hasattr(rows, "collect") else rows
    return Counter(
        tuple(
            float(f"{value:.10g}") if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    )


def connect_duckdb(data_dir) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each raw table in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def declared_columns(query_name: str) -> list[tuple[str, str]]:
    """Return the expected output column names and types for ``query_name``."""
    schemas = tomllib.loads(Path(__file__).with_name("result_columns.toml").read_text())
    return [tuple(column.split(":")) for column in schemas[query_name].split()]


def read_csv_texts(root_dir: Path) -> dict[str, str]:
    """Return the contents of every CSV file under ``root_dir``, keyed by relative path."""
    paths = root_dir.rglob("*.csv")
    return {
        str(path.relative_to(root_dir)): path.read_bytes().decode() for path in paths
    }


def file_versions(root_dir: Path, pattern: str = "*.csv") -> dict[str, tuple[int, int]]:
    """Return the (inode, mtime) of each matching file under ``root_dir``, to detect rewrites."""
    return {
        str(path.relative_to(root_dir)): (path.stat().st_ino, path.stat().st_mtime_ns)
        for path in root_dir.rglob(pattern)
    }


def final_plan(rows) -> str:
    """Execute the DataFrame ``rows`` and return its final physical plan."""
    rows.collect()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def fail_on_call(
    monkeypatch, target, name: str, call: int = 1, *, after: bool = False
) -> None:
    """Patch a function to raise on its ``call``-th call. If ``after`` is set, run the original first."""
    original = getattr(target, name)
    call_counter = count(1)

    def failing_wrapper(*args, **kwargs):
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise RuntimeError("stopped for the test")

    monkeypatch.setattr(target, name, failing_wrapper)
