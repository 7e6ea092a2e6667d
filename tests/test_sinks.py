"""Tests for warehouse tables, daily CSV exports and scratch storage."""

import datetime as dt
import time
from decimal import Decimal
from functools import partial
from pathlib import Path
from threading import Barrier
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests import shop
from tests.helpers import row_multiset, read_csv_texts, make_df
from tillbook.errors import ConfigurationError, SchemaMismatchError
from tillbook.queries.workspace import Workspace
from tillbook.schemas import INT, SUMMARY, struct
from tillbook.session import run_concurrently
from tillbook.sinks.daily_csv import DAY_FOLDERS, export_days
from tillbook.sinks.warehouse import TableSpec, Warehouse
from tillbook.sources.exports import (
    read_export,
    read_export_lines,
    read_exported_summary,
)
from tillbook.storage.scratch import get_scratch_root, scratch_scope, stage

NUMBERS_SPEC = TableSpec("numbers", struct(n=INT))
AMOUNTS = "1234567890123456.50;-0.50;0.00"


def summary_row(city, channel="web", day=shop.MARCH_1):
    return day, city, channel, 1, 1, 2, *map(Decimal, AMOUNTS.split(";"))


def make_numbers_df(spark, *values):
    return make_df(spark, [(value,) for value in values], NUMBERS_SPEC.schema)


def test_export_sorts_by_code_point_and_uses_minimal_quoting(spark, output_dir):
    cities = [
        None,
        "",
        " a, b ",
        "#1",
        "Z",
        'a"b',
        "a;b",
        "b\nc",
        "b\rc",
        "é",
        "ﬁ",
        "😀",
    ]
    expected_fields = [
        "",
        "",
        " a, b ",
        "#1",
        "Z",
        '"a""b"',
        '"a;b"',
        '"b\nc"',
        '"b\rc"',
        "é",
        "ﬁ",
        "😀",
    ]
    export_days(
        make_df(spark, map(summary_row, reversed(cities)), SUMMARY), str(output_dir)
    )

    expected_lines = [
        shop.HEADER,
        *(f"2025-03-01;{field};web;1;1;2;{AMOUNTS}" for field in expected_fields),
    ]
    assert read_csv_texts(output_dir) == {
        "daily_summary_20250301.csv": "\n".join(expected_lines) + "\n"
    }
    assert [path.name for path in output_dir.iterdir()] == [
        "daily_summary_20250301.csv"
    ]
    lines_df = read_export_lines(spark, str(output_dir)).orderBy("line_no")
    assert [row.line for row in lines_df.collect()] == expected_lines


@given(
    st.lists(
        st.none() | st.text(alphabet='a ;"\r\n\\#é', max_size=5),
        min_size=20,
        unique=True,
    )
)
def test_day_folder_export_round_trips(spark, tmp_path_factory, cities):
    days = [dt.date(1, 1, 1), shop.MARCH_1, dt.date(9999, 12, 31)]
    rows = [summary_row(city, city, days[i % 3]) for i, city in enumerate(cities)]
    export_dir = str(tmp_path_factory.mktemp("export"))
    assert export_days(make_df(spark, rows, SUMMARY), export_dir, DAY_FOLDERS) == days
    assert row_multiset(read_exported_summary(spark, export_dir)) == row_multiset(rows)


def test_max_records_per_file_does_not_split_daily_file(spark, output_dir, configure):
    configure({"spark.sql.files.maxRecordsPerFile": "1"})
    export_days(make_df(spark, map(summary_row, "abc"), SUMMARY), str(output_dir))
    assert read_csv_texts(output_dir)["daily_summary_20250301.csv"].count("\n") == 4


@pytest.mark.parametrize(
    "content",
    [
        shop.HEADER.replace("city;channel", "channel;town")
        + "\n2025-03-01;a;b;1;1;1;1;0;1\n",
        shop.HEADER + "\n2025-03-01;a;b;1.5;1;1;1;0;1\n",
    ],
)
def test_read_export_rejects_schema_mismatch(spark, tmp_path, content):
    (tmp_path / "daily_summary_20250301.csv").write_text(content)
    with pytest.raises(SchemaMismatchError, match="daily_summary_20250301.csv"):
        read_export(spark, str(tmp_path))


def test_unrelated_files_in_export_folder_are_ignored(spark, tmp_path):
    for name, content in {
        **shop.expected_report_files(),
        "notes.csv": "a,b\n1,2\n",
    }.items():
        (tmp_path / name).write_text(content)
    assert (
        row_multiset(read_exported_summary(spark, str(tmp_path)))
        == shop.expected_report_rows()
    )


def test_table_is_created_empty_and_replace_overwrites_all_rows(spark, warehouse):
    table = warehouse.table(NUMBERS_SPEC)
    assert table.read().isEmpty() and not table.is_complete()
    table.replace(make_numbers_df(spark, 1, 2))
    table.replace(make_numbers_df(spark, 3))
    assert table.is_complete()
    assert row_multiset(
        spark.sql(f"SELECT * FROM {warehouse.database}.numbers")
    ) == row_multiset([(3,)])


def test_table_creation_rejects_location_with_unrelated_files(spark, tmp_path):
    (tmp_path / "numbers").mkdir()
    (tmp_path / "numbers/precious.txt").write_text("not ours")
    with pytest.raises(ConfigurationError, match="not a warehouse table"):
        Warehouse(spark, str(tmp_path)).table(NUMBERS_SPEC)


def test_database_name_cannot_be_reused_for_another_location(spark, tmp_path):
    Warehouse(spark, f"{tmp_path}/dépôt 100%", "taken").table(NUMBERS_SPEC).replace(
        make_numbers_df(spark, 1)
    )
    assert list(tmp_path.glob("dépôt 100%/numbers/*.parquet"))
    with pytest.raises(ConfigurationError, match="already lies in"):
        Warehouse(spark, f"{tmp_path}/other", "taken")


def test_scratch_warehouse_is_dropped_from_catalog_on_scope_exit(spark, tmp_path):
    with scratch_scope(spark):
        scratch_warehouse = Workspace(spark).warehouse
        persistent_warehouse = Workspace(spark, str(tmp_path)).warehouse
        scratch_warehouse.table(NUMBERS_SPEC)
    assert not spark.catalog.databaseExists(scratch_warehouse.database)
    assert spark.catalog.databaseExists(persistent_warehouse.database)


def test_partitions_are_overwritten_and_truncated_independently(spark, warehouse):
    table = warehouse.table(NUMBERS_SPEC.per_load())
    for value, load_id in enumerate(["a", "it's 1/2", "c", "c"]):
        table.replace_load(make_numbers_df(spark, value), load_id)
    table.empty_partitions(["it's 1/2", "absent"])
    assert row_multiset(table.read()) == row_multiset([(0, "a"), (3, "c")])

    reopened = Warehouse(spark, warehouse.location, database="as_in_a_new_session")
    assert row_multiset(reopened.table(NUMBERS_SPEC.per_load()).read()) == row_multiset(
        [(0, "a"), (3, "c")]
    )


def test_scratch_scope_deletes_only_its_own_data(spark):
    def get_staged_path(df):
        return Path(urlparse(df.inputFiles()[0]).path)

    unscoped_path = get_staged_path(stage(spark.range(3)))
    with scratch_scope(spark):
        outer_path = get_staged_path(stage(spark.range(3)))
        with scratch_scope(spark):
            inner_path = get_staged_path(stage(spark.range(3)))
        assert outer_path.exists() and not inner_path.exists()
    assert unscoped_path.exists() and not outer_path.exists()
    assert unscoped_path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))


def test_concurrent_jobs_inherit_caller_scratch_scope(spark):
    with scratch_scope(spark):
        staged_dfs = run_concurrently(
            spark, [partial(stage, spark.range(n)) for n in (3, 1, 2)]
        )
        assert [df.count() for df in staged_dfs] == [3, 1, 2]
        staged_paths = [
            Path(urlparse(uri).path) for df in staged_dfs for uri in df.inputFiles()
        ]
    assert staged_paths and not any(path.exists() for path in staged_paths)


def test_concurrent_jobs_have_isolated_local_properties(spark):
    barrier = Barrier(2, timeout=60)

    def set_and_get(value):
        spark.sparkContext.setLocalProperty("owner", value)
        barrier.wait()
        return spark.sparkContext.getLocalProperty("owner")

    assert run_concurrently(spark, [partial(set_and_get, value) for value in "ab"]) == [
        "a",
        "b",
    ]


def test_job_error_is_raised_after_concurrent_jobs_finish(spark):
    completed_jobs = []

    def run_slow_job():
        time.sleep(0.2)
        completed_jobs.append("slow")

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1 / 0, run_slow_job])
    assert completed_jobs == ["slow"]


def test_concurrent_set_notes_calls_lose_no_updates(spark, warehouse):
    run_concurrently(
        spark, [partial(warehouse.set_notes, {str(n): n}) for n in range(8)]
    )
    assert [warehouse.note(str(n)) for n in range(8)] == list(range(8))


def test_shared_scratch_dir_is_optional_only_in_local_mode():
    def make_stub_session(master):
        sc = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf={}, sparkContext=sc)

    assert Path(get_scratch_root(make_stub_session("local[2]"))).is_dir()
    with pytest.raises(ConfigurationError):
        get_scratch_root(make_stub_session("yarn"))
