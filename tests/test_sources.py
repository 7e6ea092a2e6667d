"""Tests for input file parsing. All data is synthetic, and malformed inputs are intentional."""

import csv
import io
import random
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests import shop
from tests.helpers import row_multiset, make_df
from tillbook.errors import MissingInputError
from tillbook.schemas import INPUT_FILES, TEXT, struct
from tillbook.session import session_setting
from tillbook.sources import csv_splits, order_files, profiling
from tillbook.sources.csv_files import (
    parse_csv_files,
    scan_csv_files,
    scan_csv_inferred,
)
from tillbook.sources.deliveries import Delivery
from tillbook.sources.files import FileKind, read_folder
from tillbook.sources.tables import repartition_if_needed
from tillbook.storage.scratch import scratch_scope, stage

ABC_SCHEMA = struct(a=TEXT, b=TEXT, c=TEXT)


@pytest.fixture
def split_counts(monkeypatch):
    """Force 40-byte CSV input splits and record the partition count of each scan."""
    partition_counts = []
    original_scan = csv_splits._lines

    def scan_with_small_splits(spark, *args):
        with session_setting(spark, "spark.sql.files.maxPartitionBytes", "40"):
            lines_df = original_scan(spark, *args)
            partition_counts.append(lines_df.rdd.getNumPartitions())
            return stage(lines_df.coalesce(4))

    monkeypatch.setattr(csv_splits, "_lines", scan_with_small_splits)
    return partition_counts


def files(spark, contents):
    return make_df(spark, list(contents.items()), INPUT_FILES)


def write_files(folder, contents):
    for path, content in contents.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(content.encode())
    return str(folder)


def test_order_file_must_be_exactly_one_json_array(spark):
    readable = ["[]", " [ ]\r\n", "[1]", '[{"a": 1, "a": 2}]']
    unreadable = [
        "",
        "null",
        '"[]"',
        "{}",
        "[{}",
        "[{}] x",
        "[][]",
        "[],[]",
        "[]]",
        "[],[0]]",
        "[{},]",
        "[{'a': 1}]",
        "[NaN]",
        '["line\nbreak"]',
    ]
    contents = {
        f"orders_{n}.json": text for n, text in enumerate(readable + unreadable)
    }
    file_summary_df = order_files.summarize_order_files(
        order_files.parse_order_files(files(spark, contents))
    )
    readable_by_content = {
        contents[row.path]: row.readable for row in file_summary_df.collect()
    }
    assert readable_by_content == {text: text in readable for text in contents.values()}
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"


def test_quantity_accepts_whole_numbers_in_int_range(spark):
    expected_by_literal = {
        "1e2": 100,
        "1e7": 10**7,
        '"-25E-1"': None,
        '" 3.0 "': 3,
        "3e9": None,
        "1e400": None,
    }
    items_json = ", ".join(f'{{"qty": {literal}}}' for literal in expected_by_literal)
    document = Delivery(
        files(spark, {"orders_.json": f'[{{"items": [{items_json}]}}]'})
    ).orders.first()
    assert [item.qty for item in document["items"]] == list(
        expected_by_literal.values()
    )


def test_malformed_values_and_elements_do_not_affect_valid_ones(spark):
    content = r"""[
        7, "{}",
        {"items": [null, {"sku": "café", "qty": "2", "unit_price": 12345678901234.56785},
                   {"qty": 2.5, "unit_price": "n/a"}, {"qty": true, "unit_price": true}],
         "unknown": {"order_id": "no"}, "order_id": "first", "order_id": " O1 "},
        {"order_id": "O2", "items": "[{}]"}
    ]"""
    lines_df = order_files.flatten_documents(
        Delivery(files(spark, {"orders_.json": content})).orders
    )
    assert row_multiset(
        lines_df.select("src_pos", "item_pos", "order_id", "sku", "qty", "unit_price")
    ) == row_multiset(
        [
            (3, 1, " O1 ", None, None, None),
            (3, 2, " O1 ", "café", 2, Decimal("12345678901234.5679")),
            (3, 3, " O1 ", None, None, None),
            (3, 4, " O1 ", None, None, None),
            (4, 0, "O2", None, None, None),
        ]
    )


def test_file_kind_requires_exact_filename_match(spark):
    matching_paths = ["orders_.json", "a/b/orders_x\ny.json"]
    non_matching_paths = [
        "Orders_1.json",
        "orders_1.json.tmp",
        "orders_1/x.json",
        "my_orders_1.json",
    ]
    matched_df = files(
        spark, dict.fromkeys(matching_paths + non_matching_paths, "")
    ).filter(FileKind.ORDERS.matches())
    assert {row.path for row in matched_df.collect()} == set(matching_paths)


_TEXT_COLUMNS = ("refund_id", "order_id", "reason")
_FIELD = st.text(alphabet='ab ,"\r\n#\\é', max_size=6)
_CSV_FILE = st.tuples(
    st.lists(
        st.sampled_from([*_TEXT_COLUMNS, "Reason", " order_id"]),
        min_size=1,
        unique=True,
    ),
    st.lists(st.lists(_FIELD, max_size=5), max_size=6),
    st.booleans(),
)


@given(st.lists(_CSV_FILE, min_size=10, max_size=25))
def test_csv_records_round_trip(spark, tmp_path_factory, file_specs):
    contents, expected = {}, []
    for i, (header, records, has_bom) in enumerate(file_specs):
        buffer, path = io.StringIO(), f"{i}/refunds.csv"
        csv.writer(buffer).writerows([header, *records])
        contents[path] = "\ufeff" * has_bom + buffer.getvalue()
        for record in filter(None, records):
            values = dict(zip(header, record))
            expected.append(
                (path, *(values.get(name) or None for name in _TEXT_COLUMNS))
            )
    folder = write_files(tmp_path_factory.mktemp("input"), contents)
    for delivery in (
        Delivery(files(spark, contents)),
        Delivery.from_folder(spark, folder),
    ):
        assert row_multiset(
            delivery.refunds.select("src_file", *_TEXT_COLUMNS)
        ) == row_multiset(expected)


def test_split_csv_scan_matches_whole_file_parse(spark, tmp_path, split_counts):
    rng = random.Random(0)
    texts = (
        "".join(rng.choices('aa,,""\n\n\r ', k=rng.randint(0, 300))) for _ in range(30)
    )
    contents = {f"{i}.csv": f"a,b,c\n{text}" for i, text in enumerate(texts)}
    scanned_df = scan_csv_files(spark, write_files(tmp_path, contents), ABC_SCHEMA)
    assert row_multiset(scanned_df) == row_multiset(
        parse_csv_files(files(spark, contents), ABC_SCHEMA)
    )


def test_malformed_quotes_do_not_affect_other_records(spark):
    content = '\ufeff\na,b\n5" nail,x\n"quoted"tail,y\n"never closed,z\nlast,'
    assert row_multiset(
        parse_csv_files(files(spark, {"f": content}), ABC_SCHEMA).select("a", "b")
    ) == row_multiset(
        [('5" nail', "x"), ("quotedtail", "y"), ('"never closed', "z"), ("last", None)]
    )


def test_long_fields_are_not_truncated(spark):
    value = 'x",\n' * 100_000
    content = 'a\n"' + value.replace('"', '""') + '"\n'
    assert parse_csv_files(files(spark, {"f": content}), ABC_SCHEMA).first().a == value


def test_folder_delivery_matches_raw_tables(spark, raw, input_dir):
    delivery = Delivery.from_folder(spark, str(input_dir)).require()
    assert sorted(delivery.orders.collect()) == sorted(raw[0].collect())
    assert row_multiset(delivery.customers.select(raw[1].columns)) == row_multiset(
        raw[1]
    )
    assert delivery.only_orders_of(shop.MARCH_2).orders.count() == 2


def test_single_day_delivery_reuses_dirty_csv_records_while_staged(spark):
    contents = {
        "a/customers.csv": "customer_id,city\nC1,\nC1,\n,Lyon\n\n,\n",
        "b/customers.csv": "",
        "a/refunds.csv": "refund_id,amount\nR1,n/a\nR1,-1\n",
    }
    expected = row_multiset([("C1", None), ("C1", None), (None, "Lyon"), (None, None)])
    delivery = Delivery(files(spark, contents))
    with scratch_scope(spark):
        staged_files = delivery.customers.inputFiles()
        first_day_delivery = delivery.only_orders_of(shop.MARCH_1)
        assert first_day_delivery.customers.inputFiles() == staged_files
        assert (
            row_multiset(first_day_delivery.customers.select("customer_id", "city"))
            == expected
        )
        assert row_multiset(
            first_day_delivery.refunds.select("refund_id", "amount")
        ) == row_multiset([("R1", None), ("R1", -1)])
    second_day_delivery = delivery.only_orders_of(shop.MARCH_2)
    assert (
        row_multiset(second_day_delivery.customers.select("customer_id", "city"))
        == expected
    )


def test_read_folder_includes_empty_files_and_special_character_paths(spark, tmp_path):
    contents = {"orders_1.json": "", "dépôt 1+2/100%.txt": "x", "a/b/empty é": ""}
    for path, content in contents.items():
        (tmp_path / "in put" / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in put" / path).write_text(content)
    files_df = read_folder(spark, f"{tmp_path}/in put/")
    assert row_multiset(files_df.select("path", "content")) == row_multiset(
        contents.items()
    )


def test_folder_delivery_preserves_dirty_csv_records(spark, tmp_path):
    cases = {
        'R1,"never closed,-1\nR2,x,-2\nR3,y,-3\n': [
            ('"never closed', -1),
            ("x", -2),
            ("y", -3),
        ],
        'R1,"a\nb",-1\r\nR2,x,-2\nR3,y,-3\r\n': [("a\nb", -1), ("x", -2), ("y", -3)],
        'R1,"a\r\nb",-1\r\n': [("a\r\nb", -1)],
        "R1,a\rb,-1\n": [("a\rb", -1)],
        'R1,"quoted"tail,-1': [("quotedtail", -1)],
        "   \n": [(None, None)],
        '\r\nR1, x ,n/a\nR2,"",2,surplus\n': [(" x ", None), (None, 2)],
        "": [],
    }
    paths = [f"depot [{i}]/refunds.csv" for i in range(len(cases))]
    contents = {
        path: f"\ufeffrefund_id,reason,amount\n{text}"
        for path, text in zip(paths, cases)
    }
    delivery = Delivery.from_folder(spark, write_files(tmp_path / "in [1]", contents))
    expected = [
        (path, *row) for path, rows in zip(paths, cases.values()) for row in rows
    ]
    assert row_multiset(
        delivery.refunds.select("src_file", "reason", "amount")
    ) == row_multiset(expected)


def test_multiline_csv_is_read_by_multiple_tasks(
    spark, tmp_path, configure, split_counts
):
    reasons = [f'line\n"{n}"\n' * n for n in range(1, 15)]
    buffer = io.StringIO()
    csv.writer(buffer).writerows([("refund_id", "reason"), *enumerate(reasons)])
    folder = write_files(tmp_path, {"refunds.csv": buffer.getvalue()})
    configure({"spark.sql.sources.binaryFile.maxLength": "20"})

    refunds_df = Delivery.from_folder(spark, folder).require(FileKind.REFUNDS).refunds
    assert row_multiset(refunds_df.select("reason")) == row_multiset(zip(reasons))
    assert row_multiset(scan_csv_inferred(spark, folder)) == row_multiset(
        enumerate(reasons)
    )
    assert min(split_counts) > 20


@pytest.mark.parametrize("path", ["_late/orders_1.json", "a/.old/b/refunds.csv"])
def test_input_in_hidden_folder_raises_error_with_path(spark, input_dir, path):
    write_files(input_dir, {"_logs/notes.txt": "harmless"})
    Delivery.from_folder(spark, str(input_dir))
    with pytest.raises(MissingInputError, match=path):
        Delivery.from_folder(spark, write_files(input_dir, {path: "[]"}))


def test_error_message_identifies_missing_input(spark, tmp_path):
    with pytest.raises(MissingInputError, match="does not exist"):
        Delivery.from_folder(spark, str(tmp_path / "absent"))
    (tmp_path / "customers.csv").write_text("")
    with pytest.raises(
        MissingInputError, match=r"no orders_\*.json and no refunds.csv"
    ):
        Delivery.from_folder(spark, str(tmp_path)).require()


def test_csv_scan_supports_spark_schema_inference(spark, input_dir):
    refunds_df = scan_csv_inferred(spark, str(input_dir / "refunds.csv"))
    assert dict(refunds_df.dtypes)["amount"] == "double"
    assert refunds_df.count() == len(shop.REFUNDS)


def test_csv_schema_inference_picks_first_type_matching_all_values(spark):
    content = (
        "i,d,b,t,s,e\n+1,1,TRUE,2025-03-01,1\n,1234567890123456789,false,, 2,,surplus\n"
    )
    inferred_df = profiling.infer_csv_schemas(files(spark, {"refunds.csv": content}))
    assert [tuple(row)[2:] for row in inferred_df.orderBy("position").collect()] == [
        ("i", "bigint", 1),
        ("d", "double", 2),
        ("b", "boolean", 2),
        ("t", "timestamp", 1),
        ("s", "string", 2),
        ("e", "string", 0),
    ]


def test_duplicate_json_key_counts_once_with_its_last_type(spark):
    content = '[{"sku": 1, "sku": "1", "items": [{"sku": null, "x": {"deep": 1}}, 3]}]'
    assert row_multiset(
        profiling.infer_order_schema(files(spark, {"orders_1.json": content}))
    ) == row_multiset(
        [
            ("order", "sku", "string", 1, 1, False),
            ("order", "items", "array", 1, 1, True),
            ("item", "sku", "null", 1, 1, True),
            ("item", "x", "object", 1, 1, False),
        ]
    )


def test_only_scans_with_few_partitions_are_repartitioned(spark):
    single_partition_df = spark.range(9, numPartitions=1)
    multi_partition_df = spark.range(9, numPartitions=3)
    assert (
        repartition_if_needed(single_partition_df, "id").rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )
    assert repartition_if_needed(multi_partition_df, "id") is multi_partition_df


@pytest.mark.parametrize("size", [2, 5])
def test_sliced_folder_read_matches_unsliced_read(spark, tmp_path, monkeypatch, size):
    contents = {
        "orders_2025-03-01.json": '[{"order_id": "O1"}]',
        "a [1]/orders_2025-03-01.json": '[{"order_id": "O2"}, {"order_id": "O3"}]',
        "a [1]/orders_2025-03-02.json": "",
        "a [1]/customers.csv": 'city,customer_id\n"Le\nMans",C1\n',
        "b {é,%}/deep/refunds.csv": "refund_id,order_id\nR1,O1\n",
        "b {é,%}/notes.txt": "stray",
        "_old/notes.txt": "hidden",
    }
    folder = write_files(tmp_path, contents)

    def collect_rows(delivery):
        dfs = delivery.files, delivery.orders, delivery.customers, delivery.refunds
        return [row_multiset(df) for df in dfs]

    expected = collect_rows(Delivery.from_folder(spark, folder))
    monkeypatch.setattr("tillbook.sources.files.ENTRIES_PER_SLICE", size)
    sliced_delivery = Delivery.from_folder(spark, folder)
    assert collect_rows(sliced_delivery) == expected and [
        rows.total() for rows in expected
    ] == [6, 3, 1, 1]
    assert all(uri.endswith(".parquet") for uri in sliced_delivery.files.inputFiles())
