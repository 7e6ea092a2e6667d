"""Test the generic operators against brute-force reference implementations."""

import datetime as dt
import math
import random
from collections import Counter, defaultdict
from decimal import Decimal
from fractions import Fraction
from itertools import combinations, pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.helpers import row_multiset, make_customer, make_df, make_item, make_order
from tillbook.errors import SchemaMismatchError
from tillbook.operators import changes, components, constraints, reconcile, sequences
from tillbook.operators.joins import skew_aware_join
from tillbook.reports import baskets
from tillbook.reports.customers import build_account_edges
from tillbook.schemas import EXPORT, RAW_CUSTOMERS, RAW_ORDERS

KEYS = st.sampled_from(["hot", "hot", "cold", "", None])
NUMBERS = st.integers(-3, 3) | st.integers(-(10**9), 10**9)
KEYED_NUMBERS = st.lists(st.tuples(KEYS, st.none() | NUMBERS), min_size=30)
TIMES = st.integers(0, 40).map(
    lambda n: dt.datetime(2025, 3, 30) + dt.timedelta(minutes=20 * n)
)


@given(KEYED_NUMBERS)
def test_exact_quantiles(spark, rows):
    groups = defaultdict(list)
    for key, value in rows:
        if value is not None:
            groups[key].append(value)
    quantiles = {"half": Decimal("0.5"), "most": Decimal("0.9"), "all": Decimal(1)}
    expected = [
        (
            key,
            *(
                sorted(values)[math.ceil(q * len(values)) - 1]
                for q in quantiles.values()
            ),
        )
        for key, values in groups.items()
    ]
    df = make_df(spark, rows, "key string, value long")
    assert row_multiset(
        sequences.exact_quantiles(df, ["key"], "value", quantiles)
    ) == row_multiset(expected)


@given(st.lists(NUMBERS, min_size=30))
def test_rank_descending_assigns_same_rank_to_ties(spark, values):
    df = make_df(spark, [(value,) for value in values], "value long")
    expected = [(value, 1 + sum(other > value for other in values)) for value in values]
    assert row_multiset(sequences.rank_descending(df, "value", "rank")) == row_multiset(
        expected
    )


@given(
    st.lists(st.tuples(KEYS, st.none() | TIMES), min_size=30),
    st.dictionaries(st.tuples(KEYS, st.none() | TIMES), NUMBERS, min_size=10),
)
def test_as_of_join(spark, left_rows, history):
    def find_latest_match(key, as_of_ts):
        candidates = [
            (history_ts, value)
            for (history_key, history_ts), value in history.items()
            if None not in (key, as_of_ts, history_ts)
            and history_key == key
            and history_ts <= as_of_ts
        ]
        return max(candidates, default=None)

    schema = "key string, time timestamp_ntz"
    history_df = make_df(
        spark,
        [(*key_and_ts, value) for key_and_ts, value in history.items()],
        f"{schema}, value long",
    )
    joined_df = sequences.as_of_join(
        make_df(spark, left_rows, schema), history_df, ["key"], "time"
    )
    assert row_multiset(joined_df) == row_multiset(
        (*row, find_latest_match(*row)) for row in left_rows
    )


def test_with_previous_row_crosses_partition_boundaries(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = sorted(
        ("hot" if number % 3 else f"key {number}", number) for number in range(200)
    )
    df = make_df(spark, reversed(rows), "key string, number int")
    expected = [(*row, previous) for previous, row in pairwise([None, *rows])]
    assert row_multiset(
        sequences.with_previous_row(df, ["key", "number"])
    ) == row_multiset(expected)


def test_connected_components_on_chain_star_and_cycle_graphs(spark, monkeypatch):
    chain = random.Random(0).sample(range(500), 500)
    edges = [*pairwise(chain), *((1000, leaf) for leaf in range(1001, 1200))]
    edges += [(2000, 2001), (2001, 2002), (2002, 2000), (2001, 2000), (3000, 3000)]
    staged_dfs, original_stage = [], components.stage
    monkeypatch.setattr(
        components, "stage", lambda df: staged_dfs.append(df) or original_stage(df)
    )

    nodes_by_label = defaultdict(list)
    labels_df = components.connected_components(make_df(spark, edges, "a int, b int"))
    for node, label in labels_df.collect():
        nodes_by_label[label].append(node)
    expected = [range(500), range(1000, 1200), range(2000, 2003)]
    assert sorted(map(sorted, nodes_by_label.values())) == [
        list(nodes) for nodes in expected
    ]
    assert len(staged_dfs) < 4 * math.log2(len(chain))


def test_identifier_shared_by_too_many_accounts_creates_no_edges(spark):
    # The email addresses are synthetic.
    rows = [
        make_customer(f"A{n:02}", None, email=" Family@Example.org") for n in range(20)
    ]
    rows += [
        make_customer(f"B{n:02}", None, email="none@example.org") for n in range(21)
    ]
    edges_df = build_account_edges(make_df(spark, rows * 2, RAW_CUSTOMERS)).filter(
        "a <> b"
    )
    assert row_multiset(edges_df) == row_multiset(
        (f"A{n:02}", "A00") for n in range(1, 20)
    )


@pytest.fixture(scope="module")
def shopping(spark):
    rng = random.Random(0)
    sku_lists = [rng.choices("ABCDEFGHIJ", k=rng.randint(1, 12)) for _ in range(60)]
    sku_lists += [[*"ABCDEF", f"rare {number}"] for number in range(7)]
    orders = [
        make_order(
            str(number) if number else None,
            *(make_item(1, "1", sku) for sku in [*skus, None]),
        )
        for number, skus in enumerate(sku_lists)
    ]
    orders.append(
        make_order("no product", make_item(1, "0", "A"), make_item(1, "1", None))
    )
    itemset_counts = Counter(
        itemset
        for skus in sku_lists
        for size in range(1, len(skus) + 1)
        for itemset in combinations(sorted(set(skus)), size)
    )
    return make_df(spark, orders, RAW_ORDERS), itemset_counts, len(sku_lists)


@pytest.mark.parametrize("tile_size", [1, 3, 64])
def test_pair_counts_are_independent_of_tile_size(shopping, tile_size):
    orders_df, itemset_counts, num_baskets = shopping

    def build_expected_row(a, b):
        count_ab = itemset_counts[a, b]
        count_a = itemset_counts[a,]
        count_b = itemset_counts[b,]
        return (
            a,
            b,
            count_ab,
            count_a,
            count_b,
            count_ab / count_a,
            count_ab * num_baskets / (count_a * count_b),
        )

    expected = [
        build_expected_row(*skus)
        for skus, count in itemset_counts.items()
        if len(skus) == 2 and count >= 5
    ]
    assert row_multiset(
        baskets.sku_pair_affinity(orders_df, tile_size=tile_size)
    ) == row_multiset(expected)


def test_large_basket_pairs_are_counted_without_materializing_all_pairs(spark):
    items = [make_item(1, "1", f"{number:05}") for number in range(40_000)]
    large_orders = [
        make_order(None, *items),
        make_order("same", *items),
        make_order("half", *items[:20_000]),
    ]
    two_item_orders = [
        make_order(str(n), *items[n : n + 2]) for n in range(0, len(items), 2)
    ]
    pairs_df = baskets.sku_pair_affinity(
        make_df(spark, large_orders + two_item_orders, RAW_ORDERS), min_baskets=4
    )
    assert row_multiset(
        pairs_df.groupBy("baskets", "confidence").count()
    ) == row_multiset([(4, 1.0, 10_000)])


def test_finds_frequent_itemsets_of_every_size(shopping):
    orders_df, itemset_counts, num_baskets = shopping
    expected = [
        ("|".join(skus), len(skus), count, count / num_baskets)
        for skus, count in itemset_counts.items()
        if count * 10 >= num_baskets
    ]
    assert max(row[1] for row in expected) >= 6
    assert row_multiset(
        baskets.frequent_baskets(orders_df, min_support=Fraction(1, 10))
    ) == row_multiset(expected)


@given(
    *[st.dictionaries(st.tuples(KEYS, KEYS), st.none() | st.integers(0, 1), min_size=4)]
    * 2
)
def test_applying_diff_reproduces_new_table(spark, before, after):
    old_df, new_df = (
        make_df(
            spark,
            [(*key, value) for key, value in snapshot.items()],
            "a string, b string, v int",
        )
        for snapshot in (before, after)
    )
    changes_df = changes.diff(old_df, new_df, ["a", "b"])
    assert changes_df.count() == len(dict(before.items() ^ after.items()))
    assert row_multiset(
        changes.apply_changes(old_df, changes_df, ["a", "b"])
    ) == row_multiset(new_df)


def test_skew_aware_join_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError, match="same types"):
        skew_aware_join(spark.range(1), make_df(spark, [(0,)], "id int"), ["id"])


def test_constraints_follow_sql_null_semantics(spark):
    df = make_df(spark, [(1,), (2,), (2,), (None,), (None,)], "n int")
    parent_df = make_df(spark, [(1,), (1,), (None,)], "n int")
    assert row_multiset(constraints.check_unique(df, ["n"])) == row_multiset(
        [(2, 2), (None, 2)]
    )
    assert row_multiset(constraints.check_not_null(df, ["n"])) == row_multiset(
        [("n", 5, 2, False)]
    )
    assert row_multiset(
        constraints.check_predicate(df, F.col("n") > 1)
    ) == row_multiset([(1,)])
    assert row_multiset(
        constraints.check_foreign_key(df, parent_df, ["n"])
    ) == row_multiset([(2,), (2,)])


def make_export_df(spark, **net_by_city):
    file_and_date = ("daily_summary_20250301.csv", dt.date(2025, 3, 1))
    rows = [
        (*file_and_date, city, None, 1, 1, 1, Decimal(1), Decimal(0), Decimal(net))
        for city, net in net_by_city.items()
    ]
    return make_df(spark, rows, EXPORT)


def test_reconciliation_tolerances_are_exact_at_boundary(spark):
    legacy_df = make_export_df(spark, on="1000", over="1000", in_cents="0.004")
    migrated_df = make_export_df(
        spark, on="1000.01", over="1000.0101", in_cents="0.0041"
    )
    mismatches_df = reconcile.reconcile_rows(legacy_df, migrated_df)
    assert row_multiset(
        mismatches_df.select("city", "differing", "differing_rounded")
    ) == row_multiset([("over", 1, 0), ("in_cents", 1, 0)])
    daily_result = reconcile.compare_exports(legacy_df, migrated_df).first()
    assert (daily_result.differing_keys, daily_result.status) == (1, "values_differ")


def test_equal_exports_reconcile(spark):
    export_df = make_export_df(spark, a="1.005", b="-2")
    for check in (
        reconcile.reconcile_rows,
        reconcile.reconcile_cells,
        reconcile.reconcile_keys,
    ):
        assert check(export_df, export_df).isEmpty()
    assert reconcile.compare_exports(export_df, export_df).first().status == "match"
    with pytest.raises(SchemaMismatchError, match="items_sold"):
        reconcile.compare_exports(
            export_df, export_df.withColumn("items_sold", F.lit(1.0))
        )
