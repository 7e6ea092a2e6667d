"""Test the three-phase top-k inner product search against a brute-force search."""

import math
import random

import pytest
from pyspark.sql import functions as F

from tests.helpers import row_multiset, make_df
from tests.llm.samples import with_conflicting_columns
from tillbook.llm import threshold_search
from tillbook.llm.threshold_search import quantize, top_inner_products
from tillbook.storage.scratch import stage

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def random_rows(count, dimensions, low, high):
    rng = random.Random(count)
    return [
        (n, [rng.randint(low, high) for _ in range(dimensions)]) for n in range(count)
    ]


def brute_force_search(queries, rows, k):
    def distinct_valid_vectors(vectors):
        non_null = (
            (n, vector) for n, vector in vectors if n is not None and vector is not None
        )
        return {(n, tuple(vector)) for n, vector in non_null if None not in vector}

    for query_id, query_vector in distinct_valid_vectors(queries):
        scored = [
            (sum(map(math.prod, zip(query_vector, vector))), n)
            for n, vector in distinct_valid_vectors(rows)
        ]
        top_k = sorted((-score, n) for score, n in scored if n != query_id)[:k]
        yield from (
            (query_id, rank, n, -score) for rank, (score, n) in enumerate(top_k, 1)
        )


def assert_matches_brute_force(spark, queries, rows, k=5, **tuning):
    dfs = (
        with_conflicting_columns(make_df(spark, data, VECTORS_SCHEMA))
        for data in (queries, rows)
    )
    assert row_multiset(top_inner_products(*dfs, k, **tuning)) == row_multiset(
        brute_force_search(queries, rows, k)
    )


@pytest.mark.parametrize(
    ("spread", "tuning"),
    [
        (100, {}),
        (100, {"lists": 3, "head_factor": 1, "block_rows": 25}),
        (1, {"head_factor": 1, "block_rows": 150}),
        (1, {"lists": 1, "head_factor": 1}),
        (2, {"lists": 9, "head_factor": 1}),
    ],
)
def test_results_are_exact_across_tuning_options_and_tied_scores(spark, spread, tuning):
    rows = random_rows(400, 7, -spread, spread)
    assert_matches_brute_force(spark, rows[::10], rows, **tuning)


def test_handles_all_negative_scores(spark):
    queries = [(1000 + n, vector) for n, vector in random_rows(9, 6, -50, -1)]
    assert_matches_brute_force(
        spark, queries, random_rows(300, 6, 1, 50), head_factor=1
    )


def test_handles_edge_case_vectors_and_many_duplicates(spark):
    rows = [*random_rows(100, 4, -9, 9), *((n, [9, 9, 9, 9]) for n in range(100, 160))]
    edge_cases = [
        (200, None),
        (201, [1, None]),
        (None, [99] * 4),
        (202, []),
        (203, [0] * 4),
        (204, [50]),
    ]
    edge_cases += [
        (205, [1, 1, 1, 1, 70]),
        (205, [-30] * 4),
        rows[100],
        rows[100],
        rows[159],
    ]
    assert_matches_brute_force(spark, edge_cases, rows + edge_cases, head_factor=1)


def test_scores_are_exact_beyond_float_precision(spark):
    rows = [(n, [2**30 + n % 3, 2**30 + 1, n % 2]) for n in range(12)]
    assert_matches_brute_force(spark, rows[:3], rows, k=2, head_factor=1)


@pytest.mark.parametrize("count", [0, 1, 3])
def test_fewer_rows_than_k(spark, count):
    rows = random_rows(count, 4, -9, 9)
    assert_matches_brute_force(spark, rows, rows)


def test_search_stages_small_fraction_of_all_pairs(spark, monkeypatch):
    staged_counts = []

    def stage_spy(rows):
        staged_df = stage(rows)
        staged_counts.append(staged_df.count())
        return staged_df

    monkeypatch.setattr(threshold_search, "stage", stage_spy)
    rows = random_rows(3000, 16, -100, 100)
    assert_matches_brute_force(
        spark, [*rows[:20], *((-n, [0] * 16) for n in range(1, 20))], rows
    )
    assert max(staged_counts) < 0.05 * 39 * 3000


def test_quantize_rounds_down_and_returns_null_for_invalid_vectors(spark):
    embeddings = [[0.999, -0.001, -1.0], [], None, [1.0, None], [math.nan], [-math.inf]]
    df = make_df(spark, zip(embeddings), "embedding array<float>")
    vectors = [
        vector for (vector,) in df.select(quantize(F.col("embedding"), 256)).collect()
    ]
    assert vectors == [[255, -1, -256], [], None, None, None, None]
