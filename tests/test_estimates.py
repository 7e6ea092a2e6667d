"""Test that sketches stay within their error bounds and models beat baselines on held-out data."""

import datetime as dt
from bisect import bisect_left, bisect_right
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import awkward_data, shop
from tests.helpers import (
    row_multiset,
    declared_columns,
    connect_duckdb,
    make_df,
    make_item,
    make_order,
)
from tillbook.models import forecast, recommend, refund_risk, segments
from tillbook.operators import cleaning
from tillbook.operators.shaping import filter_valid_dates
from tillbook.queries import estimates, summaries
from tillbook.queries import sql_parts as sql
from tillbook.sources.tables import RawTables
from tillbook.storage.scratch import stage


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def exact(data_dir):
    connection = connect_duckdb(data_dir)
    connection.execute(
        f"CREATE TABLE orders AS FROM ({sql.ORDERS}) WHERE date IS NOT NULL"
    )
    connection.execute(
        f"CREATE TABLE lines AS FROM ({sql.ORDER_LINES}) WHERE sku IS NOT NULL"
    )
    return lambda statement: connection.execute(statement).fetchall()


@pytest.fixture(scope="module")
def sample(spark, data_root):
    raw = RawTables(spark, str(data_root / "sf0.001"))
    return stage(cleaning.clean_baskets(raw.orders, raw.customers)), raw.refunds


def assert_counts_close(actual, expected, count_index, tolerance):
    """Assert that the count at ``count_index`` is close and all other columns match exactly."""
    approx_counts, exact_counts = (
        {
            (*row[:count_index], *row[count_index + 1 :]): row[count_index]
            for row in rows
        }
        for rows in (actual, expected)
    )
    assert len(actual) == len(expected) and approx_counts.keys() == exact_counts.keys()
    errors = [
        (abs(approx_counts[key] - count), count) for key, count in exact_counts.items()
    ]
    assert all(error <= max(5, 2 * tolerance * count) for error, count in errors)
    assert (
        np.mean([error <= max(2, tolerance * count) for error, count in errors]) >= 0.99
    )


def test_approx_unique_customers_within_tolerance(spark, data_dir, exact):
    expected = exact(
        """SELECT date, city, channel, count(order_id), count(DISTINCT customer_id)
        FROM orders GROUP BY ALL"""
    )
    rows = estimates.approx_unique_customers(spark, data_dir).collect()
    assert_counts_close(rows, expected, 4, 0.15)


def test_uncleaned_summary_approximates_only_customer_count(spark, data_dir, exact):
    rows = summaries.uncleaned_summary(spark, data_dir).collect()
    assert_counts_close(rows, exact(summaries.UNCLEANED_SUMMARY_EXACT_SQL), 4, 0.15)


def test_approx_customer_reach_within_tolerance(spark, data_dir, exact):
    counts_sql = "count(*), count(DISTINCT customer_id) FROM orders GROUP BY ALL"
    expected = exact(
        f"""SELECT city, 'week', CAST(date_trunc('week', date) AS DATE), {counts_sql}
        UNION ALL SELECT city, 'month', CAST(date_trunc('month', date) AS DATE), {counts_sql}
        UNION ALL SELECT city, 'all', min(date), {counts_sql}"""
    )
    assert_counts_close(
        estimates.approx_customer_reach(spark, data_dir).collect(), expected, 4, 0.05
    )


def test_order_value_quantiles_are_observed_values_within_rank_error(
    spark, data_dir, exact
):
    expected = exact("""SELECT CAST(date_trunc('month', date) AS DATE), city, channel,
            list(total_amount ORDER BY total_amount) FROM orders GROUP BY ALL""")
    amounts_by_key = {row[:3]: row[3] for row in expected}
    rows = estimates.approx_order_value_quantiles(spark, data_dir).collect()
    assert row_multiset(row[:4] for row in rows) == row_multiset(
        (*key, len(amounts)) for key, amounts in amounts_by_key.items()
    )
    for row in rows:
        sorted_amounts = amounts_by_key[row[:3]]
        rank_tolerance = 0.005 * row.orders + 1
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[4:], strict=True):
            min_rank = bisect_left(sorted_amounts, estimate) + 1
            max_rank = bisect_right(sorted_amounts, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - rank_tolerance
                <= quantile * row.orders
                <= max_rank + rank_tolerance
            )


def test_forecast_beats_seasonal_naive_baseline(spark, data_dir, exact):
    rows = estimates.forecast_city_revenue(spark, data_dir).collect()
    forecast_start = estimates.FORECAST_FROM
    daily_revenue = exact(
        "SELECT city, date, sum(total_amount) FROM orders GROUP BY ALL"
    )
    gross = Counter(
        {
            (city, (day - forecast_start).days): amount
            for city, day, amount in daily_revenue
        }
    )
    cities = {city for city, day in gross if city is not None and day < 0}
    assert row_multiset(row[:4] for row in rows) == row_multiset(
        (city, forecast_start + dt.timedelta(n), gross[city, n], gross[city, n % 7 - 7])
        for city in cities
        for n in range(14)
    )
    assert all(0 <= row.forecast_eur < np.inf for row in rows)
    forecast_error = sum(abs(row.forecast_eur - float(row.actual_eur)) for row in rows)
    assert forecast_error < sum(abs(row.baseline_eur - row.actual_eur) for row in rows)


def test_forecast_learns_seasonality_and_trend_without_leakage(spark):
    def expected_revenue(day):
        return (300 if day % 7 == 5 else 100) * 1.002**day

    def observed_revenue(day):
        return 1e6 if day >= 0 else 1.0 if day == -9 else expected_revenue(day)

    forecast_start = dt.datetime(2025, 3, 1)
    rows = [
        ("Paris", forecast_start + dt.timedelta(day), observed_revenue(day))
        for day in range(-84, 14)
    ]
    orders_df = make_df(
        spark, rows, "city string, created_at timestamp_ntz, total_amount double"
    )
    result = (
        forecast.forecast_city_revenue(orders_df, forecast_start.date())
        .orderBy("date")
        .collect()
    )
    assert [row.forecast_eur for row in result] == pytest.approx(
        list(map(expected_revenue, range(14))), 0.01
    )


def test_refund_risk_meets_auc_threshold_on_held_out_orders(spark, data_dir, exact):
    result = estimates.predict_refund_risk(spark, data_dir).toPandas()
    expected = exact(
        f"""SELECT order_id, date, EXISTS (
            FROM ({sql.REFUNDS}) AS r
            WHERE r.order_id = o.order_id AND r.date - o.date BETWEEN 0 AND 7
        ) FROM orders AS o WHERE order_id IS NOT NULL AND date >= '{estimates.PREDICT_FROM}'"""
    )
    assert row_multiset(result.iloc[:, :3].itertuples(index=False)) == row_multiset(
        expected
    )
    assert result.probability.between(0, 1).all()
    ranks = result.probability.rank()
    positives = result.refunded.sum()
    auc = (ranks[result.refunded].mean() - (positives + 1) / 2) / (
        len(result) - positives
    )
    assert auc >= 0.6


def test_refund_risk_does_not_leak_future_refunds(sample):
    baskets_df, refunds_df = sample
    cutoff_date = estimates.PREDICT_FROM

    def score_orders(known_refunds_df):
        predictions_df = refund_risk.predict_refund_risk(
            baskets_df, known_refunds_df, cutoff_date
        )
        return dict(predictions_df.select("order_id", "probability").collect())

    past_refunds_df = filter_valid_dates(refunds_df).where(F.col("date") < cutoff_date)
    assert score_orders(refunds_df) == pytest.approx(
        score_orders(past_refunds_df), abs=1e-6
    )


def test_segments_match_nearest_centroid_and_have_low_inertia(spark, data_dir, exact):
    rows = estimates.segment_customers(spark, data_dir).collect()
    expected = exact(
        """SELECT customer_id, (SELECT max(date) FROM orders) - max(date), count(*),
            sum(total_amount) FROM orders GROUP BY customer_id"""
    )
    assert row_multiset(row[:4] for row in rows) == row_multiset(expected)

    labels = np.array([row.segment for row in rows])
    features = np.log1p(np.array([row[1:4] for row in rows], dtype=float).clip(0))
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(labels) == set(range(5))
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(5)])
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(squared_distances.argmin(axis=1) == labels) >= 0.95
    assert (
        squared_distances[np.arange(len(rows)), labels].sum()
        <= 0.35 * (features**2).sum()
    )


def test_recommendations_beat_popularity_baseline(spark, data_dir, exact):
    training_sql = f"lines WHERE date < '{estimates.PREDICT_FROM}'"
    customer_ids = [
        customer_id
        for (customer_id,) in exact(f"SELECT DISTINCT customer_id FROM {training_sql}")
    ]
    popularity_sql = "GROUP BY sku ORDER BY count(DISTINCT customer_id) DESC, sku"
    ranked_skus = [
        sku for (sku,) in exact(f"SELECT sku FROM {training_sql} {popularity_sql}")
    ]
    held_out_purchases = set(
        exact(f"SELECT customer_id, sku FROM {training_sql.replace('<', '>=')}")
    )

    rows = estimates.recommend_skus(spark, data_dir).collect()
    assert row_multiset(row[:2] for row in rows) == row_multiset(
        (c, n) for c in customer_ids for n in range(1, 11)
    )
    assert len({(row.customer_id, row.sku) for row in rows}) == len(rows)
    assert {row.sku for row in rows} <= set(ranked_skus)
    assert all(
        row.bought_later == ((row.customer_id, row.sku) in held_out_purchases)
        for row in rows
    )
    baseline_hits = sum(
        (customer_id, sku) in held_out_purchases
        for customer_id in customer_ids
        for sku in ranked_skus[:10]
    )
    assert sum(row.bought_later for row in rows) > baseline_hits


@pytest.mark.parametrize(
    ("query", "key", "estimate"),
    [
        (
            estimates.approx_unique_customers,
            ["date", "city", "channel"],
            "unique_customers",
        ),
        (summaries.uncleaned_summary, ["date", "city", "channel"], "unique_customers"),
        (
            estimates.approx_customer_reach,
            ["city", "period", "period_start"],
            "customers",
        ),
        (
            estimates.approx_order_value_quantiles,
            ["month", "city", "channel"],
            "p99_eur",
        ),
        (estimates.forecast_city_revenue, ["city", "date"], "forecast_eur"),
        (estimates.predict_refund_risk, ["order_id"], "probability"),
        (estimates.segment_customers, ["customer_id"], "segment"),
        (estimates.recommend_skus, ["customer_id", "sku"], "position"),
    ],
)
def test_edge_case_data_yields_one_finite_estimate_per_key(
    spark, tmp_path, query, key, estimate
):
    estimates_df = query(
        spark, str(awkward_data.write(tmp_path, awkward_data.tables()))
    )
    assert estimates_df.dtypes == declared_columns(query.__name__)
    result = estimates_df.toPandas()
    assert len(result) and not result.duplicated(key).any()
    assert np.isfinite(result[estimate].astype(float)).all()


def test_models_handle_minimal_training_data(spark):
    orders = [
        make_order("O1", make_item(-1, "1")),
        make_order("O2", make_item(1, "1", "B"), delivered="2025-03-02"),
    ]
    raw_orders_df, customers_df, refunds_df = shop.make_raw_dfs(spark, orders)
    orders_df = cleaning.clean_orders(raw_orders_df, customers_df)
    baskets_df = cleaning.clean_baskets(raw_orders_df, customers_df)

    assert segments.segment_customers(orders_df).first().segment == 0
    risks_df = refund_risk.predict_refund_risk(baskets_df, refunds_df, shop.MARCH_2)
    assert risks_df.first().probability == 0.5
    forecasts = forecast.forecast_city_revenue(orders_df, shop.MARCH_2).collect()
    assert [row.forecast_eur for row in forecasts] == [0.0] * 14
    lines_df = cleaning.valid_lines(baskets_df)
    assert row_multiset(
        recommend.recommend_skus(lines_df, shop.MARCH_2)
    ) == row_multiset([("C1", 1, "A", False)])
