"""Test URL parsing and rules on hand-written cases, and accuracy on synthetic held-out URLs."""

import math

import pytest
from pyspark.sql import functions as F

from tests.helpers import row_multiset, final_plan, make_df
from tests.llm.samples import generate_text, with_conflicting_columns
from tillbook.llm.queries import URL_RULES
from tillbook.llm.url_filter import (
    UrlModel,
    UrlRule,
    fit_url_model,
    classify_urls,
    ngram_buckets,
)

LABELLED_SCHEMA = "url string, blocked boolean"
NEUTRAL_MODEL = UrlModel([0.0] * 8, 0.0)


def labelled_url(n):
    name = generate_text(n, 2).replace(" ", "-")
    blocked = n % 3 == 0
    topic = (["casino", "pills"] if blocked else ["news", "wiki"])[n % 2]
    url = (
        f"https://{name}.example/{topic}"
        if n % 5 < 2
        else f"http://{topic}{name}.test/"
    )
    return url, blocked


def run_url_filter(spark, urls, model=NEUTRAL_MODEL, rules=URL_RULES):
    urls_df = with_conflicting_columns(make_df(spark, zip(urls), "url string"))
    return classify_urls(urls_df, model, rules)


@pytest.fixture(scope="module")
def model(spark):
    rows = [*map(labelled_url, range(150)), (None, True), ("http://a.test/", None)]
    return fit_url_model(make_df(spark, rows, LABELLED_SCHEMA), buckets=4096)


def test_longest_matching_rule_takes_precedence(spark):
    expected = [
        (
            "https://A.Example.NET/en/x?q=/de/",
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/#/en/", "example.net", "/EN/", "net/", "block"),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        ("x://net/", "net", "/", "net/", "block"),
        ("http://planet/", "planet", "/", None, "allow"),
        ("http://a.net?x/y", "a.net", "", None, "allow"),
        ("http://u@a.net:80/", "u@a.net:80", "/", None, "allow"),
        ("://É.org/fr/\n://b", "É.org", "/fr/\n://b", "org/fr/", "allow"),
        ("http://example.com/de", "example.com", "/de", None, "allow"),
        ("example.com/de/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    classified_df = run_url_filter(spark, [row[0] for row in expected])
    assert row_multiset(
        classified_df.select("url", "host", "path", "rule", "verdict")
    ) == row_multiset(expected)


def test_block_rule_takes_precedence_on_tie(spark):
    rules = [UrlRule("allow", "a.test", "/"), UrlRule("block", "test", "/ab")]
    assert (
        run_url_filter(spark, ["http://a.test/ab"], rules=rules).first().rule
        == "test/ab"
    )
    with pytest.raises(ValueError, match="verdict"):
        run_url_filter(spark, [], rules=[UrlRule("maybe", "test", "/")])


def test_classifies_held_out_urls_accurately_without_python_udf_or_shuffle(
    spark, model
):
    classified_df = classify_urls(
        make_df(spark, map(labelled_url, range(1000, 1200)), LABELLED_SCHEMA), model
    )
    assert (
        sum((row.verdict == "block") == row.blocked for row in classified_df.collect())
        >= 196
    )
    plan_check_df = classify_urls(
        spark.range(9).select(F.col("id").cast("string").alias("url")), model
    )
    assert "Python" not in final_plan(plan_check_df) and "Exchange" not in final_plan(
        plan_check_df
    )


def test_rule_overrides_model(spark, model):
    urls = ["http://casino-pills.org/fr/casino", "http://casino-pills.org/de/casino"]
    assert [row.verdict for row in run_url_filter(spark, urls, model).collect()] == [
        "allow",
        "block",
    ]


def test_block_probability_is_sigmoid_of_score_over_all_ngrams(spark, model):
    path = "/" + generate_text(0, 20_000).replace(" ", "/") + "/casino"
    buckets_col = ngram_buckets(F.col("host"), F.col("path"), len(model.weights))
    row = (
        run_url_filter(spark, [f"http://a.test{path}"], model)
        .withColumn("grams", buckets_col)
        .first()
    )
    score = sum(model.weights[bucket] for bucket in row.grams) / math.sqrt(
        len(row.grams)
    )
    assert row.path == path
    assert row.block_probability == pytest.approx(
        1 / (1 + math.exp(-model.bias - score))
    )


def test_more_training_steps_reduce_log_loss(spark):
    labelled_df = make_df(spark, map(labelled_url, range(60)), LABELLED_SCHEMA)

    def compute_log_loss(steps):
        predictions = classify_urls(
            labelled_df, fit_url_model(labelled_df, buckets=512, steps=steps)
        ).collect()
        return -sum(
            math.log(abs(1 - row.blocked - row.block_probability))
            for row in predictions
        )

    assert 60 * math.log(2) > compute_log_loss(1) > compute_log_loss(3)


def test_handles_empty_input(spark, model):
    assert (
        fit_url_model(make_df(spark, [], LABELLED_SCHEMA), buckets=8, steps=2)
        == NEUTRAL_MODEL
    )
    assert run_url_filter(spark, [], model).collect() == []
