"""Data mixing tests: held-out domain posteriors, and sampling rates against a NumPy least-squares reference."""

import numpy as np
import pytest

from tests.helpers import row_multiset, final_plan, make_df
from tests.llm.samples import (
    make_documents_df,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tillbook.llm.domain_classifier import compute_domain_posteriors, fit_domain_model
from tillbook.llm.mixing import apply_mixture, plan_mixture

DOMAINS = ["de", "en", "fr"]
WEIGHTS = {"de": 3, "en": 2, "fr": 5}
DOC_LANGUAGES = ["en"] * 150 + ["de"] * 60 + ["fr"] * 60
TEXTS = [
    generate_text(100 + n, 20 + n % 30, lang) for n, lang in enumerate(DOC_LANGUAGES)
]
TEXTS += [
    f"{generate_text(n, 20)} {generate_text(n, 20, 'fr')}" for n in range(500, 560)
]


def fit(spark, rows):
    return fit_domain_model(make_df(spark, rows, "text string, domain string"))


def tokens_and_rates(plan):
    rows = plan.orderBy("doc_id").collect()
    tokens = np.array([np.multiply(row.posterior, row.n_tokens) for row in rows])
    return (
        tokens,
        np.array([row.rate for row in rows]),
        np.array([row.copies for row in rows]),
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [(generate_text(n, 80, lang), lang) for lang in DOMAINS for n in range(20)]
    return fit(spark, [*rows, (None, "xx"), (" ", "xx"), ("no label", None)])


@pytest.fixture(scope="module")
def docs(spark):
    return make_documents_df(spark, enumerate(TEXTS))


def test_posteriors_distinguish_single_domain_and_mixed_texts(docs, model):
    posteriors_df = compute_domain_posteriors(docs, model).orderBy("key.doc_id")
    assert "Python" not in final_plan(posteriors_df)
    posteriors = np.array([row.posterior for row in posteriors_df.collect()])
    assert model.domains == DOMAINS and np.allclose(posteriors.sum(axis=1), 1)
    assert [
        DOMAINS[i] for i in posteriors[: len(DOC_LANGUAGES)].argmax(axis=1)
    ] == DOC_LANGUAGES
    lowest, second, _ = np.sort(posteriors).T
    assert (
        np.median(second[len(DOC_LANGUAGES) :])
        > 0.01
        > 1e-6
        > max(*second[: len(DOC_LANGUAGES)], *lowest)
    )


def test_expected_and_sampled_token_counts_match_targets(docs, model):
    tokens, rates, copies = tokens_and_rates(
        plan_mixture(docs, model, WEIGHTS, budget=1.5)
    )
    targets = 1.5 * tokens.sum() * np.array([0.3, 0.2, 0.5])
    assert round(tokens.sum()) == sum(len(text.split()) for text in TEXTS)
    assert np.allclose(rates @ tokens, targets, rtol=1e-3)
    assert np.allclose(copies @ tokens, targets, rtol=0.15)
    assert np.all(np.abs(copies - rates) < 1)

    # When no bound constraint is active, the rates are the solution closest to 1.
    posteriors = tokens / tokens.sum(axis=1, keepdims=True)
    expected_rates = 1 + posteriors @ np.linalg.solve(
        tokens.T @ posteriors, targets - tokens.sum(axis=0)
    )
    assert np.allclose(rates, expected_rates, atol=1e-3)


def test_infeasible_target_yields_constrained_minimum(docs, model, caplog):
    plan = plan_mixture(docs, model, {"fr": 1, "absent": 5}, max_rate=2, max_steps=12)
    tokens, rates, _ = tokens_and_rates(plan)
    available_tokens = tokens.sum(axis=0)
    residuals = (rates @ tokens - [0, 0, available_tokens.sum()]) / available_tokens
    gradient = tokens @ residuals / tokens.sum(axis=1)
    assert rates.min() >= 0 and rates.max() == 2
    assert np.abs(np.clip(rates - gradient, 0, 2) - rates).mean() < 0.01
    assert "Domain fr gets" in caplog.text


def test_sampling_depends_on_seed_but_not_partitioning(docs, model):
    def get_copy_counts(df, seed):
        return row_multiset(
            plan_mixture(df, model, WEIGHTS, seed=seed).select("doc_id", "copies")
        )

    assert (
        get_copy_counts(docs.coalesce(1), 0)
        == get_copy_counts(docs, 0)
        != get_copy_counts(docs, 1)
    )


def test_edge_case_rows_are_replicated_unchanged_according_to_plan(spark, model):
    rows = [*edge_case_rows(), *enumerate(TEXTS[140:220], 100)]
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    plan = plan_mixture(docs, model, {"en": 50, "de": 1}, budget=2)
    plan_rows = plan.collect()
    assert len(plan_rows) == len(set(rows))
    assert all(
        np.allclose(row.posterior, 1 / 3) for row in plan_rows if not row.n_tokens
    )

    input_counts = row_multiset(docs)
    output_counts = row_multiset(apply_mixture(docs, plan))
    assert output_counts.keys() <= input_counts.keys()
    replication_factors = [
        (row[0], output_counts[row] / count) for row, count in input_counts.items()
    ]
    assert row_multiset(replication_factors) == row_multiset(
        (row.doc_id, float(row.copies)) for row in plan_rows
    )


def test_mixing_is_noop_without_labels_or_documents(spark, docs, model):
    assert row_multiset(
        apply_mixture(docs, plan_mixture(docs, fit(spark, []), WEIGHTS))
    ) == row_multiset(docs)
    empty_df = make_documents_df(spark, [])
    assert (
        apply_mixture(empty_df, plan_mixture(empty_df, model, WEIGHTS)).collect() == []
    )
    with pytest.raises(ValueError, match="not negative"):
        plan_mixture(docs, model, {"en": -1})
