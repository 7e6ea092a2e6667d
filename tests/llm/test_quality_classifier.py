"""Quality classifier tests: components against their definitions, and held-out accuracy."""

import numpy as np
import pytest

from tests.helpers import row_multiset, make_df
from tests.llm.samples import (
    make_documents_df,
    generate_low_quality_text,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tillbook.llm import quality_classifier
from tillbook.llm.quality_classifier import (
    FEATURES,
    drop_low_quality,
    dual_coordinate_descent,
    fit_quality_model,
    extract_ngram_features,
    score_quality,
)

LABELS_SCHEMA = "doc_id long, label int"
TRAINING_EXAMPLES = [(generate_low_quality_text(n), 0) for n in range(24)] + [
    (generate_text(n, 20 + n), 1) for n in range(100, 160)
]


def fit(spark, examples, extra_labels=(), **fit_kwargs):
    docs = make_documents_df(spark, [(n, text) for n, (text, _) in enumerate(examples)])
    labels = [(n, label) for n, (_, label) in enumerate(examples)]
    labels_df = make_df(spark, [*labels, *extra_labels], LABELS_SCHEMA)
    return fit_quality_model(with_conflicting_columns(docs), labels_df, **fit_kwargs)


@pytest.fixture(scope="module")
def model(spark):
    return fit(spark, TRAINING_EXAMPLES)


def test_classifies_held_out_texts_accurately(spark, model):
    texts = [generate_low_quality_text(n) for n in range(1000, 1040)] + [
        generate_text(n, 10 * n) for n in range(3, 43)
    ]
    scored_rows = score_quality(
        make_documents_df(spark, enumerate(texts)), model
    ).collect()
    assert sum(row.predicted == (row.doc_id >= 40) for row in scored_rows) >= 78


def test_log_count_ratios_use_all_labelled_texts_regardless_of_sample_size(
    spark, model
):
    counts = np.zeros((2, FEATURES))
    for text, label in TRAINING_EXAMPLES:
        counts[label, extract_ngram_features(text.encode())] += 1
    seen_mask = counts.any(axis=0)
    neg_counts, pos_counts = counts[:, seen_mask] + 1
    assert np.allclose(
        model.ratios[seen_mask],
        np.log(pos_counts / pos_counts.sum() / (neg_counts / neg_counts.sum())),
        atol=1e-5,
    )
    assert not model.ratios[~seen_mask].any()

    sampled_model = fit(spark, TRAINING_EXAMPLES, max_examples=6, max_indicators=600)
    assert np.array_equal(sampled_model.ratios, model.ratios)
    assert 0 < np.count_nonzero(sampled_model.weights) <= 600


def test_invalid_labels_and_join_strategy_do_not_affect_weights(
    spark, model, monkeypatch
):
    monkeypatch.setattr(quality_classifier, "_MAX_BROADCAST_LABELS", 0)
    refit_model = fit(
        spark,
        TRAINING_EXAMPLES,
        [(0, 1), (30, None), (31, 7), (None, 0), (9999, 0), (40, 1)],
    )
    assert np.array_equal(refit_model.weights, model.weights)


def test_dual_coordinate_descent_minimises_hinge_objective():
    rng = np.random.default_rng(1)
    points = rng.normal(size=(80, 4))
    labels = np.sign(points @ [1, -2, 0, 1] + rng.normal(size=80) + 0.5)

    def objective(params):
        margins = labels * (points @ params[:4] + params[4])
        return params @ params / 2 + 0.5 * np.maximum(0, 1 - margins).sum()

    vectors = [(np.arange(4), point) for point in points]
    solution = np.append(
        *dual_coordinate_descent(vectors, labels, 4, 0.5, 1e-9, max_passes=5000)
    )
    perturbed_solutions = solution + rng.normal(scale=0.01, size=(500, 5))
    assert objective(solution) <= min(map(objective, perturbed_solutions))


def test_feature_extraction_does_not_truncate_long_texts():
    text = generate_text(0, 50_000).encode()
    assert len(extract_ngram_features(text + b" NEW!! NEW!!")) > len(
        extract_ngram_features(text)
    )


def test_edge_case_rows_are_scored_from_text_only(spark, model):
    docs = with_conflicting_columns(make_documents_df(spark, edge_case_rows()))
    scored_rows = score_quality(docs, model).collect()
    assert row_multiset((row.doc_id, row.text) for row in scored_rows) == row_multiset(
        edge_case_rows()
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in scored_rows
    )
    assert len({row.score for row in scored_rows if not (row.text or "").strip()}) == 1

    filtered_rows = drop_low_quality(docs, model).collect()
    assert len(filtered_rows) == sum(row.predicted for row in scored_rows)
    assert {(row.score, row.predicted) for row in filtered_rows} == {("own", "own")}


def test_fits_valid_model_with_few_or_no_examples(spark, model):
    docs = make_documents_df(spark, [(1, "some text")])
    assert tuple(score_quality(docs, fit(spark, [])).first())[-2:] == (0.5, 1)
    assert score_quality(docs, fit(spark, [(None, 0), ("", 0)])).first().predicted == 0
    assert score_quality(make_documents_df(spark, []), model).collect() == []
