"""Language identification tests: cross-parsing against a brute-force reference, and held-out accuracy."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import row_multiset
from tests.llm.samples import (
    SYLLABLES,
    make_documents_df,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tillbook.llm.language_id import fit_language_model, identify_languages
from tillbook.llm.suffix_automaton import build_automaton, count_phrases


def reference_phrase_count(training_text: bytes, text: bytes) -> int:
    n_phrases = 0
    while text:
        match_length = max(n for n in range(len(text) + 1) if text[:n] in training_text)
        text, n_phrases = text[max(match_length, 1) :], n_phrases + 1
    return n_phrases


def predict_languages(spark, model, texts):
    predictions_df = identify_languages(
        make_documents_df(spark, enumerate(texts)), model
    ).orderBy("doc_id")
    return [(row.lang_pred, row.score) for row in predictions_df.collect()]


@pytest.fixture(scope="module")
def model(spark):
    # Imbalanced training set: one language has about 10x the data, and one text is heavily duplicated.
    rows = [
        (0, generate_text(n, 60, lang), lang) for lang in SYLLABLES for n in range(8)
    ]
    rows += [(0, generate_text(n, 60), "en") for n in range(80)] + [rows[0]] * 50
    rows += [(0, None, "xx"), (0, "123", "xx"), (0, "no label", None)]
    return fit_language_model(with_conflicting_columns(make_documents_df(spark, rows)))


@settings(max_examples=300)
@given(st.text("abé ", min_size=1), st.lists(st.text("abcé ", max_size=20), min_size=1))
def test_phrase_counts_equal_greedy_longest_match_reference(training_text, texts):
    training_text, texts = training_text.encode(), [text.encode() for text in texts]
    padded_bytes = np.array([list(text.ljust(40, b"\0")) for text in texts], np.uint8).T
    automaton = build_automaton(training_text)
    assert count_phrases(automaton, padded_bytes).tolist() == [
        reference_phrase_count(training_text, t) for t in texts
    ]
    assert automaton.targets.max() < 2 * len(training_text)


def test_predicts_language_of_held_out_texts(spark, model):
    expected_langs = list(SYLLABLES) * 25
    texts = [
        generate_text(1000 + n, 6 + n, lang).title()
        for n, lang in enumerate(expected_langs)
    ]
    predictions = predict_languages(spark, model, texts)
    assert [lang for lang, _ in predictions] == expected_langs
    assert all(0.25 < score <= 1 for _, score in predictions)


def test_prediction_uses_full_text(spark, model):
    text = f"{generate_text(1, 20_000, 'de')} {generate_text(1, 60_000, 'fr')}"
    assert predict_languages(spark, model, [text]) == [("fr", 1.0)]


def test_only_texts_without_letters_are_undetermined(spark, model):
    rows = [*edge_case_rows(), (90, "12 !? 😀"), (91, "\u0301")]
    predictions = identify_languages(
        with_conflicting_columns(make_documents_df(spark, rows)), model
    ).collect()
    assert row_multiset((row.doc_id, row.text) for row in predictions) == row_multiset(
        rows
    )
    for row in predictions:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in SYLLABLES and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)


def test_ties_are_broken_alphabetically(spark):
    tied_model = fit_language_model(
        make_documents_df(spark, [(1, "same", "b"), (2, "same", "a")])
    )
    assert predict_languages(spark, tied_model, ["same"]) == [("a", 0.5)]


def test_normalisation_does_not_favour_low_resource_language(spark):
    rows = [(n, generate_text(n, 200), "en") for n in range(40)] + [(0, "a", "xx")]
    model = fit_language_model(make_documents_df(spark, rows))
    assert predict_languages(spark, model, [generate_text(99, 30)])[0][0] == "en"


def test_enforces_sample_size_and_language_count_limits(spark):
    docs = make_documents_df(
        spark, [(n, generate_text(n, 500), "ab"[n % 2]) for n in range(40)]
    )
    sampled_model = fit_language_model(
        docs, texts_per_language=3, passages_per_language=5
    )
    assert all(
        0 < len(automaton.sources) <= 3 * 505
        for automaton in sampled_model.automata.values()
    )
    with pytest.raises(ValueError, match="different labels"):
        fit_language_model(docs, max_languages=1)


def test_handles_empty_training_set_and_empty_input(spark, model):
    assert predict_languages(
        spark, fit_language_model(make_documents_df(spark, [])), ["word"]
    ) == [("und", 0)]
    assert predict_languages(spark, model, []) == []
