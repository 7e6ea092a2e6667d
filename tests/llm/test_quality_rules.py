"""Quality rule tests: text metrics against a brute-force reference, and boilerplate removal thresholds."""

import re
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.helpers import row_multiset, final_plan
from tests.llm.samples import (
    text_strategy,
    make_documents_df,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tillbook.llm.line_frequency import BoilerplateThresholds, remove_frequent_lines
from tillbook.llm.quality_rules import (
    TEXT_METRICS,
    apply_quality_rules,
    filter_by_quality_rules,
    compute_text_metrics,
)


def reference_text_metrics(text):
    def split_words(segment):
        return re.findall(r"[^\x20\x09-\x0D]+", segment)

    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for n in range(8)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def run_line_removal(spark, rows, **limits):
    docs = make_documents_df(
        spark, [(doc_id, text, None, host) for doc_id, text, host in rows]
    )
    result = remove_frequent_lines(
        docs, F.col("source"), BoilerplateThresholds(**limits)
    ).collect()
    assert len(result) == len(rows)
    return {row.doc_id: (row.text, row.n_removed_lines, row.depleted) for row in result}


@settings(max_examples=400)
@given(
    text_strategy
    | st.lists(st.sampled_from(["a ", "a ", "a\n", "b "]), max_size=60).map("".join)
)
def test_text_metrics_match_brute_force_reference(text):
    assert compute_text_metrics(text.encode()) == reference_text_metrics(text)


def test_computes_full_text_metrics_without_modifying_edge_case_rows(spark):
    result_df = apply_quality_rules(
        with_conflicting_columns(make_documents_df(spark, edge_case_rows()))
    )
    expected = [
        (doc_id, text, *reference_text_metrics(text or ""))
        for doc_id, text in edge_case_rows()
    ]
    assert row_multiset(
        result_df.select("doc_id", "text", *TEXT_METRICS)
    ) == row_multiset(expected)


def test_text_exactly_at_threshold_passes(spark):
    def make_text(n_words, n_repeated):
        unique_words = [f"w{'x' * i}" for i in range(n_words - n_repeated)]
        return " ".join(unique_words + unique_words[:n_repeated])

    rows = enumerate(
        [make_text(19, 0), make_text(20, 0), make_text(60, 9), make_text(59, 9)]
    )
    result = (
        apply_quality_rules(make_documents_df(spark, rows)).orderBy("doc_id").collect()
    )
    assert [(row.base_failed, row.kept) for row in result] == [
        (True, False),
        (False, True),
        (False, True),
        (True, False),
    ]


def test_counts_normalised_lines_per_host(spark):
    footers = ["Page 1 of 20", "  PAGE\t7  of 3\r", "page 12 of 12"]
    bodies = [generate_text(seed, 30) for seed in range(8)]
    hosts = ["a"] * 3 + [None] * 3 + ["b"] * 2
    rows = [
        (n, f"{footers[n % 3]}\n\n{bodies[n]}", host) for n, host in enumerate(hosts)
    ]
    result = run_line_removal(spark, rows, always_allowed=2)
    assert [result[n] for n in range(6)] == [
        (f"\n{body}", 1, False) for body in bodies[:6]
    ]
    assert [result[n] for n in (6, 7)] == [(rows[n][1], 0, False) for n in (6, 7)]


def test_duplicate_lines_and_rows_count_once_in_document_frequency(spark):
    rows = [(1, "menu\n" * 9, "a")] * 4 + [(2, "menu", "a")]
    assert run_line_removal(spark, rows, always_allowed=2)[1] == (
        "menu\n" * 9,
        0,
        False,
    )
    assert run_line_removal(spark, rows, always_allowed=1)[1] == ("", 9, True)


def test_duplicate_texts_are_removed_as_boilerplate_unless_counted_once(spark):
    bodies = [generate_text("copied", 30)] * 4 + [
        generate_text(seed, 30) for seed in range(2)
    ]
    rows = [(n, f"menu\n{body}", "a") for n, body in enumerate(bodies)]
    assert run_line_removal(spark, rows, always_allowed=2)[0] == ("", 2, True)
    result = run_line_removal(spark, rows, always_allowed=2, copies_count_once=True)
    assert result == {n: (body, 1, False) for n, body in enumerate(bodies)}


def test_removes_lines_exceeding_max_share_or_max_documents(spark):
    shared_lines = ["in three\nin four\n"] * 3 + ["in four\n"] + [""] * 8
    rows = [
        (n, lines + generate_text(n, 30), "a") for n, lines in enumerate(shared_lines)
    ]
    for limits in ({"max_share": 0.25}, {"max_share": 1, "max_documents": 3}):
        assert (
            run_line_removal(spark, rows, always_allowed=1, **limits)[0][0]
            == f"in three\n{generate_text(0, 30)}"
        )


def test_flags_document_as_depleted_below_min_kept_share_or_chars(spark):
    short_line, long_line = "s" * 4, "l" * 19
    texts = [
        f"{short_line}\n{'a' * 10}",
        f"{short_line}\n{'b' * 9}",
        f"{long_line}\n{'c' * 20}",
    ]
    texts += [f"{long_line}\n{'d' * 19}", "tiny"]
    rows = [(n, text, "a") for n, text in enumerate(texts)]
    result = run_line_removal(
        spark, rows, always_allowed=1, min_kept_share=0.5, min_kept_chars=10
    )
    assert [result[n][2] for n in range(5)] == [False, True, False, True, False]


def test_removes_boilerplate_from_text_with_many_lines(spark):
    rows = [(1, "own\nmenu\n" * 50_000, "a"), (2, "menu", "a")]
    assert run_line_removal(spark, rows, always_allowed=1)[1] == (
        "own\n" * 50_000,
        50_000,
        False,
    )


def test_selecting_only_kept_flag_does_not_shuffle_text(spark, data_root, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    plan = final_plan(apply_quality_rules(docs).select("doc_id", "kept"))
    assert plan.count("ArrowEvalPython") == 1
    shuffle_inputs = re.findall(r"Exchange .*\n(.*)", plan)
    assert shuffle_inputs and not any(
        re.search(r"[\[ ]text#", columns) for columns in shuffle_inputs
    )


def test_filter_preserves_other_columns_and_handles_empty_input(spark):
    docs = with_conflicting_columns(
        make_documents_df(spark, [(1, generate_text(1, 30)), (2, "short")])
    )
    assert (
        filter_by_quality_rules(docs).collect() == docs.filter("doc_id = 1").collect()
    )
    assert filter_by_quality_rules(make_documents_df(spark, [])).collect() == []
