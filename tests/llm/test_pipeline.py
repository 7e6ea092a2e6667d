"""Corpus pipeline tests: the effect of each stage, and handling of edge-case input."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.helpers import row_multiset
from tests.llm.samples import (
    make_documents_df,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tillbook.llm import queries
from tillbook.storage.scratch import stage


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.01")


def table(spark, rows):
    return make_documents_df(spark, rows).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def test_each_stage_processes_previous_stage_output(spark, data_dir, pieces):
    stage_dfs = [queries.read_table(spark, data_dir, "documents")]
    for _, stage_fn in corpus_pipeline.STAGES[:-1]:
        stage_dfs.append(stage(stage_fn(spark, stage_dfs[-1], data_dir)))
        assert stage_dfs[-1].dtypes == stage_dfs[0].dtypes
    raw, filtered, classified, deduped, mixed = (
        {r.doc_id: r for r in df.collect()} for df in stage_dfs
    )
    assert (
        raw.keys() > filtered.keys() > classified.keys() > deduped.keys() > mixed.keys()
    )

    labels = queries.read_table(spark, data_dir, "labels").collect()
    high_quality_ids = {
        row.doc_id
        for row in labels
        if row.quality and len(raw[row.doc_id].text.split()) > 50
    }
    assert len(high_quality_ids & classified.keys()) >= 0.95 * len(high_quality_ids)
    assert not {row.doc_id for row in labels if not row.quality} & classified.keys()
    assert any(row.text != raw[doc_id].text for doc_id, row in filtered.items())
    assert all(row.n_chars == len(row.text) for row in filtered.values())
    assert len({row.text for row in deduped.values()}) == len(deduped)

    word_counts = [(row.lang, len(row.text.split())) for row in mixed.values()]
    english_fraction = sum(n for lang, n in word_counts if lang == "en") / sum(
        n for _, n in word_counts
    )
    assert english_fraction == pytest.approx(queries.LANGUAGE_WEIGHTS["en"], abs=0.05)

    encoded = corpus_pipeline.run(spark, data_dir).select("doc_id", "ids").collect()
    assert sorted(encoded) == sorted(
        (doc_id, [1, *pieces.encode(r.text), 2]) for doc_id, r in mixed.items()
    )


def test_rules_and_dedup_keep_one_copy_of_heavily_duplicated_text(spark, data_dir):
    docs = table(spark, [(n, generate_text(min(n, 2), 60)) for n in range(200)])
    filtered_df = stage(corpus_pipeline.quality_rules(spark, docs, data_dir))
    assert row_multiset(
        corpus_pipeline.near_dedup(spark, filtered_df, data_dir)
    ) == row_multiset(docs.filter("doc_id < 3"))


@pytest.mark.parametrize(("name", "apply"), corpus_pipeline.STAGES[:-1])
def test_stage_handles_edge_case_rows_and_preserves_conflicting_columns(
    spark, data_dir, name, apply
):
    rows = [(*row, ["en", None][i % 2]) for i, row in enumerate(edge_case_rows())]
    docs = with_conflicting_columns(table(spark, rows))
    result_df = apply(spark, docs, data_dir)
    assert result_df.dtypes == docs.dtypes
    assert row_multiset([]) < row_multiset(result_df) <= row_multiset(docs)


def test_all_stages_handle_empty_input(spark, data_dir):
    docs = table(spark, [])
    for _, stage_fn in corpus_pipeline.STAGES:
        docs = stage(stage_fn(spark, docs, data_dir))
    assert docs.columns == ["doc_id", "ids", "n_tokens"] and docs.isEmpty()
