"""Test that token IDs and counts from the distinct-chunk table match the tokenizer libraries."""

import json
from itertools import chain

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from tokenizers import Tokenizer

from tests.helpers import row_multiset, final_plan, make_df
from tests.llm.samples import (
    text_strategy,
    make_documents_df,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tillbook.llm import chunk_table
from tillbook.llm.chunk_table import join_chunks
from tillbook.llm.queries import resolve_tokenizer_path
from tillbook.llm.token_counts import count_tokens
from tillbook.llm.token_ids import PackedIds, decode_pieces, encode_pieces
from tillbook.llm.vocabularies import load_vocabulary

TOKENIZER_FILES = ["piece_bpe_32k.model", "word_bpe_49k.json", "byte_bpe_50k.json"]


@pytest.fixture(scope="module", params=TOKENIZER_FILES)
def vocabulary(request):
    return load_vocabulary(resolve_tokenizer_path(request.param))


@settings(max_examples=300)
@given(st.lists(text_strategy, min_size=1, max_size=4))
def test_chunked_encoding_matches_full_text_encoding(vocabulary, texts):
    chunks, chunk_counts = vocabulary.chunks(pa.array(texts))
    encoded_chunks = iter(vocabulary.segment(chunks.to_pylist()))
    for text, count in zip(texts, chunk_counts, strict=True):
        assert list(
            chain(*(next(encoded_chunks) for _ in range(count)))
        ) == vocabulary.encode(text)


@pytest.mark.parametrize("layout", [{}, {"shards": 7, "block_bytes": 40}])
def test_encode_and_decode_match_sentencepiece_on_edge_cases(
    spark, piece_file, pieces, layout
):
    docs_df = with_conflicting_columns(make_documents_df(spark, edge_case_rows()))
    encoded_df = encode_pieces(docs_df, piece_file, **layout)
    actual = encoded_df.withColumn("text", decode_pieces("ids", piece_file)).collect()

    expected_ids = [
        (n, pieces.encode(text or "", add_bos=True, add_eos=True))
        for n, text in edge_case_rows()
    ]
    expected = [(n, tuple(ids), pieces.decode(ids)) for n, ids in expected_ids]
    assert row_multiset(
        (row.doc_id, tuple(row.ids), row.text) for row in actual
    ) == row_multiset(expected)


def test_bos_and_eos_tokens_are_optional(spark, piece_file, pieces):
    docs_df = make_documents_df(spark, [(1, None), (2, "a b")])
    encoded_df = encode_pieces(docs_df, piece_file, begin_and_end=False)
    assert dict(encoded_df.collect()) == {1: [], 2: pieces.encode("a b")}


def test_invalid_token_ids_decode_to_null(spark, piece_file):
    ids_df = make_df(
        spark, [(None,), ([5, None],), ([-1],), ([32_000],), ([],)], "ids array<int>"
    )
    decoded = ids_df.select(decode_pieces("ids", piece_file)).collect()
    assert [text for (text,) in decoded] == [None, None, None, None, ""]


def test_each_distinct_chunk_is_tokenized_once(spark, piece_file):
    tokenized_count = spark.sparkContext.accumulator(0)

    class CountingPackedIds(PackedIds):
        def entries(self, chunks):
            tokenized_count.add(len(chunks))
            return super().entries(chunks)

    texts = [generate_text(seed, 200) for seed in range(30)]
    docs_df = make_documents_df(spark, enumerate(texts)).select("doc_id", "text")
    joined_df = join_chunks(
        docs_df, CountingPackedIds(load_vocabulary(piece_file)), block_bytes=3000
    )
    # Only chunks and their entries are shuffled, never the blocks.
    assert final_plan(joined_df).count("Exchange ") == 2
    assert tokenized_count.value == len(
        {word for text in texts for word in text.split()}
    )


def test_chunk_table_overflow_does_not_change_token_ids(
    spark, piece_file, pieces, monkeypatch
):
    monkeypatch.setattr(chunk_table, "TABLE_BYTES", 1000)
    rows = [(n, generate_text(n, 100)) for n in range(20)]
    encoded_df = encode_pieces(
        make_documents_df(spark, rows), piece_file, block_bytes=1000
    )
    assert sorted(encoded_df.collect()) == [
        (n, [1, *pieces.encode(text), 2]) for n, text in rows
    ]


def test_task_retries_do_not_drop_or_duplicate_rows(spark, piece_file, pieces):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost for the test")

    rows = [(n, generate_text(n, 20)) for n in range(20)]
    docs_df = make_documents_df(spark, rows)
    flaky_df = docs_df.mapInArrow(fail_first_attempt, docs_df.schema)
    encoded_df = encode_pieces(
        flaky_df, piece_file, begin_and_end=False, block_bytes=100
    )
    assert sorted(encoded_df.collect()) == [
        (n, pieces.encode(text)) for n, text in rows
    ]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_token_counts_match_reference_tokenizer_on_edge_cases(spark, pieces, name):
    path = resolve_tokenizer_path(name)
    tokenizer = pieces if path.suffix == ".model" else Tokenizer.from_file(str(path))
    docs_df = with_conflicting_columns(make_documents_df(spark, edge_case_rows()))
    texts = [(n, text or "") for n, text in edge_case_rows()]
    expected = [
        (n, len(text.encode()), len(tokenizer.encode(text))) for n, text in texts
    ]
    assert row_multiset(count_tokens(docs_df, path, block_bytes=400)) == row_multiset(
        expected
    )


def test_empty_input_returns_no_rows(spark, piece_file):
    assert encode_pieces(make_documents_df(spark, []), piece_file).collect() == []
    assert count_tokens(make_documents_df(spark, []), piece_file).collect() == []


def test_rejects_unsupported_tokenizers(spark, tmp_path):
    config = json.loads(resolve_tokenizer_path("word_bpe_49k.json").read_text())
    (tmp_path / "unsplit.json").write_text(json.dumps(config | {"pre_tokenizer": None}))
    with pytest.raises(ValueError, match="looks across spaces"):
        load_vocabulary(tmp_path / "unsplit.json")
    with pytest.raises(ValueError, match="not a sentencepiece model"):
        encode_pieces(
            make_documents_df(spark, []), resolve_tokenizer_path("word_bpe_49k.json")
        )
