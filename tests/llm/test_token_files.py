"""Test lossless round trips and corruption detection for the rANS coder and token files."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tests.helpers import row_multiset, fail_on_call
from tests.llm.samples import (
    make_documents_df,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tillbook.errors import ConfigurationError, MissingInputError
from tillbook.llm import token_files
from tillbook.llm.queries import WORD_TOKENIZER, resolve_tokenizer_path
from tillbook.llm.rans import PRECISION, ChecksumError, RansCoder, scale_counts
from tillbook.llm.token_files import read_token_files, write_token_files


def make_coder(tokens):
    return RansCoder(scale_counts(np.bincount(tokens)))


def write(docs_df, output_dir, **size_options):
    write_token_files(
        docs_df,
        resolve_tokenizer_path(WORD_TOKENIZER),
        str(output_dir),
        end_id=1,
        **size_options,
    )


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("tokens") / "set [1]"
    docs_df = with_conflicting_columns(make_documents_df(spark, edge_case_rows()))
    write(
        docs_df, output_dir, shard_tokens=20_000, block_tokens=150, segment_tokens=2048
    )
    return str(output_dir)


@settings(max_examples=100)
@given(st.lists(st.sampled_from([0, 1, 3, 10**6, 10**14]), min_size=1).filter(any))
def test_scaled_frequencies_sum_to_table_size_and_preserve_observed_tokens(counts):
    frequencies = scale_counts(np.array(counts))
    assert frequencies.sum() == 2**PRECISION
    assert [frequency > 0 for frequency in frequencies] == [
        count > 0 for count in counts
    ]


@settings(max_examples=40)
@given(
    st.integers(1, 5000),
    st.sampled_from([1, 2, 60_000]),
    st.sampled_from([1, 700, 4096]),
)
def test_segments_decode_in_any_order(length, vocab_size, segment_tokens):
    tokens = np.random.default_rng(length).zipf(1.3, length) % vocab_size
    coder = make_coder(tokens)
    stream, checkpoints = coder.encode(tokens, segment_tokens)
    reversed_segments = [
        coder.decode(stream, checkpoint) for checkpoint in reversed(checkpoints)
    ]
    assert np.array_equal(np.concatenate(reversed_segments[::-1]), tokens)


def test_encoded_size_is_close_to_entropy_bound():
    tokens = np.random.default_rng(0).zipf(1.2, 300_000) % 5000
    probabilities = np.unique(tokens, return_counts=True)[1] / len(tokens)
    entropy_bytes = -(probabilities * np.log2(probabilities)).sum() * len(tokens) / 8
    stream, checkpoints = make_coder(tokens).encode(tokens, 2**16)
    assert len(stream) < 1.005 * entropy_bytes
    assert (
        len(stream) + sum(len(checkpoint.states) for checkpoint in checkpoints)
        < 1.05 * entropy_bytes
    )


def test_corruption_is_detected_and_isolated_per_segment():
    tokens = np.arange(3000) % 97
    coder = make_coder(tokens)
    stream, (first, second, last) = coder.encode(tokens, 1024)
    corrupted = bytes([stream[0] ^ 255, stream[1] ^ 255]) + stream[2:-400]
    for checkpoint in (first, last):
        with pytest.raises(ChecksumError):
            coder.decode(corrupted, checkpoint)
    assert np.array_equal(coder.decode(corrupted, second), tokens[1024:2048])


def test_round_trip_preserves_all_rows_in_doc_id_order(spark, stored):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(WORD_TOKENIZER)))
    expected = [
        (n, (*tokenizer.encode(text or "").ids, 1)) for n, text in edge_case_rows()
    ]
    rows = read_token_files(spark, stored).orderBy("start").collect()
    assert row_multiset((row.doc_id, tuple(row.ids)) for row in rows) == row_multiset(
        expected
    )

    doc_ids = [row.doc_id for row in rows]
    assert doc_ids == [None, None, *sorted(doc_ids[2:])]
    assert [row.start for row in rows] == [
        0,
        *np.cumsum([len(row.ids) for row in rows])[:-1],
    ]
    assert spark.read.parquet(f"{stored}/shards".replace("[1]", "?1?")).count() > 1


@pytest.mark.parametrize("wanted", [(3, 3), (-5, 17), (23, 99), (50, 60)])
def test_range_read_matches_filtered_full_read(spark, stored, wanted):
    full_df = read_token_files(spark, stored)
    expected = full_df.filter(full_df.doc_id.between(*wanted)).collect()
    assert sorted(read_token_files(spark, stored, wanted).collect()) == sorted(expected)


def test_reading_corrupted_file_raises_checksum_error(spark, tmp_path):
    write(make_documents_df(spark, [(1, generate_text(1, 300))]), tmp_path)
    for path in (tmp_path / "blocks").glob("*.parquet"):
        blocks = pq.read_table(path)
        streams = pa.array(
            [stream[::-1] for stream in blocks["stream"].to_pylist()], pa.binary()
        )
        corrupted = blocks.drop_columns("stream").append_column("stream", streams)
        pq.write_table(corrupted, path.with_name(f"damaged-{path.name}"))
    with pytest.raises(PythonException, match="ChecksumError"):
        read_token_files(spark, str(tmp_path)).collect()


def test_empty_input_writes_valid_dataset_that_cannot_be_overwritten(spark, tmp_path):
    write(make_documents_df(spark, []), tmp_path)
    assert read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(ConfigurationError):
        write(make_documents_df(spark, [(1, "a")]), tmp_path)


def test_partial_write_is_rejected_on_read(spark, tmp_path, monkeypatch):
    fail_on_call(monkeypatch, token_files, "_read_blocks")
    with pytest.raises(RuntimeError):
        write(make_documents_df(spark, [(1, "a")]), tmp_path)
    with pytest.raises(MissingInputError):
        read_token_files(spark, str(tmp_path))
