"""Tests of the predefined queries on the sample tables against DuckDB, reference tokenizers and labels."""

import hashlib
import struct
import zlib

import duckdb
import pytest
from tokenizers import Tokenizer

from tests.helpers import row_multiset, make_df
from tests.llm.test_simhash import reference_components, reference_simhash
from tillbook.llm import queries


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def sql(data_dir):
    connection = duckdb.connect()
    for name in ("documents", "pages", "embeddings"):
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return lambda statement: connection.execute(statement).fetchall()


@pytest.fixture(scope="module")
def texts(sql):
    return dict(sql("SELECT doc_id, coalesce(text, '') FROM documents ORDER BY doc_id"))


def pack_little_endian(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def test_text_metrics_match_sql(spark, data_dir, sql):
    rows = queries.line_frequency_verdicts(spark, data_dir).collect()
    assert row_multiset(row[:7] for row in rows) == row_multiset(
        sql(queries.TEXT_MEASURES_SQL)
    )
    assert all(row.kept == (not row.base_failed and not row.depleted) for row in rows)


def test_predicts_quality_of_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    labels_df = queries.read_table(spark, data_dir, "labels")
    rows = queries.quality_scores(spark, data_dir).join(labels_df, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    for label in (0, 1):
        is_correct = [
            row.predicted == label
            for row in rows
            if row.held_out and row.quality == label
        ]
        assert sum(is_correct) >= 0.95 * len(is_correct) > 0


def test_predicts_language_of_held_out_documents(spark, data_dir, sql):
    lang_by_doc_id = dict(sql("SELECT doc_id, lang FROM documents"))
    rows = queries.document_languages(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    is_correct = [
        row.lang_pred == lang_by_doc_id[row.doc_id] for row in rows if row.held_out
    ]
    assert sum(is_correct) >= 0.95 * len(is_correct) > 0


def test_token_digests_and_counts_match_sentencepiece(spark, data_dir, texts, pieces):
    expected_digests, expected_counts = [], []
    for doc_id, text in texts.items():
        ids = pieces.encode(text, add_bos=True, add_eos=True)
        payloads = pack_little_endian(ids), pieces.decode(ids).encode()
        expected_digests.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
        expected_counts.append(
            (doc_id, len(text.encode()), len(ids) - 2, len(ids) - 2 > 4096)
        )
    assert row_multiset(queries.piece_round_trip(spark, data_dir)) == row_multiset(
        expected_digests
    )
    assert row_multiset(queries.document_token_counts(spark, data_dir)) == row_multiset(
        expected_counts
    )


def test_token_files_match_reference_tokenizer(spark, data_dir, texts):
    tokenizer = Tokenizer.from_file(
        str(queries.resolve_tokenizer_path(queries.WORD_TOKENIZER))
    )
    expected, offset = [], 0
    for doc_id, text in texts.items():
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        expected.append((doc_id, offset, len(ids), zlib.crc32(pack_little_endian(ids))))
        offset += len(ids)
    assert row_multiset(queries.token_file_round_trip(spark, data_dir)) == row_multiset(
        expected
    )


def test_mixture_matches_target_language_weights(spark, data_dir, sql):
    lang_by_doc_id = dict(sql("SELECT doc_id, lang FROM documents"))
    rows = queries.language_mixture(spark, data_dir).collect()
    total_tokens = sum(row.n_tokens for row in rows)
    for lang, weight in queries.LANGUAGE_WEIGHTS.items():
        lang_tokens = sum(
            row.n_tokens * row.rate
            for row in rows
            if lang_by_doc_id[row.doc_id] == lang
        )
        assert lang_tokens / total_tokens == pytest.approx(weight, abs=0.01)


def test_simhash_components_match_all_pairs_reference(spark, data_dir, texts):
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    components = reference_components(set(fingerprints.values()), 2)
    expected = [
        (
            doc_id,
            f"{fingerprint % 2**64:016x}",
            min(n for n in fingerprints if fingerprints[n] in components[fingerprint]),
        )
        for doc_id, fingerprint in fingerprints.items()
    ]
    assert row_multiset(queries.simhash_components(spark, data_dir)) == row_multiset(
        expected
    )


def test_url_parts_and_rules_match_sql(spark, data_dir, sql):
    pages_df = queries.read_table(spark, data_dir, "pages")
    result_df = queries.page_verdicts(
        pages_df, make_df(spark, [], "url string, blocked boolean")
    )
    assert row_multiset(row[:4] for row in result_df.collect()) == row_multiset(
        sql(queries.URL_RULES_SQL)
    )


def test_nearest_embeddings_match_sql(spark, data_dir, sql):
    neighbours_df = queries.nearest_embeddings(spark, data_dir)
    assert [dtype for _, dtype in neighbours_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert row_multiset(neighbours_df) == row_multiset(
        sql(queries.NEAREST_EMBEDDINGS_SQL)
    )
