"""Queries that run the corpus operators with production settings on a data directory's tables.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality), ``pages``
(page_id, url) and ``embeddings`` (vec_id, embedding). The SQL constants are DuckDB reference
queries for the columns that do not depend on a model.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.domain_classifier import DomainModel, fit_domain_model
from tillbook.llm.language_id import fit_language_model, identify_languages
from tillbook.llm.mixing import plan_mixture
from tillbook.llm.quality_classifier import fit_quality_model, score_quality
from tillbook.llm.quality_rules import TEXT_METRICS, apply_quality_rules
from tillbook.llm.simhash import find_near_duplicate_groups
from tillbook.llm.threshold_search import quantize, top_inner_products
from tillbook.llm.token_counts import count_tokens
from tillbook.llm.token_files import read_token_files, write_token_files
from tillbook.llm.token_ids import encode_pieces
from tillbook.llm.url_filter import ALLOW, BLOCK, UrlRule, fit_url_model, classify_urls
from tillbook.storage.scratch import new_scratch_path

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 4096
# Target share of tokens for each language in the mixture.
LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.18, "fr": 0.18, "es": 0.14}
URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the quality labels of the training split; a third of the ids are held out."""
    labels_df = read_table(spark, data_dir, "labels").filter(~_in_fold(1, of=3))
    return labels_df.select("doc_id", F.col("quality").alias("label"))


def fit_language_domain_model(docs: DataFrame) -> DomainModel:
    """Fit a domain classifier that uses the language labels of ``docs`` as its domains."""
    return fit_domain_model(docs.select("text", F.col("lang").alias("domain")))


def _in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def line_frequency_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and whether it is kept after per-source boilerplate removal."""
    evaluated_df = apply_quality_rules(
        read_table(spark, data_dir, "documents"), host="source"
    )
    return evaluated_df.select(
        "doc_id", *TEXT_METRICS, "base_failed", "kept", "n_removed_lines", "depleted"
    )


TEXT_MEASURES_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [l FOR l IN split(body, chr(10)) IF regexp_matches(l, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), numbered AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place, list(word) OVER eight AS content FROM numbered
    WINDOW eight AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
), repeated AS (
    SELECT doc_id, place FROM windows WHERE len(content) = 8
    QUALIFY count(*) OVER (PARTITION BY doc_id, content) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(8) steps(step) GROUP BY 1
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
"""


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether its label was held out from training."""
    docs = read_table(spark, data_dir, "documents")
    scored_df = score_quality(
        docs, fit_quality_model(docs, read_training_labels(spark, data_dir))
    )
    return scored_df.select(
        "doc_id", _in_fold(1, of=3).alias("held_out"), "score", "predicted"
    )


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return digests of each document's SentencePiece ids and of the text decoded from them."""
    docs = read_table(spark, data_dir, "documents")
    model_path = resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    return encode_pieces(docs, model_path, as_bytes=True, decode=True).select(
        "doc_id",
        F.expr("length(ids) div 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and whether it was held out from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(2, of=4)
    predictions_df = identify_languages(
        docs, fit_language_model(docs.filter(~is_held_out))
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def language_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document sampling rates and copies for a same-size ``LANGUAGE_WEIGHTS`` mixture."""
    docs = read_table(spark, data_dir, "documents")
    plan_df = plan_mixture(docs, fit_language_domain_model(docs), LANGUAGE_WEIGHTS)
    membership = F.array_max("posterior").alias("membership")
    return plan_df.select("doc_id", "n_tokens", "domain", membership, "rate", "copies")


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate group."""
    docs = read_table(spark, data_dir, "documents")
    groups_df = find_near_duplicate_groups(docs, shingle_words=3, max_distance=2)
    return groups_df.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def page_verdicts(pages: DataFrame, labelled_urls: DataFrame) -> DataFrame:
    """Classify each page using ``URL_RULES`` and a model trained on (url, blocked) rows."""
    classified_df = classify_urls(pages, fit_url_model(labelled_urls), URL_RULES)
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


URL_RULES_SQL = """
WITH rules(verdict, host, path) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
           ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')
), parts AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, p.host, p.path, r.host || r.path AS rule
FROM parts p LEFT JOIN rules r
  ON (p.host = r.host OR ends_with(p.host, '.' || r.host)) AND starts_with(p.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(r.host || r.path) DESC) = 1
"""


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbors by quantized inner product for each id divisible by 50."""
    vector = quantize(F.col("embedding"), 256).alias("vector")
    vectors_df = read_table(spark, data_dir, "embeddings").select("vec_id", vector)
    return top_inner_products(
        vectors_df.filter(F.col("vec_id") % 50 == 0), vectors_df, k=5
    )


NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, r.vec_id, list_inner_product(q.vector, r.vector)::BIGINT AS score
    FROM vectors q JOIN vectors r ON q.vec_id <> r.vec_id WHERE q.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER best)::INTEGER AS rank, vec_id, score FROM scores
WINDOW best AS (PARTITION BY query_id ORDER BY score DESC, vec_id) QUALIFY rank <= 5
"""


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds ``CONTEXT_TOKENS``."""
    docs = read_table(spark, data_dir, "documents")
    counts_df = count_tokens(docs, resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir))
    return counts_df.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def token_file_round_trip(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    location: str | None = None,
) -> DataFrame:
    """Write the corpus as token files, then read back each document's offset and checksum."""
    location = location or new_scratch_path(spark, "tokens")
    docs = read_table(spark, data_dir, "documents")
    write_token_files(
        docs, resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir), location, end_id=1
    )
    return read_token_files(spark, location, as_bytes=True).selectExpr(
        "doc_id", "start", "length(ids) div 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )
