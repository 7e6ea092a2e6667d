"""Corpus preprocessing pipeline: filter, deduplicate, mix and tokenize raw documents.

Each stage is a function ``(spark, docs, sf_dir) -> DataFrame``, where ``sf_dir`` is the directory
containing the ``documents`` and ``labels`` tables. Every stage except the last preserves its input
columns, regardless of their names. Texts are never truncated, rows with a null id are processed
like any other row, and every stage accepts empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm import queries
from tillbook.llm.line_frequency import BoilerplateThresholds
from tillbook.llm.mixing import apply_mixture, plan_mixture
from tillbook.llm.quality_classifier import drop_low_quality, fit_quality_model
from tillbook.llm.quality_rules import filter_by_quality_rules
from tillbook.llm.simhash import drop_near_duplicates
from tillbook.llm.token_ids import encode_pieces
from tillbook.storage.scratch import new_scratch_path, scratch_scope


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate per source and drop null, short, repetitive or mostly boilerplate documents.

    Identical texts count as one document, so a heavily duplicated text is not mistaken for
    boilerplate and ``near_dedup`` can keep one copy. Null sources are grouped together, and
    duplicate rows are kept or dropped together.
    """
    filtered_df = filter_by_quality_rules(
        docs, host="source", limits=BoilerplateThresholds(copies_count_once=True)
    )
    return filtered_df.withColumn("n_chars", F.length("text").cast("long"))


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a quality score below 0.5. If there are no labels, keep all documents.

    The model is trained on the labelled texts in the raw table, which still contains the negative
    examples removed by the quality rules. Null and empty texts are scored like any other text, and
    duplicate rows are kept or dropped together.
    """
    raw_df = queries.read_table(spark, sf_dir, "documents")
    return drop_low_quality(
        docs, fit_quality_model(raw_df, queries.read_training_labels(spark, sf_dir))
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group.

    Null and empty texts form a single group.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample two thirds of the tokens, without replacement, to match the target language weights.

    Documents without a language label are classified like any other. If no document has a label,
    all are kept. Null and empty texts have zero weight, and duplicate rows are kept or dropped
    together.
    """
    model = queries.fit_language_domain_model(docs)
    plan = plan_mixture(docs, model, queries.LANGUAGE_WEIGHTS, budget=2 / 3, max_rate=1)
    return apply_mixture(docs, plan)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and return ``doc_id``, ``ids`` and ``n_tokens``, including BOS and EOS.

    A null or empty text yields only the BOS and EOS ids. Duplicate rows are preserved.
    """
    encoded_df = encode_pieces(
        docs, queries.resolve_tokenizer_path(queries.PIECE_MODEL)
    )
    return encoded_df.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("quality_rules", quality_rules),
    ("quality_classifier", quality_classifier),
    ("simhash_near_dedup", near_dedup),
    ("mix_to_weights", mix_to_weights),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ``STAGES`` on ``documents``, materializing each stage's output as Parquet for the next."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for stage_name, stage_fn in STAGES:
        output_path = new_scratch_path(spark, stage_name)
        with scratch_scope(spark):
            result_df = stage_fn(spark, docs, sf_dir)
            result_df.write.parquet(output_path)
        docs = spark.read.schema(result_df.schema).parquet(output_path)
    return docs
