"""Soft domain classification with multinomial naive Bayes, using only DataFrame functions."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.frames import document_key, sample_per_label, sanitized_text
from tillbook.storage.scratch import stage

WORD_BUCKETS = 2**16
MAX_DOMAINS = 32

_SMOOTHING = 0.1


@dataclass(frozen=True)
class DomainModel:
    """Sorted domain names and an array of per-domain ``log_likelihoods`` per word ``bucket``."""

    domains: list[str]
    words: DataFrame


def fit_domain_model(
    labelled_df: DataFrame, *, texts_per_domain: int = 1000
) -> DomainModel:
    """Fit each domain's word distribution from rows of ``text`` and ``domain``.

    Up to ``texts_per_domain`` distinct texts are sampled by hash, for at most ``MAX_DOMAINS``
    domains. Rows with a null domain or no words are skipped.
    """
    valid_df = labelled_df.select(
        F.col("domain").cast("string").alias("label"), sanitized_text().alias("text")
    ).filter(F.col("text").rlike(r"\S"))
    domains, sample_df = sample_per_label(valid_df, texts_per_domain, MAX_DOMAINS)
    domain_indices = range(len(domains))

    domain_counts = F.array(*(F.count_if(F.col("label") == name) for name in domains))
    words_df = _explode_word_buckets(sample_df).filter("bucket IS NOT NULL")
    counts_df = stage(
        words_df.groupBy("bucket").agg(domain_counts.cast("array<long>").alias("n"))
    )
    totals = counts_df.agg(
        F.array(*(F.sum(F.col("n")[d]) for d in domain_indices))
    ).first()[0]

    # Smooth with a fixed-weight uniform distribution so domains with little text are not favoured.
    log_probs = [
        F.log((1 - _SMOOTHING) * F.col("n")[d] / totals[d] + _SMOOTHING / WORD_BUCKETS)
        for d in domain_indices
    ]
    log_likelihoods = F.array(*log_probs).cast("array<double>").alias("log_likelihoods")
    return DomainModel(domains, counts_df.select("bucket", log_likelihoods))


def compute_domain_posteriors(
    docs_df: DataFrame, model: DomainModel, *, evidence_words: int = 8
) -> DataFrame:
    """Return each distinct document's ``key``, word count ``n_tokens`` and ``posterior`` array.

    All words contribute, but their total weight is capped at ``evidence_words`` independent words,
    so a mixed-domain text gets partial membership in each domain. A text with no words gets a
    uniform posterior. Token counts are summed across duplicate rows.
    """
    domain_indices = range(len(model.domains))
    words_df = _explode_word_buckets(
        docs_df.select(document_key().alias("key"), "text").select("key.*", "text")
    )
    # Broadcast the model (at most WORD_BUCKETS rows) so that words are aggregated map-side.
    means = F.array(
        *(
            F.coalesce(F.avg(F.col("log_likelihoods")[d]), F.lit(0.0))
            for d in domain_indices
        )
    )
    doc_stats_df = (
        words_df.join(F.broadcast(model.words), "bucket", "left")
        .groupBy("doc_id", "content")
        .agg(
            F.count("bucket").alias("n_tokens"),
            means.cast("array<double>").alias("means"),
        )
    )

    effective_words = F.least("n_tokens", F.lit(evidence_words))
    odds = F.transform(
        "means", lambda mean: F.exp((mean - F.array_max("means")) * effective_words)
    )
    return (
        doc_stats_df.withColumn("odds", odds)
        .withColumn("total", F.aggregate("odds", F.lit(0.0), lambda acc, x: acc + x))
        .select(
            F.struct("doc_id", "content").alias("key"),
            "n_tokens",
            F.transform("odds", lambda x: x / F.col("total")).alias("posterior"),
        )
    )


def _explode_word_buckets(df: DataFrame) -> DataFrame:
    """Replace ``text`` with one row per word holding its hash ``bucket``, null for empty words."""
    words_df = df.withColumn(
        "word", F.explode_outer(F.split(F.lower(sanitized_text()), r"\s+"))
    )
    bucket = F.when(
        F.col("word") != "", F.pmod(F.xxhash64("word"), F.lit(WORD_BUCKETS))
    )
    return words_df.withColumn("bucket", bucket).drop("text", "word")
