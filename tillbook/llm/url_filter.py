"""Filter URLs with rules and logistic regression on character n-grams, using the DataFrame API."""

import json
import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.storage.scratch import scratch_scope, stage

ALLOW, BLOCK = "allow", "block"
NGRAM_LENGTHS = (3, 4, 5)


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class UrlModel:
    """Logistic regression for blocking URLs: one weight per n-gram bucket, plus an intercept."""

    weights: Sequence[float]
    bias: float

    def probability(self, buckets: Column) -> Column:
        """Return a URL's block probability, given its distinct n-gram buckets."""
        # A JSON literal takes a single JVM call and is constant-folded into an array.
        weights = F.from_json(F.lit(json.dumps(self.weights)), "array<double>")
        weight_sum = F.aggregate(
            buckets, F.lit(0.0), lambda acc, bucket: acc + weights[bucket]
        )
        return 1 / (1 + F.exp(-(self.bias + weight_sum * _indicator_value(buckets))))


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Return the ASCII-lowercased host and the path; both are empty if null or missing '://'."""
    host, path = (
        F.coalesce(F.regexp_extract(url, "://([^/?#]*)([^?#]*)", group), F.lit(""))
        for group in (1, 2)
    )
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def ngram_buckets(host: Column, path: Column, buckets: int) -> Column:
    """Hash the character n-grams of a host and path, and return the distinct buckets.

    Punctuation is replaced with spaces, so a word produces the same n-grams whether it appears in
    a subdomain, domain name or path segment.
    """
    padded_url = F.lower(F.concat(F.lit(" "), host, path, F.lit(" ")))
    text = F.regexp_replace(padded_url, r"[\p{Punct}\s]+", " ")
    ngrams = F.concat(
        *(F.regexp_extract_all(text, F.lit(f"(?=(.{{{n}}}))")) for n in NGRAM_LENGTHS)
    )
    return F.array_distinct(
        F.transform(ngrams, lambda ngram: F.pmod(F.hash(ngram), F.lit(buckets)))
    )


def fit_url_model(
    labelled_urls: DataFrame,
    *,
    buckets: int = 2**15,
    penalty: float = 0.01,
    steps: int = 12,
    max_examples: int = 50_000,
) -> UrlModel:
    """Fit the model on a small DataFrame with ``url`` and boolean ``blocked`` columns.

    Runs ``steps`` gradient descent steps, one aggregation each, on the total log-loss plus an L2
    term (``penalty`` times half the sum of squared weights). At most ``max_examples`` distinct rows
    are sampled by hash. Rows with nulls are dropped; if none remain, every probability is 0.5.
    """
    deduplicated = (
        labelled_urls.select("url", F.col("blocked").cast("int")).dropna().distinct()
    )
    features = ngram_buckets(*parse_host_and_path(F.col("url")), buckets).alias(
        "buckets"
    )
    sample = deduplicated.orderBy(F.xxhash64("url", "blocked")).limit(max_examples)

    # The intercept is the last parameter.
    parameters = [0.0] * (buckets + 1)
    with scratch_scope(labelled_urls.sparkSession):
        examples = stage(sample.select("blocked", features)).coalesce(1)
        for _ in range(steps):
            model = UrlModel(parameters[:-1], parameters[-1])
            for index, gradient, curvature in _gradient_and_curvature(
                examples, model
            ).collect():
                update = (gradient + penalty * parameters[index]) / (
                    curvature + penalty
                )
                parameters[index] = round(parameters[index] - update, 6)
    return UrlModel(parameters[:-1], parameters[-1])


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    *,
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``block_probability`` and ``verdict`` based on ``url``.

    The longest matching rule applies, and block rules take precedence on ties. If none matches,
    ``rule`` is null and the URL is blocked when its probability exceeds ``threshold``. Null or
    malformed URLs are scored using only the intercept. URLs are not truncated, there is no shuffle,
    and all rows are preserved, including duplicates. Other columns pass through unless an added
    column overwrites them. Empty input returns no rows.
    """
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"A rule's verdict is '{ALLOW}' or '{BLOCK}'")
    parsed_pages = pages.withColumns(
        dict(zip(("host", "path"), parse_host_and_path(F.col("url"))))
    )
    host, path = F.col("host"), F.col("path")

    matched_rule = _match_rule(host, path, rules)
    # Pass the buckets as a lambda argument so they are evaluated only once.
    buckets = F.array(ngram_buckets(host, path, len(model.weights)))
    model_verdict = F.when(F.col("block_probability") > threshold, BLOCK).otherwise(
        ALLOW
    )
    return (
        parsed_pages.withColumn("rule", matched_rule["rule"])
        .withColumn(
            "block_probability", F.transform(buckets, lambda b: model.probability(b))[0]
        )
        .withColumn("verdict", F.coalesce(matched_rule["verdict"], model_verdict))
    )


def _indicator_value(buckets: Column) -> Column:
    """Return the per-bucket value that gives a URL's feature vector unit L2 norm."""
    return 1 / F.sqrt(F.greatest(F.size(buckets), F.lit(1)))


def _gradient_and_curvature(examples: DataFrame, model: UrlModel) -> DataFrame:
    """Compute the loss gradient and an upper bound on the curvature for each parameter.

    The bound is the row sum of the worst-case Hessian. Dividing each step by it guarantees descent
    and lets the weights of rare n-grams update as fast as those of common ones.
    """
    buckets = F.col("buckets")
    intercept_index = len(model.weights)
    residuals = examples.select(
        (model.probability(buckets) - F.col("blocked")).alias("error"),
        _indicator_value(buckets).alias("value"),
        (1 + F.sqrt(F.size(buckets))).alias("sum_of_values"),
        F.array_append(buckets, intercept_index).alias("places"),
    )
    feature_value = F.when(F.col("place") == intercept_index, 1.0).otherwise(
        F.col("value")
    )
    return (
        residuals.withColumn("place", F.explode("places"))
        .groupBy("place")
        .agg(
            F.sum(feature_value * F.col("error")),
            F.sum(feature_value * F.col("sum_of_values") / 4),
        )
    )


def _match_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    def precedence(rule: UrlRule) -> tuple:
        return -len(rule.host + rule.path), rule.verdict != BLOCK, rule.host

    def build_match_expr(rule: UrlRule) -> Column:
        host_matches = F.concat(F.lit("."), host).endswith(f".{rule.host.lower()}")
        fields = F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias(
            "verdict"
        )
        return F.when(host_matches & path.startswith(rule.path), F.struct(*fields))

    no_match = F.lit(None).cast("struct<rule string, verdict string>")
    return F.coalesce(*map(build_match_expr, sorted(rules, key=precedence)), no_match)
