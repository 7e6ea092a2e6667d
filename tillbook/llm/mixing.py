"""Corpus resampling to target domain weights with soft membership, using only DataFrame functions.

Document i has t(i) tokens and belongs to domain d with probability p(i, d). With sampling rates
r(i), the expected token count of d is E(d) = sum_i r(i) t(i) p(i, d). The rates minimise

    sum_d (E(d) - target(d))^2 / supply(d),    0 <= r(i) <= max_rate,

where supply is E at rate 1. The per-token gradient for r(i) is sum_d p(i, d) excess(d), with
excess = (E - target) / supply. It is 1-Lipschitz in the rates, so a projected gradient step of size
1 always descends. Each step is one aggregation, and only domain totals are collected to the driver.
"""

import logging
import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.domain_classifier import DomainModel, compute_domain_posteriors
from tillbook.llm.frames import with_lookup_columns, document_key, unique_column_name
from tillbook.storage.scratch import stage

log = logging.getLogger(__name__)

_STEPS_PER_STAGE = 10


def plan_mixture(
    docs_df: DataFrame,
    model: DomainModel,
    weights: Mapping[str, float],
    *,
    budget: float = 1.0,
    max_rate: float = 4.0,
    tolerance: float = 1e-4,
    max_steps: int = 100,
    seed: int = 0,
) -> DataFrame:
    """Compute per-document sampling rates so that domain token shares match ``weights``.

    Tokens are words, and the target size is ``budget`` times the token count of ``docs_df``. The
    fit converges when a step changes no domain by more than ``tolerance`` of its available tokens.
    If ``max_rate`` makes a target infeasible, the closest mixture is returned and a warning is
    logged. A domain without a weight has a target of 0. The weight of a domain with no tokens is
    redistributed among the others; if no weight remains, every rate is 1.

    Returns one row per distinct document: ``key``, ``doc_id``, ``n_tokens``, ``posterior``, the
    most likely ``domain`` (ties broken by name), ``rate``, and ``copies``, the rate after seeded
    stochastic rounding. Null and empty texts contribute no tokens but still get a rate, long texts
    are not truncated, and null ids are treated like any other. Other columns are dropped, and
    empty input gives an empty plan.
    """
    if not all(
        0 <= value < math.inf for value in (budget, max_rate, *weights.values())
    ):
        raise ValueError(
            "Weights, the budget and the highest rate must be finite and not negative"
        )
    rates_df = stage(compute_domain_posteriors(docs_df, model)).withColumn(
        "rate", F.lit(1.0)
    )
    supply = _expected_tokens(rates_df, len(model.domains))
    shares = [
        weights.get(name, 0) * (available >= 1)
        for name, available in zip(model.domains, supply)
    ]
    if any(shares):
        targets = [budget * sum(supply) * share / sum(shares) for share in shares]
        rates_df, expected = _fit_sampling_rates(
            rates_df, supply, targets, max_rate, tolerance, max_steps
        )
        for name, tokens, target in zip(model.domains, expected, targets):
            if abs(tokens - target) > 0.01 * sum(targets):
                log.warning(
                    "Domain %s gets %.0f tokens instead of %.0f", name, tokens, target
                )

    uniform_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "key"), 11) / 2.0**53
    top_domain_index = (
        F.array_position("posterior", F.array_max("posterior")).cast("int") - 1
    )
    return rates_df.select(
        "key",
        "key.doc_id",
        "n_tokens",
        "posterior",
        F.get(F.lit(model.domains).cast("array<string>"), top_domain_index).alias(
            "domain"
        ),
        "rate",
        (F.floor("rate") + (uniform_hash < F.col("rate") % 1).cast("int"))
        .cast("int")
        .alias("copies"),
    )


def apply_mixture(docs_df: DataFrame, plan_df: DataFrame) -> DataFrame:
    """Replicate each row of ``docs_df``, unchanged, according to the plan's ``copies``.

    Duplicate rows are each replicated equally. Rows missing from the plan are dropped.
    """
    copy_col = unique_column_name(docs_df, "_copy")
    lookup_df = plan_df.select("key", F.col("copies").alias("fact"))
    return with_lookup_columns(
        docs_df,
        document_key(),
        lookup_df,
        lambda n: {copy_col: F.explode(F.array_repeat(F.lit(0), n))},
    ).drop(copy_col)


def _fit_sampling_rates(
    rates_df: DataFrame,
    supply: Sequence[float],
    targets: Sequence[float],
    max_rate: float,
    tolerance: float,
    max_steps: int,
) -> tuple[DataFrame, Sequence[float]]:
    """Fit the rates, starting from 1, and return them with the expected tokens per domain."""
    scales = [max(available, 1.0) for available in supply]
    expected = supply
    for step in range(1, max_steps + 1):
        # Round so that floating-point summation order does not affect the rates.
        excess = [round((e - t) / s, 9) for e, t, s in zip(expected, targets, scales)]
        rates_df = rates_df.withColumn(
            "rate", _projected_gradient_step(excess, max_rate)
        )
        if step % _STEPS_PER_STAGE == 0:
            rates_df = stage(rates_df)
        previous, expected = expected, _expected_tokens(rates_df, len(supply))
        if all(
            abs(e - p) <= tolerance * s for e, p, s in zip(expected, previous, scales)
        ):
            break
    return rates_df, expected


def _projected_gradient_step(excess: Sequence[float], max_rate: float) -> Column:
    gradient = sum(F.col("posterior")[d] * value for d, value in enumerate(excess))
    return F.least(
        F.greatest(F.col("rate") - gradient, F.lit(0.0)), F.lit(float(max_rate))
    )


def _expected_tokens(rates_df: DataFrame, n_domains: int) -> list[float]:
    tokens = F.col("rate") * F.col("n_tokens")
    totals = F.array(*(F.sum(tokens * F.col("posterior")[d]) for d in range(n_domains)))
    return [total or 0.0 for total in rates_df.agg(totals).first()[0]]
