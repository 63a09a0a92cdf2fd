"""Resampling a corpus to target domain weights, with soft assignment of documents to domains.

A naive Bayes classifier, trained on a labelled table, gives each document a posterior over the
domains. A document with t tokens, posterior p and sampling rate r contributes an expected r * t * p
tokens to the domains. Projected gradient descent finds the non-negative rates that minimize the
squared error between the expected totals and the targets. Only built-in Spark functions are used.
"""

import logging
import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxmill.functions.evaluation import constant
from rxmill.llm.columns import (
    bind_once,
    unique_column_name,
    text_or_empty,
    expand_struct,
)
from rxmill.sources.scratch import materialize

WORD_HASH_BUCKETS = 4096
POSTERIOR_DIGITS = 3

# Naive Bayes assumes independent words and is overconfident on long texts. The log likelihood is
# therefore scaled to at most this many average words, so mixed texts keep a share in each domain.
EVIDENCE_WORDS = 12

MAX_STEPS = 200
TOLERANCE = 1e-4
SHORTFALL_REPORT_THRESHOLD = 0.01

log = logging.getLogger(__name__)


class DomainModel(NamedTuple):
    """Naive Bayes parameters: each domain's log prior and log likelihood per word hash bucket."""

    domains: list[str]
    priors: list[float]
    likelihoods: list[list[float]]


def train_domain_model(
    labelled: DataFrame, domains: Sequence[str], num_buckets: int = WORD_HASH_BUCKETS
) -> DomainModel:
    """Train a naive Bayes classifier on a DataFrame with ``text`` and ``domain`` columns.

    Rows whose domain is null or not in ``domains`` are ignored. Domains with no training words are
    omitted from the model.
    """
    training_rows = labelled.filter(F.col("domain").isin(list(domains)))
    words = training_rows.select(
        "domain", F.explode(_tokenize(text_or_empty())).alias("word")
    )
    bucket_counts = words.groupBy(
        "domain", _hash_bucket(F.col("word"), num_buckets)
    ).count()
    counts = {}
    for domain, bucket, count in bucket_counts.collect():
        counts.setdefault(domain, [1] * num_buckets)[bucket] += count

    observed_domains = [domain for domain in domains if domain in counts]
    totals = [sum(counts[domain]) for domain in observed_domains]
    likelihoods = [
        [round(math.log(count / total), 3) for count in counts[domain]]
        for domain, total in zip(observed_domains, totals)
    ]
    return DomainModel(
        observed_domains,
        [math.log(total / sum(totals)) for total in totals],
        likelihoods,
    )


def fit_sampling_rates(
    documents: DataFrame,
    model: DomainModel,
    weights: Mapping[str, float],
    total_tokens: int | None = None,
    max_rate: float = math.inf,
    seed: int = 0,
) -> DataFrame:
    """Add ``n_tokens``, ``posterior`` (a map keyed by domain), ``rate`` and ``copies``.

    The token budget, ``total_tokens``, defaults to the corpus size. It is split by ``weights``
    among the model's domains that have more than a negligible presence in the corpus. A domain
    without a weight has a target of zero. Rates start out uniform, are never negative, and are
    capped at ``max_rate`` if given. Infeasible targets are approximated as closely as possible, and
    a warning is logged for each domain that falls short. ``copies`` is the rate, stochastically
    rounded using a hash of the id, the text and ``seed``, so it equals the rate in expectation and
    duplicate rows get the same value.

    Tokens are whitespace-separated words. A null or empty text has no tokens and gets a rate of
    zero. If the model has no domains, all other rates stay uniform.

    Empty input gives empty output. The added columns overwrite existing columns of the same name.
    """
    mix_col = unique_column_name(documents, "mix")
    with_rates = _with_sampling_rates(
        documents, model, weights, total_tokens, max_rate, seed, mix_col
    )
    return with_rates.withColumns(
        {
            field: F.col(mix_col)[field]
            for field in ("n_tokens", "posterior", "rate", "copies")
        }
    ).drop(mix_col)


def mix_documents(
    documents: DataFrame,
    model: DomainModel,
    weights: Mapping[str, float],
    total_tokens: int | None = None,
    max_rate: float = math.inf,
    seed: int = 0,
) -> DataFrame:
    """Emit each row ``copies`` times, as computed by ``fit_sampling_rates``, with columns unchanged."""
    mix_col = unique_column_name(documents, "mix")
    with_rates = _with_sampling_rates(
        documents, model, weights, total_tokens, max_rate, seed, mix_col
    )
    repeat_array = F.array_repeat(F.lit(0), F.col(mix_col)["copies"])
    return with_rates.withColumn(mix_col, F.explode(repeat_array)).drop(mix_col)


def _with_sampling_rates(
    documents: DataFrame,
    model: DomainModel,
    weights: Mapping[str, float],
    total_tokens: int | None,
    max_rate: float,
    seed: int,
    mix_col: str,
) -> DataFrame:
    if min(weights.values(), default=0) < 0 or not any(weights.values()):
        raise ValueError("Weights must not be negative, and one must be positive")
    classification = _classify_domain(text_or_empty(), model)
    classified = materialize(
        documents.withColumn(mix_col, classification), "classified"
    )
    # Equal posteriors get equal rates, so gradient descent only needs the token total per posterior.
    posterior_totals = (
        classified.select(f"{mix_col}.*").filter("n_tokens > 0").groupBy("posterior")
    )
    posterior_totals = materialize(
        posterior_totals.agg(F.sum("n_tokens").alias("tokens")), "profiles"
    )
    domain_weights = [weights.get(domain, 0.0) for domain in model.domains]
    initial_rate, steps = _run_gradient_descent(
        posterior_totals, model.domains, domain_weights, total_tokens, max_rate
    )

    tokens = F.col(mix_col)["n_tokens"]
    posterior = F.col(mix_col)["posterior"]
    rate = F.when(
        tokens > 0,
        F.round(_compute_sampling_rate(posterior, initial_rate, steps, max_rate), 6),
    ).otherwise(0.0)
    uniform_draw = (
        F.pmod(F.xxhash64(F.lit(seed), "doc_id", text_or_empty()), 2**32) / 2**32
    )
    posterior_map = F.map_from_arrays(
        constant(model.domains, "array<string>"), posterior
    )

    def build_result(rate: Column) -> Column:
        copies = F.floor(rate + uniform_draw).cast("int").alias("copies")
        return F.struct(
            tokens.alias("n_tokens"),
            posterior_map.alias("posterior"),
            rate.alias("rate"),
            copies,
        )

    return expand_struct(
        classified, F.struct(bind_once(rate, build_result).alias(mix_col))
    )


def _classify_domain(text: Column, model: DomainModel) -> Column:
    """Return a struct of ``n_tokens`` and ``posterior``, an array in ``model.domains`` order."""
    priors = constant(model.priors, "array<double>")
    likelihoods = constant(model.likelihoods, "array<array<double>>")
    num_buckets = max(map(len, model.likelihoods), default=1)

    def classify(buckets: Column) -> Column:
        def logit(prior: Column, log_likelihoods: Column) -> Column:
            total = F.aggregate(
                buckets,
                F.lit(0.0),
                lambda acc, bucket: acc + F.get(log_likelihoods, bucket),
            )
            return prior + total / F.greatest(
                F.size(buckets) / EVIDENCE_WORDS, F.lit(1.0)
            )

        posterior = bind_once(F.zip_with(priors, likelihoods, logit), _softmax)
        return F.struct(
            F.size(buckets).cast("long").alias("n_tokens"), posterior.alias("posterior")
        )

    return bind_once(
        F.transform(_tokenize(text), lambda word: _hash_bucket(word, num_buckets)),
        classify,
    )


def _softmax(logits: Column) -> Column:
    def to_probability(logit: Column) -> Column:
        denominator = F.aggregate(
            logits, F.lit(0.0), lambda acc, x: acc + F.exp(x - logit)
        )
        return F.round(1 / denominator, POSTERIOR_DIGITS)

    return F.transform(logits, to_probability)


def _run_gradient_descent(
    posterior_totals: DataFrame,
    domains: list[str],
    weights: list[float],
    total_tokens: int | None,
    max_rate: float,
) -> tuple[float, list[list[float]]]:
    """Return the uniform initial rate and the per-domain updates of each gradient descent step.

    Squared errors are normalized by the domain's available tokens, and a document's step by its own
    token count. This bounds the curvature by one, so a step size of one always descends. Each step
    is a single aggregation over the corpus that collects only one total per domain.
    """

    def compute_expected_tokens(rate: Column) -> list[float]:
        weighted = posterior_totals.select(
            "posterior", (rate * F.col("tokens")).alias("tokens")
        )
        domain_sums = [
            F.sum(F.col("tokens") * F.col("posterior")[i]) for i in range(len(weights))
        ]
        return [
            total or 0.0
            for total in weighted.agg(*domain_sums, F.sum("tokens")).first()
        ]

    *available_tokens, corpus_tokens = compute_expected_tokens(F.lit(1.0))
    available_tokens = [
        tokens * is_reachable
        for tokens, is_reachable in zip(
            available_tokens, _check_reachable_domains(posterior_totals, weights)
        )
    ]
    budget = corpus_tokens if total_tokens is None else total_tokens
    initial_rate = min(budget / corpus_tokens, max_rate) if corpus_tokens else 0.0
    reachable_weight = sum(
        weight for weight, tokens in zip(weights, available_tokens) if tokens
    )
    totals, steps = [initial_rate * tokens for tokens in available_tokens], []
    while reachable_weight and len(steps) < MAX_STEPS:
        errors = [
            budget * weight / reachable_weight - total
            for weight, total in zip(weights, totals)
        ]
        steps.append(
            [
                error / tokens if tokens else 0.0
                for error, tokens in zip(errors, available_tokens)
            ]
        )
        previous_totals, totals = totals, compute_expected_tokens(
            _compute_sampling_rate(F.col("posterior"), initial_rate, steps, max_rate)
        )
        if all(
            abs(new - old) <= TOLERANCE * budget
            for new, old in zip(totals, previous_totals)
        ):
            break
    for domain, weight, total in zip(domains, weights, totals):
        target = budget * weight / sum(weights) if weight else 0.0
        if total < (1 - SHORTFALL_REPORT_THRESHOLD) * target:
            log.warning(
                "Domain %s gets %.0f of its %.0f target tokens", domain, total, target
            )
    return initial_rate, steps


def _check_reachable_domains(
    posterior_totals: DataFrame, weights: list[float]
) -> list[bool]:
    """Check, per domain, whether any document's posterior reaches the target or a uniform share.

    If none does, no mix can reach that share, and trying would only oversample other domains.
    """
    max_posteriors = [F.max(F.col("posterior")[i]) for i in range(len(weights))]
    rounding_error = 10**-POSTERIOR_DIGITS / 2
    return [
        ((max_posterior or 0.0) + rounding_error) * sum(weights)
        >= min(weight, sum(weights) / len(weights))
        for weight, max_posterior in zip(
            weights, posterior_totals.agg(*max_posteriors, F.count("*")).first()
        )
    ]


def _compute_sampling_rate(
    posterior: Column, initial_rate: float, steps: list[list[float]], max_rate: float
) -> Column:
    """Replay the gradient steps for one document, so that no rates are stored between steps."""

    def apply_step(rate: Column, updates: Column) -> Column:
        deltas = F.zip_with(
            posterior, updates, lambda probability, update: probability * update
        )
        updated_rate = F.aggregate(deltas, rate, lambda acc, delta: acc + delta)
        return F.least(F.greatest(updated_rate, F.lit(0.0)), F.lit(float(max_rate)))

    return F.aggregate(
        constant(steps, "array<array<double>>"), F.lit(float(initial_rate)), apply_step
    )


def _tokenize(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(r"\S+"), 0)


def _hash_bucket(word: Column, num_buckets: int) -> Column:
    return F.pmod(F.hash(word), num_buckets)
