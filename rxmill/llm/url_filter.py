"""Rule-based URL filtering, falling back to a classifier over host and path tokens.

Host names concatenate words, so a unigram model first segments ``cheappills`` into ``cheap pills``
(Viterbi). Multinomial naive Bayes then scores the host and path tokens.
"""

import functools
import math
import re
from collections.abc import Callable, Collection, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxmill.llm.batches import make_text_udf
from rxmill.llm.columns import (
    ascii_lower,
    unique_column_name,
    text_or_empty,
    expand_struct,
)
from rxmill.llm.words import with_dictionary_matches
from rxmill.sources.scratch import materialize_lookup, materialize

HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
TOKEN_HASH_BUCKETS = 2**18
SMOOTHING = 1.0

# An out-of-vocabulary word costs as much as a very rare word, plus a per-letter penalty.
UNKNOWN_WORD_COST = math.log(1e6)
UNKNOWN_LETTER_COST = math.log(12)
LISTED_WORD_COST = math.log(1e4)

# Words typical of gambling, pornography, drug spam and tracking sites.
BLOCKLIST_WORDS = frozenset("""
    ads adult bets betting casino escort gambling jackpot malware phishing pills poker porn spam
    viagra warez xxx
    """.split())

# Words that are common in host names but may be rare in page text.
COMMON_URL_WORDS = frozenset("""
    app best big blog book buy cheap city click club com deal easy edu example farm free game gov
    home hot info live mail media net news now online org play shop site store top track web win
    world www
    """.split())


class UrlRule(NamedTuple):
    """A verdict for a host and all its subdomains, on paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


class UrlModel(NamedTuple):
    """Naive Bayes model: the prior log odds of blocking and a weight per token hash bucket."""

    prior: float
    weights: np.ndarray


def compute_unigram_costs(
    word_counts: Mapping[str, int],
    listed_words: Collection[str] = BLOCKLIST_WORDS | COMMON_URL_WORDS,
    total: int | None = None,
) -> dict[str, float]:
    """Return each word's negative log probability, capped at ``LISTED_WORD_COST`` for listed words.

    If ``word_counts`` covers only part of a vocabulary, pass the full token count as ``total``.
    """
    total = total or sum(word_counts.values())
    costs = {word: math.log(total / count) for word, count in word_counts.items()}
    return costs | {
        word: min(costs.get(word, math.inf), LISTED_WORD_COST) for word in listed_words
    }


def segment(
    name: str, costs: Mapping[str, float], max_word_length: int = 32
) -> list[str]:
    """Segment a name into its most likely words. Out-of-vocabulary runs are kept as one token."""
    best = [(0.0, 0)]
    best_unknown = (math.inf, 0)
    for end in range(1, len(name) + 1):
        cost, start = min(best_unknown, (best[-1][0] + UNKNOWN_WORD_COST, end - 1))
        best_unknown = (cost + UNKNOWN_LETTER_COST, start)
        starts = range(max(0, end - max_word_length), end)
        candidates = [
            (best[i][0] + costs[name[i:end]], i) for i in starts if name[i:end] in costs
        ]
        best.append(min([best_unknown, *candidates]))
    words, end = [], len(name)
    while end:
        words.append(name[best[end][1] : end])
        end = best[end][1]
    return words[::-1]


def tokenize_urls(pages: DataFrame, costs: Mapping[str, float]) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, and their ``host_words`` and ``path_words``.

    The host follows the first ``://`` up to ``/``, ``?`` or ``#`` and is ASCII-lowercased; the
    path runs from there up to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.
    """

    def segment_batch(names: pa.Array) -> pa.Array:
        cached_segment = functools.cache(lambda run: segment(run, costs))
        encoded = names.dictionary_encode()
        runs_per_name = map(_extract_letter_runs, encoded.dictionary.to_pylist())
        words = [
            [word for run in runs for word in cached_segment(run)]
            for runs in runs_per_name
        ]
        return pa.array(words, pa.list_(pa.string())).take(encoded.indices)

    return _with_url_parts(pages, make_text_udf(segment_batch, "array<string>"))


def tokenize_urls_by_counts(pages: DataFrame, word_counts: DataFrame) -> DataFrame:
    """Like ``tokenize_urls``, but derive costs from a (``word``, ``uses``) table of any size."""
    total = word_counts.agg(F.sum("uses")).first()[0]

    def join_letter_runs(names: pa.Array) -> pa.Array:
        return pa.array(
            [" ".join(_extract_letter_runs(name)) for name in names.to_pylist()],
            pa.string(),
        )

    def segment_batch(names: pa.Array, matches: pa.Array) -> pa.Array:
        words = []
        for name, rows in zip(names.to_pylist(), matches):
            costs = compute_unigram_costs(
                {row["word"]: row["uses"] for row in rows.as_py()}, total=total
            )
            words.append([word for run in name.split() for word in segment(run, costs)])
        return pa.array(words, pa.list_(pa.string()))

    # These columns hold the host and path letter runs as join keys until tokens overwrite them.
    token_cols = ("host_words", "path_words")
    urls = materialize(
        _with_url_parts(pages, make_text_udf(join_letter_runs, "string")), "urls"
    )
    names = with_dictionary_matches(
        urls.select(F.explode(F.array(*token_cols)).alias("name")), word_counts
    )
    name_col, words_col = (
        unique_column_name(urls, prefix) for prefix in ("name", "words")
    )
    segmented = F.arrow_udf(segment_batch, "array<string>")("name", "known")
    lookup = materialize_lookup(
        names.select(F.col("name").alias(name_col), segmented.alias(words_col)),
        "url-words",
    )
    for token_col in token_cols:
        urls = urls.join(lookup, F.col(token_col) == F.col(name_col), "left")
        urls = urls.withColumn(token_col, F.col(words_col)).drop(name_col, words_col)
    return urls


def _extract_letter_runs(name: str) -> list[str]:
    return re.findall(r"[^\W\d_]+", name.lower())


def _with_url_parts(
    pages: DataFrame, tokenize: Callable[[Column], Column]
) -> DataFrame:
    host = ascii_lower(F.regexp_extract(text_or_empty("url"), HOST_AND_PATH_PATTERN, 1))
    path = F.regexp_extract(text_or_empty("url"), HOST_AND_PATH_PATTERN, 2)
    return pages.withColumns(
        {
            "host": host,
            "path": path,
            "host_words": tokenize(host),
            "path_words": tokenize(path),
        }
    )


def label_by_blocklist(
    urls: DataFrame, blocklist: Collection[str] = BLOCKLIST_WORDS
) -> DataFrame:
    """Add a weak ``blocked`` label to tokenized URLs: whether the host has a blocklisted word.

    A model trained on these labels also learns words that co-occur with the blocklisted ones.
    """
    is_blocked = F.exists("host_words", lambda word: word.isin(sorted(blocklist)))
    return urls.withColumn("blocked", is_blocked)


def train_url_model(labelled_urls: DataFrame) -> UrlModel:
    """Fit naive Bayes to all tokenized URLs with a non-null ``blocked`` label.

    Tokens are hashed into a fixed number of buckets, with host and path tokens hashed separately.
    Counts are smoothed towards the pooled frequencies, so unseen tokens have zero weight. If there
    are no blocked examples, nothing is blocked.
    """
    row_count_bucket = TOKEN_HASH_BUCKETS
    buckets = F.explode(
        F.array_append(_token_feature_indices(), row_count_bucket)
    ).alias("slot")
    count_exprs = [F.count_if(F.col("blocked") == label) for label in (False, True)]
    bucket_counts = (
        labelled_urls.select("blocked", buckets)
        .groupBy("slot")
        .agg(*count_exprs)
        .toArrow()
    )
    counts = np.zeros((2, TOKEN_HASH_BUCKETS + 1))
    counts[:, bucket_counts["slot"].to_numpy()] = [
        column.to_numpy() for column in bucket_counts.columns[1:]
    ]

    (num_allowed, num_blocked), token_counts = (
        counts[:, row_count_bucket],
        counts[:, :row_count_bucket],
    )
    totals = token_counts.sum(axis=1, keepdims=True) + SMOOTHING
    log_likelihoods = np.log(token_counts / totals + SMOOTHING / totals.sum())
    weights = log_likelihoods[1] - log_likelihoods[0]
    return UrlModel(
        math.log((num_blocked + SMOOTHING) / (num_allowed + SMOOTHING)), weights
    )


def classify_urls(
    urls: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    max_score: float = 0.5,
) -> DataFrame:
    """Add ``score``, ``rule`` and ``verdict`` (``allow`` or ``block``) to tokenized URLs.

    ``score`` is the model's probability of blocking. The matching rule with the longest host and
    path takes precedence, with ties broken by list order. If no rule matches, ``rule`` is null and
    URLs scoring above ``max_score`` are blocked. A URL without tokens is scored with the prior.

    Every row is classified, including duplicates and rows with a null id, and empty input produces
    empty output. Existing columns with the same names are overwritten.
    """

    def sum_token_weights(buckets: pa.Array) -> pa.Array:
        row_indices = pc.list_parent_indices(buckets).to_numpy()
        sums = np.bincount(
            row_indices, model.weights[buckets.flatten().to_numpy()], len(buckets)
        )
        return pa.array(sums, pa.float64())

    score = 1 / (
        1
        + F.exp(
            -model.prior
            - F.arrow_udf(sum_token_weights, "double")(_token_feature_indices())
        )
    )
    rule_decisions = [
        F.when(
            _matches_rule(rule),
            _build_decision(F.lit(rule.host + rule.path), F.lit(rule.verdict)),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    model_verdict = F.when(F.col("score") > max_score, "block").otherwise("allow")
    decision = F.coalesce(
        *rule_decisions, _build_decision(F.lit(None).cast("string"), model_verdict)
    )
    return expand_struct(urls.withColumn("score", score), decision)


def _token_feature_indices() -> Column:
    def hash_tokens(col_name: str) -> Column:
        return F.transform(
            col_name,
            lambda word: F.pmod(F.hash(F.lit(col_name), word), TOKEN_HASH_BUCKETS),
        )

    return F.concat(hash_tokens("host_words"), hash_tokens("path_words"))


def _matches_rule(rule: UrlRule) -> Column:
    in_domain = (F.col("host") == rule.host) | F.col("host").endswith(f".{rule.host}")
    return in_domain & F.col("path").startswith(rule.path)


def _build_decision(rule: Column, verdict: Column) -> Column:
    return F.struct(rule.alias("rule"), verdict.alias("verdict"))
