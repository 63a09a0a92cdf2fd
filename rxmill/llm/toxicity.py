"""Toxicity classifier trained with positive-unlabelled (PU) learning.

No negative labels are required. The loss on non-toxic texts is estimated from the unlabelled corpus
by subtracting the contribution of its toxic texts, and is constrained to be non-negative (Kiryo et
al., "Positive-Unlabeled Learning with Non-Negative Risk Estimator", 2017).

The corpus is hash-partitioned into blocks. A linear classifier is fitted to each block plus the
positive examples, and the parameters are averaged, so every document contributes to training.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxmill.llm.batches import (
    count_hash_buckets,
    group_into_lists,
    find_run_starts,
    make_text_udf,
)
from rxmill.llm.columns import text_or_empty, expand_struct
from rxmill.llm.words import (
    ALPHANUMERIC_MASK,
    TokenizedTexts,
    hash_words,
    tokenize_texts,
)
from rxmill.sources.scratch import materialize

MAX_POSITIVES = 20_000
BLOCK_ROWS = 25_000
SCORE_THRESHOLD = 0.7

# Features include each word and its prefixes, so the model generalizes to other inflections.
STEM_LENGTHS = (4, 5, 6)
TERM_HASH_BUCKETS = 2**20
MAX_FEATURES = 2048
MIN_EVIDENCE = 2.0
LENGTH_OFFSET = 50

TRAINING_STEPS = 600
LEARNING_RATE = 0.2
REGULARIZATION_STRENGTH = 1e-4
FEATURE_SCHEMA = "columns array<int>, values array<double>"


class ToxicityModel(NamedTuple):
    """A linear classifier over hashed terms. ``slots`` holds the selected hash buckets."""

    slots: np.ndarray
    weights: np.ndarray
    bias: float


def train_toxicity_model(
    positives: DataFrame,
    unlabelled: DataFrame,
    prior: float,
    max_positives: int = MAX_POSITIVES,
    block_rows: int = BLOCK_ROWS,
) -> ToxicityModel:
    """Train on toxic examples and an unlabelled corpus whose toxic fraction is ``prior``.

    Both DataFrames only need a ``text`` column. Up to ``max_positives`` distinct toxic texts are
    sampled by hash; all unlabelled rows are used. If either input is empty or no term is
    discriminative, the model predicts the prior for every text.
    """
    if not 0 <= prior <= 1:
        raise ValueError("The prior must lie between 0 and 1")
    distinct_positives = positives.select(text_or_empty().alias("text")).distinct()
    hashes = distinct_positives.select(F.xxhash64("text").alias("hash"))
    max_hash = hashes.orderBy("hash").limit(max_positives).agg(F.max("hash")).scalar()
    positives = materialize(
        distinct_positives.filter(F.xxhash64("text") <= max_hash), "toxic-examples"
    )
    buckets = _select_feature_buckets(positives, unlabelled)
    if not len(buckets) or prior in (0, 1):
        odds = max(prior, 1e-9) / max(1 - prior, 1e-9)
        return ToxicityModel(buckets, np.zeros(len(buckets)), math.log(odds))

    features_udf = make_text_udf(
        lambda texts: _extract_features(texts, buckets), FEATURE_SCHEMA
    )
    features = features_udf(text_or_empty()).alias("features")
    positive_features = positives.select(features).select("features.*").toArrow()
    # Collapse duplicate texts into one weighted row so that they cannot skew block sizes.
    corpus = unlabelled.select(F.xxhash64(text_or_empty()).alias("hash"), features)
    corpus = materialize(
        corpus.groupBy("hash", "features").count(), "toxicity-features"
    )
    block_id = F.pmod("hash", corpus.count() // block_rows + 1).alias("block")

    def fit_block(block: pa.Table) -> pa.Table:
        counts = block["count"].to_numpy()
        params = _minimize_risk(
            positive_features, block, counts / counts.sum(), prior, len(buckets)
        )
        indices = np.arange(len(params))
        return pa.table(
            {
                "place": indices,
                "value": params,
                "rows": np.full_like(indices, len(block)),
            }
        )

    blocks = corpus.select(block_id, "features.*", "count").groupBy("block")
    block_params = blocks.applyInArrow(fit_block, "place long, value double, rows long")
    weighted_mean = F.sum(F.col("value") * F.col("rows")) / F.sum("rows")
    *weights, bias = (
        value
        for _, value in sorted(
            block_params.groupBy("place").agg(weighted_mean).collect()
        )
    )
    return ToxicityModel(buckets, np.array(weights), bias)


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = SCORE_THRESHOLD
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if the score is at least ``threshold``, else 0).

    The score is computed from the full text only. Null and empty texts get the same score as any
    text that contains none of the model's terms.

    Every row is scored, including duplicates and rows with a null id, and empty input produces
    empty output. Existing columns with the same names are overwritten.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        rows, columns, values = _to_coo(
            pa.Table.from_struct_array(_extract_features(texts, model.slots))
        )
        logits = (
            np.bincount(rows, model.weights[columns] * values, len(texts)) + model.bias
        )
        return pa.array(np.round(_sigmoid(logits), 6))

    score = make_text_udf(score_batch, "double")(text_or_empty())
    scored = expand_struct(documents, F.struct(score.alias("score")))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _hash_terms(tokenized: TokenizedTexts) -> list[np.ndarray]:
    """Return the hash buckets of each vocabulary word and of its stems."""
    term_hashes = [hash_words(tokenized.vocabulary)]
    for length in STEM_LENGTHS:
        stems = pc.binary_slice(tokenized.vocabulary.cast(pa.large_binary()), 0, length)
        stems = stems.dictionary_encode()
        term_hashes.append(
            hash_words(stems.dictionary)[stems.indices.to_numpy()] + np.uint64(length)
        )
    return [hashes.view(np.int64) & (TERM_HASH_BUCKETS - 1) for hashes in term_hashes]


def _select_feature_buckets(positives: DataFrame, unlabelled: DataFrame) -> np.ndarray:
    """Select the hash buckets most significantly overrepresented in toxic texts."""

    def get_distinct_buckets_per_text(texts: pa.Array) -> np.ndarray:
        tokenized = tokenize_texts(texts, ALPHANUMERIC_MASK)
        row_offsets = tokenized.owners() * TERM_HASH_BUCKETS
        keys = np.sort(
            np.concatenate(
                [
                    row_offsets + buckets[tokenized.ids]
                    for buckets in _hash_terms(tokenized)
                ]
            )
        )
        return keys[find_run_starts(keys)] % TERM_HASH_BUCKETS

    observed, background = (
        count_hash_buckets(df, get_distinct_buckets_per_text, TERM_HASH_BUCKETS)
        for df in (positives, unlabelled)
    )
    if not background.any():
        return np.zeros(0, np.int64)
    expected = (background + 0.5) * observed.sum() / background.sum()
    candidates = np.flatnonzero(observed > 2 * expected)
    observed = observed[candidates]
    expected = expected[candidates]
    log_likelihood_ratio = observed * np.log(observed / expected) - observed + expected
    top_indices = np.argsort(-log_likelihood_ratio, kind="stable")[:MAX_FEATURES]
    return np.sort(
        candidates[top_indices[log_likelihood_ratio[top_indices] >= MIN_EVIDENCE]]
    )


def _extract_features(texts: pa.Array, buckets: np.ndarray) -> pa.Array:
    """Build a sparse term-frequency vector over the selected buckets for each text.

    Counts are normalized only by the cube root of the text length, so that toxic terms are not
    diluted in long texts.
    """
    tokenized = tokenize_texts(texts, ALPHANUMERIC_MASK)
    bucket_to_column = np.full(TERM_HASH_BUCKETS, -1, np.int32)
    bucket_to_column[buckets] = np.arange(len(buckets))
    text_indices, keys = tokenized.owners(), []
    for term_buckets in _hash_terms(tokenized):
        columns = bucket_to_column[term_buckets][tokenized.ids]
        keys.append(
            text_indices[columns >= 0] * TERM_HASH_BUCKETS + columns[columns >= 0]
        )
    unique_keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    rows, columns = np.divmod(unique_keys, TERM_HASH_BUCKETS)
    values = counts * np.cbrt(100 / (tokenized.counts()[rows] + LENGTH_OFFSET))
    list_arrays = [
        group_into_lists(array, rows, len(texts))
        for array in (columns.astype(np.int32), values)
    ]
    return pa.StructArray.from_arrays(list_arrays, ["columns", "values"])


def _to_coo(features: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert sparse feature vectors to COO format: row indices, column indices and values."""
    columns, values = (
        features[name].combine_chunks() for name in ("columns", "values")
    )
    rows = np.repeat(np.arange(len(columns)), columns.value_lengths().to_numpy())
    return rows, columns.flatten().to_numpy(), values.flatten().to_numpy()


def _minimize_risk(
    positives: pa.Table,
    unlabelled: pa.Table,
    sample_weights: np.ndarray,
    prior: float,
    num_features: int,
) -> np.ndarray:
    """Fit the weights and bias with Adam, minimizing the non-negative PU risk with sigmoid loss.

    For score s, the risk is prior * mean(1 - s | toxic) plus the larger of zero and
    mean(s | corpus) - prior * mean(s | toxic). A negative estimate indicates overfitting, in which
    case the step performs gradient ascent on that estimate alone. Weights are clipped at zero
    because every feature was selected as an indicator of toxicity.
    """
    tables = [table.select(["columns", "values"]) for table in (positives, unlabelled)]
    rows, columns, values = _to_coo(
        pa.concat_tables([tables[0], tables[1].cast(tables[0].schema)])
    )
    pos_weights = np.r_[
        np.full(len(positives), prior / len(positives)), np.zeros(len(sample_weights))
    ]
    neg_weights = np.r_[np.zeros(len(positives)), sample_weights] - pos_weights

    params, first_moment, second_moment = np.zeros((3, num_features + 1))
    for step in range(1, TRAINING_STEPS + 1):
        scores = _sigmoid(
            np.bincount(rows, params[columns] * values, len(pos_weights)) + params[-1]
        )
        # Balance the classes; otherwise predicting non-toxic for every text is a local minimum.
        score_grad = (
            neg_weights / (1 - prior) - pos_weights / prior
            if neg_weights @ scores >= 0
            else -neg_weights
        )
        logit_grad = score_grad * scores * (1 - scores)
        weight_grad = np.bincount(columns, logit_grad[rows] * values, num_features)
        gradient = np.append(weight_grad + REGULARIZATION_STRENGTH, logit_grad.sum())
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        update = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        params = params - LEARNING_RATE * update
        params[:-1] = np.maximum(params[:-1], 0)
    return params


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
