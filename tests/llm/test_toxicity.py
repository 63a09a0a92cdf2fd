"""Tests for positive-unlabelled (PU) toxicity classification. The insults are invented words."""

import random

import pytest

from rxmill.llm import toxicity
from tests.helpers import to_multiset
from tests.llm import corpora
from tests.llm.corpora import make_df, numbered, random_text

INSULTS = ["zorblat", "zorblish", "wuzzock", "wuzzery", "yarvix"]


def text(doc_id, insults=INSULTS):
    """Generate a deterministic text that is toxic when ``doc_id`` is a multiple of 10."""
    rng = random.Random(doc_id)
    words = random_text(doc_id, rng.randrange(30, 300), "abc").split()
    for _ in range(2 + len(words) // 50 if doc_id % 10 == 0 else 0):
        words.insert(rng.randrange(len(words)), rng.choice(insults))
    return " ".join(words)


CORPUS = [text(doc_id) for doc_id in range(1500)]


def train_model(spark, **options):
    positives_df = numbered(spark, [*CORPUS[:600:10], None])
    return toxicity.train_toxicity_model(
        positives_df, numbered(spark, CORPUS), 0.1, **options
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_model(spark)


def predict_labels(spark, model, texts):
    scored_df = toxicity.score_toxicity(numbered(spark, texts), model).orderBy("doc_id")
    return [row.predicted for row in scored_df.collect()]


def test_detects_unlabelled_and_unseen_toxic_texts(spark, model):
    texts = [text(doc_id) for doc_id in range(600, 2000)]
    assert predict_labels(spark, model, texts) == [
        int(n % 10 == 0) for n in range(600, 2000)
    ]


def test_generalizes_to_known_stem_with_new_suffix(spark, model):
    assert predict_labels(
        spark, model, [text(10, ["zorblonk"]), text(10, ["quimble"])]
    ) == [1, 0]


def test_multiple_blocks_and_sampled_positives_give_same_predictions(spark):
    model = train_model(spark, block_rows=400, max_positives=40)
    assert predict_labels(spark, model, CORPUS) == [
        int(n % 10 == 0) for n in range(1500)
    ]


def test_handles_edge_cases(spark, model):
    documents_df = corpora.with_colliding_columns(
        make_df(spark, corpora.edge_case_rows())
    )
    scored_df = toxicity.score_toxicity(documents_df, model)
    assert [(0 <= row.score < 0.5, row.predicted) for row in scored_df.collect()] == [
        (True, 0)
    ] * 13
    corpora.assert_input_columns_preserved(scored_df, "score")

    empty_df = make_df(spark, [])
    assert toxicity.score_toxicity(empty_df, model).collect() == []
    for training_dfs in (
        (empty_df, documents_df),
        (documents_df, empty_df),
        (documents_df, documents_df),
    ):
        fallback_df = toxicity.score_toxicity(
            documents_df, toxicity.train_toxicity_model(*training_dfs, 0.25)
        )
        assert to_multiset(fallback_df.select("score").distinct()) == to_multiset(
            [(0.25,)]
        )
