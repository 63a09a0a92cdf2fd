"""Tests for domain posteriors and the sampling rates fitted to per-domain token targets."""

import pytest

from rxmill.llm import mixing
from tests.helpers import to_multiset
from tests.llm import corpora
from tests.llm.corpora import make_df, numbered

DOMAIN_WEIGHTS = {"cats": 0.3, "dogs": 0.5, "eels": 0.2}


def make_domain_text(domain, seed, n_words):
    return " ".join(f"{domain}{(seed + i * i) % 23}" for i in range(n_words))


TEXTS = [
    *(make_domain_text("cats", n, 20 + n % 50) for n in range(600)),
    *(make_domain_text("dogs", n, 30) for n in range(300)),
    *(make_domain_text("eels", n, 40) for n in range(100)),
    *(
        f"{make_domain_text('cats', n, 20)} {make_domain_text('dogs', n, 18 + n % 5)}"
        for n in range(200)
    ),
]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (make_domain_text(domain, n, 50), domain)
        for domain in DOMAIN_WEIGHTS
        for n in range(23)
    ]
    rows += [(None, "cats"), ("stray", None), ("other", "fish")]
    labelled_df = make_df(spark, rows, text=corpora.TEXT, domain=corpora.TEXT)
    return mixing.train_domain_model(labelled_df, [*DOMAIN_WEIGHTS, "never labelled"])


def expected_tokens(rows, weight_col="rate"):
    return [
        sum(r[weight_col] * r.n_tokens * r.posterior[domain] for r in rows)
        for domain in DOMAIN_WEIGHTS
    ]


def test_expected_tokens_meet_targets_with_soft_assignments(spark, model):
    rates_df = mixing.fit_sampling_rates(numbered(spark, TEXTS), model, DOMAIN_WEIGHTS)
    rows = rates_df.orderBy("doc_id").collect()
    assert all(row.posterior[row.text[:4]] > 0.99 for row in rows[:1000])
    assert sum(0.05 < row.posterior["cats"] < 0.95 for row in rows[1000:]) > 100
    targets = [
        weight * sum(row.n_tokens for row in rows) for weight in DOMAIN_WEIGHTS.values()
    ]
    assert expected_tokens(rows) == pytest.approx(targets, rel=1e-3)
    assert expected_tokens(rows, "copies") == pytest.approx(targets, rel=0.1)
    assert all(row.rate >= 0 and abs(row.copies - row.rate) < 1 for row in rows)
    assert "Python" not in corpora.get_executed_plan(rates_df)

    mixed_df = mixing.mix_documents(
        numbered(spark, TEXTS).repartition(5), model, DOMAIN_WEIGHTS
    )
    assert to_multiset(mixed_df) == to_multiset(
        row[:2] for row in rows for _ in range(row.copies)
    )


def test_rates_are_clamped_when_target_is_infeasible(spark, model):
    rates_df = mixing.fit_sampling_rates(
        numbered(spark, TEXTS), model, {"eels": 1}, 30_000, max_rate=2
    )
    assert {(r.text[:4] == "eels", r.rate) for r in rates_df.collect()} == {
        (True, 2),
        (False, 0),
    }


def test_rare_domain_is_upsampled_to_meet_target(spark, model):
    rows = mixing.fit_sampling_rates(
        numbered(spark, TEXTS[:910]), model, DOMAIN_WEIGHTS
    ).collect()
    targets = [
        weight * sum(row.n_tokens for row in rows) for weight in DOMAIN_WEIGHTS.values()
    ]
    assert expected_tokens(rows) == pytest.approx(targets, rel=1e-3)
    assert max(row.copies for row in rows) > 15


def test_domain_with_negligible_posterior_is_logged_and_not_upsampled(
    spark, model, caplog
):
    texts = [*TEXTS[:900], "cats1"]
    rows = mixing.fit_sampling_rates(
        numbered(spark, texts), model, DOMAIN_WEIGHTS, 8000
    ).collect()
    assert 0 < max(row.posterior["eels"] for row in rows) < 0.1
    assert expected_tokens(rows) == pytest.approx([3000, 5000, 0], abs=5)
    assert "Domain eels gets 0 of its 1600 target tokens" in caplog.text


def test_missing_domain_weight_is_redistributed(spark, model):
    rows = mixing.fit_sampling_rates(
        numbered(spark, TEXTS[:900]), model, DOMAIN_WEIGHTS, 8000
    ).collect()
    assert expected_tokens(rows) == pytest.approx([3000, 5000, 0], rel=1e-3)


def test_handles_edge_cases_untrained_model_and_empty_input(spark, model):
    docs_df = corpora.with_colliding_columns(make_df(spark, corpora.edge_case_rows()))
    rates_df = mixing.fit_sampling_rates(docs_df, model, DOMAIN_WEIGHTS)
    assert rates_df.count() == docs_df.count()
    assert to_multiset(
        rates_df.filter("n_tokens = 0").select("rate", "copies")
    ) == to_multiset([(0, 0)] * 4)
    corpora.assert_input_columns_preserved(rates_df, "rate", "copies", "posterior")

    empty_labels_df = make_df(spark, [], text=corpora.TEXT, domain=corpora.TEXT)
    untrained_model = mixing.train_domain_model(empty_labels_df, list(DOMAIN_WEIGHTS))
    non_blank_df = docs_df.filter(r"text RLIKE '\\S'")
    assert to_multiset(
        mixing.mix_documents(docs_df, untrained_model, DOMAIN_WEIGHTS)
    ) == to_multiset(non_blank_df)
    assert (
        mixing.mix_documents(make_df(spark, []), model, DOMAIN_WEIGHTS).collect() == []
    )
    with pytest.raises(ValueError, match="negative"):
        mixing.fit_sampling_rates(docs_df, model, {"cats": -1})
