"""Tests for the named queries on sample, edge-case and empty corpus folders."""

import itertools
import zlib
from collections import Counter

import pytest

from rxmill.llm import queries, recipe
from tests.helpers import to_multiset, records, side_by_side
from tests.llm import brute_force, corpora

QUERIES = {
    name: query
    for name, query in vars(queries).items()
    if not name.startswith("_")
    and getattr(query, "__module__", None) == queries.__name__
}


@pytest.fixture(scope="module")
def texts(sample):
    return {row["doc_id"]: row["text"] for row in records(sample, "documents")}


@pytest.mark.parametrize(
    ("query", "find", "kinds"),
    [
        (
            queries.personal_data_report,
            brute_force.personal_spans,
            "email ip card phone",
        ),
        (queries.secret_report, brute_force.secret_spans, "assign access hex"),
    ],
)
def test_span_reports_list_only_high_confidence_spans(
    spark, sample, texts, query, find, kinds
):
    expected = []
    for doc_id, text in texts.items():
        spans = find(text)
        counts = [sum(span[0] == kind for span in spans) for kind in kinds.split()]
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        expected.append((doc_id, *counts, brute_force.sha256(serialized), serialized))
    assert to_multiset(
        row[: len(expected[0])] for row in query(spark, sample).collect()
    ) == to_multiset(expected)


def test_contamination_report_matches_brute_force(spark, sample, texts):
    benchmark_items = [tuple(row.values()) for row in records(sample, "benchmark")]
    matches = brute_force.contamination(texts.values(), benchmark_items)
    expected = [
        (
            doc_id,
            words,
            hits,
            len(ids),
            brute_force.sha256(",".join(sorted(map(str, ids)))),
            hits > 0,
        )
        for doc_id, (words, hits, ids) in zip(texts, matches)
    ]
    assert to_multiset(
        queries.contamination_report(spark, sample).drop("longest_match")
    ) == to_multiset(expected)


def test_near_duplicate_groups_match_brute_force(spark, sample, texts):
    expected = brute_force.jaccard_components(list(texts.items()), 4, 85)
    assert to_multiset(queries.near_duplicate_groups(spark, sample)) == to_multiset(
        expected
    )


def test_quality_report_matches_labels(spark, sample, texts):
    labels = {row["doc_id"]: row["quality"] for row in records(sample, "labels")}
    for row in queries.quality_report(spark, sample).collect():
        assert row[1:6] == brute_force.quality_counts(texts[row.doc_id])
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert row.kept == (not row.base_failed and labels.get(row.doc_id, row.kept))


def test_shard_layout_fills_every_shard(spark, sample, texts):
    rows = queries.shard_layout(spark, sample).collect()
    encoded = [(doc_id, text.encode()) for doc_id, text in texts.items()]
    assert to_multiset(r[:3] for r in rows) == to_multiset(
        (n, len(t) + 8, zlib.crc32(t)) for n, t in encoded
    )
    counts = Counter(row.shard for row in rows)
    slots = [(shard, slot) for shard in range(24) for slot in range(counts[shard])]
    assert len(counts) == 24 and to_multiset(
        (row.shard, row.slot) for row in rows
    ) == to_multiset(slots)


def test_mixture_rates_detect_languages_and_match_target_weights(spark, sample):
    rows = queries.mixture_rates(spark, sample).collect()
    languages = {row["doc_id"]: row["lang"] for row in records(sample, "documents")}
    assert sum(row[f"p_{languages[row.doc_id]}"] > 0.5 for row in rows) > 0.85 * len(
        rows
    )
    for language, weight in recipe.LANGUAGE_WEIGHTS.items():
        tokens = sum(row.rate * row.n_tokens * row[f"p_{language}"] for row in rows)
        assert tokens / sum(row.n_tokens for row in rows) == pytest.approx(
            weight, abs=1e-3
        )


def test_held_out_labels_are_predicted_without_leakage(spark, sample, tmp_path):
    scored = queries.toxicity_scores(spark, sample).collect()
    held_out = {row.doc_id for row in scored if row.held_out}
    assert held_out == {
        r.doc_id for r in scored if zlib.crc32(str(r.doc_id).encode()) % 3 == 1
    }
    labels = {row["doc_id"]: row["toxic"] for row in records(sample, "labels")}
    confusion = Counter(
        (labels.get(r.doc_id), r.predicted) for r in scored if r.held_out
    )
    assert confusion[1, 1] >= 0.7 * (confusion[1, 1] + confusion[1, 0])
    assert confusion[0, 1] <= 0.02 * confusion[0, 0]

    flipped_labels = [
        (n, 1, 1 - toxic if n in held_out else toxic) for n, toxic in labels.items()
    ]
    documents = [(row["doc_id"], row["text"]) for row in records(sample, "documents")]
    corpus_dir = corpora.write_corpus(
        tmp_path, documents=documents[::-1], labels=flipped_labels
    )
    assert to_multiset(queries.toxicity_scores(spark, corpus_dir)) == to_multiset(
        scored
    )


def test_urls_without_matching_rule_are_classified_by_model(spark, sample):
    rows = queries.url_verdicts(spark, sample).collect()
    assert len(rows) == len(records(sample, "pages"))
    model_verdicts = {
        ("-" in row.host, row.verdict) for row in rows if row.rule is None
    }
    assert model_verdicts == {(True, "block"), (False, "allow")}


def test_large_vocabulary_includes_rarest_word(spark, tmp_path):
    # The words, passwords and URL are synthetic test data.
    common_words = " ".join(
        map("".join, itertools.product("abcdefghijklmnop", repeat=4))
    )
    text = f"{common_words} {common_words} zyrvoxuqtwys"
    documents = enumerate(
        [text, "The password is zyrvoxuqtwys.", "The password is qzxvtwrzuqsy."]
    )
    pages = [(0, "https://zyrvoxuqtwyszyrvoxuqtwys.org/", text)]
    corpus_dir = corpora.write_corpus(tmp_path, documents=documents, pages=pages)
    assert (
        queries.url_verdicts(spark, corpus_dir).first().host_words
        == "zyrvoxuqtwys zyrvoxuqtwys org"
    )
    spans_df = queries.secret_report(spark, corpus_dir).select("doc_id", "spans")
    assert to_multiset(spans_df) == to_multiset(
        [(0, ""), (1, ""), (2, "password:4:28")]
    )


def test_deduplicated_lines_are_unique(spark, sample, texts):
    rows = queries.deduplicated_lines(spark, sample).collect()
    line_counts = Counter(
        line for row in rows for line in row.text.split("\n") if line.strip()
    )
    distinct_lines = {
        line for text in texts.values() for line in text.split("\n") if line.strip()
    }
    assert set(line_counts.values()) == {1}
    assert len(line_counts) == len(distinct_lines) - sum(
        row.n_near_lines for row in rows
    )


@pytest.fixture(scope="module")
def row_counts(spark, tmp_path_factory):
    rows = corpora.edge_case_rows()[:9]
    edge_case_dir = corpora.write_corpus(
        tmp_path_factory.mktemp("odd"),
        documents=rows,
        pages=rows,
        benchmark=rows[2:],
        labels=[
            (1, 1, 1),
            (1, 0, 0),
            (2, 1, 1),
            (3, None, None),
            (None, 1, 1),
            (99, 1, 1),
        ],
    )
    corpus_dirs = edge_case_dir, corpora.write_corpus(tmp_path_factory.mktemp("empty"))

    def count_rows(name):
        return [
            len(QUERIES[name](spark, corpus_dir).collect())
            for corpus_dir in corpus_dirs
        ]

    with side_by_side(count_rows, QUERIES) as futures:
        yield futures


@pytest.mark.parametrize("name", QUERIES)
def test_row_count_is_preserved_for_edge_case_and_empty_corpora(row_counts, name):
    assert row_counts[name].result() == [9, 0]
