"""Tests for the quality rules: exact counts, thresholds, edge cases and the physical plan."""

import random

from rxmill.llm.quality import (
    WHITESPACE_CHARS,
    Threshold,
    evaluate_quality,
    filter_by_quality,
)
from tests.helpers import to_multiset
from tests.llm import brute_force, corpora
from tests.llm.corpora import make_df, numbered, random_text

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def test_counts_match_brute_force_on_random_and_edge_case_texts(spark):
    rng = random.Random(1)
    fragments = [*"abAé#<\u00a0\x1c   \n\v\f", "\r\n"]
    rows = [
        (n, "".join(rng.choices(fragments, k=n))) for n in range(200)
    ] + corpora.edge_case_rows()
    counts_df = evaluate_quality(make_df(spark, rows)).select("doc_id", *COUNT_COLUMNS)
    assert to_multiset(counts_df) == to_multiset(
        (n, *brute_force.quality_counts(text)) for n, text in rows
    )


def test_each_rule_rejects_only_texts_that_violate_it(spark):
    valid_text = random_text(1, 100)
    lines = [random_text(seed, 10) for seed in range(10)]
    cases = {
        valid_text: [],
        random_text(2, 50): [],
        random_text(2, 49): ["n_words"],
        f"{valid_text} {valid_text}": ["repeat_word_ratio"],
        f"{valid_text} {'x' * 900}": ["mean_word_length"],
        valid_text.replace(" the ", " ### the "): ["symbol_ratio"],
        " ".join(word for word in valid_text.split() if len(word) > 3): [
            "stop_word_ratio"
        ],
        f"{lines[0]} {lines[2]} {valid_text.upper()}": ["shouted_word_ratio"],
        valid_text + "\nagain" * 5: ["dup_line_ratio"],
        "\n".join(f"- {line}" for line in lines): ["bullet_line_ratio"],
        "\n".join(f"{line}..." for line in lines): ["ellipsis_line_ratio"],
        "": ["n_words"],
        None: ["n_words"],
    }
    result_rows = evaluate_quality(numbered(spark, cases)).collect()
    assert {row.text: row.failed_rules for row in result_rows} == cases
    assert all(row.kept == (not row.failed_rules) for row in result_rows)


def test_accepts_custom_thresholds(spark):
    docs_df = numbered(spark, ["one", "one two", "one two three"])
    thresholds = [Threshold("n_words", least=2, most=2)]
    assert to_multiset(filter_by_quality(docs_df, thresholds)) == to_multiset(
        [(1, "one two")]
    )
    assert filter_by_quality(docs_df, []).count() == 3


def test_preserves_input_columns_and_handles_empty_input(spark):
    docs_df = corpora.with_colliding_columns(numbered(spark, [random_text(1, 60)]))
    corpora.assert_input_columns_preserved(evaluate_quality(docs_df), "n_words", "kept")
    assert to_multiset(filter_by_quality(docs_df)) == to_multiset(docs_df)
    assert evaluate_quality(make_df(spark, [])).collect() == []


def test_filter_tokenizes_once_without_python_udf_or_shuffle(spark, small):
    plan = corpora.get_executed_plan(
        filter_by_quality(spark.read.parquet(f"{small}/documents.parquet"))
    )
    assert "Python" not in plan and "Exchange" not in plan
    assert plan.count(f"[^{WHITESPACE_CHARS}]+") == 1
