"""Tests for suffix array construction and benchmark contamination detection."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from rxmill.llm import decontamination
from rxmill.llm.suffix_array import sort_suffixes
from tests.helpers import to_multiset
from tests.llm import brute_force, corpora
from tests.llm.corpora import make_df, random_text

RNG = random.Random(6)
TEXT_FRAGMENTS = ["a ", "A,", "b\n", "é-", "7_"]
ROWS = [(n, "".join(RNG.choices(TEXT_FRAGMENTS, k=n))) for n in range(120)]
ITEMS = [(n, "".join(RNG.choices(TEXT_FRAGMENTS, k=3 + n))) for n in range(14)]


def benchmark(spark, items):
    return make_df(spark, items, item_id=corpora.LONG, text=corpora.TEXT)


def assert_matches_brute_force(result_rows, input_rows, items, ngram_size):
    expected = brute_force.contamination(
        [text for _, text in input_rows], items, ngram_size
    )
    actual = ((r.doc_id, r.n_words, r.n_hit, tuple(r.item_ids)) for r in result_rows)
    assert to_multiset(actual) == to_multiset(
        (row[0], *counts) for row, counts in zip(input_rows, expected)
    )
    assert all(row.contaminated == (row.n_hit > 0) for row in result_rows)


@given(st.lists(st.integers(0, 2), min_size=3))
def test_suffixes_are_sorted(tokens):
    tokens = [*tokens, 3]
    expected = sorted(range(len(tokens)), key=lambda i: tokens[i:])
    assert sort_suffixes(np.array(tokens)).tolist() == expected


@pytest.mark.parametrize("block_bytes", [decontamination.BLOCK_BYTES, 150])
def test_contamination_matches_brute_force_across_block_sizes(spark, block_bytes):
    input_dfs = make_df(spark, ROWS), benchmark(spark, ITEMS)
    result_rows = decontamination.find_contamination(
        *input_dfs, 6, block_bytes
    ).collect()
    assert_matches_brute_force(result_rows, ROWS, ITEMS, 6)
    items = [brute_force.tokenize_normalized(text) for _, text in ITEMS]
    for row in result_rows:
        runs = [
            brute_force.longest_common_run_length(
                brute_force.tokenize_normalized(row.text), i
            )
            for i in items
        ]
        qualifying_runs = [
            run for run, item in zip(runs, items) if run >= min(6, len(item))
        ]
        assert row.longest_match == max(qualifying_runs, default=0)


def test_longest_matches_returns_length_and_offsets_per_item(spark):
    benchmark_df = benchmark(spark, [*ITEMS, (20, "unheard"), (21, None)])
    matches = decontamination.longest_matches(
        make_df(spark, ROWS), benchmark_df
    ).collect()
    tokenized_docs = [brute_force.tokenize_normalized(text) for _, text in ROWS]
    assert len(matches) == len(ITEMS)
    for item_id, length, item_start, doc_id, doc_start in matches:
        item = brute_force.tokenize_normalized(ITEMS[item_id][1])
        assert length == max(
            brute_force.longest_common_run_length(doc, item) for doc in tokenized_docs
        )
        assert item[item_start:][:length] == tokenized_docs[doc_id][doc_start:][:length]


def test_removes_only_documents_with_full_ngram_match(spark):
    words = random_text(9, 30).split()
    rows = [
        (1, f"{random_text(1, 50)} {', '.join(words[5:15]).upper()}!"),
        (2, f"{random_text(2, 50)} {' '.join(words[:9])}"),
        (3, f"{' '.join(words[9:18])} {random_text(3, 50)}"),
    ]
    benchmark_df = benchmark(spark, [(1, " ".join(words))])
    clean_df = decontamination.remove_contaminated(
        make_df(spark, rows).orderBy("doc_id"), benchmark_df
    )
    assert to_multiset(clean_df) == to_multiset(rows[1:])


def test_handles_edge_cases_and_empty_inputs(spark):
    rows = corpora.edge_case_rows()
    tail = " ".join(random_text(3, 40_000).split()[-500:])
    items = [
        (1, tail),
        (1, tail),
        (1, "so " * 40),
        (None, "ünï"),
        (None, "𝒳"),
        (2, None),
        (3, "?"),
    ]
    docs_df = corpora.with_colliding_columns(make_df(spark, rows))
    result_df = decontamination.find_contamination(docs_df, benchmark(spark, items))
    assert_matches_brute_force(result_df.collect(), rows, items, 10)
    corpora.assert_input_columns_preserved(result_df, "n_words")

    empty_benchmark_df = benchmark(spark, [])
    assert to_multiset(
        decontamination.remove_contaminated(docs_df, empty_benchmark_df)
    ) == to_multiset(docs_df)
    assert decontamination.longest_matches(docs_df, empty_benchmark_df).collect() == []
    for blank_rows in ([], [(1, None)]):
        result_df = decontamination.find_contamination(
            make_df(spark, blank_rows), benchmark(spark, items)
        )
        assert [row.n_hit for row in result_df.collect()] == [0] * len(blank_rows)
