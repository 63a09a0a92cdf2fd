"""Tests for secret detection and guess cost estimation. All passwords and keys are fake."""

import math
import random

import pytest

from rxmill.llm.guess_cost import (
    CHARACTER_BITS,
    PART_BITS,
    estimate_guess_cost,
    rank_words,
)
from rxmill.llm.secret_scan import (
    find_secrets,
    find_secrets_with_corpus_dictionary,
    redact_secrets,
)
from tests.helpers import to_multiset
from tests.llm import brute_force, corpora
from tests.llm.corpora import make_df, numbered

WORD_RANKS = rank_words(["password", "bat", "horse", "battery"])


@pytest.mark.parametrize(
    ("password", "parts"),
    [
        ("", []),
        ("P@ssw0rd", ["word"]),
        ("horsebattery", ["word", "word"]),
        ("Horse14.07.1989", ["word", "date"]),
        ("zxcvbnm1994", ["keyboard_walk", "date"]),
        ("1qazxsw2", ["keyboard_walk"]),
        ("x9x9x9x9x9battery", ["repeat", "word"]),
        ("q7Lm2Xv9horse", ["brute_force", "word"]),
    ],
)
def test_password_is_split_into_lowest_cost_parts(password, parts):
    assert estimate_guess_cost(password, WORD_RANKS).parts == parts


def test_guess_cost_is_minimal_across_splits():
    assert estimate_guess_cost("horsebattery", WORD_RANKS).bits == pytest.approx(
        2 * PART_BITS + math.log2(3 * 4)
    )
    rng = random.Random(3)
    for _ in range(200):
        password = "".join(
            rng.choices(["bat", "tery", "1987", "qwe", "r", "7", "zz", "Q"], k=5)
        )
        bits = estimate_guess_cost(password, WORD_RANKS).bits
        assert bits <= PART_BITS + len(password) * CHARACTER_BITS + 1e-9
        for i in range(1, len(password)):
            part_bits = (
                estimate_guess_cost(part, WORD_RANKS).bits
                for part in (password[:i], password[i:])
            )
            assert bits <= sum(part_bits) + 1e-9, password


def test_high_confidence_spans_match_brute_force(spark):
    rng = random.Random(4)
    fragments = [
        *"\"' :=𝒳g",
        "ToKen",
        "api_key",
        "ſecret",
        "AKIA",
        "0123456789",
        "abcdefabcdef",
        "XY",
    ]
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(2000)]
    for row in find_secrets(numbered(spark, texts)).collect():
        spans = [
            span[:3] for span in row.spans if span.kind in ("assign", "access", "hex")
        ]
        assert sorted(spans) == sorted(brute_force.secret_spans(row.text)), row.text


def test_guess_cost_distinguishes_credentials_from_prose_and_placeholders(spark):
    cases = {
        "The password is q7Lm2Xv9#Tb4.": ["password"],
        "The password is unforgettable.": [],
        "pwd: changeme2024": [],
        "pwd: xxxxxxxxxxxxxxxx": [],
        "db://ann:Zr8!kq2Vw7pd@host/x": ["url_password"],
        "db://ann:password@host/x": [],
        "run --token 9fKq2Lx7Vb3Nz": ["option"],
        "Bearer u8Jd3kQp0Zx5Lm7Tc": ["bearer"],
        "password = changeme": ["assign"],
        "password = q7Lm2Xv9Tb4": ["assign"],
    }
    results = find_secrets(numbered(spark, cases), ["unforgettable"]).collect()
    assert {row.text: [span.kind for span in row.spans] for row in results} == cases
    bits = {row.text: row.spans[0].guess_bits for row in results if row.spans}
    assert bits["password = changeme"] < 10 < 30 < bits["password = q7Lm2Xv9Tb4"]


def test_detects_short_random_passwords(spark):
    cases = {
        "db://root:Zk8!wq2L@host": ["url_password"],
        "db://root:xkqzvm@host": ["url_password"],
        "pwd=x7#Kq9!z": ["password"],
        "The password is x7#Kq9.": ["password"],
        "run --password k4Vz8Qm": ["option"],
        "db://root:qwerty@host": [],
        "pwd=admin123": [],
        "The password is stored elsewhere.": [],
    }
    results = find_secrets(numbered(spark, cases)).collect()
    assert {row.text: [span.kind for span in row.spans] for row in results} == cases


def test_corpus_dictionary_matches_explicit_word_list(spark):
    texts = [
        "horse " * 9 + "battery " * 8,
        "pwd=B4tteryhorse#k9Q!z",
        "password=H0rsebattery",
        None,
    ]
    documents_df = corpora.with_colliding_columns(numbered(spark, texts * 2))
    results = (
        find_secrets_with_corpus_dictionary(documents_df).orderBy("doc_id").collect()
    )
    assert (
        results
        == find_secrets(documents_df, ["horse", "battery"]).orderBy("doc_id").collect()
    )
    assert [len(row.spans) for row in results] == [0, 1, 1, 0] * 2


def test_nested_spans_are_redacted_once(spark):
    texts = [f'a token = "{"0f" * 20}" b', None]
    assert to_multiset(redact_secrets(numbered(spark, texts))) == to_multiset(
        [(0, 'a [ASSIGN]" b'), (1, None)]
    )


def test_handles_edge_cases(spark):
    rows = corpora.edge_case_rows()
    results = find_secrets(
        corpora.with_colliding_columns(make_df(spark, rows))
    ).collect()
    spans = sorted(
        (row.doc_id, *span[:3], span.parts) for row in results for span in row.spans
    )
    assert spans == [
        (7, "hex", 0, 300_000, ["repeat"]),
        (8, "hex", 0, 100_000, ["repeat"]),
    ]
    assert len(results) == len(rows)
    clean_df = corpora.with_colliding_columns(numbered(spark, ["plain"]))
    corpora.assert_input_columns_preserved(find_secrets(clean_df), "spans")
    assert find_secrets(make_df(spark, [])).collect() == []
