"""Tests for PII detection: patterns, checksums, context scoring and redaction.

All names, addresses and numbers in this module are synthetic.
"""

import random

from rxmill.llm.personal_data import find_personal_data, redact_personal_data
from tests.helpers import to_multiset
from tests.llm import brute_force, corpora
from tests.llm.corpora import make_df, numbered

HIGH_CONFIDENCE_KINDS = ("email", "ip", "card", "phone")


def detect_pii_spans(spark, texts, **options):
    rows = (
        find_personal_data(numbered(spark, texts), **options)
        .orderBy("doc_id")
        .collect()
    )
    return [
        [(s.kind, row.text[s.start : s.end], s.score) for s in row.spans]
        for row in rows
    ]


def test_linear_time_patterns_match_reference_patterns(spark):
    rng = random.Random(2)
    fragments = [
        *"a_.@@+- (1)é𝒳",
        "b.c",
        "255",
        "256.",
        "0001.",
        "1.2.",
        "4111 1111",
        " order ",
    ]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(3000)]
    texts += ["a@b.c_d@e.f", "a@b@c.d", "1.2.3.4.5.6.7.8", "𝒳 order 4111-1111 11111111"]
    for row in find_personal_data(numbered(spark, texts)).collect():
        actual = [span[:3] for span in row.spans if span.kind in HIGH_CONFIDENCE_KINDS]
        assert actual == brute_force.personal_spans(row.text), row.text


def test_validates_card_and_iban_checksums(spark):
    texts = [
        "4111 1111 1111 1111",
        "DE89 3704 0044 0532 0130 00",
        "GB82WEST12345698765432",
    ]
    invalid_texts = [text[:-1] + "7" for text in texts]
    expected = [
        [("card", texts[0], 0.8)],
        [("iban", texts[1], 0.9)],
        [("iban", texts[2], 0.9)],
    ]
    assert detect_pii_spans(spark, texts + invalid_texts) == expected + [[]] * 3


def test_context_words_adjust_score(spark):
    cases = {
        "My SSN is 123-45-6789.": [("ssn", "123-45-6789", 0.65)],
        "Row 123-45-6789.": [],
        "SSN 000-45-6789": [],
        "SSN" + " " * 50 + "123-45-6789": [],
        "Téléphone: (555) 010-4477": [("local_phone", "(555) 010-4477", 0.65)],
        "call about order 555-010-4477": [],
        "amex 378282246310005": [("short_card", "378282246310005", 0.65)],
        "378282246310005": [],
        "at 10.0.0.1": [("ip", "10.0.0.1", 0.75)],
        "server 10.0.0.1": [("ip", "10.0.0.1", 1.0)],
        "version 10.0.0.1": [("ip", "10.0.0.1", 0.55)],
        "at 2001:db8::7 since 2024:10:05": [("ipv6", "2001:db8::7", 0.6)],
    }
    assert detect_pii_spans(spark, cases) == list(cases.values())
    assert detect_pii_spans(spark, ["version 10.0.0.1"], min_score=0.7) == [[]]


def test_redaction_replaces_spans_and_merges_overlaps(spark):
    texts = [
        "𝒳 ann@mail.example, or +44 20 7946 0000!",
        "+1 10.20.30.40 up",
        "plain",
        "",
        None,
    ]
    expected = ["𝒳 [EMAIL], or [PHONE]!", "[PHONE] up", "plain", "", None]
    assert to_multiset(redact_personal_data(numbered(spark, texts))) == to_multiset(
        enumerate(expected)
    )


def test_handles_edge_cases_and_empty_input(spark):
    rows = [*corpora.edge_case_rows(), (10, "x" * 2_000_000 + " a@b.example")]
    result_df = find_personal_data(corpora.with_colliding_columns(make_df(spark, rows)))
    spans = [
        (row.doc_id, *span[:3]) for row in result_df.collect() for span in row.spans
    ]
    assert (result_df.count(), spans) == (
        len(rows),
        [(10, "email", 2_000_001, 2_000_012)],
    )
    corpora.assert_input_columns_preserved(result_df, "spans")
    assert find_personal_data(make_df(spark, [])).collect() == []
