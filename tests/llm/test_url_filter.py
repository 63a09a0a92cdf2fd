"""Tests for hostname segmentation, naive Bayes classification and URL rules. All URLs are fake."""

import itertools
import math
import random

import pytest
from pyspark.sql import functions as F

from rxmill.llm import url_filter
from rxmill.llm.recipe import URL_RULES
from rxmill.llm.words import get_most_common_words
from tests.llm import corpora

UNIGRAM_COSTS = url_filter.compute_unigram_costs(
    {"garden": 30, "den": 5, "tools": 20, "to": 400, "alphabets": 4}
)


def split(spark, urls):
    urls_df = corpora.make_df(
        spark, enumerate(urls), page_id=corpora.LONG, url=corpora.TEXT
    )
    return url_filter.tokenize_urls(
        corpora.with_colliding_columns(urls_df), UNIGRAM_COSTS
    )


def classify_with_trained_model(spark, urls, rules=()):
    tokenized_df = split(spark, urls)
    model = url_filter.train_url_model(url_filter.label_by_blocklist(tokenized_df))
    return url_filter.classify_urls(tokenized_df, model, rules)


@pytest.mark.parametrize(
    "words",
    ["cheap pills online", "garden tools", "zzqv casino", "alphabets", "zzqvk", ""],
)
def test_segment_splits_hostnames_into_words(words):
    assert url_filter.segment(words.replace(" ", ""), UNIGRAM_COSTS) == words.split()


def test_segment_finds_lowest_cost_split():
    rng = random.Random(5)
    costs = {
        "".join(rng.choices("ab", k=n % 4 + 1)): rng.uniform(2, 14) for n in range(12)
    }

    def compute_cost(words):
        unknown_costs = url_filter.UNKNOWN_WORD_COST, url_filter.UNKNOWN_LETTER_COST
        return sum(
            min(costs.get(w, math.inf), unknown_costs[0] + unknown_costs[1] * len(w))
            for w in words
        )

    for _ in range(40):
        name = "".join(rng.choices("aabbc", k=9))
        separator_combos = itertools.product(("", " "), repeat=len(name))
        min_cost = min(
            compute_cost("".join(map(str.__add__, name, seps)).split())
            for seps in separator_combos
        )
        assert compute_cost(url_filter.segment(name, costs)) == pytest.approx(min_cost)


def test_most_common_words_are_counted_across_all_texts(spark):
    documents_df = corpora.numbered(spark, ["B a, b 12 x1", "é b a", None, ""])
    assert list(get_most_common_words(documents_df, 3).items()) == [
        ("b", 3),
        ("a", 2),
        ("é", 1),
    ]


def test_model_classifies_unseen_hostnames(spark):
    words_by_label = {
        True: ["casino", "win", "hot", "free", "pills", "click"],
        False: ["garden", "tools", "book", "city", "news", "home"],
    }
    urls = {
        f"https://{first}{second}.example.org/{first}/7": blocked
        for blocked, words in words_by_label.items()
        for first, second in itertools.permutations(words, 2)
    }
    blocked_urls = [url for url, blocked in urls.items() if blocked]
    labelled_df = split(spark, urls).withColumn(
        "blocked", F.col("url").isin(blocked_urls)
    )
    model = url_filter.train_url_model(labelled_df.filter("page_id % 3 > 0"))
    held_out = url_filter.classify_urls(
        labelled_df.filter("page_id % 3 = 0"), model
    ).collect()
    assert len(held_out) == 20
    assert all((row.verdict == "block") == row.blocked for row in held_out)


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "http://A.Example.COM/en/1?x#y": (
            "a.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        "x://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "x://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow"),
        "x://casino.example.com/EN/": ("casino.example.com", "/EN/", "com/", "allow"),
        "x://example.com?/en/": ("example.com", "", None, "allow"),
        "x://net/fr/a\nb": ("net", "/fr/a\nb", "net/fr/", "block"),
        "x://É.net:80/fr/u://com/": ("É.net:80", "/fr/u://com/", None, "allow"),
        "x://bestcasino.org/win": ("bestcasino.org", "/win", None, "block"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    results = classify_with_trained_model(spark, cases, URL_RULES).collect()
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in results
    } == cases


def test_handles_edge_cases(spark):
    classified_df = classify_with_trained_model(
        spark, ["x://" + "garden" * 20_000, "x://a", "x://a", None]
    )
    assert [row.verdict for row in classified_df.collect()] == ["allow"] * 4
    corpora.assert_input_columns_preserved(classified_df, "score")
    assert classify_with_trained_model(spark, []).collect() == []
