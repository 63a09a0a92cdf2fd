"""Example-based and property-based tests for the column expressions."""

import itertools
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal, localcontext

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rxmill.functions import months, text, urls
from rxmill.functions.ratios import (
    percent_change,
    safe_ratio,
    sortable_quotient,
    unit_cost,
)

few_large_examples = settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)


def apply_column_function(spark, function, values):
    df = spark.createDataFrame([(value,) for value in values], "value string")
    return dict(df.select("value", function(F.col("value"))).collect())


@pytest.mark.parametrize("half_even", [False, True])
@pytest.mark.parametrize("places", [0, 1, 2, 4])
def test_ratio_rounding_matches_exact_arithmetic(spark, places, half_even):
    numerators = [
        Decimal(n) / 100
        for n in (0, 1, -1, 5, -5, 25, 50, 150, 250, -250, 1005, 10**13 + 5)
    ]
    numerators += [Decimal("1004999999999.99"), Decimal("1005000000000.01")]
    pairs = list(itertools.product(numerators, [0, 1, -1, 2, 3, -8, 10, 200, 10**12]))
    df = spark.createDataFrame(pairs, "top decimal(38,2), bottom long")
    ratio_col = safe_ratio("top", "bottom").rounded(places, half_even=half_even)
    unit_cost_col = unit_cost("top", "bottom", places, half_even=half_even)
    mode = ROUND_HALF_EVEN if half_even else ROUND_HALF_UP
    with localcontext(prec=60):
        for numerator, denominator, *actual in df.select(
            "*", ratio_col, unit_cost_col
        ).collect():
            expected = (
                (numerator / denominator).quantize(Decimal(10) ** -places, mode)
                if denominator
                else None
            )
            assert actual == [expected, expected]


def test_ratios_of_large_sums_do_not_overflow(spark):
    schema = "old_cost decimal(28,2), old_items long, cost decimal(28,2), items long"
    sums = Decimal(2 * 10**15), 10**15, Decimal(9 * 10**15), 3 * 10**15
    df = spark.createDataFrame([sums], schema)
    unit_change = safe_ratio("cost", "items").percent_above(
        safe_ratio("old_cost", "old_items")
    )
    changes_df = df.select(
        unit_change.rounded(1), percent_change("items", "old_items").rounded(1)
    )
    assert tuple(changes_df.first()) == (50, 200)


def test_equal_ratios_tie_despite_floating_point_error(spark):
    pairs = [(Decimal("0.3"), 3), (Decimal("0.1"), 1)]
    df = spark.createDataFrame(pairs, "a decimal(18,2), b long")
    assert 0.3 / 3 != 0.1
    assert df.select(sortable_quotient("a", "b")).distinct().count() == 1


def test_title_case_capitalizes_after_any_non_letter(spark):
    expected = {
        "ULM'S-END": "Ulm'S-End",
        "2ND  WARD (EAST)": "2Nd  Ward (East)",
        "CÔTE d'ÎLE": "Côte D'Île",
        "a\tb c": "A\tB C",
        "İZMIR": "İzmir",
        "": "",
        None: None,
    }
    assert apply_column_function(spark, text.title_case, expected) == expected


@few_large_examples
@given(st.lists(st.text("aAzZéÉıİſßΩω -'2\t", max_size=6), min_size=100, max_size=100))
def test_title_key_maps_one_to_one_to_title_case(spark, names):
    keys = apply_column_function(spark, text.title_key, names)
    titles = apply_column_function(spark, text.title_case, names)
    restored = apply_column_function(spark, text.title_from_key, set(keys.values()))
    assert {name: restored[key] for name, key in keys.items()} == titles
    assert len(set(keys.values())) == len(set(titles.values()))


@few_large_examples
@given(
    st.lists(
        st.text("aZéÎ-'2" + text.WHITE_SPACE, max_size=8), min_size=100, max_size=100
    )
)
def test_strip_and_title_case_match_python(spark, names):
    cleaned = apply_column_function(
        spark, lambda name: text.title_case(text.strip(name)), names
    )
    assert cleaned == {name: name.strip().title() for name in names}


def test_plain_number_parses_only_plain_decimals(spark):
    valid = {
        "12": 12,
        "12.0": 12,
        "-0.5": Decimal("-0.5"),
        "+3": 3,
        "9" * 12: 10**12 - 1,
    }
    invalid = [
        "*",
        "£3.10",
        " 1",
        "1\n",
        "1.",
        ".5",
        "1e3",
        "1,000",
        "9" * 13,
        "0.1234567",
        "٣",
        "",
    ]
    assert apply_column_function(
        spark, text.plain_number, [*valid, *invalid]
    ) == valid | dict.fromkeys(invalid)


def test_period_in_title_requires_exact_month_abbreviation_in_first_match(spark):
    expected = {
        "Costs (PCA) - Jan 2021": "202101",
        f"PCA May{chr(0xA0)}\n2024 (revised)": "202405",
        "PCA xDec 20219": "202112",
        "PCA - June 2021": None,
        "PCA - JAN 2021": None,
        "PCA 2021 - Jan 2021": None,
        "été 2021, Jan 2021": None,
        "PCA": None,
    }
    assert apply_column_function(spark, months.period_in_title, expected) == expected


def test_urls_resolve_against_site_root(spark):
    expected = {
        "": "https://s",
        "g": "https://s/g",
        "./g/": "https://s/g/",
        "/a//b": "https://s/a//b",
        "?y": "https://s?y",
        "#f": "https://s#f",
        ".": "https://s/",
        "..": "https://s/",
        "../../g": "https://s/g",
        "a/b/../c/./d/..": "https://s/a/c/",
        "a/..g/g..": "https://s/a/..g/g..",
        "g?y/../x#z/./w": "https://s/g?y/../x#z/./w",
        "?a/./b": "https://s?a/./b",
        "//other/x/../y": "https://other/y",
        "http://other/a/./b": "http://other/a/b",
        "mailto:desk@s": "mailto:desk@s",
        "a/b:c": "https://s/a/b:c",
    }
    assert (
        apply_column_function(
            spark, lambda href: urls.resolve_url(href, F.lit("s")), expected
        )
        == expected
    )
