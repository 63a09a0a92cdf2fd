"""Check exact statistics against NumPy and approximate statistics against their error bounds."""

from collections import defaultdict
from decimal import Decimal

import numpy as np
import pytest

from rxmill.operators import exploration, profiling
from rxmill.plans import exploring
from rxmill.plans.shared_sql import VALID_MONTH
from tests.helpers import fetch_sql_rows


def assert_distribution_summaries(result, values, tolerance):
    groups = defaultdict(list)
    for *key, value in values:
        if value is not None:
            groups[tuple(key)].append(value)
    summaries = {row[:-6]: row[-6:] for row in result.collect()}
    assert set(summaries) == set(groups)
    for key, (count, minimum, *quartiles, maximum) in summaries.items():
        sorted_values = np.sort(groups[key])
        assert (count, minimum, maximum) == pytest.approx(
            (len(sorted_values), sorted_values[0], sorted_values[-1])
        )
        assert quartiles == sorted(quartiles)
        for probability, quartile in zip((0.25, 0.5, 0.75), quartiles):
            ranks = (
                np.flatnonzero(np.isclose(sorted_values, quartile, rtol=1e-12, atol=0))
                + 1
            )
            assert np.abs(ranks - probability * count).min() <= tolerance * count + 1


def test_exact_statistics_match_numpy_on_edge_case_distributions(spark):
    rng = np.random.default_rng(6)
    columns = {
        "wide": rng.standard_cauchy(1002) * 1e6,
        "one_hot_value": np.where(rng.random(1002) < 0.6, 7.0, rng.normal(0, 9, 1002)),
        "far_from_zero": 1e9 + rng.integers(0, 1000, 1002).astype(float),
        "around_zero": rng.normal(0, 0.001, 1002),
        "constant": np.full(1002, 0.1),
    }
    df = spark.createDataFrame(
        np.column_stack([*columns.values()]).tolist(), [*columns]
    )
    stats = {row[0]: row[1:] for row in profiling.compute_summary_stats(df).collect()}
    for name, values in columns.items():
        quantiles = np.quantile(values, [0, 0.25, 0.5, 0.75, 1])
        expected = (1002, values.mean(), values.std(ddof=1), *quantiles)
        assert stats[name] == pytest.approx(expected, rel=1e-8, abs=1e-13)


def test_stddev_is_null_for_single_value(spark):
    (row,) = profiling.compute_summary_stats(
        spark.createDataFrame([(3.0,), (None,)], "x double")
    ).collect()
    assert row == ("x", 1, 3.0, None, 3.0, 3.0, 3.0, 3.0, 3.0)


def test_approximate_yearly_quartiles(spark, folder):
    values = fetch_sql_rows(
        folder,
        "SELECT year_month[:4]::INTEGER, unnest(['items', 'cost']), unnest([items, nic])::DOUBLE"
        f" FROM prescribing_rows WHERE {VALID_MONTH}",
    )
    assert_distribution_summaries(
        exploring.profile_numeric_approx(spark, folder), values, tolerance=0.001
    )


def test_approximate_quartiles_of_cost_per_item(spark, folder):
    values = fetch_sql_rows(
        folder,
        "SELECT bnf_chemical_substance, nic / nullif(items, 0)"
        " FROM prescribing_rows SEMI JOIN substance_list USING (bnf_chemical_substance)",
    )
    assert_distribution_summaries(
        exploring.drug_cpi_quartiles_approx(spark, folder), values, tolerance=0.01
    )


def test_approximate_distinct_counts(spark, folder):
    exact = fetch_sql_rows(
        folder,
        "SELECT year_month, count(*), count(DISTINCT bnf_chemical_substance),"
        " count(DISTINCT region_name), count(DISTINCT practice_code)"
        " FROM prescribing_rows WHERE year_month IS NOT NULL GROUP BY 1",
    )
    estimates = {
        r[:2]: r[2:] for r in exploring.monthly_coverage_approx(spark, folder).collect()
    }
    assert set(estimates) == {row[:2] for row in exact}
    for row in exact:
        assert estimates[row[:2]] == pytest.approx(row[2:], rel=0.05)


def test_high_cardinality_estimates_ignore_duplicates_and_row_order(spark):
    columns = ("bnf_chemical_substance", "region_name", "practice_code")
    lines = spark.range(40_000, numPartitions=1).selectExpr(
        "'202101' AS year_month",
        *(f"concat('{name}', id) AS {name}" for name in columns),
    )
    baseline, with_duplicates = (
        profiling.monthly_coverage_approx(df).first()[2:]
        for df in (lines, lines.union(lines).repartition(3))
    )
    assert baseline == with_duplicates == pytest.approx([40_000] * 3, rel=0.05)


@pytest.mark.parametrize(
    ("costs", "expected"),
    [
        (
            [f"{tenths / 10}" for tenths in range(1, 12)],
            (0.1 / 3, 1.1 / 3, [1] * 9 + [2]),
        ),
        (["6", "6"], (1.5, 2.5, [0] * 5 + [2] + [0] * 4)),
    ],
    ids=["values on the edges", "all values equal"],
)
def test_histogram_bins(spark, costs, expected):
    study_df = spark.createDataFrame(
        [
            ("2021-01", str(region), "A", 3, Decimal(cost))
            for region, cost in enumerate(costs)
        ],
        "year_month string, region_name string, bnf_chemical_substance string,"
        " items long, cost decimal(16,4)",
    )
    bins = sorted(exploration.drug_cpi_histogram(study_df, "A", bins=10).collect())
    assert (bins[0].bin_low, bins[-1].bin_high) == pytest.approx(expected[:2])
    assert [row.frequency for row in bins] == expected[2]
