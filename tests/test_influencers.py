"""Tests for the cost-per-item regression model and the ranking it shares with univariate lifts."""

import itertools
import math
import random
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from rxmill.operators.ranking import with_row_number
from rxmill.plans import measures
from rxmill.plans.shared_sql import DENORMALIZED_FACTS
from tests.awkward_tables import make_date_row
from tests.helpers import to_multiset, fetch_sql_rows, write_data_dir

DIMENSIONS = ("drug", "region", "month")


def test_model_matches_dense_ridge_regression(spark, folder):
    facts = fetch_sql_rows(
        folder,
        "SELECT bnf_chemical_substance, region_name, year_month, ln(nic / items)"
        f" FROM {DENORMALIZED_FACTS} WHERE items > 0 AND nic > 0",
    )
    model = {
        row[:2]: row for row in measures.key_influencer_model(spark, folder).collect()
    }
    assert set(model) == {pair for fact in facts for pair in zip(DIMENSIONS, fact)}
    if not facts:
        return

    indices = {category: index for index, category in enumerate(model)}
    design = np.zeros((len(facts), len(indices) + 1))
    target = np.array([fact[3] for fact in facts])
    for row, fact in zip(design, facts):
        row[[-1, *(indices[pair] for pair in zip(DIMENSIONS, fact))]] = 1
    ridge = np.diag([1.0] * len(indices) + [0])
    effects = np.linalg.solve(design.T @ design + ridge, design.T @ target)
    counts = design.sum(0)
    for category, row in model.items():
        dim_indices = [
            index for other, index in indices.items() if other[0] == row.dimension
        ]
        effect = effects[indices[category]] - np.average(
            effects[dim_indices], weights=counts[dim_indices]
        )
        expected = (
            counts[indices[category]],
            math.exp(target.mean()),
            math.exp(effect),
        )
        assert (row.fact_rows, row.baseline_cpi, row.cpi_multiplier) == pytest.approx(
            expected
        )


def test_region_effect_is_not_confounded_by_drug_mix(spark, tmp_path):
    prices = {1: 2, 2: 3, 3: 200}
    premiums = {1: 1.0, 2: 1.0, 3: 1.3, 4: 1.0}
    facts, holdout = [], []
    for month, region, drug in itertools.product(range(1, 49), premiums, prices):
        cost = prices[drug] * premiums[region] * (1.5 if month == 20 else 1)
        is_training = drug != 3 or region == 2 or month % 12 == 0
        (facts if is_training else holdout).append(
            (len(facts), month, region, drug, 100, round(Decimal(100 * cost), 2))
        )
    dates = [
        make_date_row(m, 2021 + (m - 1) // 12, (m - 1) % 12 + 1) for m in range(1, 49)
    ]
    regions = [(1, "Plain"), (2, "Specialist"), (3, "Overpaying"), (4, "Other")]
    drugs = [(1, "Cheap"), (2, "Middling"), (3, "Dear")]
    data_dir = write_data_dir(
        tmp_path, prescriptions=facts, dates=dates, regions=regions, drugs=drugs
    )

    def get_top_influencers(ranked_df):
        return dict(
            ranked_df.filter("influence_rank = 1")
            .select("dimension", "category")
            .collect()
        )

    model_df = measures.key_influencer_model(spark, data_dir)
    assert (
        get_top_influencers(measures.key_influencers(spark, data_dir))["region"]
        == "Specialist"
    )
    assert get_top_influencers(model_df) == {
        "drug": "Dear",
        "region": "Overpaying",
        "month": "2022-08",
    }

    multipliers = dict(model_df.select("category", "cpi_multiplier").collect())
    baseline = model_df.first().baseline_cpi
    errors = []
    for _, month, region, drug, items, nic in holdout:
        names = dates[month - 1][1], regions[region - 1][1], drugs[drug - 1][1]
        errors.append(
            abs(
                baseline * math.prod(map(multipliers.get, names)) / float(nic / items)
                - 1
            )
        )
    assert np.mean(errors) < 0.1


def test_model_scales_to_thousands_of_drugs(spark, tmp_path):
    prices = {drug: 1 + drug % 7 for drug in range(5000)}
    keys = itertools.product(range(1, 5), range(1, 6), prices)
    facts = [(n, *key, 1, prices[key[2]] * key[1]) for n, key in enumerate(keys)]
    data_dir = write_data_dir(
        tmp_path,
        prescriptions=facts,
        dates=[make_date_row(month, 2021, month) for month in range(1, 5)],
        regions=[(region, str(region)) for region in range(1, 6)],
        drugs=[(drug, str(drug)) for drug in prices],
    )
    model_df = measures.key_influencer_model(spark, data_dir).filter(
        "dimension = 'drug'"
    )
    geometric_mean = math.exp(np.mean(np.log([*prices.values()])))
    expected = {
        str(drug): (price / geometric_mean) ** (20 / 21)
        for drug, price in prices.items()
    }
    assert dict(
        model_df.select("category", "cpi_multiplier").collect()
    ) == pytest.approx(expected)


def test_row_numbers_are_correct_across_many_partitions(spark):
    rng = random.Random(8)
    rows = [(rng.choice("aaab"), rng.randrange(50), name) for name in range(5000)]
    expected = [
        (*row, row_number)
        for group in "ab"
        for row_number, row in enumerate(
            sorted(row for row in rows if row[0] == group), start=1
        )
    ]
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = session.createDataFrame(rows, "kind string, score int, name int")
    assert to_multiset(
        with_row_number(df, "kind", [F.asc("score"), F.asc("name")], "n")
    ) == to_multiset(expected)
