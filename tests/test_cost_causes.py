"""Tests that cost bridges attribute synthetic volume, mix and price changes to the right effect."""

import pytest

from rxmill.plans import measures
from tests.awkward_tables import make_date_row
from tests.helpers import to_multiset, write_data_dir

DRUGS = [(1, "Cheap"), (2, "Dear")]


def warehouse(path, facts):
    """Write a warehouse from (month index, region, drug, items, price) facts; month 0 is 2021-01."""
    return write_data_dir(
        path,
        dates=[
            make_date_row(index, 2021 + index // 12, index % 12 + 1)
            for index in range(36)
        ],
        regions=[(1, "North"), (2, "South")],
        drugs=DRUGS,
        prescriptions=[
            (i, *ids, n, n * price) for i, (*ids, n, price) in enumerate(facts)
        ],
    )


@pytest.mark.parametrize(
    ("cheap", "dear", "effects"),
    [
        ((20, 1), (20, 5), (60, 0, 0)),
        ((5, 1), (15, 5), (0, 20, 0)),
        ((10, 1), (10, 2), (0, 0, -30)),
        ((20, 1), (0, 5), (0, -40, 0)),
    ],
    ids=["volume", "mix", "price", "withdrawal"],
)
def test_yoy_cost_change_is_attributed_to_correct_effect(
    spark, tmp_path, cheap, dear, effects
):
    facts = [(0, 1, 1, 10, 1), (0, 1, 2, 10, 5), (12, 1, 1, *cheap), (12, 1, 2, *dear)]
    bridge_df = measures.cost_change_bridge(
        spark, warehouse(tmp_path, facts), 2021, 2022
    )
    assert tuple(map(sum, zip(*(row[2:5] for row in bridge_df.collect())))) == effects


def test_region_with_costlier_drug_mix_has_no_price_effect(spark, tmp_path):
    facts = [(0, 1, 1, 30, 1), (0, 1, 2, 10, 5), (0, 2, 1, 10, 1), (0, 2, 2, 30, 5)]
    assert to_multiset(
        measures.region_cost_bridge(spark, warehouse(tmp_path, facts))
    ) == to_multiset([("North", 40, 120, -40, 0, 80), ("South", 40, 120, 40, 0, 160)])


def test_detects_month_of_sustained_price_drop(spark, tmp_path):
    facts = [
        (month, 1, 2, 10, 5 if month < 14 else 2) for month in range(36) if month != 12
    ]
    facts += [(month, 1, 1, 10, 1 + month) for month in range(5)]
    shifts_df = measures.drug_price_shifts(spark, warehouse(tmp_path, facts))
    assert to_multiset(shifts_df) == to_multiset([("Dear", "2022-03", 5, 2, -60)])
