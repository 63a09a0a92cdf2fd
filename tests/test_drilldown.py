"""Tests for the decomposition tree on tables that violate the warehouse's key constraints."""

from rxmill.plans import measures
from tests.awkward_tables import make_date_row
from tests.helpers import to_multiset, write_data_dir


def test_decomposition_tree_handles_null_and_duplicate_keys(spark, tmp_path):
    # Synthetic test data.
    data_dir = write_data_dir(
        tmp_path,
        dates=[make_date_row(1, 2021, 1), make_date_row(2, 2021, 1)],
        regions=[(1, "North"), (1, "South"), (2, None), (None, "Nowhere")],
        drugs=[(1, "A"), (2, None)],
        prescriptions=[
            (1, 1, 1, 1, 1, 10),
            (1, 1, 1, 1, 1, 10),
            (2, 2, 1, 1, 3, None),
            (3, 1, 2, 2, None, -7),
            (4, None, 1, 1, 100, 100),
            (5, 1, None, 1, 100, 100),
            (6, 1, 1, None, 100, 100),
            (7, 1, 9, 1, 100, 100),
        ],
    )
    branches = [("A", "North", 5, 20), ("A", "South", 5, 20), (None, None, None, -7)]
    periods = [(2, None, None), (3, 2021, None), (4, 2021, "2021-01")]
    upper_levels = [
        (0, None, None, None, None, 10, 33),
        (1, "A", None, None, None, 10, 40),
        (1, None, None, None, None, None, -7),
    ]
    lower_levels = [
        (level, drug, region, year, month, items, cost)
        for drug, region, items, cost in branches
        for level, year, month in periods
    ]
    assert to_multiset(measures.decomposition_tree(spark, data_dir)) == to_multiset(
        upper_levels + lower_levels
    )
