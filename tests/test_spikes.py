"""Test that cost spikes are distinguished from volume peaks, permanent price changes and noise."""

from decimal import Decimal

import numpy as np
import pytest

from rxmill.operators.spikes import forecast_without_cost_spikes
from rxmill.plans import forecasting as queries
from tests import planted
from tests.awkward_tables import make_date_row
from tests.helpers import to_multiset, make_df

SPIKY, BUSY, REPRICED, NOISY = 1, 2, 3, 4
SPIKE_MONTHS = (40, 41)


@pytest.fixture(scope="module")
def result(spark):
    rng, facts = np.random.default_rng(4), []
    for month in range(60):
        items = planted.synthetic_signal(month)
        in_spike = month in SPIKE_MONTHS
        measures_by_region = {
            SPIKY: (10 * items, 3 if in_spike else 2),
            BUSY: (2 * items if in_spike else items, 2),
            REPRICED: (items, 3 if month >= 30 else 2),
            NOISY: (items, rng.uniform(1.6, 2.4)),
        }
        for region, (count, price) in measures_by_region.items():
            facts.append(
                (len(facts), month, region, 1, count, round(Decimal(count * price), 2))
            )
    dates = [
        make_date_row(i, planted.month_start(i).year, planted.month_start(i).month)
        for i in range(60)
    ]
    tables = make_df(spark, "prescriptions", facts), make_df(spark, "dates", dates)
    return forecast_without_cost_spikes(*tables).collect()


def test_only_transient_price_increases_are_flagged_as_spikes(result):
    spikes = {
        (row.region_id, row.year_month): row.excess_nic
        for row in result
        if row.is_spike
    }
    assert set(spikes) == {
        (r, planted.label(m)) for r in (SPIKY, None) for m in SPIKE_MONTHS
    }
    assert spikes[SPIKY, planted.label(40)] == 10 * planted.synthetic_signal(40)


def test_spike_does_not_propagate_to_forecast(result):
    forecasts = {
        row.year_month: row
        for row in result
        if row.region_id == SPIKY and row.is_forecast
    }
    for month in range(60, 72):
        row, expected_nic = forecasts[
            planted.label(month)
        ], 20 * planted.synthetic_signal(month)
        assert float(row.nic_forecast) == pytest.approx(expected_nic, rel=0.001)
        if month - 24 in SPIKE_MONTHS:
            assert row.nic_forecast_with_spikes > 1.05 * expected_nic


def test_forecast_with_spikes_matches_baseline_regional_forecast(spark, folder):
    result = queries.forecast_without_cost_spikes(spark, folder).filter(
        "scope = 'region'"
    )
    baseline = queries.forecast_by_region(spark, folder)
    common_columns = ["region_id", "year_month", "actual_nic", "is_forecast"]
    assert to_multiset(
        result.select(*common_columns, "nic_forecast_with_spikes")
    ) == to_multiset(baseline.select(*common_columns, "nic_forecast"))
