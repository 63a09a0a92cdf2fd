"""Compare precomputed dashboard cards with values computed from the facts for each selection."""

import itertools
from collections import defaultdict
from decimal import Decimal
from fractions import Fraction
from statistics import mean

import pytest
from pyspark.sql import functions as F

from rxmill.jobs.export import export_reports, refresh_dashboard
from rxmill.operators import dashboard
from rxmill.operators.forecast_reports import build_outlook_cards
from rxmill.plans import measures, measures_sql, reporting_sql
from rxmill.plans.defaults import BASE_YEAR, DRUG, TARGET_YEAR
from rxmill.plans.shared_sql import DENORMALIZED_FACTS
from rxmill.schemas import NATIONAL_REGION_ID, SUBSTANCE
from rxmill.sources.tables import read_warehouse
from tests.helpers import assert_matches_sql, to_multiset, records, fetch_sql_rows


@pytest.fixture(scope="module")
def tables(spark, awkward, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("dashboard"))
    return refresh_dashboard(
        read_warehouse(spark, awkward), output_dir, BASE_YEAR, TARGET_YEAR
    )


@pytest.fixture(scope="module")
def months(awkward):
    """Return monthly item and cost totals for every (year, region, drug) selection."""
    sums = defaultdict(lambda: defaultdict(lambda: [0, 0]))
    columns = "year, region_name, bnf_chemical_substance, year_month, items, nic"
    for *slicers, month, items, nic in fetch_sql_rows(
        awkward, f"SELECT {columns} FROM {DENORMALIZED_FACTS}"
    ):
        for selection in itertools.product(*((value, None) for value in slicers)):
            sums[selection][month][0] += items
            sums[selection][month][1] += nic
    return {selection: dict(by_month) for selection, by_month in sums.items()}


def total(months, selection):
    return tuple(map(sum, zip(*months.get(selection, {}).values()))) or (None, None)


def safe_divide(numerator, denominator):
    return (
        Fraction(numerator) / Fraction(denominator)
        if numerator is not None and denominator
        else None
    )


def rounded(value, places):
    if value is None:
        return None
    units = int(abs(value) * 10**places + Fraction(1, 2))
    return Decimal(units if value >= 0 else -units) / 10**places


def percent_change(new, old):
    ratio = safe_divide(new, old)
    return None if ratio is None else rounded(100 * ratio - 100, 1)


def unit_cost(sums):
    return safe_divide(sums[1], sums[0])


def best(scores):
    ranked = sorted(
        (-score, name) for name, score in scores.items() if score is not None
    )
    return ranked[0][1] if ranked else None


def earlier(month, offset):
    index = int(month[:4]) * 12 + int(month[5:]) - 1 - offset
    return f"{index // 12}-{index % 12 + 1:02d}"


def expected_cards(months, selection):
    year, region, drug = selection
    totals = total(months, selection)
    series = months[None, region, drug]
    latest = max(months[selection])
    current, previous = (
        total(months, (int(latest[:4]) - lag, region, drug)) for lag in (0, 1)
    )
    previous_month = series.get(earlier(latest, 1), (None, None))
    trailing_items = [
        series[m][0] for m in (earlier(latest, lag) for lag in range(3)) if m in series
    ]
    drugs = {
        d: total(months, (y, r, d))
        for y, r, d in months
        if (y, r) == (year, region) and d
    }
    regions = {
        r: total(months, (y, r, d)) for y, r, d in months if (y, d) == (year, drug)
    }
    del regions[None]
    target_and_base_items = {
        name: [total(months, (y, name, drug))[0] or 0 for y in (TARGET_YEAR, BASE_YEAR)]
        for name in (*regions, None)
    }
    growth = {name: safe_divide(*target_and_base_items[name]) for name in regions}
    min_cpi = min(
        (c for c in map(unit_cost, regions.values()) if c and c > 0), default=None
    )
    all_drugs = total(months, (year, region, None)) if drug else (None, None)
    return {
        "total_items": totals[0],
        "total_cost_gbp": totals[1],
        "mean_cost_per_item": rounded(unit_cost(totals), 2),
        "current_year": int(latest[:4]),
        "current_items": current[0],
        "previous_cost": previous[1],
        "items_yoy_pct": percent_change(current[0], previous[0]),
        "cpi_yoy_pct": percent_change(unit_cost(current), unit_cost(previous)),
        "pct_of_items": rounded(safe_divide(100 * totals[0], all_drugs[0]), 3),
        "pct_of_cost": rounded(safe_divide(100 * totals[1], all_drugs[1]), 3),
        "most_prescribed_drug": best({name: sums[0] for name, sums in drugs.items()}),
        "most_costly_drug": best({name: sums[1] for name, sums in drugs.items()}),
        "highest_cpi_drug": best(
            {name: unit_cost(sums) for name, sums in drugs.items()}
        ),
        "items_growth_pct": percent_change(*target_and_base_items[region]),
        "cpi_premium_pct": (
            None if region is None else percent_change(unit_cost(totals), min_cpi)
        ),
        "highest_prescribing_region": best(
            {name: sums[0] for name, sums in regions.items()}
        ),
        "fastest_growing_region": best(growth),
        "slowest_growing_region": best({name: g and -g for name, g in growth.items()}),
        "latest_month": latest,
        "items_mom_pct": percent_change(series[latest][0], previous_month[0]),
        "cost_mom_pct": percent_change(series[latest][1], previous_month[1]),
        "items_3m_avg": rounded(
            safe_divide(sum(trailing_items), len(trailing_items)), 2
        ),
        "peak_month": best(
            {month: sums[0] for month, sums in months[selection].items()}
        ),
        "trough_month": best(
            {month: -sums[0] for month, sums in months[selection].items()}
        ),
    }


def test_cards_match_reference_for_every_selection(tables, months):
    cards = tables.cards.collect()
    assert to_multiset(row[:3] for row in cards) == to_multiset(months)
    for row in cards:
        expected = expected_cards(months, row[:3])
        assert {name: row[name] for name in expected} == expected, row[:3]


def test_forecast_cards_filter_by_region_and_are_null_for_single_drug(
    spark, awkward, tables
):
    region_names = {
        row["region_id"]: row["region_name"] for row in records(awkward, "regions")
    }
    outlooks = measures.forecast_vs_current_year(spark, awkward).collect()
    matched = [row for row in outlooks if row.region_id in region_names]
    assert matched
    for row in matched:
        card = dashboard.filter_cards(
            tables.cards, region=region_names[row.region_id]
        ).first()
        assert card[f"{row.measure}_outlook"] == row.label
    total_items = sum(row.forecast_value for row in matched if row.measure == "items")
    assert dashboard.filter_cards(tables.cards).first().forecast_items == total_items
    assert (
        dashboard.filter_cards(tables.cards, drug=DRUG).first().forecast_items is None
    )


def test_forecast_page_has_monthly_rows_with_intervals(awkward, tables):
    assert_matches_sql(
        tables.forecast_months, awkward, measures_sql.DASHBOARD_FORECAST_TABLE
    )
    stored_rows = [tuple(row.values())[1:] for row in records(awkward, "forecasts")]
    assert stored_rows and to_multiset(tables.region_forecast_months) == to_multiset(
        stored_rows
    )


def test_all_regions_card_uses_only_national_forecast_when_stored(spark, awkward):
    warehouse = read_warehouse(spark, awkward)
    regional_df = warehouse["forecasts"]
    national_df = regional_df.filter("region_id = 2").withColumn(
        "region_id", F.lit(NATIONAL_REGION_ID)
    )
    cards = build_outlook_cards(
        regional_df.union(national_df), warehouse["regions"]
    ).collect()
    (expected,) = (row.outlook for row in cards if row.region_name == "North Velmark")
    assert [row.outlook for row in cards if row.region_name is None] == [expected]


def test_single_year_chart_compares_january_with_previous_december(tables, months):
    series = months[None, "Kestrane", None]
    chart = dashboard.build_monthly_chart(
        tables.trends, year=2025, region="Kestrane"
    ).collect()
    assert [row.year_month for row in chart] == sorted(months[2025, "Kestrane", None])
    assert chart[0].items_mom_pct == percent_change(
        series["2025-01"][0], series["2024-12"][0]
    )


@pytest.mark.parametrize(("year", "region"), [(None, None), (2022, "Kestrane")])
def test_drug_breakdown_includes_cpi_lift(awkward, tables, year, region):
    predicate = f"year = {year} AND region_name = '{region}'" if year else "true"
    prices = fetch_sql_rows(
        awkward,
        f"SELECT {SUBSTANCE}, nic / nullif(items, 0) FROM {DENORMALIZED_FACTS} WHERE {predicate}",
    )
    drugs = dashboard.get_slicer_breakdown(
        tables.cards, SUBSTANCE, year, region
    ).collect()
    assert sorted(row[SUBSTANCE] for row in drugs) == sorted(
        {name for name, _ in prices}
    )
    for row in drugs:
        drug_cpis, other_cpis = (
            [
                cpi
                for name, cpi in prices
                if cpi is not None and (name == row[SUBSTANCE]) == is_match
            ]
            for is_match in (True, False)
        )
        if drug_cpis:
            assert float(row.cpi_lift) == pytest.approx(
                mean(drug_cpis) - mean(other_cpis), abs=0.00501
            )
        else:
            assert row.cpi_lift is None


def test_empty_warehouse_has_no_cards(spark, empty):
    assert measures.dashboard_refresh(spark, empty).isEmpty()


def test_export_overwrites_previous_reports_and_matches_sql(
    spark, awkward, small, tmp_path
):
    for source in (small, awkward):
        warehouse = read_warehouse(spark, source)
        reports = export_reports(
            warehouse, str(tmp_path), DRUG, BASE_YEAR, TARGET_YEAR, "csv"
        )
    assert {path.name for path in tmp_path.iterdir()} == set(reports)
    for name, df in reports.items():
        assert to_multiset(df) == to_multiset(
            fetch_sql_rows(awkward, getattr(reporting_sql, name.upper()))
        ), name
