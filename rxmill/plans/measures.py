"""Queries that compute dashboard measures, individually or in bulk for every filter combination."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rxmill.jobs import export
from rxmill.operators import (
    comparisons,
    cost_causes,
    drilldown,
    forecast_reports,
    influence_model,
    influencers,
    savings,
    time_measures,
)
from rxmill.plans.defaults import (
    BASE_YEAR,
    PRICE_BREAK_YEAR,
    TARGET_YEAR,
    WAREHOUSE_YEARS,
)
from rxmill.plans.inputs import read_extract
from rxmill.schemas import DIMENSION_TABLES
from rxmill.sources.scratch import new_scratch_path
from rxmill.sources.tables import read_facts_and_dimensions, read_table, read_warehouse


def annual_yoy(spark: SparkSession, folder: str) -> DataFrame:
    """Return annual items, cost and cost per item, each with its year-over-year change."""
    return time_measures.annual_yoy(*read_facts_and_dimensions(spark, folder, "dates"))


def kpi_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the latest year's KPIs with the previous year and the first year."""
    return time_measures.kpi_cards(*read_facts_and_dimensions(spark, folder, "dates"))


def monthly_mom(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the month-over-month change in national items and cost, flagging the latest month."""
    return time_measures.monthly_mom(*read_facts_and_dimensions(spark, folder, "dates"))


def rolling_average_items(
    spark: SparkSession, folder: str, months: int = 3
) -> DataFrame:
    """Compute the trailing moving average of national monthly items."""
    return time_measures.rolling_average_items(
        *read_facts_and_dimensions(spark, folder, "dates"), months
    )


def seasonality_matrix(
    spark: SparkSession, folder: str, years: Sequence[int] = WAREHOUSE_YEARS
) -> DataFrame:
    """Pivot national items by calendar month and year for a heat map."""
    return time_measures.seasonality_matrix(
        *read_facts_and_dimensions(spark, folder, "dates"), years
    )


def seasonal_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Find the months with the highest and lowest volume in each year."""
    return time_measures.seasonal_extremes(
        *read_facts_and_dimensions(spark, folder, "dates")
    )


def cost_change_attribution(
    spark: SparkSession,
    folder: str,
    base_year: int = BASE_YEAR,
    target_year: int = PRICE_BREAK_YEAR,
) -> DataFrame:
    """Attribute the change in national cost between two years to individual drugs."""
    tables = read_facts_and_dimensions(spark, folder, "dates", "drugs")
    return comparisons.cost_change_attribution(*tables, base_year, target_year)


def cost_change_bridge(
    spark: SparkSession,
    folder: str,
    base_year: int = BASE_YEAR,
    target_year: int = TARGET_YEAR,
) -> DataFrame:
    """Decompose each drug's cost change between two years into volume, mix and price effects."""
    tables = read_facts_and_dimensions(spark, folder, "dates", "drugs")
    return cost_causes.cost_change_bridge(*tables, base_year, target_year)


def region_cost_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Decompose regional cost differences into drug mix and price effects."""
    return cost_causes.region_cost_bridge(
        *read_facts_and_dimensions(spark, folder, "regions", "drugs")
    )


def drug_price_shifts(
    spark: SparkSession, folder: str, months: int = cost_causes.SHIFT_WINDOW_MONTHS
) -> DataFrame:
    """Find the month of each drug's largest cost-per-item shift, as a forecast changepoint."""
    return cost_causes.drug_price_shifts(
        *read_facts_and_dimensions(spark, folder, "dates", "drugs"), months
    )


def drug_efficiency(
    spark: SparkSession,
    folder: str,
    threshold: float = comparisons.EFFICIENCY_THRESHOLD,
) -> DataFrame:
    """Classify each drug as a cost burden, neutral or cost efficient by cost and item share."""
    return comparisons.drug_efficiency(
        *read_facts_and_dimensions(spark, folder, "drugs"), threshold
    )


def top_drugs_by_cpi(spark: SparkSession, folder: str, count: int = 10) -> DataFrame:
    """Return the drugs with the highest cost per item, regardless of prescribing volume."""
    return comparisons.top_drugs_by_cpi(
        *read_facts_and_dimensions(spark, folder, "drugs"), count
    )


def drug_leaders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top drug by items, by total cost and by cost per item."""
    return comparisons.drug_leaders(*read_facts_and_dimensions(spark, folder, "drugs"))


def region_cost_premium(spark: SparkSession, folder: str) -> DataFrame:
    """Return each region's totals and its cost-per-item premium over the cheapest region."""
    return comparisons.region_cost_premium(
        *read_facts_and_dimensions(spark, folder, "regions")
    )


def region_leaders(
    spark: SparkSession,
    folder: str,
    base_year: int = BASE_YEAR,
    target_year: int = TARGET_YEAR,
) -> DataFrame:
    """Return the regions with the highest volume, the fastest growth and the slowest growth."""
    tables = read_facts_and_dimensions(spark, folder, "dates", "regions")
    return comparisons.region_leaders(*tables, base_year, target_year)


def key_influencers(spark: SparkSession, folder: str) -> DataFrame:
    """Rank drugs and regions by how much they increase the mean cost per item."""
    return influencers.key_influencers(
        *read_facts_and_dimensions(spark, folder, "regions", "drugs")
    )


def key_influencer_model(spark: SparkSession, folder: str) -> DataFrame:
    """Jointly estimate the effects of drug, region and month on cost per item."""
    return influence_model.estimate_joint_effects(
        *read_facts_and_dimensions(spark, folder, *DIMENSION_TABLES)
    )


def decomposition_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the national total and its rollup subtotals by drug, region, year and month."""
    return drilldown.decomposition_tree(
        *read_facts_and_dimensions(spark, folder, *DIMENSION_TABLES)
    )


def drill_path(spark: SparkSession, folder: str) -> DataFrame:
    """Drill down from the national total to one month, following the branch with the most items."""
    return drilldown.drill_path(
        *read_facts_and_dimensions(spark, folder, *DIMENSION_TABLES)
    )


def forecast_vs_current_year(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each region's stored forecast with its latest actual year, adding a trend arrow."""
    return forecast_reports.forecast_vs_current_year(
        read_table(spark, folder, "forecasts")
    )


def forecast_outturn(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate each region's stored forecast against actuals loaded since it was generated."""
    forecasts_df = read_table(spark, folder, "forecasts")
    return forecast_reports.forecast_outturn(
        forecasts_df, *read_facts_and_dimensions(spark, folder, "dates")
    )


def practice_price_savings(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each practice's annual savings from paying the median practice's prices."""
    return savings.practice_price_savings(*read_extract(spark, folder))


def drug_switch_savings(
    spark: SparkSession, folder: str, percent: float = savings.DEFAULT_SWITCH_PERCENT
) -> DataFrame:
    """Estimate each region's annual savings from switching drugs.

    Assumes ``percent`` percent of cost-burden items switch to cost-efficient drugs.
    """
    return savings.drug_switch_savings(
        *read_facts_and_dimensions(spark, folder, *DIMENSION_TABLES), percent
    )


def dashboard_refresh(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Refresh the dashboard and return the KPI cards of all five pages.

    Cards cover every combination of year, region and drug filters; a null filter means all values.
    """
    target = target or new_scratch_path(spark, "dashboard")
    tables = read_warehouse(spark, folder)
    return export.refresh_dashboard(tables, target, BASE_YEAR, TARGET_YEAR).cards


def dashboard_forecast_table(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write the forecast page and return its table, aggregated across all regions.

    The table contains monthly actuals, forecasts, prediction intervals and a total.
    """
    forecasts_df = read_table(spark, folder, "forecasts")
    return export.write_forecast_page(
        forecasts_df, target or new_scratch_path(spark, "dashboard")
    )[0]
