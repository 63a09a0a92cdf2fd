"""Queries that profile and explore the combined extract before it is cleaned."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rxmill.jobs import export
from rxmill.operators import exploration, profiling
from rxmill.plans.defaults import (
    BASE_YEAR,
    DRUG,
    EXTRACT_YEARS,
    RAW_REGION,
    RAW_REGIONS,
    STUDY_YEAR,
)
from rxmill.plans.inputs import read_extract
from rxmill.sources.scratch import new_scratch_path
from rxmill.sources.tables import read_table


def profile_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Return the data type and the row, null and distinct counts of each extract column."""
    return profiling.profile_columns(read_table(spark, folder, "prescribing_rows"))


def profile_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact summary statistics, including quartiles, for items, cost and year."""
    return profiling.profile_numeric(read_table(spark, folder, "prescribing_rows"))


def profile_numeric_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate quartiles of items and cost per year in a single pass."""
    return profiling.profile_numeric_approx(
        read_table(spark, folder, "prescribing_rows")
    )


def monthly_coverage_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct substances, regions and practices per month to detect incomplete data."""
    return profiling.monthly_coverage_approx(
        read_table(spark, folder, "prescribing_rows")
    )


def drug_cpi_quartiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate quartiles of row-level cost per item for each listed substance."""
    return profiling.drug_cpi_quartiles_approx(*read_extract(spark, folder))


def exploration_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate items and cost by month, region and listed substance, keeping the raw names."""
    return exploration.summary(_load_study_lines(spark, folder))


def annual_cost_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute box plot quartiles, whiskers and outlier counts of monthly national cost per year."""
    return exploration.annual_cost_box_stats(_load_study_lines(spark, folder))


def monthly_by_drug(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate national items and cost by month and listed drug."""
    return exploration.monthly_by_drug(_load_study_lines(spark, folder))


def top_drugs_in_year(
    spark: SparkSession, folder: str, year: int = STUDY_YEAR, count: int = 5
) -> DataFrame:
    """Return the most prescribed drugs in the given year."""
    study_df = exploration.prepare_study_lines(*read_extract(spark, folder), year)
    return exploration.top_drugs_in_year(study_df, year, count)


def leading_drugs(spark: SparkSession, folder: str, count: int = 5) -> DataFrame:
    """Return the top drugs by items or by cost, with their totals."""
    return exploration.leading_drugs(_load_study_lines(spark, folder), count)


def driver_monthly_trends(
    spark: SparkSession, folder: str, count: int = 5
) -> DataFrame:
    """Return the monthly time series of the top drugs by items or by cost."""
    return exploration.leading_drug_trends(_load_study_lines(spark, folder), count)


def cost_by_year_and_region(
    spark: SparkSession, folder: str, regions: Sequence[str] = RAW_REGIONS
) -> DataFrame:
    """Pivot total cost with years as rows and regions as columns."""
    return exploration.by_year_and_region(
        _load_study_lines(spark, folder), "cost", regions
    )


def items_by_year_and_region(
    spark: SparkSession, folder: str, regions: Sequence[str] = RAW_REGIONS
) -> DataFrame:
    """Pivot total items with years as rows and regions as columns."""
    return exploration.by_year_and_region(
        _load_study_lines(spark, folder), "items", regions
    )


def region_items_change_table(
    spark: SparkSession,
    folder: str,
    base_year: int = BASE_YEAR,
    target_year: int = STUDY_YEAR,
    years: Sequence[int] = EXTRACT_YEARS,
) -> DataFrame:
    """Return annual items per region, with the percentage change from base to target year."""
    study_df = _load_study_lines(spark, folder)
    return exploration.region_change_table(
        study_df, "items", years, base_year, target_year
    )


def region_cost_change_table(
    spark: SparkSession,
    folder: str,
    base_year: int = BASE_YEAR,
    target_year: int = STUDY_YEAR,
    years: Sequence[int] = EXTRACT_YEARS,
) -> DataFrame:
    """Return annual cost per region, with the percentage change from base to target year."""
    study_df = _load_study_lines(spark, folder)
    return exploration.region_change_table(
        study_df, "cost", years, base_year, target_year
    )


def drug_region_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Find the regions with the highest and lowest cost per item and spend for each listed drug."""
    return exploration.drug_region_extremes(_load_study_lines(spark, folder))


def drug_region_annual_cost(
    spark: SparkSession, folder: str, drug: str = DRUG, region: str = RAW_REGION
) -> DataFrame:
    """Return the annual cost of the given drug in the given region."""
    return exploration.drug_region_annual_cost(
        _load_study_lines(spark, folder), drug, region
    )


def drug_monthly_cost_rounded(
    spark: SparkSession, folder: str, drug: str = DRUG
) -> DataFrame:
    """Return a drug's monthly national cost, rounded to whole pounds."""
    return exploration.drug_monthly_cost_rounded(_load_study_lines(spark, folder), drug)


def drug_volume_vs_cpi(spark: SparkSession, folder: str, drug: str = DRUG) -> DataFrame:
    """Return a drug's monthly volume and cost per item, for comparing price with demand."""
    return exploration.drug_volume_vs_cpi(_load_study_lines(spark, folder), drug)


def drug_monthly_mean_cpi(
    spark: SparkSession, folder: str, drug: str = DRUG
) -> DataFrame:
    """Compute a drug's monthly cost per item as the unweighted mean across regions."""
    return exploration.drug_monthly_mean_cpi(_load_study_lines(spark, folder), drug)


def drug_cpi_histogram(
    spark: SparkSession, folder: str, drug: str = DRUG, bins: int = 20
) -> DataFrame:
    """Build a histogram of a drug's cost per item across all months and regions."""
    return exploration.drug_cpi_histogram(_load_study_lines(spark, folder), drug, bins)


def exploration_report_export(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    drug: str = DRUG,
    regions: Sequence[str] = RAW_REGIONS,
    year: int = STUDY_YEAR,
) -> DataFrame:
    """Export all 17 exploration reports, covering every year in the data.

    Return the row and column counts of each report as read back from the output.
    """
    target = target or new_scratch_path(spark, "exploration")
    config = export.Subjects(drug, regions, year, BASE_YEAR)
    return export.get_report_sizes(
        export.export_exploration(*read_extract(spark, folder), target, config)
    )


def _load_study_lines(spark: SparkSession, folder: str) -> DataFrame:
    return exploration.prepare_study_lines(*read_extract(spark, folder))
