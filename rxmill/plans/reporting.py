"""Standard warehouse reports, available individually or as a single export."""

from pyspark.sql import DataFrame, SparkSession

from rxmill.jobs import export
from rxmill.operators import forecast_reports, reports
from rxmill.plans.defaults import BASE_YEAR, DRUG, TARGET_YEAR
from rxmill.sources.scratch import new_scratch_path
from rxmill.sources.tables import read_facts_and_dimensions, read_table, read_warehouse


def national_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return total items, cost and cost per item across the warehouse."""
    return reports.national_totals(read_table(spark, folder, "prescriptions"))


def annual_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return national items, cost and cost per item by year, to compare volume with spend."""
    return reports.annual_summary(*read_facts_and_dimensions(spark, folder, "dates"))


def annual_mean_monthly_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean monthly national cost by year."""
    return reports.annual_mean_monthly_cost(
        *read_facts_and_dimensions(spark, folder, "dates")
    )


def annual_monthly_cost_range(spark: SparkSession, folder: str) -> DataFrame:
    """Return the minimum, maximum and mean monthly national cost by year."""
    return reports.annual_monthly_cost_range(
        *read_facts_and_dimensions(spark, folder, "dates")
    )


def monthly_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return national items, cost and cost per item by month."""
    return reports.monthly_summary(*read_facts_and_dimensions(spark, folder, "dates"))


def monthly_cost_yoy(spark: SparkSession, folder: str) -> DataFrame:
    """Return the year-over-year change in national cost for each month."""
    return reports.monthly_cost_yoy(*read_facts_and_dimensions(spark, folder, "dates"))


def top_drugs_by_items(spark: SparkSession, folder: str, count: int = 10) -> DataFrame:
    """Return the top ``count`` drugs by items prescribed over the whole period."""
    return reports.top_drugs(
        *read_facts_and_dimensions(spark, folder, "drugs"), "items", count
    )


def top_drugs_by_cost(spark: SparkSession, folder: str, count: int = 10) -> DataFrame:
    """Return the top ``count`` drugs by cost over the whole period."""
    return reports.top_drugs(
        *read_facts_and_dimensions(spark, folder, "drugs"), "nic", count
    )


def drug_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Return each drug's share of total items and total cost."""
    return reports.drug_shares(*read_facts_and_dimensions(spark, folder, "drugs"))


def top_drugs_annual_trend(
    spark: SparkSession, folder: str, count: int = 5
) -> DataFrame:
    """Return annual items and cost for the most prescribed drugs over the whole period."""
    return reports.top_drugs_annual_trend(
        *read_facts_and_dimensions(spark, folder, "dates", "drugs"), count
    )


def drug_cpi_vs_national(
    spark: SparkSession, folder: str, count: int = 10
) -> DataFrame:
    """Compare the cost per item of the most prescribed drugs with the national average."""
    return reports.drug_cpi_vs_national(
        *read_facts_and_dimensions(spark, folder, "drugs"), count
    )


def region_annual_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return items, cost and cost per item by region and year."""
    return reports.region_annual_summary(
        *read_facts_and_dimensions(spark, folder, "dates", "regions")
    )


def region_change(
    spark: SparkSession,
    folder: str,
    base_year: int = BASE_YEAR,
    target_year: int = TARGET_YEAR,
) -> DataFrame:
    """Return each region's change in items and cost from ``base_year`` to ``target_year``."""
    tables = read_facts_and_dimensions(spark, folder, "dates", "regions")
    return reports.region_change(*tables, base_year, target_year)


def region_monthly_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return items, cost and cost per item by region and month."""
    return reports.region_monthly_summary(
        *read_facts_and_dimensions(spark, folder, "dates", "regions")
    )


def drug_summary(spark: SparkSession, folder: str, drug: str = DRUG) -> DataFrame:
    """Return the given drug's totals, cost per item and share of total items and cost."""
    return reports.drug_summary(
        *read_facts_and_dimensions(spark, folder, "drugs"), drug
    )


def drug_annual_trend(spark: SparkSession, folder: str, drug: str = DRUG) -> DataFrame:
    """Return the given drug's items, cost and cost per item by year."""
    return reports.drug_annual_trend(
        *read_facts_and_dimensions(spark, folder, "dates", "drugs"), drug
    )


def drug_monthly_trend(spark: SparkSession, folder: str, drug: str = DRUG) -> DataFrame:
    """Return the given drug's items, cost and cost per item by month."""
    return reports.drug_monthly_trend(
        *read_facts_and_dimensions(spark, folder, "dates", "drugs"), drug
    )


def drug_cpi_by_region(spark: SparkSession, folder: str, drug: str = DRUG) -> DataFrame:
    """Return the given drug's cost per item by region."""
    return reports.drug_cpi_by_region(
        *read_facts_and_dimensions(spark, folder, "regions", "drugs"), drug
    )


def forecast_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Return stored actuals and point forecasts for historical and future months."""
    return forecast_reports.forecast_overview(read_table(spark, folder, "forecasts"))


def forecast_forward(spark: SparkSession, folder: str) -> DataFrame:
    """Return stored forecasts for future months with their 80% prediction intervals."""
    return forecast_reports.forecast_forward(read_table(spark, folder, "forecasts"))


def forecast_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return projected items, cost and cost per item by region over the stored forecast horizon."""
    return forecast_reports.forecast_totals(read_table(spark, folder, "forecasts"))


def forecast_fit_error(spark: SparkSession, folder: str) -> DataFrame:
    """Return the in-sample error of the stored fitted values for each historical month."""
    return forecast_reports.forecast_fit_error(read_table(spark, folder, "forecasts"))


def analysis_report_export(
    spark: SparkSession, folder: str, target: str | None = None, drug: str = DRUG
) -> DataFrame:
    """Export all 22 standard reports to separate folders and return the row counts read back."""
    target = target or new_scratch_path(spark, "reports")
    tables = read_warehouse(spark, folder)
    exported_reports = export.export_reports(
        tables, target, drug, BASE_YEAR, TARGET_YEAR
    )
    return export.get_report_sizes(exported_reports).drop("column_count")
