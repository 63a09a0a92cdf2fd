"""Export job: write the standard reports, exploration reports and dashboard tables for BI tools."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, fields
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxmill.operators import (
    dashboard,
    exploration,
    forecast_reports,
    profiling,
    reports,
    totals,
)
from rxmill.operators.staging import Substances
from rxmill.schemas import WAREHOUSE_TABLES
from rxmill.session import run_concurrently
from rxmill.sources.outputs import Output
from rxmill.sources.scratch import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DashboardTables:
    """The persisted dashboard tables.

    Holds the monthly trends and KPI cards for every filter selection, and the monthly forecasts
    with their prediction intervals, both overall and per region.
    """

    trends: DataFrame
    cards: DataFrame
    forecast_months: DataFrame
    region_forecast_months: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "DashboardTables":
        """Read the tables written to ``folder`` by the last refresh."""
        trends = spark.read.parquet(
            f"{folder}/regional_trends", f"{folder}/national_trends"
        )
        return cls(
            trends, *(spark.read.parquet(f"{folder}/{f.name}") for f in fields(cls)[1:])
        )


@dataclass(frozen=True)
class Subjects:
    """Parameters for the exploration reports. Change is measured from ``base_year`` to ``year``.

    Each of the ``regions`` gets a column in the pivot tables, and the first also gets its own report.
    """

    drug: str
    regions: Sequence[str]
    year: int
    base_year: int


def export_reports(
    tables: Mapping[str, DataFrame],
    folder: str,
    drug: str,
    base_year: int,
    target_year: int,
    file_format: str = "parquet",
) -> dict[str, DataFrame]:
    """Write each report to ``<folder>/<name>``, overwriting existing output, and read it back."""
    definitions = _build_report_definitions(tables, drug, base_year, target_year)
    return _write_reports(
        tables["prescriptions"].sparkSession, definitions, folder, file_format
    )


def export_exploration(
    lines: DataFrame,
    substances: Substances,
    folder: str,
    config: Subjects,
    file_format: str = "parquet",
) -> dict[str, DataFrame]:
    """Write the 17 reports on the combined extract in the same way as ``export_reports``.

    ``lines`` is scanned once for the summary and once for the value counts shared by both profiles.
    """
    spark = lines.sparkSession
    output = Output(f"{folder}/exploration_summary", file_format)

    def write_summary() -> DataFrame:
        summary = exploration.summary(
            exploration.prepare_study_lines(lines, substances)
        )
        if file_format == "parquet":
            return _written(summary, output)
        # Materializing as Parquet is cheaper than rereading the CSV in each downstream step.
        materialized_df = materialize(summary, "exploration-summary")
        output.write(materialized_df)
        return materialized_df

    count_values = partial(materialize, profiling.value_counts(lines), "value-counts")
    summary_df, counts = run_concurrently(spark, [write_summary, count_values])
    definitions = {
        "profile_columns": partial(profiling.profile_columns, lines, counts=counts),
        "profile_numeric": partial(profiling.profile_numeric, lines, counts=counts),
        **_build_study_definitions(summary_df, config),
    }
    report_dfs = _write_reports(spark, definitions, folder, file_format)
    return {"exploration_summary": output.read(spark, summary_df.schema), **report_dfs}


def get_report_sizes(report_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``row_count`` and ``column_count`` of each report, including empty reports."""
    spark = next(iter(report_dfs.values())).sparkSession
    zero_counts = spark.range(1).select(
        F.explode(F.lit([*report_dfs])).alias("report"), F.lit(0).alias("n")
    )
    tagged_dfs = [df.select(F.lit(name), F.lit(1)) for name, df in report_dfs.items()]
    by_report = reduce(DataFrame.union, tagged_dfs, zero_counts).groupBy("report")
    row_counts = by_report.agg(F.sum("n").alias("row_count"))
    column_counts = F.map_from_arrays(
        F.lit([*report_dfs]), F.lit([len(df.columns) for df in report_dfs.values()])
    )
    return row_counts.withColumn("column_count", column_counts[F.col("report")])


def refresh_dashboard(
    tables: Mapping[str, DataFrame], folder: str, base_year: int, target_year: int
) -> DashboardTables:
    """Rebuild the dashboard in one fact table scan, measuring growth between the two given years."""
    dates, regions, drugs, facts, forecasts = (
        tables[name] for name in WAREHOUSE_TABLES
    )

    def write_trends_and_cards() -> tuple[DataFrame, DataFrame]:
        regional = dashboard.regional_trends(facts, dates, regions, drugs)
        regional = _written(regional, Output(f"{folder}/regional_trends"))
        national = dashboard.national_trends(regional)
        trends = regional.union(_written(national, Output(f"{folder}/national_trends")))
        overview = materialize(
            dashboard.build_overview(trends, base_year, target_year), "selections"
        )
        cards = dashboard.cards(overview, regions, forecasts)
        return trends, _written(cards, Output(f"{folder}/cards"))

    steps = [write_trends_and_cards, partial(write_forecast_page, forecasts, folder)]
    fact_dfs, forecast_dfs = run_concurrently(facts.sparkSession, steps)
    log.info("Refreshed the dashboard tables in %s", folder)
    return DashboardTables(*fact_dfs, *forecast_dfs)


def write_forecast_page(
    forecasts: DataFrame, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Write and read back monthly forecasts with prediction intervals, overall and per region."""
    monthly_df = forecast_reports.aggregate_monthly_forecasts(forecasts)
    overall = _written(monthly_df, Output(f"{folder}/forecast_months"))
    by_region = _written(
        forecasts.drop("forecast_id"), Output(f"{folder}/region_forecast_months")
    )
    return overall, by_region


def _write_reports(
    spark: SparkSession,
    definitions: Mapping[str, Callable[[], DataFrame]],
    folder: str,
    file_format: str,
) -> dict[str, DataFrame]:
    def write_report(name: str) -> DataFrame:
        return _written(definitions[name](), Output(f"{folder}/{name}", file_format))

    report_dfs = run_concurrently(
        spark, (partial(write_report, name) for name in definitions)
    )
    log.info("Exported %d reports to %s", len(report_dfs), folder)
    return dict(zip(definitions, report_dfs))


def _written(df: DataFrame, output: Output) -> DataFrame:
    output.write(df)
    return output.read(df.sparkSession, df.schema)


def _build_study_definitions(
    summary_df: DataFrame, config: Subjects
) -> dict[str, Callable[[], DataFrame]]:
    """Define the exploration reports. Thirteen share three rollups to avoid rescanning the summary."""
    drug = config.drug
    regions = config.regions
    comparison_years = (config.base_year, config.year)
    tasks = (
        partial(materialize, rollup, "rollup")
        for rollup in exploration.build_rollups(summary_df, drug)
    )
    national, regional, drug_rollup = run_concurrently(summary_df.sparkSession, tasks)
    # This rollup is small (months x listed substances), and one partition avoids further shuffles.
    national = national.coalesce(1)
    years = sorted(row.year for row in national.select("year").distinct().collect())
    build_pivot = partial(exploration.by_year_and_region, regional)
    build_change_table = partial(exploration.region_change_table, regional)
    return {
        "top_drugs_in_year": partial(
            exploration.top_drugs_in_year, national, config.year
        ),
        "drug_region_annual_cost": partial(
            exploration.drug_region_annual_cost, drug_rollup, drug, regions[0]
        ),
        "drug_monthly_cost_rounded": partial(
            exploration.drug_monthly_cost_rounded, national, drug
        ),
        "annual_cost_box_stats": partial(exploration.annual_cost_box_stats, national),
        "cost_by_year_and_region": partial(build_pivot, "cost", regions),
        "items_by_year_and_region": partial(build_pivot, "items", regions),
        "region_items_change_table": partial(
            build_change_table, "items", years, *comparison_years
        ),
        "region_cost_change_table": partial(
            build_change_table, "cost", years, *comparison_years
        ),
        "monthly_by_drug": partial(exploration.monthly_by_drug, national),
        "driver_monthly_trends": partial(exploration.leading_drug_trends, national),
        "drug_monthly_mean_cpi": partial(
            exploration.drug_monthly_mean_cpi, drug_rollup, drug
        ),
        "drug_cpi_histogram": partial(
            exploration.drug_cpi_histogram, drug_rollup, drug
        ),
        "drug_volume_vs_cpi": partial(exploration.drug_volume_vs_cpi, national, drug),
        "drug_region_extremes": partial(exploration.drug_region_extremes, summary_df),
    }


def _build_report_definitions(
    tables: Mapping[str, DataFrame], drug: str, base_year: int, target_year: int
) -> dict[str, Callable[[], DataFrame]]:
    """Define the standard reports. Seventeen share two rollups to avoid rescanning the fact table."""
    dates, regions, drugs, facts, forecasts = (
        tables[name] for name in WAREHOUSE_TABLES
    )
    rollups = (totals.sum_by(facts, "date_id", key) for key in ("drug_id", "region_id"))
    tasks = (partial(materialize, rollup, "rollup") for rollup in rollups)
    national, regional = run_concurrently(facts.sparkSession, tasks)
    years = (base_year, target_year)
    return {
        "national_totals": partial(reports.national_totals, national),
        "annual_summary": partial(reports.annual_summary, national, dates),
        "annual_mean_monthly_cost": partial(
            reports.annual_mean_monthly_cost, national, dates
        ),
        "annual_monthly_cost_range": partial(
            reports.annual_monthly_cost_range, national, dates
        ),
        "monthly_summary": partial(reports.monthly_summary, national, dates),
        "monthly_cost_yoy": partial(reports.monthly_cost_yoy, national, dates),
        "top_drugs_by_items": partial(reports.top_drugs, national, drugs, "items"),
        "top_drugs_by_cost": partial(reports.top_drugs, national, drugs, "nic"),
        "drug_shares": partial(reports.drug_shares, national, drugs),
        "top_drugs_annual_trend": partial(
            reports.top_drugs_annual_trend, national, dates, drugs
        ),
        "region_annual_summary": partial(
            reports.region_annual_summary, regional, dates, regions
        ),
        "region_change": partial(
            reports.region_change, regional, dates, regions, *years
        ),
        "region_monthly_summary": partial(
            reports.region_monthly_summary, regional, dates, regions
        ),
        "drug_summary": partial(reports.drug_summary, national, drugs, drug),
        "drug_annual_trend": partial(
            reports.drug_annual_trend, national, dates, drugs, drug
        ),
        "drug_monthly_trend": partial(
            reports.drug_monthly_trend, national, dates, drugs, drug
        ),
        "drug_cpi_by_region": partial(
            reports.drug_cpi_by_region, facts, regions, drugs, drug
        ),
        "drug_cpi_vs_national": partial(reports.drug_cpi_vs_national, national, drugs),
        "forecast_overview": partial(forecast_reports.forecast_overview, forecasts),
        "forecast_forward": partial(forecast_reports.forecast_forward, forecasts),
        "forecast_totals": partial(forecast_reports.forecast_totals, forecasts),
        "forecast_fit_error": partial(forecast_reports.forecast_fit_error, forecasts),
    }
