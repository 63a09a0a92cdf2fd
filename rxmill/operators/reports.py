"""Standard reports on volume, cost and cost per item, built from the warehouse fact table.

Exact values are rounded once, with halves rounded away from zero. Division by zero returns null.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from rxmill.functions.ratios import percent, percent_change, safe_ratio
from rxmill.operators import totals
from rxmill.operators.ranking import top
from rxmill.operators.totals import summary_columns
from rxmill.schemas import BIGINT, MONEY, SUBSTANCE


def national_totals(facts: DataFrame) -> DataFrame:
    """Return items, cost and cost per item across all facts."""
    return totals.sum_by(facts).select(
        *totals.volume_and_cost_columns(),
        totals.cost_per_item().rounded(2).alias("overall_mean_cost_per_item"),
    )


def annual_summary(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Return items, cost and cost per item by year."""
    return (
        totals.sum_by_year(facts, dates)
        .select("year", *summary_columns())
        .orderBy("year")
    )


def annual_monthly_cost_range(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Return the min, max and mean monthly cost by year, ignoring months without data."""
    return (
        totals.sum_by_month(facts, dates)
        .groupBy("year")
        .agg(
            F.min("nic").alias("min_monthly_cost"),
            F.max("nic").alias("max_monthly_cost"),
            safe_ratio(F.sum("nic"), F.count("*"))
            .rounded(2)
            .alias("mean_monthly_cost"),
        )
        .orderBy("year")
    )


def annual_mean_monthly_cost(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Return each year's cost divided by its number of months with data."""
    return annual_monthly_cost_range(facts, dates).select(
        "year", F.col("mean_monthly_cost").alias("mean_monthly_cost_gbp")
    )


def monthly_summary(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Return items, cost and cost per item for each month with data."""
    monthly = totals.sum_by_month(facts, dates)
    return monthly.select(
        "year_month", "year", "month_name", *summary_columns()
    ).orderBy("year_month")


def monthly_cost_yoy(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Compare each month's cost with the same month of the prior year, even if the data has gaps."""
    prior_year_window = Window.partitionBy("month").orderBy("year").rangeBetween(-1, -1)
    return (
        totals.sum_by_month(facts, dates)
        .withColumn("prior_year_cost", F.max("nic").over(prior_year_window))
        .select(
            "year_month",
            F.col("nic").alias("current_cost"),
            "prior_year_cost",
            (F.col("nic") - F.col("prior_year_cost")).cast(MONEY).alias("cost_change"),
            percent_change("nic", "prior_year_cost").rounded(1).alias("pct_change"),
        )
        .orderBy("year_month")
    )


def top_drugs(
    facts: DataFrame, drugs: DataFrame, measure: str, count: int = 10
) -> DataFrame:
    """Return the top ``count`` drugs by ``measure``, either ``items`` or ``nic``."""
    top_drug_totals = top(
        totals.sum_by_drug(facts, drugs), F.col(measure), SUBSTANCE, count
    )
    return top_drug_totals.select(SUBSTANCE, *summary_columns())


def drug_shares(facts: DataFrame, drugs: DataFrame) -> DataFrame:
    """Return each drug's share of total items and cost across all drugs in the drug dimension."""
    return (
        _with_grand_totals(totals.sum_by_drug(facts, drugs))
        .select(SUBSTANCE, *summary_columns(), *_share_columns())
        .orderBy(F.desc("total_items"), SUBSTANCE)
    )


def top_drugs_annual_trend(
    facts: DataFrame, dates: DataFrame, drugs: DataFrame, count: int = 5
) -> DataFrame:
    """Return yearly items and cost for the most prescribed drugs over the whole period."""
    facts_with_dates = facts.join(dates, "date_id", "left")
    yearly = totals.sum_by(facts_with_dates, "drug_id", "year").join(drugs, "drug_id")
    drug_totals = yearly.groupBy(SUBSTANCE).agg(
        F.sum("items").alias("all_items"),
        F.collect_list(F.struct("year", "items", "nic")).alias("years"),
    )
    return (
        top(drug_totals, F.col("all_items"), SUBSTANCE, count)
        .select(SUBSTANCE, F.inline("years"))
        .filter(F.col("year").isNotNull())
        .select("year", SUBSTANCE, *totals.volume_and_cost_columns())
        .orderBy("year", F.desc("total_items"), SUBSTANCE)
    )


def drug_cpi_vs_national(
    facts: DataFrame, drugs: DataFrame, count: int = 10
) -> DataFrame:
    """Compare the cost per item of the most prescribed drugs with the national average."""
    drug_totals = _with_grand_totals(totals.sum_by(facts, "drug_id")).join(
        drugs, "drug_id"
    )
    pct_diff = totals.cost_per_item().percent_above(safe_ratio("all_nic", "all_items"))
    return top(drug_totals, F.col("items"), SUBSTANCE, count).select(
        SUBSTANCE,
        *summary_columns(),
        pct_diff.rounded(1).alias("pct_above_below_national_avg"),
    )


def region_annual_summary(
    facts: DataFrame, dates: DataFrame, regions: DataFrame
) -> DataFrame:
    """Return items, cost and cost per item by region and year."""
    yearly = totals.sum_by_region(facts.join(dates, "date_id"), regions, "year")
    return yearly.select("region_name", "year", *summary_columns()).orderBy(
        "region_name", "year"
    )


def region_monthly_summary(
    facts: DataFrame, dates: DataFrame, regions: DataFrame
) -> DataFrame:
    """Return items, cost and cost per item by month and region."""
    return (
        totals.sum_by_region(facts, regions, "date_id")
        .join(dates, "date_id")
        .select("year_month", "year", "region_name", *summary_columns())
        .orderBy("year_month", "region_name")
    )


def region_change(
    facts: DataFrame,
    dates: DataFrame,
    regions: DataFrame,
    base_year: int,
    target_year: int,
) -> DataFrame:
    """Compare each region's items and cost between two years. A missing year counts as zero."""

    def build_comparison(
        measure: str, prefix: str, data_type: DataType
    ) -> list[Column]:
        base = totals.or_zero(totals.sum_in_year(measure, base_year))
        target = totals.or_zero(totals.sum_in_year(measure, target_year))
        return [
            base.cast(data_type).alias(f"{prefix}_{base_year}"),
            target.cast(data_type).alias(f"{prefix}_{target_year}"),
            percent_change(target, base).rounded(1).alias(f"{prefix}_pct_change"),
        ]

    selected_dates = dates.filter(F.col("year").isin(base_year, target_year))
    changes = (
        totals.filter_by_dimension(facts, selected_dates, "date_id")
        .join(selected_dates, "date_id")
        .groupBy("region_id")
        .agg(
            *build_comparison("items", "items", BIGINT),
            *build_comparison("nic", "cost", MONEY),
        )
    )
    region_changes = regions.join(changes, "region_id").drop("region_id")
    return region_changes.orderBy(F.desc_nulls_last("items_pct_change"), "region_name")


def drug_summary(facts: DataFrame, drugs: DataFrame, drug: str) -> DataFrame:
    """Return one drug's totals and shares of all facts, or a row of nulls if it has no facts."""
    is_target_drug = F.col(SUBSTANCE) == drug
    return (
        totals.sum_by(facts, "drug_id")
        .join(drugs.filter(is_target_drug), "drug_id", "left")
        .agg(
            F.max(SUBSTANCE).alias(SUBSTANCE),
            totals.sum_where(is_target_drug, "items").alias("items"),
            totals.sum_where(is_target_drug, "nic").cast(MONEY).alias("nic"),
            F.sum("items").alias("all_items"),
            F.sum("nic").alias("all_nic"),
        )
        .select(SUBSTANCE, *summary_columns(), *_share_columns())
    )


def drug_annual_trend(
    facts: DataFrame, dates: DataFrame, drugs: DataFrame, drug: str
) -> DataFrame:
    """Return one drug's items, cost and cost per item by year."""
    return annual_summary(totals.filter_by_drug(facts, drugs, drug), dates)


def drug_monthly_trend(
    facts: DataFrame, dates: DataFrame, drugs: DataFrame, drug: str
) -> DataFrame:
    """Return one drug's items, cost and cost per item by month."""
    return monthly_summary(totals.filter_by_drug(facts, drugs, drug), dates).drop(
        "year", "month_name"
    )


def drug_cpi_by_region(
    facts: DataFrame, regions: DataFrame, drugs: DataFrame, drug: str
) -> DataFrame:
    """Return one drug's cost per item by region, highest first."""
    return (
        totals.sum_by_region(totals.filter_by_drug(facts, drugs, drug), regions)
        .select("region_name", *summary_columns())
        .orderBy(F.desc_nulls_last("mean_cost_per_item"), "region_name")
    )


def _with_grand_totals(drug_totals: DataFrame) -> DataFrame:
    return drug_totals.withColumns(
        {
            "all_items": totals.grand_total_over_drugs("items"),
            "all_nic": totals.grand_total_over_drugs("nic"),
        }
    )


def _share_columns() -> list[Column]:
    return [
        percent("items", "all_items").rounded(2).alias("pct_of_total_items"),
        percent("nic", "all_nic").rounded(2).alias("pct_of_total_cost"),
    ]
