"""Exploratory analysis of the combined extract, before any names are standardized.

``prepare_study_lines`` selects the rows to analyze. Every other function accepts either those rows
or their ``summary``, and aggregates them directly to the grain it needs.
"""

import re
from collections.abc import Callable, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxmill.functions import months
from rxmill.functions.ratios import percent_change, sortable_quotient
from rxmill.operators import ranking, staging
from rxmill.operators.totals import sum_in_year, or_zero, sum_where
from rxmill.schemas import BIGINT, GRAIN, MONEY, SUBSTANCE, UNROUNDED_MONEY

MEASURE_TYPES = {"items": BIGINT, "cost": UNROUNDED_MONEY}
WHISKER_IQR_MULTIPLIER = Decimal("1.5")


def prepare_study_lines(
    lines: DataFrame, substances: staging.Substances, year: int | None = None
) -> DataFrame:
    """Select rows with a valid month, a region and a listed substance. Null measures become zero.

    Names are not normalized, so two spellings of one region remain distinct. Passing ``year`` here
    rather than filtering afterwards lets the scan skip the other years.
    """
    period = F.col("year_month")
    is_valid = months.is_period(period) & F.col("region_name").isNotNull()
    if year is not None:
        is_valid &= period.startswith(f"{year:04d}")
    return lines.filter(is_valid & staging.is_listed(substances)).select(
        months.extract_year(period).alias("year"),
        months.period_to_label(period).alias("year_month"),
        "region_name",
        SUBSTANCE,
        or_zero(staging.number(lines, "items")).alias("items"),
        or_zero(staging.number(lines, "nic")).alias("cost"),
    )


def summary(study: DataFrame) -> DataFrame:
    """Sum items and unrounded cost by month, region and substance."""
    return _sum_by(study, "year", *GRAIN)


def build_rollups(
    study: DataFrame, drug: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return totals by month and substance, totals by year and region, and one substance's rows.

    Each can replace ``study`` in reports that need no finer grain, or no other substance.
    """
    national_totals = _sum_by(study, "year", "year_month", SUBSTANCE)
    return (
        national_totals,
        _sum_by(study, "year", "region_name"),
        _filter_by_drug(study, drug),
    )


def monthly_by_drug(study: DataFrame) -> DataFrame:
    """Sum items and cost by month and substance."""
    return _sum_by(study, "year_month", SUBSTANCE)


def top_drugs_in_year(study: DataFrame, year: int, count: int = 5) -> DataFrame:
    """Return the substances with the most items in the given year."""
    drug_totals = _sum_by(study.filter(F.col("year") == year), SUBSTANCE)
    return ranking.top(drug_totals, F.col("items"), SUBSTANCE, count).drop("cost")


def leading_drugs(study: DataFrame, count: int = 5) -> DataFrame:
    """Return the substances in the top ``count`` by items or by cost, with their totals."""
    return _filter_top_drugs(_sum_by(study, SUBSTANCE), count)


def leading_drug_trends(study: DataFrame, count: int = 5) -> DataFrame:
    """Return the monthly series of the ``leading_drugs``, scanning the input only once."""
    drug_totals = (
        monthly_by_drug(study)
        .groupBy(SUBSTANCE)
        .agg(
            *_sum_aggregates(),
            F.collect_list(F.struct("year_month", "items", "cost")).alias("months"),
        )
    )
    return (
        _filter_top_drugs(drug_totals, count)
        .select(SUBSTANCE, "top_by_items", "top_by_cost", F.inline("months"))
        .select("year_month", SUBSTANCE, "items", "cost", "top_by_items", "top_by_cost")
    )


def annual_cost_box_stats(study: DataFrame) -> DataFrame:
    """Compute box plot statistics for each year's monthly costs, using decimal arithmetic."""
    costs = F.col("costs")
    q1 = F.col("q1")
    q3 = F.col("q3")
    grouped_by_year = _sum_by(study, "year", "year_month").groupBy("year")
    quartiles = grouped_by_year.agg(
        F.sort_array(F.collect_list("cost")).alias("costs")
    ).withColumns(
        {
            f"q{quartile}": _interpolate_quartile(costs, quartile)
            for quartile in (1, 2, 3)
        }
    )
    fence_offset = (q3 - q1) * WHISKER_IQR_MULTIPLIER
    inliers = F.filter(
        costs, lambda cost: cost.between(q1 - fence_offset, q3 + fence_offset)
    )
    stats = {
        "min_cost": F.array_min(costs),
        "q1_cost": q1,
        "median_cost": F.col("q2"),
        "q3_cost": q3,
        "max_cost": F.array_max(costs),
        "whisker_low": F.least(F.array_min("inside"), q1),
        "whisker_high": F.greatest(F.array_max("inside"), q3),
    }
    return quartiles.withColumn("inside", inliers).select(
        "year",
        F.size(costs).cast("long").alias("month_count"),
        *(stat.cast("double").alias(name) for name, stat in stats.items()),
        (F.size(costs) - F.size("inside")).cast("long").alias("outlier_months"),
    )


def by_year_and_region(
    study: DataFrame, measure: str, regions: Sequence[str]
) -> DataFrame:
    """Pivot yearly ``items`` or ``cost`` into a column per given region, plus ``other_regions``."""
    region_name = F.col("region_name")
    conditions = {
        re.sub(r"\W+", "_", region.lower()): region_name == region for region in regions
    }
    conditions["other_regions"] = ~region_name.isin(*regions)
    if len(conditions) != len(regions) + 1:
        raise ValueError(
            f"Two of the regions {list(regions)} would get the same column name"
        )
    dtype = MEASURE_TYPES[measure]
    aggregates = [
        sum_where(condition, measure).cast(dtype).alias(name)
        for name, condition in conditions.items()
    ]
    return study.groupBy("year").agg(*aggregates)


def region_change_table(
    study: DataFrame,
    measure: str,
    years: Sequence[int],
    base_year: int,
    target_year: int,
) -> DataFrame:
    """Return each region's yearly ``items`` or ``cost`` and the percent change between two years.

    Cost is rounded to two decimal places, and the change is computed from the rounded values.
    """

    def annual_total(year: int) -> Column:
        total = sum_in_year(measure, year)
        return (
            F.bround(total, 2).cast(MONEY) if measure == "cost" else total.cast(BIGINT)
        )

    change = percent_change(annual_total(target_year), annual_total(base_year)).rounded(
        1, half_even=True
    )
    year_columns = [annual_total(year).alias(f"{measure}_{year}") for year in years]
    return study.groupBy("region_name").agg(*year_columns, change.alias("pct_change"))


def drug_region_extremes(study: DataFrame) -> DataFrame:
    """Find the regions with the highest and lowest cost per item and spend for each substance."""
    unit_cost = sortable_quotient("cost", "items")
    spend = F.col("cost")
    return (
        _sum_by(study, SUBSTANCE, "region_name")
        .withColumn("unit_cost", unit_cost)
        .groupBy(SUBSTANCE)
        .agg(
            _region(ranking.highest, F.col("unit_cost")).alias("highest_cpi_region"),
            _region(ranking.lowest, F.col("unit_cost")).alias("lowest_cpi_region"),
            F.max("unit_cost").cast("double").alias("highest_cpi"),
            F.min("unit_cost").cast("double").alias("lowest_cpi"),
            _region(ranking.highest, spend).alias("highest_spend_region"),
            _region(ranking.lowest, spend).alias("lowest_spend_region"),
        )
    )


def drug_region_annual_cost(study: DataFrame, drug: str, region: str) -> DataFrame:
    """Return the yearly cost of one substance in one region."""
    filtered = _filter_by_drug(study, drug).filter(F.col("region_name") == region)
    return _sum_by(filtered, "year").drop("items")


def drug_monthly_cost_rounded(study: DataFrame, drug: str) -> DataFrame:
    """Return one substance's monthly cost in whole pounds, using half-even rounding."""
    monthly = _sum_by(_filter_by_drug(study, drug), "year_month")
    return monthly.select(
        "year_month", F.bround("cost", 0).cast("long").alias("cost_pounds")
    )


def drug_volume_vs_cpi(study: DataFrame, drug: str) -> DataFrame:
    """Return one substance's monthly volume and cost per item."""
    monthly = _sum_by(_filter_by_drug(study, drug), "year_month")
    return monthly.withColumn(
        "mean_cost_item", sortable_quotient("cost", "items").cast("double")
    )


def drug_monthly_mean_cpi(study: DataFrame, drug: str) -> DataFrame:
    """Return one substance's monthly cost per item as an unweighted mean across regions."""
    unit_cost = F.try_divide(F.col("cost").cast("double"), "items")
    return (
        _sum_by(_filter_by_drug(study, drug), "year_month", "region_name")
        .groupBy("year_month")
        .agg(
            F.count(unit_cost).alias("region_count"),
            F.avg(unit_cost).alias("mean_cost_item"),
        )
    )


def drug_cpi_histogram(study: DataFrame, drug: str, bins: int = 20) -> DataFrame:
    """Build an equal-width histogram of one substance's cost per item across months and regions.

    Binning starts from decimal values, so a value on an edge always falls into the upper bin. The
    last bin also includes its upper edge, and empty bins are included in the output.
    """
    monthly_by_region = _sum_by(
        _filter_by_drug(study, drug), "year_month", "region_name"
    )
    value, half = F.col("value"), Decimal("0.5")
    values = monthly_by_region.select(
        sortable_quotient("cost", "items").cast("decimal(32,20)").alias("value")
    )
    padding = F.when(F.min(value) == F.max(value), half).otherwise(0)
    extent = values.agg(
        F.struct(
            (F.min(value) - padding).alias("low"),
            (F.max(value) + padding).alias("high"),
        )
    ).toDF("extent")

    low = F.col("extent.low")
    width = F.col("extent.high") - F.col("extent.low")
    position = F.round((value - low).cast("double") / width.cast("double") * bins, 12)
    # Nulls go to bin 0, which is not output. Filtering them would make Spark aggregate twice.
    bin_number = F.when(value.isNull(), 0).otherwise(
        F.least(F.floor(position) + 1, F.lit(bins))
    )
    values_with_extent = values.withColumn("extent", extent.scalar())
    counts = values_with_extent.groupBy(bin_number.cast("int").alias("bin")).count()

    def bin_edge(index: Column) -> Column:
        return low.cast("double") + width.cast("double") * index / bins

    all_bins = extent.filter(low.isNotNull()).select(
        "extent", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin")
    )
    return all_bins.join(counts, "bin", "left").select(
        "bin",
        bin_edge(F.col("bin") - 1).alias("bin_low"),
        bin_edge(F.col("bin")).alias("bin_high"),
        or_zero(F.col("count")).alias("frequency"),
    )


def _sum_aggregates() -> list[Column]:
    return [
        F.sum(name).cast(dtype).alias(name) for name, dtype in MEASURE_TYPES.items()
    ]


def _sum_by(study: DataFrame, *keys: str) -> DataFrame:
    return study.groupBy(*keys).agg(*_sum_aggregates())


def _filter_by_drug(study: DataFrame, drug: str) -> DataFrame:
    return study.filter(F.col(SUBSTANCE) == drug)


def _region(agg_func: Callable[[Column, str], Column], score: Column) -> Column:
    return agg_func(score, "region_name")["region_name"]


def _filter_top_drugs(drug_totals: DataFrame, count: int) -> DataFrame:
    """Keep the top drugs by items or cost. The global windows sort only one row per listed drug."""
    flags = {
        f"top_by_{name}": F.row_number().over(Window.orderBy(F.desc(name), SUBSTANCE))
        <= count
        for name in MEASURE_TYPES
    }
    return drug_totals.withColumns(flags).filter(
        F.col("top_by_items") | F.col("top_by_cost")
    )


def _interpolate_quartile(sorted_values: Column, quartile: int) -> Column:
    """Compute a quartile of a sorted array by linear interpolation between adjacent values."""
    position = (F.size(sorted_values) - 1) * (quartile * Decimal("0.25"))
    lower = sorted_values[F.floor(position).cast("int")]
    upper = sorted_values[F.ceil(position).cast("int")]
    return lower + (upper - lower) * (position % 1)
