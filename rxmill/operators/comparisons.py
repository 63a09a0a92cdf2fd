"""Dashboard measures for comparisons across drugs and across regions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxmill.functions.ratios import (
    Ratio,
    percent,
    percent_change,
    safe_ratio,
    sortable_quotient,
)
from rxmill.operators import ranking, totals
from rxmill.operators.totals import (
    summary_columns,
    sum_in_year,
    or_zero,
    grand_total_over_drugs,
)
from rxmill.schemas import MONEY, SUBSTANCE

EFFICIENCY_THRESHOLD = 1.0


def drug_efficiency(
    facts: DataFrame, drugs: DataFrame, threshold: float = EFFICIENCY_THRESHOLD
) -> DataFrame:
    """Classify each drug by its cost share minus its item share, in percentage points."""
    per_drug = totals.sum_by_drug(facts, drugs).withColumns(
        {
            "all_items": grand_total_over_drugs("items"),
            "all_nic": grand_total_over_drugs("nic"),
        }
    )
    items_share = percent("items", "all_items")
    cost_share = percent("nic", "all_nic")
    return per_drug.select(
        SUBSTANCE,
        F.col("items").alias("total_items"),
        *efficiency(items_share, cost_share, threshold),
    )


def efficiency(items_share: Ratio, cost_share: Ratio, threshold: float) -> list[Column]:
    """Return both shares, their percentage-point gap and a classification of the unrounded gap."""
    gap = cost_share.minus(items_share)
    classification = (
        F.when(gap.compare(threshold) > 0, "Cost Burden")
        .when(gap.compare(-threshold) < 0, "Cost Efficient")
        .when(gap.denominator.isNotNull(), "Neutral")
    )
    return [
        items_share.rounded(3).alias("pct_of_items"),
        cost_share.rounded(3).alias("pct_of_cost"),
        gap.rounded(2).alias("gap_points"),
        classification.alias("classification"),
    ]


def top_drugs_by_cpi(facts: DataFrame, drugs: DataFrame, count: int = 10) -> DataFrame:
    """Return the drugs with the highest cost per item, regardless of prescription volume."""
    per_drug = totals.sum_by_drug(facts, drugs)
    top_drugs = ranking.top(
        per_drug, sortable_quotient("nic", "items"), SUBSTANCE, count
    )
    return top_drugs.select(SUBSTANCE, *summary_columns())


def drug_leaders(facts: DataFrame, drugs: DataFrame) -> DataFrame:
    """Return the top drug by item count, by total cost and by cost per item."""
    leaders = _select_leaders(
        totals.sum_by_drug(facts, drugs),
        drug_leader_scores(),
        SUBSTANCE,
        "items",
        "nic",
    )
    return leaders.select("title", SUBSTANCE, *summary_columns())


def drug_leader_scores() -> dict[str, Column]:
    """Map each drug ranking category to its score expression."""
    return {
        "most_prescribed": F.col("items"),
        "most_costly": F.col("nic"),
        "highest_cpi": sortable_quotient("nic", "items"),
    }


def cost_change_attribution(
    facts: DataFrame,
    dates: DataFrame,
    drugs: DataFrame,
    base_year: int,
    target_year: int,
) -> DataFrame:
    """Compute each drug's contribution to the change in total cost between two years."""
    change = F.col("target_cost") - F.col("base_cost")
    base_cpi = safe_ratio("base_cost", "base_items")
    target_cpi = safe_ratio("target_cost", "target_items")
    return (
        compare_drug_years(facts, dates, drugs, base_year, target_year)
        .withColumn("national_change", grand_total_over_drugs(change))
        .select(
            SUBSTANCE,
            "base_cost",
            "target_cost",
            change.cast(MONEY).alias("cost_change"),
            base_cpi.rounded(2).alias("base_cpi"),
            target_cpi.rounded(2).alias("target_cpi"),
            target_cpi.percent_above(base_cpi).rounded(1).alias("cpi_pct_change"),
            percent(change, "national_change")
            .rounded(1)
            .alias("pct_of_national_change"),
        )
    )


def compare_drug_years(
    facts: DataFrame,
    dates: DataFrame,
    drugs: DataFrame,
    base_year: int,
    target_year: int,
) -> DataFrame:
    """Sum items and cost by year for drugs with facts in either year; a missing year is zero."""
    return (
        facts.join(dates.filter(F.col("year").isin(base_year, target_year)), "date_id")
        .groupBy("drug_id")
        .agg(
            or_zero(sum_in_year("items", base_year)).alias("base_items"),
            or_zero(sum_in_year("items", target_year)).alias("target_items"),
            or_zero(sum_in_year("nic", base_year)).cast(MONEY).alias("base_cost"),
            or_zero(sum_in_year("nic", target_year)).cast(MONEY).alias("target_cost"),
        )
        .join(drugs, "drug_id")
    )


def region_cost_premium(facts: DataFrame, regions: DataFrame) -> DataFrame:
    """Return each region's totals and its premium over the lowest positive cost per item."""
    per_region = totals.sum_by_region(facts, regions)
    benchmark = per_region.agg(lowest_cpi_region()).scalar()
    return per_region.withColumn("cheapest", benchmark).select(
        "region_name",
        *summary_columns(),
        cpi_premium_pct(F.col("cheapest")).alias("cpi_premium_pct"),
    )


def lowest_cpi_region() -> Column:
    """Aggregate to the name, items and cost of the region with the lowest positive cost per item."""
    unit_cost = sortable_quotient("nic", "items")
    return ranking.lowest(
        F.when(unit_cost > 0, unit_cost), "region_name", "items", "nic"
    )


def cpi_premium_pct(benchmark: Column) -> Column:
    """Return the percentage by which a row's cost per item exceeds the benchmark region's."""
    benchmark_cpi = safe_ratio(benchmark["nic"], benchmark["items"])
    return totals.cost_per_item().percent_above(benchmark_cpi).rounded(1)


def region_leaders(
    facts: DataFrame,
    dates: DataFrame,
    regions: DataFrame,
    base_year: int,
    target_year: int,
) -> DataFrame:
    """Return the regions with the most items and the fastest and slowest growth in items."""
    per_region = (
        facts.join(dates, "date_id")
        .groupBy("region_id")
        .agg(
            F.sum("items").alias("total_items"),
            or_zero(sum_in_year("items", base_year)).alias("base"),
            or_zero(sum_in_year("items", target_year)).alias("target"),
        )
        .join(regions, "region_id")
    )
    scores = region_leader_scores(F.col("total_items"), F.col("base"), F.col("target"))
    return _select_leaders(
        per_region, scores, "region_name", "total_items", "base", "target"
    ).select(
        "title",
        "region_name",
        "total_items",
        percent_change("target", "base").rounded(1).alias("items_pct_change"),
    )


def region_leader_scores(
    items: Column, base_items: Column, target_items: Column
) -> dict[str, Column]:
    """Map each region ranking category to its score expression."""
    growth = sortable_quotient(target_items - base_items, base_items)
    return {
        "highest_prescribing": items,
        "fastest_growing": growth,
        "slowest_growing": -growth,
    }


def _select_leaders(
    df: DataFrame, scores: dict[str, Column], name_col: str, *extra_cols: str
) -> DataFrame:
    """Select the top row per category in a single pass, omitting categories with no candidate."""
    candidate = F.struct(name_col, *extra_cols).alias("winner")
    leader_aggs = [
        ranking.highest(score, name_col, candidate)["winner"]
        for score in scores.values()
    ]
    leader_map = df.agg(
        F.map_from_arrays(F.lit([*scores]), F.array(*leader_aggs)).alias("awards")
    )
    leaders = leader_map.select(F.explode("awards").alias("title", "winner")).dropna()
    return leaders.select("title", "winner.*")
