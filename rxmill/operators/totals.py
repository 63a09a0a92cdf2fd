"""Aggregations of warehouse facts by dimension, shared by reports and dashboard measures.

Aggregates keep the column names ``items`` and ``nic``, so they can be re-aggregated or used in place
of the fact table. The region dimension grows with the data, so facts are always aggregated by ID
before being joined to it. Dimension joins are inner joins, so facts with unmatched IDs are dropped.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxmill.functions.ratios import Ratio, safe_ratio, unit_cost
from rxmill.schemas import MONEY, SUBSTANCE


def sum_by(facts: DataFrame, *keys: str | Column) -> DataFrame:
    """Sum items and cost grouped by ``keys``, or into a single row if no keys are given."""
    return facts.groupBy(*keys).agg(*sum_aggregates())


def sum_aggregates() -> list[Column]:
    """Return sum expressions for the two additive measures, ``items`` and ``nic``."""
    return [F.sum("items").alias("items"), F.sum("nic").cast(MONEY).alias("nic")]


def sum_where(condition: Column, measure: str) -> Column:
    """Build an aggregate that sums ``measure`` where ``condition`` holds; null if no rows match."""
    return F.sum(F.when(condition, F.col(measure)))


def sum_in_year(measure: str, year: int) -> Column:
    """Build an aggregate that sums ``measure`` for one year; null if that year has no rows."""
    return sum_where(F.col("year") == year, measure)


def or_zero(amount: Column) -> Column:
    """Replace a null amount with zero."""
    return F.coalesce(amount, F.lit(0))


def sum_by_month(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Sum items and cost for each month with data, and join the date dimension."""
    return sum_by(facts, "date_id").join(dates, "date_id")


def sum_by_year(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Sum items and cost for each year with data."""
    return sum_by(facts.join(dates, "date_id"), "year")


def sum_by_drug(facts: DataFrame, drugs: DataFrame) -> DataFrame:
    """Sum items and cost for each drug with data, and join the drug dimension."""
    return sum_by(facts, "drug_id").join(drugs, "drug_id")


def sum_by_region(
    facts: DataFrame, regions: DataFrame, *keys: str | Column
) -> DataFrame:
    """Sum items and cost by region and any additional keys, and join the region dimension."""
    return sum_by(facts, "region_id", *keys).join(regions, "region_id")


def filter_by_dimension(
    facts: DataFrame, dimension: DataFrame, id_column: str
) -> DataFrame:
    """Filter facts to the IDs in a small dimension subset, such as a few months or one drug. IDs are
    collected eagerly because only literals enable partition pruning and row group skipping.
    """
    ids = [row[id_column] for row in dimension.select(id_column).collect()]
    return facts.filter(F.col(id_column).isin(ids))


def filter_by_drug(facts: DataFrame, drugs: DataFrame, drug: str) -> DataFrame:
    """Filter facts to the drug whose name exactly matches ``drug``."""
    return filter_by_dimension(facts, drugs.filter(F.col(SUBSTANCE) == drug), "drug_id")


def named(
    facts: DataFrame, dates: DataFrame, regions: DataFrame, drugs: DataFrame
) -> DataFrame:
    """Denormalize facts by joining the region, date and drug dimensions."""
    return (
        facts.join(regions, "region_id").join(dates, "date_id").join(drugs, "drug_id")
    )


def grand_total_over_drugs(measure: str | Column) -> Column:
    """Return the grand total over an unpartitioned window, for the few rows of per-drug totals."""
    return F.sum(measure).over(Window.partitionBy())


def cost_per_item() -> Ratio:
    """Return total cost divided by total items, which differs from the mean of per-row ratios."""
    return safe_ratio("nic", "items")


def volume_and_cost_columns() -> list[Column]:
    """Return ``items`` and ``nic`` aliased to their report column names."""
    return [F.col("items").alias("total_items"), F.col("nic").alias("total_cost_gbp")]


def summary_columns() -> list[Column]:
    """Return the report columns for items, cost and cost per item."""
    return [
        *volume_and_cost_columns(),
        unit_cost("nic", "items").alias("mean_cost_per_item"),
    ]
