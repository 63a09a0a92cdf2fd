"""Period-over-period dashboard measures: growth, KPI cards, rolling averages and seasonality.

Facts are aggregated by month or year first, so each window holds at most one row per calendar
period. Window frames are range-based rather than row-based, so a missing period is never replaced
by an earlier one.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rxmill.functions.months import month_index
from rxmill.functions.ratios import percent_change, safe_ratio
from rxmill.operators import ranking, totals
from rxmill.schemas import MONEY


def annual_yoy(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Return items, cost and cost per item by year, with their year-over-year change."""
    yearly = with_base_period(
        totals.sum_by_year(facts, dates), Window.orderBy("year").rangeBetween(-1, -1)
    )
    return yearly.select(
        "year", *totals.summary_columns(), *pct_changes_from_base("yoy_pct")
    )


def kpi_cards(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Compare the latest year with the previous year and with the first year."""
    year_window = Window.orderBy("year")
    base_measures = F.struct(
        F.col("items").alias("base_items"), F.col("nic").alias("base_nic")
    )
    previous_year_card = F.struct(
        F.lit("previous_year").alias("comparison"),
        (F.col("year") - 1).alias("base_year"),
        F.first(base_measures).over(year_window.rangeBetween(-1, -1)).alias("base"),
    )
    first_year_card = F.struct(
        F.lit("first_year").alias("comparison"),
        F.first("year").over(year_window).alias("base_year"),
        F.first(base_measures).over(year_window).alias("base"),
    )
    yearly = totals.sum_by_year(facts, dates).withColumn(
        "cards", F.array(previous_year_card, first_year_card)
    )
    latest_year = yearly.orderBy(F.desc("year")).limit(1)
    cards = latest_year.select("year", "items", "nic", F.inline("cards")).select(
        "*", "base.*"
    )
    return cards.select(
        "comparison",
        F.col("year").alias("current_year"),
        "base_year",
        F.col("items").alias("current_items"),
        "base_items",
        F.col("nic").alias("current_cost"),
        F.col("base_nic").alias("base_cost"),
        totals.cost_per_item().rounded(2).alias("current_cpi"),
        safe_ratio("base_nic", "base_items").rounded(2).alias("base_cpi"),
        *pct_changes_from_base("pct_change"),
    )


def monthly_mom(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Return each month's change in items and cost from the previous calendar month."""
    month_window = Window.orderBy(month_index(F.col("year_month")))
    monthly = with_base_period(
        totals.sum_by_month(facts, dates), month_window.rangeBetween(-1, -1)
    )
    items_pct_change, cost_pct_change, _ = pct_changes_from_base("pct_change")
    return monthly.select(
        "year_month",
        *totals.volume_and_cost_columns(),
        (F.col("items") - F.col("base_items")).alias("items_change"),
        (F.col("nic") - F.col("base_nic")).cast(MONEY).alias("cost_change"),
        items_pct_change,
        cost_pct_change,
        F.lead("year_month").over(month_window).isNull().alias("is_latest"),
    )


def rolling_average_items(
    facts: DataFrame, dates: DataFrame, months: int = 3
) -> DataFrame:
    """Return the trailing average of monthly items, ignoring months in the window without data."""
    rolling_window = Window.orderBy(month_index(F.col("year_month"))).rangeBetween(
        1 - months, 0
    )
    rolling_totals = totals.sum_by_month(facts, dates).withColumns(
        {
            "span_items": F.sum("items").over(rolling_window),
            "months_present": F.count("*").over(rolling_window),
        }
    )
    return rolling_totals.select(
        "year_month",
        F.col("items").alias("total_items"),
        F.col("months_present").cast("int"),
        safe_ratio("span_items", "months_present")
        .rounded(2)
        .alias(f"items_{months}m_avg"),
    )


def seasonality_matrix(
    facts: DataFrame, dates: DataFrame, years: Sequence[int]
) -> DataFrame:
    """Pivot items to one row per calendar month and one column per given year."""
    year_columns = [
        totals.sum_in_year("items", year).alias(f"items_{year}") for year in years
    ]
    return (
        totals.sum_by_month(facts, dates)
        .groupBy("month", "month_name")
        .agg(*year_columns)
        .orderBy("month")
    )


def seasonal_extremes(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Return each year's peak and trough months by items. Ties resolve to the earlier month."""
    items = F.col("items")
    return (
        totals.sum_by_month(facts, dates)
        .groupBy("year")
        .agg(
            ranking.highest(items, "year_month")["year_month"].alias("peak_month"),
            F.max(items).alias("peak_items"),
            ranking.lowest(items, "year_month")["year_month"].alias("trough_month"),
            F.min(items).alias("trough_items"),
        )
    )


def with_base_period(period_totals: DataFrame, base_window: WindowSpec) -> DataFrame:
    """Add ``base_items`` and ``base_nic`` from the single period in the window frame, if any."""
    return period_totals.withColumns(
        {f"base_{name}": F.first(name).over(base_window) for name in ("items", "nic")}
    )


def pct_changes_from_base(suffix: str) -> list[Column]:
    """Return percentage changes from the base period in items, cost and unrounded cost per item."""
    changes = {
        "items": percent_change("items", "base_items"),
        "cost": percent_change("nic", "base_nic"),
        "cpi": totals.cost_per_item().percent_above(
            safe_ratio("base_nic", "base_items")
        ),
    }
    return [
        change.rounded(1).alias(f"{name}_{suffix}") for name, change in changes.items()
    ]
