"""Price-volume-mix analysis of cost differences between years or regions.

Effects are in pounds and sum to the total difference, to the penny.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxmill.functions.months import month_index
from rxmill.functions.ratios import percent_change, safe_ratio, unit_cost
from rxmill.operators import ranking, totals
from rxmill.operators.comparisons import compare_drug_years
from rxmill.operators.totals import grand_total_over_drugs
from rxmill.schemas import MONEY, SUBSTANCE
from rxmill.sources.scratch import materialize_lookup, materialize

SHIFT_WINDOW_MONTHS = 6


def cost_change_bridge(
    facts: DataFrame,
    dates: DataFrame,
    drugs: DataFrame,
    base_year: int,
    target_year: int,
) -> DataFrame:
    """Decompose each drug's cost change between two years into volume, mix and price effects.

    ``volume_effect`` is the change expected from overall item growth, ``price_effect`` comes from
    the change in the drug's cost per item, and ``mix_effect`` from the change in its share of
    items. The price effect is zero for a drug with no items in one of the years.
    """
    base_cost = F.col("base_cost")
    target_cost = F.col("target_cost")
    at_overall_growth = _scale_cost(
        base_cost, F.col("all_target_items"), F.col("all_base_items")
    )
    at_base_price = _scale_cost(
        base_cost, F.nullif("target_items", F.lit(0)), F.col("base_items")
    )
    volume = F.coalesce(at_overall_growth, target_cost) - base_cost
    price = totals.or_zero(target_cost - at_base_price)
    effects = {
        "volume": volume,
        "mix": target_cost - base_cost - volume - price,
        "price": price,
    }
    return (
        compare_drug_years(facts, dates, drugs, base_year, target_year)
        .withColumns(
            {
                f"all_{n}": grand_total_over_drugs(n)
                for n in ("base_items", "target_items")
            }
        )
        .select(SUBSTANCE, base_cost, *_cast_effects_to_money(effects), target_cost)
    )


def region_cost_bridge(
    facts: DataFrame, regions: DataFrame, drugs: DataFrame
) -> DataFrame:
    """Decompose each region's cost against a baseline of its items at the national cost per item.

    ``mix_effect`` comes from prescribing more or less expensive drugs than the national mix, and
    ``price_effect`` from paying more or less than the national price for the same drugs.
    """
    region_drug_totals = totals.sum_by_region(facts, regions, "drug_id").join(
        drugs, "drug_id", "semi"
    )
    region_drug_totals = materialize(region_drug_totals, "region-drug-cells")
    national_totals = totals.sum_by(region_drug_totals, "drug_id").select(
        "drug_id",
        F.struct("items", "nic").alias("drug"),
        F.struct(
            *(grand_total_over_drugs(name).alias(name) for name in ("items", "nic"))
        ).alias("nation"),
    )
    items = F.col("items")
    cost = F.col("nic")
    expected_cost = F.col("at_drug_prices")
    at_drug_price = F.coalesce(
        _scale_cost(F.col("drug.nic"), items, F.col("drug.items")), cost
    )
    baseline_cost = _scale_cost(F.col("nation.nic"), items, F.col("nation.items"))
    return (
        region_drug_totals.join(
            materialize_lookup(national_totals, "drug-totals"), "drug_id"
        )
        .groupBy("region_name", "nation")
        .agg(*totals.sum_aggregates(), F.sum(at_drug_price).alias("at_drug_prices"))
        .select(
            "region_name",
            items.alias("total_items"),
            baseline_cost.alias("cost_at_national_cpi"),
            *_cast_effects_to_money(
                {"mix": expected_cost - baseline_cost, "price": cost - expected_cost}
            ),
            cost.alias("total_cost_gbp"),
        )
    )


def drug_price_shifts(
    facts: DataFrame,
    dates: DataFrame,
    drugs: DataFrame,
    months: int = SHIFT_WINDOW_MONTHS,
) -> DataFrame:
    """Find the month of each drug's largest shift in cost per item, e.g. when generics launch.

    The window before each month is compared with the window starting at that month. Both need
    facts in more than half of their months. Shifts are ranked by the ratio of the higher price to
    the lower, so doubling and halving rank equally.
    """
    drug_window = Window.partitionBy("drug_id").orderBy(
        month_index(F.col("year_month"))
    )
    windows = {
        "before": drug_window.rangeBetween(-months, -1),
        "after": drug_window.rangeBetween(0, months - 1),
    }
    monthly = totals.sum_by(facts, "drug_id", "date_id").join(dates, "date_id")
    prices = {
        f"cpi_{side}": F.when(
            F.count("*").over(window) > months / 2,
            unit_cost(
                F.sum("nic").over(window), F.sum("items").over(window), 4, precision=22
            ),
        )
        for side, window in windows.items()
    }
    cpi_before = F.col("cpi_before")
    cpi_after = F.col("cpi_after")
    shift_ratio = F.try_divide(
        F.greatest(cpi_before, cpi_after), F.least(cpi_before, cpi_after)
    )
    return (
        monthly.withColumns(prices)
        .filter((cpi_before > 0) & (cpi_after > 0))
        .groupBy("drug_id")
        .agg(
            ranking.highest(shift_ratio, "year_month", cpi_before, cpi_after).alias(
                "shift"
            )
        )
        .join(drugs, "drug_id")
        .select(SUBSTANCE, "shift.year_month", "shift.cpi_before", "shift.cpi_after")
        .withColumn("pct_change", percent_change(cpi_after, cpi_before).rounded(1))
    )


def _scale_cost(cost: Column, to_items: Column, from_items: Column) -> Column:
    """Scale a cost to another item count at the same cost per item, rounded to the penny."""
    return safe_ratio(cost * to_items, from_items).rounded(2)


def _cast_effects_to_money(effects: dict[str, Column]) -> list[Column]:
    return [
        effect.cast(MONEY).alias(f"{name}_effect") for name, effect in effects.items()
    ]
